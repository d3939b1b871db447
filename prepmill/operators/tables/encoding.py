"""Categorical encoding and decoding, and percentile bucketing of numeric columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, raise_error
from pyspark.sql.types import StringType

from prepmill.functions.arrays import one_hot
from prepmill.functions.buckets import bucketize
from prepmill.functions.columns import named
from prepmill.operators.fitted import Fitted
from prepmill.operators.lookups import join_lookup
from prepmill.operators.ordering import number_rows
from prepmill.operators.quantiles import column_quantiles
from prepmill.operators.sizing import fits_broadcast


class CategoryIndex:
    """Maps the distinct training values of a string column to 0-based indices in code point order.

    Null and unseen values get the out-of-vocabulary index, `size`. Unlike `StringIndexer`, this keeps the categories
    in a DataFrame, so there is no limit on cardinality.
    """

    def __init__(self, categories: DataFrame, size: int):
        self.categories, self.size = categories, size
        self._small = fits_broadcast(categories)

    @classmethod
    def fit(cls, train: DataFrame, column: str) -> "CategoryIndex":
        if not isinstance(train.schema[column].dataType, StringType):
            raise TypeError(
                f"{column} is {train.schema[column].dataType.simpleString()}, not text"
            )
        categories = train.select(named(column).alias("category")).dropna().distinct()
        return cls(*number_rows(categories, ["category"], "index"))

    def save(self, path: str) -> None:
        self.categories.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoryIndex":
        categories = spark.read.parquet(path)
        return cls(categories, categories.count())

    def _look_up(self, df: DataFrame, join_key: str, column: str) -> DataFrame:
        lookup = self.categories.selectExpr(
            "category AS _category", "int(index) AS _index"
        )
        return join_lookup(
            df.withColumn(join_key, named(column)),
            lookup,
            [join_key],
            small=self._small,
        )

    def encode(
        self, df: DataFrame, column: str, output_col: str, handle_invalid: str = "keep"
    ) -> DataFrame:
        """Add the category index. `handle_invalid` applies to null and unseen values: "keep", "skip" or "error"."""
        fallback = {
            "keep": lit(self.size),
            "skip": lit(None),
            "error": raise_error(
                concat_ws(" ", lit(f"unseen category in {column}:"), "_category")
            ),
        }[handle_invalid]
        indexed = self._look_up(df, "_category", column).withColumn(
            output_col, coalesce("_index", fallback)
        )
        return indexed.where(named(output_col).isNotNull()).drop("_category", "_index")

    def decode(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add the category for each index, or null for the out-of-vocabulary index."""
        return (
            self._look_up(df, "_index", column)
            .withColumn(output_col, col("_category"))
            .drop("_category", "_index")
        )

    def one_hot(self, index: Column, drop_last: bool = True) -> Column:
        """One-hot encode `index`, with an extra element for the out-of-vocabulary index unless `drop_last` is set."""
        return one_hot(index, self.size if drop_last else self.size + 1)


@dataclass(frozen=True)
class PercentileBuckets(Fitted):
    """Left-closed buckets whose edges are the distinct percentiles 0 to 99 of the training data."""

    edges: dict[str, list[float]]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        columns: Sequence[str],
        buckets: int = 100,
        approximate: bool = False,
    ) -> "PercentileBuckets":
        quantiles_by_column = column_quantiles(
            train, columns, [i / buckets for i in range(buckets)], approximate
        )
        return cls(
            {
                name: sorted(set(quantiles or []))
                for name, quantiles in quantiles_by_column.items()
            }
        )

    def bucket(self, name: str) -> Column:
        return bucketize(name, self.edges[name])

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: self.bucket(name) for name in self.edges})
