"""Principal component analysis (PCA) of numeric and index-encoded string columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from prepmill.functions.columns import all_not_null, literal, named, string_columns
from prepmill.operators.tables.encoding import CategoryIndex


def _input_column_names(count: int) -> list[str]:
    return [f"_input{i}" for i in range(count)]


def _with_inputs(
    df: DataFrame, columns: Sequence[str], indexes: Mapping[str, CategoryIndex]
) -> DataFrame:
    aliases = dict(zip(columns, _input_column_names(len(columns))))
    for name, index in indexes.items():
        df = index.encode(df, name, aliases[name])
    return df.withColumns(
        {alias: named(name) for name, alias in aliases.items() if name not in indexes}
    )


@dataclass(frozen=True)
class PrincipalComponents:
    """Unit eigenvectors of the training covariance matrix, each signed so its largest-magnitude entry is positive."""

    columns: list[str]
    indexes: dict[str, CategoryIndex]
    components: list[list[float]]

    @classmethod
    def fit(
        cls, train: DataFrame, columns: Sequence[str], k: int
    ) -> "PrincipalComponents":
        """Fit `k` components. Rows with a null numeric value are dropped; null strings form an extra category."""
        string_cols = string_columns(train)
        train = train.where(
            all_not_null([name for name in columns if name not in string_cols])
        )
        indexes = {
            name: CategoryIndex.fit(train, name)
            for name in columns
            if name in string_cols
        }
        input_cols = _input_column_names(len(columns))
        features = _with_inputs(
            train.select(*map(named, columns)), columns, indexes
        ).select(input_cols)
        vectors = VectorAssembler(inputCols=input_cols, outputCol="vector").transform(
            features
        )
        components = PCA(k=k, inputCol="vector").fit(vectors).pc.toArray().T
        signs = np.sign(components[np.arange(k), np.abs(components).argmax(axis=1)])
        return cls(list(columns), indexes, (components * signs[:, None]).tolist())

    def transform(self, df: DataFrame, output_cols: Sequence[str]) -> DataFrame:
        """Append one column per component, holding the row's projection onto it. Inputs are not mean-centered."""
        input_cols = _input_column_names(len(self.columns))
        projections = {
            output_col: expr(
                " + ".join(
                    f"{literal(weight)} * {name}"
                    for weight, name in zip(component, input_cols)
                )
            )
            for output_col, component in zip(output_cols, self.components, strict=True)
        }
        return (
            _with_inputs(df, self.columns, self.indexes)
            .withColumns(projections)
            .drop(*input_cols)
        )
