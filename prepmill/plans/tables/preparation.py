"""Cleaning, scaling, encoding and feature selection. Jobs that split the data fit on the training split only."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegerType

from prepmill.functions.columns import (
    all_not_null,
    columns_of_type,
    count_missing_cells,
)
from prepmill.functions.relative_time import relative_time
from prepmill.operators.tables import cleaning, selection
from prepmill.operators.tables.components import PrincipalComponents
from prepmill.operators.tables.encoding import CategoryIndex, PercentileBuckets
from prepmill.operators.tables.scaling import (
    ColumnScaler,
    FeatureScreen,
    RobustScaler,
    UnitRange,
    unit_vector,
)
from prepmill.operators.tables.splitting import split_by_modulo
from prepmill.sources.tables import read_table
from prepmill.workspace import scratch_path

_MAX_MISSING_PERCENT = 20


def _all_and_train(df: DataFrame, key_col: str = "id") -> tuple[DataFrame, DataFrame]:
    full_df = df.withColumn("split", split_by_modulo(key_col))
    return full_df, full_df.where("split = 'train'")


def _literal_columns(names: tuple[str, ...], values: list[float] | None) -> list:
    return [
        lit(value).cast("double").alias(name)
        for name, value in zip(names, values or [None] * len(names))
    ]


def fill_missing_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute four house-sale columns with their modes and `alley` with a constant, then upcast `lotarea`."""
    mode_cols = ["mszoning", "electrical", "garagecars", "lotarea"]
    sales = read_table(spark, data_dir, "dwellings").select("id", *mode_cols, "alley")
    imputed_df = cleaning.fill_constants(
        cleaning.fill_modes(sales, mode_cols), {"alley": "none"}
    )
    return cleaning.widen_numbers(imputed_df, ["lotarea"])


def drop_sparse_and_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop house sales with at least 20% null values or an out-of-range price."""
    sales = cleaning.drop_sparse_rows(
        read_table(spark, data_dir, "dwellings"), _MAX_MISSING_PERCENT
    )
    valid_df = cleaning.drop_out_of_range(sales, {"saleprice": (50_000, 1_000_000)})
    return valid_df.select(
        "id",
        "saleprice",
        count_missing_cells(valid_df.schema.fields).alias("n_missing"),
    )


def drop_outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return house sales with a lot area within the IQR bounds, along with the approximate quartiles used."""
    sales = read_table(spark, data_dir, "dwellings")
    iqr_bounds = cleaning.OutlierFences.fit(sales, ["lotarea"], approximate=True)
    return iqr_bounds.transform(sales).select(
        "id",
        "lotarea",
        *_literal_columns(("q1", "q3"), iqr_bounds.quartiles["lotarea"]),
    )


def relative_time_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three relative times for each request, counted from when it was received."""
    reference_time = col("received_at")
    return read_table(spark, data_dir, "predict_requests").select(
        "request_id",
        relative_time(reference_time, "now-1d", "yyyyMMdd").alias("day_before"),
        relative_time(reference_time, "now+1M-2w+6h").alias("mixed"),
        relative_time(reference_time, "now-1M-1M").alias("two_months_back"),
    )


def scale_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply min-max, standard and max-abs scaling to lot area and sale price."""
    columns = ["lotarea", "saleprice"]
    full_df, train_df = _all_and_train(read_table(spark, data_dir, "dwellings"))
    scaler = ColumnScaler.fit(train_df, columns)
    methods = {
        "minmax": scaler.min_max,
        "standard": scaler.standard,
        "maxabs": scaler.max_abs,
    }
    scaled_cols = (
        F.round(scale(name), 3).alias(f"{name}_{method}")
        for name in columns
        for method, scale in methods.items()
    )
    return full_df.select("id", "split", *scaled_cols)


def scale_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Center sale prices on the median and scale by the interquartile range, both of which are robust to outliers."""
    full_df, train_df = _all_and_train(read_table(spark, data_dir, "dwellings"))
    scaler = RobustScaler.fit(train_df, ["saleprice"])
    quartile_cols = _literal_columns(
        ("q1", "median", "q3"), scaler.quartiles["saleprice"]
    )
    return full_df.select(
        "id",
        "split",
        "saleprice",
        *quartile_cols,
        scaler.scaled("saleprice").alias("scaled"),
    )


def scale_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale embedding values to [0, 1] using the range of the training split."""
    full_df, train_df = _all_and_train(
        read_table(spark, data_dir, "embeddings"), "vec_id"
    )
    embedding_col = col("embedding")
    return full_df.select(
        "vec_id",
        "split",
        UnitRange.fit(train_df, embedding_col)
        .scale_list(embedding_col)
        .alias("scaled"),
    )


def normalize_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each house's three basement areas to a unit vector under each of four norms."""
    area_cols = ["bsmtfinsf1", "bsmtfinsf2", "bsmtunfsf"]
    norms = {"l1": "l1", "l2": "l2", "max_norm": "max", "per_column": "per_column"}
    normalized_cols = (
        unit_vector(area_cols, norm).alias(name) for name, norm in norms.items()
    )
    return read_table(spark, data_dir, "dwellings").select("id", *normalized_cols)


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index and one-hot encode `neighborhood`, then decode the index back to its label."""
    full_df, train_df = _all_and_train(
        read_table(spark, data_dir, "dwellings").select("id", "neighborhood")
    )
    indexer = CategoryIndex.fit(train_df, "neighborhood")
    full_df = indexer.decode(
        indexer.encode(full_df, "neighborhood", "category_index"),
        "category_index",
        "decoded",
    )
    one_hot_col = indexer.one_hot(col("category_index"))
    return full_df.select(
        "id", "split", "category_index", one_hot_col.alias("one_hot"), "decoded"
    )


def bucketize_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rating timestamp to a percentile bucket and save the bucket boundaries."""
    full_df, train_df = _all_and_train(
        read_table(spark, data_dir, "ratings"), "line_id"
    )
    bucketizer = PercentileBuckets.fit(train_df, ["rated_at"])
    bucketizer.save(spark, f"{scratch_path(spark, 'buckets')}/edges.json")
    return full_df.select(
        "line_id", "split", bucketizer.bucket("rated_at").alias("bucket")
    )


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project three area columns, year built and neighborhood onto their first three principal components."""
    numeric_cols = ["grlivarea", "totalbsmtsf", "garagearea", "yearbuilt"]
    output_cols = ["pc1", "pc2", "pc3"]
    sales = read_table(spark, data_dir, "dwellings").select(
        "id", "neighborhood", *numeric_cols
    )
    full_df, train_df = _all_and_train(sales.where(all_not_null(numeric_cols)))
    pca = PrincipalComponents.fit(
        train_df, [*numeric_cols, "neighborhood"], len(output_cols)
    )
    return pca.transform(full_df, output_cols).select("id", "split", *output_cols)


def screen_fill_scale_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop sparse rows and uninformative columns, then impute and standardize the remaining integer features."""
    sales = read_table(spark, data_dir, "dwellings")
    full_df, train_df = _all_and_train(
        cleaning.drop_sparse_rows(sales, _MAX_MISSING_PERCENT)
    )
    selector = FeatureScreen.fit(
        train_df,
        [name for name in columns_of_type(sales, IntegerType) if name != "saleprice"],
    )
    selector.save(spark, f"{scratch_path(spark, 'screen')}/kept_columns.json")
    return full_df.select(
        "id", "split", "saleprice", selector.features().alias("features")
    )


def select_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top three of nine categorical features by chi-square test against kitchen quality."""
    feature_cols = "overallqual fullbath exterqual foundation centralair mosold lotshape roofstyle utilities".split()
    return selection.select_by_chi_square(
        read_table(spark, data_dir, "dwellings"), feature_cols, "kitchenqual", 3
    ).report


def select_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ten features most strongly correlated with sale price."""
    sales = read_table(spark, data_dir, "dwellings")
    feature_cols = [name for name in sales.columns if name not in ("id", "saleprice")]
    return selection.select_by_correlation(sales, feature_cols, "saleprice", 10).report


def select_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top three of nine features for predicting kitchen quality by random forest feature importance."""
    feature_cols = "overallqual yearremodadd yearbuilt mosold yrsold halfbath lotshape roofstyle street".split()
    return selection.select_by_forest(
        read_table(spark, data_dir, "dwellings"), feature_cols, "kitchenqual", 3
    ).report
