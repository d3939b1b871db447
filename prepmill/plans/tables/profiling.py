"""Data profiling, quality checks, correlations and chart data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType

from prepmill.functions.columns import columns_of_type
from prepmill.operators.tables import charts, correlation, keys, profiling
from prepmill.operators.tables.cleaning import OutlierFences
from prepmill.operators.tables.quality import QualityLimits, check_columns
from prepmill.sources.tables import read_table


def dataset_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, duplicate row count and null count of the house sales, comments and run log tables."""
    table_names = ("dwellings", "forum_comments", "run_log")
    reports = (
        profiling.describe_table(read_table(spark, data_dir, name), name)
        for name in table_names
    )
    return reduce(lambda acc, df: acc.union(df), reports)


def column_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag house-sale columns that are mostly missing, constant or saturated, or have near-zero variance."""
    return check_columns(read_table(spark, data_dir, "dwellings")).drop(
        "n_rows", "top_count"
    )


def grouped_column_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missing or constant run log columns, grouped by entry `name`."""
    thresholds = QualityLimits(constant_values=1, constant_percent=95)
    run_log = read_table(spark, data_dir, "run_log")
    checks = check_columns(
        run_log, ["unit", "value", "global_step", "status"], ["name"], thresholds
    )
    return checks.select(
        "name",
        "column_name",
        "n_rows",
        "n_missing",
        "top_count",
        "na_flag",
        "constant_flag",
    )


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the distributions of the integer house-sale columns and the logged metric values."""
    dwellings = read_table(spark, data_dir, "dwellings")
    run_log = read_table(spark, data_dir, "run_log")
    return profiling.profile_numbers_across(
        [(dwellings, columns_of_type(dwellings, IntegerType)), (run_log, ["value"])]
    )


def profile_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the top values, lengths and character classes of each string column in the house sales."""
    return profiling.profile_string_columns(read_table(spark, data_dir, "dwellings"))


def profile_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the range and most frequent values of the run log, request and order datetime columns."""
    column_by_table = {
        "run_log": "logged_at",
        "predict_requests": "received_at",
        "orders": "o_orderdate",
    }
    reports = (
        profiling.profile_datetime_columns(read_table(spark, data_dir, table), [column])
        for table, column in column_by_table.items()
    )
    return reduce(lambda acc, df: acc.union(df), reports)


def profile_urls_and_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most frequent components of the page URLs and photo paths."""
    url_profile = profiling.profile_urls(read_table(spark, data_dir, "pages"), "url")
    return url_profile.union(
        profiling.profile_paths(read_table(spark, data_dir, "photos"), "uri")
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations for six numeric and three string house-sale columns.

    Only rows with no missing values in these columns are used.
    """
    numeric_cols = [
        "lotarea",
        "overallqual",
        "yearbuilt",
        "grlivarea",
        "garagecars",
        "saleprice",
    ]
    sales = read_table(spark, data_dir, "dwellings").select(
        *numeric_cols, "kitchenqual", "neighborhood", "utilities"
    )
    return correlation.correlate_complete_rows(sales)


def correlation_pairwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson, Spearman and Kendall correlations for six house-sale columns over pairwise-complete rows."""
    columns = [
        "garagearea",
        "grlivarea",
        "lotarea",
        "overallqual",
        "saleprice",
        "yearbuilt",
    ]
    return correlation.correlate_pairwise(
        read_table(spark, data_dir, "dwellings"), columns
    )


def join_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten candidate join key pairs between orders and line items."""
    return keys.suggest_join_keys(
        read_table(spark, data_dir, "orders"), read_table(spark, data_dir, "lineitem")
    )


def column_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of rated movie IDs that exist in the movies table."""
    movies = read_table(spark, data_dir, "movies")
    ratings = read_table(spark, data_dir, "ratings")
    return keys.column_containment(movies, ratings, "movie_id", "movie_id")


def group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, mean, range and median of sale price and lot area by neighborhood."""
    return charts.summarize_groups(
        read_table(spark, data_dir, "dwellings"),
        "neighborhood",
        ["saleprice", "lotarea"],
    )


def crosstab_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate houses by year built and kitchen quality, filling missing combinations with zero."""
    return charts.cross_tabulate(
        read_table(spark, data_dir, "dwellings"), "yearbuilt", "kitchenqual"
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments per author."""
    return charts.count_values(read_table(spark, data_dir, "forum_comments"), "author")


def boxplot_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sale price box plot statistics by neighborhood after removing global price outliers."""
    sales = read_table(spark, data_dir, "dwellings")
    return charts.box_plot_by_group(
        OutlierFences.fit(sales, ["saleprice"]).transform(sales),
        "neighborhood",
        "saleprice",
    )


def boxplot_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate box plot statistics for four numeric line item columns in a single scan."""
    columns = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]
    return charts.box_plot_of_columns(read_table(spark, data_dir, "lineitem"), columns)


def scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of living area against sale price on a 30x30 grid."""
    return charts.density_grid(
        read_table(spark, data_dir, "dwellings"), "grlivarea", "saleprice"
    )
