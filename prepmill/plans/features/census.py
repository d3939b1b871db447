"""Build features for an income model from raw census files."""

from pyspark.sql import DataFrame, SparkSession

from prepmill.operators.features.census import (
    census_features,
    clean_census_lines,
    parse_census_lines,
)
from prepmill.sources.results import reuse_or_build
from prepmill.sources.tables import read_uploads
from prepmill.workspace import scratch_path


def split_and_clean(lines: DataFrame) -> DataFrame:
    """Clean the lines and assign a `split`: test for files ending in `.test`, otherwise train."""
    return clean_census_lines(
        lines.selectExpr(
            "line_id", "if(endswith(path, '.test'), 'test', 'train') AS split", "line"
        )
    )


def _read_cleaned(spark: SparkSession, cleaned_dir: str) -> DataFrame:
    train_df, test_df = (
        spark.read.text(f"{cleaned_dir}/{split}").selectExpr(
            "bigint(substring_index(value, ',', 1)) AS line_id",
            f"'{split}' AS split",
            "substring(value, instr(value, ',') + 1) AS line",
        )
        for split in ("train", "test")
    )
    return parse_census_lines(train_df.union(test_df))


def build_census_features(lines: DataFrame, output_dir: str) -> DataFrame:
    """Build features for census lines (`line_id`, `path`, `line`) from the cleaned files in `output_dir`.

    The cleaned train and test files, in which each line is prefixed with its ID, and the rejected lines are written
    only if they do not already exist from a previous run.
    """
    spark = lines.sparkSession

    def write_cleaned(cleaned_dir: str) -> None:
        cleaned = split_and_clean(lines)
        for split in ("train", "test"):
            split_df = cleaned.where(cleaned["split"] == split)
            split_df.selectExpr("concat(line_id, ',', line)").write.text(
                f"{cleaned_dir}/{split}"
            )
        rejected = _read_cleaned(spark, cleaned_dir).where("error IS NOT NULL")
        rejected.select("line_id", "split", "line", "error").write.json(
            f"{cleaned_dir}/rejected"
        )

    return census_features(
        _read_cleaned(spark, reuse_or_build(spark, output_dir, write_cleaned))
    )


def census_features_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid uploaded census lines with their label, age bucket, hashed occupation and feature crosses."""
    return build_census_features(
        read_uploads(spark, data_dir, "census"), scratch_path(spark, "census")
    )
