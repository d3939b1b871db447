"""Metrics, throughput and status of training runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import map_from_entries

from prepmill.operators.metrics.runs import RUN_LOG_SCHEMA, throughput
from prepmill.sources.metric_log import log_metrics, parse_evaluations, upload_metrics
from prepmill.sources.tables import read_table, read_uploads, stream_table
from prepmill.streaming.jobs import track_runs
from prepmill.workspace import materialize, scratch_path


def _get_extra(name: str) -> Column:
    return map_from_entries("extras")[name]


def upload_evaluations(lines: DataFrame, output_dir: str, table: str) -> DataFrame:
    """Log JSON Lines evaluation results as metrics in `output_dir`, append them to `table` and return the table.

    Each input file (`path`) is treated as one run. Skipped lines and values are listed in `<output_dir>/skipped`.
    """
    results = materialize(parse_evaluations(lines))
    results.where("skipped IS NOT NULL").select(
        "path", "line_id", "name", "skipped"
    ).write.json(f"{output_dir}/skipped")
    log_metrics(
        results.where("skipped IS NULL"),
        f"{output_dir}/log",
        extras=["path", "line_id"],
    )
    return upload_metrics(
        lines.sparkSession, f"{output_dir}/log", table, _get_extra("path")
    )


def metric_log_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the uploaded evaluation results to a new metrics table and return it."""
    metrics_df = upload_evaluations(
        read_uploads(spark, data_dir, "evals"),
        scratch_path(spark, "metric-log"),
        scratch_path(spark, "metrics"),
    )
    return metrics_df.select(
        _get_extra("line_id").cast("bigint").alias("line_id"),
        "name",
        "run_id",
        "value",
        "global_step",
    )


def run_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the run log stream into the status table and return the final table."""
    log_stream = stream_table(spark, data_dir, "run_log", RUN_LOG_SCHEMA)
    return track_runs(log_stream, scratch_path(spark, "run-status")).finish()


def run_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute current and average examples per second at each logged step after warm-up."""
    return throughput(read_table(spark, data_dir, "run_log"))
