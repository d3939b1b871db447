"""Throughput and status of training runs, derived from the append-only run log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnan, when

from prepmill.functions.columns import is_finite
from prepmill.operators.ordering import with_predecessors

RUN_LOG_SCHEMA = (
    "run_id string, name string, unit string, value double, logged_at timestamp_ntz, global_step bigint, "
    "extras array<struct<name string, value string>>, status string"
)
RUN_STATUS_SCHEMA = "run_id string, status string, status_at timestamp_ntz, last_step bigint, reached_step bigint"


def throughput(
    log_df: DataFrame, entry_name: str = "train_step", warm_up_steps: int = 5
) -> DataFrame:
    """Compute examples per second at each logged step, since both the previous entry and the first entry.

    The `value` of a step entry is its batch size. Entries are deduplicated. A rate is null if no time has elapsed,
    and negative if a run resumed from an earlier step.
    """
    steps_df = log_df.where(
        (col("name") == entry_name)
        & is_finite(col("value"))
        & (col("global_step") > warm_up_steps)
    )
    steps_df = steps_df.groupBy("run_id", "logged_at", "global_step").agg(
        F.max("value").alias("batch_size")
    )

    def compute_rate(since: str) -> Column:
        elapsed_seconds = (
            f"double(CAST(logged_at - {since}.logged_at AS decimal(20, 6)))"
        )
        return expr(
            f"try_divide(batch_size * (global_step - {since}.global_step), {elapsed_seconds})"
        )

    lagged_df = with_predecessors(
        steps_df, ["run_id"], ["logged_at", "global_step"]
    ).where("previous IS NOT NULL")
    return lagged_df.select(
        "run_id",
        "logged_at",
        "global_step",
        compute_rate("previous").alias("current_rate"),
        compute_rate("first").alias("average_rate"),
    )


def merge_statuses(statuses: DataFrame) -> DataFrame:
    """Merge partial status records into one row per run. Row order and duplicates do not affect the result.

    The latest status is kept. Timestamp ties are resolved by precedence: success, then failure, then any other status.
    """
    precedence = "array_position(array('failure', 'success'), status)"
    latest = f"max(if(status IS NULL, NULL, (status_at, {precedence}, status)))"
    return statuses.groupBy("run_id").agg(
        expr(f"{latest}.status AS status"),
        expr(f"{latest}.status_at AS status_at"),
        F.max("last_step").alias("last_step"),
        F.min("reached_step").alias("reached_step"),
    )


def run_statuses(
    log_df: DataFrame, metric: str = "accuracy", threshold: float = 0.8
) -> DataFrame:
    """Return each run's status, its last step, and the first step at which `metric` reached the stop threshold."""
    reached_threshold = (
        (col("name") == metric) & (col("value") >= threshold) & ~isnan("value")
    )
    return merge_statuses(
        log_df.select(
            "run_id",
            "status",
            col("logged_at").alias("status_at"),
            col("global_step").alias("last_step"),
            when(reached_threshold, col("global_step")).alias("reached_step"),
        )
    )
