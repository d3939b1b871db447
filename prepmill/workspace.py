"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

Nothing is held on an executor's own disk or memory, so losing one only reruns its tasks.
"""

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from prepmill.sources import files

_SCOPE_PROPERTY = "prepmill.scratchScope"
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_cleanup_lock = threading.Lock()
_cleanup_before: dict[SparkSession, list[str | None]] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, creating one in the warehouse directory if none is configured."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        shared_dir = files.create_temporary_folder(
            spark, spark.conf.get("spark.sql.warehouse.dir")
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


@cache
def _application_folder(spark: SparkSession, parent: str) -> str:
    return files.create_temporary_folder(spark, parent)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, valid until the enclosing `scratch_scope` or application ends."""
    scratch_dir = spark.sparkContext.getLocalProperty(
        _SCOPE_PROPERTY
    ) or _application_folder(spark, get_shared_folder(spark))
    return f"{scratch_dir}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables this thread created in the block. Required for long-running streams."""
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    scratch_dir = files.OwnedFolder(spark, get_shared_folder(spark))
    sc.setLocalProperty(_SCOPE_PROPERTY, scratch_dir.path)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)
        scratch_dir.remove()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as soon as each query in the block finishes, without waiting for garbage collection.

    Blocks may overlap across threads. The last one to exit restores the original session config.
    """
    with _cleanup_lock:
        _cleanup_before.setdefault(spark, []).append(
            spark.conf.get(_CLEANUP_SETTING, None)
        )
        spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            if (previous_value := _cleanup_before[spark].pop()) is None:
                spark.conf.unset(_CLEANUP_SETTING)
            else:
                spark.conf.set(_CLEANUP_SETTING, previous_value)


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage. Downstream queries get column pruning and accurate size stats."""
    return write_and_reload(df, scratch_path(df.sparkSession, "table"))


def materialize_large(df: DataFrame) -> DataFrame:
    """Materialize `df` with zstd compression and eager shuffle cleanup, for results larger than their input."""
    spark = df.sparkSession
    path = scratch_path(df.sparkSession, "table")
    with freeing_shuffles(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, tuple]:
    """Materialize `df` and return it with the values of `aggregates` observed during the write."""
    observation = Observation()
    metric_names = [f"value{i}" for i in range(len(aggregates))]
    materialized_df = materialize(
        df.observe(
            observation,
            *(agg.alias(name) for agg, name in zip(aggregates, metric_names)),
        )
    )
    return materialized_df, tuple(map(observation.get.get, metric_names))


def snapshot(df: DataFrame) -> DataFrame:
    """Checkpoint `df`. Prefer this to `materialize` for rows of long arrays read in full, to skip Parquet encoding."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
