"""Test helpers for reading tables without Spark and comparing results."""

import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession


class Record(dict):
    """A row dict with attribute access to its columns."""

    def __getattr__(self, name):
        try:
            return self[name]
        except KeyError:
            raise AttributeError(name) from None


def records(table: DataFrame | pa.Table) -> list[Record]:
    return [
        Record(row)
        for row in (
            table.toArrow() if isinstance(table, DataFrame) else table
        ).to_pylist()
    ]


@cache
def _read_parquet_records(path: Path) -> list[Record]:
    return records(pq.read_table(path))


class Tables:
    """A directory of Parquet tables."""

    def __init__(self, folder: Path):
        self.folder, self.path = folder, str(folder)

    def rows(self, name: str) -> list[Record]:
        return _read_parquet_records(self.folder / f"{name}.parquet")

    def uploads(self, folder: str) -> list[Record]:
        return sorted(
            (row for row in self.rows("upload_lines") if row.folder == folder),
            key=lambda row: row.line_id,
        )

    def model(self, name: str) -> Record:
        return index_by_key(self.rows("model_store"), "name")[name]

    def sql(self, query: str) -> pa.Table:
        with duckdb.connect() as connection:
            for file in self.folder.glob("*.parquet"):
                connection.read_parquet(str(file)).create_view(file.stem)
            return pa.table(connection.sql(query))

    def extended(
        self, folder: Path, extra_rows: Mapping[str, Sequence[dict]], keep: bool = True
    ) -> "Tables":
        """Copy all tables to `folder`, appending `extra_rows` to the named tables.

        If `keep` is false, the named tables are overwritten instead. Omitted columns are null.
        """
        for file in self.folder.glob("*.parquet"):
            table = pq.read_table(file)
            if file.stem in extra_rows:
                extra_table = pa.Table.from_pylist(
                    list(extra_rows[file.stem]), table.schema
                )
                table = pa.concat_tables([table, extra_table]) if keep else extra_table
            pq.write_table(table, folder / file.name)
        return Tables(folder)


def index_by_key(rows: Iterable[Record], key: str) -> dict:
    return {row[key]: row for row in rows}


def group_by_key(rows: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def _is_close(actual, expected, tolerance: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return False


def _sorted_tuples(rows) -> list[tuple]:
    rows = records(rows) if isinstance(rows, (DataFrame, pa.Table)) else rows
    tuples = [
        tuple(row.values()) if isinstance(row, dict) else tuple(row) for row in rows
    ]
    return sorted(
        tuples,
        key=lambda row: [
            str(value)
            for value in row
            if isinstance(value, (str, int)) or hasattr(value, "year")
        ],
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-8) -> None:
    """Assert that rows match in any order, comparing columns by position and floats within `tolerance`.

    Floats are excluded from the sort key, so rows must differ in a string, integer, date or timestamp column.
    """
    actual = _sorted_tuples(actual)
    expected = _sorted_tuples(expected)
    for row, expected_row in zip(actual, expected):
        assert _is_close(
            row, expected_row, tolerance
        ), f"got {str(row)[:1000]}\nwanted {str(expected_row)[:1000]}"
    assert len(actual) == len(expected)


def assert_count_near_mean(
    count: float, mean: float, variance: float | None = None
) -> None:
    """Assert that `count` is within six standard deviations (plus 3) of `mean`, using Poisson variance by default."""
    assert (
        abs(count - mean) <= 6 * math.sqrt(mean if variance is None else variance) + 3
    ), f"{count} against {mean}"


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_io_bytes(spark: SparkSession, action: Callable[[], object]) -> Record:
    """Run `action` and return the bytes its Spark jobs `shuffled`, output (`written`) and `collected` from tasks."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = jvm_sc.statusStore()
    jobs = list(jvm_sc.statusTracker().getJobIdsForTag(tag))
    # Long-running sessions evict skipped stages immediately. Check that every completed task is still accounted for.
    stage_ids = filter(
        tracker.getStageInfo,
        {stage for job in jobs for stage in tracker.getJobInfo(job).stageIds},
    )
    stages = list(map(store.lastStageAttempt, stage_ids))
    assert sum(stage.numCompleteTasks() for stage in stages) >= sum(
        store.job(job).numCompletedTasks() for job in jobs
    )
    return Record(
        shuffled=sum(stage.shuffleWriteBytes() for stage in stages),
        written=sum(stage.outputBytes() for stage in stages),
        collected=sum(stage.resultSize() for stage in stages),
    )
