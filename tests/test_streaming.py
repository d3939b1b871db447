"""Tests that streams restarted after losing their last checkpoint commit produce the same table as a batch job."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from prepmill.operators.features.ads import (
    encode_unlabelled_lines,
    learn_ad_vocabularies,
    parse_ad_lines,
)
from prepmill.operators.metrics.runs import run_statuses
from prepmill.operators.models.requests import RequestRouter
from prepmill.plans.inputs import load_model_repository
from prepmill.plans.serving.predicting import request_stream_predict
from prepmill.sources import files
from prepmill.sources.tables import read_table, stream_table
from prepmill.streaming import jobs
from prepmill.streaming.tables import AppendTable, UpsertTable, start_table_stream
from prepmill.workspace import materialize
from tests.plain import expected_response
from tests.support import assert_same_rows, index_by_key


@pytest.fixture
def interrupted(spark, data, tmp_path):
    """Return a runner that streams a table in two shuffled halves, deleting the first commit to force a replay."""

    def run(name: str, start_job):
        table = pq.read_table(data.folder / f"{name}.parquet")
        source_dir = tmp_path / f"{name}.parquet"
        shuffled_indices = random.Random(0).sample(range(len(table)), len(table))
        source_dir.mkdir()
        for part in (0, 1):
            pq.write_table(
                table.take(shuffled_indices[part::2]), source_dir / f"{part}.parquet"
            )
            stream = stream_table(
                spark,
                str(tmp_path),
                name,
                read_table(spark, data.path, name).schema.toDDL(),
            )
            result = start_job(stream, str(tmp_path / "job")).finish()
            for commit_file in Path(tmp_path, "job", "checkpoint", "commits").glob(
                "*0*"
            ):
                commit_file.unlink()
        return result

    return run


def test_requests_are_served_exactly_once(spark, data, interrupted):
    requests = index_by_key(data.rows("predict_requests"), "request_id").values()
    expected = [expected_response(request, data, strict=True) for request in requests]
    assert_same_rows(request_stream_predict(spark, data.path), expected)
    router = RequestRouter(load_model_repository(spark, data.path), strict_inputs=True)
    resumed_df = interrupted(
        "predict_requests",
        lambda stream, output: jobs.serve_requests(stream, router, output),
    )
    assert_same_rows(resumed_df.drop("reason"), expected)


def test_ad_lines_are_encoded_exactly_once(spark, data, interrupted, tmp_path):
    lines_df = read_table(spark, data.path, "ad_lines")
    vocab_path = str(tmp_path / "vocabularies")
    vocabularies = learn_ad_vocabularies(parse_ad_lines(lines_df), path=vocab_path)
    resumed_df = interrupted(
        "ad_lines",
        lambda stream, output: jobs.encode_ad_lines(stream, vocab_path, output),
    )
    assert_same_rows(resumed_df, encode_unlabelled_lines(lines_df, vocabularies))


def test_late_events_do_not_overwrite_newer_status(spark, data, interrupted):
    assert_same_rows(
        interrupted("run_log", jobs.track_runs),
        run_statuses(read_table(spark, data.path, "run_log")),
    )


def test_failed_batch_commits_no_rows_and_is_retried(spark, tmp_path):
    spark.range(8).write.parquet(f"{tmp_path}/numbers.parquet")
    stream = stream_table(spark, str(tmp_path), "numbers", "id bigint")
    table = AppendTable(spark, f"{tmp_path}/table", "id bigint")
    with pytest.raises(Exception, match="made to fail"):
        start_table_stream(
            stream,
            lambda batch_df: batch_df.selectExpr(
                "if(id = 7, raise_error('made to fail'), id) AS id"
            ),
            table,
            f"{tmp_path}/state",
        ).awaitTermination()
    assert table.read().count() == 0
    start_table_stream(
        stream, lambda batch_df: batch_df, table, f"{tmp_path}/state"
    ).awaitTermination()
    assert_same_rows(table.read(), spark.range(8))


def test_batch_without_commit_marker_is_ignored_and_rewritten(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    table.write(spark.range(2), 0)
    spark.range(2, 4).write.parquet(f"{tmp_path}/batch-1-interrupted")
    (tmp_path / "_commits" / "1").mkdir()
    assert_same_rows(table.read(), spark.range(2))
    for _ in range(2):
        table.write(spark.range(2, 8), 1)
    assert_same_rows(table.read(), spark.range(8))


def test_rows_read_per_upsert_do_not_grow_with_batch_count(spark, tmp_path):
    rows_read = []

    def merge(df):
        rows_read.append(df.count())
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = UpsertTable(
        spark,
        str(tmp_path),
        "id bigint, n bigint",
        ["id"],
        merge,
        buckets=4,
        keep_batches=1,
    )
    for batch_id in range(12):
        table.write(
            spark.range(0, 1 if batch_id else 40, 1, 1).selectExpr("id", "1L AS n"),
            batch_id,
        )
    assert_same_rows(table.read(), [(0, 12), *((key, 1) for key in range(1, 40))])
    assert rows_read[-1] == rows_read[1] < 20
    assert len(list(tmp_path.glob("batch-*"))) <= 4


def test_stream_cleans_up_scratch_tables_after_each_batch(spark, tmp_path):
    scratch_files = []

    def materialize_batch(batch_df):
        materialized_df = materialize(batch_df)
        scratch_files.extend(materialized_df.inputFiles())
        return materialized_df

    spark.range(3).write.parquet(f"{tmp_path}/numbers.parquet")
    stream = stream_table(spark, str(tmp_path), "numbers", "id bigint")
    table = AppendTable(spark, f"{tmp_path}/table", "id bigint")
    start_table_stream(
        stream, materialize_batch, table, f"{tmp_path}/state"
    ).awaitTermination()
    assert table.read().count() == 3
    assert scratch_files and not any(
        files.exists(spark, path) for path in scratch_files
    )
