"""Streaming jobs that apply batch operators to each micro-batch, keeping batch and streaming logic consistent.

Each job stores its table and checkpoint in one output directory and resumes when restarted with that directory.
"""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from prepmill.operators.features.ads import ENCODED_LINE_SCHEMA, encode_unlabelled_lines
from prepmill.operators.metrics.runs import (
    RUN_STATUS_SCHEMA,
    merge_statuses,
    run_statuses,
)
from prepmill.operators.models.requests import RESPONSE_SCHEMA, RequestRouter
from prepmill.operators.vocabulary import Vocabularies
from prepmill.streaming.tables import AppendTable, UpsertTable, start_table_stream


class RunningJob(NamedTuple):
    """A started streaming query and its output table."""

    query: StreamingQuery
    table: AppendTable

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return the output table."""
        self.query.awaitTermination()
        return self.table.read()


def _deduplicate_stream(stream_df: DataFrame, key_col: str) -> DataFrame:
    """Keep the first row per key. Deduplicate map-side first so that a burst of retries cannot overload one reducer."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.take(pc.index_in(batch[key_col].unique(), batch[key_col]))
            for batch in batches
        )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key_col]
    )


def serve_requests(
    requests_df: DataFrame,
    router: RequestRouter,
    output: str,
    interval: str | None = None,
    schema: str = RESPONSE_SCHEMA,
) -> RunningJob:
    """Append one response per request. Pass `schema` if the router's `after` steps change the response schema.

    Retries can arrive arbitrarily late, so the state store retains every request ID. Use RocksDB on a cluster.
    """
    table = AppendTable(requests_df.sparkSession, f"{output}/responses", schema)
    deduplicated_df = _deduplicate_stream(requests_df, "request_id")
    return RunningJob(
        start_table_stream(
            deduplicated_df, router.answer, table, f"{output}/checkpoint", interval
        ),
        table,
    )


def encode_ad_lines(
    lines_df: DataFrame,
    vocabularies_path: str,
    output: str,
    delimiter: str = "\t",
    interval: str | None = None,
) -> RunningJob:
    """Encode unlabelled ad lines with the vocabularies saved during training and append them to the output table."""
    spark = lines_df.sparkSession
    vocabularies = Vocabularies.load(spark, vocabularies_path)
    table = AppendTable(spark, f"{output}/encoded", ENCODED_LINE_SCHEMA)

    def encode_batch(batch_df: DataFrame) -> DataFrame:
        return encode_unlabelled_lines(batch_df, vocabularies, delimiter)

    return RunningJob(
        start_table_stream(
            lines_df, encode_batch, table, f"{output}/checkpoint", interval
        ),
        table,
    )


def track_runs(
    log: DataFrame,
    output: str,
    metric: str = "accuracy",
    threshold: float = 0.8,
    interval: str | None = None,
) -> RunningJob:
    """Upsert the current status of each training run. The table holds all state, so no state store is needed."""
    table = UpsertTable(
        log.sparkSession,
        f"{output}/status",
        RUN_STATUS_SCHEMA,
        ["run_id"],
        merge_statuses,
    )

    def summarize_batch(batch_df: DataFrame) -> DataFrame:
        return run_statuses(batch_df, metric, threshold)

    return RunningJob(
        start_table_stream(
            log, summarize_batch, table, f"{output}/checkpoint", interval
        ),
        table,
    )
