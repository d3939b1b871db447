"""Read and write sharded TFRecord files of Example messages, the usual input format for deep learning training.

Tasks write shards to hidden staging files with unique names. These are renamed only after all tasks have succeeded,
so a failed, retried or speculative task never leaves a partial shard. When there are far fewer shards than tasks,
consecutive parts of a shard are sorted, encoded and compressed in parallel, then concatenated by a single task.
"""

import gzip
import io
import shutil
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import batched, groupby
from typing import Any, BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, floor, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from prepmill.functions.columns import named
from prepmill.functions.draws import random_below, random_bits, share_below
from prepmill.kernels.checksums import Crc32c
from prepmill.kernels.example_messages import decode_examples, encode_examples
from prepmill.kernels.lists import (
    split_batches_by_rows,
    list_lengths,
    matrix_to_binary,
    numbers,
    lengths_to_offsets,
    run_start_mask,
    to_bytes,
)
from prepmill.operators.ordering import SortOrder, number_rows
from prepmill.operators.sizing import shuffle_partition_count
from prepmill.sources import files
from prepmill.sources.tables import local_table
from prepmill.workspace import freeing_shuffles

Expand = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

SHARDS_SETTING = "spark.prepmill.outputShards"

# TFRecord masks each CRC by rotating it and adding this constant.
_MASK_OFFSET = np.uint32(0xA282EAD8)
_CHUNK_BYTES = 16 << 20
_BATCH_ROWS = 10_000
_COMMIT_THREADS = 16
_TASK_WAVES = 4


def _mask_checksums(checksums: np.ndarray) -> pa.Array:
    return matrix_to_binary(
        ((checksums >> 15 | checksums << 17) + _MASK_OFFSET).astype("<u4")
    )


def _frame_records(messages: pa.Array, crc: Crc32c) -> tuple[np.ndarray, np.ndarray]:
    """Frame each message as (length, length CRC, message, message CRC) and return the bytes and record sizes."""
    sizes = pc.binary_length(messages).dictionary_encode()
    lengths = matrix_to_binary(numbers(sizes.dictionary).astype("<u8"))
    headers = pc.binary_join_element_wise(
        lengths, _mask_checksums(crc(lengths)), b""
    ).take(sizes.indices)
    return to_bytes(
        pc.binary_join_element_wise(
            headers, messages, _mask_checksums(crc(messages)), b""
        )
    )


def shard_paths(prefix: str, shards: int, compress: bool = True) -> list[str]:
    """Return the final path of each shard."""
    return [
        f"{prefix}-{shard:05d}-of-{shards:05d}.tfrecord{'.gz' if compress else ''}"
        for shard in range(shards)
    ]


def _existing_shards(spark: SparkSession, prefix: str) -> dict[str, int]:
    """Map each existing shard's file name to the total shard count encoded in that name."""
    shard_files = files.list_matching(spark, f"{prefix}-[0-9]*-of-[0-9]*.tfrecord*")
    return {
        file.name: int(file.name.rpartition("-of-")[2].partition(".")[0])
        for file in shard_files
    }


def default_shards(spark: SparkSession) -> int:
    """Return the default shard count. It comes from the session config so that it is machine-independent."""
    return int(spark.conf.get(SHARDS_SETTING, "8"))


def _staging_file_name() -> str:
    return f"_shard-{uuid.uuid4().hex}.incomplete"


def _shard_writer(staging_path: str, compress: bool, expand: Expand | None) -> Callable:
    """Build a `mapInArrow` function that writes rows sorted by shard to staging files and yields their metadata."""

    def encode_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray, int]]:
        crc = Crc32c()
        for batch in split_batches_by_rows(
            expand(batches) if expand else batches, _BATCH_ROWS
        ):
            data, sizes = _frame_records(
                encode_examples(batch.schema.names[1:], batch.columns[1:]), crc
            )
            shard_ids = numbers(batch[0])
            offsets = lengths_to_offsets(sizes)
            boundaries = np.flatnonzero(np.append(run_start_mask(shard_ids), True))
            for start, end in zip(boundaries, boundaries[1:]):
                yield int(shard_ids[start]), data[offsets[start] : offsets[end]], int(
                    end - start
                )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = files.get_arrow_file_system(staging_path)
        for shard_id, chunks in groupby(
            encode_chunks(batches), key=lambda chunk: chunk[0]
        ):
            name = _staging_file_name()
            partition_id = TaskContext.get().partitionId()
            num_records = 0
            with fs.open_output_stream(f"{base_path}/{name}") as raw:
                with (
                    gzip.GzipFile("", "wb", compresslevel=1, fileobj=raw, mtime=0)
                    if compress
                    else raw
                ) as stream:
                    for _, data, count in chunks:
                        stream.write(data.data)
                        num_records += count
            yield pa.record_batch(
                {
                    "shard": [shard_id],
                    "part": [partition_id],
                    "name": [name],
                    "records": [num_records],
                }
            )

    return write_partition


def _concat_parts(
    spark: SparkSession, staging: files.OwnedFolder, parts: Mapping[int, list[str]]
) -> dict[int, str]:
    """Return one file name per shard, merging its parts. Both TFRecords and gzip members can be concatenated."""
    staging_path = staging.path

    def concat_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = files.get_arrow_file_system(staging_path)
        for row in (row for batch in batches for row in batch.to_pylist()):
            name = _staging_file_name()
            with fs.open_output_stream(f"{base_path}/{name}") as shard_stream:
                for part in row["parts"]:
                    with fs.open_input_stream(f"{base_path}/{part}") as part_stream:
                        shutil.copyfileobj(part_stream, shard_stream, _CHUNK_BYTES)
            yield pa.record_batch({"shard": [row["shard"]], "name": [name]})

    shard_files = {shard_id: names[0] for shard_id, names in parts.items()}
    if multipart_shards := [
        (shard_id, names) for shard_id, names in parts.items() if len(names) > 1
    ]:
        parts_df = local_table(
            spark, multipart_shards, "shard int, parts array<string>"
        ).repartitionById(max(parts) + 1, "shard")
        shard_files |= dict(
            parts_df.mapInArrow(concat_files, "shard bigint, name string").collect()
        )
        with ThreadPoolExecutor(_COMMIT_THREADS) as pool:
            list(
                pool.map(
                    staging.remove_file,
                    (name for _, names in multipart_shards for name in names),
                )
            )
    return shard_files


def _partition_and_sort_shards(
    df: DataFrame, shards: int, sort_keys: list[str], progress: Column | None
) -> DataFrame:
    """Partition and sort consecutive shards, splitting them into ranges if most tasks would otherwise be idle."""
    num_partitions = shuffle_partition_count(df.sparkSession)
    parts_per_shard = num_partitions // shards
    if parts_per_shard > 1 and progress is None:
        range_keys = sort_keys or [xxhash64(*map(named, df.columns))]
        return df.repartitionByRange(
            num_partitions, "_shard", *range_keys
        ).sortWithinPartitions("_shard", *sort_keys)
    # With one shard per partition, `_shard` can be left out of the sort, which lets Spark use radix sort.
    sort_cols = (
        sort_keys if sort_keys and shards <= num_partitions else ["_shard", *sort_keys]
    )
    if parts_per_shard > 1:
        partition_id = col("_shard") % shards * parts_per_shard + floor(
            progress * parts_per_shard
        ).cast("int")
        return df.repartitionById(
            shards * parts_per_shard, partition_id
        ).sortWithinPartitions(sort_cols)
    return df.repartitionById(
        min(shards, num_partitions), "_shard"
    ).sortWithinPartitions(sort_cols)


def write_records(
    df: DataFrame,
    prefix: str,
    features: Sequence[Column | str],
    shards: int,
    shard: Column,
    order_by: SortOrder = (),
    compress: bool = True,
    resume: bool = False,
    progress: Callable[[Column], Column] | None = None,
    expand: Expand | None = None,
) -> int:
    """Write `features` to `shards` TFRecord files and return the number of records written.

    `shard` gives each row's shard ID, and each shard is sorted by `order_by` in ascending order. Existing shards raise
    an error unless `resume` is set, in which case only the missing ones are written. Resuming requires a `shard`
    expression that is deterministic across runs.

    `progress` maps a row's first sort key to its relative position in the shard, in [0, 1), which avoids the sampling
    pass of range partitioning. With `expand`, `features` are shuffled in a compact form and then expanded into the
    output features; `expand` must keep `_shard` as the first column. The shards are then written in waves, with only
    one wave's shuffle files on disk at a time, so `df` should be cheap to rescan.
    """
    spark = df.sparkSession
    output_dir, stem = files.qualify_path(spark, prefix).rsplit("/", 1)
    existing_names = _existing_shards(spark, prefix).keys()
    shard_names = shard_paths(stem, shards, compress)
    if existing_names - set(shard_names if resume else ()):
        raise FileExistsError(f"{prefix} has shards of an earlier run")
    missing_ids = [
        shard_id
        for shard_id, name in enumerate(shard_names)
        if name not in existing_names
    ]
    if not missing_ids:
        return 0
    sort_keys = [f"_order{i}" for i in range(len(order_by))]
    sharded_df = df.select("*", shard.cast("int"), *order_by).toDF(
        *df.columns, "_shard", *sort_keys
    )
    feature_cols = [
        named(feature) if isinstance(feature, str) else feature for feature in features
    ]
    staging = files.OwnedFolder(spark, output_dir, "_staging")
    staged_files = {}

    def stage_shards(shard_ids: Sequence[int]) -> int:
        pending_ids = sorted(set(shard_ids).intersection(missing_ids))
        pending_df = (
            sharded_df.where(col("_shard").isin(pending_ids))
            if len(pending_ids) < shards
            else sharded_df
        )
        pending_df = _partition_and_sort_shards(
            pending_df,
            len(shard_ids),
            sort_keys,
            progress and progress(col(sort_keys[0])),
        ).select("_shard", *feature_cols)
        writer = _shard_writer(staging.path, compress, expand)
        with freeing_shuffles(spark):
            part_files = sorted(
                pending_df.mapInArrow(
                    writer, "shard bigint, part bigint, name string, records bigint"
                ).collect()
            )
        parts = {
            shard_id: [row.name for row in group]
            for shard_id, group in groupby(part_files, lambda row: row.shard)
        }
        staged_files.update(_concat_parts(spark, staging, parts))
        return sum(row.records for row in part_files)

    try:
        num_records = sum(
            map(
                stage_shards,
                batched(range(shards), -(-shards // _TASK_WAVES) if expand else shards),
            )
        )

        def commit_shard(shard_id: int) -> None:
            if shard_id in staged_files:
                files.commit_staged(
                    spark,
                    f"{staging.path}/{staged_files[shard_id]}",
                    f"{output_dir}/{shard_names[shard_id]}",
                )
            else:
                files.write_bytes(
                    spark,
                    f"{output_dir}/{shard_names[shard_id]}",
                    gzip.compress(b"", mtime=0) if compress else b"",
                )

        # Commit in parallel because every rename is a copy on an object store.
        with ThreadPoolExecutor(_COMMIT_THREADS) as pool:
            list(pool.map(commit_shard, missing_ids))
    finally:
        staging.remove()
    return num_records


def write_shuffled(
    df: DataFrame,
    prefix: str,
    features: Sequence[Column | str],
    key_cols: Sequence[str],
    shards: int | None = None,
    seed: int = 0,
    **options: Any,
) -> int:
    """Call `write_records` with a random order that depends only on `seed` and each row's `key_cols` values.

    `shards` defaults to the shard count of an interrupted earlier run, if any, and otherwise to `default_shards`.
    """
    spark = df.sparkSession
    shards = (
        shards
        or max(_existing_shards(spark, prefix).values(), default=0)
        or default_shards(spark)
    )
    shard = random_below(shards, seed, "shard", *key_cols)
    sort_key = random_bits(seed, "record order", *key_cols)
    return write_records(
        df, prefix, features, shards, shard, [sort_key], progress=share_below, **options
    )


def write_balanced(
    df: DataFrame,
    prefix: str,
    features: Sequence[Column | str],
    shards: int,
    compress: bool = True,
) -> int:
    """Write TFRecord shards whose record counts differ by at most one."""
    numbered_df = number_rows(df, name="_record").rows
    return write_records(
        numbered_df,
        prefix,
        features,
        shards,
        col("_record") % shards,
        compress=compress,
    )


def serialize_example(features: Sequence[str], expand: Expand | None = None) -> Column:
    """Serialize each row's `features` as one Example, after applying the optional row-wise `expand` transform."""

    @arrow_udf("binary")
    def encode(rows: pa.Array) -> pa.Array:
        batches = (expand or iter)([pa.record_batch(rows.flatten(), list(features))])
        return pa.concat_arrays(
            [encode_examples(batch.column_names, batch.columns) for batch in batches]
        )

    return encode(struct(*map(named, features)))


def _read_messages(stream: BinaryIO, path: str, crc: Crc32c) -> Iterator[list[bytes]]:
    """Yield a file's messages in chunks, verifying checksums by reframing them and comparing with the input bytes."""
    buffer = b""
    while chunk := stream.read(_CHUNK_BYTES):
        buffer, offset, messages = buffer + chunk, 0, []
        while (
            end := offset + 16 + int.from_bytes(buffer[offset : offset + 8], "little")
        ) <= len(buffer):
            messages.append(buffer[offset + 12 : end - 4])
            offset = end
        is_valid = (
            not messages
            or _frame_records(pa.array(messages), crc)[0].tobytes() == buffer[:offset]
        )
        buffer = buffer[offset:]
        if not is_valid or (
            len(buffer) >= 12
            and _mask_checksums(crc(pa.array([buffer[:8]])))[0].as_py() != buffer[8:12]
        ):
            raise ValueError(f"corrupt record in {path}: checksum mismatch")
        if messages:
            yield messages
    if buffer:
        raise ValueError(f"corrupt record in {path}: the file ends inside it")


def _to_scalar_feature(
    name: str, lists: pa.Array, defaults: Mapping[str, Any]
) -> pa.Array:
    lengths = list_lengths(lists)
    if (lengths > 1).any() or (name not in defaults and not lengths.all()):
        raise ValueError(f"feature {name} needs exactly one value in every record")
    values = lists.flatten().take(
        pa.array(lengths_to_offsets(lengths)[:-1], mask=lengths == 0)
    )
    return values if defaults.get(name) is None else values.fill_null(defaults[name])


def read_records(
    spark: SparkSession,
    pattern: str,
    schema: str,
    defaults: Mapping[str, Any] | None = None,
    lengths: Mapping[str, int] | None = None,
) -> DataFrame:
    """Read the shards that match `pattern`, those named `.gz` through gzip, and fail on a corrupt record.

    An array column of `schema` is a variable-length feature, or a fixed-length one if `lengths` names it. Any other
    column is a single value, which may be absent only if `defaults` has one for it.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    value_types = {
        field.name: (
            field.type.value_type if pa.types.is_list(field.type) else field.type
        )
        for field in arrow_schema
    }

    def to_feature_column(field: pa.Field, lists: pa.Array) -> pa.Array:
        if (
            field.name in (lengths or {})
            and (list_lengths(lists) != lengths[field.name]).any()
        ):
            raise ValueError(
                f"feature {field.name} needs {lengths[field.name]} values in every record"
            )
        return (
            lists
            if pa.types.is_list(field.type)
            else _to_scalar_feature(field.name, lists, defaults or {})
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        crc = Crc32c()
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            fs, fs_path = files.get_arrow_file_system(path)
            with io.BufferedReader(fs.open_input_stream(fs_path)) as stream:
                for messages in _read_messages(stream, path, crc):
                    yield pa.record_batch(
                        list(
                            map(
                                to_feature_column,
                                arrow_schema,
                                decode_examples(messages, value_types),
                            )
                        ),
                        arrow_schema.names,
                    )

    return (
        spark.read.format("binaryFile")
        .load(pattern)
        .select("path")
        .mapInArrow(read_partition, spark_schema)
    )
