"""Read binary files of fixed-length records, split by byte range so that a large file is read in parallel."""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from prepmill.kernels.lists import matrix_to_binary
from prepmill.sources import files
from prepmill.sources.tables import local_table

# Magic numbers and header sizes of IDX image and label files.
_IDX_IMAGES, _IDX_IMAGE_HEADER = 2051, 16
_IDX_LABELS, _IDX_LABEL_HEADER = 2049, 8
_FIRST_BYTE_AS_LABEL = "int(conv(hex(substring(record, 1, 1)), 16, 10)) AS label"


def _record_counts(
    spark: SparkSession, pattern: str, record_bytes: int, header_bytes: int
) -> dict[str, int]:
    matched_files = files.list_matching(spark, pattern)
    if not matched_files:
        raise FileNotFoundError(pattern)
    for path, size in matched_files:
        if size < header_bytes or (size - header_bytes) % record_bytes:
            raise ValueError(f"{path} ends in a partial record")
    return {path: (size - header_bytes) // record_bytes for path, size in matched_files}


def read_fixed_records(
    spark: SparkSession,
    pattern: str,
    record_bytes: int,
    header_bytes: int = 0,
    magic: bytes = b"",
    split_bytes: int = 32 << 20,
) -> DataFrame:
    """Read fixed-length records as (`record_no`, `record`), numbered from 0 across the files in path order.

    A file with a partial record fails immediately. A file whose header does not start with `magic` fails when read.
    """
    counts = _record_counts(spark, pattern, record_bytes, header_bytes)
    records_per_split = max(split_bytes // record_bytes, 1)
    *record_offsets, total_records = accumulate(counts.values(), initial=0)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start, count, record_no in (
            split.values() for batch in batches for split in batch.to_pylist()
        ):
            fs, fs_path = files.get_arrow_file_system(path)
            with fs.open_input_file(fs_path) as file:
                if file.read(len(magic)) != magic:
                    raise ValueError(f"{path} has the wrong magic number")
                data = file.read_at(
                    count * record_bytes, header_bytes + start * record_bytes
                )
            records = matrix_to_binary(
                np.frombuffer(data, np.uint8).reshape(count, record_bytes)
            )
            yield pa.record_batch(
                {
                    "record_no": np.arange(record_no, record_no + count),
                    "record": records,
                }
            )

    files_df = local_table(
        spark,
        zip(counts, counts.values(), record_offsets),
        "path string, records bigint, first bigint",
    )
    starts = files_df.selectExpr(
        "*",
        f"explode(sequence(0L, greatest(records - 1, 0), {records_per_split})) AS start",
    )
    splits = starts.selectExpr(
        "path",
        "start",
        f"least({records_per_split}, records - start) AS count",
        "first + start AS record_no",
    )
    n_partitions = max(
        total_records // records_per_split,
        min(len(counts), spark.sparkContext.defaultParallelism),
    )
    return splits.repartition(n_partitions).mapInArrow(
        read_partition, "record_no bigint, record binary"
    )


def read_labelled_images(
    spark: SparkSession,
    pattern: str,
    pixel_bytes: int,
    header_bytes: int = 0,
    magic: bytes = b"",
) -> DataFrame:
    """Read records of one label byte followed by pixel data as (`record_no`, `label`, `pixels`)."""
    records = read_fixed_records(spark, pattern, 1 + pixel_bytes, header_bytes, magic)
    return records.selectExpr(
        "record_no", _FIRST_BYTE_AS_LABEL, "substring(record, 2) AS pixels"
    )


def read_idx_images(
    spark: SparkSession,
    image_pattern: str,
    label_pattern: str,
    height: int = 28,
    width: int = 28,
) -> DataFrame:
    """Read IDX image and label files and join them by position into (`record_no`, `label`, `pixels`)."""
    image_layout = (image_pattern, height * width, _IDX_IMAGE_HEADER)
    label_layout = (label_pattern, 1, _IDX_LABEL_HEADER)
    if sum(_record_counts(spark, *image_layout).values()) != sum(
        _record_counts(spark, *label_layout).values()
    ):
        raise ValueError("the numbers of images and labels differ")
    images_df = read_fixed_records(spark, *image_layout, _IDX_IMAGES.to_bytes(4)).toDF(
        "record_no", "pixels"
    )
    labels_df = read_fixed_records(spark, *label_layout, _IDX_LABELS.to_bytes(4))
    return labels_df.selectExpr("record_no", _FIRST_BYTE_AS_LABEL).join(
        images_df, "record_no"
    )
