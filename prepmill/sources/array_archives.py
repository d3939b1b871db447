"""Read folders of NumPy archives as DataFrames. Arrays are streamed, so they need not fit in memory."""

import math
import zipfile
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from prepmill.kernels.lists import matrix_to_lists
from prepmill.sources import files

_PASS_BYTES = 128 << 20


def _open_array(stream: BinaryIO, batch_rows: int) -> tuple[int, Iterator[np.ndarray]]:
    """Return the row count of the array in a `.npy` stream and an iterator over batches of its rows."""
    is_v1 = np.lib.format.read_magic(stream) == (1, 0)
    read_header = (
        np.lib.format.read_array_header_1_0
        if is_v1
        else np.lib.format.read_array_header_2_0
    )
    (length, *row_shape), is_column_major, dtype = read_header(stream)
    if dtype.hasobject:
        raise ValueError("arrays of pickled objects are not read")

    width = math.prod(row_shape)
    itemsize = dtype.itemsize
    data_offset = stream.tell()

    def read_column_chunk(column: int, start: int, n_rows: int) -> bytes:
        stream.seek(data_offset + (column * length + start) * itemsize)
        return stream.read(n_rows * itemsize)

    def read_block(start: int, n_rows: int) -> np.ndarray:
        if is_column_major:
            data = b"".join(
                read_column_chunk(column, start, n_rows) for column in range(width)
            )
        else:
            data = stream.read(n_rows * width * itemsize)
        values = np.frombuffer(data, dtype).astype(dtype.newbyteorder("="), copy=False)
        return values.reshape(n_rows, *row_shape, order="CF"[is_column_major])

    # Reading rows from a column-major array takes a pass over the whole stream, so read many batches per pass.
    block_rows = batch_rows * (
        1 + _PASS_BYTES // max(batch_rows * width * itemsize, 1)
        if is_column_major
        else 1
    )
    blocks = (
        read_block(start, min(block_rows, length - start))
        for start in range(0, length, block_rows)
    )
    return length, (
        block[i : i + batch_rows]
        for block in blocks
        for i in range(0, len(block), batch_rows)
    )


def read_array_archives(
    spark: SparkSession,
    folder: str,
    schema: str,
    array_by_column: Mapping[str, str] | None = None,
    batch_rows: int = 10_000,
) -> DataFrame:
    """Read `.npz` (or single-array `.npy`) files, with one row per index along the arrays' first axis.

    `array_by_column` maps columns of `schema` to array names; an unmapped column uses the array of the same name.
    Remaining axes are flattened into a list. Archives with mismatched array lengths or pickled objects are rejected.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    array_names = [
        (array_by_column or {}).get(name, name) for name in arrow_schema.names
    ]

    def read_file(path: str, file: BinaryIO) -> Iterator[pa.RecordBatch]:
        archive = zipfile.ZipFile(file) if path.endswith(".npz") else None
        members = (
            [archive.open(f"{name}.npy") for name in array_names] if archive else [file]
        )
        lengths, readers = zip(*(_open_array(member, batch_rows) for member in members))
        if len(set(lengths)) > 1:
            raise ValueError(f"the arrays of {path} differ in length")
        for chunks in zip(*readers):
            columns = [
                matrix_to_lists(chunk) if chunk.ndim > 1 else pa.array(chunk)
                for chunk in chunks
            ]
            yield pa.record_batch(columns, arrow_schema.names).cast(arrow_schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            fs, fs_path = files.get_arrow_file_system(path)
            with fs.open_input_file(fs_path) as file:
                yield from read_file(path, file)

    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.np[yz]")
        .load(folder)
    )
    return archives.select("path").mapInArrow(read_partition, spark_schema)
