"""Tests for TFRecord format compliance and the other binary sources. Corrupt files are synthetic."""

import gzip
import struct

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import arrow_udf, col, lit

from prepmill.functions.draws import random_below, random_bits
from prepmill.sources.array_archives import read_array_archives
from prepmill.sources.fixed_records import read_fixed_records, read_idx_images
from prepmill.sources.records import (
    read_records,
    write_balanced,
    write_records,
    write_shuffled,
)
from tests.support import assert_same_rows


def _bitwise_crc(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ 0x82F63B78 * (crc & 1)
    return crc ^ 0xFFFFFFFF


def _masked_crc(data: bytes) -> bytes:
    crc = _bitwise_crc(data)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)


def _build_example_class():
    """Build the Example message class from protobuf descriptors."""
    pytest.importorskip("google.protobuf")
    from google.protobuf import descriptor_pb2, message_factory

    proto = descriptor_pb2.FieldDescriptorProto
    file = descriptor_pb2.FileDescriptorProto(name="e.proto", syntax="proto3")
    for name, field_type in (
        ("Bytes", proto.TYPE_BYTES),
        ("Floats", proto.TYPE_FLOAT),
        ("Ints", proto.TYPE_INT64),
    ):
        file.message_type.add(name=name).field.add(
            name="value", number=1, type=field_type, label=proto.LABEL_REPEATED
        )
    feature = file.message_type.add(name="Feature")
    entry = file.message_type.add(name="Entry")
    for number, name in enumerate(("Bytes", "Floats", "Ints"), 1):
        feature.field.add(name=name.lower(), number=number, type_name=name)
    entry.field.add(name="key", number=1, type=proto.TYPE_STRING)
    entry.field.add(name="value", number=2, type_name="Feature")
    file.message_type.add(name="Features").field.add(
        name="feature", number=1, type_name="Entry", label=proto.LABEL_REPEATED
    )
    file.message_type.add(name="Example").field.add(
        name="features", number=1, type_name="Features"
    )
    return message_factory.GetMessages([file])["Example"]


def test_shards_conform_to_tfrecord_format(spark, tmp_path):
    df = spark.range(21).selectExpr(
        "int(id) - 1 AS id",
        "array(0.5F) AS f",
        "if(id = 0, NULL, repeat('é', 99)) AS s",
    )
    assert write_balanced(df.repartition(5), str(tmp_path / "t"), df.columns, 4) == 21
    example_cls = _build_example_class()
    shard_sizes = []
    decoded = {}
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        f"t-0000{n}-of-00004.tfrecord.gz" for n in range(4)
    ]
    for path in tmp_path.iterdir():
        data, count_before = gzip.decompress(path.read_bytes()), len(decoded)
        while data:
            end = 12 + struct.unpack("<Q", data[:8])[0]
            assert (data[8:12], data[end : end + 4]) == (
                _masked_crc(data[:8]),
                _masked_crc(data[12:end]),
            )
            features = {
                entry.key: entry.value
                for entry in example_cls.FromString(data[12:end]).features.feature
            }
            decoded[features["id"].ints.value[0]], data = features, data[end + 4 :]
        shard_sizes.append(len(decoded) - count_before)
    assert sorted(shard_sizes) == [5, 5, 5, 6]
    assert "s" not in decoded[-1]
    assert (decoded[3]["f"].floats.value, decoded[3]["s"].bytes.value) == (
        [0.5],
        ["é".encode() * 99],
    )


@pytest.mark.parametrize(
    "damage",
    [
        lambda b: b[:-1],
        lambda b: b[:20] + b"?" + b[21:],
        lambda b: b[:6] + b"?" + b[7:],
    ],
)
def test_read_raises_on_corrupt_record(spark, tmp_path, damage):
    write_records(
        spark.range(3), str(tmp_path / "t"), ["id"], 1, lit(0), compress=False
    )
    (path,) = tmp_path.iterdir()
    path.write_bytes(damage(path.read_bytes()))
    with pytest.raises(Exception, match="corrupt record"):
        read_records(spark, str(path), "id bigint").collect()


@pytest.mark.parametrize(
    ("schema", "options", "message"),
    [
        ("other bigint", {}, "exactly one value"),
        ("id float", {}, "declared type"),
        ("id array<int>", {"lengths": {"id": 2}}, "2 values"),
    ],
)
def test_read_raises_on_schema_mismatch(spark, tmp_path, schema, options, message):
    write_records(spark.range(3), str(tmp_path / "t"), ["id"], 1, lit(0))
    with pytest.raises(Exception, match=message):
        read_records(spark, f"{tmp_path}/t-*", schema, **options).collect()


def test_resume_writes_only_missing_shards(spark, tmp_path):
    folder = tmp_path / "with space"
    args = (spark.range(6), str(folder / "t"), ["id"], ["id"], 12)
    write_shuffled(*args)
    with pytest.raises(FileExistsError):
        write_shuffled(*args)
    assert write_shuffled(*args, resume=True) == 0
    max(folder.glob("t-*"), key=lambda path: path.stat().st_size).unlink()
    assert 0 < write_shuffled(*args[:-1], resume=True) < 6
    assert len(list(folder.glob("t-*"))) == 12
    assert_same_rows(read_records(spark, f"{folder}/t-*", "id bigint"), spark.range(6))


def test_failed_write_commits_no_shards(spark, tmp_path):
    df = spark.range(8).selectExpr("id", "array(nullif(id, 5)) AS holes")
    with pytest.raises(Exception, match="null inside a list"):
        write_records(df, str(tmp_path / "t"), ["holes"], 4, col("id") % 4)
    assert not list(tmp_path.glob("t-*"))


def test_task_retry_does_not_duplicate_records(spark, tmp_path, setting):
    @arrow_udf("bigint")
    def fail_once(ids: pa.Array) -> pa.Array:
        if TaskContext.get().attemptNumber() == 0 and ids[0].as_py() > 15_000:
            raise OSError("made to fail")
        return ids

    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    write_records(
        spark.range(20_000),
        str(tmp_path / "t"),
        [fail_once("id").alias("id")],
        2,
        col("id") % 2,
        ["id"],
    )
    assert_same_rows(
        read_records(spark, f"{tmp_path}/*", "id bigint"), spark.range(20_000)
    )


def test_fixed_records_are_numbered_across_files_and_splits(spark, tmp_path):
    for name, body in {"a": b"001122", "b": b"", "c": b"3344"}.items():
        (tmp_path / name).write_bytes(b"OK!" + body)
    result = read_fixed_records(
        spark, f"{tmp_path}/*", 2, header_bytes=3, magic=b"OK", split_bytes=4
    )
    assert_same_rows(result, [(i, b"%d%d" % (i, i)) for i in range(5)])
    with pytest.raises(Exception, match="wrong magic number"):
        read_fixed_records(spark, f"{tmp_path}/b", 2, 3, b"NO").collect()
    with pytest.raises(ValueError, match="partial record"):
        read_fixed_records(spark, f"{tmp_path}/*", 2)


def test_joins_idx_images_with_labels(spark, tmp_path):
    (tmp_path / "images").write_bytes(struct.pack(">4I", 2051, 2, 1, 2) + b"abcd")
    (tmp_path / "labels").write_bytes(struct.pack(">2I", 2049, 2) + bytes([7, 200]))
    paths = str(tmp_path / "images"), str(tmp_path / "labels")
    assert_same_rows(
        read_idx_images(spark, *paths, 1, 2), [(0, 7, b"ab"), (1, 200, b"cd")]
    )
    with pytest.raises(ValueError, match="differ"):
        read_idx_images(spark, *paths, 1, 1)


@pytest.mark.parametrize("save", [np.savez, np.savez_compressed])
def test_reads_column_major_arrays_in_multiple_passes(
    spark, tmp_path, monkeypatch, save
):
    monkeypatch.setattr("prepmill.sources.array_archives._PASS_BYTES", 100)
    values = np.arange(23 * 6, dtype=">i4").reshape(23, 2, 3)
    save(tmp_path / "a.npz", key=np.arange(23), x=np.asfortranarray(values))
    result = read_array_archives(
        spark, str(tmp_path), "key int, x array<int>", batch_rows=4
    )
    assert_same_rows(result, list(enumerate(values.reshape(23, 6).tolist())))


def test_array_archives(spark, tmp_path):
    np.savez(
        tmp_path / "a.npz",
        key=[1, 2],
        x=np.array([[[np.nan, 1]], [[2, 3]]], np.float32),
    )
    np.savez_compressed(tmp_path / "b.npz", key=[3], x=np.zeros((1, 2), np.float32))
    args = (spark, str(tmp_path), "key int, values array<float>", {"values": "x"})
    assert_same_rows(
        read_array_archives(*args), [(1, [np.nan, 1]), (2, [2, 3]), (3, [0, 0])]
    )
    np.savez(tmp_path / "c.npz", key=[4, 5], x=np.zeros((1, 2), np.float32))
    with pytest.raises(Exception, match="differ in length"):
        read_array_archives(*args).collect()


def test_multipart_shuffled_write_scans_input_once_and_preserves_shuffle_order(
    spark, tmp_path, setting
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    setting("spark.sql.shuffle.partitions", "12")
    write_shuffled(
        spark.range(1000).mapInArrow(count_rows, "id bigint"),
        f"{tmp_path}/part",
        ["id"],
        ["id"],
        2,
    )
    assert rows_read.value == 1000
    shards = (
        read_records(spark, str(path), "id bigint")
        for path in sorted(tmp_path.glob("part-*"))
    )
    written_rows = [row for shard in shards for row in shard.collect()]
    sort_keys = random_below(2, 0, "shard", "id"), random_bits(0, "record order", "id")
    assert written_rows == spark.range(1000).orderBy(*sort_keys).collect()
