"""Tests for text, JSON and XML sources and feature job output files. Malformed inputs are synthetic."""

import base64
import json
import math
import re
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow as pa
import pytest
from prepmill.plans.features.census import build_census_features
from prepmill.plans.features.comments import build_comment_features
from prepmill.plans.ingest import uploads
from prepmill.plans.runs.logs import metric_log_upload, upload_evaluations
from prepmill.sources import results
from prepmill.sources.labelled_text import (
    TASK_LAYOUTS,
    parse_labelled_lines,
    read_labelled_folders,
)
from prepmill.sources.records import read_records
from prepmill.sources.tables import local_table, read_table, read_uploads
from tests.plain import is_integer, parse_strict_json
from tests.support import assert_same_rows, group_by_key, records


def _lines(spark, *texts: str):
    return local_table(
        spark,
        [(i, "file", text) for i, text in enumerate(texts)],
        "line_id bigint, path string, line string",
    )


def test_json_records(spark, data):
    expected = []
    for row in data.uploads("records"):
        value = parse_strict_json(row.line)
        objects = value if isinstance(value, list) else [value]
        for index, record in enumerate(
            objects if all(isinstance(entry, dict) for entry in objects) else []
        ):
            bit_widths = {"id": 64, "lotarea": 32, "yearbuilt": 32, "saleprice": 32}
            key, area, year, price = (
                record[name] if is_integer(record.get(name), bits) else None
                for name, bits in bit_widths.items()
            )
            neighborhood = (
                record["neighborhood"]
                if isinstance(record.get("neighborhood"), str)
                else "None"
            )
            expected.append(
                (
                    row.line_id,
                    index,
                    key,
                    neighborhood,
                    area,
                    year,
                    None if price is None else float(price),
                )
            )
    assert_same_rows(uploads.json_records_prepare(spark, data.path), expected)


def _xml_value(child: minidom.Element, tag: str) -> str:
    value = ""
    for element in [child] * (child.tagName == tag) + child.getElementsByTagName(tag):
        text = ""
        for node in element.childNodes:
            if node.nodeType == node.ELEMENT_NODE:
                break
            text += node.data
        attributes = [
            attr + "|"
            for name, attr in element.attributes.items()
            if not name.startswith("xmlns")
        ]
        value += text + "," if text.strip() else "".join(attributes)
    return value[:-1]


def test_xml_records(spark, data):
    expected = []
    for row in data.uploads("feeds"):
        try:
            nodes = minidom.parseString(row.line).documentElement.childNodes
        except ExpatError:
            continue
        for index, child in enumerate(
            node for node in nodes if node.nodeType == node.ELEMENT_NODE
        ):
            for tag in ("town", "price", "room", "geo"):
                value = _xml_value(child, tag)
                numeric_match = re.fullmatch(r"\s*[+-]?\d+(\.\d+(e\d+)?)?\s*", value)
                value_type = (
                    "string"
                    if not numeric_match
                    else "float" if numeric_match[1] else "int"
                )
                expected.append(
                    (
                        row.line_id,
                        index,
                        tag,
                        value,
                        value_type,
                        numeric_match and float(value),
                    )
                )
    assert_same_rows(uploads.xml_records(spark, data.path), expected)


def test_extracts_metrics_from_evaluation_results(spark, data):
    expected = []
    for row in data.uploads("evals"):
        parsed = parse_strict_json(row.line)
        if isinstance(parsed, dict) and is_integer(
            step := parsed.pop("global_step", None)
        ):
            expected += [
                (row.line_id, name, row.path, float(value), step)
                for name, value in parsed.items()
                if isinstance(value, (int, float))
            ]
    assert_same_rows(metric_log_upload(spark, data.path), expected)


def test_appends_metrics_and_reports_skipped_entries(spark, tmp_path):
    lines_df = _lines(spark, '{"global_step": 1, "loss": 2, "note": "x"}', "{cut")
    upload_evaluations(lines_df, f"{tmp_path}/first", f"{tmp_path}/table")
    assert (
        upload_evaluations(lines_df, f"{tmp_path}/second", f"{tmp_path}/table").count()
        == 2
    )
    assert {
        (row.line_id, row.name)
        for row in spark.read.json(f"{tmp_path}/first/skipped").collect()
    } == {(0, "note"), (1, None)}
    assert spark.read.json(f"{tmp_path}/first/log").columns == [
        "extras",
        "global_step",
        "name",
        "timestamp",
        "unit",
        "value",
    ]


def test_builds_census_features_and_reuses_cleaned_files(spark, data, tmp_path):
    expected, rejected_count = [], 0
    for row in (row for row in data.uploads("census") if "," in row.line):
        cols = row.line.strip().replace(", ", ",").removesuffix(".").split(",")
        if len(cols) != 15 or not all(
            re.fullmatch("(-?[0-9]{1,9})?", cols[i]) for i in (0, 2, 4, 10, 11, 12)
        ):
            rejected_count += 1
            continue
        age, years, gain, loss, hours = (int(cols[i] or 0) for i in (0, 4, 10, 11, 12))
        split = "test" if row.path.endswith(".test") else "train"
        bucket = sum(boundary <= age for boundary in (18, *range(25, 70, 5)))
        expected.append(
            (
                row.line_id,
                split,
                age,
                cols[1],
                cols[3],
                years,
                *cols[5:8],
                gain,
                loss,
                hours,
                cols[14] == ">50K",
                bucket,
            )
        )
    lines_df = read_uploads(spark, data.path, "census")
    rows = records(build_census_features(lines_df, str(tmp_path)))
    assert_same_rows([list(row.values())[:-3] for row in rows], expected)
    assert spark.read.json(f"{tmp_path}/build-00000/rejected").count() == rejected_count
    pair_buckets = [
        {row.pair_bucket for row in group}
        for group in group_by_key(
            rows, lambda row: (row.education, row.occupation)
        ).values()
    ]
    assert all(
        len(buckets) == 1 and 0 <= min(buckets) < 1000 for buckets in pair_buckets
    )
    # The number of occupied buckets should match that of a uniform hash over the same number of distinct inputs.
    assert len(set.union(*pair_buckets)) == pytest.approx(
        1000 * (1 - 0.999 ** len(pair_buckets)), rel=0.07
    )
    assert build_census_features(lines_df.limit(0), str(tmp_path)).count() == len(rows)


def test_encodes_replies_with_skewed_parent_key_at_any_size(
    spark, tmp_path, either_size
):
    rows = [
        ("hot", "train", "t3_x", "a\nb a"),
        *((f"r{i}", "train", "t1_hot", None) for i in range(30)),
        ("p", "predict", "t1_hot", "c"),
    ]
    comments_df = local_table(
        spark, rows, "comment_id string, split string, parent_id string, body string"
    ).selectExpr(
        "*",
        "1D AS score",
        "false AS score_hidden",
        "0L AS created_utc",
        "'f' AS forum",
        "string(NULL) AS author",
    )
    examples_df = build_comment_features(
        comments_df, str(tmp_path), min_count=2, shards=1
    )
    expected = [("hot", [0, -1, 0], []), *((f"r{i}", [], [0, 1, 0]) for i in range(30))]
    assert_same_rows(
        examples_df.select("comment_id", "body_ids", "parent_body_ids"), expected
    )
    predict_df = read_records(
        spark,
        f"{tmp_path}/predict-*",
        "body string, parent_body string, score array<float>",
    )
    assert_same_rows(predict_df, [("c", "", [])])


def test_schema_catalog(spark, data, tmp_path):
    rows = records(uploads.schema_catalog_append(spark, data.path))
    assert len(rows) == 81 + 5 + 9 + 4
    assert {
        "dataset": "movies",
        "position": 3,
        "column_name": "embedding",
        "data_type": "array<float>",
    } in rows
    (tmp_path / "file").write_text("")
    with pytest.raises(OSError, match="catalog at .* cannot be written"):
        results.register_schema(f"{tmp_path}/file/catalog", "numbers", spark.range(1))


def test_previews_csv_with_unknown_schema(spark, tmp_path):
    (tmp_path / "result.csv").write_text("id,a.b,c.d\n3,x,1.5\n1,,\n2,y,2.5\n")
    first, second = results.preview(
        spark, str(tmp_path), "csv", ["id"], rows=2
    ).collect()
    assert (first.a_b, math.isnan(first.c_d)) == ("null", True)
    assert json.loads(second.json) == {"id": 2, "a_b": "y", "c_d": 2.5}


@pytest.mark.parametrize(
    ("task", "texts", "expected"),
    [
        ("cola", ["src\t1\t*\tIt runs.", "short"], [("It runs.", None, 1)]),
        (
            "qnli",
            ["header", "0\tWho?\tShe.\tx\tnot_entailment", "1\ta\tb\tmaybe"],
            [("Who?", "She.", 1)],
        ),
        ("sst-2-test", ["header", "0\tFine."], [("Fine.", None, 0)]),
        ("sts-b", ["header", "\t" * 7 + "a\tb\t3.5"], [("a", "b", 3.5)]),
        (
            "xnli-dev",
            ["header", "zh\tneutral\t\t\t\t\ta\tb", "en\tneutral\t\t\t\t\tc\td"],
            [("a", "b", 2)],
        ),
        ("five-stars", ['"5","So, ""good"""'], [('So, "good"', None, 4)]),
    ],
)
def test_task_layouts(spark, task, texts, expected):
    parsed_df = parse_labelled_lines(_lines(spark, *texts), TASK_LAYOUTS[task])
    assert_same_rows(
        parsed_df.where("error IS NULL").select("text_a", "text_b", "label_id"),
        expected,
    )


def test_derives_labels_from_folder_names(spark, tmp_path):
    for label in ("neg", "pos"):
        (tmp_path / label).mkdir()
        (tmp_path / label / "1.txt").write_text(f"so<br />{label}")
    assert_same_rows(
        read_labelled_folders(spark, str(tmp_path)).select("text_a", "label_id"),
        [("so neg", 0), ("so pos", 1)],
    )
