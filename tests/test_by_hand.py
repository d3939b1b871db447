"""Query tests on small synthetic inputs with hand-computed expected results."""

import math
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from prepmill.plans.ingest.uploads import detect_delimiter
from prepmill.plans.runs.logs import run_throughput
from prepmill.plans.serving.predicting import auc_metrics
from prepmill.plans.tables.profiling import column_quality_checks
from prepmill.plans.text.translation import length_bucket_batches
from prepmill.plans.vision.detection import region_proposals
from tests.support import assert_same_rows


@pytest.fixture
def only(data, tmp_path):
    """Return a factory for a data directory in which the named tables contain only the given rows."""
    return lambda **tables: data.extended(tmp_path, tables, keep=False).path


def test_run_throughput(spark, only):
    def to_ts(seconds: float) -> datetime:
        return datetime(2030, 1, 1) + timedelta(seconds=seconds)

    steps = [
        (0, 5, 8),
        (1, 10, 8),
        (3.5, 20, 4),
        (3.5, 20, 8),
        (3.5, 25, 2),
        (4, 30, math.nan),
        (6, 15, 10),
    ]
    log = [
        {
            "run_id": "r",
            "name": "train_step",
            "extras": [],
            "logged_at": to_ts(sec),
            "global_step": step,
            "value": size,
        }
        for sec, step, size in reversed(steps)
    ]
    expected = [
        ("r", to_ts(3.5), 20, 32.0, 32.0),
        ("r", to_ts(3.5), 25, None, 12.0),
        ("r", to_ts(6), 15, -40.0, 10.0),
    ]
    assert_same_rows(run_throughput(spark, only(run_log=log)), expected)


def test_auc_metrics(spark, data, only):
    model = data.model("air_linear") | {
        "features": ["yearbuilt"],
        "bias": [0, 0],
        "weights": [[0], [1]],
    }
    examples = [(4, "Y"), (3, "Y"), (3, "N"), (2, "Y"), (1, "N"), (None, "Y"), (9, "?")]
    dwellings = [
        {"id": n, "yearbuilt": year, "centralair": label}
        for n, (year, label) in enumerate(examples)
    ]
    # ROC AUC: of six positive-negative pairs, four are ranked correctly and one is tied.
    # PR AUC: over each third of recall, precision goes from 1 to 1, 1 to 2/3 and 2/3 to 3/4.
    expected = (3, 2, 4.5 / 6, (1 + 5 / 6 + 17 / 24) / 3)
    assert_same_rows(
        auc_metrics(spark, only(model_store=[model], dwellings=dwellings)), [expected]
    )


def test_column_quality_checks_at_thresholds(spark, tmp_path):
    columns = {
        "id": range(20),
        "lopsided": [7] * 19 + [1],
        "gappy": [None] * 8 + [1] * 6 + [2] * 4 + [3] * 2,
        "words": [""] * 6 + [None] + ["a"] * 13,
    }
    pq.write_table(pa.table(columns), tmp_path / "dwellings.parquet")
    expected = [
        ("id", 0, False, False, False, False, 1.0, 1.0, True),
        ("lopsided", 0, False, False, True, True, 19.0, 0.1, True),
        ("gappy", 8, True, True, False, False, 1.5, 0.15, False),
        ("words", 7, False, False, False, False, None, None, False),
    ]
    assert_same_rows(column_quality_checks(spark, str(tmp_path)), expected)


def test_detect_delimiter(spark, only):
    cases = {
        "quoted": (['a;"b,c;d"', "e;'f,\\';'"], ";"),
        "both fit": (["a|b,c", "d,e|f"], ","),
        "uneven": (["a,b\tc", "d,e,f\tg"], "\t"),
        "never closed": (['a"^b', "c^d"], "^"),
        "blank line": (["a,b", ""], ""),
    }
    lines = [
        (path, line) for path, (file_lines, _) in cases.items() for line in file_lines
    ]
    rows = [
        {"line_id": n, "folder": "exports", "path": path, "line": line}
        for n, (path, line) in enumerate(lines)
    ]
    expected = [(path, 2, delimiter) for path, (_, delimiter) in cases.items()]
    assert_same_rows(detect_delimiter(spark, only(upload_lines=rows)), expected)


def test_length_bucket_batches(spark, only):
    word_counts = [(2, 6), (7, 1), (0, 3), (256, 1), *[(254, 1)] * 7, (1, 255)]
    rows = [
        {
            "line_id": 100 * side_idx + n,
            "corpus": "c",
            "split": "train",
            "side": side,
            "line": "w " * pair[side_idx],
        }
        for n, pair in enumerate(word_counts)
        for side_idx, side in enumerate(("source", "target"))
    ]
    # The last of the 41 bucket boundaries is 236, and seven pairs of up to 257 tokens fit in a 2048-token batch.
    long_batch = [(n, 255, 41, 0, 255, 2) for n in range(4, 11)]
    expected = [
        (0, 7, 0, 0, 3, 7),
        (2, 4, 0, 0, 3, 7),
        (1, 8, 1, 0, 8, 2),
        *long_batch,
        (11, 256, 41, 1, 2, 256),
    ]
    assert_same_rows(length_bucket_batches(spark, only(parallel_lines=rows)), expected)


def test_region_proposals_include_all_unsuppressed_boxes(spark, only):
    def make_box(score: float, ymin: float) -> dict:
        return {
            "label": 1,
            "score": score,
            "ymin": ymin,
            "xmin": 0,
            "ymax": ymin + 1,
            "xmax": 1,
        }

    photo = {"height": 5000, "width": 9, "objects": [], "tags": []}
    overlapping = photo | {
        "image_id": 1,
        "candidates": [make_box(0.5, 0)] * 2000 + [make_box(0, 5)],
    }
    disjoint = photo | {
        "image_id": 2,
        "candidates": [make_box(0.5, 2 * n) for n in range(1100)],
    }
    expected = [(1, 0), (1, 2000), *((2, n) for n in range(1100))]
    proposals_df = region_proposals(spark, only(photos=[overlapping, disjoint]))
    assert_same_rows(proposals_df.select("image_id", "candidate_no"), expected)
