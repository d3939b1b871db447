"""End-to-end CLI tests that run commands on small synthetic files and check their output."""

import json
import shlex

import pytest

from prepmill.cli import main
from prepmill.sources.records import read_records
from tests.support import assert_same_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes input files and runs a CLI command, expanding `@` to their directory."""

    def run_command(command: str, files: dict[str, str] | None = None) -> None:
        for name, text in {
            "vocabulary": "[PAD]\n[UNK]\n[CLS]\n[SEP]\n[MASK]\n[EOD]\na\nb\n##b\n",
            **(files or {}),
        }.items():
            (tmp_path / name).parent.mkdir(exist_ok=True)
            (tmp_path / name).write_text(text)
        main(shlex.split(command.replace("@", f"{tmp_path}/")))

    return run_command


def _make_ad_lines(count: int, delimiter: str) -> str:
    return "".join(
        delimiter.join([str(i % 2), *["7"] * 13, *["xy"[i % 2]] * 26]) + "\n"
        for i in range(count)
    )


def test_query(run, data, capsys):
    run(f"query --name vision.detection.box_coverage --data {data.path} --output @out")
    run("preview --path @out --rows 1")
    assert "n_boxes" in json.loads(capsys.readouterr().out)


def test_cleaning_and_feature_selection_preserve_other_columns(spark, run, tmp_path):
    raw_df = spark.range(20).selectExpr(
        "id", "if(id = 9, 999, id) AS x", "nullif(id % 5, 4) AS noise", "-id AS y"
    )
    raw_df.write.parquet(f"{tmp_path}/raw")
    run("drop-rows --table @raw --output @dense --column id --low 2")
    run("drop-outliers --table @raw --columns x,y --output @usual")
    run(
        "select-features --train @usual --held-out @dense --label y --candidates noise,x --count 1 --output @out"
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/usual"), raw_df.where("id != 9"))
    expected_df = raw_df.where("id >= 2 AND noise IS NOT NULL").drop("noise")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out/held_out"), expected_df)


def test_ad_features_respects_delimiter_and_min_count(spark, run, tmp_path):
    files = {"train": _make_ad_lines(3, ";"), "eval": _make_ad_lines(2, ";")}
    run(
        "ad-features --train @train --held-out @eval --output @out --delimiter ; --min-count 2 --shards 1",
        files,
    )
    assert_same_rows(
        read_records(
            spark, f"{tmp_path}/out/eval-*", "clicked int, category_ids array<int>"
        ),
        [(0, [0] * 26), (1, [-1] * 26)],
    )


def test_evaluates_saved_click_model_without_retraining(run, tmp_path):
    run(
        "train-clicks --train @train --held-out @eval --output @first",
        {"train": _make_ad_lines(40, "\t"), "eval": _make_ad_lines(4, "\t") + "cut"},
    )
    run("evaluate-clicks --held-out @eval --model @first/model --output @second")
    first, second = (
        json.loads((tmp_path / name / "evaluation.json").read_text())
        for name in ("first", "second")
    )
    assert first == second
    assert (first["n_positive"], first["auc_roc"]) == (2, 1)


def test_rating_examples_from_text_files(spark, run, tmp_path):
    files = {
        "ratings": "".join(f"1::{movie % 2}::{movie}::0\n" for movie in range(5)),
        "movies": "0::A, B::War|Drama\n1::::\n",
    }
    run(
        "rating-examples --ratings @ratings --movies @movies --separator :: "
        "--eval-percent 0 --history-size 2 --output @out",
        files,
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/train").select("movie_id", "genres"),
        [(0, []), (1, ["Drama", "War"])],
    )


def test_masked_lm_records_from_corpus_files(spark, run, tmp_path):
    run(
        "masked-lm-records --corpus @corpus --vocabulary @vocabulary --output @out --length 8 --passes 2",
        {"corpus": "Ab\n\nb\n"},
    )
    assert_same_rows(
        read_records(spark, f"{tmp_path}/out/train-*", "input_mask array<int>"),
        [([1] * 6 + [0] * 2,)] * 4,
    )


def test_classifier_records_with_metadata_and_rejects(spark, run, tmp_path):
    files = {"pairs": "header\na\tb\tneutral\na\tb\tNeutral\n"}
    run(
        "classifier-records --lines @pairs --task entailment --vocabulary @vocabulary --output @out "
        "--length 6 --cls-last",
        files,
    )
    assert_same_rows(
        read_records(spark, f"{tmp_path}/out/examples-*", "input_ids array<int>"),
        [([0, 6, 3, 7, 3, 2],)],
    )
    assert json.loads((tmp_path / "out/metadata.json").read_text()) == {
        "examples": 1,
        "labels": 3,
        "length": 6,
    }
    assert spark.read.json(f"{tmp_path}/out/rejected").first().error == "bad label"


def test_answer_windows_from_json_file(spark, run, tmp_path):
    question = {
        "id": "q",
        "question": "a",
        "answers": [{"text": "ab", "answer_start": 2}],
    }
    files = {
        "articles": json.dumps(
            {"data": [{"paragraphs": [{"context": "b ab", "qas": [question]}]}]},
            indent=1,
        )
    }
    run(
        "answer-windows --articles @articles --file-format json --vocabulary @vocabulary --output @out",
        files,
    )
    assert_same_rows(
        read_records(
            spark,
            f"{tmp_path}/out/windows-*",
            "unique_id string, start_position int, end_position int",
        ),
        [("q/0", 4, 5)],
    )


def test_translation_records_from_directory(spark, run, tmp_path):
    files = {
        "in/news.v1.train.source": "a\nb\nc\n",
        "in/news.v1.train.target": "x\n\nz\n",
        "in/web.train.source": "d\n",
    }
    run("translation-records --folder @in --output @out --train-shards 2", files)
    assert sorted(
        len(row.targets)
        for row in read_records(
            spark, f"{tmp_path}/out/train-*", "targets array<int>"
        ).collect()
    ) == [1, 3, 3]
