"""Tests for request serving, stored models, evaluation and explanations against row-by-row reference code."""

import json
import math
from collections import Counter
from functools import cache
from itertools import combinations, product
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col, get, lit, lower

from prepmill.operators.explanations import rules
from prepmill.operators.explanations.masking import anchor_words, make_text_predictor
from prepmill.operators.explanations.requests import make_segment_explainer
from prepmill.operators.models.requests import RequestRouter
from prepmill.operators.models.stored import try_call, load_entry
from prepmill.plans.ingest.uploads import request_typed_cells
from prepmill.plans.inputs import THUMBNAIL, load_model_repository
from prepmill.plans.serving import explaining, predicting
from prepmill.sources import files
from prepmill.sources.tables import local_table, stream_table
from prepmill.streaming.jobs import serve_requests
from prepmill.workspace import write_and_reload
from tests.plain import (
    is_number,
    tokenize_words,
    linear_margins,
    predict_row,
    get_valid_photos,
    parse_request_rows,
    expected_response,
    softmax,
    parse_strict_json,
    evaluate_trees,
)
from tests.support import assert_same_rows, index_by_key, group_by_key, records


@pytest.fixture(scope="module")
def requests(data):
    return list(index_by_key(data.rows("predict_requests"), "request_id").values())


@pytest.fixture(scope="module")
def classify(data):
    model = data.model("photo_classifier")
    return (
        lambda images: np.reshape(images, (-1, 192)) @ np.transpose(model.weights)
        + model.bias
    )


def _decode_image(pixels: bytes) -> np.ndarray:
    return np.reshape(list(pixels), (3, 8, 8))


def test_batch_responses_match_reference(spark, data, requests, either_size):
    assert_same_rows(
        predicting.request_batch_predict(spark, data.path),
        [expected_response(request, data) for request in requests],
    )


def test_custom_loader_with_pre_and_postprocessing(spark, data, tmp_path):
    def load_negated_model(entry):
        model = load_entry(entry)
        model.weights, model.bias = -model.weights, -model.bias
        return model

    requests_df = local_table(
        spark,
        [(1, "AIR_LINEAR", '{"instances": [[2010, 9, 9, 3000]]}'), (2, "x", "{}")],
        "request_id bigint, model string, body string",
    )
    preprocessors = [lambda df: df.withColumn("model", lower("model"))]
    postprocessors = [
        lambda df: df.select(
            "request_id", get("predictions", 0).alias("answer"), "reason"
        )
    ]
    result = predicting.predict_request_log(
        load_model_repository(spark, data.path),
        requests_df,
        f"{tmp_path}/out",
        load_negated_model,
        preprocessors,
        postprocessors,
    )
    assert_same_rows(result, [(1, "N", None), (2, None, "no such model")])


def make_failing_loader():
    """Return a loader that raises for `kitchen_linear` and otherwise returns a stub that raises on negative input."""

    def margins(rows):
        if rows.min() < 0:
            raise RuntimeError("made to fail")
        return np.tile([0, 1], (len(rows), 1))

    def load(entry):
        if entry["name"] == "kitchen_linear":
            raise RuntimeError("made to fail")
        return SimpleNamespace(
            features=entry["features"], classes=entry["classes"], margins=margins
        )

    return load


def test_model_and_loader_errors_are_isolated_per_request(
    spark, data, either_size, tmp_path
):
    rows = [
        (key, "air_linear", f'{{"instances": [[{-1 if key == 3 else 1}, 0, 0, 0]]}}')
        for key in range(7)
    ]
    rows.append((7, "kitchen_linear", '{"instances": [[1, 2, 3, 4, 5, 6]]}'))
    schema = "request_id bigint, model string, body string"
    requests_df = write_and_reload(
        local_table(spark, rows, schema).coalesce(1), f"{tmp_path}/requests.parquet"
    )
    router = RequestRouter(
        load_model_repository(spark, data.path), make_failing_loader()
    )
    stream_job = serve_requests(
        stream_table(spark, str(tmp_path), "requests", schema),
        router,
        f"{tmp_path}/out",
    )
    expected = [
        (key, 500, None) if key in (3, 7) else (key, 200, ["Y"]) for key in range(8)
    ]
    for result in (stream_job.finish(), router.answer(requests_df)):
        assert_same_rows(result.select("request_id", "status", "predictions"), expected)


def test_try_call_propagates_memory_error():
    with pytest.raises(MemoryError):
        try_call(lambda: bytes(1 << 60))


def _cells(body: dict) -> list[tuple]:
    labels, types, rows = (body.get(key) for key in ("labels", "types", "instances"))
    if not all(
        isinstance(field, list) and field for field in (labels, types, rows)
    ) or {type(x) for x in labels + types} != {str}:
        return []
    if not all(
        isinstance(row, list) and len(row) == len(labels) == len(types) for row in rows
    ):
        return []
    cells = []
    for (row_idx, row), (col_idx, dtype) in product(enumerate(rows), enumerate(types)):
        value = row[col_idx]
        is_text = dtype in ("text", "datetime64", "datatime64") and (
            value is None or isinstance(value, str)
        )
        if not (
            is_text
            or (dtype == "int64" and type(value) is int)
            or (dtype == "float64" and (value is None or is_number(value)))
        ):
            return []
        cells.append(
            (
                row_idx,
                col_idx,
                True,
                labels[col_idx],
                *((None, value) if is_text else (value and float(value), None)),
            )
        )
    return cells


def test_typed_cells_match_reference(spark, data, requests):
    bodies = {
        request.request_id: parse_strict_json(request.body) for request in requests
    }
    labelled_bodies = {
        key: body
        for key, body in bodies.items()
        if isinstance(body, dict) and "labels" in body
    }
    expected = [
        (key, *cell)
        for key, body in labelled_bodies.items()
        for cell in _cells(body) or [(-1, -1, False, None, None, None)]
    ]
    assert_same_rows(request_typed_cells(spark, data.path), expected)


def test_tree_ensemble_matches_reference(spark, data):
    model, expected = data.model("kitchen_trees"), []
    for row in data.rows("dwellings"):
        margins, leaves = evaluate_trees(model, [row[name] for name in model.features])
        expected.append(
            (row.id, model.classes[np.argmax(margins)], softmax(margins), leaves)
        )
    assert_same_rows(predicting.tree_ensemble_predict(spark, data.path), expected)


def test_unknown_model_raises_key_error(spark, data):
    with pytest.raises(KeyError, match="has no other"):
        load_model_repository(spark, data.path).model("other")


def test_read_bytes_reads_entire_file_in_chunks(spark, data, monkeypatch):
    monkeypatch.setattr(files, "_READ_BYTES", 10_000)
    path = data.folder / "model_store.parquet"
    assert files.read_bytes(spark, str(path)) == path.read_bytes()


def test_top_k_classes_and_metrics_match_reference(spark, data):
    model = data.model("photo_classifier")
    expected = []
    sample_metrics = []
    for photo in get_valid_photos(data):
        probs = softmax(linear_margins(model, photo.pixels))
        top_k = sorted(range(10), key=lambda class_id: -probs[class_id])[:5]
        expected += [
            (photo.image_id, rank, c, model.classes[c], probs[c], model.version)
            for rank, c in enumerate(top_k, 1)
        ]
        if (label := photo.class_id) is not None:
            weight = 1 if photo.sample_weight is None else photo.sample_weight
            sample_metrics.append(
                (weight, label == top_k[0], label in top_k, -math.log(probs[label]))
            )
    assert_same_rows(predicting.photo_top_classes(spark, data.path), expected)
    weights, *metrics = np.transpose(sample_metrics)
    summary = (
        len(sample_metrics),
        weights.sum(),
        *np.average(metrics, axis=1, weights=weights),
    )
    assert_same_rows(predicting.classification_metrics(spark, data.path), [summary])


class _BackgroundDataset:
    """Dwellings with no null model features, with their predictions and a brute-force rule search."""

    def __init__(self, data, model):
        rows = {
            row.id: [row.get(name) for name in model.features]
            for row in data.rows("dwellings")
        }
        self.model = model
        self.houses = {key: row for key, row in rows.items() if None not in row}
        if self.houses:
            self.predicted = np.array(
                [predict_row(model, row) for row in self.houses.values()]
            )
            self.quartiles = np.quantile(
                list(self.houses.values()), [0.25, 0.5, 0.75], axis=0
            )
            self.bins = (
                self.quartiles < np.array(list(self.houses.values()))[:, None]
            ).sum(axis=1)

    def explain(self, row: list) -> tuple:
        row_bins = (self.quartiles < row).sum(axis=0)
        prediction = predict_row(self.model, row)
        candidates = []
        same_bin = self.bins == row_bins
        same_prediction = self.predicted == prediction
        for subset in (
            list(subset)
            for size in range(len(row) + 1)
            for subset in combinations(range(len(row)), size)
        ):
            covered = same_bin[:, subset].all(axis=1)
            precision = same_prediction[covered].mean() if covered.any() else None
            names = [self.model.features[i] for i in subset]
            candidates.append(
                (
                    names,
                    row_bins[subset].tolist(),
                    precision,
                    covered.mean(),
                    bool((precision or 0) >= 0.95),
                )
            )
        anchors = (rule for rule in candidates if rule[4])
        return prediction, *min(
            anchors, key=lambda rule: (len(rule[0]), -rule[3]), default=candidates[-1]
        )


def test_rule_explanations_match_brute_force_search(spark, data):
    background = _BackgroundDataset(data, data.model("air_trees"))
    expected = [
        (key, *background.explain(row)) for key, row in background.houses.items()
    ]
    assert_same_rows(explaining.explain_rules(spark, data.path), expected)


def test_levelwise_search_finds_long_rules(spark, monkeypatch):
    monkeypatch.setattr(rules, "_RULES_PER_PASS", 20)
    bit_exprs = (f"getbit(id, {i}) AS f{i}" for i in range(6))
    df = spark.range(64).selectExpr(*bit_exprs, "bit_count(id % 32) % 2 AS y")
    result = rules.explain_by_rules(df, df.columns[:6], "y").select(
        "rule_features", "precision", "anchored"
    )
    assert_same_rows(result, [(df.columns[:5], 1.0, True)] * 64)


def test_request_explanations_match_reference(spark, data, requests):
    get_background = cache(lambda name: _BackgroundDataset(data, data.model(name)))
    expected = []
    for request in requests:
        status = expected_response(request, data)[2]
        explanation = [None] * 6
        if status == 200:
            row = parse_request_rows(
                data.model(request.model), parse_strict_json(request.body)
            )[0]
            if None in row or not get_background(request.model).houses:
                status = 500
            else:
                explanation = get_background(request.model).explain(row)
        expected.append((request.request_id, request.model, status, *explanation))
    assert_same_rows(explaining.request_batch_explain(spark, data.path), expected)


def test_image_model_supports_custom_explainer(spark, data, classify, tmp_path):
    repository = load_model_repository(spark, data.path)
    pixels = list(get_valid_photos(data)[0].pixels)
    body = f'{{"instances": [{pixels}]}}'
    rows = [
        (1, "photo_classifier", body),
        (2, "photo_classifier", "{"),
        (3, "photo_embedder", body),
    ]
    df = local_table(spark, rows, "request_id bigint, model string, body string")
    explainers = {
        "photo_classifier": make_segment_explainer(
            repository.model("photo_classifier"), THUMBNAIL
        )
    }
    result = explaining.explain_request_log(
        repository, spark.range(3), df, f"{tmp_path}/out", explainers=explainers
    )
    succeeded, *failed = sorted(records(result), key=lambda row: row.request_id)
    assert [(row.status, bool(row.reason)) for row in failed] == [
        (400, True),
        (500, True),
    ]
    class_explanations = json.loads(succeeded.explanation)
    assert [entry["class_no"] for entry in class_explanations] == np.argsort(
        -classify(pixels)[0]
    ).tolist()
    # The ten class probabilities sum to 1 under any mask, so each segment's weights sum to 0 across classes.
    assert np.sum(
        [entry["weights"] for entry in class_explanations], axis=0
    ) == pytest.approx([0] * 16, abs=1e-9)


def _win_probability(
    base_margin: float, contributions: list[float], wins_ties: bool
) -> float:
    margin_probs = {base_margin: 1.0}
    for contribution in contributions:
        prev_probs, margin_probs = margin_probs, Counter()
        for margin, prob in prev_probs.items():
            margin_probs[margin] += prob / 2
            margin_probs[margin + contribution] += prob / 2
    return sum(
        prob
        for margin, prob in margin_probs.items()
        if margin > 0 or (margin == 0 and wins_ties)
    )


def test_word_anchors_are_precise_and_small(spark, data):
    model = data.model("comment_tone")
    comments = index_by_key(data.rows("forum_comments"), "comment_id")
    valid_count = 0
    rows = records(explaining.explain_text(spark, data.path))
    assert len(rows) == len(comments)
    for row in rows:
        words = set(tokenize_words(comments[row.comment_id].body))
        predicted = int(
            np.argmax(linear_margins(model, (word in words for word in model.features)))
        )
        assert (row.prediction, row.anchor) == (
            model.classes[predicted],
            sorted(words.intersection(row.anchor)),
        )
        weights = {
            word: model.weights[predicted][i] - model.weights[1 - predicted][i]
            for i, word in enumerate(model.features)
            if word in words
        }
        shorter_anchor = sorted(
            (word for word in weights if weights[word] > 0),
            key=weights.get,
            reverse=True,
        )[: len(row.anchor) - 1]
        precision, shorter_precision = (
            _win_probability(
                model.bias[predicted]
                - model.bias[1 - predicted]
                + sum(weights.get(word, 0) for word in anchor),
                [weight for word, weight in weights.items() if word not in anchor],
                predicted == 0,
            )
            for anchor in (row.anchor, shorter_anchor)
        )
        valid_count += (
            precision >= 0.85
            and abs(row.precision - precision) <= 0.1
            and (not row.anchor or shorter_precision < 0.99)
        )
    assert valid_count >= 0.99 * len(rows)


def test_anchor_words_supports_custom_text_classifier(spark):
    predict = make_text_predictor(
        lambda texts: [int("not good" in text) for text in texts]
    )
    result = spark.range(1).select(
        anchor_words(lit("it is not good at all".split()), col("id"), predict)
    )
    assert tuple(result.first()[0]) == (1, ["not", "good"], 1.0)


def _margins_of_all_masks(image: np.ndarray, classify) -> tuple[np.ndarray, np.ndarray]:
    masks = np.arange(1 << 16)[:, None] >> np.arange(16) & 1
    segment_images = [
        image * np.kron(mask.reshape(4, 4), np.ones((2, 2))) for mask in np.eye(16)
    ]
    return masks, masks @ (classify(segment_images) - classify(0 * image)) + classify(
        0 * image
    )


def test_segment_weights_approximate_exact_values(spark, data, classify):
    rows_by_image = group_by_key(
        records(explaining.explain_segments(spark, data.path)), lambda row: row.image_id
    )
    errors = []
    assert len(rows_by_image) == len(get_valid_photos(data))
    for photo in get_valid_photos(data)[-30:]:
        rows = rows_by_image[photo.image_id]
        masks, margins = _margins_of_all_masks(_decode_image(photo.pixels), classify)
        probs = np.exp(margins[:, margins[-1].argmax()]) / np.exp(margins).sum(axis=1)
        errors += [
            row.weight - 2 * np.mean(probs * (2 * masks[:, row.segment_no] - 1))
            for row in rows
        ]
        assert {row.class_no for row in rows} == {margins[-1].argmax()}
        assert all(
            row.selected == (rank < 10 and row.weight >= 0.01)
            for rank, row in enumerate(sorted(rows, key=lambda r: -r.weight))
        )
    assert np.mean(np.abs(errors) < 0.05) > 0.99


def test_segment_anchors_preserve_prediction(spark, data, classify):
    anchors_by_image = index_by_key(
        records(explaining.explain_segment_anchors(spark, data.path)), "image_id"
    )
    for photo in get_valid_photos(data)[-30:]:
        row = anchors_by_image[photo.image_id]
        masks, margins = _margins_of_all_masks(_decode_image(photo.pixels), classify)
        assert row.class_no == margins[-1].argmax()
        assert (
            np.mean(
                margins[masks[:, row.anchor].all(axis=1)].argmax(axis=1) == row.class_no
            )
            > 0.9
        )


def test_attack_succeeds_if_single_square_perturbation_flips_prediction(
    spark, data, classify
):
    report_by_image = index_by_key(
        records(explaining.robustness_report(spark, data.path)), "image_id"
    )
    squares = np.zeros((200, 3, 8, 8))
    for square, (top, left, *channel_deltas) in zip(
        squares, product(range(5), range(5), *[(32, -32)] * 3)
    ):
        square[:, top : top + 4, left : left + 4] = np.reshape(
            channel_deltas, (3, 1, 1)
        )
    for photo in get_valid_photos(data):
        row = report_by_image[photo.image_id]
        original = _decode_image(photo.pixels)
        perturbation = _decode_image(row.adversarial) - original
        assert [
            row.prediction,
            row.adversarial_prediction,
        ] == classify(
            [original, original + perturbation]
        ).argmax(axis=1).tolist()
        assert (
            row.flipped
            == (row.prediction != row.adversarial_prediction)
            == perturbation.any()
        )
        assert (np.abs(perturbation).max() <= 32, row.l2_error) == (
            True,
            pytest.approx(np.linalg.norm(perturbation)),
        )
        assert (
            row.flipped
            or (
                classify(np.clip(original + squares, 0, 255)).argmax(axis=1)
                == row.prediction
            ).all()
        )
