"""Prediction explanations and adversarial robustness checks for saved models."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, explode_outer, sort_array

from prepmill.functions.arrays import top_k_indices
from prepmill.functions.text import tokenize_words
from prepmill.operators.explanations import masking
from prepmill.operators.explanations.requests import Explainer, explain_requests
from prepmill.operators.explanations.robustness import SquareAttack, flip_rates
from prepmill.operators.explanations.rules import explain_by_rules
from prepmill.operators.models.requests import ModelLoader, RequestRouter
from prepmill.operators.models.scoring import class_name, predicted_class
from prepmill.operators.models.stored import ModelRepository, load_entry, probabilities
from prepmill.operators.sizing import repartition_if_small
from prepmill.plans.inputs import (
    THUMBNAIL,
    read_comment_bodies,
    load_model_repository,
    read_valid_thumbnails,
)
from prepmill.sources.tables import read_table
from prepmill.workspace import materialize, scratch_path

_SEGMENTS = masking.grid_segments(THUMBNAIL, 2)
_MAX_SELECTED, _MIN_WEIGHT = 10, 0.01


def _load_images_and_predictor(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, masking.ImagePredictor]:
    model = load_model_repository(spark, data_dir).model("photo_classifier")
    images = repartition_if_small(
        read_valid_thumbnails(spark, data_dir).select("image_id", "pixels")
    )
    return images, lambda batch: probabilities(model.margins(batch))


def explain_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest high-precision rule explaining the central-air tree model's prediction for each house."""
    model = load_model_repository(spark, data_dir).model("air_trees")
    houses = repartition_if_small(
        read_table(spark, data_dir, "dwellings")
        .select("id", *model.features)
        .distinct()
    )
    predictions = houses.withColumn("prediction", predicted_class(model))
    return explain_by_rules(predictions, model.features, "prediction").drop(
        *model.features
    )


def explain_request_log(
    repository: ModelRepository,
    background_df: DataFrame,
    requests: DataFrame,
    output_dir: str,
    loader: ModelLoader = load_entry,
    explainers: Mapping[str, Explainer] | None = None,
) -> DataFrame:
    """Deduplicate retries and write one JSON explanation per request to `output_dir`. See `explain_requests`."""
    responses = explain_requests(
        RequestRouter(repository, loader),
        repartition_if_small(requests.distinct()),
        background_df,
        explainers,
    )
    responses.write.json(output_dir)
    return requests.sparkSession.read.json(output_dir, responses.schema)


def request_batch_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged request's status and the shortest rule explaining its first prediction.

    The house sales are used as the background dataset.
    """
    houses = read_table(spark, data_dir, "dwellings").dropDuplicates(["id"])
    requests = read_table(spark, data_dir, "predict_requests")
    output_dir = scratch_path(spark, "explanations")
    return explain_request_log(
        load_model_repository(spark, data_dir), houses, requests, output_dir
    ).drop("reason")


def explain_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find anchor words that preserve each comment's predicted tone when the other words are randomly replaced."""
    model = load_model_repository(spark, data_dir).model("comment_tone")
    words = sort_array(array_distinct(tokenize_words(col("body"))))
    explanation = masking.anchor_words(words, col("comment_id"), model.classify_words)
    return (
        read_comment_bodies(spark, data_dir)
        .withColumn("found", explanation)
        .select(
            "comment_id",
            class_name(model, col("found.class_no")).alias("prediction"),
            "found.anchor",
            "found.precision",
        )
    )


def explain_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top-class attribution weights for each photo's 16 grid segments.

    The top ten segments are marked `selected` if they meet the minimum weight.
    """
    images, predict = _load_images_and_predictor(spark, data_dir)
    weights = masking.segment_weights(
        col("pixels"), col("image_id"), predict, _SEGMENTS
    )
    attributions = images.withColumn("found", explode_outer(weights))
    attributions = attributions.select(
        "image_id",
        "found.*",
        top_k_indices(col("found.weights"), _MAX_SELECTED).alias("best"),
    )
    return attributions.selectExpr(
        "*", "posexplode(weights) AS (segment_no, weight)"
    ).selectExpr(
        "image_id",
        "segment_no",
        "class_no",
        "weight",
        f"weight >= {_MIN_WEIGHT} AND array_contains(best, segment_no) AS selected",
    )


def explain_segment_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find anchor segments that preserve each photo's predicted class when the other segments are randomly masked."""
    images, predict = _load_images_and_predictor(spark, data_dir)
    explanation = masking.anchor_segments(
        col("pixels"), col("image_id"), predict, _SEGMENTS
    )
    return images.withColumn("found", explanation).select("image_id", "found.*")


def robustness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether a square attack changes each photo's predicted class, and write the per-class flip rates."""
    images, predict = _load_images_and_predictor(spark, data_dir)
    attack_results = materialize(SquareAttack(predict, THUMBNAIL).run(images))
    flip_rates(attack_results).write.json(scratch_path(spark, "flip-rates"))
    return attack_results
