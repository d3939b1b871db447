"""Request serving, batch scoring and evaluation for saved models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from prepmill.functions.columns import all_not_null
from prepmill.operators.metrics.supervised import classification_summary, curve_areas
from prepmill.operators.models.requests import (
    REQUEST_SCHEMA,
    ModelLoader,
    RequestRouter,
    Transform,
)
from prepmill.operators.models.scoring import (
    class_name,
    margins,
    predict_with_leaves,
    top_classes,
)
from prepmill.operators.models.stored import ModelRepository, load_entry
from prepmill.operators.sizing import repartition_if_small
from prepmill.plans.inputs import (
    THUMBNAIL,
    load_model_repository,
    read_valid_thumbnails,
)
from prepmill.sources.results import report
from prepmill.sources.tables import read_table, stream_table
from prepmill.streaming.jobs import serve_requests
from prepmill.workspace import scratch_path


def predict_request_log(
    repository: ModelRepository,
    requests: DataFrame,
    output_dir: str,
    loader: ModelLoader = load_entry,
    preprocessors: Sequence[Transform] = (),
    postprocessors: Sequence[Transform] = (),
) -> DataFrame:
    """Deduplicate retries and write one JSON response per request to `output_dir`. See `RequestRouter` for hooks."""
    responses = RequestRouter(repository, loader, preprocessors, postprocessors).answer(
        repartition_if_small(requests.distinct())
    )
    responses.write.json(output_dir)
    return requests.sparkSession.read.json(output_dir, responses.schema)


def request_batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and predictions for each logged request."""
    requests = read_table(spark, data_dir, "predict_requests")
    output_dir = scratch_path(spark, "responses")
    return predict_request_log(
        load_model_repository(spark, data_dir), requests, output_dir
    ).drop("reason")


def request_stream_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream and append the responses to a table. Every `inputs` key must match a column."""
    request_stream = stream_table(spark, data_dir, "predict_requests", REQUEST_SCHEMA)
    router = RequestRouter(load_model_repository(spark, data_dir), strict_inputs=True)
    return (
        serve_requests(request_stream, router, scratch_path(spark, "response-stream"))
        .finish()
        .drop("reason")
    )


def tree_ensemble_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each house's kitchen quality with the saved tree ensemble, including the leaf assignments."""
    model = load_model_repository(spark, data_dir).model("kitchen_trees")
    scored_df = predict_with_leaves(
        repartition_if_small(
            read_table(spark, data_dir, "dwellings").select("id", *model.features)
        ),
        model,
    )
    return scored_df.select("id", "prediction", "probabilities", "leaves")


def photo_top_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-5 classes for each valid photo and report the number of unscored photos."""
    model = load_model_repository(spark, data_dir).model("photo_classifier")
    photos = read_table(spark, data_dir, "photos")
    report(
        photos.agg(count_if(~THUMBNAIL.fits()).alias("unscored")),
        f"{scratch_path(spark, 'top-classes')}/counters.json",
    )
    scored_df = photos.where(THUMBNAIL.fits()).select(
        "image_id", margins(model, col("pixels")).alias("margins")
    )
    return top_classes(scored_df, "margins", 5).select(
        "image_id",
        "rank",
        "class_no",
        class_name(model, col("class_no")).alias("class_name"),
        "probability",
        lit(model.version).alias("model_version"),
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted accuracy, top-5 accuracy and log loss for the saved photo classifier."""
    model = load_model_repository(spark, data_dir).model("photo_classifier")
    scored_df = (
        read_valid_thumbnails(spark, data_dir)
        .where("class_id IS NOT NULL")
        .withColumn("margins", margins(model, col("pixels")))
    )
    return classification_summary(
        scored_df, "class_id", "margins", col("sample_weight")
    )


def auc_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact AUC metrics for the saved central-air linear model."""
    model = load_model_repository(spark, data_dir).model("air_linear")
    valid_df = read_table(spark, data_dir, "dwellings").where(
        col("centralair").isin("Y", "N") & all_not_null(model.features)
    )
    pos_margin, neg_margin = (
        col("margins")[model.classes.index(label)] for label in ("Y", "N")
    )
    return curve_areas(
        valid_df.withColumn("margins", margins(model)),
        col("centralair") == "Y",
        pos_margin - neg_margin,
    )
