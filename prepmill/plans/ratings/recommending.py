"""Generate and evaluate recommendations from the movie catalog's stored embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sqrt

from prepmill.operators.metrics.ranking import (
    hit_summary,
    ranking_summary,
    with_hit_and_ndcg,
)
from prepmill.operators.metrics.supervised import regression_summary
from prepmill.operators.ratings.embeddings import MovieEmbeddings
from prepmill.sources.results import report
from prepmill.sources.tables import read_table
from prepmill.workspace import materialize, scratch_path

_BASE_RATING = 3.5
_LIKED_RATING = 4.5


def _load_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[MovieEmbeddings, DataFrame]:
    return MovieEmbeddings(read_table(spark, data_dir, "movies")), read_table(
        spark, data_dir, "ratings"
    )


def user_embedding_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user embeddings as the rating-weighted sum of their movies' embeddings, with three scaling variants."""
    embeddings, ratings = _load_inputs(spark, data_dir)
    return embeddings.pool(ratings)


def recommend_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-scoring movies that each user has not rated."""
    embeddings, ratings = _load_inputs(spark, data_dir)
    return embeddings.recommend(ratings, 100)


def rating_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leave-one-out error metrics, predicting each rating from the embeddings of the user's other movies."""
    embeddings, ratings = _load_inputs(spark, data_dir)
    predictions = embeddings.leave_one_out(ratings).withColumn(
        "prediction", _BASE_RATING + col("own_score") / sqrt("n_others")
    )
    return regression_summary(predictions, "rating", "prediction")


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leave-one-out ranking metrics, ranking each liked movie against the full catalog."""
    embeddings, ratings = _load_inputs(spark, data_dir)
    return ranking_summary(
        embeddings.catalog_ranks(
            embeddings.leave_one_out(ratings).where(col("rating") >= _LIKED_RATING)
        )
    )


def hit_rate_ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Hit@10 and NDCG@10 for each user's latest movie against 999 negatives, and report the means."""
    embeddings, ratings = _load_inputs(spark, data_dir)
    user_metrics = materialize(with_hit_and_ndcg(embeddings.rival_ranks(ratings)))
    report(hit_summary(user_metrics), f"{scratch_path(spark, 'hit-rate')}/summary.json")
    return user_metrics
