"""Encode forum comments as training examples."""

from pyspark.sql import DataFrame, SparkSession

from prepmill.operators.features.comments import (
    ENCODED_FEATURES,
    RAW_FEATURES,
    encode_comments,
    join_parents,
    learn_comment_vocabularies,
)
from prepmill.operators.sizing import repartition_if_small
from prepmill.plans.outputs import write_prediction_inputs, write_train_and_eval
from prepmill.session import run_concurrently
from prepmill.sources.results import save_schema
from prepmill.sources.tables import read_table
from prepmill.workspace import materialize, scratch_path, write_and_reload


def build_comment_features(
    comments: DataFrame, output_dir: str, min_count: int = 10, shards: int | None = None
) -> DataFrame:
    """Join comments to their parents and encode the train and eval splits with vocabularies fitted on the train split.

    Writes the examples (as a table and as shards), vocabularies, raw and encoded schemas and joined prediction inputs
    to `output_dir`.
    """
    joined = materialize(repartition_if_small(join_parents(comments)))
    train_df = joined.where("split = 'train'")
    predict_df = joined.where("split = 'predict'")

    def write_examples() -> DataFrame:
        vocabularies = learn_comment_vocabularies(
            train_df, min_count, f"{output_dir}/vocabularies"
        )
        encoded = write_and_reload(
            encode_comments(joined.where("split IN ('train', 'eval')"), vocabularies),
            f"{output_dir}/examples",
        )
        write_train_and_eval(
            encoded,
            output_dir,
            ["comment_id", "score", *ENCODED_FEATURES],
            "comment_id",
            shards=shards,
        )
        return encoded

    examples, _ = run_concurrently(
        comments.sparkSession,
        write_examples,
        lambda: write_prediction_inputs(
            predict_df,
            output_dir,
            ["comment_id", *RAW_FEATURES],
            "comment_id",
            shards=shards,
        ),
    )
    save_schema(joined.select("score", *RAW_FEATURES), f"{output_dir}/raw_schema.json")
    save_schema(
        examples.select("score", *ENCODED_FEATURES), f"{output_dir}/encoded_schema.json"
    )
    return examples


def comment_features_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train and eval comments with their forum, author, body and parent body encoded as IDs."""
    return build_comment_features(
        read_table(spark, data_dir, "forum_comments"),
        scratch_path(spark, "comment-features"),
    )
