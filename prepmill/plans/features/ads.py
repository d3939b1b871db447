"""Encode ad impression lines as training examples, and apply the same encoding to a stream for serving."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from prepmill.operators.features.ads import (
    CATEGORICAL_COLUMNS,
    INTEGER_COLUMNS,
    encode_ads,
    learn_ad_vocabularies,
    parse_ad_lines,
)
from prepmill.operators.sizing import repartition_if_small
from prepmill.plans.outputs import write_prediction_inputs, write_train_and_eval
from prepmill.session import run_concurrently
from prepmill.sources.results import save_schema
from prepmill.sources.tables import read_table, stream_table
from prepmill.streaming.jobs import encode_ad_lines
from prepmill.workspace import materialize, scratch_path, write_and_reload

LINE_SCHEMA = "line_id bigint, split string, line string"


def build_ad_features(
    lines: DataFrame,
    output_dir: str,
    min_count: int = 15,
    delimiter: str = "\t",
    shards: int | None = None,
) -> DataFrame:
    """Encode the train and eval lines (`line_id`, `split`, `line`) with vocabularies fitted on the train split.

    Writes the examples (as a table and as shards), vocabularies, raw and encoded schemas, parsed prediction inputs and
    rejected lines to `output_dir`.
    """
    labelled = parse_ad_lines(
        repartition_if_small(lines.where("split IN ('train', 'eval')")), True, delimiter
    )
    unlabelled = parse_ad_lines(lines.where("split = 'predict'"), False, delimiter)
    parsed = labelled.unionByName(unlabelled, allowMissingColumns=True)
    parsed = materialize(
        parsed.withColumn("line", when(isnotnull("error"), col("line")))
    )
    valid = parsed.where("error IS NULL")
    rejected = parsed.where("error IS NOT NULL").select(*lines.columns, "error")
    feature_cols = ["clicked", "ints", "category_ids"]
    predict_df = valid.where("split = 'predict'")

    def write_examples() -> DataFrame:
        vocabularies = learn_ad_vocabularies(
            valid.where("split = 'train'"), min_count, f"{output_dir}/vocabularies"
        )
        encoded = encode_ads(valid.where("split != 'predict'"), vocabularies).select(
            "line_id", "split", *feature_cols
        )
        encoded = write_and_reload(encoded, f"{output_dir}/examples")
        write_train_and_eval(
            encoded, output_dir, feature_cols, "line_id", shards=shards
        )
        return encoded

    examples, *_ = run_concurrently(
        lines.sparkSession,
        write_examples,
        lambda: write_prediction_inputs(
            predict_df,
            output_dir,
            INTEGER_COLUMNS + CATEGORICAL_COLUMNS,
            "line_id",
            shards=shards,
        ),
        lambda: rejected.write.json(f"{output_dir}/rejected"),
    )
    save_schema(
        labelled.select("clicked", *INTEGER_COLUMNS, *CATEGORICAL_COLUMNS),
        f"{output_dir}/raw_schema.json",
    )
    save_schema(examples.select(feature_cols), f"{output_dir}/encoded_schema.json")
    return examples


def ad_features_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid train and eval impressions with their integer features and category IDs."""
    return build_ad_features(
        read_table(spark, data_dir, "ad_lines"), scratch_path(spark, "ad-features")
    )


def ad_stream_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save vocabularies on the train split, then use them to encode the predict split as a stream."""
    output_dir = scratch_path(spark, "ad-stream")
    train_df = repartition_if_small(
        read_table(spark, data_dir, "ad_lines").where("split = 'train'")
    )
    learn_ad_vocabularies(parse_ad_lines(train_df), path=f"{output_dir}/vocabularies")
    predict_stream = stream_table(spark, data_dir, "ad_lines", LINE_SCHEMA).where(
        "split = 'predict'"
    )
    return encode_ad_lines(
        predict_stream, f"{output_dir}/vocabularies", output_dir
    ).finish()
