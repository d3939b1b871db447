"""Parallel corpus preparation and machine translation evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from prepmill.functions.draws import random_bits
from prepmill.functions.text import words
from prepmill.operators.metrics.translation import corpus_bleu, rouge
from prepmill.operators.sizing import repartition_if_small
from prepmill.operators.text.parallel import Alignment, batch_by_length, order_by_length
from prepmill.operators.text.subword_learning import (
    SubwordLearner,
    closest_trial,
    count_tokens,
)
from prepmill.operators.text.subwords import Subwords
from prepmill.sources.records import write_records
from prepmill.sources.results import reuse_or_build
from prepmill.sources.tables import local_table, read_table
from prepmill.workspace import materialize, scratch_path

MIN_COUNT = 6
TARGET_SIZE, SIZE_TOLERANCE = 32_768, 327


def training_token_counts(lines: DataFrame) -> DataFrame:
    """Count tokens across all source and target training lines, including unaligned lines."""
    return count_tokens(
        repartition_if_small(
            lines.where("split = 'train' AND side IN ('source', 'target')").select(
                "line"
            )
        ),
        col("line"),
    )


def dev_translations(lines: DataFrame) -> Alignment:
    """Align the model's `output` lines with the reference `target` lines in the dev split."""
    return Alignment(lines.where("split = 'dev'"), "output", "target")


def _load_or_learn_subwords(
    lines: DataFrame, vocabulary_dir: str, min_count: int
) -> Subwords:
    vocabulary = None

    def build_vocabulary(path: str) -> None:
        nonlocal vocabulary
        vocabulary = SubwordLearner(training_token_counts(lines)).learn(min_count)
        vocabulary.save(path)

    saved_path = reuse_or_build(lines.sparkSession, vocabulary_dir, build_vocabulary)
    return vocabulary or Subwords.load(lines.sparkSession, saved_path)


def build_translation_records(
    lines: DataFrame,
    output_dir: str,
    min_count: int = MIN_COUNT,
    train_shards: int = 100,
    dev_shards: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Align, encode and shard parallel lines (`line_id`, `corpus`, `split`, `side`, `line`); return the encoded pairs.

    A rerun reuses the vocabulary in `output_dir` and writes only the missing shards.
    """
    vocabulary = _load_or_learn_subwords(lines, f"{output_dir}/vocabulary", min_count)
    alignment = Alignment(lines, "source", "target")
    reuse_or_build(
        lines.sparkSession,
        f"{output_dir}/mismatched",
        alignment.mismatched().write.json,
    )
    pairs = repartition_if_small(alignment.pairs(numbered=True))
    for side in ("source", "target"):
        pairs = vocabulary.encode(pairs, col(side), f"{side}_ids")
    shard_expr = (
        f"int(pair_no % if(split = 'train', {train_shards}, {dev_shards})) AS shard"
    )
    pairs = materialize(
        pairs.selectExpr("split", "pair_no", shard_expr, "source_ids", "target_ids")
    )
    features = [col("source_ids").alias("inputs"), col("target_ids").alias("targets")]
    for split, num_shards, sort_key in (
        ("train", train_shards, random_bits(seed, "pairs", "pair_no")),
        ("dev", dev_shards, "pair_no"),
    ):
        split_df = pairs.where(col("split") == split)
        write_records(
            split_df,
            f"{output_dir}/{split}",
            features,
            num_shards,
            col("shard"),
            [sort_key],
            resume=True,
        )
    return pairs


def search_vocabulary(
    lines: DataFrame,
    output_path: str,
    target_size: int = TARGET_SIZE,
    tolerance: int = SIZE_TOLERANCE,
) -> DataFrame:
    """Save the vocabulary closest to `target_size` to `output_path` and return the search trials."""
    vocabulary, trials = SubwordLearner(training_token_counts(lines)).search(
        target_size, tolerance
    )
    vocabulary.save(output_path)
    rows = [
        (trial_no, *trial, trial_no == closest_trial(trials, target_size))
        for trial_no, trial in enumerate(trials)
    ]
    return local_table(
        lines.sparkSession,
        rows,
        "trial_no int, min_count int, vocabulary_size int, chosen boolean",
    )


def corpus_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word and non-word token in the training split."""
    return training_token_counts(read_table(spark, data_dir, "parallel_lines"))


def subword_vocabulary_learn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a subword vocabulary from the training split, save it and return its subwords."""
    vocabulary = SubwordLearner(corpus_token_counts(spark, data_dir)).learn(MIN_COUNT)
    vocabulary.save(scratch_path(spark, "subwords"))
    return vocabulary.pieces


def subword_size_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the `min_count` that yields about 32,768 subwords and return the trials."""
    return search_vocabulary(
        read_table(spark, data_dir, "parallel_lines"), scratch_path(spark, "subwords")
    )


def translation_records_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all aligned sentence pairs as subword IDs and return them with their shard assignments."""
    return build_translation_records(
        read_table(spark, data_dir, "parallel_lines"),
        scratch_path(spark, "translation"),
    )


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch the training pairs by length bucket. Length is the word count plus one end-of-sequence token."""
    train_df = read_table(spark, data_dir, "parallel_lines").where("split = 'train'")
    lengths = materialize(train_df.withColumn("line", size(words(col("line"))) + 1))
    return batch_by_length(Alignment(lengths, "source", "target").pairs())


def sort_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order the source lines by descending length for batch translation."""
    return order_by_length(
        read_table(spark, data_dir, "parallel_lines").where("side = 'source'")
    )


def bleu_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cased and uncased BLEU per dev corpus. Corpora with mismatched line counts are skipped and reported."""
    alignment = dev_translations(read_table(spark, data_dir, "parallel_lines"))
    alignment.mismatched().write.json(scratch_path(spark, "mismatched-corpora"))
    return corpus_bleu(
        repartition_if_small(alignment.pairs()), "output", "target", ["corpus"]
    )


def rouge_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean ROUGE-2 and ROUGE-L per dev corpus."""
    pairs = dev_translations(read_table(spark, data_dir, "parallel_lines")).pairs()
    return rouge(repartition_if_small(pairs), "output", "target", ["corpus"])
