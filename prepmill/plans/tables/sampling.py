"""Dataset sampling, splitting and shuffling."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from prepmill.operators.tables import sampling
from prepmill.operators.tables.keys import concatenate
from prepmill.operators.tables.splitting import shuffle_epochs, split_by_ranges
from prepmill.sources.tables import read_table

_KEY = ["line_id"]


def _union_samples(
    tag_col: str, samples: Mapping[str | bool, DataFrame], *columns: str
) -> DataFrame:
    tagged_samples = (
        sample.select(lit(tag).alias(tag_col), *columns)
        for tag, sample in samples.items()
    )
    return reduce(lambda acc, df: acc.union(df), tagged_samples)


def shuffle_epoch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the ratings independently for two epochs and assign them to batches of 128 and ten shards."""
    line_ids = read_table(spark, data_dir, "ratings").select(_KEY)
    shuffled_df = shuffle_epochs(line_ids, _KEY, epochs=2, batch_size=128, shards=10)
    return shuffled_df.select("epoch", "line_id", "position", "batch_no", "shard")


def sample_cell_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the ratings to 100,000 cells, once by taking the first rows and once by random sampling."""
    ratings = read_table(spark, data_dir, "ratings")
    samples = {
        mode: sampling.sample_to_budget(ratings, _KEY, 100_000, mode)
        for mode in ("limit", "random")
    }
    return _union_samples("mode", samples, "line_id", "copies")


def sample_systematic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a systematic sample of 1,000 evenly spaced ratings."""
    ratings = read_table(spark, data_dir, "ratings").select(
        "line_id", "user_id", "movie_id"
    )
    return sampling.sample_systematically(ratings, _KEY, 1000).selectExpr(
        "int(sample_no)", "position", *ratings.columns
    )


def sample_stratified_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10% of the rows for each rating value, with and without replacement."""
    ratings = read_table(spark, data_dir, "ratings")
    samples = {
        replacement: sampling.sample_fraction(
            ratings, _KEY, 0.1, replacement=replacement
        )
        for replacement in (False, True)
    }
    return _union_samples("replacement", samples, "line_id", "rating", "copies")


def sample_stratified_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw three samples stratified by user: five ratings, 25% of the ratings, and five ratings with replacement."""
    sampler = sampling.StratifiedSampler(
        read_table(spark, data_dir, "ratings").select("line_id", "user_id"),
        ["user_id"],
        _KEY,
    )
    samples = {
        "count": sampler.sample(5),
        "share": sampler.sample(0.25),
        "replace": sampler.sample(5, replacement=True),
    }
    return _union_samples("mode", samples, "line_id", "user_id", "copies")


def sample_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 25% of the users and return all of their ratings."""
    return sampling.sample_groups(
        read_table(spark, data_dir, "ratings"), ["user_id"], 0.25
    ).drop("rated_at")


def rebalance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance one-star and three-star ratings, once by oversampling and once by undersampling."""
    ratings = read_table(spark, data_dir, "ratings")
    samples = {
        method: sampling.rebalance(ratings, _KEY, "rating", (1.0, 3.0), method)
        for method in ("up", "down")
    }
    return _union_samples("method", samples, "line_id", "rating", "copies")


def filter_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep ratings from users with 5 to 1,000 ratings.

    Fewer ratings are not enough to train on, and more suggest a shared account.
    """
    return sampling.filter_groups_by_size(
        read_table(spark, data_dir, "ratings"), ["user_id"], 5, 1000
    )


def split_row_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ratings in log order: the first 90% for training and the rest for evaluation."""
    line_ids = read_table(spark, data_dir, "ratings").select(_KEY)
    row_count = line_ids.count()
    train_size = 9 * row_count // 10
    return split_by_ranges(
        line_ids,
        _KEY,
        {"train": (0, train_size), "eval": (train_size, row_count - train_size)},
    )


def concat_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the documents and the parallel corpora's source lines in that order, adding each row's position."""
    documents = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id AS id", "text"
    )
    source_lines = read_table(spark, data_dir, "parallel_lines").where(
        "side = 'source'"
    )
    return concatenate(
        [documents, source_lines.selectExpr("line_id AS id", "line AS text")], ["id"]
    )
