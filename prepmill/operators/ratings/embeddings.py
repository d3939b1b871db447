"""User vectors built by sum-pooling movie embeddings, and dot-product scoring of movies against them."""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    size,
    sort_array,
    zip_with,
)

from prepmill.functions.arrays import dot
from prepmill.functions.draws import random_bits
from prepmill.kernels.lists import (
    numbers,
    rank_in_run,
    run_start_mask,
    split_lists,
    to_matrix,
)
from prepmill.kernels.streams import sample_indices
from prepmill.operators.lookups import join_lookup
from prepmill.operators.ordering import top_k
from prepmill.operators.ratings.catalog import Block, Catalog
from prepmill.operators.ratings.implicit import active_users
from prepmill.operators.sizing import fits_broadcast, repartition_if_small
from prepmill.workspace import materialize

# Equal embeddings must tie even if their dot products were summed in different orders.
_TIE_TOLERANCE = 1e-12


def _target_score() -> Column:
    return dot(col("query"), col("embedding"))


def _score_block(batch: pa.RecordBatch, block: Block) -> np.ndarray:
    return to_matrix(batch["query"], block.vectors.shape[1]) @ block.vectors.T


def _tie_bounds(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    target = numbers(batch["own_score"])[:, None]
    return target - _TIE_TOLERANCE * np.abs(target), target + _TIE_TOLERANCE * np.abs(
        target
    )


def _top_k_per_row(
    scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, column and 0-based rank of each row's top `k` finite scores. Ties go to the lower column."""
    kth = max(scores.shape[1] - k, 0)
    thresholds = np.maximum(np.partition(scores, kth)[:, kth], np.finfo(float).min)
    row, column = np.nonzero(scores >= thresholds[:, None])
    column = column[np.lexsort((-scores[row, column], row))]
    rank = rank_in_run(run_start_mask(row))
    return row[rank < k], column[rank < k], rank[rank < k]


class MovieEmbeddings:
    """Pooling and scoring over the movies that have an `embedding`. Ratings of other movies are ignored."""

    def __init__(self, movies: DataFrame):
        self._items = movies.select("movie_id", "embedding").where(
            col("embedding").isNotNull()
        )
        self._small = fits_broadcast(self._items)
        self._width = max(
            (len(row.embedding) for row in self._items.take(1)), default=1
        )

    @cached_property
    def _catalog(self) -> Catalog:
        return Catalog(self._items)

    def _attach(self, df: DataFrame) -> DataFrame:
        return join_lookup(df, self._items, ["movie_id"], "inner", self._small)

    def _sum(self, weight: str = "1D") -> Column:
        """Sum embeddings with one built-in `sum` per dimension, allowing partial aggregation before the shuffle."""
        sums = (
            f"sum({weight} * get(embedding, {dimension}))"
            for dimension in range(self._width)
        )
        return expr(f"array({', '.join(sums)})")

    def pool(self, ratings: DataFrame) -> DataFrame:
        """Return each user's rating-weighted embedding sum, raw and normalized by the weights' sum and L2 norm."""
        sums = (
            self._attach(ratings.where("rating IS NOT NULL"))
            .groupBy("user_id")
            .agg(
                count("*").alias("n"),
                self._sum("rating").alias("pooled_sum"),
                expr("sum(rating) AS mean"),
                expr("sqrt(sum(rating * rating)) AS sqrtn"),
            )
        )
        scaled = (
            f"transform(pooled_sum, x -> try_divide(x, {name})) AS pooled_{name}"
            for name in ("mean", "sqrtn")
        )
        return sums.selectExpr("user_id", "n", "pooled_sum", *scaled)

    def recommend(self, ratings: DataFrame, k: int) -> DataFrame:
        """Return each user's top `k` unrated movies as (`user_id`, `rank`, `movie_id`, `score`).

        Ties go to the lower movie ID.
        """

        def recommend_from_block(batch: pa.RecordBatch, block: Block) -> pa.RecordBatch:
            scores = _score_block(batch, block)
            histories = split_lists(batch["seen"])
            for user_scores, seen in zip(scores, histories):
                user_scores[block.positions(seen)] = -np.inf
            user_idx, movie_idx, rank = _top_k_per_row(scores, k)
            scaled = (
                scores[user_idx, movie_idx]
                / np.sqrt(list(map(len, histories)))[user_idx]
            )
            columns = [
                batch["user_id"].take(user_idx),
                (rank + 1).astype(np.int32),
                block.ids[movie_idx],
                scaled,
            ]
            return pa.record_batch(columns, ["user_id", "rank", "movie_id", "score"])

        users = self._attach(ratings.select("user_id", "movie_id").distinct()).groupBy(
            "user_id"
        )
        users = users.agg(
            sort_array(collect_list("movie_id")).alias("seen"),
            self._sum().alias("query"),
        )
        candidates = self._catalog.apply(
            users,
            recommend_from_block,
            "user_id bigint, rank int, movie_id bigint, score double",
        )
        return (
            candidates
            if self._catalog.is_one_block
            else top_k(candidates, ["user_id"], [desc("score"), "movie_id"], k)
        )

    def leave_one_out(
        self, ratings: DataFrame, min_rows: int = 5, max_rows: int = 1000
    ) -> DataFrame:
        """Build a leave-one-out query for each rating of users with `min_rows` to `max_rows` non-null ratings.

        `query` sums the embeddings of the user's `n_others` other ratings, and `own_score` scores the held-out movie.
        """
        rated = ratings.where("rating IS NOT NULL")
        users = (
            self._attach(rated)
            .groupBy("user_id")
            .agg((count("*") - 1).alias("n_others"), self._sum().alias("total"))
        )
        users = materialize(
            users.where(col("n_others").between(min_rows - 1, max_rows - 1))
        )
        query = zip_with("total", "embedding", lambda total, held_out: total - held_out)
        queries = join_lookup(
            self._attach(repartition_if_small(rated)), users, ["user_id"], "inner"
        ).withColumn("query", query)
        return queries.withColumn("own_score", _target_score()).drop(
            "total", "embedding"
        )

    def _count_ahead(
        self, queries: DataFrame, keys: list[str], count_fn: Callable
    ) -> DataFrame:
        """Apply `count_fn` to every catalog block and sum the counts for each query."""

        def count_block(batch: pa.RecordBatch, block: Block) -> pa.RecordBatch:
            return batch.select(keys).append_column(
                "ahead", pa.array(count_fn(batch, block), pa.int64())
            )

        counts = self._catalog.apply(
            queries, count_block, f"{queries.select(keys).schema.toDDL()}, ahead bigint"
        )
        return (
            counts
            if self._catalog.is_one_block
            else counts.groupBy(keys).agg(F.sum("ahead").alias("ahead"))
        )

    def catalog_ranks(self, queries: DataFrame) -> DataFrame:
        """Return the 1-based `rank` of the held-out movie in the full catalog for each `leave_one_out` row."""

        def count_higher_ranked(batch: pa.RecordBatch, block: Block) -> np.ndarray:
            scores, (low, high) = _score_block(batch, block), _tie_bounds(batch)
            wins_tie = block.ids < numbers(batch["movie_id"])[:, None]
            return np.count_nonzero(
                (scores > high) | ((scores >= low) & wins_tie), axis=1
            )

        counts_df = self._count_ahead(
            queries.select("line_id", "movie_id", "query", "own_score"),
            ["line_id"],
            count_higher_ranked,
        )
        return counts_df.selectExpr("line_id", "ahead + 1 AS rank")

    def rival_ranks(
        self,
        ratings: DataFrame,
        num_negatives: int = 999,
        min_rows: int = 20,
        seed: int = 0,
    ) -> DataFrame:
        """Return the 0-based `rank` of each active user's `held_out` movie among sampled negatives.

        Negatives are drawn from the user's unseen movies and rank above the held-out movie on ties.
        """

        def count_higher_ranked(batch: pa.RecordBatch, block: Block) -> list[int]:
            counts = []
            thresholds, _ = _tie_bounds(batch)
            rows = zip(
                split_lists(batch["seen"]),
                split_lists(batch["query"]),
                numbers(batch["stream"]),
                thresholds,
            )
            for seen, query, stream, threshold in rows:
                negatives = block.unseen(
                    seen, sample_indices(stream, block.total - len(seen), num_negatives)
                )
                counts.append(
                    np.count_nonzero(
                        block.vectors[negatives[negatives >= 0]] @ query >= threshold
                    )
                )
            return counts

        users = materialize(
            active_users(self._attach(ratings), min_rows).where(
                size("seen") < self._catalog.size
            )
        )
        history = self._attach(
            users.selectExpr(
                "user_id", "inline(arrays_zip(seen, times)) AS (movie_id, times)"
            )
        )
        sums = history.groupBy("user_id").agg(self._sum("double(times)").alias("query"))
        queries = self._attach(users.withColumn("movie_id", col("held_out"))).join(
            sums, "user_id"
        )
        queries = queries.withColumns(
            {
                "own_score": _target_score(),
                "stream": random_bits(seed, "rivals", "user_id"),
            }
        )
        counts_df = self._count_ahead(
            queries.drop("times", "embedding"),
            ["user_id", "held_out"],
            count_higher_ranked,
        )
        return counts_df.selectExpr("user_id", "held_out", "int(ahead) AS rank")
