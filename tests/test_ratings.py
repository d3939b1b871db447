"""Tests that compare the recommender plans with per-user reference implementations."""

import base64
import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from prepmill.plans.ratings import recommending
from tests.support import (
    Record,
    assert_count_near_mean,
    assert_same_rows,
    group_by_key,
    records,
)


@pytest.fixture(scope="module")
def genres(data):
    return {
        movie.movie_id: sorted(set((movie.genres or "").split("|")) - {""})
        for movie in data.rows("movies")
    }


@pytest.fixture(scope="module")
def histories(data, genres):
    """Return the train/eval split and rating history of each user who passes the rating count filters."""
    user_histories = {}
    for user, rows in group_by_key(
        (row for row in data.rows("ratings") if row.movie_id in genres),
        lambda row: row.user_id,
    ).items():
        is_eval = int(hashlib.md5(str(user).encode()).hexdigest(), 16) % 100 < 20
        ranked = sorted(
            (Record(row, rating=row.rating or 0.0) for row in rows),
            key=lambda r: (-r.rating, -r.movie_id, r.line_id),
        )
        if len(rows) >= 5 and not (is_eval and len(rows) > 1000):
            user_histories[user] = (
                ("eval", ranked) if is_eval else ("train", ranked[:200])
            )
    return user_histories


@pytest.fixture(scope="module")
def plain_examples(histories, genres):
    examples = []
    for user, (split, history) in histories.items():
        entries = [(row.line_id, row.movie_id, row.rating) for row in history]
        for line_id, movie_id, label in entries:
            context = [entry for entry in entries if entry[0] != line_id]
            ratings_by_genre = dict(
                sorted(
                    group_by_key(
                        ((g, r) for _, m, r in context for g in genres[m]),
                        lambda pair: pair[0],
                    ).items()
                )
            )
            profile = (
                list(ratings_by_genre),
                list(map(len, ratings_by_genre.values())),
                [
                    sum(r for _, r in group) / len(context)
                    for group in ratings_by_genre.values()
                ],
            )
            examples.append(
                (
                    line_id,
                    split,
                    user,
                    movie_id,
                    label,
                    [e[1] for e in context],
                    [e[2] for e in context],
                    *profile,
                )
            )
    return examples


@pytest.fixture(scope="module")
def embedded(data):
    """Return the IDs, vectors and per-user ratings of movies with embeddings. `at` is the embedding row index."""
    movies = sorted(
        (movie for movie in data.rows("movies") if movie.embedding),
        key=lambda movie: movie.movie_id,
    )
    id_to_index = {movie.movie_id: i for i, movie in enumerate(movies)}
    rows = (
        Record(row, at=id_to_index[row.movie_id])
        for row in data.rows("ratings")
        if row.movie_id in id_to_index
    )
    return (
        list(id_to_index),
        np.array([movie.embedding for movie in movies]),
        group_by_key(rows, lambda row: row.user_id),
    )


@pytest.fixture
def tiny(spark):
    """Return ratings and a 12-movie catalog in which user 0 has rated every movie multiple times."""
    movies_df = spark.range(12).selectExpr(
        "3 * id AS movie_id",
        "'War' AS genres",
        "array(float(id % 5), float(1 - id % 3)) AS embedding",
    )
    ratings_df = spark.range(90).selectExpr(
        "id AS line_id",
        "if(id < 60, 0, id % 5 + 1) AS user_id",
        "id % 12 * 3 AS movie_id",
        "5D AS rating",
        "id % 7 AS rated_at",
    )
    return ratings_df, movies_df


def _split_leave_last_out(
    ratings_by_user: dict[int, list[Record]],
) -> dict[int, tuple[Record, list[Record]]]:
    ordered = {
        user: sorted(
            rows,
            key=lambda r: (r.rated_at is not None, r.rated_at, r.movie_id, r.line_id),
        )
        for user, rows in ratings_by_user.items()
    }
    return {
        user: (rows[-1], rows[:-1]) for user, rows in ordered.items() if len(rows) >= 20
    }


def _assert_uniform_over_unseen(
    catalog: set[int], samples_and_seen: list[tuple[list[int], set[int]]]
) -> None:
    counts = Counter()
    seen_correction = Counter()
    base_expected_count = 0.0
    for sampled, seen in samples_and_seen:
        assert seen.isdisjoint(sampled)
        counts.update(sampled)
        base_expected_count += (
            sampling_rate := len(sampled) / max(len(catalog) - len(seen), 1)
        )
        seen_correction.update(dict.fromkeys(seen, sampling_rate))
    assert set(counts) <= catalog
    for movie_id in catalog:
        assert_count_near_mean(
            counts[movie_id], max(base_expected_count - seen_correction[movie_id], 0)
        )


def test_top_k_recommendations(spark, data, embedded):
    (movie_ids, vectors, ratings_by_user), expected = embedded, []
    for user, rows in ratings_by_user.items():
        seen = {row.at for row in rows}
        scores = vectors @ vectors[list(seen)].sum(axis=0) / math.sqrt(len(seen))
        top_indices = [
            i for i in np.argsort(-scores, kind="stable").tolist() if i not in seen
        ][:100]
        expected += [
            (user, rank, movie_ids[i], float(scores[i]))
            for rank, i in enumerate(top_indices, 1)
        ]
    assert_same_rows(recommending.recommend_top_k(spark, data.path), expected)


def test_ranking_metrics(spark, data, embedded):
    (_, vectors, ratings_by_user), ranks = embedded, []
    for rated in (
        [row for row in rows if row.rating] for rows in ratings_by_user.values()
    ):
        total = vectors[[row.at for row in rated]].sum(axis=0)
        for row in (
            row for row in rated if row.rating >= 4.5 and 5 <= len(rated) <= 1000
        ):
            ranks.append(
                np.argsort(vectors @ (vectors[row.at] - total), kind="stable")
                .tolist()
                .index(row.at)
                + 1
            )
    r = np.array(ranks)
    expected = [
        (k, len(r), np.mean(r <= k), np.mean(r <= k) / k, np.mean((r <= k) / r))
        for k in (1, 2, 3, 4, 5, 10, 20, 35, 50, 75, 100)
    ]
    assert_same_rows(recommending.ranking_metrics(spark, data.path), expected)


def test_hit_rate_and_ndcg_with_sampled_negatives(spark, data, embedded):
    vectors = embedded[1]
    splits = _split_leave_last_out(embedded[2])
    rows = records(recommending.hit_rate_ndcg(spark, data.path))
    assert {row.user_id: row.held_out for row in rows} == {
        user: held_out.movie_id for user, (held_out, _) in splits.items()
    }
    for row in rows:
        held_out = splits[row.user_id][0]
        history = [r.at for r in splits[row.user_id][1]]
        scores = vectors @ vectors[history].sum(axis=0)
        outrank_prob = np.mean(np.delete(scores, history) >= scores[held_out.at])
        assert_count_near_mean(
            row.rank, 999 * outrank_prob, 999 * outrank_prob * (1 - outrank_prob)
        )
        assert (row.hit, row.ndcg) == (
            row.rank < 10,
            pytest.approx((row.rank < 10) / math.log2(row.rank + 2)),
        )
