import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from prepmill.llm import queries
from prepmill.llm.components import connected_components
from prepmill.llm.covering import covering_masks, find_near_duplicate_edges
from prepmill.llm.simhash import SimHash
from prepmill.sources.tables import local_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_text,
    create_documents_from_texts,
    collect_column_by_doc_id,
)
from tests.support import assert_same_rows, records


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def find_pairs_within_radius(fingerprints: np.ndarray, radius: int) -> list[list[int]]:
    return np.argwhere(
        np.triu(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius, 1)
    ).tolist()


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize(
    "radius, fixed", [(0, 0), (1, 0), (2, 0), (3, 0), (3, 0x0F0F33335555), (3, -16)]
)
def test_masks_cover_all_bit_flips_within_radius(radius, fixed):
    masks = covering_masks(radius, fixed)
    assert all(mask & fixed == fixed != mask for mask in masks)
    for bits in combinations(
        [1 << bit for bit in range(64) if not fixed >> bit & 1], radius
    ):
        assert any(mask & sum(bits) == 0 for mask in masks)


@pytest.mark.parametrize("bucket_rows", [4096, 64])
def test_edges_yield_same_components_as_brute_force_on_dense_clusters(
    spark, bucket_rows
):
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(40)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 4)))
        for _ in range(3000)
    )
    fingerprints = np.unique(
        np.array(
            [centres[n % 40 * (n % 2)] ^ mask for n, mask in enumerate(flip_masks)],
            np.uint64,
        )
    )
    nodes = fingerprints.view(np.int64).tolist()
    edges = find_near_duplicate_edges(
        local_table(spark, zip(nodes), "fingerprint long"), 3, bucket_rows
    ).collect()
    assert all(edge.parent < edge.node for edge in edges)
    assert reference_connected_components(
        nodes, edges
    ) == reference_connected_components(
        nodes,
        [(nodes[a], nodes[b]) for a, b in find_pairs_within_radius(fingerprints, 3)],
    )


def test_connected_components_of_random_chain_and_star_graphs(spark):
    chain = random.Random(5).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 600)),
        (700, 701),
        (700, 701),
    ]
    directed_edges = [(max(edge), min(edge)) for edge in edges]
    result = connected_components(
        local_table(spark, directed_edges, "node long, parent long")
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert dict(result.collect()) == {
        node: root for node, root in expected.items() if node != root
    }


def test_query_matches_brute_force(spark, data):
    ids = [row.doc_id for row in data.rows("documents")]
    fingerprints = [plain_fingerprint(row.text) for row in data.rows("documents")]
    roots = reference_connected_components(
        ids,
        [
            (ids[a], ids[b])
            for a, b in find_pairs_within_radius(np.array(fingerprints, np.uint64), 3)
        ],
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", roots[doc_id])
        for doc_id, fingerprint in zip(ids, fingerprints)
    ]
    assert_same_rows(queries.near_duplicate_groups(spark, data.path), expected)


def test_edge_case_fingerprints_match_reference_implementation(spark):
    texts = [*EDGE_CASE_TEXTS, "four words tie bits", random_text(0, 70_000)]
    fingerprints = collect_column_by_doc_id(
        create_documents_from_texts(spark, texts), SimHash().fingerprint(col("text"))
    )
    assert [value % 2**64 for value in fingerprints] == list(
        map(plain_fingerprint, texts)
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark, either_size):
    text_a, text_b, text_c, text_d = (random_text(n, 4000) for n in range(4))
    rows = [
        (5, text_a),
        (3, text_a.upper() + " more"),
        (None, text_a),
        *[(7, text_b)] * 3,
        (7, text_c),
        (None, text_d),
    ]
    docs = create_documents_df(spark, [*rows, (11, ""), (10, None), (12, " \n")])
    deduplicated_df = SimHash().drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [rows[1], (7, text_b), (7, text_c), (None, text_d), (10, None)]
    assert_same_rows(
        [(row.doc_id, row.text) for row in records(deduplicated_df)], expected
    )


def test_empty_table(spark):
    assert SimHash().groups(create_documents_from_texts(spark, [])).collect() == []
