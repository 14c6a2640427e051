"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from laneledger.llm import jaccard, lsh_forest, queries
from tests.comparing import collect_multiset, collect_by_key, collect_rows
from tests.llm.corpora import (
    Rows,
    create_documents_df,
    replace_words,
    id_order,
    generate_prose,
    read_rows,
)


def brute_force_links(rows: Rows) -> dict[tuple[int, int], float]:
    inverted_index, set_sizes = defaultdict(list), []
    for row_index, (_, text) in enumerate(rows):
        words = text.lower().encode().split()
        shingles = {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        set_sizes.append(len(shingles))
        for shingle in shingles:
            inverted_index[shingle].append(row_index)
    intersection_sizes = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    similarities = {
        (a, b): n / (set_sizes[a] + set_sizes[b] - n)
        for (a, b), n in intersection_sizes.items()
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def brute_force_classes(rows: Rows) -> Counter:
    edges = brute_force_links(rows)
    cluster_ids = [doc_id for doc_id, _ in rows]
    while unmerged_edges := [
        (a, b) for a, b in edges if cluster_ids[a] != cluster_ids[b]
    ]:
        for a, b in unmerged_edges:
            cluster_ids[a] = cluster_ids[b] = min(
                cluster_ids[a], cluster_ids[b], key=id_order
            )
    degrees = Counter(row_index for pair in edges for row_index in pair)
    return Counter(
        (doc_id, cluster_ids[row_index], degrees[row_index])
        for row_index, (doc_id, _) in enumerate(rows)
    )


def test_near_duplicate_report_matches_brute_force(spark, corpus):
    clusters = queries.near_copy_classes(spark, corpus)

    assert collect_multiset(clusters) == brute_force_classes(read_rows(corpus))


def test_large_clusters_and_long_chains_preserve_edges_across_blocks(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(jaccard, "_BLOCK_TEXTS", 40)
    large_cluster = [
        replace_words(generate_prose(1, 90), n % 90, word=f"word{n}")
        for n in range(300)
    ]
    chain = [
        " ".join(generate_prose(2, 400).split()[n : n + 100]) for n in range(0, 200, 8)
    ]
    texts = large_cluster + chain + [generate_prose(1, 90)] * 300
    docs = create_documents_df(spark, texts)

    assert collect_multiset(
        jaccard.cluster_near_duplicates(docs)
    ) == brute_force_classes(list(enumerate(texts)))
    assert sorted(collect_rows(jaccard.drop_near_duplicates(docs), "doc_id")) == [
        (0,),
        (300,),
    ]


def test_drops_near_duplicates_missed_by_first_block_pass(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_BLOCK_TEXTS", 1)
    shared_prefix_texts = [
        f"{generate_prose(1, 150)} {generate_prose(n, 30)}" for n in range(2, 14)
    ]
    near_duplicates = [replace_words(text, 170) for text in shared_prefix_texts]

    deduplicated_df = jaccard.drop_near_duplicates(
        create_documents_df(spark, shared_prefix_texts + near_duplicates)
    )

    assert sorted(collect_rows(deduplicated_df, "doc_id")) == [(n,) for n in range(12)]


def test_similarity_threshold_is_inclusive(spark):
    words = generate_prose(1, 104).split()
    texts = [
        " ".join(words),
        " ".join(words[:84]),
        " ".join(words[21:]),
        " ".join(words),
    ]

    assert collect_rows(
        jaccard.find_similar_pairs(create_documents_df(spark, texts))
    ) == [(0, 1, 0.8)]


def test_keeps_one_complete_row_per_cluster(odd_docs):
    deduplicated_df = jaccard.drop_near_duplicates(odd_docs)

    assert deduplicated_df.columns == odd_docs.columns
    assert collect_multiset(deduplicated_df) < collect_multiset(odd_docs)
    assert collect_by_key(
        deduplicated_df.filter("doc_id BETWEEN 9 AND 13"), "doc_id", "text"
    ) == {9: generate_prose(1, 200)}


def test_search_depths_achieve_target_recall():
    num_pairs, num_trees = 2000, 8
    hashes = np.random.default_rng(1).integers(
        1 << 32, size=(num_pairs, 100), dtype=np.uint32
    )
    offsets = np.arange(num_pairs) * 90
    left_signatures, right_signatures = (
        lsh_forest.compute_signatures(side.ravel(), offsets, num_trees)
        .flatten()
        .to_numpy()
        .view(np.uint64)
        for side in (hashes[:, :90], hashes[:, 10:])
    )

    for target_recall in (0.8, 0.9, 0.99):
        depths = np.array(
            lsh_forest.choose_search_depths(0.8, target_recall, num_trees), np.uint64
        )
        prefix_matches = (
            (left_signatures ^ right_signatures).reshape(num_pairs, num_trees)
            >> 8 * (lsh_forest.DEPTH - depths)
        ) == 0
        assert prefix_matches.any(axis=1).mean() == pytest.approx(
            target_recall, abs=0.03
        )


def test_rejects_unreachable_recall_target():
    with pytest.raises(ValueError, match="recall"):
        lsh_forest.choose_search_depths(0.1, 0.99, trees=2)
