import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from giftloom.llm import set_sketch
from giftloom.llm.components import connected_components
from giftloom.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from giftloom.runtime import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    find_connected_components,
    generate_random_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def shingles(text, size=4):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_near_duplicates(rows):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    candidate_pairs = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if not shingle_sets[a].isdisjoint(shingle_sets[b])
    ]
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]
    component_ids = find_connected_components(shingle_sets, edges)
    return sorted(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingle_sets
    )


def build_sketches(*hash_sets):
    return set_sketch.sketch(
        set_sketch.ShingleSets(
            np.concatenate(hash_sets), np.array([len(hashes) for hashes in hash_sets])
        ),
        200,
    )


def test_shingle_set_sizes_for_edge_case_texts():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["a b " * 50, "A B C D a b c d"]
    texts.append("x" * 99 + "y a b c " + "x" * 100 + " a b c")
    assert set_sketch.build_shingle_sets(pa.array(texts), 4).sizes.tolist() == [
        len(shingles(text)) for text in texts
    ]


def test_union_sketch_is_elementwise_max_of_subset_sketches():
    hashes = np.random.default_rng(0).integers(0, 2**64, 5000, dtype=np.uint64)
    subset_sketches = build_sketches(
        hashes[:1], hashes[:0], hashes[1:3000], hashes[2000:]
    )
    assert (
        subset_sketches.max(axis=0) == build_sketches(hashes)[0]
    ).all() and not subset_sketches[1].any()


def test_joint_estimate_is_accurate_with_lower_variance_than_register_matching():
    rng = np.random.default_rng(1)
    estimates = []
    match_rates = []
    for _ in range(200):
        hashes = rng.integers(0, 2**64, 1000, dtype=np.uint64)
        left, right = build_sketches(hashes[:950], hashes[450:])
        estimate, log_odds = set_sketch.estimate_similarity(
            left, 950, right[None], np.array([550]), threshold=0.5
        )
        assert -1e-9 <= log_odds[0] < set_sketch.MAX_LOG_ODDS
        estimates.append(estimate[0])
        match_rates.append((left == right).mean())
    assert (
        abs(np.mean(estimates) - 0.5) < 0.01 and abs(np.mean(match_rates) - 0.5) < 0.01
    )
    assert np.std(estimates) < 0.8 * np.std(match_rates)


def test_groups_spanning_many_blocks_match_brute_force(spark):
    rng = random.Random(0)

    def replace_random_words(words, num_edits):
        edit_indices = set(rng.sample(range(len(words)), num_edits))
        return " ".join(
            generate_random_words(rng, 1)[0] if i in edit_indices else word
            for i, word in enumerate(words)
        )

    hot_group_words = generate_random_words(rng, 120)
    sliding_window_words = generate_random_words(rng, 400)
    texts = [
        replace_random_words(hot_group_words, rng.randint(0, 6)) for _ in range(200)
    ]
    texts += [
        " ".join(sliding_window_words[start : start + 100])
        for start in range(0, 300, 8)
    ]
    for words in [generate_random_words(rng, rng.randint(5, 200)) for _ in range(40)]:
        texts += [replace_random_words(words, num_edits) for num_edits in (0, 1, 2, 4)]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    actual = find_near_duplicate_groups(
        make_documents_df(spark, rows),
        SimilarityConfig(shingle_words=4, block_weight=5000),
    )
    assert collect_sorted_rows(actual) == brute_force_near_duplicates(rows)


def test_handles_edge_case_rows_and_similarity_exactly_at_threshold(spark):
    long_doc_words = generate_random_words(random.Random(1), 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b c d e f g",
        "a b c d\te f G h",
        "É",
        "é",
        " ".join(long_doc_words),
        " ".join(long_doc_words[9000:]),
    ]
    rows = list(enumerate(texts))
    documents = with_conflicting_columns(
        make_documents_df(spark, [*rows, (None, "one"), rows[5]]),
        "bucket",
        "kept",
        "component",
    )
    expected = brute_force_near_duplicates(rows)
    assert sum(not is_kept for *_, is_kept in expected) == 3
    actual = collect_sorted_rows(
        find_near_duplicate_groups(documents, SimilarityConfig(shingle_words=4))
    )
    assert actual == [(None, 1, None, True), *sorted([*expected, expected[5]])]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(find_near_duplicate_groups(make_documents_df(spark, [])))
        == []
    )


def test_connected_components_on_graph_too_large_for_one_task(spark):
    edges = [(node, node + 1) for node in range(60)] + [
        (100, leaf) for leaf in range(101, 160)
    ]
    edges += [(-node, -node - 1) for node in range(2, 60, 2)] + [(500, 500)]
    actual = connected_components(
        create_local_df(spark, edges, "node long, other long"), links_per_task=45
    )
    assert dict(collect_sorted_rows(actual)) == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
