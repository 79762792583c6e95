import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from bronzemill.llm import (
    drop_near_duplicates,
    hyperminhash,
    mark_near_duplicates,
    near_duplicates,
    queries,
)
from bronzemill.llm.components import connected_components
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    split_lowercase_words,
    make_doc_rows,
    random_text,
)
from tests.support import assert_rows_equal, run_duckdb


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return components


def brute_force_duplicate_groups(rows, shingle_size):
    def extract_shingles(words):
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingle_sets = [extract_shingles(split_lowercase_words(row[1])) for row in rows]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a
        and 4 * len(a) <= 5 * len(b) <= 7 * len(a)
        and 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]
    for i, members in reference_components(range(len(rows)), edges).items():
        component_id = min(
            (rows[j][0] for j in members if rows[j][0] is not None), default=None
        )
        yield rows[i][0], len(shingle_sets[i]), component_id, rows[i][0] == component_id


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def test_connected_components_handles_paths_hubs_self_loops_and_nulls(frame):
    path = random.Random(3).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *[(999, leaf) for leaf in range(100, 300)] * 2,
        (500, 500),
    ]
    components = reference_components({node for edge in edges for node in edge}, edges)
    result_df = connected_components(
        frame("a long, b long", [*edges, (None, 5), (None, None)])
    )
    assert_rows_equal(
        result_df,
        [
            (node, min(members))
            for node, members in components.items()
            if node != min(members)
        ],
    )


def test_jaccard_estimate_is_unbiased_and_collisions_match_expected_count():
    rng = np.random.default_rng(2)
    size = 4500
    n_pairs = 300

    def build_sketches(hash_sets):
        return hyperminhash.build_sketches(
            np.sort(hash_sets).ravel(), np.arange(n_pairs + 1) * size
        )

    hashes = rng.integers(2**64, size=(n_pairs, 2 * size), dtype=np.uint64)
    sizes = np.full(n_pairs, size)
    base, similar, disjoint = (
        build_sketches(hashes[:, start : start + size]) for start in (0, 500, size)
    )
    assert hyperminhash.estimate_jaccard(base, similar, sizes, sizes)[
        0
    ].mean() == pytest.approx(0.8, abs=0.005)
    assert (base == disjoint).sum() == pytest.approx(
        hyperminhash.expected_collisions(sizes, sizes).sum(), abs=10
    )


@pytest.mark.parametrize("union", [10, 50, 300, 1000])
def test_pairs_at_threshold_share_an_lsh_band_and_unrelated_pairs_do_not(union):
    n_pairs = 2000
    size = union * 9 // 10
    band_width = hyperminhash.band_width(0.8, 1e-5)
    hashes = np.random.default_rng(union).integers(
        2**64, size=(n_pairs, union), dtype=np.uint64
    )
    left_keys, right_keys = (
        hyperminhash.band_keys(
            hyperminhash.build_sketches(
                np.sort(hash_sets).ravel(), np.arange(n_pairs + 1) * size
            ),
            band_width,
        )
        for hash_sets in (hashes[:, :size], hashes[:, -size:])
    )
    assert (left_keys == right_keys).any(axis=1).all() and not (
        left_keys[1:] == right_keys[:-1]
    ).any()


def test_applies_exact_similarity_threshold_and_handles_edge_cases(documents):
    words = random_text(1, 104).split()
    at_threshold = " ".join(words[:84])
    below_threshold = " ".join(words[21:])
    texts = [
        " ".join(words),
        at_threshold,
        below_threshold,
        "Two WORDS",
        "two\t\nwords ",
        "two",
        "words two",
        "É",
        "é",
        "a " * 9,
        "a " * 5,
    ]
    rows = (
        make_doc_rows(texts)
        + EDGE_CASE_DOCS
        + [(77, EDGE_CASE_DOCS[3][1], "en", "web")]
    )
    result_df = mark_near_duplicates(documents(rows)).select(
        "doc_id", "n_shingles", "component_id", "kept", "node"
    )
    assert_rows_equal(
        result_df, [(*row, "mine") for row in brute_force_duplicate_groups(rows, 5)]
    )


def test_large_groups_near_threshold_match_brute_force(documents):
    rng, base_text, revision = (
        random.Random(4),
        random_text(2, 120),
        random_text(3, 200),
    )
    texts = [
        apply_random_edits(base_text, rng, rng.randint(1, 4)) for _ in range(250)
    ] + [random_text(4, 30)] * 100
    texts += [revision := apply_random_edits(revision, rng, 4) for _ in range(12)]
    rng.shuffle(texts)
    result_df = mark_near_duplicates(
        documents(make_doc_rows(texts)), block_shingles=4000
    )
    assert_rows_equal(
        result_df.select("doc_id", "n_shingles", "component_id", "kept"),
        brute_force_duplicate_groups(make_doc_rows(texts), 5),
    )


def test_pages_sharing_a_template_avoid_pairwise_comparison(documents):
    template = random_text(6, 150)
    pages = [f"{template} {random_text(seed, 30)}" for seed in range(1000, 1300)]
    rows = make_doc_rows([*pages, *(f"{page} more" for page in pages[:30])])

    def links_in_spy(candidates_df, *args, original=near_duplicates._links_in):
        candidate_counts.append(candidates_df.count())
        return original(candidates_df, *args)

    candidate_counts = []
    with patch.object(near_duplicates, "_links_in", links_in_spy):
        result_df = mark_near_duplicates(documents(rows), block_shingles=1000)
    assert_rows_equal(
        result_df.select("doc_id", "n_shingles", "component_id", "kept"),
        brute_force_duplicate_groups(rows, 5),
    )
    assert sum(candidate_counts[1:]) < len(rows)


def test_detects_duplicates_at_threshold_in_oversized_bucket(documents):
    template = random_text(6, 84)
    suffix_lengths = [10, 10, 11, *[25] * 200]
    rows = make_doc_rows(
        [
            f"{template} {random_text(seed, n_words)}"
            for seed, n_words in enumerate(suffix_lengths, 1000)
        ]
    )
    result_df = mark_near_duplicates(documents(rows), block_shingles=200)
    assert_rows_equal(
        result_df.where("NOT kept").select("doc_id", "component_id"), [(1, 0)]
    )


def test_drop_near_duplicates_deduplicates_identical_rows_and_preserves_columns(
    documents,
):
    text = random_text(5, 50)
    rows = [
        (None, text, "en", "a"),
        *[(3, text, "en", "b")] * 2,
        (4, f"{text} more", "en", "c"),
        (5, "", None, None),
    ]
    assert_rows_equal(
        drop_near_duplicates(documents(rows)), documents([rows[1], rows[4]])
    )


def test_empty_input_returns_no_rows(documents):
    assert mark_near_duplicates(documents()).collect() == []


def test_sample_duplicate_groups_match_brute_force(spark, sample_dir):
    rows = run_duckdb(sample_dir, "SELECT doc_id, text FROM documents")[1]
    assert_rows_equal(
        queries.near_duplicate_groups(spark, sample_dir),
        brute_force_duplicate_groups(rows, 4),
    )
