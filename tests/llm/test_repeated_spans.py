import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from bronzemill.llm import queries, remove_repeated_spans
from bronzemill.llm.suffix_arrays import build_lcp_array, merge_runs, build_suffix_array
from tests.llm.corpus import EDGE_CASE_DOCS, make_doc_rows, random_text
from tests.support import assert_rows_equal, run_duckdb


def brute_force_span_removal(texts, width):
    """Yield the removed spans and the remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[i : i + width])
        for data in encoded_texts
        for i in range(len(data) - width + 1)
    )
    for data in encoded_texts:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if window_counts[hash(data[i : i + width])] > 1:
                removal_mask[i : i + width] = b"\1" * width
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def assert_matches_brute_force(documents, rows, width, **options):
    result_df = remove_repeated_spans(documents(rows), width, **options)
    reference_results = brute_force_span_removal([row[1] for row in rows], width)
    expected = [
        (row[0], spans, kept_bytes.hex().upper(), "mine")
        for row, (spans, kept_bytes) in zip(rows, reference_results)
    ]
    assert_rows_equal(
        result_df.selectExpr("doc_id", "removed_spans", "hex(kept_bytes)", "key"),
        expected,
    )


@pytest.mark.parametrize("seed", range(30))
def test_suffix_and_lcp_arrays_match_naive_sort(seed):
    rng = random.Random(seed)
    pattern = bytes(
        rng.choices(b"\x00\x01\xff"[: rng.randint(1, 3)], k=rng.randint(1, 150))
    )
    text = (
        b"".join(pattern[rng.randint(0, 1) :] for _ in range(rng.randint(1, 6)))
        + b"\x00"
    )
    depth = rng.choice([8, 13, 64, 200])
    data = np.frombuffer(text, np.uint8)

    suffix_array = build_suffix_array(data, depth)

    prefixes = [text[start:].ljust(depth, b"\0")[:depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    expected = [len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])]
    assert build_lcp_array(data, suffix_array, depth)[1:].tolist() == expected


def test_merged_runs_are_sorted():
    rng = np.random.default_rng(1)
    runs = [
        np.sort(rng.integers(50, size=size)).astype([("v", "i8")])
        for size in (9, 0, 30, 1, 12)
    ]
    assert merge_runs(runs, "v").tolist() == sorted(np.concatenate(runs).tolist())


def test_removes_spans_of_at_least_minimum_length_and_handles_edge_cases(documents):
    at_min_length = random_text(1, 60)[:200]
    below_min_length = random_text(2, 60)[:199]
    split_passage = random_text(3, 80)[:300]
    texts = [
        f"<{at_min_length}>",
        f"[{at_min_length}]",
        f"<{below_min_length}>",
        f"[{below_min_length}]",
        split_passage,
        split_passage[:150],
        split_passage[150:],
    ]
    texts += [
        "x" * 200,
        "y" * 201,
        "ab" * 101,
        f"{random_text(4, 50)} and {random_text(4, 50)}",
        f"é{'ü' * 99}à",
        f"è{'ü' * 99}á",
    ]
    assert_matches_brute_force(documents, make_doc_rows(texts) + EDGE_CASE_DOCS, 200)


@pytest.mark.parametrize("width, shard_bytes", [(8, 64), (37, 500)])
def test_finds_repeated_spans_across_many_small_shards(documents, width, shard_bytes):
    rng = random.Random(width)
    shared_text = random_text(5, 300)

    def sample_excerpt():
        start = rng.randrange(len(shared_text))
        return shared_text[start : start + rng.randint(1, 3 * width)] + rng.choice(
            ["", "é", "\0", "中"]
        )

    texts = [
        "".join(sample_excerpt() for _ in range(rng.randint(0, 3))) for _ in range(60)
    ]
    texts += [
        f"{random_text(seed, 9)} {shared_text[:90]} {seed}" for seed in range(100, 300)
    ]
    assert_matches_brute_force(
        documents, make_doc_rows(texts), width, shard_bytes=shard_bytes
    )


def test_split_multibyte_character_becomes_replacement_character(documents):
    result_df = remove_repeated_spans(
        documents(make_doc_rows(["12345678é!", "12345678è?"])), 8
    )
    assert_rows_equal(result_df.select("kept_text"), [("\ufffd!",), ("\ufffd?",)])


def test_empty_input_returns_no_rows(documents):
    assert remove_repeated_spans(documents()).collect() == []


def test_sample_report_matches_brute_force(spark, sample_dir):
    doc_ids, texts = zip(
        *run_duckdb(sample_dir, "SELECT doc_id, text FROM documents")[1]
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, (spans, kept_bytes) in zip(
            doc_ids, texts, brute_force_span_removal(texts, 200)
        )
    ]
    assert_rows_equal(queries.repeated_span_report(spark, sample_dir), expected)
