import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from bronzemill.llm import bloom, fit_language_model, queries, score_documents
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    split_lowercase_words,
    make_doc_rows,
    random_text,
)
from tests.support import assert_rows_equal, run_duckdb


def tokenize_words(text):
    return [*split_lowercase_words(text), None]


def baseline_score(text, counts, n_tokens):
    tokens = tokenize_words(text)
    smoothed_total = n_tokens + 0.1 * (len(counts) + 1)
    score = sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens)
    return len(tokens), sum(token in counts for token in tokens), score


def reference_trigram_scores(train_texts, texts):
    """Score texts with a reference trigram model that uses a dictionary instead of the Bloom filter."""

    def extract_ngrams(text, n):
        tokens = ["<start> "] * (n - 1) + tokenize_words(text)
        return [tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)]

    counts = Counter(
        ngram
        for text in train_texts
        for n in (1, 2, 3)
        for ngram in extract_ngrams(text, n)
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    counts["<start> ",] = counts["<start> ", "<start> "] = len(train_texts)

    def get_quantized_count(ngram):
        return counts[ngram] and (3 * 2 ** (counts[ngram].bit_length() - 1) - 1) / 2

    def estimate_probability(ngram):
        if len(ngram) == 1:
            return (get_quantized_count(ngram) + 0.1) / (
                sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)
            )
        weight = 4 * max(get_quantized_count(ngram[:-1]), 1) ** 0.75
        return (
            get_quantized_count(ngram) + weight * estimate_probability(ngram[1:])
        ) / (get_quantized_count(ngram[:-1]) + weight)

    return [
        sum(
            math.log10(estimate_probability(ngram)) for ngram in extract_ngrams(text, 3)
        )
        for text in texts
    ]


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(1)
    keys = rng.integers(2**64, size=40_000, dtype=np.uint64)
    counts = rng.zipf(1.7, 40_000)
    counts[20_000:] = 0
    bloom_filter = bloom.build_filter(keys, counts, bits_per_entry=12)
    levels = bloom.probe_levels(bloom_filter, keys)
    level_errors = levels - np.array([int(count).bit_length() for count in counts])
    assert level_errors.min() == 0 and (level_errors > 0).mean() < 0.015


@pytest.mark.parametrize(
    "max_broadcast_bytes", [1 << 28, 0], ids=["broadcast", "sharded"]
)
def test_scores_match_reference_model_including_edge_cases(
    documents, max_broadcast_bytes
):
    rng = random.Random(2)
    vocabulary = [
        "a",
        "A",
        "é",
        "É",
        "abcdefgh",
        "abcdefghi",
        "x" * 40,
        "x" * 41,
        "\0",
        "\0\0",
    ]
    rows = EDGE_CASE_DOCS + make_doc_rows(
        [" ".join(rng.choices(vocabulary, k=n)) for n in range(40)] + ["a unseen a"]
    )
    train_texts = [row[1] for row in rows[:-10]]
    counts = Counter(token for text in train_texts for token in tokenize_words(text))

    model = fit_language_model(documents(rows[:-10]), order=3, bits_per_entry=3000)
    scored_df = score_documents(
        documents(rows), model, max_broadcast_bytes=max_broadcast_bytes
    )

    scores = reference_trigram_scores(train_texts, [row[1] for row in rows])
    expected = [
        (row[0], *baseline_score(row[1], counts, counts.total()), score, "mine")
        for row, score in zip(rows, scores)
    ]
    assert_rows_equal(
        scored_df.select("doc_id", "n_tokens", "n_known", "base_score", "score", "key"),
        expected,
    )


def test_model_fit_on_empty_corpus_has_no_known_tokens(documents):
    model = fit_language_model(documents())
    scored_df = score_documents(documents(make_doc_rows(["two words"])), model)
    assert_rows_equal(
        scored_df.select("n_tokens", "n_known", "base_score", "score"),
        [(3, 0, 0.0, 0.0)],
    )
    assert score_documents(documents(), model).collect() == []


def test_sample_baseline_matches_reference_and_model_outperforms_it_on_held_out_texts(
    spark, sample_dir
):
    texts = dict(run_duckdb(sample_dir, "SELECT doc_id, text FROM documents")[1])
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in texts
    }
    counts = Counter(
        token
        for doc_id in texts
        if not is_held_out[doc_id]
        for token in tokenize_words(texts[doc_id])
    )
    n_train_tokens = counts.total()

    actual = queries.language_model_scores(spark, sample_dir).collect()

    assert_rows_equal(
        [
            (
                row.doc_id,
                row.held_out,
                row.train_tokens,
                row.n_tokens,
                row.n_known,
                row.base_score,
            )
            for row in actual
        ],
        [
            (
                doc_id,
                is_held_out[doc_id],
                n_train_tokens,
                *baseline_score(texts[doc_id], counts, n_train_tokens),
            )
            for doc_id in texts
        ],
    )
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


def test_sharded_scoring_in_multiple_batches_matches_broadcast_scoring(
    documents, monkeypatch
):
    docs_df = documents(
        make_doc_rows(random_text(seed, 50) for seed in range(40)) + EDGE_CASE_DOCS
    )
    model = fit_language_model(docs_df)
    monkeypatch.setattr("bronzemill.llm.language_model._COUNTING_BYTES", 1 << 15)
    assert_rows_equal(
        score_documents(docs_df, model, max_broadcast_bytes=0),
        score_documents(docs_df, model),
    )
