import random
import re
from collections import Counter

from bronzemill.llm import QualityRules, judge_quality, queries
from bronzemill.llm.quality import METRIC_COLUMNS
from tests.llm.corpus import EDGE_CASE_DOCS, make_doc_rows, random_text, split_words
from tests.support import assert_rows_equal, run_duckdb


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeated_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_metrics_match_reference_including_edge_cases(documents):
    rng = random.Random(1)
    repeated_phrase = random_text(1, 5)
    texts = [
        "".join(rng.choices(["a ", "b ", "ab", "\n", "\r\n", "#", "\U0001f3ac"], k=n))
        for n in range(150)
    ]
    texts += [
        "a " * 5,
        "a " * 6,
        *(f"{repeated_phrase} {random_text(2, n)} {repeated_phrase}" for n in (39, 40)),
        random_text(3, 9),
        random_text(3, 10),
    ]
    rows = make_doc_rows(texts) + EDGE_CASE_DOCS
    result_df = judge_quality(documents(rows))
    assert_rows_equal(
        result_df.select("doc_id", *METRIC_COLUMNS, "base_failed", "host"),
        [(row[0], *reference_metrics(row[1]), "mine") for row in rows],
    )
    assert result_df.where("kept IS NULL OR kept AND base_failed").isEmpty()


def test_removes_boilerplate_lines_per_host_and_rejects_mostly_boilerplate_documents(
    documents,
):
    footer = "All rights reserved by the owners of this site since"
    rows = [
        (n, f"{random_text(n, 30)}\n\n{footer} {2000 + n}!\n---", "en", None)
        for n in range(4)
    ]
    rows += [
        (4, f"{footer.upper()},  7\nhello there", "en", None),
        (5, f"{random_text(5, 30)}\n{footer} 1", "en", "other"),
    ]
    rows += [(n, random_text(6, 30), "en", "other") for n in range(6, 16)]

    result_df = judge_quality(documents(rows), rules=QualityRules(max_line_documents=4))

    expected = [(n, f"{random_text(n, 30)}\n\n---", 1, True) for n in range(4)] + [
        (4, "hello there", 1, False)
    ]
    expected += [(n, text, 0, True) for n, text, *_ in rows[5:]]
    assert_rows_equal(
        result_df.select("doc_id", "clean_text", "n_removed_lines", "kept"), expected
    )


def test_line_is_removed_only_above_both_count_and_share_thresholds(documents):
    texts = [
        f"{random_text(n, 30)}\n{'menu' if n < 6 else 'rare' if n < 11 else ''}"
        for n in range(20)
    ]
    result_df = judge_quality(
        documents(make_doc_rows(texts)),
        rules=QualityRules(max_line_documents=2, max_line_share=0.25),
    )
    assert_rows_equal(
        result_df.where("n_removed_lines > 0").select("doc_id"),
        [(n,) for n in range(6)],
    )


def test_empty_input_returns_no_rows(documents):
    assert judge_quality(documents()).collect() == []


def test_sample_metrics_match_reference(spark, sample_dir):
    rows = run_duckdb(sample_dir, "SELECT doc_id, text FROM documents")[1]
    report_df = queries.quality_filter_report(spark, sample_dir).select(
        "doc_id", *METRIC_COLUMNS, "base_failed"
    )
    assert_rows_equal(
        report_df, [(doc_id, *reference_metrics(text)) for doc_id, text in rows]
    )
