"""Quality filtering: per-document text metrics and per-host boilerplate removal.

Uses only built-in functions. Boilerplate detection shuffles only line hashes and counts; text is
shuffled only if the caller keeps a text column in the result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    get,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from bronzemill.functions.columns import quote_identifier
from bronzemill.llm.expressions import (
    WORD,
    array_sum,
    let,
    extract_matches,
    positions_covered,
    row_key,
    text_or_empty,
)
from bronzemill.llm.frames import checkpoint_to_storage, aggregate_by_key, enrich_by_key
from bronzemill.scratch import scratch_folder

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_FILTER_RESULT_COLUMNS = ("base_failed", "n_removed_lines", "depleted", "kept")
_SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for ``judge_quality``.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` percent of them are in repeated n-grams of ``repeat_window`` words.
    A line is boilerplate for a host if its document frequency exceeds both ``max_line_documents`` and
    ``max_line_share`` of the host's documents. A document is ``depleted`` if removing boilerplate
    leaves fewer than ``min_chars_left`` characters or less than ``min_share_left`` of the original count.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    max_line_documents: int = 5
    max_line_share: float = 0.01
    min_chars_left: int = 40
    min_share_left: float = 0.2


def judge_quality(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics, remove per-host boilerplate, and flag the documents to keep.

    Words are split on ASCII whitespace, and lines on line feeds. Adds:

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
      earlier line) and ``n_repeat_words``, all computed on the original text;
    - ``clean_text`` and ``n_removed_lines``;
    - ``base_failed``, ``depleted``, and ``kept`` (true if neither flag is set).

    Lines are normalized for comparison: lowercased, stripped of punctuation and whitespace, and with all
    numbers treated as equal. Lines without a letter or digit are never removed. Documents with identical
    text count once, so copies and duplicate rows do not inflate line frequencies; ids may be null or
    non-unique. A null host is treated as a separate host. Null or empty text has all-zero metrics, fails,
    and is left unchanged. Long text is not truncated. Empty input returns no rows, and the added columns
    overwrite existing columns of the same name.
    """
    key = row_key(quote_identifier(host))
    profiles = docs.select(
        key.alias("key"),
        xxhash64(quote_identifier(host)).alias("host"),
        xxhash64("text").alias("content"),
        let(
            text_or_empty(), lambda text: _compute_metrics(text, rules.repeat_window)
        ).alias("measures"),
        _hash_lines(text_or_empty(), xxhash64(quote_identifier(host))).alias("lines"),
    )
    with scratch_folder(docs.sparkSession, "profiles") as folder:
        profiles = checkpoint_to_storage(profiles, folder)
        filter_results = checkpoint_to_storage(
            _apply_quality_rules(profiles, _find_boilerplate(profiles, rules), rules)
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        clean_text = when(
            result["removed"].isNotNull(), _remove_lines(col("text"), result["removed"])
        )
        return {
            name: result[name] for name in (*METRIC_COLUMNS, *_FILTER_RESULT_COLUMNS)
        } | {"clean_text": coalesce(clean_text, "text")}

    return enrich_by_key(docs, key, filter_results, build_output_columns)


def _compute_metrics(text: Column, ngram_size: int) -> Column:
    def build_metrics(words: Column) -> Column:
        non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
        values = (
            size(words),
            length(concat_ws("", words)),
            regexp_count(text, lit(_SYMBOL_PATTERN)),
            let(
                non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            when(
                size(words) > ngram_size, _count_repeated_words(words, ngram_size)
            ).otherwise(0),
        )
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(METRIC_COLUMNS, values)
            )
        )

    return let(extract_matches(text, WORD), build_metrics)


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by repeated n-grams. N-grams are compared by 64-bit hash after a single sort."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                get(sorted_ngrams, i - 1)["hash"], get(sorted_ngrams, i + 1)["hash"]
            )

        return F.filter(sorted_ngrams, is_duplicate)["start"]

    def count_covered_words(hashes: Column) -> Column:
        ngrams = transform(
            hashes, lambda value, i: struct(value.alias("hash"), i.alias("start"))
        )
        n_covered = positions_covered(
            let(sort_array(ngrams), find_duplicate_starts), ngram_size
        )
        return when(size(array_distinct(hashes)) < size(hashes), n_covered).otherwise(0)

    starts = sequence(lit(1), size(words) - ngram_size + 1)
    return let(
        transform(starts, lambda start: xxhash64(F.slice(words, start, ngram_size))),
        count_covered_words,
    )


def _hash_lines(text: Column, host: Column) -> Column:
    """Return each line's ``number``, ``chars`` and ``line`` (a hash of the host and normalized text).

    Lines that are empty after normalization are omitted.
    """

    def build_line_entry(line: Column, line_number: Column) -> Column:
        alphanumeric = regexp_replace(lower(line), r"[^\p{L}\p{M}\p{N}]+", "")
        normalized = regexp_replace(alphanumeric, r"\p{N}+", "0")
        line_hash = let(
            normalized, lambda value: when(value != "", xxhash64(host, value))
        )
        return struct(
            line_number.alias("number"),
            length(line).alias("chars"),
            line_hash.alias("line"),
        )

    return F.filter(
        transform(split(text, "\n"), build_line_entry),
        lambda entry: entry["line"].isNotNull(),
    )


def _find_boilerplate(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the boilerplate line numbers and their total character count for each affected document."""
    lines = profiles.select("key", "host", "content", inline("lines"))
    n_documents = count_distinct("content")
    host_counts = aggregate_by_key(
        profiles, "host", n_documents.alias("host_documents")
    )
    frequent_lines = (
        lines.groupBy("host", "line")
        .agg(n_documents.alias("n_documents"))
        .where(col("n_documents") > rules.max_line_documents)
        .join(host_counts, "host")
        .where(col("n_documents") > rules.max_line_share * col("host_documents"))
    )
    removed_lines = collect_set(struct("number", "chars"))
    return (
        lines.join(frequent_lines.select("line"), "line")
        .groupBy("key")
        .agg(
            removed_lines["number"].alias("removed"),
            array_sum(removed_lines["chars"]).alias("removed_chars"),
        )
    )


def _apply_quality_rules(
    profiles: DataFrame, boilerplate: DataFrame, rules: QualityRules
) -> DataFrame:
    metrics = profiles.select(
        "key", "measures.*", array_sum(col("lines.chars")).alias("chars")
    ).distinct()
    n_words = col("n_words")
    remaining_chars = col("chars") - col("removed_chars")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    is_too_short = (remaining_chars < rules.min_chars_left) | (
        remaining_chars < rules.min_share_left * col("chars")
    )
    depleted = coalesce(is_too_short, lit(False))
    n_removed = zeroifnull(array_size("removed")).cast("long")
    result_columns = dict(
        zip(
            _FILTER_RESULT_COLUMNS,
            (base_failed, n_removed, depleted, ~base_failed & ~depleted),
        )
    )
    return (
        metrics.join(boilerplate, "key", "left")
        .withColumns(result_columns)
        .drop("chars", "removed_chars")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return transform(
            array_except(sequence(lit(0), size(lines) - 1), line_numbers),
            lambda i: lines[i],
        )

    return array_join(let(split(text, "\n"), filter_lines), "\n")
