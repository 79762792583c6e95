import statistics
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql.functions import col, explode, lit, sequence, when

from bronzemill.llm import mix_sources, queries
from bronzemill.llm.mixing import permute_index
from tests.llm.corpus import EDGE_CASE_DOCS, make_doc_rows, random_text, split_words
from tests.support import assert_rows_equal, get_query_plan


def redistribute_targets(source_sizes):
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([5, 2, 1]),
        )
    )
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = 1.5 * sum(source_sizes.values()) - sum(
            capped_targets.values()
        )
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 2 * source_sizes[source]
            for source in uncapped_weights
            if targets[source] > 2 * source_sizes[source]
        }
        if not newly_capped:
            return targets | capped_targets
        capped_targets |= newly_capped


def make_unique_word_docs(source, n_docs):
    """Build documents in which every word is unique, so each word can be traced in the output."""
    return make_doc_rows(
        [" ".join(f"{source}{n}.{i}" for i in range(n % 23)) for n in range(n_docs)],
        source=source,
    )


def test_permute_index_is_a_permutation_for_every_size(spark):
    indices_df = spark.range(1, 70).select(
        col("id").alias("size"), explode(sequence(lit(0), col("id") - 1))
    )
    rows = indices_df.select(
        "size", "col", permute_index(col("col"), col("size"), lit(7))
    ).collect()
    assert_rows_equal(
        [(size, permuted) for size, _, permuted in rows],
        [(size, index) for size, index, _ in rows],
    )
    assert sum(index == permuted for _, index, permuted in rows) < len(rows) / 10


def test_each_source_meets_its_target_including_edge_cases(documents):
    rows = EDGE_CASE_DOCS + [(1, None, "en", "void")]
    for scale, source in enumerate(["Z", "a", "é", "\uffff", "\U0001f3ac"], 1):
        rows += make_doc_rows(
            [random_text(seed, 70 * scale**2) for seed in range(9)], 10 * scale, source
        )
    source_sizes = Counter()
    sampled_word_counts = Counter()
    for _, text, _, source in rows:
        source_sizes[source] += len(split_words(text))
    targets = redistribute_targets(source_sizes)

    usage_df = queries.build_training_mix(documents(rows)).usage()

    actual = usage_df.collect()
    expected = [
        (doc_id, len(split_words(text)), source_sizes[source], float(targets[source]))
        for doc_id, text, _, source in rows
    ]
    assert_rows_equal([row[:4] for row in actual], expected)
    for row in actual:
        sampled_word_counts[row.source] += row.taken
        assert row.taken <= 2 * row.size
    assert dict(sampled_word_counts) == pytest.approx(targets, abs=0.5)
    assert "Python" not in get_query_plan(usage_df)


def test_blocks_and_documents_contain_same_words_regardless_of_partitioning(
    documents, setting
):
    docs_df = documents(
        make_unique_word_docs("a", 400) + make_unique_word_docs("b", 150)
    )
    options = {
        "weight": lit(1),
        "volume": 0.9,
        "block_words": 8,
        "blocks_per_shard": 40,
    }
    mixture = mix_sources(docs_df, **options)
    blocks = mixture.blocks().collect()

    word_counts = Counter(word for block in blocks for word in block.words)
    assert word_counts == Counter(
        word for row in mixture.documents().collect() for word in split_words(row.text)
    )
    assert {(word[0], n) for word, n in word_counts.items()} == {
        ("a", 1),
        ("b", 1),
        ("b", 2),
    }
    assert sum(len(block.words) != 8 for block in blocks) <= 3
    assert len({block[:2] for block in blocks}) == len(blocks)
    a_blocks_per_shard = Counter(
        block.shard for block in blocks if block.source == "a" and block.shard < 14
    )
    assert (
        statistics.mean(a_blocks_per_shard.values()) == pytest.approx(20, abs=3)
        and statistics.stdev(a_blocks_per_shard.values()) > 1
    )

    setting("spark.sql.shuffle.partitions", "5")
    assert_rows_equal(mix_sources(docs_df.repartition(2), **options).blocks(), blocks)


def test_duplicate_rows_get_distinct_block_positions(documents):
    mixture = mix_sources(
        documents([(1, "a b c", "en", "web")] * 200), lit(1), block_words=4
    )
    blocks = mixture.blocks().collect()
    assert Counter(word for block in blocks for word in block.words) == dict.fromkeys(
        "abc", 200
    )
    assert {len(block.words) for block in blocks} == {4}


def test_null_weight_source_is_excluded_and_remaining_source_is_capped(documents):
    docs_df = documents(
        [(1, "a  b\nc", "en", "used"), (2, "d e f g h i j", "en", "unused")]
    )
    mixture = mix_sources(docs_df, when(col("source") == "used", 1))
    assert_rows_equal(
        mixture.documents(), documents([(1, "a  b\nc", "en", "used")] * 2)
    )


def test_empty_input_returns_empty_mix(documents):
    assert queries.build_training_mix(documents()).usage().collect() == []
