import os
import random
import struct
import zlib
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from bronzemill.llm import queries, read_token_files, tokenizing, write_token_files
from tests.llm.corpus import EDGE_CASE_DOCS, make_doc_rows, random_text
from tests.support import assert_rows_equal, get_query_plan, run_duckdb


def tokenizer_file(name=queries.TOKENIZER_NAME):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(texts, name=queries.TOKENIZER_NAME):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_BYTES", 50_000)
    rng = random.Random(1)
    encoder = tokenizing.Encoder(Path(tokenizer_file(name)).read_text())
    fragments = [*"  \n\n\t\r\x0b\x1c\x00\x85\xa0\u2003\u2029\u3000.,'!1éíà×яω中\u0301"]
    fragments += ["the", "'s", "'ll", "<|endoftext|>"]
    for batch_size in (2000, 1, 2000, 2000):
        texts = ["".join(rng.choices(fragments, k=n % 14)) for n in range(batch_size)]
        token_ids, offsets = encoder.encode(pa.array(texts))
        assert [
            token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == reference_token_ids(texts, name)


def test_edge_case_rows_round_trip_as_contiguous_ordered_stream(
    spark, documents, tmp_path
):
    rows = EDGE_CASE_DOCS + make_doc_rows([random_text(n, n) for n in range(50)])[::-1]
    write_token_files(
        documents(rows), str(tmp_path / "a[1]"), tokenizer_file(), end_id=2
    )
    actual = read_token_files(spark, str(tmp_path / "a[1]")).orderBy("start").collect()

    expected = [
        (row[0], [*token_ids, 2])
        for row, token_ids in zip(rows, reference_token_ids(row[1] for row in rows))
    ]
    assert_rows_equal([(row.doc_id, row.ids) for row in actual], expected)
    assert [row.doc_id for row in actual] == sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [row.start for row in actual] == [
        0,
        *(row.start + len(row.ids) for row in actual[:-1]),
    ]


def test_orc_stripes_and_indexes_enable_data_skipping_on_doc_id(
    spark, documents, tmp_path
):
    rows = [(2 * n, random_text(n, 40), "en", "web") for n in range(6000)]
    write_token_files(
        documents(rows), str(tmp_path), tokenizer_file(), 2, stripe_bytes=1 << 16
    )
    files = [orc.ORCFile(path) for path in (tmp_path / "tokens").glob("*.orc")]
    assert sum(file.nstripes for file in files) > len(files)
    assert {(file.file_version, file.row_index_stride) for file in files} == {
        ("0.12", 1000)
    }
    assert "EqualTo(doc_id,7)" in get_query_plan(
        read_token_files(spark, str(tmp_path)).where("doc_id = 7")
    )

    def count_scanned_rows(doc_id):
        lookup_df = spark.read.orc(str(tmp_path / "tokens")).where(f"doc_id = {doc_id}")
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert count_scanned_rows(5001) == 0 < count_scanned_rows(5000) <= 1000


def test_empty_input_exports_empty_corpus(documents):
    assert queries.export_tokens(documents()).collect() == []


def test_sample_checksums_match_reference_tokenizer(spark, sample_dir):
    doc_ids, texts = zip(
        *run_duckdb(sample_dir, "SELECT doc_id, text FROM documents ORDER BY 1")[1]
    )
    expected, start = [], 0
    for doc_id, token_ids in zip(doc_ids, reference_token_ids(texts)):
        expected.append(
            (
                doc_id,
                start,
                len(token_ids) + 1,
                zlib.crc32(struct.pack(f"<{len(token_ids) + 1}I", *token_ids, 2)),
            )
        )
        start += len(token_ids) + 1
    assert_rows_equal(queries.token_file_checksums(spark, sample_dir), expected)
