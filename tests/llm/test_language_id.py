import zlib

import numpy as np
import pytest

from bronzemill.llm import fit_language_classifier, identify_languages, queries
from bronzemill.llm.language_id import NgramFeaturizer
from tests.llm.corpus import EDGE_CASE_DOCS, make_doc_rows
from tests.support import assert_rows_equal, run_duckdb

LABELLED_DOCS = [
    (1, "the weather is nice and the children play", "en", None),
    (2, "she thought that they were with them", "en", None),
    (3, "das Wetter ist schön und die Kinder spielen", "de", None),
    (4, "ich möchte nicht über die Straße gehen", "de", None),
    (5, "今天天气很好 孩子们在玩", "zh", None),
]


def test_matches_kernel_ridge_regression_when_all_texts_are_landmarks(documents):
    def extract_ngrams(text):
        padded = f" {text.lower()} "
        return {
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        }

    def compute_kernel(texts):
        train_ngrams = [extract_ngrams(row[1]) for row in LABELLED_DOCS]
        return np.array(
            [
                [len(a & b) / (len(a) * len(b)) ** 0.5 for b in train_ngrams]
                for a in map(extract_ngrams, texts)
            ]
        )

    languages = ["de", "en", "zh"]
    test_texts = ["they play with the weather", "die Kinder gehen", "天气"]
    targets = np.array(
        [[row[2] == language for language in languages] for row in LABELLED_DOCS], float
    )
    expected_scores = compute_kernel(test_texts) @ np.linalg.solve(
        compute_kernel([row[1] for row in LABELLED_DOCS]) + 0.1 * np.eye(5), targets
    )

    classifier = fit_language_classifier(
        documents(LABELLED_DOCS * 2), ridge=0.1, spectrum=NgramFeaturizer(3, 21)
    )
    predictions = (
        identify_languages(documents(make_doc_rows(test_texts)), classifier)
        .orderBy("doc_id")
        .collect()
    )

    assert [row.lang_pred for row in predictions] == ["en", "de", "zh"]
    assert [row.score for row in predictions] == pytest.approx(
        expected_scores.max(axis=1), abs=1e-3
    )


def test_edge_case_rows_get_a_prediction(documents):
    docs_df = documents(
        [*LABELLED_DOCS, *EDGE_CASE_DOCS, (6, "12 + 3 = 15", "xx", None)]
    )
    predictions = identify_languages(
        docs_df, fit_language_classifier(docs_df, texts_per_language=3)
    ).collect()
    assert len(predictions) == len(LABELLED_DOCS) + len(EDGE_CASE_DOCS) + 1
    for row in predictions:
        if any(character.isalpha() for character in row.text or ""):
            assert (
                row.lang_pred in ("de", "en", "zh")
                and 0 <= row.score <= 1
                and row.key == "mine"
            )
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_empty_training_set_predicts_undetermined(documents):
    classifier = fit_language_classifier(documents())
    assert_rows_equal(
        identify_languages(documents(LABELLED_DOCS[:1]), classifier).select(
            "lang_pred", "score"
        ),
        [("und", 0.0)],
    )
    assert identify_languages(documents(), classifier).collect() == []


def test_held_out_accuracy_exceeds_threshold(spark, sample_dir):
    labels = dict(run_duckdb(sample_dir, "SELECT doc_id, lang FROM documents")[1])
    held_out = queries.predict_languages(spark, sample_dir).where("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.97
