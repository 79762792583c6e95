"""Language identification using kernel ridge regression with a string kernel.

The blended-spectrum presence kernel counts the character n-grams, up to a maximum length,
that two texts share, and is normalised so that self-similarity is 1. The Nyström
method restricts the solution to a few landmark texts, which reduces all one-versus-rest problems
to one small linear system. N-grams are hashed into a fixed number of features, so model and batch
sizes are independent of corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    map_from_arrays,
    pmod,
    row_number,
    when,
    xxhash64,
)

from bronzemill.llm.frames import checkpoint_to_storage, unique_column_name
from bronzemill.scratch import scratch_folder
from bronzemill.shipping import ship_package

UNDETERMINED = "und"
_TEXTS_PER_MATMUL = 64
_FITTING_TASKS = 12
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SAMPLING_BUCKETS = 1 << 53


@dataclass(frozen=True)
class NgramFeaturizer:
    """Hashes lower-cased n-grams of 1 to ``max_length`` characters into ``2 ** bits`` features."""

    max_length: int = 4
    bits: int = 16

    def presence(self, texts: Sequence[str]) -> np.ndarray:
        """Return a boolean feature matrix with one row per text. Texts are not truncated."""
        features = np.zeros((len(texts), 1 << self.bits), bool)
        for row, text in zip(features, texts):
            code_points = np.frombuffer(
                f" {text.lower()} ".encode("utf-32-le"), np.uint32
            )
            hashes = np.zeros(len(code_points) + 1, np.uint32)
            for shift in range(min(self.max_length, len(code_points))):
                hashes = (
                    (hashes ^ (hashes >> 15))[:-1] + code_points[shift:]
                ) * _HASH_MULTIPLIER
                row[(hashes >> (32 - self.bits)).astype(np.intp)] = True
        return features

    def products(self, texts: pa.Array, matrix: np.ndarray) -> np.ndarray:
        """Multiply each text's L2-normalised presence vector by ``matrix``."""
        result = np.empty((len(texts), matrix.shape[1]))
        for start in range(0, len(texts), _TEXTS_PER_MATMUL):
            rows = slice(start, start + _TEXTS_PER_MATMUL)
            features = self.presence(texts[rows].to_pylist())
            norms = np.sqrt([np.count_nonzero(row) for row in features])
            result[rows] = features.astype(matrix.dtype) @ matrix / norms[:, None]
        return result


@dataclass(frozen=True)
class LanguageClassifier:
    """A fitted classifier. ``weights`` has one column per language: landmark features times their coefficients."""

    spectrum: NgramFeaturizer
    languages: tuple[str, ...]
    weights: np.ndarray


def fit_language_classifier(
    labelled: DataFrame,
    texts_per_language: int = 4000,
    n_landmarks: int = 256,
    ridge: float = 0.01,
    spectrum: NgramFeaturizer = NgramFeaturizer(),
) -> LanguageClassifier:
    """Fit a classifier on ``text`` and ``lang``, using at most ``texts_per_language`` full texts per language.

    The sample and the landmarks are selected by text hash, with landmarks split evenly across
    languages. Rows with a null language or no letters are ignored, and the rest are deduplicated.
    If no rows remain, the classifier always predicts ``und``. Raises ``ValueError`` if there are more
    languages than landmarks.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    valid_df = labelled.where(col("lang").isNotNull() & _has_letter()).select(
        "lang", _valid_utf8_text()
    )
    lang_counts = dict(
        valid_df.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .take(n_landmarks + 1)
    )
    if len(lang_counts) > n_landmarks:
        raise ValueError("n_landmarks must be at least the number of languages")
    if not lang_counts:
        return LanguageClassifier(
            spectrum, (UNDETERMINED,), np.zeros((1 << spectrum.bits, 1), np.float32)
        )
    languages = tuple(sorted(lang_counts))

    with scratch_folder(spark, "sample") as folder:
        sample = checkpoint_to_storage(
            _balanced_sample(valid_df, lang_counts, texts_per_language), folder
        )
        landmarks = _landmark_features(
            sample.where(col("rank") <= n_landmarks // len(languages)), spectrum
        )
        gram, moments = _normal_equations(sample, languages, landmarks, spectrum)

    features, norms = _unpack_features_and_norms(landmarks)
    landmark_kernel = features.T @ features / np.outer(norms, norms)
    coefficients = np.linalg.lstsq(
        gram + ridge * landmark_kernel, moments, rcond=1e-12
    )[0]
    return LanguageClassifier(
        spectrum,
        languages,
        features @ (coefficients / norms[:, None]).astype(np.float32),
    )


def identify_languages(docs: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1), predicted from the full ``text`` alone.

    Null texts and texts with no letters get ``und`` and 0. Ties resolve to the language that sorts
    first. Rows are classified independently, without a shuffle, so ids and duplicates have no effect.
    Empty input returns no rows. Existing columns with the same names are overwritten.
    """
    ship_package(docs.sparkSession)
    broadcast_classifier = docs.sparkSession.sparkContext.broadcast(classifier)

    @arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        model = broadcast_classifier.value
        scores = model.spectrum.products(texts, model.weights)
        labels = pa.array(model.languages).take(scores.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, scores.max(axis=1).clip(0, 1).round(4)], ["lang", "score"]
        )

    temp_name = unique_column_name(docs, "_prediction")
    prediction = when(_has_letter(), col(temp_name))
    columns = {
        "lang_pred": coalesce(prediction["lang"], lit(UNDETERMINED)),
        "score": coalesce(prediction["score"], lit(0.0)),
    }
    return (
        docs.withColumn(temp_name, predict(_valid_utf8_text()))
        .withColumns(columns)
        .drop(temp_name)
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _valid_utf8_text() -> Column:
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def _balanced_sample(
    df: DataFrame, lang_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample up to ``limit`` distinct texts per language, with their ``rank`` in pseudorandom order.

    Each language is downsampled to slightly more than ``limit`` texts before the shuffle.
    """
    uniform_hash = pmod(xxhash64("text"), lit(_SAMPLING_BUCKETS)) / _SAMPLING_BUCKETS
    lang_count = map_from_arrays(
        lit(list(lang_counts)), lit(list(lang_counts.values()))
    )[col("lang")]
    downsampled = df.where(uniform_hash * lang_count < 1.25 * limit + 20).distinct()
    ranked = downsampled.withColumn(
        "rank",
        row_number().over(Window.partitionBy("lang").orderBy(uniform_hash, "text")),
    )
    return ranked.where(col("rank") <= limit)


def _landmark_features(
    landmarks_df: DataFrame, spectrum: NgramFeaturizer
) -> np.ndarray:
    """Collect one bit-packed presence vector per landmark. Its size is independent of text length."""

    @arrow_udf("binary")
    def pack_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                np.packbits(row).tobytes()
                for row in spectrum.presence(texts.to_pylist())
            ],
            pa.binary(),
        )

    return np.stack(
        [
            np.frombuffer(bits, np.uint8)
            for (bits,) in sorted(landmarks_df.select(pack_features("text")).collect())
        ]
    )


def _unpack_features_and_norms(landmarks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    features = np.unpackbits(landmarks, axis=1)
    return features.astype(np.float32).T, np.sqrt(features.sum(axis=1))


def _normal_equations(
    sample: DataFrame,
    languages: tuple[str, ...],
    landmarks: np.ndarray,
    spectrum: NgramFeaturizer,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute K'K and K'Y, where K is the sample-by-landmark kernel and Y holds the one-versus-rest targets."""
    shape = (len(landmarks), len(landmarks) + len(languages))

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        features, norms = _unpack_features_and_norms(landmarks)
        sums = np.zeros(shape)
        for batch in batches:
            kernel = spectrum.products(batch["text"], features) / norms
            targets = np.eye(len(languages))[
                [languages.index(lang) for lang in batch["lang"].to_pylist()]
            ]
            sums += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partial_sums = (
        sample.repartition(_FITTING_TASKS)
        .mapInArrow(compute_partial_sums, "sums binary")
        .collect()
    )
    total = sum(np.frombuffer(row.sums).reshape(shape) for row in partial_sums)
    return total[:, : len(landmarks)], total[:, len(landmarks) :]
