"""Language identification with a nearest-centroid classifier.

Each text is encoded as a unit TF-IDF vector of hashed letter n-grams of length one to three. Each
language has several centroids, fitted by spherical k-means, to cover different styles or scripts.
The centroid with the highest cosine similarity determines the language. A text is rejected if it is
much farther from that centroid than the language's training texts of the same length.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from macrofolio.llm.arrays import row_sums, lengths_to_row_indices, find_runs, to_lists
from macrofolio.llm.sampling import sample_per_label
from macrofolio.llm.words import normalize_letters, is_letter
from macrofolio.llm.workers import (
    histogram,
    chunked_udf,
    iter_chunk_slices,
    sanitize_text,
)

UNDETERMINED = "und"

_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
_GOLDEN_RATIO = 0x9E3779B1
_CHUNK_BYTES = 1 << 18
_TEXTS_PER_CENTROID = 25
_TEXTS_PER_LENGTH = 20
_KMEANS_STEPS = 10


class _SparseVectors(NamedTuple):
    """Sparse feature vectors, one row per text."""

    features: np.ndarray
    values: np.ndarray
    sizes: np.ndarray
    letters: np.ndarray

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return cosine similarities, with one row per centroid and one column per text."""
        products = (
            centroid.take(self.features) * self.values for centroid in centroids
        )
        return np.array([row_sums(product, self.sizes) for product in products])


@dataclass(frozen=True)
class LanguageProfile:
    """A language's centroids, and the median cosine of its training texts per length bucket."""

    name: str
    centroids: np.ndarray
    letters: np.ndarray
    usual_cosines: np.ndarray

    def usual_cosine(self, letters: np.ndarray) -> np.ndarray:
        """Interpolate the expected cosine for texts with the given letter counts.

        Short texts are far from every centroid: the cosine grows with the square root of length.
        """
        return np.interp(
            np.sqrt(letters), np.sqrt([0, *self.letters]), [0, *self.usual_cosines]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A model fitted by :func:`fit_languages`: 256 KB per centroid, regardless of corpus size."""

    idf: np.ndarray
    languages: list[LanguageProfile]

    def predict(self, texts: pa.Array, min_closeness: float) -> pa.StructArray:
        """Return the predicted language, cosine score and rejection flag for each text."""
        vectors = _unit_vectors(texts, self.idf)
        labels = np.full(len(texts), UNDETERMINED, object)
        best_cosines = np.full(len(texts), -1.0)
        expected_cosines = np.zeros(len(texts))
        for language in self.languages:
            cosines = vectors.cosines(language.centroids).max(axis=0)
            is_closer = (cosines > best_cosines) & (vectors.letters > 0)
            labels[is_closer], best_cosines[is_closer] = (
                language.name,
                cosines[is_closer],
            )
            expected_cosines[is_closer] = language.usual_cosine(
                vectors.letters[is_closer]
            )
        scores = best_cosines.clip(0, 1)
        tolerance = 0.5 / np.sqrt(np.maximum(vectors.letters, 1))
        rejected = (vectors.letters == 0) | (
            scores + tolerance < min_closeness * expected_cosines
        )
        columns = [pa.array(labels, pa.string()), pa.array(scores), pa.array(rejected)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])


def fit_languages(
    docs: DataFrame,
    centroids: int = 4,
    max_texts: int = 2000,
    max_bytes: int = 16 << 20,
) -> LanguageModel:
    """Fit a model to the ``text`` and ``lang`` of the rows whose ``lang`` is not null.

    Document frequencies are counted over all those rows. Each language's ``centroids`` are then
    fitted, in a separate task, to a sample of at most ``max_texts`` distinct texts and
    ``max_bytes`` bytes. Texts without letters are excluded from that fit.
    """
    labelled = docs.filter("lang is not null")
    counts = histogram(
        labelled.select(sanitize_text()), _document_frequency_codes, _NUM_FEATURES + 1
    )
    idf = (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)

    def fit(sample: pa.Table) -> pa.Table:
        return _fit_language(sample, idf, centroids)

    schema = "name string, centroids array<float>, letters array<double>, usual array<double>"
    sample = sample_per_label(labelled, "lang", max_texts, max_bytes)
    fitted = sample.groupBy("label").applyInArrow(fit, schema).toArrow().sort_by("name")
    languages = [
        LanguageProfile(name, centres.reshape(-1, _NUM_FEATURES), letters, cosines)
        for name, centres, letters, cosines in zip(
            *(col.to_numpy() for col in fitted.columns)
        )
    ]
    return LanguageModel(idf, languages)


def identify_language(
    docs: DataFrame, model: LanguageModel, min_closeness: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, its cosine as ``score``, and whether the ``text`` is ``rejected``.

    A text is rejected if its cosine is below ``min_closeness`` times the expected cosine by more
    than a length-dependent noise tolerance. A null, empty or letterless text is labelled ``und``,
    scores 0 and is rejected. A model with no languages labels all other texts ``und`` too, but
    does not reject them. Ties go to the first language by name. Texts are never truncated,
    duplicate rows get the same prediction, and empty input gives an empty result. Existing columns
    with the three output names are replaced.
    """
    result = _prediction(docs.sparkSession, model, min_closeness)
    return docs.withColumns(
        {name: result[name] for name in ("lang_pred", "score", "rejected")}
    )


def drop_rejected(
    docs: DataFrame, model: LanguageModel, min_closeness: float = 0.5
) -> DataFrame:
    """Filter out the rows that :func:`identify_language` rejects, leaving the rest unchanged."""
    return docs.filter(
        ~_prediction(docs.sparkSession, model, min_closeness)["rejected"]
    )


def _prediction(
    spark: SparkSession, model: LanguageModel, min_closeness: float
) -> Column:
    predict = partial(model.predict, min_closeness=min_closeness)
    schema = "lang_pred string, score double, rejected boolean"
    return chunked_udf(spark, predict, schema, _CHUNK_BYTES)(sanitize_text())


def _count_ngrams(texts: pa.Array) -> _SparseVectors:
    """Count hashed n-grams: each letter alone, with its predecessor, and with both neighbours."""
    code_points, lengths = normalize_letters(texts)
    in_word = code_points[1:-1] != 0
    text_bits = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS, lengths
    )[1:-1]
    hashes = np.zeros(len(in_word), np.uint32)
    keys = []
    for shifted in (code_points[1:-1], code_points[:-2], code_points[2:]):
        hashes = ((hashes ^ (hashes >> 15)) + shifted) * _GOLDEN_RATIO
        keys.append((text_bits | hashes >> (32 - _FEATURE_BITS))[in_word])
    keys = np.sort(np.concatenate(keys))
    starts, counts = find_runs(keys)
    keys = keys[starts].astype(np.int64)
    sizes = np.bincount(keys >> _FEATURE_BITS, minlength=len(texts))
    letter_counts = row_sums(is_letter(code_points).astype(np.int32), lengths)
    return _SparseVectors(keys & (_NUM_FEATURES - 1), counts, sizes, letter_counts)


def _document_frequency_codes(texts: pa.Array) -> np.ndarray:
    """Return each text's distinct features, plus one sentinel per text to count documents."""
    features = [
        _count_ngrams(texts[chunk]).features
        for chunk in iter_chunk_slices(texts, _CHUNK_BYTES)
    ]
    return np.concatenate([*features, np.full(len(texts), _NUM_FEATURES)])


def _unit_vectors(texts: pa.Array, idf: np.ndarray) -> _SparseVectors:
    counts = _count_ngrams(texts)
    # Square-root TF gives a text and its repetition the same vector, and damps frequent n-grams.
    values = np.sqrt(counts.values, dtype=np.float32) * idf.take(counts.features)
    norms = np.sqrt(row_sums(values * values, counts.sizes))
    return counts._replace(values=values / np.repeat(norms, counts.sizes))


def _fit_language(sample: pa.Table, idf: np.ndarray, max_centroids: int) -> pa.Table:
    ordered = sorted(
        text for text in sample["text"].to_pylist() if any(map(str.isalpha, text))
    )
    texts = pa.array(ordered, pa.string())
    if not len(texts):
        return pa.table({})
    parts = [
        _unit_vectors(texts[chunk], idf)
        for chunk in iter_chunk_slices(texts, _CHUNK_BYTES)
    ]
    vectors = _SparseVectors(*map(np.concatenate, zip(*parts)))
    num_centroids = min(max_centroids, max(1, len(texts) // _TEXTS_PER_CENTROID))
    centroids = _spherical_kmeans(vectors, num_centroids)

    cosines = vectors.cosines(centroids).max(axis=0)
    length_order = np.argsort(vectors.letters, kind="stable")
    buckets = np.array_split(length_order, max(1, len(texts) // _TEXTS_PER_LENGTH))
    fitted = {
        "centroids": centroids.ravel(),
        "letters": np.array([np.median(vectors.letters[bucket]) for bucket in buckets]),
        "usual": np.array(
            [np.median(cosines[bucket]) for bucket in buckets], np.float64
        ),
    }
    columns = {
        name: to_lists(values, np.array([len(values)]))
        for name, values in fitted.items()
    }
    return pa.table({"name": sample["label"][:1], **columns})


def _spherical_kmeans(vectors: _SparseVectors, k: int) -> np.ndarray:
    """Fit up to ``k`` unit centroids, dropping tiny outlier clusters that could match junk text."""
    num_texts = len(vectors.sizes)
    row_indices = lengths_to_row_indices(vectors.sizes)
    clusters = np.random.default_rng(0).permutation(num_texts) % k
    for _ in range(_KMEANS_STEPS):
        bins = clusters[row_indices] * _NUM_FEATURES + vectors.features
        sums = np.bincount(bins, vectors.values, k * _NUM_FEATURES).reshape(
            k, _NUM_FEATURES
        )
        sums = sums[np.bincount(clusters, minlength=k) >= num_texts / (5 * k)]
        centroids = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(
            np.float32
        )
        clusters = vectors.cosines(centroids).argmax(axis=0)
    return centroids
