"""Toxicity scoring with a factorization machine over hashed terms.

Each term has a weight and a short latent vector, and every pair of terms in a text contributes the
dot product of their vectors (Rendle, "Factorization Machines", 2010). The model can thus learn
that an insult and a group name are toxic together even though each is harmless in other contexts.
The sum over all pairs takes time linear in the number of terms.

A text's terms are its distinct words and their three- to six-letter prefixes, lowercased and
hashed to 32 bits. A term's feature value has two parts. One is normalized by text length, so that
thousands of neutral words cannot determine the prediction. The other is the term's own evidence
for either label and is not normalized, so insults count equally in long and short texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from macrofolio.llm.arrays import (
    Ragged,
    search_sorted,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    find_runs,
    splitmix64,
    take_rows,
    to_binary,
)
from macrofolio.llm.sampling import sample_per_label
from macrofolio.llm.words import normalize_letters
from macrofolio.llm.workers import chunked_udf, sanitize_text

MAX_TEXTS = 5000

_STEM_LETTERS = (3, 4, 5, 6)
_CHUNK_BYTES = 1 << 19
_MIN_TEXTS_PER_TERM = 3
# Critical value of the likelihood-ratio statistic at p = 0.01.
_SIGNIFICANCE_THRESHOLD = 6.63
_BATCH_SIZE = 16
_LEARNING_RATE = 0.25
_FACTOR_DECAY = 1e-3


@dataclass
class FactorizationMachine:
    """The sorted training vocabulary and the learned parameters for each term."""

    terms: np.ndarray
    evidence: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: float = 0.0

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each text."""
        features, sizes = self.known(*hashed_terms(texts))
        return pa.array(self._forward(features, sizes)[0], pa.float64())

    def known(self, terms: np.ndarray, sizes: np.ndarray) -> Ragged:
        """Map terms to feature indices, dropping out-of-vocabulary terms."""
        positions, found = search_sorted(self.terms, terms)
        return positions[found].astype(np.int32), row_sums(
            found.astype(np.int32), sizes
        )

    def descend(
        self,
        features: np.ndarray,
        sizes: np.ndarray,
        labels: np.ndarray,
        learning_rate: float,
    ) -> None:
        """Take one gradient descent step on the logistic loss of a mini-batch."""
        probabilities, values, scaled, totals = self._forward(features, sizes)
        errors = (learning_rate * (probabilities - labels)).astype(np.float32)
        weight_updates = np.repeat(errors, sizes) * values
        factor_grads = np.repeat(totals, sizes, axis=0) - scaled
        # Clip the gradients, or a text with many strong terms would make the factors diverge.
        factor_grads /= np.repeat(np.maximum(1, np.linalg.norm(totals, axis=1)), sizes)[
            :, None
        ]
        factor_updates = (
            weight_updates[:, None] * factor_grads
            + learning_rate * _FACTOR_DECAY * scaled
        )
        np.subtract.at(self.weights, features, weight_updates)
        for factor, update in zip(self.factors.T, factor_updates.T):
            np.subtract.at(factor, features, update)
        self.bias -= float(errors.mean())

    def _forward(
        self, features: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        length_norms = np.maximum(sizes, 1).astype(np.float32) ** -0.5
        values = self.evidence.take(features) + np.repeat(length_norms, sizes)
        scaled = self.factors.take(features, axis=0) * values[:, None]
        totals = row_sums(scaled, sizes)
        # The squared sum counts each pair twice and includes each term's self-interaction once.
        per_term = (
            self.weights.take(features) * values
            - np.einsum("ij,ij->i", scaled, scaled) / 2
        )
        logits = (
            self.bias + row_sums(per_term, sizes) + (totals * totals).sum(axis=1) / 2
        )
        return (1 + np.tanh(logits.astype(np.float64) / 2)) / 2, values, scaled, totals


def fit_toxicity(
    examples: DataFrame,
    label_col: str = "toxic",
    rank: int = 8,
    steps: int = 1500,
    max_texts: int = MAX_TEXTS,
    max_bytes: int = 16 << 20,
) -> FactorizationMachine:
    """Train on rows whose ``label_col`` is 0 or 1, with ``steps`` of stochastic gradient descent.

    Spark samples and hashes at most ``max_texts`` distinct texts and ``max_bytes`` bytes per label,
    and only that sample is collected. Both classes are weighted equally, however imbalanced. With
    a ``rank`` of 0 the model is linear. Without examples it scores every text 0.5.
    """
    sample = sample_per_label(
        examples.filter(col(label_col).isin(0, 1)), label_col, max_texts, max_bytes
    )
    terms_udf = chunked_udf(
        examples.sparkSession, _packed_terms, "binary", _CHUNK_BYTES
    )
    hashed = sample.select(
        col("label").cast("int"), terms_udf("text").alias("terms")
    ).toArrow()
    hashed = hashed.sort_by([("label", "ascending"), ("terms", "ascending")])
    return train(
        *from_binary(hashed["terms"], np.uint32),
        hashed["label"].to_numpy(),
        rank,
        steps,
    )


def score_toxicity(
    docs: DataFrame, model: FactorizationMachine, threshold: float = 0.7
) -> DataFrame:
    """Add a ``score`` for each full ``text``, and ``predicted``: 1 if >= ``threshold``, else 0.

    A null or empty text has no terms and gets the bias-only score. Duplicate rows get the same
    result, empty input stays empty, and existing ``score`` and ``predicted`` columns are replaced.
    """
    score_udf = chunked_udf(docs.sparkSession, model.score, "double", _CHUNK_BYTES)
    scored = docs.withColumn("score", score_udf(sanitize_text()))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def hashed_terms(texts: pa.Array) -> Ragged:
    """Return the distinct term hashes of each text, in ascending order."""
    code_points, lengths = normalize_letters(texts)
    in_word = code_points != 0
    starts, word_lengths = (part[1::2] for part in find_runs(in_word))
    # Weight letters by position in the word, so any prefix hash is a difference of cumulative sums.
    position_weights = splitmix64(np.arange(1, word_lengths.max(initial=0) + 1))
    weighted = code_points[in_word] * position_weights.take(
        concat_ranges(np.zeros_like(starts), word_lengths)
    )
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(weighted)])
    offsets = lengths_to_offsets(word_lengths)[:-1]
    ends = offsets + np.vstack(
        [word_lengths, np.minimum.outer(_STEM_LETTERS, word_lengths)]
    )
    text_indices = (
        np.searchsorted(lengths_to_offsets(lengths), starts, "right").astype(np.uint64)
        - 1
    )
    keys = np.sort(
        text_indices << 32 | splitmix64(sums[ends] - sums[offsets]) >> 32, axis=None
    )
    keys = keys[find_runs(keys)[0]]
    return keys.astype(np.uint32), np.bincount(
        (keys >> 32).astype(int), minlength=len(texts)
    )


def train(
    terms: np.ndarray, sizes: np.ndarray, labels: np.ndarray, rank: int, steps: int
) -> FactorizationMachine:
    """Fit a factorization machine to the :func:`hashed_terms` of labelled texts."""
    rng = np.random.default_rng(0)
    vocabulary, evidence = _select_weighted_terms(terms, np.repeat(labels == 1, sizes))
    factors = rng.normal(0, 0.02, (len(vocabulary), rank)).astype(np.float32)
    model = FactorizationMachine(vocabulary, evidence, np.zeros_like(evidence), factors)
    chunks = (
        take_rows(terms, sizes, rows)
        for rows in np.array_split(np.arange(len(sizes)), 16)
    )
    features, sizes = map(
        np.concatenate, zip(*(model.known(*chunk) for chunk in chunks))
    )
    classes = [np.flatnonzero(labels == label) for label in np.unique(labels)]
    for step in range(steps if classes else 0):
        batch = np.concatenate(
            [rng.choice(indices, _BATCH_SIZE // 2) for indices in classes]
        )
        learning_rate = _LEARNING_RATE * min(1, 2 - 2 * step / steps)
        model.descend(*take_rows(features, sizes, batch), labels[batch], learning_rate)
    return model


def _packed_terms(texts: pa.Array) -> pa.Array:
    return to_binary(*hashed_terms(texts))


def _select_weighted_terms(
    terms: np.ndarray, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop rare terms and score the rest (0 to 1) by label association confidence and strength."""
    vocabulary, counts = np.unique(terms, return_counts=True)
    vocabulary, counts = (
        part[counts >= _MIN_TEXTS_PER_TERM] for part in (vocabulary, counts)
    )
    toxic = np.sort(terms[is_toxic])
    toxic_counts = np.searchsorted(toxic, vocabulary, "right") - np.searchsorted(
        toxic, vocabulary
    )
    observed = np.stack([counts - toxic_counts, toxic_counts]) + 0.1
    toxic_prior = (len(toxic) + 1) / (len(terms) + 2)
    log_ratios = np.log(
        observed / np.outer([1 - toxic_prior, toxic_prior], observed.sum(axis=0))
    )
    g_statistic = 2 * (observed * log_ratios).sum(axis=0)
    confidence = 1 - _SIGNIFICANCE_THRESHOLD / np.maximum(
        g_statistic, _SIGNIFICANCE_THRESHOLD
    )
    strength = np.tanh((log_ratios[1] - log_ratios[0]) / 4) ** 2
    return vocabulary, (confidence * strength).astype(np.float32)
