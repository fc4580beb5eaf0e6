"""Document quality classifier: kernel ridge regression on document statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so training solves one linear
system whose size is independent of the data. Each partition computes a partial sum of that system, and only the
total is collected to the driver. Training uses all labelled documents, without sampling.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.columns import ColumnOrName
from tillcast.llm.arrays import (
    from_matrix,
    lengths_to_offsets,
    lengths_to_row_indices,
    row_sums,
    to_matrix,
    to_numpy,
)
from tillcast.llm.texts import (
    Words,
    code_points,
    map_characters,
    map_texts,
    window_hashes,
)
from tillcast.operators.joins import can_broadcast
from tillcast.session import checkpoint

CHARACTER_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "line_break",
    "sentence_mark",
    "other",
)
STATISTICS = (
    "log_words",
    "log_word_length",
    "short_word_share",
    "doubled_word_share",
    "repeated_word_share",
    "repeated_trigram_share",
    *(f"{name}_share" for name in CHARACTER_CLASSES),
)
SENTENCE_PUNCTUATION = ".,;:?。、，"
SHORT_WORD_BYTES = 3

# Ridge scores are binned at this width for calibration, which bounds the size of the collected table.
CALIBRATION_STEP = 0.002
RIDGE_SCORE_RANGE = (-1.0, 2.0)

DEFAULT_SCORE = 0.5
KEEP_THRESHOLD = 0.3


def _character_class(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        name = "capital" if category == "Lu" else "letter"
    elif character.isspace():
        name = "line_break" if character == "\n" else "space"
    elif character in SENTENCE_PUNCTUATION:
        name = "sentence_mark"
    else:
        name = "digit" if category[0] == "N" else "other"
    return CHARACTER_CLASSES.index(name)


def _duplicate_fraction(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's hashes that duplicate an earlier hash in the same text."""
    hash_bits = 63 - len(counts).bit_length()
    keys = np.sort(
        lengths_to_row_indices(counts) << hash_bits
        | (hashes >> (64 - hash_bits)).astype(np.int64)
    )
    duplicates = keys[1:][keys[1:] == keys[:-1]]
    return np.bincount(duplicates >> hash_bits, minlength=len(counts)) / np.maximum(
        counts, 1
    )


def document_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` over each full text. Null and empty texts yield all zeros."""
    words = Words.of(texts)
    hashes = words.hashes()
    n_words = np.maximum(words.counts, 1)
    bigrams, n_bigrams = words.windows(2)
    trigrams, n_trigrams = words.windows(3)

    codes, offsets = code_points(texts)
    classes = map_characters(codes, _character_class, np.uint8)
    n_chars = np.maximum(np.diff(offsets), 1)
    return np.column_stack(
        [
            np.log1p(words.counts),
            np.log1p(row_sums(words.lengths, words.offsets) / n_words),
            row_sums(words.lengths <= SHORT_WORD_BYTES, words.offsets) / n_words,
            row_sums(
                hashes[bigrams] == hashes[bigrams + 1], lengths_to_offsets(n_bigrams)
            )
            / n_words,
            _duplicate_fraction(hashes, words.counts),
            _duplicate_fraction(window_hashes(hashes, 3)[trigrams], n_trigrams),
            *(
                row_sums(classes == class_id, offsets) / n_chars
                for class_id in range(len(CHARACTER_CLASSES))
            ),
        ]
    )


@dataclass(frozen=True)
class FourierFeatures:
    """Random feature map whose inner products approximate a Gaussian kernel on standardised statistics."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, stddevs: np.ndarray, n_features: int, bandwidth: float, seed: int
    ) -> "FourierFeatures":
        rng = np.random.default_rng(seed)
        frequencies = rng.standard_normal((len(stddevs), n_features)) / (
            bandwidth * stddevs[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights fitted on mean-centred labels, and the isotonic curve that maps scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    mean_label: float
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, text: ColumnOrName) -> Column:
        """Predict the probability of label 1 from the text alone. Null text is treated as empty."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            ridge_scores = (
                self.mean_label
                + self.features(document_statistics(texts)) @ self.weights
            )
            return pa.array(
                np.interp(ridge_scores, self.knots, self.probabilities).clip(0, 1)
            )

        return map_texts(predict_proba, text, "double")


def isotonic_fit(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit the closest non-decreasing sequence to ``sums / counts`` with the pool adjacent violators algorithm."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([sums, counts, np.ones(len(sums))]):
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    pooled_sums, pooled_counts, widths = np.transpose(pools)
    return np.repeat(pooled_sums / pooled_counts, widths.astype(int))


def _features_and_labels(
    batch: pa.RecordBatch, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    return features(to_matrix(batch["statistics"], len(STATISTICS))), to_numpy(
        batch["label"]
    )


def _normal_equations(
    examples: DataFrame, features: FourierFeatures, mean: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``Z'Z`` and ``Z'y`` over all examples, for features ``Z`` and centred labels ``y``."""
    size = len(features.phases) + 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            design_matrix, labels = _features_and_labels(batch, features)
            augmented = np.column_stack([design_matrix, labels - mean])
            products += augmented.T @ augmented
        yield pa.record_batch(
            {"cells": from_matrix(products[np.triu_indices(size)][None])}
        )

    cells = examples.mapInArrow(compute_partial_sums, "cells array<double>").select(
        F.posexplode("cells")
    )
    totals = (
        cells.groupBy("pos").agg(F.sum("col").alias("total")).toArrow().sort_by("pos")
    )
    products = np.zeros((size, size))
    products[np.triu_indices(size)] = to_numpy(totals["total"])
    products += np.triu(products, 1).T
    return products[:-1, :-1], products[:-1, -1]


def ridge_inverse(gram: np.ndarray, penalty: float) -> np.ndarray:
    """Invert ``gram`` with ``penalty`` added to its diagonal.

    Uses eigendecomposition because threaded LU in OpenBLAS 0.3.30 can hang after a fork, and starting Spark forks.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return eigenvectors / (eigenvalues + penalty) @ eigenvectors.T


def _fit_calibration(
    examples: DataFrame,
    features: FourierFeatures,
    inverse: np.ndarray,
    weights: np.ndarray,
    mean: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the isotonic calibration curve and return its knots and probabilities.

    The curve is fitted on leave-one-out scores. These have a closed form for ridge regression, so no holdout set
    is needed.
    """

    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            design_matrix, labels = _features_and_labels(batch, features)
            leverage = np.einsum("ij,ij->i", design_matrix @ inverse, design_matrix)
            scores = mean + (design_matrix @ weights - leverage * (labels - mean)) / (
                1 - leverage
            )
            bin_ids = np.rint(
                scores.clip(*RIDGE_SCORE_RANGE) / CALIBRATION_STEP
            ).astype(np.int32)
            yield pa.record_batch({"step": bin_ids, "label": labels})

    by_bin = examples.mapInArrow(score_leave_one_out, "step int, label double").groupBy(
        "step"
    )
    bins = (
        by_bin.agg(F.sum("label").alias("good"), F.count("*").alias("all"))
        .toArrow()
        .sort_by("step")
    )
    return to_numpy(bins["step"]) * CALIBRATION_STEP, isotonic_fit(
        to_numpy(bins["good"]), to_numpy(bins["all"])
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    bandwidth: float = 5.0,
    penalty: float = 0.05,
    min_stddev: float = 0.03,
    seed: int = 0,
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (0 or 1, joined on ``doc_id``) from the texts in ``docs``.

    ``bandwidth`` is the kernel width in standard deviations of the statistics, each floored at ``min_stddev``.
    Null ids and labels other than 0 and 1 are ignored, and multiple labels for one document are averaged. If the
    labels contain only one class, every text scores as that class. If there are no labels, every text
    scores 0.5.
    """
    targets = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    # Broadcast small label sets to skip unlabelled docs. Join large ones on the statistics to avoid shuffling text.
    if can_broadcast(targets):
        docs = docs.join(F.broadcast(targets), "doc_id", "semi")
    statistics = map_texts(
        lambda texts: from_matrix(document_statistics(texts)), "text", "array<double>"
    )
    examples = checkpoint(
        docs.select("doc_id", statistics.alias("statistics"))
        .join(targets, "doc_id")
        .drop("doc_id")
    )

    stddev_cols = (
        F.stddev_pop(F.col("statistics")[index]) for index in range(len(STATISTICS))
    )
    mean, *stddevs = examples.agg(
        F.avg("label"), *(F.greatest(col, F.lit(min_stddev)) for col in stddev_cols)
    ).first()
    features = FourierFeatures.draw(np.array(stddevs), n_features, bandwidth, seed)
    if mean is None:
        return QualityModel(
            features, np.zeros(n_features), 0.0, np.zeros(1), np.array([DEFAULT_SCORE])
        )

    gram, moments = _normal_equations(examples, features, mean)
    inverse = ridge_inverse(gram, penalty)
    weights = inverse @ moments
    return QualityModel(
        features,
        weights,
        mean,
        *_fit_calibration(examples, features, inverse, weights, mean),
    )


def classify_quality(
    docs: DataFrame, model: QualityModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if the score is at least ``threshold``, else 0) to every row of ``docs``.

    Null and empty texts are also scored. Existing columns with these names are replaced; all others are preserved.
    """
    score = model.score("text")
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`classify_quality` predicts as 1, unchanged."""
    return docs.filter(model.score("text") >= threshold)
