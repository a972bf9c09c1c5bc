"""A text quality classifier trained on pairwise preferences with the Bradley-Terry model.

Each text has a *strength*, a linear function of its features. The probability that one text is
preferred to another is the sigmoid of the difference in their strengths. Preferences only determine
these differences, so the decision threshold is set at a quantile of the strengths in the corpus.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, expr, floor, struct

from roadflow.llm.quality_features import extract_text_features
from roadflow.llm.sampling import bounded_sample
from roadflow.llm.text import TextBatch, with_text_results

PASSING_SCORE = 0.7

_MAX_RAW_SCORE = 64
_STEPS_PER_UNIT = 256
_NEWTON_ITERATIONS = 50


@dataclass(frozen=True)
class Ranker:
    """A linear model that maps text features to a Bradley-Terry strength."""

    weights: np.ndarray
    offset: float

    def with_strength(self, documents: DataFrame) -> DataFrame:
        """Add a ``strength`` column that depends only on the document's full text."""

        def compute_strength(texts: TextBatch) -> tuple[np.ndarray]:
            raw_scores = (extract_text_features(texts) * self.weights).sum(
                axis=1
            ) + self.offset
            return (raw_scores.clip(-_MAX_RAW_SCORE, _MAX_RAW_SCORE),)

        return with_text_results(documents, compute_strength, "strength double")


@dataclass(frozen=True)
class QualityClassifier:
    """A ranker and its strength ``cutoff``. ``rejected_share`` is the corpus fraction below it."""

    ranker: Ranker
    cutoff: float
    rejected_share: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``strength``, a ``score`` in [0, 1] that increases with strength, and ``predicted``.

        The cutoff maps to ``PASSING_SCORE``; ``predicted`` is 1 at or above it and 0 otherwise.
        Null and empty texts are scored normally, and identical texts get the same prediction.
        """
        odds = PASSING_SCORE / (1 - PASSING_SCORE) * exp(col("strength") - self.cutoff)
        scored = self.ranker.with_strength(documents).withColumn(
            "score", odds / (1 + odds)
        )
        return scored.withColumn(
            "predicted", (col("score") >= PASSING_SCORE).cast("int")
        )

    def keep_accepted(self, documents: DataFrame) -> DataFrame:
        """Return the documents at or above the cutoff, with their original columns."""
        scored = self.score(documents.select(struct("*").alias("row"), "text"))
        return scored.filter("predicted = 1").select("row.*")


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = 20_000,
    rejected_share: float | None = None,
) -> QualityClassifier:
    """Fit a ranker on up to ``max_labelled`` ``(doc_id, quality)`` rows and calibrate its cutoff.

    Ranking requires both positive and negative labels. If either class is missing, all documents
    get the same score and pass, unless every label is 0.
    """
    ranker = fit_ranker(documents, preferences_from_labels(labels, max_labelled))
    return calibrate_cutoff(ranker, documents, labels, rejected_share)


def preferences_from_labels(
    labels: DataFrame, max_labelled: int = 20_000, pairs_per_row: int = 8, seed: int = 0
) -> DataFrame:
    """Build ``(better_id, worse_id)`` pairs by matching positive labels with negative ones.

    Samples up to ``max_labelled`` rows, each of which appears in at least ``pairs_per_row`` pairs.
    """
    sample = bounded_sample(
        _filter_valid_labels(labels), max_labelled, "quality"
    ).toArrow()
    ids = sample["doc_id"].to_numpy()
    quality = sample["quality"].to_numpy()
    ids_by_class = ids[quality == 1], ids[quality == 0]
    num_pairs = (
        pairs_per_row * max(map(len, ids_by_class))
        if all(map(len, ids_by_class))
        else 0
    )
    rng = np.random.default_rng(seed)
    better, worse = (
        rng.permutation(np.resize(doc_ids, num_pairs)) for doc_ids in ids_by_class
    )
    return labels.sparkSession.createDataFrame(
        pa.table({"better_id": better, "worse_id": worse})
    )


def fit_ranker(
    documents: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 100_000,
    l2_penalty: float = 0.01,
) -> Ranker:
    """Minimise the logistic loss on the feature differences of ``(better_id, worse_id)`` pairs.

    Uses at most ``max_pairs`` distinct pairs and ignores those that reference a missing document.
    If an id has several texts, only one of them is used.
    """
    id_pairs = preferences.selectExpr(
        "bigint(better_id) AS better", "bigint(worse_id) AS worse"
    )
    sample = bounded_sample(id_pairs.dropna(), max_pairs).toArrow()
    pairs = np.column_stack([sample["better"].to_numpy(), sample["worse"].to_numpy()])
    ids, features = _collect_features(documents, np.unique(pairs))
    better, worse = np.searchsorted(ids, pairs[np.isin(pairs, ids).all(axis=1)]).T
    if not len(better):
        return Ranker(np.zeros(features.shape[1]), 0.0)
    scale = features.std(axis=0) + 0.01
    weights = (
        _fit_preference_weights(
            (features[better] - features[worse]) / scale, l2_penalty
        )
        / scale
    )
    return Ranker(weights, -float(features.mean(axis=0) @ weights))


def calibrate_cutoff(
    ranker: Ranker,
    documents: DataFrame,
    labels: DataFrame | None = None,
    rejected_share: float | None = None,
) -> QualityClassifier:
    """Choose a cutoff that rejects the bottom ``rejected_share`` of documents, or fewer on ties.

    By default, choose the cutoff that misclassifies the fewest ``labels``, breaking ties by the
    widest gap between strengths. Quantiles come from a histogram of all document strengths, whose
    size is bounded regardless of the corpus size.
    """
    if labels is None and rejected_share is None:
        raise ValueError("Give labels or the share of documents to reject")
    bin_id = floor(col("strength") * _STEPS_PER_UNIT).alias("step")
    strengths = ranker.with_strength(documents.select("doc_id", "text"))
    if rejected_share is None:
        votes = (
            _filter_valid_labels(labels)
            .groupBy("doc_id")
            .agg(expr("sum(2 * quality - 1) AS vote"))
        )
        binned = (
            strengths.groupBy("doc_id", bin_id)
            .count()
            .join(votes, "doc_id", "left")
            .fillna(0)
        )
        histogram = binned.groupBy("step").agg(
            *(F.sum(c).alias(c) for c in ("count", "vote"))
        )
    else:
        histogram = strengths.groupBy(bin_id).count()
    histogram = histogram.toArrow().sort_by("step")
    if not len(histogram):
        return QualityClassifier(ranker, -1.0, 0.0)

    # Cutoff i rejects the lowest i bins and lies midway between the last rejected bin and the next.
    centres = (histogram["step"].to_numpy() + 0.5) / _STEPS_PER_UNIT
    cutoffs = np.concatenate(
        [centres[:1] - 1, (centres[:-1] + centres[1:]) / 2, centres[-1:] + 1]
    )
    cum_counts = np.cumsum([0, *histogram["count"].to_numpy()])
    if rejected_share is None:
        gaps = np.pad(np.diff(centres), 1)
        idx = np.lexsort((-gaps, np.cumsum([0, *histogram["vote"].to_numpy()])))[0]
    else:
        idx = (
            np.searchsorted(
                cum_counts, math.floor(rejected_share * cum_counts[-1] + 1e-9), "right"
            )
            - 1
        )
    return QualityClassifier(
        ranker, float(cutoffs[idx]), float(cum_counts[idx] / cum_counts[-1])
    )


def _filter_valid_labels(labels: DataFrame) -> DataFrame:
    typed_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "int(quality) AS quality"
    )
    return typed_labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")


def _collect_features(
    documents: DataFrame, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the matching ids, sorted, and their text features. ``ids`` must be a bounded set."""
    ids_df = documents.sparkSession.createDataFrame(pa.table({"doc_id": ids}))
    matched_docs = documents.select("doc_id", "text").join(
        broadcast(ids_df), "doc_id", "semi"
    )
    features_df = with_text_results(
        matched_docs,
        lambda texts: [extract_text_features(texts).tolist()],
        "features array<double>",
    )
    deduplicated = features_df.groupBy("doc_id").agg(
        F.min("features").alias("features")
    )
    table = deduplicated.toArrow().sort_by("doc_id")
    num_features = extract_text_features(TextBatch.of(pa.array([""]))).shape[1]
    features = table["features"].combine_chunks().flatten().to_numpy()
    return table["doc_id"].to_numpy(), features.reshape(-1, num_features)


def _fit_preference_weights(differences: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Minimise L2-regularised mean ``log(1 + exp(-differences @ weights))`` by Newton's method."""
    weights = np.zeros(differences.shape[1])
    for _ in range(_NEWTON_ITERATIONS):
        error_prob = 0.5 - 0.5 * np.tanh(differences @ weights / 2)
        gradient = l2_penalty * weights - error_prob @ differences / len(error_prob)
        hessian = (
            (differences.T * (error_prob * (1 - error_prob)))
            @ differences
            / len(error_prob)
        )
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(weights)), gradient)
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return weights
