"""Document quality grading using ordinal regression with a cumulative logit link.

All grades share one weight per hashed text feature. Ordered thresholds map the linear score to
grades: ``P(grade >= g) = sigmoid(score - threshold_g)``. The features are words, word suffixes
and word shapes.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit

from beatbook.llm import batches
from beatbook.llm.batches import TextBatch
from beatbook.llm.training import Sample, SampleLimits, draw_labelled_sample, minimise

_FEATURE_BITS = 18
# Word-shape class of each byte: uppercase, digit or other letter. Other bytes map to themselves.
_BYTE_SHAPES = np.frombuffer(
    b"".join(
        (
            b"A"
            if byte.isupper()
            else b"0" if byte.isdigit() else b"a" if is_word else byte
        )
        for byte, is_word in zip((bytes([b]) for b in range(256)), batches.ALPHANUMERIC)
    ),
    dtype=np.uint8,
)


class OrdinalModel(NamedTuple):
    """Model parameters: a weight per feature bucket and ascending thresholds for grades above 0."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, text: Column) -> Column:
        """Return the tail probabilities ``P(grade >= g)`` as an array indexed by ``g``."""
        score = batches.text_udf(
            lambda batch: _score_batch(self.weights, batch), "double"
        )(text)
        tail_probs = (
            1 / (1 + exp(float(threshold) - score)) for threshold in self.thresholds
        )
        return array(lit(1.0), *tail_probs)


def train_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    grades: int,
    limits: SampleLimits = SampleLimits(),
    penalty: float = 0.01,
    seed: int = 0,
) -> OrdinalModel:
    """Train on a sample of the documents whose ``label`` is between 0 and ``grades`` - 1.

    ``limits`` caps the sample size and ``penalty`` is the L2 regularization strength. Unobserved
    grades get a small nonzero probability. With no ratings, all grades are equally likely.
    """
    if grades < 2:
        raise ValueError("a rating scale needs at least two grades")
    return fit_cumulative_link(
        draw_labelled_sample(docs, ratings, grades, limits, seed), grades, penalty
    )


def grade_quality(
    docs: DataFrame,
    model: OrdinalModel,
    least_grade: int = 1,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Grade every row without a shuffle, including rows with null or duplicate IDs.

    Returns ``doc_id``, ``expected_grade``, ``tail_probability`` (``P(grade >= least_grade)``) and
    ``kept``, which is true when that probability is at least ``min_confidence``. Texts with no
    words are graded using only the thresholds.
    """
    if not 0 <= least_grade <= len(model.thresholds):
        raise ValueError(f"the model knows the grades 0 to {len(model.thresholds)}")
    tail_probs = col("tails")
    return docs.select("doc_id", model.tails(col("text")).alias("tails")).select(
        "doc_id",
        sum(tail_probs[grade + 1] for grade in range(len(model.thresholds))).alias(
            "expected_grade"
        ),
        tail_probs[least_grade].alias("tail_probability"),
        (tail_probs[least_grade] >= min_confidence).alias("kept"),
    )


def fit_cumulative_link(
    sample: Sample, grades: int, penalty: float, max_iter: int = 80
) -> OrdinalModel:
    """Fit by penalized maximum likelihood, with threshold gaps parameterized in log space."""
    batch_features = [
        _extract_features(batch) for batch in batches.iter_text_batches(sample.texts)
    ]
    counts, buckets, values = (
        np.concatenate(arrays) for arrays in zip(*batch_features)
    )
    row_ids = batches.offsets_to_group_ids(batches.counts_to_offsets(counts))
    # Add an empty pseudo-example of weight 0.5 per grade to keep thresholds finite and distinct.
    labels = np.append(sample.labels, np.arange(grades))
    sample_weights = np.append(sample.weights, np.full(grades, 0.5))

    def decode_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum(np.append(params[0], np.exp(params[1 : grades - 1])))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[grades - 1 :]
        cutpoints = np.concatenate([[-np.inf], decode_thresholds(params), [np.inf]])
        score = np.bincount(row_ids, weights[buckets] * values, len(labels))
        p_at_least = _logistic(score - cutpoints[labels])
        p_above = _logistic(score - cutpoints[labels + 1])
        likelihood = np.maximum(p_at_least - p_above, 1e-300)
        grad_lower = sample_weights * p_at_least * (1 - p_at_least) / likelihood
        grad_upper = -sample_weights * p_above * (1 - p_above) / likelihood
        grad_cutpoints = (
            np.bincount(labels, grad_lower)[1:] + np.bincount(labels, grad_upper)[:-1]
        )
        grad_gaps = np.cumsum(grad_cutpoints[::-1])[::-1] * np.append(
            1, np.diff(cutpoints[1:-1])
        )
        grad_weights = np.bincount(
            buckets, -(grad_lower + grad_upper)[row_ids] * values, len(weights)
        )
        loss = penalty * weights @ weights - sample_weights @ np.log(likelihood)
        return loss, np.append(grad_gaps, grad_weights + 2 * penalty * weights)

    best_params = minimise(objective, np.zeros(grades - 1 + 2**_FEATURE_BITS), max_iter)
    return OrdinalModel(
        best_params[grades - 1 :].astype(np.float32), decode_thresholds(best_params)
    )


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _extract_features(batch: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features: bucket count per text, bucket indices and sqrt(count / n_words)."""
    starts, ends, offsets = batch.words(batches.NOT_SPACE)
    data = np.frombuffer(batch.data, dtype=np.uint8)
    word_row_ids = batches.offsets_to_group_ids(offsets)
    word_hashes = batches.hash_ranges(batch.data.lower(), starts, ends)
    suffix_hashes = ~batches.hash_ranges(batch.data, np.maximum(starts, ends - 2), ends)
    is_repeat = (word_hashes == np.roll(word_hashes, 1)) & (
        batches.offsets_to_positions(offsets) > 0
    )
    shapes = (
        _BYTE_SHAPES[data[starts]].astype(np.uint64) << np.uint64(8)
        | _BYTE_SHAPES[data[ends - 1]]
    )
    shape_hashes = batches.mix64(shapes << np.uint64(1) | is_repeat)

    buckets = (
        np.stack([word_hashes, suffix_hashes, shape_hashes])
        >> np.uint64(64 - _FEATURE_BITS)
    ).view(np.int64)
    packed_keys, counts = np.unique(
        word_row_ids << _FEATURE_BITS | buckets, return_counts=True
    )
    row_ids = packed_keys >> _FEATURE_BITS
    values = np.sqrt(counts / np.diff(offsets)[row_ids]).astype(np.float32)
    return (
        np.bincount(row_ids, minlength=len(batch)),
        packed_keys & (2**_FEATURE_BITS - 1),
        values,
    )


def _score_batch(weights: np.ndarray, batch: TextBatch) -> pa.Array:
    counts, buckets, values = _extract_features(batch)
    row_ids = batches.offsets_to_group_ids(batches.counts_to_offsets(counts))
    return pa.array(
        np.bincount(row_ids, weights[buckets] * values, len(batch)), pa.float64()
    )
