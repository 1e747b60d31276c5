"""Shared classifier training utilities: bounded sampling of labelled texts and L-BFGS."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from beatbook.llm.corpus import doc_join_key, text_or_empty
from beatbook.operators.joins import lookup_join
from beatbook.workspace import materialize


class SampleLimits(NamedTuple):
    """Maximum row count and total text bytes of a training sample."""

    rows: int = 20_000
    text_bytes: int = 16 * 2**20


class Sample(NamedTuple):
    """Labelled texts, with sample weights that restore the original class distribution."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def draw_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    num_classes: int,
    limits: SampleLimits,
    seed: int = 0,
) -> Sample:
    """Draw a roughly class-balanced sample of whole texts, up to ``limits``.

    ``labels`` has ``doc_id`` and ``label``. Null ids and labels outside ``range(num_classes)`` are
    ignored, an id with several labels gets the highest, and duplicate rows count once. The sample
    depends on the seed and the rows, not on row order.
    """
    valid_labels = labels.filter(col("label").isin(*range(num_classes)))
    max_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    doc_sizes = docs.select(
        "doc_id", doc_join_key(), octet_length(text_or_empty()).alias("bytes")
    )
    labelled = materialize(
        lookup_join(doc_sizes, max_labels, ["doc_id"]).drop("doc_id").distinct()
    )
    class_counts = dict(labelled.groupBy("label").count().collect())
    class_counts = [class_counts.get(label, 0) for label in range(num_classes)]

    random_key = shiftrightunsigned(xxhash64(lit(seed), "doc"), 11).cast("double")
    with_priority = labelled.withColumn(
        "turn", random_key * lit(class_counts)[col("label")]
    )
    candidates = with_priority.orderBy("turn", "doc").limit(limits.rows).toArrow()
    selected = candidates.take(
        _select_within_budget(candidates["bytes"].to_pylist(), limits.text_bytes)
    )
    selected_df = broadcast(
        docs.sparkSession.createDataFrame(selected, with_priority.schema)
    )
    texts = docs.select(doc_join_key(), text_or_empty().alias("text")).join(
        selected_df, "doc"
    )
    rows = (
        texts.dropDuplicates(["doc"])
        .select("turn", "label", "text")
        .toArrow()
        .sort_by("turn")
    )

    sample_labels = rows["label"].to_numpy().astype(np.int64)
    weights = (
        np.array(class_counts)[sample_labels]
        / np.bincount(sample_labels, minlength=num_classes)[sample_labels]
    )
    weights *= len(sample_labels) / max(weights.sum(), 1)
    return Sample(rows["text"].combine_chunks(), sample_labels, weights)


def _select_within_budget(sizes: list[int], budget: int) -> pa.Array:
    indices = []
    for index, size in enumerate(sizes):
        if size <= budget:
            budget -= size
            indices.append(index)
    return pa.array(indices, pa.int64())


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Run limited-memory BFGS on an objective that returns its value and gradient."""
    x, (value, gradient), history = x0, objective(x0), deque(maxlen=8)
    for _ in range(max_iter):
        direction = -_apply_inverse_hessian(gradient, history)
        for step_size in 0.5 ** np.arange(30):
            new_value, new_gradient = objective(x + step_size * direction)
            if new_value < value + 1e-4 * step_size * (gradient @ direction):
                break
        else:
            return x
        step = step_size * direction
        grad_diff = new_gradient - gradient
        if step @ grad_diff > 1e-12:
            history.append((step, grad_diff))
        converged = value - new_value < 1e-8 * max(abs(value), 1)
        x = x + step
        value = new_value
        gradient = new_gradient
        if converged:
            break
    return x


def _apply_inverse_hessian(vector: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return vector / max(np.linalg.norm(vector), 1e-12)
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    vector = vector * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        vector = vector + (alpha - grad_diff @ vector / (step @ grad_diff)) * step
    return vector
