"""Document quality scoring with ordinal regression on hashed text features (McCullagh, 1980).

A single weight vector scores each text, and ordered thresholds map the score to a grade:
P(grade >= g) = sigmoid(score - threshold of g).
"""

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from rentlens.llm.words import TokenizedTexts, as_lists, splitmix64_mix
from rentlens.llm.work import (
    add_columns,
    hash_sample,
    map_chunks,
    materialize,
    text_column,
)

FEATURE_BITS = 20
MAX_EXAMPLES = 6000
SCORE_COLUMNS = ["expected_grade", "tail_probability", "selected"]

_STEM_BYTES, _ENDING_BYTES = (4, 5), 2
# Smoothing term added to every word count, so a single word cannot dominate a very short text.
_PADDING_WORDS = 40
_MIN_EXAMPLES_PER_FEATURE = 3
# The z-score at which a log-count ratio is shrunk by half, and the minimum ratio to keep a feature.
_CHANCE_ERRORS, _MIN_CONTRAST = 4, 1
# Prior odds that a rating is noise. Prevents a few mislabelled examples from distorting the fit.
_LABEL_NOISE_RATE = 0.01
_EXAMPLES_PER_BATCH = 256
_MAX_STEPS, _TOLERANCE = 300, 1e-5


@dataclass(frozen=True)
class QualityModel:
    """Ordinal model: ascending ``grades``, ``thresholds`` for all but the lowest, shared weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """Return the tail probability P(grade >= g) for each text and grade g."""
        rows, features, values = _hash_features(texts)
        scores = np.bincount(rows, self.weights[features] * values, len(texts))
        return _sigmoid(scores[:, None] - np.append(-np.inf, self.thresholds))


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    l2_penalty: float = 0.01,
) -> QualityModel:
    """Fit a model on ``ratings`` (``doc_id`` and an integer ``grade``, where higher is better).

    Trains on at most ``max_examples`` rated documents, sampled by a hash of their id. Ratings with
    a null value or no matching document are ignored. Duplicate ids are reduced to their minimum
    grade and minimum text. If there is only one distinct grade, the model always predicts it.
    """
    labels = (
        ratings.select("doc_id", "grade").dropna().join(docs, "doc_id", "left_semi")
    )
    lowest_grade = F.min("grade").cast("int").alias("grade")
    labels = materialize(labels.groupBy("doc_id").agg(lowest_grade), "ratings")
    # Broadcast the sample (at most ``max_examples`` rows) to avoid shuffling the documents.
    training_docs = docs.select("doc_id", text_column()).join(
        broadcast(hash_sample(labels, max_examples, ["doc_id"])), "doc_id"
    )
    training_docs = training_docs.groupBy("doc_id", "grade").agg(
        F.min("text").alias("text")
    )

    def extract_features(chunk: pa.RecordBatch) -> dict:
        rows, features, values = _hash_features(chunk["text"])
        counts = np.bincount(rows, minlength=len(chunk))
        columns = {
            "features": as_lists(features, counts),
            "values": as_lists(values, counts),
        }
        return {"doc_id": chunk["doc_id"], "grade": chunk["grade"], **columns}

    schema = "doc_id long, grade int, features array<int>, values array<float>"
    model = _fit(
        map_chunks(training_docs, extract_features, schema, "text")
        .toArrow()
        .sort_by("doc_id"),
        l2_penalty,
    )
    # Arrow's memory pool would otherwise retain the sample's memory until the application exits.
    pa.default_memory_pool().release_unused()
    return model


def with_quality_scores(
    docs: DataFrame, model: QualityModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Add the SCORE_COLUMNS: ``expected_grade``, ``tail_probability`` (of at least ``min_grade``)
    and ``selected`` (true when ``tail_probability >= min_probability``).

    Texts are never truncated, and identical texts get identical scores. Null is treated as empty,
    and blank texts are never selected. A model fitted on no ratings returns null scores and selects
    all non-blank texts. Other columns pass through unless their name matches a score column.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_chunk(chunk: pa.RecordBatch) -> dict:
        grades = broadcast_model.value.grades
        is_blank = pc.equal(pc.ascii_ltrim_whitespace(chunk["text"].fill_null("")), "")
        has_words = ~is_blank.to_numpy(zero_copy_only=False)
        if not len(grades):
            return dict(
                zip(
                    SCORE_COLUMNS, ([None] * len(chunk), [None] * len(chunk), has_words)
                )
            )
        tail_probs = np.pad(
            broadcast_model.value.tails(chunk["text"]), ((0, 0), (0, 1))
        )
        expected_grade = (tail_probs[:, :-1] * np.diff(grades, prepend=0)).sum(axis=1)
        min_grade_prob = tail_probs[:, np.searchsorted(grades, min_grade)]
        return dict(
            zip(
                SCORE_COLUMNS,
                (
                    expected_grade,
                    min_grade_prob,
                    has_words & (min_grade_prob >= min_probability),
                ),
            )
        )

    schema = "expected_grade double, tail_probability double, selected boolean"
    return add_columns(
        docs.withColumn("text", text_column()), score_chunk, schema, "text"
    )


def _hash_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return square-root term frequencies as a sparse COO matrix (rows, features, values).

    Each word yields five hashed features: the word itself, two prefixes, a suffix, and a flag for
    whether it repeats the previous word.
    """
    words = TokenizedTexts(texts)
    starts, ends = words.starts, words.ends
    rows = np.arange(len(texts)).repeat(words.counts)
    is_repeat = (words.hashes == np.roll(words.hashes, 1)) & (
        np.diff(rows, prepend=-1) == 0
    )
    hashes_by_type = (
        words.hashes,
        *[
            words.span_hashes(starts, np.minimum(starts + size, ends))
            for size in _STEM_BYTES
        ],
        words.span_hashes(np.maximum(ends - _ENDING_BYTES, starts), ends),
        splitmix64_mix(is_repeat + np.uint64(1)),
    )
    # Each feature type uses different hash bits, so a short word does not collide with its prefix.
    features = [
        (hashes >> 8 * i) % 2**FEATURE_BITS for i, hashes in enumerate(hashes_by_type)
    ]
    packed_keys = [
        rows << FEATURE_BITS | indices.view(np.int64) for indices in features
    ]
    packed_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    rows, features = packed_keys >> FEATURE_BITS, packed_keys % 2**FEATURE_BITS
    frequencies = counts / (words.counts[rows] + _PADDING_WORDS)
    return rows, features.astype(np.int32), np.sqrt(frequencies, dtype=np.float32)


def _fit(examples: pa.Table, l2_penalty: float) -> QualityModel:
    grades, ranks = np.unique(examples["grade"].to_numpy(), return_inverse=True)
    weights = np.zeros(2**FEATURE_BITS, np.float32)
    if len(grades) < 2:
        return QualityModel(grades, np.empty(0), weights)

    log_ratios = _compute_log_count_ratios(examples, ranks)
    is_selected = log_ratios >= _MIN_CONTRAST
    n_features = is_selected.sum()
    scales = log_ratios[is_selected] ** 2
    batches = [
        [array[is_selected[batch[1]]] for array in batch]
        for batch in _iter_sparse_batches(examples)
    ]
    rows, features, values = map(np.concatenate, zip(*batches))
    columns = (np.cumsum(is_selected) - 1)[features]
    values = values * scales[columns]
    del batches, features

    def decode_thresholds(params: np.ndarray) -> np.ndarray:
        """Return the thresholds. Their gaps are stored in log space to enforce ordering."""
        return np.cumsum([params[n_features], *np.exp(params[n_features + 1 :])])

    def compute_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the loss and gradient, using a three-factor likelihood to avoid underflow."""
        coefs = params[:n_features]
        cutpoints = np.array([-np.inf, *decode_thresholds(params), np.inf])
        scores = np.bincount(rows, coefs[columns] * values, len(ranks))
        lower_logits = cutpoints[ranks] - scores
        upper_logits = scores - cutpoints[ranks + 1]
        gaps = np.diff(cutpoints)[ranks] + 1e-9
        nll = (
            np.logaddexp(0, lower_logits)
            + np.logaddexp(0, upper_logits)
            - np.log(-np.expm1(-gaps))
        )
        inlier_prob = _sigmoid(-nll - np.log(_LABEL_NOISE_RATE))
        gap_term = np.exp(-gaps) / -np.expm1(-gaps)
        lower_grad, upper_grad = (
            inlier_prob * (_sigmoid(logits) + gap_term)
            for logits in (lower_logits, upper_logits)
        )
        cutpoint_grad = (
            np.bincount(ranks, lower_grad)[1:] - np.bincount(ranks, upper_grad)[:-1]
        )
        gap_grad = np.cumsum(cutpoint_grad[::-1])[::-1] * np.append(
            1, np.exp(params[n_features + 1 :])
        )
        coef_grad = (
            np.bincount(columns, (upper_grad - lower_grad)[rows] * values, n_features)
            + l2_penalty * coefs
        )
        losses = np.log1p(_LABEL_NOISE_RATE) - np.logaddexp(
            -nll, np.log(_LABEL_NOISE_RATE)
        )
        return l2_penalty / 2 * np.square(coefs).sum() + losses.sum(), np.append(
            coef_grad, gap_grad
        )

    best_params = _minimise_lbfgs(compute_loss, np.zeros(n_features + len(grades) - 1))
    weights[is_selected] = best_params[:n_features] * scales
    return QualityModel(grades, decode_thresholds(best_params), weights)


def _iter_sparse_batches(
    examples: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield sparse (rows, features, values) arrays for each batch of examples."""
    for offset in range(0, len(examples), _EXAMPLES_PER_BATCH):
        batch = examples.slice(offset, _EXAMPLES_PER_BATCH)
        rows = np.arange(offset, offset + len(batch)).repeat(
            pc.list_value_length(batch["features"])
        )
        yield rows, *[
            pc.list_flatten(batch[name]).to_numpy() for name in ("features", "values")
        ]


def _compute_log_count_ratios(examples: pa.Table, ranks: np.ndarray) -> np.ndarray:
    """Return each feature's largest absolute log-count ratio between a grade and all higher grades.

    Uncertain ratios are shrunk towards zero. Scaling by these ratios lets a few discriminative
    words outweigh the many common ones (Wang and Manning, 2012).
    """
    class_sizes = np.bincount(ranks)
    doc_freq = np.zeros(2**FEATURE_BITS, int)
    tf_sums = np.zeros((len(class_sizes), len(doc_freq)), np.float32)
    for rows, features, values in _iter_sparse_batches(examples):
        np.add.at(doc_freq, features, 1)
        np.add.at(tf_sums.ravel(), ranks[rows] * len(doc_freq) + features, values**2)
    frequent = np.flatnonzero(doc_freq >= _MIN_EXAMPLES_PER_FEATURE)
    log_ratios = np.zeros(len(doc_freq))
    counts = (
        tf_sums[:, frequent] * doc_freq[frequent] / tf_sums[:, frequent].sum(axis=0)
    )
    for rank, neg_counts in enumerate(counts[:-1]):
        pos_counts = counts[rank + 1 :].sum(axis=0)
        pos_rate = 1 - class_sizes[rank] / class_sizes[rank:].sum()
        log_ratio = abs(
            np.log((pos_counts / pos_rate + 1) / (neg_counts / (1 - pos_rate) + 1))
        )
        sq_residual = (pos_counts - (neg_counts + pos_counts) * pos_rate) ** 2
        scaled_variance = (
            _CHANCE_ERRORS**2
            * (neg_counts + pos_counts + 1)
            * pos_rate
            * (1 - pos_rate)
        )
        log_ratios[frequent] = np.maximum(
            log_ratios[frequent],
            log_ratio * sq_residual / (sq_residual + scaled_variance),
        )
    return log_ratios


def _minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
):
    """Minimise ``loss_fn`` using L-BFGS with a backtracking line search."""
    (loss, gradient), history = loss_fn(params), deque(maxlen=10)
    for _ in range(_MAX_STEPS):
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        if history:
            param_delta, grad_delta = history[-1]
            step = step * (param_delta @ grad_delta) / (grad_delta @ grad_delta)
        else:
            step = step / max(np.linalg.norm(step), 1)
        for param_delta, grad_delta in history:
            step = step + param_delta * (
                alphas.pop() - grad_delta @ step / (param_delta @ grad_delta)
            )

        while not (trial := loss_fn(params + step))[0] <= loss + 1e-4 * (
            gradient @ step
        ):
            step = step / 2
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        params, improvement, (loss, gradient) = params + step, loss - trial[0], trial
        if improvement <= _TOLERANCE * loss:
            break
    return params


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))
