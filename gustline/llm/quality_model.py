"""A quality classifier: kernel ridge regression on document statistics with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which makes the fit
linear. Normal equations are accumulated per partition, so training uses all labelled documents
while transferring only one small matrix per partition. Calibration uses leave-one-out scores, which
ridge regression gives in closed form, so no example is scored by a model trained on it.
"""

import operator
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, stddev_pop

from gustline.llm.batches import Words, byte_lookup_table, iter_chunk_slices
from gustline.llm.documents import get_valid_labels
from gustline.operators.lookup import join_lookup
from gustline.sources.scratch import materialize, scratch_scope

# Each character class yields one statistic, based on its fraction of the text's bytes.
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "full_stops": ".",
    "commas": ",;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@^_|~[]{}\\",
}
STATISTICS = (
    "log_words",
    "log_word_bytes",
    "log_line_words",
    "distinct_words",
    "distinct_word_triples",
    "stuttered_words",
    "distinct_lines",
    "finished_lines",
    *_CHARACTER_CLASSES,
)
_NOT_LINE_FEED = ~byte_lookup_table(b"\n")
_SENTENCE_ENDS = byte_lookup_table(b".!?\"')")
_BLOCK_ROWS = 2048
_ROWS_PER_TASK = 20_000
# For calibration, ridge scores are binned to the nearest 0.001 and clipped to this range, outside
# which their ranking carries no further information.
_SCORE_RANGE = (-1.0, 2.0)


@dataclass(frozen=True, eq=False)
class FourierFeatures:
    """Random Fourier features for a Gaussian kernel.

    Inner products approximate exp(-d² / 2), where d is the distance in units of bandwidth.
    """

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, bandwidths: np.ndarray, size: int, seed: int) -> "FourierFeatures":
        rng = np.random.default_rng(seed)
        frequencies = rng.standard_normal((len(bandwidths), size)) / bandwidths[:, None]
        return cls(frequencies, rng.uniform(0, 2 * np.pi, size))

    def of(self, statistics: np.ndarray) -> np.ndarray:
        """Map each row of statistics to Fourier features and append an intercept column of ones."""
        cosine_features = np.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )
        return np.column_stack([cosine_features, np.ones(len(statistics))])


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A feature map, ridge weights and a monotonic calibration curve from score to probability."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, described: DataFrame) -> DataFrame:
        """Add or replace `quality`, the probability of label 1, using only each row's `statistics`.

        Duplicate rows and all other columns are preserved. No shuffle is needed.
        """

        @arrow_udf("double")
        def predict_probability(statistics: pa.Array) -> pa.Array:
            blocks = _split_into_blocks(_to_matrix(statistics))
            ridge_scores = np.concatenate(
                [self.features.of(block) @ self.weights for block in blocks]
            )
            return pa.array(np.interp(ridge_scores, self.knots, self.probabilities))

        return described.withColumn("quality", predict_probability("statistics"))


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add or replace `statistics`, computed over the full `text`. Null text is treated as empty.

    Training and scoring need only these statistics, so materializing them avoids rereading or
    shuffling the text.
    """

    @arrow_udf("array<double>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        return pa.array(describe(texts).tolist(), pa.list_(pa.float64()))

    return documents.withColumn(
        "statistics", compute_statistics(col("text").cast("string"))
    )


@scratch_scope()
def train_quality(
    described: DataFrame,
    labels: DataFrame,
    *,
    n_features: int = 512,
    bandwidth: float = 5.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train a model on the `statistics` of all documents with a `quality` label of 0 or 1.

    Null and conflicting labels are ignored, and duplicate rows count as separate examples. If only
    one class is present, every document gets that label. With no examples, every score is 0.5.

    Args:
        bandwidth: Kernel bandwidth, in standard deviations of each statistic.
        penalty: Ridge (L2) regularization strength.
    """
    valid_labels_df = materialize(get_valid_labels(labels, "quality"))
    labelled_df = join_lookup(
        described.select("doc_id", "statistics"), valid_labels_df, ["doc_id"]
    )
    train_df = materialize(labelled_df.drop("doc_id"))
    stddev_exprs = (stddev_pop(col("statistics")[i]) for i in range(len(STATISTICS)))
    n_examples, *stddevs = train_df.agg(F.count("*"), *stddev_exprs).first()
    # The lower bound prevents a near-constant statistic from dominating the others.
    bandwidths = bandwidth * np.array([max(stddev or 0.0, 0.05) for stddev in stddevs])
    features = FourierFeatures.draw(bandwidths.round(6), n_features, seed)
    if not n_examples:
        return QualityModel(
            features, np.zeros(n_features + 1), np.zeros(1), np.full(1, 0.5)
        )

    train_df = train_df.coalesce(n_examples // _ROWS_PER_TASK + 1)
    partial_sums_df = train_df.mapInArrow(
        partial(_normal_equations, features), "sums binary"
    )
    total_sums = partial_sums_df.rdd.map(
        lambda row: np.frombuffer(row.sums)
    ).treeReduce(operator.add, depth=3)
    gram, moments = np.split(total_sums.reshape(n_features + 2, -1), [-1])
    # Invert by eigendecomposition: OpenBLAS's threaded LU can hang in a process that forked a JVM.
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    inverse = (eigenvectors / (eigenvalues + penalty)) @ eigenvectors.T
    weights = inverse @ moments[0]

    score_leave_one_out = partial(_leave_one_out, features, inverse, weights)
    score_bins = train_df.mapInArrow(
        score_leave_one_out, "ridge double, label int"
    ).groupBy("ridge")
    score_bins = sorted(score_bins.agg(F.sum("label"), F.count("*")).collect())
    return QualityModel(features, weights, *fit_isotonic_regression(score_bins))


def describe(texts: pa.Array) -> np.ndarray:
    """Compute one row of `STATISTICS` per text."""
    return np.vstack(
        [_compute_chunk_statistics(texts[chunk]) for chunk in iter_chunk_slices(texts)]
    )


def fit_isotonic_regression(
    score_bins: list[tuple[float, int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic curve with the pool adjacent violators algorithm (PAVA).

    Takes (score, positives, count) bins in ascending score order and returns the knots and their
    fitted probabilities.
    """
    pools: list[tuple[float, float, int, int]] = []
    for high, positives, count in score_bins:
        low = high
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            low, _, prev_positives, prev_count = pools.pop()
            positives, count = positives + prev_positives, count + prev_count
        pools.append((low, high, positives, count))
    probability_by_knot = {
        knot: positives / count
        for *bounds, positives, count in pools
        for knot in bounds
    }
    return np.array(list(probability_by_knot)), np.array(
        list(probability_by_knot.values())
    )


def _compute_chunk_statistics(texts: pa.Array) -> np.ndarray:
    words = Words.of(texts)
    lines = Words.of(texts, _NOT_LINE_FEED)
    n_words = np.maximum(words.counts, 1)
    n_lines = np.maximum(lines.counts, 1)
    n_bytes = np.diff(words.text_offsets)

    def sum_per_text(tokens: Words, values: np.ndarray) -> np.ndarray:
        return np.bincount(tokens.owners, values, len(texts))

    def count_distinct_ngrams(tokens: Words, ngram_size: int) -> np.ndarray:
        return np.array([len(shingles) for shingles in tokens.shingle_sets(ngram_size)])

    hashes = words.hashes()
    is_consecutive_repeat = (hashes == np.roll(hashes, 1)) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    has_terminal_punctuation = _SENTENCE_ENDS[lines.data[lines.ends - 1]]
    bin_indices = np.repeat(256 * np.arange(len(texts)), n_bytes) + words.data
    byte_counts = np.bincount(bin_indices, minlength=256 * len(texts)).reshape(-1, 256)
    char_class_counts = (
        byte_counts[:, list(chars.encode())].sum(axis=1)
        for chars in _CHARACTER_CLASSES.values()
    )
    return np.column_stack(
        [
            np.log1p(words.counts),
            np.log1p(sum_per_text(words, words.ends - words.starts) / n_words),
            np.log1p(words.counts / n_lines),
            count_distinct_ngrams(words, 1) / n_words,
            count_distinct_ngrams(words, 3) / np.maximum(n_words - 2, 1),
            sum_per_text(words, is_consecutive_repeat) / n_words,
            count_distinct_ngrams(lines, 1) / n_lines,
            sum_per_text(
                lines, has_terminal_punctuation * (lines.ends - lines.starts + 1)
            )
            / n_bytes,
            *(np.sqrt(count / n_bytes) for count in char_class_counts),
        ]
    )


def _to_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


def _split_into_blocks(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(_BLOCK_ROWS, len(rows), _BLOCK_ROWS))


def _iter_design_matrices(
    features: FourierFeatures, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a (design matrix, labels) pair for each block of examples."""
    for batch in batches:
        statistics = _to_matrix(batch["statistics"])
        labels = batch["label"].to_numpy()
        yield from zip(
            map(features.of, _split_into_blocks(statistics)), _split_into_blocks(labels)
        )


def _normal_equations(
    features: FourierFeatures, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Accumulate a partition's Gram matrix (X^T X), with X^T y appended as the last row."""
    n_columns = len(features.phases) + 1
    sums = np.zeros((n_columns + 1, n_columns))
    for design, labels in _iter_design_matrices(features, batches):
        sums[:-1] += design.T @ design
        sums[-1] += labels @ design
    yield pa.record_batch({"sums": [sums.tobytes()]})


def _leave_one_out(
    features: FourierFeatures,
    inverse: np.ndarray,
    weights: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for design, labels in _iter_design_matrices(features, batches):
        leverage = ((design @ inverse) * design).sum(axis=1)
        ridge_scores = (design @ weights - leverage * labels) / (1 - leverage)
        yield pa.record_batch(
            {"ridge": ridge_scores.clip(*_SCORE_RANGE).round(3), "label": labels}
        )
