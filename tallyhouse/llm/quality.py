"""Document quality classification using a Bradley-Terry ranking and a quantile threshold.

Each document has a raw score (its Bradley-Terry *strength*) that is linear in its text features.
One document is preferred to another with probability ``sigmoid(difference of raw scores)``, so the
weights are fitted by logistic regression on the feature differences of (good, bad) document pairs.
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import arrays, learning
from tallyhouse.llm.corpus import unpack_rows
from tallyhouse.llm.texts import Words, text_chunks, text_slices
from tallyhouse.sources.scratch import materialize

# A fraction of the documents, as a single value or a (min, max) range.
type Share = float | tuple[float, float]

PAIRS_PER_DOCUMENT = 4
L2_PENALTY = 10.0
# Quantiles are estimated from a histogram of asinh(raw score), which has at most 20,001 bins.
MAX_RAW_SCORE = math.sinh(10)
BINS_PER_UNIT = 1000
# Confidence interval half-width, in standard errors, for the fraction of texts labelled bad.
WILSON_Z_SCORE = 3.0
# Labels always have some sampling bias, so cap the sample size to avoid an overconfident interval.
MAX_EFFECTIVE_SAMPLE_SIZE = 2000
# Documents with a raw score within this distance of the threshold are considered borderline.
BORDERLINE_MARGIN = 0.5

# Bytes outside these classes, such as non-ASCII bytes, fall into one additional class.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".",
    ",;:",
    "!?",
    "\"'()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_NUM_WORD_FEATURES = 6
_NUM_FEATURES = 2 * (len(_BYTE_CLASSES) + 1 + _NUM_WORD_FEATURES) + 2


@dataclass(frozen=True)
class QualityRanker:
    """Fitted model weights and the label statistics used to choose a threshold.

    ``boundary`` is the raw score that best separates the labelled classes. ``bad_share`` is the
    confidence interval for the fraction of bad texts in the corpus the labels were sampled from.
    """

    center: np.ndarray
    weights: np.ndarray
    boundary: float
    bad_share: tuple[float, float]

    def strength(self, text_col: str = "text") -> Column:
        """Return each full text's raw score. Nulls and texts without words get the minimum."""

        @F.arrow_udf("double")
        def strength(texts: pa.Array) -> pa.Array:
            features = np.vstack(
                [extract_text_features(texts[chunk]) for chunk in text_slices(texts)]
            )
            raw_scores = ((features - self.center) * self.weights).sum(axis=1)
            raw_scores = np.where(_has_words(features), raw_scores, -MAX_RAW_SCORE)
            return pa.array(raw_scores.clip(-MAX_RAW_SCORE, MAX_RAW_SCORE))

        return strength(text_col)


def fit_ranker(
    docs: DataFrame, labels: DataFrame, max_per_class: int = 10_000
) -> QualityRanker:
    """Fit a ranker on ``labels.quality``, using at most ``max_per_class`` documents per class.

    Null or conflicting labels and texts without words are excluded. If either class is then empty,
    all texts with words get the same score.
    """

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            examples = np.column_stack(
                [extract_text_features(chunk["text"]), chunk["label"]]
            )
            yield pa.record_batch(
                {"values": list(examples[_has_words(examples)])}, output_schema
            )

    output_schema = pa.schema({"values": pa.list_(pa.float64())})
    labels = learning.clean_labels(labels, "quality")
    sampled_labels = learning.balanced_sample(labels, max_per_class)
    featurized = learning.join_labels(docs, sampled_labels).mapInArrow(
        featurize, "values array<double>"
    )
    values = featurized.toArrow()["values"].combine_chunks().flatten().to_numpy()
    sampled_examples = values.reshape(-1, _NUM_FEATURES + 1)
    unique_examples = np.unique(sampled_examples, axis=0)
    good, bad = (
        unique_examples[unique_examples[:, -1] == label, :-1] for label in (1, 0)
    )
    if not len(good) or not len(bad):
        return QualityRanker(
            np.zeros(_NUM_FEATURES), np.zeros(_NUM_FEATURES), -1.0, (0.0, 0.0)
        )

    rng = np.random.default_rng(0)
    n_pairs = PAIRS_PER_DOCUMENT * max(len(good), len(bad))
    chosen, rejected = (
        side[rng.permutation(n_pairs) % len(side)] for side in (good, bad)
    )
    center = unique_examples[:, :-1].mean(axis=0)
    scale = unique_examples[:, :-1].std(axis=0) + 0.01
    weights = (
        learning.fit_logistic((chosen - rejected) / scale, np.ones(n_pairs), L2_PENALTY)
        / scale
    )
    boundary = _find_decision_boundary(
        (good - center) @ weights, (bad - center) @ weights
    )
    # Weight each class by its downsampling factor to recover the original class balance.
    label_counts = dict(labels.groupBy("label").count().collect())
    class_weights = np.maximum(
        np.array([label_counts[0], label_counts[1]]) / max_per_class, 1
    )
    n_bad, n_good = (
        np.bincount(sampled_examples[:, -1].astype(np.int64)) * class_weights
    )
    bad_share = _wilson_interval(
        n_bad / (n_bad + n_good), min(n_bad + n_good, MAX_EFFECTIVE_SAMPLE_SIZE)
    )
    return QualityRanker(center, weights, boundary, bad_share)


def score_quality(
    docs: DataFrame,
    ranker: QualityRanker,
    reject_share: Share | None = None,
    threshold: float = 0.5,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Return ``columns`` and a ``score`` in [0, 1] that equals ``threshold`` at a cutoff quantile.

    ``reject_share`` sets the quantile over all documents. Given a range, such as
    ``ranker.bad_share``, the quantile in that range with the fewest borderline documents is used.
    Omit it if the labels were sampled from a different corpus. It then defaults to the fraction of
    ``docs`` below the ranker's decision boundary, so nothing is rejected from a clean corpus.

    Each text is scored once, in full, and materialized with the selected columns. Identical texts
    get identical scores, and ties at the quantile pass. Nulls and texts without words score 0 and
    are excluded from the quantile. An existing ``score`` column is replaced, and empty input
    produces no rows.
    """
    scored = _with_margin(docs, ranker, reject_share, columns)
    log_odds = F.col("margin") + math.log(threshold / (1 - threshold))
    return unpack_rows(scored, score=1 / (1 + F.exp(-log_odds)))


def drop_low_quality(
    docs: DataFrame, ranker: QualityRanker, reject_share: Share | None = None
) -> DataFrame:
    """Keep the rows that meet the ``score_quality`` threshold, without shuffling any text."""
    return unpack_rows(
        _with_margin(docs, ranker, reject_share, ["*"]).filter("margin >= 0")
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Compute length, character class and repetition features for each text."""
    words, n_texts = Words(texts), len(texts)
    byte_to_class = np.full(256, len(_BYTE_CLASSES))
    for class_idx, chars in enumerate(_BYTE_CLASSES):
        byte_to_class[list(chars.encode())] = class_idx
    n_classes = len(_BYTE_CLASSES) + 1
    n_bytes = np.diff(words.byte_bounds)
    flat_idx = np.repeat(np.arange(n_texts) * n_classes, n_bytes) + byte_to_class.take(
        words.data
    )
    class_counts = np.bincount(flat_idx, minlength=n_texts * n_classes).reshape(
        n_texts, n_classes
    )

    text_idx = arrays.counts_to_group_ids(words.counts)
    word_lengths = words.ends - words.starts
    hashes = words.hashes() + arrays.splitmix64(text_idx)
    repeats_previous = np.append(False, hashes[1:] == hashes[:-1])[: len(text_idx)]
    in_same_text = text_idx[2:] == text_idx[:-2]
    trigrams = (
        arrays.splitmix64(arrays.splitmix64(hashes[:-2]) + hashes[1:-1]) + hashes[2:]
    )
    word_text_idx, word_counts = _count_values_per_text(text_idx, hashes, n_texts)
    trigram_text_idx, trigram_counts = _count_values_per_text(
        text_idx[2:][in_same_text], trigrams[in_same_text], n_texts
    )
    max_word_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_word_repeats, word_text_idx, word_counts - 1)
    word_features = [
        *(
            np.bincount(text_idx, mask, n_texts)
            for mask in (word_lengths <= 3, word_lengths > 15, repeats_previous)
        ),
        np.bincount(word_text_idx, word_counts - 1, n_texts),
        np.bincount(trigram_text_idx, trigram_counts - 1, n_texts),
        max_word_repeats,
    ]
    n_words = np.maximum(words.counts, 1)
    ratios = np.hstack(
        [
            class_counts / np.maximum(n_bytes, 1)[:, None],
            (np.array(word_features) / n_words).T,
        ]
    )
    return np.column_stack(
        [np.log1p(words.counts), np.log1p(n_bytes / n_words), ratios, ratios**0.5]
    )


def _has_words(features: np.ndarray) -> np.ndarray:
    return features[:, 0] > 0


def _count_values_per_text(
    text_idx: np.ndarray, hashes: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count for each distinct (text, hash) pair."""
    value_bits = 63 - n_texts.bit_length()
    keys = np.sort(text_idx << value_bits | (hashes >> 64 - value_bits).view(np.int64))
    starts, counts = arrays.run_starts_and_lengths(arrays.is_run_start(keys))
    return keys[starts] >> value_bits, counts


def _find_decision_boundary(good_scores: np.ndarray, bad_scores: np.ndarray) -> float:
    """Return the midpoint between adjacent raw scores that minimizes misclassifications."""
    scores = np.sort(np.append(good_scores, bad_scores))
    midpoints = (scores[1:] + scores[:-1]) / 2
    errors = np.searchsorted(np.sort(good_scores), midpoints) - np.searchsorted(
        np.sort(bad_scores), midpoints
    )
    return float(midpoints[errors.argmin()])


def _wilson_interval(proportion: float, sample_size: float) -> tuple[float, float]:
    """Return the lower and upper bounds of the Wilson score interval for a proportion."""
    z_squared = WILSON_Z_SCORE**2
    center = proportion * sample_size + z_squared / 2
    half_width = WILSON_Z_SCORE * math.sqrt(
        proportion * (1 - proportion) * sample_size + z_squared / 4
    )
    return float((center - half_width) / (sample_size + z_squared)), float(
        (center + half_width) / (sample_size + z_squared)
    )


def _with_margin(
    docs: DataFrame,
    ranker: QualityRanker,
    reject_share: Share | None,
    columns: Sequence[str],
) -> DataFrame:
    """Return packed rows with a ``margin`` column: the raw score minus the quantile cutoff."""
    row = F.struct(*columns).alias("row")
    raw_score = ranker.strength().alias("strength")
    scored = materialize(docs.select(row, raw_score))
    return scored.withColumn(
        "margin",
        F.col("strength") - _compute_quantile(scored, reject_share, ranker.boundary),
    )


def _compute_quantile(
    scored: DataFrame, reject_share: Share | None, boundary: float
) -> float:
    """Return the raw score cutoff at the ``reject_share`` quantile, midway between two bins."""
    bins = scored.select(F.floor(F.asinh("strength") * BINS_PER_UNIT).alias("bin"))
    histogram = bins.groupBy("bin").count().toArrow().sort_by("bin")
    lower, upper = (
        np.sinh((histogram["bin"].to_numpy() + n) / BINS_PER_UNIT) for n in (0, 1)
    )
    has_words = lower > 1 - MAX_RAW_SCORE
    if not has_words.any():
        return boundary
    lower, upper = lower[has_words], upper[has_words]
    # Count the documents below each candidate cutoff: one before each bin and one after the last.
    cumulative_counts = arrays.counts_to_offsets(
        histogram["count"].to_numpy()[has_words]
    )
    midpoints = (upper[:-1] + lower[1:]) / 2
    cutoffs = np.hstack([min(lower[0], boundary), midpoints, max(upper[-1], boundary)])
    if reject_share is None:
        return float(cutoffs[np.count_nonzero(upper <= boundary)])
    first, last = (
        np.searchsorted(
            cumulative_counts,
            np.broadcast_to(reject_share, 2) * cumulative_counts[-1],
            side="right",
        )
        - 1
    )
    if not 0 <= first <= last:
        raise ValueError(
            "a share cannot be negative, and a range starts with its lower end"
        )
    candidates = cutoffs[first : last + 1]
    lower_rank, upper_rank = (
        np.interp(candidates + offset, cutoffs, cumulative_counts)
        for offset in (-BORDERLINE_MARGIN, BORDERLINE_MARGIN)
    )
    return float(candidates[np.argmin(upper_rank - lower_rank)])
