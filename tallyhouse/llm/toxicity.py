"""A toxicity classifier that compares a text's likelihood under toxic and non-toxic models."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import arrays, learning, lookups
from tallyhouse.llm.corpus import broadcast, pack_rows, unpack_rows, working_space
from tallyhouse.llm.kneser_ney import ClassModels, Tokens, table_keys, train_models
from tallyhouse.llm.texts import text_slices
from tallyhouse.operators.skew import join_many_to_one
from tallyhouse.sources.scratch import materialize

PASSAGE_WORDS = 50
# Per-word log-likelihood ratios scale linearly up to about this value, then logarithmically.
RATIO_SCALE = 0.02
L2_PENALTY = 0.1

_RATIOS_TYPE = "struct<whole: double, peak: double>"


@dataclass(frozen=True)
class ToxicityModel:
    """Two language models and the logistic regression coefficients for their likelihood ratios.

    ``large_tables`` are stored in the shared folder and last as long as other intermediate results.
    """

    small_tables: Broadcast
    large_tables: dict[str, DataFrame]
    intercept: float
    whole_weight: float
    peak_weight: float


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_per_class: int = 10_000
) -> ToxicityModel:
    """Train a classifier on ``labels.toxic``, ignoring null and conflicting labels.

    The language models are trained on all labelled documents. The logistic regression that converts
    their ratios to a probability is fitted on at most ``max_per_class`` documents per class. If
    there are no toxic examples, no score exceeds 0.5.
    """
    labels = learning.clean_labels(labels, "toxic")
    docs = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    models = train_models(learning.join_labels(docs, labels))
    small_tables = broadcast(docs.sparkSession, models.small)
    sample_df = learning.join_labels(
        docs, learning.balanced_sample(labels, max_per_class)
    )
    with working_space(docs.sparkSession):
        train_df = _with_likelihood_ratios(
            materialize(sample_df), small_tables, models.large
        )
        train_df = train_df.select("ratios.*", "row.label")
        table = train_df.toArrow().sort_by(
            [(name, "ascending") for name in train_df.columns]
        )
    whole, peak, targets = (column.to_numpy() for column in table.columns)
    features = np.column_stack([np.ones(len(table)), whole, peak])
    weights = learning.fit_logistic(features, targets, L2_PENALTY)
    return ToxicityModel(small_tables, models.large, *weights.tolist())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace a ``score`` column ranging from 0 to 1, where higher is more toxic.

    The score uses two length-normalized likelihood ratios: one for the whole text and one for its
    most toxic passage, which a long benign text cannot dilute. Null text is treated as empty, and
    empty text is equally likely in both classes. Identical texts get identical scores, and an
    empty input returns no rows.

    Small models need no shuffle. With large models, the documents are scanned several times.
    """
    packed_df = _with_likelihood_ratios(docs, model.small_tables, model.large_tables)
    ratios = F.col("ratios")
    weighted_sum = (
        model.whole_weight * ratios["whole"] + model.peak_weight * ratios["peak"]
    )
    return unpack_rows(
        packed_df, score=1 / (1 + F.exp(-model.intercept - weighted_sum))
    )


def likelihood_ratios(models: ClassModels, texts: pa.Array) -> np.ndarray:
    """Return per-word toxic/non-toxic log-likelihood ratios for each text and its peak passage."""
    tokens = Tokens(texts)
    p_nontoxic, p_toxic = models.probabilities(tokens.contexts, tokens.words)
    # Fixed-point sums are exact, so a text's result does not depend on the rest of the batch.
    prefix_sums = arrays.counts_to_offsets(
        np.rint(np.log(p_toxic / p_nontoxic) * 1e6).astype(np.int64)
    )
    text_ends = np.repeat(tokens.bounds[1:], tokens.counts)
    passage_sums = (
        prefix_sums[np.minimum(np.arange(len(text_ends)) + PASSAGE_WORDS, text_ends)]
        - prefix_sums[:-1]
    )
    peak = np.zeros(len(texts))
    has_words = tokens.counts > 0
    peak[has_words] = np.maximum.reduceat(passage_sums, tokens.bounds[:-1][has_words])
    whole = np.diff(prefix_sums[tokens.bounds]) / np.maximum(tokens.counts, 1)
    return np.stack([whole, peak / PASSAGE_WORDS]) / 1e6


def _with_likelihood_ratios(
    docs: DataFrame, small_tables: Broadcast, large_tables: dict[str, DataFrame]
) -> DataFrame:
    """Return the packed rows with their scaled ``ratios``."""

    def compute_ratios(texts: pa.Array, entries: dict[str, np.ndarray]) -> pa.Array:
        models = small_tables.value.with_entries(entries)
        chunk_ratios = [
            likelihood_ratios(models, texts[chunk]) for chunk in text_slices(texts)
        ]
        scaled = np.arcsinh(np.hstack(chunk_ratios) / RATIO_SCALE)
        return pa.StructArray.from_arrays(list(scaled), ["whole", "peak"])

    @F.arrow_udf(_RATIOS_TYPE)
    def compute_ratios_udf(texts: pa.Array) -> pa.Array:
        return compute_ratios(texts, {})

    text = F.coalesce(F.make_valid_utf8("text"), F.lit(""))
    if not large_tables:
        return pack_rows(docs, compute_ratios_udf(text).alias("ratios"))
    ratios_df = lookups.map_texts(
        docs.select(text.alias("text")),
        large_tables,
        _ngram_keys,
        compute_ratios,
        _RATIOS_TYPE,
    )
    joined_df = join_many_to_one(
        pack_rows(docs, lookups.digest(text)), ratios_df, "digest", "left"
    )
    return joined_df.withColumnRenamed("result", "ratios")


def _ngram_keys(texts: pa.Array) -> dict[str, np.ndarray]:
    tokens = Tokens(texts)
    return table_keys(tokens.contexts, tokens.words)
