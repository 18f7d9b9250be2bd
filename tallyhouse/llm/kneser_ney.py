"""Two interpolated Kneser-Ney bigram models, one per class, with pooled counts for rare n-grams.

In each class a bigram backs off to its word's continuation count, and a word to ever shorter stems.
Independently estimated models would differ on every n-gram by chance, and in a long text that noise
would outweigh a few discriminative words. Counts are therefore pooled in two ways:

- Singletons are fully discounted, and their counts become backoff mass in both models.
- Any other n-gram inherits the class shares of the one it backs off to, unless its own shares
  differ strongly and it occurs in enough distinct contexts.

Two-row arrays and array columns are indexed by class: ordinary first, then marked.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from operator import truediv

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import arrays, lookups
from tallyhouse.llm.corpus import working_space
from tallyhouse.llm.texts import CHUNK_BYTES, Bytes, Words, to_binary_array, text_chunks
from tallyhouse.operators.shaping import union_all
from tallyhouse.operators.skew import join_many_to_one
from tallyhouse.sources.scratch import materialize, scratch_folder

DISCOUNT = 0.75
STEM_BYTES = (4, 5, 6)
# Minimum odds ratio and log-likelihood ratio for an n-gram to get its own class shares.
MIN_ODDS_RATIO = 5.0
MIN_EVIDENCE = 8.0
# Larger tables stay in shared storage and are joined to the texts. The results are the same.
MAX_BROADCAST_ENTRIES = 100_000
# Bigrams are counted in this many passes, so only one pass's shuffle data is on disk at a time.
COUNTING_PASSES = 2

_CLASSES = ("ordinary", "marked")
_WORD = np.dtype([("key", "<i8"), ("stem", "<i8")])
_COUNTS_SCHEMA = (
    "context long, word long, stem long, ordinary long, marked long, surroundings long"
)


class Tokens:
    """Integer-encoded tokens for a batch of texts, lowercased and without ASCII punctuation.

    A word's ``key`` is its bytes if they fit in 64 bits, otherwise a 64-bit hash. The key is also
    the ``context`` of the next word. The ``stem`` field starts with the bytes of the longest stem.
    """

    def __init__(self, texts: pa.Array) -> None:
        lowered = Bytes(pc.utf8_lower(texts))
        byte_map = np.array(
            [b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8
        )
        words = Words(to_binary_array(byte_map.take(lowered.data), lowered.bounds))
        self.bounds = words.bounds
        self.counts = words.counts
        prefixes = words.beginnings(8).byteswap()
        fits = words.ends - words.starts <= 8
        unused_bits = 64 - 8 * max(STEM_BYTES)
        self.words = np.empty(len(prefixes), _WORD)
        self.words["key"] = np.where(fits, prefixes, words.hashes()).view(np.int64)
        self.words["stem"] = np.where(
            fits, prefixes, prefixes >> unused_bits << unused_bits
        ).view(np.int64)
        self.contexts = self.before(self.words["key"])

    def before(self, values: np.ndarray) -> np.ndarray:
        """Lag per-token values by one within each text, using 0 for the first token."""
        shifted = np.roll(values, 1)
        shifted[self.bounds[:-1][self.counts > 0]] = 0
        return shifted


class _LookupTable:
    """An in-memory hash table mapping each key to one value per class."""

    def __init__(self, entries: np.ndarray) -> None:
        self._places = arrays.HashLookup(arrays.splitmix64(entries["key"]))
        self._values = np.stack([np.pad(entries[name], (0, 1)) for name in _CLASSES])

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        """Return the values for ``keys``, using ``default`` for missing keys."""
        indices = self._places.find(arrays.splitmix64(keys))
        return np.where(indices < 0, default, self._values.take(indices, axis=1))


@dataclass(frozen=True)
class ClassModels:
    """In-memory discounted probabilities and backoff weights for both classes.

    A word's base probability is ``floor`` multiplied by the factor for each of its stems.
    """

    tables: dict[str, _LookupTable]
    floor: np.ndarray

    def with_entries(self, entries: dict[str, np.ndarray]) -> "ClassModels":
        """Return a copy with additional lookup tables built from ``entries``."""
        new_tables = {name: _LookupTable(rows) for name, rows in entries.items()}
        return ClassModels(self.tables | new_tables, self.floor)

    def probabilities(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the per-class probability of each word given its context."""
        keys = table_keys(contexts, words)

        def lookup(name: str, default: float) -> np.ndarray:
            return self.tables[name].get(keys[name], default)

        stem_weight = np.prod(
            [lookup(f"stems{size}", 1) for size in STEM_BYTES], axis=0, dtype=float
        )
        unigram_probs = lookup("words", 0) + self.floor * stem_weight
        return lookup("bigrams", 0) + lookup("backoffs", 1) * unigram_probs


@dataclass(frozen=True)
class StoredModels:
    """The complete models, with ``small`` tables in memory and ``large`` tables on disk."""

    small: ClassModels
    large: dict[str, DataFrame]

    def probabilities(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return each word's probability given its context, fetching only the required entries."""
        keys = table_keys(contexts, words)
        entries = {
            name: lookups.fetch_entries(table, keys[name])
            for name, table in self.large.items()
        }
        return self.small.with_entries(entries).probabilities(contexts, words)


def table_keys(contexts: np.ndarray, words: np.ndarray) -> dict[str, np.ndarray]:
    """Return the lookup key of each (context, word) pair, by table name."""
    keys = {
        "bigrams": _bigram_key(contexts, words["key"]),
        "backoffs": contexts,
        "words": words["key"],
    }
    return keys | {
        f"stems{size}": words["stem"] >> 64 - 8 * size for size in STEM_BYTES
    }


def train_models(labelled_df: DataFrame) -> StoredModels:
    """Train both models on every token of the input, which has ``text`` and a 0/1 ``label``."""
    spark = labelled_df.sparkSession

    def run_counting_pass(turn: int) -> DataFrame:
        partial_counts = labelled_df.mapInArrow(
            partial(_count_bigrams, turn), _COUNTS_SCHEMA
        )
        merged_sketch = F.bit_or("surroundings").alias("surroundings")
        return materialize(
            partial_counts.groupBy("context", "word", "stem").agg(
                *_sums(), merged_sketch
            )
        )

    model_dir = scratch_folder(spark, "models")
    small_tables = {}
    large_tables = {}
    with working_space(spark):
        tables, floor = _estimate_tables(
            union_all(map(run_counting_pass, range(COUNTING_PASSES)))
        )
        for name, table in tables.items():
            value_cols = (
                F.col("value")[c].cast("float").alias(n) for c, n in enumerate(_CLASSES)
            )
            entries_df = table.select(F.col("key").cast("long"), *value_cols)
            entries_df.write.parquet(f"{model_dir}/{name}")
            stored_df = spark.read.schema(entries_df.schema).parquet(
                f"{model_dir}/{name}"
            )
            if stored_df.count() > MAX_BROADCAST_ENTRIES:
                large_tables[name] = stored_df
            else:
                small_tables[name] = lookups.to_entry_array(stored_df.toArrow())
    return StoredModels(
        ClassModels({}, floor[:, None]).with_entries(small_tables), large_tables
    )


def _count_bigrams(
    turn: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count one pass's bigrams per class, with a 32-bit sketch of preceding words per class.

    The stem is null when it equals the word.
    """
    for chunk in text_chunks(batches, 4 * CHUNK_BYTES):
        tokens = Tokens(chunk["text"])
        keys = _bigram_key(tokens.contexts, tokens.words["key"])
        pass_indices = np.flatnonzero(keys % COUNTING_PASSES == turn)
        order = pass_indices[np.argsort(keys[pass_indices])]
        starts, run_lengths = arrays.run_starts_and_lengths(
            arrays.is_run_start(keys[order])
        )
        labels = np.repeat(chunk["label"].to_numpy().astype(np.int64), tokens.counts)
        preceding_hashes = arrays.splitmix64(tokens.before(tokens.contexts)).view(
            np.int64
        )
        sketch = 1 << (preceding_hashes & 31) + 32 * labels
        marked_counts = np.add.reduceat(labels[order], starts)
        words = tokens.words[order[starts]]
        yield pa.record_batch(
            {
                "context": tokens.contexts[order[starts]],
                "word": words["key"],
                "stem": pa.array(words["stem"], mask=words["stem"] == words["key"]),
                "ordinary": run_lengths - marked_counts,
                "marked": marked_counts,
                "surroundings": np.bitwise_or.reduceat(sketch[order], starts),
            }
        )


def _bigram_key(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return arrays.splitmix64(contexts).view(np.int64) + words


def _sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in _CLASSES]


def _pooled_count() -> Column:
    return F.col("ordinary") + F.col("marked")


def _per_class(func: Callable[..., Column], *columns: Column | str) -> Column:
    """Apply ``func`` element-wise to per-class array columns."""
    array_cols = [
        F.col(column) if isinstance(column, str) else column for column in columns
    ]
    return F.array(*(func(*(array_col[c] for array_col in array_cols)) for c in (0, 1)))


def _class_totals(column: Column | str) -> Column:
    return _per_class(lambda value: F.coalesce(F.sum(value), F.lit(0.0)), column)


def _scaled_counts(prior: Column) -> list[Column]:
    """Return the ``pooled`` count and the class-balanced ``counts`` implied by ``split``."""
    counts = _per_class(
        lambda share, class_prior: _pooled_count() * share / class_prior, "split", prior
    )
    return [_pooled_count().alias("pooled"), counts.alias("counts")]


def _discounted_counts() -> Column:
    return _per_class(lambda count: F.greatest(count - DISCOUNT, F.lit(0.0)), "counts")


def _mass_aggregates() -> list[Column]:
    """Return aggregates for the mass ``added`` by scaling and ``kept`` after discounting."""
    added_mass = _per_class(lambda count: count - F.col("pooled"), "counts")
    return [
        _class_totals(added_mass).alias("added"),
        _class_totals(_discounted_counts()).alias("kept"),
    ]


def _estimate_tables(bigrams: DataFrame) -> tuple[dict[str, DataFrame], np.ndarray]:
    """Estimate the ``key``/``value`` tables and per-class probability floor from bigram counts.

    Both classes are scaled to the size of the pooled counts.
    """
    continuation_counts = [F.count_if(F.col(name) > 0).alias(name) for name in _CLASSES]
    words = bigrams.groupBy("word", "stem").agg(*continuation_counts)
    words = materialize(words.withColumn("stem", F.coalesce("stem", "word")))
    *totals, vocab_size = (
        total or 0 for total in words.agg(*_sums(), F.count("*")).first()
    )
    prior = F.array(*(F.lit((total + 1) / (sum(totals) + 2)) for total in totals))
    factors, added_stem_weight = _stem_factors(words, prior)

    words = _with_inherited_shares(words.filter(_pooled_count() > 1), factors, prior)
    shares = F.coalesce(
        _significant_class_shares(F.array(*_CLASSES), F.col("inherited")), "inherited"
    )
    words = words.withColumn("split", shares)
    words = materialize(words.select("word", "split", *_scaled_counts(prior)))

    # Reserve one extra count and one vocabulary entry for out-of-vocabulary words.
    added_mass, retained_mass = np.array(words.agg(*_mass_aggregates()).first())
    total = sum(totals) + added_mass + 1
    probs = _per_class(truediv, _discounted_counts(), F.lit(total.tolist()))
    tables = {f"stems{size}": table for size, table in factors.items()}
    tables["words"] = words.select(F.col("word").alias("key"), probs.alias("value"))
    tables["bigrams"], tables["backoffs"] = _bigram_terms(bigrams, words, prior)
    return tables, (1 - retained_mass / total) / (vocab_size + 1 + added_stem_weight)


def _bigram_terms(
    bigrams: DataFrame, words: DataFrame, prior: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the discounted bigram probabilities and the backoff weights of each context."""

    @F.arrow_udf("long")
    def bigram_key_udf(context: pa.Array, word: pa.Array) -> pa.Array:
        return pa.array(_bigram_key(context.to_numpy(), word.to_numpy()))

    word_shares = materialize(
        words.filter(F.col("split") != prior).select("word", "split")
    )
    repeated_df = join_many_to_one(
        bigrams.filter(_pooled_count() > 1), word_shares, "word", "left"
    )
    repeated_df = repeated_df.withColumn("inherited", F.coalesce("split", prior))
    sketches = (
        F.shiftright("surroundings", shift).bitwiseAND(0xFFFFFFFF) for shift in (0, 32)
    )
    shares = _significant_class_shares(
        F.array(*map(_estimate_distinct_count, sketches, _CLASSES)), F.col("inherited")
    )
    repeated_df = repeated_df.withColumn("split", F.coalesce(shares, "inherited"))
    scaled_df = materialize(
        repeated_df.select("context", "word", *_scaled_counts(prior))
    )

    context_counts = bigrams.groupBy("context").agg(
        F.sum(_pooled_count()).alias("seen")
    )
    contexts = (
        scaled_df.groupBy("context")
        .agg(*_mass_aggregates())
        .join(context_counts, "context")
    )
    total = _per_class(lambda added: F.col("seen") + added, "added").alias("total")
    contexts = materialize(contexts.select("context", "kept", total))
    probs = _per_class(truediv, _discounted_counts(), "total").alias("value")
    backoff = _per_class(
        lambda retained, total: 1 - retained / total, "kept", "total"
    ).alias("value")
    joined_df = join_many_to_one(scaled_df, contexts.drop("kept"), "context")
    return (
        joined_df.select(bigram_key_udf("context", "word").alias("key"), probs),
        contexts.select(F.col("context").alias("key"), backoff),
    )


def _estimate_distinct_count(sketch: Column, occurrences: str) -> Column:
    """Estimate distinct contexts by linear counting. A saturated sketch yields ``occurrences``."""
    estimate = F.floor(-32 * F.log(1 - F.bit_count(sketch) / 32))
    return F.least(estimate, F.col(occurrences))


def _stem_factors(
    words: DataFrame, prior: Column
) -> tuple[dict[int, DataFrame], np.ndarray]:
    """Compute scaling factors for stems whose class shares differ from the next shorter stem's.

    Also returns how much these factors add to the total stem weight of the vocabulary.
    """
    factors = {}
    added_stem_weight = np.zeros(2)
    counts = F.array(*_CLASSES)
    # Test against the prior first, so a weaker, shorter stem cannot dilute a discriminative one.
    shares = F.coalesce(
        _significant_class_shares(counts, prior),
        _significant_class_shares(counts, F.col("inherited")),
    )
    factor = (
        _per_class(truediv, "split", "inherited").cast("array<float>").alias("value")
    )
    weight_delta = _per_class(
        lambda new, old, class_prior: (new - old) / class_prior * F.col("words"),
        "split",
        "inherited",
        prior,
    )
    for size in STEM_BYTES:
        by_stem = words.groupBy(
            F.shiftleft(_stem_key(size), 64 - 8 * size).alias("stem")
        )
        stems = by_stem.agg(*_sums(), F.count("*").alias("words")).filter(
            _pooled_count() > 1
        )
        stems = _with_inherited_shares(stems, factors, prior).withColumn(
            "split", shares
        )
        significant_df = stems.filter(F.col("split").isNotNull())
        factors[size] = materialize(
            significant_df.select(_stem_key(size), factor, weight_delta.alias("added"))
        )
        added_stem_weight += factors[size].agg(_class_totals("added")).first()[0]
    return factors, added_stem_weight


def _stem_key(size: int) -> Column:
    return F.shiftright("stem", 64 - 8 * size).alias("key")


def _with_inherited_shares(
    rows: DataFrame, factors: dict[int, DataFrame], prior: Column
) -> DataFrame:
    """Add an ``inherited`` column with the class shares implied by each word's stems."""
    joined_df, factor_cols = rows, []
    for size, table in factors.items():
        factor_df = table.select("key", F.col("value").alias(f"factor{size}"))
        joined_df = join_many_to_one(
            joined_df.select("*", _stem_key(size)), factor_df, "key", "left"
        ).drop("key")
        factor_cols.append(F.coalesce(f"factor{size}", F.lit([1.0, 1.0])))
    inherited = _per_class(lambda *terms: math.prod(terms), *factor_cols, prior)
    return joined_df.select(*rows.columns, inherited.alias("inherited"))


def _significant_class_shares(surroundings: Column, inherited: Column) -> Column:
    """Return an n-gram's class shares if they differ significantly from ``inherited``, else null.

    Duplicate passages add no evidence, so the favoured class counts once per distinct context.
    """
    lift, llr_terms, distinct_ratios = [], [], []
    for c, count in enumerate(map(F.col, _CLASSES)):
        lift.append((count + inherited[c]) / (_pooled_count() + 1) / inherited[c])
        llr_terms.append(
            count
            * F.log(F.greatest(count / _pooled_count() / inherited[c], F.lit(1e-12)))
        )
        distinct_ratios.append(surroundings[c] / F.greatest(count, F.lit(1)))
    evidence_weight = F.when(lift[0] >= lift[1], distinct_ratios[0]).otherwise(
        distinct_ratios[1]
    )
    is_significant = evidence_weight * (llr_terms[0] + llr_terms[1]) >= MIN_EVIDENCE
    has_large_effect = F.greatest(*lift) >= MIN_ODDS_RATIO * F.least(*lift)
    shares = _per_class(
        lambda n, share: (n + share) / (_pooled_count() + 1),
        F.array(*_CLASSES),
        inherited,
    )
    return F.when(is_significant & has_large_effect, shares)
