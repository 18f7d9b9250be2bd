"""A many-to-one join that salts hot keys to handle skew in the larger table.

Adaptive query execution also splits skewed partitions, but it misses two cases. It detects skew by
compressed size, and duplicate rows compress to almost nothing. It also skips a join if an upstream
or downstream step is partitioned by the same key.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import materialize

# Row count at which a key is considered hot, and the approximate number of rows per salt.
HOT_KEY_ROWS = 50_000
SAMPLED_SHARE = 0.01
# Keys beyond this limit each have less than one core's share of the rows, for up to this many cores.
MAX_HOT_KEYS = 10_000
MAX_SALTS = 2**16


class KeySample:
    """A lazily computed sample of a table's key columns, reusable across joins."""

    def __init__(self, table: DataFrame, columns: Sequence[str]):
        self.table = table.select(*columns)

    @cached_property
    def rows(self) -> DataFrame:
        """The sampled keys."""
        return materialize(self.table.sample(SAMPLED_SHARE, seed=0))

    def has_hot_key(self, column: str) -> bool:
        """Return whether any value of the column has too many rows for a single task."""
        return not is_broadcastable(self.table) and bool(
            _find_hot_keys(self.rows, F.xxhash64(column))
        )


def join_many_to_one(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | KeySample | None = None,
) -> DataFrame:
    """Return ``left.join(right, on, how)``, for a many-to-one inner, left, semi or anti join.

    If Spark can broadcast either side, this is a plain join. Otherwise hot keys are detected by
    sampling. Their rows in ``left`` are salted by partition id, and their rows in ``right`` are
    replicated for every salt. Sampling affects only the balance, never the result.

    ``keys_from`` is a table with about the same keys as ``left`` that is cheaper to sample.
    Filter ``left`` beforehand, as later filters cannot be pushed down past the salting step.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_source = left if keys_from is None else keys_from
    is_sample = isinstance(key_source, KeySample)
    if is_broadcastable(right) or is_broadcastable(
        key_source.table if is_sample else key_source
    ):
        return left.join(right, join_keys, how)
    # Cast before hashing so that both sides identify the same hot keys, even if key types differ.
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(left.schema[name].dataType) for name in join_keys)
    )
    hot_keys = _find_hot_keys(
        key_source.rows if is_sample else key_source.sample(SAMPLED_SHARE, seed=0),
        key_hash,
    )
    if not hot_keys:
        return left.join(right, join_keys, how)

    num_salts = _salt_count(key_hash, hot_keys)
    # Unlike a random salt, the partition id is stable across task retries.
    salted = left.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for file sources is their size on disk."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size is within the broadcast threshold. Runs no Spark job."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _salt_count(key_hash: Column, hot_keys: dict[int, float]) -> Column:
    """Return each key's salt count. Rounding up to powers of two limits IN lists in the plan."""
    max_salts = min(math.ceil(max(hot_keys.values()) / HOT_KEY_ROWS), MAX_SALTS)
    keys_by_salt_count = defaultdict(list)
    for hash_value, row_count in hot_keys.items():
        required_salts = math.ceil(row_count / HOT_KEY_ROWS)
        keys_by_salt_count[
            min(1 << (required_salts - 1).bit_length(), max_salts)
        ].append(hash_value)
    cases = (
        F.when(key_hash.isin(keys), num_salts)
        for num_salts, keys in keys_by_salt_count.items()
    )
    return F.coalesce(*cases, F.lit(1))


def _find_hot_keys(sample: DataFrame, key_hash: Column) -> dict[int, float]:
    """Return a mapping from each hot key's hash to its estimated row count."""
    counts = sample.groupBy(key_hash).count()
    hot_keys = counts.filter(F.col("count") >= HOT_KEY_ROWS * SAMPLED_SHARE).orderBy(
        F.desc("count")
    )
    return {
        hash_value: count / SAMPLED_SHARE
        for hash_value, count in hot_keys.take(MAX_HOT_KEYS)
    }
