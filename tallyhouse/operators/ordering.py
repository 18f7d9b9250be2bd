"""Row numbers, running totals, lag/lead and as-of values without single-task sorts.

A plain window processes each partition in one task, which does not scale to a global order or a
skewed group. Here rows are range-partitioned by the sort key, and the window runs within each
range. A group that spans several ranges gets one summary row per range, and a second window over
these few rows computes the values to carry over from preceding and following ranges.

``order`` must be unique within a group; it is ascending with nulls first. Null is a valid group
key. The input is read several times, so materialize it if it is expensive to compute.
"""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyhouse.errors import ConstraintViolation
from tallyhouse.sources.scratch import materialize

# Ranges are hash-partitioned, so each task needs several to balance the load. Their number grows
# with the square root of the row count: a million rows get 100, and ten billion get 10,000.
RANGES_PER_SQRT_ROWS = 0.1
MIN_RANGES_PER_CORE = 4
SAMPLES_PER_RANGE = 20
# Caps the size of the key sample and of the broadcast summaries (at most two per range).
MAX_RANGES = 2**15
# A plain top-k sends at most this many keys from each task to a single final task.
MAX_TOP_ROWS = 1000

type Order = Sequence[Column | str]

_KEY = "_sort_key"
_RANGE = "_range"
_INSIDE = "_inside"
_CARRY = "_carry"
_PLACE = "_place"
_ARBITRARY_KEY = '{"group": 0}'
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def nulls_last(column: str) -> list[Column]:
    """Return ``order`` expressions that sort a column ascending with nulls last."""
    return [F.col(column).isNull(), F.col(column)]


def with_row_number(
    rows: DataFrame,
    name: str,
    order: Order,
    by: Sequence[str] = (),
    after: Column | int = 0,
    step: int = 1,
) -> DataFrame:
    """Number each group's rows in increments of ``step``, starting at ``after + step``."""
    windowed = _apply_window_by_range(
        rows,
        order,
        by,
        inside=F.row_number().over,
        summary=F.count("*"),
        carry=lambda count, window: F.sum(count).over(_before(window)),
    )
    return _finalize_columns(
        windowed, {name: (F.coalesce(_CARRY, F.lit(0)) + F.col(_INSIDE)) * step + after}
    )


def with_running_totals(
    rows: DataFrame,
    measures: Mapping[str, Column],
    order: Order,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum of each non-null measure per group, including the current row."""

    def window_sums(values: Mapping[str, Column], window: WindowSpec) -> Column:
        return F.struct(
            *(F.sum(values[name]).over(window).alias(name) for name in measures)
        )

    windowed = _apply_window_by_range(
        rows,
        order,
        by,
        inside=lambda window: window_sums(
            measures, window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=F.struct(
            *(F.sum(value).alias(name) for name, value in measures.items())
        ),
        carry=lambda subtotals, window: window_sums(
            {n: subtotals[n] for n in measures}, _before(window)
        ),
    )
    local_sums = F.col(_INSIDE)
    offsets = F.col(_CARRY)
    return _finalize_columns(
        windowed,
        {
            name: local_sums[name] + F.coalesce(offsets[name], F.lit(0))
            for name in measures
        },
    )


def with_previous_non_null(
    rows: DataFrame, name: str, value: Column, order: Order, by: Sequence[str] = ()
) -> DataFrame:
    """Add the last non-null ``value`` from the group's preceding rows.

    Wrap the value in a struct to respect nulls, or to distinguish them from having no preceding row.
    """

    def last_non_null(column: Column, window: WindowSpec) -> Column:
        return F.last(column, ignorenulls=True).over(_before(window))

    last_in_range = F.max_by(value, F.when(value.isNotNull(), F.col(_KEY)))
    windowed = _apply_window_by_range(
        rows, order, by, partial(last_non_null, value), last_in_range, last_non_null
    )
    return _finalize_columns(windowed, {name: F.coalesce(_INSIDE, _CARRY)})


def with_lag_and_lead(
    rows: DataFrame, column: str, order: Order, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``previous_<column>`` and ``next_<column>``, like ``lag`` and ``lead``."""

    def build_lag_lead(first: Column, last: Column, window: WindowSpec) -> Column:
        return F.struct(
            F.lag(last).over(window).alias("previous"),
            F.lead(first).over(window).alias("next"),
            F.lag(_RANGE).over(window).isNotNull().alias("has_previous"),
            F.lead(_RANGE).over(window).isNotNull().alias("has_next"),
        )

    value = F.col(column)
    windowed = _apply_window_by_range(
        rows,
        order,
        by,
        inside=partial(build_lag_lead, value, value),
        summary=_first_and_last(value, _sort_key(order)),
        carry=lambda endpoints, window: build_lag_lead(
            endpoints[0], endpoints[1], window
        ),
    )
    in_range = F.col(_INSIDE)
    cross_range = F.col(_CARRY)
    lag_lead_columns = {
        f"{side}_{column}": F.when(in_range[f"has_{side}"], in_range[side]).otherwise(
            cross_range[side]
        )
        for side in ("previous", "next")
    }
    return _finalize_columns(windowed, lag_lead_columns)


def sort_skewed(rows: DataFrame, order: Order) -> DataFrame:
    """Sort a DataFrame that may have more duplicates of one row than a single task can hold.

    A materialized row id breaks ties, so that duplicates can be split across partitions.
    """
    numbered = materialize(rows.withColumn("_serial", F.monotonically_increasing_id()))
    return numbered.orderBy(*order, "_serial").drop("_serial")


def get_nth_key(rows: DataFrame, key: str, rank: int) -> object:
    """Return the value of a unique, non-null key at a 1-based rank, or None if past the end.

    Large ranks are found without a full sort or shuffle of the keys: each pass counts the keys in
    sampled ranges, and the next reads only the range that contains the rank.
    """
    keys, previous_count = rows.select(key), math.inf
    while rank > MAX_TOP_ROWS:
        keyed = keys.withColumn(_KEY, F.struct(F.col(key).alias("position")))
        ranges = _with_range_id(keyed, _split_keys(keyed)).groupBy(_RANGE)
        range_stats = ranges.agg(F.count("*"), F.min(key), F.max(key)).collect()
        for _, count, min_key, max_key in sorted(range_stats):
            if rank <= count:
                keys = rows.select(key).filter(F.col(key).between(min_key, max_key))
                break
            rank -= count
        else:
            return None
        if count == previous_count:
            raise ConstraintViolation(f"{key} is not a unique key")
        previous_count = count
    result = keys.orderBy(key).offset(rank - 1).limit(1).collect()
    return result[0][0] if result else None


def pages(rows: DataFrame, key: str, first: int, last: int, size: int) -> DataFrame:
    """Return pages ``first`` through ``last`` (1-based), ordered by a unique, non-null key.

    ``page_no`` and ``page_position`` are prepended. Only the key column is scanned in full: it
    yields bounds that let the scan of the other columns skip most data. Whatever the offset or
    page count, neither the skipped rows nor a large result are sent to a single task.
    """
    if not 1 <= first <= last or size < 1:
        raise ValueError(
            "pages count from 1, the last follows the first, and each has a row"
        )
    offset = (first - 1) * size
    limit = (last - first + 1) * size
    if offset:
        rows = rows.filter(F.col(key) > F.lit(get_nth_key(rows, key, offset)))
    if limit <= MAX_TOP_ROWS:
        max_key = rows.select(key).orderBy(key).limit(limit).agg(F.max(key)).scalar()
        page_rows = rows.filter(F.col(key) <= max_key)
        numbered = page_rows.withColumn(
            _PLACE, F.row_number().over(Window.orderBy(key))
        )
    else:
        max_key = get_nth_key(rows, key, limit)
        page_rows = rows if max_key is None else rows.filter(F.col(key) <= max_key)
        numbered = with_row_number(page_rows, _PLACE, [key])
    index = F.col(_PLACE) - 1
    return numbered.select(
        (F.floor(index / size) + first)
        .cast("int" if last < 2**31 else "bigint")
        .alias("page_no"),
        (index % size + 1).cast("int").alias("page_position"),
        *rows.columns,
    )


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sort_key(order: Order) -> Column:
    """Combine the ``order`` expressions into a single equivalent sort key."""
    columns = [F.col(expr) if isinstance(expr, str) else expr for expr in order]
    if len(columns) == 1:
        return columns[0]
    return F.struct(*(column.alias(f"k{n}") for n, column in enumerate(columns)))


def _first_and_last(value: Column, sort_key: Column) -> Column:
    """Aggregate to ``[first, last]``. A null key sorts first, though ``min_by`` would skip it."""
    null_key_value = F.max_by(value, sort_key.isNull())
    return F.array(
        F.when(F.bool_or(sort_key.isNull()), null_key_value).otherwise(
            F.min_by(value, sort_key)
        ),
        F.when(F.bool_and(sort_key.isNull()), null_key_value).otherwise(
            F.max_by(value, sort_key)
        ),
    )


def _finalize_columns(windowed: DataFrame, columns: dict[str, Column]) -> DataFrame:
    return windowed.withColumns(columns).drop(_KEY, _RANGE, _INSIDE, _CARRY)


def _apply_window_by_range(
    rows: DataFrame,
    order: Order,
    by: Sequence[str],
    inside: Callable[[WindowSpec], Column],
    summary: Column,
    carry: Callable[[Column, WindowSpec], Column],
) -> DataFrame:
    """Add each row's window result within its range, and the carry-over from other ranges.

    ``inside`` receives the window over a group's rows in one range, and ``summary`` aggregates
    these rows. ``carry`` receives that summary and the window over the group's ranges.
    """
    # Groups only need to be contiguous, so prefix the sort key with a hash of the group columns.
    key_prefix = [F.xxhash64(*by).alias("group")] if by else []
    keyed = rows.withColumn(
        _KEY, F.struct(*key_prefix, _sort_key(order).alias("position"))
    )
    boundaries = _split_keys(keyed)
    ranged = boundary_groups = _with_range_id(keyed, boundaries)
    if by:
        # A group can span ranges only if a range boundary falls inside it.
        hashes = ", ".join(
            sorted({f"{json.loads(boundary)['group']}L" for boundary in boundaries})
        )
        boundary_groups = ranged.filter(f"{_KEY}.group IN ({hashes})")

    partition_keys = [_RANGE, *by]
    summaries = boundary_groups.groupBy(*partition_keys).agg(summary.alias(_CARRY))
    carry_window = Window.partitionBy(*by).orderBy(_RANGE)
    carry_df = summaries.select(
        F.struct(*partition_keys), carry(F.col(_CARRY), carry_window)
    ).toDF("_of", _CARRY)
    windowed = ranged.withColumn(
        _INSIDE, inside(Window.partitionBy(*partition_keys).orderBy(*order))
    )
    join_condition = [
        F.col(name).eqNullSafe(F.col("_of")[name]) for name in partition_keys
    ]
    return windowed.join(F.broadcast(carry_df), join_condition, "left").drop("_of")


def _split_keys(keyed: DataFrame) -> list[str]:
    """Return ``2**n - 1`` ascending boundary keys, as JSON, that give ranges of similar size.

    Sampling affects only the balance: any boundaries give the same result. They enter the plan as
    literals, so range assignment is deterministic across task retries.
    """
    row_count = keyed.count()
    cores = keyed.sparkSession.sparkContext.defaultParallelism
    target_ranges = max(
        math.sqrt(row_count) * RANGES_PER_SQRT_ROWS, cores * MIN_RANGES_PER_CORE
    )
    num_ranges = min(2 ** math.ceil(math.log2(target_ranges)), MAX_RANGES)
    sample_size = num_ranges * SAMPLES_PER_RANGE
    sampled = keyed.select(_KEY).sample(
        min(1.0, sample_size / max(row_count, 1)), seed=0
    )
    sorted_sample = (
        sampled.orderBy(_KEY)
        .limit(2 * sample_size)
        .select(F.to_json(_KEY, _JSON_TIMESTAMP_OPTIONS))
    )
    keys = [key for (key,) in sorted_sample.collect()] or [_ARBITRARY_KEY]
    return [keys[n * len(keys) // num_ranges] for n in range(1, num_ranges)]


def _with_range_id(keyed: DataFrame, boundaries: list[str]) -> DataFrame:
    """Assign each row a range id by binary search, with one projection per search step."""
    key_array_type = ArrayType(keyed.schema[_KEY].dataType)
    ranged = keyed.withColumn(_RANGE, F.lit(0))
    range_id = F.col(_RANGE)
    stride = len(boundaries) + 1
    while stride > 1:
        midpoints_json = f"[{','.join(boundaries[stride // 2 - 1 :: stride])}]"
        midpoint = F.from_json(
            F.lit(midpoints_json), key_array_type, _JSON_TIMESTAMP_OPTIONS
        )[range_id]
        upper_half = F.when(F.col(_KEY) >= midpoint, 1).otherwise(0)
        ranged = ranged.withColumn(_RANGE, range_id * 2 + upper_half)
        stride //= 2
    return ranged
