"""Predicate helpers for SQL's three-valued logic, and rule-based labeling."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return condition.eqNullSafe(True)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def first_matching_label(
    rules: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first matching rule, or ``default`` if none match."""
    candidates = [F.when(condition, label) for label, condition in rules.items()]
    return F.coalesce(*candidates, F.lit(default).cast("string"))


def concat_matching_labels(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all matching rules, or an empty string if none match."""
    return F.concat_ws(
        ",", *(F.when(condition, label) for label, condition in rules.items())
    )
