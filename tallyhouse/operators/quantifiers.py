"""``value > ANY (subquery)`` and ``value > ALL (subquery)``, for which Spark has no syntax.

The single-column subquery is aggregated to one row, so no join is needed. The results are meant
for filters: they are true exactly where SQL's are, but may be false where SQL's are null.
"""

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps each comparison to (operator, aggregate for the ANY bound, aggregate for the ALL bound).
_COMPARISONS = {
    ">": (operator.gt, F.min, F.max),
    ">=": (operator.ge, F.min, F.max),
    "<": (operator.lt, F.max, F.min),
    "<=": (operator.le, F.max, F.min),
}


def compare_any(value: Column, comparison: str, others: DataFrame) -> Column:
    """Return a predicate that is true if the comparison holds for any value in ``others``."""
    compare, bound_agg, _ = _COMPARISONS[comparison]
    return compare(value, others.toDF("other").agg(bound_agg("other")).scalar())


def compare_all(value: Column, comparison: str, others: DataFrame) -> Column:
    """Return a predicate that is true if the comparison holds for every value in ``others``.

    If ``others`` is empty, every value matches, even null. If it contains a null, none match.
    """
    compare, _, bound_agg = _COMPARISONS[comparison]
    aggregates = F.struct(
        (F.count("*") == 0).alias("empty"),
        F.when(F.count("other") == F.count("*"), bound_agg("other")).alias("bound"),
    )
    summary = others.toDF("other").agg(aggregates).scalar()
    return summary["empty"] | compare(value, summary["bound"])
