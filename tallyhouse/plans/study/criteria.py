"""Clinical criteria shared by the study reports, expressed as column predicates."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import fell_by_more_than


def is_diagnosed() -> Column:
    """Match result rows with a diagnosis of gestational diabetes."""
    return F.col("diagnosed_gdm") == 1


def has_history() -> Column:
    """Match enrolment rows with previous gestational diabetes or a family history."""
    return (F.col("previous_gdm") == 1) | (F.col("family_history") == 1)


def takes_only_insulin() -> Column:
    """Match result rows where insulin is the only medication."""
    return F.col("insulin_metformin") == "Insulin"


def vitamin_d_halved() -> Column:
    """Match result rows whose vitamin D level fell by more than half from visit 1 to visit 3."""
    return fell_by_more_than(F.col("ohd25_v1"), F.col("ohd25_v3"), Decimal("0.5"))
