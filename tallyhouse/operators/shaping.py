"""Helpers to alias columns, union DataFrames and explode conditions into labelled rows."""

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.logic import any_of


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its mapping key."""
    return [column.alias(name) for name, column in columns.items()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def union_labelled(label: str, dfs: Mapping[object, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending each one's mapping key as the column ``label``."""
    return union_all(df.select(F.lit(key).alias(label), "*") for key, df in dfs.items())


def explode_labels(df: DataFrame, label: str, rules: Mapping[str, Column]) -> DataFrame:
    """Emit each row once per matching rule, prepending the rule name as the column ``label``."""
    rule_names = F.array(
        *(F.when(condition, name) for name, condition in rules.items())
    )
    return df.select(F.explode(rule_names).alias(label), "*").filter(
        F.col(label).isNotNull()
    )


def filter_and_explode_labels(
    df: DataFrame, label: str, rules: Mapping[str, Column]
) -> DataFrame:
    """Like ``explode_labels``, but filter first so that the scan skips rows matching no rule."""
    return explode_labels(df.filter(any_of(rules.values())), label, rules)
