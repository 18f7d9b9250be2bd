"""Updatable views and session-scoped table snapshots."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.logic import is_true
from tallyhouse.operators.changes import update
from tallyhouse.sources.exports import require_columns
from tallyhouse.sources.scratch import materialize


@dataclass(frozen=True)
class UpdatableView:
    """A view defined by a projection and a SQL predicate, with WITH CHECK OPTION semantics."""

    name: str
    columns: tuple[str, ...]
    condition: str

    def register(self, base_df: DataFrame) -> None:
        """Register the view as a temporary view over this version of the base table."""
        base_df.filter(self.condition).select(*self.columns).createOrReplaceTempView(
            self.name
        )

    def update(
        self,
        base_df: DataFrame,
        assignments: Mapping[str, Column],
        where: Column | None = None,
    ) -> DataFrame:
        """Update the matching rows of the view, and return the updated base table.

        Raises ``ConstraintViolation`` if an updated row would no longer satisfy the view predicate.
        """
        require_columns(f"the view {self.name}", self.columns, assignments)
        view_predicate = F.expr(self.condition)
        update_predicate = view_predicate if where is None else view_predicate & where
        return update(
            base_df, assignments, update_predicate, check=is_true(view_predicate)
        )


def create_temp_table(df: DataFrame, name: str) -> DataFrame:
    """Materialize a snapshot, register it as the temporary view ``name``, and return it.

    Unlike a plain temporary view, the snapshot does not reflect later changes to its source.
    """
    snapshot = materialize(df)
    snapshot.createOrReplaceTempView(name)
    return snapshot
