from dataclasses import replace
from graphlib import CycleError

import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import ConstraintViolation
from tallyhouse.operators.cascades import cascade_deletes, cascade_key_update
from tallyhouse.operators.changes import (
    DELETED,
    KEPT,
    UPDATED,
    delete,
    get_resulting_table,
)
from tallyhouse.operators.constraints import (
    ForeignKey,
    TableConstraints,
    enforce_constraints,
    validate_rows,
)
from tests.support import to_multiset, make_df, values

BOOK_SHELF_FK = ForeignKey(
    "books", "shelf", "places", "id", "kind = 'shelf'", "cascade"
)
LOAN_BOOK_FK = ForeignKey("loans", "book", "books", "id", on_delete="cascade")
LOAN_DESK_FK = ForeignKey("loans", "desk", "places", "id", "kind = 'desk'", "set_null")
RULES = TableConstraints(("id",), required=("name",), max_lengths={"name": 3})


@pytest.fixture
def library():
    return {
        "places": make_df(
            "id int, kind string", [(1, "shelf"), (2, "shelf"), (3, "desk")]
        ),
        "books": make_df("id int, shelf int", [(10, 1), (20, 2), (30, 3), (40, None)]),
        "loans": make_df("book int, desk int", [(10, 3), (10, 3), (20, 3), (99, None)]),
    }


def delete_places(tables, ids, foreign_keys):
    deletions = {"places": delete(tables["places"], F.col("id").isin(ids))}
    return cascade_deletes(deletions, tables.get, foreign_keys)


def test_deletes_cascade_regardless_of_foreign_key_order(library):
    changes = delete_places(
        library, [1, 3], [LOAN_DESK_FK, LOAN_BOOK_FK, BOOK_SHELF_FK]
    )
    assert values(get_resulting_table(changes["books"]), "id") == [20, 30, 40]
    assert to_multiset(changes["loans"]) == to_multiset(
        [(10, 3, DELETED), (10, 3, DELETED), (20, None, UPDATED), (99, None, KEPT)]
    )


def test_on_delete_restrict_rejects_only_deletes_that_orphan_rows(library):
    foreign_keys = [BOOK_SHELF_FK, replace(LOAN_BOOK_FK, on_delete="restrict")]
    assert "loans" not in delete_places(library, [3], foreign_keys)
    with pytest.raises(ConstraintViolation, match="loans.book"):
        delete_places(library, [2], foreign_keys)


def test_circular_foreign_keys_raise_cycle_error(library):
    with pytest.raises(CycleError):
        delete_places(
            library, [1], [BOOK_SHELF_FK, ForeignKey("places", "id", "books", "id")]
        )


def test_key_update_round_trip_restores_tables(library):
    rekeyed_tables = {
        name: get_resulting_table(df)
        for name, df in cascade_key_update(library.get, [BOOK_SHELF_FK], 1, 7).items()
    }
    assert values(rekeyed_tables["books"], "shelf") == [2, 3, 7, None]
    for name, reverted_df in cascade_key_update(
        rekeyed_tables.get, [BOOK_SHELF_FK], 7, 1
    ).items():
        assert to_multiset(get_resulting_table(reverted_df)) == to_multiset(
            library[name]
        )


def test_key_update_requires_existing_old_key_and_unused_new_key(library):
    assert cascade_key_update(library.get, [BOOK_SHELF_FK], 3, 7) == {}
    with pytest.raises(ConstraintViolation, match="taken"):
        cascade_key_update(library.get, [BOOK_SHELF_FK], 1, 3)


def test_validation_assigns_one_outcome_per_row():
    rows = [(1, "ok"), (2, None), (3, "long"), (None, "x"), (None, "x")]
    rows += [(4, "dup")] * 3 + [(5, "a"), (5, "a"), (5, "b"), (6, "a"), (6, None)]
    assert to_multiset(
        validate_rows(make_df("id int, name string", rows), RULES)
    ) == to_multiset(
        [
            (1, "ok", 1, None),
            (2, None, 1, "missing:name"),
            (3, "long", 1, "too_long:name"),
            *[(None, "x", 1, "missing:id")] * 2,
            (4, "dup", 1, None),
            (4, "dup", 2, "repeated_row"),
            (5, "a", 2, "conflicting_key"),
            (5, "b", 1, "conflicting_key"),
            (6, "a", 1, "conflicting_key"),
            (6, None, 1, "missing:name"),
        ]
    )


@pytest.mark.parametrize(
    "row, problem",
    [
        ((1, "b"), "repeated:id"),
        ((None, "b"), "missing:id"),
        ((2, "long"), "too_long:name"),
    ],
)
def test_enforce_constraints_reports_violated_constraint(row, problem):
    with pytest.raises(ConstraintViolation, match=problem):
        enforce_constraints(make_df("id int, name string", [(1, "a"), row]), RULES)
