import sys
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import dates, logic, numbers, text
from tests.support import make_df, values

A, B = "a", "b"


def check(expression, schema: str, cases: dict) -> None:
    """Assert that the expression maps each input (scalar or row) in ``cases`` to its value."""
    rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    results = [row[0] for row in make_df(schema, rows).select(expression).collect()]
    assert dict(zip(cases, results, strict=True)) == cases


def test_full_name_propagates_nulls_but_display_name_does_not():
    schema = "a string, b string"
    check(
        text.full_name(A, B),
        schema,
        {("x", "y"): "x y", ("", "y"): " y", ("x", None): None},
    )
    check(text.display_name(A, B), schema, {("x", None): "x ", (None, None): " "})


def test_word_splits_on_each_space():
    cases = {"x y z": "y", "x  y": "", " x": "x", "x\ty": "", None: None}
    check(text.word(A, 2), "a string", cases)


def test_letter_position_counts_code_points():
    cases = {"Insulin": 2, "MetforminInsulin": 9, "No": 1, "Diet": 0, "İ🙂n": 3}
    check(text.letter_position(A, "n"), "a string", cases)


def test_fill_empty_preserves_whitespace():
    check(
        text.fill_empty(F.col(A), "?"),
        "a string",
        {None: "?", "": "?", " ": " ", "x": "x"},
    )


def test_is_blank_matches_exactly_unicode_whitespace():
    characters = [chr(code) for code in [*range(0xD800), 0xFEFF, sys.maxunicode]]
    separators = "\x1c\x1d\x1e\x1f"
    blank_df = make_df("a string", zip(characters)).filter(text.is_blank(F.col(A)))
    assert values(blank_df, A) == [
        c for c in characters if c.isspace() and c not in separators
    ]
    check(
        text.is_blank(F.col(A)),
        "a string",
        {None: True, "": True, "0": False, " \nx": False},
    )


def test_email_requires_at_sign_and_dot_in_any_order():
    cases = {".@": True, "a@b": False, "a.b": False, "": False, None: False}
    check(text.looks_like_email(F.col(A)), "a string", cases)


def test_fixed_width_pads_but_never_truncates():
    cases = {
        "AB": "AB   ",
        "": "     ",
        "ABCDE  ": "ABCDE",
        "ABCDE\t": None,
        " ABCDE": None,
    }
    padded = text.fixed_width(F.col(A), 5)
    check(padded, "a string", cases)
    check(text.fixed_width(padded, 5), "a string", cases)


def test_notice_renders_nulls_as_placeholder():
    cases = {("%s", None): "%s: <NULL>", ("", Decimal(1)): ": 1.00"}
    check(text.notice("%s: %s", A, B), "a string, b decimal(10,2)", cases)


def test_labels_treat_null_conditions_as_false():
    rules = {"small": F.col(A) < 5, "odd": F.col(A) % 2 == 1}
    check(
        logic.first_matching_label(rules, "rest"),
        "a int",
        {1: "small", 7: "odd", None: "rest"},
    )
    check(
        logic.concat_matching_labels(rules), "a int", {1: "small,odd", 8: "", None: ""}
    )
    check(logic.is_true(F.col(A) < 5), "a int", {1: True, 8: False, None: False})


def test_calendar_functions_match_python():
    days = [date(2014, 12, 25) + timedelta(n) for n in range(380)]
    day = F.col(A)
    check(dates.in_year(day, 2015), "a date", {d: d.year == 2015 for d in days})
    check(dates.is_weekend(day), "a date", {d: d.isoweekday() > 5 for d in days})
    day_names = {d: f"{d:%A}".lower().ljust(9) for d in days}
    check(dates.day_name(day), "a date", day_names | {None: None})


def test_parse_date_accepts_only_valid_iso_dates():
    invalid = [
        "2015-02-29",
        "0000-01-01",
        "2016-7-1",
        "2016-07-01\n",
        "2016-07-01T00",
        "2016",
        "",
    ]
    valid = {
        text: date.fromisoformat(text)
        for text in ("2016-02-29", "0001-01-01", "1582-10-10")
    }
    check(dates.parse_date(F.col(A)), "a string", valid | dict.fromkeys(invalid))


def test_parse_decimal_rounds_half_away_from_zero():
    invalid = ["1e3", "1.", ".5", "+1", "1,5", "5\n", "٥", "99999999.995", "9" * 50]
    valid = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "0" * 50 + "7": "7",
        "0.004" + "9" * 50: "0",
    }
    cases = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    check(numbers.parse_decimal(F.col(A)), "a string", cases)


def test_extract_leading_integer():
    cases = {
        "201.0": 201,
        "  400x": 400,
        "000000007": 7,
        "0000000007": None,
        "\t1": None,
        "": None,
    }
    check(numbers.extract_leading_integer(F.col(A)), "a string", cases)


@pytest.mark.parametrize("factor, expected", [("1.1", "11.11"), ("0.95", "9.60")])
def test_scale_price(factor, expected):
    cases = {
        Decimal("10.10"): Decimal(expected),
        Decimal("-10.10"): -Decimal(expected),
        None: None,
    }
    check(numbers.scale_price(F.col(A), Decimal(factor)), "a decimal(10,2)", cases)


def test_ratio_is_rounded_only_once():
    totals = map(
        Decimal, ["0", "0.01", "-0.01", "49999.99", "-7.35", "123456789012345.67"]
    )
    cases = {
        (total, count): (total / count).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for total in totals
        for count in (1, 2, 3, 70, 10_000_000)
    }
    ratio = numbers.rounded_ratio(F.col(A), F.col(B))
    check(
        ratio,
        "a decimal(20,2), b bigint",
        cases | {(Decimal(1), 0): None, (None, 0): None},
    )


def test_fell_by_more_than_excludes_exact_threshold():
    over_threshold = logic.is_true(
        numbers.fell_by_more_than(F.col(A), F.col(B), Decimal("0.5"))
    )
    cases = {
        (100, 50): False,
        (100, 49): True,
        (0, -5): False,
        (-4, -1): True,
        (None, 5): False,
    }
    check(over_threshold, "a int, b int", cases)
