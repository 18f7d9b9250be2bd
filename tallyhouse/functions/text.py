"""String expressions for names, blank values, fixed-width codes and message formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_PLACEHOLDER = "<NULL>"


def full_name(
    first_name: Column | str = "first_name", last_name: Column | str = "last_name"
) -> Column:
    """Join the first and last name with a space, returning null if either is null."""
    return F.concat(first_name, F.lit(" "), last_name)


def display_name(
    first_name: Column | str = "first_name", last_name: Column | str = "last_name"
) -> Column:
    """Join the first and last name with a space, treating nulls as empty. Never returns null."""
    return F.concat_ws("", first_name, F.lit(" "), last_name)


def word(text: Column | str, position: int) -> Column:
    """Split on single spaces and return the token at a 1-based position; empty if out of range."""
    return F.split_part(text, F.lit(" "), F.lit(position))


def letter_position(text: Column | str, letter: str) -> Column:
    """Return the 1-based position of a letter's first occurrence, ignoring case, or 0 if absent.

    Only that letter is case-folded, since lowercasing the whole string can change its length.
    """
    return F.instr(F.translate(text, letter.upper(), letter.lower()), letter.lower())


def fill_empty(text: Column, default: str) -> Column:
    """Replace null or empty strings with ``default``. Whitespace is preserved."""
    return F.when(text != "", text).otherwise(default)


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only Unicode whitespace. Never returns null."""
    return text.isNull() | ~text.rlike(r"\P{IsWhite_Space}")


def looks_like_email(text: Column) -> Column:
    """Check whether the text contains ``@`` and ``.`` in any order. Never returns null."""
    return text.isNotNull() & text.contains("@") & text.contains(".")


def fixed_width(text: Column, width: int) -> Column:
    """Format the text as space-padded ``char(width)``; null if non-spaces would be truncated."""
    return F.when(F.length(F.rtrim(text)) <= width, F.rpad(text, width, " "))


def notice(template: str, *columns: str) -> Column:
    """Format a message with one column value per ``%s``, using ``NULL_PLACEHOLDER`` for nulls."""
    values = [
        F.coalesce(F.col(name).cast("string"), F.lit(NULL_PLACEHOLDER))
        for name in columns
    ]
    return F.format_string(template, *values)
