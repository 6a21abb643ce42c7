"""Strict parsing of text ids as 32-bit integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and ASCII digits, nothing else (no spaces, newline, dot, exponent).
INT_TEXT = r"\A[+-]?[0-9]+\z"

#: Start of the error that strict mode raises.
BAD_ID = "customer_id is not a 32-bit integer"


def strict_int(text: Column) -> Column:
    """The text as a 32-bit integer, or null when it is not an exact decimal in range.

    A bare cast would trim spaces and accept other forms; the pattern guard rejects them,
    and ``try_cast`` turns overflow into null. Leading zeros and a '+' sign are allowed.
    """
    return F.when(text.rlike(INT_TEXT), text.try_cast("int"))


def strict_int_or_fail(text: Column, guard: Column) -> Column:
    """Like ``strict_int`` but raises for a bad id where ``guard`` holds.

    The error lives inside the id expression itself, so the optimizer can neither prune it
    nor evaluate it on rows the guard excludes.
    """
    parsed = strict_int(text)
    return F.when(parsed.isNotNull() | ~guard, parsed).otherwise(
        F.raise_error(F.concat(F.lit(f"{BAD_ID}: "), text))
    )
