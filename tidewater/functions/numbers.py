"""Strict number parsing for text fields.

Spark's casts trim white space and accept forms such as ``+7``; the loaders need
exact rules, so each parser checks the text with an anchored pattern first and
casts only text that passed.  ``\\z`` is used instead of ``$`` because Java's
``$`` also matches before a final line terminator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign and one or more ASCII digits, nothing else.
SIGNED_INTEGER = r"^-?[0-9]+\z"
# ASCII digits only.
UNSIGNED_INTEGER = r"^[0-9]+\z"
# Decimal number: optional sign, digits with an optional point (or a point and
# digits), optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def int64_or_null(text: Column, pattern: str = SIGNED_INTEGER) -> Column:
    """The 64-bit integer written in ``text``, or null if it is not exactly one."""
    return F.when(text.rlike(pattern), text.try_cast("bigint"))


def finite_double_or_null(text: Column) -> Column:
    """The finite double written in ``text`` (already trimmed), or null."""
    value = F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def finite_doubles_or_null(fields: Column) -> Column:
    """Parse an array of number texts (blanks trimmed); null if any entry is not finite."""
    values = F.transform(fields, lambda s: finite_double_or_null(F.trim(s)))
    return F.when(F.forall(values, lambda v: v.isNotNull()), values)
