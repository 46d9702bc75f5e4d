"""Typing of numeric texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a decimal or exponent number may use.
NUMBER_CHARS = "0123456789+-.eE"
# The special values a measure may carry.
SPECIAL_VALUES = ("NaN", "Infinity", "+Infinity", "-Infinity")
# Surrounding white space that typing ignores (Java's \s class).
EDGE_SPACE = " \t\n\r\f\u000b"

_INF = float("inf")


def parse_number(text: Column) -> Column:
    """The double a text denotes, or NULL.

    Accepts decimal and exponent forms with surrounding white space, and
    ``NaN``, ``Infinity`` and ``-Infinity``.  Anything else (a comma as decimal
    mark, words, a lone ``-``, Java suffixes such as ``1.5d``) is NULL; the
    expression never fails, whatever ANSI mode says.
    """
    trimmed = F.btrim(text, F.lit(EDGE_SPACE))
    # Only digits, signs, point and exponent letters, or a named special value:
    # this keeps Java-only forms (suffixes, hex, "inf") out, and the cast
    # rejects any malformed arrangement of the allowed characters.
    plain = F.length(F.translate(trimmed, NUMBER_CHARS, "")) == 0
    valid = (plain & (F.length(trimmed) > 0)) | trimmed.isin(*SPECIAL_VALUES)
    return F.when(valid, trimmed.try_cast("double"))


def finite(value: Column) -> Column:
    """The value when it is a finite double, else NULL."""
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(_INF)), value)


def is_present(value: Column) -> Column:
    """True when a typed value is neither NULL nor NaN (infinities count as present)."""
    return value.isNotNull() & ~F.isnan(value)
