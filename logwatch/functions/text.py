"""String and number checks that reproduce the original line parser.

The log lines were parsed with ``String.split`` and ``String.trim`` of the
JVM, whose rules differ from Spark's built-ins in small ways: Spark keeps
trailing empty fields, its ``trim`` leaves tabs, and its casts accept padded
numbers.  Each helper returns a Column, so parsing stays inside whole-stage
codegen and never calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that String.trim strips: every code point from U+0000 to U+0020.
TRIM_CHARS = "".join(chr(c) for c in range(0x21))
# An optional sign and decimal digits, nothing else.
_INTEGER_PATTERN = "^[+-]?[0-9]+\\z"

# Largest |milliseconds| accepted as a time.  A 64-bit timestamp would hold
# about 30 years more on both sides; they are left for windows, spans and
# deadlines around an event.
MAX_EPOCH_MS = 9_222_372_036_854_775


def jvm_trim(c: Column) -> Column:
    """Strip code points U+0000..U+0020 from both ends, as String.trim does.

    Spark's ``trim`` with a character set does this without a regular expression.
    """
    return F.trim(c, F.lit(TRIM_CHARS))


def drop_trailing(c: Column, sep: str) -> Column:
    """``c`` without trailing ``sep`` characters: the empty fields ``String.split`` drops."""
    return F.rtrim(c, F.lit(sep))


def jvm_split(c: Column, sep: str) -> Column:
    """Split at every ``sep`` and drop empty trailing fields, as String.split does.

    ``sep`` must be a single character that is literal in a regular expression.
    Text that is empty once trailing separators are removed gives an empty array.
    """
    stripped = drop_trailing(c, sep)
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, sep, -1))


def second_token(field: Column, sep: str = ":") -> Column:
    """The second ``sep``-separated token of a field, or null when there is none."""
    return F.get(jvm_split(field, sep), 1)


def after_first(field: Column, sep: str = ":") -> Column:
    """All text after the first ``sep``; null when ``sep`` is absent or ends the field."""
    pos = F.instr(field, sep)
    return F.when((pos > 0) & (F.length(field) > pos), F.substr(field, pos + 1))


def is_long(c: Column) -> Column:
    """True when ``c`` is an optional sign and decimal digits within 64 bits."""
    return F.coalesce(c.rlike(_INTEGER_PATTERN) & c.try_cast("bigint").isNotNull(), F.lit(False))


def is_int(c: Column) -> Column:
    """True when ``c`` is an optional sign and decimal digits within 32 bits."""
    return F.coalesce(c.rlike(_INTEGER_PATTERN) & c.try_cast("int").isNotNull(), F.lit(False))


def epoch_ms_in_range(ms: Column) -> Column:
    """True when epoch milliseconds can be held by a Spark timestamp, with room around them."""
    return ms.between(-MAX_EPOCH_MS, MAX_EPOCH_MS)
