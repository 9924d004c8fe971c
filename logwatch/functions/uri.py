"""Column expressions that read the query part of a URI."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def parameter(uri: Column, name: str) -> Column:
    """The value, as sent, of the first query parameter called exactly ``name``; null without one."""
    address = F.substring_index(uri, "#", 1)
    query = F.when(F.contains(address, F.lit("?")), F.regexp_replace(address, r"^[^?]*\?", ""))
    named = F.filter(F.split(query, "&"), lambda p: F.substring_index(p, "=", 1) == name)
    return F.substr(F.get(named, F.lit(0)), F.lit(len(name) + 2))


def decoded(value: Column) -> Column:
    """A value with ``+`` and ``%XX`` decoded once; as sent if an escape is malformed or the bytes are not UTF-8."""
    pieces = F.split(F.replace(value, F.lit("+"), F.lit(" ")), "%")
    # After each "%" come two hexadecimal digits and plain text.
    escaped = F.slice(pieces, F.lit(2), F.size(pieces))
    well_formed = F.forall(escaped, lambda p: p.rlike("(?s)^[0-9A-Fa-f]{2}"))
    rest = F.transform(escaped, lambda p: F.concat(F.substr(p, F.lit(1), F.lit(2)), F.hex(F.substr(p, F.lit(3)))))
    text = F.unhex(F.concat(F.hex(F.get(pieces, F.lit(0))), F.array_join(rest, ""))).cast("string")
    return F.when(~F.contains(value, F.lit("%")), F.get(pieces, F.lit(0))).when(well_formed & F.is_valid_utf8(text), text).otherwise(value)


def search_term(uri: Column) -> Column:
    """What a URI's parameter ``q`` searches for, in lower case and with single spaces; null if nothing."""
    words = F.regexp_replace(F.lower(decoded(parameter(uri, "q"))), r"(?U)\s+", " ")
    return F.nullif(F.trim(words), F.lit(""))


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Text with letters and their accents composed (Unicode form NFC), for which Spark has no function."""
    return text.str.normalize("NFC")
