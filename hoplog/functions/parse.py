"""Parsers for the text fields of the logs, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ZONE_SUFFIX = r"(Z|z|[+-][0-9]{2}:?[0-9]{2})$"

# Multipliers of the byte units found in usage exports, by lower-case unit:
# decimal units are powers of 1000, binary units powers of 1024.
BYTE_UNITS = {
    "": 1.0,
    "b": 1.0,
    "kb": 1e3,
    "mb": 1e6,
    "gb": 1e9,
    "tb": 1e12,
    "kib": 1024.0,
    "mib": 1024.0**2,
    "gib": 1024.0**3,
    "tib": 1024.0**4,
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def evaluated_once(*cols: Column) -> Column:
    """The given (aliased) columns as the output of a one-row ``inline`` generator.

    Use for costly parses that a later filter tests, such as the split of
    parsed rows from rejected ones.  A filter on a projected alias is pushed
    below the projection with the expression copied into it, so the parse
    would run twice per row; a filter on generated columns stays above the
    generator, so it runs once.
    """
    return F.inline(F.array(F.struct(*cols)))


def int_text(text) -> Column:
    """Trimmed text of an optional sign and decimal digits as int, else NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(INT_TEXT), t.try_cast("int"))


def split_fields(line, separator: str) -> Column:
    """Fields of a separated line; quoted fields may hold separators and doubled quotes."""
    line = _col(line)
    field = rf'{separator}("[^"]*+(?:""[^"]*+)*+"|[^{separator}]*)'
    fields = F.regexp_extract_all(F.concat(F.lit(separator), line), F.lit(field), F.lit(1))
    unquoted = F.transform(fields, lambda f: F.when(
        f.rlike(r'(?s)^".*"$'), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    ).otherwise(f))
    # most lines have no quotes, and a plain split is many times faster
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, separator))


def nan_to_null(c) -> Column:
    x = _col(c)
    return F.when(~F.isnan(x), x)


def _instant(t: Column) -> Column:
    return F.when(t.rlike(ZONE_SUFFIX), F.try_to_timestamp(t)).otherwise(
        F.try_to_timestamp(F.concat(t, F.lit("Z")))
    )


def utc_timestamp(text) -> Column:
    """Parse an ISO 8601 instant; text without a zone is read as UTC, whatever the session zone."""
    return _instant(F.trim(_col(text)))


def time_entries(time_array) -> Column:
    """Entries of ``[t0, t1, ...]``: outer brackets removed, split on commas, trimmed, blanks dropped.

    A NULL array gives an empty list.
    """
    body = F.regexp_replace(F.trim(_col(time_array)), r"^\[|\]$", "")
    parts = F.transform(F.split(body, ","), lambda x: F.trim(x))
    parts = F.filter(parts, lambda x: x != F.lit(""))
    return F.coalesce(parts, F.array().cast("array<string>"))


def parse_times(entries: Column) -> Column:
    """Each entry of ``time_entries`` (already trimmed) as a UTC instant, NULL where it is not one."""
    return F.transform(entries, _instant)


def byte_factor(unit: Column) -> Column:
    m = F.create_map(*[x for k, v in BYTE_UNITS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, F.lower(unit))
