"""Text helpers for raw CSV lines, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from retail_lens.functions.columns import col

#: Field pattern applied to "," + line: a quoted field (doubled quotes
#: inside) or a run of non-comma characters.  Prefixing the comma makes
#: every match consume at least one character, so empty fields are kept.
CSV_FIELD = r',("(?:[^"]|"")*"|[^,]*)'

#: Text that the sales extracts use for a missing value.
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "null", "NULL", "None", "NaN", "nan", "#N/A", "-NaN", "-nan", "<NA>"]


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes of a quoted field and undouble inner quotes."""
    inner = F.regexp_replace(F.regexp_replace(field, r'(?s)^"(.*)"$', "$1"), '""', '"')
    return F.when(field.rlike(r'(?s)^".*"$'), inner).otherwise(field)


def csv_fields(line: str | Column) -> Column:
    """Array of the fields of one CSV line (RFC 4180 quoting, no line breaks inside fields)."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), col(line)), F.lit(CSV_FIELD), 1)
    return F.transform(raw, unquote)


def null_if_missing(value: Column, tokens: list[str] = MISSING_TOKENS) -> Column:
    """NULL for a missing-value token, else the value unchanged (spaces kept)."""
    return F.when(~value.isin(tokens), value)


def whole_number(text: str | Column, kind: str = "bigint") -> Column:
    """A whole number, or NULL; text of another form is never cast, since failing casts are slow."""
    plain = F.trim(col(text))
    return F.when(plain.rlike(r"^[+-]?[0-9]{1,19}$"), plain.try_cast(kind))


def number(text: str | Column) -> Column:
    """A decimal number as double, or NULL; suffixes such as the F in ``12F`` are no part of a number."""
    plain = F.trim(col(text))
    return F.when(plain.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), plain.try_cast("double"))
