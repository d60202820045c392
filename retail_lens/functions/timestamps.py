"""Timestamp parsing for sales extracts with varying formats.

ISO dates and date-times (space or ``T`` separator) are tried first, then
the other shapes in order: month-first ``m/d/Y`` before day-first ``d/m/Y``
(so an ambiguous ``04/09/2024 18:29`` is 9 April), both with an optional time,
then ``Mon d, Y`` with the month's name in full or short.  Each shape is matched by a regular expression, rewritten to
ISO text and cast with ``try_cast`` to ``timestamp_ntz``: no step goes
through the session time zone, so wall-clock times in a daylight-saving gap
survive, and impossible dates (month 13, 31 April) give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from retail_lens.functions.columns import col

#: Month names of the ``Mon d, Y`` shape, January first; their first three letters stand for them too.
MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october",
          "november", "december"]

#: Shapes tried after ISO, in order.
DEFAULT_FORMATS = ["month_first", "day_first", "month_name"]

_ISO = r"^\d{4}-\d{2}-\d{2}([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$"
_SLASHED = r"^(\d{1,2})/(\d{1,2})/(\d{4})( \d{1,2}:\d{2}(?::\d{2})?)?$"
_NAMED = r"^([A-Za-z]{3,9}) (\d{1,2}), (\d{4})$"


def _slashed(t: Column, iso: str) -> Column:
    return F.when(t.rlike(_SLASHED), F.regexp_replace(t, _SLASHED, iso).try_cast("timestamp_ntz"))


def _named(t: Column) -> Column:
    name = F.lower(F.regexp_extract(t, _NAMED, 1))
    month = F.greatest(*[F.array_position(F.array(*[F.lit(m) for m in names]), name)
                         for names in (MONTHS, [m[:3] for m in MONTHS])])
    parsed = F.concat_ws("-", F.regexp_extract(t, _NAMED, 3), month, F.regexp_extract(t, _NAMED, 2))
    return F.when(t.rlike(_NAMED), parsed.try_cast("timestamp_ntz"))


_SHAPES = {
    "month_first": lambda t: _slashed(t, "$3-$1-$2$4"),
    "day_first": lambda t: _slashed(t, "$3-$2-$1$4"),
    "month_name": _named,
}


def parse_timestamp(text: str | Column, formats: list[str] = DEFAULT_FORMATS) -> Column:
    """The first successful parse of ``text`` as a timestamp without time zone."""
    t = F.trim(col(text))
    iso = F.when(t.rlike(_ISO), t.try_cast("timestamp_ntz"))
    return F.coalesce(iso, *[_SHAPES[name](t) for name in formats])


def parse_wall_clock(text: str | Column, formats: list[str] = DEFAULT_FORMATS) -> Column:
    """Like ``parse_timestamp``, for text that may end in a time-zone offset, which is dropped."""
    return parse_timestamp(F.regexp_replace(col(text), r"(Z|[+-]\d{2}:?\d{2})$", ""), formats)
