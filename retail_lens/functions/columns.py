"""Column expressions for sales lines.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Age bands of the dashboard: (label, lowest age, highest age), both ends
#: inclusive for whole ages.  A fractional age above a band's top belongs to
#: the next band, so each band is (previous top, top].
AGE_BANDS = [
    ("<18", 0, 17),
    ("18-24", 18, 24),
    ("25-34", 25, 34),
    ("35-44", 35, 44),
    ("45-54", 45, 54),
    ("55-64", 55, 64),
    ("65+", 65, 120),
]
AGE_BAND_LABELS = [label for label, _, _ in AGE_BANDS]

#: Full English weekday names, Monday first (day_index 0..6).
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """Double column with NaN turned into NULL (Spark sums NaN into NaN)."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def revenue(c: str | Column = "line_value_aed") -> Column:
    """Line revenue: ``line_value_aed`` with NaN as NULL."""
    return nan_to_null(col(c).cast("double"))


def sum0(c: str | Column) -> Column:
    """Sum that is 0, not NULL, over no values (type follows ``sum``)."""
    return F.coalesce(F.sum(col(c)), F.lit(0))


def month_key(ts: str | Column = "order_datetime") -> Column:
    """'YYYY-MM' of a timestamp; NULL stays NULL."""
    return F.date_format(col(ts), "yyyy-MM")


def weekday_index(ts: str | Column = "order_datetime") -> Column:
    """0 = Monday ... 6 = Sunday."""
    return F.weekday(col(ts)).cast("int")


def weekday_name(ts: str | Column = "order_datetime") -> Column:
    """Full English weekday name."""
    return F.date_format(col(ts), "EEEE")


def hour_of_day(ts: str | Column = "order_datetime") -> Column:
    return F.hour(col(ts)).cast("int")


def age_band(age: str | Column = "age") -> Column:
    """Dashboard age band; ages outside 0-120 and NULL give NULL."""
    a = col(age)
    expr = None
    previous_top = None
    for label, low, top in AGE_BANDS:
        cond = (a >= low) & (a <= top) if previous_top is None else (a > previous_top) & (a <= top)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
        previous_top = top
    return expr


def desc_then_key(value: str, key: str) -> list[Column]:
    """Ranking order: largest value first, ties to the smaller key, NULL key last."""
    return [F.desc(value), F.asc_nulls_last(key)]


def round_half_even_text(c: str | Column, digits: int) -> Column:
    """Number as text with ``digits`` decimals, half-even, no thousands separators."""
    return F.regexp_replace(F.format_number(col(c), digits), ",", "")


def wall_clock_instant(ts: str | Column) -> Column:
    """A ``timestamp`` whose instant is the wall-clock time read as UTC.

    Event-time operators (watermarks, time windows) need ``timestamp``.
    The conversion goes through the text of the wall-clock time with an
    explicit ``Z``, so it never depends on the session time zone (not even
    inside a daylight-saving gap) and hour windows line up with wall-clock
    hours.
    """
    text = F.regexp_replace(col(ts).cast("string"), " ", "T")
    return F.concat(text, F.lit("Z")).cast("timestamp")


def hour_start(ts: str | Column) -> Column:
    """The wall-clock hour a timestamp falls in, as ``timestamp_ntz`` (zone-free)."""
    t = col(ts)
    text = F.format_string("%s %02d:00:00", F.to_date(t).cast("string"), F.hour(t))
    return F.when(t.isNotNull(), text.try_cast("timestamp_ntz"))
