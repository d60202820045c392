"""Derived columns of prepared sales lines.

* ``parse_timestamps`` -- text purchase times to ``timestamp_ntz`` (ISO, then
  an ordered format list); unparseable text fails the job or becomes NULL.
* ``calendar_features`` -- order date, 'YYYY-MM' month, weekday name and hour,
  always derived from the purchase time, replacing stored copies.
* ``derive_line_value`` -- revenue as quantity x price - discount for extracts
  without a revenue column.
* ``age_bands`` -- the dashboard's age band of each line.

``engineer_features`` applies all four according to a role map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, ByteType, DecimalType, DoubleType, FloatType, IntegerType, LongType,
                               ShortType, TimestampNTZType, TimestampType)

from retail_lens.functions.columns import age_band, hour_of_day, month_key, weekday_name
from retail_lens.functions.timestamps import DEFAULT_FORMATS, parse_wall_clock

_NUMERIC = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType, DecimalType, BooleanType)


def parse_timestamps(df: DataFrame, column: str, formats: list[str] = DEFAULT_FORMATS,
                     strict: bool = True) -> DataFrame:
    """Turn ``column`` into ``timestamp_ntz``; NULL stays NULL.

    With ``strict`` a non-NULL value that matches no format raises (checked
    by one bounded job that stops at the first bad value); otherwise it
    becomes NULL.  Time-zone offsets are dropped, keeping wall-clock time.
    """
    dtype = df.schema[column].dataType
    if isinstance(dtype, TimestampNTZType):
        return df
    if isinstance(dtype, TimestampType):
        return df.withColumn(column, F.col(column).cast("timestamp_ntz"))
    text = F.col(column).cast("string")
    parsed = parse_wall_clock(text, formats)
    if strict:
        bad = df.where(text.isNotNull() & parsed.isNull()).select(text.alias("v")).limit(1).collect()
        if bad:
            raise ValueError(f"{column}: cannot parse {bad[0]['v']!r} as a timestamp")
    return df.withColumn(column, parsed)


def calendar_features(df: DataFrame, timestamp: str = "order_datetime") -> DataFrame:
    """Add or overwrite order_date, order_month, day_of_week and hour_of_day from ``timestamp``."""
    t = F.col(timestamp)
    return df.withColumns({
        "order_date": F.to_date(t),
        "order_month": month_key(t),
        "day_of_week": weekday_name(t),
        "hour_of_day": hour_of_day(t),
    })


def derive_line_value(df: DataFrame, quantity: str, unit_price: str, discount: str | None = None,
                      out: str = "line_value") -> DataFrame:
    """``out = quantity * unit_price - discount``; any NULL operand gives NULL.

    The discount is subtracted once per line, and only when its column is
    numeric or boolean (a text column is ignored).
    """
    value = F.col(quantity).cast("double") * F.col(unit_price).cast("double")
    if discount is not None and isinstance(df.schema[discount].dataType, _NUMERIC):
        value = value - F.col(discount).cast("double")
    return df.withColumn(out, value)


def age_bands(df: DataFrame, age: str = "age", out: str = "age_group") -> DataFrame:
    return df.withColumn(out, age_band(age))


def engineer_features(df: DataFrame, roles: dict[str, str | None], strict: bool = True
                      ) -> tuple[DataFrame, dict[str, str | None]]:
    """Apply the feature steps that the roles allow; returns the frame and the updated roles."""
    roles = dict(roles)
    if roles.get("order_datetime"):
        df = parse_timestamps(df, roles["order_datetime"], strict=strict)
        df = calendar_features(df, roles["order_datetime"])
    if not roles.get("line_value") and roles.get("quantity") and roles.get("unit_price"):
        df = derive_line_value(df, roles["quantity"], roles["unit_price"], roles.get("discount"))
        roles["line_value"] = "line_value"
    if not roles.get("age_group") and roles.get("age"):
        df = age_bands(df, roles["age"])
        roles["age_group"] = "age_group"
    return df, roles
