"""Column expressions whose meaning differs from Spark's defaults.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation (or Spark's interpreted higher-order functions
for arrays) and never cross into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "MICROS_PER_DAY",
    "age_days",
    "col_of",
    "first_param",
    "first_match",
    "month_start",
    "month_diff",
    "param_value",
    "percent_decode",
    "register_sql_functions",
    "ratio",
    "serial_to_date",
    "session_id",
    "utc_date_from_micros",
    "utc_date_from_timestamp",
    "week_start",
    "weeks_between",
    "whole_days_between_micros",
]

MICROS_PER_DAY = 86_400_000_000

# Day numbers used by Spark's dayofweek(): Sunday is 1 and Saturday is 7.
_DAY_NUMBERS = {"sunday": 1, "monday": 2, "tuesday": 3, "wednesday": 4, "thursday": 5, "friday": 6, "saturday": 7}


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date_from_micros(micros: str | Column) -> Column:
    """UTC calendar date of an epoch-microsecond count, independent of the session zone."""
    return F.date_from_unix_date(F.floor(col_of(micros) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_date_from_timestamp(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return utc_date_from_micros(F.unix_micros(col_of(ts)))


def month_start(d: str | Column) -> Column:
    return F.trunc(col_of(d), "month")


def week_start(d: str | Column, first_day: str = "sunday") -> Column:
    """First day of the week holding ``d``; weeks start on Sunday by default."""
    first = _DAY_NUMBERS[first_day.lower()]
    d = col_of(d)
    back = (F.dayofweek(d) - F.lit(first) + F.lit(7)) % F.lit(7)
    return F.date_sub(d, back)


def weeks_between(later_week: str | Column, earlier_week: str | Column) -> Column:
    """Whole weeks between two week starts (week boundaries crossed)."""
    return (F.datediff(col_of(later_week), col_of(earlier_week)) / F.lit(7)).cast("int")


def month_diff(later_month: str | Column, earlier_month: str | Column) -> Column:
    """Calendar months between two month starts: 1 February to 1 March is 1."""
    a, b = col_of(later_month), col_of(earlier_month)
    return ((F.year(a) - F.year(b)) * F.lit(12) + F.month(a) - F.month(b)).cast("int")


def whole_days_between_micros(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (epoch micros), truncated toward zero."""
    diff = col_of(end) - col_of(start)
    return F.when(diff >= 0, F.floor(diff / F.lit(MICROS_PER_DAY))).otherwise(
        -F.floor(-diff / F.lit(MICROS_PER_DAY))
    ).cast("long")


def age_days(end: str | Column, start: str | Column) -> Column:
    """Days left over after whole months from ``start`` to ``end`` (for end >= start)."""
    end, start = col_of(end), col_of(start)
    diff = F.dayofmonth(end) - F.dayofmonth(start)
    return F.when(diff < 0, diff + F.dayofmonth(F.last_day(start))).otherwise(diff).cast("int")


def serial_to_date(serial: str | Column) -> Column:
    """Spreadsheet day number to date: day 0 is 1899-12-30, so 43390 is 2018-10-17."""
    return F.date_add(F.lit("1899-12-30").cast("date"), col_of(serial).cast("int"))


def ratio(numerator: Column, denominator: Column, scale: float = 1.0) -> Column:
    """``scale * numerator / denominator`` as a double, NULL when the divisor is 0 or NULL."""
    num = numerator.cast("double") * F.lit(float(scale)) if scale != 1.0 else numerator.cast("double")
    return F.when(denominator != 0, num / denominator.cast("double"))


def first_param(key: str, params: str | Column = "event_params") -> Column:
    """The first ``event_params`` entry with this key, NULL when there is none.

    A key can repeat with different values; the first one wins.
    """
    return F.get(F.filter(col_of(params), lambda p: p["key"] == F.lit(key)), 0)


def param_value(key: str, slot: str, params: str | Column = "event_params") -> Column:
    """One typed slot (string_value, int_value or float_value) of the first entry with ``key``."""
    return first_param(key, params)["value"][slot]


def session_id(params: str | Column = "event_params") -> Column:
    """The integer ``ga_session_id`` parameter; a session is (user, session id)."""
    return param_value("ga_session_id", "int_value", params)


def first_match(text: str | Column, pattern: str, group: int = 1) -> Column:
    """A capture group of the first match of ``pattern``; NULL on no match or NULL input."""
    text = col_of(text)
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, group))


def percent_decode(text: str | Column) -> Column:
    """Percent-decode UTF-8 text the way the analysts' database function did.

    ``%XX`` (hex, either case) becomes the byte XX and the bytes are read as
    UTF-8, invalid sequences turning into U+FFFD.  Unlike form decoding, '+'
    stays '+', and a '%' that is not followed by two hex digits stays as it is.
    Both are escaped first so that Spark's decoder keeps them.
    """
    text = col_of(text)
    escaped = F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    escaped = F.regexp_replace(escaped, r"\+", "%2B")
    return F.when(F.instr(text, "%") == 0, text).otherwise(F.try_url_decode(escaped))


# SQL body of ``decode_url_part(s)``: the same steps as ``percent_decode`` for SQL users.
DECODE_URL_PART_SQL = (
    "CASE WHEN instr(s, '%') = 0 THEN s "
    "ELSE try_url_decode(replace(regexp_replace(s, '%(?![0-9A-Fa-f]{2})', '%25'), '+', '%2B')) END"
)


def register_sql_functions(spark) -> None:
    """Make ``decode_url_part(s)`` callable from ``spark.sql`` in this session."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION decode_url_part(s STRING) RETURNS STRING RETURN "
        + DECODE_URL_PART_SQL
    )
