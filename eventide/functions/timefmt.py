"""Time conversions and labels, computed in UTC whatever the session zone.

Labels are assembled from integer arithmetic on epoch values, so they never
pass through the session time zone (whose daylight-saving gaps would shift
some wall-clock hours).
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MS_PER_SECOND = 1000
MS_PER_DAY = 86_400_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_to_millis(c) -> Column:
    """Epoch seconds to epoch milliseconds (null when the result would not fit a BIGINT)."""
    return F.try_multiply(_col(c).cast("long"), F.lit(MS_PER_SECOND))


def millis_to_seconds(c) -> Column:
    """Epoch milliseconds to seconds, truncating toward zero like integer division."""
    return _trunc_div(_col(c), MS_PER_SECOND)


def _trunc_div(c: Column, d: int) -> Column:
    return F.when(c >= 0, F.floor(c / d)).otherwise(-F.floor(-c / d)).cast("long")


def floor_to(c, step) -> Column:
    """Largest multiple of ``step`` not above ``c`` (exact for negative values too)."""
    c = _col(c)
    return c - F.pmod(c, F.lit(step))


def utc_date_string(epoch_ms) -> Column:
    """'yyyy-MM-dd' of an epoch-millisecond value, in UTC."""
    days = floor_to(epoch_ms, MS_PER_DAY) / MS_PER_DAY
    return F.date_from_unix_date(days.cast("int")).cast("string")


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def utc_hour_label(epoch_ms) -> Column:
    """'yyyy-MM-dd HH:00' (24-hour clock) of an epoch-millisecond value, in UTC."""
    ms = _col(epoch_ms)
    hour = F.pmod(ms, F.lit(MS_PER_DAY)) / 3_600_000
    return F.concat(utc_date_string(ms), F.lit(" "), _two(F.floor(hour)), F.lit(":00"))


def hour_label_of_seconds(epoch_seconds) -> Column:
    """Hour label of epoch seconds, as the PV/UV jobs key their rows."""
    return utc_hour_label(seconds_to_millis(epoch_seconds))


def utc_millis_text(epoch_ms, ms_separator: str = ".") -> Column:
    """'yyyy-MM-dd HH:mm:ss<sep>SSS' of an epoch-millisecond value, in UTC."""
    ms = _col(epoch_ms)
    in_day = F.pmod(ms, F.lit(MS_PER_DAY))
    hh = F.floor(in_day / 3_600_000)
    mi = F.floor(F.pmod(in_day, F.lit(3_600_000)) / 60_000)
    ss = F.floor(F.pmod(in_day, F.lit(60_000)) / 1000)
    sss = F.lpad(F.pmod(in_day, F.lit(1000)).cast("string"), 3, "0")
    return F.concat(utc_date_string(ms), F.lit(" "), _two(hh), F.lit(":"), _two(mi), F.lit(":"),
                    _two(ss), F.lit(ms_separator), sss)


def log_time_text(epoch_ms) -> Column:
    """Access-log display form 'yyyy-MM-dd HH:mm:ss:SSS' (a colon before the milliseconds)."""
    return utc_millis_text(epoch_ms, ":")


LOG_TIME_PATTERN = "dd/MM/yyyy:HH:mm:ss"


def parse_log_time_millis(text) -> Column:
    """Epoch ms of a 'dd/MM/yyyy:HH:mm:ss' wall-clock read as UTC; null unless digits form a real time."""
    t = _col(text)
    shaped = t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$")
    instant = F.try_to_timestamp(F.concat(t, F.lit("+0000")), F.lit(LOG_TIME_PATTERN + "Z"))
    return F.when(shaped, F.unix_millis(instant))




def stamp_arrival(df, column: str = "arrived_at"):
    """Give rows an arrival-time attribute: keep ``column`` when the source supplies one
    (ingestion time), else stamp the processing time of the micro-batch."""
    if column in df.columns:
        return df
    return df.withColumn(column, F.current_timestamp())
