"""Epoch and local-time conversions that do not depend on the session time zone.

All conversions are plain integer arithmetic on epoch values, so a job gives
the same answer whatever `spark.sql.session.timeZone` is set to, and the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopflow.settings import LOCAL_OFFSET_SECONDS

_DAY = 86400


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def seconds_of_millis(ms: Column | str) -> Column:
    """Whole epoch seconds of an epoch-milliseconds value (floor)."""
    return F.floor(_c(ms) / F.lit(1000))


def local_day_number(sec: Column | str) -> Column:
    """Days since 1970-01-01 of the local (UTC+8) date of epoch seconds."""
    return F.floor((_c(sec) + F.lit(LOCAL_OFFSET_SECONDS)) / F.lit(_DAY)).cast("int")


def local_date_of_seconds(sec: Column | str) -> Column:
    """Local date 'yyyy-MM-dd' of epoch seconds."""
    return F.date_from_unix_date(local_day_number(sec)).cast("string")


def local_date_of_millis(ms: Column | str) -> Column:
    """Local date 'yyyy-MM-dd' of epoch milliseconds."""
    return local_date_of_seconds(seconds_of_millis(ms))


def local_time_of_seconds(sec: Column | str) -> Column:
    """Local time 'yyyy-MM-dd HH:mm:ss' of epoch seconds."""
    s = _c(sec)
    sod = F.pmod(s + F.lit(LOCAL_OFFSET_SECONDS), F.lit(_DAY))
    clock = F.format_string(
        "%02d:%02d:%02d",
        (sod / 3600).cast("int"),
        ((sod % 3600) / 60).cast("int"),
        (sod % 60).cast("int"),
    )
    return F.concat(local_date_of_seconds(s), F.lit(" "), clock)


def local_time_of_millis(ms: Column | str) -> Column:
    """Local time 'yyyy-MM-dd HH:mm:ss' of epoch milliseconds."""
    return local_time_of_seconds(seconds_of_millis(ms))


def epoch_seconds_of_local_text(text: Column | str) -> Column:
    """Epoch seconds of a local 'yyyy-MM-dd HH:mm:ss' text (null if malformed)."""
    t = _c(text)
    day = F.unix_date(F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd")).cast("bigint")
    secs = (
        day * F.lit(_DAY)
        + F.substring(t, 12, 2).try_cast("int") * 3600
        + F.substring(t, 15, 2).try_cast("int") * 60
        + F.substring(t, 18, 2).try_cast("int")
        - F.lit(LOCAL_OFFSET_SECONDS)
    )
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), secs)


def date_text(text: Column | str) -> Column:
    """'yyyy-MM-dd' prefix of a local date or date-time text."""
    return F.substring(_c(text), 1, 10)


def add_days(day: str, n: int) -> str:
    """Python-side date arithmetic for literal parameters."""
    import datetime as _dt

    return (_dt.date.fromisoformat(day) + _dt.timedelta(days=n)).isoformat()


def day_range(first: str, last: str) -> list[str]:
    """All days from first to last inclusive, as literal parameters."""
    import datetime as _dt

    a, b = _dt.date.fromisoformat(first), _dt.date.fromisoformat(last)
    return [(a + _dt.timedelta(days=i)).isoformat() for i in range((b - a).days + 1)]
