"""Time helpers written as epoch arithmetic, independent of the session zone.

Business times in the shop database are wall-clock text at a fixed offset
(UTC+08:00); log times are epoch milliseconds.  Reporting days and hours are
local to that offset.  Computing them from epoch milliseconds keeps every
result the same whatever ``spark.sql.session.timeZone`` a caller uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The shop's business time zone, as a fixed offset from UTC.
LOCAL_OFFSET = "+08:00"
DAY_MS = 86_400_000
HOUR_MS = 3_600_000


def offset_ms(offset: str = LOCAL_OFFSET) -> int:
    """'+08:00' -> 28_800_000."""
    sign = -1 if offset.startswith("-") else 1
    hours, minutes = offset.lstrip("+-").split(":")
    return sign * (int(hours) * 60 + int(minutes)) * 60_000


def local_text_to_instant(text: Column, offset: str = LOCAL_OFFSET) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' wall-clock text at ``offset`` to an instant.

    Text that does not match gives null instead of failing the job.
    """
    return F.try_to_timestamp(F.concat(text, F.lit(offset)),
                              F.lit("yyyy-MM-dd HH:mm:ssXXX"))


def epoch_ms(ts: Column) -> Column:
    return F.unix_millis(ts)


def local_date(ts: Column, offset: str = LOCAL_OFFSET) -> Column:
    """Calendar date of an instant at ``offset``."""
    day = F.floor((F.unix_millis(ts) + F.lit(offset_ms(offset))) / F.lit(DAY_MS))
    return F.date_from_unix_date(day.cast("int"))


def local_hour(ts: Column, offset: str = LOCAL_OFFSET) -> Column:
    """Two-digit local hour '00'..'23' of an instant at ``offset``."""
    ms_of_day = F.pmod(F.unix_millis(ts) + F.lit(offset_ms(offset)), F.lit(DAY_MS))
    return F.lpad(F.floor(ms_of_day / F.lit(HOUR_MS)).cast("string"), 2, "0")


def tumbling(ts: Column, width: str = "10 seconds") -> Column:
    """Epoch-aligned tumbling window struct(start, end) of ``ts``.

    ``window`` keeps batch and streaming on one code path; in a stream it
    lets the watermark evict finished windows.
    """
    return F.window(ts, width)
