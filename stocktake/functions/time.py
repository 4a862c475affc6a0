"""Time expressions. None of them depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stocktake.config import STAMP_FORMAT
from stocktake.functions.text import strip_ws

# yyyy-MM-dd, 'T' or space, HH:mm:ss, optional fraction, optional Z or offset.
_ISO = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.([0-9]+))?(Z|[+-][0-9]{2}:[0-9]{2})?$"
# yyyy/MM/dd HH:mm:ss, read as UTC.
_SLASH = r"^([0-9]{4})/([0-9]{2})/([0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2})$"
_CANONICAL = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_wall_clock(ts: Column | str, zone: str) -> Column:
    """An instant as a wall-clock ``timestamp_ntz`` in ``zone``."""
    # Built from the epoch, so that the session zone and its summer time play no part.
    seconds = (F.unix_micros(_col(ts)).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def local_date(ts: Column | str, zone: str) -> Column:
    """Calendar date of an instant on the wall clock of ``zone``."""
    return F.to_date(local_wall_clock(ts, zone))


def local_stamp(ts: Column | str, zone: str) -> Column:
    """``yyyyMMdd_HHmmss`` of an instant on the wall clock of ``zone``."""
    return F.date_format(local_wall_clock(ts, zone), STAMP_FORMAT)


def task_name(run_at: Column, task_no: Column | str, zone: str) -> Column:
    """``Audit_<local yyyyMMdd_HHmmss>_<NN>``: at least two digits, never cut."""
    return F.format_string("Audit_%s_%02d", local_stamp(run_at, zone), _col(task_no))


def parse_instant(text: Column | str, strict: bool = False) -> Column:
    """The instant a text time stands for, or null when it cannot be read.

    Accepted: ``yyyy-MM-dd`` then ``T`` or a space then ``HH:mm:ss`` with an
    optional fraction and an optional ``Z`` or ``+hh:mm``/``-hh:mm`` offset;
    and ``yyyy/MM/dd HH:mm:ss``. Text without an offset is UTC. Outer white
    space is ignored; impossible dates give null, never an error. With
    ``strict``, only a null text gives null, and one that cannot be read stops the
    job with an error that quotes it.
    """
    t = strip_ws(text)
    iso_offset = F.regexp_extract(t, _ISO, 5)
    iso = F.concat(
        F.regexp_extract(t, _ISO, 1), F.lit(" "), F.regexp_extract(t, _ISO, 2),
        F.lit("."), F.rpad(F.regexp_extract(t, _ISO, 4), 6, "0"),
        F.when(iso_offset.isin("", "Z"), F.lit("+00:00")).otherwise(iso_offset))
    slash = F.concat(
        F.regexp_extract(t, _SLASH, 1), F.lit("-"), F.regexp_extract(t, _SLASH, 2),
        F.lit("-"), F.regexp_extract(t, _SLASH, 3), F.lit(" "),
        F.regexp_extract(t, _SLASH, 4), F.lit(".000000+00:00"))
    canonical = F.when(t.rlike(_ISO), iso).when(t.rlike(_SLASH), slash)
    instant = F.try_to_timestamp(canonical, F.lit(_CANONICAL))
    if not strict:
        return instant
    unreadable = F.raise_error(F.concat(F.lit("unreadable time: '"), _col(text), F.lit("'"))).cast("timestamp")
    return F.when(_col(text).isNotNull(), F.coalesce(instant, unreadable))
