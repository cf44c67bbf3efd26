"""Text dates of the form ``EEE MMM dd HH:mm:ss zzz yyyy`` (English names)."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone abbreviations and their offsets. CST is China Standard Time here.
ZONE_OFFSETS = {"CST": "+08:00", "UTC": "+00:00", "GMT": "+00:00", "Z": "+00:00"}

_TEXT_DATE = (
    r"^\s*[A-Za-z]{3}\s+([A-Za-z]{3})\s+(\d{1,2})\s+(\d{1,2}:\d{2}:\d{2})\s+"
    r"([A-Za-z]+(?:[+-]\d{1,2}:?\d{2})?|[+-]\d{2}:?\d{2})\s+(\d{4})\s*$"
)


def _offset(zone: Column) -> Column:
    expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for name, offset in ZONE_OFFSETS.items():
        expr = expr.when(F.upper(zone) == name, F.lit(offset))
    # GMT+hh:mm / UTC-hhmm / +hh:mm spell their offset out.
    spelled = F.regexp_extract(zone, r"^(?i:GMT|UTC)?([+-])(\d{1,2}):?(\d{2})$", 0)
    sign = F.regexp_extract(zone, r"([+-])", 1)
    hours = F.lpad(F.regexp_extract(zone, r"[+-](\d{1,2}):?\d{2}$", 1), 2, "0")
    minutes = F.regexp_extract(zone, r"[+-]\d{1,2}:?(\d{2})$", 1)
    return expr.when(spelled != "", F.concat(sign, hours, F.lit(":"), minutes))


def parse_text_date(text) -> Column:
    """Timestamp of a text date; blank, unknown-zone or impossible dates give NULL.

    The weekday is not checked (Spark's parser refuses ``EEE``); the zone is turned
    into an explicit offset so the result does not depend on the JVM's zone.
    """
    t = text if isinstance(text, Column) else F.col(text)
    month = F.regexp_extract(t, _TEXT_DATE, 1)
    day = F.lpad(F.regexp_extract(t, _TEXT_DATE, 2), 2, "0")
    clock = F.lpad(F.regexp_extract(t, _TEXT_DATE, 3), 8, "0")
    zone = F.regexp_extract(t, _TEXT_DATE, 4)
    year = F.regexp_extract(t, _TEXT_DATE, 5)
    offset = _offset(zone)
    normalized = F.concat_ws(" ", year, F.initcap(month), day, clock, offset)
    return F.when(
        (month != "") & offset.isNotNull(),
        F.try_to_timestamp(normalized, F.lit("yyyy MMM dd HH:mm:ss XXX")),
    )


def parse_plain_timestamp(text, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Text like ``2023-09-01 12:02:28`` read as UTC; bad text gives NULL."""
    t = text if isinstance(text, Column) else F.col(text)
    return F.try_to_timestamp(F.concat(t, F.lit(" +00:00")), F.lit(fmt + " XXX"))


def utc_format(ts, fmt: str) -> Column:
    """Text of an instant as seen in UTC, whatever the session time zone.

    ``fmt`` may hold ``yyyy``, ``MM``, ``dd``, ``HH``, ``mm``, ``ss`` and separators.
    """
    t = ts if isinstance(ts, Column) else F.col(ts)
    # A zone's skipped hours can't be told as its local time, so no local time is involved.
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    text = (epoch + F.make_dt_interval(secs=F.unix_seconds(t).cast("decimal(18,6)"))).cast("string")
    places = {"yyyy": (1, 4), "MM": (6, 2), "dd": (9, 2), "HH": (12, 2), "mm": (15, 2), "ss": (18, 2)}
    parts = [x for x in re.split("(yyyy|MM|dd|HH|mm|ss)", fmt) if x]
    return F.concat(*[F.substring(text, *places[x]) if x in places else F.lit(x) for x in parts])


def utc_day(ts) -> Column:
    """UTC calendar day of an instant as ``yyyyMMdd``."""
    return utc_format(ts, "yyyyMMdd")


def partition_day(day="dt") -> Column:
    """The date that text ``yyyyMMdd`` names; NULL if it names none."""
    d = day if isinstance(day, Column) else F.col(day)
    return F.when(d.rlike(r"\A[0-9]{8}\z"), F.to_date(F.try_to_timestamp(d, F.lit("yyyyMMdd"))))


def utc_hour_start(day, hour) -> Column:
    """The instant starting hour ``hour`` (``HH``) of day ``day`` (``yyyyMMdd``), in UTC; NULL if there is none."""
    d = day if isinstance(day, Column) else F.col(day)
    h = hour if isinstance(hour, Column) else F.col(hour)
    return F.try_to_timestamp(F.concat(d, h, F.lit(" +00:00")), F.lit("yyyyMMddHH XXX"))
