"""Collector naming and value rules, evaluated from the record schema.

Names are checked once per schema field on the Spark driver (they are part of the
plan, not of the data); what varies per row -- whether a badly named property is
present, whether a list holds a NULL, whether a float is finite -- is a built-in
expression, so validation runs inside the same code-generated stage as the feed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.encoding import wire_name

NAME_PATTERN = r"[A-Za-z_$][A-Za-z0-9_$]{0,99}"
_NAME_RE = re.compile(r"\A" + NAME_PATTERN + r"\Z")

# Names the collector reserves (compared ignoring case).
RESERVED_NAMES = (
    "distinct_id",
    "original_id",
    "time",
    "properties",
    "id",
    "first_id",
    "second_id",
    "users",
    "events",
    "event",
    "user_id",
    "date",
    "datetime",
)

# Longest text value the collector keeps, in characters.
MAX_TEXT_LENGTH = 8191

REASONS = ("missing_id", "bad_event_name", "bad_property_name", "bad_value", "bad_time")

_NUMBER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)
_FLOAT_TYPES = (T.FloatType, T.DoubleType)
_TIME_TYPES = (T.TimestampType, T.TimestampNTZType, T.DateType)


def name_is_valid(name: str, reserved=RESERVED_NAMES) -> bool:
    """True when ``name`` matches the pattern over its whole length and is not reserved."""
    return bool(_NAME_RE.match(name)) and name.lower() not in {r.lower() for r in reserved}


def event_name_is_valid(event: Column, reserved=RESERVED_NAMES) -> Column:
    return (
        event.isNotNull()
        & event.rlike(r"\A" + NAME_PATTERN + r"\z")
        & ~F.lower(event).isin([r.lower() for r in reserved])
    )


def value_is_bad(c: Column, data_type: T.DataType) -> Column:
    """True for a present value the collector cannot take."""
    if isinstance(data_type, (T.StringType, T.BooleanType, T.BinaryType, *_NUMBER_TYPES, *_TIME_TYPES)):
        return F.lit(False)
    if isinstance(data_type, _FLOAT_TYPES):
        return c.isNotNull() & (F.isnan(c) | (F.abs(c) == F.lit(float("inf"))))
    if isinstance(data_type, T.ArrayType) and isinstance(data_type.elementType, T.StringType):
        return c.isNotNull() & F.exists(c, lambda x: x.isNull())
    return c.isNotNull()


def _bad_reason(props: Column, schema: T.StructType, reserved) -> tuple[Column, Column, Column]:
    bad_names = [f.name for f in schema.fields if not name_is_valid(wire_name(f.name), reserved)]
    bad_name = F.lit(False)
    for name in bad_names:
        bad_name = bad_name | props.getField(name).isNotNull()
    bad_value = F.lit(False)
    for f in schema.fields:
        bad_value = bad_value | value_is_bad(props.getField(f.name), f.dataType)
    bad_time = F.lit(False)
    for f in schema.fields:
        if wire_name(f.name) == "$time" and not isinstance(f.dataType, _TIME_TYPES):
            bad_time = bad_time | props.getField(f.name).isNotNull()
    return bad_name, bad_value, bad_time


def rejection_reason(
    record_type: Column, distinct_id: Column, event: Column, props: Column, schema: T.StructType,
    reserved=RESERVED_NAMES,
) -> Column:
    """The first rule a record breaks, else NULL.

    Order: a missing id; an illegal or reserved event name (events only); a badly
    named property that is present; an unsupported value; a ``$time`` that is not
    a time.
    """
    bad_name, bad_value, bad_time = _bad_reason(props, schema, reserved)
    is_event = record_type == F.lit("track")
    return (
        F.when(distinct_id.isNull(), F.lit("missing_id"))
        .when(is_event & ~event_name_is_valid(event, reserved), F.lit("bad_event_name"))
        .when(bad_name, F.lit("bad_property_name"))
        .when(bad_value, F.lit("bad_value"))
        .when(bad_time, F.lit("bad_time"))
    )


def _cut(c: Column, limit: int) -> Column:
    return F.when(F.length(c) > limit, F.substring(c, 1, limit)).otherwise(c)


def truncate_properties(props: Column, schema: T.StructType, limit: int = MAX_TEXT_LENGTH) -> tuple[Column, Column]:
    """(props with long strings and list elements cut to ``limit``, count of cut values)."""
    fields = []
    count = F.lit(0)
    for f in schema.fields:
        c = props.getField(f.name)
        if isinstance(f.dataType, T.StringType):
            fields.append(_cut(c, limit).alias(f.name))
            count = count + F.coalesce((F.length(c) > limit).cast("int"), F.lit(0))
        elif isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.StringType):
            fields.append(F.transform(c, lambda x: _cut(x, limit)).alias(f.name))
            count = count + F.coalesce(F.size(F.filter(c, lambda x: F.length(x) > limit)), F.lit(0))
        else:
            fields.append(c.alias(f.name))
    if not fields:
        return props, F.lit(0)
    return F.struct(*fields), count
