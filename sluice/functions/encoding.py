"""Typed properties -> one JSON object text, NULL properties left out."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
JSON_OPTIONS = {"timestampFormat": TIME_FORMAT, "timeZone": "UTC", "ignoreNullFields": "true"}


#: Follows a property's name in fields that hold its values of another type; at most one of them has a value in a row.
ALTERNATIVE = "#"


def wire_name(field: str) -> str:
    """The property name that a field of the typed properties is sent under."""
    return field.split(ALTERNATIVE)[0] if field.startswith("$") else field


def _wire_value(c: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.DateType):
        return F.concat(F.date_format(c, "yyyy-MM-dd"), F.lit(" 00:00:00.000"))
    if isinstance(data_type, T.TimestampNTZType):
        return F.date_format(c, TIME_FORMAT)
    if isinstance(data_type, T.BinaryType):
        return F.base64(c)
    return c


def encode_properties(props: Column, schema: T.StructType) -> Column:
    """JSON text of ``props``: numbers stay numbers (decimals too), times become
    ``yyyy-MM-dd HH:mm:ss.SSS`` UTC, binary becomes base64, maps and structs become
    objects; NULL fields are dropped."""
    if not schema.fields:
        return F.lit("{}")
    fields = [_wire_value(props.getField(f.name), f.dataType).alias(wire_name(f.name)) for f in schema.fields]
    return F.to_json(F.struct(*fields), JSON_OPTIONS)
