"""Typed frames -> records ``(type, distinct_id, event, properties struct)``.

A feed's typed frame is flat: ``distinct_id``, ``event`` and one column per
property, with ``event_time`` and ``event_ip`` standing for the collector's
``$time`` and ``$ip``. Records keep ``properties`` as a struct, so types survive
until validation and encoding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.encoding import ALTERNATIVE
from sluice.functions.validation import RESERVED_NAMES

# Flat column names that stand for the collector's special properties.
PROPERTY_RENAMES = {"event_time": "$time", "event_ip": "$ip"}
RECORD_COLUMNS = ("type", "distinct_id", "event", "properties")
MISSING_ID = "-1000"


def to_records(
    flat: DataFrame,
    record_type: str = "track",
    id_col: str = "distinct_id",
    event_col: str | None = "event",
    exclude=("feed", "type"),
    carry=(),
    renames: dict | None = None,
    key_cols=None,
) -> DataFrame:
    """Records from a flat typed frame; ``carry`` columns ride along outside the properties.

    With ``key_cols``, each record also gets ``record_id``: a SHA-256 of those
    columns, the same on every rerun, so a collector can drop resent copies. It
    is built from the caller's key, not the whole content, so real repeated rows
    stay distinct when the key tells them apart.
    """
    renames = PROPERTY_RENAMES if renames is None else renames
    skip = {id_col, *(c for c in (event_col,) if c), *exclude, *carry}
    props = [c for c in flat.columns if c not in skip]
    event = F.col(event_col) if event_col else F.lit(None).cast("string")
    extra = []
    if key_cols:
        extra.append(record_id(list(key_cols)).alias("record_id"))
    return flat.select(
        F.lit(record_type).alias("type"),
        F.col(id_col).cast("string").alias("distinct_id"),
        event.alias("event"),
        F.struct(*[F.col(f"`{c}`").alias(renames.get(c, c)) for c in props]).alias("properties"),
        *[F.col(c) for c in carry],
        *extra,
    )


def record_id(key_cols: list[str]) -> Column:
    """Stable id of a record from its key columns (NULLs included in the hash)."""
    return F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`") for c in key_cols]), {"ignoreNullFields": "false"}), 256)


def _check_case_collisions(names: list[str]) -> None:
    seen: dict[str, str] = {}
    for n in names:
        low = n.lower()
        if low in seen and seen[low] != n:
            raise ValueError(f"property names {seen[low]!r} and {n!r} differ only by case")
        seen[low] = n


def rows_to_events(df: DataFrame, event: str, id_col: str, lower_case_id: bool = False) -> DataFrame:
    """Any table -> event records, every column a property under its own name.

    The id column must exist (exact case, or its lower-cased name for sources that
    report lower-case names) or this fails before anything is sent. A NULL id
    becomes ``'-1000'``; a present id also stays among the properties.
    """
    names = df.columns
    _check_case_collisions(names)
    wanted = id_col.lower() if lower_case_id else id_col
    if wanted not in names:
        raise ValueError(f"id column {wanted!r} is not a result column; columns: {names}")
    return df.select(
        F.lit("track").alias("type"),
        F.coalesce(F.col(f"`{wanted}`").cast("string"), F.lit(MISSING_ID)).alias("distinct_id"),
        F.lit(event).alias("event"),
        F.struct(*[F.col(f"`{c}`") for c in names]).alias("properties"),
    )


def _field_names(records: DataFrame) -> list[T.StructField]:
    return list(records.schema["properties"].dataType.fields)


def promote_time_and_ip(records: DataFrame) -> DataFrame:
    """Per row: a non-NULL ``time`` moves to ``$time`` (``create_time`` stays);
    otherwise a non-NULL ``create_time`` moves; a non-NULL ``ip`` moves to ``$ip``.
    Where none moves, a ``$time`` or ``$ip`` that the row has already stays.

    Names are case-sensitive and values are not converted. Values of different types
    have a field each, all sent under the same name (see ``encoding.wire_name``).
    """
    types = {f.name: f.dataType for f in _field_names(records)}
    p = F.col("properties")
    values = {name: p.getField(name) for name in types}
    for target, sources in (("$time", ("time", "create_time", "$time")), ("$ip", ("ip", "$ip"))):
        found = [n for n in sources if n in types]
        if found in ([], [target]):
            continue
        taken = F.lit(False)
        by_type: dict[str, list[Column]] = {}
        for name in found:
            value = p.getField(name)
            by_type.setdefault(types[name].simpleString(), []).append(F.when(~taken, value))
            taken = taken | value.isNotNull()
            values.pop(name)
        if "time" in found and "create_time" in found:
            values["create_time"] = F.when(p.getField("time").isNotNull(), p.getField("create_time"))
        for i, moved in enumerate(by_type.values()):
            values[f"{target}{ALTERNATIVE}{i}" if i else target] = F.coalesce(*moved)
    return records.withColumn("properties", F.struct(*[value.alias(name) for name, value in values.items()]))


def escape_reserved(records: DataFrame, reserved=RESERVED_NAMES) -> DataFrame:
    """Prefix property names reserved by the collector (ignoring case) with ``__``."""
    low = {r.lower() for r in reserved}
    p = F.col("properties")
    out = [p.getField(f.name).alias("__" + f.name if f.name.lower() in low else f.name) for f in _field_names(records)]
    return records.withColumn("properties", F.struct(*out))


def union_feeds(frames: dict[str, DataFrame], tag: str = "feed") -> DataFrame:
    """UNION ALL of feeds by column name, each row tagged with its feed name;
    columns a feed lacks are NULL."""
    if not frames:
        raise ValueError("no feeds to union")
    tagged = [df.withColumn(tag, F.lit(name)) for name, df in frames.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def fan_out_events(df: DataFrame, second_name: Column, event_cols=("event", "EventValue")) -> DataFrame:
    """Two rows per input row in one pass: the row itself and a copy whose event
    columns hold ``second_name``."""
    names = F.explode(F.array(F.col(event_cols[0]), second_name)).alias("_fan_event")
    exploded = df.select("*", names)
    return exploded.withColumns({c: F.col("_fan_event") for c in event_cols}).drop("_fan_event")
