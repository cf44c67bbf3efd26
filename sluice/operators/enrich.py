"""Enrichment joins: attributes, membership flags, cell lookups, dictionary backfill."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.sources.cells import FEED_QUALIFIERS, latest_cells


def join_attributes(base: DataFrame, sides: list[tuple[DataFrame, dict]], key: str | list[str]) -> DataFrame:
    """Chain left joins of attribute tables on ``key``.

    Each side is ``(frame, {column: default})``: its columns are added, a missing
    match taking the default (``None`` keeps NULL). Several matching rows multiply
    the base row, as an outer join does.
    """
    out = base
    for i, (side, defaults) in enumerate(sides):
        keys = {k: f"_k{i}_{k}" for k in ([key] if isinstance(key, str) else key)}
        renamed = side.select(*[F.col(k).alias(alias) for k, alias in keys.items()], *[F.col(c) for c in defaults])
        out = out.join(renamed, [out[k] == renamed[alias] for k, alias in keys.items()], "left").drop(*keys.values())
        fills = {c: F.coalesce(F.col(c), F.lit(d)) for c, d in defaults.items() if d is not None}
        if fills:
            out = out.withColumns(fills)
    return out


def flag_membership(df: DataFrame, members: DataFrame, key: str, flag: str, yes: str = "Y", no: str = "N") -> DataFrame:
    """``flag`` = ``yes`` when ``key`` occurs in ``members`` (distinct keys), else ``no``."""
    keys = members.select(F.col(key).alias("_member")).where(F.col("_member").isNotNull()).distinct()
    return (
        df.join(keys, df[key] == keys["_member"], "left")
        .withColumn(flag, F.when(F.col("_member").isNull(), F.lit(no)).otherwise(F.lit(yes)))
        .drop("_member")
    )


def feed_lookup_key(tenant: Column, feed: Column) -> Column:
    """``<tenant>-<feed>``, each side already defaulted."""
    return F.concat(tenant.cast("string"), F.lit("-"), feed.cast("string"))


def lookup_attributes(facts: DataFrame, cells: DataFrame, key: Column, qualifiers=FEED_QUALIFIERS) -> DataFrame:
    """Add the newest value of each qualifier for the fact's cell row key.

    Only cells of keys that the facts have are reduced to one row per key, then
    left-joined once on the key; a missing row or cell leaves NULLs and keeps the
    fact. Replaces a lookup request per fact with one distributed join.
    """
    keyed = facts.withColumn("_fact_key", key)
    wanted = keyed.select(F.col("_fact_key").alias("row_key")).distinct()
    latest = latest_cells(cells.join(wanted, "row_key", "left_semi"), qualifiers).withColumnRenamed("row_key", "_cell_key")
    return keyed.join(latest, keyed["_fact_key"] == latest["_cell_key"], "left").drop("_fact_key", "_cell_key")


def backfill_from_dictionary(
    df: DataFrame, dictionary: DataFrame, code: str, name: str, out: str, key: str = "prov", value: str = "value"
) -> DataFrame:
    """``out`` = ``name`` if non-empty, else the dictionary value of a non-empty
    ``code``, else ``''``. Never overwrites a present name.

    Whether the dictionary is broadcast is left to its measured size.
    """
    d = dictionary.select(F.col(key).alias("_code"), F.col(value).alias("_name"))
    joined = df.join(d, (df[code] == d["_code"]) & (df[code] != F.lit("")), "left")
    filled = (
        F.when(F.coalesce(F.col(name), F.lit("")) != "", F.col(name))
        .when(F.coalesce(F.col(code), F.lit("")) != "", F.coalesce(F.col("_name"), F.lit("")))
        .otherwise(F.lit(""))
    )
    return joined.withColumn(out, filled).drop("_code", "_name")
