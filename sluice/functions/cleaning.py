"""Missing-value rules as column expressions.

Each feed declares, per column, which rule applies: a typed sentinel, an empty
string, a default account, or an epoch floor. All are built-in expressions, so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Sentinels used by the feeds.
MISSING_NUMBER = -10000
EPOCH = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
EPOCH_DAY = "19700101"
DEFAULT_ACCOUNT = "_default_"
LOOPBACK_IP = "127.0.0.1"


def epoch_literal() -> Column:
    """1970-01-01 00:00:00 UTC, independent of the session time zone."""
    return F.timestamp_seconds(F.lit(0))


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_null(c, default, data_type: T.DataType | None = None) -> Column:
    """NULL -> ``default`` (cast to ``data_type`` when given); other values unchanged."""
    if isinstance(default, _dt.datetime) and default == EPOCH:
        lit = epoch_literal()
    else:
        lit = F.lit(default)
    if data_type is not None:
        lit = lit.cast(data_type)
    return F.coalesce(col_of(c), lit)


def fill_sentinels(df: DataFrame, defaults: dict) -> DataFrame:
    """Replace NULLs column by column, each default typed like its column."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({name: fill_null(name, value, types[name]) for name, value in defaults.items()})


def clean_null_text(c, default: str = "") -> Column:
    """NULL or exactly ``'null'`` -> ``default``; ``'NULL'`` and ``''`` stay."""
    col = col_of(c)
    return F.when(col.isNull() | (col == F.lit("null")), F.lit(default)).otherwise(col)


def default_blank_key(c, default: str = DEFAULT_ACCOUNT) -> Column:
    """NULL or ``''`` -> ``default``."""
    return F.coalesce(F.nullif(col_of(c), F.lit("")), F.lit(default))


def floor_timestamp(c) -> Column:
    """Times before the epoch become the epoch; NULL stays NULL."""
    col = col_of(c)
    return F.when(col < epoch_literal(), epoch_literal()).otherwise(col)


def blank_to_null(c) -> Column:
    """``''`` -> NULL."""
    return F.nullif(col_of(c), F.lit(""))
