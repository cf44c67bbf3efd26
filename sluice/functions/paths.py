"""Request path -> action hierarchy, and event-name escaping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIX = "CEP_"

# Characters that are not allowed in event names and their escapes.
NAME_ESCAPES = (
    (".", "_2E_"),
    ("-", "_2D_"),
    ("?", "_3F_"),
    ("&", "_26_"),
    ("=", "_3D_"),
    ("!", "_21_"),
    ("#", "_23_"),
    (";", "_3B_"),
)


def _name(body: Column, k: int) -> Column:
    """``CEP_`` plus the first ``k`` segments joined by ``_``."""
    return F.concat(F.lit(PREFIX), F.translate(F.substring_index(body, "/", k), "/", "_"))


def _segment(body: Column, i: int) -> Column:
    """Segment ``i`` (0-based) of a path known to have more than ``i`` segments."""
    return F.substring_index(F.substring_index(body, "/", i + 1), "/", -1)


def path_parts(action) -> dict[str, Column]:
    """The pieces the hierarchy is built from: cleaned body, segment count,
    mobile flag and blank flag. Compute them in one projection and the names in
    the next, so the body is worked out once per row."""
    a = F.coalesce(action if isinstance(action, Column) else F.col(action), F.lit(""))
    body = F.regexp_replace(F.when(a.startswith("/"), F.substring(a, 2, 1 << 30)).otherwise(a), r"/+\z", "")
    return {"_path_body": body, "_path_blank": a.rlike(r"\A/*\z")}


def hierarchy_from_parts(body: Column, blank: Column) -> Column:
    """Hierarchy struct from the columns of :func:`path_parts`."""
    n = F.length(body) - F.length(F.translate(body, "/", "")) + 1
    mobile = F.lower(F.substring_index(body, "/", 1)) == F.lit("a")
    path = (
        F.when(n <= 2, _name(body, 2))
        .when((n <= 4) & mobile, _name(body, 3))
        .otherwise(_name(body, 2))
    )
    first = F.when(((n == 4) & ~mobile) | (n >= 5), _name(body, 3)).otherwise(F.lit(""))
    second = F.when(n >= 5, _name(body, 4)).otherwise(F.lit(""))
    last = (
        F.when(n <= 2, F.lit(""))
        .when(n == 3, F.when(mobile, F.lit("")).otherwise(_segment(body, 2)))
        .when(n == 4, _segment(body, 3))
        .otherwise(F.substring_index(body, "/", -1))
    )
    empty = F.lit("")
    return F.when(blank, F.struct(empty.alias("PathName"), empty.alias("FirstActionName"),
                                  empty.alias("SecondActionName"), empty.alias("LastActionName"))).otherwise(
        F.struct(path.alias("PathName"), first.alias("FirstActionName"),
                 second.alias("SecondActionName"), last.alias("LastActionName"))
    )


def action_hierarchy(action) -> Column:
    """Struct ``(PathName, FirstActionName, SecondActionName, LastActionName)`` of a path.

    Empty text or text made only of ``/`` gives four ``''``. Otherwise one leading
    ``/`` is dropped, the rest is split on ``/`` with trailing empty segments
    removed (leading and inner ones, and query strings, stay), and the names are
    taken from the first segments; ``a`` as the first segment (any case) marks a
    mobile path, which keeps one more segment in its path name.

    Works on the text with ``substring_index`` and ``translate`` instead of
    arrays. For large inputs prefer :func:`with_action_hierarchy`, which computes
    the cleaned body once per row.
    """
    parts = path_parts(action)
    return hierarchy_from_parts(parts["_path_body"], parts["_path_blank"])


def with_action_hierarchy(df, action: str, out: str = "_hierarchy"):
    """``df`` plus struct column ``out`` (see :func:`action_hierarchy`), in two
    projections so the cleaned path is computed once per row."""
    staged = df.withColumns(path_parts(F.col(action)))
    return staged.withColumn(out, hierarchy_from_parts(F.col("_path_body"), F.col("_path_blank"))).drop(
        "_path_body", "_path_blank")


def normalize_event_name(name) -> Column:
    """Escape characters not allowed in event names; an empty name becomes ``CEP_``."""
    out = name if isinstance(name, Column) else F.col(name)
    for char, escape in NAME_ESCAPES:
        out = F.replace(out, F.lit(char), F.lit(escape))
    return F.when(F.coalesce(out, F.lit("")) == "", F.lit(PREFIX)).otherwise(out)
