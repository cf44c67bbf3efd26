"""Cross-tenant user keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def user_key(tenant, user, sep: str = "_") -> Column:
    """``tenant || sep || user`` as text; NULL when either part is NULL."""
    t = tenant if isinstance(tenant, Column) else F.col(tenant)
    u = user if isinstance(user, Column) else F.col(user)
    return F.concat(t.cast("string"), F.lit(sep), u.cast("string"))
