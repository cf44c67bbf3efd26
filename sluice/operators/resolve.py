"""Account -> tenant resolution against the versioned dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.cleaning import DEFAULT_ACCOUNT
from sluice.operators.dimension import tenant_pairs_as_of, tenant_ranges

RESOLVED = "_tenant_id"
# Keys known to be hot: every blank account falls onto the default account.
HOT_KEYS = (DEFAULT_ACCOUNT,)
HOT_KEY_BUCKETS = 64


def salt_hot_keys(facts: DataFrame, pairs: DataFrame, key: str, pair_key: str, hot_keys, buckets: int):
    """Spread known-hot join keys over ``buckets`` salts.

    A fact with a hot key gets a salt from a hash of the whole row (stable across
    task retries); the few dimension pairs of a hot key are replicated once per
    salt. Joining on (key, salt) then sends a hot key to ``buckets`` reducers
    instead of one, with the same result.
    """
    if not hot_keys or buckets <= 1:
        return facts.withColumn("_salt", F.lit(0)), pairs.withColumn("_pair_salt", F.lit(0))
    hot = F.col(key).isin(list(hot_keys))
    salted = facts.withColumn(
        "_salt", F.when(hot, F.pmod(F.xxhash64(*[F.col(c) for c in facts.columns]), F.lit(buckets))).otherwise(0))
    spread = pairs.withColumn("_pair_salt", F.explode(
        F.when(F.col(pair_key).isin(list(hot_keys)), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))))
    return salted, spread


def resolve_tenant(
    facts: DataFrame,
    dim: DataFrame,
    run_date: str | None,
    key: str,
    miss: int,
    hot_keys=HOT_KEYS,
    buckets: int = HOT_KEY_BUCKETS,
) -> DataFrame:
    """Left-join ``facts`` on ``key`` to the tenant pairs valid on the run date.

    Adds column ``_tenant_id``: the matched ``enterprise_id``, or ``miss``. An
    account valid under k distinct ids yields k rows; a miss keeps its one row.
    With ``run_date=None`` each fact is resolved as of its own ``dt``.

    The join is an equi-join; AQE chooses broadcast or sort-merge from the
    measured size of the filtered dimension. The default account shared by every
    blank row is salted (see :func:`salt_hot_keys`) so that, when the dimension
    is too large to broadcast, it does not land in one reduce task; AQE's skew
    handling splits any other oversized key.
    """
    if run_date is not None:
        pairs = tenant_pairs_as_of(dim, run_date).select(
            F.col("enterprise_id").alias(RESOLVED), F.col("enterprise_account").alias("_pair_account")
        )
        facts, pairs = salt_hot_keys(facts, pairs, key, "_pair_account", hot_keys, buckets)
        cond = (facts[key] == pairs["_pair_account"]) & (facts["_salt"] == pairs["_pair_salt"])
        joined = facts.join(pairs, cond, "left")
    else:
        pairs = tenant_ranges(dim).select(
            F.col("enterprise_id").alias(RESOLVED), F.col("enterprise_account").alias("_pair_account"),
            F.col("sk_begin_date").alias("_begin"), F.col("sk_end_date").alias("_end"),
        )
        facts, pairs = salt_hot_keys(facts, pairs, key, "_pair_account", hot_keys, buckets)
        cond = ((facts[key] == pairs["_pair_account"]) & (facts["_salt"] == pairs["_pair_salt"])
                & (pairs["_begin"] <= facts["dt"]) & (facts["dt"] <= pairs["_end"]))
        joined = facts.join(pairs, cond, "left").drop("_begin", "_end")
    return joined.drop("_pair_account", "_salt", "_pair_salt").withColumn(
        RESOLVED, F.coalesce(F.col(RESOLVED), F.lit(miss).cast("bigint")))
