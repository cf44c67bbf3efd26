"""Tenant profiles: set-properties records from the wide table or assembled from
the dimension, profile deletes, feed agreement and a churn model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.cleaning import blank_to_null
from sluice.functions.dates import parse_plain_timestamp, parse_text_date, utc_format
from sluice.operators.delivery import delete_records
from sluice.operators.dimension import ACTIVE_STATUS, OPEN_END, dimension_current, distinct_pairs, drop_blank_rows
from sluice.operators.enrich import flag_membership, join_attributes
from sluice.operators.records import to_records
from sluice.plans.common import day_or_latest, deliver_records, table
from sluice.sources.tables import scan_snapshot

PROFILE_SET = "profile_set"
PROFILE_DELETE = "profile_delete"
DESCRIPTIONS = ("company_scale_desc", "enterprise_city", "enterprise_group_desc", "enterprise_province_desc",
                "enterprise_source_desc", "enterprise_type_desc", "industry1_desc", "industry2_desc", "industry3_desc")
SHARED_OUT = ("distinct_id", "type", "enterprise_account", "account_total_amount", *DESCRIPTIONS, "reg_time",
              "run_status_desc", "vendor_id", "app_start_time", "dept_name", "is_gray", "enable_account_num")
WIDE_EXTRA = ("crm_quota_num", "crm_open_num", "crm_active_daily", "crm_active_weekly", "pau_active_daily",
              "huiju_order_prd", "crm_industry_desc", "crm_active_monthly", "crm_active_lost_weekly",
              "crm_active_lost_monthly")
WIDE_OUT = SHARED_OUT + WIDE_EXTRA
CHURN_LABEL = "crm_active_lost_monthly"


def wide_profiles(wide: DataFrame) -> DataFrame:
    """Every wide-table row as a typed profile, read by column name (NULL ids kept
    so delivery can reject them)."""
    passthrough = [c for c in WIDE_OUT if c not in ("distinct_id", "type", "enterprise_account", "reg_time")]
    exprs = {
        "distinct_id": F.col("enterprise_id").cast("string"),
        "type": F.lit(PROFILE_SET),
        "enterprise_account": blank_to_null("enterprise_account"),
        "reg_time": parse_text_date("reg_time"),
    }
    return wide.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in WIDE_OUT if c in exprs or c in passthrough])


def tenant_profiles(spark: SparkSession, root: str | None) -> DataFrame:
    """Profiles of the wide tenant table; rows without a tenant id are left out
    here (delivery rejects them to the dead letters)."""
    return wide_profiles(table(spark, root, "tenant_wide")).where(F.col("distinct_id").isNotNull())


def deliver_tenant_profiles(spark: SparkSession, root: str | None, transport, project: str, out_dir: str,
                            run_date: str | None = None, writers: int | None = 20, shuffle: bool = True):
    """Deliver wide-table profiles (NULL ids fail as ``missing_id``)."""
    flat = wide_profiles(table(spark, root, "tenant_wide"))
    records = to_records(flat, record_type=PROFILE_SET, event_col=None)
    return deliver_records(records, transport, project, out_dir, "tenant_profiles", run_date, writers=writers, shuffle=shuffle)


def assemble_profiles(dim: DataFrame, partners: DataFrame, rollout: DataFrame, accounts: DataFrame,
                      days: list[str] | None = None) -> DataFrame:
    """Profiles from the current dimension versions plus partner department,
    rollout membership and account counts.

    ``partners`` has (enterprise_id, dept_name), ``rollout`` (enterprise_id) and
    ``accounts`` (enterprise_id, enable_account_num), each already distinct.
    Every current version row (repeats kept) yields one profile per matching
    partner row and counts row; a missing count is 0. With ``days``, partners and
    accounts also have ``run_date``, and each of these days has its own profiles.
    """
    base, key = dimension_current(dim), ["enterprise_id"]
    if days is not None:
        base, key = base.withColumn("run_date", F.explode(F.lit(days))), ["enterprise_id", "run_date"]
    joined = join_attributes(base, [(partners, {"dept_name": None}), (accounts, {"enable_account_num": 0})], key)
    flagged = flag_membership(joined, rollout, "enterprise_id", "is_gray")
    exprs = {
        "distinct_id": F.col("enterprise_id").cast("string"),
        "type": F.lit(PROFILE_SET),
        "enterprise_account": blank_to_null("enterprise_account"),
        "reg_time": parse_text_date("registe_time"),
        "app_start_time": parse_plain_timestamp("app_start_time"),
        "enable_account_num": F.col("enable_account_num").cast("int"),
    }
    return flagged.select(*key[1:], *[(exprs[c] if c in exprs else F.col(c)).alias(c) for c in SHARED_OUT])


def assembled_profiles_of(spark: SparkSession, root: str | None, run_date: str | None = None) -> DataFrame:
    """Profiles assembled from the dimension and a day's partner and account snapshots.

    Blank departments and unknown account counts are no entries; repeated ones count once.
    """
    day = day_or_latest(table(spark, root, "partners"), run_date)
    return assembled_profiles_by_day(spark, root, [day]).drop("run_date")


def assembled_profiles_by_day(spark: SparkSession, root: str | None, days: list[str]) -> DataFrame:
    """:func:`assembled_profiles_of` for several days in one plan, tagged ``run_date``."""
    partners, accounts = table(spark, root, "partners"), table(spark, root, "account_counts")
    if len(days) == 1:
        partners, accounts = scan_snapshot(partners, days[0]), scan_snapshot(accounts, days[0])
    dept = drop_blank_rows(partners, "seller_account_dept_name").withColumnsRenamed(
        {"seller_account_dept_name": "dept_name", "dt": "run_date"})
    counts = accounts.where(F.col("enable_account_num").isNotNull()).withColumnRenamed("dt", "run_date")
    return assemble_profiles(
        table(spark, root, "tenant_versions"), distinct_pairs(dept, ("enterprise_id", "run_date", "dept_name")),
        table(spark, root, "rollout_members"), distinct_pairs(counts, ("enterprise_id", "run_date", "enable_account_num")), days)


def deliver_assembled_profiles(spark: SparkSession, root: str | None, transport, project: str, out_dir: str,
                               run_date: str | None = None, writers: int | None = 20, shuffle: bool = True):
    """Assemble the profiles of a day and deliver them."""
    day = day_or_latest(table(spark, root, "partners"), run_date)
    records = to_records(assembled_profiles_of(spark, root, day), record_type=PROFILE_SET, event_col=None)
    return deliver_records(records, transport, project, out_dir, "assembled_profiles", day, writers=writers, shuffle=shuffle)


def profile_deletes(dim: DataFrame) -> DataFrame:
    """One ``profile_delete`` per tenant id without an active open-ended version."""
    active_current = (F.col("sk_end_date") == OPEN_END) & (F.col("run_status") == ACTIVE_STATUS)
    keep = dim.groupBy("enterprise_id").agg(F.max(F.coalesce(active_current, F.lit(False))).alias("_alive"))
    return keep.where(~F.col("_alive")).select(
        F.col("enterprise_id").cast("string").alias("distinct_id"), F.lit(PROFILE_DELETE).alias("type"))


def delete_profiles(spark: SparkSession, root: str | None) -> DataFrame:
    """Delete records for tenants that no longer have an active current version."""
    return profile_deletes(table(spark, root, "tenant_versions"))


def deliver_profile_deletes(spark: SparkSession, root: str | None, transport, project: str, out_dir: str,
                            run_date: str | None = None, writers: int | None = None, shuffle: bool = True):
    """Delete the profiles of tenants without an active current version."""
    records = delete_records(delete_profiles(spark, root))
    return deliver_records(records, transport, project, out_dir, "delete_profiles", run_date, writers=writers, shuffle=shuffle)


def _as_text(c: str, data_type) -> F.Column:
    name = data_type.typeName()
    if name in ("timestamp", "timestamp_ntz"):
        return utc_format(F.col(c), "yyyy-MM-dd HH:mm:ss")
    return F.col(c).cast("string")


def _values(profiles: DataFrame, fields: list[str]) -> DataFrame:
    types = {f.name: f.dataType for f in profiles.schema.fields}
    pairs = F.array(*[F.struct(F.lit(c).alias("field"), _as_text(c, types[c]).alias("value")) for c in fields])
    return profiles.select("distinct_id", F.explode(pairs).alias("p")).select("distinct_id", "p.field", "p.value")


def feed_agreement(wide: DataFrame, assembled: DataFrame) -> DataFrame:
    """Per (id, field): the sets of non-NULL values each feed gives, where they differ."""
    fields = [c for c in assembled.columns if c not in ("distinct_id", "type")]

    def sets(df: DataFrame, name: str) -> DataFrame:
        vals = _values(df.where(F.col("distinct_id").isNotNull()), fields)
        return vals.groupBy("distinct_id", "field").agg(
            F.sort_array(F.collect_set("value")).alias(name))

    joined = sets(wide, "wide_values").join(sets(assembled, "assembled_values"), ["distinct_id", "field"], "full")
    empty = F.array().cast("array<string>")
    out = joined.select(
        "distinct_id", "field",
        F.coalesce("wide_values", empty).alias("wide_values"),
        F.coalesce("assembled_values", empty).alias("assembled_values"),
    )
    return out.where(F.col("wide_values") != F.col("assembled_values"))


# ---------------------------------------------------------------- churn model

NUMERIC_FEATURES = ("account_total_amount", "vendor_id", "enable_account_num", "crm_quota_num", "crm_open_num")
CATEGORY_FEATURES = DESCRIPTIONS + ("run_status_desc", "is_gray", "crm_active_daily", "crm_active_weekly",
                                    "pau_active_daily", "huiju_order_prd", "crm_industry_desc", "crm_active_monthly",
                                    "crm_active_lost_weekly")


def churn_frame(wide: DataFrame) -> DataFrame:
    """Labelled rows (label Y = 1, N = 0; other rows dropped) with model inputs."""
    label = F.when(F.col(CHURN_LABEL) == "Y", 1).when(F.col(CHURN_LABEL) == "N", 0)
    reg = parse_text_date("reg_time")
    # Dates as day numbers since the epoch: deterministic, unlike ages against today.
    age_days = F.unix_date(F.to_date(reg))
    start_days = F.unix_date(F.to_date(F.col("app_start_time")))
    cols = [F.col("enterprise_id"), label.alias("label"), (F.col("enterprise_id") % 5 == 0).alias("in_holdout")]
    cols += [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"num_{c}") for c in NUMERIC_FEATURES]
    cols += [F.col(c).isNull().cast("double").alias(f"missing_{c}") for c in NUMERIC_FEATURES]
    cols += [F.coalesce(age_days.cast("double"), F.lit(0.0)).alias("num_reg_day"),
             F.coalesce(start_days.cast("double"), F.lit(0.0)).alias("num_start_day")]
    cols += [F.coalesce(F.nullif(F.trim(F.col(c)), F.lit("")), F.lit("<blank>")).alias(f"cat_{c}")
             for c in CATEGORY_FEATURES]
    return wide.select(*cols).where(F.col("label").isNotNull())


def churn_model(wide: DataFrame, reg_param: float = 0.05, max_iter: int = 100, category_bits: int = 12):
    """Fit a regularized logistic regression on the non-hold-out labelled rows
    (hashed categories, scaled numbers); returns ``(fitted pipeline, frame)``.

    Categories share ``2 ** category_bits`` weights, so free text such as city
    names neither reaches the driver nor makes the model grow."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler

    frame = churn_frame(wide)
    cats = [c for c in frame.columns if c.startswith("cat_")]
    nums = [c for c in frame.columns if c.startswith("num_") or c.startswith("missing_")]
    hasher = FeatureHasher(inputCols=cats, outputCol="_cats", numFeatures=1 << category_bits)
    num_vec = VectorAssembler(inputCols=nums, outputCol="_nums")
    scaler = StandardScaler(inputCol="_nums", outputCol="_nums_s", withMean=True, withStd=True)
    features = VectorAssembler(inputCols=["_nums_s", "_cats"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, elasticNetParam=0.0,
                            maxIter=max_iter, standardization=False)
    pipeline = Pipeline(stages=[hasher, num_vec, scaler, features, lr])
    model = pipeline.fit(frame.where(~F.col("in_holdout")))
    return model, frame


def score_churn(wide: DataFrame) -> DataFrame:
    """Churn probability for every labelled row (hold-out rows included)."""
    from pyspark.ml.functions import vector_to_array

    model, frame = churn_model(wide)
    scored = model.transform(frame)
    return scored.select("enterprise_id", F.col("label").cast("int").alias("label"), "in_holdout",
                         vector_to_array("probability")[1].alias("churn_probability"))


def tenant_churn_model(spark: SparkSession, root: str | None) -> DataFrame:
    """Learn churn risk from profile attributes and score every labelled tenant row."""
    return score_churn(table(spark, root, "tenant_wide"))
