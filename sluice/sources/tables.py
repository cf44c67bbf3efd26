"""Table scans by name, partition and snapshot.

Fact tables are selected by text partition columns ``dt`` (``yyyyMMdd``) and
sometimes ``hr`` (``HH``). The filters are plain comparisons on those columns, so
Catalyst prunes partitions of a partitioned folder or catalog table and pushes the
predicate into the Parquet reader of a flat file.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITION_COLUMNS = ("dt", "hr")


def path_kind(spark: SparkSession, path: str) -> str | None:
    """``"file"``, ``"folder"`` or None if there is nothing, on the storage that Spark reads the path from."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    storage = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not storage.exists(hadoop_path):
        return None
    return "folder" if storage.getFileStatus(hadoop_path).isDirectory() else "file"


def read_table(spark: SparkSession, root: str | None, name: str) -> DataFrame:
    """Read table ``name``.

    ``root`` is a folder holding ``name.parquet`` (a file or a folder) or ``name/``
    (a Parquet folder, possibly partitioned by ``dt``/``hr``). With ``root=None`` the
    name is looked up in the session catalog. Partition columns are always text, so
    ``'08'`` keeps its leading zero.
    """
    if root is None:
        return spark.table(name)
    base = root.rstrip("/")
    path = f"{base}/{name}.parquet"
    if path_kind(spark, path) is None:
        path = f"{base}/{name}"
    found = spark.read.parquet(path)
    inferred = found.schema
    if not any(f.name in PARTITION_COLUMNS and not isinstance(f.dataType, T.StringType) for f in inferred):
        return found
    fixed = T.StructType(
        [
            T.StructField(f.name, T.StringType(), True) if f.name in PARTITION_COLUMNS else f
            for f in inferred.fields
        ]
    )
    return spark.read.schema(fixed).parquet(path)


_DASHED = re.compile(r"^(\d{4})-(\d{2})-(\d{2})$")
_PLAIN = re.compile(r"^\d{8}$")


def normalize_date(run_date: str) -> str:
    """``'2026-03-05'`` or ``'20260305'`` -> ``'20260305'``; anything else is an error."""
    text = str(run_date).strip()
    match = _DASHED.match(text)
    if match:
        return "".join(match.groups())
    if not _PLAIN.match(text):
        raise ValueError(f"run date must be yyyyMMdd or yyyy-MM-dd, got {run_date!r}")
    return text


def partition_filter(run_date: str, hour: str | None = None) -> Column:
    """Predicate selecting one day, or one hour of it, on the text partition columns."""
    cond = F.col("dt") == F.lit(normalize_date(run_date))
    if hour is not None:
        hour_text = str(hour)
        if not re.fullmatch(r"\d{2}", hour_text):
            raise ValueError(f"hour must be two digits, got {hour!r}")
        cond = cond & (F.col("hr") == F.lit(hour_text))
    return cond


def scan_partition(df: DataFrame, run_date: str, hour: str | None = None, columns=None) -> DataFrame:
    """One day (or hour) of a fact table, optionally narrowed to ``columns``."""
    out = df.where(partition_filter(run_date, hour))
    if columns is not None:
        out = out.select(*columns)
    return out


def scan_snapshot(df: DataFrame, run_date: str | None = None, earliest: str | None = None) -> DataFrame:
    """A whole table, or its snapshot at ``max(run_date, earliest)``."""
    if run_date is None:
        return df
    day = normalize_date(run_date)
    if earliest is not None:
        day = max(day, normalize_date(earliest))
    return df.where(F.col("dt") == F.lit(day))


def latest_partition(df: DataFrame, with_hour: bool = False) -> tuple[str, str | None]:
    """The newest ``dt`` (and its newest ``hr``) present; one small aggregate."""
    if with_hour:
        row = df.select(F.max(F.struct("dt", "hr")).alias("m")).first()
        if row is None or row["m"] is None:
            raise ValueError("table has no partitions")
        return row["m"]["dt"], row["m"]["hr"]
    row = df.select(F.max("dt").alias("m")).first()
    if row is None or row["m"] is None:
        raise ValueError("table has no partitions")
    return row["m"], None
