"""Session settings and the shared work folder.

The library never hard-codes storage locations: outputs that must survive a lost
executor (delivery outcomes, streaming progress, lineage cuts) go below the folder
the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that the plans are written for. AQE re-plans joins from runtime sizes
# (broadcasting only what measured small), splits skewed join partitions and merges
# tiny shuffle partitions; all time arithmetic is UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.maxPartitionBytes": "128MB",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streams that must remember every row keep their state on disk, not in the executors' heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    # Feeds have many columns; noting the Python line of each doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "sluice", **extra: str) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Raises when it is unset: a machine-local folder is not safe on a cluster.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder all executors share")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below :func:`shared_dir` for one run's stored outputs."""
    return f"{shared_dir(spark)}/sluice/{label}/{uuid.uuid4().hex}"


class StoredSteps:
    """Intermediate tables of one run, stored in a new folder of the shared storage.

    A stored step cuts the lineage like a checkpoint does: it outlives lost executors and
    hands nothing of its plan on to later steps. :meth:`drop` deletes a step that no
    table still needed is read from; shuffle files of a step go once it is stored.
    ``settings`` hold in the session while a step is worked out.
    """

    def __init__(self, spark: SparkSession, label: str, settings: dict[str, str] | None = None):
        self._spark = spark
        self._settings = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true", **(settings or {})}
        self._folder = run_dir(spark, label)
        self._paths: dict[int, tuple[DataFrame, str]] = {}

    def store(self, df: DataFrame) -> DataFrame:
        path = f"{self._folder}/{uuid.uuid4().hex}"
        before = {key: self._spark.conf.get(key) for key in self._settings}
        for key, value in self._settings.items():
            self._spark.conf.set(key, value)
        try:
            df.write.parquet(path)
        finally:
            for key, value in before.items():
                self._spark.conf.set(key, value)
        stored = self._spark.read.schema(df.schema).parquet(path)
        self._paths[id(stored)] = (stored, path)
        return stored

    def drop(self, *steps: DataFrame) -> None:
        """Delete tables that :meth:`store` returned."""
        for step in steps:
            _, path = self._paths.pop(id(step))
            hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(hadoop_path, True)
