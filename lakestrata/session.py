"""Session helpers: building a local session and finding shared scratch space."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "lakestrata", driver_memory: str = "8g") -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, no UI.

    ``driver_memory`` only takes effect when this call starts the JVM; in local mode the
    driver's heap is also the executors' heap."""
    return (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        # Lake layers hold one folder per run date and location; list them with a Spark
        # job instead of one driver thread once there are more than a few.
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``)."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        # Without a configured checkpoint folder, use one under the warehouse directory,
        # which a cluster keeps on shared storage.
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        spark.sparkContext.setCheckpointDir(f"{warehouse.rstrip('/')}/_lakestrata_checkpoints")
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/lakestrata/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def python_json_semantics(spark: SparkSession) -> None:
    """Parse JSON objects with repeated keys the way the feed producers do: last key wins."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def stage_parquet(df: DataFrame, label: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in the checkpoint folder and read it back.

    Used for large intermediate results: the table is compressed and columnar, survives
    lost executors, and later jobs read only the columns and partitions they need."""
    path = scratch_path(df.sparkSession, label)
    writer = df.write.mode("error")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
