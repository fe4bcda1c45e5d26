"""Session settings, table access and working folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC days, runtime re-planning, skew splitting.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "marketsignals",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or fetch) a session with the settings the operators expect."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "8g")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    ship_package(spark)
    return spark


_PACKAGE_PARENT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by a local session's Python workers.

    Pandas UDFs and ``applyInPandas`` functions are pickled by reference to
    their module, so every Python worker must import ``marketsignals``.  A
    local session started outside the package's folder gets the package's
    folder on its workers' path.  Cluster runs ship the package with
    ``--py-files`` (or an installed wheel), as any PySpark library does.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED or not sc.master.startswith("local"):
        return
    paths = [p for p in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if _PACKAGE_PARENT not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([_PACKAGE_PARENT, *paths])
    _SHIPPED.add(sc.applicationId)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a tables folder."""
    ship_package(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's
    checkpoint folder).

    On a cluster this setting must name storage every executor can reach.
    Only a local session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        root = tempfile.mkdtemp(prefix="marketsignals-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint root, unique to this call."""
    root = checkpoint_root(spark)
    return os.path.join(root.rstrip("/"), f"{name}-{uuid.uuid4().hex[:12]}")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a narrow scan over the cluster's cores.

    A table stored as a few large files scans as a few tasks; CPU-heavy work
    such as JSON parsing then runs on a few cores.  Only a scan narrower than
    the cluster is reshuffled, so a wide scan keeps its partitions.
    """
    spark = df.sparkSession
    want = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def materialize(df: DataFrame) -> DataFrame:
    """Write a reused intermediate table to the checkpoint folder and read it
    from there, so later stages don't recompute its plan, and a lost executor
    does not send recovery back to the raw tables.

    The table is stored once, as Parquet: later stages read only the columns
    they need, and Spark knows its size when it chooses how to join it."""
    path = work_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
