"""Session helpers: a local session for tests and timing, and shared output folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every session of this library should carry. Adaptive execution
# re-plans joins and partition counts from runtime sizes: small sides are
# broadcast only once their measured size is under the threshold, and skewed
# shuffle partitions (one salesperson or one file holding a large share of
# rows) are split.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(app: str = "tablero", cores: int | str = "*", shuffle_partitions: int = 8,
                  driver_memory: str = "8g", checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for tests and single-machine runs; the UI stays off.

    Jobs write under ``checkpoint_dir``, by default a new temporary folder.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", driver_memory)
        .config("spark.checkpoint.dir", checkpoint_dir or tempfile.mkdtemp(prefix="tablero-"))
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def qualified(spark: SparkSession, path: str) -> str:
    """The full URI of a path, so that every machine means the same file system by it."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hadoop).toString()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, as a full URI.

    The setting is read, never replaced. Without it, the folder given to
    ``SparkContext.setCheckpointDir`` counts.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        chosen = spark.sparkContext._jsc.sc().getCheckpointDir()
        if chosen.isEmpty():
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share, or pass out_dir")
        root = chosen.get()
    return qualified(spark, root)


def has_table(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table was written at ``path``."""
    files = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/*.parquet")
    return len(files.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(files) or []) > 0


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/runs/{job}/{uuid.uuid4().hex}"
