"""Incremental ingestion of landed sales rows into an append-only table.

Exact repeats share ``(venta_id, cargado_en)``. Every micro-batch drops the
repeats inside itself and then anti-joins against the rows already in the
sink, reading only the sink partitions of the load months present in the batch
(the sink is partitioned by load month). No row is ever dropped for arriving
late, the work per batch is bounded by the batch and the load months it
touches, and re-running a batch after a failure appends nothing twice.
Revisions of a sale have a later ``cargado_en`` and are kept as new rows. The
checkpoint records which source files were consumed, so a restart resumes
where the last committed micro-batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

DEDUP_KEY = ["venta_id", "cargado_en"]
LOAD_MONTH = "mes_carga"


def _sink_exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")) or (
        fs.exists(p) and len(fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path}/{LOAD_MONTH}=*"))) > 0)


def append_new_rows(batch: DataFrame, sink_path: str) -> None:
    """Append the rows of ``batch`` not yet in the sink (by ``venta_id, cargado_en``)."""
    spark = batch.sparkSession
    rows = batch.dropDuplicates(DEDUP_KEY).withColumn(LOAD_MONTH, F.trunc(F.to_date("cargado_en"), "month")).persist()
    try:
        new = rows
        if _sink_exists(spark, sink_path):
            # The load months of one micro-batch: a short list that selects the sink partitions to check.
            months = [r[0] for r in rows.select(LOAD_MONTH).distinct().collect()]
            existing = (spark.read.parquet(sink_path).filter(F.col(LOAD_MONTH).isin(months))
                        .select(*DEDUP_KEY, LOAD_MONTH))
            new = rows.join(existing, DEDUP_KEY + [LOAD_MONTH], "left_anti")
        # Few files per month; adaptive execution splits a heavy month over several tasks.
        new.hint("rebalance", LOAD_MONTH).write.mode("append").partitionBy(LOAD_MONTH).parquet(sink_path)
    finally:
        rows.unpersist()


def start_ingest(stream: DataFrame, sink_path: str, checkpoint_path: str, name: str | None = None
                 ) -> StreamingQuery:
    """Start the append-only, exactly-once ingest of ``stream`` into Parquet at ``sink_path``."""
    writer = (stream.writeStream.foreachBatch(lambda batch, _batch_id: append_new_rows(batch, sink_path))
              .option("checkpointLocation", checkpoint_path))
    if name:
        writer = writer.queryName(name)
    return writer.start()
