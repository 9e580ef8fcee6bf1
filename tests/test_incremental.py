import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablero.operators.current import current_sales
from tablero.operators.kpi import agent_year_sales
from tablero.plans import sales, streams
from tablero.streaming import current as cs
from tablero.streaming.ingest import start_ingest
from tablero.streaming.sources import read_parquet_stream
from tests import fixtures as fx


def _batches():
    """Landed rows in three load batches: repeats across batches, a revision and a late row (invented)."""
    base = fx.sales_rows()
    first = base[:6] + [base[0]]
    revision = list(base[1])
    revision[8] = revision[9] = Decimal("111")
    revision[10] = dt.datetime(2025, 3, 1)
    late = list(base[6])
    late[10] = dt.datetime(2025, 4, 1)
    second = base[6:9] + [base[5], tuple(revision)]
    third = [tuple(late), base[9], tuple(revision)]
    return [first, second, third]


def _land(spark, root, batches):
    for i, rows in enumerate(batches):
        fx.ventas(spark, rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(root, f"b{i}"))
    return [os.path.join(root, f"b{i}") for i in range(len(batches))]


def _all_rows(batches):
    return [r for b in batches for r in b]


def test_ingest_is_exactly_once_across_restarts(spark, scratch):
    batches = _batches()
    landing = os.path.join(scratch, "landing")
    sink, chk = os.path.join(scratch, "sink"), os.path.join(scratch, "chk")
    paths = _land(spark, landing, batches[:2])
    stream = read_parquet_stream(spark, landing + "/*", fx.VENTAS_SCHEMA, max_files_per_trigger=1)
    q = start_ingest(stream, sink, chk)
    q.processAllAvailable()
    q.stop()
    _land(spark, os.path.join(scratch, "late"), [batches[2]])
    os.rename(os.path.join(scratch, "late", "b0"), os.path.join(landing, "b2"))
    stream = read_parquet_stream(spark, landing + "/*", fx.VENTAS_SCHEMA, max_files_per_trigger=1)
    q = start_ingest(stream, sink, chk)
    q.processAllAvailable()
    q.stop()
    got = sorted((r.venta_id, r.cargado_en) for r in spark.read.parquet(sink).collect())
    expected = sorted({(r[0], r[10]) for r in _all_rows(batches)})
    assert got == expected
    assert len(paths) == 2


def _totals(rows):
    return sorted((r.agente or "", r.anio, Decimal(r.total_ventas), r.operaciones) for r in rows.collect())


def test_streaming_totals_follow_revisions_late_rows_and_restarts(spark, scratch):
    batches = _batches()
    landing, path, chk = (os.path.join(scratch, name) for name in ("landing", "current", "chk"))
    _land(spark, landing, batches[:2])

    def drain():
        stream = read_parquet_stream(spark, landing + "/*", fx.VENTAS_SCHEMA, max_files_per_trigger=1)
        q = cs.start_totals(stream, path, chk, cs.agent_year_changes)
        q.processAllAvailable()
        q.stop()

    drain()
    landed = fx.ventas(spark, _all_rows(batches[:2]))
    assert _totals(cs.read_totals(spark, path, "total_ventas")) == _totals(agent_year_sales(current_sales(landed)))
    _land(spark, os.path.join(scratch, "late"), [batches[2]])
    os.rename(os.path.join(scratch, "late", "b0"), os.path.join(landing, "b2"))
    drain()
    expected = _totals(agent_year_sales(current_sales(fx.ventas(spark, _all_rows(batches)))))
    assert _totals(cs.read_totals(spark, path, "total_ventas")) == expected


def test_a_batch_that_runs_again_counts_nothing_twice(spark, scratch):
    path = os.path.join(scratch, "current")
    first, second, third = (fx.ventas(spark, rows) for rows in _batches())
    for name, rows in [("1", first), ("1", first), ("2", second)]:
        cs.apply_batch(rows, name, path, cs.agent_year_changes)
    # Batch 3 stops once its changes are written, before its versions are.
    stored = spark.read.parquet(f"{path}/{cs.VERSIONS}")
    changes = cs.agent_year_changes(cs.signed_changes(third, stored.drop(cs.BATCH)))
    changes.withColumn(cs.BATCH, F.lit("3")).write.mode("append").parquet(f"{path}/{cs.TOTALS}")
    for name, rows in [("3", third), ("the same rows landed again", first)]:
        cs.apply_batch(rows, name, path, cs.agent_year_changes)
    expected = _totals(agent_year_sales(current_sales(fx.ventas(spark, _all_rows(_batches())))))
    assert _totals(cs.read_totals(spark, path, "total_ventas")) == expected


def test_monthly_cells_move_with_a_revision_to_another_month(spark, scratch):
    path = os.path.join(scratch, "current")
    sale = fx.sales_rows()[1]  # January 2022, line Tintas, 100
    moved = list(sale)
    moved[3], moved[10] = dt.datetime(2022, 5, 2), dt.datetime(2025, 2, 1)
    for number, rows in enumerate(([sale], [tuple(moved)], [sale])):
        cs.apply_batch(fx.ventas(spark, rows), str(number), path, cs.monthly_line_changes)
    assert [tuple(r) for r in cs.read_totals(spark, path, "importe").collect()] == [(2022, 5, "Tintas", Decimal("100.0000"), 1)]


def test_totals_of_no_rows_and_of_no_table(spark, scratch):
    with pytest.raises(ValueError, match="no totals"):
        cs.read_totals(spark, scratch, "importe")
    cs.apply_batch(fx.ventas(spark, []), "0", scratch, cs.monthly_line_changes)
    assert cs.read_totals(spark, scratch, "importe").count() == 0


def test_upsert_is_idempotent_and_independent_of_batching(spark, scratch):
    batches = _batches()

    def upserted(name, *landed):
        for number, rows in enumerate(landed):
            fx.ventas(spark, rows).write.parquet(os.path.join(scratch, name, str(number), "ventas.parquet"))
            table = streams.sales_revision_upsert(spark, os.path.join(scratch, name, str(number)), os.path.join(scratch, name, "out"))
        return sorted(map(tuple, table.collect()), key=repr)

    one = upserted("one", _all_rows(batches))
    assert one == upserted("many", batches[2], *batches, [], batches[0])
    assert len(one) == 10


def test_jobs_read_a_table_of_versions(spark, scratch, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.001")
    path = os.path.join(scratch, "actuales")
    streams.sales_revision_upsert(spark, tables_dir, path)
    derived, maintained = sales.current(spark, tables_dir), sales.current(spark, tables_dir, path)
    assert sorted(map(repr, maintained.select(derived.columns).collect())) == sorted(map(repr, derived.collect()))
