"""Every job with a reference statement returns the same rows as DuckDB on the sample tables."""

import os

import pytest

from tablero.plans import audits, comparison, heatmap, receivables, sales, scorecard, staging, streams
from tests.compare import check, duck

MODULES = [audits, sales, comparison, receivables, heatmap, staging, streams, scorecard]


def _pairs():
    out = []
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_SQL") and hasattr(module, attr[:-4].lower()):
                out.append(pytest.param(getattr(module, attr[:-4].lower()), getattr(module, attr),
                                        id=attr[:-4].lower()))
    return out


@pytest.mark.parametrize("job, sql", _pairs())
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_job_matches_reference(spark, data_dir, tables, job, sql):
    tables_dir = os.path.join(data_dir, tables)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {tables} tables")
    assert check(job(spark, tables_dir), sql, tables_dir) == []


def test_approximate_distinct_counts_within_five_percent(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.001")
    exact = {r[0]: r for r in duck(tables_dir).sql(sales.EXACT_DISTINCT_DIMENSIONS_SQL).fetchall()}
    got = sales.approx_distinct_dimensions(spark, tables_dir).collect()
    assert sorted(r.anio for r in got) == sorted(exact)
    for r in got:
        _, agents, lines, n = exact[r.anio]
        assert abs(r.agentes - agents) <= 0.05 * agents
        assert abs(r.lineas - lines) <= 0.05 * lines
        assert r.ventas == n


def test_wide_pivot_holds_the_long_cells(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.001")
    wide = {(r.anio, r.slot): r for r in heatmap.heatmap_pivot_wide(spark, tables_dir).collect()}
    long = heatmap.sales_heatmap_report(spark, tables_dir).collect()
    assert len(wide) == len({(r.anio, r.slot) for r in long})
    assert all(wide[r.anio, r.slot]["null" if r.linea is None else r.linea] == r.importe for r in long)
