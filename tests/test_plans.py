"""Physical plan checks: broadcasts where bounded, top-k without full sorts, no Python on the hot path."""

import os

from tablero.operators import heatmap as hm
from tablero.operators import kpi
from tablero.plans import heatmap, sales
from tests import fixtures as fx


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_currency_join_is_broadcast(spark, data_dir):
    plan = _plan(sales.convert_currency(spark, os.path.join(data_dir, "sf0.001")))
    assert "BroadcastHashJoin" in plan


def test_latest_sales_is_a_top_k(spark, data_dir):
    plan = _plan(sales.latest_sales(spark, os.path.join(data_dir, "sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_ranking_stays_in_the_jvm_and_prunes_columns(spark, data_dir):
    plan = _plan(kpi.agent_year_base(sales.converted(spark, os.path.join(data_dir, "sf0.001"))))
    assert "EvalPython" not in plan
    assert "nota" not in plan


def test_grid_has_no_cartesian_product(spark, data_dir):
    plan = _plan(heatmap.period_line_matrix(spark, os.path.join(data_dir, "sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_rankings_and_choice_lists_are_numbered_without_a_window(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    assert "Window" not in _plan(sales.agent_ranking(spark, tables))
    assert "Window" not in _plan(sales.dimension_values(spark, tables))


def test_grids_per_group_gather_periods_once(spark):
    cells = hm.dated_rows(fx.ventas(spark), keep=("agente",)).groupBy("agente", *hm.KEY).agg({"importe": "sum"})
    plan = _plan(hm.zero_fill(cells.withColumnRenamed("sum(importe)", "importe"), ["agente"]))
    assert "Window" not in plan and "CartesianProduct" not in plan and "NestedLoop" not in plan
