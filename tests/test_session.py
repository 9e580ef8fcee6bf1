import pytest

from tablero.plans import heatmap, sales
from tablero.session import run_dir, shared_root


def test_output_folder_is_a_full_uri_and_stays_the_same(spark):
    assert shared_root(spark) == shared_root(spark)
    assert run_dir(spark, "job").startswith(f"{shared_root(spark)}/runs/job/")
    assert shared_root(spark).startswith("file:/")


def test_a_missing_maintained_table_is_an_error(spark, data_dir, scratch):
    with pytest.raises(ValueError, match="no current sales table"):
        sales.current(spark, f"{data_dir}/sf0.001", f"{scratch}/none")


def test_grid_is_never_gathered_in_one_task(spark, data_dir):
    """One window over all lines would put them in one task; only ranking a few kept lines may."""
    grid = heatmap.period_line_matrix(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in grid.splitlines() if "- Window [" in line]
    assert all(", [venta_id#" in line for line in windows)
    top = heatmap.top_lines(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert top.index("row_number()") < top.index("TakeOrderedAndProject(limit=10")
