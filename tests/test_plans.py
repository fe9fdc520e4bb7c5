"""Plan checks: no Python UDFs, Cartesian products or nested-loop joins over data rows."""

import os

import pytest

from tests.queries import JOBS

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_slow_operators(spark, data_dir, name):
    df = JOBS[name](spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = [op for op in FORBIDDEN if op in plan]
    assert not found, f"{name}: {found}"


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_prune_columns_and_push_filters(spark, data_dir):
    from starmart.plans import reports
    from starmart.plans.warehouse import current_warehouse

    wh = current_warehouse(spark, os.path.join(data_dir, "sf0.001"))
    ages = _plan(reports.age_bands(wh))
    assert "ReadSchema: struct<age:int>" in ages
    assert "GreaterThan(age,0)" in ages
    sectors = _plan(reports.sector_applications(wh))
    assert "ReadSchema: struct<companyid:int>" in sectors
    assert "ReadSchema: struct<companyid:int,sector:string>" in sectors


def test_staging_reads_only_nested_fields_it_needs(spark, data_dir):
    from starmart.plans import model
    from starmart.sources.tables import read_source

    plan = _plan(model.stage_applications(read_source(spark, os.path.join(data_dir, "sf0.001"), "postings")))
    assert "adverts:struct<id:string>" in plan
    assert "title" not in plan.split("ReadSchema:")[1].split("\n")[0]
