"""Plan checks: no job forms a cartesian product, and Python runs only where built-in functions cannot do the work."""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import functions as F

from retailscope.operators import sales
from retailscope.plans import experiment_jobs, funnel_jobs, marketplace_jobs, sales_jobs
from retailscope.sources.tables import read_sales_inputs

MODULES = (sales_jobs, marketplace_jobs, funnel_jobs, experiment_jobs)
PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
# Jobs outside the experiments that need Python: a walk through price changes in time order, and linear equations over pages.
PYTHON_JOBS = ("cheapest_seller_time", "journey_step_effect")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _jobs():
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            required = [p for p in inspect.signature(fn).parameters.values() if p.default is p.empty and p.kind is not p.VAR_KEYWORD]
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "source_dir"] and len(required) == 2 and not name.startswith("_"):
                yield module, name, fn


@pytest.mark.parametrize("module,name,job", list(_jobs()), ids=lambda v: getattr(v, "__name__", str(v)))
def test_plan_shape(spark, small_dir, capsys, module, name, job):
    df = job(spark, small_dir)
    capsys.readouterr()
    df.explain(mode="formatted")
    plan = capsys.readouterr().out
    for node in PAIR_NODES:
        assert node not in plan, f"{name} plans a {node}"
    if module is not experiment_jobs and name not in PYTHON_JOBS:
        for node in PYTHON_NODES:
            assert node not in plan, f"{name} evaluates Python ({node})"


def test_partition_pruning_and_pushdown(spark, small_dir, capsys):
    sales_jobs.monthly_growth(spark, small_dir).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(year" in plan and "(year" in plan
    assert "EqualTo(category,Pet Shop)" in plan
    assert "ReadSchema: struct<category:string,net_sales:decimal(38,2),year_month:date>" in plan


@pytest.mark.parametrize("name", ["period_price_index", "period_stock_share", "price_position", "merchant_price_gaps_all"])
def test_offer_reports_combine_before_each_shuffle(spark, small_dir, capsys, name):
    """Every exchange in a cell report moves partial aggregates, never raw submissions."""
    getattr(marketplace_jobs, name)(spark, small_dir).explain(mode="formatted")
    tree = capsys.readouterr().out.split("\n\n")[0].splitlines()
    exchanges = [i for i, line in enumerate(tree) if "Exchange" in line and "BroadcastExchange" not in line]
    assert exchanges
    for i in exchanges:
        # Below each exchange, past projections and filters, sits an aggregate, never the scan.
        below = next(line for line in tree[i + 1:] if "Project" not in line and "Filter" not in line)
        assert "HashAggregate" in below, (name, tree[i], below)


def test_sales_fact_combines_copies_before_each_shuffle(spark, small_dir, capsys):
    """Repeated lines and customer rows are deduplicated map-side before any exchange."""
    from retailscope.operators.sales import repair_regions, sales_fact
    from retailscope.sources.tables import read_sales_inputs

    inputs = read_sales_inputs(spark, small_dir)
    sales_fact(
        inputs["order_lines"], repair_regions(inputs["order_customers"]), inputs["brands"],
        inputs["merchants"], inputs["item_categories"],
    ).explain(mode="formatted")
    tree = capsys.readouterr().out.split("\n\n")[0].splitlines()
    exchanges = [i for i, line in enumerate(tree) if "Exchange" in line and "BroadcastExchange" not in line]
    assert exchanges
    for i in exchanges:
        below = next(line for line in tree[i + 1:] if "Project" not in line and "Filter" not in line)
        assert "HashAggregate" in below, (tree[i], below)


@pytest.mark.parametrize("name", ["top_skus_by_pieces", "top_brands_per_region", "top_region_per_item_category"])
def test_top_n_per_group_is_cut_before_the_shuffle(spark, small_dir, capsys, name):
    """A partial group limit keeps only each task's top rows per group before they are shuffled."""
    getattr(sales_jobs, name)(spark, small_dir).explain()
    plan = capsys.readouterr().out.splitlines()
    partial = [i for i, line in enumerate(plan) if "WindowGroupLimit" in line and "Partial" in line]
    final = [i for i, line in enumerate(plan) if "WindowGroupLimit" in line and "Final" in line]
    assert partial and final and final[0] < partial[0]
    assert any("Exchange hashpartitioning" in line for line in plan[final[0]:partial[0]])


@pytest.mark.parametrize("module,name", [(sales_jobs, "cohort_retention"), (funnel_jobs, "funnel_step_conversion")])
def test_first_shuffle_moves_partial_aggregates(spark, small_dir, capsys, module, name):
    """The exchange nearest the scan carries per-task partial aggregates (sets, counts), not raw rows."""
    getattr(module, name)(spark, small_dir).explain(mode="formatted")
    tree = capsys.readouterr().out.split("\n\n")[0].splitlines()
    exchanges = [i for i, line in enumerate(tree) if "Exchange" in line and "BroadcastExchange" not in line]
    deepest = exchanges[-1]
    below = next(line for line in tree[deepest + 1:] if "Project" not in line and "Filter" not in line)
    assert "HashAggregate" in below, (name, below)


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_sales_fact_sorts_no_lines(spark, small_dir, capsys, monkeypatch):
    monkeypatch.setattr(sales, "broadcast_if_small", lambda df, *limit: df if limit else F.broadcast(df))  # lookup tables stay small
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for large tables
    try:
        plan = _plan(sales.sales_fact(**read_sales_inputs(spark, small_dir)), capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_sales_fact_sorts_no_lines_for_many_brands(spark, small_dir, capsys, monkeypatch):
    monkeypatch.setattr(sales, "broadcast_if_small", lambda df, *limit: df if limit or "sku" in df.columns else F.broadcast(df))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for large tables
    try:
        plan = _plan(sales.sales_fact(**read_sales_inputs(spark, small_dir)), capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("ShuffledHashJoin") == 2 and "Sort" not in plan


def test_forecast_groups_the_orders_by_customer_once(spark, small_dir, capsys):
    """Both forecasts read the stored last orders, so neither shuffles customers again."""
    plan = _plan(sales_jobs.repurchase_forecast(spark, small_dir), capsys)
    assert "hashpartitioning(class" in plan and "hashpartitioning(customer_id" not in plan


def test_price_reactions_order_the_changes_once(spark, small_dir, capsys):
    plan = _plan(marketplace_jobs.price_reactions(spark, small_dir), capsys)
    by_day = [line for line in plan.splitlines() if " Sort [" in line and "sku" in line and "day" in line and "offered_at" in line and "merchant_name" not in line]
    assert len(by_day) == 1
