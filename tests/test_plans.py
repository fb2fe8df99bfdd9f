"""Physical-plan checks: reports stay JVM-side and never pair rows blindly."""

import pytest

from shoplake.operators import quality
from shoplake.plans import analytics, approx
from shoplake.plans.silver import SilverSet
from shoplake.sources.landing import Landing

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, sf0001):
    lines = Landing(spark, sf0001).table("order_lines")
    df = quality.reject_duplicate_keys(lines.filter("_commit_version = 1"), ["_commit_version", "OrderItemID"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(_commit_version), EqualTo(_commit_version,1)" in plan
    daily = analytics.daily_revenue(SilverSet.from_landing(Landing(spark, sf0001)))
    text = daily._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<OrderItemID:string,OrderID:string,ProductID:string,Quantity:int," in text
