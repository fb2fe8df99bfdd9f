"""Laws of the incremental jobs: merges equal rebuilds, reruns change nothing."""

import pytest
from pyspark.sql import functions as F

from shoplake.operators.changes import apply_changes, capture_changes
from shoplake.plans import incremental as inc
from shoplake.plans.silver import SilverSet
from shoplake.session import new_run_folder
from shoplake.sources.lake import Lake
from shoplake.sources.landing import Landing


def same(a, b):
    cols = sorted(set(a.columns) | set(b.columns))
    a = a.select(*[F.col(c) if c in a.columns else F.lit(None).alias(c) for c in cols])
    b = b.select(*[F.col(c) if c in b.columns else F.lit(None).alias(c) for c in cols])
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def upto(landing, version):
    return SilverSet.from_landing(landing, lambda df: df.filter(F.col("_commit_version") <= version))


@pytest.mark.parametrize("where", ["sf0001", "odd_dir"])
def test_upserts_equal_rebuilds(spark, request, where):
    src = request.getfixturevalue(where)
    landing = Landing(spark, src)
    assert same(inc.upsert_orders_job(spark, src), upto(landing, 1).orders())
    assert same(inc.upsert_order_items_job(spark, src), upto(landing, 1).order_items())
    evolved = inc.upsert_customers_evolve_job(spark, src)
    assert "LoyaltyTier" in evolved.columns
    assert same(evolved, upto(landing, 2).customers())


@pytest.mark.parametrize("where", ["sf0001", "odd_dir"])
def test_incremental_silver_equals_full_silver_and_reruns_change_nothing(spark, request, where):
    src = request.getfixturevalue(where)
    landing = Landing(spark, src)
    lake = Lake(spark, new_run_folder(spark, "law-silver"))
    inc.seed_silver(lake, landing.table)
    inc.apply_silver_changes(lake, landing.table, inc.BRONZE_CUTOFF).collect()
    full = SilverSet.from_landing(landing)
    for name in inc.INCREMENTAL_TABLES:
        assert same(lake.read("silver", name), full.table(name)), name
    inc.apply_silver_changes(lake, landing.table, inc.BRONZE_CUTOFF).collect()
    for name in inc.INCREMENTAL_TABLES:
        assert same(lake.read("silver", name), full.table(name)), name


def test_captured_changes_rebuild_the_later_state(spark, odd_dir):
    landing = Landing(spark, odd_dir)
    before, after = upto(landing, 1).customers(), upto(landing, 2).customers()
    rows = capture_changes(before, after, "CustomerID", 2, None)
    assert same(apply_changes(before, rows, "CustomerID"), after)


def test_history_ends_in_the_current_state(spark, odd_dir):
    landing = Landing(spark, odd_dir)
    history = inc.customer_history(landing.table("shop_customers"))
    current = history.filter("is_current").drop("valid_from", "valid_to", "is_current")
    assert same(current, SilverSet.from_landing(landing).customers())
    assert history.groupBy("CustomerID").agg(F.sum(F.col("is_current").cast("int")).alias("n")) \
        .filter("n <> 1").count() == 0


def test_new_orders_are_found_without_resolving_earlier_rows(spark, sf0001):
    silver = SilverSet.from_landing(Landing(spark, sf0001))
    raw = silver.raw("orders")
    early = raw.filter(F.col("_commit_timestamp") < F.to_timestamp(F.lit(inc.SILVER_CUTOFF))).select("OrderID")
    new = inc.first_inserted_since(silver, "orders", inc.SILVER_CUTOFF)
    want = silver.orders().join(early, "OrderID", "left_anti")
    assert sorted(map(str, new.collect())) == sorted(map(str, want.collect())) and new.count()
    whole = [line for line in new._jdf.queryExecution().executedPlan().toString().splitlines()
             if "FileScan" in line and "VendorID" in line]
    assert whole and all("GreaterThanOrEqual(_commit_time" in line for line in whole)
