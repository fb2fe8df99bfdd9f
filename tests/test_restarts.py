"""The nightly run after a stop, and nights that bring only some tables."""

import pytest
from pyspark.sql import functions as F

from shoplake.functions.parsing import is_six_digit_pincode
from shoplake.plans import incremental as inc
from shoplake.plans.silver import SilverSet
from shoplake.session import new_run_folder
from shoplake.sources.lake import Lake
from shoplake.sources.landing import Landing


class Stopped(Exception):
    pass


def test_second_fold_adds_only_the_new_batch(spark, sf0001):
    landing, lake = Landing(spark, sf0001), Lake(spark, new_run_folder(spark, "folds"))
    upto = lambda v: SilverSet(landing.table, lambda df: df.filter(F.col("_commit_version") <= v))
    inc.seed_regional(lake, landing.table, inc.SILVER_CUTOFF)
    totals = lambda df: {(r.State, r.City): r.n for r in df.groupBy("State", "City").agg(F.max("TotalOrders").alias("n")).collect()}
    first = totals(inc.fold_regional(lake, upto(4), inc.SILVER_CUTOFF))
    new = totals(inc.regional_delta(upto(5), inc.SILVER_CUTOFF, 4))
    both = totals(inc.fold_regional(lake, upto(5), inc.SILVER_CUTOFF))
    assert new and both == {city: first.get(city, 0) + new.get(city, 0) for city in {*first, *new}}


def test_pin_code_with_line_break_is_not_valid(spark):
    rows = spark.createDataFrame([("560001",), ("560001\n",)], "p string")
    assert [r[0] for r in rows.select(is_six_digit_pincode("p")).collect()] == [True, False]
