"""Reports and profiles against their plain-SQL statements, on generated and odd data."""

import pytest

from shoplake.plans import incremental, reference_sql
from tests.helpers import assert_same_rows


def test_regional_delta_matches_sql(spark, sf001):
    assert_same_rows(incremental.regional_delta_job(spark, sf001), reference_sql.statement("regional_delta"), sf001)
