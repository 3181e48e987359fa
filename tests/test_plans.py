"""Plan shape: filters and column pruning reach the scans, no Python and no
Cartesian products in the reports, and no unpartitioned window over facts."""

from __future__ import annotations

import pytest

from farebox.plans import reports, summaries, views
from farebox.plans.run_all import REPORTS
from farebox.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_reports_stay_in_the_jvm(spark, sf_small, name):
    plan = _plan(REPORTS[name](Tables(spark, sf_small)))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_date_range_reaches_the_ticket_scan(spark, sf_small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(reports.top_sellers_full_fare(Tables(spark, sf_small)))
    assert "GreaterThanOrEqual(purchase_date,2017-10-01)" in plan
    assert "LessThanOrEqual(purchase_date,2017-12-31)" in plan


def test_only_needed_columns_are_read(spark, sf_small):
    plan = _plan(reports.missed_by_purchase_hour(Tables(spark, sf_small)))
    assert "customer_name" not in plan and "final_price" not in plan


def test_windows_over_facts_are_partitioned(spark, sf_small):
    t = Tables(spark, sf_small)
    for df in (views.top_cities_by_age_group(t), summaries.route_monthly_revenue(t)):
        plan = _plan(df)
        assert "SinglePartition" not in plan or "TakeOrderedAndProject" in plan
