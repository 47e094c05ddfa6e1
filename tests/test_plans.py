"""Physical plans: built-in expressions only, no Cartesian products, filters
and column pruning at the Parquet scan."""

import pytest

from tidelog.plans import city, consumers, keyed_store, latency, weblogs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pairwise_fold_uses_python_only_for_long_keys(spark, sf001):
    plan = _plan(weblogs.url_latency_pairwise(spark, sf001))
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan


def test_cell_column_filters_reach_the_scan(spark, sf001):
    plan = _plan(keyed_store.user_city_dimension(spark, sf001))
    assert "EqualTo(family,info)" in plan and "EqualTo(qualifier,city)" in plan


def test_percentile_nulls_are_not_filtered_before_the_aggregate(spark, sf001):
    """The scan-side filter holds only the topic test, not a copy of the
    envelope and line parsing."""
    plan = latency.topic_url_latency_percentiles(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and all("from_json" not in line for line in filters)


def test_lag_history_scans_the_log_a_fixed_number_of_times(spark, sf001):
    plan = _plan(consumers.consumer_lag_history(spark, sf001))
    assert plan.count("topic_log.parquet") <= 4
