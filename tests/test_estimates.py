"""Sketch-based distinct counts stay within 5% of the exact count on every row."""

import pytest
from pyspark.sql import functions as F

from tidelog.plans import city


def _worst_error(estimate, exact, keys, est_col, exact_col):
    est = estimate.select(*[F.col(k).alias(f"e_{k}") for k in keys], est_col)
    cond = [F.col(f"e_{k}").eqNullSafe(exact[k]) for k in keys]
    joined = est.join(exact, cond, "full")
    missing = joined.where(F.col(est_col).isNull() | F.col(exact_col).isNull()).count()
    worst = joined.select(F.max(F.abs(F.col(est_col) - F.col(exact_col)) / F.col(exact_col))).first()[0]
    return missing, worst or 0.0


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_approx_city_users(spark, request, tables):
    folder = request.getfixturevalue(tables)
    exact = city.city_activity_distinct_users(spark, folder)
    log, _ = city._inputs(spark, folder)
    starts = city.actions_per_user(log).select("bucket", "bucket_start").distinct()
    exact = exact.join(starts, "bucket").select("bucket_start", "city", "users").withColumnRenamed("users", "exact")
    missing, worst = _worst_error(city.approx_city_users(spark, folder), exact,
                                  ["bucket_start", "city"], "users", "exact")
    assert missing == 0 and worst <= 0.05
