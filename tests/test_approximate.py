"""Approximate jobs stay within their stated error against exact counts."""

import os

import pytest
from pyspark.sql import functions as F

from ratebook import catalog
from ratebook.plans import billing
from ratebook.sources.tables import Tables
from tests.sql_compare import duck_rows


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_key_profile_distinct_counts_within_five_percent(spark, folder):
    exact = {(r.table_name, r.column_name): r for r in catalog.billing_key_profile(spark, folder).collect()}
    approx = catalog.billing_key_profile_approx(spark, folder).collect()
    assert len(approx) == 22
    for r in approx:
        e = exact[(r.table_name, r.column_name)]
        assert (r.row_count, r.non_null_count) == (e.row_count, e.non_null_count)
        assert abs(r.distinct_count - e.distinct_count) <= 0.05 * e.distinct_count
        assert (r.distinct_count == 0) == (e.distinct_count == 0)


def test_frequent_users_bounds(spark, folder):
    _, rows = duck_rows(folder, "SELECT userid, count(*) FROM stg_invoice GROUP BY userid")
    exact = dict(rows)
    n = sum(exact.values())
    got = {r.userid: r.item_count for r in catalog.billing_frequent_users_approx(spark, folder).collect()}
    for user, count in exact.items():
        if count >= 0.005 * n:
            assert user in got
        if count < 0.004 * n:
            assert user not in got
    for user, est in got.items():
        assert exact[user] - 0.001 * n <= est <= exact[user]


def test_frequent_values_with_tiny_summaries_still_bounded(spark, folder):
    invoice = Tables(spark, folder).stg_invoice.repartition(7)
    n = invoice.count()
    exact = {r.userid: r["count"] for r in invoice.groupBy("userid").count().collect()}
    from ratebook.operators.heavy_hitters import frequent_values
    k = 50
    for r in frequent_values(invoice, "userid", k).collect():
        assert exact[r.userid] - n / (k + 1) <= r.estimate <= exact[r.userid]


def test_monthly_users_within_five_percent(spark, folder):
    exact = {r.month: r for r in billing.typed_invoice(Tables(spark, folder).stg_invoice)
             .where(F.col("duedate").isNotNull())
             .groupBy(F.trunc("duedate", "month").alias("month"))
             .agg(F.count_distinct("userid").alias("users"), F.count(F.lit(1)).alias("items"))
             .collect()}
    approx = catalog.billing_monthly_users_approx(spark, folder).collect()
    assert {r.month for r in approx} == set(exact)
    for r in approx:
        assert r.items == exact[r.month].items
        assert abs(r.users - exact[r.month].users) <= 0.05 * exact[r.month].users


def test_relationship_estimates_within_bound(spark, folder):
    exact = {r.candidate: r for r in catalog.billing_relationship_scores(spark, folder).collect()}
    left_rows = dict(duck_rows(folder, "SELECT 'i', count(*) FROM stg_invoice UNION ALL "
                                       "SELECT 'h', count(*) FROM stg_hosting")[1])
    for r in catalog.billing_relationship_scores_approx(spark, folder).collect():
        e = exact[r.candidate].matching_count
        left = left_rows["i" if r.candidate <= 22 else "h"]
        assert abs(r.matching_count - e) <= 0.05 * e + 0.001 * left
