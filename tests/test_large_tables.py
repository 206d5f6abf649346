"""Plans whose tasks stay small on large tables, with the same results as the plain way."""

from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from ratebook import catalog
from ratebook.functions.decimals import share
from ratebook.operators.join_size import Candidate, join_sizes, join_sizes_by_probe, key_counts
from ratebook.operators.joins import all_pairs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pairs_of_one_key_are_made_by_many_tasks(spark):
    left = spark.range(300).select(F.when(F.col("id") < 290, 1).otherwise(F.col("id")).alias("k"),
                                   F.col("id").alias("a"))
    right = spark.range(200).select(F.when(F.col("id") < 190, 1).otherwise(F.col("id") + 95).alias("k"),
                                    F.col("id").alias("b"))
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        pairs = all_pairs(left, right, "k", cell_rows=20).withColumn("task", F.spark_partition_id())
        rows = pairs.collect()
    finally:
        spark.conf.set(coalesce, before)
    expected = sorted((r.k, r.a, r.b) for r in left.join(right, "k").collect())
    assert sorted((r.k, r.a, r.b) for r in rows) == expected
    per_task = [sum(r.task == t and r.k == 1 for r in rows) for t in {r.task for r in rows}]
    assert max(per_task) < 290 * 190 / 2


@pytest.mark.parametrize("name", ["billing_domain_invoices", "billing_domain_hosting"])
def test_busy_customers_are_dealt_out(spark, sf0001, name):
    assert "_rows_at" in _plan(getattr(catalog, name)(spark, sf0001))


@pytest.mark.parametrize("plan", [join_sizes, join_sizes_by_probe])
def test_join_sizes_read_each_key_in_tasks_of_its_own(spark, plan):
    rows = spark.createDataFrame([(1, 1), (1, 2), (None, 1)], "a long, b long")
    sizes = plan(spark, {"l": rows, "r": rows}, [
        Candidate(1, "l", ("a",), "r", ("a",)), Candidate(2, "l", ("b",), "r", ("a",)),
        Candidate(3, "l", ("a", "b"), "r", ("a", "b"))])
    assert [(r.candidate, r.matching_count) for r in sizes.collect()] == [(1, 4), (2, 4), (3, 2)]
    # The only rows made from others are the final sizes.
    assert _plan(sizes).split("Initial Plan")[-1].count("Generate") == 1


def test_keys_are_dealt_to_as_many_tasks_as_they_need(spark):
    # Key 7 has most rows on the left; 3,000 other keys have one each.
    left = spark.range(5000).select(F.when(F.col("id") < 2000, 7).otherwise(F.col("id")).alias("a"),
                                    F.when(F.col("id") % 9 > 0, 7).alias("b"))
    right = spark.range(4000).select(F.col("id").alias("x"), F.lit(7).alias("y"))
    counts = key_counts({"l": left, "r": right}, {
        ("l", ("a",)), ("l", ("a", "b")), ("r", ("x",)), ("r", ("x", "y"))}, rows_per_task=500)
    rows = counts.withColumn("task", F.spark_partition_id()).collect()
    found = {(r.k1, r.k2): (r.l_a, r.l_a_b, r.r_x, r.r_x_y) for r in rows}
    assert len(found) == len(rows)
    assert found[7, None] == (2000, 0, 1, 0) and found[7, 7] == (0, 1777, 0, 1)
    assert found[3000, None] == (1, 0, 1, 0) and found[3000, 7] == (0, 1, 0, 1)
    assert [sum(column) for column in zip(*found.values())] == [5000, 4444, 4000, 4000]
    tasks = [r.task for r in rows]
    assert max(map(tasks.count, set(tasks))) < 2 * 500


def test_key_profile_reads_each_column_in_tasks_of_its_own(spark, sf0001):
    assert "Generate" not in _plan(catalog.billing_key_profile(spark, sf0001))


def test_invoice_totals_do_not_multiply_items(spark, sf0001):
    assert "Expand" not in _plan(catalog.billing_invoice_totals(spark, sf0001))


def test_audited_conversion_needs_no_join(spark, sf0001):
    assert "Join" not in _plan(catalog.fx_audit_conversion(spark, sf0001))


@pytest.mark.parametrize("name", ["billing_label_purchases", "billing_customer_history"])
def test_first_items_are_sought_in_dealt_rows_not_in_whole_splits(spark, sf0001, name):
    below_partial_minimum = _plan(getattr(catalog, name)(spark, sf0001)).split("partial_min")[-1]
    assert "Exchange" in below_partial_minimum.split("FileScan")[0]


def test_shares_are_exact_for_usual_and_huge_amounts(spark):
    amounts = [Decimal(x) for x in ("0.01", "-0.05", "10.99", "999999999.99", "-1000000000.00",
                                    "9999999999999999.99")]
    cases = [(a, p, w) for a in amounts for p, w in ((0, 3), (1, 2), (2, 3), (365, 366), (9, 9))]
    df = spark.createDataFrame(cases, "a decimal(18,2), p int, w int")
    result = df.select("*", share(F.col("a"), F.col("p"), F.col("w")).alias("s"))
    assert "div" in _plan(result)
    for r in result.collect():
        assert r.s == (r.a * r.p / r.w).quantize(Decimal("0.01"), ROUND_HALF_UP), r
