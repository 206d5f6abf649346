"""Plan shape (no Python evaluation, no Cartesian products), table store, CSV loading
and the writing jobs."""

import os

import pytest

from ratebook import catalog
from ratebook.plans import billing_load, billing_sql, fx_sql, rate_checks
from ratebook.sources import TableStore, read_csv, validate_csv
from ratebook.sources.schemas import CURRENCY
from ratebook.sources.tables import Tables
from tests.sql_compare import assert_same_rows

PLANNED = ["fx_convert", "fx_update_avgs", "fx_audit_avgs", "fx_conversion_staleness",
           "fx_ingest", "fx_lookup", "fx_rates_build", "billing_label_purchases",
           "billing_active_revenue", "billing_relationship_scores", "billing_key_profile",
           "billing_stage_load", "billing_user_summary", "billing_revenue_by_month"]


def _physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_plans_stay_in_the_jvm(spark, sf0001, name):
    plan = _physical_plan(getattr(catalog, name)(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan, (name, node)


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = _physical_plan(catalog.billing_top_invoiced_users(spark, sf0001))
    assert "PushedFilters: [IsNotNull(duedate), StringContains(duedate,/2018)]" in plan
    assert "ReadSchema: struct<userid:bigint,duedate:string>" in plan


def test_store_publishes_whole_versions(spark, scratch_dir, sf0001):
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    assert store.current_path("t") is None
    df = Tables(spark, sf0001).currency_d
    first = store.publish(df, "t")
    # A version folder without its commit marker (a stopped write) is never read.
    os.makedirs(os.path.join(scratch_dir, "store", "t", "v=99999999999999999999"))
    assert store.current_path("t") == first
    second = store.publish(df.limit(3), "t")
    assert store.current_path("t") == second and store.read("t").count() == 3


def test_csv_round_trip_keeps_empty_text_apart_from_null(spark, scratch_dir):
    # The currency rows below are made up for the test.
    path = os.path.join(scratch_dir, "currency.csv")
    with open(path, "w") as f:
        f.write("currency_key,currency_code,currency_name,currency_symbol\n")
        f.write('26,EUR,Euro,""\n28,GBP,,\n')
    df = read_csv(spark, path, CURRENCY)
    assert validate_csv(df) == 2
    rows = {r.currency_key: r for r in df.collect()}
    assert rows[26].currency_symbol == "" and rows[28].currency_name is None


def test_strict_csv_load_fails_on_a_bad_row(spark, scratch_dir):
    # A deliberately malformed file, made up for the test.
    path = os.path.join(scratch_dir, "bad.csv")
    with open(path, "w") as f:
        f.write("currency_key,currency_code,currency_name,currency_symbol\n26,EUR,Euro,\nx,GBP,,\n")
    with pytest.raises(Exception):
        validate_csv(read_csv(spark, path, CURRENCY))


def test_rates_build_publishes_and_reruns_identically(spark, scratch_dir, sf0001):
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    t = Tables(spark, sf0001)
    rate_checks.run_rates_build(store, t.currency_d, t.currency_conversion_f)
    first = sorted(map(tuple, store.read("rates_final").collect()), key=str)
    rate_checks.run_rates_build(store, t.currency_d, t.currency_conversion_f)
    assert sorted(map(tuple, store.read("rates_final").collect()), key=str) == first
    assert_same_rows(store.read("rates_final"), sf0001, fx_sql.BUILT_RATES_SQL)
    assert store.read("rate_quarantine").count() == rate_checks.load_rates(
        t.currency_d, t.currency_conversion_f).rejected.count()


def test_billing_batch_run_writes_every_output(spark, scratch_dir, sf001):
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    t = Tables(spark, sf001)
    report = billing_load.run_batch(spark, store, t.stg_domain, t.stg_hosting, t.stg_invoice)
    assert_same_rows(report, sf001, billing_sql.BATCH_REVENUE_SQL)
    assert_same_rows(store.read("invoice"), sf001, billing_sql.STAGED_INVOICE_SQL)
    assert store.read("relationship_scores").count() == 28
    quarantine = store.read("billing_quarantine")
    assert {r.reason for r in quarantine.select("reason").distinct().collect()} <= {
        "not_null", "bad_date", "too_long", "duplicate_key"}
    assert quarantine.count() > 0


def test_quarantine_holds_exactly_the_rows_left_out(spark, odd):
    from pyspark.sql import functions as F
    t = Tables(spark, odd)
    quarantine = catalog.billing_quarantine(spark, odd)
    rejected_items = quarantine.where(F.col("table_name") == "invoice") \
        .select("row").distinct().count()
    kept = catalog.billing_stage_load(spark, odd).count()
    # Rejected invoice rows, counted as distinct row texts, plus kept rows cover the export
    # (repeated rejected rows share one text, so compare with distinct rejected texts).
    rejected_rows = t.stg_invoice.count() - kept
    assert rejected_items <= rejected_rows
    assert rejected_rows > 0 and rejected_items > 0
    reasons = {r.reason for r in quarantine.select("reason").distinct().collect()}
    assert reasons <= {"not_null", "bad_date", "too_long", "duplicate_key"}
    assert {"bad_date", "too_long", "duplicate_key"} <= reasons


@pytest.mark.parametrize("name", ["stg_invoice", "stg_domain", "currency_conversion_f",
                                  "rate_submissions"])
def test_csv_exports_import_exactly(spark, scratch_dir, odd, name):
    from ratebook.sources import import_csv, read_table
    original = read_table(spark, odd, name)
    csv_dir = os.path.join(scratch_dir, f"{name}_csv")
    (original.write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
     .csv(csv_dir))
    tables = os.path.join(scratch_dir, "tables")
    import_csv(spark, csv_dir, name, tables)
    back = read_table(spark, tables, name)
    assert original.exceptAll(back).count() == 0 and back.exceptAll(original).count() == 0


def test_command_line_lists_and_runs_jobs(spark, scratch_dir, sf0001, capsys):
    from ratebook.__main__ import jobs, main
    assert len(jobs()) == 71
    assert main(["list"]) == 0
    assert "fx_convert" in capsys.readouterr().out
    out = os.path.join(scratch_dir, "means")
    assert main(["run", "fx_period_means", "--tables", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == catalog.fx_period_means(spark, sf0001).count()
    store_root = os.path.join(scratch_dir, "store")
    assert main(["publish", "convert", "--tables", sf0001, "--store", store_root]) == 0
    assert TableStore(spark, store_root).read("conversions").count() == \
        catalog.fx_convert(spark, sf0001).count()


@pytest.mark.parametrize("name", ["billing_label_purchases", "billing_active_revenue",
                                  "billing_revenue_by_month", "billing_relationship_scores",
                                  "fx_ingest", "fx_update_avgs"])
def test_no_window_over_customer_or_key_groups(spark, sf0001, name):
    # Skewed groups are handled by partial aggregation and joins, never by a window.
    plan = _physical_plan(getattr(catalog, name)(spark, sf0001))
    assert "Window" not in plan, name


@pytest.mark.parametrize("name", ["fx_convert", "billing_label_purchases", "billing_stage_load",
                                  "fx_update_avgs", "billing_key_profile"])
def test_no_single_partition_exchange(spark, sf0001, name):
    plan = _physical_plan(getattr(catalog, name)(spark, sf0001))
    assert "SinglePartition" not in plan, name


def test_conversion_window_is_partitioned_by_pair(spark, sf0001):
    from ratebook.plans import fx
    t = Tables(spark, sf0001)
    answers = _physical_plan(fx.nearest_quotes(t.conversion_requests, t.currency_conversion_f))
    assert "Window [last(_quote" in answers
    assert "hashpartitioning(source_currency" in answers
    # The checked answers are broadcast, so the requests are joined where they are read.
    plan = _physical_plan(fx.convert(t.conversion_requests, t.currency_conversion_f))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_conversions_are_published(spark, scratch_dir, sf001):
    from ratebook.plans import fx_sql, rate_jobs
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    t = Tables(spark, sf001)
    rate_jobs.run_convert(store, t.conversion_requests, t.currency_conversion_f)
    assert_same_rows(store.read("conversions"), sf001, fx_sql.NEAREST_RATE_CONVERSION_SQL)


def test_refresh_job_publishes_refreshed_means(spark, scratch_dir, sf001):
    from ratebook.plans import fx_sql, rate_jobs
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    t = Tables(spark, sf001)
    for _ in range(2):  # the second run finds every submission's key stored
        refreshed = rate_jobs.run_refresh(store, t.rate_submissions, t.currency_d,
                                          t.currency_conversion_f)
        assert_same_rows(refreshed, sf001, fx_sql.REFRESHED_MEANS_SQL)


def _quarantine_counts_sql() -> str:
    from ratebook.plans.sql_text import day_first

    def checks(table, dates, limits, required, key):
        parts = [f"SELECT '{table}' AS t, '{c}' AS c, 'not_null' AS r FROM src WHERE {c} IS NULL"
                 for c in required]
        parts += [f"SELECT '{table}', '{c}', 'bad_date' FROM src WHERE {c} IS NOT NULL "
                  f"AND {day_first(c)} IS NULL" for c in dates]
        parts += [f"SELECT '{table}', '{c}', 'too_long' FROM src WHERE length(rtrim({c})) > {n}"
                  for c, n in limits.items()]
        if key:
            parts += [f"SELECT '{table}', 'id', 'duplicate_key' FROM src WHERE ({key}) IN "
                      f"(SELECT ({key}) FROM src GROUP BY {key} HAVING count(*) > 1)"]
        return parts

    def block(source, table, dates, limits, required, key):
        return "\nUNION ALL\n".join(f"({p.replace('src', f'({source})')})"
                                    for p in checks(table, dates, limits, required, key))

    return "SELECT t, c, r, count(*) FROM (" + "\nUNION ALL\n".join([
        block("SELECT DISTINCT * FROM stg_domain", "domain", ["registrationdate", "nextduedate"],
              {"type": 25, "domain": 250, "status": 20}, ["id", "userid"], "id"),
        block("SELECT DISTINCT * FROM stg_hosting", "hosting", ["regdate", "nextduedate"],
              {"domain": 250, "domainstatus": 50}, ["id", "userid"], "id, userid"),
        block("SELECT * FROM stg_invoice", "invoice", ["duedate"],
              {"type": 50, "description": 500, "invoice_label": 50}, ["userid"], None),
    ]) + ") GROUP BY ALL"


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_quarantine_matches_brute_force_counts(spark, tables):
    from tests.sql_compare import duck_rows
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    _, expected = duck_rows(folder, _quarantine_counts_sql())
    got = catalog.billing_quarantine(spark, folder).groupBy(
        "table_name", "column_name", "reason").count().collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_rates_load_publishes_table_and_quarantines(spark, scratch_dir, odd):
    from ratebook.plans import fx_sql
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    t = Tables(spark, odd)
    rate_checks.run_rates_load(store, t.currency_d, t.currency_conversion_f)
    checked = f"SELECT * FROM ({fx_sql.CHECKED_FEED_SQL})"
    assert_same_rows(store.read("currency_conversion_f"), odd,
                     checked.replace("SELECT *", "SELECT * EXCLUDE (reason)") + " WHERE reason IS NULL")
    assert_same_rows(store.read("rate_quarantine"), odd, checked + " WHERE reason IS NOT NULL")
    assert_same_rows(store.read("currency_quarantine"), odd, fx_sql.CURRENCY_VIOLATIONS_SQL)
    # A rerun replaces the outputs with an identical new version.
    first = store.current_path("currency_conversion_f")
    rate_checks.run_rates_load(store, t.currency_d, t.currency_conversion_f)
    assert store.current_path("currency_conversion_f") != first
    assert store.read("currency_conversion_f").count() == spark.read.parquet(first).count()


def test_stage_load_publishes_typed_tables_and_reruns(spark, scratch_dir, odd):
    from ratebook.plans import billing_sql
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    t = Tables(spark, odd)
    first = billing_load.run_stage_load(store, t.stg_domain, t.stg_hosting, t.stg_invoice)
    assert_same_rows(store.read("invoice"), odd, billing_sql.STAGED_INVOICE_SQL)
    domain = store.read("domain")
    assert dict(domain.dtypes)["registrationdate"] == "date"
    assert domain.count() == domain.select("id").distinct().count()
    hosting = store.read("hosting")
    assert hosting.count() == hosting.select("id", "userid").distinct().count()
    second = billing_load.run_stage_load(store, t.stg_domain, t.stg_hosting, t.stg_invoice)
    for name in first:
        assert second[name] != first[name]
        assert sorted(map(tuple, spark.read.parquet(first[name]).collect()), key=str) == \
            sorted(map(tuple, store.read(name).collect()), key=str)
