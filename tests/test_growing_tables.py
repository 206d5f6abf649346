"""Tables that grow by parts: stored files stay, and runs that stopped are finished."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ratebook import catalog
from ratebook.plans import fx_sql, rate_checks, rate_jobs
from ratebook.plans.rate_jobs import RateDeliveries
from ratebook.sources import PartedTable, TableStore, Tables, import_files, read_table
from ratebook.streaming import RateIngestStream
from tests.sql_compare import assert_same_rows


def files_of(root):
    return {path: path.stat().st_mtime_ns for path in Path(root).rglob("*.parquet")}


class Stopped(Exception):
    """Stands for a job that is ended from outside."""


def stop_at(monkeypatch, table, nth=1):
    """End the job when it publishes to ``table`` for the ``nth`` time, after the data is there
    but before it is committed."""
    publish, left = TableStore.publish, [nth]

    def stopping(self, df, name, partition_by=None):
        if name.startswith(table):
            left[0] -= 1
            if not left[0]:
                df.write.parquet(f"{self.root}/{name}/v=1")
                raise Stopped
        return publish(self, df, name, partition_by)

    monkeypatch.setattr(TableStore, "publish", stopping)


def test_replaced_groups_and_partitions(spark, scratch_dir):
    table = PartedTable(TableStore(spark, scratch_dir), "t", "year", ["pair", "year"])
    schema = "pair string, year int, value int"
    table.write(0, spark.createDataFrame([("a", 1, 1), ("a", 2, 2), ("b", 1, 3)], schema))
    before = files_of(scratch_dir)
    changed = spark.createDataFrame([("a", 1, 10), ("a", 1, 11)], schema)
    table.write(1, changed, changed.select("pair", "year").distinct())
    table.write(1, changed.limit(0), changed.select("pair", "year").distinct())

    def rows(**options):
        return sorted(tuple(row) for row in table.read(**options).select(
            "pair", "year", "value").collect())

    assert rows() == [("a", 1, 10), ("a", 1, 11), ("a", 2, 2), ("b", 1, 3)]
    assert rows(before=1) == [("a", 1, 1), ("a", 2, 2), ("b", 1, 3)]
    assert rows(partitions=[2]) == [("a", 2, 2)]
    assert before.items() <= files_of(scratch_dir).items()


@pytest.mark.parametrize("stop", [None, rate_jobs.DELIVERY_QUARANTINE, rate_jobs.DELIVERED_RATES,
                                  rate_jobs.DELIVERIES])
def test_deliveries_are_appended_once(spark, odd, scratch_dir, monkeypatch, stop):
    """Two deliveries, the first sent twice; a stop before any of the commits changes nothing."""
    t, store = Tables(spark, odd), TableStore(spark, scratch_dir)
    feed = t.currency_conversion_f.checkpoint()
    sent = [feed.where(F.year("conversion_date") == year) for year in (2015, 2015, 2016)]

    def deliver():
        deliveries = RateDeliveries(store, t.currency_d)
        for batch, delivery in enumerate(sent):
            deliveries.append(delivery, batch, {"number": batch})
        return deliveries

    if stop:
        with monkeypatch.context() as patched, pytest.raises(Stopped):
            stop_at(patched, stop)
            deliver()
    deliver()
    stored = files_of(scratch_dir)
    deliveries = deliver()
    assert files_of(scratch_dir) == stored
    both = feed.where(F.year("conversion_date").isin(2015, 2016))
    loaded = rate_checks.load_rates(t.currency_d, both)
    rates = deliveries.rates.read().select(*loaded.accepted.columns)
    assert sorted(map(str, rates.collect())) == sorted(map(str, loaded.accepted.collect()))
    quarantine = deliveries.quarantine.read().select(*loaded.rejected.columns)
    assert sorted(map(str, quarantine.collect())) == sorted(map(str, loaded.rejected.collect()))
    first, again, second = deliveries.report().orderBy("number").collect()
    assert again["appended"] == 0 and again["already_stored"] == first["appended"] > 0
    assert again["rejected"] == first["rejected"] > 0
    assert second["stored_rows"] == first["appended"] + second["appended"]


def test_ingest_logs_once_and_finishes(spark, odd, scratch_dir, monkeypatch):
    """A stop between log and rates loses nothing; a rerun adds nothing and keeps the files."""
    t, store = Tables(spark, odd), TableStore(spark, scratch_dir)
    arguments = store, t.rate_submissions, t.currency_d, t.currency_conversion_f
    with monkeypatch.context() as patched, pytest.raises(Stopped):
        stop_at(patched, rate_jobs.SUBMITTED_RATES)
        rate_jobs.run_ingest(*arguments)
    assert_same_rows(rate_jobs.run_ingest(*arguments), odd, fx_sql.INGEST_LOG_SQL)
    stored = files_of(scratch_dir)
    assert_same_rows(rate_jobs.run_ingest(*arguments), odd, fx_sql.INGEST_LOG_SQL)
    assert files_of(scratch_dir) == stored
    accepted = PartedTable(store, rate_jobs.STATUS_LOG).read().where("status = 'accepted'").count()
    assert rate_jobs.current_rates(store, t.currency_conversion_f).count() == \
        t.currency_conversion_f.count() + accepted


@pytest.mark.parametrize("stop", [rate_jobs.STATUS_LOG, rate_jobs.SUBMITTED_RATES,
                                  f"{rate_jobs.AVERAGED_RATES}/groups",
                                  f"{rate_jobs.AVERAGED_RATES}/rows"])
def test_refresh_stream_after_a_stop(spark, odd, scratch_dir, monkeypatch, stop):
    """Two micro-batches; the second stops before one of its commits and is replayed."""
    t = Tables(spark, odd)
    submissions = t.rate_submissions
    middle = submissions.approxQuantile("submission_id", [0.5], 0)[0]
    batches = [submissions.where(F.col("submission_id") <= middle),
               submissions.where(F.col("submission_id") > middle)]

    def job():
        made = RateIngestStream(spark, scratch_dir, t.currency_d, t.currency_conversion_f,
                                refresh_means=True)
        made.prepare()
        return made

    job().process(batches[0], 0)
    before = files_of(scratch_dir)
    with monkeypatch.context() as patched, pytest.raises(Stopped):
        stop_at(patched, stop)
        job().process(batches[1], 1)
    restarted = job()
    restarted.process(batches[1], 1)
    assert_same_rows(restarted.status_log(), odd, fx_sql.INGEST_LOG_SQL)
    assert_same_rows(restarted.rate_table(), odd, fx_sql.REFRESHED_MEANS_SQL)
    assert before.items() <= files_of(scratch_dir).items()


def test_micro_batches_read_only_their_years(spark, odd, scratch_dir):
    t = Tables(spark, odd)
    job = RateIngestStream(spark, scratch_dir, t.currency_d, t.currency_conversion_f)
    job.prepare()
    plan = job.existing([2015, 2016], 0)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "rate_year" in plan.split("PartitionFilters: [")[1][:80]


def test_changed_groups(spark, odd):
    """Pairs and years with accepted submissions, and the rows that the refresh rewrites."""
    assert_same_rows(catalog.fx_refresh_changed_groups(spark, odd), odd, fx_sql.CHANGED_GROUPS_SQL)


def test_import_of_files(spark, odd, scratch_dir):
    """Line breaks, blanks and quotes survive; a malformed file leaves its table as it was."""
    store = TableStore(spark, os.path.join(scratch_dir, "store"))

    def file(name, *lines):
        path = os.path.join(scratch_dir, name)
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write("\n".join(["any,names,at,all", *lines]) + "\n")
        return path

    good = file("good.csv", '1,EUR,"two\nlines, ""quoted"" ",""', '2,,"\r\n é",', "3, x ,y,z")
    assert import_files(store, {"currency_d": good}) == {}
    expected = [(1, "EUR", 'two\nlines, "quoted" ', ""), (2, None, "\r\n é", None),
                (3, " x ", "y", "z")]
    bad = [["1,a,b"], ["1,a,b,c,d"], ["1,a,b,c", "x,a,b,c"], ["9999999999,a,b,c"]]
    for number, lines in enumerate(bad):
        refused = import_files(store, {"currency_d": file(f"bad{number}.csv", *lines),
                                       "no_such_table": good})
        assert refused.keys() == {"currency_d", "no_such_table"}
        assert sorted(map(tuple, store.read("currency_d").collect())) == expected


def test_import_from_the_command_line(spark, odd, scratch_dir, capsys):
    from ratebook.__main__ import main
    source = read_table(spark, odd, "stg_invoice")
    csv, store = os.path.join(scratch_dir, "csv"), os.path.join(scratch_dir, "store")
    source.write.csv(csv, header=True, escape='"', ignoreLeadingWhiteSpace=False,
                     ignoreTrailingWhiteSpace=False)
    assert main(["import", "--store", store, f"stg_invoice={csv}"]) == 0
    back = TableStore(spark, store).read("stg_invoice")
    assert source.exceptAll(back).isEmpty() and back.exceptAll(source).isEmpty()
    assert main(["import", "--store", store, f"stg_domain={csv}"]) == 1
    assert "stg_domain: not imported" in capsys.readouterr().err


def test_parameters_from_the_command_line(spark, odd, scratch_dir):
    import datetime as dt

    from ratebook.__main__ import main
    out = os.path.join(scratch_dir, "out")
    assert main(["run", "billing_top_invoiced_users", "--tables", odd, "--out", out,
                 "--set", "month=2017-03-01"]) == 0
    expected = catalog.billing_top_invoiced_users(spark, odd, dt.date(2017, 3, 1)).collect()
    assert sorted(spark.read.parquet(out).collect()) == sorted(expected) != []
    with pytest.raises(SystemExit):
        main(["run", "billing_top_invoiced_users", "--tables", odd, "--out", out, "--set", "x=1"])


def test_changed_rates(spark, odd, scratch_dir):
    """New, corrected and deleted rates give the means of a full computation, and only once."""
    from ratebook.plans import fx
    from ratebook.sources.schemas import RATE_KEY, RATE_TABLE_COLUMNS
    t, store = Tables(spark, odd), TableStore(spark, scratch_dir)
    loaded = rate_checks.load_rates(t.currency_d, t.currency_conversion_f).accepted.checkpoint()
    table = rate_jobs.averaged_rates(store)
    table.write(0, rate_jobs.with_year(fx.update_averages(loaded)))
    before = files_of(scratch_dir)
    pair = loaded.groupBy("source_currency_key", "destination_currency_key").count().orderBy(
        F.desc("count")).first()
    old = loaded.where((F.col("source_currency_key") == pair[0])
                       & (F.col("destination_currency_key") == pair[1])).orderBy(
        "conversion_date").limit(4).collect()
    rows = [(1, False, old[0], "2.5"), (2, True, old[0], None), (3, True, old[1], None),
            (4, False, old[1], "3.5"), (5, False, old[2], "4.5")]
    changes = spark.createDataFrame(
        [(i, deleted, *row[:3], rate, "made for the test") for i, deleted, row, rate in rows],
        "change_id long, deleted boolean, conversion_date date, source_currency_key int, "
        "destination_currency_key int, rate string, exchgrates_source string").select(
        "*", F.col("rate").cast("decimal(27,18)").alias("source_destination_exchrate"),
        F.lit(None).cast("decimal(27,18)").alias("destination_source_exchrate")).drop("rate")
    rate_jobs.apply_changes(table, changes)
    changed = files_of(scratch_dir)
    rate_jobs.apply_changes(table, changes)
    missing = changes.where("deleted").withColumn("conversion_date", F.lit("1999-01-01").cast("date"))
    rate_jobs.apply_changes(table, missing)
    assert files_of(scratch_dir) == changed and before.items() < changed.items()

    kept = loaded.join(changes.select(*RATE_KEY), RATE_KEY, "left_anti")
    expected = fx.update_averages(kept.select(*RATE_TABLE_COLUMNS).unionByName(
        changes.where("change_id > 3").drop("change_id", "deleted"), allowMissingColumns=True))
    got = table.read().select(*RATE_TABLE_COLUMNS)
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))


def test_export_history(spark, scratch_dir, monkeypatch):
    """Rows that change, go and return; every export can be restored, also after a stop."""
    import datetime as dt

    from ratebook.sources import ExportHistory
    exports = {dt.date(2020, 1, 1): [(1, "a"), (2, None), (3, "c")],
               dt.date(2020, 2, 1): [(1, "b"), (2, None)],
               dt.date(2020, 3, 1): [(1, "b"), (2, None), (3, "c")],
               dt.date(2020, 4, 1): []}
    store = TableStore(spark, scratch_dir)
    assert ExportHistory(store, "h", "id").read() is None

    def load():
        history = ExportHistory(store, "h", "id")
        for day, rows in exports.items():
            history.load(spark.createDataFrame(rows, "id long, name string"), day)
        return history

    with monkeypatch.context() as patched, pytest.raises(Stopped):
        stop_at(patched, "h", 3)
        load()
    versions = load().read().collect()
    stored = files_of(scratch_dir)
    assert load().read().count() == len(versions) == 5 and files_of(scratch_dir) == stored
    for day, rows in exports.items():
        assert sorted((row["id"], row["name"]) for row in versions if row["valid_from"] <= day and (
            row["valid_to"] is None or row["valid_to"] > day)) == rows
    with pytest.raises(ValueError):
        ExportHistory(store, "h", "id").load(spark.range(1), dt.date(2019, 1, 1))
