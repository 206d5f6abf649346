"""Streaming jobs: several micro-batches, a stop and restart, and replayed batches
give exactly the batch result."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from ratebook.plans import billing_sql, fx_sql
from ratebook.sources.tables import Tables, read_table
from ratebook.streaming import (ConvertStream, LabelStream, LookupStream, RateIngestStream,
                                stream_table)
from tests.sql_compare import assert_same_rows


def _split_table(src_dir, name, dest_dir, parts, order_col):
    """Copy table ``name`` into ``dest_dir`` as ``parts`` files ordered by ``order_col``."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet")).sort_by(order_col)
    folder = os.path.join(dest_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    files = []
    for i in range(parts):
        files.append((os.path.join(folder, f"part-{i:03d}.parquet"),
                      table.slice(i * step, step)))
    return files


def _stage(sf_dir, scratch, names):
    """A tables folder with single-file copies of ``names`` for the static side."""
    for n in names:
        shutil.copy(os.path.join(sf_dir, f"{n}.parquet"), os.path.join(scratch, f"{n}.parquet"))


@pytest.fixture()
def inputs(odd, scratch_dir):
    _stage(odd, scratch_dir, ["currency_d", "currency_conversion_f"])
    return odd, scratch_dir


def _write(files, upto):
    for path, part in files[:upto]:
        if not os.path.exists(path):
            pq.write_table(part, path)


def test_convert_stream_restarts_without_loss_or_repeat(spark, inputs):
    odd, scratch = inputs
    files = _split_table(odd, "conversion_requests", scratch, 4, "request_id")
    rates = Tables(spark, scratch).currency_conversion_f
    job = ConvertStream(spark, os.path.join(scratch, "work"), rates)
    _write(files, 2)
    job.run(stream_table(spark, scratch, "conversion_requests", max_files_per_trigger=1))
    _write(files, 4)
    ConvertStream(spark, os.path.join(scratch, "work"), rates).run(
        stream_table(spark, scratch, "conversion_requests", max_files_per_trigger=1))
    results = job.results()
    assert results.count() == results.select("request_id").distinct().count()
    assert_same_rows(results.select("request_id", "quote_date", "converted_amount"), odd,
                     fx_sql.NEAREST_RATE_CONVERSION_SQL)


def test_lookup_stream_answers_each_lookup_once(spark, inputs):
    odd, scratch = inputs
    files = _split_table(odd, "rate_lookups", scratch, 3, "lookup_id")
    rates = Tables(spark, scratch).currency_conversion_f
    _write(files, 1)
    LookupStream(spark, os.path.join(scratch, "work"), rates).run(
        stream_table(spark, scratch, "rate_lookups", max_files_per_trigger=1))
    _write(files, 3)
    job = LookupStream(spark, os.path.join(scratch, "work"), rates)
    job.run(stream_table(spark, scratch, "rate_lookups", max_files_per_trigger=1))
    assert_same_rows(job.answers(), odd, fx_sql.LOOKUP_SQL)


def test_ingest_stream_matches_batch_across_batches(spark, inputs):
    odd, scratch = inputs
    files = _split_table(odd, "rate_submissions", scratch, 4, "submission_id")
    t = Tables(spark, scratch)
    job = RateIngestStream(spark, os.path.join(scratch, "work"), t.currency_d,
                           t.currency_conversion_f, refresh_means=True)
    _write(files, 2)
    job.run(stream_table(spark, scratch, "rate_submissions", max_files_per_trigger=1))
    _write(files, 4)
    job.run(stream_table(spark, scratch, "rate_submissions", max_files_per_trigger=1))
    assert_same_rows(job.status_log(), odd, fx_sql.INGEST_LOG_SQL)
    assert_same_rows(job.rate_table(), odd, fx_sql.REFRESHED_MEANS_SQL)


def test_ingest_replayed_batch_changes_nothing(spark, inputs):
    odd, scratch = inputs
    t = Tables(spark, scratch)
    job = RateIngestStream(spark, os.path.join(scratch, "work"), t.currency_d,
                           t.currency_conversion_f, refresh_means=True)
    job.prepare()
    batch = read_table(spark, odd, "rate_submissions")
    job.process(batch, 0)
    first_log = sorted(map(tuple, job.status_log().collect()), key=str)
    first_table = job.rate_table().count()
    job.process(batch, 0)
    assert sorted(map(tuple, job.status_log().collect()), key=str) == first_log
    assert job.rate_table().count() == first_table


def test_label_stream_relabels_back_dated_items(spark, odd, scratch_dir):
    files = _split_table(odd, "stg_invoice", scratch_dir, 3, "invoiceid")
    # Deliver the items in reverse order so earlier-dated items arrive last.
    files = list(reversed(files))
    job = LabelStream(spark, os.path.join(scratch_dir, "work"))
    _write(files, 1)
    job.run(stream_table(spark, scratch_dir, "stg_invoice", max_files_per_trigger=1))
    _write(files, 3)
    job.run(stream_table(spark, scratch_dir, "stg_invoice", max_files_per_trigger=1))
    assert_same_rows(job.labelled(), odd, billing_sql.LABELLED_ITEMS_SQL)


def test_label_stream_replayed_batch_changes_nothing(spark, sf0001, scratch_dir):
    job = LabelStream(spark, os.path.join(scratch_dir, "work"))
    batch = read_table(spark, sf0001, "stg_invoice")
    job.process(batch, 0)
    job.process(batch.where("userid = 1001"), 1)
    before = sorted(map(tuple, job.labelled().collect()), key=str)
    job.process(batch.where("userid = 1001"), 1)
    assert sorted(map(tuple, job.labelled().collect()), key=str) == before


def test_label_stream_keeps_state_of_null_relid_products(spark, scratch_dir):
    from decimal import Decimal

    from ratebook.sources.schemas import STG_INVOICE
    # Made-up items: one customer's product without a relid, its first item arriving last.
    later = [(1, 7, "AddFunds", None, "top up", Decimal("5.00"), "01/02/2020", "Paid")]
    earlier = [(2, 7, "AddFunds", None, "top up", Decimal("5.00"), "01/01/2020", "Paid")]
    job = LabelStream(spark, os.path.join(scratch_dir, "work"))
    job.process(spark.createDataFrame(later, STG_INVOICE), 0)
    job.process(spark.createDataFrame(later, STG_INVOICE), 1)
    job.process(spark.createDataFrame(earlier, STG_INVOICE), 2)
    labels = sorted((r.invoiceid, r.purchase_type) for r in job.labelled().collect())
    # relid is NULL, so no row is labelled, but each row keeps its own place.
    assert labels == [(1, None), (1, None), (2, None)]


def test_labels_with_many_partitions_and_a_half_written_batch(spark, scratch_dir):
    """Row ids stay apart in batches of over 512 partitions; a batch folder without data, as a
    stop while writing leaves it, is ignored."""
    import os
    from ratebook.sources.schemas import TABLES
    from ratebook.streaming.label_stream import LabelStream

    def batch(user, day, partitions):
        row = (1, user, "Hosting", 7, "made-up item", None, f"{day:02d}/01/2020", "Paid")
        names = ["invoiceid", "userid", "type", "relid", "description", "amount", "duedate",
                 "invoice_label"]
        values = dict(zip(names, row))
        schema = TABLES["stg_invoice"]
        rows = [tuple(values[f.name] for f in schema.fields)]
        return spark.createDataFrame(rows, schema).union(
            spark.createDataFrame([], schema).repartition(1)) if partitions == 1 else \
            spark.createDataFrame(spark.sparkContext.parallelize(rows * partitions, partitions),
                                  schema)

    job = LabelStream(spark, scratch_dir)
    os.makedirs(f"{scratch_dir}/firsts/batch_id=0/_temporary")
    job.process(batch(1, 5, 520), 0)
    job.process(batch(2, 5, 1), 1)
    job.process(batch(2, 3, 1), 2)
    labels = {(r["userid"], r["purchase_type"]): r["count"]
              for r in job.labelled().groupBy("userid", "purchase_type").count().collect()}
    assert labels == {(1, "new"): 1, (1, "renew"): 519, (2, "new"): 1, (2, "renew"): 1}
