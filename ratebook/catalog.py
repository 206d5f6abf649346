"""Named jobs over a folder of input tables.

Each function takes ``(spark, tables_dir)``, some also parameters with defaults; it reads the tables it needs from
``tables_dir`` with their declared schemas and returns the job's result as a
DataFrame (lazy, apart from small intermediate results some jobs materialise).
Jobs that publish tables do so in a store of their own under the checkpoint
folder and return what they published; their ``run_*`` counterparts in
``ratebook.plans`` publish into a given
:class:`~ratebook.sources.store.TableStore`.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from ratebook.plans import (billing, billing_checks, billing_load, billing_profile,
                            billing_reports, billing_services, fx, payment_model, rate_api,
                            rate_checks, rate_jobs)
from ratebook import streaming
from ratebook.session import checkpoint_root
from ratebook.sources.store import TableStore
from ratebook.sources.tables import Tables


def _new_store(spark: SparkSession) -> TableStore:
    """A store of its own for one run of a job that publishes tables."""
    return TableStore(spark, f"{checkpoint_root(spark)}/published/{uuid.uuid4().hex}")


# Exchange rates -----------------------------------------------------------------

def fx_reverse_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rate feed plus a mirrored row for every row."""
    return fx.with_reverse_rates(Tables(spark, tables_dir).currency_conversion_f)


def fx_fill_inverse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rate feed with missing inverse rates filled from the direct rate."""
    return fx.fill_inverse(Tables(spark, tables_dir).currency_conversion_f)


def fx_add_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed plus each pair's latest quote stored both ways on the following day."""
    rates = Tables(spark, tables_dir).currency_conversion_f
    return fx.add_quotes(rates, fx.latest_quotes(rates))


def fx_convert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversion request converted at the nearest-dated rate of its pair."""
    t, store = Tables(spark, tables_dir), _new_store(spark)
    rate_jobs.run_convert(store, t.conversion_requests, t.currency_conversion_f)
    return store.read(rate_jobs.CONVERSIONS)


def fx_monthly_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed with both monthly mean columns recomputed."""
    return fx.with_period_avg(Tables(spark, tables_dir).currency_conversion_f, "month")


def fx_yearly_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed with both yearly mean columns recomputed."""
    return fx.with_period_avg(Tables(spark, tables_dir).currency_conversion_f, "year")


def fx_update_avgs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed with all four stored mean columns recomputed."""
    return fx.update_averages(Tables(spark, tables_dir).currency_conversion_f)


def fx_audit_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored quote's conversion of 100 beside 100 x its stored rate."""
    return fx.audit_conversion(Tables(spark, tables_dir).currency_conversion_f)


def fx_audit_avgs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recomputed period means beside the stored mean columns."""
    return fx.audit_averages(Tables(spark, tables_dir).currency_conversion_f)


def fx_conversion_staleness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested pair, how often and how far from the request date quotes are used."""
    t = Tables(spark, tables_dir)
    return fx.conversion_staleness(t.conversion_requests, t.currency_conversion_f)


def fx_pair_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-series coverage of every stored pair."""
    return fx.pair_coverage(Tables(spark, tables_dir).currency_conversion_f)


def fx_period_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean rates per pair with the row counts behind them."""
    return fx.period_means(Tables(spark, tables_dir).currency_conversion_f)


def fx_rates_with_currencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate rows with the codes and names of both currencies."""
    t = Tables(spark, tables_dir)
    return fx.rates_with_currencies(t.currency_conversion_f, t.currency_d)


# Billing ------------------------------------------------------------------------

def _billing(spark: SparkSession, tables_dir: str):
    t = Tables(spark, tables_dir)
    return t.stg_domain, t.stg_hosting, t.stg_invoice


def billing_label_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invoice item with its due date parsed and its new/renew label."""
    return billing.label_purchases(billing.typed_invoice(Tables(spark, tables_dir).stg_invoice))


def billing_active_revenue(spark: SparkSession, tables_dir: str,
                           due_date: dt.date = dt.date(2019, 10, 1),
                           status: str = "Active") -> DataFrame:
    """Top ten domain types by revenue of one day's items from customers with an active domain."""
    t = Tables(spark, tables_dir)
    return billing.active_revenue(t.stg_invoice, t.stg_domain, due_date, status)


def billing_customer_history(spark: SparkSession, tables_dir: str,
                             customer: int = 1001) -> DataFrame:
    """One customer's ten earliest items with their labels; by default the reseller account's."""
    return billing.customer_history(Tables(spark, tables_dir).stg_invoice, customer)


def billing_top_invoiced_users(spark: SparkSession, tables_dir: str,
                               month: dt.date = dt.date(2018, 8, 1)) -> DataFrame:
    """The ten customers with most items due in one calendar month."""
    return billing.top_invoiced_users(Tables(spark, tables_dir).stg_invoice, month.year,
                                      month.month)


def billing_user_month_invoices(spark: SparkSession, tables_dir: str, customer: int = 1001,
                                month: dt.date = dt.date(2018, 8, 1)) -> DataFrame:
    """One customer's first ten items due in one calendar month."""
    return billing.user_month_invoices(Tables(spark, tables_dir).stg_invoice, customer,
                                       month.year, month.month)


def billing_domain_hosting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every domain paired with every hosting plan of the same customer."""
    d, h, _ = _billing(spark, tables_dir)
    return billing.domain_hosting(d, h)


def billing_domain_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every domain paired with every invoice item of the same customer."""
    d, _, i = _billing(spark, tables_dir)
    return billing.domain_invoices(d, i)


def billing_revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue per domain type for customers with an Active domain."""
    d, _, i = _billing(spark, tables_dir)
    return billing.revenue_by_month(i, d)


def billing_new_renew_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly items, amount and customers split into new purchases and renewals."""
    return billing.new_renew_revenue(billing_label_purchases(spark, tables_dir))


def billing_product_renewals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of products renewed, per product type and first-purchase year."""
    return billing.product_renewals(billing_label_purchases(spark, tables_dir))


def billing_earned_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue earned per month and item type, spread over the service periods."""
    return billing_reports.earned_revenue(Tables(spark, tables_dir).stg_invoice)


def billing_receivables_aging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each customer owes on the day of the export, by how long it is overdue."""
    t = Tables(spark, tables_dir)
    return billing_reports.receivables_aging(t.stg_invoice, t.billing_exports)


def billing_converted_revenue(spark: SparkSession, tables_dir: str, billed_in: int = 0,
                              reported_in: int = 0) -> DataFrame:
    """Monthly revenue in another currency; 0 stands for the busiest rate pair's currencies."""
    t = Tables(spark, tables_dir)
    busiest = fx.busiest_pair(t.currency_conversion_f)
    return billing_reports.converted_revenue(t.stg_invoice, t.currency_conversion_f,
                                             billed_in or busiest[0], reported_in or busiest[1])


def billing_recurring_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly recurring revenue and what new, returning, changing and lost customers moved."""
    t = Tables(spark, tables_dir)
    return billing_services.recurring_revenue(t.stg_invoice, t.billing_exports)


def billing_renewal_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bills and amounts that active services bring in each of the next twelve months."""
    d, h, i = _billing(spark, tables_dir)
    staged = billing_load.stage_billing(d, h, i)
    return billing_services.renewal_forecast(staged.domain, staged.hosting, i,
                                             Tables(spark, tables_dir).billing_exports)


def billing_period_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days for which a domain or hosting plan was not billed, or billed twice."""
    return billing_services.period_gaps(Tables(spark, tables_dir).stg_invoice)


def billing_orphan_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domain and hosting items whose service is missing for the same customer."""
    d, h, i = _billing(spark, tables_dir)
    return billing.orphan_items(i, d, h)


def billing_duplicate_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice items exported more than once."""
    return billing.duplicate_items(Tables(spark, tables_dir).stg_invoice)


def billing_user_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer counts of domains, plans and items, amount billed and due-date range."""
    d, h, i = _billing(spark, tables_dir)
    return billing.user_summary(d, h, i)


def billing_invoice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice items rolled up into invoices."""
    return billing.invoice_totals(Tables(spark, tables_dir).stg_invoice)


def billing_relid_type_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products (customer, relid) whose items carry several item types."""
    return billing.relid_type_conflicts(Tables(spark, tables_dir).stg_invoice)


def billing_hosting_domain_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hosting plan linked to the customer's domain of the same name."""
    d, h, _ = _billing(spark, tables_dir)
    return billing.hosting_domain_links(d, h)


def billing_monthly_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers billed per month."""
    return billing.monthly_users_approx(Tables(spark, tables_dir).stg_invoice)


def billing_frequent_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers holding at least half a percent of all invoice items."""
    return billing.frequent_users_approx(Tables(spark, tables_dir).stg_invoice)


def billing_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row, non-null and distinct counts of every export column."""
    d, h, i = _billing(spark, tables_dir)
    return billing_profile.key_profile({"stg_domain": d, "stg_hosting": h, "stg_invoice": i})


def billing_key_profile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As the key profile, with approximate distinct counts."""
    d, h, i = _billing(spark, tables_dir)
    return billing_profile.key_profile({"stg_domain": d, "stg_hosting": h, "stg_invoice": i},
                                       approximate=True)


def billing_relationship_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined-row counts of the 28 candidate relationships between the exports."""
    d, h, i = _billing(spark, tables_dir)
    return billing_profile.relationship_scores(spark, i, h, d)


def billing_relationship_scores_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relationship scores by probing the smaller tables' key counts, without building the joins."""
    d, h, i = _billing(spark, tables_dir)
    return billing_profile.relationship_scores_by_probe(spark, i, h, d)


def billing_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which id columns of the exports could refer to which, also for single item types."""
    d, h, i = _billing(spark, tables_dir)
    return billing_profile.foreign_keys({"stg_domain": d, "stg_hosting": h, "stg_invoice": i},
                                        billing_profile.ID_COLUMNS, "stg_invoice")


def domain_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domain ids that are NULL or carried by several export rows."""
    return billing_checks.domain_key_violations(Tables(spark, tables_dir).stg_domain)


def hosting_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosting keys that are NULL or carried by several export rows."""
    return billing_checks.hosting_key_violations(Tables(spark, tables_dir).stg_hosting)


def billing_length_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export text values over the typed tables' limits."""
    return billing_checks.billing_length_violations(*_billing(spark, tables_dir))


def billing_date_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export date texts that are not real day-first dates."""
    return billing_checks.billing_date_violations(*_billing(spark, tables_dir))


def billing_null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of the columns the typed tables require."""
    return billing_checks.billing_null_violations(*_billing(spark, tables_dir))


def billing_stage_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed, labelled invoice table the staging load writes."""
    store = _new_store(spark)
    billing_load.run_stage_load(store, *_billing(spark, tables_dir))
    return store.read("invoice")


def billing_batch_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revenue report of a whole billing batch over the checked tables."""
    return billing_load.run_batch(spark, _new_store(spark), *_billing(spark, tables_dir))


# Rate table checks, load, build and the rate service ------------------------------

def rates_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate keys carried by more than one feed row."""
    return rate_checks.rates_key_violations(Tables(spark, tables_dir).currency_conversion_f)


def rates_currency_fk_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate rows referring to a currency missing from the dimension."""
    t = Tables(spark, tables_dir)
    return rate_checks.rates_currency_fk_violations(t.currency_conversion_f, t.currency_d)


def rates_reverse_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates with a pair stored both ways or a currency quoted against itself."""
    return rate_checks.rates_reverse_conflicts(Tables(spark, tables_dir).currency_conversion_f)


def currency_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Currency dimension rows failing a key, code or length check."""
    return rate_checks.currency_violations(Tables(spark, tables_dir).currency_d)


def rates_inverse_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate rows whose stored inverse is not the reciprocal of the direct rate."""
    return rate_checks.rates_inverse_mismatch(Tables(spark, tables_dir).currency_conversion_f)


def fx_rates_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct feed row with its rejection reason (NULL when accepted)."""
    t = Tables(spark, tables_dir)
    rate_checks.run_rates_load(_new_store(spark), t.currency_d, t.currency_conversion_f)
    return rate_checks.load_rates(t.currency_d, t.currency_conversion_f).checked


def fx_rates_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final rate table: accepted rows, mirrors and all four means."""
    t, store = Tables(spark, tables_dir), _new_store(spark)
    rate_checks.run_rates_build(store, t.currency_d, t.currency_conversion_f)
    return store.read("rates_final")


def fx_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status log of every rate submission."""
    t = Tables(spark, tables_dir)
    return rate_jobs.run_ingest(_new_store(spark), t.rate_submissions, t.currency_d,
                                t.currency_conversion_f)


def fx_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers to exact rate lookups."""
    t = Tables(spark, tables_dir)
    return rate_api.lookup(t.rate_lookups, t.currency_conversion_f)


def fx_refresh_avgs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The averaged feed after appending accepted submissions, refreshed where touched."""
    t = Tables(spark, tables_dir)
    return rate_jobs.run_refresh(_new_store(spark), t.rate_submissions, t.currency_d,
                                 t.currency_conversion_f)


def fx_refresh_changed_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pairs and years that the refresh after accepted submissions rewrites."""
    t, store = Tables(spark, tables_dir), _new_store(spark)
    rate_jobs.run_refresh(store, t.rate_submissions, t.currency_d, t.currency_conversion_f)
    return rate_jobs.changed_groups(store)


def fx_rate_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything the validated rate load rejects: feed rows and currency problems."""
    t = Tables(spark, tables_dir)
    return rate_checks.run_load_quarantine(_new_store(spark), t.currency_d, t.currency_conversion_f)


def fx_submission_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each refused rate submission the fields at fault and why."""
    t = Tables(spark, tables_dir)
    return rate_api.submission_errors(t.rate_submissions, t.currency_d, t.currency_conversion_f)


def fx_screen_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted rate submissions beside the stored rates of the days around."""
    t = Tables(spark, tables_dir)
    return rate_api.screen_submissions(t.rate_submissions, t.currency_d, t.currency_conversion_f)


def fx_convert_cross(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversion request, through the hub currency where its pair was never quoted."""
    t, store = Tables(spark, tables_dir), _new_store(spark)
    store.publish(fx.convert_cross(t.conversion_requests, t.currency_conversion_f, t.hub_quotes),
                  rate_jobs.CONVERSIONS)
    return store.read(rate_jobs.CONVERSIONS)


# Streams ------------------------------------------------------------------------
# Each runs its stream until the input available now is consumed, resuming from
# its checkpoint under spark.checkpoint.dir, and returns the stream's output.

def fx_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status log of rate submissions ingested as a stream."""
    t = Tables(spark, tables_dir)
    job = streaming.RateIngestStream(spark, streaming.work_dir(spark, "fx_ingest_stream", tables_dir,
                                       "rate_submissions", "currency_d", "currency_conversion_f"),
                                     t.currency_d, t.currency_conversion_f)
    job.run(streaming.stream_table(spark, tables_dir, "rate_submissions"))
    return job.status_log()


def fx_ingest_refresh_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rate table kept averaged while submissions stream in."""
    t = Tables(spark, tables_dir)
    job = streaming.RateIngestStream(
        spark, streaming.work_dir(spark, "fx_ingest_refresh_stream", tables_dir,
                                       "rate_submissions", "currency_d", "currency_conversion_f"),
        t.currency_d, t.currency_conversion_f, refresh_means=True)
    job.run(streaming.stream_table(spark, tables_dir, "rate_submissions"))
    return job.rate_table()


def fx_convert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion results of requests processed as a stream."""
    t = Tables(spark, tables_dir)
    job = streaming.ConvertStream(spark, streaming.work_dir(spark, "fx_convert_stream", tables_dir,
                                       "conversion_requests", "currency_conversion_f"),
                                  t.currency_conversion_f)
    job.run(streaming.stream_table(spark, tables_dir, "conversion_requests"))
    return job.results()


def fx_lookup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers to rate lookups processed as a stream."""
    t = Tables(spark, tables_dir)
    job = streaming.LookupStream(spark, streaming.work_dir(spark, "fx_lookup_stream", tables_dir,
                                       "rate_lookups", "currency_conversion_f"),
                                 t.currency_conversion_f)
    job.run(streaming.stream_table(spark, tables_dir, "rate_lookups"))
    return job.answers()


def billing_label_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled invoice table maintained while items stream in."""
    job = streaming.LabelStream(spark, streaming.work_dir(spark, "billing_label_stream", tables_dir,
                                       "stg_invoice"))
    job.run(streaming.stream_table(spark, tables_dir, "stg_invoice"))
    return job.labelled()


# Models -------------------------------------------------------------------------

def invoice_payment_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of being paid for every invoice due from 2022 on, learned from earlier ones."""
    d, h, i = _billing(spark, tables_dir)
    return payment_model.payment_probabilities(i, d, h)


def billing_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the billing staging load rejects: table, column, reason and the row as JSON."""
    return billing_load.stage_billing(*_billing(spark, tables_dir)).quarantine
