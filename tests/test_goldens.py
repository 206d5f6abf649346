"""Hand-worked cases on small rows built here; some rates are euro quotes published in 2019."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from ratebook.functions.dates import parse_day_first
from ratebook.plans import billing, fx, rate_api, rate_checks
from ratebook.plans.billing_profile import relationship_scores
from ratebook.sources import schemas

D = dt.date
Q6 = Decimal("0.000001")


def _rates(spark, rows):
    full = [(d, s, t, Decimal(r) if r is not None else None, None, None, None, None, None, src)
            for d, s, t, r, src in rows]
    return spark.createDataFrame(full, schemas.CONVERSION_RATES)


@pytest.fixture(scope="module")
def fourteen_rates(spark):
    feed = _rates(spark, [
        (D(2019, 12, 2), 26, 72, "1.1023", "ECB"), (D(2019, 12, 3), 26, 72, "1.1071", "ECB"),
        (D(2019, 12, 5), 26, 72, "1.1094", "ECB"), (D(2019, 12, 6), 26, 28, "0.84453", "ECB"),
        (D(2019, 12, 9), 26, 28, "0.84195", "ECB")])
    mirrored = fx.with_reverse_rates(feed).drop("mirrored")
    quotes = spark.createDataFrame([(D(2024, 8, 20), 28, 26, Decimal("1.15")),
                                    (D(2024, 8, 20), 72, 26, Decimal("0.85"))],
                                   "quote_date date, source_currency_key int, "
                                   "destination_currency_key int, rate decimal(27,18)")
    return fx.add_quotes(mirrored, quotes).drop("added")


def test_fourteen_rows_and_null_inverses(fourteen_rates):
    rows = fourteen_rates.collect()
    assert len(rows) == 14
    mirrored = [r for r in rows if r.conversion_date.year == 2019]
    assert all(r.destination_source_exchrate is None for r in mirrored)


CONVERSIONS = [
    (D(2019, 12, 2), 26, 72, Decimal("110.230000")),
    (D(2019, 12, 2), 72, 26, Decimal("90.719405")),
    (D(2019, 12, 7), 26, 28, Decimal("84.453000")),
    (D(2019, 12, 8), 26, 28, Decimal("84.195000")),
    (D(2019, 12, 4), 26, 72, Decimal("110.710000")),
    (D(2019, 1, 1), 26, 72, Decimal("110.230000")),
    (D(2024, 8, 22), 26, 72, Decimal("117.647059")),
    (D(2019, 12, 2), 28, 72, None),
    (D(2019, 12, 2), 26, 26, None),
]


def test_conversion_cases(spark, fourteen_rates):
    requests = spark.createDataFrame(
        [(i, 100, d, s, t) for i, (d, s, t, _) in enumerate(CONVERSIONS)]
        + [(98, None, D(2019, 12, 2), 26, 72), (99, 100, None, 26, 72)],
        "request_id long, amount int, date date, source_currency int, destination_currency int")
    # Conversion mirrors its input again; a mirror of a mirror equals the original quote to
    # within 1e-18, so the six-decimal expectations are unaffected.
    got = {r.request_id: r for r in fx.convert(requests, fourteen_rates).collect()}
    for i, (_, _, _, expected) in enumerate(CONVERSIONS):
        value = got[i].converted_amount
        assert (value.quantize(Q6) if value is not None else None) == expected, i
    assert got[98].converted_amount is None and got[98].quote_date is None
    assert got[99].converted_amount is None and got[99].quote_date is None


def test_reciprocal_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(Decimal("0.85"),), (Decimal("3"),), (Decimal("-8"),), (None,)],
                               "r decimal(27,18)")
    got = [r[0] for r in df.select(fx.reciprocal(F.col("r"))).collect()]
    assert got == [Decimal("1.176470588235294118"), Decimal("0.333333333333333333"),
                   Decimal("-0.125000000000000000"), None]


def test_zero_rate_fails_the_mirror(spark):
    feed = _rates(spark, [(D(2020, 1, 1), 1, 2, "0", "x")])
    with pytest.raises(Exception):
        fx.with_reverse_rates(feed).collect()


def test_update_averages_rejects_unknown_names_period_first(spark):
    feed = _rates(spark, [(D(2020, 1, 1), 1, 2, "1", "x")])
    with pytest.raises(ValueError, match="period"):
        fx.update_averages(feed, ["week"], ["sideways"])
    with pytest.raises(ValueError, match="direction"):
        fx.update_averages(feed, ["month"], ["sideways"])


def test_month_and_year_means_differ_and_are_idempotent(spark):
    feed = _rates(spark, [(D(2020, 1, 1), 1, 2, "1", "x"), (D(2020, 1, 2), 1, 2, "2", "x"),
                          (D(2020, 2, 1), 1, 2, "4", "x"), (D(2020, 2, 1), 2, 1, "9", "x"),
                          (D(2020, 2, 3), 1, 2, None, "x")])
    once = fx.update_averages(feed)
    twice = fx.update_averages(once)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    row = once.where("source_currency_key = 1 AND conversion_date = '2020-01-01'").first()
    assert row.source_destination_month_avg == Decimal("1.5")
    assert row.source_destination_year_avg == Decimal("2.333333333333333333")
    assert row.destination_source_month_avg is None


def test_refresh_touches_only_changed_groups(spark):
    base = fx.update_averages(_rates(spark, [(D(2020, 1, 1), 1, 2, "1", "x"),
                                             (D(2021, 1, 1), 1, 2, "5", "x")]))
    change = _rates(spark, [(D(2020, 6, 1), 1, 2, "3", "y")])
    refreshed = fx.refresh_averages(base, change)
    full = fx.update_averages(base.unionByName(change))
    assert sorted(map(tuple, refreshed.collect()), key=str) == sorted(map(tuple, full.collect()), key=str)


def test_refresh_applies_updates_and_deletes(spark, sf0001):
    from ratebook.sources.tables import Tables
    feed = Tables(spark, sf0001).currency_conversion_f
    base = fx.update_averages(feed)
    first = feed.orderBy("conversion_date", "source_currency_key").limit(3)
    removed = first.select("conversion_date", "source_currency_key", "destination_currency_key")
    updated = first.withColumn("source_destination_exchrate",
                               F.col("source_destination_exchrate") * 2)
    refreshed = fx.refresh_averages(base, updated, removed)
    remaining = feed.join(removed, ["conversion_date", "source_currency_key",
                                    "destination_currency_key"], "left_anti")
    full = fx.update_averages(remaining.unionByName(updated.select(*feed.columns)))
    assert sorted(map(tuple, refreshed.collect()), key=str) == sorted(map(tuple, full.collect()), key=str)


# Rate submissions (made-up payloads) and the status each one must get.
SUBMISSIONS = [
    (1, '{"conversion_date": "2024-08-21", "source_currency_key": 26, '
        '"destination_currency_key": 72, "source_destination_exchrate": 0.85}', "accepted"),
    (2, '{"conversion_date": "2024-08-21", "source_currency_key": 26, '
        '"destination_currency_key": 72, "source_destination_exchrate": 0.9}', "duplicate"),
    (3, '{"conversion_date": "2003-05-17", "source_currency_key": 27, '
        '"destination_currency_key": 31, "source_destination_exchrate": 3.7}', "unknown_currency"),
    (4, '{"conversion_date": "2024-08-23", "source_currency_key": "26", '
        '"destination_currency_key": 72, "source_destination_exchrate": 0, '
        '"destination_source_exchrate": 2}', "accepted"),
    (5, '{"conversion_date": "c", "source_currency_key": 26, "destination_currency_key": 72}',
     "invalid"),
    (6, '{"conversion_date": "2024-08-24", "source_currency_key": 26, '
        '"destination_currency_key": 72, "source_destination_exchrate": NaN}', "invalid"),
    (7, '{"conversion_date": "2024-08-25", "source_currency_key": 26, '
        '"destination_currency_key": 72, "exchgrates_source": null}', "invalid"),
    (8, '{"conversion_date": "2024-08-26", "source_currency_key": 26, "destination', "invalid"),
    (9, '{"conversion_date": "2019-12-02", "source_currency_key": 26, '
        '"destination_currency_key": 72, "source_destination_exchrate": "1.1"}', "duplicate"),
]


def test_ingest_statuses(spark):
    currencies = spark.createDataFrame([(26, "EUR", None, None), (28, "GBP", None, None),
                                        (72, "USD", None, None)], schemas.CURRENCY)
    feed = _rates(spark, [(D(2019, 12, 2), 26, 72, "1.1023", "ECB")])
    subs = spark.createDataFrame([(i, dt.datetime(2024, 1, 1), p) for i, p, _ in SUBMISSIONS],
                                 schemas.RATE_SUBMISSIONS)
    result = rate_api.ingest(subs, currencies, feed)
    log = {r.submission_id: r for r in result.log.collect()}
    assert {i: log[i].status for i in log} == {i: s for i, _, s in SUBMISSIONS}
    assert log[1].destination_source_exchrate == Decimal("1.176470588235294118")
    assert log[1].exchgrates_source == "EXTERNAL_API"
    assert log[4].destination_source_exchrate == Decimal(2)
    assert log[5].conversion_date is None and log[3].source_currency_key == 27
    assert log[2].source_destination_exchrate is None
    assert result.accepted.count() == 2


def test_lookup_statuses(spark):
    feed = _rates(spark, [(D(2019, 12, 5), 26, 72, "1.1094", "ECB"),
                          (D(2019, 12, 5), 26, 72, "1.1094", "ECB")])
    lookups = spark.createDataFrame(
        [(1, D(2019, 12, 5), 26, 72), (2, D(2024, 8, 22), 1, 3), (3, None, 26, 72),
         (4, D(2019, 12, 5), 0, 72), (5, D(2019, 12, 5), 72, 26)], schemas.RATE_LOOKUPS)
    got = sorted((r.lookup_id, r.status) for r in rate_api.lookup(lookups, feed).collect())
    assert got == [(1, "ok"), (1, "ok"), (2, "not_found"), (3, "invalid"), (4, "invalid"),
                   (5, "not_found")]


@pytest.fixture(scope="module")
def billing_rows(spark):
    domain = spark.createDataFrame(
        [(1, 10, "Register", None, "a.example", "Active", None),
         (2, 10, "Transfer", None, "b.example", "Active", None),
         (3, 20, "Register", None, "c.example", "Expired", None),
         (4, 30, "Register", None, "d.example", "Active", None)], schemas.STG_DOMAIN)
    hosting = spark.createDataFrame(
        [(1, 10, 5, None, "a.example", "Active", None),
         (7, 40, 5, None, "x.example", "Active", None)], schemas.STG_HOSTING)
    invoice = spark.createDataFrame([
        (100, 10, "Domain", 1, "a 2018", Decimal("10.00"), "01/10/2018 00:00:00", "Paid"),
        (101, 10, "Domain", 1, "a 2019", Decimal("12.00"), "01/10/2019 00:00:00", "Paid"),
        (101, 10, "Hosting", 1, "plan", Decimal("50.00"), "1/10/2019 0:00", "Paid"),
        (102, 20, "Domain", 3, None, Decimal("8.00"), "01/10/2018", "Paid"),
        (103, 20, "Domain", 3, "c 2019", Decimal("9.00"), "01/10/2019 00:00:00", "Paid"),
        (104, 30, "Domain", 4, "d undated", Decimal("5.00"), None, "Paid"),
        (105, 30, "Domain", 4, "d 2019", Decimal("7.00"), "01/10/2019 00:00:00", "Paid"),
        (106, 40, "Hosting", 7, "plan", Decimal("30.00"), "01/10/2019 00:00:00", "Paid"),
    ], schemas.STG_INVOICE)
    return domain, hosting, invoice


def test_purchase_labels(billing_rows):
    _, _, invoice = billing_rows
    got = {(r.invoiceid, r.type): r.purchase_type
           for r in billing.label_purchases(billing.typed_invoice(invoice)).collect()}
    assert got == {(100, "Domain"): "new", (101, "Domain"): "renew", (101, "Hosting"): "renew",
                   (102, "Domain"): None, (103, "Domain"): "renew", (104, "Domain"): "renew",
                   (105, "Domain"): "new", (106, "Hosting"): "new"}


def test_identical_items_get_one_new(spark):
    rows = [(1, 5, "Domain", 9, "same", Decimal("1.00"), "01/01/2020", "Paid")] * 5
    invoice = spark.createDataFrame(rows, schemas.STG_INVOICE).repartition(3)
    labels = [r.purchase_type for r in
              billing.label_purchases(billing.typed_invoice(invoice)).collect()]
    assert sorted(labels) == ["new", "renew", "renew", "renew", "renew"]


def test_active_revenue_fans_out_per_domain(billing_rows):
    domain, _, invoice = billing_rows
    got = [tuple(r) for r in billing.active_revenue(invoice, domain).collect()]
    assert got == [("Register", Decimal("69.00"), 3), ("Transfer", Decimal("62.00"), 2)]


def test_relationship_scores_small(spark, billing_rows):
    domain, hosting, invoice = billing_rows
    got = {r.candidate: (r.matching_count, r.percentage)
           for r in relationship_scores(spark, invoice, hosting, domain).collect()}
    assert len(got) == 28
    assert got[1] == (4, 50.0) and got[4] == (0, 0.0) and got[15] == (10, 125.0)
    assert got[18] == (7, 87.5) and got[26] == (2, 100.0)


def test_day_first_dates(spark):
    texts = ["01/10/2019 00:00:00", "1/10/2019 0:00", "01/10/2019", "31/02/2019 00:00:00",
             "00/00/0000 00:00:00", "2019-10-01", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_day_first(F.col("t"))).collect()]
    assert got == [D(2019, 10, 1)] * 3 + [None] * 4


def test_update_averages_choice_order_and_unselected_columns(spark, sf0001):
    from ratebook.sources.tables import Tables
    feed = Tables(spark, sf0001).currency_conversion_f

    def rows(df):
        return sorted(map(tuple, df.collect()), key=str)

    default = fx.update_averages(feed)
    reordered = fx.update_averages(feed, ["year", "month"], ["destination_source", "source_destination"])
    assert rows(default) == rows(reordered)
    only = fx.update_averages(feed, ["month"], ["source_destination"])
    stored = ["destination_source_month_avg", "source_destination_year_avg",
              "destination_source_year_avg"]
    assert rows(only.select(*stored)) == rows(feed.select(*stored))
    assert rows(only.select("source_destination_month_avg")) == rows(
        default.select("source_destination_month_avg"))


def test_dates_reject_trailing_lines_and_year_zero(spark):
    from ratebook.functions.dates import parse_day_first, parse_iso_date
    rows = spark.createDataFrame(
        [("04/09/2011 00:00:00", "2011-09-04"), ("04/09/2011 00:00:00\n", "2011-09-04\n"),
         ("01/01/0000", "0000-01-01")], "a string, b string")
    got = rows.select(parse_day_first(F.col("a")), parse_iso_date(F.col("b"))).collect()
    assert [tuple(map(str, r)) for r in got] == [("2011-09-04",) * 2] + [("None",) * 2] * 2


def test_ingest_keeps_every_digit_and_refuses_text_after_the_object(spark):
    body = ('{"conversion_date": "2024-08-21", "source_currency_key": 1, '
            '"destination_currency_key": %d, "source_destination_exchrate": 0.123456789012345678}')
    # Payloads made up for this test.
    payloads = [body % 2, body % 3 + " trailing", body % 4 + ", {}", body % 5 + " \n"]
    subs = spark.createDataFrame([(i, dt.datetime(2024, 1, 1), p) for i, p in enumerate(payloads)],
                                 schemas.RATE_SUBMISSIONS)
    currencies = spark.createDataFrame([(i, f"C{i}", None, None) for i in range(1, 6)],
                                       schemas.CURRENCY)
    log = rate_api.ingest(subs, currencies, _rates(spark, [])).log.orderBy("submission_id").collect()
    assert [row.status for row in log] == ["accepted", "invalid", "invalid", "accepted"]
    assert log[0].source_destination_exchrate == Decimal("0.123456789012345678")


def test_inverse_mismatch_compares_the_exact_product(spark):
    pairs = [("1.000001", "1"), ("1.000001000000000001", "1"), ("1.000001", "0.90000000000047"),
             ("-1", "-1"), ("-1", "1"), ("0", "5"), ("0.999999", "1"),
             ("0.999998999999999999", "1"), ("123456789.123456789123456789", "987654321.9"),
             ("1.000000999999999999", "1.000000000000000001")]
    feed = spark.createDataFrame([(i, Decimal(a), Decimal(b)) for i, (a, b) in enumerate(pairs)],
                                 "i int, a decimal(27,18), b decimal(27,18)").selectExpr(
        "date'2024-01-01' AS conversion_date", "i AS source_currency_key",
        "0 AS destination_currency_key", "a AS source_destination_exchrate",
        "b AS destination_source_exchrate")
    got = {r.source_currency_key: r.product for r in rate_checks.rates_inverse_mismatch(feed).collect()}
    with localcontext(prec=80):
        exact = {i: Decimal(a) * Decimal(b) for i, (a, b) in enumerate(pairs)}
        assert got == {i: p.quantize(Decimal("1E-18"), ROUND_HALF_UP) for i, p in exact.items()
                       if abs(p - 1) > Decimal("0.000001")}
