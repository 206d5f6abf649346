"""Reports and conversions over the odd tables, beside plain Python and SQL."""

import datetime as dt
import re
from bisect import bisect_left
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction

import pytest

from ratebook import catalog
from ratebook.plans import fx_sql
from tests.sql_compare import assert_same_rows, duck_rows

CENT = Decimal("0.01")


def rounded(value, places=2):
    """Half up, away from zero."""
    scaled = abs(value) * 10 ** places
    whole = int(scaled + Fraction(1, 2))
    with localcontext(prec=60):
        return (Decimal(whole) / 10 ** places) * (-1 if value < 0 else 1)


def day_first(text):
    match = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})( (\d{1,2}):(\d{1,2})(:(\d{1,2}))?)?",
                         text or "")
    if not match:
        return None
    hour, minute, second = (int(match[i] or 0) for i in (5, 6, 8))
    try:
        dt.time(hour, minute, second)
        return dt.date(int(match[3]), int(match[2]), int(match[1]))
    except ValueError:
        return None


def collected(df):
    return sorted(map(tuple, df.collect()), key=str)


def nearest(days, day):
    """The nearest of sorted days, the earlier on a tie."""
    at = bisect_left(days, day)
    return min(days[max(at - 1, 0):at + 1], key=lambda found: (abs(found - day), found))


def test_cross_conversion(spark, odd):
    direct = {row[0]: tuple(row)[1:] for row in catalog.fx_convert(spark, odd).collect()}
    hub = defaultdict(dict)
    for day, currency, units in duck_rows(odd, "SELECT * FROM hub_quotes")[1]:
        if units and units > 0:
            hub[currency][day] = max(units, hub[currency].get(day, units))
    common, expected = {}, []
    for request, amount, day, source, target in duck_rows(
            odd, "SELECT request_id, amount, date, source_currency, destination_currency "
                 "FROM conversion_requests")[1]:
        quote_date, converted = direct[request]
        if converted is not None:
            expected.append((request, "direct", quote_date, converted))
            continue
        if (source, target) not in common:
            common[source, target] = sorted(hub[source].keys() & hub[target].keys())
        days = common[source, target]
        if None in (amount, day, source, target) or not days:
            expected.append((request, "none", None, None))
            continue
        found = nearest(days, day)
        rate = rounded(Fraction(hub[target][found]) / Fraction(hub[source][found]), 18)
        with localcontext(prec=60):
            expected.append((request, "cross", found, amount * rate))
    got = {row[0]: tuple(row) for row in catalog.fx_convert_cross(spark, odd).collect()}
    assert got == {row[0]: row for row in expected}
    assert {row[1] for row in expected} == {"direct", "cross", "none"}


def period_of(description):
    found = None
    for first, last in re.findall(r"\((\d{1,2}/\d{1,2}/\d{4}) - (\d{1,2}/\d{1,2}/\d{4})\)",
                                  description or ""):
        first, last = day_first(first), day_first(last)
        if first and last and first <= last:
            found = first, last
    return found


@pytest.mark.parametrize("tables", ["odd", "sf0001"])
def test_earned_revenue(spark, tables, request):
    folder = request.getfixturevalue(tables)
    expected = defaultdict(lambda: [0, None])
    rows = duck_rows(folder, "SELECT type, description, amount, duedate FROM stg_invoice")[1]
    for kind, description, amount, due in rows:
        due = day_first(due)
        first, last = period_of(description) or (due, due)
        if first is None:
            months = [(None, amount)]
        else:
            months, before, month = [], Decimal(0), first.replace(day=1)
            while month <= last:
                following = (month + dt.timedelta(31)).replace(day=1)
                passed = (min(following - dt.timedelta(1), last) - first).days + 1
                by_now = None if amount is None else rounded(
                    Fraction(amount) * passed / ((last - first).days + 1))
                months.append((month, None if amount is None else by_now - before))
                before, month = by_now, following
        for month, earned in months:
            group = expected[month, kind]
            group[0] += 1
            if earned is not None:
                group[1] = (group[1] or 0) + earned
    got = {(row["month"], row["type"]): [row["items"], row["earned"]]
           for row in catalog.billing_earned_revenue(spark, folder).collect()}
    assert got == dict(expected)
    assert sum(row[1] or 0 for row in got.values()) == sum(row[2] or 0 for row in rows)


def test_receivables_aging(spark, odd):
    exported = duck_rows(odd, "SELECT max(exported_on) FROM billing_exports")[1][0][0]
    expected = defaultdict(lambda: [0] * 8)
    for user, amount, due, label in duck_rows(
            odd, "SELECT userid, amount, duedate, invoice_label FROM stg_invoice")[1]:
        if label in ("Unpaid", "Collections"):
            due, row = day_first(due), expected[user]
            age = None if due is None else (exported - due).days
            part = 7 if age is None else 2 if age < 0 else 3 + (age > 30) + (age > 60) + (age > 90)
            row[0] += 1
            for column in (1, part):
                row[column] += amount or 0
    got = {row[0]: list(row)[1:] for row in catalog.billing_receivables_aging(spark, odd).collect()}
    assert got == dict(expected) and len(got) > 5


def test_converted_revenue(spark, odd):
    pair = duck_rows(odd, "SELECT source_currency_key, destination_currency_key "
                          "FROM currency_conversion_f GROUP BY ALL ORDER BY count(*) DESC, 1, 2")[1][0]
    rates = defaultdict(list)
    for source, target, day, rate in duck_rows(
            odd, "SELECT source_currency_key, destination_currency_key, conversion_date, "
                 "source_destination_exchrate FROM currency_conversion_f")[1]:
        if (source, target) == pair:
            rates[day].append(rate)
        if (target, source) == pair:
            rates[day].append(rate and rounded(1 / Fraction(rate), 18))
    days, expected = sorted(rates), defaultdict(lambda: [0, None, None, 0])
    for amount, due in duck_rows(odd, "SELECT amount, duedate FROM stg_invoice")[1]:
        due = day_first(due)
        if due is None:
            continue
        rate = max((rate for rate in rates[nearest(days, due)] if rate is not None), default=None)
        row = expected[due.replace(day=1)]
        row[0] += 1
        if amount is not None:
            row[1] = (row[1] or 0) + amount
            if rate is None:
                row[3] += 1
            else:
                row[2] = (row[2] or 0) + rounded(Fraction(amount) * Fraction(rate))
    got = {row[0]: list(row)[1:] for row in catalog.billing_converted_revenue(spark, odd).collect()}
    assert got == dict(expected)


def test_rate_quarantine(spark, odd):
    """Feed rows as the load rejects them, currencies once for each problem."""
    quarantine = catalog.fx_rate_quarantine(spark, odd)
    feed = f"SELECT reason, * EXCLUDE (reason) FROM ({fx_sql.CHECKED_FEED_SQL}) WHERE reason IS NOT NULL"
    assert_same_rows(quarantine.where("table_name = 'currency_conversion_f'").select(
        quarantine.columns[1:12]), odd, feed)
    currencies = (f"SELECT v.reason, c.* FROM ({fx_sql.CURRENCY_VIOLATIONS_SQL}) v JOIN currency_d c "
                  "ON c.currency_key IS NOT DISTINCT FROM v.currency_key "
                  "AND c.currency_code IS NOT DISTINCT FROM v.currency_code")
    assert_same_rows(quarantine.where("table_name = 'currency_d'").select(
        "reason", *quarantine.columns[12:]), odd, currencies)


def test_submission_errors(spark, odd):
    """Every refused submission has errors, and only those; made-up ones have the right fields."""
    from ratebook.plans import rate_api
    from ratebook.sources.tables import Tables
    errors = catalog.fx_submission_errors(spark, odd)
    refused = {row[0]: row[1] for row in catalog.fx_ingest(spark, odd).where(
        "status != 'accepted'").select("submission_id", "status").collect()}
    found = defaultdict(list)
    for row in errors.collect():
        found[row["submission_id"]].append((row["field"], row["reason"]))
    assert found.keys() == refused.keys()
    assert all(reasons == [(None, "duplicate")] for key, reasons in found.items()
               if refused[key] == "duplicate")

    t = Tables(spark, odd)
    key = '"source_currency_key": 1, "destination_currency_key": "x"'
    made = {
        1: ("{'conversion_date': '2020-01-12'}", {(None, "not_an_object")}),
        2: ('{"conversion_date": "2020-01-12"},{}]', {(None, "not_an_object")}),
        3: ('[{"conversion_date": "2020-01-12"}]', {(None, "not_an_object")}),
        4: (f'{{"conversion_date": "2020-02-30", {key}, "source_destination_exchrate": NaN}}',
            {("conversion_date", "bad_value"), ("destination_currency_key", "bad_value"),
             ("source_destination_exchrate", "bad_value")}),
        5: ('{"source_currency_key": null, "destination_currency_key": 7, '
            '"destination_source_exchrate": null, "exchgrates_source": "' + "s" * 256 + '"}',
            {("conversion_date", "missing"), ("source_currency_key", "null"),
             ("destination_source_exchrate", "null"), ("exchgrates_source", "too_long")}),
        6: ('{"conversion_date": "2020-01-12", "source_currency_key": 100001, '
            '"destination_currency_key": 100002}',
            {("source_currency_key", "unknown_currency"),
             ("destination_currency_key", "unknown_currency")}),
    }
    submissions = spark.createDataFrame([(i, body) for i, (body, _) in made.items()],
                                        "submission_id long, payload string")
    got = defaultdict(set)
    for row in rate_api.submission_errors(submissions, t.currency_d,
                                          t.currency_conversion_f).collect():
        got[row["submission_id"]].add((row["field"], row["reason"]))
    assert got == {i: expected for i, (_, expected) in made.items()}


def test_times_and_quotes_beside_zeros(spark):
    """A time must be one of the day; a zero on the latest date leaves the other rates."""
    from pyspark.sql import functions as F

    from ratebook.functions.dates import parse_day_first
    from ratebook.plans import fx
    from ratebook.sources.schemas import CONVERSION_RATES
    texts = ["04/09/2011 25:61", "04/09/2011 24:00", "04/09/2011 23:59:60", "04/09/2011 23:59:59",
             "4/9/2011 7:05"]
    parsed = spark.createDataFrame([(text,) for text in texts], "text string").select(
        parse_day_first(F.col("text"))).collect()
    assert [row[0] for row in parsed] == [None] * 3 + [dt.date(2011, 9, 4)] * 2
    rest = (None,) * 6
    rows = [(dt.date(2020, 1, 1), 1, 2, Decimal(5), *rest), (dt.date(2020, 1, 2), 1, 2, Decimal(0), *rest),
            (dt.date(2020, 1, 2), 1, 2, Decimal(-2), *rest), (dt.date(2020, 1, 1), 3, 4, Decimal(5), *rest),
            (dt.date(2020, 1, 2), 3, 4, Decimal(0), *rest)]
    quotes = fx.latest_quotes(spark.createDataFrame(rows, CONVERSION_RATES)).collect()
    assert [tuple(row) for row in quotes] == [(dt.date(2020, 1, 3), 1, 2, Decimal(-2))]
