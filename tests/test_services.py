"""Reports on services over time, id columns and screened rates, beside plain Python."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from statistics import median

import pytest

from ratebook import catalog
from ratebook.plans import rate_api
from ratebook.plans.billing_load import stage_billing
from ratebook.sources import Tables
from tests.sql_compare import duck_rows
from tests.test_reports import day_first, period_of, rounded

DAY = dt.timedelta(1)
SERVICES = {"DomainRegister": "domain", "DomainTransfer": "domain", "Domain": "domain",
            "Hosting": "hosting"}


def month_number(day):
    return day.year * 12 + day.month - 1


def month_of(number):
    return dt.date(number // 12, number % 12 + 1, 1)


def prepaid(folder):
    """Invoice rows with a period, its first and last day and its months."""
    for row in duck_rows(folder, "SELECT * FROM stg_invoice")[1]:
        period = period_of(row[4])
        if period:
            first, last = period
            yield row, first, last, max(1, month_number(last + DAY) - month_number(first))


def last_export(folder):
    return duck_rows(folder, "SELECT max(exported_on) FROM billing_exports")[1][0][0]


@pytest.mark.parametrize("tables", ["odd", "sf0001"])
def test_recurring_revenue(spark, tables, request):
    folder = request.getfixturevalue(tables)
    revenue = defaultdict(Counter)
    for row, first, last, cycle in prepaid(folder):
        month = month_number(first)
        while row[5] is not None and month_of(month + 1) - DAY <= last:
            revenue[row[1]][month] += rounded(Fraction(row[5]) / cycle)
            month += 1
    end = month_number(last_export(folder) + DAY) - 1
    start = min(m for months in revenue.values() for m, amount in months.items() if amount > 0)
    expected, known, closing = {}, set(), Decimal(0)
    for month in range(start, end + 1):
        moved = [Decimal(0)] * 5
        for user, months in revenue.items():
            now, before = max(months[month], 0), max(months[month - 1], 0)
            if now > before:
                moved[2 if before else 1 if user in known else 0] += now - before
                known.add(user)
            elif now < before:
                moved[3 if now else 4] += before - now
        opening, closing = closing, sum(max(months[month], 0) for months in revenue.values())
        customers = sum(months[month] > 0 for months in revenue.values())
        expected[month_of(month)] = [customers, opening, *moved, closing]
    got = {row[0]: list(row)[1:] for row in catalog.billing_recurring_revenue(spark, folder).collect()}
    assert got == expected
    assert all(sum(row[column] for row in got.values()) for column in range(2, 7))


@pytest.mark.parametrize("tables", ["odd", "sf001"])
def test_renewal_forecast(spark, tables, request):
    folder = request.getfixturevalue(tables)
    exported, latest = last_export(folder), {}
    for row, first, last, cycle in prepaid(folder):
        if row[2] in SERVICES and row[5] is not None:
            key = SERVICES[row[2]], row[1], row[3]
            latest[key] = max(latest.get(key, (dt.date.min,)), (first, last, row[5], cycle))
    t = Tables(spark, folder)
    staged = stage_billing(t.stg_domain, t.stg_hosting, t.stg_invoice)
    start = month_number(exported)
    expected = {(month_of(start + i), service): [0, 0, 0]
                for i in range(12) for service in ("domain", "hosting")}
    for service, status, rows in (("domain", "status", staged.domain),
                                  ("hosting", "domainstatus", staged.hosting)):
        for row in rows.collect():
            if row[status] != "Active" or not row["nextduedate"] or row["nextduedate"] <= exported:
                continue
            _, _, price, cycle = latest.get((service, row["userid"], row["id"]),
                                            (None, None, None, 10**6))
            for month in range(month_number(row["nextduedate"]), start + 12, cycle):
                bills = expected[month_of(month), service]
                bills[0] += 1
                bills[1] += price or 0
                bills[2] += price is None
    got = {(row[0], row[1]): list(row)[2:]
           for row in catalog.billing_renewal_forecast(spark, folder).collect()}
    assert got == expected and sum(row[0] for row in got.values())


@pytest.mark.parametrize("tables", ["odd", "sf0001"])
def test_period_gaps(spark, tables, request):
    folder = request.getfixturevalue(tables)
    items = {row: (first, last) for row, first, last, _ in prepaid(folder)}
    billed = defaultdict(Counter)
    for row, (first, last) in items.items():
        if row[2] in SERVICES and row[3] is not None and row[7] not in ("Cancelled", "Refunded"):
            billed[row[1], SERVICES[row[2]], row[3]].update(
                first + i * DAY for i in range((last - first).days + 1))
    expected = set()
    for service, days in billed.items():
        day, end, state, since = min(days), max(days), None, None
        while day <= end + DAY:
            now = "end" if day > end else (
                None if days[day] == 1 else "double" if days[day] else "unbilled")
            if now != state:
                if state:
                    expected.add((*service, state, since, day - DAY, (day - since).days))
                state, since = now, day
            day += DAY
    got = list(map(tuple, catalog.billing_period_gaps(spark, folder).collect()))
    assert set(got) == expected and len(got) == len(expected)
    assert {row[3] for row in got} == {"unbilled", "double"} or tables != "odd"


def test_foreign_keys(spark, odd):
    ids = {"stg_domain": ["id", "userid"], "stg_hosting": ["id", "userid", "packageid"],
           "stg_invoice": ["invoiceid", "userid", "relid"]}
    rows = {}
    for table in ids:
        names, found = duck_rows(odd, f"SELECT * FROM {table}")
        rows[table] = [dict(zip(names, row)) for row in found]
    expected = {}
    for child, parent in ((c, p) for c in ids for p in ids if c != p):
        for name, column in ((n, c) for n in ids[child] for c in ids[parent]):
            values = {row[column] for row in rows[parent]} - {None}
            pairs = {(row[column], row["userid"]) for row in rows[parent]}
            scopes = [("all", None, rows[child])]
            if child == "stg_invoice":
                scopes += [("type", kind, [row for row in rows[child] if row["type"] == kind])
                           for kind in {row["type"] for row in rows[child]}]
            for scope, kind, items in scopes:
                given = [row for row in items if row[name] is not None]
                expected[child, name, parent, column, scope, kind] = (
                    len(given), sum(row[name] in values for row in given),
                    sum((row[name], row["userid"]) in pairs for row in given))
    got = [tuple(row) for row in catalog.billing_foreign_keys(spark, odd).collect()]
    assert {row[:6]: row[6:] for row in got} == expected and len(got) == len(expected)


def test_screened_submissions(spark, odd):
    stored = defaultdict(list)
    for day, source, target, rate in duck_rows(
            odd, "SELECT conversion_date, source_currency_key, destination_currency_key, "
                 "source_destination_exchrate FROM currency_conversion_f")[1]:
        if rate and rate > 0 and day:
            stored[source, target].append((day, rate))
            stored[target, source].append((day, rounded(1 / Fraction(rate), 18)))
    expected = {}
    for row in catalog.fx_ingest(spark, odd).where("status = 'accepted'").collect():
        rate = row["source_destination_exchrate"]
        if rate is None:
            continue
        near = [Fraction(other) for day, other in stored[
            row["source_currency_key"], row["destination_currency_key"]]
            if abs((day - row["conversion_date"]).days) <= 30]
        middle = rounded(median(near), 18) if near else None
        verdict = ("not_positive" if rate <= 0 else "unknown" if not near else
                   "far_off" if abs(rate - middle) * 10 > middle else "plausible")
        expected[row["submission_id"]] = (rate, len(near), middle, verdict)
    got = {row[0]: tuple(row)[1:] for row in catalog.fx_screen_submissions(spark, odd).collect()}
    assert got == expected
    assert {row[3] for row in got.values()} == {"plausible", "far_off", "not_positive"}

    t = Tables(spark, odd)
    alone = rate_api.screen_submissions(t.rate_submissions, t.currency_d,
                                        t.currency_conversion_f.limit(0)).collect()
    assert {row["verdict"] for row in alone} == {"unknown", "not_positive"}
    assert {(row["neighbours"], row["expected"]) for row in alone} == {(0, None)}
