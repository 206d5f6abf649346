"""Declared schemas of the tables the jobs read and write. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

RATE = T.DecimalType(27, 18)
MONEY = T.DecimalType(18, 2)


def _fields(*spec: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


CURRENCY = _fields(
    ("currency_key", T.IntegerType()),
    ("currency_code", T.StringType()),
    ("currency_name", T.StringType()),
    ("currency_symbol", T.StringType()),
)

RATE_COLUMNS = [
    "source_destination_exchrate", "destination_source_exchrate",
    "source_destination_month_avg", "destination_source_month_avg",
    "source_destination_year_avg", "destination_source_year_avg",
]
RATE_KEY = ["conversion_date", "source_currency_key", "destination_currency_key"]
PAIR = ["source_currency_key", "destination_currency_key"]

CONVERSION_RATES = _fields(
    ("conversion_date", T.DateType()),
    ("source_currency_key", T.IntegerType()),
    ("destination_currency_key", T.IntegerType()),
    *[(name, RATE) for name in RATE_COLUMNS],
    ("exchgrates_source", T.StringType()),
)
RATE_TABLE_COLUMNS = [f.name for f in CONVERSION_RATES.fields]

RATE_SUBMISSIONS = _fields(
    ("submission_id", T.LongType()),
    ("received_at", T.TimestampType()),
    ("payload", T.StringType()),
)

CONVERSION_REQUESTS = _fields(
    ("request_id", T.LongType()),
    ("amount", T.IntegerType()),
    ("date", T.DateType()),
    ("source_currency", T.IntegerType()),
    ("destination_currency", T.IntegerType()),
    ("requested_at", T.TimestampType()),
)

RATE_LOOKUPS = _fields(
    ("lookup_id", T.LongType()),
    ("conversion_date", T.DateType()),
    ("source_currency_key", T.IntegerType()),
    ("destination_currency_key", T.IntegerType()),
)

# Units of each currency for one unit of the hub currency.
HUB_QUOTES = _fields(
    ("quote_date", T.DateType()),
    ("currency_key", T.IntegerType()),
    ("units_per_hub", RATE),
)

BILLING_EXPORTS = _fields(
    ("export_id", T.LongType()),
    ("exported_on", T.DateType()),
)

STG_DOMAIN = _fields(
    ("id", T.LongType()),
    ("userid", T.LongType()),
    ("type", T.StringType()),
    ("registrationdate", T.StringType()),
    ("domain", T.StringType()),
    ("status", T.StringType()),
    ("nextduedate", T.StringType()),
)

STG_HOSTING = _fields(
    ("id", T.LongType()),
    ("userid", T.LongType()),
    ("packageid", T.LongType()),
    ("regdate", T.StringType()),
    ("domain", T.StringType()),
    ("domainstatus", T.StringType()),
    ("nextduedate", T.StringType()),
)

STG_INVOICE = _fields(
    ("invoiceid", T.LongType()),
    ("userid", T.LongType()),
    ("type", T.StringType()),
    ("relid", T.LongType()),
    ("description", T.StringType()),
    ("amount", MONEY),
    ("duedate", T.StringType()),
    ("invoice_label", T.StringType()),
)

# Typed billing tables written by the staging load: day-first text becomes dates.
DOMAIN_DATE_COLUMNS = ["registrationdate", "nextduedate"]
HOSTING_DATE_COLUMNS = ["regdate", "nextduedate"]
INVOICE_DATE_COLUMNS = ["duedate"]

# Character limits of the typed tables (trailing blanks ignored).
CURRENCY_LIMITS = {"currency_code": 3, "currency_name": 200, "currency_symbol": 4}
RATE_SOURCE_LIMIT = 255
DOMAIN_LIMITS = {"type": 25, "domain": 250, "status": 20}
HOSTING_LIMITS = {"domain": 250, "domainstatus": 50}
INVOICE_LIMITS = {"type": 50, "description": 500, "invoice_label": 50}

TABLES = {
    "currency_d": CURRENCY,
    "currency_conversion_f": CONVERSION_RATES,
    "rate_submissions": RATE_SUBMISSIONS,
    "conversion_requests": CONVERSION_REQUESTS,
    "rate_lookups": RATE_LOOKUPS,
    "hub_quotes": HUB_QUOTES,
    "billing_exports": BILLING_EXPORTS,
    "stg_domain": STG_DOMAIN,
    "stg_hosting": STG_HOSTING,
    "stg_invoice": STG_INVOICE,
}
