"""Reports on services over time: recurring revenue, expected renewals, days billed twice or never.

A prepaid item names the days it pays for. The reports follow only the days on which something
changes, so their work doesn't grow with the length of the periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.functions.dates import month_start
from ratebook.functions.decimals import share
from ratebook.plans.billing_reports import MONEY, service_period

DOMAIN_ITEMS = ("DomainRegister", "DomainTransfer", "Domain")
HOSTING_ITEMS = ("Hosting",)
UNBILLED_LABELS = ("Cancelled", "Refunded")
FORECAST_MONTHS = 12
SERVICE = ["userid", "service", "relid"]


def months_from(first: Column, last: Column) -> Column:
    """Calendar months from the month of one date to that of another."""
    return (F.year(last) - F.year(first)) * 12 + F.month(last) - F.month(first)


def prepaid_items(stg_invoice: DataFrame) -> DataFrame:
    """Items that name a service period, with its ``first_day``, the day ``after`` it and its
    ``cycle``, the months from one to the other, at least 1."""
    items = stg_invoice.withColumn("period", service_period(F.col("description"))).where(
        "period is not null")
    first, after = F.col("period.first_day"), F.date_add("period.last_day", 1)
    return items.select(*stg_invoice.columns, first.alias("first_day"), after.alias("after"),
                        F.greatest(months_from(first, after), F.lit(1)).alias("cycle"))


def service_of(kind: Column) -> Column:
    """The service that an item type bills, NULL for other items."""
    return (F.when(kind.isin(*DOMAIN_ITEMS), F.lit("domain"))
            .when(kind.isin(*HOSTING_ITEMS), F.lit("hosting")))


def recurring_revenue(stg_invoice: DataFrame, billing_exports: DataFrame) -> DataFrame:
    """Monthly recurring revenue and what moved it, up to the last month the exports cover.

    An item brings an equal part of its amount in each month whose last day its period holds. A
    customer's revenue rises and falls where periods start and end; these changes are summed per
    customer and month first, then followed through time. It is never below 0.
    """
    counted = prepaid_items(stg_invoice.where("amount is not null")).groupBy(
        "userid", "amount", "cycle", month_start(F.col("first_day")).alias("start"),
        month_start(F.col("after")).alias("stop")).agg(F.count("*").alias("items"))
    part = share(F.col("amount"), F.lit(1), F.col("cycle")) * F.col("items")
    changes = counted.where("start < stop").select("userid", F.inline(F.array(
        F.struct(F.col("start").alias("month"), part.alias("change")),
        F.struct(F.col("stop").alias("month"), (-part).alias("change")))))
    changes = changes.groupBy("userid", "month").agg(F.sum("change").cast(MONEY).alias("change"))

    customer = Window.partitionBy("userid").orderBy("month")
    until_now = customer.rowsBetween(Window.unboundedPreceding, 0)
    earlier = customer.rowsBetween(Window.unboundedPreceding, -1)
    revenue = changes.select("userid", "month", F.greatest(
        F.sum("change").over(until_now), F.lit(0)).cast(MONEY).alias("now"))
    moved = revenue.select(
        "month", "now", F.coalesce(F.lag("now").over(customer), F.lit(0)).alias("before"),
        F.coalesce(F.max("now").over(earlier) > 0, F.lit(False)).alias("known"))
    rise = F.col("now") - F.col("before")
    from_zero = (F.col("before") == 0) & (rise > 0)

    def total(name: str, amount: Column, condition: Column) -> Column:
        return F.sum(F.when(condition, amount).otherwise(0)).cast(MONEY).alias(name)

    moves = moved.where("now != before").groupBy("month").agg(
        F.sum(F.when(from_zero, 1).when(F.col("now") == 0, -1).otherwise(0)).alias("customers"),
        total("new_revenue", rise, from_zero & ~F.col("known")),
        total("returned", rise, from_zero & F.col("known")),
        total("expansion", rise, (F.col("before") > 0) & (rise > 0)),
        total("contraction", -rise, (F.col("now") > 0) & (rise < 0)),
        total("churn", -rise, F.col("now") == 0))

    ended = billing_exports.agg(F.add_months(
        month_start(F.date_add(F.max("exported_on"), 1)), -1).alias("last"))
    months = moves.agg(F.min("month").alias("first")).join(ended, F.expr("first <= last")).select(
        F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    amounts = ["new_revenue", "returned", "expansion", "contraction", "churn"]
    filled = months.join(moves, "month", "left").fillna(0, ["customers", *amounts])
    # One row per calendar month from here on, so a single task can follow them.
    so_far = Window.partitionBy(F.lit(0)).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    change = F.expr("new_revenue + returned + expansion - contraction - churn")
    closing = F.sum(change).over(so_far)
    return filled.select(
        "month", F.sum("customers").over(so_far).alias("customers"),
        (closing - change).cast(MONEY).alias("opening"), *amounts,
        closing.cast(MONEY).alias("closing"))


def renewal_forecast(domain: DataFrame, hosting: DataFrame, stg_invoice: DataFrame,
                     billing_exports: DataFrame) -> DataFrame:
    """Bills and amounts to expect per month and service for a year from the latest export.

    ``domain`` and ``hosting`` are the typed tables of the staging load. Active services due after
    the export renew at the price and cycle of their latest prepaid item. One without such an item
    is billed once, at an unknown price.
    """
    exported = billing_exports.agg(F.max("exported_on")).scalar()
    services = domain.select("userid", F.lit("domain").alias("service"), F.col("id").alias("relid"),
                             "status", "nextduedate").union(
        hosting.select("userid", F.lit("hosting"), "id", "domainstatus", "nextduedate"))
    due = services.where((F.col("status") == "Active") & (F.col("nextduedate") > exported)).select(
        *SERVICE, months_from(exported, F.col("nextduedate")).alias("next")).where(
        F.col("next") < FORECAST_MONTHS)
    items = prepaid_items(stg_invoice.where("amount is not null and relid is not null").where(
        service_of(F.col("type")).isNotNull()))
    latest = items.groupBy("userid", service_of(F.col("type")).alias("service"), "relid").agg(
        F.max(F.struct("first_day", "after", "amount", "cycle")).alias("latest"))
    cycle = F.coalesce("latest.cycle", F.lit(FORECAST_MONTHS))
    bills = due.join(latest, SERVICE, "left").select(
        "service", F.col("latest.amount").alias("price"),
        F.explode(F.sequence(F.col("next"), F.lit(FORECAST_MONTHS - 1), cycle)).alias("ahead"))
    expected = bills.groupBy("service", "ahead").agg(
        F.count("*").alias("bills"), F.sum("price").cast(MONEY).alias("expected"),
        F.count_if(F.col("price").isNull()).alias("unpriced"))
    months = billing_exports.agg(month_start(F.max("exported_on")).alias("start")).where(
        "start is not null").select("start", F.explode(F.sequence(
            F.lit(0), F.lit(FORECAST_MONTHS - 1))).alias("ahead")).select(
        "*", F.explode(F.array(F.lit("domain"), F.lit("hosting"))).alias("service"))
    return months.join(expected, ["service", "ahead"], "left").fillna(
        0, ["bills", "expected", "unpriced"]).select(
        F.add_months("start", F.col("ahead")).alias("month"), "service", "bills", "expected",
        "unpriced")


def period_gaps(stg_invoice: DataFrame) -> DataFrame:
    """Runs of days for which a service was not billed, or was billed more than once.

    Looks at the days from a service's first billed day to its last. Cancelled and refunded items
    bill nothing; exact copies of an item count once.
    """
    items = stg_invoice.where(F.col("relid").isNotNull() & service_of(F.col("type")).isNotNull()
                              & ~F.coalesce(F.col("invoice_label").isin(*UNBILLED_LABELS),
                                            F.lit(False))).distinct()
    changes = prepaid_items(items).select(
        "userid", service_of(F.col("type")).alias("service"), "relid", F.inline(F.array(
            F.struct(F.col("first_day").alias("first_day"), F.lit(1).alias("change")),
            F.struct(F.col("after").alias("first_day"), F.lit(-1).alias("change")))))
    changes = changes.groupBy(*SERVICE, "first_day").agg(F.sum("change").alias("change"))
    days = Window.partitionBy(*SERVICE).orderBy("first_day")
    bills = F.sum("change").over(days.rowsBetween(Window.unboundedPreceding, 0))
    problem = F.when(bills == 0, "unbilled").when(bills > 1, "double").otherwise("none")
    states = changes.select(*SERVICE, "first_day", problem.alias("problem"))
    runs = states.withColumn("before", F.lag("problem").over(days)).where(
        "before is null or before != problem")
    last = F.date_sub(F.lead("first_day").over(days), 1)
    return runs.withColumn("last_day", last).where(
        "problem != 'none' and last_day is not null").select(
        *SERVICE, "problem", "first_day", "last_day",
        (F.datediff("last_day", "first_day") + 1).alias("days"))
