"""Reports on amounts over time: what is owed, what was earned, what it is in another currency.

Items of equal dates and amounts are counted before anything else is done with them, so the work
follows the number of different prices and days, not the number of items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.functions.dates import month_start, parse_day_first
from ratebook.functions.decimals import in_currency, share
from ratebook.plans import fx

# A service period in an item's description, for example "(04/09/2011 - 03/09/2012)".
PERIOD_PATTERN = r"\((\d{1,2}/\d{1,2}/\d{4}) - (\d{1,2}/\d{1,2}/\d{4})\)"
OPEN_LABELS = ("Unpaid", "Collections")
# Parts of what is owed, by days from the due date to the export: name, first and last day.
OVERDUE_PARTS = (("not_due", None, -1), ("overdue_30", 0, 30), ("overdue_60", 31, 60),
                 ("overdue_90", 61, 90), ("overdue_older", 91, None))
MONEY = "decimal(28,2)"


def service_period(description: Column) -> Column:
    """The last period in a description, as a struct of two dates; NULL without a real one.

    Both must be calendar dates, the first not after the second.
    """
    starts, ends = [F.regexp_extract_all(description, F.lit(PERIOD_PATTERN), F.lit(i))
                    for i in (1, 2)]
    periods = F.zip_with(starts, ends, lambda start, end: F.struct(
        parse_day_first(start).alias("first_day"), parse_day_first(end).alias("last_day")))
    return F.try_element_at(F.filter(
        periods, lambda period: period["first_day"] <= period["last_day"]), F.lit(-1))


def earned_revenue(stg_invoice: DataFrame) -> DataFrame:
    """Revenue earned per calendar month and item type.

    An item is earned evenly over the days of its service period, or on its due date if it names
    none. By the end of each month the part for the days passed is rounded to two places; a month
    earns what that adds, so all months together earn the whole amount. Items without any date
    are in month NULL.
    """
    due = parse_day_first(F.col("duedate"))
    period = F.coalesce(service_period(F.col("description")), F.when(due.isNotNull(), F.struct(
        due.alias("first_day"), due.alias("last_day"))))
    counted = stg_invoice.select("type", "amount", period.alias("period")).groupBy(
        "type", "amount", "period").agg(F.count("*").alias("items"))
    first, last = F.col("period.first_day"), F.col("period.last_day")
    days = F.datediff(last, first) + 1
    months = F.when(first.isNotNull(), F.sequence(
        month_start(first), month_start(last), F.expr("interval 1 month")))
    spread = counted.select("*", F.explode_outer(months).alias("month"))

    def earned_by(day: Column) -> Column:
        passed = F.greatest(F.datediff(F.least(day, last), first) + 1, F.lit(0))
        return share(F.col("amount"), passed, days)

    earned = F.when(first.isNull(), F.col("amount")).otherwise(
        earned_by(F.last_day("month")) - earned_by(F.date_sub("month", 1)))
    return spread.groupBy("month", "type").agg(
        F.sum("items").alias("items"), F.sum(earned * F.col("items")).cast(MONEY).alias("earned"))


def receivables_aging(stg_invoice: DataFrame, billing_exports: DataFrame) -> DataFrame:
    """What each customer owes on the day of the latest export, by how long it is overdue.

    Open items are those labelled Unpaid or Collections. NULL amounts count as 0.
    """
    exported = billing_exports.agg(F.max("exported_on")).scalar()
    items = stg_invoice.where(F.col("invoice_label").isin(*OPEN_LABELS)).select(
        "userid", F.coalesce("amount", F.lit(0).cast("decimal(18,2)")).alias("amount"),
        F.datediff(exported, parse_day_first(F.col("duedate"))).alias("age"))

    def part(name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("amount")).otherwise(0)).cast(MONEY).alias(name)

    def between(first: int | None, last: int | None) -> Column:
        age = F.col("age")
        return (F.lit(True) if first is None else age >= first) & (
            F.lit(True) if last is None else age <= last)

    return items.groupBy("userid").agg(
        F.count("*").alias("items"), F.sum("amount").cast(MONEY).alias("owed"),
        *[part(name, between(first, last)) for name, first, last in OVERDUE_PARTS],
        part("undated", F.col("age").isNull()))


def converted_revenue(stg_invoice: DataFrame, rates: DataFrame, billed_in: int,
                      reported_in: int) -> DataFrame:
    """Revenue per month of due date, as billed and in another currency.

    Each item is converted at the rate nearest to its due date and rounded to two places, halves
    away from zero. ``unconverted`` counts items with an amount but no rate.
    """
    counted = stg_invoice.select(parse_day_first(F.col("duedate")).alias("date"), "amount").where(
        "date is not null").groupBy("date", "amount").agg(F.count("*").alias("n"))
    asked = counted.select("date", F.lit(billed_in).alias(fx.REQUEST_PAIR[0]),
                           F.lit(reported_in).alias(fx.REQUEST_PAIR[1]))
    both = rates.where(F.col("source_currency_key").isin(billed_in, reported_in)
                       & F.col("destination_currency_key").isin(billed_in, reported_in))
    priced = counted.join(fx.nearest_quotes(asked, both).select("date", "rate"), "date", "left")
    converted = in_currency(F.col("amount"), F.col("rate"))
    return priced.groupBy(month_start(F.col("date")).alias("month")).agg(
        F.sum("n").alias("items"),
        F.sum(F.col("amount") * F.col("n")).cast(MONEY).alias("billed"),
        F.sum(converted * F.col("n")).cast("decimal(38,2)").alias("converted"),
        F.sum(F.when(F.col("amount").isNotNull() & F.col("rate").isNull(), F.col("n"))
              .otherwise(0)).alias("unconverted"))
