"""Hosting-billing jobs over the domain, hosting-plan and invoice-item exports.

Invoice items are a bag: repeated rows are legal and every job keeps them.
Dates arrive as day-first text and are parsed with
:func:`ratebook.functions.dates.parse_day_first`; text that is not a real date
becomes NULL. One reseller account holds a large share of all items, so jobs
aggregate per customer (with map-side partial aggregation) before any join on
the customer.
"""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.functions.dates import month_start, parse_day_first
from ratebook.functions.text import domain_match_name
from ratebook.operators.heavy_hitters import frequent_values
from ratebook.operators.joins import all_pairs
from ratebook.operators.ordering import mark_first

# Invoice item types that refer to a domain, and to a hosting plan.
DOMAIN_ITEM_TYPES = ("DomainRegister", "DomainTransfer", "Domain")
HOSTING_ITEM_TYPES = ("Hosting", "Upgrade")

INVOICE_COLUMNS = ["invoiceid", "userid", "type", "relid", "description", "amount",
                   "duedate", "invoice_label"]
# Order of a customer's items for one product: due date, then the other columns.
ITEM_ORDER = ["duedate", "invoiceid", "type", "description", "amount", "invoice_label"]
# A label is only written where these are all present.
LABEL_REQUIRED = ["invoiceid", "relid", "type", "description"]


def typed_invoice(stg_invoice: DataFrame) -> DataFrame:
    """Invoice items with the due date parsed (NULL when not a real date)."""
    return stg_invoice.select(*[parse_day_first(F.col(c)).alias(c) if c == "duedate" else F.col(c)
                                for c in INVOICE_COLUMNS])


def label_purchases(invoice: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Add ``purchase_type``: 'new' for a customer's first item of a product, else 'renew'.

    A product is (userid, relid) - the item type is not part of it, so a domain
    and a hosting plan sharing a relid count as one product; a NULL relid forms
    one group. Items are ordered by due date, then invoiceid, type,
    description, amount and invoice_label, NULLs last. Identical rows each take
    their own place. Rows missing invoiceid, relid, type or description get a
    NULL label but still take their place, so their group may have no 'new'.
    ``invoice`` has typed columns (``duedate`` a date) and must come from a
    deterministic narrow pipeline (see :func:`~ratebook.operators.ordering.mark_first`),
    or carry its own unique row id. Columns named in ``keep`` are carried through.
    """
    marked = mark_first(invoice.select(*INVOICE_COLUMNS, *keep), ["userid", "relid"],
                        ITEM_ORDER, "_first")
    missing = F.lit(False)
    for c in LABEL_REQUIRED:
        missing = missing | F.col(c).isNull()
    label = F.when(missing, F.lit(None).cast("string")) \
        .when(F.col("_first"), F.lit("new")).otherwise(F.lit("renew"))
    return marked.select(*INVOICE_COLUMNS, label.alias("purchase_type"), *keep)


def _positioned(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """First ``n`` rows in ``order`` numbered 1..n as ``position``."""
    top = df.orderBy(*order).limit(n)
    # At most n rows remain, so a window over all of them is a single small task.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      *df.columns)


def _item_order() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in ITEM_ORDER]


def customer_history(stg_invoice: DataFrame, userid: int = 1001, n: int = 10) -> DataFrame:
    """One customer's first ``n`` items by due date with their purchase labels.

    Labels depend only on the customer's own items, so the customer is selected
    before labelling.
    """
    own = typed_invoice(stg_invoice.where(F.col("userid") == F.lit(userid)))
    return _positioned(label_purchases(own), _item_order(), n)


def _month_bounds(year: int, month: int) -> tuple[dt.date, dt.date]:
    start = dt.date(year, month, 1)
    end = dt.date(year + (month == 12), month % 12 + 1, 1)
    return start, end


def _due_in_month(year: int, month: int) -> Column:
    start, end = _month_bounds(year, month)
    return (F.col("duedate") >= F.lit(start)) & (F.col("duedate") < F.lit(end))


def _mentions_year(year: int) -> Column:
    # Cheap text pre-filter that can be evaluated before date parsing.
    return F.col("duedate").contains(f"/{year:04d}")


def top_invoiced_users(stg_invoice: DataFrame, year: int = 2018, month: int = 8,
                       n: int = 10) -> DataFrame:
    """The ``n`` customers with most items due in one calendar month (ties by userid)."""
    due = typed_invoice(stg_invoice.where(_mentions_year(year))).where(_due_in_month(year, month))
    counts = due.groupBy("userid").agg(F.count(F.lit(1)).alias("invoice_count"))
    return counts.orderBy(F.col("invoice_count").desc(), F.col("userid").asc()).limit(n)


def user_month_invoices(stg_invoice: DataFrame, userid: int = 1001, year: int = 2018,
                        month: int = 8, n: int = 10) -> DataFrame:
    """One customer's first ``n`` items due in one calendar month, numbered by position."""
    own = stg_invoice.where((F.col("userid") == F.lit(userid)) & _mentions_year(year))
    due = typed_invoice(own).where(_due_in_month(year, month))
    return _positioned(due, _item_order(), n)


def _domains_per_user_type(stg_domain: DataFrame, status: str) -> DataFrame:
    return (stg_domain.where(F.col("status") == F.lit(status))
            .groupBy("userid", F.col("type").alias("product_type"))
            .agg(F.count(F.lit(1)).alias("_domains")))


def active_revenue(stg_invoice: DataFrame, stg_domain: DataFrame,
                   due_date: dt.date = dt.date(2019, 10, 1), status: str = "Active",
                   n: int = 10) -> DataFrame:
    """Revenue and item count per domain type for items due on ``due_date`` whose
    customer holds a domain with ``status``; the top ``n`` by revenue.

    Each item counts once per matching domain of its customer, whatever it
    billed (the pairing is on the customer alone). Items are summed per
    customer and domains counted per (customer, type) before the join, so the
    fan-out is a multiplication rather than materialised pairs.
    Order: total_revenue descending with NULL first, then product_type with NULL first.
    """
    items = typed_invoice(stg_invoice.where(_mentions_year(due_date.year))) \
        .where(F.col("duedate") == F.lit(due_date))
    return revenue_per_type(items, stg_domain, status) \
        .orderBy(F.col("total_revenue").desc_nulls_first(), F.col("product_type").asc_nulls_first()) \
        .limit(n)


def revenue_per_type(items: DataFrame, domains: DataFrame, status: str,
                     group: tuple[str, ...] = ()) -> DataFrame:
    """Sum and count ``items`` per domain type of their customers' ``status`` domains.

    Items are pre-aggregated per customer (and ``group``) and domains counted per
    (customer, type), so each customer pairs once and the per-domain fan-out is
    a multiplication of counts.
    """
    per_user = items.groupBy("userid", *group).agg(
        F.sum("amount").alias("_revenue"), F.count("invoiceid").alias("_items"))
    paired = per_user.join(_domains_per_user_type(domains, status), "userid")
    return paired.groupBy(*group, "product_type").agg(
        F.sum(F.col("_revenue") * F.col("_domains")).cast("decimal(28,2)").alias("total_revenue"),
        F.sum(F.col("_items") * F.col("_domains")).cast("long").alias("total_invoices"))


def revenue_by_month(stg_invoice: DataFrame, stg_domain: DataFrame,
                     status: str = "Active") -> DataFrame:
    """Monthly revenue and item counts per domain type for customers holding a
    domain with ``status``, over every parsed due date (same pairing rule as
    :func:`active_revenue`)."""
    items = typed_invoice(stg_invoice).where(F.col("duedate").isNotNull()) \
        .withColumn("month", month_start(F.col("duedate")))
    return revenue_per_type(items, stg_domain, status, ("month",)) \
        .select("month", "product_type", "total_revenue", "total_invoices")


def domain_hosting(stg_domain: DataFrame, stg_hosting: DataFrame) -> DataFrame:
    """Every domain beside every hosting plan of the same customer (inner join, no limit)."""
    d = stg_domain.select(
        F.col("id").alias("domain_id"), F.col("userid").alias("domain_userid"),
        F.col("type").alias("domain_type"), F.col("domain").alias("domain_name"),
        parse_day_first(F.col("registrationdate")).alias("domain_registrationdate"),
        F.col("status").alias("domain_status"),
        parse_day_first(F.col("nextduedate")).alias("domain_nextduedate"))
    h = stg_hosting.select(
        F.col("userid").alias("domain_userid"),
        F.col("id").alias("hosting_id"), F.col("packageid").alias("hosting_packageid"),
        parse_day_first(F.col("regdate")).alias("hosting_regdate"),
        F.col("domain").alias("hosting_domain"), F.col("domainstatus").alias("hosting_domainstatus"),
        parse_day_first(F.col("nextduedate")).alias("hosting_nextduedate"))
    return all_pairs(h, d, "domain_userid").select(
        *d.columns, *[c for c in h.columns if c != "domain_userid"])


def domain_invoices(stg_domain: DataFrame, stg_invoice: DataFrame) -> DataFrame:
    """Every domain beside every invoice item of the same customer (inner join, no limit)."""
    d = stg_domain.select(
        F.col("id").alias("domain_id"), F.col("userid").alias("domain_userid"),
        F.col("type").alias("domain_type"), F.col("domain").alias("domain_name"),
        parse_day_first(F.col("registrationdate")).alias("domain_registrationdate"),
        F.col("status").alias("domain_status"),
        parse_day_first(F.col("nextduedate")).alias("domain_nextduedate"))
    i = stg_invoice.select(
        F.col("userid").alias("domain_userid"),
        F.col("invoiceid").alias("invoice_id"), F.col("type").alias("invoice_type"),
        F.col("relid").alias("invoice_relid"), F.col("description").alias("invoice_description"),
        F.col("amount").alias("invoice_amount"),
        parse_day_first(F.col("duedate")).alias("invoice_duedate"),
        F.col("invoice_label"))
    return all_pairs(i, d, "domain_userid").select(
        *d.columns, *[c for c in i.columns if c != "domain_userid"])


def new_renew_revenue(labelled: DataFrame) -> DataFrame:
    """Items, amount and distinct customers per (due month, purchase_type)."""
    return labelled.groupBy(month_start(F.col("duedate")).alias("month"), "purchase_type").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("amount").cast("decimal(28,2)").alias("amount"),
        F.count_distinct("userid").alias("users"))


def product_renewals(labelled: DataFrame) -> DataFrame:
    """Renewal rates per product type and first-purchase year.

    A product is a (userid, relid) group with a 'new' item; its type and year
    are those of that item (the year is NULL when its due date is unknown).
    ``products`` counts them, ``renewed`` those with at least one 'renew'
    item, ``renewal_items`` all their 'renew' items, and ``renewal_rate`` is
    renewed / products. Groups are summarised with partial aggregation, so a
    customer with many items never lands in one task.
    """
    is_new = F.col("purchase_type") == F.lit("new")
    per_product = labelled.groupBy("userid", "relid").agg(
        F.max(F.when(is_new, F.struct(F.col("type").alias("product_type"),
                                      F.year("duedate").alias("first_year")))).alias("_first"),
        F.count_if(F.col("purchase_type") == F.lit("renew")).alias("_renewals"))
    products = per_product.where(F.col("_first").isNotNull())
    return products.groupBy(F.col("_first.product_type").alias("product_type"),
                            F.col("_first.first_year").alias("first_year")).agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("_renewals") > 0).alias("renewed"),
        F.sum("_renewals").cast("long").alias("renewal_items"),
        (F.count_if(F.col("_renewals") > 0) / F.count(F.lit(1))).cast("double")
        .alias("renewal_rate"))


def orphan_items(stg_invoice: DataFrame, stg_domain: DataFrame,
                 stg_hosting: DataFrame) -> DataFrame:
    """Domain and hosting items whose service does not exist for the same customer.

    reason: 'null_relid' (no relid), 'no_service' (no service row with that
    id), 'other_user' (the id exists, but for other customers only).
    """
    def check(types: tuple[str, ...], services: DataFrame) -> DataFrame:
        owned = services.select(F.col("id").alias("relid"), "userid").distinct() \
            .withColumn("_owned", F.lit(True))
        known = services.select(F.col("id").alias("relid")).distinct() \
            .withColumn("_known", F.lit(True))
        items = stg_invoice.where(F.col("type").isin(*types)) \
            .select("invoiceid", "userid", "type", "relid")
        flagged = items.join(owned, ["relid", "userid"], "left").join(known, "relid", "left")
        reason = (F.when(F.col("relid").isNull(), F.lit("null_relid"))
                  .when(F.col("_owned").isNotNull(), F.lit(None).cast("string"))
                  .when(F.col("_known").isNotNull(), F.lit("other_user"))
                  .otherwise(F.lit("no_service")))
        return flagged.select("invoiceid", "userid", "type", "relid", reason.alias("reason")) \
            .where(F.col("reason").isNotNull())

    return check(DOMAIN_ITEM_TYPES, stg_domain).unionByName(check(HOSTING_ITEM_TYPES, stg_hosting))


def duplicate_items(stg_invoice: DataFrame) -> DataFrame:
    """Invoice items exported more than once, identical in every column, with ``copies``."""
    return (stg_invoice.groupBy(*INVOICE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def user_summary(stg_domain: DataFrame, stg_hosting: DataFrame,
                 stg_invoice: DataFrame) -> DataFrame:
    """Per customer: domains, active domains, hosting plans, items, amount billed
    and first and last due date. Each table is aggregated per customer first;
    the three summaries are then combined with one more aggregation."""
    zero = F.lit(0).cast("long")
    no_money = F.lit(None).cast("decimal(28,2)")
    no_date = F.lit(None).cast("date")
    domains = stg_domain.groupBy("userid").agg(
        F.count_distinct("id").alias("domains"),
        F.count_distinct(F.when(F.col("status") == "Active", F.col("id"))).alias("active_domains"))
    hostings = stg_hosting.groupBy("userid").agg(F.count_distinct("id").alias("hostings"))
    items = typed_invoice(stg_invoice).groupBy("userid").agg(
        F.count(F.lit(1)).alias("items"), F.sum("amount").alias("billed"),
        F.min("duedate").alias("first_due"), F.max("duedate").alias("last_due"))
    cols = ["domains", "active_domains", "hostings", "items", "billed", "first_due", "last_due"]
    blank = {"domains": zero, "active_domains": zero, "hostings": zero, "items": zero,
             "billed": no_money, "first_due": no_date, "last_due": no_date}

    def widen(df: DataFrame) -> DataFrame:
        return df.select("userid", *[(F.col(c) if c in df.columns else blank[c]).alias(c)
                                     for c in cols])

    combined = widen(domains).unionByName(widen(hostings)).unionByName(widen(items))
    return combined.groupBy("userid").agg(
        F.sum("domains").cast("long").alias("domains"),
        F.sum("active_domains").cast("long").alias("active_domains"),
        F.sum("hostings").cast("long").alias("hostings"),
        F.sum("items").cast("long").alias("items"),
        F.sum("billed").cast("decimal(28,2)").alias("billed"),
        F.min("first_due").alias("first_due"), F.max("last_due").alias("last_due"))


def invoice_totals(stg_invoice: DataFrame) -> DataFrame:
    """Invoice items rolled up per invoiceid: customers, items, total and due dates.

    Items are dealt out by invoice once, in the session's full number of parts so that each stays
    small. Customers and labels are made distinct apart from the sums, and the three are combined.
    """
    parts = int(stg_invoice.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    items = typed_invoice(stg_invoice.where("invoiceid is not null")).repartition(parts, "invoiceid")
    sums = items.select("invoiceid", "amount", "duedate", F.lit(1).alias("item"))
    users = items.select("invoiceid", "userid").distinct()
    labels = items.select("invoiceid", "invoice_label").distinct()
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), [sums, users, labels]) \
        .groupBy("invoiceid").agg(
            F.min("userid").alias("userid"),
            F.count("userid").alias("users"),
            F.count("item").alias("items"),
            F.sum("amount").cast("decimal(28,2)").alias("total"),
            F.min("duedate").alias("first_due"), F.max("duedate").alias("last_due"),
            F.count("invoice_label").alias("labels"))


def relid_type_conflicts(stg_invoice: DataFrame) -> DataFrame:
    """(userid, relid) products whose items carry more than one item type."""
    is_domain = F.coalesce(F.col("type").isin(*DOMAIN_ITEM_TYPES), F.lit(False))
    is_hosting = F.coalesce(F.col("type") == F.lit("Hosting"), F.lit(False))
    return (stg_invoice.where(F.col("relid").isNotNull())
            .groupBy("userid", "relid").agg(
                F.count_distinct("type").alias("types"),
                F.count(F.lit(1)).alias("items"),
                F.bool_or(is_domain).alias("has_domain"),
                F.bool_or(is_hosting).alias("has_hosting"))
            .where(F.col("types") > 1))


def hosting_domain_links(stg_domain: DataFrame, stg_hosting: DataFrame) -> DataFrame:
    """Each hosting plan linked to the same customer's domain of the same name.

    Names compare trimmed, lower-cased and without one leading 'www.';
    ``domain_id`` is the least matching domain id and ``candidates`` the number
    of distinct matching ids.
    """
    names = (stg_domain.where(F.col("id").isNotNull() & F.col("domain").isNotNull())
             .select("userid", domain_match_name(F.col("domain")).alias("_name"), "id")
             .groupBy("userid", "_name")
             .agg(F.min("id").alias("domain_id"), F.count_distinct("id").alias("candidates")))
    usable = F.col("domain").isNotNull() & (F.trim(F.col("domain")) != F.lit(""))
    hosting = stg_hosting.select(F.col("id").alias("hosting_id"), "userid",
                                 F.col("domain").alias("hosting_domain"),
                                 F.when(usable, domain_match_name(F.col("domain"))).alias("_name"))
    return (hosting.join(names, ["userid", "_name"], "left")
            .select("hosting_id", "userid", "hosting_domain", "domain_id",
                    F.coalesce(F.col("candidates"), F.lit(0)).cast("long").alias("candidates")))


def monthly_users_approx(stg_invoice: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers (HyperLogLog++) and exact item counts per due month."""
    return (typed_invoice(stg_invoice).where(F.col("duedate").isNotNull())
            .groupBy(month_start(F.col("duedate")).alias("month"))
            .agg(F.approx_count_distinct("userid", rsd).alias("users"),
                 F.count(F.lit(1)).alias("items")))


def frequent_users_approx(stg_invoice: DataFrame, share: float = 0.005,
                          slack: float = 0.001, k: int | None = None) -> DataFrame:
    """Customers holding at least ``share`` of all items, with lower-bound counts.

    Every customer at or above ``share`` x N is returned, none below
    (share - slack) x N, and each count is short by at most slack/2 x N.
    """
    k = k or int(2 / slack)
    total = stg_invoice.agg(F.count(F.lit(1))).scalar()
    estimates = frequent_values(stg_invoice, "userid", k)
    return (estimates.where(F.col("estimate") >= F.lit(share - slack) * total)
            .select("userid", F.col("estimate").alias("item_count")))
