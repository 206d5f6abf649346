"""Probability that an invoice gets paid, learned from earlier invoices.

An invoice is a non-null invoiceid; its due date is the least parsed due date
of its items; it counts as paid when 'Paid' is strictly its most frequent
non-null item label. The model trains on invoices due before a cutoff and
scores every invoice due on or after it. Features are computed with Spark
aggregations and joins: the invoice's own items (amounts, item-type mix, due
date position) and its customer's profile (leave-one-out share of paid
invoices before the cutoff, domain and hosting statuses). The classifier is
Spark ML's logistic regression, trained where the data lives.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.plans.billing import typed_invoice
from ratebook.session import checkpoint_root

CUTOFF = dt.date(2022, 1, 1)
ITEM_TYPES = ["Hosting", "Domain", "DomainRegister", "DomainTransfer", "Upgrade", "Addon",
              "LateFee", "AddFunds", "PromoHosting"]
DOMAIN_STATUSES = ["Active", "Expired", "Cancelled", "Transferred Away", "Grace", "Fraud",
                   "Pending", "Pending Transfer"]
HOSTING_STATUSES = ["Active", "Pending", "Suspended", "Terminated", "Cancelled", "Fraud"]
# Pseudo-count that pulls a customer's paid share towards the overall share.
PRIOR_WEIGHT = 5.0


def invoice_outcomes(stg_invoice: DataFrame) -> DataFrame:
    """Per invoice: due date, whether it is labelled, and whether it counts as paid."""
    items = typed_invoice(stg_invoice).where(F.col("invoiceid").isNotNull())
    per_label = (items.where(F.col("invoice_label").isNotNull())
                 .groupBy("invoiceid", "invoice_label").agg(F.count(F.lit(1)).alias("n")))
    votes = per_label.groupBy("invoiceid").agg(
        F.sum(F.when(F.col("invoice_label") == "Paid", F.col("n")).otherwise(0)).alias("_paid_n"),
        F.max(F.when(F.col("invoice_label") != "Paid", F.col("n"))).alias("_other_n"))
    dates = items.groupBy("invoiceid").agg(F.min("duedate").alias("due"))
    return (dates.join(votes, "invoiceid", "left")
            .select("invoiceid", "due",
                    F.col("_paid_n").isNotNull().alias("labelled"),
                    (F.col("_paid_n") > F.coalesce(F.col("_other_n"), F.lit(0)))
                    .cast("double").alias("paid")))


def invoice_features(stg_invoice: DataFrame) -> DataFrame:
    """Per invoice: customer, item counts and amounts, item-type mix and due-date position."""
    items = typed_invoice(stg_invoice).where(F.col("invoiceid").isNotNull())
    type_shares = [F.avg((F.col("type") == t).cast("double")).alias(f"share_{t}")
                   for t in ITEM_TYPES]
    per_invoice = items.groupBy("invoiceid").agg(
        F.min("userid").alias("userid"),
        F.count(F.lit(1)).cast("double").alias("items"),
        F.sum("amount").cast("double").alias("total"),
        F.min("amount").cast("double").alias("min_amount"),
        F.max("amount").cast("double").alias("max_amount"),
        F.avg(F.col("description").isNull().cast("double")).alias("share_no_description"),
        *type_shares)
    return per_invoice.select(
        "*",
        F.signum("total").alias("total_sign"),
        F.log1p(F.abs("total")).alias("log_total"))


def customer_features(stg_domain: DataFrame, stg_hosting: DataFrame) -> DataFrame:
    """Per customer: counts of domains and hosting plans in each status."""
    d = stg_domain.groupBy("userid").agg(
        F.count(F.lit(1)).cast("double").alias("domains"),
        *[F.count_if(F.col("status") == s).cast("double").alias(f"domain_{s}")
          for s in DOMAIN_STATUSES])
    h = stg_hosting.groupBy("userid").agg(
        F.count(F.lit(1)).cast("double").alias("hostings"),
        *[F.count_if(F.col("domainstatus") == s).cast("double").alias(f"hosting_{s}")
          for s in HOSTING_STATUSES])
    return d.join(h, "userid", "full")


def _clean(name: str) -> str:
    return name.replace(" ", "_")


def payment_probabilities(stg_invoice: DataFrame, stg_domain: DataFrame,
                          stg_hosting: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """``(invoiceid, p_paid)`` for every invoice due on or after ``cutoff``."""
    outcomes = invoice_outcomes(stg_invoice).where(F.col("due").isNotNull())
    invoices = outcomes.join(invoice_features(stg_invoice), "invoiceid")
    train_mask = F.col("due") < F.lit(cutoff)

    history = (invoices.where(train_mask & F.col("labelled"))
               .groupBy("userid").agg(F.sum("paid").alias("_h_paid"),
                                      F.count(F.lit(1)).cast("double").alias("_h_n")))
    base_rate = invoices.where(train_mask & F.col("labelled")).agg(F.avg("paid")).scalar()
    # One table of customers and one join: adaptive execution can then split a busy customer.
    customers = history.join(customer_features(stg_domain, stg_hosting), "userid", "full")
    data = invoices.join(customers, "userid", "left")
    own = F.when(train_mask & F.col("labelled"), F.lit(1.0)).otherwise(F.lit(0.0))
    own_paid = F.when(train_mask & F.col("labelled"), F.col("paid")).otherwise(F.lit(0.0))
    # Leave the invoice's own label out of its customer's history.
    h_n = F.coalesce(F.col("_h_n"), F.lit(0.0)) - own
    h_paid = F.coalesce(F.col("_h_paid"), F.lit(0.0)) - own_paid
    data = data.withColumns({
        "history_n": F.log1p(h_n),
        "history_paid_share": (h_paid + F.lit(PRIOR_WEIGHT) * base_rate)
        / (h_n + F.lit(PRIOR_WEIGHT)),
        "due_month": F.month("due").cast("double"),
        "due_day": F.dayofmonth("due").cast("double"),
        "due_days": F.datediff(F.col("due"), F.lit(cutoff)).cast("double"),
    })
    status_cols = (["domains", "hostings"] + [f"domain_{s}" for s in DOMAIN_STATUSES]
                   + [f"hosting_{s}" for s in HOSTING_STATUSES])
    data = data.select(*[F.col(f"`{c}`").alias(_clean(c)) for c in data.columns]).fillna(
        0.0, subset=[_clean(c) for c in status_cols])
    features = (["items", "total", "min_amount", "max_amount", "total_sign", "log_total",
                 "share_no_description", "history_n", "history_paid_share", "due_month", "due_day",
                 "due_days"] + [f"share_{t}" for t in ITEM_TYPES]
                + [_clean(c) for c in status_cols])
    # The optimiser passes over the training rows many times: materialise the
    # feature table once in the shared checkpoint folder instead of recomputing it.
    checkpoint_root(data.sparkSession)
    data = data.fillna(0.0, subset=features).checkpoint(eager=True)

    model = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="paid", maxIter=50, regParam=0.01),
    ]).fit(data.where(train_mask & F.col("labelled")))
    # The fitted weights are few, so scoring is plain arithmetic: no task needs the model object.
    _, scaler, regression = model.stages
    margin = F.lit(float(regression.intercept))
    for name, weight, deviation in zip(features, regression.coefficients, scaler.std):
        if deviation > 0:
            margin = margin + F.col(name) * F.lit(float(weight / deviation))
    return data.where(~train_mask).select(
        "invoiceid", (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).alias("p_paid"))
