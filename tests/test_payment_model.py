"""The payment model ranks held-out invoices (due from 2022 on) better than chance."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from ratebook import catalog
from ratebook.plans.payment_model import invoice_outcomes
from ratebook.sources.tables import Tables


def _auc(y, p):
    ranks = pd.Series(p).rank().values
    pos = y == 1
    n1, n0 = pos.sum(), len(y) - pos.sum()
    return (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_held_out_auc(spark, sf001):
    scores = catalog.invoice_payment_model(spark, sf001)
    truth = invoice_outcomes(Tables(spark, sf001).stg_invoice) \
        .where(F.col("due") >= F.lit("2022-01-01").cast("date"))
    due_later = truth.count()
    assert scores.count() == due_later
    assert scores.select("invoiceid").distinct().count() == due_later
    joined = scores.join(truth.where("labelled"), "invoiceid").toPandas()
    assert joined.p_paid.between(0, 1).all()
    assert _auc(joined.paid.values.astype(int), joined.p_paid.values) >= 0.65
    assert np.isfinite(joined.p_paid.values).all()


def test_scores_need_no_model_object_in_tasks(spark, sf0001):
    scores = catalog.invoice_payment_model(spark, sf0001)
    assert "UDF" not in scores._jdf.queryExecution().executedPlan().toString()
