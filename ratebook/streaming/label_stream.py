"""Purchase labels kept current while invoice items stream in.

Merge-on-read: every micro-batch appends its items, the products whose first
item changed, and the label changes it causes; nothing already written is
rewritten. A product's first item can only move to an earlier one, so a batch
needs just the touched products' state:

* items/batch_id=N   - the batch's typed items with a stable row id (batch, row)
* firsts/batch_id=N  - (userid, relid) -> ordering key, row id and label mask of
                       the product's first item, for products whose first changed
* labels/batch_id=N  - (row id, purchase_type) set or changed by the batch: the
                       new items' labels and 'renew' for a first item overtaken
                       by an earlier-dated arrival

The labelled table is the items joined with each row's latest label. Cost per
batch is the batch plus the touched products' state rows - a customer holding
a large share of all items is never rewritten. Replaying batch N ignores the
state written by N itself and overwrites N's folders, so a replay changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.operators.ordering import ROW_ID, nulls_last_key
from ratebook.plans import billing
from ratebook.session import checkpoint_root
from ratebook.streaming.common import (BATCH_COL, read_batches, run_until_caught_up,
                                       write_batch)

GROUP = ["userid", "relid"]


def _same_group(a: DataFrame, b: DataFrame) -> Column:
    # A NULL relid is a product of its own, so match it null-safely.
    return (a["userid"] == b["userid"]) & a["relid"].eqNullSafe(b["relid"])


class LabelStream:
    """Invoice items in, a labelled invoice table out (see the module notes)."""

    def __init__(self, spark: SparkSession, workdir: str):
        self.spark = spark
        self.workdir = workdir.rstrip("/")
        self.items_path = f"{self.workdir}/items"
        self.firsts_path = f"{self.workdir}/firsts"
        self.labels_path = f"{self.workdir}/labels"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        masked = F.lit(False)
        for c in billing.LABEL_REQUIRED:
            masked = masked | F.col(c).isNull()
        items = (billing.typed_invoice(batch)
                 .withColumn(ROW_ID, F.struct(F.lit(batch_id).cast("long").alias("batch"),
                                              F.monotonically_increasing_id().alias("row")))
                 .withColumn("_masked", masked))
        # Materialise once so the row ids are fixed for every use below.
        items = items.checkpoint(eager=True)
        first = F.struct(nulls_last_key(*billing.ITEM_ORDER, F.col(ROW_ID)).alias("k"),
                         F.col(ROW_ID).alias("row_id"), F.col("_masked").alias("masked"))
        batch_firsts = items.groupBy(*GROUP).agg(F.min(first).alias("first"))

        earlier = read_batches(self.spark, self.firsts_path, before=batch_id)
        if earlier is None:
            merged = batch_firsts.select(*GROUP, F.col("first").alias("new_first"),
                                         F.lit(None).cast(batch_firsts.schema["first"].dataType)
                                         .alias("old_first"))
        else:
            groups = batch_firsts.select(*GROUP)
            old = earlier.join(groups, _same_group(earlier, groups), "left_semi") \
                .groupBy(*GROUP).agg(F.min("first").alias("old_first"))
            b, o = batch_firsts.alias("b"), old.alias("o")
            merged = b.join(o, _same_group(b, o), "left").select(
                F.col("b.userid").alias("userid"), F.col("b.relid").alias("relid"),
                F.least(F.col("b.first"), F.col("o.old_first")).alias("new_first"),
                F.col("o.old_first").alias("old_first"))
        merged = merged.checkpoint(eager=True)
        changed = merged.where(F.col("old_first").isNull()
                               | (F.col("new_first.row_id") != F.col("old_first.row_id")))

        winners = changed.select(F.col("new_first.row_id").alias(ROW_ID),
                                 F.lit(True).alias("_first"))
        fresh = items.join(winners, ROW_ID, "left").select(
            ROW_ID,
            F.when(F.col("_masked"), F.lit(None).cast("string"))
            .when(F.col("_first").isNotNull(), F.lit("new"))
            .otherwise(F.lit("renew")).alias("purchase_type"))
        demoted = (changed.where(F.col("old_first").isNotNull() & ~F.col("old_first.masked"))
                   .select(F.col("old_first.row_id").alias(ROW_ID),
                           F.lit("renew").alias("purchase_type")))

        write_batch(items.drop("_masked"), self.items_path, batch_id)
        write_batch(fresh.unionByName(demoted), self.labels_path, batch_id)
        write_batch(changed.select(*GROUP, F.col("new_first").alias("first")),
                    self.firsts_path, batch_id)

    def run(self, items_stream: DataFrame) -> None:
        checkpoint_root(self.spark)
        run_until_caught_up(items_stream, f"{self.workdir}/checkpoint", self.process)

    def labelled(self) -> DataFrame:
        labels = self.spark.read.parquet(self.labels_path).groupBy(ROW_ID).agg(
            F.max_by("purchase_type", BATCH_COL).alias("purchase_type"))
        items = self.spark.read.parquet(self.items_path)
        return items.join(labels, ROW_ID, "left").select(*billing.INVOICE_COLUMNS,
                                                         "purchase_type")
