"""Sales lines held back until their customer's record has arrived.

Sales and customer rows arrive on two streams, in any relation to each other.
The warehouse keeps which customers have arrived and which lines still wait for
one, however long that takes.  Each micro-batch joins its new lines and the
waiting ones with the customers known by then, so a customer with a large share of
all sales is split over tasks like in any other join.

One commit publishes what a batch changes together with the batch's number.  A
batch that is replayed after a stop is skipped if it took effect before; each line
is therefore released exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from layerhouse.operators.joins import busy_keys, left_join_spread
from layerhouse.plans.loads import new_run
from layerhouse.sources.store import Warehouse
from layerhouse.streaming.jobs import LEDGER

_TS = T.TimestampNTZType()
CUSTOMERS = T.StructType().add("cst_id", T.LongType()).add("first_ts", _TS)
LINES = (T.StructType().add("sls_ord_num", T.StringType()).add("sls_prd_key", T.StringType())
         .add("sls_cust_id", T.LongType()).add("extract_ts", _TS))
SETTLED = T.StructType(LINES.fields + [T.StructField("released_ts", _TS)])


def settle_batch(wh: Warehouse, batch: DataFrame, epoch: int, run_id: str, prefix: str) -> None:
    """Apply one batch of lines and customer rows, told apart by ``is_customer``."""
    if wh.read("audit", f"{prefix}_epochs", LEDGER).where(F.col("epoch") == epoch).limit(1).count():
        return
    batch = batch.persist()
    known = wh.read("audit", f"{prefix}_customers", CUSTOMERS)
    # Customer rows come in order of arrival, so no later batch holds an earlier row.
    new = (batch.where("is_customer").groupBy(F.col("sls_cust_id").alias("cst_id"))
           .agg(F.min("extract_ts").alias("first_ts")).join(known.select("cst_id"), "cst_id", "left_anti")).persist()
    lines = (batch.where("NOT is_customer").select(*LINES.names)
             .unionByName(wh.read("audit", f"{prefix}_waiting", LINES)))
    # greatest() skips NULL, hence the test for a customer.
    released = F.when(F.col("first_ts").isNotNull(), F.greatest("extract_ts", "first_ts"))
    key = F.col("sls_cust_id")
    lines = (left_join_spread(lines, known.unionByName(new), key, F.col("cst_id"), *busy_keys(lines, key), ["sls_ord_num"])
             .select(*LINES.names, released.alias("released_ts"))).persist()
    # A line without a customer id can't be released; it need not be looked at again.
    waits = F.col("released_ts").isNull() & F.col("sls_cust_id").isNotNull()
    staged = []
    for table, rows, mode in [
            ("customers", new, "append"),
            ("waiting", lines.where(waits).select(*LINES.names), "replace"),
            ("settled", lines.where(~waits), "append"),
            ("epochs", wh.spark.createDataFrame([(epoch,)], LEDGER), "append")]:
        version, count = wh.stage(rows, "audit", f"{prefix}_{table}", run_id)
        staged.append(("audit", f"{prefix}_{table}", version, count, mode))
    wh.commit(run_id, staged)
    for frame in (lines, new, batch):
        frame.unpersist()


def release_with_customer(sales: DataFrame, customers: DataFrame, wh: Warehouse, checkpoint_dir: str,
                          prefix: str = "awaited_sales") -> StreamingQuery:
    """Release each line of ``sales`` once a row of ``customers`` has its customer id."""
    none = F.lit(None).cast("string")
    arrivals = sales.select(*LINES.names, F.lit(False).alias("is_customer")).unionByName(
        customers.where("cst_id IS NOT NULL").select(
            none.alias("sls_ord_num"), none.alias("sls_prd_key"), F.col("cst_id").alias("sls_cust_id"),
            "extract_ts", F.lit(True).alias("is_customer")))
    run_id = new_run()
    return (arrivals.writeStream.option("checkpointLocation", checkpoint_dir)
            .foreachBatch(lambda b, e: settle_batch(wh, b, e, f"{run_id}-e{e}", prefix))
            .trigger(availableNow=True).start())


def lines_by_release(wh: Warehouse, prefix: str = "awaited_sales") -> DataFrame:
    """Every line that has arrived, with the time of its release; NULL if it still waits."""
    waiting = wh.read("audit", f"{prefix}_waiting", LINES)
    return wh.read("audit", f"{prefix}_settled", SETTLED).unionByName(
        waiting.withColumn("released_ts", F.lit(None).cast(_TS)))
