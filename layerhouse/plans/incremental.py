"""Incremental loads: new sales lines appended once, and a current-state
customer table merged by key.

Both consume deliveries batch by batch in arrival order and remember which
batches they applied (a ledger committed together with the data), so a
rerun of a batch changes nothing and a restart resumes at the first batch
not yet applied.

Sales lines are identified by their nine raw values (NULL equal to NULL).
Every appended batch is written range-clustered and sorted by the raw order
month, so Parquet min/max statistics let the check for lines already loaded
skip files of months the batch does not touch: late lines reach back
months, not years.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerhouse.operators.dedup import latest_per_key
from layerhouse.plans import silver as S
from layerhouse.plans.loads import new_run
from layerhouse.plans.reports import history_of
from layerhouse.session import scratch_path
from layerhouse.sources import schemas
from layerhouse.sources.extracts import read_source
from layerhouse.sources.store import Warehouse

LINE_COLUMNS = S.SALES_COLUMNS
RAW = schemas.BRONZE["crm_sales_details"]
LEDGER_SCHEMA = T.StructType([T.StructField("job", T.StringType()),
                              T.StructField("batch_id", T.StringType()),
                              T.StructField("rows", T.LongType())])
LOADED_TABLE = "sales_incremental"
STATE_TABLE = "customer_state"


def order_month_key(raw_order_dt: Column) -> Column:
    """yyyyMM of a raw yyyyMMdd order date; -1 where it is not 8 digits."""
    return F.when(F.length(raw_order_dt.cast("string")) == 8,
                  F.floor(raw_order_dt / 100).cast("int")).otherwise(F.lit(-1))


def _applied(wh: Warehouse, job: str, batch_id: str) -> bool:
    ledger = wh.read("audit", "applied_batches", LEDGER_SCHEMA)
    return ledger.where((F.col("job") == job) & (F.col("batch_id") == batch_id)).limit(1).count() > 0


def _ledger_row(wh: Warehouse, job: str, batch_id: str, rows: int) -> DataFrame:
    return wh.spark.createDataFrame([(job, batch_id, rows)], LEDGER_SCHEMA)


# -- sales lines --------------------------------------------------------------------
def loaded_schema() -> T.StructType:
    fields = [T.StructField(f"raw_{f.name}", f.dataType) for f in RAW.fields if f.name in LINE_COLUMNS]
    fields += list(schemas.SILVER["crm_sales_details"].fields[:-1])
    fields += [T.StructField("first_extract_ts", T.TimestampNTZType()),
               T.StructField("order_month_key", T.IntegerType())]
    return T.StructType(fields)


def load_sales_batch(wh: Warehouse, batch: DataFrame, batch_id: str, run_id: str) -> int:
    """Append the lines of ``batch`` not loaded before; returns how many."""
    job = "incremental_sales_load"
    if _applied(wh, job, batch_id):
        return 0
    lines = (batch.groupBy(*LINE_COLUMNS).agg(F.min("extract_ts").alias("first_extract_ts"))
             .withColumn("order_month_key", order_month_key(F.col("sls_order_dt"))))
    # Months are bounded by the calendar: the list prunes the loaded table.  They are taken
    # from the batch itself, so that its lines are grouped only once.
    months = [r[0] for r in batch.select(order_month_key(F.col("sls_order_dt"))).distinct().collect()]
    loaded = wh.read("silver", LOADED_TABLE, loaded_schema()).where(F.col("order_month_key").isin(months))
    keys = loaded.select(*[F.col(f"raw_{c}").alias(f"_k_{c}") for c in LINE_COLUMNS])
    new = lines.join(keys, [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in LINE_COLUMNS], "left_anti")
    cleaned = new.select(*[F.col(c).alias(f"raw_{c}") for c in LINE_COLUMNS],
                         *[v.alias(k) for k, v in S.silver_sales_columns().items()],
                         "first_extract_ts", "order_month_key")
    clustered = cleaned.repartitionByRange("order_month_key").sortWithinPartitions("order_month_key")
    version, rows = wh.stage(clustered, "silver", LOADED_TABLE, run_id)
    lv, _ = wh.stage(_ledger_row(wh, job, batch_id, rows), "audit", "applied_batches", run_id)
    wh.commit(run_id, [("silver", LOADED_TABLE, version, rows), ("audit", "applied_batches", lv, 1)],
              mode="append")
    return rows


def arrival_batches(raw: DataFrame, unit: str = "year") -> list[tuple[str, DataFrame]]:
    """Split deliveries into batches by arrival period, in arrival order.
    Rows without an arrival time form the last batch."""
    period = F.date_trunc(unit, F.col("extract_ts")).cast("timestamp_ntz")
    starts = sorted(r[0] for r in raw.select(period.alias("p")).distinct().collect() if r[0] is not None)
    # Plain range filters, so that the scan skips what other batches hold.  A
    # batch ends where the next period with deliveries starts.  Times are
    # wall-clock text: a Python datetime would be read in the session time zone.
    kind = raw.schema["extract_ts"].dataType
    out = []
    for p, after in zip(starts, [*starts[1:], None]):
        batch = raw.where(F.col("extract_ts") >= F.lit(p.isoformat(sep=" ")).cast(kind))
        if after is not None:
            batch = batch.where(F.col("extract_ts") < F.lit(after.isoformat(sep=" ")).cast(kind))
        out.append((f"{unit}:{p.isoformat()}", batch))
    out.append((f"{unit}:none", raw.where(F.col("extract_ts").isNull())))
    return out


def incremental_lines(wh: Warehouse) -> DataFrame:
    return (wh.read("silver", LOADED_TABLE, loaded_schema())
            .select(*LINE_COLUMNS, "first_extract_ts"))


def incremental_sales_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the sales extract batch by batch (by arrival year) into a fresh
    table; each distinct line once, with its first delivery time."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    run_id = new_run()
    for batch_id, batch in arrival_batches(read_source(spark, source_dir, "crm_sales_details")):
        load_sales_batch(wh, batch, batch_id, run_id)
    return incremental_lines(wh)


# -- customer upsert ------------------------------------------------------------------
# The state table is an append-only change log: a batch appends only the
# rows that beat the stored row of their customer id, so its cost grows with
# the batch, not with the table.  The current state is the newest row per
# id; ``compact_customer_state`` rewrites the log as exactly that when it
# has grown.
STATE_COLUMNS = S.CUSTOMER_COLUMNS + ["updated_ts"]


def _rank(prefix: str = "") -> Column:
    """Orderable rank of a row: newer creation date first (NULL oldest),
    then the later arrival."""
    d, t = F.col(f"{prefix}cst_create_date"), F.col(f"{prefix}updated_ts")
    return F.struct(d.isNotNull(), d, t.isNotNull(), t)


def newest_per_customer(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows.select(*STATE_COLUMNS), ["cst_id"],
                          [F.col("cst_create_date"), F.col("updated_ts")]).select(*STATE_COLUMNS)


def arriving_customers(arriving: DataFrame) -> DataFrame:
    """Raw CRM rows as cleaned state rows stamped with their arrival."""
    incoming = (arriving.where(F.col("cst_id").isNotNull())
                .select(*S.CUSTOMER_COLUMNS, F.col("extract_ts").alias("updated_ts")))
    return S.clean_customer_attributes(incoming)


def customer_changes(current: DataFrame, arriving: DataFrame) -> DataFrame:
    """Rows of ``arriving`` that replace the stored row of their id: the
    newest arriving row per id, kept if no row is stored or it ranks above
    the stored one.  Replaying the same rows yields nothing."""
    best = newest_per_customer(arriving_customers(arriving))
    stored = (current.join(best.select("cst_id"), "cst_id", "left_semi")
              .select(F.col("cst_id").alias("_sid"), _rank().alias("_stored")))
    joined = best.join(stored, F.col("cst_id") == F.col("_sid"), "left")
    return joined.where(F.col("_sid").isNull() | (_rank() > F.col("_stored"))).select(*STATE_COLUMNS)


def merge_customers(current: DataFrame, arriving: DataFrame) -> DataFrame:
    """Current state after ``arriving`` raw CRM rows (the whole table)."""
    return newest_per_customer(current.select(*STATE_COLUMNS).unionByName(
        customer_changes(current, arriving)))


def state_schema() -> T.StructType:
    return T.StructType(list(schemas.SILVER["crm_cust_info"].fields[:-1])
                        + [T.StructField("updated_ts", T.TimestampNTZType())])


def current_customer_state(wh: Warehouse) -> DataFrame:
    return newest_per_customer(wh.read("silver", STATE_TABLE, state_schema()))


def upsert_customer_batch(wh: Warehouse, batch: DataFrame, batch_id: str, run_id: str) -> bool:
    """Append one batch's winning rows to the state log; False if the batch
    was applied before."""
    job = "customer_upsert_merge"
    if _applied(wh, job, batch_id):
        return False
    changes = customer_changes(current_customer_state(wh), batch)
    version, rows = wh.stage(changes, "silver", STATE_TABLE, run_id)
    lv, _ = wh.stage(_ledger_row(wh, job, batch_id, rows), "audit", "applied_batches", run_id)
    wh.commit(run_id, [("silver", STATE_TABLE, version, rows), ("audit", "applied_batches", lv, 1)],
              mode="append")
    return True


def compact_customer_state(wh: Warehouse, run_id: str) -> None:
    """Replace the change log by the current state, one row per id."""
    wh.refresh(current_customer_state(wh), "silver", STATE_TABLE, run_id)


def customer_upsert_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the CRM customer extract into a fresh current-state table, batch
    by batch in arrival order."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    run_id = new_run()
    for batch_id, batch in arrival_batches(read_source(spark, source_dir, "crm_cust_info")):
        upsert_customer_batch(wh, batch, batch_id, run_id)
    return current_customer_state(wh)


# -- type-2 customer history ---------------------------------------------------------------
HISTORY_LOG = "customer_history_log"
HISTORY_SOURCE = schemas.BRONZE["crm_cust_info"]


def history_changes(stored: DataFrame, arriving: DataFrame) -> DataFrame:
    """Raw rows that add a version (a new customer id and creation date) or
    replace one with a later delivery; replaying rows yields nothing."""
    rows = arriving.where(F.col("cst_id").isNotNull() & F.col("cst_create_date").isNotNull())
    best = latest_per_key(rows, ["cst_id", "cst_create_date"], [F.col("extract_ts")])
    known = (stored.groupBy(F.col("cst_id").alias("_id"), F.col("cst_create_date").alias("_d"))
             .agg(F.max("extract_ts").alias("_ts")))
    joined = best.join(known, (F.col("cst_id") == F.col("_id")) & (F.col("cst_create_date") == F.col("_d")),
                       "left")
    newer = F.col("_id").isNull() | (F.col("extract_ts") > F.col("_ts"))
    return joined.where(newer).select(*HISTORY_SOURCE.fieldNames())


def merge_customer_history(wh: Warehouse, batch: DataFrame, batch_id: str, run_id: str) -> int:
    """Append a delivery's new or newer customer versions to the history
    log; returns how many.  A rerun of a batch adds nothing."""
    job = "customer_history_scd2"
    if _applied(wh, job, batch_id):
        return 0
    stored = wh.read("silver", HISTORY_LOG, HISTORY_SOURCE)
    version, rows = wh.stage(history_changes(stored, batch), "silver", HISTORY_LOG, run_id)
    lv, _ = wh.stage(_ledger_row(wh, job, batch_id, rows), "audit", "applied_batches", run_id)
    wh.commit(run_id, [("silver", HISTORY_LOG, version, rows), ("audit", "applied_batches", lv, 1)],
              mode="append")
    return rows


def customer_history(wh: Warehouse) -> DataFrame:
    """The type-2 history (validity ranges, current flag, version numbers)
    from the stored log."""
    return history_of(wh.read("silver", HISTORY_LOG, HISTORY_SOURCE))


def customer_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 history, one version per customer and creation date, merged into
    a stored table delivery period by delivery period."""
    wh, run_id = Warehouse(spark, scratch_path(spark, "warehouse")), new_run()
    for batch_id, batch in arrival_batches(read_source(spark, source_dir, "crm_cust_info")):
        merge_customer_history(wh, batch, batch_id, run_id)
    return customer_history(wh)
