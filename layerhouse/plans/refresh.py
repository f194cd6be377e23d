"""Daily refresh of a built warehouse from delivered extract files.

A refresh appends the good lines of new files to bronze, then carries on only
what they change.  Sales lines, birth dates and countries are cleaned row by
row, so silver gets just the new rows and the largest table is never rebuilt.
Customers keep one row per id, so their much smaller table is built again.  The
three gold objects follow together, as new customers move the surrogate keys.

What is still to do follows from the order of commits: a bronze version newer
than the last commit of its silver table is not in silver yet, and a silver
table newer than gold is not in gold.  So a refresh that stopped anywhere is
finished by the next one, and one without new files changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layerhouse.plans import silver as S
from layerhouse.plans.deliveries import LINES_SCHEMA, ingest_new_files
from layerhouse.plans.loads import build_warehouse_at, load_gold, new_run, run_load_time
from layerhouse.session import scratch_path
from layerhouse.sources import schemas
from layerhouse.sources.extracts import read_parquet_extract
from layerhouse.sources.store import Commit, Warehouse

# Tables whose silver rows each come from one bronze row.
ROW_BY_ROW = ("crm_sales_details", "erp_cust_az12", "erp_loc_a101")
LOADED_LAYERS = ("bronze", "silver", "gold")


def _newer(wh: Warehouse, table: str) -> list[Commit]:
    """Bronze versions of ``table`` that silver lacks; versions without rows don't count."""
    last = wh.parts("silver", table)[-1].committed_at
    return [c for c in wh.parts("bronze", table) if c.committed_at > last and c.row_count]


def refresh_silver(wh: Warehouse, run_id: str) -> None:
    """Bring every silver table up to date with its bronze table."""
    for table in schemas.EXTRACTS:
        new = _newer(wh, table)
        if not new:
            continue
        partly = table in ROW_BY_ROW and all(c.mode == "append" for c in new)
        rows = (wh.spark.read.parquet(*[wh.table_path("bronze", table, c.version) for c in new]) if partly
                else wh.read("bronze", table))
        cleaned = S.build_silver({table: rows}, run_load_time(run_id))[table]
        (wh.append if partly else wh.refresh)(cleaned, "silver", table, run_id)


def refresh_gold(wh: Warehouse, run_id: str) -> None:
    """Build the star schema again if a silver table changed since."""
    changed = max(wh.parts("silver", t)[-1].committed_at for t in schemas.EXTRACTS)
    if min(wh.parts("gold", t)[-1].committed_at for t in schemas.GOLD_OBJECTS) < changed:
        load_gold(wh, run_id, resume=False)


def refresh_with_deliveries(wh: Warehouse, lines: DataFrame, run_id: str) -> None:
    """Apply the files of ``lines`` (file_name, line_no, line) that weren't applied before."""
    ingest_new_files(wh, lines, run_id)
    refresh_silver(wh, run_id)
    refresh_gold(wh, run_id)


def object_sizes(wh: Warehouse) -> dict[tuple[str, str], int]:
    """Rows of each bronze, silver and gold object, by the commit log."""
    objects = [(layer, t) for layer in LOADED_LAYERS
               for t in (schemas.GOLD_OBJECTS if layer == "gold" else schemas.EXTRACTS)]
    return {key: sum(c.row_count for c in wh.parts(*key)) for key in objects}


def refresh_warehouse_with_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """A warehouse built from the extracts, then refreshed with all later files;
    rows of each object before and after."""
    _, wh = build_warehouse_at(spark, source_dir, scratch_path(spark, "warehouse"))
    before = object_sizes(wh)
    lines = read_parquet_extract(spark, f"{source_dir.rstrip('/')}/extract_lines.parquet", LINES_SCHEMA)
    refresh_with_deliveries(wh, lines, new_run())
    after = object_sizes(wh)
    return spark.createDataFrame([(*key, n, after[key]) for key, n in before.items()],
                                 "layer string, object_name string, rows_before bigint, rows_after bigint")
