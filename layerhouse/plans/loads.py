"""Layer loads and the warehouse build.

``load_bronze`` copies the six extracts into typed bronze tables,
``load_silver`` rebuilds the six silver tables from bronze, and
``load_gold`` publishes the star schema.  Every table is replaced as a whole
through the warehouse's commit log (``sources.store``), so a rerun never
duplicates rows and readers never see a half-written table.

A build is identified by its run id, which also fixes its load time.
Running ``build_warehouse`` again with the id of a build that stopped
part-way finishes it: tables the run already committed are kept, every
other table is rebuilt, and the three gold objects are committed together.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from layerhouse.plans import checks as K
from layerhouse.plans import gold as G
from layerhouse.plans import silver as S
from layerhouse.session import scratch_path
from layerhouse.sources import schemas
from layerhouse.sources.extracts import read_source
from layerhouse.sources.store import Commit, Warehouse, commit_frame, counts_frame

RUN_TIME_FORMAT = "%Y%m%dT%H%M%S"
# Independent table loads submitted to Spark at the same time.  Each load is
# itself a parallel job; running several keeps a cluster busy while small
# tables finish.
PARALLEL_TABLES = 3


def new_run(at: _dt.datetime | None = None) -> str:
    """A run id carrying the run's load time."""
    at = at or S.run_time()
    return f"{at.strftime(RUN_TIME_FORMAT)}-{uuid.uuid4().hex[:8]}"


def run_load_time(run_id: str) -> _dt.datetime:
    return _dt.datetime.strptime(run_id.split("-")[0], RUN_TIME_FORMAT)


def _done(wh: Warehouse, run_id: str) -> dict[tuple[str, str], Commit]:
    """Tables whose current version was committed by ``run_id``."""
    return {k: c for k, c in wh.current().items() if c.run_id == run_id}


class LoadError(RuntimeError):
    """A table load failed; the table keeps its previous version."""


def refresh_all(wh: Warehouse, layer: str, frames: dict[str, DataFrame], run_id: str,
                done: dict[tuple[str, str], Commit], parallel: int = PARALLEL_TABLES,
                defined: bool = False) -> list[Commit]:
    """Refresh independent tables, several Spark jobs at a time; with ``defined``
    their columns must be those of the tables' definitions.  The first failure is raised once the others have finished, and tables that did
    finish stay committed for a restart to reuse."""
    def one(name: str) -> Commit:
        if (layer, name) in done:
            return done[(layer, name)]
        try:
            return (wh.refresh_defined if defined else wh.refresh)(frames[name], layer, name, run_id)
        except Exception as exc:
            raise LoadError(f"loading {layer}.{name} failed: {exc}") from exc

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [pool.submit(one, name) for name in frames]
    return [f.result() for f in futures]


def load_bronze(wh: Warehouse, source_dir: str, run_id: str, fmt: str = "parquet",
                tables: tuple[str, ...] = schemas.EXTRACTS, resume: bool = True,
                parallel: int = PARALLEL_TABLES) -> list[Commit]:
    done = _done(wh, run_id) if resume else {}
    frames = {name: read_source(wh.spark, source_dir, name, fmt) for name in tables}
    return refresh_all(wh, "bronze", frames, run_id, done, parallel)


def bronze_from(wh: Warehouse) -> dict[str, DataFrame]:
    return {name: wh.read("bronze", name) for name in schemas.EXTRACTS}


def load_silver(wh: Warehouse, run_id: str, resume: bool = True,
                parallel: int = PARALLEL_TABLES) -> list[Commit]:
    done = _done(wh, run_id) if resume else {}
    silver = S.build_silver(bronze_from(wh), run_load_time(run_id))
    return refresh_all(wh, "silver", silver, run_id, done, parallel)


def silver_from(wh: Warehouse) -> dict[str, DataFrame]:
    return {name: wh.read("silver", name) for name in schemas.EXTRACTS}


def load_gold(wh: Warehouse, run_id: str, resume: bool = True) -> list[Commit]:
    """Dimensions first, then the fact that reads their frozen keys; the
    three are committed in one record so readers switch over together."""
    done = _done(wh, run_id) if resume else {}
    if all(("gold", n) in done for n in schemas.GOLD_OBJECTS):
        return [done[("gold", n)] for n in schemas.GOLD_OBJECTS]
    gold = G.build_gold(silver_from(wh))
    staged = []
    for name in schemas.GOLD_OBJECTS:
        try:
            version, rows = wh.stage(gold[name], "gold", name, run_id)
        except Exception as exc:
            raise LoadError(f"publishing gold.{name} failed: {exc}") from exc
        staged.append(("gold", name, version, rows))
    return wh.commit(run_id, staged)


def gold_from(wh: Warehouse) -> dict[str, DataFrame]:
    return {name: wh.read("gold", name) for name in schemas.GOLD_OBJECTS}


def validate(wh: Warehouse, run_id: str, as_of: _dt.date | None = None) -> list[Commit]:
    """Both validation suites over the stored tables, kept as audit tables."""
    silver_report = K.silver_report(silver_from(wh), wh.read("bronze", "crm_sales_details"),
                                    as_of or run_load_time(run_id).date())
    gold_report = K.count_report(K.gold_checks(gold_from(wh)))
    return [wh.refresh(silver_report, "audit", "silver_validation", run_id),
            wh.refresh(gold_report, "audit", "gold_validation", run_id)]


def build_warehouse_at(spark: SparkSession, source_dir: str, root: str, run_id: str | None = None,
                       fmt: str = "parquet") -> tuple[list[Commit], Warehouse]:
    """Bronze, silver and gold in order, then both validation suites.

    With the ``run_id`` of a build that stopped part-way, finishes that
    build.  An error stops the build and propagates.
    """
    wh = Warehouse(spark, root)
    run_id = run_id or new_run()
    commits = load_bronze(wh, source_dir, run_id, fmt)
    commits += load_silver(wh, run_id)
    commits += load_gold(wh, run_id)
    validate(wh, run_id)
    return commits, wh


# -- jobs over a folder of extracts, each in a fresh warehouse -------------------
def _fresh(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def load_bronze_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze tables loaded by full refresh; one row per table with its count."""
    wh = _fresh(spark)
    return counts_frame(spark, load_bronze(wh, source_dir, new_run()), "table_name")


def load_silver_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh, run_id = _fresh(spark), new_run()
    load_bronze(wh, source_dir, run_id)
    return counts_frame(spark, load_silver(wh, run_id), "table_name")


def load_gold_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh, run_id = _fresh(spark), new_run()
    load_bronze(wh, source_dir, run_id)
    load_silver(wh, run_id)
    return counts_frame(spark, load_gold(wh, run_id), "object_name")


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole build; one row per stored or published object."""
    commits, _ = build_warehouse_at(spark, source_dir, scratch_path(spark, "warehouse"))
    return commit_frame(spark, commits)


def resume_warehouse_build(spark: SparkSession, source_dir: str, root: str, run_id: str) -> DataFrame:
    """Finish the build ``run_id`` under ``root`` that stopped part-way."""
    commits, _ = build_warehouse_at(spark, source_dir, root, run_id)
    return commit_frame(spark, commits)
