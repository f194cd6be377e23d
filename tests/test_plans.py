"""Physical plans: no shuffle where none is needed, no Python in the JVM
pipelines, no table funnelled into one partition, filters at the scan."""

from __future__ import annotations

import datetime as dt

import pytest

from layerhouse.plans import checks as K
from layerhouse.plans import reports as R
from layerhouse.plans import warehouse as W


def plan_text(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def row_carrying_single_partition_exchanges(text: str) -> list[str]:
    """Single-partition exchanges whose input is not a partial aggregate
    (one row per task is fine; raw rows are not)."""
    tree = [line for line in text.split("\n\n")[0].splitlines()[1:]]
    nodes = []
    for line in tree:
        name = line.lstrip(" :+-")
        nodes.append((len(line) - len(name), name))
    single = set()
    for block in text.split("\n\n"):
        head = block.strip().splitlines()[0] if block.strip() else ""
        if head.startswith("(") and "Exchange" in head and "SinglePartition" in block:
            single.add(head.split(")")[0] + ")")
    bad = []
    for i, (depth, name) in enumerate(nodes):
        if name.startswith("Exchange") and any(tag in name for tag in single):
            child = next((n for d, n in nodes[i + 1:] if d > depth), "")
            if "Aggregate" not in child:
                bad.append(f"{name} over {child}")
    return bad


def unpartitioned_windows(text: str) -> list[str]:
    """Window nodes without a partition key.  Their arguments list the
    window expressions, then the partition keys (if any), then the ordering
    (if any); a node whose list after the expressions is an ordering, or
    that has no further list, has no partition key."""
    found = []
    for block in text.split("\n\n"):
        lines = block.strip().splitlines()
        if not lines or not (lines[0].startswith("(") and ") Window" in lines[0]):
            continue
        args = next((ln for ln in lines if ln.startswith("Arguments: ")), "")[len("Arguments: "):]
        depth, groups, current = 0, [], ""
        for ch in args:
            if ch == "[":
                depth += 1
                if depth == 1:
                    current = ""
                    continue
            elif ch == "]":
                depth -= 1
                if depth == 0:
                    groups.append(current)
                    continue
            if depth >= 1:
                current += ch
        ordering = len(groups) == 2 and (" ASC" in groups[1] or " DESC" in groups[1])
        if len(groups) < 2 or ordering:
            found.append(lines[0])
    return found


@pytest.mark.parametrize("job", [W.silver_sales, W.silver_demographics, W.silver_locations,
                                 W.silver_categories])
def test_stateless_silver_builds_do_not_shuffle(spark, small_dir, capsys, job):
    text = plan_text(job(spark, small_dir), capsys)
    assert "Exchange" not in text
    assert "WholeStageCodegen" in text or "ColumnarToRow" in text


@pytest.mark.parametrize("job", [W.revenue_by_category_country, W.star_join_sales,
                                 K.validate_silver, R.order_summary, R.customer_rank_in_country,
                                 R.sales_cube, R.cohort_retention, R.sales_product_version_asof,
                                 R.basket_product_pairs, R.customer_lifetime_value,
                                 R.customer_concentration_by_month, R.top_products_by_category])
def test_no_python_and_no_single_partition(spark, small_dir, capsys, job):
    text = plan_text(job(spark, small_dir), capsys)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in text
    assert row_carrying_single_partition_exchanges(text) == []
    assert unpartitioned_windows(text) == []


def test_null_key_filter_reaches_the_scan(spark, small_dir, capsys):
    text = plan_text(W.silver_customers(spark, small_dir), capsys)
    assert "PushedFilters: [IsNotNull(cst_id)]" in text


def test_flagship_reads_only_needed_sales_columns(spark, small_dir, capsys):
    text = plan_text(W.revenue_by_category_country(spark, small_dir), capsys)
    sales_scan = [line for line in text.splitlines()
                  if line.startswith("ReadSchema") and "sls_" in line]
    assert sales_scan and all("sls_ord_num" not in line and "extract_ts" not in line
                              for line in sales_scan)


def test_detectors_see_a_global_window(spark, small_dir, capsys):
    # the moving average orders all calendar days in one window; the
    # detector must see that exchange, or the checks above prove nothing
    text = plan_text(R.daily_revenue_moving_average(spark, small_dir), capsys)
    assert unpartitioned_windows(text) != []


def test_purchases_are_summed_before_customers_are_looked_up(spark, small_dir, capsys):
    per = R.purchases_per_customer(W.silver_customers(spark, small_dir), W.silver_sales(spark, small_dir), dt.date(2025, 6, 1))
    tree = plan_text(per, capsys).split("\n\n")[0]
    # From the join down to the sales lines: both sums, each in two steps.
    lines_side = tree[tree.index("Join"):].split("Scan")[0]
    assert lines_side.count("Aggregate") == 4


def test_order_summary_reads_each_line_once(spark, capsys):
    rows = [("A", "p1", 1), ("A", "P1 ", 2), ("A", "p2", 2), ("A", None, None), ("B", None, None), (None, "p1", 1)]
    day = dt.date(2024, 5, 1)
    sales = spark.createDataFrame([(*r, 2, 10, day, day) for r in rows],
                                  "sls_ord_num string, sls_prd_key string, sls_cust_id int, sls_quantity int, "
                                  "sls_sales int, sls_order_dt date, sls_ship_dt date")
    summary = R.order_summary_of(sales)
    assert "Expand" not in plan_text(summary, capsys)
    got = {r["sls_ord_num"]: (r["line_count"], r["product_count"], r["customer_count"], r["amount"])
           for r in summary.collect()}
    assert got == {"A": (4, 2, 2, 40), "B": (1, 0, 0, 10)}
