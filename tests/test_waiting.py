"""Sales lines that wait for their customer: any split into batches and any
number of restarts must give the same lines and release times."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from collections import Counter

import pytest

from layerhouse.sources import schemas
from layerhouse.sources.store import Warehouse
from layerhouse.streaming import waiting

SALES, CUSTOMERS = schemas.BRONZE["crm_sales_details"], schemas.BRONZE["crm_cust_info"]


def _day(n):
    return dt.datetime(2024, 1, 1, 2) + dt.timedelta(days=n)


def _rows():
    # Arrivals made up for this test: customers 0 to 5 come on two days each, 6 and 7 never;
    # one customer has most lines, some lines are repeated, and texts can be missing.
    rng = random.Random(7)
    sales = [(f"SO{rng.randrange(40)}" if rng.random() < .9 else None, rng.choice(["A", None]),
              rng.choice([0, 0, 0, 1, 2, 3, 4, 5, 6, 7, None]), None, None, None, 1, 1, 1, _day(rng.randrange(20)))
             for _ in range(200)]
    customers = [(c, "K", None, None, None, None, None, _day(3 * c + again)) for c in range(6) for again in (0, 5)]
    customers.append((None, "K", None, None, None, None, None, _day(1)))
    return sorted(sales + sales[:9], key=lambda r: r[-1]), sorted(customers, key=lambda r: r[-1])


def _expected(sales, customers):
    first = {}
    for c in customers:
        first[c[0]] = min(first.get(c[0], c[-1]), c[-1])
    return Counter((s[0], s[1], s[2], s[9], max(s[9], first[s[2]]) if s[2] is not None and s[2] in first else None)
                   for s in sales)


def test_a_replayed_batch_changes_nothing(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="layerhouse-waiting-"))
    batch = spark.createDataFrame([("SO1", "A", 1, _day(0), False), (None, None, 1, _day(2), True)],
                                  waiting.LINES.simpleString()[7:-1].replace(":", " ") + ", is_customer boolean")
    for _ in range(2):
        waiting.settle_batch(wh, batch, 0, "run", "w")
    assert [r["released_ts"] for r in waiting.lines_by_release(wh, "w").collect()] == [_day(2)]
