"""Column expressions on made-up edge values."""

from __future__ import annotations

import datetime as dt

from layerhouse.functions import cleansing as C


def test_int_dates(spark):
    values = [None, 0, 20230230, 20230228, 20240229, 20230229, -2023011, 2023011, 202301011,
              19000101, 10000101, 99991231, 20231301, 20230100, 20231231]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = {r["v"]: r["d"] for r in df.select("v", C.int_date("v").alias("d")).collect()}

    def expected(v):
        if v is None or len(str(v)) != 8:
            return None
        try:
            return dt.datetime.strptime(str(v), "%Y%m%d").date()
        except ValueError:
            return None

    assert got == {v: expected(v) for v in values}


def test_age_bands_count_whole_years(spark):
    rows = [(dt.date(2000, 6, 15), dt.date(2025, 6, 14), "<25"),
            (dt.date(2000, 6, 15), dt.date(2025, 6, 15), "25-34"),
            (dt.date(2000, 2, 29), dt.date(2025, 2, 28), "<25"),
            (dt.date(2000, 2, 29), dt.date(2025, 3, 1), "25-34"),
            (dt.date(1960, 1, 1), dt.date(2025, 1, 1), "65+"),
            (dt.date(2030, 1, 1), dt.date(2025, 1, 1), "unknown"),
            (None, dt.date(2025, 1, 1), "unknown")]
    df = spark.createDataFrame(rows, "b date, d date, want string")
    got = [r["band"] for r in df.select(C.age_band("b", "d").alias("band")).collect()]
    assert got == [r[2] for r in rows]


def test_repairs_read_the_raw_row(spark):
    # (amount, quantity, price) -> repaired (amount, price)
    rows = [(50, 2, 0, 0, 25), (40, 2, -25, 50, 20), (None, 3, 10, 30, 10), (30, 0, None, 30, None),
            (7, 2, None, 7, 3), (-7, 2, None, None, -3)]
    df = spark.createDataFrame(rows, "a int, q int, p int, wa int, wp int")
    out = df.select(C.repaired_amount("a", "q", "p").alias("ra"), C.repaired_price("a", "q", "p").alias("rp"),
                    "wa", "wp").collect()
    assert [(r["ra"], r["rp"]) for r in out] == [(r["wa"], r["wp"]) for r in out]


def test_country_and_gender_labels(spark):
    df = spark.createDataFrame([(" usa ",), ("DE",), ("Österreich",), ("",), (None,), ("France ",)], "c string")
    got = [r[0] for r in df.select(C.country("c")).collect()]
    assert got == ["UNITED STATES", "GERMANY", "ÖSTERREICH", "N/A", "N/A", "FRANCE"]
    g = spark.createDataFrame([("f ",), (" Male",), ("male",), ("",), (None,), ("other",)], "g string")
    assert [r[0] for r in g.select(C.erp_gender("g")).collect()] == ["Female", "Male", "male", "N/A", "N/A", "other"]
    assert [r[0] for r in g.select(C.crm_gender("g")).collect()] == ["Female", "n/a", "n/a", "n/a", "n/a", "n/a"]
