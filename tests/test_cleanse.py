"""Edge cases of the cleansing rules, built as small literal rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratum.functions import cleanse as C
from stratum.functions.calendar import calendar_months, whole_years

REPAIRS = [
    # sales, quantity, price, repaired sales, repaired price
    (20, 2, 10, 20, 10),
    (None, 2, 10, 20, 10),
    (0, 2, 10, 20, 10),
    (-20, 2, 10, 20, 10),
    (25, 2, 10, 20, 10),
    (20, 2, None, 20, 10),
    (5, 2, None, 5, 3),
    (-5, 2, None, None, -3),
    (20, 2, -10, 20, 10),
    (30, 2, -10, 20, 15),
    (20, 2, 0, 0, 10),
    (None, 2, -10, 20, None),
    (None, 2, None, None, None),
    (20, 0, None, 20, None),
    (20, 0, 10, 0, 10),
    (20, None, 10, 20, 10),
    (20, -2, 10, -20, 10),
]


def test_amount_and_price_repairs_read_the_raw_row(spark):
    df = spark.createDataFrame([r[:3] for r in REPAIRS], "s bigint, q bigint, p bigint")
    out = df.select(C.repair_amount("s", "q", "p").alias("s2"), C.repair_price("s", "q", "p").alias("p2"))
    got = [(r.s2, r.p2) for r in out.collect()]
    assert got == [(r[3], r[4]) for r in REPAIRS]


def test_unrounded_price_for_inspection(spark):
    df = spark.createDataFrame([(5, 2, None), (7, 0, -1), (9, 3, 4)], "s bigint, q bigint, p bigint")
    got = [r[0] for r in df.select(C.derived_price_unrounded("s", "q", "p")).collect()]
    assert got == [2.5, None, 4.0]


@pytest.mark.parametrize("raw,expected", [
    (" s", "Single"), ("M", "Married"), ("m ", "Married"), ("Single", "n/a"), ("", "n/a"),
    (None, "n/a"), ("D", "n/a"), ("   ", "n/a"),
])
def test_marital_status_codes(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "v string")
    assert df.select(C.decode_codes("v", C.MARITAL_STATUS_CODES)).first()[0] == expected


def test_gender_from_crm_and_erp(spark):
    df = spark.createDataFrame([("Female",), (" m ",), ("FEMALE",), ("X",), (None,)], "v string")
    crm = [r[0] for r in df.select(C.decode_codes("v", C.GENDER_CODES)).collect()]
    erp = [r[0] for r in df.select(C.decode_synonyms("v", C.ERP_GENDER_SYNONYMS)).collect()]
    assert crm == ["n/a", "Male", "n/a", "n/a", "n/a"]
    assert erp == ["Female", "Male", "Female", "n/a", "n/a"]


def test_country_aliases_are_case_sensitive(spark):
    rows = [(" DE ",), ("USA",), ("US",), ("de",), ("  ",), (None,), ("Österreich ",), ("",)]
    df = spark.createDataFrame(rows, "v string")
    got = [r[0] for r in df.select(C.normalize_aliases("v", C.COUNTRY_ALIASES)).collect()]
    assert got == ["Germany", "United States", "United States", "de", "n/a", "n/a", "Österreich", "n/a"]


def test_key_split_prefix_and_separator(spark):
    df = spark.createDataFrame([("AB-CD-X-1",), ("AB-CD",), ("A",)], "k string")
    got = df.select(C.category_id("k"), C.product_number("k")).collect()
    assert [tuple(r) for r in got] == [("AB_CD", "X-1"), ("AB_CD", ""), ("A", "")]
    ids = spark.createDataFrame([("NASCU1",), ("NASNAS1",), ("nasCU1",), (" NASCU1",)], "c string")
    assert [r[0] for r in ids.select(C.strip_prefix("c")).collect()] == ["CU1", "NAS1", "nasCU1", " NASCU1"]
    dashes = spark.createDataFrame([("A-B-C",), ("--",)], "c string")
    assert [r[0] for r in dashes.select(C.strip_separator("c")).collect()] == ["ABC", ""]


def test_default_nulls_and_future_dates(spark):
    df = spark.createDataFrame([(None, dt.date(2026, 1, 1)), (-5, dt.date(2026, 1, 2)), (3, None)],
                               "c bigint, d date")
    got = df.select(C.default_nulls("c", 0), C.null_future_dates("d", "2026-01-01")).collect()
    assert [tuple(r) for r in got] == [(0, dt.date(2026, 1, 1)), (-5, None), (3, None)]


def test_int_dates(spark):
    vals = [20240315, 20600101, 0, 1234, 202403150, None, 18991231]
    df = spark.createDataFrame([(v,) for v in vals], "v bigint")
    got = [r[0] for r in df.select(C.parse_int_date("v")).collect()]
    assert got == [dt.date(2024, 3, 15), dt.date(2060, 1, 1), None, None, None, None, dt.date(1899, 12, 31)]


@pytest.mark.parametrize("bad", [20230231, -1234567])
def test_impossible_int_date_fails_the_job(spark, bad):
    df = spark.createDataFrame([(bad,)], "v bigint")
    with pytest.raises(Exception):
        df.select(C.parse_int_date("v")).collect()


def test_prefer_source(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None)], "p string, f string")
    assert [r[0] for r in df.select(C.prefer_source("p", "f")).collect()] == ["Male", "Female", "n/a"]


def test_calendar_helpers(spark):
    df = spark.createDataFrame([(dt.date(2000, 1, 1), dt.date(2026, 1, 1)),
                                (dt.date(2000, 1, 2), dt.date(2026, 1, 1)),
                                (dt.date(2004, 2, 29), dt.date(2025, 2, 28))], "b date, a date")
    got = df.select(whole_years(F.col("b"), F.col("a")), calendar_months(F.col("b"), F.col("a"))).collect()
    assert [tuple(r) for r in got] == [(26, 312), (25, 312), (20, 252)]
