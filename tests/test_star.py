"""Cleansing and the star schema on a few made-up rows, with results worked out by hand."""

import datetime as dt

import pytest
from stratum.plans.gold import build_star
from stratum.plans.layers import silver_from_raw, star_schema
from stratum.sources.schemas import FEEDS

AS_OF = "2026-01-01"
D = dt.date

RAW = {
    "crm_cust_info": [
        (1, "CU1", " Ann ", "Lee", " s", "F", D(2025, 1, 1)),
        (1, "CU1", "Anna", "Lee ", "m ", " m", D(2025, 2, 1)),
        (2, "CU2", "Bo", None, "X", None, D(2025, 1, 5)),
        (None, "CU3", "No", "Id", "S", "F", D(2025, 1, 5))],
    "crm_prd_info": [
        (10, "CY-RD-AB-1", "Old", 5, "R ", D(2020, 1, 1), None),
        (11, "CY-RD-AB-1", "New", None, "r", D(2022, 1, 1), D(2021, 1, 1)),
        (12, "PA-PL-CD-2", "Pad", 7, "Q", D(2021, 6, 1), None)],
    "crm_sales_details": [
        ("SO1", "AB-1", 1, 20240105, 20240110, 20240120, 20, 2, 10),
        ("SO1", "CD-2", 2, 0, 20240110, 20240120, None, 3, -4),
        ("SO2", "ZZ-9", -1, 2024, None, 20240120, 12, 3, None)],
    "erp_cust_az12": [("NASCU1", D(1980, 5, 5), " male "), ("CU2", D(2050, 1, 1), "F")],
    "erp_loc_a101": [("CU-1", "DE"), ("C-U2", " ")],
    "erp_cat_g1v2": [("CY_RD", "Cycling", "Road", "Yes")],
}


@pytest.fixture(scope="module")
def raw(spark):
    return {name: spark.createDataFrame(rows, FEEDS[name].schema()) for name, rows in RAW.items()}


@pytest.fixture(scope="module")
def silver(raw):
    return silver_from_raw(raw, AS_OF)


def rows(frame, *columns):
    return sorted((tuple(r) for r in frame.select(*columns).collect()), key=str)


def test_silver_tables(silver):
    assert rows(silver["crm_cust_info"], "cst_id", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr") == [
        (1, "Anna", "Lee", "Married", "Male"), (2, "Bo", None, "n/a", "n/a")]
    assert rows(silver["crm_prd_info"], "prd_id", "cat_id", "prd_key", "prd_cost", "prd_line", "prd_end_dt") == [
        (10, "CY_RD", "AB-1", 5, "Road", D(2021, 12, 31)), (11, "CY_RD", "AB-1", 0, "Road", None),
        (12, "PA_PL", "CD-2", 7, "n/a", None)]
    assert rows(silver["crm_sales_details"], "sls_ord_num", "sls_order_dt", "sls_ship_dt", "sls_sales", "sls_price") == [
        ("SO1", None, D(2024, 1, 10), 12, None), ("SO1", D(2024, 1, 5), D(2024, 1, 10), 20, 10), ("SO2", None, None, 12, 4)]
    assert rows(silver["erp_cust_az12"], "cid", "bdate", "gen") == [("CU1", D(1980, 5, 5), "Male"), ("CU2", None, "Female")]
    assert rows(silver["erp_loc_a101"], "cid", "cntry") == [("CU1", "Germany"), ("CU2", "n/a")]


def test_star_schema(silver):
    star = build_star(silver)
    assert rows(star.dim_customers, "customer_key", "customer_id", "country", "gender", "birthdate") == [
        (1, 1, "Germany", "Male", D(1980, 5, 5)), (2, 2, "n/a", "Female", None)]
    assert rows(star.dim_products, "product_key", "product_number", "category", "cost") == [
        (1, "CD-2", None, 7), (2, "AB-1", "Cycling", 0)]
    assert rows(star.fact_sales, "order_number", "product_key", "customer_key") == [
        ("SO1", 1, 2), ("SO1", 2, 1), ("SO2", None, None)]


def test_dense_keys_are_one_to_n(spark, sf01):
    star = star_schema(spark, sf01, AS_OF)
    for df, key in ((star.dim_customers, "customer_key"), (star.dim_products, "product_key")):
        keys = sorted(r[0] for r in df.select(key).collect())
        assert keys == list(range(1, len(keys) + 1))
