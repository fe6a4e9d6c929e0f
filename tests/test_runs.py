"""Jobs whose result has no single SQL statement: checked by their own invariants."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from stratum.plans import bronze, runs
from stratum.plans.gold import FACT_COLUMNS

from .oracle import duck_rows


def test_daily_run_report_is_consistent(spark, odd):
    report = {(r.layer, r.table_name): (r.status, r.row_count) for r in runs.load_warehouse(spark, odd).collect()}
    _, expected_bronze = duck_rows(odd, bronze.LOAD_BRONZE_SQL.format())
    for step, table, status, rows in expected_bronze:
        assert report[("bronze", table)] == (status, rows)
    # silver is rebuilt from the delivered tables plus the appended rows
    appended = {t: r for (layer, t), (_, r) in report.items() if layer == "bronze"}
    raw = {t: spark.read.parquet(f"{odd}/{t}.parquet") for t in appended}
    sales_rows = raw["crm_sales_details"].count() + appended["crm_sales_details"]
    assert report[("silver", "crm_sales_details")] == ("loaded", sales_rows)
    assert report[("silver", "erp_cat_g1v2")][1] == raw["erp_cat_g1v2"].count() + appended["erp_cat_g1v2"]
    # the fact keeps every silver line at least once
    assert report[("gold", "fact_sales")][1] >= sales_rows
    assert {status for status, _ in report.values()} <= {"loaded", "failed", "skipped"}


def test_audit_log_covers_every_step(spark, odd):
    log = runs.load_audit_log(spark, odd).collect()
    layers = Counter(r.layer for r in log)
    assert layers["silver"] == 6 and layers["gold"] == 3
    feeds = {r.table_name for r in log if r.layer == "bronze" and r.step is not None}
    assert len(feeds) == 6


def test_published_fact_skips_older_sales(spark, odd, capsys):
    from stratum.plans import pipeline as P
    from stratum.plans.layers import silver_tables

    wh = runs.warehouse_over(spark, odd, "pruning")
    P.publish_gold(wh, silver_tables(spark, odd))
    shipped = P.shipped_since(wh, "2024-03-15")
    capsys.readouterr()
    shipped.explain()
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(shipping_date,2024-03-15)" in plan
    lazy = runs.sales_shipped_since(spark, odd, cutoff="2024-03-15")
    assert sorted(map(tuple, shipped.collect()), key=str) == sorted(map(tuple, lazy.collect()), key=str)


def test_second_publish_replaces_the_partitioned_fact(spark, odd):
    from stratum.plans import pipeline as P
    from stratum.plans.layers import silver_tables

    wh = runs.warehouse_over(spark, odd, "republish")
    silver = silver_tables(spark, odd)
    first = dict(P.publish_gold(wh, silver))
    keys = wh.read("gold", "dim_products").select("product_key").collect()
    with pytest.raises(P.LayerRunError):
        P.publish_gold(wh, silver | {"crm_sales_details": silver["crm_sales_details"].withColumn("sls_ord_num", F.raise_error(F.lit("no")))})
    assert wh.read("gold", "fact_sales").columns == list(FACT_COLUMNS)
    assert wh.read("gold", "fact_sales").count() == first["fact_sales"]
    assert wh.read("gold", "dim_products").select("product_key").collect() == keys
    second = dict(P.publish_gold(wh, silver))
    assert first == second
    assert wh.read("gold", "fact_sales").count() == first["fact_sales"]
