import pytest
from pyspark.sql import functions as F

from stratum.plans import marts, upkeep
from stratum.plans import pipeline as P
from stratum.sources.warehouse import Warehouse


@pytest.mark.parametrize("part_lines", [1_000_000, 40])
def test_stored_lines_join_their_customers_without_a_shuffle(spark, odd, capsys, part_lines):
    wh = Warehouse.fresh(spark, "by_customer", bronze_base=odd)
    P.load_silver(wh)
    marts.store_by_customer(wh, 8, part_lines)
    lines = marts.stored_sales_lines(wh)
    columns = [name for name in lines.columns if name != "product_key"]
    expected = marts.sales_lines(spark, odd).select(columns)
    assert sorted(map(str, lines.select(columns).collect())) == sorted(map(str, expected.collect()))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = wh.read("silver", "sales_by_customer").join(wh.read("silver", "customers_by_sales"), ["sls_cust_id", "part"], "left")
        capsys.readouterr()
        joined.explain()
        plan = capsys.readouterr().out
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    largest = wh.read("silver", "sales_by_customer").where("sls_cust_id IS NOT NULL").groupBy("sls_cust_id", "part").count().agg(F.max("count")).first()[0]
    assert part_lines > 40 or largest < 80
    upkeep.clean_up(wh, 0)
    assert marts.stored_sales_lines(wh).count() == expected.count()
