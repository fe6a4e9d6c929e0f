"""Lookups of keys that hold a large share of the rows."""

from collections import Counter

from pyspark.sql import functions as F

from stratum.operators.lookup import dealt_lookup, large_keys, left_lookup
from stratum.plans import gold, pipeline
from stratum.sources.schemas import SILVER_COLUMNS
from stratum.sources.warehouse import Warehouse


def test_a_large_account_is_dealt_over_tasks_and_keeps_its_rows(spark):
    lines = spark.range(900).select(F.when(F.col("id") < 600, 1).when(F.col("id") < 800, None).otherwise(F.col("id")).alias("account"), F.col("id").alias("line"))
    accounts = spark.createDataFrame([(1, "a"), (1, "b"), (801, "c"), (None, "d")], "number int, name string")
    large = large_keys(lines, "account", 50)
    assert {tuple(row) for row in large.collect()} == {(1, 12), (None, 4)}
    joined = dealt_lookup(lines, accounts.hint("merge"), "account", "number", ["name"], large, ["line"])
    assert Counter(map(tuple, joined.collect())) == Counter(map(tuple, left_lookup(lines, accounts, "account", "number", ["name"]).collect()))
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert joined.where("account = 1").select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def test_lines_are_not_shuffled_to_meet_a_small_product_dimension(spark, monkeypatch, capsys):
    silver = {table: spark.createDataFrame([], ", ".join(f"`{c.name}` {c.type}" for c in columns)) for table, columns in SILVER_COLUMNS.items()}
    build, facts = gold.fact_sales, []
    monkeypatch.setattr(gold, "fact_sales", lambda *tables: facts.append(build(*tables)) or facts[-1])
    pipeline.publish_gold(Warehouse.fresh(spark, "lookup"), silver)
    facts[0].explain("simple")
    assert "BroadcastHashJoin [sls_prd_key" in capsys.readouterr().out
