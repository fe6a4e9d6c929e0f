"""What readers see while tables are loaded, published, cleaned up and rid of customers."""

import datetime as dt
import threading
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stratum.plans import bronze as B
from stratum.plans import pipeline as P
from stratum.plans import upkeep
from stratum.plans.layers import silver_tables
from stratum.sources.schemas import BRONZE_ORDER, CATEGORIES, CUSTOMERS, LOCATIONS
from stratum.sources.warehouse import Warehouse

from .test_feeds_and_loads import T0, T1, feed_rows, lines_frame


def same_warehouse(wh, **options):
    """The warehouse as another session would open it."""
    return Warehouse(wh.spark, wh.root, prefix=wh.prefix, **options)


def rows(wh, layer, table):
    return Counter(map(tuple, wh.read(layer, table).collect()))


def test_readers_see_matching_keys_between_all_statements_of_a_publication(spark, odd, monkeypatch):
    wh = Warehouse.fresh(spark, "switch")
    silver = silver_tables(spark, odd)
    P.publish_gold(wh, silver)
    # Without the first customers all other customers get new keys.
    later = silver | {"crm_cust_info": silver["crm_cust_info"].where("cst_id > 11050")}
    number = "CASE WHEN f.customer_key IS NOT NULL THEN d.customer_id IS NOT NULL ELSE true END"
    seen, define = [], wh._define_view

    def read():
        fact, dim = wh.qualified("gold", "fact_sales"), wh.qualified("gold", "dim_customers")
        joined = spark.sql(f"SELECT count(DISTINCT f.customer_key) keys, max(d.customer_key) last, min({number}) matched "
                           f"FROM {fact} f LEFT JOIN {dim} d ON f.customer_key = d.customer_key").first()
        seen.append((joined.keys, spark.table(dim).count(), joined.matched))

    def watched(*args):
        read()
        define(*args)
        read()

    monkeypatch.setattr(wh, "_define_view", watched)
    P.publish_gold(wh, later)
    assert len(seen) >= 8 and len(set(seen)) == 2 and all(matched for _, _, matched in seen)
    assert seen[-2][1] > seen[-1][1]


def test_a_stopped_replacement_leaves_the_table_and_a_new_session_sees_a_finished_one(spark, odd, monkeypatch):
    wh = Warehouse.fresh(spark, "replaced", bronze_base=odd)
    before = rows(wh, "bronze", CUSTOMERS.table)
    two = wh.read_bronze(CUSTOMERS.table).limit(2).withColumn("_version", F.lit(5).cast("long"))
    with monkeypatch.context() as stop:
        stop.setattr(wh, "_define_bronze", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            wh.replace_bronze(CUSTOMERS, two)
    assert rows(wh, "bronze", CUSTOMERS.table) == before
    wh.replace_bronze(CUSTOMERS, two)
    assert same_warehouse(wh, bronze_base=odd).read_bronze(CUSTOMERS.table).count() == 2


def test_blank_lines_count_in_files_as_in_delivered_lines(spark, tmp_path):
    # Made-up delivered files for the test.
    for name, text in {"good": "ID,CAT,SUBCAT,MAINTENANCE\nCY_RD,Cycles,Road,Yes\n", "blank": "ID,CAT,SUBCAT,MAINTENANCE\nA_B,C,D,Yes\n\nE_F,G,H,No\n",
                       "header": "ID,CAT,SUBCAT,MAINTENANCE\n"}.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / CATEGORIES.file_name).write_text(text)
    wh = Warehouse.fresh(spark, "blank")
    load = B.load_csv_feed(wh, str(tmp_path), CATEGORIES)
    assert (load.status, load.rows_appended, load.versions.count()) == ("failed", 1, 2)
    assert [r.id for r in wh.read_bronze(CATEGORIES.table).collect()] == ["CY_RD"]
    assert B.load_csv_feed(wh, str(tmp_path), CATEGORIES).versions.count() == 0


def test_lines_are_numbered_over_splits_and_batches(spark, tmp_path, monkeypatch):
    from stratum.sources import files

    monkeypatch.setattr(files, "BATCH_FILES", 2)
    for i in range(5):
        (tmp_path / f"{i}.csv").write_text("".join(f"{i} {n}\n" for n in range(1, 401)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        lines = files.read_lines(files.manifest(files.list_files(spark, str(tmp_path)))).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(lines) == 2000 and all(line.line == f"{line.file_path[0]} {line.line_no}" for line in lines)


def test_of_two_loads_at_once_one_reports_the_rows(spark):
    wh = Warehouse.fresh(spark, "twice")
    wh.setup()
    lines = lines_frame(spark, feed_rows("erp/s1/LOC_A101.csv", T0, ["CID,CNTRY", "CU-1,DE", "CU-2,US"])).persist()
    reported = []

    def load():
        reported.append(B.load_feed(same_warehouse(wh), lines, LOCATIONS).rows_appended)

    threads = [threading.Thread(target=load) for _ in range(2)]
    for thread in threads:
        thread.start()
    for thread in threads:
        thread.join()
    assert sorted(reported) == [0, 2] and wh.read_bronze(LOCATIONS.table).count() == 2


def test_an_expired_lease_is_taken_over(spark):
    wh = Warehouse.fresh(spark, "lease")
    with wh.lease("bronze", minutes=0):
        with same_warehouse(wh).lease("bronze"):
            assert same_warehouse(wh)._next_lease("bronze") is None
    assert wh._next_lease("bronze") == 1


def test_the_log_names_the_running_step(spark, odd, monkeypatch):
    wh = Warehouse.fresh(spark, "journal", bronze_base=odd)
    seen, replace = {}, wh.replace

    def watched(layer, table, *args):
        log = same_warehouse(wh).audit_log().where("layer = 'silver'")
        seen[table] = {row.table_name: row.status for row in log.collect()}
        return replace(layer, table, *args)

    monkeypatch.setattr(wh, "replace", watched)
    P.load_silver(wh)
    second, third = P.SILVER_STEP_ORDER[1:3]
    assert seen[third] == {P.SILVER_STEP_ORDER[0]: "loaded", second: "loaded", third: "started"}
    assert {row.status for row in wh.audit_log().collect()} == {"loaded"}


def test_many_refreshes_leave_few_copies_and_running_readers_finish(spark):
    wh = Warehouse.fresh(spark, "copies", keep_hours=0)
    for i in range(6):
        wh.replace("silver", "t", spark.range(i, i + 100))
        if i == 4:
            reader = wh.read("silver", "t")
    assert sorted(wh.part_bytes("silver")) == ["t_0", "t_1"]
    assert reader.agg(F.min("id")).first()[0] == 4 and wh.read("silver", "t").agg(F.min("id")).first()[0] == 5
    kept = Warehouse.fresh(spark, "kept")
    for i in range(3):
        kept.replace("silver", "t", spark.range(i, i + 100))
    assert len(kept.part_bytes("silver")) == 3


def test_stored_tables_take_less_room_than_plain_parquet(spark, tmp_path):
    wh = Warehouse.fresh(spark, "compact")
    lines = spark.range(50_000).select(F.concat(F.lit("SO"), F.pmod(F.col("id") * 7919, F.lit(100_000))).alias("number"), (F.xxhash64("id") % 5000).alias("amount"))
    wh.replace("silver", "t", lines)
    lines.write.option("compression", "snappy").parquet(str(tmp_path / "plain"))
    plain = sum(file.stat().st_size for file in (tmp_path / "plain").glob("*.parquet"))
    assert wh.part_bytes("silver")["t_0"] < 0.9 * plain
    assert rows(wh, "silver", "t") == Counter(map(tuple, lines.collect()))


def test_rows_are_stored_as_they_come_without_a_sort(spark):
    wh = Warehouse.fresh(spark, "unsorted")
    wh.replace("silver", "t", spark.range(10))
    wh.replace("silver", "t", spark.range(3))
    store = wh.store("silver")
    counted = spark.range(5).observe("stored", F.count(F.lit(1)).alias("rows"))
    plan = spark.sql("EXPLAIN " + wh._overwrite_whole(store, "t_0"), rows=counted).first()[0]
    assert "WriteFiles" in plan and "Sort" not in plan
    found_while_writing = spark.range(5).withColumn("_whole", F.lit(0)).observe("stored", F.count(F.lit(1)).alias("rows"))
    assert "Sort" in spark.sql(f"EXPLAIN INSERT OVERWRITE TABLE {wh.qualified(store, 't_0')} SELECT * FROM {{rows}}", rows=found_while_writing).first()[0]
    assert wh.read("silver", "t").count() == 3


def test_clean_up_changes_no_rows(spark, odd):
    wh = Warehouse.fresh(spark, "tidy", bronze_base=odd)
    days = [lines_frame(spark, feed_rows(f"erp/s{day}/LOC_A101.csv", T0 + dt.timedelta(day), ["CID,CNTRY", f"CU-{day},DE", "CU-2,US"]))
            for day in range(3)]
    sizes = []
    for lines in days:
        P.load_warehouse(wh, lines)
        before = {table: rows(wh, *table) for table in upkeep.reported_tables()}
        report = {(r.layer, r.table_name): r for r in upkeep.clean_up(wh, keep_hours=0).collect()}
        assert {table: rows(wh, *table) for table in upkeep.reported_tables()} == before
        assert all(report[table].row_count == sum(before[table].values()) for table in before)
        sizes.append(report["gold", "fact_sales"].bytes_after)
    assert max(sizes) < 1.1 * min(sizes)
    assert len([part for part in wh.part_bytes("bronze") if part.startswith(LOCATIONS.table)]) == 1
    assert {r.rows_appended for r in B.load_bronze(wh, days[0].union(days[1])).collect()} == {0}


def test_recent_copies_outlast_a_clean_up(spark):
    wh = Warehouse.fresh(spark, "recent")
    wh.setup()
    for lines in (["CID,CNTRY", "CU-1,DE"], ["CID,CNTRY", "CU-1,DE", "CU-3,DE"]):
        P.load_warehouse(wh, lines_frame(spark, feed_rows("erp/s1/LOC_A101.csv", T0 if len(lines) == 2 else T1, lines)))
        reader = wh.read("silver", LOCATIONS.table) if len(lines) == 2 else reader
    upkeep.clean_up(wh)
    assert reader.count() == 1 and wh.read("silver", LOCATIONS.table).count() == 3


def test_erased_customers_are_gone_from_all_layers(spark):
    # Made-up customers; CU1 belongs to the erased id 1, and id 2 shares its number.
    wh = Warehouse.fresh(spark, "erased")
    wh.setup()
    day = dt.date(2025, 1, 1)
    bronze = {
        "crm_cust_info": [(1, "CU1", "Ann", "Lee", "S", "F", day), (2, "CU1", "Bo", "Kim", "M", "M", day), (None, "CU1", "x", "y", "S", "F", day),
                          (None, "CU3", "x", "y", "S", "F", day), (3, "CU3", "Cy", "Fox", "S", "F", None)],
        "erp_cust_az12": [("NASCU1", day, "F"), ("CU1", day, "F"), ("nasCU1", day, "F"), ("CU3", day, "F")],
        "erp_loc_a101": [("CU-1", "DE"), ("C-U-1", "DE"), ("CU-3", "US")],
        "crm_sales_details": [("SO1", "X", 1, 20250101, 20250105, 20250110, 10, 1, 10)],
    }
    for feed in BRONZE_ORDER:
        wh.replace_bronze(feed, spark.createDataFrame(bronze.get(feed.table, []), feed.schema()))
    P.load_silver(wh)
    P.publish_gold(wh)
    report = {(r.layer, r.table_name): (r.rows_before, r.rows_after) for r in upkeep.erase(wh, [1, 7]).collect()}
    assert report["bronze", "crm_cust_info"] == (5, 3) and report["bronze", "erp_cust_az12"] == (4, 2)
    assert report["bronze", "erp_loc_a101"] == (3, 1) and report["bronze", "crm_sales_details"] == (1, 1)
    # Two rows each for its number in demographics and locations made four of its order line.
    assert report["gold", "fact_sales"] == (4, 1) and wh.read("gold", "fact_sales").first().customer_key is None
    assert sorted(r.cst_key for r in wh.read_bronze("crm_cust_info").collect()) == ["CU1", "CU3", "CU3"]
    for layer in ("bronze", "silver", "gold"):
        stored = spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true").parquet(f"{wh.root}/{layer}_store.db")
        assert stored.where(F.concat_ws("|", *[F.col(c).cast("string") for c in stored.columns]).contains("Ann")).count() == 0
    again = upkeep.erase(wh, [1, 7]).collect()
    assert all(r.rows_before == r.rows_after for r in again)


def test_a_date_filter_skips_the_folders_of_other_months(spark, odd, capsys):
    wh = Warehouse.fresh(spark, "months")
    P.publish_gold(wh, silver_tables(spark, odd))
    capsys.readouterr()
    P.shipped_since(wh, "2024-03-15").explain()
    filters = next(line for line in capsys.readouterr().out.splitlines() if "PartitionFilters" in line)
    assert "ship_month" in filters.split("PartitionFilters")[1].split("PushedFilters")[0]
