"""Feed-line parsing and the warehouse load cycle on small made-up files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratum.plans import bronze as B
from stratum.plans import pipeline as P
from stratum.sources import feeds as FD
from stratum.sources.schemas import CUSTOMERS, LOCATIONS, SALES
from stratum.sources.warehouse import Warehouse

T0 = dt.datetime(2025, 12, 1, 4, 0, 0)
T1 = dt.datetime(2025, 12, 8, 4, 0, 0)
HEADER = "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date"


def feed_rows(path, modified, lines, size=100):
    return [(path, size, modified, i + 1, line) for i, line in enumerate(lines)]


def lines_frame(spark, rows):
    return spark.createDataFrame(rows, "file_path string, file_size bigint, modified_at timestamp_ntz, "
                                       "line_no bigint, line string")


# Made-up customer file lines for the test, one of each kind of bad line.
CUSTOMER_LINES = [
    HEADER + "\r",
    "1,CU01, Ann ,Lee,S,F,2025-01-02\r",
    ",CU02,,\\N,m ,,\r",
    "3,CU03,\"Bo\",Kim,M,M,2025-02-30",
    "x4,CU04,A,B,S,F,2025-01-01",
    "5,CU05,A,B,S,F",
    "6,CU0600000000000000000000000,A,B,S,F,2025-01-01",
    "99999999999999999999,CU07,A,B,S,F,2025-01-01",
]


def test_line_checks_and_reasons(spark):
    df = lines_frame(spark, feed_rows("crm/s1/cust_info.csv", T0, CUSTOMER_LINES))
    checked = {r.line_no: r.reason for r in FD.checked_lines(df, CUSTOMERS).collect()}
    assert checked == {2: None, 3: None, 4: "bad_date", 5: "not_integer", 6: "field_count", 7: "too_long",
                       8: "not_integer"}
    quarantined = {r.line_no: r.reason for r in FD.quarantine(df).collect()}
    assert quarantined == {k: v for k, v in checked.items() if v}


def test_typed_rows_keep_spaces_and_nulls(spark):
    df = lines_frame(spark, feed_rows("crm/s1/cust_info.csv", T0, CUSTOMER_LINES[:3]))
    checked = FD.checked_lines(df, CUSTOMERS)
    versions = spark.createDataFrame([("crm/s1/cust_info.csv", 100, T0)],
                                     "file_path string, file_size bigint, modified_at timestamp_ntz")
    rows = sorted(FD.parse_good_versions(checked, CUSTOMERS, versions).drop("_version").collect(),
                  key=lambda r: r.cst_key)
    assert tuple(rows[0]) == (1, "CU01", " Ann ", "Lee", "S", "F", dt.date(2025, 1, 2))
    assert tuple(rows[1]) == (None, "CU02", None, None, "m ", None, None)


def test_path_matching_is_exact(spark):
    rows = (feed_rows("crm/s1/cust_info.csv", T0, [HEADER, "1,CU01,A,B,S,F,2025-01-01"])
            + feed_rows("crm/s1/CUST_INFO.csv", T0, [HEADER, "2,CU02,A,B,S,F,2025-01-01"])
            + feed_rows("erp/s1/LOC_A101.csv", T0, ["CID,CNTRY", "CU-1,DE"]))
    df = lines_frame(spark, rows)
    feeds = {r.file_path: r.feed for r in FD.all_checked_lines(df).select("file_path", "feed").distinct().collect()}
    assert feeds == {"crm/s1/cust_info.csv": "crm_cust_info", "erp/s1/LOC_A101.csv": "erp_loc_a101"}


@pytest.fixture()
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "wh"), prefix=f"t{abs(hash(str(tmp_path))) % 10**8}_")


def test_rerun_appends_nothing_and_changed_file_loads_again(spark, warehouse):
    good = feed_rows("erp/s1/LOC_A101.csv", T0, ["CID,CNTRY", "CU-1,DE", "CU-1,DE", "CU-2, US "])
    warehouse.setup()
    first = B.load_feed(warehouse, lines_frame(spark, good + good), LOCATIONS)
    assert (first.status, first.rows_appended) == ("loaded", 3)
    again = B.load_feed(warehouse, lines_frame(spark, good), LOCATIONS)
    assert again.rows_appended == 0
    changed = feed_rows("erp/s1/LOC_A101.csv", T1, ["CID,CNTRY", "CU-3,USA"], size=120)
    third = B.load_feed(warehouse, lines_frame(spark, good + changed), LOCATIONS)
    assert third.rows_appended == 1
    assert warehouse.read_bronze(LOCATIONS.table).count() == 4
    pending = B.pending_versions(lines_frame(spark, good + changed), warehouse.register())
    assert pending.count() == 0


def test_bad_version_loads_nothing_and_fails_the_feed(spark, warehouse):
    rows = (feed_rows("erp/s1/LOC_A101.csv", T0, ["CID,CNTRY", "CU-1,DE", "CU-2,DE,extra"])
            + feed_rows("erp/s2/LOC_A101.csv", T0, ["CID,CNTRY", "CU-3,DE"]))
    warehouse.setup()
    result = B.load_feed(warehouse, lines_frame(spark, rows), LOCATIONS)
    assert (result.status, result.rows_appended) == ("failed", 1)
    assert [r.cid for r in warehouse.read_bronze(LOCATIONS.table).collect()] == ["CU-3"]


def test_interrupted_version_is_reloaded_once(spark, warehouse):
    rows = feed_rows("erp/s1/LOC_A101.csv", T0, ["CID,CNTRY", "CU-1,DE", "CU-2,DE"])
    df = lines_frame(spark, rows)
    warehouse.setup()
    # A load that wrote its rows but stopped before registering completion.
    versions = spark.createDataFrame([("erp/s1/LOC_A101.csv", 100, T0)],
                                     "file_path string, file_size bigint, modified_at timestamp_ntz")
    warehouse.record_versions(versions, completed=False)
    checked = FD.checked_lines(df, LOCATIONS)
    warehouse.write_bronze_versions(LOCATIONS, FD.parse_good_versions(checked, LOCATIONS, versions))
    reasons = [r.reason for r in B.pending_versions(df, warehouse.register()).collect()]
    assert reasons == ["interrupted"]
    B.load_feed(warehouse, df, LOCATIONS)
    assert warehouse.read_bronze(LOCATIONS.table).count() == 2


def test_load_bronze_stops_after_first_failed_feed(spark, warehouse):
    rows = (feed_rows("crm/s1/cust_info.csv", T0, [HEADER, "1,CU01,A,B,S,F,2025-01-01"])
            + feed_rows("crm/s1/prd_info.csv", T0, ["prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt",
                                                    "1,AB-CD-X,Name,10,M,2020-01-01,,"])
            + feed_rows("crm/s1/sales_details.csv", T0, ["h", "SO1,X,1,20250101,20250105,20250110,10,1,10"]))
    warehouse.setup()
    report = {r.table_name: (r.step, r.status, r.rows_appended)
              for r in B.load_bronze(warehouse, lines_frame(spark, rows)).collect()}
    assert report["crm_cust_info"] == (1, "loaded", 1)
    assert report["crm_prd_info"] == (2, "failed", 0)
    assert report["crm_sales_details"] == (3, "skipped", 0)
    with pytest.raises(B.FeedLoadError):
        B.load_bronze(warehouse, lines_frame(spark, rows + feed_rows("crm/s2/prd_info.csv", T1, ["h", "bad"])),
                      raise_on_failure=True)
    audit = warehouse.audit_log().where(F.col("layer") == "bronze").count()
    assert audit > 0


def test_failed_refresh_keeps_previous_table(spark, warehouse):
    warehouse.replace("silver", "t", spark.createDataFrame([(1,), (2,)], "a int"))
    bad = spark.createDataFrame([(20230231,)], "v bigint").select(
        F.make_date(F.lit(2023), F.lit(2), F.lit(31)).alias("a"))
    with pytest.raises(Exception):
        warehouse.replace("silver", "t", bad)
    assert sorted(r.a for r in warehouse.read("silver", "t").collect()) == [1, 2]


def test_setup_is_idempotent_and_keeps_rows(spark, warehouse):
    listing = warehouse.setup()
    counts = {r.layer: 0 for r in listing.collect()}
    for r in listing.collect():
        counts[r.layer] += 1
    assert counts == {"bronze": 32, "silver": 33}
    warehouse.replace("silver", "crm_cust_info",
                      spark.createDataFrame([], warehouse.spark.table(warehouse.qualified("silver", "crm_cust_info")).schema))
    again = warehouse.setup()
    assert again.count() == 65


def test_load_silver_reports_counts(spark, warehouse, odd):
    wh = Warehouse(spark, warehouse.root + "-2", prefix=warehouse.prefix + "s_", bronze_base=odd)
    wh.setup()
    report = {r.table_name: r.row_count for r in P.load_silver(wh).collect()}
    assert report["crm_sales_details"] == spark.read.parquet(f"{odd}/crm_sales_details.parquet").count()
    assert report["crm_cust_info"] == (spark.read.parquet(f"{odd}/crm_cust_info.parquet")
                                       .where("cst_id IS NOT NULL").select("cst_id").distinct().count())


def test_sales_feed_integer_dates_not_checked(spark):
    df = lines_frame(spark, feed_rows("crm/s1/sales_details.csv", T0, ["h", "SO1,X,1,0,20231301,1,10,1,10"]))
    assert [r.reason for r in FD.checked_lines(df, SALES).collect()] == [None]


def _write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode("utf-8"))


def test_csv_landing_folder_loads(spark, warehouse, tmp_path):
    landing = tmp_path / "landing"
    # Made-up delivered files for the test.
    _write(landing / "crm/s1/cust_info.csv",
           HEADER + "\r\n1,CU01, Ann ,\"Lee\",S,F,2025-01-02\r\n,CU02,,\\N,m ,,\r\n")
    _write(landing / "crm/s2/cust_info.csv", HEADER + "\n+7,CU07,A,B,S,F,2025-01-01\n")
    _write(landing / "erp/s1/LOC_A101.csv", "CID,CNTRY\nCU-1,DE\nCU-2, US \n")
    warehouse.setup()
    report = {r.table_name: (r.status, r.rows_appended)
              for r in B.load_bronze_files(warehouse, str(landing)).collect()}
    assert report["crm_cust_info"] == ("failed", 2)
    assert report["erp_loc_a101"] == ("skipped", 0)
    rows = sorted((tuple(r) for r in warehouse.read_bronze(CUSTOMERS.table).collect()), key=lambda r: r[1])
    assert rows == [(1, "CU01", " Ann ", '"Lee"', "S", "F", dt.date(2025, 1, 2)),
                    (None, "CU02", None, None, "m ", None, None)]
    _write(landing / "crm/s2/cust_info.csv", HEADER + "\n7,CU07,A,B,S,F,2025-01-01\n")
    again = {r.table_name: (r.status, r.rows_appended)
             for r in B.load_bronze_files(warehouse, str(landing)).collect()}
    assert again["crm_cust_info"] == ("loaded", 1)
    assert again["erp_loc_a101"] == ("loaded", 2)
    third = {r.table_name: r.rows_appended for r in B.load_bronze_files(warehouse, str(landing)).collect()}
    assert sum(third.values()) == 0


def test_daily_run_from_landing_folder(spark, warehouse, tmp_path):
    landing = tmp_path / "landing"
    # Made-up delivered files for the test.
    _write(landing / "crm/s1/cust_info.csv", HEADER + "\n1,CU1,A,B,S,F,2025-01-02\n")
    _write(landing / "crm/s1/prd_info.csv",
           "prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt\n1,CY-RD-X1,Bike,10,R ,2020-01-01,\n")
    _write(landing / "crm/s1/sales_details.csv",
           "h\nSO1,X1,1,20250101,20250105,20250110,10,1,10\nSO2,X1,2,20250101,20250105,20250110,,1,10\n")
    _write(landing / "erp/PX_CAT_G1V2.csv", "ID,CAT,SUBCAT,MAINTENANCE\nCY_RD,Cycles,Road,Yes\n")
    _write(landing / "erp/s1/CUST_AZ12.csv", "CID,BDATE,GEN\nNASCU1,1980-01-01,F\n")
    _write(landing / "erp/s1/LOC_A101.csv", "CID,CNTRY\nCU-1,DE\n")
    report = {(r.layer, r.table_name): (r.status, r.row_count)
              for r in P.load_warehouse(warehouse, landing=str(landing)).collect()}
    assert report[("bronze", "crm_sales_details")] == ("loaded", 2)
    assert report[("gold", "fact_sales")] == ("loaded", 2)
    fact = warehouse.read("gold", "fact_sales").orderBy("order_number").collect()
    assert [(r.product_key, r.customer_key, r.sales_amount) for r in fact] == [(1, 1, 10), (1, None, 10)]
    customer = warehouse.read("gold", "dim_customers").first()
    assert (customer.country, customer.gender, customer.birthdate) == ("Germany", "Female", dt.date(1980, 1, 1))


def test_snapshot_from_landing_folder(spark, warehouse, tmp_path):
    landing = tmp_path / "landing"
    # Made-up delivered files for the test: one good, one with a bad line.
    _write(landing / "crm/s1/cust_info.csv", HEADER + "\n1,CU1,A,B,S,F,2025-01-02\n2,CU2,C,D,M,M,\n")
    _write(landing / "crm/s2/cust_info.csv", HEADER + "\n3,CU3,A,B,S,F,2025-02-30\n")
    warehouse.setup()
    report = {r.table_name: (r.status, r.rows_appended) for r in B.snapshot_load_files(warehouse, str(landing)).collect()}
    assert report["crm_cust_info"] == ("loaded", 2)
    assert report["erp_loc_a101"] == ("loaded", 0)
    assert sorted(r.cst_id for r in warehouse.read_bronze(CUSTOMERS.table).collect()) == [1, 2]
    _write(landing / "crm/s1/cust_info.csv", HEADER + "\n4,CU4,A,B,S,F,2025-01-02\n")
    B.snapshot_load_files(warehouse, str(landing))
    assert sorted(r.cst_id for r in warehouse.read_bronze(CUSTOMERS.table).collect()) == [4]


def test_a_space_in_a_path_loses_no_rows(spark, warehouse, tmp_path):
    _write(tmp_path / "landing/crm/shop 1/cust_info.csv", HEADER + "\n1,CU1,A,B,S,F,2025-01-02\n")
    warehouse.setup()
    loads = [B.load_csv_feed(warehouse, str(tmp_path / "landing"), CUSTOMERS) for _ in range(2)]
    assert [load.rows_appended for load in loads] == [1, 0]
    assert warehouse.read_bronze(CUSTOMERS.table).count() == 1


def test_rows_appended_after_a_snapshot_are_in_the_table(spark, warehouse, tmp_path):
    _write(tmp_path / "first/crm/s1/cust_info.csv", HEADER + "\n1,CU1,A,B,S,F,2025-01-02\n")
    _write(tmp_path / "second/crm/s2/cust_info.csv", HEADER + "\n2,CU2,A,B,S,F,2025-01-02\n3,CU3,A,B,S,F,2025-01-02\n")
    warehouse.setup()
    B.snapshot_load_files(warehouse, str(tmp_path / "first"))
    assert B.load_csv_feed(warehouse, str(tmp_path / "second"), CUSTOMERS).rows_appended == 2
    assert sorted(r.cst_id for r in warehouse.read_bronze(CUSTOMERS.table).collect()) == [1, 2, 3]


def test_replacing_one_table_keeps_the_base_of_the_others(spark, warehouse, odd):
    wh = Warehouse(spark, warehouse.root + "-3", prefix=warehouse.prefix + "r_", bronze_base=odd)
    wh.setup()
    products = wh.read_bronze("crm_prd_info").count()
    one = spark.createDataFrame([(1, "CU1", "A", "B", "S", "F", None, 5)], ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in CUSTOMERS.schema()) + ", _version long")
    wh.replace_bronze(CUSTOMERS, one)
    assert wh.read_bronze(CUSTOMERS.table).count() == 1 and wh.read_bronze("crm_prd_info").count() == products > 0


def test_a_version_with_only_a_header_is_registered(spark, warehouse):
    warehouse.setup()
    lines = lines_frame(spark, feed_rows("crm/s1/cust_info.csv", T0, [HEADER]))
    assert B.load_feed(warehouse, lines, CUSTOMERS).versions.count() == 1
    assert B.load_feed(warehouse, lines, CUSTOMERS).versions.count() == 0


def test_only_one_carriage_return_is_dropped(spark):
    lines = ["h", "SO1,X,1,0,20230101,1,10,1,10\r", "SO1,X,1,0,20230101,1,10,1,10\r\r"]
    checked = FD.checked_lines(lines_frame(spark, feed_rows("crm/s1/sales_details.csv", T0, lines)), SALES).orderBy("line_no")
    assert [r.reason for r in checked.collect()] == [None, "not_integer"]
