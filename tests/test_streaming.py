"""Streaming jobs: a restart resumes without loss or repeats."""

import datetime as dt
import os

from pyspark.sql import functions as F

from stratum.plans.silver import silver_sales
from stratum.sources.warehouse import Warehouse
from stratum.streaming import jobs
from stratum.streaming.daily_sales import daily_sales_table, run_daily_sales, sales_stream
from stratum.streaming.sales_ingest import ingest_sales, ingested_rows, landing_stream

T0 = dt.datetime(2025, 12, 1, 4, 0, 0)
T1 = dt.datetime(2025, 12, 8, 4, 0, 0)
HEADER = "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price"


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, "file_path string, file_size bigint, modified_at timestamp_ntz, line_no bigint, "
                                "line string").coalesce(1).write.parquet(os.path.join(folder, name))


def _version(path, modified, *lines):
    size = sum(len(line.encode()) + 1 for line in (HEADER, *lines)) - 1  # the last newline is missing
    return [(path, size, modified, i + 1, line) for i, line in enumerate((HEADER, *lines))]


def test_versions_in_pieces_load_once_and_whole(spark, tmp_path):
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    os.makedirs(landing)
    wh = Warehouse(spark, str(tmp_path / "wh"), prefix="si_")
    # Made-up sales files for the test: a good one with a repeated line, a bad one, one with only a header.
    line = "SO1,P1,7,20251101,20251103,20251110,20,2,10"
    good = _version("crm/s1/sales_details.csv", T0, line + "\r", line, line)
    bad = _version("crm/s2/sales_details.csv", T1, line, "SO2,Pé,x,20251101,20251103,20251110,20,2,10", line)
    header = _version("crm/s3/sales_details.csv", T1)
    other = _version("crm/s3/open_sales_details.csv", T1, line)

    def arrive(name, rows):
        _land(spark, landing, name, rows)
        ingest_sales(wh, landing_stream(spark, landing), checkpoint).awaitTermination()
        return ingested_rows(wh).count(), wh.register().where("loaded_at is not null").count()

    assert arrive("a", other) == (0, 0)
    assert arrive("b", good[2:] + bad[:2]) == (0, 0)
    assert arrive("c", good[2:3] + good[:2] + header) == (3, 2)
    assert arrive("d", good + bad[2:]) == (3, 2)
    assert arrive("e", bad) == (3, 2)
    quarantined = spark.read.parquet(f"{wh.root}/ops/quarantine_stream").collect()
    assert [(r.line_no, r.reason) for r in quarantined] == [(3, "not_integer")]


def test_daily_sales_counts_late_lines_once(spark, tmp_path, odd):
    landing = str(tmp_path / "sales")
    os.makedirs(landing)
    raw = spark.read.parquet(f"{odd}/crm_sales_details.parquet")
    first, second = raw.randomSplit([0.5, 0.5], seed=4)
    first.write.parquet(os.path.join(landing, "part1"))
    wh = Warehouse(spark, str(tmp_path / "wh"), prefix="ds_")
    checkpoint = str(tmp_path / "ckpt")
    run_daily_sales(wh, sales_stream(spark, landing), checkpoint).awaitTermination()
    second.write.parquet(os.path.join(landing, "part2"))
    run_daily_sales(wh, sales_stream(spark, landing), checkpoint).awaitTermination()
    got = {r.order_date: (r.lines, r.total_sales) for r in daily_sales_table(wh).collect()}
    expect = {r.d: (r.n, r.s) for r in silver_sales(raw).where("sls_order_dt IS NOT NULL")
              .groupBy(F.col("sls_order_dt").alias("d"))
              .agg(F.count("*").alias("n"), F.coalesce(F.sum("sls_sales"), F.lit(0)).alias("s")).collect()}
    assert got == expect


def test_daily_sales_of_a_table_stored_as_a_folder(spark, odd, tmp_path):
    spark.read.parquet(f"{odd}/crm_sales_details.parquet").repartition(3).write.parquet(f"{tmp_path}/crm_sales_details.parquet")
    one, parts = (sorted(map(tuple, jobs.streaming_daily_sales(spark, folder).collect())) for folder in (odd, str(tmp_path)))
    assert one == parts and one
