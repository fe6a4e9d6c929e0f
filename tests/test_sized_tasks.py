"""Tasks stay small when tables grow."""

from pyspark.sql import functions as F

from stratum.session import DELIVERED_BYTES_PER_TASK, sized_session
from stratum.sources.tables import CRM_SALES, read_table, table_path, with_sized_tasks

PARTITIONS = "spark.sql.shuffle.partitions"


def test_larger_tables_get_more_partitions_and_keep_other_settings(spark):
    before = spark.conf.getAll
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        sized = sized_session(spark, 50 * DELIVERED_BYTES_PER_TASK)
        assert sized.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before["spark.sql.session.timeZone"])
    assert sized.conf.get(PARTITIONS) == "50"
    assert sized_session(spark, 0).conf.get(PARTITIONS) == before[PARTITIONS]
    assert spark.conf.getAll == before


def test_a_job_is_sized_to_its_tables(spark, tmp_path):
    # Random text made up for the test, so that the file is as large as its rows.
    rows = spark.range(3 * DELIVERED_BYTES_PER_TASK // 16, numPartitions=1).select(F.sha2(F.col("id").cast("string"), 256).alias("sls_ord_num"))
    rows.write.parquet(table_path(str(tmp_path), CRM_SALES))
    job = with_sized_tasks(lambda session, root: read_table(session, root, CRM_SALES))
    assert int(job(spark, str(tmp_path)).sparkSession.conf.get(PARTITIONS)) > int(spark.conf.get(PARTITIONS))
