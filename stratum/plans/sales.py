"""Sales trend, order and shipping reports, and the late-arrival report of sales files."""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import month_start
from ..session import stage_path
from ..sources import feeds as FD
from ..sources.schemas import SALES
from ..sources.tables import CRM_SALES, FEED_FILES, read_table
from . import silver as S
from .layers import silver_tables
from .marts import SALES_LINES_CTES_SQL, sales_lines


def _sum0(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def monthly_sales_trend(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, quantity, orders, lines and distinct customers per order month."""
    lines = sales_lines(spark, root).where(F.col("order_date").isNotNull())
    return (lines.groupBy(month_start("order_date").alias("month"))
                 .agg(_sum0("sales_amount").alias("total_sales"), _sum0("quantity").alias("total_quantity"),
                      F.count_distinct("order_number").cast("bigint").alias("orders"),
                      F.count(F.lit(1)).cast("bigint").alias("lines"),
                      F.count_distinct("customer_id").cast("bigint").alias("customers")))


def cumulative_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Running revenue and a three-month moving average price.

    The windows run over the monthly table, one row per calendar month, so
    their single ordered partition is bounded by the calendar, not the data.
    """
    lines = sales_lines(spark, root).where(F.col("order_date").isNotNull())
    monthly = lines.groupBy(month_start("order_date").alias("month")).agg(
        _sum0("sales_amount").alias("total_sales"), F.avg("price").cast("double").alias("avg_price"))
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    moving = Window.orderBy("month").rowsBetween(-2, Window.currentRow)
    return monthly.select("month", "total_sales",
                          F.sum("total_sales").over(running).cast("bigint").alias("running_total_sales"),
                          "avg_price", F.avg("avg_price").over(moving).cast("double").alias("moving_avg_price"))


def order_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per order: lines, customers, totals, order date and ship date range."""
    sales = silver_tables(spark, root)[CRM_SALES]
    return (sales.groupBy(F.col("sls_ord_num").alias("order_number"))
                 .agg(F.count(F.lit(1)).cast("bigint").alias("lines"),
                      F.count_distinct("sls_cust_id").cast("bigint").alias("customers"),
                      F.sum("sls_sales").cast("bigint").alias("total_sales"),
                      F.sum("sls_quantity").cast("bigint").alias("total_quantity"),
                      F.min("sls_order_dt").alias("order_date"),
                      F.min("sls_ship_dt").alias("ship_date_min"),
                      F.max("sls_ship_dt").alias("ship_date_max")))


def shipping_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per order month: lines, shipped lines, mean days to ship, late and early shipments."""
    sales = silver_tables(spark, root)[CRM_SALES].where(F.col("sls_order_dt").isNotNull())
    shipped = F.col("sls_ship_dt").isNotNull()
    days = F.datediff(F.col("sls_ship_dt"), F.col("sls_order_dt"))

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return (sales.groupBy(month_start("sls_order_dt").alias("month"))
                 .agg(F.count(F.lit(1)).cast("bigint").alias("lines"),
                      count_if(shipped).alias("shipped"),
                      F.avg(F.when(shipped, days)).cast("double").alias("avg_days_to_ship"),
                      count_if(F.coalesce(F.col("sls_ship_dt") > F.col("sls_due_dt"), F.lit(False))).alias("late"),
                      count_if(F.coalesce(F.col("sls_ship_dt") < F.col("sls_order_dt"), F.lit(False)))
                      .alias("early_ship")))


def late_arrival_report(spark: SparkSession, root: str, lag_days: int = 7) -> DataFrame:
    """Per delivered sales file version: kept lines, late lines and the largest lag.

    A line is kept when it has the nine fields and an eight-digit order date
    that is a calendar day; it is late when ordered more than ``lag_days``
    before the delivery date.
    """
    feed_files = read_table(spark, root, FEED_FILES)
    lines = FD.distinct_lines(feed_files.where(FD.path_matches(SALES) & (F.col("line_no") > 1)))
    fields = FD.fields_of("line")
    raw_date = F.get(fields, 3)
    order_date = F.when(F.size(fields) == 9,
                        F.when(raw_date.rlike(r"^[0-9]{8}$"), F.try_to_date(raw_date, "yyyyMMdd")))
    lag = F.datediff(F.to_date(F.col("modified_at")), F.col("_order_date"))
    dated = lines.select(*FD.VERSION_COLUMNS, order_date.alias("_order_date"))
    versions = (feed_files.where(FD.path_matches(SALES))
                          .select("file_path", "modified_at").distinct())
    per = (dated.where(F.col("_order_date").isNotNull())
                .groupBy("file_path", "modified_at")
                .agg(F.count(F.lit(1)).cast("bigint").alias("lines"),
                     F.sum(F.when(lag > lag_days, 1).otherwise(0)).cast("bigint").alias("late_lines"),
                     F.max(lag).cast("int").alias("max_lag_days")))
    return (versions.join(per, ["file_path", "modified_at"], "left")
                    .select("file_path", "modified_at", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                            F.coalesce("late_lines", F.lit(0)).cast("bigint").alias("late_lines"),
                            "max_lag_days"))


CUBE_COLUMNS = ("year", "category", "country")


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """Sales, quantity, orders and customers for every combination of year, category and country, with
    all subtotals and the grand total.

    ``grouped_by`` tells which of the columns a row is grouped by, as a category or
    country may itself be NULL.
    """
    lines = sales_lines(spark, root).where(F.col("order_date").isNotNull()).withColumn("year", F.year("order_date"))
    orders = lines.groupBy(*CUBE_COLUMNS, "order_number", "customer_id").agg(
        F.sum("sales_amount").alias("sales_amount"), F.sum("quantity").alias("quantity"))
    # Stored, as totals, orders and customers are counted from it one after the other.
    path = stage_path(spark, "cube")
    orders.write.parquet(path)
    return cube_totals(spark.read.schema(orders.schema).parquet(path))


def _group_by(kept: tuple[str, ...]) -> Callable[[F.Column], F.Column]:
    """Finds the group in which a year, category and country count when only ``kept`` are grouped by."""
    return lambda combination: F.struct(F.lit(",".join(kept)).alias("grouped_by"),
                                        *[F.when(F.lit(name in kept), combination[name]).alias(name) for name in CUBE_COLUMNS])


def cube_totals(orders: DataFrame) -> DataFrame:
    """The cube's rows from the sales and quantity of each combination, order and customer.

    An order's or customer's different groups are found first, so each counts once per
    group, and neither lines nor ids are copied for every group before a shuffle.
    """
    combination = F.struct(*CUBE_COLUMNS)
    groupings = [_group_by(kept) for size in range(len(CUBE_COLUMNS) + 1) for kept in combinations(CUBE_COLUMNS, size)]
    sums = (orders.groupBy(*CUBE_COLUMNS).agg(F.sum("sales_amount").alias("total_sales"), F.sum("quantity").alias("total_quantity"))
            .select(F.explode(F.array(*[group_of(combination) for group_of in groupings])).alias("g"), "total_sales", "total_quantity").select("g.*", "total_sales", "total_quantity"))

    def different(name: str, count: str) -> DataFrame:
        held = orders.where(F.col(name).isNotNull()).groupBy(name).agg(F.collect_set(combination).alias("held"))
        groups = F.flatten(F.array(*[F.array_distinct(F.transform("held", group_of)) for group_of in groupings]))
        return held.select(F.explode(groups).alias("g")).groupBy("g").agg(F.count("*").alias(count)).select("g.*", count)

    parts = sums.unionByName(different("order_number", "orders"), allowMissingColumns=True).unionByName(
        different("customer_id", "customers"), allowMissingColumns=True)
    return parts.groupBy("grouped_by", *CUBE_COLUMNS).agg(*[_sum0(name).alias(name) for name in ("total_sales", "total_quantity", "orders", "customers")])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

MONTHLY_SALES_TREND_SQL = f"""WITH {SALES_LINES_CTES_SQL}
SELECT date_trunc('month', order_date)::DATE AS month, coalesce(sum(sales_amount), 0)::BIGINT AS total_sales,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity, count(DISTINCT order_number) AS orders,
       count(*) AS lines, count(DISTINCT customer_id) AS customers
FROM sales_lines WHERE order_date IS NOT NULL GROUP BY 1
"""

CUMULATIVE_MONTHLY_SALES_SQL = f"""WITH {SALES_LINES_CTES_SQL},
monthly AS (SELECT date_trunc('month', order_date)::DATE AS month,
                   coalesce(sum(sales_amount), 0)::BIGINT AS total_sales, avg(price) AS avg_price
            FROM sales_lines WHERE order_date IS NOT NULL GROUP BY 1)
SELECT month, total_sales,
       sum(total_sales) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT
         AS running_total_sales,
       avg_price, avg(avg_price) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg_price
FROM monthly
"""

ORDER_SUMMARY_SQL = f"""WITH {S.SILVER_CTES_SQL}
SELECT sls_ord_num AS order_number, count(*) AS lines, count(DISTINCT sls_cust_id) AS customers,
       sum(sls_sales)::BIGINT AS total_sales, sum(sls_quantity)::BIGINT AS total_quantity,
       min(sls_order_dt) AS order_date, min(sls_ship_dt) AS ship_date_min, max(sls_ship_dt) AS ship_date_max
FROM silver_sales GROUP BY sls_ord_num
"""

SHIPPING_PERFORMANCE_SQL = f"""WITH {S.SILVER_CTES_SQL}
SELECT date_trunc('month', sls_order_dt)::DATE AS month, count(*) AS lines,
       count(sls_ship_dt) AS shipped,
       avg(CASE WHEN sls_ship_dt IS NOT NULL THEN sls_ship_dt - sls_order_dt END)::DOUBLE AS avg_days_to_ship,
       sum(CASE WHEN sls_ship_dt > sls_due_dt THEN 1 ELSE 0 END)::BIGINT AS late,
       sum(CASE WHEN sls_ship_dt < sls_order_dt THEN 1 ELSE 0 END)::BIGINT AS early_ship
FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH lines AS (
  SELECT DISTINCT file_path, modified_at, line_no, line FROM feed_files
  WHERE ends_with(file_path, '/sales_details.csv') AND line_no > 1),
parsed AS (
  SELECT file_path, modified_at,
         string_split(regexp_replace(line, '\\r$', ''), ',') AS f FROM lines),
dated AS (
  SELECT file_path, modified_at,
         CASE WHEN len(f) = 9 AND regexp_full_match(f[4], '[0-9]{{8}}')
              THEN try_strptime(f[4], '%Y%m%d')::DATE END AS od
  FROM parsed),
per AS (
  SELECT file_path, modified_at, count(*) AS lines,
         sum(CASE WHEN CAST(modified_at AS DATE) - od > {lag_days} THEN 1 ELSE 0 END)::BIGINT AS late_lines,
         max(CAST(modified_at AS DATE) - od)::INTEGER AS max_lag_days
  FROM dated WHERE od IS NOT NULL GROUP BY 1, 2)
SELECT v.file_path, v.modified_at, coalesce(per.lines, 0) AS lines, coalesce(per.late_lines, 0) AS late_lines,
       per.max_lag_days
FROM (SELECT DISTINCT file_path, modified_at FROM feed_files WHERE ends_with(file_path, '/sales_details.csv')) v
LEFT JOIN per USING (file_path, modified_at)
"""

SALES_CUBE_SQL = f"""WITH {SALES_LINES_CTES_SQL},
dated AS (SELECT *, year(order_date)::INTEGER AS year FROM sales_lines WHERE order_date IS NOT NULL)
SELECT concat_ws(',', CASE WHEN grouping(year) = 0 THEN 'year' END, CASE WHEN grouping(category) = 0 THEN 'category' END,
                 CASE WHEN grouping(country) = 0 THEN 'country' END) AS grouped_by,
       year, category, country, coalesce(sum(sales_amount), 0)::BIGINT AS total_sales, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       count(DISTINCT order_number) AS orders, count(DISTINCT customer_id) AS customers
FROM dated GROUP BY CUBE (year, category, country)
"""
