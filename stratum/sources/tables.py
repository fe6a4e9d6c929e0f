"""Reading the delivered tables.

Every table lives as ``{root}/{name}.parquet``.  Reads are lazy, so Spark
prunes columns and pushes filters down into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import sized_session

CRM_CUSTOMERS = "crm_cust_info"
CRM_PRODUCTS = "crm_prd_info"
CRM_SALES = "crm_sales_details"
ERP_DEMOGRAPHICS = "erp_cust_az12"
ERP_LOCATIONS = "erp_loc_a101"
ERP_CATEGORIES = "erp_cat_g1v2"
FEED_FILES = "feed_files"
LOADED_FILES = "loaded_files"
LANDED_LINES = "landed_lines"

FEED_TABLES = (CRM_CUSTOMERS, CRM_PRODUCTS, CRM_SALES,
               ERP_DEMOGRAPHICS, ERP_LOCATIONS, ERP_CATEGORIES)


def table_path(root: str, name: str) -> str:
    """The Parquet location of table ``name`` under ``root``."""
    root = root[:-1] if root.endswith("/") else root
    return f"{root}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one delivered table from ``root``."""
    return spark.read.parquet(table_path(root, name))


def delivered_bytes(spark: SparkSession, root: str) -> int:
    """Size of the six feed tables and the delivered lines under ``root``, from the listing alone."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(root, f"{{{','.join((*FEED_TABLES, FEED_FILES))}}}"))
    return files.agg(F.sum("length")).first()[0] or 0


def with_sized_tasks(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """The job ``job(spark, root)`` in a session whose tasks are sized to the tables under ``root``."""
    @wraps(job)
    def sized(spark: SparkSession, root: str, *args, **kwargs) -> DataFrame:
        return job(sized_session(spark, delivered_bytes(spark, root)), root, *args, **kwargs)
    return sized


class SourceTables:
    """Lazy accessors for the six raw feeds plus the file landing tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def customers(self) -> DataFrame:
        return self[CRM_CUSTOMERS]

    @property
    def products(self) -> DataFrame:
        return self[CRM_PRODUCTS]

    @property
    def sales(self) -> DataFrame:
        return self[CRM_SALES]

    @property
    def demographics(self) -> DataFrame:
        return self[ERP_DEMOGRAPHICS]

    @property
    def locations(self) -> DataFrame:
        return self[ERP_LOCATIONS]

    @property
    def categories(self) -> DataFrame:
        return self[ERP_CATEGORIES]

    @property
    def feed_files(self) -> DataFrame:
        return self[FEED_FILES]

    @property
    def loaded_files(self) -> DataFrame:
        return self[LOADED_FILES]
