"""stratum: a layered (bronze / silver / gold) retail warehouse on Spark.

Raw CRM and ERP feeds are parsed into typed bronze tables, cleansed and
conformed into silver tables, and published as a star schema (two
dimensions and one sales fact) in gold, with data-quality checks and
analytical reports on top.  Every step is a DataFrame transformation that
Spark plans and distributes; nothing is collected to the driver.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
