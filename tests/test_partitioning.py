"""Results do not depend on how many partitions Spark uses."""

from collections import Counter

import pytest

from stratum.plans import runs


@pytest.mark.parametrize("job", [runs.dim_customers, runs.dim_products
                                 ])
def test_same_rows_with_few_or_many_shuffle_partitions(spark, odd, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "23"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(Counter(tuple(r) for r in job(spark, odd).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
