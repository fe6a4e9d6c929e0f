"""The sales cube counts ids once per group."""

from stratum.plans.sales import cube_totals


def test_cube_counts_ids_once_without_copying_lines(spark):
    rows = [(2024, "A", "X", "o1", 1, 10, 1), (2024, "B", "X", "o1", 1, 5, None), (2025, "A", None, "o2", 1, None, 2), (2025, "A", None, None, None, 7, 3)]
    orders = spark.createDataFrame(rows, "year int, category string, country string, order_number string, customer_id long, sales_amount long, quantity long")
    cube = cube_totals(orders)
    found = {tuple(r)[:4]: tuple(r)[4:] for r in cube.collect()}
    assert len(found) == cube.count() == 3 + 3 + 3 + 2 + 2 + 2 + 2 + 1
    assert found["", None, None, None] == (22, 6, 2, 1)
    assert found["year", 2024, None, None] == (15, 1, 1, 1)
    assert found["country", None, None, None] == found["year", 2025, None, None] == (7, 5, 1, 1)
    assert found["category", None, "A", None] == (17, 6, 2, 1)
    assert "Expand" not in cube._jdf.queryExecution().executedPlan().toString()
