from stratum.operators.quality import repeated_rows


def test_rows_are_dealt_out_before_copies_are_counted(spark, capsys):
    found = repeated_rows(spark.createDataFrame([(1, None), (1, None), (2, "a")], "a int, b string"))
    assert [tuple(row) for row in found.collect()] == [(1, None, 2)]
    found.explain("simple")
    # The plan starts with the last step, so what stands last comes first.
    steps = [line for line in capsys.readouterr().out.splitlines() if "Aggregate" in line or "Exchange" in line]
    assert "Exchange" in steps[-1]
