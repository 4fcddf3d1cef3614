"""Column profiles on made-up rows."""

from __future__ import annotations

from ledgerhawk.operators import profiling as pr


def test_distinct_counts_group_each_column_on_its_own(spark):
    rows = [(1, 0.0, "a"), (2, -0.0, "A"), (3, float("nan"), "a "), (4, float("nan"), None), (4, None, None)]
    counts = pr.distinct_counts(spark.createDataFrame(rows, "id int, x double, `odd.name` string"))
    assert [tuple(r) for r in counts.collect()] == [("id", 4, 0), ("x", 2, 1), ("odd.name", 3, 1)]
    assert "Expand" not in counts._jdf.queryExecution().optimizedPlan().toString()
    empty = pr.distinct_counts(spark.createDataFrame([], "id int"))
    assert [tuple(r) for r in empty.collect()] == [("id", 0, 0)]
