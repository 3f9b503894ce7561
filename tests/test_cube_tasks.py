"""Tests that the cube's task size stays constant as its input grows."""

import re

from cohortmill.operators.cube import cube_with_distinct_counts


def test_partition_count_scales_linearly_with_row_count(spark, capsys):
    def get_partition_count(row_count):
        facts_df = spark.range(row_count).selectExpr(
            "id % 10 AS a", "id % 400 AS b", "id % 60 AS c", "id AS x", "id AS y"
        )
        cube_with_distinct_counts(
            facts_df, ["a", "b", "c"], {"xs": "x", "ys": "y"}
        ).explain()
        return int(
            re.search(
                r"hashpartitioning\(_kind#\w+, _value#\w+, (\d+)\)",
                capsys.readouterr().out,
            )[1]
        )

    assert get_partition_count(120_000_000) == 6 * get_partition_count(20_000_000)
