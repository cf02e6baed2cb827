import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfrank.operators.numbering import number_rows, number_within_groups
from tests.support import get_executed_plan, rows


@pytest.fixture(params=[1, 11])
def values(spark, settings, request):
    """Set the shuffle partition count and return a skewed DataFrame with half of its rows in one group."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": request.param,
        }
    )
    return spark.range(0, 3000, 1, 5).selectExpr(
        "if(id % 2 = 0, 40, id % 97) AS team", "xxhash64(id) AS value"
    )


def test_number_rows_matches_global_row_number(values):
    expected = values.withColumn(
        "n", F.row_number().over(Window.orderBy("value")) + (2**40 - 1)
    )
    assert rows(number_rows(values, ["value"], "n", start=2**40)) == rows(expected)


def test_number_within_groups_matches_row_number_when_groups_span_partitions(values):
    expected = values.withColumn(
        "n", F.row_number().over(Window.partitionBy("team").orderBy(F.desc("value")))
    )
    assert rows(number_within_groups(values, ["team"], [F.desc("value")], "n")) == rows(
        expected
    )


def test_number_within_groups_continues_across_batches_without_extra_shuffle(
    spark, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        }
    )
    df = spark.range(600).selectExpr(
        "if(id < 500, 3, id % 9) AS team", "string(id > 560) AS late", "id AS value"
    )
    numbered = number_within_groups(df, ["team", "late"], [F.desc("value")], "n")
    assert "SortMergeJoin" not in get_executed_plan(numbered)
    window_spec = Window.partitionBy("team", "late").orderBy(F.desc("value"))
    assert rows(numbered) == rows(df.withColumn("n", F.row_number().over(window_spec)))
