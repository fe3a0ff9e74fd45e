import pytest
from pyspark.sql import functions as F

from wardline.functions.text import percent_text
from wardline.plans.documents import parse_document
from wardline.sinks.tables import replace_table


def test_shares_are_rounded_once_and_need_a_total(spark):
    rows = spark.createDataFrame([(123_449_996, 1_000_000_000), (1, 8), (0, 5), (5, 5)], "part long, total long")
    share = percent_text(F.col("part"), F.col("total"))
    assert [r[0] for r in rows.select(share).collect()] == ["12.34%", "12.50%", "0.00%", "100.00%"]
    with pytest.raises(Exception, match="empty total"):
        spark.createDataFrame([(0, 0)], "part long, total long").select(share).collect()


def test_a_document_is_one_json_value(spark):
    texts = ['{"a":1} x', '{"a":1}{"b":2}', "1,2", "1],[2", "", None, '{"a":1}\n', "[1,2]", '"x"']
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_document(F.col("t")).isNotNull())
    assert [r[0] for r in rows.collect()] == [False] * 6 + [True] * 3


def test_a_failed_replacement_leaves_the_old_table(spark, ws):
    table = ws.table("kept")
    replace_table(spark.range(5), table)
    with pytest.raises(Exception, match="made to fail"):
        replace_table(spark.range(3).select(F.raise_error(F.lit("made to fail")).alias("id")), table)
    assert spark.table(table).count() == 5
    assert replace_table(spark.range(2), table).count() == 2
