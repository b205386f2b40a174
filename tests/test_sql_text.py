"""Quoting of names and literals in aggregate and filter text."""

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from anchorage.operators.aggregates import equals, one_of, sql_literal, sql_name


def test_literals_and_names_are_quoted(spark):
    # Made-up values with quotes and backslashes.
    tricky = ["it's", "back\\slash", "plain", 'dou"ble']
    schema = StructType([StructField("we`ird", StringType()), StructField("x", DoubleType())])
    df = spark.createDataFrame([(v, 1.5) for v in tricky] + [(None, 2.0)], schema)
    for v in tricky:
        assert df.where(F.expr(equals("we`ird", v))).count() == 1
    assert df.where(F.expr(one_of("we`ird", tricky[:2]))).count() == 2
    assert sql_literal(1.5) == "1.5D" and sql_literal(3) == "3" and sql_literal(None) == "NULL"
    assert sql_name("a`b") == "`a``b`"
    assert df.select(F.expr(f"sum(x) / {sql_literal(2.0)}").alias("v")).first().v == 4.0
