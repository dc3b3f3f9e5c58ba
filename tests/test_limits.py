"""Inputs at the edges: very long fields, tiny exponents, tables of other owners, versions without scored rows."""

import pytest
from pyspark.sql import functions as F

from txnguard.functions.numeric import parse_whole_number_text
from txnguard.operators import metrics
from txnguard.sources import catalog
from txnguard.sources.landing import CSV_FIELD


def test_long_and_unclosed_quoted_fields(spark):
    # made-up lines
    lines = ['a,"' + "x" * 200_000 + '",b', 'a,"' + '""' * 100_000 + '",b', 'a,"' + "y" * 200_000]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    fields = F.regexp_extract_all(F.concat(F.lit(","), "line"), F.lit(CSV_FIELD), F.lit(1))
    assert [r[0] for r in df.orderBy("i").select(F.size(fields)).collect()] == [3, 3, 2]


def test_whole_numbers_are_told_from_digits(spark):
    cases = {"1e-30": None, "5.0000000000000000001": None, "1.2345e+05": 123450, "86400.0": 86400, "8640000e-2": 86400,
             "0e-40": 0, "-12": -12, "1.5": None, "": None, "x": None, "1e30": None}
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    assert {r[0]: r[1] for r in df.select("t", parse_whole_number_text("t")).collect()} == cases


def test_tables_of_others_are_never_replaced(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/files")
    spark.range(5).write.saveAsTable("owned_by_someone")
    try:
        with pytest.raises(ValueError):
            catalog.register_table(spark, "owned_by_someone", f"{scratch}/files")
        assert spark.table("owned_by_someone").count() == 5
    finally:
        spark.sql("DROP TABLE owned_by_someone")
    for _ in range(2):
        catalog.register_table(spark, "registered_here", f"{scratch}/files")
    assert catalog.catalog_scan(spark, "registered_here").count() == 3


def test_version_without_scored_rows_stays(spark):
    rows = spark.createDataFrame([("v1", None, 1.0)], f"{metrics.VERSION} string, {metrics.ACTUAL} double, "
                                                      f"{metrics.PREDICTED} double")
    assert [r.n for r in metrics.confusion_matrix(rows).collect()] == [0, 0, 0, 0]
