"""Type repair, derived features, current rows and feature selection on hand-built rows."""

import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField, StructType,
                               TimestampType)

from txnguard.functions.numeric import (amount_log, parse_decimal_text, parse_whole_number_text,
                                        weekend_flag_approx, weekend_flag_weekly)
from txnguard.operators import cleaning
from txnguard.operators.columns import FEATURES, select_features
from txnguard.operators.current import current_transactions, latest_per_key

PCS = [f"v{i}" for i in range(1, 29)]
RAW_SCHEMA = StructType(
    [StructField("txn_id", LongType()), StructField("card_id", LongType()),
     StructField("merchant_id", LongType()),
     StructField("time", StructType([StructField("long", LongType()), StructField("string", StringType())]))]
    + [StructField(c, StringType() if c == "v9" else DoubleType()) for c in PCS]
    + [StructField("amount", DoubleType()), StructField("class", LongType()),
       StructField("ingested_at", TimestampType())])


def raw_row(txn_id, time_text, v1, v9, amount, label, ingested_at=None, **others):
    """A card_txns row; time text that is not an integer lands in the text branch."""
    import datetime as dt

    is_int = time_text is not None and time_text.lstrip("-").isdigit()
    time = None if time_text is None else (int(time_text) if is_int else None, None if is_int else time_text)
    pcs = {c: 0.1 for c in PCS}
    pcs.update(v1=v1, v9=v9, **others)
    return (txn_id, 1, 1, time, *[pcs[c] for c in PCS], amount, label,
            ingested_at or dt.datetime(2024, 3, 5, 0, 0, 0))


# The edge rows: id, time text, v1, v9 text, amount, label, and the expected
# amount_log, weekly weekend flag and whether the model can use the row.
EDGE_ROWS = [
    (1, "0", -1.5, "0.25", 100.0, 0, 4.605170, 0.0, True),
    (2, "86399", 0.5, "-0.75", 1.0, 0, 0.0, 0.0, True),
    (3, "432000", 2.0, "1.5", 0.5, 1, -0.693147, 1.0, True),
    (4, "604800", 0.1, "0.2", 0.0, 0, 0.0, 0.0, True),
    (5, "50", 0.1, "0.2", -5.0, 0, 0.0, 0.0, True),
    (6, "1e+05", 0.1, "0.2", 10.0, 0, 2.302585, 0.0, False),
    (7, "60", 0.1, "n/a", 10.0, 1, 2.302585, 0.0, False),
    (8, "70", 0.1, "0.2", None, 0, 0.0, 0.0, False),
    (9, "80", float("nan"), "0.2", 10.0, 0, 2.302585, 0.0, False),
]


@pytest.fixture(scope="module")
def edge(spark):
    rows = [raw_row(i, t, v1, v9, a, y) for i, t, v1, v9, a, y, *_ in EDGE_ROWS]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_edge_rows_repair(edge):
    got = {r.txn_id: r for r in cleaning.repair_rows(edge).collect()}
    for i, _, _, _, _, _, log_amount, _, kept in EDGE_ROWS:
        assert math.isclose(got[i].amount_log, log_amount, abs_tol=1e-6), i
        assert got[i].is_weekend_approx == 0.0
        assert got[i].is_valid is kept, i


def test_weekly_flag_and_recovered_time(edge):
    rows = edge.select("txn_id", weekend_flag_weekly(F.col("time.long")).alias("w"),
                       cleaning.time_recovered(edge).alias("t")).collect()
    got = {r.txn_id: r for r in rows}
    for i, _, _, _, _, _, _, weekly, _ in EDGE_ROWS:
        assert got[i].w == weekly, i
    assert got[6].t == 100000


@pytest.mark.parametrize("text, expected", [
    ("0.25", 0.25), (" -0.75 ", -0.75), ("1.2345e+05", 123450.0), (".5", 0.5), ("86400.", 86400.0),
    ("NaN", "nan"), ("n/a", None), ("N/A", None), ("", None), ("   ", None), ("null", None), ("-", None),
    ("1,5", None), ("0.12.3", None), ("−0.5", None), ("1d", None), ("Infinity", None), (None, None),
])
def test_parse_decimal_text(spark, text, expected):
    value = spark.createDataFrame([(text,)], "t string").select(parse_decimal_text("t").alias("v")).first().v
    if expected == "nan":
        assert math.isnan(value)
    else:
        assert value == expected


@pytest.mark.parametrize("text, expected", [
    ("1.2345e+05", 123450), ("86400e+00", 86400), (" 86400 ", 86400), ("86400.0", 86400),
    ("86400.5", None), ("1e30", None), ("abc", None), (None, None),
])
def test_whole_number_text(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_whole_number_text("t").alias("v")).first().v == expected


def test_amount_log_is_not_log1p(spark):
    df = spark.createDataFrame([(None,), (0.0,), (1.0,), (-3.0,), (0.5,), (float("nan"),), (math.e,)], "a double")
    got = [r.x for r in df.select(amount_log("a").alias("x")).collect()]
    assert got[:4] == [0.0, 0.0, 0.0, 0.0]
    assert got[4] < 0 and math.isnan(got[5]) and math.isclose(got[6], 1.0)


def test_weekend_approx_is_always_zero(spark):
    df = spark.range(0, 2_419_200, 3_600).select(weekend_flag_approx("id").alias("f"))
    assert df.where("f != 0.0").count() == 0


def test_latest_per_key_keeps_corrections_and_counts_versions(spark):
    import datetime as dt

    t0, t1 = dt.datetime(2024, 3, 5), dt.datetime(2024, 3, 9)
    rows = [
        raw_row(1, "10", 0.1, "0.2", 5.0, 0, t0),
        raw_row(1, "10", 0.1, "0.2", 5.0, 0, t0),        # the same file loaded twice
        raw_row(1, "10", 0.1, "0.2", 7.0, 1, t1),        # a later correction
        raw_row(2, "20", float("nan"), None, None, None, t0),
        raw_row(2, "20", float("nan"), None, None, None, t0),  # repeat with NaN and nulls
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    got = {r.txn_id: r for r in current_transactions(df).collect()}
    assert got[1].amount == 7.0 and got[1]["class"] == 1 and got[1].versions == 2
    assert got[2].versions == 1
    counted = {r.txn_id: r.stored_rows for r in latest_per_key(df, with_counts=True).collect()}
    assert counted == {1: 3, 2: 2}


def test_quarantine_lists_every_reason(spark):
    rows = [raw_row(1, "1e+05", float("nan"), "n/a", None, None),
            raw_row(2, "5", 0.1, "0.2", 1.0, 0)]
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    got = cleaning.invalid_row_quarantine(df).collect()
    assert len(got) == 1
    assert got[0].reasons == ["label", "time", "amount", "v9", "v"]
    assert got[0].time_text == "1e+05" and got[0].v9_text == "n/a"


def test_select_features_ignores_order_and_case():
    shuffled = ["CLASS", "Amount", "TXN_ID"] + [c.upper() for c in reversed(PCS)] + ["time", "ingested_at"]
    assert select_features(shuffled) == FEATURES
    assert len(FEATURES) == 32 and "class" not in FEATURES


def test_label_can_never_be_a_feature():
    from txnguard.operators.features import assembler

    with pytest.raises(ValueError):
        assembler(FEATURES + ["class"])


def test_case_collisions_are_rejected(spark):
    from txnguard.operators.columns import normalize_column_names

    df = spark.createDataFrame([Row(Class=1, extra=2)]).withColumnRenamed("extra", "CLASS")
    with pytest.raises(ValueError):
        normalize_column_names(df)


def test_hot_key_keeps_its_latest_row(spark):
    """One txn_id holding most rows (spread over many partitions) still reduces to its latest row."""
    import datetime as dt

    base = dt.datetime(2024, 3, 5)
    hot = [raw_row(7, "10", 0.1, "0.2", float(i), 0, base + dt.timedelta(seconds=i)) for i in range(3000)]
    cold = [raw_row(100 + i, "10", 0.1, "0.2", 1.0, 0, base) for i in range(1000)]
    df = spark.createDataFrame(hot + cold, RAW_SCHEMA).repartition(16)
    got = {r.txn_id: r for r in latest_per_key(df, with_counts=True).collect()}
    assert len(got) == 1001
    assert got[7].amount == 2999.0 and got[7].versions == 3000 and got[7].stored_rows == 3000
