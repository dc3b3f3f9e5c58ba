"""Uploaded CSV lines: header spellings, dirty lines, typing, quarantine and discovery."""

import os

import pytest

from oracle import canonical
from txnguard.sources import landing

HEADER = "Time," + ",".join(f"V{i}" for i in range(1, 29)) + ",Amount,Class"


def data_line(time="100", v9="0.5", amount="12.50", label="0", v1="0.1"):
    pcs = [v1] + ["0.2"] * 7 + [v9] + ["0.3"] * 19
    return ",".join([time, *pcs, amount, label])


# Invented upload files for the test: header spellings and the known dirty lines.
FILES = {
    "up/a.csv": ["﻿" + HEADER, data_line(), data_line(time="1.2e+05"), "",
                 data_line() + "\r", "\r", HEADER, data_line(v9="n/a"), "1,2,3",
                 data_line(amount='"1,234.50"'), data_line(amount='" 13.59 "'),
                 data_line(label=""), data_line(v9="NaN"), data_line(v9="?")],
    "up/b.csv": ['"' + '","'.join(HEADER.split(",")) + '"', data_line(time="7", amount="")],
    "up/c.csv": [HEADER.lower() + "\r", data_line(v1="-1e-3"), HEADER.upper()],
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(path, i + 1, text) for path, texts in FILES.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "file_path string, line_no long, line string")


def test_quarantine_reasons(lines):
    got = {(r.file_path, r.line_no): r.reason for r in landing.landing_line_quarantine(lines).collect()}
    assert got == {
        ("up/a.csv", 3): "bad_value",   # exponent time
        ("up/a.csv", 4): "empty",
        ("up/a.csv", 6): "empty",       # only a carriage return
        ("up/a.csv", 7): "header",
        ("up/a.csv", 8): "bad_value",   # n/a
        ("up/a.csv", 9): "field_count",
        ("up/a.csv", 10): "bad_value",  # thousands separator
        ("up/a.csv", 13): "bad_value",  # NaN is not a decimal number here
        ("up/a.csv", 14): "bad_value",  # ?
        ("up/c.csv", 3): "header",      # header in capitals
    }


def test_typed_rows(lines):
    rows = {(r.file_path, r.line_no): r for r in landing.landing_to_rows(lines).collect()}
    assert ("up/a.csv", 1) not in rows and ("up/a.csv", 4) not in rows and ("up/a.csv", 9) not in rows
    assert rows[("up/a.csv", 2)].time_seconds == 100 and rows[("up/a.csv", 2)].amount == 12.5
    assert rows[("up/a.csv", 3)].time_seconds is None
    assert rows[("up/a.csv", 5)].v9 == 0.5          # trailing carriage return removed
    assert rows[("up/a.csv", 10)].amount is None     # "1,234.50" is not a number
    assert rows[("up/a.csv", 11)].amount == 13.59    # quoted and padded
    assert rows[("up/a.csv", 12)]["class"] is None
    assert rows[("up/b.csv", 2)].time_seconds == 7 and rows[("up/b.csv", 2)].amount is None
    assert rows[("up/c.csv", 2)].v1 == -0.001


def test_normalize_columns(lines):
    got = landing.normalize_columns(lines).collect()
    names = {}
    for r in got:
        names.setdefault(r.file_path, []).append((r.position, r.name))
    canonical = [(i + 1, n) for i, n in enumerate(landing.CANONICAL)]
    for path in FILES:
        assert sorted(names[path]) == canonical
    assert not any(r.collision for r in got)
    raw = {(r.file_path, r.position): r.raw_name for r in got}
    assert raw[("up/a.csv", 1)] == "Time" and raw[("up/b.csv", 1)] == "Time" and raw[("up/c.csv", 1)] == "time"


def test_header_collision(spark):
    df = spark.createDataFrame([("x.csv", 1, "Time,time,V1")], "file_path string, line_no long, line string")
    got = {r.position: r.collision for r in landing.normalize_columns(df).collect()}
    assert got == {1: True, 2: True, 3: False}


def test_schema_discovery(lines):
    got = {r.column: r for r in landing.schema_discovery(landing.parse_lines(lines)).collect()}
    assert set(got) == set(landing.CANONICAL)
    data_lines = landing.landing_to_rows(lines).count()
    for r in got.values():
        assert r.n_long + r.n_double + r.n_string + r.n_null == data_lines
    assert got["time"].inferred_type == "double"    # 1.2e+05 among integers: all numeric
    assert got["v9"].inferred_type == "mixed"       # n/a, NaN and ? among numbers
    assert got["v2"].inferred_type == "double"
    assert got["class"].inferred_type == "bigint"


@pytest.mark.parametrize("split_bytes", [400, 1 << 20])
def test_files_read_in_splits_match_lines(spark, lines, scratch, split_bytes):
    os.makedirs(f"{scratch}/up/deep")
    for path, texts in {**FILES, "up/deep/long.csv": FILES["up/a.csv"] * 40, "up/empty.csv": []}.items():
        with open(f"{scratch}/{path}", "w", encoding="utf-8", newline="") as out:
            out.write("\n".join(texts) + "\n" * (path != "up/b.csv" and bool(texts)))
    own = spark.newSession()
    own.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    read = landing.read_lines(own, scratch, f"{scratch}-lines")
    splits = own.read.parquet(f"{scratch}-lines").select("file_path", "split_start").distinct().count()
    assert splits == 4 if split_bytes > 400 else splits > 100
    more = [("up/deep/long.csv", i + 1, text) for i, text in enumerate(FILES["up/a.csv"] * 40)]
    known = lines.unionByName(spark.createDataFrame(more, lines.schema))
    first = lambda df: {(r.file_path, r.line_no): r.line.removeprefix("\ufeff") for r in df.collect()}
    assert first(read) == first(known)
    assert canonical(landing.landing_to_rows(read).collect()) == canonical(landing.landing_to_rows(known).collect())
