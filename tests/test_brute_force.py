"""Jobs without a SQL statement, checked against a brute-force computation in pandas."""

import math
import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from txnguard.plans import model, transactions


def raw_pandas(sf_dir: str) -> pd.DataFrame:
    return pq.read_table(os.path.join(sf_dir, "card_txns.parquet")).to_pandas()


def test_schema_report(spark, sf01):
    got = {r.column: r for r in transactions.schema_report(spark, sf01).collect()}
    raw = pq.read_table(os.path.join(sf01, "card_txns.parquet"))
    assert [got[c].position for c in raw.column_names] == list(range(1, len(raw.column_names) + 1))
    for name in raw.column_names:
        column = raw.column(name)
        assert got[name].n_rows == raw.num_rows
        assert got[name].n_null == column.null_count, name
        if name.startswith("v") and name != "v9" or name == "amount":
            values = column.to_numpy(zero_copy_only=False)
            assert got[name].n_nan == int(np.isnan(values.astype(float)).sum()) - column.null_count, name
            assert got[name].data_type == "double"
    assert got["time"].data_type == "struct<long:bigint,string:string>"
    assert got["v9"].data_type == "string" and got["ingested_at"].data_type == "timestamp"


def test_amount_quantiles_within_rank_bound(spark, sf01):
    df = raw_pandas(sf01)
    # The time struct arrives as dicts, which pandas cannot hash; it plays no part here.
    df = df.drop_duplicates(subset=[c for c in df.columns if c != "time"])
    current = df.sort_values("ingested_at").groupby("txn_id").tail(1)
    current = current[current["class"].isin([0, 1]) & current["amount"].notna()]
    got = transactions.amount_band_quantiles(spark, sf01).collect()
    assert len(got) == 14
    for r in got:
        values = np.sort(current.loc[current["class"] == r["class"], "amount"].to_numpy())
        n = len(values)
        target = math.ceil(r.p * n)
        ranks = np.nonzero(values == r.amount)[0] + 1          # every rank this value holds
        assert len(ranks) > 0
        assert min(abs(ranks - target)) <= 0.001 * n + 1, (r, n)


def test_scaled_features_divide_by_std(spark, sf01):
    stats = {r.position: r.std for r in model.feature_scaling_stats(spark, sf01).collect()}
    vectors = {r.txn_id: r.features for r in model.assemble_feature_vectors(spark, sf01).collect()}
    scaled = {r.txn_id: r.scaled for r in model.scaled_features(spark, sf01).collect()}
    assert vectors.keys() == scaled.keys()
    for key in vectors:
        for i, (x, s) in enumerate(zip(vectors[key], scaled[key])):
            std = stats[i + 1]
            expected = 0.0 if std == 0.0 else x / std
            assert math.isclose(s, expected, rel_tol=1e-9, abs_tol=1e-12)
