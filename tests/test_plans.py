"""Physical plans: pruned scans, one shuffle for de-duplication, no Python in batch jobs."""

import pytest

from txnguard.operators import cleaning
from txnguard.plans import model, scores, transactions


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(text: str) -> int:
    return text.count("Exchange hashpartitioning") + text.count("Exchange rangepartitioning") \
        + text.count("Exchange SinglePartition")


def test_class_balance_reads_only_the_label(spark, sf01):
    text = plan(transactions.class_balance(spark, sf01))
    assert "ReadSchema: struct<class:bigint>" in text


def test_latest_row_reduces_before_the_shuffle(spark, sf01):
    # One exchange, fed by a partial aggregate: a hot key sends one row per map task.
    text = plan(cleaning.clean_feature_table(spark.read.parquet(sf01 + "/card_txns.parquet")))
    assert exchanges(text) == 1
    assert text.index("partial_max") > text.index("Exchange hashpartitioning(txn_id")


def test_version_counts_pre_aggregate_both_shuffles(spark, sf01):
    text = plan(transactions.current_transactions(spark, sf01))
    assert exchanges(text) == 2
    assert "partial_max" in text and "partial_count" in text


@pytest.mark.parametrize("job", [
    transactions.clean_feature_table, transactions.stage_row_counts, scores.kpi_summary,
    scores.threshold_sweep, model.assemble_feature_vectors,
])
def test_no_python_in_batch_jobs(spark, sf01, job):
    text = plan(job(spark, sf01))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text
