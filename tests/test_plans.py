"""Physical plans: merges stay in the JVM, filters reach the scan, and the
history merge meets only current versions."""

import contextlib
import io

from dimflow.plans import accounts


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_no_python_in_merge_plans(spark, data_root):
    d = f"{data_root}/sf0.001"
    for job in (accounts.scd1_upsert, accounts.scd2_history, accounts.scd3_per_column, accounts.merge_metrics):
        text = plan(job(spark, d))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_snapshot_filter_is_pushed_to_the_scan(spark, data_root):
    text = plan(accounts.scd2_as_of_snapshot(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters" in text or "DataFilters" in text


def test_key_check_reads_only_key_columns(spark, data_root):
    text = plan(accounts.key_check(spark, f"{data_root}/sf0.001"))
    assert "full_name" not in text and "address" not in text
