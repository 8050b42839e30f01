"""The scheduled job leaves each dimension as its own ordered replay does,
and reports one row per (batch, dimension its target feeds)."""

from dimflow.operators import net
from dimflow.plans import accounts, prices
from dimflow.plans.schedule import run_schedule
from dimflow.sources.tables import SnapshotTable

from .support import diff, spark_rows


def test_schedule_equals_standalone_replays(spark, data_root, tmp_path):
    d = f"{data_root}/odd"
    root = str(tmp_path / "schedule")
    report = run_schedule(spark, d, root)
    manifest = accounts.manifest(spark, d)
    expected_rows = manifest.where("target = 'account'").count() * 3 + manifest.where("target = 'store_price'").count() * 2
    assert report.count() == expected_rows
    assert {r.action for r in report.collect()} <= {"merge", "skip", "set_aside"}
    pairs = {
        "account_dim": accounts.scd1_replay,
        "account_history": accounts.scd2_replay_history,
        "account_prev": accounts.scd3_replay_per_column,
        "store_price_history": prices.store_price_history_replay,
        "store_price_list": prices.store_price_scd1_replay,
    }
    for name, job in pairs.items():
        got = spark_rows(SnapshotTable(spark, f"{root}/{name}").read())
        want = spark_rows(job(spark, d))
        assert got == want, f"{name}: " + diff(got, want)


def test_dimensions_share_the_net_changes_of_their_feed(spark, data_root, tmp_path, monkeypatch):
    reduced, latest_per_key = [], net.latest_per_key

    def counted(df, keys, *args, **options):
        reduced.append(keys)
        return latest_per_key(df, keys, *args, **options)

    monkeypatch.setattr(net, "latest_per_key", counted)
    run_schedule(spark, f"{data_root}/odd", str(tmp_path / "schedule"))
    assert sorted(reduced) == [["account_id"], ["store_id", "sku"]]
