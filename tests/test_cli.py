"""End-to-end CLI tests, from feed frames to marts and reports."""

from pathlib import Path

import pytest

from tests.compare import collect_tuples
from tests.generated import write_file
from tests.rows import entry, feed_frames, message
from tickstrata import schemas
from tickstrata.cli.main import build_parser, main
from tickstrata.lakehouse import Lakehouse
from tickstrata.sources.files import Folder
from tickstrata.tables.table import Table


class Deployment:
    """A lakehouse in a local directory, with a feed that tests can append to."""

    def __init__(self, spark, root: Path):
        self.lake = Lakehouse(spark, str(root))
        self.root = root
        self.frames = f"--frames={root}/feed"
        self.subscriptions = f"--subscriptions={root}/subscriptions.parquet"
        self._sent = 0
        write_file(
            root / "subscriptions.parquet",
            [{"symbol": "AAA/USD"}],
            schemas.SUBSCRIPTION,
        )

    def send(self, *payloads: str) -> None:
        write_file(
            self.root / "feed" / f"{self._sent}.parquet",
            feed_frames(payloads, self._sent),
            schemas.FEED_FRAME,
        )
        self._sent += len(payloads)

    def run(self, *arguments: str) -> int:
        return main([*arguments, f"--root={self.root}"], self.lake.spark)

    def ingest(self, *silver_options: str) -> None:
        for arguments in (
            ("publish", self.frames),
            ("bronze",),
            ("silver", *silver_options),
        ):
            assert self.run(*arguments, "--once") == 0

    def stored(self, table: str, *columns: str) -> list[tuple]:
        return sorted(collect_tuples(self.lake.table(table).read(), *columns))


@pytest.fixture
def site(spark, tmp_path) -> Deployment:
    deployment = Deployment(spark, tmp_path)
    deployment.send(
        message(entry(1), entry(2, 300, price=30.0, side="sell"), entry(None)),
        "pong",
        message(entry(1)),
    )
    return deployment


def test_full_run_is_idempotent_and_exits_nonzero_on_data_quality_failure(site):
    for _ in range(2):
        assert site.run("run", site.frames, site.subscriptions) == 0
        assert site.stored(
            "mart_symbol_summary", "trade_count", "vwap", "total_revenue"
        ) == [(2, 20.0, 40.0)]

    site.send(message(entry(2, 300, price=50.0), entry(3, symbol="ZZZ/USD")))
    assert site.run("run", site.frames, site.subscriptions) == 1
    assert site.stored("mart_symbol_summary", "symbol", "total_revenue") == [
        ("AAA/USD", 60.0),
        ("ZZZ/USD", 10.0),
    ]
    assert (False, "accepted_values", 1) in site.stored(
        "marts/test_results", "passed", "test", "failures"
    )


def test_live_jobs_consume_trade_tape_and_deduplicate(site):
    for _ in range(2):
        site.ingest("--with-gold", "--with-tape")
        assert site.run("live", "ticker", "--once") == 0
        site.send(message(entry(1), entry(3, 400, price=40.0)))
    site.send(message(entry(9)))
    assert site.run("monitor-quality", site.subscriptions, "--once") == 0
    assert site.run("monitor-delivery", site.frames, "--once") == 0

    assert site.stored(
        "live/ticker", "last_price", "previous_price", "trade_count"
    ) == [(40.0, 30.0, 3)]
    assert site.stored("symbol_metrics", "notional_volume") == [(80.0,)]
    assert site.stored("live/quality", "message_count", "rejected_count") == [(3, 1)]
    assert dict(site.stored("live/delivery", "trade_id", "match_count")) == {
        1: 3,
        2: 1,
        3: 1,
        9: 0,
    }


def test_late_trades_can_be_dropped(site):
    site.ingest("--drop-late=120")
    site.send(message(entry(3, 180), entry(4, 181)))
    site.ingest("--drop-late=120")
    assert site.stored("silver", "trade_id") == [(1,), (2,), (4,)]


def test_silver_can_be_limited_to_subscribed_symbols(site):
    site.send(message(entry(3, symbol="aaa/usd")))
    site.ingest(site.subscriptions)
    assert site.stored("silver", "trade_id") == [(1,), (2,)]


def test_gold_without_silver_succeeds_and_writes_nothing(site):
    assert site.run("gold") == 0
    assert not (site.root / "gold").exists()


@pytest.mark.parametrize(
    "arguments", [("silver", "--once"), ("read", "silver"), ("compact", "platinum")]
)
def test_missing_table_is_reported_without_traceback(site, caplog, arguments):
    assert site.run(*arguments) == 2
    assert "there is no" in caplog.text


def test_compaction_rejects_storage_without_concurrent_write_support(site, monkeypatch):
    site.ingest()
    monkeypatch.setattr(Folder, "publishes_exclusively", False)
    with pytest.raises(SystemExit, match="two writers"):
        site.run("compact", "silver")
    assert site.run("compact", "silver", "--alone") == 0


def test_environment_variables_override_table_paths(site, monkeypatch):
    monkeypatch.setenv("TICKSTRATA_SILVER_PATH", f"{site.root}/elsewhere")
    site.ingest()

    assert not site.lake.silver.exists()
    assert Table(site.lake.spark, f"{site.root}/elsewhere").read().count() == 2


def test_plan_command_writes_parquet_output(site, awkward_dir):
    assert (
        site.run(
            "plan", "silver_latest_trades", awkward_dir, f"--output={site.root}/latest"
        )
        == 0
    )
    assert site.lake.spark.read.parquet(f"{site.root}/latest").count() == 5


def test_default_trigger_intervals():
    intervals = [
        build_parser().parse_args([command]).interval
        for command in ("bronze", "silver")
    ]
    assert intervals == ["10 seconds", "20 seconds"]
