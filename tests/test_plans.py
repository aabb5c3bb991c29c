"""Test job execution: parallelism under key skew, scan pruning, and use of the shared directory."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

from tests import market
from tests.support import MINUTE, utc, write_tables
from tickloom import cli, runtime
from tickloom.plans import trading
from tickloom.sources.logs import read_log

START = utc("2025-01-06 00:00")


@pytest.fixture(scope="module")
def one_hot_key(spark, tmp_path_factory) -> str:
    """Write skewed tables in which all bars share one symbol and all trades share one account."""
    timestamps = [START + 20 * k * MINUTE for k in range(12_000)]
    trade = {
        "account_id": 1,
        "symbol": "STOCK",
        "side": "buy",
        "qty": 1.0,
        "entry_price": 1.0,
        "pnl": 1.0,
    }
    return write_tables(
        tmp_path_factory.mktemp("hot"),
        instruments=market.INSTRUMENTS,
        minute_bars=market.deliveries(
            market.walk(random.Random(1), "INDEX", timestamps)
        ),
        trade_log=[
            trade | {"trade_id": str(ts), "entry_ts": ts, "exit_ts": ts}
            for ts in timestamps
        ],
    )


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_checkpoints_and_default_outputs_use_shared_dir(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    df = runtime.materialize(spark.range(3))
    assert set(shared_dir.glob("*/rdd-*")) - existing_checkpoints and df.count() == 3
    assert str(shared_dir) in runtime.resolve_output_dir(spark, None, "job")


def test_cli_arguments_override_nested_parameters():
    policy = cli.parse_job_arguments(
        trading.trade_decisions, ['policy={"thresholds": {"swing": 6}}'], None
    )["policy"]
    assert (
        policy.thresholds.swing,
        policy.thresholds.scalp,
        policy.daily_loss_limit,
    ) == (6, 5, 0.03)
    with pytest.raises(SystemExit, match="no parameter"):
        cli.parse_job_arguments(trading.trade_decisions, ["swing=6"], None)
