from pathlib import Path

import pytest

from orderflow import cli
from orderflow.jobs.catalog import JOBS
from orderflow.jobs.serve import VIEWS
from orderflow.plans.catalog import PLANS
from orderflow.streaming.metrics import MetricsSettings
from tests.samples import order


def metrics_settings(*arguments, **environment):
    parsed = cli.build_parser(environment).parse_args(["job", "metrics", *arguments])
    return MetricsSettings(**cli.get_provided_options(parsed))


def test_every_command_prints_help(capsys):
    parser = cli.build_parser({})
    for command, names in (("job", JOBS), ("plan", PLANS)):
        for name in names:
            with pytest.raises(SystemExit, match="0"):
                parser.parse_args([command, name, "--help"])
            assert f"orderflow {command} {name}" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("page", "names"), [("jobs.md", [*JOBS, *VIEWS]), ("plans.md", PLANS)]
)
def test_every_command_and_view_is_documented(page, names):
    text = (Path(__file__).parents[1] / "docs" / page).read_text(encoding="utf-8")
    assert [name for name in names if f"`{name}`" not in text] == []


def test_defaults():
    settings = metrics_settings("--output-dir", "/data/metrics")
    assert (settings.orders_topic, settings.window_duration) == ("orders", "1 minute")
    assert (settings.watermark_delay, settings.trigger_interval) == (
        "30 seconds",
        "10 seconds",
    )


def test_options_are_typed_and_override_the_environment():
    settings = metrics_settings(
        *("--window-duration", "5 minutes"),
        *("--watermark-delay", "none"),
        *("--broker-options", '{"maxOffsetsPerTrigger": 500}'),
        OUTPUT_DIR="/data/metrics",
        WINDOW_DURATION="2 minutes",
        STATE_PARTITIONS="64",
        IDLE_BATCHES="false",
    )
    assert settings == MetricsSettings(
        output_dir="/data/metrics",
        window_duration="5 minutes",
        watermark_delay=None,
        broker_options={"maxOffsetsPerTrigger": "500"},
        state_partitions=64,
        idle_batches=False,
    )


def test_password_is_read_from_environment_and_hidden_in_repr_and_help(capsys):
    # Dummy password for this test.
    environment = {
        "OUTPUT_DIR": "/data/metrics",
        "POSTGRES_PASSWORD": "made-up-password",
    }
    settings = metrics_settings(**environment)
    with pytest.raises(SystemExit):
        metrics_settings("--help", **environment)
    assert settings.database_password == "made-up-password"
    assert "made-up-password" not in repr(settings) + capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments", [[], ["--output-dir", "/data", "--idle-batches", "perhaps"]]
)
def test_rejects_missing_and_malformed_settings(arguments):
    with pytest.raises(SystemExit, match="2"):
        metrics_settings(*arguments)


def test_runs_streaming_job_and_serves_output(scenario, capsys):
    scenario.send("orders", (order(item="soup", quantity=3, price=4.1), 0))
    output_args = ["--output-dir", scenario.output_dir]
    stream_args = [
        "--orders-topic",
        f"{scenario.folder}/orders",
        "--checkpoint-dir",
        f"{scenario.folder}/checkpoint",
    ]
    cli.main(
        [
            "job",
            "item-totals",
            *output_args,
            *stream_args,
            "--trigger-interval",
            "available-now",
        ]
    )
    cli.main(
        [
            "job",
            "serve",
            *output_args,
            "--sql",
            "SELECT concat(item, '=', revenue) FROM top_items",
        ]
    )
    assert "soup=12.3" in capsys.readouterr().out


def test_plan_accepts_options_and_saves_result(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "plan",
            "leaderboard_as_of",
            awkward_dir,
            "--places",
            "2",
            "--save-as",
            str(tmp_path / "top"),
        ]
    )
    assert {
        row.place for row in spark.read.parquet(str(tmp_path / "top")).collect()
    } == {1, 2}
