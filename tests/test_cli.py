import json

import pytest

from pitchledger.cli import main
from pitchledger.sources.snapshots import Snapshot


def test_cli_initializes_loads_and_queries_warehouse(
    spark, tiny_data_dir, tmp_path, capsys
):
    def run_cli(command, *args):
        main([command, "--warehouse", f"{tmp_path}/warehouse", *args])
        return json.loads(capsys.readouterr().out)

    batch_args = ["--batch", f"{tiny_data_dir}/scraped_players.parquet"]
    run_cli("init", "--season", "2030-2031")
    with pytest.raises(SystemExit, match="season 2025-2026 is not in dim_season"):
        run_cli("load", *batch_args)
    run_cli("load", *batch_args, "--season", "2030-2031")
    assert (
        run_cli("load-salaries", "--payroll", f"{tiny_data_dir}/payroll.parquet")[
            "unmatched_salaries"
        ]
        > 0
    )
    fact_count = run_cli("metrics")["facts_analysed"]
    assert (
        0
        < run_cli("value", "--trees", "2", "--skip-cross-validation")["valuation"][
            "rows_modelled"
        ]
        <= fact_count
    )
    assert (
        spark.read.parquet(
            run_cli("export", "--output", f"{tmp_path}/export")["folder"]
        ).count()
        == fact_count
    )

    main(["report", "--warehouse", f"{tmp_path}/warehouse"])
    assert "minutes_played" in capsys.readouterr().out

    main(
        [
            "query",
            "--name",
            "attacking_rates",
            "--data",
            f"{tmp_path}/warehouse",
            "--save",
            f"{tmp_path}/rates",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/rates").count() == fact_count


@pytest.mark.parametrize(
    ("command", "inputs", "table"),
    [
        ("restore", {"lines": "backup_lines"}, "quarantine"),
        ("stream-pages", {"pages": "stored_pages"}, "current_pages"),
        ("stream-blocked", {"pages": "stored_pages"}, "blocked_fetches"),
        (
            "stream-records",
            {"pages": "stored_pages", "clubs": "target_clubs"},
            "player_records",
        ),
        ("stream-club-output", {"runs": "player_snapshots"}, "club_output"),
        ("stream-changes", {"runs": "player_snapshots"}, "player_changes"),
    ],
)
def test_command_publishes_output_table(
    spark, tiny_data_dir, tmp_path, command, inputs, table
):
    options = [
        f"--{option}={tiny_data_dir}/{name}.parquet" for option, name in inputs.items()
    ]
    main([command, *options, "--output", str(tmp_path)])
    assert not Snapshot.open(spark, str(tmp_path)).read(table).isEmpty()
