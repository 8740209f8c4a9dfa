"""Tests for the CLI, run in-process against the shared test Spark session."""

import logging
from pathlib import Path

import pytest

from duebook.cli import COMMANDS, main
from duebook.model.experiment import Experiment
from duebook.operators.extracts import HEADER
from duebook.queries.common import load_receivables
from duebook.sources.stored_table import StoredTable
from tests.builders import read_export
from tests.model_checks import TINY_BOOSTING
from tests.odd_data import VALID_LINE


@pytest.fixture
def run(spark, outputs, odd_dir, caplog):
    """Return a command runner that supplies defaults for omitted path options."""
    caplog.set_level(logging.INFO, "duebook")
    default_paths = {
        "ledger": f"{odd_dir}/ar_ledger.parquet",
        "feed": f"{odd_dir}/ar_feed.parquet",
        "scores": f"{odd_dir}/ar_prior_scores.parquet",
        "output": outputs.path,
    }
    options = {
        handler.__name__.replace("_", "-"): [name.rstrip("?") for name in names]
        for handler, names in COMMANDS.items()
    }

    def run_command(command: str, *arguments: str) -> int:
        return main(
            [
                command,
                *(
                    f"--{name}={default_paths[name]}"
                    for name in options[command]
                    if name in default_paths
                ),
                *arguments,
            ]
        )

    return run_command


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["kpis", "--ledger=/no/such/ledger"], "missing input: /no/such/ledger"),
        (["wide-table", "--strict"], "integrity checks failed"),
        (["payment-model"], "sabana_cxc"),
        (["dashboard"], "predicciones_cxc"),
        (["refresh"], "sabana_cxc"),
        (["renew-model"], "model"),
        (["payment-model", "--holdout-share=1.5"], "between 0 and 1"),
        (["run-all", "--only=dashboard"], "stage wide_table"),
    ],
)
def test_invalid_input_returns_exit_code_one_and_logs_error(
    run, caplog, arguments, complaint
):
    assert run(*arguments) == 1
    assert complaint in caplog.records[-1].message


@pytest.mark.parametrize(
    "command",
    "upsert recalibrate stream-audit stream-ledger stream-kpis stream-accounts stream-exposure stream-alerts".split(),
)
def test_table_commands_write_one_non_empty_table(spark, run, outputs, command):
    assert run(command) == 0
    (table_path,) = Path(outputs.path, "tables").iterdir()
    assert not StoredTable(spark, str(table_path)).read().isEmpty()


def test_scoring_commands_succeed_with_saved_model(spark, run, outputs, odd_dir):
    Experiment(load_receivables(spark, odd_dir)).fit(TINY_BOOSTING).save(
        outputs.model_path
    )
    assert (run("rescore"), run("stream-scores")) == (0, 0)


def test_reports_run_on_ingested_and_raw_extracts(run, outputs, tmp_path, caplog):
    extract_path = tmp_path / "extract.csv"
    extract_path.write_text(
        f"{HEADER}\r\n{VALID_LINE}\r\n{VALID_LINE}\r\n", encoding="utf-8-sig"
    )

    assert run("ingest", f"--extracts={extract_path}") == 0
    assert (
        run(
            "kpis",
            f"--ledger={outputs.table_path('ingested_ledger')}",
            "--ledger-format=stored",
        )
        == 0
    )
    assert (
        run(
            "explore", f"--ledger={extract_path}", "--ledger-format=csv", "--assign-ids"
        )
        == 0
    )

    assert (
        read_export(outputs.report_path("distribucion_estados"))[0]["vlr_pagado"]
        == "81.00"
    )
    assert (
        read_export(outputs.chart_path("top_outstanding"))[0]["pendiente"] == "118.00"
    )
    assert "PARCIAL" in caplog.text


def test_sql_prints_or_saves_result_without_overwriting_files(run, tmp_path, capsys):
    statement = (
        "--statement=SELECT max(estado_pago) AS status FROM distribucion_estados"
    )
    assert run("sql", statement) == 0
    assert "PENDIENTE" in capsys.readouterr().out
    assert run("sql", statement, f"--save-as={tmp_path}/result") == 0
    assert read_export(f"{tmp_path}/result") == [{"status": "PENDIENTE"}]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        run("sql", statement, f"--save-as={tmp_path}")


def test_sql_requires_scores_only_for_scored_dataset(spark, odd_dir, capsys):
    command = ["sql", f"--ledger={odd_dir}/ar_ledger.parquet", "--statement"]
    assert main([*command, "SELECT min(estado_pago) FROM sabana_cxc"]) == 0
    assert "PAGADO" in capsys.readouterr().out
    assert main([*command, "SELECT * FROM dataset_powerbi"]) == 1
