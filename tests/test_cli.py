"""End-to-end CLI tests, from raw CSV and JSON input to the recap report."""

import csv
import json
import uuid

import pytest

from hirewood.cli import main
from hirewood.commands import COMMANDS
from hirewood.schemas import FIELDS
from tests.helpers import make_applicant_cells, to_sorted_tuples


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that expands `@` to `tmp_path` and returns the report, if any."""

    def run_command(command_line):
        output_dir = tmp_path / uuid.uuid4().hex
        main(
            [
                *command_line.replace("@", str(tmp_path)).split(),
                "--output",
                str(output_dir),
            ],
            spark,
        )
        return spark.read.parquet(str(output_dir)) if output_dir.exists() else None

    return run_command


def test_end_to_end_from_csv_to_recap(run, tmp_path):
    with (tmp_path / "applicants.csv").open("w", newline="") as file:
        csv.writer(file).writerows(
            [FIELDS, *(make_applicant_cells(employed=label) for label in "11100")]
        )
    requests = [
        ("/predict-employed/1", {"yearscode": 3}),
        ("/predict-multi-models", {"model_ids": [1, 2, 3]}),
        ("/aggregate-predict", {"model_ids": [1, 2]}),
    ]
    with (tmp_path / "calls.jsonl").open("w") as file:
        for n, (path, body) in enumerate(requests):
            request = {
                "request_id": n,
                "received_at": f"2025-01-01T00:00:0{n}",
                "url_path": path,
            }
            print(json.dumps(request | {"body": body}), file=file)

    assert to_sorted_tuples(run("publish @/applicants.csv @/topic @/refused")) == [
        ("applicants.csv", 5)
    ]
    batches_df = run("ingest @/topic @/consumer --size 3")
    assert to_sorted_tuples(batches_df.select("batch_no", "row_count")) == [
        (1, 3),
        (2, 2),
    ]
    train_command = "train @/consumer/batches @/models --layout request --only-outdated"
    assert to_sorted_tuples(run(train_command).select("model_no", "accuracy")) == [
        (1, 1.0),
        (2, 1.0),
    ]
    assert run(train_command).isEmpty()
    responses_df = run("serve @/calls.jsonl @/models @/service")
    assert to_sorted_tuples(responses_df.select("history_size", "http_status")) == [
        (1, 200),
        (3, 200),
        (3, 200),
    ]
    assert to_sorted_tuples(run("recap @/calls.jsonl @/service/history")) == [
        (2, True, 2, 1)
    ]
    exported_df = run("export-history @/service/history @/export")
    assert to_sorted_tuples(exported_df.select("history_pos", "model_id")) == [
        (1, 1),
        (2, 1),
        (3, 2),
    ]
    assert run("serve-stream @/calls.jsonl @/models @/stream").count() == 3


@pytest.mark.parametrize(
    "line",
    [
        "ingest-strictly DATA @/out --size 5 --age-seconds 2.5",
        "rerun DATA @/out",
        "dead-letters DATA @/out",
        "resume-groups DATA @/out",
        "load-batches DATA @/out",
        "train-pooled DATA @/out 7",
        "train-stream DATA @/out --layout request",
        "register DATA @/out",
        "export-model DATA 1 @/out",
        "score DATA DATA @/out --route single",
        "score-and-check DATA DATA @/history @/out",
        "score-by-name DATA DATA @/out",
        "import-csv DATA @/out @/skipped",
        "quarantine DATA @/out",
        "import-history DATA @/out",
        "monitor windows DATA @/out",
        "monitor recap DATA @/out",
        "monitor accuracy DATA @/out --models DATA",
    ],
)
def test_command_writes_to_given_output_path(run, odd_dir, tmp_path, line):
    report_df = run(line.replace("DATA", odd_dir))
    assert report_df is None or not report_df.isEmpty()
    assert any((tmp_path / "out").rglob("part-*"))


def test_report_prints_to_stdout(spark, odd_dir, capsys):
    main(["report", "class_weights", odd_dir], spark)
    assert "output10.csv" in capsys.readouterr().out


def test_missing_model_exits_with_error_message(run, odd_dir):
    with pytest.raises(SystemExit, match="Model 99 is missing or broken"):
        run(f"export-model {odd_dir} 99 @/out")


@pytest.mark.parametrize("command", COMMANDS)
def test_command_help_includes_docstring_summary(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command.__name__.replace("_", "-"), "--help"])
    assert command.__doc__.splitlines()[0] in capsys.readouterr().out
