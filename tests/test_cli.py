"""Tests for the command-line interface."""

import pytest

from heatgrade.catalog import discover_jobs
from heatgrade.cli import main
from tests.support.compare import collect_tuples


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_options_are_parsed_into_typed_parameters(spark, source, out):
    data_dir = source(inspection_step=[{"t_observed": 21}])
    request_args = "--requester 1 --plant-names North --period 2026-03-17..2026-03-17"
    output_args = ["--include-developing", "--save-to", out, "--save-as", "json"]
    main(["printed_protocol", data_dir, *request_args.split(), *output_args])
    saved_df = spark.read.json(f"{out}/printed_protocol")
    assert collect_tuples(saved_df, "step_id", "section") == [
        ("s1", "DEVELOPING_PANEL")
    ]


def test_write_job_requires_output_dir_and_request_options(source, capsys):
    with pytest.raises(SystemExit):
        main(["service_act", source()])
    assert "required: --requester, --period, --output-dir" in capsys.readouterr().err


def test_access_denied_prints_error_and_exits_with_code_2(source, out, capsys):
    request_args = "--requester 1 --plant-names South --period 2026-03-01..2026-03-31"
    with pytest.raises(SystemExit) as exc_info:
        main(["service_act", source(), *request_args.split(), "--output-dir", out])
    assert exc_info.value.code == 2
    assert "may not report on ['South']" in capsys.readouterr().err
