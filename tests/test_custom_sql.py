"""Tests for custom SQL reports and parameter binding."""

import json
from datetime import date, datetime

import pytest
from pyspark.errors import ParseException

from heatgrade import ParameterError
from heatgrade.campaign import custom_sql_report
from heatgrade.plans.reports.custom_sql import Parameter, SqlReport
from tests.support.compare import collect_tuples


@pytest.fixture
def run(spread_spark, source):
    def run_report(query, *parameters, **values):
        report = SqlReport(query, parameters)
        return collect_tuples(
            custom_sql_report(spread_spark, source(), report=report, values=values)
        )

    return run_report


@pytest.mark.parametrize(
    ("kind", "value"),
    [
        # Synthetic SQL injection attempts.
        (str, "x' OR '1'='1"),
        (str, "\\' -- :other ? ${spark.app.name} {plant}\n"),
        (int, -(2**40)),
        (float, 0.1),
        (bool, False),
        (date, date(2026, 2, 1)),
        (datetime, datetime(2026, 3, 8, 2, 30, 0, 7)),
        (list[str], ["a", "b'"]),
    ],
)
def test_bound_value_round_trips(run, kind, value):
    assert run("SELECT :v AS v", Parameter("v", kind), v=value) == [(value,)]
    assert run("SELECT :undeclared AS v", undeclared=value) == [(value,)]


def test_negative_number_does_not_start_sql_comment(run):
    assert run("SELECT 1-:n AS difference", Parameter("n", int), n=-1) == [(2,)]


def test_handles_defaults_casts_and_unused_values(run):
    parameters = (
        Parameter("n", int, default=7),
        Parameter("note", str),
        Parameter("spare", str),
    )
    query = "SELECT :n::string AS n, :note IS NULL AS unset, '{:text}' AS text;"
    assert run(query, *parameters, spare="x", undeclared=1) == [("7", True, "{:text}")]


def test_tables_and_reserved_parameters_are_provided(run, spread_spark):
    query = """
        WITH mine AS (SELECT * FROM plant WHERE array_contains(:plant_ids, id))
        SELECT name, :current_inspector_id AS who FROM mine -- the end"""
    assert run(query) == [("North", 1)]
    assert not spread_spark.catalog.tableExists("plant")


@pytest.mark.parametrize(
    ("text", "parameters", "values"),
    [
        ("SELECT :n", [Parameter("n", int, required=True)], {}),
        ("SELECT :n", [Parameter("n", int)], {"n": "1"}),
        ("SELECT :n", [Parameter("n", int, choices=[1, 2])], {"n": 3}),
        ("SELECT :n", [Parameter("n", date)], {"n": "1 March"}),
        ("SELECT :n", [], {"m": 1}),
        ("SELECT :n", [], {"n": {"not": "bindable"}}),
        ("SELECT ?", [], {}),
        ("SELECT 1 FROM plant WHERE id = $1", [], {}),
        ("SELECT :plant_ids", [], {"plant_ids": ["p2"]}),
        ("SELECT 1", [Parameter("current_inspector_id", int)], {}),
    ],
)
def test_rejects_invalid_parameters(run, text, parameters, values):
    with pytest.raises(ParameterError):
        run(text, *parameters, **values)


def test_accepts_sql_string_as_report(spark, source):
    result_df = custom_sql_report(
        spark, source(), report="SELECT id, :n FROM plant", values={"n": 2}
    )
    assert collect_tuples(result_df) == [("p1", 2)]


def test_rejects_non_query_statement(run):
    with pytest.raises(ParseException):
        run("DROP VIEW plant")


def test_loads_report_from_sql_and_json_files(spark, source, tmp_path):
    (tmp_path / "since.sql").write_text(
        "SELECT id FROM inspection WHERE started_at >= :day"
    )
    parameter_specs = [{"name": "day", "kind": "date", "default": "2026-03-17"}]
    (tmp_path / "since.json").write_text(json.dumps(parameter_specs))
    report = SqlReport.from_file(str(tmp_path / "since.sql"))
    assert collect_tuples(custom_sql_report(spark, source(), report=report)) == [
        ("i1",)
    ]
    assert custom_sql_report(
        spark, source(), report=report, values={"day": "2026-03-18"}
    ).isEmpty()
