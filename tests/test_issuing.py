"""Tests for act documents, the report register and user-defined reports."""

import json
from datetime import date
from pathlib import Path

import pytest

from heatgrade import Edition, ParameterError, Period
from heatgrade.operators.access import AccessDenied
from heatgrade.plans.reports.act import act_document, get_act_folder
from heatgrade.plans.reports.issuing import ReportRequest, report_register
from heatgrade.plans.reports.suite import ReportDefinition, custom_report_suite
from heatgrade.session import run_concurrently
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.stages import INPUT_RECORDS_METRIC, recorded_stages

MARCH = Period.parse("2026-03-01..2026-03-31")
APRIL = Period.parse("2026-04-01..2026-04-30")

ACT_PARAMS = {
    "requester": 1,
    "period": MARCH,
    "act_number": "1/26",
    "protocol_number": "2/26",
    "service_type": "Осмотр",
}

# North has inspections, Idle has none, and the inspector has no access to South.
THREE_PLANT_TABLES = {
    "plant": [{}, {"id": "p2", "name": "Idle"}, {"id": "p3", "name": "South"}],
    "inspector": [{"plant_ids": ["p1", "p2"]}],
}


def test_act_publishes_all_results_and_overwrites_per_service_type(spark, source, out):
    plant_reference = {
        "plant_name": "North",
        "montage": {"montage_name": "Fitting"},
        "inspection": {"inspection_name": "Checking"},
        "signatories": [{"position": "Chief"}, {"full_name": "Made Up"}],
    }
    data_dir = source(**THREE_PLANT_TABLES, plant_reference=[plant_reference])
    covers_df = act_document(spark, data_dir, **ACT_PARAMS, output_dir=out)
    columns = (
        "plant_name",
        "montage_name",
        "inspection_name",
        "positions",
        "total_inspection",
    )
    assert collect_tuples(covers_df, *columns) == [
        ("Idle", None, None, [], 0),
        ("North", None, "Checking", ["Chief", None], 1),
    ]
    result_names = Edition(spark, get_act_folder(out, "1/26", "Осмотр")).results
    assert result_names == ["cover", "data", "request", "signatories"]

    act_document(
        spark, data_dir, **ACT_PARAMS | {"service_type": "Все"}, output_dir=out
    )
    act_document(
        spark, source(inspection_step=[{}, {"id": "s2"}]), **ACT_PARAMS, output_dir=out
    )
    for service_type, reading_count in [("Все", 1), ("Осмотр", 2)]:
        stored_df = Edition(spark, get_act_folder(out, "1/26", service_type)).read(
            "cover", ["North"]
        )
        assert collect_tuples(stored_df, "service_type", "total_inspection") == [
            (service_type, reading_count)
        ]


@pytest.mark.parametrize(
    ("wrong", "refusal"),
    [
        ({"act_number": " "}, ParameterError),
        ({"protocol_number": None}, ParameterError),
        ({"service_type": "Ремонт"}, ParameterError),
        ({"plant_names": ["South"]}, AccessDenied),
    ],
)
def test_invalid_act_request_raises_and_writes_nothing(
    spark, source, out, wrong, refusal
):
    with pytest.raises(refusal):
        act_document(
            spark, source(**THREE_PLANT_TABLES), **ACT_PARAMS | wrong, output_dir=out
        )
    assert not Path(out).exists()


def test_register_separates_periods_and_upserts_repeated_requests(spark, source, out):
    def issue_reports(data_dir, *requests):
        register_df = report_register(
            spark, data_dir, requests=requests, output_dir=out
        )
        return collect_tuples(
            register_df, "period_start", "plant_name", "status", "data_rows"
        )

    def make_request(period, plant):
        return ReportRequest(
            "service_act", 1, period, "7", plant, camera_type="made up"
        )

    march_requests = [
        make_request(MARCH, plant) for plant in ("South", "North", "Idle", "North")
    ]
    expected = [
        (MARCH.first_day, "Idle", "PUBLISHED", 0),
        (MARCH.first_day, "North", "PUBLISHED", 1),
        (MARCH.first_day, "South", "REFUSED", None),
        (APRIL.first_day, "South", "REFUSED", None),
    ]
    assert (
        issue_reports(
            source(**THREE_PLANT_TABLES), *march_requests, make_request(APRIL, "South")
        )
        == expected
    )
    (report_dir,) = map(str, Path(out, "service_act").iterdir())
    stored_df = (
        Edition(spark, report_dir).read("request").filter("generated_at IS NOT NULL")
    )
    cameras = collect_tuples(stored_df, "plant_name", "camera_type")
    assert cameras == [("Idle", "made up"), ("North", "made up")]

    expected[1] = (MARCH.first_day, "North", "PUBLISHED", 0)
    assert (
        issue_reports(
            source(**THREE_PLANT_TABLES, inspection=[]), make_request(MARCH, "North")
        )
        == expected
    )
    assert Edition(spark, report_dir).read("data").isEmpty()


def test_refused_request_does_not_affect_valid_requests_or_published_reports(
    spark, source, out
):
    def issue_reports(*requesters):
        requests = [
            ReportRequest("service_act", requester, MARCH, "7", "North")
            for requester in requesters
        ]
        register_df = report_register(
            spark, source(), requests=requests, output_dir=out
        )
        return collect_tuples(register_df, "requester_id", "status", "data_rows")

    assert issue_reports(99) == [(99, "REFUSED", None)]
    assert issue_reports(1, 99) == [(1, "PUBLISHED", 1)]
    assert issue_reports(99) == [(1, "PUBLISHED", 1)]


def test_register_applies_per_request_options(spark, source, out):
    data_dir = source(
        inspection_step=[{"t_observed": 21}], equipment_defect=[{}, {"id": "d2"}]
    )
    requests = [
        ReportRequest(
            "graded_protocol", 1, MARCH, "1", "North", include_developing=True
        ),
        ReportRequest(
            "duplicates_report", 1, MARCH, "2", "North", facility="Hall", folder="B_y"
        ),
        ReportRequest("duplicates_report", 1, MARCH, "3", "North", folder="Yard"),
    ]
    register_df = report_register(spark, data_dir, requests=requests, output_dir=out)
    assert collect_tuples(register_df, "document_number", "data_rows") == [
        ("1", 1),
        ("2", 1),
        ("3", 0),
    ]
    request_df = Edition(spark, f"{out}/{requests[1].location}").read("request")
    assert collect_tuples(request_df, "facility", "folder") == [("Hall", "B_y")]
    with pytest.raises(ParameterError, match="facility"):
        ReportRequest("service_act", 1, MARCH, "4", "North", facility="Hall")


def make_adjacent_protocol_requests():
    day = Period.parse("2026-03-17..2026-03-17")
    return [
        ReportRequest("graded_protocol", 1, MARCH, "1", "North"),
        ReportRequest("history_protocol", 1, MARCH, "2", "North", history_as="entries"),
        ReportRequest("express_protocol", 1, day, "3", "North"),
        ReportRequest("duplicates_report", 1, MARCH, "4", "North"),
        ReportRequest("graded_protocol", 1, APRIL, "5", "North"),
    ]


def test_adjacent_protocols_share_one_step_scan_plus_one_for_history(
    spark, source, out
):
    earlier = {"inspection_id": "old", "started_at": "2026-02-02"}
    steps = [
        {},
        *({"id": f"{n}", "defect_id": "gone", **earlier} for n in range(5_000)),
    ]
    data_dir = source(inspection_step=steps, equipment_defect=[{}, {"id": "d2"}])
    with recorded_stages(spark, INPUT_RECORDS_METRIC) as stages:
        register_df = report_register(
            spark, data_dir, requests=make_adjacent_protocol_requests(), output_dir=out
        )
    assert len(steps) <= sum(map(sum, stages)) < 3 * len(steps)
    assert [
        count
        for _, count in collect_tuples(register_df, "document_number", "data_rows")
    ] == [1, 1, 1, 1, 0]


@pytest.mark.parametrize("copies", [1, 2])
def test_batched_protocols_match_individually_issued_protocols(
    spark, source, out, copies
):
    days = ["2026-02-02", "2026-03-05", "2026-03-17", "2026-04-01", "2026-05-01", None]
    inspections = [{"id": f"i{n}", "started_at": day} for n, day in enumerate(days)]
    steps = [
        row | {"inspection_id": row["id"], "image_ids": ["m1", None]}
        for row in inspections
    ]
    data_dir = source(
        equipment=[{}, {"id": "e2"}] * copies,
        equipment_defect=[
            {},
            {"id": "d2"},
            {"id": "d3", "equipment_id": "e2", "unit_name": None},
        ],
        inspection=[
            *inspections,
            {"id": "other", "equipment_id": "e2", "started_at": "2026-03-20"},
            {"id": "deleted", "is_deleted": True, "started_at": "2026-03-09"},
            {"id": "nowhere", "equipment_id": None, "inspector_id": None},
        ],
        inspection_step=[
            *steps,
            {
                "id": "s1",
                "inspection_id": "other",
                "defect_id": "d3",
                "started_at": "2026-02-03",
            },
            {"id": "s2", "inspection_id": "nowhere", "defect_id": None},
        ],
    )
    requests = make_adjacent_protocol_requests()
    report_register(spark, data_dir, requests=requests, output_dir=f"{out}/together")

    def assert_matches_batch(request):
        output_dir = f"{out}/{request.document_number}"
        report_register(spark, data_dir, requests=[request], output_dir=output_dir)
        individual = Edition(spark, f"{output_dir}/{request.location}")
        batched = Edition(spark, f"{out}/together/{request.location}")
        assert batched.results == individual.results
        for result in set(individual.results) - {"request"}:
            assert not individual.read(result).isEmpty()
            assert_same_rows(batched.read(result), individual.read(result))

    run_concurrently(spark, assert_matches_batch, requests)


@pytest.mark.parametrize(
    "omitted", ["requester", "period", "document_number", "plant_name"]
)
def test_rejects_request_missing_required_field(omitted):
    fields = {
        "report": "graded_protocol",
        "requester": 1,
        "period": "2026-03-01..2026-03-31",
        "document_number": "7",
        "plant_name": "North",
        "certificate_valid_until": "2027-01-31",
    }
    assert ReportRequest.from_json(json.dumps(fields)).certificate_valid_until == date(
        2027, 1, 31
    )
    del fields[omitted]
    with pytest.raises(ParameterError, match=omitted):
        ReportRequest.from_json(json.dumps(fields))


def test_report_suite_validates_values_against_choices_query(
    spark, source, out, tmp_path
):
    units_query = """
        SELECT unit_name FROM equipment_defect
        WHERE status = :status AND :current_inspector_id = 1"""
    parameters = [
        {"name": "status", "kind": "string", "default": "DETECTED"},
        {
            "name": "unit",
            "kind": "string",
            "required": True,
            "choices_query": units_query,
        },
    ]
    (tmp_path / "parameters.json").write_text(json.dumps(parameters))
    (tmp_path / "plants.sql").write_text(
        "SELECT name, size(facilities) AS sites FROM plant"
    )
    (tmp_path / "steps.sql").write_text(
        "SELECT id, 5 AS n FROM inspection_step WHERE unit_name = :unit"
    )
    overview_df = custom_report_suite(
        spark,
        source(),
        definition=ReportDefinition.from_folder(str(tmp_path)),
        # The last value simulates a SQL injection attempt.
        requests=[
            {"unit": "A"},
            {"unit": "A", "status": "RESOLVED"},
            {"unit": "x' OR '1'='1"},
        ],
        requester=1,
        output_dir=out,
    )
    assert collect_tuples(overview_df) == [
        (1, "plants", "North", 1),
        (1, "steps", "s1", 5),
        (2, "rejected", None, None),
        (3, "rejected", None, None),
    ]
    (report_dir,) = map(str, Path(out).iterdir())
    assert Edition(spark, report_dir).read("plants").columns == ["name", "sites"]
    assert (
        json.loads(Edition(spark, report_dir).read("request").first().parameters)[
            "unit"
        ]
        == "A"
    )

    definition = ReportDefinition.from_folder(str(tmp_path))
    rejected_params = {"definition": definition, "requests": [{"unit": "B"}]}
    custom_report_suite(spark, source(), **rejected_params, requester=1, output_dir=out)
    assert Edition(spark, report_dir).results == []


@pytest.mark.parametrize("name", ["request", "../elsewhere", "_hidden", ""])
def test_rejects_reserved_or_invalid_result_names(name):
    with pytest.raises(ParameterError):
        ReportDefinition({name: "SELECT 1"})
