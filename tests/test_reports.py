"""Tests for report requests, publishing and business rule edge cases."""

import json
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import pytest

from heatgrade import ALL, Edition, ParameterError, Period, campaign
from heatgrade.campaign import (
    duplicates_report,
    express_protocol,
    graded_protocol,
    history_protocol,
    protocol_header,
    service_act,
    work_control,
)
from heatgrade.operators import ordering, readings
from heatgrade.operators.access import AccessDenied
from heatgrade.operators.history import HISTORY_ARRAYS
from heatgrade.plans.reports import graded, layout, listings
from heatgrade.plans.reports.act import act_signatories
from tests.support.compare import (
    assert_same_rows,
    collect_by_key,
    get_physical_plan,
    collect_tuples,
)

MARCH_17 = date(2026, 3, 17)
MARCH_18 = date(2026, 3, 18)
ACTIVE_CONTROL_POINT = {"id": "c1", "point_count": 4, "is_deleted": False}


@pytest.mark.parametrize(
    "report",
    [
        graded_protocol,
        history_protocol,
        express_protocol,
        duplicates_report,
        service_act,
    ],
)
def test_denies_access_unless_all_plants_with_the_name_are_granted(
    spark, source, out, report
):
    data = source(plant=[{}, {"id": "p2", "is_deleted": True}])
    with pytest.raises(AccessDenied, match="North"):
        report(spark, data, requester=1, plant_names=["North"], output_dir=out)
    assert not Path(out).exists()


def test_denied_plant_name_is_listed_but_returns_no_findings(spark, source):
    data = source(plant=[{}, {"id": "p2"}])
    assert collect_tuples(listings.plant_list(spark, data, inspector_id=1), "name") == [
        ("North",)
    ]
    for requester in (1, 99):
        df = campaign.scoped_findings(
            spark, data, requester=requester, facility=ALL, folder=ALL
        )
        assert df.isEmpty()


@pytest.mark.parametrize(
    "wrong",
    [
        {"requester": None},
        {"requester": "1"},
        {"requester": True},
        {"period": None},
        {"period": "2026-02"},
        {"plant_names": "North"},
        {"include_developing": "no"},
        {"plant": "North"},
    ],
    ids=str,
)
def test_rejects_missing_and_invalid_parameters(spark, wrong):
    with pytest.raises(ParameterError, match=next(iter(wrong))):
        graded_protocol(spark, "never read", **wrong)


@pytest.mark.parametrize("omitted", ["requester", "period", "output_dir"])
def test_requester_period_and_output_dir_are_required(spark, out, omitted):
    request = {"requester": 1, "period": Period(MARCH_17, MARCH_18), "output_dir": out}
    del request[omitted]
    with pytest.raises(ParameterError, match=f"{omitted} is required"):
        graded.graded_protocol(spark, "never read", **request)


def test_graded_protocol_is_partitioned_by_plant_and_overwritten_on_rerun(
    spark, source, out
):
    data = source(
        plant=[{}, {"id": "p2", "name": "NORTH"}],
        inspector=[{"plant_ids": ["p1", "p2"]}],
        equipment=[{}, {"id": "e2", "plant_id": "p2"}],
        inspection=[{}, {"id": "i2", "equipment_id": "e2", "inspector_id": 99}],
        inspection_step=[
            {"id": "mild", "t_observed": 21},
            {"id": "severe"},
            {"id": "mild elsewhere", "inspection_id": "i2", "t_observed": 21},
        ],
    )
    all_plants_df = graded_protocol(
        spark, data, include_developing=True, output_dir=out
    )
    assert collect_by_key(
        all_plants_df, "step_id", "plant_name", "row_no", "full_name"
    ) == {
        "severe": ("North", 1, "Lead"),
        "mild": ("North", 2, "Lead"),
        "mild elsewhere": ("NORTH", 1, None),
    }
    for table_name in ("data", "inspection_dates", "inspection_summary", "request"):
        assert len(list(Path(out).glob(f"*/{table_name}/plant=*"))) == 2

    single_plant_df = graded_protocol(
        spark, data, plant_names=["North"], output_dir=out
    )
    assert collect_tuples(single_plant_df, "step_id") == [("severe",)]
    stored_rows = collect_tuples(Edition(spark, out).read("data"), "step_id")
    assert stored_rows == [("mild elsewhere",), ("severe",)]
    requests_df = Edition(spark, out).read("request")
    assert collect_by_key(
        requests_df, "plant_name", "requester_id", "period_end", "include_developing"
    ) == {
        "North": (1, date(2026, 4, 30), False),
        "NORTH": (1, date(2026, 4, 30), True),
    }

    graded_protocol(spark, data, output_dir=out)
    assert collect_tuples(Edition(spark, out).read("data"), "step_id") == [("severe",)]


def test_history_protocol_includes_crews_and_earlier_readings(spark, source):
    start_times = {
        "at start": "08:00",
        "in two": "15:30",
        "at end": "16:00",
        "in open": "20:00",
    }
    earlier_readings = {
        "2025-12-31": 30,
        "2026-01-01": 40,
        "2026-01-20": None,
        "2026-02-01": 50,
    }
    data = source(
        inspector=[{}, {"id": 2, "full_name": "Helper"}],
        work_log=[
            {},
            {
                "id": "w2",
                "started_at": "2026-03-17 15:00",
                "completed_at": "2026-03-17 15:45",
            },
            {"id": "w3", "started_at": "2026-03-17 19:00", "completed_at": None},
        ],
        inspection=[
            *(
                {"id": name, "started_at": f"2026-03-17 {time}"}
                for name, time in start_times.items()
            ),
            {"id": "by stranger", "inspector_id": 99},
            {"id": "old", "started_at": "2025-06-01"},
        ],
        inspection_step=[
            *(
                {"id": n, "inspection_id": n, "t_environment": 0}
                for n in [*start_times, "by stranger"]
            ),
            *(
                {
                    "id": day,
                    "inspection_id": "old",
                    "started_at": day,
                    "t_observed": observed,
                }
                for day, observed in earlier_readings.items()
            ),
        ],
    )
    rows = history_protocol(spark, data).toArrow()
    assert collect_tuples(rows, "step_id", "work_log_id", "full_names_minor") == [
        ("at end", None, None),
        ("at start", "w1", ["Helper"]),
        ("in open", None, None),
        ("in two", "w1", ["Helper"]),
        ("in two", "w2", [None]),
    ]
    temperatures = collect_tuples(
        rows, "t_environment", "t_observed_excess", "history_t_observed"
    )
    assert temperatures == [(1, 100, [None, 40])] * 5


def test_history_arrays_of_skewed_equipment_are_excluded_from_row_number_sort(
    spark, source, out
):
    earlier_step = {"inspection_id": "old", "started_at": "2026-01-10"}
    data = source(
        inspection=[{}, {"id": "old", "started_at": "2026-01-10"}],
        inspection_step=[
            {"id": f"{n:03}", **(earlier_step if n >= 200 else {})} for n in range(500)
        ],
    )
    with mock.patch.object(
        ordering, "materialize", wraps=ordering.materialize
    ) as materialize_spy:
        arrays_df = history_protocol(spark, data)
    rows = collect_tuples(
        arrays_df.selectExpr("row_no", "step_id", "size(history_t_excess)")
    )
    assert rows == [(n + 1, f"{n:03}", 300) for n in range(200)]
    sorted_dtypes = [
        dtype
        for call in materialize_spy.call_args_list
        for _, dtype in call.args[0].dtypes
    ]
    assert sorted_dtypes and not any(
        dtype.startswith("array") for dtype in sorted_dtypes
    )

    normalized_df = history_protocol(spark, data, history_as="entries", output_dir=out)
    assert_same_rows(
        normalized_df.drop("equipment_id"), arrays_df.drop(*HISTORY_ARRAYS)
    )
    entries = collect_tuples(
        Edition(spark, out).read("history"), "plant_name", "equipment_id", "step_id"
    )
    assert entries == [("North", "e1", f"{n:03}") for n in range(200, 500)]


def test_graded_protocol_optionally_writes_header_body_and_trace(
    spark, awkward_dir, out
):
    graded_protocol(spark, awkward_dir, print_ready=True, debug=True, output_dir=out)
    edition = Edition(spark, out)
    assert_same_rows(edition.read("header"), protocol_header(spark, awkward_dir))
    assert_same_rows(
        edition.read("body"), campaign.printed_protocol(spark, awkward_dir)
    )
    trace_df = edition.read("trace").drop("plant_name")
    assert_same_rows(trace_df, campaign.grade_trace(spark, awkward_dir))

    graded_protocol(spark, awkward_dir, output_dir=out)
    assert set(edition.results) - set(Edition(spark, out).results) == {
        "header",
        "body",
        "trace",
    }


def test_express_protocol_matches_single_day_history_protocol(spark, awkward_dir):
    filters = {"facility": "Главный корпус", "folder": "%"}
    assert_same_rows(
        express_protocol(
            spark, awkward_dir, day=MARCH_17, file_format="csv", **filters
        ),
        history_protocol(
            spark, awkward_dir, period=Period(MARCH_17, MARCH_17), **filters
        ),
    )


def test_express_protocol_rerun_overwrites_only_its_day_partition(spark, source, out):
    inspections = [{}, {"id": "i2", "started_at": "2026-03-18 00:00"}]
    data = source(
        inspection=inspections,
        inspection_step=[{}, {"id": "s2", "inspection_id": "i2"}],
    )
    for day in (MARCH_17, MARCH_18):
        express_protocol(spark, data, day=day, output_dir=out)

    def collect_per_day(table_name, column):
        editions = (Edition(spark, f"{out}/day={day}") for day in (MARCH_17, MARCH_18))
        return [
            collect_tuples(edition.read(table_name), column) for edition in editions
        ]

    assert collect_per_day("data", "step_id") == [[("s1",)], [("s2",)]]
    assert collect_per_day("inspection_dates", "inspection_date") == [
        [(MARCH_17,)],
        [(MARCH_18,)],
    ]

    express_protocol(spark, data, day=MARCH_17, facility="Elsewhere", output_dir=out)
    assert collect_per_day("data", "step_id") == [[], [("s2",)]]


def test_duplicate_detection_includes_defects_outside_report_period(spark, source):
    data = source(
        equipment_defect=[
            {},
            {"id": "never read", "detected_at": "2020-01-01"},
            {"id": "open B", "unit_name": "B"},
            {"id": "closed B", "unit_name": "B", "status": "RESOLVED"},
            {"id": "unnamed", "unit_name": None},
            {"id": "also unnamed", "unit_name": None},
        ],
        inspection_step=[
            {"id": name, "defect_id": name, "unit_name": None}
            for name in ("d1", "open B", "unnamed")
        ],
    )
    assert collect_tuples(duplicates_report(spark, data), "defect_id", "unit_name") == [
        ("d1", " --- ")
    ]


def test_service_act_reports_null_for_no_work_and_zero_for_no_output(spark, source):
    data = source(
        equipment=[
            {},
            {"id": "e2"},
            {"id": "e3", "control_points": [ACTIVE_CONTROL_POINT]},
            {"id": "e4"},
        ],
        inspection=[{}, {"id": "i2", "equipment_id": "e2"}],
        inspection_step=[{"id": name} for name in "abc"],
        sticker_installation=[{"kind": "REMOVAL"}],
    )
    assert collect_tuples(service_act(spark, data)) == [
        ("e1", "North", "Hall Bay Pump", 3, None),
        ("e2", "North", "Hall Bay Pump", 0, None),
        ("e3", "North", "Hall Bay Pump", None, 0),
    ]


def test_act_signatories_loads_wording_from_json_file(spark, source, tmp_path):
    record = {
        "plant_name": "Default",
        "montage": {"montage_name": "Fitting"},
        "inspection": {"inspection_name": "Checking"},
        "signatories": [{"position": "Chief\nengineer"}, {"position": "Foreman"}],
    }
    json_path = tmp_path / "wording.json"
    json_path.write_text(json.dumps([record], indent=2))
    df = act_signatories(
        spark, source(), service_types=["Монтаж"], wording_file=str(json_path)
    )
    columns = (
        "signatory_no",
        "position",
        "is_default",
        "montage_name",
        "inspection_name",
    )
    assert collect_tuples(df, *columns) == [
        (1, "Chief\nengineer", True, "Fitting", None),
        (2, "Foreman", True, "Fitting", None),
    ]
    with pytest.raises(ParameterError, match="Ремонт"):
        act_signatories(spark, source(), service_types=["Ремонт"])


def test_work_record_repeats_daily_totals_and_groups_by_inspector_name(
    spark, source, out
):
    data = source(
        inspector=[{}, {"id": 2}],
        equipment=[{"control_points": [ACTIVE_CONTROL_POINT]}],
        work_log=[
            {},
            {"id": "w2", "completed_at": None},
            {"id": "w3", "inspector_id": 2},
        ],
        sticker_installation=[{"count": 2}, {"inspector_id": 2, "count": 3}],
    )
    work_df = work_control(spark, data, output_dir=out)
    assert collect_tuples(
        work_df, "day", "montage", "work_hours", "control_points", "full_names_minor"
    ) == [(MARCH_17, [5, 5, 5], [8, None, 8], [4, 4, 0], [["Lead"], [None], [None]])]
    assert collect_tuples(Edition(spark, out).read("inspectors"), "id", "row_no") == [
        (1, 1),
        (2, 2),
    ]
    assert work_control(spark, data, period=Period(MARCH_18, MARCH_17)).isEmpty()


def test_only_coverage_by_visit_counts_repeated_and_deleted_inspections(spark, source):
    data = source(
        equipment=[{"total_point_count": 5}],
        inspection=[
            {},
            {"id": "i2"},
            {"id": "i3", "is_deleted": True, "started_at": "2026-03-18"},
        ],
    )
    assert collect_tuples(
        campaign.coverage_by_visit(spark, data), "total_point_count"
    ) == [(15,)]
    assert collect_tuples(
        campaign.coverage_by_equipment(spark, data), "total_point_count"
    ) == [(5,)]
    dates = collect_tuples(campaign.inspection_dates(spark, data), "inspection_date")
    assert dates == [(MARCH_17,), (MARCH_18,)]


def test_protocol_header_falls_back_to_findings_and_report_period(spark, source):
    last_day_noon = datetime(2026, 4, 30, 12)
    data = source(
        inspection=[{"started_at": last_day_noon}],
        inspection_step=[{}, {"id": "s2", "is_sticker_present": True}],
    )
    expected = ("North", [None], "Lead", 2, 1, "2026-02-01 — 2026-04-30")
    assert collect_tuples(protocol_header(spark, data)) == [expected]


def test_emergency_finding_at_threshold_has_within_norm_verdict(spark, source):
    data = source(inspection_step=[{"t_observed": 60}])
    verdicts_df = layout.finding_verdicts(spark, data)
    assert collect_tuples(verdicts_df) == [("s1", "EMERGENCY", "WITHIN_NORM", None)]


def test_filter_lists_include_all_option_even_without_other_values(spark, source):
    data = source(equipment=[{"is_container": True}])
    facilities_df = listings.facility_list(spark, data, plant_name="North")
    assert collect_tuples(facilities_df, "row_no", "name") == [(1, ALL), (2, "Hall")]
    folders_df = listings.equipment_list(spark, data, plant_name="North", facility=ALL)
    assert collect_tuples(folders_df, "name") == [(ALL,)]


def test_scans_use_predicate_pushdown_and_column_pruning(spark, source):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    with mock.patch.object(
        readings, "materialize", wraps=readings.materialize
    ) as materialize_spy:
        findings_df = campaign.scoped_findings(
            session, source(), facility="Hall", folder="Bay"
        )
    inspections_plan = get_physical_plan(materialize_spy.call_args.args[0])
    assert "EqualTo(plant_id,p1)" in inspections_plan
    assert "StringStartsWith(equipment_path" in inspections_plan
    assert "LessThan(started_at" in inspections_plan
    assert "t_observed" not in get_physical_plan(findings_df)
