"""Tests for the defect, equipment, reading and staff analytics, using hand-computed expected rows."""

import hashlib
from datetime import date, datetime

from pytest import approx

from heatgrade.period import Period
from heatgrade.plans.analytics import (
    defect_life,
    equipment,
    readings,
    regrading,
    severity,
    staff,
)
from heatgrade.plans.models.regressions import defect_heating_trend
from tests.support.compare import collect_by_key, collect_tuples

# Camera readings that produce each grade with the default ambient temperature and limits.
CRITICAL = {"t_observed": 100}
EMERGENCY = {"t_observed": 70}
DEVELOPING = {"t_observed": 30}


def march_datetime(day, hour=0, minute=0):
    return datetime(2026, 3, day, hour, minute)


def point(point_id, count=1, is_deleted=False):
    return {"id": point_id, "point_count": count, "is_deleted": is_deleted}


def shift(shift_id, start, end, **overrides):
    return {"id": shift_id, "started_at": start, "completed_at": end, **overrides}


def test_grade_transitions_order_by_time_then_id_and_exclude_null_timestamps(
    spark, source
):
    data_dir = source(
        inspection_step=[
            {"id": "s1", "started_at": march_datetime(1), **DEVELOPING},
            {"id": "s3", "started_at": march_datetime(3), **DEVELOPING},
            {"id": "s2", "started_at": march_datetime(3), **EMERGENCY},
            {"id": "s4", "started_at": march_datetime(4, 12), **DEVELOPING},
            {"id": "s5", "started_at": None, **CRITICAL},
        ]
    )
    assert collect_tuples(defect_life.grade_transitions(spark, data_dir)) == [
        ("t1", 2, 3, 1, 0.0, 1.0),
        ("t1", 3, 2, 1, 2.0, 0.5),
        ("t1", 3, 3, 1, 1.5, 0.5),
    ]


def test_repair_times_include_zero_and_exclude_negative_durations(spark, source):
    def repaired(defect_id, day, **overrides):
        return {
            "id": defect_id,
            "detected_at": march_datetime(2),
            "resolved_at": day and march_datetime(day),
            **overrides,
        }

    data_dir = source(
        equipment=[{}, {"id": "e2", "equipment_type_name": "Электродвигатель"}],
        equipment_defect=[
            *(repaired(f"d{day}", day) for day in (2, 3, 4, 13)),
            repaired("backward", 1),
            repaired("open", None),
            repaired("deleted", 30, is_deleted=True),
            repaired("motor", 7, equipment_id="e2"),
        ],
    )
    assert collect_tuples(defect_life.repair_times(spark, data_dir)) == [
        ("p1", "MOTOR", 1, 5.0, 5.0, 5.0),
        ("p1", "PANEL", 4, 3.5, 1.5, approx(8.3)),
    ]


def test_heating_trend_projects_days_to_limit_from_latest_reading(spark, source):
    def reading(day, temperature, amperes=100):
        load = {"measured_current": amperes, "nominal_current": 100}
        return {
            "id": f"s{day}",
            "started_at": march_datetime(day),
            "t_observed": temperature,
            **load,
        }

    steps = [reading(1, 30), reading(3, 34), reading(6, 40), reading(9, 99, amperes=10)]
    trend = defect_heating_trend(spark, source(inspection_step=steps))
    columns = ("readings", "slope_per_day", "fitted_rise", "days_to_limit")
    assert collect_by_key(trend, "defect_id", *columns) == {
        "d1": approx((3, 2, 20, 10))
    }


def test_folder_totals_sum_active_descendant_devices_in_same_facility(spark, source):
    def folder(path):
        return {"id": path, "equipment_path": path, "is_container": True}

    data_dir = source(
        equipment=[
            *map(folder, ("Bay", "Bay > Row", "Ba")),
            {"total_point_count": 3, "total_sticker_count": 1},
            {"id": "e2", "equipment_path": "Bay > Row > Fan", "total_point_count": 4},
            {"id": "deleted", "total_point_count": 50, "is_deleted": True},
            {"id": "elsewhere", "total_point_count": 50, "facility_id": "f2"},
        ]
    )
    columns = ("devices", "total_point_count", "total_sticker_count", "open_defects")
    assert collect_by_key(
        equipment.folder_subtree_totals(spark, data_dir), "folder_id", *columns
    ) == {
        "Bay": (2, 7, 1, 1),
        "Bay > Row": (1, 4, 0, 0),
        "Ba": (0, 0, 0, 0),
    }


def test_equipment_is_overdue_once_max_days_is_exceeded(spark, source):
    data_dir = source(
        equipment=[{}, {"id": "in time"}, {"id": "never"}],
        inspection=[
            {"started_at": march_datetime(20, 23, 59)},
            {"id": "i2", "started_at": march_datetime(31)},
            {"id": "i3", "equipment_id": "in time", "started_at": march_datetime(21)},
            {
                "id": "i4",
                "equipment_id": "never",
                "started_at": march_datetime(30),
                "status": "CANCELLED",
            },
        ],
    )
    overdue = equipment.overdue_equipment(
        spark, data_dir, as_of=date(2026, 3, 31), max_days=10
    )
    assert collect_by_key(
        overdue, "equipment_id", "last_inspected_at", "days_since", "open_defects"
    ) == {
        "e1": (march_datetime(20, 23, 59), 11, 1),
        "never": (None, None, 0),
    }


def test_sticker_service_life_spans_installation_to_next_replacement(spark, source):
    events = [
        ("c1", 1, "INSTALLATION"),
        ("c1", 3, "REPLACEMENT"),
        ("c1", 3, "REPLACEMENT"),
        ("c1", 4, "REMOVAL"),
        ("c1", 9, "REPLACEMENT"),
        ("c1", 10, "REPLACEMENT"),
        ("c2", 5, "REPLACEMENT"),
        ("gone", 1, "INSTALLATION"),
        ("gone", 30, "REPLACEMENT"),
    ]
    points = [point("c1"), point("c2"), point("gone", is_deleted=True)]
    data_dir = source(
        equipment=[{"equipment_type_name": "Cell", "control_points": points}],
        sticker_installation=[
            {
                "control_point_id": point_id,
                "installed_at": march_datetime(day),
                "kind": kind,
            }
            for point_id, day, kind in events
        ],
    )
    assert collect_tuples(equipment.sticker_service_life(spark, data_dir)) == [
        ("Cell", 3, 3.0, 2.0)
    ]


def test_previous_reading_is_strictly_earlier_with_non_null_temperature(spark, source):
    def non_defect_step(step_id, started_at, temperature, **overrides):
        return {
            "id": step_id,
            "started_at": started_at,
            "t_observed": temperature,
            "defect_id": None,
            **overrides,
        }

    data_dir = source(
        inspection_step=[
            {},
            {"id": "first of its unit", "unit_name": "C"},
            non_defect_step("a", march_datetime(1), 40),
            non_defect_step("b", march_datetime(1), 45),
            non_defect_step("unmeasured", march_datetime(2), None),
            non_defect_step("other unit", march_datetime(3), 50, unit_name="B"),
            non_defect_step("at the same time", march_datetime(17, 12), 50),
        ]
    )
    assert collect_tuples(readings.previous_unit_reading(spark, data_dir)) == [
        ("first of its unit", None, None, None, None),
        ("s1", "b", march_datetime(1), 45, 55),
    ]


def test_phase_imbalance_flags_spread_above_ten_degrees_and_ignores_zero_readings(
    spark, source
):
    measurements = [
        ("i1", 50),
        ("i1", 61),
        ("i1", 61),
        ("i1", 0),
        ("i2", 50),
        ("i2", 60),
        ("i2", 0),
    ]
    data_dir = source(
        inspection=[{}, {"id": "i2"}],
        inspection_step=[
            {
                "id": f"s{n}",
                "inspection_id": inspection_id,
                "t_observed": temperature,
                "unit_name": f"U{n}",
            }
            for n, (inspection_id, temperature) in enumerate(measurements)
        ],
    )
    expected = [("i1", "t1", "e1", 3, 11, "s1", "U1", True)]
    assert collect_tuples(readings.phase_imbalance(spark, data_dir)) == expected


def test_sticker_camera_agreement_requires_both_readings(spark, source):
    reading_pairs = [
        (">100", CRITICAL),
        ("90", DEVELOPING),
        ("70-90", EMERGENCY),
        ("<60", DEVELOPING),
        ("89", DEVELOPING),
        ("faded", CRITICAL),
        ("95", {"t_observed": None}),
    ]
    steps = [
        {"id": sticker, "t_sticker": sticker, **camera}
        for sticker, camera in reading_pairs
    ]
    agreement = readings.sticker_camera_agreement(spark, source(inspection_step=steps))
    columns = ("both_alarm", "sticker_only", "camera_only", "neither", "agreement")
    assert collect_tuples(agreement, *columns) == [(1, 1, 1, 2, 0.6)]


def test_lower_limits_regrade_only_findings_that_cross_a_threshold(spark, source):
    steps = [
        {"id": str(temperature), "t_observed": temperature}
        for temperature in (54.999, 55, 85, 86)
    ]
    data_dir = source(
        inspection_step=[*steps, {"id": "sticker", "t_sticker": "87", **DEVELOPING}]
    )
    columns = ("old_grade", "new_grade", "old_excess", "new_excess")
    assert collect_by_key(
        regrading.limit_change_impact(spark, data_dir), "step_id", *columns
    ) == {
        "55": (3, 2, 0, 0),
        "86": (2, 1, 26, 31),
        "sticker": (3, 2, 0, 2),
    }


def test_missing_ambient_temperature_is_imputed_with_daily_lower_median(spark, source):
    ambient_steps = [
        {"id": f"at {t}", "t_environment": t, "defect_id": None}
        for t in (10, 20, 30, 40)
    ]
    null_ambient = {"t_environment": None}
    steps_to_impute = [
        null_ambient,
        {"id": "s2", "started_at": march_datetime(18), **null_ambient},
    ]
    regraded = regrading.ambient_fill_regrade(
        spark, source(inspection_step=steps_to_impute + ambient_steps)
    )
    assert collect_tuples(regraded) == [("s1", 4, 20, 3, 1), ("s2", 0, None, 3, 3)]


def test_rollup_distinguishes_null_facility_from_subtotal_and_counts_distinct_defects(
    spark, source
):
    data_dir = source(
        equipment=[{}, {"id": "e2", "facility_name": None}],
        inspection=[{}, {"id": "i2", "equipment_id": "e2"}],
        inspection_step=[
            CRITICAL,
            {"id": "s2", **DEVELOPING},
            {"id": "s3", "inspection_id": "i2", **EMERGENCY},
        ],
    )
    assert collect_tuples(severity.fleet_severity_rollup(spark, data_dir)) == [
        (0, None, None, None, 1, 1, 1, 1, 2),
        (1, "p1", None, None, 1, 1, 1, 1, 2),
        (2, "p1", "Hall", None, 1, 0, 1, 1, 1),
        (2, "p1", None, None, 0, 1, 0, 1, 1),
        (3, "p1", "Hall", "PANEL", 1, 0, 1, 1, 1),
        (3, "p1", None, "PANEL", 0, 1, 0, 1, 1),
    ]


def test_turnover_counts_defect_as_dropped_then_new_after_one_month_gap(spark, source):
    readings_by_month = {1: CRITICAL, 2: EMERGENCY, 3: DEVELOPING, 4: CRITICAL}
    data_dir = source(
        inspection=[
            {"id": f"i{month}", "started_at": f"2026-0{month}-01"}
            for month in readings_by_month
        ],
        inspection_step=[
            {
                "id": f"s{month}",
                "inspection_id": f"i{month}",
                **readings_by_month[month],
            }
            for month in readings_by_month
        ],
    )
    expected_counts = [(1, 0, 0), (0, 1, 0), (0, 0, 1), (1, 0, 0), (0, 0, 1)]
    assert collect_tuples(severity.monthly_defect_turnover(spark, data_dir)) == [
        ("p1", date(2026, month, 1), *counts)
        for month, counts in enumerate(expected_counts, start=1)
    ]


def test_review_sample_is_reproducible_outside_spark_and_weighted_by_stratum_size(
    spark, source
):
    step_ids = [f"s{n}" for n in range(5)]
    data_dir = source(
        inspection_step=[*({"id": n} for n in step_ids), {"id": "mild", **DEVELOPING}]
    )
    sample = severity.finding_review_sample(
        spark, data_dir, per_stratum=2, draw="spring"
    )
    first, second, *_ = sorted(
        step_ids, key=lambda n: hashlib.sha256(f"spring:{n}".encode()).digest()
    )
    assert collect_by_key(sample, "step_id", "draw_no", "stratum_size", "weight") == {
        first: (1, 5, 2.5),
        second: (2, 5, 2.5),
        "mild": (1, 1, 1.0),
    }


def test_work_calendar_assigns_shifts_to_start_date_and_counts_idle_days(spark, source):
    data_dir = source(
        plant=[{}, {"id": "closed", "is_deleted": True}],
        work_log=[
            shift("before", march_datetime(1, 8), march_datetime(1, 9)),
            shift("overnight", march_datetime(3, 22), march_datetime(4, 2, 30)),
            shift("backward", march_datetime(3, 9), march_datetime(3, 8)),
            shift("open", march_datetime(6, 23, 59), None),
        ],
    )
    period = Period(date(2026, 3, 2), date(2026, 3, 6))
    expected_metrics = [(0, 0, 1), (2, 4.5, 0), (0, 0, 1), (0, 0, 2), (1, 0, 0)]
    assert collect_tuples(
        staff.plant_work_calendar(spark, data_dir, period=period)
    ) == [
        ("p1", date(2026, 3, day), *metrics)
        for day, metrics in enumerate(expected_metrics, start=2)
    ]


def test_nested_and_adjacent_shifts_merge_into_one_interval(spark, source):
    data_dir = source(
        inspector=[{}, {"id": 2}],
        work_log=[
            shift("w1", march_datetime(1, 8), march_datetime(1, 16)),
            shift("nested", march_datetime(1, 9), march_datetime(1, 10)),
            shift("touching", march_datetime(1, 16), march_datetime(1, 18)),
            shift("apart", march_datetime(1, 19), march_datetime(1, 20)),
            shift("open", march_datetime(1, 21), None),
        ],
        work_log_inspector=[{}, {}, {"inspector_id": 1}],
    )
    assert collect_tuples(staff.shift_overlap_hours(spark, data_dir)) == [
        (1, 4, 2, 12, 11),
        (2, 1, 1, 8, 8),
    ]


def test_daily_output_separates_same_name_inspectors_and_includes_work_outside_shifts(
    spark, source
):
    data_dir = source(
        inspector=[{}, {"id": 2}],
        equipment=[
            {"control_points": [point("c1", 3), point("c2", 9, is_deleted=True)]}
        ],
        inspection=[{}, {"id": "i2"}, {"id": "i3", "status": "IN_PROGRESS"}],
        sticker_installation=[
            {"count": 4},
            {"count": 50, "kind": "REPLACEMENT"},
            {"count": 50, "control_point_id": "c2"},
            {"count": 7, "inspector_id": 2},
            {"count": 50, "inspector_id": 99},
        ],
    )
    assert collect_tuples(staff.inspector_daily_output(spark, data_dir)) == [
        (1, date(2026, 3, 17), 1, 2, 6, 4),
        (2, date(2026, 3, 17), 0, 0, 0, 7),
    ]


def test_leads_tied_on_reading_count_share_a_rank_and_next_rank_is_skipped(
    spark, source
):
    data_dir = source(
        work_log=[
            {"installation_percentage": 25},
            shift("w2", march_datetime(1, 8), march_datetime(1, 12), inspector_id=2),
            {"id": "w3", "inspector_id": 3},
        ],
        inspection=[{}, {"id": "i2", "inspector_id": 2}],
        inspection_step=[
            {},
            {"id": "s2", "inspection_id": "i2"},
            {"id": "s3", "is_deleted": True},
        ],
    )
    columns = (
        "work_hours",
        "installation_hours",
        "readings",
        "readings_per_hour",
        "month_rank",
    )
    assert collect_by_key(
        staff.inspector_productivity(spark, data_dir), "inspector_id", *columns
    ) == {
        1: (8, 2, 1, 0.125, 1),
        2: (4, 0, 1, 0.25, 1),
        3: (8, 0, 0, 0, 3),
    }


def test_crew_networks_are_connected_components_of_known_inspectors_only(spark, source):
    crew_members = [("w1", 2), ("w1", 2), ("w1", 99), ("w2", 2), ("w3", 99)]
    data_dir = source(
        inspector=[{"id": n} for n in range(1, 6)],
        work_log=[{}, {"id": "w2", "inspector_id": 3}, {"id": "w3", "inspector_id": 4}],
        work_log_inspector=[
            {"work_log_id": log_id, "inspector_id": member_id}
            for log_id, member_id in crew_members
        ],
    )
    expected = [(1, 1, 3, 1), (2, 1, 3, 2), (3, 1, 3, 1), (4, 4, 1, 0), (5, 5, 1, 0)]
    assert collect_tuples(staff.crew_networks(spark, data_dir)) == expected
