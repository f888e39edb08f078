"""Tests for intermediate report tables and sticker reconciliation, using hand-computed results."""

from datetime import date

from heatgrade.period import Period
from heatgrade.plans.quality.stickers import sticker_work_reconciliation
from heatgrade.plans.reports import (
    duplicates,
    history,
    layout,
    listings,
    register,
    work_record,
)
from tests.support.compare import collect_by_key, collect_tuples


def test_access_scope_requires_grants_for_all_plants_with_exact_name(spark, source):
    data = source(
        plant=[
            {},
            {"id": "p0", "is_deleted": True},
            {"id": "p2", "name": "north"},
            {"id": "p3", "name": None},
        ],
        inspector=[
            {"plant_ids": ["p1", "p0", "p1", None, "p3", "unknown"]},
            {"id": 2, "plant_ids": ["p1", "p2"], "is_deleted": True},
            {"id": 3, "plant_ids": None},
        ],
    )
    expected = [(1, "North", ["p0", "p1"]), (2, "north", ["p2"])]
    assert collect_tuples(listings.access_scope(spark, data)) == expected


def test_only_printable_images_get_keys_and_visual_sorts_before_thermal(spark, source):
    images = [
        {},
        {"id": "m0", "original_file_name": "ccd_1"},
        {"id": "a thermogram", "image_type": "THERMAL"},
        {"id": "marked", "original_file_name": "xCCD"},
        {"id": "unnamed", "original_file_name": None},
        {"id": "unflagged", "is_deleted": None},
        {"id": "lower case", "image_type": "visual"},
    ]
    image_ids = [image.get("id", "m1") for image in images]
    data = source(
        inspection_image=images,
        inspection_step=[
            {"image_ids": [*image_ids, "m1", None, "unknown"]},
            {"id": "s2", "image_ids": image_ids[3:]},
            {"id": "s3", "image_ids": image_ids[2:], "is_deleted": True},
        ],
    )
    assert collect_tuples(register.step_image_keys(spark, data)) == [
        ("s1", ["m0.jpg", "m1.jpg", "m1.jpg"], ["a thermogram.jpg"]),
        ("s3", None, ["a thermogram.jpg"]),
    ]
    assert collect_tuples(layout.finding_album(spark, data)) == [
        ("s1", 1, "VISUAL", "m0.jpg", False),
        ("s1", 2, "VISUAL", "m1.jpg", False),
        ("s1", 3, "VISUAL", "m1.jpg", False),
        ("s1", 4, "THERMAL", "a thermogram.jpg", False),
        ("s2", 0, None, None, True),
    ]


def test_shift_crews_deduplicate_names_and_positions_with_null_for_unknown_members(
    spark, source
):
    data = source(
        inspector=[
            {},
            {"id": 2, "full_name": "B", "position": "Fitter"},
            {"id": 3, "full_name": "A", "position": "Fitter", "is_deleted": True},
        ],
        work_log=[{}, {"id": "w2", "completed_at": None}],
        work_log_inspector=[{"inspector_id": n} for n in (2, 2, 3, 99)],
    )
    columns = ("work_log_id", "work_hours", "full_names_minor", "positions_minor")
    assert collect_tuples(work_record.shift_crews(spark, data), *columns) == [
        ("w1", 8, ["A", "B", None], ["Fitter", None]),
        ("w2", None, [None], [None]),
    ]


def test_inspections_match_shifts_on_lead_inspector_and_half_open_interval(
    spark, source
):
    start_times = {"at start": "08:00", "in two": "15:30", "at end": "16:00"}
    data = source(
        work_log=[
            {},
            {"id": "w2", "started_at": "2026-03-17 15:00"},
            {"id": "open", "completed_at": None},
        ],
        inspection=[
            *(
                {"id": name, "started_at": f"2026-03-17 {time}"}
                for name, time in start_times.items()
            ),
            {"id": "by crew", "inspector_id": 2},
            {"id": "deleted", "is_deleted": True},
        ],
    )
    matched_df = work_record.inspection_shift_match(spark, data)
    assert collect_tuples(
        matched_df, "inspection_id", "work_log_id", "matching_shifts"
    ) == [
        ("at end", None, 0),
        ("at start", "w1", 1),
        ("by crew", None, 0),
        ("in two", "w1", 2),
        ("in two", "w2", 2),
    ]


def test_sections_sort_by_grade_then_equipment_class_with_null_units_last(
    spark, source
):
    data = source(
        equipment=[{}, {"id": "e2", "equipment_type_name": "Электродвигатель"}],
        inspection=[{}, {"id": "i2", "equipment_id": "e2"}],
        inspection_step=[
            {"id": "a", "unit_name": None},
            {"id": "c"},
            {"id": "b"},
            {"id": "motor", "inspection_id": "i2"},
            {"id": "mild motor", "inspection_id": "i2", "t_observed": None},
        ],
    )
    sections_df = layout.protocol_sections(spark, data)
    assert collect_tuples(
        sections_df, "row_no", "step_id", "section", "starts_section"
    ) == [
        (1, "motor", "CRITICAL_MOTOR", True),
        (2, "b", "CRITICAL_PANEL", True),
        (3, "c", "CRITICAL_PANEL", False),
        (4, "a", "CRITICAL_PANEL", False),
        (5, "mild motor", "DEVELOPING_MOTOR", True),
    ]


def test_duplicates_are_open_non_deleted_defects_with_same_equipment_and_unit(
    spark, source
):
    overrides = {
        "d2": {},
        "lower case": {"unit_name": "a"},
        "deferred": {"status": "DEFERRED"},
        "unflagged": {"is_deleted": None},
        "elsewhere": {"equipment_id": "e2"},
    }
    data = source(
        equipment_defect=[{}, *({"id": name, **row} for name, row in overrides.items())]
    )
    duplicates_df = duplicates.duplicate_defects(spark, data)
    assert collect_tuples(duplicates_df, "defect_id", "group_size") == [
        ("d1", 2),
        ("d2", 2),
    ]


def test_sticker_reconciliation_explains_differences_between_act_and_work_record(
    spark, source
):
    def make_equipment(number, plant_id, is_deleted=False):
        control_point = {"id": f"c{number}", "is_deleted": is_deleted}
        return {
            "id": f"e{number}",
            "plant_id": plant_id,
            "control_points": [control_point],
        }

    data = source(
        plant=[{}, {"id": "p2"}, {"id": "p3"}],
        inspector=[{}, {"id": 2}, {"id": 3, "full_name": None}],
        equipment=[
            make_equipment(1, "p1"),
            make_equipment(2, "p2"),
            make_equipment(3, None),
            make_equipment(4, "p1", True),
        ],
        work_log=[
            {},
            {"id": "w2"},
            {"id": "nameless", "inspector_id": 3},
            {"id": "idle", "plant_id": "p3", "started_at": "2026-03-16 23:59"},
        ],
        sticker_installation=[
            {},
            {},
            {"inspector_id": 2, "count": 10},
            {"control_point_id": "c2", "count": 100},
            {"control_point_id": "c3", "count": 1000},
            {"inspector_id": 3, "count": -5},
            {"control_point_id": "c4", "count": 7},
            {"kind": "REMOVAL", "count": 7},
            {"installed_at": "2026-04-01", "count": None},
        ],
    )
    march, april = date(2026, 3, 1), date(2026, 4, 1)
    assert collect_tuples(sticker_work_reconciliation(spark, data)) == [
        ("p1", march, 7, 2224, 5, 20, 2200, 2),
        ("p1", april, 0, 0, 0, 0, 0, 0),
        ("p2", march, 100, 0, 100, 0, 0, 0),
    ]


def test_temperature_rise_is_scaled_and_graded_by_load_factor_range(spark, source):
    base_reading = {"t_observed": 38, "t_similar_unit": 29, "nominal_current": 100}
    steps = [
        {"id": f"{n} A", "measured_current": n, **base_reading}
        for n in (0, 25, 30, 60, 150)
    ]
    data = source(inspection_step=steps)
    rise_columns = (
        "load_factor_range",
        "t_observed_excess_100",
        "t_observed_excess_50",
    )
    assert collect_by_key(
        register.reading_load_rises(spark, data), "step_id", *rise_columns
    ) == {
        "0 A": ("OVERLOAD", None, None),
        "25 A": ("LOW", 288, 36),
        "30 A": ("MEDIUM", 200, 25),
        "60 A": ("HIGH", 50, 6.25),
        "150 A": ("OVERLOAD", 8, 1),
    }
    grade_columns = ("criticality", "t_over_max_excess")
    assert collect_by_key(
        register.reading_grades(spark, data), "step_id", *grade_columns
    ) == {
        "0 A": ("DEVELOPING", 0),
        "25 A": ("CRITICAL", 8),
        "30 A": ("DEVELOPING", 0),
        "60 A": ("EMERGENCY", 10),
        "150 A": ("DEVELOPING", 0),
    }


def test_history_entries_exclude_end_date_and_use_defect_unit_name(spark, source):
    start_times = ["02-28 23:59:59", "03-01", "03-09 23:59:59", "03-10"]
    steps = [
        {"id": time, "started_at": f"2026-{time}", "unit_name": "typo"}
        for time in start_times
    ]
    entries_df = history.equipment_history_entries(
        spark,
        source(inspection_step=steps),
        since=date(2026, 3, 1),
        before=date(2026, 3, 10),
    )
    expected = [("03-01", "A", 40), ("03-09 23:59:59", "A", 40)]
    assert collect_tuples(entries_df, "step_id", "unit_name", "t_excess") == expected


def test_shifts_show_daily_totals_of_lead_and_sum_stickers_by_inspector_name(
    spark, source
):
    data = source(
        inspector=[{}, {"id": 2}],
        equipment=[
            {"control_points": [{"id": "c1", "point_count": 3, "is_deleted": False}]}
        ],
        sticker_installation=[{"count": 4}, {"count": 7, "inspector_id": 2}],
        work_log=[
            {},
            {"id": "w2", "completed_at": None},
            {"id": "w3", "inspector_id": 99},
        ],
    )
    day = date(2026, 3, 17)
    shifts_df = work_record.work_control_by_shift(spark, data, period=Period(day, day))
    columns = (
        "work_log_id",
        "montage",
        "control_points",
        "completed_inspections",
        "work_hours",
    )
    assert collect_tuples(shifts_df, *columns) == [
        ("w1", 11, 3, 1, 8),
        ("w2", 11, 3, 1, None),
    ]
