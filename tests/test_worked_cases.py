"""Test boundaries, ties and nulls in individual jobs against hand-computed results."""

from datetime import date, datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal, localcontext
from itertools import product

import pytest
from pyspark.sql import functions as F

from heatgrade import Period, campaign
from heatgrade.functions.numerals import subtract_from_digits
from heatgrade.plans.analytics import defect_life, follow_up
from heatgrade.plans.analytics.severity import repair_priorities
from heatgrade.plans.quality.defects import defect_cases
from heatgrade.plans.quality.integrity import orphan_references
from heatgrade.plans.quality.readings import unregistered_hot_readings
from heatgrade.plans.reports.act import act_late_corrections
from heatgrade.plans.reports.layout import finding_details
from tests.support.compare import collect_by_key, collect_tuples
from tests.support.tables import create_df

ACTIVE_CONTROL_POINT = {"id": "c1", "point_count": 1, "is_deleted": False}


def march_datetime(day: int, hour: int = 0, microsecond: int = 0) -> datetime:
    return datetime(2026, 3, day, hour, microsecond=microsecond)


def make_defect(defect_id, detected_at, resolved_at=None, **overrides):
    return {
        "id": defect_id,
        "detected_at": detected_at,
        "resolved_at": resolved_at,
        **overrides,
    }


@pytest.mark.parametrize(
    ("places", "rounding"), [(2, ROUND_HALF_EVEN), (3, ROUND_HALF_UP)]
)
def test_subtract_from_digits_is_exact_for_arbitrary_length_numbers(
    spark, places, rounding
):
    numbers = [
        "100",
        "000100",
        "1" + "0" * 12,
        "9" * 12,
        "9" * 35,
        "1" + "0" * 399,
        "7" * 20,
    ]
    limits = ["0", "90", "99.995", "99.985", "100", "0.004", "-0.999", "-999999.999"]
    df = create_df(
        spark, "digits string, measure decimal(9,3)", list(product(numbers, limits))
    )
    half_even = rounding == ROUND_HALF_EVEN
    difference_col = subtract_from_digits(
        F.col("digits"), F.col("measure"), places, halves_to_even=half_even
    )
    with localcontext(prec=500, rounding=rounding):
        for digits, measure, actual in collect_tuples(
            df.withColumn("text", difference_col)
        ):
            assert actual == f"{Decimal(digits) - measure:.{places}f}"


def test_grade_trace_formats_exact_values_and_marks_unset_fields(spark, source):
    long_sticker_steps = [
        {"id": str(n), "t_sticker": f">{'1' * n}"} for n in (20, 35, 400)
    ]
    regular_step = {
        "t_environment": 0,
        "t_similar_unit": -0.004,
        "t_observed": 50.125,
        "t_sticker": "",
    }
    data_dir = source(inspection_step=[*long_sticker_steps, regular_step])
    trace = {
        (step_id, field): value
        for step_id, field, value in collect_tuples(
            campaign.grade_trace(spark, data_dir)
        )
    }
    for num_digits in (20, 35, 400):
        assert (
            trace[str(num_digits), "t_over_max_excess"]
            == "1" * (num_digits - 3) + "021.00"
        )
    step_trace = {
        field: value for (step_id, field), value in trace.items() if step_id == "s1"
    }
    assert {field: value for field, value in step_trace.items() if value != "N/A"} == {
        "criticality": "EMERGENCY",
        "criticality_sort": "2",
        "is_panel": "PANEL",
        "load_factor_range": "OVERLOAD",
        "t_excess": "40.000",
        "t_max": "90.000",
        "t_observed": "50.12",
        "t_observed_excess": "50.12",
        "t_over_max_excess": "10.12",
        "t_similar_unit": "0.00",
    }
    assert len(trace) == 4 * 18


def test_repair_priorities_are_ordered_by_grade_exact_excess_and_id(spark, source):
    latest_readings = {
        "critical": {},
        "b larger sticker": {"t_observed": 21, "t_sticker": "10000000000000000002"},
        "a smaller sticker": {"t_observed": 21, "t_sticker": "10000000000000000001"},
        "tie 1 by camera": {"t_observed": 70},
        "tie 2 by sticker": {"t_observed": 21, "t_sticker": "100"},
        "less": {"t_observed": 69.999},
        "cooled down": {"t_observed": 21},
    }
    stale_steps = [
        {"id": "old", "started_at": march_datetime(1)},
        {"id": "undated", "started_at": None},
    ]
    data_dir = source(
        equipment_defect=[{"id": defect_id} for defect_id in latest_readings],
        inspection_step=[
            *(
                {"id": defect_id, "defect_id": defect_id, **overrides}
                for defect_id, overrides in latest_readings.items()
            ),
            *(step | {"defect_id": "cooled down"} for step in stale_steps),
        ],
    )
    actual = collect_tuples(repair_priorities(spark, data_dir), "priority", "defect_id")
    assert actual == list(enumerate(list(latest_readings)[:-1], start=1))


def test_finding_details_respect_flags_and_round_half_even(spark, source):
    base_step = {
        "is_test_ready": True,
        "nominal_current": 200,
        "t_similar_unit": 30,
        "t_sticker": "70",
    }
    steps = [
        base_step | {"id": "half load", "measured_current": 100, "t_observed": 40.25},
        base_step | {"id": "high load", "measured_current": 125, "t_environment": 0},
        base_step | {"id": "hidden", "is_test_ready": None, "is_sticker_present": True},
    ]
    assert collect_tuples(finding_details(spark, source(inspection_step=steps))) == [
        ("half load", None, None, 40.2, 20.0, 30.0, 200, 100, 0.5, 20.2, 10.2, None),
        ("hidden", None, "70", *[None] * 9),
        ("high load", None, None, 100.0, None, 30.0, 200, 125, 0.62, None, None, 256.0),
    ]


def test_records_synced_at_or_after_start_of_next_month_are_late(spark, source):
    month_end = "2026-03-31 23:59:59.999999"
    next_month_start = "2026-04-01"
    data_dir = source(
        equipment=[{"control_points": [ACTIVE_CONTROL_POINT]}, {"id": "e2"}],
        inspection=[
            {},
            {"id": "i2", "synced_at": next_month_start},
            {"id": "i3", "equipment_id": "e2"},
        ],
        inspection_step=[
            {"synced_at": month_end},
            {"id": "late itself", "synced_at": next_month_start},
            {"id": "of a late visit", "inspection_id": "i2"},
            {"id": "elsewhere", "inspection_id": "i3"},
        ],
        sticker_installation=[
            *[{"count": 4, "synced_at": next_month_start}] * 2,
            {"count": None},
            {"kind": "REMOVAL", "synced_at": next_month_start},
        ],
    )
    assert collect_tuples(act_late_corrections(spark, data_dir)) == [
        ("e1", date(2026, 3, 1), 1, 2, 0, 8)
    ]


def test_report_export_round_trips_in_every_format(spark, source):
    step = {"unit_name": "", "t_sticker": ' "90",\n\\ ', "t_observed": 0.001}
    data_dir = source(
        equipment=[{"plant_id": None, "facility_name": None}],
        inspection=[{"started_at": march_datetime(1, 0, 1)}],
        inspection_step=[step | {"image_ids": ["m1"] * 2}],
        inspection_image=[{"image_type": "THERMAL"}],
    )
    expected_row = (
        "s1",
        None,
        march_datetime(1, 0, 1),
        None,
        "",
        step["t_sticker"],
        Decimal("0.001"),
    )
    exported = collect_tuples(campaign.report_export(spark, data_dir))
    assert exported == [
        (file_format, *expected_row, ["m1.jpg"] * 2)
        for file_format in ("csv", "json", "parquet")
    ]


def test_defect_is_recurring_within_thirty_days_of_latest_repair(spark, source):
    defects = [
        make_defect("a", "2026-01-01", march_datetime(1)),
        make_defect("b", "2026-01-01", march_datetime(1)),
        make_defect("at once", march_datetime(1)),
        make_defect("last moment", march_datetime(31)),
        make_defect("too late", march_datetime(31, 0, 1)),
        make_defect("other unit", march_datetime(2), unit_name="a"),
        make_defect(
            "not its own predecessor",
            march_datetime(5),
            march_datetime(5),
            unit_name="B",
        ),
    ]
    recurring_df = defect_life.recurring_defects(
        spark, source(equipment_defect=defects)
    )
    assert collect_by_key(
        recurring_df, "defect_id", "previous_defect_id", "gap_days"
    ) == {
        "at once": ("b", 0.0),
        "last moment": ("b", 30.0),
    }


def test_survival_curve_censors_open_defects_at_cutoff(spark, source):
    defects = [
        make_defect("under a day", march_datetime(1, 0, 1), march_datetime(2)),
        make_defect("open for one day", march_datetime(9)),
        make_defect("two days", march_datetime(1), march_datetime(3)),
        make_defect("repaired at the cut-off", march_datetime(8), march_datetime(10)),
        make_defect("five days", march_datetime(1), march_datetime(6)),
        make_defect("reversed", march_datetime(2), march_datetime(1)),
        make_defect("detected at the cut-off", march_datetime(10)),
    ]
    survival_df = defect_life.defect_survival(
        spark, source(equipment_defect=defects), as_of=date(2026, 3, 10)
    )
    assert collect_tuples(survival_df) == [
        ("p1", 0, 5, 1, pytest.approx(4 / 5)),
        ("p1", 2, 3, 1, pytest.approx(8 / 15)),
        ("p1", 5, 1, 1, 0.0),
    ]


def test_backlog_carries_forward_open_defects_on_days_without_events(spark, source):
    defects = [
        make_defect("ancient", "2020-01-01"),
        make_defect("long gone", "2020-01-01", "2020-02-01"),
        make_defect("short", march_datetime(1, 23), march_datetime(3)),
        make_defect("reversed", march_datetime(3), march_datetime(1)),
        make_defect("undated", None, march_datetime(2)),
    ]
    data_dir = source(equipment_defect=defects)
    period = Period.parse("2026-03-01..2026-03-03")
    backlog = collect_tuples(
        defect_life.open_defect_backlog(spark, data_dir, period=period)
    )
    daily_counts = [(day.day, *counts) for _, day, *counts in backlog]
    assert daily_counts == [(1, 1, 0, 2), (2, 0, 0, 2), (3, 1, 2, 1)]


def test_hot_readings_match_defects_from_detection_inclusive_to_repair_exclusive(
    spark, source
):
    readings = {
        "before": {"started_at": march_datetime(1)},
        "at detection": {"started_at": march_datetime(2)},
        "at repair": {"started_at": march_datetime(4)},
        "no unit": {"started_at": march_datetime(3), "unit_name": None},
        "mild": {"t_observed": 21},
        "undated": {"started_at": None},
    }
    data_dir = source(
        equipment_defect=[
            make_defect("d1", march_datetime(2), march_datetime(4)),
            make_defect("d2", march_datetime(1), unit_name=None),
            make_defect("d3", None),
        ],
        inspection_step=[
            {"id": step_id, "defect_id": None, **overrides}
            for step_id, overrides in readings.items()
        ],
    )
    actual = collect_tuples(unregistered_hot_readings(spark, data_dir), "step_id")
    assert actual == [("at repair",), ("before",), ("no unit",)]


def test_cases_link_open_defects_transitively_by_unit_or_active_image(spark, source):
    unit_by_defect = {"a": "A", "b": "A", "c": "C", "d": None, "e": None}
    images_by_defect = {
        "b": ["m1"],
        "c": ["m1"],
        "closed": ["m2"],
        "d": ["m2", "gone"],
        "e": ["gone"],
    }
    data_dir = source(
        equipment_defect=[
            *(
                {"id": defect_id, "unit_name": unit}
                for defect_id, unit in unit_by_defect.items()
            ),
            {"id": "closed", "unit_name": "C", "status": "RESOLVED"},
        ],
        inspection_step=[
            {"id": key, "defect_id": key, "image_ids": images_by_defect[key]}
            for key in images_by_defect
        ],
        inspection_image=[{}, {"id": "m2"}, {"id": "gone", "is_deleted": True}],
    )
    expected = [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("d", "d", 1),
        ("e", "e", 1),
    ]
    assert collect_tuples(defect_cases(spark, data_dir)) == expected


def test_counts_null_orphaned_and_soft_deleted_references(spark, source):
    data_dir = source(
        inspection_step=[
            {"image_ids": ["m1", "m1", None, "lost", "unflagged"]},
            {
                "id": "s2",
                "defect_id": None,
                "defect_type_id": "lost",
                "is_deleted": True,
            },
        ],
        inspection_image=[{}, {"id": "unflagged", "is_deleted": None}],
        equipment_defect=[{"is_deleted": True}],
        work_log_inspector=[],
    )
    counts_by_key = {
        foreign_key: tuple(counts)
        for foreign_key, *counts in collect_tuples(orphan_references(spark, data_dir))
    }
    assert len(counts_by_key) == 12
    assert {
        foreign_key: counts
        for foreign_key, counts in counts_by_key.items()
        if counts != (1, 0, 0, 0)
    } == {
        "inspection_step.inspection_id": (2, 0, 0, 0),
        "inspection_step.defect_id": (2, 1, 0, 1),
        "inspection_step.defect_type_id": (2, 0, 1, 0),
        "inspection_step.image_ids": (5, 1, 1, 1),
        "sticker_installation.control_point_id": (1, 0, 1, 0),
        "work_log_inspector.work_log_id": (0, 0, 0, 0),
    }


def test_repair_verification_uses_first_camera_reading_at_or_after_repair(
    spark, source
):
    low_temperature = {"t_observed": 21}
    low_load = {"measured_current": 1, "nominal_current": 10}
    readings = {
        "a hot before": ("A", march_datetime(1), {}),
        "b without air": ("A", march_datetime(2), {"t_environment": None}),
        "c cool": ("A", march_datetime(2, 12), low_temperature | {"t_sticker": "200"}),
        "d tied and hot": ("A", march_datetime(2, 12), {}),
        "e hot at once": ("B", march_datetime(2), {}),
        "f idle": ("C", march_datetime(3), low_temperature | low_load),
        "g no unit": (None, march_datetime(3), {}),
    }
    data_dir = source(
        equipment_defect=[
            make_defect(
                str(unit), None, march_datetime(2), unit_name=unit, status="RESOLVED"
            )
            for unit in ("A", "B", "C", None)
        ],
        inspection_step=[
            {"id": step_id, "unit_name": unit, "started_at": started_at, **overrides}
            for step_id, (unit, started_at, overrides) in readings.items()
        ],
    )
    assert collect_tuples(
        follow_up.repair_verification(spark, data_dir).drop("equipment_id")
    ) == [
        ("A", "c cool", 0.5, 3, "CONFIRMED"),
        ("B", "e hot at once", 0.0, 1, "STILL_HOT"),
        ("C", "f idle", 1.0, 3, "INCONCLUSIVE"),
        ("None", None, None, None, "UNCHECKED"),
    ]


def test_defect_check_counts_once_per_inspection_matched_by_id_or_unit(spark, source):
    steps_by_day = {
        1: [],
        2: [{}, {}],
        3: [{"is_deleted": True}],
        4: [{"defect_id": None}, {"unit_name": "B"}],
        5: [{"unit_name": None}],
        6: [{"defect_id": None, "unit_name": None}],
        7: [{}],
    }
    data_dir = source(
        equipment_defect=[
            make_defect("d1", march_datetime(1), march_datetime(7)),
            make_defect("d2", march_datetime(5), unit_name=None),
        ],
        inspection=[
            {"id": str(day), "started_at": march_datetime(day)} for day in steps_by_day
        ],
        inspection_step=[
            {"id": f"{day}-{index}", "inspection_id": str(day), **step}
            for day, steps in steps_by_day.items()
            for index, step in enumerate(steps)
        ],
    )
    assert collect_tuples(follow_up.skipped_defect_checks(spark, data_dir)) == [
        ("d1", "e1", 5, 2, march_datetime(5), 1),
        ("d2", "e1", 2, 2, None, 2),
    ]
