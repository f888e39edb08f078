"""Tests for the defect, referential integrity and reading audits, using hand-computed results."""

from datetime import date, datetime

from heatgrade.period import Period
from heatgrade.plans.quality import defects, integrity, readings
from tests.support.compare import collect_by_key, collect_tuples


def test_reports_unit_spelling_variants_but_not_exact_duplicates_or_blanks(
    spark, source
):
    cyrillic_a = "\N{CYRILLIC CAPITAL LETTER A}"
    unit_names = [
        "Bus A",
        "Bus A",
        f"bus\N{NO-BREAK SPACE}{cyrillic_a}",
        "B",
        "B",
        "",
        " ",
        None,
    ]
    data_dir = source(
        equipment_defect=[
            *({"id": f"d{n}", "unit_name": name} for n, name in enumerate(unit_names)),
            {"id": "repaired", "unit_name": "b", "status": "RESOLVED"},
            {"id": "elsewhere", "unit_name": "b", "equipment_id": "e2"},
        ]
    )
    expected = [("e1", "busa", 2, ["d0", "d1", "d2"])]
    assert (
        collect_tuples(defects.duplicate_defects_by_spelling(spark, data_dir))
        == expected
    )


def test_finding_is_misfiled_when_defect_equipment_differs_or_is_null(spark, source):
    equipment_by_defect = {"d1": "e1", "d2": "e2", "d3": None}
    data_dir = source(
        equipment_defect=[
            {"id": defect_id, "equipment_id": equipment_id}
            for defect_id, equipment_id in equipment_by_defect.items()
        ],
        inspection_step=[{"id": f"s{n}", "defect_id": f"d{n}"} for n in (1, 2, 3, 4)],
    )
    expected = [("s2", "d2", "p1", "e1", "e2"), ("s3", "d3", "p1", "e1", None)]
    assert collect_tuples(defects.misfiled_findings(spark, data_dir)) == expected


def test_point_total_drift_uses_active_points_and_treats_null_as_zero(spark, source):
    deleted_flags = {2: False, 3: False, 40: True, 50: None}
    points = [
        {"id": f"c{n}", "point_count": n, "is_deleted": flag}
        for n, flag in deleted_flags.items()
    ]
    data_dir = source(
        equipment=[
            {"id": "right", "total_point_count": 5, "control_points": points},
            {"id": "unset", "control_points": points},
            {"id": "stale", "total_point_count": 4},
            {"id": "bare"},
        ]
    )
    expected = [("stale", "p1", 4, 0, 4), ("unset", "p1", None, 5, -5)]
    assert collect_tuples(integrity.point_total_drift(spark, data_dir)) == expected


def test_null_grants_do_not_authorize_inspections(spark, source):
    early = datetime(2026, 3, 1)
    noon = datetime(2026, 3, 17, 12)
    data_dir = source(
        inspector=[
            {},
            {"id": 2, "plant_ids": [None, "p2"]},
            {"id": 3, "plant_ids": None},
        ],
        inspection=[
            *({"id": f"i{n}", "inspector_id": n} for n in (1, 2, 3, 99)),
            {"id": "early", "inspector_id": 2, "started_at": early},
            {"id": "deleted", "inspector_id": 3, "is_deleted": True},
        ],
    )
    expected = [(2, "p1", 2, early, noon), (3, "p1", 1, noon, noon)]
    assert collect_tuples(integrity.ungranted_inspections(spark, data_dir)) == expected


def test_missing_grants_include_deleted_plant_with_same_name(spark, source):
    data_dir = source(
        plant=[{}, {"id": "p0", "is_deleted": True}, {"id": "p2", "name": "north"}],
        inspector=[
            {"plant_ids": ["p1", "p1", "p2"]},
            {"id": 2, "plant_ids": ["p0", "p1"]},
            {"id": 3, "plant_ids": []},
        ],
    )
    assert collect_tuples(integrity.missing_namesake_grants(spark, data_dir)) == [
        (1, "North", ["p0"])
    ]


def test_image_is_flagged_as_reused_only_across_equipment(spark, source):
    deleted_flags = {
        "shared": False,
        "own": False,
        "idle": False,
        "lost": None,
        "cleared": True,
    }
    data_dir = source(
        inspection_image=[
            {"id": image_id, "is_deleted": flag}
            for image_id, flag in deleted_flags.items()
        ],
        inspection=[{}, {"id": "i2", "equipment_id": "e2"}],
        inspection_step=[
            {"image_ids": ["shared", "shared", "own", "lost"]},
            {"id": "s2", "image_ids": ["own"]},
            {"id": "s3", "inspection_id": "i2", "image_ids": ["shared", None]},
            {"id": "s4", "is_deleted": True, "image_ids": ["idle", "cleared"]},
        ],
    )
    assert collect_tuples(integrity.image_usage_audit(spark, data_dir)) == [
        ("idle", "UNUSED", 0, 0),
        ("lost", "DELETED_IN_USE", 1, 1),
        ("shared", "REUSED", 2, 2),
    ]


def test_period_rules_differ_on_last_day_and_following_midnight(spark, source):
    times = [
        "03-01",
        "03-31",
        "03-31 00:00:00.000001",
        "04-01",
        "04-01 00:00:00.000001",
    ]
    data_dir = source(
        inspection=[{"id": time, "started_at": f"2026-{time}"} for time in times]
    )
    period = Period(date(2026, 2, 1), date(2026, 3, 31))
    assert collect_tuples(
        integrity.period_rule_gaps(spark, data_dir, period=period)
    ) == [
        ("p1", date(2026, 2, 1), 0, 1, 0),
        ("p1", date(2026, 3, 1), 3, 4, 2),
    ]


def test_sticker_range_ending_at_limit_is_flagged_as_understated(spark, source):
    sticker_texts = ["70-90", "70-90", "90,5", "60-89", "９５", None]
    steps = [{"id": f"s{n}", "t_sticker": text} for n, text in enumerate(sticker_texts)]
    untyped_step = {"id": "untyped", "t_sticker": "70-90", "defect_type_id": None}
    data_dir = source(inspection_step=[*steps, untyped_step])
    assert collect_tuples(readings.sticker_text_audit(spark, data_dir)) == [
        ("60-89", 60, 89, 1, 0),
        ("70-90", 70, 90, 3, 2),
        ("90,5", 90, 90, 1, 0),
        ("９５", None, None, 1, 0),
    ]


def test_flags_overheating_masked_by_high_or_null_ambient_temperature(spark, source):
    data_dir = source(
        inspection_step=[
            {},
            {"id": "hot room", "t_observed": 90, "t_environment": 51},
            {"id": "below the limit", "t_observed": 89.999, "t_environment": 51},
            {"id": "no air", "t_environment": None},
            {"id": "caught by the sticker", "t_environment": None, "t_sticker": "100"},
        ]
    )
    flagged_df = readings.overheated_but_developing(spark, data_dir)
    assert collect_by_key(flagged_df, "step_id", "t_observed") == {
        "hot room": 90,
        "no air": 100,
    }
