"""Tests for batch area reports: facility and folder matching, the index, and partial reruns."""

import itertools
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from heatgrade import ALL, Edition, ParameterError, campaign
from heatgrade.campaign import REPORT_PERIOD, area_report_run, history_protocol
from heatgrade.functions.predicates import in_facility, under_folder
from heatgrade.operators.access import AccessDenied
from heatgrade.operators.areas import join_areas_to_equipment
from heatgrade.plans.reports.areas import (
    DUPLICATES,
    GRADED,
    HISTORY,
    AreaRequest,
    read_area_report,
)
from heatgrade.sources.sinks import path_key
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.stages import INPUT_RECORDS_METRIC, recorded_stages
from tests.support.tables import create_df


def fleet(*extra_steps):
    """Return source table rows for three accessible plants and one inaccessible plant.

    Plant p1 has one pump in Bay and one in Bay 2, p2 has one finding, and p3 has none.
    """
    folder_fields = {"is_container": True, "equipment_depth": 1, "plant_name": "Ёлка"}
    paths = ["Bay 2", "Bay"] * 2
    return {
        "plant": [
            {"name": "Ёлка"},
            {
                "id": "p2",
                "name": "дуб",
                "facilities": [{"id": "f2", "is_deleted": False}],
            },
            {"id": "p3", "name": "Ель", "facilities": None},
            {"id": "p4", "name": "Closed", "facilities": None},
        ],
        "inspector": [{"plant_ids": ["p1", "p2", "p3"]}],
        "equipment": [
            {},
            {"id": "e2", "equipment_path": "Bay 2 > Pump"},
            {
                "id": "e3",
                "plant_id": "p2",
                "facility_name": None,
                "equipment_path": None,
            },
            *(
                {"id": f"{n}", "equipment_path": p, **folder_fields}
                for n, p in enumerate(paths)
            ),
        ],
        "inspection": [{}, *({"id": f"i{n}", "equipment_id": f"e{n}"} for n in (2, 3))],
        "inspection_step": [
            {},
            {"id": "mild", "inspection_id": "i2", "t_observed": 21},
            {"id": "unplaced", "inspection_id": "i3"},
            *extra_steps,
        ],
    }


def test_area_join_matches_facility_and_folder_filters(spark):
    folders = [
        "".join(chars)
        for n in range(4)
        for chars in itertools.product("a😀_%\\", repeat=n)
    ]
    paths = [*folders, None, "a\nb", ALL]
    equipment_df = create_df(
        spark,
        "equipment_id int, plant_name string, facility_name string, equipment_path string",
        [
            (n, "North", ["Hall", "hall", None][n % 3], path)
            for n, path in enumerate(paths)
        ],
    )
    area_filters = [(ALL, folder) for folder in [*folders, ALL]] + [
        ("Hall", ALL),
        ("Hall", "_a"),
    ]
    areas_df = create_df(
        spark,
        "area int, plant_name string, facility string, folder string",
        [
            (-1, "South", ALL, ALL),
            *((n, "North", *area) for n, area in enumerate(area_filters)),
        ],
    )
    match_flags = F.array(
        *(in_facility(facility) & under_folder(path) for facility, path in area_filters)
    )
    expected_df = equipment_df.select("equipment_id", F.posexplode(match_flags)).filter(
        "col"
    )
    actual_df = join_areas_to_equipment(areas_df, equipment_df)
    assert collect_tuples(actual_df, "area", "equipment_id") == collect_tuples(
        expected_df, "pos", "equipment_id"
    )


def test_publishes_and_indexes_all_areas_and_reruns_single_request(spark, source, out):
    result = area_report_run(spark, source(**fleet()), output_dir=out).toArrow()
    assert [row[1:-1] for row in collect_tuples(result) if row[0] != DUPLICATES] == [
        ("Ёлка", None, None, False, 1, "s1"),
        ("Ёлка", None, None, True, 1, "s1"),
        ("Ёлка", None, None, True, 2, "mild"),
        ("Ель", None, None, False, 0, None),
        ("Ель", None, None, True, 0, None),
        ("дуб", None, None, False, 1, "unplaced"),
        ("дуб", None, None, True, 1, "unplaced"),
        ("Ёлка", ALL, ALL, None, 1, "mild"),
        ("Ёлка", ALL, ALL, None, 2, "s1"),
        ("Ёлка", "Hall", ALL, None, 1, "mild"),
        ("Ёлка", "Hall", ALL, None, 2, "s1"),
        ("Ёлка", "Hall", "Bay", None, 1, "mild"),
        ("Ёлка", "Hall", "Bay", None, 2, "s1"),
        ("Ёлка", "Hall", "Bay 2", None, 1, "mild"),
        ("Ель", ALL, ALL, None, 0, None),
        ("дуб", ALL, ALL, None, 1, "unplaced"),
    ]

    files_before = set(Path(out).rglob("*"))
    request = AreaRequest(HISTORY, "Ёлка", "Hall", "Bay 2")
    data_dir = source(**fleet({"id": "new", "inspection_id": "i2"}))
    with pytest.raises(AccessDenied):
        denied_requests = [request, AreaRequest(GRADED, "Closed")]
        area_report_run(spark, data_dir, requests=denied_requests, output_dir=out)
    assert set(Path(out).rglob("*")) == files_before

    rerun_df = area_report_run(
        spark, data_dir, requests=[request, request], output_dir=out
    )
    assert [row[-3:] for row in collect_tuples(rerun_df)] == [
        (1, "mild", "w1"),
        (2, "new", "w1"),
    ]
    new_partitions = {
        path.name for path in set(Path(out).rglob("plant=*")) - files_before
    }
    assert new_partitions == {f"plant={path_key('Ёлка')}"}
    index_df = Edition(spark, out).read("index").filter(F.col("report") == HISTORY)
    columns = ("row_no", "plant_name", "facility", "folder", "data_rows", "edition")
    assert [entry[1:] for entry in collect_tuples(index_df, *columns)] == [
        ("дуб", ALL, ALL, 1, 1),
        ("Ёлка", ALL, ALL, 2, 1),
        ("Ёлка", "Hall", ALL, 2, 1),
        ("Ёлка", "Hall", "Bay", 2, 1),
        ("Ёлка", "Hall", "Bay 2", 2, 2),
        ("Ель", ALL, ALL, 0, 1),
    ]
    assert Edition(spark, out).read(HISTORY).count() == 9

    entry, report_df = read_area_report(spark, out, request, REPORT_PERIOD)
    assert collect_tuples(entry, "requester_id", "period_end") == [
        (1, REPORT_PERIOD.last_day)
    ]
    standalone_df = history_protocol(
        spark, data_dir, plant_names=["Ёлка"], facility="Hall", folder="Bay 2"
    )
    assert_same_rows(report_df, standalone_df)


def test_steps_are_shuffled_once_for_all_report_types(
    spread_spark, source, out, monkeypatch
):
    monkeypatch.setattr(
        "heatgrade.plans.reports.areas._ROWS_PER_STRETCH", 2, raising=False
    )
    later_steps = [{"id": f"{n}", "inspection_id": "later"} for n in range(5_000)]
    data_dir = source(
        equipment_defect=[{}, {"id": "again"}, {"id": "single", "unit_name": "B"}],
        inspection=[
            {},
            {"id": "closing", "started_at": "2026-05-01"},
            {"id": "later", "started_at": "2026-05-20"},
        ],
        inspection_step=[
            {"image_ids": ["m1"]},
            {"id": "s2", "defect_id": "single"},
            {"id": "s3", "inspection_id": "closing"},
            *later_steps,
        ],
    )
    with recorded_stages(spread_spark) as stages:
        area_report_run(spread_spark, data_dir, output_dir=out)
    assert len(later_steps) <= sum(map(sum, stages)) < 2 * len(later_steps)

    expected_steps = {
        GRADED: ["s1", "s2", "s3"],
        HISTORY: ["s1", "s2"],
        DUPLICATES: ["s1", "s3"],
    }
    for report, step_ids in expected_steps.items():
        _, report_df = read_area_report(
            spread_spark, out, AreaRequest(report, "North"), REPORT_PERIOD
        )
        assert [
            step_id for (step_id,) in collect_tuples(report_df, "step_id")
        ] == step_ids
        assert_same_rows(report_df, getattr(campaign, report)(spread_spark, data_dir))


def test_images_are_scanned_once_for_all_report_types(spark, source, out):
    unused_images = [{"id": f"{n}"} for n in range(5_000)]
    data_dir = source(
        equipment_defect=[{}, {"id": "again"}],
        inspection_step=[{"image_ids": ["m1", None, "unknown"]}],
        inspection_image=[{}, *unused_images],
    )
    with recorded_stages(spark, INPUT_RECORDS_METRIC) as stages:
        area_report_run(spark, data_dir, output_dir=out)
    assert len(unused_images) <= sum(map(sum, stages)) < 2 * len(unused_images)
    for report in (GRADED, HISTORY, DUPLICATES):
        image_ids_df = (
            Edition(spark, out).read(report).select("visual_image_ids").distinct()
        )
        assert collect_tuples(image_ids_df) == [(["m1.jpg"],)]


@pytest.mark.parametrize(
    "repeated",
    [
        {
            "inspector": [{}, {}],
            "inspection_step": [{"image_ids": ["m1"]}, {"id": None}],
        },
        {
            "inspection_step": [
                {"image_ids": ["m1"]},
                {"image_ids": ["m2"], "inspection_id": "i2"},
            ]
        },
    ],
)
def test_images_match_standalone_report_with_duplicate_ids(
    spark, source, out, repeated
):
    closing_inspection = {"id": "i2", "started_at": "2026-05-01"}
    data_dir = source(
        inspection=[{}, closing_inspection],
        inspection_image=[{}, {"id": "m2"}],
        **repeated,
    )
    requests = [AreaRequest(HISTORY, "North"), AreaRequest(DUPLICATES, "North")]
    area_report_run(spark, data_dir, requests=requests, output_dir=out)
    _, report_df = read_area_report(spark, out, requests[0], REPORT_PERIOD)
    report_dfs = (report_df, history_protocol(spark, data_dir))
    assert_same_rows(
        *(df.select("step_id", "visual_image_ids").distinct() for df in report_dfs)
    )


@pytest.mark.parametrize(
    "text",
    [
        '{"plant_name": "North"}',
        '{"report": "service_act", "plant_name": "North"}',
        '{"report": "graded_protocol", "plant_name": "North", "facility": "Hall"}',
        '{"report": "history_protocol", "plant_name": "North", "include_developing": true}',
    ],
)
def test_request_rejects_invalid_report_or_unsupported_option(text):
    with pytest.raises(ParameterError):
        AreaRequest.from_json(text)
