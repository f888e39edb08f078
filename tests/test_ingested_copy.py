"""Tests for shuffle-free bucketed joins and partition pruning on the ingested copy."""

import re
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from heatgrade import Edition, ParameterError, Tables, campaign
from heatgrade.operators import ordering
from heatgrade.operators.readings import findings, inspected_steps
from heatgrade.operators.work import get_completed_inspections
from heatgrade.plans.reports.areas import AreaRequest
from heatgrade.plans.reports.custom_sql import Parameter, SqlReport, custom_sql_report
from heatgrade.plans.upkeep.corrections import duplicate_defect_merge
from heatgrade.plans.upkeep.ingest import source_ingest
from heatgrade.session import run_concurrently, overridden
from heatgrade.sources.sinks import path_key
from heatgrade.sources.tables import INGESTED_COPY_NAME
from tests.support.compare import (
    assert_same_rows,
    collect_by_key,
    get_physical_plan,
    collect_tuples,
)
from tests.support.stages import recorded_stages
from tests.support.tables import write_tables

NUM_HOT_KEY_STEPS = 400


def fleet() -> dict[str, list[dict]]:
    """Return rows for two plants with every kind of cross-plant reference and a hot inspection key."""
    january = {"started_at": "2026-01-10"}
    point = {"point_count": 1, "is_deleted": False}
    return {
        "plant": [{}, {"id": "p2", "name": "South", "facilities": [{"id": "f2"}]}],
        "inspector": [{"plant_ids": ["p1", "p2"]}],
        "equipment": [
            {"control_points": [{"id": "c1", **point}]},
            {"id": "e2", "plant_id": "p2", "control_points": [{"id": "c2", **point}]},
            {"id": "e3", "plant_id": "p2"},
            {"id": "e4", "plant_id": "unknown"},
        ],
        "equipment_defect": [
            {},
            *(
                {"id": name, "equipment_id": "e2"}
                for name in ("southern", "its duplicate")
            ),
            {"id": "d3", "equipment_id": "e3"},
        ],
        "inspection_image": [{}, {"id": "both"}, {"id": "m3"}],
        "sticker_installation": [{}, {"control_point_id": "c2"}],
        "inspection": [
            {},
            {"id": "early in South", "equipment_id": "e2", **january},
            {"id": "early nowhere", "equipment_id": "e4", **january},
            {"id": "closing", "started_at": "2026-04-01"},
            *({"id": f"south {n}", "equipment_id": "e3"} for n in range(40)),
        ],
        "inspection_step": [
            {"image_ids": ["m1", "both"]},
            {"id": "misfiled", "defect_id": "southern", "started_at": "2026-05-05"},
            {"id": "history 1", "inspection_id": "early in South", **january},
            {"id": "history 2", "inspection_id": "early nowhere", **january},
            *(
                {"id": f"orphan {n}", "inspection_id": None}
                for n in range(NUM_HOT_KEY_STEPS)
            ),
            *(
                {
                    "id": f"{n}",
                    "inspection_id": f"south {n % 40 if n >= NUM_HOT_KEY_STEPS else 0}",
                    "defect_id": "d3",
                    "image_ids": ["m3", "both"],
                }
                for n in range(2 * NUM_HOT_KEY_STEPS)
            ),
        ],
    }


@pytest.fixture(scope="module")
def delivered(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("delivered"), **fleet())


@pytest.fixture(scope="module")
def copy(spread_spark, delivered, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("ingested") / "the plant's copy")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordering, "HARMLESS_GROUP_ROWS", 0)
        source_ingest(spread_spark, delivered, buckets=3, output_dir=output_dir)
    return Edition(spread_spark, output_dir).folder(INGESTED_COPY_NAME)


def test_bucketed_join_of_steps_and_inspections_avoids_shuffle(
    spread_spark, delivered, copy
):
    unbucketed_df, bucketed_df = (
        inspected_steps(Tables(spread_spark, path)) for path in (delivered, copy)
    )
    assert "Exchange hashpartitioning" in get_physical_plan(unbucketed_df)
    assert "Exchange hashpartitioning" not in get_physical_plan(bucketed_df)
    assert_same_rows(bucketed_df, unbucketed_df)
    assert spread_spark.catalog.listTables() == []


def test_counting_readings_shuffles_only_hot_key_partial_counts(
    spread_spark, delivered, copy
):
    with recorded_stages(spread_spark) as stages:
        inspections = get_completed_inspections(Tables(spread_spark, copy)).toArrow()
    spread_files = list(Path(copy).glob("*/placement=spread/**/*.parquet"))
    assert sum(map(sum, stages)) <= len(spread_files) + 1 < len(inspections)
    assert_same_rows(
        inspections, get_completed_inspections(Tables(spread_spark, delivered))
    )


def test_findings_are_not_shuffled_by_inspection(spread_spark, delivered, copy):
    unbucketed_df, bucketed_df = (
        findings(Tables(spread_spark, path)) for path in (delivered, copy)
    )
    assert "hashpartitioning(inspection_id" in get_physical_plan(unbucketed_df)
    assert "hashpartitioning(inspection_id" not in get_physical_plan(bucketed_df)
    assert_same_rows(bucketed_df.select(*unbucketed_df.columns), unbucketed_df)


def test_hot_inspection_key_is_split_across_tasks(spread_spark, copy):
    joined_df = inspected_steps(Tables(spread_spark, copy)).withColumn(
        "task", F.spark_partition_id()
    )
    row_counts = collect_tuples(
        joined_df.groupBy("inspection_id", "task").count(), "count"
    )
    assert max(row_counts)[0] <= NUM_HOT_KEY_STEPS / 2
    bucket_files = Path(copy, "inspection_step.parquet", "placement=bucketed").rglob(
        "*.parquet"
    )
    assert (
        sum(pq.read_metadata(file).num_rows for file in bucket_files)
        < NUM_HOT_KEY_STEPS
    )


def test_missing_bucket_metadata_falls_back_to_unbucketed_read(
    spark, delivered, copy, out
):
    shutil.copytree(copy, out, ignore=shutil.ignore_patterns("_buckets.json"))
    assert not Tables(spark, out).is_bucketed
    assert_same_rows(
        *(inspected_steps(Tables(spark, path)) for path in (out, delivered))
    )


def test_corrections_preserve_bucketing_and_partitioning(
    spread_spark, delivered, copy, tmp_path
):
    def merge_duplicates(data_dir):
        output_dir = str(tmp_path / Path(data_dir).name)
        duplicate_defect_merge(spread_spark, data_dir, output_dir=output_dir)
        return Tables(spread_spark, output_dir)

    def get_partition_dirs(path):
        return {file.parent.relative_to(path) for file in Path(path).rglob("*.parquet")}

    before = Tables(spread_spark, copy)
    after = merge_duplicates(copy)
    unbucketed = merge_duplicates(delivered)
    assert after.bucketing("inspection_step") == before.bucketing("inspection_step")
    for name in ("inspection_step", "equipment_defect"):
        assert get_partition_dirs(after.paths[name]) == get_partition_dirs(
            before.paths[name]
        )
        assert not after[name].exceptAll(before[name]).isEmpty()
        assert_same_rows(after[name], unbucketed[name])
        assert_same_rows(
            *(tables.of_plants(["p1"])[name].select("id") for tables in (after, before))
        )


def test_plant_filter_prunes_partitions_without_losing_rows(
    spark, delivered, copy, out
):
    shutil.copytree(copy, out)
    south_files = list(Path(out).glob(f"**/filed_plant={path_key('p2')}/**/*.parquet"))
    assert len({file.relative_to(out).parts[0] for file in south_files}) == 6
    for file in south_files:
        file.write_text("spoiled on purpose, so that reading it would fail")

    north_params = {"plant_names": ["North"]}
    report_params = {
        "graded_protocol": north_params,
        "history_protocol": north_params,
        "duplicates_report": north_params,
        "service_act": north_params,
        "area_report_run": {
            "requests": [AreaRequest("duplicates_report", "North", "Hall", "Bay")]
        },
    }

    def run_and_compare(name):
        run_report = getattr(campaign, name)
        rows = run_report(spark, out, **report_params[name]).toArrow()
        assert_same_rows(rows, run_report(spark, delivered, **report_params[name]))
        return rows

    graded, history, duplicates, *_ = run_concurrently(
        spark, run_and_compare, report_params
    )
    assert collect_by_key(graded, "step_id", "visual_image_ids")["s1"] == [
        "both.jpg",
        "m1.jpg",
    ]
    assert collect_tuples(history, "history_unit_name") == [(["A", "A"],)] * 2
    assert collect_tuples(duplicates, "step_id") == [("misfiled",)]


@pytest.mark.parametrize(
    ("table", "subject", "month", "expected"),
    [
        ("inspection", "inspection", "event_month", ["closing", "i1"]),
        ("inspection_step", "inspection_step", "event_month", ["s1"]),
        ("inspection_step", "inspected_steps", "inspection_month", ["misfiled", "s1"]),
    ],
)
def test_custom_sql_date_bounds_prune_month_partitions(
    spark, delivered, copy, table, subject, month, expected
):
    report = SqlReport(
        f"SELECT id FROM {table} WHERE id NOT RLIKE '^(south|orphan|[0-9])'",
        [
            Parameter("since", date, default=date(2026, 3, 2), opens=[subject]),
            Parameter("until", date, default=date(2026, 3, 31), closes=[subject]),
        ],
    )
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        for data_dir in (delivered, copy):
            result_df = custom_sql_report(spark, data_dir, report=report, requester=1)
            assert [row_id for (row_id,) in collect_tuples(result_df)] == expected
        filter_pattern = (
            rf"PartitionFilters: \[[^]]*{month}#\d+ >= 2026-03-01[^]]*<= 2026-04-01"
        )
        assert re.search(filter_pattern, get_physical_plan(result_df))


def test_unset_date_bound_leaves_period_open_ended(spark, copy):
    bounds = [
        Parameter(bound, date, **{bound: ["inspection"]})
        for bound in ("opens", "closes")
    ]
    report = SqlReport("SELECT count(*) FROM inspection", bounds)
    for values, expected_count in [({}, 44), ({"closes": "2026-01-10"}, 2)]:
        count_df = custom_sql_report(
            spark, copy, report=report, values=values, requester=1
        )
        assert collect_tuples(count_df) == [(expected_count,)]


@pytest.mark.parametrize(("kind", "subject"), [(str, "inspection"), (date, "plant")])
def test_period_bound_requires_date_type_and_event_table(kind, subject):
    with pytest.raises(ParameterError):
        Parameter("since", kind, opens=[subject])
