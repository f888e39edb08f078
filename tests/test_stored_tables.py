"""Tests for the output and failure recovery of the correction and publishing jobs."""

from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import pytest

from heatgrade import Edition, ParameterError, Tables
from heatgrade.campaign import latest_finding_upsert
from heatgrade.operators.defects import find_duplicated_units
from heatgrade.plans.quality.readings import reading_quarantine, resubmitted_steps
from heatgrade.plans.reports.export import EXPORT, report_export
from heatgrade.plans.reports.register import finding_register
from heatgrade.plans.upkeep import corrections
from heatgrade.plans.upkeep.defect_tables import defect_grade_periods
from heatgrade.plans.upkeep.handover import get_extract_folder, plant_data_handover
from heatgrade.plans.upkeep.monthly_run import monthly_protocol_run
from heatgrade.sources.filesystem import Location
from heatgrade.sources.schemas import SCHEMAS
from heatgrade.sources.tables import resolve_table_paths
from heatgrade.sources.validation import conform_to_schema
from tests.support.compare import assert_same_rows, collect_by_key, collect_tuples


@contextmanager
def crash_before_commit():
    """Fail a job after it writes its data files but before it writes the commit marker."""
    with mock.patch.object(Location, "touch", side_effect=OSError), pytest.raises(
        OSError
    ):
        yield


def test_monthly_run_resumes_without_duplicating_or_losing_findings(spark, source, out):
    start_times = {
        "jan": "2026-01-31 23:59",
        "feb": "2026-02-01 00:00",
        "mar": "2026-03-05",
        "no": None,
    }
    data = source(
        inspection=[
            {"id": name, "started_at": time} for name, time in start_times.items()
        ],
        inspection_step=[{"id": name, "inspection_id": name} for name in start_times],
    )
    first_run_df = monthly_protocol_run(
        spark, data, months_per_instalment=1, max_instalments=1, output_dir=out
    )
    assert collect_tuples(first_run_df, "month") == [(date(2026, 1, 1),)]
    january_files = set(Path(out, "findings").rglob("*.parquet"))

    with crash_before_commit():
        monthly_protocol_run(spark, data, output_dir=out)
    assert (
        monthly_protocol_run(spark, data, max_instalments=0, output_dir=out).count()
        == 1
    )

    manifest_df = monthly_protocol_run(spark, data, output_dir=out)
    assert collect_tuples(manifest_df) == [
        ("p1", date(2026, month, 1), 1, 0, 0, 40.0) for month in (1, 2, 3)
    ]
    published_df = spark.read.parquet(f"{out}/findings")
    assert collect_tuples(published_df, "step_id") == [("feb",), ("jan",), ("mar",)]
    assert january_files < set(Path(out, "findings").rglob("*.parquet"))


def test_latest_finding_upsert_handles_late_and_out_of_order_uploads(
    spark, source, out
):
    february = "2026-02-10"
    march = "2026-03-01"
    april = "2026-04-10"
    data = source(
        inspection=[{"synced_at": february}, {"id": "slow", "synced_at": march}],
        inspection_step=[
            {"id": "first", "started_at": "2026-02-02", "synced_at": february},
            {
                "id": "waits",
                "inspection_id": "slow",
                "started_at": "2026-02-03",
                "synced_at": february,
            },
            {"id": "late and older", "started_at": "2026-02-01", "synced_at": april},
        ],
    )

    def run_upsert(**options):
        latest_df = latest_finding_upsert(spark, data, output_dir=out, **options)
        return collect_tuples(latest_df, "step_id", "batch_no", "findings")

    assert run_upsert(through_batch=1) == [("first", 1, 1)]
    with crash_before_commit():
        run_upsert()
    assert run_upsert() == [("waits", 2, 3)]
    assert run_upsert() == [("waits", 2, 3)]


def test_latest_finding_upsert_ingests_new_uploads_without_double_counting(
    spark, source, out
):
    steps = [
        {"id": name, "started_at": day, "synced_at": day}
        for name, day in [
            ("april", "2026-04-05"),
            ("may", "2026-05-05"),
            ("june", "2026-06-05"),
        ]
    ]

    def run_upsert(num_steps, *cutoffs):
        data = source(inspection_step=steps[:num_steps])
        latest_df = latest_finding_upsert(spark, data, cutoffs=cutoffs, output_dir=out)
        return collect_tuples(latest_df, "step_id", "batch_no", "findings")

    assert run_upsert(1) == [("april", 1, 1)]
    assert run_upsert(2) == [("may", 1, 2)]
    with pytest.raises(ParameterError, match="cutoffs"):
        run_upsert(2, date(2026, 5, 1))
    assert run_upsert(2, date(2026, 6, 1)) == [("may", 1, 2)]
    assert run_upsert(3, date(2026, 6, 1)) == [("june", 2, 3)]


def test_latest_finding_upsert_ingests_rows_with_tied_or_backdated_sync_times(
    spark, source, out
):
    latest_finding_upsert(spark, source(), output_dir=out)
    tied_step = {"id": "tied", "started_at": "2026-03-18"}
    backdated_step = {
        "id": "backdated",
        "started_at": "2026-03-19",
        "inspection_id": "early",
    }
    data = source(
        inspection=[{}, {"id": "early", "synced_at": "2026-01-01"}],
        inspection_step=[{}, tied_step, backdated_step | {"synced_at": "2026-01-01"}],
    )
    resumed_df = latest_finding_upsert(spark, data, output_dir=out)
    assert collect_tuples(resumed_df, "step_id", "batch_no", "findings") == [
        ("backdated", 1, 3)
    ]
    assert_same_rows(resumed_df, latest_finding_upsert(spark, data))


def test_plant_extract_reproduces_findings_and_is_replaced_only_by_successful_rerun(
    spark, awkward_dir, source, out
):
    stale_data = source(plant=[{"id": "given up"}])
    plant_data_handover(spark, stale_data, output_dir=out)
    counts_df = plant_data_handover(spark, awkward_dir, output_dir=out)
    step_counts = collect_by_key(
        counts_df.filter("table_name = 'inspection_step'"), "plant_id", "row_count"
    )
    with mock.patch.object(Location, "copy_to", side_effect=OSError), pytest.raises(
        OSError
    ):
        plant_data_handover(spark, stale_data, output_dir=out)
    extract_dirs = {
        plant_id: Path(get_extract_folder(spark, out, plant_id))
        for plant_id in step_counts
    }
    (root_dir,) = {extract_dir.parent for extract_dir in extract_dirs.values()}
    assert set(root_dir.glob("plant=*")) == set(extract_dirs.values())

    findings_df = finding_register(spark, awkward_dir)
    for plant_id in (
        min(step_counts, key=step_counts.get),
        max(step_counts, key=step_counts.get),
    ):
        extract_dir = str(extract_dirs[plant_id])
        for name, schema in SCHEMAS.items():
            conform_to_schema(
                spark.read.parquet(resolve_table_paths(spark, extract_dir)[name]),
                name,
                schema,
            )
        assert_same_rows(
            finding_register(spark, extract_dir),
            findings_df.filter(findings_df.plant_id == plant_id),
        )
        grants = collect_tuples(Tables(spark, extract_dir)["inspector"], "plant_ids")
        assert {
            granted_id for (plant_ids,) in grants for granted_id in plant_ids or []
        } <= {plant_id}


def test_defect_register_merge_is_atomic_and_idempotent(spark, source, out):
    observed_at = datetime(2026, 3, 17, 12)
    resolved_fields = {"status": "RESOLVED", "resolved_at": "2026-03-01"}
    resolved_flags = {"fixed": True, "back": False, "deleted": True, "new": False}
    data = source(
        equipment_defect=[
            {"id": "fixed"},
            {"id": "back", **resolved_fields},
            {"id": "deleted", "is_deleted": True},
        ],
        inspection_step=[
            {"id": n, "defect_id": n, "is_resolved": r}
            for n, r in resolved_flags.items()
        ],
    )
    source_bytes = Path(data, "equipment_defect.parquet").read_bytes()
    with crash_before_commit():
        corrections.defect_register_merge(spark, data, output_dir=out)
    merged_rows = corrections.defect_register_merge(
        spark, data, output_dir=out
    ).toArrow()
    assert collect_by_key(merged_rows, "id", "action", "status", "resolved_at") == {
        "fixed": ("CLOSED", "RESOLVED", observed_at),
        "back": ("REOPENED", "DETECTED", None),
        "deleted": ("UNCHANGED", "DETECTED", None),
        "new": ("INSERTED", "DETECTED", None),
    }
    rerun_rows = corrections.defect_register_merge(
        spark, data, output_dir=out
    ).toArrow()
    assert set(collect_tuples(rerun_rows, "action")) == {("UNCHANGED",)}
    assert_same_rows(
        rerun_rows.drop_columns("action"), merged_rows.drop_columns("action")
    )
    assert Path(data, "equipment_defect.parquet").read_bytes() == source_bytes


def test_duplicate_defect_merge_soft_deletes_duplicates_and_remaps_steps(
    spark, awkward_dir, out
):
    fail_on_steps = mock.patch.object(corrections, "_repointed", side_effect=OSError)
    with fail_on_steps, pytest.raises(OSError):
        corrections.duplicate_defect_merge(spark, awkward_dir, output_dir=out)
    assert Edition(spark, out).results == []
    corrections.duplicate_defect_merge(spark, awkward_dir, output_dir=out)

    source_tables = Tables(spark, awkward_dir)
    defects_df, steps_df = (
        Tables(spark, out)[name] for name in ("equipment_defect", "inspection_step")
    )
    retired_df = Edition(spark, out).read("retired_defects")
    survivor_ids = collect_by_key(retired_df, "defect_id", "survivor_id")
    assert survivor_ids and find_duplicated_units(defects_df).isEmpty()
    assert_same_rows(
        defects_df.drop("is_deleted"),
        source_tables["equipment_defect"].drop("is_deleted"),
    )
    expected_flags = collect_by_key(
        source_tables["equipment_defect"], "id", "is_deleted"
    ) | dict.fromkeys(survivor_ids, True)
    assert collect_by_key(defects_df, "id", "is_deleted") == expected_flags
    assert_same_rows(
        steps_df.drop("defect_id"), source_tables["inspection_step"].drop("defect_id")
    )
    defect_by_step = collect_by_key(source_tables["inspection_step"], "id", "defect_id")
    assert collect_by_key(steps_df, "id", "defect_id") == {
        s: survivor_ids.get(d, d) for s, d in defect_by_step.items()
    }


def test_deletion_cascade_soft_deletes_exactly_the_reported_equipment(
    spark, awkward_dir, out
):
    deleted_df = corrections.deletion_cascade(spark, awkward_dir, output_dir=out)
    causes = collect_by_key(deleted_df, "equipment_id", "cause")
    before_df = Tables(spark, awkward_dir)["equipment"]
    after_df = Tables(spark, out)["equipment"]
    assert_same_rows(after_df.drop("is_deleted"), before_df.drop("is_deleted"))
    expected_flags = collect_by_key(before_df, "id", "is_deleted") | dict.fromkeys(
        causes, True
    )
    assert causes and collect_by_key(after_df, "id", "is_deleted") == expected_flags


def test_grade_periods_are_overwritten_on_rerun(spark, source, out):
    days = [datetime(2026, 3, day) for day in (1, 2, 2, 3, 4)]
    steps = [
        {"id": str(index), "started_at": day, "t_observed": observed}
        for index, (day, observed) in enumerate(zip(days, [21, 21, 100, 100, 21]))
    ]
    defect_grade_periods(spark, source(), output_dir=out)
    defect_grade_periods(spark, source(inspection_step=steps), output_dir=out)
    assert collect_tuples(Edition(spark, out).read("grade_periods")) == [
        ("d1", days[0], days[1], 3, 1, False),
        ("d1", days[1], days[4], 1, 2, False),
        ("d1", days[4], None, 3, 1, True),
    ]


def test_new_export_contains_no_stale_formats(spark, source, out):
    first_export_df = report_export(spark, source(), output_dir=out)
    report_export(
        spark, source(inspection_step=[{"id": "new"}]), formats=["csv"], output_dir=out
    )
    export_dir = Edition(spark, out).folder(EXPORT)
    assert Location(spark, export_dir).children() == ["csv"]
    assert collect_tuples(
        spark.read.csv(f"{export_dir}/csv", header=True), "step_id"
    ) == [("new",)]
    assert collect_tuples(first_export_df, "step_id") == [("s1",)] * 3


def test_every_non_deleted_step_is_either_clean_or_quarantined(spark, awkward_dir, out):
    reading_quarantine(spark, awkward_dir, output_dir=out)
    clean_df, quarantine_df = map(Edition(spark, out).read, ("clean", "quarantine"))
    active_df = Tables(spark, awkward_dir)["inspection_step"].filter("NOT is_deleted")
    assert_same_rows(clean_df.union(quarantine_df.drop("reasons")), active_df)


def test_step_deduplication_removes_only_exact_duplicates(spark, source, out):
    distinct_steps = {
        "null list": {},
        "empty list": {"image_ids": []},
        "null element": {"image_ids": [None]},
        "a, b": {"image_ids": ["a", "b"]},
        "b, a": {"image_ids": ["b", "a"]},
        "a microsecond on": {"started_at": "2026-03-17 12:00:00.000001"},
        "deleted": {"is_deleted": True},
        "deleted too": {"is_deleted": True},
    }
    duplicate_steps = {"a later upload": {"synced_at": "2026-03-18"}, "same upload": {}}
    data = source(
        inspection_step=[
            {"id": n, **row} for n, row in (distinct_steps | duplicate_steps).items()
        ]
    )
    removed_df = resubmitted_steps(spark, data, output_dir=out)
    assert collect_by_key(
        removed_df, "step_id", "kept_step_id", "copies"
    ) == dict.fromkeys(duplicate_steps, ("null list", 3))
    source_df = Tables(spark, data)["inspection_step"]
    expected_df = source_df.filter(source_df.id.isin(*distinct_steps))
    assert_same_rows(Tables(spark, out)["inspection_step"], expected_df)
