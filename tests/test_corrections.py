"""Tests that corrections and audits publish atomically and never modify their input files."""

from pathlib import Path
from unittest import mock

import pytest

from heatgrade import Edition, ParameterError, Tables
from heatgrade.plans.quality.readings import reading_quarantine, resubmitted_steps
from heatgrade.plans.reports.register import finding_register
from heatgrade.plans.upkeep.corrections import deletion_cascade, duplicate_defect_merge
from heatgrade.plans.upkeep.ingest import source_ingest
from heatgrade.sources.filesystem import Location
from tests.support.compare import collect_tuples

# The same defect recorded under two IDs. Merging them turns the two readings into duplicates.
DUPLICATE_DEFECT_TABLES = {
    "equipment_defect": [{"id": "d1"}, {"id": "d2"}],
    "inspection_step": [
        {"id": "s1", "defect_id": "d1"},
        {"id": "s2", "defect_id": "d2"},
    ],
}


def read_file_contents(directory):
    return {
        file: file.read_bytes() for file in Path(directory).rglob("*") if file.is_file()
    }


@pytest.mark.parametrize(
    "correct", [deletion_cascade, duplicate_defect_merge, resubmitted_steps]
)
def test_rejects_in_place_correction_of_raw_source(spark, source, correct):
    data_dir = source(**DUPLICATE_DEFECT_TABLES)
    original_files = read_file_contents(data_dir)
    with pytest.raises(Exception) as exc_info:
        correct(spark, data_dir, output_dir=f"{data_dir}/")
    assert read_file_contents(data_dir) == original_files
    assert exc_info.errisinstance(ParameterError)


def test_failed_rerun_leaves_each_step_in_exactly_one_table(spark, source, out):
    def read_published_ids():
        return [
            collect_tuples(Edition(spark, out).read(name), "id")
            for name in ("clean", "quarantine")
        ]

    reading_quarantine(spark, source(inspection_step=[{"id": "s1"}]), output_dir=out)
    assert read_published_ids() == [[("s1",)], []]
    first_run_files = read_file_contents(out)

    invalid_data_dir = source(inspection_step=[{"id": "s1", "t_observed": 900}])
    with mock.patch.object(Location, "rename_to", side_effect=OSError), pytest.raises(
        OSError
    ):
        reading_quarantine(spark, invalid_data_dir, output_dir=out)
    assert read_published_ids() == [[("s1",)], []]

    reading_quarantine(spark, invalid_data_dir, output_dir=out)
    assert read_published_ids() == [[], [("s1",)]]
    assert first_run_files.items() < read_file_contents(out).items()


def test_corrections_to_ingested_data_accumulate_until_next_ingest(spark, source, out):
    def collect_findings():
        return collect_tuples(finding_register(spark, out), "step_id", "defect_id")

    data_dir = source(**DUPLICATE_DEFECT_TABLES)
    source_ingest(spark, data_dir, output_dir=out)
    initial_snapshot = Tables(spark, out)

    duplicate_defect_merge(spark, out, output_dir=out)
    assert collect_findings() == [("s1", "d1"), ("s2", "d1")]
    resubmitted_steps(spark, out, output_dir=out)
    assert collect_findings() == [("s1", "d1")] and Tables(spark, out).is_bucketed
    assert collect_tuples(
        Tables(spark, out).of_plants(["p1"])["inspection_step"], "id"
    ) == [("s1",)]
    assert collect_tuples(Edition(spark, out).read("retired_defects")) == [("d2", "d1")]
    assert collect_tuples(initial_snapshot["inspection_step"], "defect_id") == [
        ("d1",),
        ("d2",),
    ]

    source_ingest(spark, data_dir, output_dir=out)
    assert collect_findings() == [("s1", "d1"), ("s2", "d2")]
