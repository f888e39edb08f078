"""Tests for reissuing monthly protocols after late-arriving findings."""

from datetime import date
from pathlib import Path
from unittest import mock

import pytest

from heatgrade import Edition
from heatgrade.campaign import protocol_revisions
from heatgrade.sources.filesystem import Location
from tests.support.compare import collect_tuples

FEBRUARY = date(2026, 2, 1)
MARCH = date(2026, 3, 1)

# No data is synced before the first cutoff, and one step is synced long before its inspection.
INSPECTIONS = [
    {"id": "feb", "started_at": "2026-02-28", "synced_at": "2026-03-01"},
    {},
    {"id": "slow", "synced_at": "2026-05-01"},
]
STEPS = [
    {"id": "only", "inspection_id": "feb", "synced_at": "2026-02-28"},
    {"id": "emergency", "t_observed": 65},
    {"id": "mild", "t_observed": 21, "synced_at": "2026-04-02"},
    {"id": "waits", "inspection_id": "slow"},
]
ISSUED_ROWS = [
    ("p1", FEBRUARY, 1, 2, "only", 1, None, "CRITICAL"),
    ("p1", MARCH, 1, 2, "emergency", 1, None, "EMERGENCY"),
    ("p1", MARCH, 2, 4, "emergency", 2, 1, "EMERGENCY"),
    ("p1", MARCH, 2, 4, "waits", 1, None, "CRITICAL"),
]


def test_reissues_only_changed_protocols_and_commits_atomically(spark, source, out):
    def run_revisions(**options):
        return collect_tuples(
            protocol_revisions(spark, data, output_dir=out, **options)
        )

    def read_current_protocols():
        columns = (
            "month",
            "revision",
            "findings",
            "new_findings",
            "renumbered_findings",
        )
        return collect_tuples(Edition(spark, out).read("protocols"), *columns)

    data = source(inspection=INSPECTIONS, inspection_step=STEPS)
    assert run_revisions(through_run=1) == []
    assert run_revisions(through_run=3) == ISSUED_ROWS[:2]
    with mock.patch.object(Location, "rename_to", side_effect=OSError), pytest.raises(
        OSError
    ):
        run_revisions()
    assert read_current_protocols() == [(FEBRUARY, 1, 1, 1, 0), (MARCH, 1, 1, 1, 0)]

    assert run_revisions() == ISSUED_ROWS
    assert read_current_protocols() == [(FEBRUARY, 1, 1, 1, 0), (MARCH, 2, 2, 1, 1)]
    assert len(list(Path(out).glob(f"*/findings/month={FEBRUARY}"))) == 1
    stored_df = Edition(spark, out).read("findings").filter("step_id = 'waits'")
    assert collect_tuples(
        stored_df, "full_equipment_name", "unit_name", "t_observed"
    ) == [("Hall > Bay > Pump", "A", 100)]

    files_before = set(Path(out).rglob("*"))
    assert run_revisions() == ISSUED_ROWS
    assert set(Path(out).rglob("*")) == files_before

    backdated_step = {"id": "backdated", "synced_at": "2026-01-01"}
    data = source(inspection=INSPECTIONS, inspection_step=[*STEPS, backdated_step])
    assert [row[2:7] for row in run_revisions()[4:]] == [
        (3, 4, "backdated", 1, None),
        (3, 4, "emergency", 3, 2),
        (3, 4, "waits", 2, 1),
    ]
