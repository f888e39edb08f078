"""Tests for the streaming jobs, using hand-written input files and restarts between uploads."""

import itertools
import os
from datetime import date, datetime
from pathlib import Path

import pytest

from heatgrade.streaming import alerts, inspection_rounds, totals
from heatgrade.streaming.defect_state import stream_defect_state
from heatgrade.streaming.inspection_rounds import stream_inspection_rounds
from heatgrade.streaming.matching import stream_step_inspection_match
from tests.support.compare import collect_tuples
from tests.support.tables import write_rows

DAY = date(2026, 3, 17)


class StreamHarness:
    """Manage the input and output directories of a streaming job under test."""

    def __init__(self, spark, data_dir: str, folder: Path):
        self.spark, self.data_dir = spark, data_dir
        self.inbox = folder / "inbox"
        self.output = folder / "stream"
        self._numbers = itertools.count(1)

    def deliver(self, **tables: list[dict]) -> None:
        for table, rows in tables.items():
            sequence_number = next(self._numbers)
            file = self.inbox / f"{table}.parquet" / f"upload-{sequence_number}.parquet"
            write_rows(file, table, rows)
            os.utime(file, (sequence_number, sequence_number))

    def run(self, job, *columns: str, files_per_batch: int | None = 1) -> list[tuple]:
        dir_kwargs = {"inbox_dir": str(self.inbox), "output_dir": str(self.output)}
        result_df = job(
            self.spark, self.data_dir, files_per_batch=files_per_batch, **dir_kwargs
        )
        return collect_tuples(result_df, *columns)

    def lose_last_commit(self) -> None:
        """Simulate a crash after a batch is written but before its checkpoint is committed."""
        for commits_dir in self.output.glob("progress/*/commits"):
            last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
            for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
                (commits_dir / name).unlink()


@pytest.fixture
def feed(spread_spark, source, tmp_path):
    control_point = {"id": "c1", "point_count": 1, "is_deleted": False}
    return StreamHarness(
        spread_spark, source(equipment=[{"control_points": [control_point]}]), tmp_path
    )


def at(hour: int, minute: int = 0, microsecond: int = 0) -> datetime:
    return datetime(2026, 3, 17, hour, minute, 0, microsecond)


def test_streams_single_file_table(spark, source, out):
    alerts_df = alerts.stream_severe_alerts(spark, source(), output_dir=out)
    assert collect_tuples(alerts_df, "step_id") == [("s1",)]


def test_emits_one_alert_per_severe_finding(feed):
    feed.deliver(inspection_step=[{}, {"id": "mild", "t_observed": 21}])
    assert feed.run(alerts.stream_severe_alerts, "step_id") == [("s1",)]
    feed.lose_last_commit()
    feed.deliver(
        inspection_step=[{"id": "re-sent"}, {"id": "undated", "started_at": None}]
    )
    assert feed.run(alerts.stream_severe_alerts, "step_id") == [
        ("re-sent",),
        ("s1",),
        ("undated",),
    ]


def test_emits_duplicate_alert_on_second_open_defect(feed):
    job = alerts.stream_duplicate_alerts
    columns = ("open_defects", "first_defect_id", "last_detected_at")
    feed.deliver(
        equipment_defect=[{"detected_at": None}, {"id": "x", "status": "RESOLVED"}]
    )
    assert feed.run(job, *columns) == []
    feed.deliver(equipment_defect=[{"id": "d2"}])
    assert feed.run(job, *columns) == [(2, "d2", at(12))]
    feed.lose_last_commit()
    feed.deliver(equipment_defect=[{"id": "d3", "detected_at": at(1)}])
    assert feed.run(job, *columns) == [(3, "d3", at(12))]


def test_late_inspections_are_counted_and_stored_separately(feed):
    feed.deliver(
        inspection=[{}, {"id": "late", "synced_at": "2026-03-20 12:00:00.000001"}]
    )
    assert feed.run(totals.stream_daily_inspections) == [("p1", DAY, 1, 1, 1)]
    feed.lose_last_commit()
    feed.deliver(
        inspection=[{"id": "in time", "status": None, "synced_at": "2026-03-20 12:00"}]
    )
    assert feed.run(totals.stream_daily_inspections) == [("p1", DAY, 2, 1, 1)]
    assert collect_tuples(
        feed.spark.read.parquet(f"{feed.output}/late_inspections"), "id"
    ) == [("late",)]


def test_reading_counts_in_seven_sliding_windows_regardless_of_lateness(feed):
    job = totals.stream_weekly_defect_rate
    columns = ("window_start", "defect_rate")
    feed.deliver(inspection_step=[{}])
    assert feed.run(job, *columns) == [
        (date(2026, 3, day), 1.0) for day in range(11, 18)
    ]
    feed.deliver(
        inspection_step=[{"id": "s2", "defect_id": None, "started_at": "2026-03-11"}]
    )
    expected_rates = enumerate([0.0] * 6 + [0.5] + [1.0] * 6, start=5)
    assert feed.run(job, *columns) == [
        (date(2026, 3, day), rate) for day, rate in expected_rates
    ]


def test_sticker_totals_deduplicate_resent_records(feed):
    records = [{"count": 5}, {"count": None}, {"count": -2}, {"kind": None}]
    feed.deliver(sticker_installation=records * 2)
    assert feed.run(totals.stream_sticker_totals) == [(1, DAY, 4, 3)]
    feed.lose_last_commit()
    resent_records = [record | {"synced_at": "2027-01-01"} for record in records]
    feed.deliver(sticker_installation=[*resent_records, {"count": 10}])
    assert feed.run(totals.stream_sticker_totals) == [(1, DAY, 5, 13)]


def test_joins_steps_and_inspections_synced_within_one_day(feed):
    def make_step(step_id, inspection_id, synced_at):
        return {"id": step_id, "inspection_id": inspection_id, "synced_at": synced_at}

    job = stream_step_inspection_match
    feed.deliver(
        inspection=[{}], inspection_step=[make_step("early", "i2", at(12)), {}]
    )
    assert feed.run(job, "step_id") == [("s1",)]
    feed.deliver(
        inspection=[{"id": "i2", "synced_at": "2026-03-18 12:00"}],
        inspection_step=[
            make_step("last moment", "i1", "2026-03-18 12:00"),
            make_step("too late", "i1", "2026-03-18 12:00:00.000001"),
        ],
    )
    expected = [("early",), ("last moment",), ("s1",)]
    assert feed.run(job, "step_id") == expected
    feed.lose_last_commit()
    feed.deliver(
        inspection=[{"id": "i3", "synced_at": "2026-04-01"}],
        inspection_step=[make_step("lonely", "i4", "2026-04-01")],
    )
    assert feed.run(job, "step_id") == expected
    buffered_df = feed.spark.read.parquet(f"{feed.output}/waiting/0")
    assert collect_tuples(buffered_df, "inspection_id") == [("i3",), ("i4",)]


@pytest.mark.parametrize("files_per_batch", [1, 2, None])
def test_out_of_order_files_do_not_drop_or_duplicate_matches(feed, files_per_batch):
    for step_month, inspection_month in zip([4, 1, 2, 3], [3, 2, 4, 1]):
        step = {"id": f"s{step_month}", "inspection_id": f"i{step_month}"}
        feed.deliver(
            inspection_step=[step | {"synced_at": datetime(2026, step_month, 2)}],
            inspection=[
                {
                    "id": f"i{inspection_month}",
                    "synced_at": datetime(2026, inspection_month, 1),
                }
            ],
        )
    matched = feed.run(
        stream_step_inspection_match, "step_id", files_per_batch=files_per_batch
    )
    assert matched == [("s1",), ("s2",), ("s3",), ("s4",)]


def test_totals_preaggregate_hot_key_to_one_row_before_join(feed, monkeypatch):
    join_input_counts = []

    def spy_on_join(join_fn):
        return lambda left_df, right: join_input_counts.append(
            left_df.count()
        ) or join_fn(left_df, right)

    monkeypatch.setattr(totals, "with_plant", spy_on_join(totals.with_plant))
    monkeypatch.setattr(totals, "at_live_points", spy_on_join(totals.at_live_points))
    feed.deliver(
        inspection=[{"id": str(n)} for n in range(500)],
        sticker_installation=[{"installed_at": at(9, 0, n)} for n in range(500)],
    )
    assert feed.run(totals.stream_daily_inspections) == [("p1", DAY, 500, 500, 0)]
    assert feed.run(totals.stream_sticker_totals) == [(1, DAY, 500, 500)]
    assert join_input_counts == [1, 1]


def test_batch_reads_only_rounds_adjacent_to_new_inspections(feed, monkeypatch):
    feed.deliver(
        inspection=[
            {"id": str(hour), "started_at": at(hour)} for hour in (1, 6, 12, 20)
        ]
    )
    feed.run(stream_inspection_rounds)
    window_input_rows = []
    original_with_round_start = inspection_rounds._with_round_start

    def spy_with_round_start(intervals_df):
        window_input_rows.extend(collect_tuples(intervals_df, "first_at"))
        return original_with_round_start(intervals_df)

    monkeypatch.setattr(inspection_rounds, "_with_round_start", spy_with_round_start)
    feed.deliver(inspection=[{"id": "late", "started_at": at(13)}])
    assert len(feed.run(stream_inspection_rounds)) == 4
    assert window_input_rows == [(at(12),), (at(13),)]


def test_late_inspection_merges_two_rounds(feed):
    def make_inspections(*start_times):
        return [
            {"id": str(started_at), "started_at": started_at}
            for started_at in start_times
        ]

    job = stream_inspection_rounds
    columns = ("first_at", "last_at", "inspections")
    feed.deliver(inspection=make_inspections(at(8), at(9), at(10, 0, 1), at(15)))
    assert feed.run(job, *columns) == [
        (at(8), at(9), 2),
        (at(10, 0, 1), at(10, 0, 1), 1),
        (at(15), at(15), 1),
    ]
    feed.deliver(inspection=make_inspections(at(9, 30), at(14, 10)))
    merged_rounds = [(at(8), at(10, 0, 1), 4), (at(14, 10), at(15), 2)]
    assert feed.run(job, *columns) == merged_rounds
    feed.lose_last_commit()
    assert feed.run(job, *columns) == merged_rounds


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_defect_state_is_independent_of_arrival_order(feed, order):
    uploads = [[(8, 95), (10, 50)], [(11, 40), (12, 45)], [(12, 50.001), (9, 30)]]
    for upload_index in order:
        steps = [
            {
                "id": f"{upload_index}-{hour}",
                "started_at": at(hour),
                "t_observed": t_observed,
            }
            for hour, t_observed in uploads[upload_index]
        ]
        feed.deliver(inspection_step=steps)
    (state,) = feed.run(stream_defect_state)
    assert state[:2] + tuple(map(float, state[2:])) == (
        "d1",
        at(12),
        50.001,
        40,
        95,
        True,
    )
    feed.lose_last_commit()
    assert feed.run(stream_defect_state) == [state]
