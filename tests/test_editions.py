"""Tests for publishing results atomically as versioned editions."""

from pathlib import Path
from unittest import mock

import pytest

from heatgrade import Edition
from heatgrade.campaign import graded_protocol
from heatgrade.sources import editions
from heatgrade.sources.editions import drafting
from heatgrade.sources.filesystem import Location
from heatgrade.sources.sinks import with_plant_partition
from tests.support.compare import collect_tuples
from tests.support.tables import create_df


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_df(spark, "name string, value int", list(pairs))


def test_readers_get_snapshot_isolation(spark, rows, out):
    assert (Edition(spark, out).number, Edition(spark, out).results) == (0, [])
    with drafting(spark, out) as draft:
        draft.add("state", rows(("a", 1)))
        draft.add("log", rows(("a", 1)))
    snapshot = Edition(spark, out)
    with drafting(spark, out) as draft:
        draft.replace("state", rows(("a", 2)))
        draft.add("log", rows(("a", 2)), file_format="csv")
        assert collect_tuples(Edition(spark, out).read("state")) == [("a", 1)]

    assert (
        collect_tuples(snapshot.read("log"))
        == collect_tuples(Edition(spark, out, 1).read("state"))
        == [("a", 1)]
    )
    assert collect_tuples(Edition(spark, out).read("state")) == [("a", 2)]
    assert collect_tuples(Edition(spark, out).read("log")) == [("a", 1), ("a", 2)]
    with pytest.raises(KeyError, match="other"):
        snapshot.read("other")


def test_plant_partitions_are_overwritten_and_read_independently(spark, rows, out):
    def publish(plants, *pairs):
        with drafting(spark, out) as draft:
            draft.withdraw("data", plants=plants)
            draft.add("data", with_plant_partition(rows(*pairs), "name"), plants=plants)
        return Edition(spark, out)

    publish(["a", "A", "b/c"], ("a", 1), ("A", 1), ("b/c", 1))
    edition = publish(["a", "b/c"], ("a", 2))
    assert collect_tuples(edition.read("data")) == [("A", 1), ("a", 2)]
    assert collect_tuples(edition.read("data", ["A"])) == [("A", 1)]
    assert collect_tuples(edition.read("data", ["b/c", "unknown"])) == []

    assert publish(["A"]).superseded() == []
    assert [Path(name).name[:14] for name in publish(["A"]).superseded()] == [
        "edition-000001"
    ]


def test_conflicting_commit_fails_and_noop_draft_creates_no_edition(spark, rows, out):
    with pytest.raises(OSError), drafting(spark, out) as stale_draft:
        stale_draft.add("data", rows(("slow", 1)))
        with drafting(spark, out) as concurrent_draft:
            concurrent_draft.add("data", rows(("quick", 1)))
    with drafting(spark, out) as noop_draft:
        noop_draft.withdraw("never there")
    assert Edition(spark, out).number == 1
    assert collect_tuples(Edition(spark, out).read("data")) == [("quick", 1)]


def test_partial_write_failure_leaves_previous_edition_intact(spark, source, out):
    def read_published_results():
        edition = Edition(spark, out)
        return {name: collect_tuples(edition.read(name)) for name in edition.results}

    def fail_on_summary(df, folder, name, **options):
        if name == "inspection_summary":
            raise OSError("made-up failure of the storage")
        return original_store(df, folder, name, **options)

    graded_protocol(spark, source(), output_dir=out)
    old_results = read_published_results()
    files_before = set(Path(out).rglob("*"))
    original_store = editions.store
    updated_data_dir = source(
        inspection=[{"started_at": "2026-03-20"}], inspection_step=[{"id": "s2"}]
    )
    with mock.patch.object(editions, "store", fail_on_summary), pytest.raises(OSError):
        graded_protocol(spark, updated_data_dir, output_dir=out)
    assert set(Path(out).rglob("*")) == files_before
    with mock.patch.object(Location, "rename_to", side_effect=OSError), pytest.raises(
        OSError
    ):
        graded_protocol(spark, updated_data_dir, output_dir=out)
    assert read_published_results() == old_results

    graded_protocol(spark, updated_data_dir, output_dir=out)
    new_results = read_published_results()
    changed_names = {
        name for name in new_results if new_results[name] != old_results[name]
    }
    assert changed_names == {"data", "inspection_dates", "request"}
