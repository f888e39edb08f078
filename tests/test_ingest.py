"""Tests for ingesting the source tables from files and from the normalised database."""

import random
import uuid
from collections import Counter
from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from heatgrade import ParameterError, Period, Tables
from heatgrade.campaign import (
    equipment_history,
    graded_protocol,
    history_protocol,
    service_act,
)
from heatgrade.plans.reports.act import act_late_corrections
from heatgrade.plans.upkeep.ingest import database_ingest, source_ingest
from heatgrade.plans.upkeep.monthly_run import monthly_protocol_run
from heatgrade.sources.buckets import Bucketing
from heatgrade.sources.relational import build_uuid_range_predicates
from heatgrade.sources.schemas import SCHEMAS
from heatgrade.sources.sinks import path_key
from heatgrade.sources.tables import table_path
from heatgrade.sources.validation import SourceError, validate_primary_keys
from heatgrade.streaming.runner import read_inbox_batch
from tests.support.compare import (
    assert_same_rows,
    collect_by_key,
    query,
    collect_tuples,
)
from tests.support.stages import recorded_stages
from tests.support.tables import create_df


@pytest.fixture(scope="module")
def ingested(spark, awkward_dir, tmp_path_factory):
    """Ingest the edge-case tables twice into the same directory and return its path."""
    output_dir = str(tmp_path_factory.mktemp("ingested"))
    for _ in range(2):
        source_ingest(spark, awkward_dir, output_dir=output_dir)
    return output_dir


def test_ingest_is_idempotent(spark, awkward_dir, ingested):
    for name in SCHEMAS:
        assert_same_rows(
            Tables(spark, ingested)[name], Tables(spark, awkward_dir)[name]
        )


def test_period_filter_prunes_month_partitions(spark, ingested):
    tables = Tables(spark, ingested)
    period = Period(date(2026, 3, 5), date(2026, 3, 9))
    for df, partition_dir in [
        (tables.around("inspection", period), "/event_month=2026-03-01/"),
        (tables.steps_inspected_around(period), "/inspection_month=2026-03-01/"),
    ]:
        files = collect_tuples(df.select(F.input_file_name()).distinct())
        assert files and all(partition_dir in file for (file,) in files)


def with_many_steps(source):
    """Create source data with 120,000 steps across 50 inspections for one plant and month."""
    data_dir = source(inspection=[{"id": f"i{n}"} for n in range(50)])
    indices = range(120_000)
    file = table_path(data_dir, "inspection_step")
    steps = pq.read_table(file).take([0] * len(indices))
    steps = steps.set_column(0, "id", [[f"s{n}" for n in indices]])
    pq.write_table(
        steps.set_column(1, "inspection_id", [[f"i{n % 50}" for n in indices]]), file
    )
    return data_dir


def get_file_row_counts(data_dir, table):
    files = Path(data_dir).rglob(f"{table}.parquet/**/*.parquet")
    return [pq.read_metadata(file).num_rows for file in files]


def test_ingest_avoids_small_files(spark, source, out):
    source_ingest(spark, with_many_steps(source), output_dir=out)
    assert get_file_row_counts(out, "inspection_step") == [120_000]
    assert get_file_row_counts(out, "inspection") == [50]


def test_partitioning_images_does_not_reshuffle_steps(spark, source, out):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    ids = [str(uuid.uuid4()) for _ in range(1_000)]
    fields = {"defect_id": None, "image_ids": ["m1"]}
    steps = [
        {"id": f"s{n}", "inspection_id": ids[n % 1_000], **fields}
        for n in range(20_000)
    ]
    data_dir = source(inspection=[{"id": id_} for id_ in ids], inspection_step=steps)
    with recorded_stages(session) as stages:
        source_ingest(session, data_dir, output_dir=out)
    # Steps are shuffled three times: primary key check, join to inspections, and partitioned write.
    assert 3 * len(steps) <= sum(map(sum, stages)) < 4 * len(steps)


def test_images_are_partitioned_by_inspection_plant(spread_spark, source, out):
    steps = {
        "plain": {"defect_id": None},
        "tied": {"inspection_id": "i2", "defect_id": "southern"},
        "stray": {"inspection_id": "i3", "defect_id": "unowned"},
        "homeless": {"inspection_id": "i4", "defect_id": "southern"},
        "orphan": {"inspection_id": None},
        "southern": {"inspection_id": "i5", "defect_id": "southern"},
    }
    data_dir = source(
        plant=[{}, {"id": "p2", "facilities": None}],
        equipment=[{}, {"id": "e2", "plant_id": "p2"}],
        equipment_defect=[
            {"id": "southern", "equipment_id": "e2"},
            {"id": "unowned", "equipment_id": None},
        ],
        inspection=[
            *({"id": f"i{n}"} for n in (1, 2, 3)),
            {"id": "i4", "equipment_id": None},
            {"id": "i5", "equipment_id": "e2"},
        ],
        inspection_step=[
            *(
                {"id": n, "image_ids": [n, n, None, "all"], **step}
                for n, step in steps.items()
            ),
            {"id": "bare", "image_ids": None},
        ],
        inspection_image=[{"id": name} for name in (*steps, "all", "unused")],
    )
    source_ingest(spread_spark, data_dir, output_dir=out)
    assert collect_by_key(
        Tables(spread_spark, out).as_filed("inspection_image"), "id", "filed_plant"
    ) == {
        **dict.fromkeys(["plain", "tied", "stray"], path_key("p1")),
        **dict.fromkeys(["homeless", "orphan", "unused"], "none"),
        "southern": path_key("p2"),
        "all": "several",
    }


def test_primary_key_validation_tolerates_hash_collisions(spark):
    with mock.patch.object(F, "xxhash64", return_value=F.lit(0)):
        validate_primary_keys({"plant": spark.range(3)})


def test_resumed_run_skips_completed_month_partitions(spark, source, out, tmp_path):
    data_dir = source(
        inspection=[{}, {"id": "i2", "started_at": "2026-04-02"}],
        inspection_step=[{}, {"id": "s2", "inspection_id": "i2"}],
    )
    ingested_dir = tmp_path / "copy"
    source_ingest(spark, data_dir, output_dir=str(ingested_dir))
    monthly_protocol_run(
        spark,
        str(ingested_dir),
        months_per_instalment=1,
        max_instalments=1,
        output_dir=out,
    )
    month_cols = {"inspection": "event_month", "inspection_step": "inspection_month"}
    for table, month_col in month_cols.items():
        (file,) = ingested_dir.rglob(
            f"{table}.parquet/**/{month_col}=2026-03-01/**/*.parquet"
        )
        file.write_text("spoiled on purpose, so that reading it would fail")
    assert monthly_protocol_run(spark, str(ingested_dir), output_dir=out).count() == 2


def test_ingest_is_atomic_and_readers_keep_their_snapshot(spark, source, out):
    def collect_inspection_ids(tables):
        steps_df = tables["inspection_step"]
        return collect_tuples(tables["inspection"], "id"), collect_tuples(
            steps_df, "inspection_id"
        )

    source_ingest(spark, source(), output_dir=out)
    snapshot = Tables(spark, out)
    files = set(Path(out).rglob("*"))
    updated_dir = source(
        inspection=[{"id": "i2"}], inspection_step=[{"inspection_id": "i2"}]
    )
    with mock.patch.object(Bucketing, "write", side_effect=OSError), pytest.raises(
        OSError
    ):
        source_ingest(spark, updated_dir, output_dir=out)
    assert set(Path(out).rglob("*")) == files

    source_ingest(spark, updated_dir, output_dir=out)
    assert collect_inspection_ids(snapshot) == ([("i1",)], [("i1",)])
    assert collect_inspection_ids(Tables(spark, out)) == ([("i2",)], [("i2",)])
    assert Tables(spark, out).is_bucketed
    assert collect_tuples(read_inbox_batch(spark, out, "inspection"), "id") == [("i2",)]


def test_export_ingest_is_complete_and_repeatable_with_no_late_corrections(
    spark, sample_dir, tmp_path
):
    def read_export(bundle, relation):
        rows = pq.read_table(table_path(sample_dir, f"dump_{bundle}"))[f"db_{relation}"]
        return rows.drop_null().to_pylist()

    first_dir = str(tmp_path / "first")
    second_dir = str(tmp_path / "second")
    counts = collect_by_key(
        database_ingest(spark, sample_dir, output_dir=first_dir),
        "table_name",
        "row_count",
    )
    assert counts["inspection"] == len(read_export("visits", "inspection"))
    assert counts["equipment"] == len(read_export("assets", "equipment_detailed_view"))
    assert counts["sticker_installation"] == len(
        read_export("assets", "sticker_installation")
    )

    link_counts = Counter(
        link["inspection_step_id"]
        for link in read_export("visits", "inspection_image_link")
    )
    sticker_names = {
        row["id"]: row["name"] for row in read_export("catalog", "sticker_type")
    }
    steps_df = Tables(spark, first_dir)["inspection_step"]
    loaded = collect_by_key(steps_df, "id", "sticker_name", "image_ids")
    assert {
        step_id: (name, len(images or [])) for step_id, (name, images) in loaded.items()
    } == {
        str(step["id"]): (
            sticker_names.get(step["sticker_type_id"]),
            link_counts[step["id"]],
        )
        for step in read_export("visits", "inspection_step")
    }

    assert not service_act(spark, first_dir).isEmpty()
    assert act_late_corrections(spark, first_dir).isEmpty()
    database_ingest(spark, sample_dir, output_dir=second_dir)
    assert_same_rows(Tables(spark, second_dir)["inspection_step"], steps_df)


@pytest.mark.parametrize(
    ("spoil", "message"),
    [
        (lambda t: t.drop_columns("status"), "inspection.status is missing"),
        (
            lambda t: t.set_column(2, "inspector_id", [["1"]]),
            "inspection.inspector_id is string",
        ),
        (lambda t: pa.concat_tables([t, t]), "inspection.id in 2 rows"),
        (
            lambda t: t.set_column(0, "id", pa.nulls(1, pa.string())),
            "inspection.id in 1 rows",
        ),
    ],
)
def test_invalid_source_raises_and_writes_nothing(spark, source, out, spoil, message):
    data_dir = source()
    file = table_path(data_dir, "inspection")
    pq.write_table(spoil(pq.read_table(file)), file)
    with pytest.raises(SourceError, match=message):
        source_ingest(spark, data_dir, output_dir=out)
    assert not Path(out).exists()


def test_rejects_duplicate_nested_ids(spark, source, out):
    with pytest.raises(SourceError, match="plant.facilities.id"):
        source_ingest(spark, source(plant=[{}, {"id": "p2"}]), output_dir=out)


def test_rejects_source_dir_as_output_dir(spark, source):
    data_dir = source()
    with pytest.raises(ParameterError, match="output_dir"):
        source_ingest(spark, data_dir, output_dir=f"file:{data_dir}/")


@pytest.mark.parametrize("url", [None, "jdbc:made-up"])
def test_database_ingest_denormalises_relations(spark, source, out, monkeypatch, url):
    data_dir = source()
    tables = {name: pq.read_table(table_path(data_dir, name)) for name in SCHEMAS}
    relations = {
        "plant": tables["plant"].drop_columns("facilities"),
        "facility": {"id": ["f2", "f1"], "plant_id": ["p1"] * 2, "name": ["B", "A"]},
        "inspector": tables["inspector"].drop_columns("plant_ids"),
        "inspector_plant_access": {"inspector_id": [1, None], "plant_id": ["p1", "p2"]},
        "equipment_detailed_view": tables["equipment"].drop(
            ["facility_id", "control_points"]
        ),
        "equipment": {"id": ["e1"], "facility_id": ["f2"]},
        "equipment_control_point": {
            "id": ["c1"],
            "equipment_id": ["e1"],
            "point_count": [3],
        },
        "sticker_type": {"id": [7], "name": ["Dots"]},
        "inspection_step": tables["inspection_step"]
        .drop_columns(["image_ids", "sticker_name", "synced_at"])
        .append_column("sticker_type_id", [[7]]),
        "image": tables["inspection_image"],
        "inspection_image_link": {
            "inspection_step_id": ["s1"] * 2,
            "image_id": ["m1"] * 2,
        },
    }
    for name, rows in relations.items():
        if isinstance(rows, dict):
            rows = pa.table(rows)
            rows = rows.append_column("is_deleted", [[False] * len(rows)])
        pq.write_table(rows, table_path(data_dir, name))

    # No database is available in tests, so stub JDBC reads with the Parquet dump.
    def read_dump(reader, url, table, **options):
        return reader.parquet(table_path(data_dir, table))

    monkeypatch.setattr(DataFrameReader, "jdbc", read_dump)
    counts = collect_by_key(
        database_ingest(spark, url or data_dir, output_dir=out),
        "table_name",
        "row_count",
    )
    assert counts == dict.fromkeys(SCHEMAS, 1) | {"plant_reference": 0 if url else 1}
    stored = Tables(spark, out)
    assert collect_tuples(stored["plant"].select("facilities.name")) == [(["A", "B"],)]
    assert collect_tuples(stored["inspector"], "plant_ids") == [(["p1"],)]
    equipment_df = stored["equipment"].select("facility_id", "control_points.id")
    assert collect_tuples(equipment_df) == [("f2", ["c1"])]
    steps_df = stored["inspection_step"].filter("synced_at IS NOT NULL")
    assert collect_tuples(steps_df, "sticker_name", "image_ids") == [
        ("Dots", ["m1", "m1"])
    ]


@pytest.mark.parametrize("parts", [1, 2, 7])
def test_each_row_matches_exactly_one_uuid_range_predicate(spark, parts):
    rng = random.Random(1)
    uuid_ints = [
        0,
        2**127 - 1,
        2**127,
        2**128 - 1,
        *(rng.getrandbits(128) for _ in range(100)),
    ]
    ids_df = create_df(
        spark, "id string", [(None,), *((str(uuid.UUID(int=n)),) for n in uuid_ints)]
    )
    match_count_expr = " + ".join(
        f"if({predicate}, 1, 0)"
        for predicate in build_uuid_range_predicates("id", parts)
    )
    assert collect_tuples(ids_df.selectExpr(match_count_expr).distinct()) == [(1,)]
