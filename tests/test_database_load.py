"""Tests for the output and shuffle cost of ingesting a normalised database export."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from heatgrade.plans.upkeep.ingest import database_ingest
from heatgrade.sources.schemas import PARTITION_PLANT, NO_PLANT, SCHEMAS, SEVERAL_PLANTS
from heatgrade.sources.sinks import path_key
from heatgrade.sources.tables import Tables, table_path
from tests.support.compare import collect_by_key
from tests.support.stages import recorded_stages
from tests.test_ingest import get_file_row_counts, with_many_steps


def test_large_export_does_not_produce_small_files(spark, source, out):
    data_dir = with_many_steps(source)
    not_deleted = {"is_deleted": [False]}
    source_tables = {
        name: pq.read_table(table_path(data_dir, name)) for name in SCHEMAS
    }
    steps = source_tables["inspection_step"].drop_columns(
        ["image_ids", "sticker_name", "synced_at"]
    )
    control_point = {
        "id": ["c1"],
        "equipment_id": ["e1"],
        "point_count": [3],
        **not_deleted,
    }
    export_tables = {
        "plant": source_tables["plant"].drop_columns("facilities"),
        "facility": {"id": ["f1"], "plant_id": ["p1"], "name": ["Hall"], **not_deleted},
        "inspector": source_tables["inspector"].drop_columns("plant_ids"),
        "inspector_plant_access": {"inspector_id": [1], "plant_id": ["p1"]},
        "equipment_detailed_view": source_tables["equipment"].drop(
            ["facility_id", "control_points"]
        ),
        "equipment_control_point": control_point,
        "sticker_type": {"id": [7], "name": ["Dots"]},
        "inspection_step": steps.append_column("sticker_type_id", [[7] * len(steps)]),
        "image": source_tables["inspection_image"],
        "inspection_image_link": {"inspection_step_id": ["s1"], "image_id": ["m1"]},
    }
    for name, table_data in export_tables.items():
        pq.write_table(pa.table(table_data), table_path(data_dir, name))

    database_ingest(spark, data_dir, output_dir=out)
    assert get_file_row_counts(out, "inspection_step") == [120_000]
    assert get_file_row_counts(out, "inspection") == [50]


def convert_to_export(data_dir, without=("synced_at",)):
    """Convert a directory of source tables to the normalised database schema, in place."""
    source_tables = {
        name: pq.read_table(table_path(data_dir, name)) for name in SCHEMAS
    }
    steps = source_tables["inspection_step"].drop_columns(
        ["image_ids", "sticker_name", *without]
    )
    images_by_step = collect_by_key(source_tables["inspection_step"], "id", "image_ids")
    links = [
        (step_id, image_id)
        for step_id, image_ids in images_by_step.items()
        for image_id in image_ids or []
    ]
    step_ids, image_ids = zip(*links, ("unknown", "m1"))
    not_deleted = {"is_deleted": [False]}
    control_point = {
        "id": ["c1"],
        "equipment_id": ["e1"],
        "point_count": [3],
        **not_deleted,
    }
    export_tables = {
        "plant": source_tables["plant"].drop_columns("facilities"),
        "facility": {"id": ["f1"], "plant_id": ["p1"], "name": ["Hall"], **not_deleted},
        "inspector": source_tables["inspector"].drop_columns("plant_ids"),
        "inspector_plant_access": {"inspector_id": [1], "plant_id": ["p1"]},
        "equipment_detailed_view": source_tables["equipment"].drop(
            ["facility_id", "control_points"]
        ),
        "equipment_control_point": control_point,
        "sticker_type": {"id": [7], "name": ["Dots"]},
        "inspection_step": steps.append_column("sticker_type_id", [[7] * len(steps)]),
        "image": source_tables["inspection_image"],
        "inspection_image_link": {
            "inspection_step_id": step_ids,
            "image_id": image_ids,
        },
    }
    for name, table_data in export_tables.items():
        pq.write_table(pa.table(table_data), table_path(data_dir, name))
    return data_dir


def test_steps_are_shuffled_only_for_ids_images_inspections_and_write(
    spread_spark, source, out
):
    steps = [{"id": f"s{n}", "defect_id": None} for n in range(1000)]
    data_dir = convert_to_export(source(inspection_step=steps))
    with recorded_stages(spread_spark) as stages:
        database_ingest(spread_spark, data_dir, output_dir=out)
    assert sum(sum(task_counts) // len(steps) for task_counts in stages) == 4
    assert get_file_row_counts(out, "inspection_step") == [len(steps)]


def test_synced_at_defaults_to_inspection_start_then_step_start(spark, source, out):
    march = datetime(2026, 3, 31, 23)
    april = datetime(2026, 4, 1, 1)
    data_dir = source(
        inspection=[{"started_at": march}, {"id": "undated", "started_at": None}],
        inspection_step=[
            {"started_at": april},
            {"id": "s2", "inspection_id": "undated", "started_at": april},
            {"id": "s3", "inspection_id": "unknown", "started_at": april},
            {"id": "s4", "inspection_id": None, "started_at": None},
        ],
    )
    database_ingest(spark, convert_to_export(data_dir), output_dir=out)
    synced_at_by_step = collect_by_key(
        Tables(spark, out)["inspection_step"], "id", "synced_at"
    )
    assert synced_at_by_step == {
        "s1": march,
        "s2": april,
        "s3": april,
        "s4": datetime(1970, 1, 1),
    }


def test_preserves_existing_synced_at(spark, source, out):
    may = datetime(2026, 5, 2)
    data_dir = source(
        inspection_step=[{"synced_at": may}, {"id": "s2", "synced_at": None}]
    )
    database_ingest(spark, convert_to_export(data_dir, without=()), output_dir=out)
    synced_at_by_step = collect_by_key(
        Tables(spark, out)["inspection_step"], "id", "synced_at"
    )
    assert synced_at_by_step == {"s1": may, "s2": None}


def test_rows_are_partitioned_by_related_plant(spark, source, out):
    plant_by_equipment = {
        "e1": "p1",
        "e2": "p2",
        "e3": "p2",
        "e4": "unknown",
        "e5": None,
    }
    # Inspection ID -> (inspected equipment ID, equipment ID of the observed defect).
    inspections = {
        "at home": ("e1", "e1"),
        "across": ("e1", "e2"),
        "from nowhere": (None, "e3"),
        "to nowhere": ("e1", "e4"),
        "nowhere": ("e5", "e5"),
    }
    data_dir = source(
        plant=[{}, {"id": "p2"}],
        equipment=[
            {"id": name, "plant_id": plant_id}
            for name, plant_id in plant_by_equipment.items()
        ],
        equipment_defect=[
            {"id": name, "equipment_id": name} for name in plant_by_equipment
        ],
        inspection=[
            {"id": name, "equipment_id": equipment_id}
            for name, (equipment_id, _) in inspections.items()
        ],
        inspection_step=[
            {
                "id": name,
                "inspection_id": name,
                "defect_id": defect_id,
                "image_ids": [name],
            }
            for name, (_, defect_id) in inspections.items()
        ],
        inspection_image=[{"id": name} for name in inspections],
    )
    database_ingest(spark, convert_to_export(data_dir), output_dir=out)

    north, south = path_key("p1"), path_key("p2")
    inspection_partitions = [north, SEVERAL_PLANTS, south, north, NO_PLANT]
    for table, ids, expected_partitions in [
        ("inspection", inspections, inspection_partitions),
        ("inspection_step", inspections, inspection_partitions),
        ("inspection_image", inspections, [north, north, NO_PLANT, north, NO_PLANT]),
        (
            "equipment_defect",
            plant_by_equipment,
            [north, SEVERAL_PLANTS, south, north, NO_PLANT],
        ),
    ]:
        partition_by_id = collect_by_key(
            Tables(spark, out).as_filed(table), "id", PARTITION_PLANT
        )
        assert partition_by_id == dict(zip(ids, expected_partitions))


def test_writes_images_when_step_table_is_empty(spark, source, out):
    data_dir = convert_to_export(source())
    steps_path = table_path(data_dir, "inspection_step")
    pq.write_table(pq.read_table(steps_path).slice(0, 0), steps_path)
    counts = collect_by_key(
        database_ingest(spark, data_dir, output_dir=out), "table_name", "row_count"
    )
    assert counts == dict.fromkeys(SCHEMAS, 1) | {"inspection_step": 0}
