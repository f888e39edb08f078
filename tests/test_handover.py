"""Tests for per-plant processing in the data handover export."""

from pyspark.sql import functions as F

from heatgrade.plans.upkeep import handover
from heatgrade.sources.sinks import folder_key
from tests.support.compare import collect_by_key

NUM_STEPS = 1_000


def test_folder_key_is_computed_per_plant_not_per_row(spark, source, out, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)

    @F.udf
    def count_calls(name):
        call_count.add(1)
        return name

    monkeypatch.setattr(
        handover, "folder_key", lambda name: folder_key(count_calls(name))
    )
    data_dir = source(inspection_step=[{"id": f"s{n}"} for n in range(NUM_STEPS)])
    counts_df = handover.plant_data_handover(spark, data_dir, output_dir=out)
    assert (
        collect_by_key(counts_df, "table_name", "row_count")["inspection_step"]
        == NUM_STEPS
    )
    assert 0 < call_count.value < NUM_STEPS / 10


def test_empty_plant_table_produces_no_extracts(spark, source, out):
    assert handover.plant_data_handover(
        spark, source(plant=[]), output_dir=out
    ).isEmpty()
