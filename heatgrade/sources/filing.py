"""Partitioning of the ingested copy, so that a plant's report can skip other plants' partitions.

Each row is assigned to the only plant whose reports can reference it. Rows shared between plants go
into a shared partition that every request reads. This is rare and happens in three cases:

- An inspection has a step whose defect is registered at another plant, whose history includes it.
- Both plants then need that defect and all other defects of its equipment, which may duplicate it.
- An image is referenced by steps from multiple plants.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatgrade.functions.times import month_of
from heatgrade.operators.joins import attach, union_all
from heatgrade.sources.buckets import Bucketing
from heatgrade.sources.schemas import (
    EVENT_MONTH,
    EVENT_TIME_COLUMNS,
    PARTITION_PLANT,
    INSPECTION_MONTH,
    NO_PLANT,
    SEVERAL_PLANTS,
)
from heatgrade.sources.scratch import materialize
from heatgrade.sources.sinks import folder_key, store
from heatgrade.sources.tables import get_table_filename, table_path

# Shuffles use a numeric surrogate key for plants: it is compact and aggregates without a sort.
_PLANT_NO = "plant_no"
_MULTI_PLANT_NO = -1


class PartitionedSources:
    """The source tables, with the plant number and month columns that each is partitioned by.

    `tables` holds every table except `images`. Full step rows are only read at write time. With
    `steps_arrive_with_inspection`, a step's `synced_at` is set to its inspection's start, if known.
    """

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        steps_arrive_with_inspection: bool = False,
    ):
        numbered_plants = materialize(
            tables["plant"].select(
                "id", F.monotonically_increasing_id().alias(_PLANT_NO)
            )
        )
        plants = numbered_plants.withColumnRenamed("id", "plant_id")
        self._labels = F.broadcast(
            numbered_plants.select(_PLANT_NO, folder_key("id").alias(PARTITION_PLANT))
        )

        equipment_with_plant = tables["equipment"].join(plants, "plant_id")
        equipment_plants = materialize(
            equipment_with_plant.selectExpr("id AS equipment_id", _PLANT_NO)
        )
        control_point_plants = equipment_with_plant.select(
            F.explode("control_points.id").alias("control_point_id"), _PLANT_NO
        )
        inspections_with_plant = materialize(
            attach(tables["inspection"], equipment_plants, ["equipment_id"])
        )
        inspection_plants = inspections_with_plant.selectExpr(
            "id AS inspection_id", _PLANT_NO
        )
        self._ties = cross_plant_links = materialize(
            _ties(tables, equipment_plants, inspection_plants)
        )

        plant_overrides = _resolve_plant_per_key(
            "inspection_id", cross_plant_links
        ).toDF("id", "tied_no")
        inspections = (
            inspections_with_plant.join(plant_overrides, "id", "left")
            .withColumn(_PLANT_NO, F.coalesce("tied_no", _PLANT_NO))
            .drop("tied_no")
        )
        inspection_lookup = inspections.select(
            F.col("id").alias("inspection_id"),
            _PLANT_NO,
            month_of("started_at").alias(INSPECTION_MONTH),
            F.col("started_at").alias("inspected_at"),
        )
        steps = attach(tables["inspection_step"], inspection_lookup, ["inspection_id"])
        if steps_arrive_with_inspection:
            steps = steps.withColumn(
                "synced_at", F.coalesce("inspected_at", "synced_at")
            )

        tables_with_plant = {
            "inspection": inspections,
            "inspection_step": steps.drop("inspected_at"),
        }
        for table_name, join_key, plant_lookup in [
            ("equipment", "plant_id", plants),
            (
                "equipment_defect",
                "equipment_id",
                _resolve_plant_per_key(
                    "equipment_id", equipment_plants, cross_plant_links
                ),
            ),
            ("sticker_installation", "control_point_id", control_point_plants.dropna()),
        ]:
            tables_with_plant[table_name] = attach(
                tables[table_name], plant_lookup, [join_key]
            )
        self.tables = dict(tables) | tables_with_plant
        for table_name, time_column in EVENT_TIME_COLUMNS.items():
            self.tables[table_name] = self.tables[table_name].withColumn(
                EVENT_MONTH, month_of(time_column)
            )
        self._images = self.tables.pop("inspection_image")

    def images(self, stored_steps: DataFrame) -> DataFrame:
        """Assign plant numbers to images, reusing the stored `image_ids` to avoid re-aggregating.

        An image belongs to the plant of its step's inspection. The step's `PARTITION_PLANT` gives
        that plant, unless the inspection spans multiple plants or has no plant of its own.
        """
        inspection_plants = self._ties.selectExpr(
            "inspection_id", f"visited_no AS {_PLANT_NO}"
        ).distinct()
        inspections_without_plant = materialize(
            inspection_plants.filter(F.isnull(_PLANT_NO)).select("inspection_id")
        )
        is_shared = F.col(PARTITION_PLANT) == SEVERAL_PLANTS
        single_plant_steps = stored_steps.filter(~is_shared).join(
            self._labels, PARTITION_PLANT
        )
        steps_with_plant = union_all(
            [
                single_plant_steps.join(
                    inspections_without_plant, "inspection_id", "left_anti"
                ),
                stored_steps.filter(is_shared).join(
                    inspection_plants.dropna(), "inspection_id"
                ),
            ]
        )
        image_plants = _resolve_plant_per_key(
            "id", steps_with_plant.select(F.explode("image_ids").alias("id"), _PLANT_NO)
        )
        # Image ids are never skewed, so the join can reuse the aggregation's partitioning.
        return self._images.join(image_plants, "id", "left")

    def labelled(self, df: DataFrame) -> DataFrame:
        """Add the `PARTITION_PLANT` column from the plant number, if `df` has one."""
        if _PLANT_NO not in df.columns:
            return df
        fallback_partition = F.when(
            F.col(_PLANT_NO) == _MULTI_PLANT_NO, SEVERAL_PLANTS
        ).otherwise(NO_PLANT)
        joined_df = df.join(self._labels, _PLANT_NO, "left")
        return joined_df.withColumn(
            PARTITION_PLANT, F.coalesce(PARTITION_PLANT, fallback_partition)
        )


def get_partition_columns(df: DataFrame) -> dict[str, str]:
    """Map the partition columns added by `PartitionedSources` to their types, outermost first."""
    column_types = dict(df.dtypes)
    return {
        name: column_types[name]
        for name in (PARTITION_PLANT, INSPECTION_MONTH, EVENT_MONTH)
        if name in column_types
    }


def write_partitioned_table(
    df: DataFrame,
    folder: str,
    table_name: str,
    bucketing: Bucketing | None,
    add_plant_partition: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Write a source table partitioned by `get_partition_columns`, and bucketed if specified.

    For rows with a plant number, `add_plant_partition` is applied after the shuffle so that
    partition names are not shuffled.
    """
    has_plant_no = _PLANT_NO in df.columns
    if bucketing:
        # Distribute by partition name, because plant numbers are not stable across loads.
        repartitioned_df = bucketing.gather(
            add_plant_partition(df), *([PARTITION_PLANT] if has_plant_no else [])
        )
        bucketing.write(
            add_plant_partition(repartitioned_df).drop(_PLANT_NO),
            table_path(folder, table_name),
        )
    else:
        rebalance_columns = [
            *([_PLANT_NO] if has_plant_no else []),
            *get_partition_columns(df),
        ]
        repartitioned_df = add_plant_partition(
            df.hint("rebalance", *rebalance_columns) if rebalance_columns else df
        ).drop(_PLANT_NO)
        store(
            repartitioned_df,
            folder,
            get_table_filename(table_name),
            partition_by=list(get_partition_columns(repartitioned_df)),
        )


def _ties(
    tables: Mapping[str, DataFrame],
    equipment_plants: DataFrame,
    inspection_plants: DataFrame,
) -> DataFrame:
    """Pair each inspection with any equipment outside its plant whose defects its steps reference.

    Each pair yields one row per side with a non-null `_PLANT_NO`. `visited_no` is the plant number
    on the inspection's side.
    """
    defects = tables["equipment_defect"].selectExpr("id AS defect_id", "equipment_id")
    defects_with_plant = attach(
        defects,
        equipment_plants.withColumnRenamed(_PLANT_NO, "owner_no"),
        ["equipment_id"],
    )
    defect_steps = tables["inspection_step"].join(defects_with_plant, "defect_id")
    return (
        defect_steps.join(inspection_plants, "inspection_id")
        .filter(~F.equal_null(_PLANT_NO, "owner_no"))
        .withColumnRenamed(_PLANT_NO, "visited_no")
        .withColumn(
            _PLANT_NO, F.explode(F.array_compact(F.array("visited_no", "owner_no")))
        )
        .select("inspection_id", "equipment_id", "visited_no", _PLANT_NO)
    )


def _resolve_plant_per_key(key: str, *plant_mappings: DataFrame) -> DataFrame:
    """Return the `_PLANT_NO` of each `key`, or `_MULTI_PLANT_NO` if it maps to multiple plants."""
    min_plant_no = F.min(_PLANT_NO)
    max_plant_no = F.max(_PLANT_NO)
    return (
        union_all(df.select(key, _PLANT_NO) for df in plant_mappings)
        .groupBy(key)
        .agg(
            F.when(min_plant_no == max_plant_no, min_plant_no)
            .otherwise(_MULTI_PLANT_NO)
            .alias(_PLANT_NO)
        )
    )
