"""Query the hierarchy of plants, facilities, folders, devices and control points."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatgrade.functions.predicates import all_not_null, in_facility, under_folder
from heatgrade.operators.access import Scope
from heatgrade.parameters import ALL
from heatgrade.sources.tables import Tables


def get_all_equipment(tables: Tables) -> DataFrame:
    """Return the equipment table with `id` renamed to `equipment_id` to match its foreign keys."""
    return tables["equipment"].withColumnRenamed("id", "equipment_id")


def get_equipment_in_scope(
    tables: Tables, scope: Scope, facility: str = ALL, folder: str = ALL
) -> DataFrame:
    """Return the requested equipment, including deleted rows, with the scope's `plant_name`."""
    return scope.restrict(get_all_equipment(tables)).filter(
        in_facility(facility) & under_folder(folder)
    )


def get_equipment_with_plant_name(tables: Tables) -> DataFrame:
    """Return the equipment of all named plants, with `plant_name` taken from the plant table."""
    plants = tables.lookup("plant").filter(all_not_null("name"))
    plant_names = plants.selectExpr("id AS plant_id", "name AS plant_name")
    return get_all_equipment(tables).drop("plant_name").join(plant_names, "plant_id")


def with_plant(rows: DataFrame, tables: Tables) -> DataFrame:
    """Add the `plant_id` of each row's equipment, dropping rows without one."""
    equipment_plants = (
        get_all_equipment(tables)
        .filter(all_not_null("plant_id"))
        .select("equipment_id", "plant_id")
    )
    return rows.join(equipment_plants, "equipment_id")


def facilities(plants: DataFrame) -> DataFrame:
    """Return one row per facility of the given plants."""
    return plants.selectExpr(
        "id", "name", "explode(facilities) AS facility"
    ).selectExpr(
        "id AS plant_id",
        "name AS plant_name",
        "facility.id AS facility_id",
        "facility.name AS facility_name",
        "facility.is_deleted",
    )


def explode_active_control_points(equipment: DataFrame, *columns: str) -> DataFrame:
    """Return one row per non-deleted `control_point_id`, with the given equipment columns."""
    return (
        equipment.select(*columns, F.explode("control_points").alias("point"))
        .filter("NOT point.is_deleted")
        .select(F.col("point.id").alias("control_point_id"), *columns)
    )


def active_point_count() -> Column:
    """Sum `point_count` over an equipment row's non-deleted control points, defaulting to 0."""
    total_points = F.aggregate(
        F.filter("control_points", lambda point: ~point["is_deleted"]),
        F.lit(0).cast("long"),
        lambda acc, point: acc + F.coalesce(point["point_count"], F.lit(0)),
    )
    return F.coalesce(total_points, F.lit(0))


def explode_ancestor_paths(equipment: DataFrame) -> DataFrame:
    """Explode each row into one per `ancestor_path`, a path prefix that ends before a separator.

    This turns a descendant lookup into an equi-join. The split does not consume the separator's
    trailing space, because two separators overlap when a name ends in " >".
    """
    return (
        equipment.withColumn("_parts", F.split("equipment_path", " >(?= )"))
        .filter(F.size("_parts") > 1)
        .withColumn("_depth", F.explode(F.sequence(F.lit(1), F.size("_parts") - 1)))
        .withColumn(
            "ancestor_path", F.array_join(F.slice("_parts", 1, F.col("_depth")), " >")
        )
        .drop("_parts", "_depth")
    )
