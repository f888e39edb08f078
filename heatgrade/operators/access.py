"""Plant-level access control for reports.

Reports are requested by plant name, and names are not unique. An inspector can access a name
only if they are granted every plant with that name, including deleted plants.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrade.functions.predicates import all_not_null
from heatgrade.parameters import Role
from heatgrade.sources.tables import Tables


class AccessDenied(PermissionError):
    """Raised when a report is requested for a plant name that the requester cannot access."""


@dataclass(frozen=True)
class Scope:
    """The plants covered by a request, as a mapping from plant id to plant name.

    A scope is a subset of one inspector's grants, so it is never larger than a single row.
    """

    requester_id: int | None
    plants: Mapping[str, str]

    def restrict(self, df: DataFrame, name: str = "plant_name") -> DataFrame:
        """Filter to rows whose `plant_id` is in scope and set column `name` to the plant name."""
        is_in_scope, plant_name = self._lookup
        return df.filter(is_in_scope).withColumn(name, plant_name)

    def narrowed_to(self, plant_names: Collection[str]) -> "Scope":
        """Return the subset of this scope that matches the given plant names."""
        plants = {
            plant_id: name
            for plant_id, name in self.plants.items()
            if name in plant_names
        }
        return Scope(self.requester_id, plants)

    def names(self, spark: SparkSession) -> DataFrame:
        """Return one row per distinct `plant_name` in scope."""
        names = F.lit(sorted(set(self.plants.values()))).cast("array<string>")
        return spark.range(1, numPartitions=1).select(
            F.explode(names).alias("plant_name")
        )

    @cached_property
    def _lookup(self) -> tuple[Column, Column]:
        ids = list(self.plants)
        names = list(self.plants.values())
        name_by_id = F.map_from_arrays(F.lit(ids), F.lit(names)).cast(
            "map<string,string>"
        )
        return F.col("plant_id").isin(ids), name_by_id[F.col("plant_id")]


def explode_grants(inspectors: DataFrame) -> DataFrame:
    """Return one row per inspector and distinct `plant_id`, with the full list as `granted`."""
    return inspectors.selectExpr(
        "id AS inspector_id",
        "plant_ids AS granted",
        "explode(array_distinct(plant_ids)) AS plant_id",
    )


def group_plants_by_name(plants: DataFrame) -> DataFrame:
    """Return one row per `plant_name`, with the sorted `plant_ids` that share the name."""
    return (
        plants.filter(all_not_null("name"))
        .groupBy(F.col("name").alias("plant_name"))
        .agg(F.sort_array(F.collect_set("id")).alias("plant_ids"))
    )


def get_accessible_plant_names(inspectors: DataFrame, plants: DataFrame) -> DataFrame:
    """Return one row per inspector and accessible plant name, with its sorted plant ids."""
    # Access requires every plant of a name, so joining on the first id suffices and avoids duplicates.
    return (
        explode_grants(inspectors)
        .join(group_plants_by_name(plants), F.col("plant_id") == F.col("plant_ids")[0])
        .filter(_all_plants_granted(F.col("granted")))
        .select("inspector_id", "plant_name", "plant_ids")
    )


def get_visible_scope(
    tables: Tables, requester: int | Role, plant_names: Sequence[str] | None = None
) -> Scope:
    """Return the scope the requester can access, limited to `plant_names` if given."""
    inspectors = tables["inspector"].select("id", "plant_ids")
    is_supervisor = requester is Role.SUPERVISOR
    candidates = (
        inspectors.orderBy("id")
        if is_supervisor
        else inspectors.filter(F.col("id") == requester)
    )
    requester_id, granted_ids = candidates.first() or (
        None if is_supervisor else requester,
        None,
    )
    names_df = group_plants_by_name(tables["plant"]).filter(
        _all_plants_granted(F.lit(granted_ids).cast("array<string>"))
    )
    if plant_names is not None:
        names_df = names_df.filter(F.col("plant_name").isin(list(plant_names)))
    plant_rows = names_df.select(F.explode("plant_ids"), "plant_name").collect()
    return Scope(requester_id, dict(sorted(plant_rows)))


def authorise(
    tables: Tables, requester: int | Role, plant_names: Sequence[str] | None = None
) -> Scope:
    """Like `get_visible_scope`, but raise `AccessDenied` if any requested name is inaccessible."""
    scope = get_visible_scope(tables, requester, plant_names)
    denied_names = sorted(set(plant_names or ()) - set(scope.plants.values()))
    if denied_names:
        raise AccessDenied(
            f"inspector {scope.requester_id} may not report on {denied_names}"
        )
    return scope


def open_authorised_tables(
    spark: SparkSession,
    data_dir: str,
    requester: int | Role,
    plant_names: Sequence[str] | None,
) -> tuple[Tables, Scope]:
    """Authorise a request and open the tables, pruning the files of plants outside its scope."""
    tables = Tables(spark, data_dir)
    scope = authorise(tables, requester, plant_names)
    return tables.of_plants(scope.plants), scope


def _all_plants_granted(granted_ids: Column) -> Column:
    return F.size(F.array_except("plant_ids", granted_ids)) == 0
