"""Selection lists for a report's plant, facility and folder, plus the inspector list."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatgrade.functions.collation import CODE_POINT, Alphabet, collation_sort_keys
from heatgrade.functions.predicates import all_not_null, is_not_deleted, is_top_folder
from heatgrade.operators.access import explode_grants, get_accessible_plant_names
from heatgrade.operators.equipment import facilities
from heatgrade.operators.ordering import with_row_number
from heatgrade.parameters import ALL, job
from heatgrade.sources.tables import Tables


@job
def access_scope(
    spark: SparkSession, data_dir: str, *, inspector_id: int | None = None
) -> DataFrame:
    """Return the plant names each inspector can report on, with the plant ids for each name."""
    tables = Tables(spark, data_dir)
    return get_accessible_plant_names(
        _filter_by_choices(tables["inspector"], id=inspector_id), tables.lookup("plant")
    )


@job
def plant_list(
    spark: SparkSession,
    data_dir: str,
    *,
    inspector_id: int | None = None,
    alphabet: Alphabet = CODE_POINT,
) -> DataFrame:
    """Return the active plants granted to each inspector, numbered in name order.

    A plant is listed even if the inspector lacks a grant for another plant with the same name,
    so a report request for it may still be refused.
    """
    tables = Tables(spark, data_dir)
    plants_df = (
        tables.lookup("plant")
        .filter(is_not_deleted())
        .selectExpr("id AS plant_id", "name")
    )
    granted_df = explode_grants(
        _filter_by_choices(tables["inspector"], id=inspector_id)
    ).join(plants_df, "plant_id")
    return _number_by_name(granted_df, "inspector_id", alphabet)


@job
def facility_list(
    spark: SparkSession,
    data_dir: str,
    *,
    plant_name: str | None = None,
    alphabet: Alphabet = CODE_POINT,
) -> DataFrame:
    """Return the active facilities per plant name, plus an `ALL` entry, numbered in name order."""
    entries_df = get_facility_entries(Tables(spark, data_dir), plant_name)
    return _number_by_name(entries_df, "plant_name", alphabet)


@job
def equipment_list(
    spark: SparkSession,
    data_dir: str,
    *,
    plant_name: str | None = None,
    facility: str | None = None,
    alphabet: Alphabet = CODE_POINT,
) -> DataFrame:
    """Return the top-level folders per plant name and facility, plus `ALL`, numbered by path."""
    equipment_df = Tables(spark, data_dir)["equipment"]
    partition_columns = ["plant_name", "facility_name"]
    options_df = get_folder_options(equipment_df)
    entries_df = _with_all_entry(
        options_df, equipment_df, plant_name=plant_name, facility_name=facility
    )
    return with_row_number(
        entries_df, partition_columns, ["name", "id"], alphabet
    ).select(*partition_columns, "row_no", "name")


@job
def inspector_list(
    spark: SparkSession, data_dir: str, *, alphabet: Alphabet = CODE_POINT
) -> DataFrame:
    """Return the active inspectors, numbered by name and then id."""
    return staff(Tables(spark, data_dir), alphabet)


def staff(tables: Tables, alphabet: Alphabet = CODE_POINT) -> DataFrame:
    """Build the `inspector_list` rows."""
    inspectors_df = (
        tables["inspector"]
        .filter(is_not_deleted())
        .select("id", "full_name", "position")
    )
    return with_row_number(inspectors_df, [], ["full_name", "id"], alphabet)


def get_facility_entries(tables: Tables, plant_name: str | None = None) -> DataFrame:
    """Return the `plant_name` and `name` columns of `facility_list`."""
    options_df = facilities(tables["plant"].filter(is_not_deleted())).filter(
        is_not_deleted()
    )
    return _with_all_entry(
        options_df.selectExpr("plant_name", "facility_name AS name"),
        tables["plant"].selectExpr("name AS plant_name"),
        plant_name=plant_name,
    )


def get_folder_options(equipment_df: DataFrame) -> DataFrame:
    """Return the folders listed by `equipment_list`, with the path aliased as `name`."""
    folders_df = equipment_df.filter(is_top_folder())
    return folders_df.selectExpr(
        "plant_name", "facility_name", "equipment_path AS name", "id"
    )


def _filter_by_choices(df: DataFrame, **choices: str | int | None) -> DataFrame:
    """Apply an equality filter for each keyword argument that is not None."""
    for column, value in choices.items():
        if value is not None:
            df = df.filter(F.col(column) == value)
    return df


def _with_all_entry(
    options_df: DataFrame, parents_df: DataFrame, **choices: str | None
) -> DataFrame:
    """Add an `ALL` entry to each list. The keyword names are the key columns that identify a list.

    Each matching key in `parents_df` gets a list. A fully specified key gets one even if no rows
    match it.
    """
    if None in choices.values():
        keys_df = _filter_by_choices(parents_df, **choices).select(*choices).distinct()
    else:
        key_literals = (F.lit(value).alias(column) for column, value in choices.items())
        keys_df = options_df.sparkSession.range(1).select(*key_literals)
    entries_df = _filter_by_choices(options_df, **choices).unionByName(
        keys_df.withColumn("name", F.lit(ALL)), allowMissingColumns=True
    )
    return entries_df.filter(all_not_null(*choices))


def _number_by_name(
    entries_df: DataFrame, partition_column: str, alphabet: Alphabet
) -> DataFrame:
    """Number rows by name. A plain window suffices, as no list is larger than the plant table."""
    sort_keys = map(
        F.asc_nulls_last, collation_sort_keys(entries_df, ["name"], alphabet)
    )
    row_number = F.row_number().over(
        Window.partitionBy(partition_column).orderBy(*sort_keys)
    )
    return entries_df.select(
        partition_column, row_number.cast("long").alias("row_no"), "name"
    )
