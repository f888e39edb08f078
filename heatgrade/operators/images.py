"""Look up the photographs and thermograms attached to each reading."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatgrade.functions.arrays import null_if_empty
from heatgrade.functions.predicates import THERMAL, VISUAL, is_printable_image
from heatgrade.operators.heavy_keys import join_skewed_lookup
from heatgrade.sources.scratch import materialize
from heatgrade.sources.tables import Tables

# An image's storage key is its id followed by this suffix.
KEY_SUFFIX = ".jpg"

IMAGE_ARRAYS = ("visual_image_ids", "thermal_image_ids")


def image_keys(steps: DataFrame, tables: Tables) -> DataFrame:
    """Return the sorted printable image keys per materialized step, omitting steps with none."""
    step_images = steps.select("step_id", F.explode("image_ids").alias("image_id"))
    return (
        _join_image_type(step_images, tables)
        .groupBy("step_id")
        .agg(*_image_key_aggregates())
    )


def with_image_keys(steps: DataFrame, tables: Tables) -> DataFrame:
    """Replace `image_ids` with `visual_image_ids` and `thermal_image_ids`, null where empty.

    The input, usually a chain of joins, is materialized once, and only its (step, image) id pairs
    are joined to the image table.
    """
    materialized_steps = materialize(steps)
    joined_df = materialized_steps.join(
        image_keys(materialized_steps, tables), "step_id", "left"
    )
    return joined_df.select(
        *materialized_steps.drop("image_ids").columns, *IMAGE_ARRAYS
    )


def _join_image_type(step_images: DataFrame, tables: Tables) -> DataFrame:
    """Add `image_type`, keeping only printable images. A placeholder image can be a hot key."""
    is_included = is_printable_image() & F.col("image_type").isin(VISUAL, THERMAL)
    images = (
        tables["inspection_image"]
        .filter(is_included)
        .selectExpr("id AS image_id", "image_type")
    )
    if tables.is_small("inspection_image"):
        return step_images.join(F.broadcast(images), "image_id")
    return join_skewed_lookup(step_images, images, "image_id")


def _image_key_aggregates() -> list[Column]:
    """Build the visual and thermal key aggregates, each bounded by the size of `image_ids`."""
    key = F.concat("image_id", F.lit(KEY_SUFFIX))
    return [
        null_if_empty(
            F.sort_array(F.collect_list(F.when(F.col("image_type") == image_type, key)))
        ).alias(f"{image_type.lower()}_image_ids")
        for image_type in (VISUAL, THERMAL)
    ]
