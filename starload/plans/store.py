"""The store dimension with each store's current, standardized location."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.fold import fold_patches, latest_state
from ..operators.keys import dense_sequence
from ..operators.latest import latest_per_key
from ..operators.periods import joined_during, periods
from ..specs import STORE_DIM_SCHEMA

STORE_ATTRIBUTES = [
    "store_name",
    "store_manager_name",
    "store_number_of_employees",
    "store_opened_date",
    "store_closed_date",
]


def standard_zip(z):
    """Left-pad an all-digit zip shorter than five characters with zeros."""
    return F.when(z.rlike(r"^[0-9]{1,4}$"), F.lpad(z, 5, "0")).otherwise(z)


def _location_columns() -> list[Column]:
    return [
        F.col("store_location_id"),
        F.col("store_location_street_address").alias("street_address"),
        F.trim("store_location_city").alias("city"),
        F.upper(F.trim("store_location_state")).alias("state"),
        standard_zip(F.col("store_location_zip_code")).alias("zip_code"),
        F.col("store_location_sq_footage").alias("sq_footage"),
    ]


def store_dimension(stores: DataFrame, locations: DataFrame) -> DataFrame:
    state = latest_state(fold_patches(stores, "store_id", "store_updated_at", STORE_ATTRIBUTES))
    keyed = dense_sequence(state, "first_batch_id", "store_id", out="store_surrogate_key")
    current = latest_per_key(
        locations.where(F.col("store_id").isNotNull()),
        "store_id",
        ["batch_id", "store_updated_at", "store_location_id"],
    ).select("store_id", *_location_columns())
    return keyed.join(current, "store_id", "left").select(*STORE_DIM_SCHEMA.names)


def store_dimension_versions(stores: DataFrame, locations: DataFrame) -> DataFrame:
    """The dimension's rows, without surrogate keys, and the batches ``since <= batch < until`` in which they held."""
    rows = periods(fold_patches(stores, "store_id", "store_updated_at", STORE_ATTRIBUTES), "store_id")
    placed = locations.where(F.col("store_id").isNotNull())
    placed = latest_per_key(placed, ["store_id", "batch_id"], ["store_updated_at", "store_location_id"])
    placed = placed.select("store_id", "batch_id", *_location_columns())
    columns = placed.columns[2:]
    rows = joined_during(rows, F.col("store_id"), placed, "store_id", "location", columns)
    return rows.select("since", "until", "first_batch_id", "store_id", *STORE_ATTRIBUTES, *[F.col("location")[c].alias(c) for c in columns])
