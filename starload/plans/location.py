"""One dimension of the places where stores are and customers live."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..specs import ADDRESS_ROLES

UNKNOWN_ZIP = "UNKNOWN"
LOCATION = ["city", "state", "zip"]
KINDS = {"store": "stores", "billing": "billing_customers", "shipping": "shipping_customers"}


def _trimmed(c: Column) -> Column:
    return F.regexp_replace(c, r"^[ \t\r\n]+|[ \t\r\n]+$", "")


def standard_location(city: Column, state: Column, zip_code: Column) -> list[Column]:
    """City and state in capitals without stray white space, and the zip as its five leading digits."""
    digits = F.regexp_extract(_trimmed(zip_code), "^[0-9]+", 0)
    padded = F.when(F.length(digits) < 5, F.lpad(digits, 5, "0")).otherwise(digits)
    return [
        F.upper(F.regexp_replace(_trimmed(city), r"[ \t\r\n]+", " ")).alias("city"),
        F.upper(_trimmed(state)).alias("state"),
        F.when(F.length(digits) > 0, padded).otherwise(F.lit(UNKNOWN_ZIP)).alias("zip"),
    ]


def location_links(stores: DataFrame, customers: DataFrame) -> DataFrame:
    """``kind, id, city, state, zip``: the location of each store and of each customer's billing and shipping address.

    Places without city or state are left out.
    """
    links = stores.select(F.lit("store").alias("kind"), F.col("store_id").alias("id"), *standard_location(F.col("city"), F.col("state"), F.col("zip_code")))
    roles = [F.struct(F.lit(r).alias("kind"), F.col("customer_key").alias("id"), *standard_location(*[F.col(f"{r}_{p}") for p in LOCATION])) for r in ADDRESS_ROLES]
    links = links.unionByName(customers.select(F.inline(F.array(*roles))))
    return links.where(~F.col("city").isin("", "N/A") & ~F.col("state").isin("", "N/A"))


def location_dimension(links: DataFrame) -> DataFrame:
    """One row per location with the stores and customers there."""
    return links.groupBy(*LOCATION).agg(*[F.count(F.when(F.col("kind") == kind, 1)).alias(name) for kind, name in KINDS.items()])
