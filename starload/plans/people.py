"""Customer accounts that belong to one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import components


def _plain(c: Column) -> Column:
    """Lower case, without outer white space, inner white space as one space; NULL if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(c), r"[ \t\r\n]+", " ")), F.lit(""))


def _outer_trimmed(c: Column) -> Column:
    return F.nullif(F.regexp_replace(F.lower(c), r"^[ \t\r\n]+|[ \t\r\n]+$", ""), F.lit(""))


def link_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Each customer with the smallest key of the accounts that links lead to, and how many there are.

    Accounts link by email, by the digits of a card, and by name with date of birth.  Each value links its
    accounts to the smallest of them, so a value shared by many gives one link an account.
    """
    card = F.nullif(F.regexp_replace("credit_card_number", "[^0-9]", ""), F.lit(""))
    marks = {"email": _outer_trimmed(F.col("email")), "card": card, "born": F.concat(_plain(F.col("name")), F.lit("|"), F.col("date_of_birth").cast("string"))}
    shared = customers.select("customer_key", F.inline(F.array(*[F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in marks.items()])))
    shared = shared.where("value IS NOT NULL")
    first = shared.groupBy("kind", "value").agg(F.min("customer_key").alias("b"))
    found = components(shared.join(first, ["kind", "value"]).select(F.col("customer_key").alias("a"), "b"))
    people = customers.select("customer_key").join(found, F.col("customer_key") == F.col("node"), "left")
    people = people.select("customer_key", F.coalesce("root", "customer_key").alias("person_key"))
    return people.join(people.groupBy("person_key").agg(F.count("*").alias("accounts")), "person_key").select("customer_key", "person_key", "accounts")
