"""Data quality over the raw change tables: constraints, rejects, repeats, late rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.dates import batch_day
from ..functions.money import cents, line_amount
from ..functions.text import address_is_valid
from ..operators.latest import current_image
from ..specs import TableSpec


def _union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _known(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNotNull()).select(F.col(column).alias("_ref")).distinct()


def check_constraints(tables: dict[str, tuple[TableSpec, DataFrame]]) -> DataFrame:
    """(source_table, rule, violations) for null, repeated and over-long keys and orphans."""
    parts = []
    for name, (spec, df) in tables.items():
        strings = [f.name for f in spec.schema.fields if isinstance(f.dataType, StringType)]
        too_long = F.lit(False)
        for c in strings:
            too_long = too_long | F.coalesce(F.length(c) > spec.string_limit(c), F.lit(False))
        simple = df.agg(
            F.count(F.when(F.col(spec.key).isNull(), 1)).alias("null_key"),
            F.count(F.when(too_long, 1)).alias("too_long"),
        )
        repeated = (
            df.where(F.col(spec.key).isNotNull())
            .distinct()
            .groupBy(spec.key, "batch_id")
            .agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.count(F.when(F.col("_n") >= 2, 1)).alias("repeated_key"))
        )
        for rule, frame in (("null_key", simple), ("too_long", simple), ("repeated_key", repeated)):
            parts.append(frame.select(F.lit(name).alias("source_table"), F.lit(rule).alias("rule"), F.col(rule).cast("bigint").alias("violations")))
        links = ([spec.parent] if spec.parent else []) + list(spec.references)
        if links:
            orphan_counts = []
            for column, ref_table, ref_column in links:
                ref = _known(tables[ref_table][1], ref_column)
                orphan_counts.append(
                    df.where(F.col(column).isNotNull())
                    .join(ref, F.col(column) == F.col("_ref"), "left_anti")
                    .agg(F.count(F.lit(1)).alias("n"))
                )
            total = _union_all(orphan_counts).agg(F.sum("n").alias("violations"))
            parts.append(total.select(F.lit(name).alias("source_table"), F.lit("orphan").alias("rule"), F.col("violations").cast("bigint")))
    return _union_all(parts)


def _reasons(rules: Sequence[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(reason)) for reason, cond in rules]))


def _flag_orphan(df: DataFrame, column: str, ref: DataFrame, ref_column: str, flag: str) -> DataFrame:
    known = _known(ref, ref_column).withColumn(flag, F.lit(False))
    j = df.join(known, F.col(column) == F.col("_ref"), "left").drop("_ref")
    return j.withColumn(flag, F.col(column).isNotNull() & F.col(flag).isNull())


def tag_source_rows(src: dict[str, DataFrame]) -> dict[str, tuple[str, DataFrame]]:
    """Each checked table's rows with a ``reasons`` array (empty when clean), and its key."""
    out = {}
    a = _flag_orphan(src["customer_address"], "customer_id", src["ecom_customer"], "customer_id", "_orphan_customer")
    out["customer_address"] = (
        "customer_address_id",
        a.withColumn(
            "reasons",
            _reasons(
                [
                    ("null_parent", F.col("customer_id").isNull()),
                    ("orphan_customer", F.col("_orphan_customer")),
                    ("bad_type", ~F.coalesce(F.col("customer_address_type").isin("B", "S"), F.lit(False))),
                    ("malformed_address", ~address_is_valid(F.col("customer_address"))),
                ]
            ),
        ).drop("_orphan_customer"),
    )
    o = _flag_orphan(src["order1"], "customer_id", src["ecom_customer"], "customer_id", "_orphan_customer")
    out["order1"] = ("order_id", o.withColumn("reasons", _reasons([("orphan_customer", F.col("_orphan_customer"))])).drop("_orphan_customer"))
    li = _flag_orphan(src["order_line_item"], "order_id", src["order1"], "order_id", "_orphan_order")
    li = _flag_orphan(li, "order_line_item_product_id", src["product"], "product_id", "_orphan_product")
    out["order_line_item"] = (
        "order_line_item_id",
        li.withColumn(
            "reasons",
            _reasons(
                [
                    ("orphan_order", F.col("_orphan_order")),
                    ("orphan_product", F.col("_orphan_product")),
                    ("bad_quantity", F.coalesce(F.col("order_line_item_quantity") < 1, F.lit(True))),
                ]
            ),
        ).drop("_orphan_order", "_orphan_product"),
    )
    s = _flag_orphan(src["store_sales"], "store_sales_store_id", src["store"], "store_id", "_orphan_store")
    s = _flag_orphan(s, "store_sales_product_id", src["product"], "product_id", "_orphan_product")
    out["store_sales"] = (
        "store_sales_id",
        s.withColumn(
            "reasons",
            _reasons(
                [
                    ("orphan_store", F.col("_orphan_store")),
                    ("orphan_product", F.col("_orphan_product")),
                    ("bad_quantity", F.coalesce(F.col("store_sales_quantity") < 1, F.lit(True))),
                ]
            ),
        ).drop("_orphan_store", "_orphan_product"),
    )
    return out


def split_clean_rejected(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean rows without reasons; rejected rows whole, with their reasons."""
    bad = F.size("reasons") > 0
    return tagged.where(~bad).drop("reasons"), tagged.where(bad)


def quarantine_report(tagged: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    parts = []
    for name, (key, df) in tagged.items():
        rejected = split_clean_rejected(df)[1]
        parts.append(
            rejected.select(
                F.lit(name).alias("source_table"),
                F.col(key).alias("source_key"),
                "batch_id",
                F.explode("reasons").alias("reason"),
            )
        )
    return (
        _union_all(parts)
        .groupBy("source_table", "source_key", "batch_id")
        .agg(F.array_sort(F.collect_set("reason")).alias("reasons"))
    )


def duplicate_row_report(tables: dict[str, tuple[TableSpec, DataFrame]]) -> DataFrame:
    parts = []
    for name, (spec, df) in tables.items():
        distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = distinct.groupBy("batch_id", spec.key).agg(
            F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_versions")
        )
        parts.append(
            per_key.groupBy("batch_id").agg(
                F.sum("_rows").cast("bigint").alias("rows"),
                F.sum("_versions").cast("bigint").alias("distinct_rows"),
                F.count(F.when(F.col(spec.key).isNotNull() & (F.col("_versions") >= 2), 1)).alias("conflicting_keys"),
            ).select(
                F.lit(name).alias("source_table"),
                "batch_id",
                "rows",
                "distinct_rows",
                (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
                "conflicting_keys",
            )
        )
    return _union_all(parts)


def late_change_report(tables: dict[str, tuple[TableSpec, DataFrame]]) -> DataFrame:
    """Per (table, batch): distinct rows dated before their batch day, or older than an earlier batch's row."""
    parts = []
    for name, (spec, df) in tables.items():
        rows = df.distinct().where(F.col(spec.updated_at).isNotNull())
        per_batch = rows.where(F.col(spec.key).isNotNull()).groupBy(spec.key, "batch_id").agg(
            F.max(spec.updated_at).alias("_batch_max")
        )
        w = Window.partitionBy(spec.key).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
        earlier = per_batch.select(spec.key, "batch_id", F.max("_batch_max").over(w).alias("_earlier_max"))
        j = rows.join(earlier, [spec.key, "batch_id"], "left")
        stale = F.to_date(spec.updated_at) < batch_day(F.col("batch_id"))
        backwards = F.coalesce(F.col("_earlier_max") > F.col(spec.updated_at), F.lit(False))
        parts.append(
            j.groupBy("batch_id")
            .agg(F.count(F.when(stale, 1)).alias("stale_rows"), F.count(F.when(backwards, 1)).alias("backwards_rows"))
            .where((F.col("stale_rows") > 0) | (F.col("backwards_rows") > 0))
            .select(F.lit(name).alias("source_table"), "batch_id", "stale_rows", "backwards_rows")
        )
    return _union_all(parts)


def order_total_mismatch(lines: DataFrame) -> DataFrame:
    cur = current_image(lines, "order_line_item_id", "order_line_item_updated_at")
    q, p, t = (F.col(c) for c in ("order_line_item_quantity", "order_line_item_unit_price", "order_line_item_total_price"))
    expected = line_amount(q, p)
    recorded = cents(t)
    reason = F.when(q.isNull() | p.isNull() | t.isNull(), F.lit("null_value")).when(recorded != expected, F.lit("mismatch"))
    return cur.select(
        "order_line_item_id",
        "order_id",
        expected.alias("expected_total"),
        recorded.alias("recorded_total"),
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())
