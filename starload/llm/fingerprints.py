"""Merkle fingerprints of documents: equal roots mean equal texts, differing branches locate edits.

A text is cut into short paragraphs (at line breaks and sentence ends; long
runs at a set length), and every 16 paragraphs form a section.  A
fingerprint reads ``<root>|<section>.<section>...|<paragraph>.<paragraph>...``.
A section's hash covers its paragraphs' full hashes and the root covers the
sections' hashes; sections and paragraphs are shown shortened.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Paragraphs in a section.
SECTION = 16
#: (code points, longest paragraph in them) from the start of a text: its head gets finer paragraphs, so
#: that short texts have several; the last entry holds for all that follows.
PARAGRAPHS = ((64, 4), (448, 16), (None, 96))
SHOWN = 6
#: Neighbouring documents meet in ranges of doc_id of about this many documents, in at most so many ranges.
RANGE_DOCS = 2000
MAX_RANGES = 1000


def _paragraphs(text: Column) -> Column:
    cuts, start = [], 1
    for part, longest in PARAGRAPHS:
        rest = F.length(text) if part is None else F.lit(part)
        # What is left at the end, shorter than a paragraph and without a closing mark, is one too.
        pattern = rf"(?s)[^.!?\n]{{0,{longest - 1}}}+.|[^.!?\n]+"
        cuts.append(F.regexp_extract_all(F.substring(text, F.lit(start), rest), F.lit(pattern), F.lit(0)))
        start += part or 0
    return F.concat(*cuts)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; a NULL text has that of an empty one."""
    leaves = F.transform(_paragraphs(F.coalesce(text, F.lit(""))), lambda x: F.md5(x))
    starts = F.sequence(F.lit(1), F.greatest(F.size(leaves), F.lit(1)), F.lit(SECTION))
    # One-element arrays bind a computed array to a name, so that it is computed once.
    named = F.transform(F.array(leaves), lambda h: F.struct(h.alias("leaves"), F.transform(starts, lambda i: F.sha2(F.array_join(F.slice(h, i, F.lit(SECTION)), ""), 256)).alias("sections")))
    written = F.transform(
        named,
        lambda x: F.concat_ws(
            "|",
            F.sha2(F.array_join(x["sections"], ""), 256),
            F.array_join(F.transform(x["sections"], lambda s: F.substring(s, 1, SHOWN)), "."),
            F.array_join(F.transform(x["leaves"], lambda s: F.substring(s, 1, SHOWN)), "."),
        ),
    )
    return F.element_at(written, 1)


def likeness(a: Column, b: Column) -> Column:
    """Likeness of two fingerprints from 0 to 1: shared different paragraphs over those of the richer text."""
    left, right = (F.array_distinct(F.split(F.split_part(x, F.lit("|"), F.lit(3)), r"\.")) for x in (a, b))
    shared = F.size(F.array_intersect(left, right)) / F.greatest(F.size(left), F.size(right))
    return F.when(a == b, F.lit(1.0)).otherwise(shared)


def changed_sections(a: Column, b: Column) -> Column:
    """Numbers (from 0) of the sections in which two fingerprints differ; empty if their roots are equal."""
    left, right = (F.split(F.split_part(x, F.lit("|"), F.lit(2)), r"\.") for x in (a, b))
    numbers = F.sequence(F.lit(0), F.greatest(F.size(left), F.size(right)) - 1)
    same_root = F.split_part(a, F.lit("|"), F.lit(1)) == F.split_part(b, F.lit("|"), F.lit(1))
    return F.filter(numbers, lambda i: ~same_root & ~F.get(left, i).eqNullSafe(F.get(right, i)))


def with_next(docs: DataFrame, values: list[str]) -> DataFrame:
    """Add ``next_<value>`` from the next row in ascending doc_id; the last row is followed by the first.

    Rows are dealt into ranges of doc_id.  The first row of each range also
    visits the range before, so no window spans the table.  NULL doc_ids come
    first; rows of one doc_id are ordered by ``values``.
    """
    ids = docs.select("doc_id")
    ranges = max(1, min(MAX_RANGES, ids.count() // RANGE_DOCS))
    cuts = []
    if ranges > 1:
        shares = [i / ranges for i in range(1, ranges)]
        cuts = sorted(set(ids.agg(F.percentile_approx("doc_id", shares, 20 * ranges)).first()[0] or []))
    of_range = F.size(F.filter(F.lit(cuts), lambda c: c <= F.col("doc_id"))) if cuts else F.lit(0)
    order = F.struct(F.col("doc_id").isNotNull(), F.col("doc_id"))
    firsts = ids.groupBy(F.greatest(of_range, F.lit(0)).alias("r")).agg(F.min(order)["doc_id"].alias("first")).orderBy("r").collect()
    before = {row["r"]: firsts[i - 1]["r"] for i, row in enumerate(firsts)}
    visits = F.array().cast("array<int>")
    if firsts:
        first_of = F.lit([next((x["first"] for x in firsts if x["r"] == r), None) for r in range(len(cuts) + 1)]).cast("array<long>")
        range_before = F.lit([before.get(r, 0) for r in range(len(cuts) + 1)]).cast("array<int>")
        is_first = F.col("doc_id").eqNullSafe(F.get(first_of, F.col("_range")))
        visits = F.when(is_first, F.array(F.get(range_before, F.col("_range")))).otherwise(visits)
    placed = docs.withColumn("_range", F.greatest(of_range, F.lit(0)))
    seats = F.concat(F.array(F.struct(F.col("_range").alias("at"), F.lit(False).alias("visits"))), F.transform(visits, lambda r: F.struct(r.alias("at"), F.lit(True).alias("visits"))))
    seated = placed.withColumn("_seat", F.explode(seats)).select("*", "_seat.*")
    window = Window.partitionBy("at").orderBy("visits", F.col("doc_id").asc_nulls_first(), *values)
    led = seated.withColumns({f"next_{v}": F.lead(v).over(window) for v in values})
    return led.where(~F.col("visits")).drop("_range", "_seat", "at", "visits")


def neighbour_report(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited text, with how alike they are.

    The edited text has the last quarter of the document's code points
    replaced by as many from the start of the next document.  Returns
    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``, one row per input row.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    both = with_next(texts.withColumn("fingerprint", fingerprint(F.col("text"))), ["text", "fingerprint"])
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - quarter), F.substring("next_text", F.lit(1), quarter))
    marked = both.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "fingerprint", "next_fingerprint")
    marked = marked.withColumn("edited_fingerprint", fingerprint(F.col("edited")))
    return marked.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
