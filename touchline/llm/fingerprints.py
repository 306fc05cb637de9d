"""Document fingerprints that stay comparable between very unequal texts.

A fingerprint keeps every word-shingle hash below a fixed fraction of the hash
range, so its length follows the text's, fingerprints of parts merge into
that of the whole, and the share of one text in another can be estimated.  A
text with few hashes below the limit keeps its smallest ones instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.ids import number_rows

SHINGLE_WORDS = 5
RANGE_BITS = 48
# One hash in 16 is kept, and never fewer than 16 of a text's hashes.
FRACTION_BITS, LEAST = 4, 16
LIMIT = 1 << (RANGE_BITS - FRACTION_BITS)
DIGITS = RANGE_BITS // 4


def with_fingerprint(rows: DataFrame, text: Column, name: str) -> DataFrame:
    """``rows`` with column ``name``: the kept shingle hashes of ``text``, ascending, in fixed-width hexadecimal.

    A text below five words has one shingle, the whole text.
    """
    words = F.transform(F.split(F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")), " "), lambda w: F.xxhash64(w))
    places = F.sequence(F.lit(0), F.greatest(F.size("w") - SHINGLE_WORDS, F.lit(0)))
    shingle = lambda i: F.shiftrightunsigned(F.xxhash64(*[F.get("w", i + k) for k in range(SHINGLE_WORDS)]), 64 - RANGE_BITS)
    hashed = rows.withColumn("w", words).withColumn("h", F.transform(places, shingle)).drop("w")
    low = F.array_distinct(F.filter("h", lambda x: x < LIMIT))
    kept = hashed.withColumn("low", low).withColumn(
        "low", F.when(F.size("low") >= LEAST, F.sort_array("low")).otherwise(F.slice(F.sort_array(F.array_distinct("h")), 1, LEAST))).drop("h")
    return kept.withColumn(name, F.array_join(F.transform("low", lambda x: F.lpad(F.lower(F.hex(x)), DIGITS, "0")), "")).drop("low")


def hashes_of(fingerprint: Column) -> Column:
    return F.regexp_extract_all(fingerprint, F.lit(f"[0-9a-f]{{{DIGITS}}}"), F.lit(0))


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once even where ``body`` uses it for every element of an array."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _shared_part(a: Column, b: Column, whole: Callable[[Column, Column], Column]) -> Column:
    """Hashes that both arrays hold over those of ``whole(a, b)``, up to the hash below which both texts kept everything; 0 if there are none."""
    top = F.lit("g")
    limit = F.lit(f"{LIMIT:0{DIGITS}x}")
    complete = lambda x: F.when(F.size(x) < LEAST, top).otherwise(F.greatest(limit, F.when(F.size(x) == LEAST, F.concat(F.element_at(x, -1), F.lit("!"))).otherwise(limit)))
    below = lambda hashes, reach: F.size(F.filter(hashes, lambda x: x < reach))

    def compare(pair: Column) -> Column:
        x, y = pair["a"], pair["b"]
        return _with(F.least(complete(x), complete(y)), lambda reach: F.coalesce(
            F.try_divide(below(F.array_intersect(x, y), reach), below(whole(x, y), reach)), F.lit(0.0)))

    return _with(F.struct(a.alias("a"), b.alias("b")), compare)


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts from the arrays of their kept hashes, 0 to 1."""
    return _shared_part(a, b, F.array_union)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of text ``a`` that text ``b`` has too, 0 to 1, however much longer ``b`` is."""
    return _shared_part(a, b, lambda x, y: x)


def merged(a: Column, b: Column) -> Column:
    """The kept hashes of all shingles of two texts, from the arrays of each one's."""

    def keep_low(both: Column) -> Column:
        return _with(F.filter(both, lambda x: x < f"{LIMIT:0{DIGITS}x}"), lambda low: F.when(F.size(low) >= LEAST, low).otherwise(F.slice(both, 1, LEAST)))

    return _with(F.sort_array(F.array_union(a, b)), keep_low)


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edited copy of it, whose last quarter comes from the next document.

    The next document has the next larger id; after the last comes the first.
    NULL counts as empty text.  Of rows that repeat an id, the greatest text
    stands for the next document.  Rows without an id are left out.  Columns:
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).where("id IS NOT NULL")
    sizes = texts.groupBy("id").agg(F.max(F.length("text")).alias("chars"))
    order = number_rows(sizes, "id").checkpoint()
    follows = order.select(F.col("id").alias("asks"), F.floor(F.col("chars") / 4).cast("int").alias("take"),
                           (F.col("k") % F.lit(max(order.count(), 1)) + 1).alias("k"))
    asked = order.select("k", "id").join(follows, "k").drop("k")
    sketched = with_fingerprint(texts.join(asked, "id"), F.col("text"), "fingerprint")
    given = sketched.select(F.col("asks").alias("id"), F.struct(F.expr("left(text, take)").alias("patch"), F.col("fingerprint").alias("next")).alias("g"))
    given = given.groupBy("id").agg(F.max("g").alias("g")).select("id", "g.*")
    quarter = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.expr("left(text, length(text) - int(floor(length(text) / 4)))"), F.substring(F.col("patch"), F.lit(1), quarter))
    both = sketched.select("id", "text", "fingerprint").join(given, "id").select(
        "id", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"), "fingerprint", "next")
    done = with_fingerprint(both.withColumn("edited_sha256", F.sha2("edited", 256)), F.col("edited"), "edited_fingerprint").drop("edited")
    done = done.withColumn("own", hashes_of(F.col("fingerprint")))
    return done.select(F.col("id").alias("doc_id"), "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                       likeness(F.col("own"), hashes_of(F.col("edited_fingerprint"))).alias("near_edited"),
                       likeness(F.col("own"), hashes_of(F.col("next"))).alias("near_next"))
