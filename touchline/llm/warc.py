"""Write pages as WARC archives and read WARC archives back, however Spark splits the files.

A reader that starts in the middle of an archive finds record starts by their
magic line, but a payload may hold that line too.  So every task only reports
candidates: where a magic line stands, and where the record it would start
must end.  Candidates that follow one another form runs; from the run at the
start of each file, pointer jumping marks the runs that are reached.  Magic
lines that no chain from the file's start reaches are payload bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.staging import keep, new_folder

MAGIC = "WARC/1.0\r\n"
BLANK_LINE = "\r\n\r\n"
# RFC 4648 base-32 letters, and the digits that base-32 numbers are written with.
BASE32_LETTERS, NUMBER_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base 32, as archives name payloads."""
    pieces = [F.lpad(F.conv(F.substring(F.sha1(payload), 10 * k + 1, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*pieces), NUMBER_DIGITS, BASE32_LETTERS)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", body_col: str = "html",
                   least_bytes: int = 0) -> None:
    """One record per row under ``folder``; of equal payloads, only that of the largest id is stored.

    The others become revisit records that name it.  Payloads below
    ``least_bytes`` are always stored.  A NULL body is an empty payload, a
    NULL url leaves out its header.  Rows without an id are stored in full.
    Rows may repeat an id; each keeps its own payload.
    """
    body = F.encode(F.coalesce(F.col(body_col), F.lit("")), "utf-8")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), body.alias("body")).withColumn(
        "digest", payload_digest(F.col("body")))
    named = rows.where(F.octet_length("body") >= least_bytes).select("id", "digest")
    newest = named.groupBy("digest").agg(F.max("id").alias("stored"), F.count("*").alias("copies")).where("copies > 1")
    revisits = keep(named.join(newest, "digest").where("id < stored").select("id", "digest", "stored").distinct(), "revisits")
    stored = F.col("stored").isNull()
    header = F.concat_ws(
        "\r\n",
        F.concat(F.lit("WARC/1.0\r\nWARC-Type: "), F.when(stored, "response").otherwise("revisit")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.col("id"), F.lit(">")),
        F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("stored"), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]+", " ")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.concat(F.lit("X-Payload-Length: "), F.octet_length("body")),
        F.concat(F.lit("Content-Length: "), F.when(stored, F.octet_length("body")).otherwise(0)),
    )
    record = F.concat(header, F.lit(BLANK_LINE), F.when(stored, F.decode("body", "utf-8")).otherwise(""))
    rows.join(revisits, ["id", "digest"], "left").select(record.alias("value")).write.option("lineSep", BLANK_LINE).text(folder)


def _segments(spark: SparkSession, folder: str, *more: Column) -> DataFrame:
    """What lies between magic lines, with its place: file, block of the file, and bytes since the block's first segment."""
    lines = spark.read.option("lineSep", MAGIC).text(folder).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.octet_length("value").cast("long").alias("size"), *more)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, reached = None, 0
        for batch in batches:
            steps = batch["size"].to_numpy() + len(MAGIC)
            at = np.zeros(len(steps), np.int64)
            for k, (file, block, step) in enumerate(zip(batch["file"].to_pylist(), batch["block"].to_pylist(), steps.tolist())):
                if (file, block) != current:
                    current, reached = (file, block), 0
                at[k] = reached
                reached += step
            yield pa.record_batch([*batch.columns, pa.array(at)], names=[*batch.schema.names, "at"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in lines.schema.fields)
    return lines.mapInArrow(place, f"{kinds}, at long")


def _field(header: Column, name: str) -> Column:
    return F.nullif(F.regexp_extract(header, rf"(?imd)^{name}:[ \t]*(.*?)[ \t]*\r?$", 1), F.lit(""))


def _reached(candidates: DataFrame) -> DataFrame:
    """``candidates`` (file, start, next) with ``real``: whether the chain from the file's start gets there."""
    line = Window.partitionBy("file").orderBy("start")
    runs = candidates.withColumn("breaks", F.coalesce(F.lag("next").over(line) != F.col("start"), F.lit(True)).cast("int")).withColumn(
        "run", F.sum("breaks").over(line))
    ends = runs.groupBy("file", "run").agg(F.max_by("next", "start").alias("exit"))
    steps = ends.join(runs.select("file", F.col("start").alias("exit"), F.col("run").alias("to")), ["file", "exit"]).select(
        "file", "run", "to", "exit").checkpoint()
    first = runs.where("start = 0").select("file", "run")
    reached, jumps, known = first.checkpoint(), steps.select("file", "run", "to"), -1
    while (count := reached.count()) != known:
        known = count
        further = reached.join(jumps, ["file", "run"]).select("file", F.col("to").alias("run"))
        reached = reached.union(further).distinct().checkpoint()
        jumps = jumps.join(jumps.select("file", F.col("run").alias("to"), F.col("to").alias("then")), ["file", "to"]).select(
            "file", "run", F.col("then").alias("to")).checkpoint()
    entries = first.withColumn("entry", F.lit(0).cast("long")).unionByName(
        steps.join(reached, ["file", "run"]).select("file", F.col("to").alias("run"), F.col("exit").alias("entry")))
    entries = entries.groupBy("file", "run").agg(F.min("entry").alias("entry"))
    return runs.join(entries, ["file", "run"], "left").withColumn("real", F.coalesce(F.col("start") >= F.col("entry"), F.lit(False)))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """(header, payload) of every record under ``folder``: uncompressed WARC 1.0 files of any size.

    Payloads come back byte for byte, magic lines inside them included.
    """
    header = F.substring_index("value", BLANK_LINE, 1)
    body_at = F.octet_length(header) + len(BLANK_LINE)
    parts = keep(_segments(spark, folder, body_at.cast("long").alias("body_at"),
                           _field(header, "Content-Length").try_cast("long").alias("length")), "warc-candidates")
    blocks = parts.groupBy("file", "block").agg(F.max(F.col("at") + F.col("size") + len(MAGIC)).alias("bytes"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("base", F.coalesce(F.sum("bytes").over(before), F.lit(0))).drop("bytes")
    placed = parts.join(blocks, ["file", "block"]).withColumn("start", F.col("base") + F.col("at") - len(MAGIC)).where("start >= 0")
    chain = _reached(placed.withColumn("next", F.expr(f"start + {len(MAGIC)} + body_at + length + {len(BLANK_LINE)}")))
    owner = F.last(F.when(F.col("real"), F.col("start")), ignorenulls=True).over(Window.partitionBy("file").orderBy("start"))
    follower = F.lead(~F.col("real")).over(Window.partitionBy("file").orderBy("start"))
    broken = keep(chain.withColumn("owner", owner).withColumn("more", F.coalesce(follower, F.lit(False))).where("more OR NOT real").select(
        "file", "block", "at", "owner"), "warc-split-records")

    # What stands before the first magic line of a file is no record.
    segments = _segments(spark, folder, F.col("value").cast("binary").alias("value")).where("block > 0 OR at > 0")
    whole = segments.join(broken, ["file", "block", "at"], "left_anti").select("value")
    pieces = segments.join(broken.where("owner IS NOT NULL"), ["file", "block", "at"]).groupBy("file", "owner").agg(
        F.sort_array(F.collect_list(F.struct("block", "at", "value"))).alias("pieces"))
    joined = F.aggregate(F.slice("pieces", 2, F.greatest(F.size("pieces") - 1, F.lit(0))), F.element_at("pieces", 1)["value"],
                         lambda text, piece: F.concat(text, F.lit(MAGIC).cast("binary"), piece["value"]))
    records = whole if broken.isEmpty() else whole.unionByName(pieces.select(joined.alias("value")))
    header = F.substring_index(F.col("value").cast("string"), BLANK_LINE, 1)
    length = _field(header, "Content-Length").try_cast("int")
    return records.select(header.alias("header"), F.substring("value", F.octet_length(header) + len(BLANK_LINE) + 1, length).alias("payload"))


def archived_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Archive ``pages``, read the archives back, and describe each record's full payload."""
    spark = pages.sparkSession
    folder = folder or new_folder(spark, "archives")
    write_archives(pages, folder)
    records = read_archives(spark, folder)
    page = lambda name: F.regexp_extract(_field(F.col("header"), name), r"urn:page:(-?\d+)", 1).try_cast("long")
    revisit = _field(F.col("header"), "WARC-Type") == "revisit"
    return records.select(
        page("WARC-Record-ID").alias("page_id"),
        F.when(revisit, _field(F.col("header"), "X-Payload-Length").cast("long")).otherwise(F.octet_length("payload").cast("long")).alias("payload_bytes"),
        F.when(revisit, F.substring_index(_field(F.col("header"), "WARC-Payload-Digest"), ":", -1)).otherwise(
            payload_digest(F.col("payload"))).alias("payload_digest"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
    )
