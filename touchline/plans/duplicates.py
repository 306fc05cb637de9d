"""Players who seem to be registered twice, under slightly different names or dates of birth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.text import plain_name
from touchline.operators.joins import shuffled
from touchline.plans.chains import connected_labels

EDITS = 2


def _piece(name: Column, length: Column, nth: int, shift: int) -> Column:
    """``name``'s letters where piece ``nth`` of a name of ``length`` letters would lie, moved by ``shift``; NULL outside the name."""
    start = F.floor(length * nth / (EDITS + 1))
    size = F.floor(length * (nth + 1) / (EDITS + 1)) - start
    inside = (length >= 0) & (start + shift >= 0) & (start + shift + size <= F.char_length(name))
    text = F.substring(name, (start + shift + 1).cast("int"), size.cast("int"))
    return F.when(inside, F.xxhash64(length.cast("int"), F.lit(nth), text))


def _own_pieces(name: Column) -> Column:
    """Keys of a name cut into one piece more than the edits allowed, so that one piece survives them."""
    return F.array(*[_piece(name, F.char_length(name), nth, 0) for nth in range(EDITS + 1)])


def _pieces_of_shorter(name: Column) -> Column:
    """Keys that any name up to ``EDITS`` letters shorter, and that many edits away, has among its own pieces.

    At least one surviving piece has no more edits before it than pieces, and
    no more after it than pieces.  That bounds how far it can have moved.
    """
    keys = []
    for longer in range(EDITS + 1):
        for nth in range(EDITS + 1):
            after = EDITS - nth
            for shift in range(max(-nth, longer - after), min(nth, longer + after) + 1):
                keys.append(_piece(name, F.char_length(name) - longer, nth, shift))
    return F.array_compact(F.array(*keys))


def _dates_but_one_part(dob: Column) -> Column:
    """Keys of a date with its year, month or day left out in turn."""
    y, m, d = F.year(dob), F.month(dob), F.day(dob)
    none = F.lit(0)
    return F.array(F.struct(none.alias("y"), m.alias("m"), d.alias("d")), F.struct(y.alias("y"), none.alias("m"), d.alias("d")),
                   F.struct(y.alias("y"), m.alias("m"), none.alias("d")))


def duplicate_players(player: DataFrame) -> DataFrame:
    """Players matching another: their group, its size, and how many players they match directly.

    Two players match if at most one part of their dates of birth differs and
    at most two edits turn one name into the other; case and white space
    around and between names don't count.

    Equal entries are counted once as one entry.  Different ones are compared
    only if they share two parts of the date and a piece of the name in
    nearly the same place, which every match does.
    """
    entries = player.where("dob IS NOT NULL AND name IS NOT NULL").groupBy(plain_name("name").alias("name"), "dob").agg(
        F.min("player_id").alias("entry"), F.count("*").alias("players")).checkpoint()

    def keyed(pieces: Column, side: str) -> DataFrame:
        spread = entries.select("entry", "name", "dob", F.explode(F.array_distinct(pieces)).alias("piece"))
        return spread.select(F.struct("entry", "name", "dob").alias(side), "piece", F.explode(_dates_but_one_part(F.col("dob"))).alias("date"))

    name = F.col("name")
    met = keyed(_own_pieces(name), "a").join(shuffled(keyed(_pieces_of_shorter(name), "b")), ["piece", "date"]).where("a.entry <> b.entry")
    links = met.where(F.levenshtein("a.name", "b.name", EDITS) >= 0).select(
        F.least("a.entry", "b.entry").alias("src"), F.greatest("a.entry", "b.entry").alias("dst")).distinct().checkpoint()
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    linked = both.join(shuffled(entries.select(F.col("entry").alias("dst"), "players")), "dst").groupBy(F.col("src").alias("entry")).agg(
        F.sum("players").alias("others"))
    labels = connected_labels(links).toDF("entry", "group_id")
    found = entries.join(shuffled(linked), "entry", "left").join(shuffled(labels), "entry", "left").select(
        "name", "dob", "players", F.coalesce("group_id", "entry").alias("group_id"),
        (F.col("players") - 1 + F.coalesce("others", F.lit(0))).alias("matches")).where("matches > 0")
    sizes = found.groupBy("group_id").agg(F.sum("players").alias("group_size"))
    rows = player.select("player_id", plain_name("name").alias("name"), "dob")
    return rows.join(shuffled(found.join(shuffled(sizes), "group_id")), ["name", "dob"]).select("player_id", "group_id", "group_size", "matches")
