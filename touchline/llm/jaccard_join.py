"""Link documents whose word 5-gram sets are similar, by a prefix-tree join over globally ordered sets.

Every document becomes the set of its distinct shingles, ordered from the
corpus's rarest to its most common.  Two similar sets share a shingle among
the rarest of both, at most a quarter of each and less the closer they are in
size, so only those are looked up across documents.  A passage that many
documents share is common and comes last, and so do the shingles of a large
group of near copies: those copies that differ too much to be linked don't
meet there.  Sets that may match are stored in a prefix tree, and a probing set
walks it once: the overlap found along a branch is shared by all sets below it,
and a branch ends where the remaining lengths can no longer reach the
similarity.

The join is exact.  Documents with equal sets form one class and are compared
once.  Similar sets share not just one but ``COMMON`` of the shingles looked up,
so unlike texts that meet in a single phrase are told apart by counting, before
anything else is read about them.  Shingles that few classes have give their
pairs at once.  Those of larger groups are kept as postings: while they would
make too many pairs, each class is compared with one hub, the one most of whose
rare shingles others have too.  That ties large groups of near copies together
in linear work.  Last, every pair is compared that still lies in different
groups.

Whole sets are large, so they are sent only for pairs that a small map of each
set can't tell apart, and for no pair twice.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.shared_keys import CELL_BITS, COUNTS, PACKED, Frequencies, bucket_count, count_rows, frequencies, pack, unpack
from touchline.llm.staging import keep
from touchline.llm.words import Words, mix, runs, whole, word_slices
from touchline.plans.chains import connected_labels

SHINGLE_WORDS = 5
PERCENT = 75
# Shingles that two similar sets share at least among those that both look up.
COMMON = 2
# Classes with a common shingle that are paired at once; their pairs take no more room than their postings.
PAIRED_AT_ONCE = 4
# Pairs for each posting that are compared without tying groups together first.
PAIRS_PER_POSTING = 8


def shingle_sets(words: Words, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Distinct shingle hashes of each document of a slice, ascending; one for the whole text below ``size`` words."""
    hashes = runs(words.hashes, size)
    for begin, end in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if end - begin >= size:
            yield np.unique(hashes[begin : end - size + 1])
        elif end > begin:
            yield np.array([whole(words.hashes[begin:end])])
        else:
            yield np.zeros(0, np.uint64)


def _class_of(shingles: np.ndarray) -> int:
    """The same positive number for equal sets; 0 for the empty set."""
    if not len(shingles):
        return 0
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))]))[0] >> np.uint64(1)) or 1


def parity_map(shingles: np.ndarray) -> bytes:
    """A bit for each of at least twice as many cells as shingles: whether an odd number of them falls into it."""
    cells = 2 << max(5, len(shingles).bit_length())
    counts = np.bincount((shingles & np.uint64(cells - 1)).astype(np.int64), minlength=cells)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def most_shared(a: bytes, b: bytes, total: int) -> int:
    """The most shingles that two sets of ``total`` shingles together can share, by their maps.

    Where the maps differ, one set has a shingle that the other lacks.  The
    larger map is folded to the size of the smaller one.
    """
    width = min(len(a), len(b)) // 8
    small, other = (np.bitwise_xor.reduce(np.frombuffer(m, np.uint64).reshape(-1, width)) for m in (a, b))
    return (total - int(np.bitwise_count(small ^ other).sum())) // 2


def rare_first(shingles: np.ndarray, table: Frequencies) -> np.ndarray:
    """Shingle keys whose ascending order is the global one: by corpus frequency level, then by hash."""
    level = table.level[table.cells(shingles)].astype(np.uint64)
    return np.sort((level << np.uint64(56)) | (shingles >> np.uint64(8)))


def prefix_length(size: int, percent: int = PERCENT) -> int:
    """How many of its rarest shingles a set of this size looks up, to meet every similar set in ``COMMON`` of them.

    Different sets that are similar share three shingles at least.
    """
    return min(size, size - -(-percent * size // 100) + COMMON)


def _profiles(texts: DataFrame) -> DataFrame:
    """One row per document (id, set size, class, parity map), and each task's shingle counts."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << CELL_BITS, dtype=np.int64)
        for batch in batches:
            sizes, classes, maps = [], [], []
            for words in word_slices(batch["text"], lower=True):
                sets = list(shingle_sets(words))
                sizes += [len(s) for s in sets]
                classes += [_class_of(s) for s in sets]
                maps += [parity_map(s) for s in sets]
                cells = np.concatenate(sets) >> np.uint64(64 - CELL_BITS)
                totals += np.bincount(cells.astype(np.int64), minlength=len(totals))
            empty = pa.nulls(batch.num_rows)
            yield pa.record_batch([batch["id"], pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()), pa.array(maps, pa.binary()),
                                   empty.cast(pa.int32()), empty.cast(pa.binary())], names=names)
        counts = count_rows(totals)
        empty = pa.nulls(counts.num_rows, pa.int64())
        yield pa.record_batch([empty, empty, empty, pa.nulls(counts.num_rows, pa.binary()), counts["part"], counts["counts"]], names=names)

    names = ["id", "size", "class", "map", "part", "counts"]
    return texts.mapInArrow(scan, "id long, size long, class long, map binary, " + COUNTS)


def _rare_postings(texts: DataFrame, table, buckets: int) -> DataFrame:
    """The rare end of every text's set, packed by shingle with the set's class; each task sends equal sets once.

    The spot is the set's size times 2**32 plus how many rarer shingles it has.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        freq = table.value
        for batch in batches:
            keys, spots, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], []
            for words in word_slices(batch["text"], lower=True):
                for shingles in shingle_sets(words):
                    name = _class_of(shingles)
                    if name and name not in seen:
                        seen.add(name)
                        keys.append(rare_first(shingles, freq)[: prefix_length(len(shingles))])
                        spots.append(np.arange(len(keys[-1])) + (len(shingles) << 32))
                        owners.append(name)
            flat = np.concatenate(keys)
            owner = np.repeat(np.array(owners, np.int64), [len(k) for k in keys[1:]])
            spread = freq.spread[freq.cells(flat << np.uint64(8))]
            yield pack(flat, owner, np.concatenate(spots), spread, buckets)

    return texts.mapInArrow(scan, PACKED)


def may_match(size: np.ndarray, reach: np.ndarray, b_size: np.ndarray, b_reach: np.ndarray) -> np.ndarray:
    """Whether two postings of a shingle may belong to similar sets."""
    return (100 * np.minimum(size, b_size) >= PERCENT * np.maximum(size, b_size)) & (size <= b_reach) & (b_size <= reach)


def _meetings(packed: DataFrame, buckets: int) -> DataFrame:
    """Where classes meet: (src, dst) for each shingle that few have, else (key, id, size, reach) for each of its postings.

    ``reach`` is the largest set that can be similar if it shares nothing rarer,
    given the shingle's spot: similar sets share PERCENT / (100 + PERCENT) of
    the sum of their sizes.  The pairs that are given at once may share up to
    ``COMMON`` - 1 rarer shingles.
    """

    def largest(size: np.ndarray, spot: np.ndarray) -> np.ndarray:
        return (100 + PERCENT) * (size - spot) // PERCENT - size

    def find(table: pa.Table) -> pa.Table:
        keys, owners, spots = unpack(table, spot=np.int64)
        bucket = table["bucket"][0].as_py()
        spread = bucket >= buckets
        order = np.argsort(keys, kind="stable")
        same = keys[order[1:]] == keys[order[:-1]]
        order = order[np.r_[False, same] | np.r_[same, False] | spread] if len(order) else order
        order = order[np.lexsort((spots[order], owners[order], keys[order]))]
        keys, owners, spots = keys[order], owners[order], spots[order]
        # Several tasks may have sent the same class.
        new = np.r_[True, (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1]) | (spots[1:] != spots[:-1])][: len(keys)]
        keys, owners, spots = keys[new], owners[new], spots[new]
        size, spot = spots >> 32, spots & 0xFFFFFFFF
        reach = largest(size, np.maximum(spot - (COMMON - 1), 0))
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
        members = np.diff(np.r_[first, len(keys)])
        many = np.repeat(members > PAIRED_AT_ONCE, members) | spread
        pairs = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for step in range(1, PAIRED_AT_ONCE):
            a, b = slice(None, -step), slice(step, None)
            met = (keys[a] == keys[b]) & ~many[a] & (owners[a] != owners[b]) & may_match(size[a], reach[a], size[b], reach[b])
            pairs.append((owners[a][met], owners[b][met]))
        src, dst = (np.concatenate(x) for x in zip(*pairs))
        names = (np.int64(bucket % buckets) << np.int64(32)) + keys[many].astype(np.int64)
        postings = pa.table({"key": names, "id": owners[many], "size": size[many], "reach": largest(size[many], spot[many])})
        return pa.concat_tables([postings, pa.table({"src": src, "dst": dst})], promote_options="default")

    return packed.groupBy("bucket").applyInArrow(find, "key long, id long, size long, reach long, src long, dst long")


def _stored_sets(texts: DataFrame, table) -> DataFrame:
    """(id, tokens): each text's class and set, most common shingle first, as bytes that sort in that order."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch["text"], lower=True):
                sets = list(shingle_sets(words))
                tokens = [(~rare_first(s, table.value))[::-1].astype(">u8").tobytes() for s in sets]
                yield pa.record_batch({"id": pa.array([_class_of(s) for s in sets], pa.int64()), "tokens": pa.array(tokens, pa.binary())})

    return texts.mapInArrow(scan, "id long, tokens binary")


def tree_matches(probe: bytes, stored: list[bytes], percent: int = PERCENT) -> list[int]:
    """Positions in ``stored`` of the sets whose Jaccard similarity with ``probe`` is at least ``percent`` / 100.

    Sorted, the sets are the leaves of their prefix tree from left to right;
    ``depth`` is where the next leaf leaves the branch walked so far, and
    ``overlap[d]`` the number of the probe's tokens among the first d of it.
    """
    wanted = np.frombuffer(probe, ">u8").astype(np.uint64)
    found: list[int] = []
    branch = np.zeros(0, np.uint64)
    overlap, known = np.zeros(1, np.int64), 0
    for k in sorted(range(len(stored)), key=stored.__getitem__):
        tokens = np.frombuffer(stored[k], ">u8").astype(np.uint64)
        reach = min(len(branch), len(tokens))
        differ = branch[:reach] != tokens[:reach]
        depth = int(differ.argmax()) if reach and differ.any() else reach
        known, branch = min(known, depth), tokens
        needed = -(-percent * (len(wanted) + len(tokens)) // (100 + percent))
        passed = int(np.searchsorted(wanted, tokens[known - 1], side="right")) if known else 0
        if overlap[known] + min(len(wanted) - passed, len(tokens) - known) < needed:
            continue
        rest = tokens[known:]
        spots = np.minimum(np.searchsorted(wanted, rest), len(wanted) - 1)
        overlap = np.concatenate([overlap[: known + 1], overlap[known] + np.cumsum(wanted[spots] == rest)])
        known = len(tokens)
        if overlap[known] >= needed:
            found.append(k)
    return found


def _plausible(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The (src, dst) pairs whose ``classes`` (id, size, map) allow that their sets are similar."""

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = (batch["size"].to_numpy() + batch["b_size"].to_numpy()).tolist()
            shared_most = [most_shared(a, b, n) for a, b, n in zip(batch["map"].to_pylist(), batch["b_map"].to_pylist(), total)]
            hits = [k for k, (most, n) in enumerate(zip(shared_most, total)) if (100 + PERCENT) * most >= PERCENT * n]
            yield pa.record_batch({c: batch[c].take(pa.array(hits, pa.int64())) for c in ("src", "dst")})

    both = pairs.join(classes.select(F.col("id").alias("dst"), "size", "map"), "dst").join(
        classes.select(F.col("id").alias("src"), F.col("size").alias("b_size"), F.col("map").alias("b_map")), "src")
    return both.select("src", "dst", "size", "map", "b_size", "b_map").mapInArrow(check, "src long, dst long")


def _matching(pairs: DataFrame, texts: DataFrame, classes: DataFrame, table) -> DataFrame:
    """The (src, dst) pairs of classes whose sets are similar; rows of one ``src`` arrive together and share a tree.

    ``pairs`` must be stored, so that the planner sees how many there are and
    needn't shuffle all texts for a few.
    """
    paired = pairs.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    heads = keep(classes.select("id", "head").join(paired, "id", "left_semi").select(F.col("head").alias("id")).distinct(), "paired-ids")
    some = keep(_stored_sets(texts.join(heads, "id", "left_semi"), table), "shingle-sets")
    joined = pairs.join(some.select(F.col("id").alias("dst"), F.col("tokens").alias("stored")), "dst").join(
        some.select(F.col("id").alias("src"), F.col("tokens").alias("probe")), "src"
    )

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            src, dst = batch["src"].to_numpy(), batch["dst"].to_numpy()
            order = np.argsort(src, kind="stable")
            hits: list[int] = []
            for rows in np.split(order, np.flatnonzero(np.diff(src[order])) + 1):
                if len(rows):
                    stored = [batch["stored"][i].as_py() for i in rows.tolist()]
                    hits += rows[tree_matches(batch["probe"][int(rows[0])].as_py(), stored)].tolist()
            yield pa.record_batch({"src": src[hits], "dst": dst[hits]})

    return joined.select("src", "dst", "probe", "stored").mapInArrow(check, "src long, dst long")


# Whether two postings (id, size, reach) and (b_id, b_size, b_reach) of a shingle may belong to similar sets.
_MAY_MATCH = f"100 * least(size, b_size) >= {PERCENT} * greatest(size, b_size) AND size <= b_reach AND b_size <= reach"


def _grouped(postings: DataFrame, labels: DataFrame) -> DataFrame:
    """``postings`` of shingles that documents of several groups have, with their group as ``label``."""
    placed = postings.join(labels.withColumnRenamed("node", "id"), "id", "left").withColumn("label", F.coalesce("label", "id"))
    open_keys = placed.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("key")
    return placed.join(open_keys, "key", "left_semi")


def _fitting(postings: DataFrame) -> DataFrame:
    """``postings`` without those that no set with their shingle can match, by the sizes and reaches found there."""
    limits = postings.groupBy("key").agg(F.min("size").alias("least"), F.max("reach").alias("furthest"))
    return postings.join(limits, "key").where(f"reach >= least AND size <= furthest AND 100 * reach >= {PERCENT} * size").select(*postings.columns)


def _hub_pairs(postings: DataFrame) -> DataFrame:
    """For each document, the hub of another group that it shares most shingles with."""
    weight = postings.groupBy("id").agg((F.count("*") / F.max("size")).alias("weight"))
    hubs = postings.join(weight, "id").groupBy("key").agg(F.max_by(F.struct("id", "size", "reach", "label"), F.struct("weight", "id")).alias("h")).select(
        "key", *[F.col(f"h.{c}").alias(f"b_{c}") for c in ("id", "size", "reach", "label")])
    counted = postings.join(hubs, "key").where(f"label != b_label AND {_MAY_MATCH}").groupBy("id", "b_id").count()
    return counted.groupBy("id").agg(F.max_by("b_id", F.struct("count", "b_id")).alias("src")).select("src", F.col("id").alias("dst"))


def _open_pairs(postings: DataFrame) -> DataFrame:
    """All pairs of classes of different groups that may be similar, once for every shingle that can be the rarest they share.

    A near copy with too many changes to match the original has those first in
    its order, so it doesn't meet the other copies in the original's shingles.

    Where one group holds most classes of a shingle, its members are paired
    only with the others.
    """
    largest = postings.groupBy("key", "label").count().groupBy("key").agg(F.max_by("label", F.struct("count", "label")).alias("largest"))
    several = postings.join(largest, "key")
    a, b = several.where("label != largest"), several.select("key", *[F.col(c).alias(f"b_{c}") for c in ("id", "size", "reach", "label")])
    # A pair outside the largest group is met from both sides, and counted from one.
    once = "label != b_label AND (b_label = largest OR id < b_id)"
    return a.join(b, "key").where(f"{once} AND {_MAY_MATCH}").select(F.least("id", "b_id").alias("src"), F.greatest("id", "b_id").alias("dst"))


def _met_often(pairs: DataFrame, open_pairs: DataFrame, postings: DataFrame) -> DataFrame:
    """The (src, dst) pairs that share ``COMMON`` of the shingles looked up.

    ``pairs`` has a row for each shingle that few classes have.  What two
    classes share of the others is counted in their ``postings``, pair by pair.
    """
    met = keep(pairs.withColumn("n", F.lit(1)).unionByName(open_pairs.withColumn("n", F.lit(0))).groupBy("src", "dst").agg(
        F.sum("n").alias("n")), "met-pairs")
    rare = met.where(F.col("n") < COMMON)
    held = postings.groupBy("id").agg(F.collect_set("key").alias("keys"))
    for end in ("src", "dst"):
        rare = rare.join(held.select(F.col("id").alias(end), F.col("keys").alias(f"{end}_keys")), end)
    more = rare.where(F.col("n") + F.size(F.array_intersect("src_keys", "dst_keys")) >= COMMON)
    return met.where(F.col("n") >= COMMON).select("src", "dst").unionByName(more.select("src", "dst"))


def _crowding(postings: DataFrame) -> float:
    """How many pairs ``_open_pairs`` compares at most for each posting."""
    held = postings.groupBy("key", "label").count().groupBy("key").agg(F.sum("count").alias("n"), F.max("count").alias("most"))
    return held.agg(F.sum(F.col("n").cast("double") * (F.col("n") - F.col("most"))) / F.sum("n")).first()[0] or 0.0


def _apart(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """The (src, dst) pairs that do not yet lie in one group."""
    for end in ("src", "dst"):
        pairs = pairs.join(labels.select(F.col("node").alias(end), F.col("label").alias(f"{end}_label")), end, "left")
    return pairs.where("coalesce(src_label, src) != coalesce(dst_label, dst)").select("src", "dst")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    A-Z count as a-z.  ``component_id`` is the smallest id reachable over
    links of at least 75 % Jaccard similarity.  Texts of one to four words
    have one shingle, the whole text.  NULL, empty and blank texts have none,
    link to nothing and keep their own id.  Rows that repeat an id count as
    one document when linking.  Rows without an id link to nothing and have
    no component.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    known = texts.where("id IS NOT NULL")
    profiles = keep(_profiles(texts), "shingle-profiles")
    counts = frequencies(profiles.where("part IS NOT NULL").select("part", "counts"))
    table, buckets = spark.sparkContext.broadcast(counts), bucket_count(docs, counts.total)
    sizes = profiles.where("part IS NULL").select("id", "size", "class")
    classes = keep(profiles.where("size > 0 AND id IS NOT NULL").groupBy(F.col("class").alias("id")).agg(
        F.min("id").alias("head"), F.first("size").alias("size"), F.first("map").alias("map")), "shingle-classes")

    met = keep(_meetings(_rare_postings(known, table, buckets), buckets), "shared-shingles")
    postings = met.where("key IS NOT NULL").select("key", "id", "size", "reach")
    grouped = _fitting(postings).withColumn("label", F.col("id"))
    links, labels, compared = None, None, spark.createDataFrame([], "src long, dst long")
    before, crowding, tried = math.inf, _crowding(grouped), 0
    # A round that hardly ties anything together is the last, and one with hardly any new pairs leaves them to the comparison of all.
    while PAIRS_PER_POSTING < crowding < 0.9 * before:
        pairs = keep(_plausible(_hub_pairs(grouped).join(compared, ["src", "dst"], "left_anti"), classes), "pairs")
        earlier, tried = tried, pairs.count()
        if 10 * tried <= earlier:
            break
        compared = compared.unionByName(pairs).unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        new = keep(_matching(pairs, known, classes, table), "near-copies")
        if new.isEmpty():
            break
        links = new if links is None else links.unionByName(new)
        labels = connected_labels(links)
        # Groups only grow, so a shingle that lies within one group is done with, and each round reads what the last one left.
        grouped = keep(_grouped(grouped.drop("label"), labels), "open-shingles")
        before, crowding = crowding, _crowding(grouped)
    often = _met_often(met.where("src IS NOT NULL").select("src", "dst"), _open_pairs(grouped), postings)
    if labels is not None:
        often = _apart(often, labels).join(compared, ["src", "dst"], "left_anti")
    pairs = keep(_plausible(often, classes), "pairs")
    last = keep(_matching(pairs, known, classes, table), "further-links")
    links = last if links is None else links.unionByName(last)
    heads = classes.select("id", "head")
    for end in ("src", "dst"):
        links = links.join(heads.withColumnRenamed("id", end), end).drop(end).withColumnRenamed("head", end)
    members = heads.join(connected_labels(links).withColumnRenamed("node", "head"), "head", "left").select(
        F.col("id").alias("class"), F.coalesce("label", "head").alias("component"))
    return sizes.join(members, "class", "left").select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
