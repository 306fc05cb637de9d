"""Cut every byte of a text that belongs to 100 bytes which already stand earlier in the corpus.

A suffix array of a whole corpus needs a row per byte, so suffixes are sorted
only where they can matter.  Every window of 100 bytes names the 32 bytes in
it with the smallest hash as its anchor; equal windows name equal anchors, and
the consecutive windows that share an anchor form its context.  Only one
posting per context is shuffled.  A context that stands earlier as a whole is a
repeat.  Of the others, those whose anchor occurs elsewhere send their bytes to
one task per anchor, where the suffixes at all their windows are sorted:
prefix hashes and a binary search give the common extension of two suffixes,
which orders them in a merge sort, and neighbours that agree in 100 bytes are
compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.shared_keys import CELL_BITS, COUNTS, Frequencies, bucket_count, count_rows, frequencies
from touchline.llm.staging import with_own_ids
from touchline.llm.words import mix

MATCH = 100
GRAM = 32
# Window starts of one text that are hashed at a time.
SLICE = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_VALUES = np.random.Generator(np.random.PCG64(20240102)).integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACE_BITS = np.uint64(28)


class PrefixHashes:
    """Polynomial hashes of any substring of ``data`` from one pass over it."""

    _up, _down = np.ones(1, np.uint64), np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        size = len(data) + 1
        if len(PrefixHashes._up) < size:
            powers = []
            for base in (_BASE, _INVERSE):
                factors = np.full(max(size, SLICE + MATCH), base)
                factors[0] = 1
                powers.append(np.multiply.accumulate(factors))
            PrefixHashes._up, PrefixHashes._down = powers
        self.sums = np.zeros(size, np.uint64)
        np.cumsum(_VALUES[data] * self._up[: size - 1], out=self.sums[1:])

    def of(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        return (self.sums[starts + sizes] - self.sums[starts]) * self._down[starts]


class Contexts(NamedTuple):
    """Runs of consecutive windows with the same anchor: hash of the anchor, hash of all their bytes, first window, windows."""

    anchor: np.ndarray
    content: np.ndarray
    start: np.ndarray
    windows: np.ndarray


def contexts(data: np.ndarray) -> Contexts:
    """The contexts of one text, hashed a slice at a time."""
    parts = [_contexts(data[s : s + SLICE + MATCH - 1], s) for s in range(0, max(len(data) - MATCH + 1, 0), SLICE)]
    return Contexts(*map(np.concatenate, zip(*parts))) if parts else Contexts(*np.zeros((2, 0), np.uint64), *np.zeros((2, 0), np.int64))


def _contexts(data: np.ndarray, offset: int) -> Contexts:
    hashes, reach = PrefixHashes(data), MATCH - GRAM + 1
    grams = mix((hashes.sums[GRAM:] - hashes.sums[:-GRAM]) * hashes._down[: len(data) - GRAM + 1])
    # The smallest hash of each window; of equal ones, the leftmost.
    least, width = (grams >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(grams), dtype=np.uint64), 1
    while width < reach:
        step = min(width, reach - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    anchor = (least & np.uint64((1 << 28) - 1)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    windows = np.diff(np.r_[first, len(anchor)])
    content = mix(hashes.of(first, windows + MATCH - 1) + windows.astype(np.uint64))
    return Contexts(grams[anchor[first]], content, first + offset, windows)


def _no_later(data: np.ndarray, hashes: PrefixHashes, a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Whether the suffix at ``a`` sorts before that at ``b``, or agrees with it in ``size`` bytes."""
    low, high = np.zeros(len(a), np.int64), np.full(len(a), size)
    while (low < high).any():
        middle = (low + high + 1) >> 1
        same = hashes.of(a, middle) == hashes.of(b, middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    at = np.minimum(low, size - 1)
    return (low == size) | (data[a + at] < data[b + at])


def suffix_order(data: np.ndarray, hashes: PrefixHashes, starts: np.ndarray, size: int = MATCH) -> np.ndarray:
    """Positions in ``starts`` by the first ``size`` bytes of the suffixes there.

    Suffixes that differ in eight bytes are told apart by those; the others
    are merge-sorted, all runs of a width at once: each suffix of a right run
    finds its place in the left one by binary search.
    """
    head = np.zeros(len(starts), np.uint64)
    for k in range(min(8, size)):
        head = (head << np.uint64(8)) | data[starts + k]
    order = np.argsort(head, kind="stable")
    fresh = np.flatnonzero(np.r_[True, np.diff(head[order]) != 0][: len(order)])
    sizes = np.diff(np.r_[fresh, len(order)])
    inner, width = np.arange(len(order)) - np.repeat(fresh, sizes), 1
    while width < sizes.max(initial=0):
        is_right = inner // width % 2 == 1
        right = np.flatnonzero(is_right)
        left = right - inner[right] % (2 * width)
        low, high = np.zeros(len(right), np.int64), np.full(len(right), width)
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) >> 1
            before = _no_later(data, hashes, starts[order[left[open_] + middle]], starts[order[right[open_]]], size)
            low[open_], high[open_] = np.where(before, middle + 1, low[open_]), np.where(before, high[open_], middle)
        place = left + low + inner[right] % width
        merged, free = np.empty_like(order), np.ones(len(order), bool)
        merged[place], free[place] = order[right], False
        merged[free] = order[~is_right]
        order, width = merged, 2 * width
    return order


def first_windows(data: np.ndarray, starts: np.ndarray, owner: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which of the windows at ``starts`` have no equal one with a smaller (owner, place)."""
    first = np.ones(len(starts), bool)
    hashes = PrefixHashes(data)
    content = hashes.of(starts, MATCH)
    by_hash = np.argsort(content, kind="stable")
    same = np.diff(content[by_hash]) == 0
    # A window whose hash is alone has no partner and needn't be sorted.
    paired = by_hash[np.r_[same, False] | np.r_[False, same]] if len(same) else by_hash[:0]
    order = paired[suffix_order(data, hashes, starts[paired])]
    if not len(order):
        return first
    at = starts[order]
    equal = np.ones(len(at) - 1, bool)
    for k in range(MATCH):
        equal &= data[at[1:] + k] == data[at[:-1] + k]
    group = np.cumsum(np.r_[True, ~equal])
    ranked = order[np.lexsort((place[order], owner[order], group))]
    first[ranked] = np.r_[True, ~equal]
    return first


def _planes(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second ones, and so on, which compress better."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _from_planes(column: pa.ChunkedArray, kind: type[np.generic]) -> np.ndarray:
    size = np.dtype(kind).itemsize
    parts = [np.frombuffer(x, np.uint8).reshape(size, -1).T for x in column.to_pylist()]
    return np.ascontiguousarray(np.concatenate(parts)).reshape(-1).view(kind)


def _by_bucket(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per bucket, with its values of every column."""
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.r_[True, np.diff(bucket[order]) != 0][: len(order)])
    packed = {name: [_planes(np.ascontiguousarray(x)) for x in np.split(values[order], cuts[1:])] if len(order) else []
              for name, values in columns.items()}
    return pa.record_batch({"bucket": pa.array(bucket[order][cuts], pa.int32()), **{n: pa.array(x, pa.binary()) for n, x in packed.items()}})


# What the windows of a context are: all repeats, to be compared under their anchor, or, for a very common anchor, one by one.
WHOLE, PART, SINGLE = 0, 1, 2


def _anchor_counts(texts: DataFrame) -> DataFrame:
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            for group in _grouped(batch):
                totals += np.bincount((group[0].anchor >> np.uint64(64 - CELL_BITS)).astype(np.int64), minlength=len(totals))
        yield count_rows(totals)

    return texts.select("id", "text").mapInArrow(scan, COUNTS)


def _grouped(batch: pa.RecordBatch) -> Iterator[tuple[Contexts, np.ndarray]]:
    """(contexts, their document ids) of a batch, for some megabytes of text at a time."""
    found, size = [], 0
    for row, (owner, text) in enumerate(zip(batch["id"].to_pylist(), batch["text"].cast(pa.large_binary())), 1):
        data = np.frombuffer(text.as_buffer() or b"", np.uint8)
        if len(data) >= MATCH:
            found.append((owner, contexts(data)))
            size += len(data)
        if found and (size >= 1 << 25 or row == batch.num_rows):
            yield Contexts(*map(np.concatenate, zip(*(c for _, c in found)))), np.repeat([o for o, _ in found], [len(c.start) for _, c in found])
            found, size = [], 0


def _marks(texts: DataFrame, table: Broadcast[Frequencies], buckets: int) -> DataFrame:
    """(id, marks): each text's contexts that may hold repeats, packed as (group of the anchor, first window, windows, what they are)."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found, owners in _grouped(batch):
                spread = table.value.spread[table.value.cells(found.anchor)]
                bucket = (found.anchor % np.uint64(buckets)).astype(np.int64)
                wide = spread > 1
                bucket[wide] += buckets * (1 + owners[wide] % spread[wide])
                yield _by_bucket(bucket, anchors=(found.anchor // np.uint64(buckets)).astype(np.uint32), contents=found.content, owners=owners,
                                 places=(found.start << 7) | found.windows)

    def settle(rows: pa.Table) -> pa.Table:
        common = rows["bucket"][0].as_py() >= buckets
        anchor, content, owner, place = (_from_planes(rows[c], t) for c, t in (
            ("anchors", np.uint32), ("contents", np.uint64), ("owners", np.int64), ("places", np.int64)))
        order = np.lexsort((place, owner, content, anchor))
        anchor, content, owner, place = anchor[order], content[order], owner[order], place[order]
        new_anchor = np.r_[True, anchor[1:] != anchor[:-1]]
        head = new_anchor | np.r_[True, content[1:] != content[:-1]]
        group = np.cumsum(new_anchor) - 1
        several = common | (np.bincount(group, weights=head) > 1)[group]
        kind = np.where(head, SINGLE if common else PART, WHOLE)
        marks = (anchor.astype(np.int64) % (1 << 23) << 40) | (place << 2) | kind
        kept = ~head | several
        return pa.table({"id": owner[kept], "mark": marks[kept]})

    packed = texts.select("id", "text").mapInArrow(scan, "bucket int, anchors binary, contents binary, owners binary, places binary")
    return packed.groupBy("bucket").applyInArrow(settle, "id long, mark long").groupBy("id").agg(F.collect_list("mark").alias("marks"))


def _unpacked(marks: np.ndarray) -> tuple[np.ndarray, ...]:
    """(group, first window, windows, kind)"""
    return marks >> 40, marks >> 9 & 0x7FFFFFFF, marks >> 2 & 127, marks & 3


def _first_runs(marked: DataFrame, buckets: int) -> DataFrame:
    """(id, firsts): runs of windows in compared contexts that stand nowhere earlier, packed as (first window, windows)."""

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[int, bytes, int, int, int]] = []
            singles: dict[bytes, tuple[int, int]] = {}
            for owner, text, marks in zip(batch["id"].to_pylist(), batch["text"].cast(pa.large_binary()), batch["marks"]):
                group, start, windows, kind = _unpacked(marks.values.to_numpy())
                some = np.flatnonzero(kind != WHOLE)
                data = memoryview(text.as_buffer()) if len(some) else b""
                for g, s, n, k in zip(*(x[some].tolist() for x in (group, start, windows, kind))):
                    if k == PART:
                        rows.append((g % buckets, bytes(data[s : s + n + MATCH - 1]), owner, s, n))
                    else:
                        for w in range(s, s + n):
                            window = bytes(data[w : w + MATCH])
                            singles[window] = min(singles.get(window, (owner, w)), (owner, w))
            rows += [(buckets + crc32(window) % buckets, window, owner, w, 1) for window, (owner, w) in singles.items()]
            rows.sort(key=lambda r: r[0])
            bucket, text, *numbers = zip(*rows) if rows else ((),) * 5
            cuts = np.flatnonzero(np.r_[True, np.diff(bucket) != 0][: len(rows)]).tolist()
            yield pa.record_batch({
                "bucket": pa.array([bucket[c] for c in cuts], pa.int32()),
                "text": pa.array([b"".join(text[a:b]) for a, b in zip(cuts, [*cuts[1:], len(rows)])], pa.binary()),
                **{name: pa.array([np.array(x[a:b], np.int64).tobytes() for a, b in zip(cuts, [*cuts[1:], len(rows)])], pa.binary())
                   for name, x in zip(("owners", "starts", "windows"), numbers)}})

    def settle(rows: pa.Table) -> pa.Table:
        data = np.frombuffer(b"".join(rows["text"].to_pylist()), np.uint8)
        owner, start, windows = (np.frombuffer(b"".join(rows[c].to_pylist()), np.int64) for c in ("owners", "starts", "windows"))
        begins = np.cumsum(windows + MATCH - 1) - windows - MATCH + 1
        step = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        segment = np.repeat(np.arange(len(windows)), windows)
        first = first_windows(data, begins[segment] + step, owner[segment], start[segment] + step)
        opens = np.flatnonzero(first & (np.r_[True, ~first[:-1]] | (step == 0)))
        closes = np.flatnonzero(first & (np.r_[~first[1:], True] | (step == windows[segment] - 1)))
        return pa.table({"id": owner[segment[opens]], "run": (start[segment[opens]] + step[opens] << 7) | (closes - opens + 1)})

    sent = marked.mapInArrow(send, "bucket int, text binary, owners binary, starts binary, windows binary")
    return sent.groupBy("bucket").applyInArrow(settle, "id long, run long").groupBy("id").agg(F.collect_list("run").alias("firsts"))


def removed_spans(marks: np.ndarray, firsts: np.ndarray, size: int) -> np.ndarray:
    """(start, end) of each run of bytes to remove from a text of ``size`` bytes."""
    _, start, windows, _ = _unpacked(marks)
    level = np.zeros(size + 1, np.int64)
    for at, count, sign in ((start, windows, 1), (firsts >> 7, firsts & 127, -1)):
        np.add.at(level, at, sign)
        np.add.at(level, at + count, -sign)
    edges = np.diff(np.r_[0, np.cumsum(level) > 0, 0].astype(np.int8))
    begins, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) + MATCH - 1
    apart = np.flatnonzero(begins[1:] > ends[:-1])
    return np.c_[begins[np.r_[0, apart + 1]], ends[np.r_[apart, len(ends) - 1]]] if len(begins) else np.zeros((0, 2), np.int64)


def without_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, spans, kept) for every row of ``docs``.

    A byte goes when any 100 bytes over it start earlier as well, in a
    document with a smaller id or further up in its own; what is earlier is
    judged on the input.  ``spans`` holds the (start, end) of every removed
    run, ``kept`` the other bytes, which may cut a character in two.  NULL
    text counts as empty.  Rows that repeat an id follow each other in any
    fixed order; rows without one come last.
    """
    rows, own = with_own_ids(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), "doc_id")
    # With the same columns on both sides, one shuffle of the texts serves both joins below.
    others = [c for c in rows.columns if c not in (own, "text")]
    texts = rows.select(F.col(own).cast("long").alias("id"), "text", *others).where("id IS NOT NULL")
    counts = frequencies(_anchor_counts(texts))
    buckets = bucket_count(docs, counts.total)
    marks = _marks(texts, docs.sparkSession.sparkContext.broadcast(counts), buckets)
    firsts = _first_runs(texts.join(marks, "id"), buckets)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        for batch in batches:
            sizes, kept, spans = [], [], []
            for text, *found in zip(batch["text"].cast(pa.large_binary()), batch["marks"], batch["firsts"]):
                data = text.as_py() or b""
                gone = removed_spans(*(x.values.to_numpy() if x.is_valid else none for x in found), len(data)) if found[0].is_valid else []
                ends = [0, *(int(x) for span in gone for x in span), len(data)]
                sizes.append(len(data))
                kept.append(b"".join(data[a:b] for a, b in zip(ends[::2], ends[1::2])))
                spans.append([{"start": a, "end": b} for a, b in zip(ends[1:-1:2], ends[2:-1:2])])
            span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.record_batch([batch["doc_id" if others else "id"], pa.array(sizes, pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary())],
                                  names=["doc_id", "n_bytes", "spans", "kept"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return texts.join(marks, "id", "left").join(firsts, "id", "left").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, spans array<struct<start:int,end:int>>, kept binary")
