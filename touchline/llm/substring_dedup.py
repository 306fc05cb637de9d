"""Remove every passage of 20 or more words that already occurred earlier in the corpus.

Hashing every 20-word window of a corpus would shuffle one row per word.
Instead each text is hashed at the positions of a difference cover: word
indexes whose remainder modulo 13 is 0, 1, 3 or 9.  For any two places in the
corpus some shift below 13 puts both on such positions, so two equal passages
of 20 words share an aligned 8-word anchor.  Only anchors that occur twice
are extended to the windows around them, and among equal windows the one with
the smallest (document id, word index) stays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.shared_keys import (CELL_BITS, COUNTS, PACKED, Frequencies, bucket_count, count_rows, frequencies, pack, shared,
                                       unpack)
from touchline.llm.words import Words, runs, word_slices

WINDOW = 20
PERIOD = 13
COVER = (0, 1, 3, 9)
ANCHOR = WINDOW - PERIOD + 1


def _inside(words: Words, length: int) -> np.ndarray:
    """Word numbers of a slice at which ``length`` words of one document start."""
    ends = np.repeat(words.first[1:], np.diff(words.first))
    return np.flatnonzero(np.arange(len(ends)) + length <= ends)


def anchors(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, document of the slice, word index) of every anchor at a cover position."""
    document = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    at = _inside(words, ANCHOR)
    index = at - words.first[document[at]]
    covered = np.isin(index % PERIOD, COVER)
    at, index = at[covered], index[covered]
    return runs(words.hashes, ANCHOR)[at], document[at], index


def windows_around(spots: np.ndarray, n_words: int) -> np.ndarray:
    """Starts of the windows of a text that hold one of the anchors at ``spots``, ascending."""
    hit = np.zeros(n_words + 1, dtype=np.int64)
    np.add.at(hit, np.maximum(spots - PERIOD + 1, 0), 1)
    np.add.at(hit, np.minimum(spots + 1, n_words), -1)
    starts = np.flatnonzero(np.cumsum(hit) > 0)
    return starts[starts <= n_words - WINDOW]


def _anchor_counts(texts: DataFrame) -> DataFrame:
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << CELL_BITS, dtype=np.int64)
        for batch in batches:
            for words in word_slices(batch["text"]):
                cells = anchors(words)[0] >> np.uint64(64 - CELL_BITS)
                totals += np.bincount(cells.astype(np.int64), minlength=len(totals))
        yield count_rows(totals)

    return texts.select("text").mapInArrow(scan, COUNTS)


def _shared_anchors(texts: DataFrame, table: Broadcast[Frequencies], buckets: int) -> DataFrame:
    """(id, spots): per document, the word indexes of its anchors that occur elsewhere too."""

    def spread(keys: np.ndarray) -> np.ndarray:
        return table.value.spread[table.value.cells(keys)]

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            parts = [(h, ids[w.rows][d], i) for w in word_slices(batch["text"]) for h, d, i in [anchors(w)]]
            if parts:
                keys, owners, spots = (np.concatenate(p) for p in zip(*parts))
                yield pack(keys, owners, spots.astype(np.int32), spread(keys), buckets)

    packed = texts.select("id", "text").mapInArrow(scan, PACKED)
    return shared(packed, buckets).groupBy(F.col("owner").alias("id")).agg(
        F.collect_list("spot").alias("spots"))


def _first_windows(marked: DataFrame, buckets: int) -> DataFrame:
    """(id, firsts): per document, the starts of those windows around shared anchors that occur nowhere earlier."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owners, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
            for words in word_slices(batch["text"]):
                for k, row in enumerate(range(words.rows.start, words.rows.stop)):
                    own = words.hashes[words.first[k] : words.first[k + 1]]
                    at = windows_around(batch["spots"][row].values.to_numpy(), len(own))
                    if len(at):
                        keys.append(runs(own, WINDOW)[at])
                        owners.append(np.full(len(at), batch["id"][row].as_py(), np.int64))
                        starts.append(at.astype(np.int32))
            key, owner, start = np.concatenate(keys), np.concatenate(owners), np.concatenate(starts)
            first = _earliest(key, owner, start)
            # Equal keys are taken as equal windows below, so they keep all their bits.
            yield pack(key[first], owner[first], start[first], np.ones(len(first), np.int64), buckets, np.uint64)

    def settle(table: pa.Table) -> pa.Table:
        key, owner, start = unpack(table, np.uint64)
        first = _earliest(key, owner, start)
        return pa.table({"id": owner[first], "start": start[first]})

    firsts = marked.mapInArrow(scan, PACKED).groupBy("bucket").applyInArrow(settle, "id long, start int")
    return firsts.groupBy("id").agg(F.collect_list("start").alias("firsts"))


def _earliest(key: np.ndarray, owner: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Positions of the smallest (owner, start) of each key."""
    order = np.lexsort((start, owner, key))
    ranked = key[order]
    return order[np.r_[True, ranked[1:] != ranked[:-1]]] if len(order) else order


def _kept_words(text: bytes, spots: np.ndarray, firsts: np.ndarray) -> tuple[bytes, int, int]:
    words = text.split()
    repeated = np.setdiff1d(windows_around(spots, len(words)), firsts)
    if not len(repeated):
        return b" ".join(words), len(words), 0
    edge = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edge, repeated, 1)
    np.add.at(edge, repeated + WINDOW, -1)
    gone = np.cumsum(edge)[:-1] > 0
    return b" ".join(w for w, g in zip(words, gone.tolist()) if not g), len(words), int(gone.sum())


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from the text, plus ``n_words`` and ``n_removed``.

    A word goes when any 20-word window over it starts earlier as well, in a
    document with a smaller id or further up in its own; windows are those of
    the input.  The kept words are joined by single spaces.  NULL text counts
    as empty and comes back as empty text.  Rows that repeat an id count as
    one document, so equal rows keep the same words.  Rows without an id keep
    all words and are not looked at for earlier passages.  Input columns
    named ``n_words`` or ``n_removed`` are replaced.
    """
    columns = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    names = ["id" if c == id_col else "text" if c == text_col else f"extra{k}" for k, c in enumerate(columns)]
    # An alias that changes no name would keep Spark from seeing that both joins below shuffle the same texts.
    rows = docs.select(*[F.col(f"`{c}`").cast("long").alias(n) if c == id_col else F.col(f"`{c}`") if c == n else F.col(f"`{c}`").alias(n)
                         for c, n in zip(columns, names)])
    known = rows.where("id IS NOT NULL")
    counts = frequencies(_anchor_counts(known))
    spots = _shared_anchors(known, docs.sparkSession.sparkContext.broadcast(counts), bucket_count(docs, counts.total))
    marked = known.join(spots, "id")
    # There are about as many windows as words.
    firsts = _first_windows(marked, bucket_count(docs, counts.total * PERIOD // len(COVER)))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].fill_null("").cast(pa.binary())
            done = [
                _kept_words(t.as_py(), *(np.zeros(0, np.int64) if not x.is_valid else x.values.to_numpy() for x in (s, f)))
                for t, s, f in zip(texts, batch["spots"], batch["firsts"])
            ]
            kept, total, gone = zip(*done) if done else ((), (), ())
            out = [pa.array(kept, pa.binary()).cast(pa.string()) if n == "text" else batch[n] for n in names]
            yield pa.record_batch(out + [pa.array(total, pa.int64()), pa.array(gone, pa.int64())], names=[*names, "n_words", "n_removed"])

    whole = known.join(spots, "id", "left").join(firsts, "id", "left").unionByName(
        rows.where("id IS NULL"), allowMissingColumns=True)
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
    cleaned = whole.mapInArrow(cut, f"{fields}, n_words long, n_removed long")
    return cleaned.toDF(*columns, "n_words", "n_removed")
