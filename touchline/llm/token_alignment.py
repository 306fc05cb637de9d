"""Align two tokenizers' tokens of the same text by the bytes that both cover.

Each tokenization is an incidence matrix in compressed sparse rows: row t
lists the bytes of token t.  The product A·Bᵀ, built row by row, counts the
bytes that two tokens share and so gives all overlaps; the same product over
the groups that the common token ends cut a text into gives the tokens that
share a group.

Two linked tokens that end together are the same bytes at their ends, so one
is a suffix of the other.  A pair of vocabularies therefore has at most as many
such id pairs as its tokens have bytes, however large the corpus: their counts
fit into one table for every task.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format
from tokenizers import Tokenizer

REMEMBERED = 200_000
LONGEST_REMEMBERED = 64
# Characters of text and new parts of it that are aligned together.
SLICE = 1 << 18
PARTS_AT_ONCE = 1 << 12
# A space between two other white-space characters is cut off from neither.
_JOINED = re.compile(r"\s \s")


class Rows(NamedTuple):
    """A 0/1 matrix in compressed sparse rows: row r has its ones in ``columns[starts[r]:starts[r + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray

    @property
    def row_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self, width: int) -> Rows:
        order = np.argsort(self.columns, kind="stable")
        return Rows(np.r_[0, np.cumsum(np.bincount(self.columns, minlength=width))], self.row_of[order])


def bytes_of(ends: np.ndarray) -> Rows:
    """Token × byte: token t covers the bytes from ``ends[t - 1]`` up to ``ends[t]``."""
    return Rows(np.r_[0, ends], np.arange(ends[-1] if len(ends) else 0))


def groups_of(ends: np.ndarray, cuts: np.ndarray) -> Rows:
    """Token × group: the groups end at ``cuts``."""
    return Rows(np.arange(len(ends) + 1), np.searchsorted(cuts, ends))


def product(a: Rows, b: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, column, value) of a·b, ordered: every row of ``a`` adds up the rows of ``b`` that its ones name."""
    sizes = np.diff(b.starts)[a.columns]
    entries = np.arange(sizes.sum()) + np.repeat(b.starts[a.columns] - np.cumsum(sizes) + sizes, sizes)
    rows, columns = np.repeat(a.row_of, sizes), b.columns[entries]
    if ((rows[1:] == rows[:-1]) & (columns[1:] < columns[:-1])).any():
        order = np.lexsort((columns, rows))
        rows, columns = rows[order], columns[order]
    first = np.flatnonzero(np.r_[True, (rows[1:] != rows[:-1]) | (columns[1:] != columns[:-1])][: len(rows)])
    return rows[first], columns[first], np.diff(np.r_[first, len(rows)])


def link_tokens(a_ends: np.ndarray, b_ends: np.ndarray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the linked tokens of two tokenizations of the same bytes.

    ``kind`` "overlap" links tokens that share a byte, "end" those of them
    that end together, and "group" those between the same two common ends.
    """
    width = int(a_ends[-1]) if len(a_ends) else 0
    if kind == "group":
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        return product(groups_of(a_ends, cuts), groups_of(b_ends, cuts).transposed(len(cuts)))[:2]
    a, b, _ = product(bytes_of(a_ends), bytes_of(b_ends).transposed(width))
    if kind == "end":
        together = a_ends[a] == b_ends[b]
        return a[together], b[together]
    if kind != "overlap":
        raise ValueError(f"unknown kind of link: {kind}")
    return a, b


def byte_level_table(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of every id of a byte-level vocabulary, which writes unprintable bytes as characters from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(plain)))}
    return [bytes(byte[c] for c in tokenizer.id_to_token(i)) for i in range(tokenizer.get_vocab_size())]


def piece_table(model: model_format.ModelProto) -> list[bytes]:
    """The bytes of every piece: U+2581 stands for a space, a byte piece for its byte."""
    return [bytes([int(p.piece[3:5], 16)]) if p.type == p.BYTE else p.piece.replace("▁", " ").encode() for p in model.pieces]


# A piece of text whose tokens end with it: the number of A tokens plus 2**32 times that of B tokens, the ids by group, and linked id
# pairs as int32.  Plain tuples of plain values cost the garbage collector nothing.
Aligned = tuple[int, str, bytes]


class Aligner:
    """One worker's pair of tokenizers, which remembers the words it has met."""

    def __init__(self, definition: str, model: bytes, links: str):
        tokenizer, spec = Tokenizer.from_str(definition), model_format.ModelProto.FromString(model)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer, self.processor, self.links = tokenizer, SentencePieceProcessor(model_proto=model), links
        self.bytes = byte_level_table(tokenizer), piece_table(spec)
        self.sizes = [np.array([len(x) for x in table]) for table in self.bytes]
        self.known: dict[str, Aligned | None] = {}
        # Words can be encoded one by one if no piece reaches over a space into the next one.
        rules = spec.normalizer_spec
        self.by_word = (rules.add_dummy_prefix and not rules.remove_extra_whitespaces and not rules.precompiled_charsmap
                        and not any(re.search("[^▁]▁", p.piece) for p in spec.pieces))

    def parts(self, text: str) -> list[str]:
        """``text`` cut at spaces where both tokenizers cut it too, or whole."""
        words = text.split(" ")
        if self.by_word and "" not in words and not _JOINED.search(text):
            return words
        return [text] if text else []

    def align(self, texts: list[str]) -> list[Aligned | None]:
        """The alignment of a space and each text; None if a text is empty or a tokenizer doesn't give back its bytes."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        parts = [self.parts(t) for t in texts]
        new = list(set(chain.from_iterable(parts)).difference(self.known))
        for start in range(0, len(new), PARTS_AT_ONCE):
            self._learn(new[start : start + PARTS_AT_ONCE])
        out = []
        for some in parts:
            found = list(map(self.known.__getitem__, some))
            if not found or None in found:
                out.append(None)
            else:
                tokens, groups, links = zip(*found)
                out.append((sum(tokens), ";".join(groups), b"".join(links)))
        for part in new:
            if len(part) > LONGEST_REMEMBERED:
                del self.known[part]
        return out

    def _learn(self, parts: list[str]) -> None:
        spaced = [" " + p for p in parts]
        both = [e.ids for e in self.tokenizer.encode_batch_fast(spaced, add_special_tokens=False)], self.processor.encode(parts, num_threads=1)
        whole = []
        for part, text, a, b in zip(parts, spaced, *both):
            wanted = text.encode()
            if all(b"".join(map(table.__getitem__, ids)) == wanted for table, ids in zip(self.bytes, (a, b))):
                whole.append((part, a, b))
            else:
                self.known[part] = None
        # The parts form one run of bytes; both sides end where a part ends, so nothing reaches over.
        tokens = [np.fromiter(chain.from_iterable(w[k] for w in whole), np.int64) for k in (1, 2)]
        bounds = [np.cumsum([0, *(len(w[k]) for w in whole)]) for k in (1, 2)]
        ends = [np.cumsum(sizes[t]) for sizes, t in zip(self.sizes, tokens)]
        last = [np.isin(x, y, assume_unique=True) for x, y in (ends, ends[::-1])]
        link_a, link_b = link_tokens(*ends, self.links)
        text, groups = group_texts(*tokens, *last), np.r_[0, np.cumsum(last[0])][bounds[0]]
        stops = np.r_[0, np.flatnonzero(np.frombuffer(text, np.uint8) == ord(";")) + 1][groups].tolist()
        links = np.c_[tokens[0][link_a], tokens[1][link_b]].astype(np.int32).tobytes()
        cuts = (8 * np.searchsorted(link_a, bounds[0])).tolist()
        for k, (part, a, b) in enumerate(whole):
            self.known[part] = len(a) + (len(b) << 32), text[stops[k] : stops[k + 1] - 1].decode(), links[cuts[k] : cuts[k + 1]]


_DIGITS = 10


def group_texts(a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray) -> bytes:
    """``a1,a2|b1;a3|b2,b3;``: the ids of each group; ``a_last`` and ``b_last`` mark the ids that close one."""
    a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
    a_size, b_size = np.bincount(a_group, minlength=1), np.bincount(b_group, minlength=1)
    place = np.r_[np.arange(len(a)) + (np.cumsum(b_size) - b_size)[a_group], np.arange(len(b)) + np.cumsum(a_size)[b_group]]
    ids, marks = np.empty(len(place), np.int64), np.empty(len(place), np.uint8)
    ids[place] = np.r_[a, b]
    marks[place] = np.r_[np.where(a_last, ord("|"), ord(",")), np.where(b_last, ord(";"), ord(","))]
    digits = 1 + sum((ids >= 10**k).astype(np.int64) for k in range(1, _DIGITS))
    ends = np.cumsum(digits + 1)
    out = np.empty(ends[-1] if len(ends) else 0, np.uint8)
    out[ends - 1] = marks
    for k in range(int(digits.max(initial=0))):
        some = digits > k
        out[ends[some] - 2 - k] = ids[some] // 10**k % 10 + ord("0")
    return out.tobytes()


ALIGNED = "n_a long, n_b long, n_groups long, groups string, link_a array<int>, link_b array<int>"


def align_tokens(docs: DataFrame, tokenizer_file: str, model_file: str, links: str = "end", id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Align the byte-level BPE tokens (A) of every text with its SentencePiece tokens (B).

    Both encode the text after one space, without special tokens.  Returns for
    every row its id as ``doc_id``, the numbers of tokens and groups,
    ``groups`` as ``a1,a2|b1;a3|b2,b3`` (decimal ids) and the ids of linked
    tokens in ``link_a`` and ``link_b``, in text order; ``links`` is a kind of
    ``link_tokens``.  NULL and empty texts have no tokens, nor have texts
    that one of the tokenizers doesn't give back byte for byte.  Rows are
    independent, so repeated ids don't matter.
    """
    with open(tokenizer_file, encoding="utf-8") as definition, open(model_file, "rb") as model:
        files = docs.sparkSession.sparkContext.broadcast((definition.read(), model.read()))

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        aligner, none = Aligner(*files.value, links), (0, "", b"")
        for batch in batches:
            start, size, texts = 0, 0, []
            for row, text in enumerate(batch["text"], 1):
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size < SLICE and row < batch.num_rows:
                    continue
                tokens, groups, found = zip(*(x or none for x in aligner.align(texts)))
                pairs = np.frombuffer(b"".join(found), np.int32).reshape(-1, 2)
                cuts = pa.array(np.cumsum([0, *(len(x) // 8 for x in found)]), pa.int32())
                yield pa.record_batch([
                    batch["doc_id"].slice(start, len(texts)), pa.array([t & 0xFFFFFFFF for t in tokens], pa.int64()),
                    pa.array([t >> 32 for t in tokens], pa.int64()), pa.array([g.count(";") + 1 if g else 0 for g in groups], pa.int64()),
                    pa.array(groups, pa.string()), *(pa.ListArray.from_arrays(cuts, pa.array(pairs[:, k])) for k in (0, 1))], names=names)
                start, size, texts = row, 0, []

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {ALIGNED}"
    names = ["doc_id", *(field.split()[0] for field in ALIGNED.split(", "))]
    return rows.mapInArrow(align, schema)


def _pairs(batch: pa.RecordBatch) -> np.ndarray:
    return (batch["link_a"].flatten().to_numpy().astype(np.int64) << 32) | batch["link_b"].flatten().to_numpy()


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, n): how many links of the whole table hold each id pair; ``pair`` is the A id times 2**32 plus the B id."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, n = np.unique(_pairs(batch), return_counts=True)
            yield pa.record_batch({"pair": pairs, "n": n.astype(np.int64)})

    return aligned.select("link_a", "link_b").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def weigh_links(aligned: DataFrame) -> DataFrame:
    """``aligned``, whose links must be of kind "end", with ``n_links``, ``n_best`` and ``count_sum`` in place of the links.

    A link weighs as much as there are links with its id pair in the whole
    table.  ``n_best`` counts the links whose weight is the greatest that
    their B id has anywhere, ties included; ``count_sum`` adds up the weights.
    The table is read twice, so store it first.
    """
    found = pair_counts(aligned).toPandas().sort_values("pair")
    pairs, counts = found["pair"].to_numpy(np.int64), found["n"].to_numpy(np.int64)
    b_ids = pairs & 0xFFFFFFFF
    highest = np.zeros(int(b_ids.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, b_ids, counts)
    table = aligned.sparkSession.sparkContext.broadcast((pairs, counts, counts == highest[b_ids]))
    kept = [c for c in aligned.columns if c not in ("link_a", "link_b")]

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = table.value
        for batch in batches:
            at = np.searchsorted(pairs, _pairs(batch))
            sizes = batch["link_a"].value_lengths().to_numpy()
            ends = np.cumsum(sizes)
            sums = [np.r_[0, np.cumsum(x[at])] for x in (best.astype(np.int64), counts)]
            yield pa.record_batch([*(batch[c] for c in kept), pa.array(sizes, pa.int64()), *(pa.array(s[ends] - s[ends - sizes]) for s in sums)],
                                  names=[*kept, "n_links", "n_best", "count_sum"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.select(*kept).schema.fields)
    return aligned.mapInArrow(weigh, f"{fields}, n_links long, n_best long, count_sum long")
