"""Encode whole texts with a SentencePiece model, and keep where in the original bytes every piece came from.

The text is normalised first: at each place the longest prefix in the model's
compiled character map is replaced, and every byte of the result remembers the
original byte it came from.  The normalised text is encoded whole, and the
lengths of the pieces lead back to the original bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

MARK = "▁"


class CharacterMap:
    """A model's compiled map from character sequences to their normal form: a double-array trie and its values."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.values = compiled[4 + size :]

    def longest(self, data: bytes, at: int) -> tuple[int, bytes]:
        """(length, replacement) of the longest entry that starts at ``data[at]``; length 0 if there is none."""
        units, node, found = self.units, 0, (0, b"")
        node ^= self._offset(units[0])
        for end in range(at, len(data)):
            node ^= data[end]
            if node >= len(units) or units[node] & 0x800000FF != data[end]:
                break
            unit = units[node]
            node ^= self._offset(unit)
            if unit >> 8 & 1:
                start = units[node] & 0x7FFFFFFF
                found = end - at + 1, self.values[start : self.values.index(b"\0", start)]
        return found

    @staticmethod
    def _offset(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)


class Encoder:
    """One worker's encoder for a model."""

    def __init__(self, model: bytes):
        spec = model_format.ModelProto.FromString(model)
        rules = spec.normalizer_spec
        self.map = CharacterMap(rules.precompiled_charsmap)
        self.prefix, self.squeeze = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        # What follows gets normal text only, so the processor itself must leave it as it is.
        rules.Clear()
        rules.name, rules.add_dummy_prefix, rules.remove_extra_whitespaces = "identity", False, False
        spec.ClearField("denormalizer_spec")
        self.processor = SentencePieceProcessor(model_proto=spec.SerializeToString())
        self.sizes = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in spec.pieces], np.int32)

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """(normal text, source): ``source[b]`` is the original byte that byte ``b`` of it came from; one more entry for the end."""
        data = text.encode()
        if not data:
            return "", np.zeros(1, np.int32)
        if self.map.units:
            out, source, at = [], [], 0
            while at < len(data):
                length, value = self.map.longest(data, at)
                if not length:
                    length = 1 + (data[at] >= 0xC0) + (data[at] >= 0xE0) + (data[at] >= 0xF0)
                    value = data[at : at + length]
                out.append(value)
                source += [at] * len(value)
                at += length
            changed, origin = b"".join(out), np.array([*source, len(data)], np.int32)
        else:
            changed, origin = data, np.arange(len(data) + 1, dtype=np.int32)
        codes = np.frombuffer(changed, np.uint8)
        if self.squeeze:
            solid = codes != 32
            keep = solid | np.r_[False, solid[:-1]]
            if solid.any():
                keep[np.flatnonzero(solid)[-1] + 1 :] = False
            else:
                keep[:] = False
            codes, origin = codes[keep], np.r_[origin[:-1][keep], origin[-1]]
            if not len(codes):
                return "", origin[-1:]
        widths = np.where(codes == 32, 3, 1)
        origin = np.r_[np.repeat(origin[:-1], widths), origin[-1]]
        normal = codes.tobytes().decode().replace(" ", MARK)
        if self.prefix:
            normal, origin = MARK + normal, np.r_[np.full(3, origin[0], np.int32), origin]
        return normal, origin.astype(np.int32)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, str]:
        """(ids, piece ends in the original bytes, decoded text)."""
        normal, origin = self.normalise(text)
        ids = np.array(self.processor.encode(normal), np.int32)
        sizes = self.sizes[ids]
        if (ids == self.processor.unk_id()).any():
            sizes = np.array([len(p.surface.encode()) for p in self.processor.encode(normal, out_type="immutable_proto").pieces], np.int32)
        decoded = self.processor.decode(ids.tolist())
        return ids, origin[np.cumsum(sizes)], decoded[1:] if self.prefix else decoded


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids, ends, decoded) for every row; NULL text counts as empty and has no pieces.

    Piece k covers the bytes from ``ends[k - 1]`` (0 for the first) up to
    ``ends[k]`` of the UTF-8 text.  ``decoded`` is what the ids decode to.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def lists(values: list[np.ndarray]) -> pa.Array:
        bounds = np.cumsum([0, *map(len, values)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate([np.zeros(0, np.int32), *values])))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model.value)
        for whole in batches:
            for start in range(0, whole.num_rows, 200):
                batch = whole.slice(start, 200)
                done = [encoder.encode(t.as_py() or "") for t in batch["text"]]
                yield pa.record_batch([
                    batch["doc_id"], lists([ids for ids, _, _ in done]), lists([ends for _, ends, _ in done]),
                    pa.array([text for _, _, text in done], pa.string())], names=["doc_id", "ids", "ends", "decoded"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, ends array<int>, decoded string")
