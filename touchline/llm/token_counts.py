"""Count the tokens of whole texts as a byte-level BPE tokenizer gives them, without moving any text.

The tokenizer first cuts a text into pre-tokens and then merges bytes inside
each one, so a text's count is the sum of its pre-tokens' counts.  Those of
the most frequent pre-tokens, which the vocabulary holds whole, go to every
task in one table of at most vocabulary size.  The others are encoded once per
worker and remembered.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# The split pattern of byte-level BPE vocabularies.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Characters that every Unicode version puts into the same classes; other texts go to the tokenizer whole.
SETTLED = regex.compile(r"[\x00-\x1b\x20-\x84\x86-ɏͰ-ͷΑ-ΡΣ-ϿЀ-ҁ‐-‧‰-⁞₠-₵]*+")
REMEMBERED = 250_000
LONGEST_REMEMBERED = 64


class PreTokenLengths(dict):
    """Token counts by pre-token: the given table, then what this worker has met."""

    def __init__(self, tokenizer: Tokenizer, frequent: dict[str, int]):
        super().__init__(frequent)
        self.tokenizer, self.frequent = tokenizer, frequent

    def __missing__(self, piece: str) -> int:
        count = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= len(self.frequent) + REMEMBERED:
                self.clear()
                self.update(self.frequent)
            self[piece] = count
        return count


def frequent_lengths(tokenizer: Tokenizer) -> dict[str, int]:
    """Token counts of the vocabulary's entries that are pre-tokens themselves."""
    size = tokenizer.get_vocab_size()
    entries = tokenizer.decode_batch([[i] for i in range(size)], skip_special_tokens=True)
    whole = sorted({e for e in entries if e and "�" not in e and PRE_TOKEN.fullmatch(e)})
    return {e: len(x.ids) for e, x in zip(whole, tokenizer.encode_batch(whole, add_special_tokens=False))}


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 1024) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row; NULL text counts as empty.

    The counts are those of the tokenizers library without added begin or end
    tokens.  A special token's string inside a text is one token, as by the
    library's default.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    tokenizer = Tokenizer.from_str(definition)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    shared = spark.sparkContext.broadcast((definition, frequent_lengths(tokenizer)))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        definition, frequent = shared.value
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        lengths = PreTokenLengths(tokenizer, frequent)
        for batch in batches:
            totals = np.zeros(batch.num_rows, np.int64)
            for row, text in enumerate(batch["text"]):
                text = text.as_py() or ""
                if SETTLED.match(text).end() == len(text) and not any(s in text for s in special):
                    totals[row] = sum(map(lengths.__getitem__, PRE_TOKEN.findall(text)))
                else:
                    totals[row] = len(tokenizer.encode(text, add_special_tokens=False).ids)
            yield pa.record_batch([batch["doc_id"], batch["n_bytes"], pa.array(totals), pa.array(totals > limit)],
                                  names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
                       F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")
