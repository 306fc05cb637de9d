"""Score texts for toxicity with a factorization machine over hashed terms.

Besides a weight, every term has a short vector, and the product of two
terms' vectors is the weight of meeting both in one text.  So a harsh word
next to the mention of a group can count for more than the two do apart,
which weights alone cannot express.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.words import PUNCTUATION, word_slices

CELL_BITS = 18
# At most so many labelled texts train the model.
TRAINING_ROWS = 20_000
TERMS, FACTORS = 2_048, 4
THRESHOLD = 0.3


class Model(NamedTuple):
    column: np.ndarray  # by hash cell; TERMS for terms the model does not know
    bias: float
    weights: np.ndarray
    vectors: np.ndarray


def term_cells(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per slice of texts: how many there are, and the hash cell and text number of every term."""
    for words in word_slices(texts, lower=True, breaks=PUNCTUATION):
        document = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
        yield len(words.first) - 1, (words.hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64), document


def _training_set(docs: DataFrame, labels: DataFrame) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct term cells of each training text, and its label."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = []
            for count, cell, document in term_cells(batch["text"]):
                cuts = np.searchsorted(document, np.arange(count + 1))
                cells += [np.unique(cell[a:b]).astype("<i4").tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.record_batch({"id": batch["id"], "label": batch["label"], "cells": pa.array(cells, pa.binary())})

    chosen = labels.orderBy(F.xxhash64("id"), "id").limit(TRAINING_ROWS)
    known = docs.join(F.broadcast(chosen), "id").select("id", "label", "text").mapInArrow(scan, "id long, label int, cells binary")
    # Several documents may share a labelled id, so the bound holds for the texts as well.
    rows = known.orderBy(F.xxhash64("id"), "id", "label", "cells").limit(TRAINING_ROWS).collect()
    rows.sort(key=lambda r: (r["id"], r["label"], r["cells"]))
    return [np.frombuffer(r["cells"], "<i4") for r in rows], np.array([r["label"] for r in rows], np.float64)


def _informative(cells: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """The cells that tell the labels apart best, by the G statistic of presence against label.

    The more cells are tried, the more of them look telling by chance, so the bar rises with their number.
    """
    size = 1 << CELL_BITS
    count = lambda sets: np.bincount(np.concatenate([np.zeros(0, np.int32), *sets]), minlength=size).astype(float)
    toxic, every = count([c for c, y in zip(cells, labels) if y]), count(cells)
    share = labels.mean()
    expected = every * share
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = toxic * np.log(toxic / expected) + (every - toxic) * np.log((every - toxic) / (every - expected))
        gain = np.where(toxic == 0, every * -np.log(1 - share), np.where(toxic == every, every * -np.log(share), gain))
    tried = every >= 3
    gain[~tried | (gain < 0.7 * np.log(max(tried.sum(), 2)))] = 0
    best = np.lexsort((np.arange(size), -gain))[:TERMS]
    return best[gain[best] > 0]


def train(cells: list[np.ndarray], labels: np.ndarray, steps: int = 900, rate: float = 0.02, decay: float = 2e-4) -> Model:
    """Fit by at least ``steps`` steps of Adam on the logistic loss.  Without both labels, every text scores the share of label 1."""
    column = np.full(1 << CELL_BITS, TERMS, np.int64)
    share = float(labels.mean()) if len(labels) else 0.0
    bias = float(np.log((share + 1e-6) / (1 - share + 1e-6)))
    weights, vectors = np.zeros(TERMS + 1), np.zeros((TERMS + 1, FACTORS))
    if not 0 < share < 1:
        return Model(column, bias, weights, vectors)
    known = _informative(cells, labels)
    column[known] = np.arange(len(known))
    random = np.random.default_rng(11)
    values = np.concatenate([np.zeros((len(known), 1)), random.normal(0, 0.01, (len(known), FACTORS))], axis=1)
    values = np.vstack([values, np.r_[bias, np.zeros(FACTORS)]])
    rows = [column[c][column[c] < TERMS] for c in cells]
    first, second, step = np.zeros_like(values), np.zeros_like(values), 0
    batches = -(-len(rows) // 256)
    for _ in range(-(-steps // batches)):
        order = random.permutation(len(rows))
        for part in np.array_split(order, batches):
            x = np.zeros((len(part), len(known)))
            for k, row in enumerate(part):
                x[k, rows[row]] = 1
            linear, factors = values[:-1, 0], values[:-1, 1:]
            sums = x @ factors
            raw = values[-1, 0] + x @ linear + 0.5 * ((sums**2).sum(1) - x @ (factors**2).sum(1))
            slope = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[part]) / len(part)
            pull = x.T @ slope
            change = np.vstack([np.c_[pull, x.T @ (slope[:, None] * sums) - factors * pull[:, None]] + decay * values[:-1],
                                np.r_[slope.sum(), np.zeros(FACTORS)]])
            step += 1
            first = 0.9 * first + 0.1 * change
            second = 0.999 * second + 0.001 * change**2
            values -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    weights[: len(known)], vectors[: len(known)] = values[:-1, 0], values[:-1, 1:]
    return Model(column, float(values[-1, 0]), weights, vectors)


def score_texts(texts: pa.Array, model: Model) -> np.ndarray:
    """Probability of label 1 for each text; those without a known term get that of an empty text."""
    parts = [np.zeros(0)]
    for count, cell, document in term_cells(texts):
        term = model.column[cell]
        pair = np.unique((document * (TERMS + 1) + term)[term < TERMS])
        document, term = np.divmod(pair, TERMS + 1)
        total = lambda values: np.bincount(document, values, count)
        raw = model.bias + total(model.weights[term])
        for factor in model.vectors.T:
            raw += 0.5 * (total(factor[term]) ** 2 - total(factor[term] ** 2))
        parts.append(1 / (1 + np.exp(-np.clip(raw, -30, 30))))
    return np.concatenate(parts)


def score_toxicity(docs: DataFrame, labels: DataFrame, trains: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.3).

    The model learns from labelled rows for which ``trains``, a condition on
    ``labels``, holds: ``TRAINING_ROWS`` at most, picked by hash of the id.
    Only the text is read for a score; NULL counts as empty.  Rows without a
    label or id do not train.  Input columns named ``score`` or ``predicted``
    are replaced.
    """
    spark = docs.sparkSession
    usable = labels if trains is None else labels.where(trains)
    usable = usable.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label")).where(
        "id IS NOT NULL AND label IN (0, 1)")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    model = spark.sparkContext.broadcast(train(*_training_set(texts, usable)))

    columns = [c for c in docs.columns if c not in ("score", "predicted")]
    rows = docs.select(*[F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(columns)])
    text_at = columns.index(text_col)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = score_texts(batch.column(text_at), model.value)
            yield pa.record_batch([*batch.columns, pa.array(scores), pa.array((scores >= THRESHOLD).astype(np.int32))],
                                  names=[*batch.schema.names, "score", "predicted"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(score, f"{kinds}, score double, predicted int").toDF(*columns, "score", "predicted")
