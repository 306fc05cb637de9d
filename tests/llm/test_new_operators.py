"""Conversation repair, byte-exact repeats and token alignment against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import random
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from touchline.llm import conversation_repair, jaccard_join, suffix_dedup, token_alignment
from touchline.llm.conversation_repair import repair_conversations, repair_report
from touchline.llm.queries import tokenizer_path

TURNS = "conv_id long, turn long, role string, text string, seq string"


@cache
def _cheapest(rows, state=0, inserted=0):
    """(cost, edits) of the best repair by trying all; ``rows`` are (initial, must go, truncated)."""
    wanted, then = ("u", 2) if state != 2 else ("a", 3)
    tries = [(0, "")] if not rows and state in (0, 3) else []
    if rows:
        (initial, gone, cut), rest = rows[0], rows[1:]
        tries.append((4, "D", rest, state))
        if not gone:
            tries.append((3 + 3 * cut, "R", rest, then))
            if initial == wanted or initial == "s" and state == 0:
                tries.append((3 * cut, "K", rest, then if initial == wanted else 1))
    if inserted < 2:
        tries.append((3, "I", rows, then))
    found = []
    for cost, edit, *more in tries:
        tail = _cheapest(*more, inserted + 1 if edit == "I" else 0) if more else (0, "")
        if tail:
            found.append((cost + tail[0], edit + tail[1]))
    return min(found, default=None)


@pytest.mark.parametrize("chunk", [2, 4096])
def test_repairs_are_the_cheapest_of_all(spark, monkeypatch, chunk):
    monkeypatch.setattr(conversation_repair, "CHUNK", chunk)
    pick = random.Random(4)
    rows = [(c, t if pick.random() < 0.9 else None, pick.choice(["system", "user", "assistant", "user", "assistant", "tool", None]),
             pick.choice(["Yes.", "No!", "Why", " \n", None, f"It is {c} {t}.", f"It is {t}"]), "x") for c in range(40) for t in range(pick.randint(1, 6))]
    rows += [(None, 1, "user", "Lost.", "x")] + [(99, t, "user", "Again.", "x") for t in range(30)]
    edits = repair_conversations(spark.createDataFrame(rows, TURNS))
    got = {r.conv_id: (r.cost, r.audit) for r in repair_report(edits).collect()}
    want = {}
    for conv in {r[0] for r in rows} - {None}:
        own, seen, codes = [r for r in rows if r[0] == conv], set(), []
        for _, _, role, text, _ in sorted(own, key=lambda r: [(v is not None, v or type(v)()) if v is not None else (False, 0) for v in r[1:4]]):
            solid = (text or "").strip()
            gone = not solid or (role, text) in seen
            seen.add((role, text))
            codes.append(((role or "")[:1], gone, not gone and solid[-1] not in ".!?"))
        want[conv] = _cheapest(tuple(codes))
    assert got == want
    assert repair_report(repair_conversations(spark.createDataFrame([], TURNS))).collect() == []


def test_repeated_bytes_equal_every_window_compared(spark):
    pick = random.Random(6)
    line = lambda n: "".join(pick.choices("abcé \n", k=n))
    shared = line(230)
    texts = [None, "", "x" * 99, "x" * 100, "x" * 350, "ab" * 200, shared, line(40) + shared + line(60), shared[50:] + line(300),
             shared[:120] + "!" + shared[120:], line(5000), line(30) + shared[:99], shared]
    docs = spark.createDataFrame([(10 * i, t, "k", 1) for i, t in enumerate(texts)], "doc_id long, text string, marks string, id int").repartition(4)
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = True
            seen.add(data[at : at + 100])
        want[10 * i] = (len(data), np.frombuffer(data, np.uint8)[~gone].tobytes())
    got = suffix_dedup.without_repeated_bytes(docs).collect()
    assert {r.doc_id: (r.n_bytes, bytes(r.kept)) for r in got} == want
    assert all(r.n_bytes - len(r.kept) == sum(s.end - s.start for s in r.spans) for r in got)
    assert suffix_dedup.without_repeated_bytes(docs.limit(0)).collect() == []
    # Of rows that repeat an id, the first keeps its text.
    twice = suffix_dedup.without_repeated_bytes(spark.createDataFrame([(1, shared), (1, shared), (None, shared)], "doc_id long, text string")).collect()
    assert sorted(len(r.kept) for r in twice) == [0, 0, len(shared.encode())]


def test_suffixes_are_sorted_by_their_bytes():
    data = np.frombuffer(b"abracadabra" * 30 + bytes(100), np.uint8)
    starts = np.random.default_rng(1).permutation(len(data) - 100)
    order = starts[suffix_dedup.suffix_order(data, suffix_dedup.PrefixHashes(data), starts)]
    windows = [data[s : s + 100].tobytes() for s in order]
    assert windows == sorted(windows)


def test_links_equal_interval_overlaps():
    pick = np.random.default_rng(2)
    for _ in range(50):
        a, b = (np.unique(np.r_[pick.integers(1, 60, 12), 60]) for _ in range(2))
        spans = [list(zip([0, *e[:-1].tolist()], e.tolist())) for e in (a, b)]
        common = sorted(set(a.tolist()) & set(b.tolist()))
        rules = {"overlap": lambda x, y: max(x[0], y[0]) < min(x[1], y[1]), "end": lambda x, y: x[1] == y[1],
                 "group": lambda x, y: np.searchsorted(common, x[1]) == np.searchsorted(common, y[1])}
        for kind, linked in rules.items():
            want = [(i, j) for i, x in enumerate(spans[0]) for j, y in enumerate(spans[1]) if linked(x, y)]
            assert list(zip(*(x.tolist() for x in token_alignment.link_tokens(a, b, kind)))) == want


def test_alignment_keeps_all_ids_in_order(spark):
    texts = [None, "", "Hello  world", "naïve 漢字 😀 <|endoftext|>", " lead and trail ", "a▁b", "line\n \nend", "word " * 500 + "end"]
    files = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate([*texts, texts[2]])], "doc_id long, text string, groups int")
    got = {r.doc_id: r for r in token_alignment.weigh_links(token_alignment.align_tokens(docs, *files)).collect()}
    tokenizer = Tokenizer.from_file(files[0])
    tokenizer.encode_special_tokens = True
    for i, text in enumerate(texts):
        if not text or "▁" in text:
            assert (got[i].n_a, got[i].n_b, got[i].groups, got[i].n_links) == (0, 0, "", 0)
            continue
        ids = [int(x) for g in got[i].groups.split(";") for x in g.split("|")[0].split(",")]
        assert ids == tokenizer.encode(" " + text, add_special_tokens=False).ids
        assert got[i].n_links == got[i].n_groups == got[i].groups.count(";") + 1
    assert got[len(texts)].count_sum == got[2].count_sum
    assert token_alignment.weigh_links(token_alignment.align_tokens(docs.limit(0), *files)).collect() == []


def test_dissimilar_texts_around_one_passage_are_not_paired(spark, monkeypatch):
    pick = random.Random(8)
    words = lambda n: [str(pick.random()) for _ in range(n)]
    passage, pairs = words(60), []
    docs = spark.createDataFrame([(i, " ".join(words(20) + passage + words(20))) for i in range(300)], "doc_id long, text string")
    find = jaccard_join._open_pairs
    monkeypatch.setattr(jaccard_join, "_open_pairs", lambda p: pairs.append(find(p).count()) or find(p))
    assert jaccard_join.similar_documents(docs).where("doc_id <> component_id").isEmpty()
    assert pairs[0] < 300


def test_sets_of_plainly_different_texts_are_not_sent(spark, monkeypatch):
    pick = random.Random(9)
    words = lambda n: [str(pick.random()) for _ in range(n)]
    common, sent = [words(100), words(100)], []
    texts = [" ".join(rare + rest) for rare in (words(40) for _ in range(20)) for rest in common]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    match = jaccard_join._matching
    monkeypatch.setattr(jaccard_join, "_matching", lambda pairs, *more: sent.append(pairs.count()) or match(pairs, *more))
    assert jaccard_join.similar_documents(docs).where("doc_id <> component_id").isEmpty()
    assert sum(sent) == 0


def test_texts_that_meet_in_one_phrase_are_not_compared(spark, monkeypatch):
    pick, compared = random.Random(10), []
    docs = spark.createDataFrame([(i, " ".join(pick.choices("abcdef", k=60))) for i in range(300)], "doc_id long, text string")
    check = jaccard_join._plausible
    monkeypatch.setattr(jaccard_join, "_plausible", lambda pairs, more: compared.append(pairs.count()) or check(pairs, more))
    assert jaccard_join.similar_documents(docs).where("doc_id <> component_id").isEmpty()
    assert sum(compared) < 300


def test_copies_with_too_many_changes_do_not_meet_every_other_copy(spark, monkeypatch):
    """Made-up copies of one text: with four words changed they match the original, with the last one changed too they don't."""
    pick = random.Random(8)
    original = [f"w{k}" for k in range(144)]
    texts = [original]
    for k in range(160):
        texts.append(list(original))
        for n, place in enumerate(pick.sample(range(6, 138, 6), 4)):
            texts[-1][place] = f"new{k}-{n}"
        if k % 2:
            texts[-1][-1] = f"end{k}"
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    pairs = []
    find = jaccard_join._open_pairs
    monkeypatch.setattr(jaccard_join, "_open_pairs", lambda p: pairs.append(find(p).count()) or find(p))
    found = {r["doc_id"]: r["component_id"] for r in jaccard_join.similar_documents(docs).collect()}
    assert found == {i: i if i and i % 2 == 0 else 0 for i in range(161)}
    assert pairs[0] < 2 * len(texts)


def test_parity_maps_never_promise_too_little():
    pick = np.random.default_rng(3)
    for size, other, both in ((1, 1, 1), (60, 70, 50), (900, 1100, 880), (5000, 4000, 0)):
        hashes = pick.integers(0, 1 << 63, size + other - both, dtype=np.uint64)
        a, b = hashes[:size], hashes[size - both :]
        assert both <= jaccard_join.most_shared(jaccard_join.parity_map(a), jaccard_join.parity_map(b), size + other) <= both + (size + other) // 3
