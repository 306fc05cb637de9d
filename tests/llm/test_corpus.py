"""The corpus operators against brute-force versions and exact round trips, on small texts made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from touchline.llm import (exact_top_k, fingerprints, jaccard_join, mixing, sentence_pieces, shared_keys, substring_dedup, token_counts, toxicity,
                           url_filter, warc)
from touchline.llm.staging import new_folder
from touchline.llm.words import runs, word_slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, text string, source string, score double, n_words int, key string"


def sample_texts() -> list[str | None]:
    """Random prose with near copies, shared passages, repeats, and odd texts."""
    pick = random.Random(5)
    word = lambda: "".join(pick.choices("abcdeé", k=pick.randint(1, 4)))
    texts: list[str | None] = [None, "", " \n\t ", "One", "one", "a b c", "x " * 70, "Ünï çode\u2028sep ▁mark  two", "<|endoftext|> <s> a"]
    passage = " ".join(word() for _ in range(30))
    for _ in range(12):
        words = [word() for _ in range(pick.randint(5, 90))]
        texts.append(" ".join(words))
        for _ in range(3):
            copy = list(words)
            for _ in range(pick.randint(0, 4)):
                copy[pick.randrange(len(copy))] = word()
            texts.append("  ".join(copy))
        texts.append(" ".join(words[:10]) + "\n" + passage + " " + word())
    texts.append(" ".join(word() for _ in range(30_000)))
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(sample_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    sources = [None, "b", "a", "é", "a", "a"]
    return spark.createDataFrame([(i, t, sources[i % 6], 0.5, 1, "k") for i, t in texts.items()], DOCUMENTS).repartition(5).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENTS)


def rows(df):
    return {r[0]: tuple(r) for r in df.collect()}


def test_similar_documents_equal_all_pairs(docs, no_docs, texts):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    label = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert links
    assert rows(jaccard_join.similar_documents(docs)) == {i: (i, len(sets[i]), label[i]) for i in sets}
    assert rows(jaccard_join.similar_documents(no_docs)) == {}


def test_prefix_tree_finds_what_pairwise_comparison_finds():
    pick = np.random.default_rng(3)
    base = pick.integers(0, 60, 40)
    sets = [np.unique(np.where(pick.random(40) < 0.1, pick.integers(0, 60, 40), base)) for _ in range(60)]
    stored = [s.astype(">u8").tobytes() for s in sets]
    for probe in range(10):
        expected = [k for k, s in enumerate(sets) if 100 * len(np.intersect1d(s, sets[probe])) >= 75 * len(np.union1d(s, sets[probe]))]
        assert sorted(jaccard_join.tree_matches(stored[probe], stored)) == expected


def test_repeated_passages_equal_a_scan_in_order(docs, no_docs, texts):
    seen, expected = set(), {}
    for i, text in texts.items():
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone[k : k + 20] = [True] * 20
            seen.add(window)
        expected[i] = (i, " ".join(w for w, g in zip(words, gone) if not g), len(words), sum(gone))
    assert sum(e[3] for e in expected.values()) > 100
    cleaned = substring_dedup.without_repeats(docs)
    assert cleaned.columns == ["doc_id", "text", "source", "score", "key", "n_words", "n_removed"]
    assert rows(cleaned.select("doc_id", "text", "n_words", "n_removed")) == expected
    assert rows(substring_dedup.without_repeats(no_docs)) == {}


def test_windows_with_partly_equal_hashes_stay_apart(spark):
    # Made-up texts: 20 consecutive numbers each, chosen so that the hashes agree in the bucket and 32 more bits.
    buckets = np.uint64(shared_keys.bucket_count(spark.range(1), 0))
    numbers = next(word_slices(pa.array([" ".join(map(str, range(2_000_000)))])))
    keys = runs(numbers.hashes, 20)
    short = (keys % buckets) << np.uint64(32) | (keys // buckets) & np.uint64(0xFFFFFFFF)
    order = np.argsort(short, kind="stable")
    k = np.flatnonzero(short[order][1:] == short[order][:-1])[0]
    first, second = (" ".join(map(str, range(i, i + 20))) for i in order[k : k + 2].tolist())
    docs = spark.createDataFrame(list(enumerate([first, second, first, second])), "doc_id long, text string")
    assert rows(substring_dedup.without_repeats(docs).select("doc_id", "text")) == {0: (0, first), 1: (1, second), 2: (2, ""), 3: (3, "")}


def test_copies_go_where_ids_repeat_or_are_missing(spark):
    # Made-up texts; the last two share a passage of 25 words and an id.
    a, b, passage, c, d = (" ".join(f"{name}{k}" for k in range(25)) for name in "abpcd")
    data = [(1, a), (1, a), (1, b), (None, c), (None, c), (2, b), (3, f"{passage} {c[:40]}"), (3, f"{passage} {d}")]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in data], "doc_id long, text string, n_words long, n_chars long")
    single = corpus_pipeline.without_near_copies(spark, docs, "")
    assert sorted((r["doc_id"] or 0, r["text"]) for r in single.collect()) == sorted([(1, a), (1, b), (0, c), *data[6:]])
    cut = [r["text"] for r in corpus_pipeline.without_repeated_passages(spark, single, "").collect()]
    assert len(cut) == 5 and sum(passage in text for text in cut) == 1


def test_mix_meets_its_targets_and_repeats_itself(docs, no_docs, texts):
    mixed = mixing.mix(docs).collect()
    assert {r["doc_id"]: r["size"] for r in mixed} == {i: len(WORD.findall(t or "")) for i, t in texts.items()}
    by_source: dict[tuple, list] = {}
    for r in mixed:
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        by_source.setdefault((r["source_size"], r["target"]), []).append(r)
    for (size, target), group in by_source.items():
        assert target <= 2 * size
        assert abs(sum(r["taken"] for r in group) - target) <= max(r["size"] for r in group)
    assert sum(t for _, t in by_source) == pytest.approx(1.5 * sum(r["size"] for r in mixed))
    assert sorted(mixing.mix(docs.repartition(2)).collect()) == sorted(mixed)
    assert mixing.mix(no_docs).count() == 0


def test_archives_return_every_payload(spark):
    # Made-up pages; two hold archive records of their own.
    inner = "WARC/1.0\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    bodies = ["<p>ä</p>", None, "", "same", "same", f"x{inner}y", inner, "WARC/1.0\r\n", "WARC/1.0\r\n" * 3 + "end"]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://a/{i}", b, "r") for i, b in enumerate(bodies)],
                                  "page_id long, url string, html string, record_type string").repartition(2)
    stored = {b or "": i for i, b in enumerate(bodies)}
    expected = {}
    for i, body in enumerate(b or "" for b in bodies):
        data, other = body.encode(), stored[body]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected[i] = (i, len(data), digest, "response" if other == i else "revisit", None if other == i else other)
    assert rows(warc.archived_pages(pages)) == expected
    assert rows(warc.archived_pages(pages.limit(0))) == {}


def test_archives_keep_each_payload_of_a_repeated_id(spark):
    # Made-up pages: id 1 stands twice, once as a copy of page 2.
    pages = spark.createDataFrame([(1, "http://a/1", "same"), (1, "http://a/1", "other"), (2, "http://a/2", "same")],
                                  "page_id long, url string, html string")
    folder = new_folder(spark, "archives")
    warc.write_archives(pages, folder)
    payloads = sorted(bytes(r["payload"]) for r in warc.read_archives(spark, folder).collect())
    assert payloads == [b"", b"other", b"same"]


def test_url_rules_and_model(spark):
    rules = (url_filter.Rule("allow", "com/"), url_filter.Rule("block", "bad.com/x/"))
    urls = ["http://A.com/p?q", "https://w.bad.com/x/1", "https://notbad.com/x/1", "http://a.com", None, "nothing", "ftp://h.org/a://b#c"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = rows(url_filter.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict"))
    assert got[0] == (0, "a.com", "/p", "com/", "allow")
    assert got[1][3:] == ("bad.com/x/", "block")
    assert got[2][3:] == ("com/", "allow")
    assert [got[k][1:4] for k in (3, 4, 5, 6)] == [("a.com", "", None), ("", "", None), ("", "", None), ("h.org", "/a://b", None)]
    assert all(r[4] in ("allow", "block") for r in got.values())


def test_url_model_knows_every_labelled_host(spark):
    # Made-up hosts: only the labelled URLs of the same host tell whether a page without a rule is blocked.
    rules = (url_filter.Rule("block", "com/x/"), url_filter.Rule("allow", "com/y/"))
    urls = [f"http://h{host}.com/{'xy'[host % 2]}/{k}" for host in range(1000, 4000) for k in range(4)]
    urls += [f"http://h{host}.com/z/5" for host in range(1000, 4000)]
    judged = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules)
    got = judged.where("rule IS NULL").select("host", "verdict").collect()
    assert len(got) == 3000
    assert sum((r["verdict"] == "block") == (int(r["host"][1:5]) % 2 == 0) for r in got) > 2900


def test_token_counts_equal_the_library(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    expected = {}
    for i, text in texts.items():
        count = len(library.encode(text or "", add_special_tokens=False).ids)
        expected[i] = (i, len((text or "").encode()), count, count > 1024)
    assert rows(token_counts.count_tokens(docs, path)) == expected


def test_pieces_equal_the_library_and_cover_the_text(docs, texts):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    for i, ids, ends, decoded in rows(sentence_pieces.encode_documents(docs, path)).values():
        text = texts[i] or ""
        assert list(ids) == library.encode(text)
        assert decoded == library.decode(list(ids))
        assert list(ends) == sorted(ends) and (ends[-1] if ends else 0) == len(text.encode())


def test_character_map_takes_the_longest_prefix():
    from sentencepiece import SentencePieceNormalizer
    from sentencepiece import sentencepiece_model_pb2 as model_format

    normalizer = SentencePieceNormalizer(rule_name="nmt_nfkc")
    compiled = model_format.ModelProto.FromString(normalizer.serialized_model_proto()).normalizer_spec.precompiled_charsmap
    table = sentence_pieces.CharacterMap(compiled)
    for text in ("ﬁ", "①", "ｶﾞ", "e\u0301"):
        length, value = table.longest(text.encode(), 0)
        assert (length, value.decode()) == (len(text.encode()), normalizer.normalize(text).removeprefix("▁"))
    assert table.longest(b"a", 0) == (0, b"")


def test_fingerprints_and_edited_texts(docs, no_docs, texts):
    got, order = rows(fingerprints.edited_fingerprints(docs)), sorted(texts)
    for k, i in enumerate(order):
        text, following = texts[i] or "", texts[order[(k + 1) % len(order)]] or ""
        cut = len(text) // 4
        edited = text[: len(text) - cut] + following[:cut]
        assert got[i][1:3] == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= got[i][5] <= 1 and 0 <= got[i][6] <= 1
        if edited == text:
            assert got[i][3] == got[i][4] and got[i][5] == 1
    long = max(order, key=lambda i: len(texts[i] or ""))
    # Empty text follows it, so its copy is its first three quarters.
    assert 0.7 < got[long][5] < 0.8 and got[long][6] < 0.05
    assert rows(fingerprints.edited_fingerprints(no_docs)) == {}


def test_top_matches_equal_all_products(spark):
    pick = np.random.default_rng(1)
    vectors = {i: [float(x) for x in pick.normal(size=6).round(1)] for i in range(40)} | {40: None, 41: [None] * 6, 42: [float("nan")] * 6}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>").repartition(3)
    usable = {i: np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int) for i, v in vectors.items() if i < 40}
    expected = []
    for q in (0, 10, 20, 30):
        best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, exact_top_k.top_matches(table, F.col("vec_id") % 10 == 0, k=5).collect())) == expected
    assert exact_top_k.top_matches(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_toxicity_learns_a_pair_of_terms(spark):
    # Made-up phrases: "harsh" is toxic only next to "group".
    pick = random.Random(2)
    data = []
    for i in range(1200):
        harsh, group = pick.random() < 0.5, pick.random() < 0.5
        words = [f"w{pick.randrange(300)}" for _ in range(8)] + ["Harsh!"] * harsh + ["group"] * group
        data.append((i, " ".join(words), int(harsh and group), None))
    table = spark.createDataFrame(data + [(5000, None, None, None)], "doc_id long, text string, toxic int, predicted string")
    scored = toxicity.score_toxicity(table.drop("toxic"), table.select("doc_id", "toxic"), F.col("doc_id") % 4 != 2)
    held = scored.join(table.select("doc_id", "toxic"), "doc_id").where("doc_id % 4 = 2")
    assert held.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("double"))).first()[0] > 0.95
    assert scored.where("score BETWEEN 0 AND 1").count() == len(data) + 1
    assert toxicity.score_toxicity(table.drop("toxic"), table.select("doc_id", "toxic").limit(0)).where("predicted = 1").count() == 0


def test_training_texts_are_bounded_where_documents_repeat_an_id(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TRAINING_ROWS", 20)
    docs = spark.range(500).selectExpr("id % 2 AS id", "concat('word', id) AS text")
    cells, labels = toxicity._training_set(docs, spark.createDataFrame([(0, 1), (1, 0)], "id long, label int"))
    assert len(cells) == len(labels) == 20


@pytest.mark.parametrize("short, long", [(400, 8000), (12, 900), (3, 40)])
def test_fingerprints_of_unequal_texts(spark, short, long):
    """A text that stands whole in a much longer one, an unrelated text, and both parts' fingerprints merged."""
    text = lambda name, words: " ".join(f"{name}{k}" for k in range(words))
    part, rest = text("a", max(short, 5)), text("b", long)
    table = spark.createDataFrame([(part, f"{part} {rest}", rest)], "part string, whole string, other string")
    for name in ("part", "whole", "other"):
        table = fingerprints.with_fingerprint(table, F.col(name), f"{name}_print").withColumn(name, fingerprints.hashes_of(F.col(f"{name}_print")))
    got = table.select(
        fingerprints.containment(F.col("part"), F.col("whole")).alias("inside"), fingerprints.containment(F.col("part"), F.col("other")).alias("apart"),
        fingerprints.containment(F.col("whole"), F.col("part")).alias("back"), fingerprints.merged(F.col("whole"), F.col("part")).alias("again"), "whole",
        fingerprints.merged(F.col("part"), F.col("other")).alias("ab"), fingerprints.merged(F.col("other"), F.col("part")).alias("ba")).first()
    assert got.apart == 0 and got.back < 0.5 and got.again == got.whole and got.ab == got.ba
    assert got.inside in (0, 1)  # 0 only where no hash of the short text lies below the common limit
    if short == 400:
        assert got.inside == 1
