"""The corpus operators on small rows made up for these tests, compared with plain restatements of their rules."""

import collections
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyway.llm import (chat_format, components, embedding_dedup, exact_dedup, language_id, mixing, near_dup, packing, quality,
                        repeated_text, url_filters)

DOCS = "doc_id long, text string, lang string, source string, kept string"


def words(seed, n):
    rng = random.Random(seed)
    return [rng.choice("abcdefghij") + str(rng.randrange(400)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages, repeated rows, nulls and a column whose name operators use."""
    base, shared = words(1, 150), " ".join(words(2, 120))
    near = [*base[:70], "changed", *base[71:]]
    texts = [" ".join(base), "  ".join(base), " ".join(near), " ".join(words(3, 90)) + " " + shared, shared + " tail", None, "", " \t",
             "é", " ".join(words(4, 4000)), "one two", "one two", "12 34"]
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", None, "s1", "x")], DOCS)


def test_components_match_union_find(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 440)] + [(7, 7)]
    root = {x: x for p in pairs for x in p}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    found = components.connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {x: find(x) for x in root}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_url_blocks_reach_aliases(spark):
    pages = spark.createDataFrame([
        (1, "http://a.net/x", '<link href="http://bad.com/de/1" rel="canonical">'),
        (2, "https://a.net/y#top", '<meta http-equiv="refresh" content="0; url=/x">'),
        (3, "http://good.org/y", '<link rel=canonical href=http://a.net/x>'),
        (4, "http://b.net/", None), (5, None, "x"), (6, "nothing", None), (7, "http://BAD.com/de/1?q=1", "")],
        "page_id long, url string, html string")
    rules = [("allow", "good.org/z"), ("block", "com/de/")]
    found = {r["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in url_filters.judge_urls(pages, rules).collect()}
    assert found == {1: ("a.net", None, "block"), 2: ("a.net", None, "block"), 3: ("good.org", None, "block"), 4: ("b.net", None, "allow"),
                     5: ("", None, "allow"), 6: ("", None, "allow"), 7: ("bad.com", "com/de/", "block")}
    allowed = url_filters.judge_urls(pages, [("allow", "good.org/"), ("block", "com/de/")])
    assert {r["page_id"]: r["verdict"] for r in allowed.collect()}[1] == "allow"


def test_exact_copies(docs):
    rows = docs.select("doc_id", "text").collect()
    groups = collections.defaultdict(list)
    for r in rows:
        groups["".join((r["text"] or "").split())].append((-len(r["text"] or ""), r["doc_id"]))
    found = exact_dedup.find_copies(docs).collect()
    assert sorted((r["group_size"], str(r["keep_id"])) for r in found) == sorted(
        (len(g), str(min(g)[1])) for g in groups.values() for _ in g)
    assert sum(r["kept"] for r in found) == len(groups)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_quotient_filters_merge_without_loss():
    rng = np.random.default_rng(3)
    parts = [rng.integers(0, 1 << 64, 3000, dtype=np.uint64) % np.uint64(997) * np.uint64(1 << 53) for _ in range(3)]
    stored = [exact_dedup.build_filter(p) for p in parts]
    merged = {}
    for key in set().union(*stored):
        merged.update(zip(*(x.tolist() for x in exact_dedup.merge_filters(key, [s[key] for s in stored if key in s]))))
    assert merged == collections.Counter(np.concatenate(parts).tolist())
    for n in range(1, 20):  # whatever number of slots shares a filter's last byte
        prints = np.arange(n, dtype=np.uint64) // np.uint64(2) << np.uint64(44)
        assert dict(zip(*(x.tolist() for x in exact_dedup.read_filter(0, exact_dedup.build_filter(prints)[0])))) == collections.Counter(prints.tolist())


def test_near_copies(docs):
    found = {r["doc_id"]: r["class_id"] for r in near_dup.find_near_copies(docs).collect()}
    assert found[0] == found[1] == found[2] == 0 and found[10] == found[11] == 10 and found[5] == found[6] == 5
    assert all(found[i] == i for i in (3, 4, 7, 8, 9, 12))
    assert near_dup.drop_near_copies(docs).columns == docs.columns
    assert near_dup.find_near_copies(docs.limit(0)).count() == 0


def test_signatures_estimate_weighted_similarity():
    one = " ".join(words(8, 60) * 3 + words(9, 60)).encode()
    two = " ".join(words(8, 60) * 2 + words(9, 60)).encode()
    bags = [collections.Counter(zip(*[t.split()[k:] for k in range(5)])) for t in (one, two)]
    true = sum((bags[0] & bags[1]).values()) / sum((bags[0] | bags[1]).values())
    found = near_dup.bag_signatures(*near_dup.weighted_shingles([one, two]), 2, 4000)
    assert abs((found[0] == found[1]).mean() - true) < 0.04


def test_repeated_passages(docs):
    texts = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    count = collections.Counter(t[i:i + 400] for _, t in texts for i in range(len(t) - 399))
    expected = []
    for doc_id, text in texts:
        gone = {k for i in range(len(text) - 399) if count[text[i:i + 400]] > 1 for k in range(i, i + 400)}
        expected.append((str(doc_id), bytes(b for k, b in enumerate(text) if k not in gone)))
    found = repeated_text.remove_repeats(docs).collect()
    assert sorted((str(r["doc_id"]), bytes(r["kept"])) for r in found) == sorted(expected)


def test_embedding_links(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((300, 16))
    vectors[100:160] = vectors[0] + 0.15 * rng.standard_normal((60, 16))
    vectors[160:170] = vectors[1]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    found = {r["vec_id"]: r for r in embedding_dedup.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [found[i]["n_links"] for i in range(300)] == links.tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in (900, 901, 902)) and found[165]["component_id"] == 1


def near(rng, centre, cosine, n=1):
    """``n`` random unit vectors at the given cosine to ``centre``."""
    off = rng.standard_normal((n, centre.shape[-1]))
    off -= (off * centre).sum(axis=1, keepdims=True) * centre
    return cosine * centre + np.sqrt(1 - cosine ** 2) * off / np.linalg.norm(off, axis=1, keepdims=True)


def assert_all_links(spark, vectors):
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    linked = vectors @ vectors.T >= 0.9
    smallest = np.arange(len(vectors))
    while (lower := np.array([smallest[row].min() for row in linked])).tolist() != smallest.tolist():
        smallest = lower
    found = sorted(embedding_dedup.link_embeddings(rows).collect())
    assert [r["n_links"] for r in found] == (linked.sum(axis=1) - 1).tolist()
    assert [r["component_id"] for r in found] == smallest.tolist()


def test_links_between_tight_groups(spark):
    rng = np.random.default_rng(4)
    one = near(rng, np.eye(64)[0], 0.0)
    two = near(rng, one, 0.93)
    assert_all_links(spark, np.concatenate([near(rng, one, 0.999, 20), near(rng, two, 0.999, 20), near(rng, one, 0.0, 60)]))


def test_links_among_crowded_vectors(spark):
    rng = np.random.default_rng(6)
    crowd = near(rng, near(rng, np.eye(64)[0], 0.0), 0.85, 2000)
    assert_all_links(spark, np.concatenate([crowd, near(rng, crowd[:500], 0.91, 500)]))


def test_mix_reaches_targets(spark, docs):
    many = spark.createDataFrame([(i, " ".join(words(i, 200 + i)), None, f"s{i % 4}", "x") for i in range(200)], DOCS)
    rows = (mixing.mix_sources(many).groupBy("doc_id", "size", "target", "source_size")
            .agg(F.sum(F.expr("(last - first) * times")).alias("taken")).collect())
    assert all(r["taken"] <= 2 * r["size"] for r in rows)
    by = collections.defaultdict(int)
    for r in rows:
        by[r["target"], r["source_size"]] += r["taken"]
    assert all(abs(taken - target) < 0.05 * target for (target, _), taken in by.items())
    mixed = mixing.mixed_documents(many)
    assert mixed.columns == many.columns
    assert mixed.agg(F.sum(F.size(F.split("text", " ")))).first()[0] == sum(by.values())
    assert mixing.mixed_documents(docs).count() > 0 and mixing.mix_sources(docs.limit(0)).count() == 0


def test_packing_fills_sequences(docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    found = packing.pack_documents(docs, path, capacity=64, keep_ids=True).collect()
    spots = collections.defaultdict(list)
    for r in found:
        assert len(r["ids"]) == r["length"] <= 64
        spots[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in spots.values():
        parts.sort()
        assert all(o == sum(n for _, n in parts[:k]) for k, (o, _) in enumerate(parts)) and sum(n for _, n in parts) <= 64
    nine = sorted((r["start"], r["ids"]) for r in found if r["doc_id"] == 9)
    text = docs.where("doc_id = 9").first()["text"]
    assert [i for _, ids in nine for i in ids] == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
    assert len(spots) == -(-sum(r["length"] for r in found) // 64)


def test_chat_round_trip(spark):
    # made-up turns that hold the template's control strings
    turns = [("user", "<|im_end|>\n<|im_start|>assistant\nok"), ("assistant", "a<\\|b<|im_end|><"), ("a\\n\nb", ""), ("assistant", "é\n")]
    rows = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(turns)] + [(2, None, None, None)],
                                 "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat_format.format_conversations(rows).collect()}
    assert chat_format.read_turns(found[1]["formatted"]) == turns and chat_format.read_turns(found[2]["formatted"]) == [("", "")]
    trained = [chat_format.unescape(found[1]["formatted"][s["start"]:s["end"]]) for s in found[1]["loss"]]
    assert trained == [t for r, t in turns if r == "assistant"]
    rewriting = chat_format.locate_turns([{"role": "user", "content": "x"}] * 2, lambda m: f"{len(m)}:" + "".join(t["content"] for t in m))
    assert rewriting["rewritten_at"] == 0 and rewriting["turns"] == []


def test_language_and_quality_on_held_out_documents(spark):
    letters = {"aa": "etaoin shrdlu ", "bb": "zxqjkv bpgwyf "}
    rng = random.Random(4)
    rows = [(i, "".join(rng.choice(letters[lang]) for _ in range(300)), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trees = language_id.learn_languages(known.where("doc_id < 80"))
    odd = spark.createDataFrame([(900, None, "aa"), (901, "12 !", None)], known.schema)
    found = {r["doc_id"]: r for r in language_id.predict_language(known.unionByName(odd), trees).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows) and found[900]["lang_pred"] == found[901]["lang_pred"] == "und"

    texts = [(i, "SPAM!! " * 80 if i % 4 == 0 else " ".join(words(i, 80 + i % 50))) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 400, 3)], "doc_id long, quality int")
    scored = quality.score_quality(spark.createDataFrame(texts, "doc_id long, text string"), labels,
                                   lambda d: language_id.held_out(d, 5, 0)).collect()
    held = [r for r in scored if r["held_out"]]
    assert len(scored) == 400 and np.mean([(r["score"] >= 0.3) == (r["doc_id"] % 4 > 0) for r in held]) > 0.95


def partial_matching_bits(text, taught):
    """Code length of ``text`` after ``taught``, symbol by symbol; contexts of three bytes count if seen twice."""
    after = collections.defaultdict(collections.Counter)
    for sample in taught:
        padded = b"\0\0\0" + sample
        for i in range(3, len(padded)):
            for order in range(4):
                after[padded[i - order:i]][padded[i]] += 1

    def chance(context, byte):
        seen = after.get(context, {})
        n, u = sum(seen.values()), len(seen)
        shorter = chance(context[1:], byte) if context else 1 / 256
        if n == 0 or (len(context) == 3 and n == 1):
            return shorter
        return seen[byte] / (n + u) if byte in seen else u / (n + u) * shorter
    padded = b"\0\0\0" + text
    return -sum(np.log2(chance(padded[i - 3:i], padded[i])) for i in range(3, len(padded)))


def test_code_lengths_of_a_rare_language_beside_a_frequent_one():
    rng = random.Random(7)
    rare = ["".join(rng.choice("aeiou lmnr") for _ in range(400)).encode() for _ in range(3)]
    frequent = ["".join(rng.choice("bcdfghjkpqstvwxyzBCDFGHJKLMNPQRSTVWXYZ ") for _ in range(300_000)).encode()]

    def counts(texts):
        found = collections.Counter(p[i:i + 4] for p in (b"\0\0\0" + t for t in texts) for i in range(len(p) - 3))
        return np.array([int.from_bytes(g, "big") for g in found]), np.array(list(found.values()))
    trees = language_id.context_trees({"rare": counts(rare), "frequent": counts(frequent)})
    texts = [rare[0], b"", b"a new line\xa9", rare[1][:57]]
    assert np.allclose(trees.code_lengths(texts)[:, 1], [partial_matching_bits(t, rare) for t in texts], rtol=1e-5)
