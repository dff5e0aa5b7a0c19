"""The text operators against brute-force versions, the tokenizers library and exact round trips. All texts are made up."""

from __future__ import annotations

import bisect
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fixturecast.llm import bpe, chat, html_text, jaccard, packing, quality, sharding, tables, topk, toxicity, url_filter
from pyspark.sql import functions as F

ODD = [None, "", " \n\t ", "a", "aaaaaaa aaaa", "it's <|endoftext|> we'LL", "ÉÀ ΑΣ \U0001f600 \x1c b\x1dc", "ab" * 3000, "one two three four"]


def noise(count: int, seed: int = 1) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("ab \n=-th eé中\U0001f600\xa0K'sll9²") for _ in range(rng.randrange(80))) for _ in range(count)]


def folder(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, texts, **more):
    rows = [(i, t, "en", "web", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, length long")


def test_tokens_equal_the_library_and_decode_to_the_text(spark):
    texts = ODD + noise(300)
    library = Tokenizer.from_file(folder("byte_bpe_50k.json"))
    docs = documents(spark, texts).withColumn("ids", bpe.encode("text", folder("byte_bpe_50k.json")))
    for row in docs.withColumn("back", bpe.decode("ids", folder("byte_bpe_50k.json"))).collect():
        want = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == want
        assert row["back"] == (row["text"] or "")


def fewest(lengths: list[int], capacity: int) -> int:
    """Best-fit decreasing, one piece at a time."""
    left: list[int] = []
    for length in sorted(lengths, reverse=True):
        at = bisect.bisect_left(left, length)
        bisect.insort(left, (left.pop(at) if at < len(left) else capacity) - length)
    return len(left)


@pytest.mark.parametrize("capacity", [1, 7, 100])
def test_packing_is_gapless_and_equals_best_fit(spark, capacity):
    texts = ODD + noise(200, 2) + ["copy of a row"] * 50
    library = Tokenizer.from_file(folder("word_bpe_49k.json"))
    rows = packing.pack_documents(documents(spark, texts), folder("word_bpe_49k.json"), capacity).collect()
    for doc, own in itertools.groupby(sorted(rows, key=lambda r: (r["doc_id"], r["piece"])), lambda r: r["doc_id"]):
        own = list(own)
        ids = [i for r in own for i in np.frombuffer(r["tokens"], "<u2").tolist()]
        assert ids == library.encode(texts[doc] or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
        assert all(r["length"] == capacity for r in own[:-1])
    for _, own in itertools.groupby(sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])), lambda r: r["sequence_id"]):
        end = 0
        for r in own:
            assert r["offset"] == end
            end += r["length"]
        assert end <= capacity
    assert len({r["sequence_id"] for r in rows}) == fewest([r["length"] for r in rows], capacity)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_equal_all_pairs(spark):
    rng = random.Random(5)
    texts = list(ODD) + ["one two three four", "One TWO three  four"]
    for family in range(12):  # families of near copies around the threshold, one of them large
        base = [f"w{rng.randrange(300)}" for _ in range(rng.choice([6, 40, 150]))]
        for _ in range(170 if family == 0 else 8):
            words = list(base)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(words))
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and sets[a] and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.near_copies(documents(spark, texts)).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_sketches_keep_every_similar_pair_and_few_others():
    rng = random.Random(7)
    texts = ["a", "a b c d e", "a b c d e f"]
    for size in (8, 60, 67, 250, 1100):  # sizes on both sides of a power of two
        base = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        for edits in range(12):
            words = base[: size - rng.randrange(size // 6 + 1)]
            for _ in range(edits * size // 200):
                words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(words))
    sets = jaccard.Sets(pa.array(texts))
    bodies = [jaccard.packed(sets.hashes[a:b]) for a, b in zip(sets.start, sets.end)]
    linked = jaccard.similar(sets.size, bodies)
    kept = jaccard.perhaps_similar(sets.size, sets.sketches().to_pylist())
    held = [shingles(t) for t in texts]
    np.fill_diagonal(linked, True)
    assert linked.tolist() == [[5 * len(a & b) >= 4 * len(a | b) for b in held] for a in held]
    assert not (linked & ~kept).any()
    assert kept.sum() < 1.3 * linked.sum()


def test_quality_signals_and_boilerplate(spark):
    footer = "subscribe to our letter for more of this every single week of the year " * 5
    own = [" ".join(f"t{i}x{j}" for j in range(200)) for i in range(40)]
    copied = ["\n".join(" ".join(f"c{k}y{j}" for j in range(30)) for k in range(3)) + f"\nend {i}" for i in range(40)]
    words = " ".join(f"q{j}" for j in range(70))
    texts = [f"{t}\n{words}" for t in own] + copied + [f"{words}\nshort tail"] + [footer, "a b\na b\n\na b # $"] + ODD
    rows = {r["doc_id"]: r for r in quality.judge(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    assert all(rows[i]["kept"] for i in range(80))  # own text stays, and so do copies of whole documents
    assert not rows[80]["kept"] and not rows[80]["base_failed"]  # little but a line that many share
    assert rows[81]["base_failed"]
    assert [rows[82][s] for s in quality.SIGNALS] == [8, 8, 2, 1, 6]
    assert rows[83]["n_words"] == 0
    kept = {r["doc_id"]: r["text"] for r in quality.clean(documents(spark, texts)).collect()}
    assert kept[0] == own[0] and kept[40] == copied[0] and 80 not in kept


def words_of(name: str, count: int) -> str:
    return " ".join(f"{name}w{j}" for j in range(count))


def test_copies_count_once_for_boilerplate(spark):
    notice = words_of("notice", 20)
    own = [f"{words_of(f'own{i}', 100)}\n{notice}" for i in range(30)]
    lines = [words_of(f"copied{k}", 20) for k in range(8)]
    # Copies of one document that holds the notice; each has another word changed in one of its lines.
    copies = ["\n".join([f"{t} edit{i}" if k == i % 8 else t for k, t in enumerate(lines)] + [notice]) for i in range(60)]
    kept = {r["doc_id"]: r["text"] for r in quality.clean(documents(spark, own + copies)).collect()}
    assert kept == {i: t.removesuffix(f"\n{notice}") for i, t in enumerate(own + copies)}
    # With fewer other documents than make a template, the copies don't turn the notice into one.
    few = own[:15] + copies
    assert {r["doc_id"]: r["text"] for r in quality.clean(documents(spark, few)).collect()} == dict(enumerate(few))


def test_boilerplate_is_a_share_of_the_host(spark):
    line = words_of("notice", 10)
    texts = [words_of(f"own{i}", 60) + f"\n{line}" * (i < 30) for i in range(1000)]
    cut = {n: quality.judge(documents(spark, texts[:n])).filter("boilerplate_words > 0").count() for n in (100, 1000)}
    assert cut == {100: 30, 1000: 0}
    # Copies don't make the host larger.
    copies = documents(spark, texts[:100] + texts[99:100] * 900)
    assert quality.judge(copies).filter("boilerplate_words > 0").count() == 30


def test_pages_that_are_mostly_template_are_depleted(spark):
    pages = [f"{words_of('menu', 85)}\n{words_of(f'page{i}', 15)}" for i in range(30)]
    assert quality.clean(documents(spark, pages)).isEmpty()


def test_toxicity_on_unseen_texts(spark):
    rng = random.Random(3)
    rows = [(i, " ".join([f"n{rng.randrange(200)}" for _ in range(30)] + ["nastyword"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    machine = toxicity.fit(table.filter("doc_id < 300"))
    unseen = toxicity.score(table.filter("doc_id >= 300"), machine).collect()
    assert all(r["predicted"] == r["label"] and 0 <= r["score"] <= 1 for r in unseen)
    assert all(0 <= r["score"] <= 1 for r in toxicity.score(documents(spark, ODD), machine).collect())
    assert toxicity.fit(table.filter("label = 0")) is None
    assert toxicity.score(table, None).filter("predicted = 1").isEmpty()


def test_shards_are_even_and_numbered(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["de", "en", None]), rng.randrange(16, 400), i % 700 if i % 3 else 7) for i in range(6000)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, size long, text_hash long")
    axes = [sharding.category("lang"), sharding.magnitude("size")]
    dealt = tables.number_within(sharding.shard(table, axes, "size", "text_hash", "doc_id", 7), "shard", ["doc_id"], "slot").toPandas()
    sizes = dealt.groupby("shard")["size"].sum()
    assert len(dealt) == 6000 and list(sizes.index) == list(range(7))
    assert sizes.max() - sizes.min() < 0.02 * sizes.mean()
    assert all(sorted(g) == list(range(len(g))) for _, g in dealt.groupby("shard")["slot"])
    assert sharding.shard(table.limit(0), axes, "size", "text_hash", "doc_id", 7).isEmpty()


def test_url_rules_and_templates(spark):
    urls = [("https://a.Example.NET/en/5?x", None), ("http://b.net/x", None), ("http://c.org/fr", None), (None, None), ("no url", None), ("http://c.org/fr/1", False)]
    urls += [(f"http://h.com/spam/{i}", False) for i in range(60)] + [(f"http://h.com/news/{i}", True) for i in range(60)]
    urls += [("http://h.com/spam/999", None), ("http://h.com/news/999", None)]
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    found = url_filter.judge(spark.createDataFrame(urls, "url string, good boolean"), rules).collect()
    by_url = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found}
    assert len(found) == len(urls)
    assert by_url["https://a.Example.NET/en/5?x"] == ("a.example.net", "/en/5", "example.net/en/", "allow")
    assert by_url["http://b.net/x"][2:] == ("net/", "block")
    assert by_url["http://c.org/fr"][2] is None and by_url["http://c.org/fr/1"][2:] == ("org/fr/", "allow")
    assert by_url[None][:3] == ("", "", None)
    assert by_url["http://h.com/spam/999"][3] == "block" and by_url["http://h.com/news/999"][3] == "allow"


def test_verdicts_part_at_any_depth(spark):
    urls = [(f"http://h.com/a/b/c/d/{kind}/{i}", kind == "news") for kind, n in (("news", 60), ("spam", 40)) for i in range(n)]
    urls += [("http://h.com/a/b/c/d/spam/x/y", None), ("http://h.com/a/b/c/d/news/x/y", None)]
    found = url_filter.judge(spark.createDataFrame([(*u, "kept") for u in urls], "url string, good boolean, path string"), {}).collect()
    assert len(found) == len(urls)
    assert all(r["verdict"] == ("block" if "spam" in r["url"] else "allow") for r in found)
    empty = spark.createDataFrame([], "url string, good boolean")
    assert url_filter.judge(empty, {}).isEmpty()


def test_main_text():
    page = """<html><head><title>t</title></head><body><header>Top</header><nav><a href=x>Home</a></nav><div class="ad">Buy</div>
    <article><h1>Head</h1><p>First &amp; <b>bo</b>ld  text<br>goes on for a while.<p>Second one</article>
    <div id="comments"><p>Nice!</p></div><script>var t="</p>";</script><footer>&copy; me</footer></body></html>"""
    assert html_text.main_text(page) == "Head First & bold text goes on for a while. Second one"
    assert [html_text.main_text(h) for h in (None, "", "<nav>x</nav>", "just text")] == ["", "", "", "just text"]


def test_every_seat_of_a_dialogue(spark):
    turns = [(1, 0, "system", "be kind"), (1, 1, "ann", "hi"), (1, 2, "bob", None), (1, 2000, "ann", "bye"), (1, 2000, "ann", "bye"), (1, None, None, "?"), (2, 0, "system", "x")]
    rows = chat.rotate(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert Counter(r["speaker"] for r in rows) == {"ann": 5, "bob": 5, "unknown": 5}
    seat = sorted((r for r in rows if r["speaker"] == "ann"), key=lambda r: r["position"])
    dialogue = "".join(r["segment"] for r in seat)
    assert [r["role"] for r in seat] == ["system", "assistant", "user", "assistant", "user"]
    assert [dialogue[r["mask_start"] : r["mask_end"]] for r in seat if r["mask_start"] is not None] == ["hi<|im_end|>", "bye<|im_end|>"]
    assert all(dialogue[r["start"] :].startswith(r["segment"]) for r in seat)


def test_search_equals_all_products(spark):
    rng = np.random.default_rng(6)
    values = np.round(rng.normal(size=(700, 8)), 1)
    values[100:300] = values[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(900, None), (901, [None] * 8), (902, [float("nan")] * 8)]
    vectors = topk.scaled(spark.createDataFrame(rows, "vec_id long, v array<double>"), "vec_id", "v")
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in topk.search(vectors, vectors.filter(F.col("id") % 50 == 0)).collect()}
    ints = np.floor(256 * values).astype(int)
    want = {}
    for q in range(0, 700, 50):
        order = sorted((-int(ints[q] @ ints[i]), i) for i in range(700) if i != q)[:5]
        want |= {(q, rank + 1): (i, -s) for rank, (s, i) in enumerate(order)}
    assert found == want


def test_search_deals_queries_and_candidates_over_tasks_and_never_broadcasts_them(spark):
    values = np.random.default_rng(2).integers(-300, 300, size=(1500, 4))
    values[::3] = values[0]  # ties
    values[7] = 2**33  # too large for products in floating point
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)] + [(2000, [1, 2]), (2001, [3, 4]), (2002, [])], "id long, vector array<long>")
    found = topk.search(vectors, vectors.filter("id % 2 = 0"), k=3, group_rows=100, share_rows=200)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found.collect()}
    want = {(2000, 1): (2001, 11)}
    scores = values @ values.T
    for q in range(0, 1500, 2):
        order = [i for i in np.lexsort((np.arange(1500), -scores[q])) if i != q][:3]
        want |= {(q, rank + 1): (i, scores[q, i]) for rank, i in enumerate(order)}
    assert got == want
