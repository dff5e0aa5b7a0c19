"""Token alignment, the Merkle tree and the source mix against plain versions of each. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from fixturecast.llm import alignment, jobs, merkle, mixing, ordering
from pyspark.sql import functions as F

ODD = [None, "", " ", " \n\t ", "a", "it's <|endoftext|> we'LL <s>", "ÉÀ ΑΣ \U0001f600 \x1c b\x1dc 中文", "ab" * 3000, "a▁b", "nul \x00 here", "x" * 50_000]


def noise(count: int, seed: int = 1) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("ab \n=-th eé中\U0001f600\xa0K'sll9²") for _ in range(rng.randrange(80))) for _ in range(count)]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    """Every measure from byte ranges, one text and one token pair at a time."""
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    signs = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in signs} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in signs)}
    rows = []
    for text in texts:
        a, b = library.encode(" " + (text or ""), add_special_tokens=False).ids, pieces.encode(text or "")
        a_bytes = [bytes(letters[c] for c in library.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(b_bytes) != b" " + text.encode():
            rows.append(None)
            continue
        links, groups, i, j, a_end, b_end, group = [], [], 0, 0, len(a_bytes[0]), len(b_bytes[0]), ([a[0]], [b[0]])
        while True:
            links.append((a[i], b[j]))
            step_a, step_b = a_end <= b_end, b_end <= a_end
            if step_a and step_b:
                groups.append("|".join(",".join(map(str, side)) for side in group))
                group = ([], [])
            i, j = i + step_a, j + step_b
            if i == len(a):
                break
            if step_a:
                a_end += len(a_bytes[i])
                group[0].append(a[i])
            if step_b:
                b_end += len(b_bytes[j])
                group[1].append(b[j])
        rows.append((len(a), len(b), groups, links))
    count = Counter(pair for row in rows if row for pair in set(row[3]))
    best = Counter()
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    return [
        (len_a, len_b, len(groups), len(links), sum(count[x] == best[x[0]] for x in links), sum(count[x] for x in links), sha(";".join(groups)))
        if row else (0, 0, 0, 0, 0, 0, "")
        for row in rows for len_a, len_b, groups, links in [row or (0, 0, [], [])]
    ]


@pytest.mark.parametrize("most", [0, 40, 500_000])
def test_alignment_equals_token_by_token(spark, most):
    texts = ODD + noise(150) + ["a copied text"] * 60
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, a string")
    found = alignment.align(docs, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"), most, min(most, 2)).collect()
    assert {r["doc_id"]: tuple(r[m] for m in alignment.MEASURES) for r in found} == dict(enumerate(plain_alignment(texts)))
    assert len(found) == len(texts)


def test_alignment_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align(docs, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")).isEmpty()


def plain_tree(leaves: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of a list of digests and each leaf's path."""
    paths, nodes, at = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            start = i - i % fanout
            path.append(("".join(nodes[start:i]), "".join(nodes[i + 1 : start + fanout])))
        at = [i // fanout for i in at]
        nodes = [sha("".join(nodes[i : i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0], paths


@pytest.mark.parametrize("fanout, block", [(2, 1024), (2, 4), (3, 9)])
def test_merkle_tree_equals_a_plain_one(spark, monkeypatch, fanout, block):
    monkeypatch.setattr(merkle, "BLOCK", block)
    rows = [(i * 7 % 101, lang, f"t{i}") for lang, n in ((None, 5), ("", 1), ("de", 37), ("en", 64), ("é", 2)) for i in range(n)]
    table = spark.createDataFrame(rows, "id long, lang string, root string")
    sealed = merkle.seal(table, merkle.row_digest(F.col("id"), F.col("root")), "lang", ["id"], fanout).collect()
    trees, want = {}, {}
    for lang in sorted({r[1] for r in rows}, key=lambda x: (x is not None, x or "")):
        own = sorted(r for r in rows if r[1] == lang)
        leaves = [sha(f"{len(str(i))}:{i}{len(t)}:{t}") for i, _, t in own]
        trees[lang] = plain_tree(leaves, fanout)
        want |= {(lang, r[0]): [leaf, path] for r, leaf, path in zip(own, leaves, trees[lang][1])}
    root, above = plain_tree([t[0] for t in trees.values()], fanout)
    above = dict(zip(trees, above))
    assert len(sealed) == len(rows)
    for r in sealed:
        leaf, path = want[r["lang"], r["id"]]
        assert (r["leaf"], r["subroot"], r["root"]) == (leaf, trees[r["lang"]][0], root)
        assert [tuple(run) for run in r["path"]] == path + above[r["lang"]]


def test_merkle_tree_of_few_rows(spark):
    def sealed(ids):
        table = spark.createDataFrame([(i, "x") for i in ids], "id long, lang string")
        rows = merkle.seal(table, merkle.row_digest(F.col("id")), "lang", ["id"]).withColumn("again", merkle.fold(F.col("leaf"), F.col("path"))).collect()
        assert all(r["again"] == r["root"] for r in rows)
        return [r["root"] for r in rows]

    assert sealed([]) == [] and sealed([5]) == [sha("1:5")]
    assert sealed([5, 5]) == [sha(sha("1:5") * 2)] * 2  # a repeated row is a leaf of its own
    assert sealed([None, 5])[0] == sha(sha("-") + sha("1:5"))


def test_an_audit_finds_the_altered_documents(spark, odd):
    rows = jobs.sealed_documents(spark, odd).collect()
    n_chars = {r["doc_id"]: r["n_chars"] for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    import zlib

    assert rows and len({r["root"] for r in rows}) == 1
    for r in rows:
        altered = zlib.crc32(str(r["doc_id"]).encode()) % 7 == 0 and n_chars[r["doc_id"]] is not None
        assert r["verified"] == (not altered)


def plain_targets(sizes: list[int], weights: list[int], total: float, most: float) -> list[float]:
    """Share out by weight and hand on what is above the limits until nothing is."""
    target, free = [0.0] * len(sizes), set(range(len(sizes)))
    left = total
    while True:
        weight = sum(weights[i] for i in free)
        above = {i for i in free if left * weights[i] / weight > most * sizes[i]}
        if not above:
            return [left * weights[i] / weight if i in free else target[i] for i in range(len(sizes))]
        for i in above:
            target[i] = most * sizes[i]
        left, free = left - sum(target[i] for i in above), free - above


@pytest.mark.parametrize("block", [4, 4096])
def test_a_mix_meets_its_targets(spark, block):
    rng = random.Random(8)
    sources = {"a": 400, "é": 300, "b": 20, None: 250, "tiny": 3}
    rows = [(f"{s}{i}", s, rng.choice([0, 1, 5, 20, 100]), "kept") for s, n in sources.items() for i in range(n)]
    table = spark.createDataFrame(rows, "id string, source string, size long, name string")
    mixed = mixing.mix(table, "source", "size", "id", block=block).collect()
    names = ["a", "b", "tiny", "é", None]
    sizes = [sum(r[2] for r in rows if r[1] == s) for s in names]
    targets = dict(zip(names, plain_targets(sizes, [3, 1, 2, 3, 1], 1.5 * sum(sizes), 2)))
    assert len(mixed) == len(rows) and all(r["name"] == "kept" and 0 <= r["copies"] <= 2 for r in mixed)
    for s, size in zip(names, sizes):
        own = [r for r in mixed if r["source"] == s]
        assert {(r["source_size"], round(r["target"], 6)) for r in own} == {(size, round(targets[s], 6))}
        assert abs(sum(r["copies"] * r["size"] for r in own) - targets[s]) <= max(r["size"] for r in own) / 2 + 1e-6
    again = mixing.mix(table.repartition(5), "source", "size", "id", block=block).collect()
    assert sorted((r["id"], r["copies"]) for r in again) == sorted((r["id"], r["copies"]) for r in mixed)
    assert mixing.mix(table.limit(0), "source", "size", "id").isEmpty()


def test_rounding_is_fair(spark):
    # 2,000 sources of three documents at 1.5 times their size: whichever is drawn, each document has even chances.
    rows = [(f"{s}-{i}", f"s{s}", 10 + i) for s in range(2000) for i in range(3)]
    mixed = mixing.mix(spark.createDataFrame(rows, "id string, source string, size long"), "source", "size", "id", weights=(1,)).collect()
    taken = Counter(r["id"].split("-")[1] for r in mixed for _ in range(r["copies"]))
    assert all(abs(taken[i] / 2000 - 1.5) < 0.1 for i in "02")


def test_places_in_an_order(spark):
    rows = [(g, i) for g, n in (("a", 500), ("b", 1)) for i in range(n)]
    placed = ordering.number_in_order(spark.createDataFrame(rows, "g string, i long").repartition(3), "g", ["i"]).collect()
    assert all(r["place"] == r["i"] and r["total"] == (500 if r["g"] == "a" else 1) for r in placed)
