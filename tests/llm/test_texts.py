"""Text operators on small made-up rows, against plain-Python versions."""

import hashlib
import os
import random
import re
import string
from collections import Counter

import pytest

from listwright.llm import mixing, near_duplicates, packing, quality, repeats, secret_scan
from listwright.llm.token_counts import TokenTree, count_tokens, recount_edited
from listwright.llm.tokens import default_ranks, encoder
from listwright.sources.tables import table_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice("alpha beta gamma delta kappa sigma omega rho tau phi".split())
                    + str(rng.randrange(90)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Exact and near copies, a passage in many texts, empty, NULL and long texts,
    a repeated row, and NULL keys."""
    long, passage = prose(1, 400), prose(2, 60)
    near = long.split(" ")
    near[200] = "changed"
    texts = [long, long, " ".join(near), "", None, "one", "One", "a b  c\td", prose(3, 3000),
             *[f"{prose(10 + k, 70)}\n{passage} {prose(40 + k, 30)}" for k in range(14)]]
    found = [(k, text, f"s{k % 4}" if k % 5 else None, "extra") for k, text in enumerate(texts)]
    return [*found, found[3], (None, "no key here", "s1", "extra")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string")


def test_near_duplicates(docs, rows):
    sets = {}
    for doc_id, text, *_ in rows:
        words = WORD.findall((text or "").lower())
        sets[doc_id] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} \
            if words else set()
    parent = {k: k for k in sets}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    keys = sorted(k for k in sets if k is not None)
    for a in keys:
        for b in keys:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 85 * len(sets[a] | sets[b]):
                parent[root(b)] = root(a)
    got = near_duplicates.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), root(r.doc_id)), r
        assert r.kept == (r.doc_id == r.component_id)
    left = near_duplicates.without_duplicates(docs)
    assert left.columns == docs.columns
    assert Counter(r.doc_id for r in left.collect()) == Counter(
        {k: 1 for k in sets if k is None or root(k) == k})


@pytest.mark.parametrize("keep_first", [True, False])
def test_repeats(docs, rows, keep_first):
    texts = {(k, (t or "").encode()) for k, t, *_ in rows}
    places = {}
    for key, data in sorted(texts, key=lambda t: (t[0] is not None, t[0])):
        for at in range(len(data) - 199):
            places.setdefault(data[at:at + 200], []).append((key, at))
    want = {}
    for key, data in texts:
        gone = set()
        for at in range(len(data) - 199):
            found = places[data[at:at + 200]]
            if len(found) > 1 and not (keep_first and found[0] == (key, at)):
                gone.update(range(at, at + 200))
        want[key] = bytes(c for k, c in enumerate(data) if k not in gone)
    got = repeats.remove_repeats(docs, keep_first=keep_first).collect()
    assert len(got) == len(rows)
    assert all(bytes(r.kept) == want[r.doc_id] for r in got)


def test_packing_round_trip(docs, rows):
    got = packing.pack_documents(docs.filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"]),
                                 size=64, most_open=3, with_ids=True).collect()
    encode, texts = encoder(default_ranks()).encode, {k: t for k, t, *_ in rows}
    for doc_id, text in texts.items():
        if doc_id is not None:
            parts = sorted((r for r in got if r.doc_id == doc_id), key=lambda r: r.piece)
            assert [t for p in parts for t in p.ids] == encode(text or "") + [0]
            assert all(p.length == 64 for p in parts[1:])
    for sequence in {r.sequence_id for r in got}:
        at = 0
        for r in sorted((r for r in got if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64


def test_ids_equal_the_tokenizer_file():
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in ("", " two  spaces\n\nand é日本 it's 12.5%", prose(5, 50), "<|endoftext|>",
                 "ends with <|endoftext|>  <|endoftext|><|endoftext|>\n and <|endoftext"):
        assert encoder(default_ranks()).encode(text) == plain.encode(
            text, add_special_tokens=False).ids


@pytest.mark.parametrize("space", [" ", "\n", "\u3000"])
def test_ids_of_long_white_space_equal_the_tokenizer_file(space):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    run = space * 1_100_000
    for text in (run, f"a b{run}c  d", f"x{run}<|endoftext|>{run}"):
        assert encoder(default_ranks()).encode(text) == plain.encode(
            text, add_special_tokens=False).ids


def test_the_fullest_sequence_closes():
    packer = packing.BestFit(10, 1, 0)
    assert packer.put(4) == (0, 0)
    # The new sequence is fuller than the open one and closes at once.
    assert packer.put(8) == (1, 0)
    assert packer.put(2) == (0, 4)


def test_tree_counts_equal_full_encoding():
    encode, rng = encoder(default_ranks()).encode, random.Random(4)
    parts = ["word", " ", "  ", "\n", "é", "'s", "12", "...", "日本", " x"]
    for _ in range(60):
        text = "".join(rng.choices(parts, k=900))
        tree = TokenTree.of(text, lambda part: len(encode(part)))
        for _ in range(6):
            start = rng.randrange(len(text) + 1)
            stop = min(len(text), start + rng.choice([0, 2, 700]))
            new = "".join(rng.choices(parts, k=rng.randrange(5)))
            want = text[:start] + new + text[stop:]
            text, _ = tree.replace(text, start, stop, new, lambda part: len(encode(part)))
            assert text == want and tree.tokens[1] == len(encode(text))


def test_tree_counts_follow_special_tokens():
    encode, rng = encoder(default_ranks()).encode, random.Random(5)
    parts = ["word", " ", " ", "\n", "<|endoftext|>", "<|endof", "text|>", "<|endof text|>"]
    for _ in range(60):
        text = "".join(rng.choices(parts, k=400))
        tree = TokenTree.of(text, lambda part: len(encode(part)))
        assert tree.tokens[1] == len(encode(text))
        for _ in range(30):
            split = text.find("<|endof text|>", rng.randrange(len(text)))
            start = split + 7 if split >= 0 else rng.randrange(len(text))
            stop, new = min(len(text), start + 1), rng.choice(["", "", *parts])
            text, _ = tree.replace(text, start, stop, new, lambda part: len(encode(part)))
            assert tree.tokens[1] == len(encode(text))


def test_recount_edited(spark):
    counted = count_tokens(spark.createDataFrame(
        [(1, "a short text", [(2, 7, "long"), None]), (2, None, None), (3, "x", [(9, 9, " end")])],
        "doc_id long, text string, edits array<struct<start: long, stop: long, text: string>>"))
    got = {r.doc_id: (r.text, r.n_tokens) for r in recount_edited(counted).collect()}
    encode = encoder(default_ranks()).encode
    assert got == {k: (t, len(encode(t))) for k, t in ((1, "a long text"), (2, ""), (3, "x end"))}


def test_mixing_fills_the_largest_weights_first(docs, rows):
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows)
    sizes = {s: n for s, n in docs.selectExpr("source", "size(filter(split(coalesce(text, ''), "
             "'[ \\\\s]+'), w -> w != '')) n").groupBy("source").sum("n").collect()}
    names = sorted(sizes, key=lambda s: (s is None, s))
    weights, capped = dict(zip(names, [5, 2, 1, 5, 2])), set()
    while True:
        rest = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in capped)
        shares = sum(weights[s] for s in names if s not in capped)
        targets = {s: 2 * sizes[s] if s in capped else rest * weights[s] / shares for s in names}
        over = {s for s in names if targets[s] > 2 * sizes[s] + 1e-9}
        if not over:
            break
        capped |= over
    assert sorted({(r.source_size, round(r.target, 6)) for r in got}) == sorted(
        {(sizes[s], round(targets[s], 6)) for s in names})
    assert all(r.taken in (0, r.size, 2 * r.size) for r in got)
    again = mixing.mix_sources(docs.repartition(3)).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, again))
    copies = mixing.mixed_documents(docs)
    assert copies.columns == docs.columns
    assert copies.selectExpr("sum(size(filter(split(coalesce(text, ''), '[ \\\\s]+'), w -> w != '')))") \
        .first()[0] == sum(r.taken for r in got)


def test_quality_counts_and_verdict(spark):
    menu = " | ".join(["Home"] * 30)
    clean = "\n".join(f"{prose(60 + k, 14)} ends here." for k in range(6))
    texts = {1: clean, 2: menu, 3: f"{clean}\n{menu[:40]}", 4: None, 5: "", 6: "a b c d a b c\na b c",
             7: "same line.\nsame line.\n \n" * 3, 8: "x\tz " * 500}
    got = {r.doc_id: r.quality for r in quality.assess(spark.createDataFrame(
        list(texts.items()), "doc_id long, text string")).collect()}
    for key, text in texts.items():
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2)
                    if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        q = got[key]
        assert (q.n_words, q.word_chars, q.n_dup_lines, q.n_repeat_words, q.n_symbols) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated),
            (text or "").count("|")), key
    assert [k for k, q in got.items() if q.kept] == [1, 3]
    assert got[3].cleaned == clean


# The credentials below are made up for the test.
def test_secrets(spark):
    rng = random.Random(6)
    keys = ["".join(rng.choices("0123456789abcdef", k=32)) for _ in range(150)]
    texts = [f"{prose(k, 30)} api_key = '{key}' thisIsAnOrdinaryIdentifierName {prose(k + 1, 9)}"
             for k, key in enumerate(keys)]
    odd = [None, "", "password: abc", "TOKEN=secret: abcdefgh", "é AKIA" + "Q" * 16]
    docs = spark.createDataFrame(list(enumerate(texts + odd)), "doc_id long, text string")
    ratios = secret_scan.train(docs)
    got = {r.row.doc_id: r.found for r in secret_scan.scan_secrets(docs, ["doc_id"], ratios).collect()}
    assert [(got[k].n_assign, got[k].n_hex) for k in range(150)] == [(1, 1)] * 150
    assert not any(key in got[k].masked for k, key in enumerate(keys))
    assert [got[150 + k].spans for k in range(5)] == ["", "", "", "assign:0:12", "access:2:22"]
    assert got[151].base_sha256 == hashlib.sha256(b"").hexdigest()
    # Held-out strings: random ones are told from identifiers.
    fresh = ["".join(rng.choices("0123456789abcdef", k=12)) + "-" + "".join(
        rng.choices("0123456789abcdef", k=12)) for _ in range(50)]
    names = ["thisIsAnOrdinaryIdentifierName", "alphabetagammadeltakappasigma"] * 10
    hits = [bool(list(secret_scan._random_spans(text, ratios, []))) for text in fresh + names]
    assert sum(hits[:50]) >= 45 and not any(hits[50:])


# The random strings below are made up for the test.
def test_random_tokens_without_any_known_format(spark, sf001):
    rng = random.Random(7)
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=32)) for _ in range(20)]
    texts = [r.text for r in spark.read.parquet(table_path(sf001, "documents")).collect()
             if r.text and not secret_scan.known_spans(r.text)]
    texts = [f"{text} {key}" for text, key in zip(texts, keys)] + texts[20:]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.row.doc_id: r.found for r in secret_scan.scan_secrets(docs, ["doc_id"]).collect()}
    assert [k for k in got if got[k].spans] == list(range(20))
    assert [got[k].masked for k in range(20)] == [
        text.replace(key, "[secret]") for text, key in zip(texts, keys)]


def test_empty_tables(docs):
    none = docs.limit(0)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert packing.pack_documents(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert quality.assess(none).count() == 0
    assert secret_scan.scan_secrets(none, ["doc_id"]).count() == 0
