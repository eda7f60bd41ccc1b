"""Ranked search, word codec and Merkle manifest against brute force and the tokenizers library.

All texts are made up for the tests.
"""

import math
import os
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from idweave.llm.merkle_manifest import merkle_manifest
from idweave.llm.ranked_search import search_items
from idweave.llm.word_codec import WordCodec, encode_words

WORDS = [a + b for a in ("lan", "mer", "tos", "vik") for b in ("a", "en", "ist", "or", "é")]
ODD = [None, "", " \n ", "!?", "Lana LANA lana", "lana", "lana", "日本 x\x1cy\x85z", "a<|endoftext|>b 'LL Don't", "a" * 3000]


def texts(n: int) -> list[str | None]:
    made = [" ".join(random.Random(i).choices(WORDS, k=i % 60 + 1)) for i in range(n)]
    return ODD + made + [" ".join(random.Random(0).choices(WORDS, k=60_000))]


@pytest.fixture(scope="module")
def docs(spark):
    # "score", "rank" and "text_id" clash with names that results use.
    rows = [(i, t, "x", i % 3) for i, t in enumerate(texts(150))] + [(None, "lana lana", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, rank int").repartition(5)


def terms(text: str | None) -> Counter:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower))


def test_ranked_search_equals_brute_force(spark, docs):
    items = [(1, "lana meren"), (2, "Lana, lana! tosist zzz"), (3, None), (4, "?"), (5, "nowhere"), (6, "日本 merist"), (6, "vikor"), (1, "lana meren")]
    table = spark.createDataFrame(items, "item_id int, text string")
    found = [(r.doc_id, terms(r.text)) for r in docs.collect()]
    count, total = sum(bool(t) for _, t in found), sum(sum(t.values()) for _, t in found)
    held = Counter(term for _, t in found for term in t)
    want = []
    for item, text in set(items):
        scores = []
        for doc, own in found:
            length = 75 + 25 * sum(own.values()) * count // total
            score = sum(n * math.floor(1000 * math.log((2 * count + 2) / (2 * held[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 12 * length))
                        for t, n in terms(text).items() if t in own)
            if score:
                scores.append((-score, doc is None, doc))
        want += [(item, place, doc, -score) for place, (score, _, doc) in enumerate(sorted(scores)[:20], 1)]
    for size in (1_000_000, 10):  # one scan, then one for each item
        assert sorted(map(tuple, search_items(docs, table, max_item_bytes=size).collect()), key=str) == sorted(want, key=str)
    assert search_items(docs.limit(0), table).count() == search_items(docs, table.limit(0)).count() == 0


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_ids_equal_the_library(docs, tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    got = encode_words(docs, tokenizer_file, ["text"], decode=True).collect()
    assert len(got) == docs.count()
    for r in got:
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.decoded == library.decode(ids, skip_special_tokens=False)
    assert encode_words(docs.limit(0), tokenizer_file, ["doc_id"]).count() == 0


def test_word_ids_of_any_characters(tokenizer_file):
    library, codec = Tokenizer.from_file(tokenizer_file), WordCodec(tokenizer_file)
    draw = random.Random(7)
    pool = [chr(i) for i in range(0x250)] + list("ab '\n\t.sSdD") * 30 + [chr(draw.randrange(0xE000, 0x1FFFF)) for _ in range(2000)]
    made = ["".join(draw.choices(pool, k=draw.randrange(40))) for _ in range(5000)]
    codec.LIMIT = 4000  # pieces seen before are dropped now and then
    for first in range(0, len(made), 500):
        part = made[first:first + 500]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in codec.encode(part)] == [e.ids for e in library.encode_batch(part, add_special_tokens=False)]


def tree(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha256("".join(levels[-1][i:i + 8]).encode()).hexdigest() for i in range(0, len(levels[-1]), 8)])
    return levels


@pytest.mark.parametrize("depth", [1, 4])
def test_manifest_equals_brute_force(spark, docs, depth):
    rows = [(r.doc_id, r.text, None if r.rank is None or r.rank == 2 and r.doc_id > 20 else "abé"[r.rank], "changed" if r.rank == 1 else r.text) for r in docs.collect()]
    table = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, lang string, arrived string").repartition(3)
    got = merkle_manifest(table, ["doc_id", "lang", "text"], "lang", "doc_id", {"text": "arrived"}, depth).collect()

    def leaf(*values):
        return sha256("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values).encode()).hexdigest()

    groups = {}
    for doc, text, lang, arrived in rows + rows[:1]:
        groups.setdefault(lang, []).append((doc is not None, doc or 0, leaf(doc, lang, text), doc, text == arrived))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([r[2] for r in sorted(groups[g])]) for g in names}
    top = tree([trees[g][-1][0] for g in names])
    want = []
    for place, g in enumerate(names):
        for i, (_, _, own, doc, same) in enumerate(sorted(groups[g])):
            beside = []
            for levels, j in ((trees[g], i), (top, place)):
                for level in levels[:-1]:
                    beside += level[j - j % 8:j] + level[j + 1:j - j % 8 + 8]
                    j //= 8
            want.append((doc, own, trees[g][-1][0], top[-1][0], sha256("".join(beside).encode()).hexdigest(), same))
    assert sorted(map(str, ((*r[:5], r.verified) for r in got))) == sorted(map(str, want))
    assert all((r.folded_root == r.root) == r.verified for r in got)


def test_manifest_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([(1, "x", None)], "id int, text string, lang string")
    row = merkle_manifest(one, ["id", "text"], "lang", "id").first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified and row.proof == sha256(b"").hexdigest()
    assert merkle_manifest(one.limit(0), ["id", "text"], "lang", "id").count() == 0


def test_word_codec_stays_exact_when_it_forgets_its_pieces(monkeypatch):
    own = WordCodec(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    monkeypatch.setattr(own, "LIMIT", 4)
    for text in ("lanor mertos, vikdor!", "lanor mertos, pelum\xa0x", "", "vikdor! lanor"):
        assert np.frombuffer(own.encode([text])[0], "<u4").tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids
        assert len(own.pieces) <= 5 + len(text.split(" "))


def test_word_codec_takes_new_pieces_made_of_known_words():
    own = WordCodec(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for text in ("lanor , mertos", "lanor, mertos,"):
        assert np.frombuffer(own.encode([text])[0], "<u4").tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids
