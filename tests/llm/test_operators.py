"""Each corpus operator against brute force, a round trip or held-out rows.

All texts, credentials and chats here are made up for the tests.
"""

import os
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from idweave.llm import arrow_text, chat_format, decontaminate, html_text, jaccard_join, language_id, lattice_dedup, piece_codec, secret_scan, token_files, toxicity

WORDS = [a + b for a in ("lan", "mer", "tos", "vik", "dor", "pel") for b in ("a", "en", "ist", "or", "um")]


def words(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


@pytest.fixture(scope="module")
def docs(spark):
    base, long = words(1, 200), words(2, 30_000)
    texts = [" ".join(base), " ".join(base).upper(), " ".join(base[:60] + ["new"] + base[61:]), " ".join(base[:100] + words(3, 100)),
             None, "", "  \n ", "one two", "Two  one", "one\ttwo", " ".join(long), " ".join(long[:-9]), "ümlaut ▁x \x1c y\xa0z <|endoftext|> a  b\n\n c, d.", " a ", "日本語 text²5"]
    rows = [(i, t, "x", i) for i, t in enumerate(texts)] + [(3, texts[3], "x", 3), (None, texts[0], None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_shingles string, score long").repartition(3)


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_jaccard_groups_equal_brute_force(docs, size, percent):
    def shingles(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(found[i:i + size]) for i in range(len(found) - size + 1)} if len(found) >= size else {tuple(found)} - {()}

    rows = [(r.doc_id, shingles(r.text)) for r in docs.collect()]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    want = sorted((str(k), len(s), str(min((rows[j][0] for j in range(len(rows)) if group[j] == group[i] and rows[j][0] is not None), default=None)))
                  for i, (k, s) in enumerate(rows))
    assert sorted((str(r[0]), r[1], str(r[2])) for r in jaccard_join.jaccard_groups(docs, words=size, percent=percent).collect()) == want
    assert jaccard_join.jaccard_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("percent", [80, 85])
def test_linked_sets_share_runs_and_runs_stay_few(percent):
    random, held, listed = np.random.default_rng(6), 0, 0
    classes = [c for c, _ in zip(jaccard_join.size_classes(percent), range(60))]
    for size in (30, 100, 300, 1000, 3000) * 8:
        own = random.integers(0, 2**64, size, np.uint64)
        other = np.sort(own[size * (100 - percent) // 100:])
        runs = [jaccard_join.run_hashes(s, percent, classes) for s in (np.sort(own), other)]
        common = np.intersect1d(*runs)
        families, counts = np.unique(common & np.uint64(255), return_counts=True)
        assert (counts >= 4 + 2 * (families >> np.uint64(3))).any()
        held, listed = held + size, listed + len(runs[0])
    assert listed < 0.65 * held


def test_pipeline_drops_a_copy_with_scattered_changes(spark):
    base = words(4, 200)
    changed = [f"new{i}" if i in (40, 80, 120, 160) else w for i, w in enumerate(base)]
    rows = spark.createDataFrame([(1, " ".join(base)), (2, " ".join(changed)), (3, " ".join(words(5, 200)))], "doc_id int, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.one_of_each_group(spark, rows, "").collect()) == [1, 3]


def test_benchmark_hits(spark, docs):
    passage = " ".join(words(1, 200)[40:52])
    items = spark.createDataFrame([(7, passage), (8, "Two, ONE!"), (9, None), (None, "one two")], "item_id long, text string")
    got = {r.doc_id: r for r in decontaminate.benchmark_hits(docs, items, ["doc_id"]).collect()}
    assert [tuple(h) for h in got[0].hits] == [(40, 52)] and got[0]["items"] == ["7"] and got[0].n_words == 200
    assert got[8]["items"] == ["8"] and [tuple(h) for h in got[7].hits] == [(0, 2)] and got[7]["items"] == []
    assert got[4].n_words == 0 and got[4].hits == [] and got[2].hits == got[0].hits
    assert all(not r.hits for r in decontaminate.benchmark_hits(docs, items.limit(0), ["doc_id"]).collect())


def test_pieces_equal_the_library_and_decode(docs):
    import sentencepiece
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for r in piece_codec.encode_pieces(docs, model, ["text"], decode=True).collect():
        want = library.encode(r.text or "", add_eos=True)
        assert r.ids == want and r.decoded == library.decode(want)


def test_token_files_round_trip(docs, tmp_path):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    files = token_files.write_token_files(docs, str(tmp_path / "out"), file, partitions=3)
    got = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    rows = sorted(docs.collect(), key=lambda r: -1 if r.doc_id is None else r.doc_id)
    start = 0
    for r, row in zip(got, rows, strict=True):
        want = library.encode(row.text or "", add_special_tokens=False).ids + [0]
        assert (r.id, r.start, list(np.frombuffer(r.ids, "<u4"))) == (row.doc_id, start, want)
        start += len(want)
    path = files.first().path
    keys = [k for k, _, _ in token_files.read_frames(path)]
    assert [k for k, _, data in token_files.read_frames(path, {keys[-1]}) if data is not None] == [k for k in keys if k == keys[-1]]


def test_secrets_by_pattern_and_by_character_models(spark):
    random_key = "q7Zp2VxK9mLw4RtB8nYc3Jd6"
    texts = ["password: abc password=abcdef1", "é AKIA" + "A1" * 9, "see " + "0f" * 12, f"use {random_key} now", "order_number_2024_lander", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    learned = spark.createDataFrame([(" ".join(a + b for a in WORDS for b in words(i, 3)),) for i in range(20)], "text string")
    ratios = secret_scan.train_character_models(secret_scan.labelled_samples(learned))
    found = secret_scan.find_secrets(rows, ratios, ["id", "text"]).withColumn("clean", secret_scan.redact("text", "secrets"))
    got = {r.id: r for r in found.collect()}
    assert [[tuple(s) for s in got[i].secrets] for i in range(7)] == [
        [(14, "assign", 30)], [(2, "access", 24)], [(4, "hex", 28)], [(4, "random", 28)], [], [], []]
    assert got[3].clean == "use [secret] now" and got[4].clean == texts[4] and got[5].clean is None


def test_secrets_of_letters_alone(spark):
    texts = ["use qZpVxKmLwRtBnYcJdFgH now", "lanaMerenTosistVikor", "lana-meren-tosist-vikor", "lana/meren/tosist/vikor", "LANA_MEREN_TOSIST", "lanamerentosistvikor",
             "lana________________", "----------------lana"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    learned = spark.createDataFrame([(" ".join(a + b for a in WORDS for b in words(i, 3)),) for i in range(20)], "text string")
    found = secret_scan.find_secrets(rows, secret_scan.train_character_models(secret_scan.labelled_samples(learned)), ["id"])
    assert {r.id: [tuple(s) for s in r.secrets] for r in found.collect()} == {0: [(4, "random", 24)]} | {i: [] for i in range(1, 8)}


def test_languages_from_words_and_unseen_words(spark):
    known = {"aa": "the house and the garden with a tree", "bb": "das haus und der garten mit einem baum"}
    rows = [(k, v + f" {v.split()[i % 8]}") for k, v in known.items() for i in range(10)] + [(None, "x"), ("aa", None)]
    model = language_id.train_languages(spark.createDataFrame(rows, "lang string, text string"))
    tests = spark.createDataFrame([(0, "The tree"), (1, "gartenhaus"), (2, None), (3, "12 !")], "id int, text string")
    got = {r.id: (r.lang_pred, r.score) for r in language_id.identify_languages(tests, model, ["id"]).collect()}
    assert got[0][0] == "aa" and got[1][0] == "bb" and got[2] == got[3] == ("und", 0.0)


def test_languages_whose_names_clash_and_texts_of_number_signs(spark):
    known = {"en": "the house and the garden", "EN": "das haus und der garten", "key": "la maison et le jardin", "all": "la casa y el huerto"}
    rows = [(k, v) for k, v in known.items() for _ in range(5)]
    model = language_id.train_languages(spark.createDataFrame(rows, "lang string, text string"))
    tests = spark.createDataFrame([(v,) for v in known.values()] + [("½ 12",), ("x² ½",)], "text string")
    got = {r.text: r.lang_pred for r in language_id.identify_languages(tests, model, ["text"]).collect()}
    assert got.pop("½ 12") == "und" and got.pop("x² ½") != "und" and got == {v: k for k, v in known.items()}


def test_only_maximal_conversations_stay(spark):
    chat = [("user", "hi"), ("bot", "hello"), ("user", None)]
    rows = [(c, i, r, t) for c, n in ((1, 1), (2, 2), (3, 3), (4, 3)) for i, (r, t) in enumerate(chat[:n])]
    rows += [(5, 0, "user", "hi"), (5, 1, "bot", "bye"), (5, 1, "bot", "bye"), (None, 0, "user", "hi")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    got = {r.conv_id: r.text for r in chat_format.render_chats(chat_format.maximal_conversations(turns)).collect()}
    assert set(got) == {3, 5} and got[5] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>bot\nbye<|im_end|>"


def test_vector_links_against_brute_force(spark):
    rng = np.random.default_rng(3)
    centre = rng.normal(size=(30, 64))
    vectors = np.repeat(centre, 6, 0) + rng.normal(size=(180, 64)) * 0.11
    rows = [(i, v.tolist(), int(i % 6 == 0)) for i, v in enumerate(vectors)] + [(180, vectors[1].tolist(), 0)]
    odd = [(200, None, 1), (201, [0.0] * 64, 1), (202, [float("nan")] * 64, 1), (203, vectors[0].tolist(), None), (204, [None] * 64, 1), (205, [], 1)]
    got = {r.vec_id: r for r in lattice_dedup.duplicate_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    x = np.array([r[1] for r in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    links = ((x @ x.T >= 0.98) & (label[:, None] == label)).sum(1) - 1
    found = np.array([got[r[0]].n_links for r in rows])
    assert (found <= links).all() and found.sum() >= 0.95 * links.sum() > 100
    assert all(got[i].n_links == 0 and got[i].component_id == i for i, *_ in odd)


def test_vector_links_of_null_and_repeated_ids_and_two_lengths(spark):
    rng = np.random.default_rng(5)
    rows = []
    for ids, size in (((None, 1), 64), ((5, 5), 64), ((7, 8), 32), ((None, None), 32)):
        centre = rng.normal(size=size)
        rows += [(i, (centre + rng.normal(size=size) * 0.01).tolist(), 0) for i in ids]
    got = lattice_dedup.duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").coalesce(1)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [
        (None, 1, 1), (1, 1, 1), (5, 1, 5), (5, 1, 5), (7, 1, 7), (8, 1, 7), (None, 1, None), (None, 1, None)]))


def test_page_text_in_layouts_the_sample_lacks(spark):
    page = ("<html><head><title>T</title></head><body><nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p><b>First  line.<br><p>Second\nline.</article>"
            "<footer>&copy; us</footer></body></html>")
    other = page.replace("<article>", '<aside class="sidebar">Read this too.</aside><article>').replace("</article>", '</article><div class="comments"><p>I do not agree with it.</p></div>')
    pages = spark.createDataFrame([(i, page.replace("First", w)) for i, w in enumerate(WORDS)] + [(100, other), (101, None), (102, ""), (103, "<p")], "id int, html string")
    labeller = html_text.train_labeller(pages.filter("id < 100"), epochs=40)
    got = {r.id: r.text for r in html_text.main_text(pages, labeller, ["id"]).collect()}
    assert got[0] == "A & B\nlana line.\nSecond line." and got[100] == "A & B\nFirst line.\nSecond line."
    assert got[101] == got[102] == ""


@pytest.mark.parametrize("page", [
    "<html><head><meta charset=utf-8><title>T <b></title><script>'<p>x'</script><body><p>All of it.</p>",
    "<head><title>T</title><link href=x><p>All of it.",
    "<head><title>T</title>All of it.",
    "<head><title>T</title></head><p>All <svg class=a /><svg/>of <svg><path/><text>no</text></svg>it.",
    "<p>All of <svg-icon name=a></svg-icon>it.",
    """<p title="a > b" class='x>y'>All <a title = "1 > 0" href=x>of</a> <b title=it's>it.</b>""",
    """<p title="never closed>All of it.""",
])
def test_open_heads_and_empty_images_keep_the_text(page):
    assert " ".join(b.text for b in html_text.page_blocks(page)) == "All of it."


def test_labeller_reads_all_words_and_learns_from_whole_pages(spark, monkeypatch):
    blocks = [html_text.Block(("p",), " ".join(WORDS[:6] + [w] + WORDS[6:12]), 0.0) for w in ("advert", "garden")]
    assert not np.array_equal(*html_text.block_vectors(blocks))
    lengths, varied = set(), html_text.varied
    monkeypatch.setattr(html_text, "varied", lambda page, random: lengths.add(len(page)) or varied(page, random))
    page = "<article>" + "<p>A sentence.</p>" * 250 + "</article><footer>End</footer>"
    html_text.train_labeller(spark.createDataFrame([(page,)] * 5, "html string"), epochs=1)
    assert lengths == {251}


def test_samples_of_copies_and_of_many_rows(spark):
    copies = spark.range(1000).selectExpr("concat('text ', id % 20) AS text")
    assert sorted(r.text for r in arrow_text.bounded_sample(copies, 100).collect()) == sorted(f"text {i}" for i in range(20))
    assert 0 < arrow_text.bounded_sample(spark.range(12_000_000), 10).count() < 30


def test_toxicity_of_held_out_texts(spark):
    rows = [(i, " ".join(words(i, 30) + (["zorgling", "zorgen"][i % 2:][:1] if i % 5 == 0 else [])), int(i % 5 == 0)) for i in range(200)]
    data = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    model = toxicity.train_toxicity(data.filter("doc_id < 120").drop("toxic"), data.filter("doc_id < 120").drop("text"))
    got = toxicity.score_toxicity(data.filter("doc_id >= 120"), model, ["toxic"]).collect()
    assert all((r.score >= 0.7) == bool(r.toxic) for r in got)
    empty = spark.createDataFrame([(None,), ("",), ("You idiot",)], "text string")
    assert [r.score >= 0.7 for r in toxicity.score_toxicity(empty, model, ["text"]).collect()] == [False, False, True]


def test_large_clusters_of_vectors_are_compared_in_blocks(spark):
    random = np.random.default_rng(8)
    near = random.normal(size=16) + random.normal(size=(1_300, 16)) * 0.09
    far = random.normal(size=(200, 16))
    vectors = np.concatenate([near, far]).astype(np.float32)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98).sum(1) - 1
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r.n_links for r in lattice_dedup.duplicate_vectors(rows).collect()}
    assert links.max() > 100 and len(found) == 1_500
    assert all(found[i] <= n for i, n in enumerate(links)) and sum(found.values()) >= 0.99 * links.sum()


def test_a_cluster_makes_one_row_per_vector():
    signs = np.array([7] * 600 + [2**40 - 1] + [7, 6], np.uint64)
    found = list(lattice_dedup.alike(signs, np.array([0, 601])))
    assert [len(own) for own, _ in found] == [600, 2]
    assert [set(first.tolist()) for _, first in found] == [{0}, {601}]
