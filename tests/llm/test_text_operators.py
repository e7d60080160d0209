"""The text operators against brute force, exact round trips and held-out accuracy.
All texts here are made up for the tests."""

import hashlib
import itertools
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from keytide.llm import exact_dedup, mixing, pages, quality, repeats, sentencepiece, simhash, token_counts, toxicity
from keytide.llm.common import held_out, slices
from keytide.llm.components import connected_components
from keytide.llm.vector_search import nearest_vectors

DOCS = "doc_id long, text string, source string, text_sha256 string, score double"


def documents(spark, texts, first=0):
    """Rows with extra columns whose names clash with the operators' results."""
    return spark.createDataFrame([(i + first, t, None if i % 5 == 0 else f"s{i % 3}", "x", 0.5) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(3)
    word = lambda: "".join(rnd.choice("abcdeé") for _ in range(rnd.randint(2, 9)))
    shared = [" ".join(word() for _ in range(n)) for n in (20, 35, 45, 60, 150)]
    out = []
    for _ in range(80):
        t = " ".join(word() for _ in range(rnd.randint(0, 90)))
        for _ in range(rnd.randint(0, 2)):
            t = t[: len(t) // 2] + rnd.choice(shared)[rnd.randint(0, 40) :] + t[len(t) // 2 :]
        out.append(t)
    odd = [None, "", "", "  \n\t ", "ab" * 300, "a" * 900, "x" * 199, "x" * 200, out[3], out[3].upper(), out[4] + " more", "word " * 30_000]
    return out + odd


def test_empty_tables(spark):
    none = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = sentencepiece.read_model()
    for df in (
        exact_dedup.exact_groups(none), simhash.simhash_groups(none), mixing.mix_sources(none), repeats.remove_repeats(none),
        toxicity.toxicity_scores(none, labels), quality.quality_scores(none, labels), sentencepiece.encode_documents(none, model),
        token_counts.count_tokens(none, ["a"], ["b"]),
        pages.page_texts(spark.createDataFrame([], "page_id long, url string, html string")),
        nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)),
    ):
        assert df.count() == 0


@pytest.mark.parametrize("narrow", [False, True])
def test_exact_groups(spark, texts, narrow):
    # With three possible hashes nearly all chunks collide and must be told apart.
    hashing = {"chunk_hash": lambda c: F.pmod(F.xxhash64(c), F.lit(3))} if narrow else {}
    got = {r["doc_id"]: r for r in exact_dedup.exact_groups(documents(spark, texts), **hashing).collect()}
    lower = [(t or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")) for t in texts]
    sizes, last = Counter(lower), {t: i for i, t in enumerate(lower)}
    assert len(got) == len(texts)
    for i, t in enumerate(lower):
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (last[t], sizes[t], last[t] == i)
        assert got[i]["text_sha256"] == hashlib.sha256(t.encode()).hexdigest()


@pytest.mark.parametrize("group_rows", [20_000, 3])
def test_repeated_passages(spark, texts, group_rows):
    texts = [t for t in texts if len(t or "") < 10_000]
    raw = [(t or "").encode() for t in texts]
    windows = Counter(t[i : i + 200] for t in raw for i in range(len(t) - 199))
    expected = {}
    for i, t in enumerate(raw):
        gone = bytearray(len(t))
        for a in range(len(t) - 199):
            if windows[t[a : a + 200]] > 1:
                gone[a : a + 200] = b"\1" * 200
        kept = bytes(x for x, g in zip(t, gone, strict=True) if not g)
        expected[i] = (len(t), sum(gone), len([r for r in bytes(gone).split(b"\0") if r]), kept)
    got = repeats.remove_repeats(documents(spark, texts), group_rows=group_rows).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got} == expected
    assert all(r["kept_sha256"] == hashlib.sha256(r["kept"]).hexdigest() for r in got)


def test_fingerprints_follow_the_shingles(spark):
    text = "One two\tthree  FOUR five"
    hashes = spark.sql("select xxhash64('one two three four') a, xxhash64('two three four five') b").first()
    both = hashes["a"] & hashes["b"] & (2**64 - 1)
    got = {r["doc_id"]: r["fingerprint"] for r in simhash.simhash_groups(documents(spark, [text, None, " \n"])).collect()}
    assert got == {0: f"{both:016x}", 1: "0" * 16, 2: "0" * 16}


@pytest.mark.parametrize("bucket_rows", [4096, 8])
def test_links_within_four_bits(spark, bucket_rows):
    rnd = random.Random(1)
    prints = {rnd.getrandbits(64) for _ in range(40)}
    for p in list(prints)[:12]:  # chains of near neighbours
        for _ in range(6):
            p ^= sum(1 << b for b in rnd.sample(range(64), rnd.randint(1, 5)))
            prints.add(p)
    prints = sorted(prints)
    parent = {p: p for p in prints}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 4:
                parent[root(a)] = root(b)
    signed = lambda v: v - 2**64 if v >> 63 else v
    table = spark.createDataFrame([(signed(p),) for p in prints], "print long")
    groups = connected_components(simhash.fingerprint_links(table, 4, bucket_rows)).collect()
    label = {r["node"]: r["component"] for r in groups}
    got, expected = {}, {}
    for p in prints:
        got.setdefault(label.get(signed(p), signed(p)), set()).add(p)
        expected.setdefault(root(p), set()).add(p)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, expected.values()))


def test_mixture_keeps_every_document(spark):
    rows = [(i, "w " * (1 + i % 7), "big" if i < 300 else "small" if i < 330 else None) for i in range(340)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    used = mixing.mix_sources(docs, max_passes=3.0).toPandas()
    assert set(used["doc_id"]) == set(range(340)) and not used.duplicated(["doc_id", "pass_no"]).any()
    share = used.groupby("source", dropna=False)["tokens"].sum() / used["tokens"].sum()
    weight = used.groupby("source", dropna=False)["weight"].first()
    assert abs(share - weight).max() < 0.02 and used["pass_no"].max() == 2
    even = mixing.mix_sources(docs, max_passes=None, entropy=0.9, budget=500.0).toPandas()
    w = even.groupby("source", dropna=False)["weight"].first()
    assert abs(-(w * np.log(w)).sum() / np.log(3) - 0.9) < 1e-4 and even["tokens"].sum() <= 500


def test_pieces_match_the_original_library(spark, texts):
    import sentencepiece as original

    model = sentencepiece.read_model()
    odd = ["日本 𝄞 x", "a\n\n  b   c ", " lead", "<s> </s> <unk>", "a\u0000b", "▁ marker"]
    docs = documents(spark, texts + odd)
    encoded = sentencepiece.encode_documents(docs, model)
    theirs = original.SentencePieceProcessor(model_proto=model).encode([t or "" for t in texts + odd], num_threads=1)
    got = {r["doc_id"]: r for r in encoded.collect()}
    assert [got[i]["token_ids"] for i in range(len(theirs))] == theirs
    assert all(r["round_trip"] and r["n_tokens"] == len(r["token_ids"]) for r in got.values())
    back = {r["doc_id"]: r["text"] for r in sentencepiece.decode_documents(encoded, model).collect()}
    assert all(back[i] == (t or "") for i, t in enumerate(texts + odd[:-1]))


@pytest.mark.parametrize("plain, text", [(True, "a  Word"), (True, "a   "), (False, "a Word")])
def test_ids_that_differ_from_the_original_are_refused(plain, text):
    from tokenizers import normalizers

    tokenizer = sentencepiece.PieceTokenizer(sentencepiece.read_model())
    tokenizer.plain = plain
    assert tokenizer.encode([text])[0].tolist() == tokenizer.original.encode(text)
    tokenizer.cache.clear()
    # A fault made up for the test: other pieces than the text has.
    (tokenizer.words if plain else tokenizer.joined).normalizer = normalizers.Replace(text[-1].replace(" ", sentencepiece.MARKER), "x")
    with pytest.raises(ValueError, match="the original"):
        tokenizer.encode([text])


def test_piece_counts_match_greedy_splitting():
    rnd = random.Random(2)
    for _ in range(60):
        make = lambda n: {"".join(rnd.choice("ab") for _ in range(rnd.randint(1, 4))) for _ in range(n)}
        first, later = make(6), make(6)
        counter = token_counts.PieceCounter(first, later)
        for _ in range(40):
            word = "".join(rnd.choice("ab") for _ in range(rnd.randint(1, 12)))
            at = pieces = 0
            while at < len(word):
                size = max((n for n in range(1, 5) if word[at : at + n] in (later if at else first) and at + n <= len(word)), default=0)
                if not size:
                    pieces = 0
                    break
                at, pieces = at + size, pieces + 1
            assert counter[word] == pieces, (word, first, later)


def test_slices_are_the_whole_text():
    text = "ab cd " * 50 + "x" * 40
    assert "".join(slices(text, 16)) == text and "".join(slices("", 16)) == ""


@pytest.mark.parametrize("job,label,least", [(toxicity.toxicity_scores, "toxic", 0.95), (quality.quality_scores, "quality", 0.95)])
def test_held_out_accuracy(spark, job, label, least):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scores = job(spark.read.parquet(f"{folder}/documents.parquet"), labels)
    rows = scores.where("held_out").join(labels, "doc_id").select("predicted", label).toPandas()
    assert (rows["predicted"] == rows[label]).mean() > least


def test_toxicity_learns_from_every_labelled_text(spark):
    word = F.translate(F.lpad(F.col("doc_id").cast("string"), 5, "0"), "0123456789", "abcdefghij")
    docs = spark.range(20_000).select(F.col("id").alias("doc_id")).withColumn("text", word)
    model = toxicity.fit_toxicity(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic")))
    counted = docs.where(~held_out(F.col("doc_id")) & (F.pmod(F.xxhash64("doc_id", F.lit("curve")), F.lit(5)) != 0))
    assert {r.text for r in counted.collect()} <= set(model.ratio.grams)


def test_quality_dictionaries_are_built_from_every_text(spark):
    rnd = random.Random(5)
    said = [f"{name} says the same thing over and over again, " for name in ("amber", "birch", "coral", "dune")]
    texts = [said[i % 4] + "".join(rnd.choice("abcdefgh ") for _ in range(400)) for i in range(800)]
    blocks = spark.createDataFrame([(y, i, (t * 3).encode()) for y in (0, 1) for i, t in enumerate(texts)], "y int, id long, block binary")
    for found in quality.fit_dictionaries(blocks, 40_000, 200).values():
        assert all(name in found for name in (b"amber", b"birch", b"coral", b"dune"))


def test_main_text_of_pages():
    counts = Counter()
    model = pages.PageModel({}, ((1 / 3,) * 3,) * 3)
    assert model.main_text(None) == model.main_text("") == ""
    for example in pages.EXAMPLES:
        pages.count_page(example, counts)
    assert counts["look", ("tag", "article"), pages.CONTENT] == 1 and counts["look", ("tag", "nav"), pages.CONTENT] == 0


@pytest.mark.parametrize("icon", ["<svg/>", '<svg class="icon" viewBox="0 0 9 9" />', "<svg><path d='M0 0'/><text>x</text></svg>"])
@pytest.mark.parametrize("later", ["", "<svg><text>y</text></svg>"])
def test_an_icon_hides_only_itself(icon, later):
    page = pages.parse_page(f"<article><h1>Title</h1>{icon}<p>Text</p>{later}<p>End</p></article>")
    assert [piece for _, _, piece in page.texts] == ["Title", "Text", "End"]


def test_pages_without_furniture(spark):
    page = "<nav><ul><li><a>Menu</a></ul></nav><article><h1>T &amp;amp; U</h1><p>One\n two <b>three<br><p>Four</article><script>'<p>x</p>'</script><footer>end</footer>"
    table = spark.createDataFrame([(1, "u", page), (1, "u", page), (2, None, None), (3, "v", "<p")], "page_id long, url string, html string")
    got = [(r["page_id"], r["text"], r["n_chars"]) for r in pages.page_texts(table).orderBy("page_id").collect()]
    text = "T &amp; U\nOne two three\nFour"
    assert got == [(1, text, len(text)), (1, text, len(text)), (2, "", 0), (3, "", 0)]


def test_nearest_vectors(spark):
    rnd = np.random.default_rng(0)
    vectors = np.round(rnd.normal(0, 0.2, (300, 12)), 2).astype(np.float32)
    vectors[50:60] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(i, vectors[i].tolist()) for i in (0, 7, 20, 55)]  # repeated rows
    rows += [(300, None), (310, [None] * 12), (320, [float("nan")] * 12)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = np.floor(vectors.astype(float) * 256).astype(int)
    expected = []
    for q in range(0, 300, 10):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        expected += [(q, rank, i, scores[i]) for rank, i in enumerate(best, 1)]
    got = nearest_vectors(table, F.col("vec_id") % 10 == 0, block_rows=100, query_rows=10).collect()
    assert sorted(map(tuple, got)) == expected


def trained_on_examples():
    """A page model fitted on the built-in pages alone."""
    counts = Counter()
    for example in pages.EXAMPLES:
        pages.count_page(example, counts)
    looks = {key[1] for key in counts if key[0] == "look"}
    odds = {k: tuple(math.log(counts["look", k, s] + 0.5) for s in pages.STATES) for k in looks}
    ties = [[counts["tie", a, b] + 0.1 for b in pages.STATES] for a in pages.STATES]
    return pages.PageModel(odds, tuple(tuple(t / sum(row) for t in row) for row in ties))


def test_marginals_against_all_labellings():
    model = trained_on_examples()
    page = pages.parse_page('<body><nav><a>Home</a></nav><div class="story"><p>One, two. Three.</p><form>Send</form></div><footer>End</footer></body>')
    likely = [[math.exp(sum(model.looks.get(x, (0, 0, 0))[s] for x in pages.looks(page, i))) for s in pages.STATES] for i in range(len(page.parent))]
    total, content = 0.0, [0.0] * len(page.parent)
    for states in itertools.product(pages.STATES, repeat=len(page.parent)):
        if states[0] == pages.CONTENT:
            continue  # the page as a whole is never content
        weight = math.prod(likely[i][s] for i, s in enumerate(states)) * math.prod(model.tie[states[page.parent[i]]][states[i]] for i in range(1, len(states)))
        total += weight
        for i, s in enumerate(states):
            content[i] += weight * (s == pages.CONTENT)
    assert model.marginals(page) == pytest.approx([c / total for c in content], abs=1e-9)


def test_names_that_speak_for_both_leave_the_choice_to_the_text(spark, sf001):
    # Pages made up for the test.
    text = "<p>The river rose in the night, and by morning the fields were under water.</p><p>Farmers moved their sheep. Nobody was hurt.</p>"
    inside = f'<nav><a>Home</a></nav><article>{text}<div class="userComments"><p>Great piece, thank you.</p></div></article>'
    mixed = f'<nav><a>Home</a></nav><div class="post-form-help story">{text}</div><footer>All rights reserved</footer>'
    model = pages.fit_pages(spark.read.parquet(f"{sf001}/pages.parquet"))
    expected = "The river rose in the night, and by morning the fields were under water.\nFarmers moved their sheep. Nobody was hurt."
    assert [model.main_text(source) for source in (inside, mixed)] == [expected, expected]
