"""Periodic runs, spelling groups and languages against plain Python versions.

All texts here are made up for the tests.
"""

import random
from collections import Counter

import numpy as np
import pytest

from keytide.llm.acceptor import Acceptor
from keytide.llm.grammar import Grammar
from keytide.llm.language import identify_languages
from keytide.llm.spelling import near_words, spelling_variants
from keytide.llm.word_runs import word_runs

DOCS = "doc_id long, text string, lang string, runs int, word string, score string"


def documents(spark, texts, langs=None):
    """Texts with further columns whose names the operators use themselves."""
    rows = [(i, t, langs[i] if langs else None, 1, "w", "s") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def plain_runs(words, min_words=24, min_repeats=3):
    found = {}
    for q in range(1, len(words) // min_repeats + 1):
        same = [words[i] == words[i + q] for i in range(len(words) - q)] + [False]
        begin = 0
        for i, agrees in enumerate(same):
            if not agrees:
                if i - begin + q >= max(min_words, min_repeats * q) and i > begin:
                    found.setdefault((begin, i - begin + q), q)
                begin = i + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_grammar_extensions_equal_a_direct_comparison():
    rng = random.Random(5)
    for _ in range(60):
        s = [rng.randrange(rng.choice([1, 2, 4])) for _ in range(rng.randint(1, 50))] + [9]
        i, j = np.array([(i, j) for i in range(len(s)) for j in range(len(s)) if i != j]).T
        direct = [next(k for k in range(len(s)) if max(a, b) + k == len(s) or s[a + k] != s[b + k]) for a, b in zip(i, j)]
        assert Grammar(np.array(s)).common(i, j).tolist() == direct


def test_word_runs_equal_a_direct_search(spark):
    rng = random.Random(6)
    texts = [None, "", " \t\n", "one", "x " * 24, "x " * 23, "a b " * 40, "é b\x0bc\f" * 300]
    for _ in range(80):
        words = []
        while len(words) < 120:
            unit = rng.choices("abcd", k=rng.randint(1, 15))
            words += unit * rng.choice([1, 1, 2, 5]) + unit[: rng.randint(0, len(unit))]
        texts.append(" ".join(words))
    texts += texts[-3:]
    got = {r.doc_id: r for r in word_runs(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words)
        again = {k for s, n, q in runs for k in range(s + q, s + n)}
        assert [tuple(r) for r in got[i].runs] == runs
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in again)
    assert word_runs(documents(spark, texts).limit(0)).count() == 0


def near(a, b):
    a, b = sorted((a, b), key=len, reverse=True)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def test_acceptor_lists_each_near_pair_once():
    rng = random.Random(7)
    for _ in range(200):
        words = {"".join(rng.choices("abc", k=rng.randint(0, 5))) for _ in range(20)}
        got = [frozenset(pair) for _, *pair in Acceptor(list(words)).one_edit_pairs()]
        assert sorted(map(sorted, got)) == sorted([a, b] for a in words for b in words if a < b and near(a, b))


@pytest.mark.parametrize("most_per_file", [2, 20_000])
def test_near_words_however_the_files_are_split(spark, most_per_file):
    rng = random.Random(8)
    words = sorted({"".join(rng.choices("abé", k=rng.randint(1, 7))) for _ in range(150)})
    table = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    got = [(r.word, r.near, r.near_n) for r in near_words(table, most_per_file).collect()]
    assert sorted(got) == [(a, b, n) for a in words for n, b in enumerate(words) if near(a, b)]


def test_spelling_variants_follow_forms_to_the_root(spark):
    counts = {"letters": 130, "leters": 26, "leterz": 5, "lettars": 26, "banana": 7, "seldom": 4, "short": 50, "Étoiles": 5}
    texts = [" ".join([w.upper() if i % 2 else w] * n) for i, (w, n) in enumerate(counts.items())] + [None, "", "1 2 3"]
    got = {r.word: tuple(r)[1:] for r in spelling_variants(documents(spark, texts)).collect()}
    assert got == {
        "letters": (None, "letters", 130, 2, None),
        "leters": ("letters", "letters", 26, 2, 130),
        "leterz": ("leters", "letters", 5, 1, 26),
        "lettars": ("letters", "letters", 26, 1, 130),
        "banana": (None, "banana", 7, 0, None),
        "Étoiles": (None, "Étoiles", 5, 0, None),
    }
    assert spelling_variants(documents(spark, texts).limit(0)).count() == 0


def test_languages_of_held_out_texts(spark):
    rng = random.Random(9)
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "er", "ein"], "cc": ["tion", "eau", "ou", "que"]}
    texts, langs = [], []
    for i in range(300):
        lang = rng.choice(sorted(parts))
        texts.append(" ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(rng.randint(10, 3000 if i % 50 == 0 else 60))))
        langs.append(lang)
    texts += [None, "", "12 _ ?!", "²³"]
    langs += ["aa", None, "bb", None]
    got = {r.doc_id: r for r in identify_languages(documents(spark, texts, langs)).collect()}
    assert len(got) == len(texts)
    held = [i for i in range(300) if got[i].held_out]
    assert 40 < len(held) < 110
    assert Counter(got[i].lang_pred == langs[i] for i in held)[True] >= 0.98 * len(held)
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {(got[i].lang_pred, got[i].score) for i in range(300, 304)} == {("und", 0.0)}


def test_languages_without_any_label(spark):
    table = documents(spark, ["some text", None])
    assert [r.lang_pred for r in identify_languages(table).collect()] == ["und", "und"]
    assert identify_languages(table.limit(0)).count() == 0
