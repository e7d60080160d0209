"""Every stage keeps what it should, also where ids and rows are repeated.

The documents are made up for the tests.
"""

import random
import tempfile
from collections import Counter

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioustrnl", k=rng.randint(3, 8))) for _ in range(n))


NEAR = words(3, 400)
ROWS = [
    (1, "same text", "a"),
    (1, "only here", "a"),
    (2, "SAME text", "a"),
    (3, words(1), "b"),
    (3, words(1), "b"),
    (4, None, None),
    (5, "", "b"),
    (6, NEAR, "a"),
    (6, words(4), "a"),
    (7, NEAR + " end", "b"),
    (None, words(5), "b"),
    (None, words(6), None),
]


def tables(spark, rows):
    folder = tempfile.mkdtemp(prefix="kt-corpus-")
    full = [(i, t, "en", s, len(t or "")) for i, t, s in rows]
    spark.createDataFrame(full, COLUMNS).coalesce(1).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(3, 1, 0), (6, 0, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def kept(df):
    return Counter((r.doc_id, r.text) for r in df.collect())


def test_stages_decide_by_row(spark):
    folder = tables(spark, ROWS)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    every = Counter((i, t) for i, t, _ in ROWS)

    equal = pipeline.drop_equal_texts(spark, docs, folder)
    assert equal.columns == docs.columns
    assert kept(equal) == every - Counter([(1, "same text"), (3, words(1)), (4, None)])

    near = pipeline.drop_near_duplicates(spark, docs, folder)
    # "only here" and "same text" are single shingles with unrelated fingerprints.
    assert kept(near) == every - Counter([(2, "SAME text"), (3, words(1)), (5, ""), (7, NEAR + " end")])

    lifted = pipeline.lift_small_sources(spark, docs, folder)
    assert lifted.columns == docs.columns
    assert set(kept(lifted)) == set(every) and all(every[r] <= n <= 2 * every[r] for r, n in kept(lifted).items())

    assert Counter(r.doc_id for r in pipeline.encode(spark, docs, folder).collect()) == Counter(i for i, _, _ in ROWS)


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_stages_take_empty_tables(spark, name, stage):
    folder = tables(spark, [])
    assert stage(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder).count() == 0


def test_a_run_continues_after_its_finished_stages(spark, monkeypatch):
    folder, work = tables(spark, ROWS), tempfile.mkdtemp(prefix="kt-corpus-work-")

    def fails(*_):
        raise RuntimeError("made up for the test")

    stages = pipeline.STAGES
    monkeypatch.setattr(pipeline, "STAGES", [*stages[:3], ("source mix", fails), stages[4]])
    with pytest.raises(RuntimeError):
        pipeline.run(spark, folder, work)
    monkeypatch.setattr(pipeline, "STAGES", [*((name, fails) for name, _ in stages[:3]), *stages[3:]])
    found = {r.doc_id for r in pipeline.run(spark, folder, work).collect()}
    assert found == {1, 2, 3, 5, 6, None}


def test_few_labels_give_their_share(spark):
    from keytide.llm import quality, toxicity

    docs = spark.createDataFrame([(i, f"text {i}") for i in range(200)], "doc_id long, text string")
    held = {r.doc_id for r in quality.quality_scores(docs, spark.createDataFrame([], "doc_id long, quality int")).where("held_out").collect()}
    free = [i for i in range(200) if i not in held][:20]
    labels = spark.createDataFrame([(i, int(n < 4), int(n < 1)) for n, i in enumerate(free)], "doc_id long, quality int, toxic int")
    assert {round(r.score, 9) for r in quality.quality_scores(docs, labels).collect()} == {0.2}
    ordinary = labels.where("toxic = 0")
    assert {round(r.score, 9) for r in toxicity.toxicity_scores(docs, ordinary).collect()} == {0.0}
