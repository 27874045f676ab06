"""What each stage of the corpus pipeline takes out, and what it leaves alone."""

import random

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, n_chars long, lang string"


def prose(rng, n):
    # invented syllables stand in for prose
    return " ".join("".join(rng.choices(["ka", "lo", "mi", "ter", "sun", "vo"], k=rng.randint(2, 5))) for _ in range(n))


@pytest.fixture
def stage(spark, tmp_path):
    """Runs a stage on texts numbered from 0 and gives the texts it leaves by id."""

    def run(function, texts, more=()):
        rows = [*enumerate(texts), *more]
        docs = spark.createDataFrame([(i, t, None if t is None else len(t), "en") for i, t in rows], COLUMNS)
        left = function(spark, docs, str(tmp_path))
        assert left.columns == docs.columns
        left = left.collect()
        assert all(r.lang == "en" and (not r.text or r.n_chars == len(r.text)) for r in left)
        return sorted(((r.doc_id, r.text) for r in left), key=str)

    return run


def test_toxic_documents_go(spark, tmp_path, stage):
    rng = random.Random(1)
    # invented insults
    texts = [prose(rng, 50) + (" zorgelid quabnit" if i % 5 == 0 else "") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    kept = stage(pipeline.drop_toxic, [*texts, None, ""])
    assert {i for i, _ in kept} == {i for i in range(402) if i % 5 or i >= 400}


def test_one_document_of_a_group_stays(stage):
    rng = random.Random(2)
    first, other = prose(rng, 200), prose(rng, 200)
    kept = stage(pipeline.drop_near_duplicates, [other, first, first, first + " end", None, ""], [(1, first), (None, first)])
    assert {i for i, _ in kept} == {0, 1, 4, 5, None} and len(kept) == 5


def test_repeated_passages_are_cut_from_later_documents(stage):
    rng = random.Random(3)
    shared, a, b = prose(rng, 60), prose(rng, 20), prose(rng, 20)
    kept = dict(stage(pipeline.cut_repeated_passages, [f"{a}1{shared}", f"{b}2{shared}", a[:40], ""]))
    assert kept == {0: f"{a}1{shared}", 1: f"{b}2", 2: a[:40], 3: ""}


def test_personal_data_is_masked(stage):
    # made-up addresses
    kept = dict(stage(pipeline.mask_personal_data, ["write to ann@example.org today", "host 10.1.2.3", "nothing here", None]))
    assert kept[0] == "write to <email> today" and kept[1] == "host <ip>" and kept[2] == "nothing here" and not kept[3]


def test_whole_run(spark, tmp_path):
    rng = random.Random(4)
    texts = [prose(rng, 80) for _ in range(30)]
    rows = [(i, t, len(t), "en") for i, t in enumerate([*texts, texts[0], texts[1] + " end"])]
    spark.createDataFrame(rows, COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 0) for i in range(30)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    pieces = pipeline.run(spark, str(tmp_path)).collect()
    tokens = {}
    for p in pieces:
        tokens[p.doc_id] = tokens.get(p.doc_id, 0) + p.length
    assert tokens == {p.doc_id: p.doc_tokens for p in pieces} and set(tokens) == set(range(30))
