"""Toxicity on documents made up for the test, whose offending sentence is known."""

import random

from arrears.llm import toxicity

SCHEMA = "doc_id long, text string, score double, offending string"
INSULTS = ["glorpish", "snarfed", "blungo"]  # invented words that stand for insults


def _documents(first: int, n: int) -> list[tuple]:
    """(id, text, label, where its insult is): a third holds one insult, and a tenth of the rest is labelled wrongly."""
    rng = random.Random(first)
    words = ["".join(rng.choice("abcdefg") for _ in range(3)) for _ in range(60)]
    rows = []
    for i in range(first, first + n):
        sentences = [" ".join(rng.choices(words, k=rng.randint(3, 9))) for _ in range(rng.randint(1, 30))]
        at = rng.randrange(len(sentences)) if i % 3 == 0 else None
        if at is not None:
            sentences[at] += " " + rng.choice(INSULTS).title()
        text = ". ".join(sentences)
        rows.append((i, text, 1 if at is not None else int(rng.random() < 0.1), None if at is None else sentences[at]))
    return rows


def test_offending_sentences_are_found_in_unseen_documents(spark):
    docs = spark.createDataFrame([(i, t, 0.0, "clash") for i, t, *_ in _documents(0, 900)], SCHEMA)
    labels = [(i, label) for i, _, label, _ in _documents(0, 900)] + [(1, None), (None, 1), (99_999, 1)]
    model = toxicity.fitted(toxicity.sample_of(spark.createDataFrame(labels, "doc_id long, toxic int"), docs))

    unseen = _documents(10_000, 300)
    odd = [(1, None, 0.0, ""), (2, "", 0.0, ""), (3, "...", 0.0, ""), (4, "abc " * 50_000 + "blungo", 0.0, ""), (4, "fed", 0.0, "")]
    found = toxicity.scored(spark.createDataFrame([(i, t, 0.0, "") for i, t, *_ in unseen] + odd, SCHEMA).repartition(3), model).collect()
    assert len(found) == len(unseen) + len(odd)
    scores = {r.doc_id: r for r in found if r.doc_id >= 10_000}
    for i, text, _, insult in unseen:
        assert (scores[i].score >= 0.5) == (insult is not None)
        assert [text[s.start : s.start + s.length].strip() for s in scores[i].offending] == ([insult] if insult else [])
    leaks = {r.score for r in found if r.doc_id in (1, 2, 3)}
    assert len(leaks) == 1 and 0 < leaks.pop() < 0.5
    assert max(r.score for r in found if r.doc_id == 4) > 0.5


def test_labels_of_one_kind_or_none(spark):
    docs = spark.createDataFrame([(1, "abc", 0.0, ""), (2, "def", 0.0, "")], SCHEMA)
    for labels in ([], [(1, 0), (2, 0)], [(1, 1)]):
        model = toxicity.fitted(toxicity.sample_of(spark.createDataFrame(labels, "doc_id long, toxic int"), docs))
        assert all(0 < r.score < 1 and not r.offending for r in toxicity.scored(docs, model).collect())
        assert toxicity.scored(docs.limit(0), model).count() == 0


def test_sample_is_bounded(spark):
    docs = spark.createDataFrame([(i, "x", 0.0, "") for i in range(50)], SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(50)], "doc_id long, toxic int")
    assert toxicity.sample_of(labels, docs, most=10).count() == 10
