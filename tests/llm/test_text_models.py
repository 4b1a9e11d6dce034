"""Toxicity and language-model scores: exact counts, and accuracy on texts kept out of training."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cairn.llm.language_model import score_texts
from cairn.llm.toxicity import _choose, drop_toxic, fold, learn, toxicity, ToxicityModel

# Made-up words stand for insults in these tests.
INSULTS = ["grubwort", "snodding", "blaffer"]


@pytest.fixture(scope="module")
def labelled(spark):
    draw = random.Random(1)
    rows = []
    for i in range(900):
        words = [f"word{draw.randrange(300)}" for _ in range(draw.randrange(5, 60))]
        toxic = int(i % 4 == 0)
        if toxic:
            for _ in range(3):
                insult = draw.choice(INSULTS)
                words.insert(draw.randrange(len(words)), draw.choice([insult, insult.upper(), insult.replace("o", "0"), insult.replace("a", "а")]))
        rows.append((i, " ".join(words), toxic))
    return spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")


def test_held_out_toxicity(labelled):
    train, test = labelled.where("doc_id % 5 != 0"), labelled.where("doc_id % 5 = 0")
    model = learn(train.select("doc_id", "text"), train.select("doc_id", "toxic"))
    found = {r.doc_id: r for r in toxicity(test, model).collect()}
    truth = {r.doc_id: r.toxic for r in test.collect()}
    assert len(found) == len(truth)
    assert sum(found[i].predicted == t for i, t in truth.items()) >= 0.98 * len(truth)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found.values())
    left = drop_toxic(test, model)
    assert left.columns == test.columns
    assert {r.doc_id for r in left.collect()} == {i for i, r in found.items() if not r.predicted}


def test_folding_and_harmless_phrases():
    assert fold("Ѕсum, 1D10T") == fold("scum idiot ")
    assert fold(None) == fold(" ") == "  "
    assert fold("Trash can! !diot, sh!!t! @ss") == fold("trash can idiot shiit ass")
    model = ToxicityModel({"trash": 2.0}, ("trash can",))
    weigh = lambda text: sum(w for _, w in model.automaton().iter(fold(text)))
    assert weigh("TRASH") == 2 and weigh("a trash can here") == 0 and weigh("astrash") == 0


def test_toxicity_of_odd_rows(spark, labelled):
    model = learn(labelled, labelled.select("doc_id", "toxic").union(spark.createDataFrame([(None, 1), (3, None)], "doc_id bigint, toxic int")))
    odd = spark.createDataFrame([(None, None), (1, ""), (1, ""), (2, "blaffer " * 50000)], "doc_id bigint, text string")
    found = sorted((r.doc_id or 0, r.predicted) for r in toxicity(odd, model).collect())
    assert found == [(0, 0), (1, 0), (1, 0), (2, 1)]
    assert toxicity(odd.limit(0), model).collect() == []
    unknown = learn(labelled.limit(0), labelled.select("doc_id", "toxic"))
    assert {r.score for r in toxicity(odd, unknown).collect()} == {0.5}


def tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["<end>"]


def test_language_model(spark):
    draw = random.Random(2)
    follow = {w: draw.sample(range(200), 3) for w in range(200)}  # every word has three successors
    rows: list[tuple[int, str | None]] = []
    for i in range(600):
        word, words = draw.randrange(200), []
        for _ in range(draw.randrange(20, 120)):
            words.append(f"W{word}" if draw.random() < 0.2 else f"w{word}")
            word = draw.choice(follow[word])
        rows.append((i, " ".join(words)))
    rows += [(600, None), (601, ""), (602, "never seen before"), (603, "w1"), (603, "w1")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'x' as word", "1 as n")
    found = score_texts(docs, F.col("doc_id") % 5 != 1).collect()
    counts = Counter(t for i, text in rows if i % 5 != 1 for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    text = dict(rows)
    assert len(found) == len(rows)
    for r in found:
        own = tokens(text[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in own)
        assert r.base_score == pytest.approx(base) and r.score < 0
    held_out = [r for r in found if r.doc_id % 5 == 1 and r.doc_id < 600]
    assert sum(r.score for r in held_out) > 0.6 * sum(r.base_score for r in held_out)


def test_language_model_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id bigint, text string")
    found = {r.doc_id: r for r in score_texts(docs, F.lit(False)).collect()}
    assert found[1].n_tokens == 3 and found[1].n_known == 0 and found[1].train_tokens == 0 and math.isfinite(found[1].score)
    assert score_texts(docs.limit(0), F.lit(True)).collect() == []


def test_rare_insults_enter_the_lexicon():
    # Made-up counts of toxic and other documents with each word.
    assert set(_choose({"dolt": (40, 0), "oaf": (900, 3), "today": (60, 30)}, 2250, 17_750)) == {"dolt", "oaf"}


def test_mixing_weights_follow_every_text(spark):
    from cairn.llm.language_model import train

    # Made-up texts: more of them than a fixed sample would hold, the later kind far rarer.
    texts = [f"the cat {i % 7} sat on the mat {i % 5}" for i in range(900)]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    whole = train(df.repartition(5))[0].weights
    assert whole.tolist() == train(df.coalesce(1))[0].weights.tolist()
    doubled = train(df.union(df))[0].weights
    assert abs(doubled - whole).max() > 1e-6
