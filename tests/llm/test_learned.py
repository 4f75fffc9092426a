"""Learned operators: accuracy on made-up texts that were kept from learning, and odd rows."""

import random

import numpy as np

from lakesmith.llm import language, neighbours, quality, toxicity

NORTH = ["skag", "fjell", "brukt", "holm", "vinter", "strand", "nord", "bakke"]
SOUTH = ["casa", "luna", "mirador", "oliva", "verano", "playa", "sol", "colina"]


def _texts(random_, words, n, length=40):
    return [" ".join(random_.choice(words) + random_.choice(["", "a", "en", "os"]) for _ in range(length)) for _ in range(n)]


def test_language_of_plain_and_mixed_texts(spark):
    random_ = random.Random(1)
    rows = [(t, "nn") for t in _texts(random_, NORTH, 40)] + [(t, "es") for t in _texts(random_, SOUTH, 40)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)] + [(90, None, "nn"), (91, "x", None)], "doc_id long, text string, lang string")
    model = language.fit_languages(docs)
    mixed = _texts(random_, NORTH, 1, 30)[0] + " " + _texts(random_, SOUTH, 1, 10)[0]
    asked = [*_texts(random_, NORTH, 3), *_texts(random_, SOUTH, 3), mixed, None, "", "12 +-", " ".join(_texts(random_, SOUTH, 40))]
    frame = spark.createDataFrame([(i, t, "old") for i, t in enumerate(asked)], "doc_id long, text string, lang_pred string")
    got = {r["doc_id"]: r for r in language.with_language(frame, model).collect()}
    assert [got[i]["lang_pred"] for i in range(len(asked))] == ["nn"] * 3 + ["es"] * 3 + ["nn"] + ["und"] * 3 + ["es"]
    assert 0.65 < got[6]["lang_score"] < 0.85 < got[0]["lang_score"] <= 1
    assert language.with_language(frame, None).where("lang_pred <> 'und'").count() == 0
    assert language.fit_languages(docs.limit(0)) is None


def test_quality_of_texts_kept_from_learning(spark):
    random_ = random.Random(2)
    good, bad = _texts(random_, SOUTH, 80), [t.upper().replace(" ", "!! ") for t in _texts(random_, SOUTH, 80)]
    rows = [(i, t, int(i % 2 == 0)) for i, t in enumerate(x for pair in zip(good, bad) for x in pair)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.fit_quality(docs.drop("label"), docs.where("doc_id < 100").select("doc_id", "label"))
    scored = quality.with_quality(docs.where("doc_id >= 100"), model).collect()
    assert all((r["quality_score"] >= 0.5) == (r["label"] == 1) for r in scored) and len(scored) == 60
    odd = spark.createDataFrame([(1, None), (2, ""), (2, "")], "doc_id long, text string")
    assert all(0 <= r["quality_score"] <= 1 for r in quality.with_quality(odd, model).collect())
    unlearned = quality.fit_quality(docs.drop("label"), docs.limit(0).select("doc_id", "label"))
    assert {r["quality_score"] for r in quality.with_quality(odd, unlearned).collect()} == {0.5}


def test_interactions_in_linear_time_equal_the_sum_over_pairs():
    random_ = np.random.default_rng(1)
    x, v = random_.normal(size=(4, 6)), random_.normal(size=(6, 3))
    pairs = [sum(v[i] @ v[j] * r[i] * r[j] for i in range(6) for j in range(i)) for r in x]
    got = quality.FactorisationMachine(0.1, np.zeros(6), v).scores(x)
    assert np.allclose(got, 1 / (1 + np.exp(-np.array(pairs) - 0.1)))


def test_toxic_texts_are_caught_and_more_insults_are_graded_higher(spark):
    random_ = random.Random(3)
    insults = ["grumbold", "snorkwit", "blatherskite", "numbletop"]  # made up for the test

    def text(n):
        words = _texts(random_, SOUTH + NORTH, 1, 60)[0].split()
        for _ in range(n):
            words.insert(random_.randrange(len(words)), random_.choice(insults))
        return " ".join(words)

    uses = [random_.choice([0, 0, 0, 2, 3, 9, 12]) for _ in range(500)]
    docs = spark.createDataFrame([(i, text(n), int(n > 0), n) for i, n in enumerate(uses)], "doc_id long, text string, toxic int, n int")
    model = toxicity.fit_toxicity(docs.select("doc_id", "text"), docs.where("doc_id < 350").select("doc_id", "toxic"))
    assert np.all(np.diff(model.thresholds) > 0)
    scored = toxicity.with_severity(docs.where("doc_id >= 350"), model).collect()
    assert all((r["toxic_chance"] >= 0.5) == (r["n"] > 0) for r in scored)
    mean = lambda low, high: np.mean([r["severity"] for r in scored if low <= r["n"] <= high])
    assert mean(0, 0) < 0.3 < mean(2, 3) < mean(9, 12)
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert {r["severity"] for r in toxicity.with_severity(odd, model).collect()} == {0.0}
    assert toxicity.fit_toxicity(docs.select("doc_id", "text"), docs.limit(0).select("doc_id", "toxic")) is None


def test_neighbours_are_found_and_scored_exactly(spark):
    random_ = np.random.default_rng(4)
    x = random_.normal(size=(1500, 24)) * random_.uniform(0.5, 2, size=(1500, 1))
    x[40:70] = x[40]
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)]
    rows += [(2000, None), (2020, [0.0] * 24), (2040, [float("nan")] * 24), (2060, [None] * 24), (2080, [1.0]), (None, rows[0][1])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0")).collect():
        got.setdefault(r["query_id"], []).append(r)
    hits = 0
    for q in range(0, 1500, 20):
        scores = (x * x[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:20]
        found = sorted(got[q], key=lambda r: r["rank"])
        assert [r["rank"] for r in found] == list(range(1, 21))
        assert all(abs(r["score"] - scores[r["vec_id"]]) < 1e-12 for r in found)
        assert [r["vec_id"] for r in found] == sorted((r["vec_id"] for r in found), key=lambda v: (-scores[v], v))
        hits += len({r["vec_id"] for r in found} & set(best))
    assert len(got) == 75 and hits >= 0.9 * 75 * 20
    few = neighbours.nearest(vectors.where("vec_id < 5"), vectors.where("vec_id = 0"))
    assert few.count() == 4 and neighbours.nearest(vectors.limit(0), vectors).count() == 0
