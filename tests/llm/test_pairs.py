"""Near-duplicates, repeated lines and components against plain searches over small made-up texts."""

import random

import numpy as np
import pytest

from lakesmith.llm.components import connected_components
from lakesmith.llm.line_dedup import drop_repeated_lines
from lakesmith.llm.near_dup import could_link, near_duplicates, sketches_of

WORDS = [f"w{i}" for i in range(400)]


def _groups(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def _edited(random_, words, edits):
    words = list(words)
    for _ in range(edits):
        words[random_.randrange(len(words))] = random_.choice(WORDS)
    return words


def _texts():
    random_ = random.Random(7)
    texts = []
    for _ in range(12):
        base = random_.choices(WORDS, k=random_.randrange(20, 120))
        texts += [" ".join(_edited(random_, base, e)) for e in (0, 0, 1, 2, 3, 5, 8)]
    texts += [None, "", "  \n", "one", "ONE", "one two", " ".join(WORDS * 50), " ".join(WORDS * 50) + " more"]
    return texts


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_are_the_components_of_similar_sets(spark, size):
    rows = list(enumerate(_texts()))
    docs = spark.createDataFrame([(i, t, i) for i, t in rows] + [(None, "one", 0)], "doc_id long, text string, node long")
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + size]) for k in range(max(len(words) - size + 1, min(len(words), 1)))}
    links = [
        (a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    got = {r["doc_id"]: r for r in near_duplicates(docs, size).collect()}
    assert len(got) == len(rows) + 1 and got[None]["component_id"] is None and got[None]["kept"]
    want = _groups(sets, links)
    assert {i: got[i]["component_id"] for i in sets} == want
    assert {i: got[i]["n_shingles"] for i in sets} == {i: len(s) for i, s in sets.items()}
    assert all(got[i]["kept"] == (want[i] == i) for i in sets)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    random_ = random.Random(1)
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(40)] + [(7, 7), (5, 6), (6, 5)]
    links += [(random_.randrange(200, 300), random_.randrange(200, 300)) for _ in range(60)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    nodes = {n for link in links if link[0] != link[1] for n in link}
    assert got == {n: c for n, c in _groups({n for link in links for n in link}, links).items() if n in nodes}
    assert connected_components(spark.createDataFrame([], "u long, v long")).count() == 0


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_lines_within_one_edit_of_an_earlier_one_go(spark):
    random_ = random.Random(3)
    bases = [random_.choices(WORDS[:60], k=random_.randrange(1, 14)) for _ in range(25)]
    texts = [None, "", "a\n\nb c\n"]
    for _ in range(50):
        lines = []
        for _ in range(random_.randrange(1, 6)):
            words = list(random_.choice(bases))
            change, at = random_.randrange(5), random_.randrange(len(words))
            if change == 1:
                words[at] = random_.choice(WORDS)
            elif change == 2:
                words.insert(at, random_.choice(WORDS))
            elif change == 3 and len(words) > 1:
                del words[at]
            elif change == 4:
                words = _edited(random_, words, 2)
            lines.append(random_.choice(["  ", "\t", " "]).join(words))
        texts.append("\n".join(lines))
    seen, want = [], {}
    for i, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            words = line.split()
            near = [s for s in seen if s == words or (min(len(s), len(words)) >= 5 and _distance(s, words) <= 1)]
            if not words or not near:
                kept.append(line)
            if words:
                seen.append(words)
        want[i] = None if text is None else "\n".join(kept)
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)], "doc_id long, text string, h1 string, lines_removed int")
    got = drop_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "h1", "lines_removed"]
    assert {r["doc_id"]: r["text"] for r in got.collect()} == want
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_lines_with_the_same_words_in_another_order_hide_no_neighbour(spark):
    long = [f"w{i}" for i in range(150)]
    texts = ["b a c d e", "a b c d e", "a b c d x"]
    texts += [" ".join(words) for words in (long[1::-1] + long[2:], long, long[:100] + ["x"] + long[101:], long[:70] + long[71:])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["lines_removed"] for r in drop_repeated_lines(docs).collect()}
    assert got == {0: 0, 1: 0, 2: 1, 3: 0, 4: 0, 5: 1, 6: 1}


def test_sketches_never_rule_out_similar_sets():
    random = np.random.default_rng(4)
    ruled_out = 0
    for size in (1, 4, 9, 40, 300, 5000):
        for change in (0.0, 0.05, 0.1, 0.11, 0.2, 0.3):
            a = random.integers(0, 1 << 63, size, dtype=np.uint64)
            b = np.concatenate([a[int(size * change) :], random.integers(0, 1 << 63, int(size * change), dtype=np.uint64)])
            a, b = np.unique(a), np.unique(b)
            both = len(np.intersect1d(a, b))
            linked = 100 * both >= 80 * (len(a) + len(b) - both)
            possible = could_link(sketches_of([a]), sketches_of([b]), 0.8)[0]
            assert possible or not linked
            ruled_out += not possible
    assert ruled_out
