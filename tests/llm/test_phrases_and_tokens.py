"""Phrases, aligned tokens and shards against plain calculations on small rows."""

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakesmith.llm import sharding, token_alignment

SCHEMA = "doc_id long, text string, lang string, a int, n int, words int"


def _docs(spark, texts, lang="en"):
    """Rows with extra columns that have names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, 7, 7, 7) for i, t in enumerate(texts)], SCHEMA)


def _phrases_by_hand(texts, least):
    counts, total = Counter(), 0
    for text in texts:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total += len(words)
            counts.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    often = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
    covered = {q for p, a in often.items() if len(p) == 3 for q in (p[:2], p[1:]) if 2 * a >= counts[q]}
    rows = []
    for p, a in often.items():
        if p not in covered:
            score, k = min((1000000 * a * a // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
    return [(i, p.decode(), -a, l, r, total, -s) for i, (s, a, p, l, r) in enumerate(sorted(rows), 1)]


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


TEXTS = [
    "The quick brown foxes jumped, didn't they?",
    "  two  spaces\n\nlines\tand tabs ",
    "日本語のテスト naïve café",
    "<|endoftext|> <s> </s> are plain text",
    "",
    None,
    "a ▁ mark that one side reads as a space",
    "supercalifragilistic " * 300,
    "The quick brown foxes jumped, didn't they?",
]


def test_byte_level_tokens_equal_those_of_the_vocabulary_file(vocabularies):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(vocabularies[0])
    plain.encode_special_tokens = True
    texts = [" " + t for t in TEXTS if t]
    assert token_alignment.byte_level_tokens(vocabularies[0]).encode(texts) == [
        e.ids for e in plain.encode_batch(texts, add_special_tokens=False)
    ]


def _spans(ids, tokens):
    ends = [0]
    for n in ids:
        ends.append(ends[-1] + len(tokens.spelled[n]))
    return list(zip(ends, ends[1:], ids))


def test_alignment_equals_all_pairs_of_tokens(spark, vocabularies):
    sides = token_alignment.byte_level_tokens(vocabularies[0]), token_alignment.piece_tokens(vocabularies[1])
    groups, links = [], []
    for text in TEXTS:
        a, b = (_spans(t.encode([s])[0], t) for t, s in zip(sides, (f" {text}", text or "")))
        if not text or "▁" in text:
            a, b = [], []
        ends = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
        cut = [[",".join(str(n) for _, e, n in side if x < e <= y) for side in (a, b)] for x, y in zip([0, *ends], ends)]
        groups.append(";".join("|".join(g) for g in cut))
        links.append([(m, n) for x, y, m in a for u, v, n in b if x < v and u < y])
    documents = Counter(pair for found in links for pair in set(found))
    most = defaultdict(int)
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    aligned = token_alignment.aligned_tokens(_docs(spark, TEXTS), *vocabularies).checkpoint()
    found = token_alignment.with_agreement(aligned).orderBy("doc_id").collect()
    assert [r["groups"] for r in found] == groups
    assert [r["n_links"] for r in found] == list(map(len, links))
    assert [r["n_best"] for r in found] == [sum(documents[p] == most[p[0]] for p in pairs) for pairs in links]
    assert [r["count_sum"] for r in found] == [sum(documents[p] for p in pairs) for pairs in links]


def test_forgotten_windows_are_aligned_again(vocabularies, monkeypatch):
    sides = token_alignment.byte_level_tokens(vocabularies[0]), token_alignment.piece_tokens(vocabularies[1])
    texts = [t for t in TEXTS if t]
    expected = [c.to_pylist() for c in token_alignment.align_texts(texts, *sides, token_alignment.Windows(*sides))]
    monkeypatch.setattr(token_alignment, "REMEMBERED_IDS", 1)
    windows = token_alignment.Windows(*sides)
    for _ in range(2):
        assert [c.to_pylist() for c in token_alignment.align_texts(texts, *sides, windows)] == expected


def test_shards_have_equal_bytes_and_gapless_places(spark, tmp_out):
    texts = ["é" * (i % 50) for i in range(3000)] + [None, "", "x" * 20000]
    placed = sharding.assign(_docs(spark, texts), 4, f"{tmp_out}/map", slots=512).collect()
    assert sorted((r["doc_id"], r["size"]) for r in placed) == [(i, len((t or "").encode()) + 1) for i, t in enumerate(texts)]
    shards = defaultdict(list)
    for r in placed:
        shards[r["shard"]].append(r)
    assert all(sorted(r["place"] for r in rows) == list(range(len(rows))) for rows in shards.values())
    sizes = [sum(r["size"] for r in rows) for rows in shards.values()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) < 0.01 * max(sizes)


def test_another_shard_moves_few_slots(spark, tmp_out):
    docs = _docs(spark, ["text %d" % i for i in range(2000)])
    before, after = ({r["doc_id"]: r["shard"] for r in sharding.assign(docs, n, f"{tmp_out}/map", 256).collect()} for n in (4, 5))
    moved = [i for i in before if before[i] != after[i]]
    assert 0.15 * 2000 < len(moved) < 0.25 * 2000
    assert sum(after[i] == 4 for i in moved) > 0.9 * len(moved)
    version, current = sharding.latest_map(spark, f"{tmp_out}/map")
    assert version == 1 and current.count() == 256
    sharding.write_shards(docs, f"{tmp_out}/shards", current, 256)
    assert {r["doc_id"]: r["shard"] for r in spark.read.parquet(f"{tmp_out}/shards").collect()} == after


def test_shards_of_no_documents_and_of_rows_without_id(spark, tmp_out):
    empty = sharding.assign(_docs(spark, ["x"]).limit(0), 3, f"{tmp_out}/map", 64)
    assert empty.count() == 0
    docs = _docs(spark, ["some text", "other", None, "other"]).withColumn("doc_id", F.lit(None).cast("long"))
    assert docs.count() == sharding.assign(docs, 3, f"{tmp_out}/map", 64).count()
