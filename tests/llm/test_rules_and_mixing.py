"""URL rules, personal data, source mixing, decontamination and the pipeline on small made-up rows."""

import random
import re

import corpus_pipeline
from lakesmith.llm import decontamination, mixing, personal_data
from lakesmith.llm.url_rules import Rule, UrlAutomaton, filter_urls, site_rule


def test_automaton_equals_regular_expressions():
    random_ = random.Random(5)
    patterns = ["".join(random_.choice(["a", "b", "/", "?", "*", "**", "ab/"]) for _ in range(random_.randrange(1, 40))) for _ in range(40)]
    texts = ["".join(random_.choice("ab/") for _ in range(random_.randrange(0, 30))) for _ in range(300)]

    def expression(pattern):
        parts = re.findall(r"\*\*|.", pattern)
        return "".join({"**": ".*", "*": "[^/]*", "?": "[^/]"}.get(p, re.escape(p)) for p in parts)

    found = UrlAutomaton(patterns).matches([t.encode() for t in texts])
    assert [[bool(re.fullmatch(expression(p), t)) for p in patterns] for t in texts] == found.tolist()


def test_longest_site_rule_decides(spark):
    rules = (site_rule("allow", "org"), site_rule("block", "a.org", "/x/"), Rule(("*bad*", "*bad*/**"), "block"))
    urls = {
        "http://A.org/x/1?q": ("a.org", "/x/1", "a.org/x/", "block"),
        "http://w.a.org/x/": ("w.a.org", "/x/", "a.org/x/", "block"),
        "http://ba.org/x/#y": ("ba.org", "/x/", "org/", "allow"),
        "http://bad.net/org/": ("bad.net", "/org/", None, "block"),
        "http://a.org": ("a.org", "", None, "allow"),
        "a.org/x/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "z") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = filter_urls(pages, rules).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in got] == list(urls.values())


def test_usual_forms_and_those_that_contexts_reveal(spark):
    # all identifiers are made up for the test
    seeds = [f"filler call me +1 (555) 010-{1000 + i} today" for i in range(30)]
    texts = [*seeds, "filler call me 555-010-7777 today", "é a@b.co, 1.2.3.4 1.2.3.400; 4111 1111 1111 1111, 4111 1111 1111 1112", None, "", "1 " * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in personal_data.find_personal_data(docs).collect()}
    assert [(s["kind"], s["start"], s["end"]) for s in got[31]["base"]] == [("email", 2, 8), ("ip", 10, 17), ("card", 29, 48)]
    assert got[30]["base"] == [] and [s["kind"] for s in got[30]["spans"]] == ["phone"]
    assert all(len(got[i]["base"]) == 1 for i in range(30)) and not any(got[i]["spans"] for i in (32, 33, 34))
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_spaced_numbers_teach_the_words_on_either_side(spark):
    # all identifiers are made up for the test
    def card(i):
        digits = f"41111111111{1000 + i}"
        odd = sum(sum(divmod(2 * int(d), 10)) for d in digits[::-2])
        digits += str(-(odd + sum(int(d) for d in digits[-2::-2])) % 10)
        return " ".join(digits[k : k + 4] for k in range(0, 16, 4))

    other = [a + b for a in "abcdef" for b in "ghijkl"]
    texts = [f"{w} call +1 (974) 555-{3000 + i} {w}" for i, w in enumerate(other[:30])]
    texts += [f"{w} charge {card(i)}, {w}" for i, w in enumerate(other[:30])]
    texts += ["so call 555-7777 soon", "so call 974 555 7778 then", "so charge 4111 1111 1111 1112 again", "at 1.2.3.4 555-7779 x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in personal_data.find_personal_data(docs).collect()}
    assert all([s["kind"] for s in got[i]["spans"]] == ["phone" if i < 30 else "card"] for i in range(60))
    found = [[(s["kind"], texts[i][s["start"] : s["end"]]) for s in got[i]["spans"]] for i in range(60, 64)]
    assert found == [[("phone", "555-7777")], [("phone", "974 555 7778")], [("card", "4111 1111 1111 1112")], [("ip", "1.2.3.4")]]


def test_texts_with_very_many_matches_keep_their_places(spark):
    # all identifiers are made up for the test; the counts lie around the block length
    texts = [" ".join(f"é{i % 7} u{i}@mail.example, ref{i}00000 +97455{i:05d}0" for i in range(n)) for n in (1, 63, 64, 65, 129, 3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in personal_data.find_personal_data(docs).collect():
        text = texts[r["doc_id"]]
        want = [("email", *m.span()) for m in re.finditer(r"u\d+@mail\.example", text)] + [("phone", *m.span()) for m in re.finditer(r"\+\d+", text)]
        assert [(s["kind"], s["start"], s["end"]) for s in r["base"]] == sorted(want, key=lambda s: s[1])
        assert all(any(s[1] == b["start"] for b in r["spans"]) for s in want)


def test_sources_reach_their_targets(spark):
    random_ = random.Random(6)
    rows = [(i, "w " * random_.randrange(0, 60), random_.choice(["a", "a", "a", "a", "b", "c", None]), 1) for i in range(3000)]
    rows += [(None, None, "c", 1), (5, rows[5][1], rows[5][2], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    mixed = mixing.mix(docs).cache()
    by_source = {r["source"]: r for r in mixed.groupBy("source").agg({"taken": "sum", "size": "sum", "target": "max"}).collect()}
    total = sum(r["sum(size)"] for r in by_source.values())
    targets = {s: r["max(target)"] for s, r in by_source.items()}
    assert abs(sum(targets.values()) - 1.5 * total) < 1e-6 * total
    weights, open_ = dict(zip(["a", "b", "c", None], [3, 1, 2, 3])), []
    for s, r in by_source.items():
        assert targets[s] <= 2 * r["sum(size)"] + 1e-6
        assert abs(r["sum(taken)"] - targets[s]) < 0.02 * targets[s]
        if targets[s] < 2 * r["sum(size)"] - 1e-6:
            open_.append(targets[s] / weights[s])
    assert max(open_) - min(open_) < 1e-6 * max(open_)
    assert mixed.where("taken > 2 * size").count() == 0
    assert mixing.emit_copies(mixed).count() == mixed.agg({"copies": "sum"}).first()[0]
    assert sorted(map(repr, mixed.collect())) == sorted(map(repr, mixing.mix(docs).collect()))
    assert mixing.mix(docs.limit(0)).count() == 0


def test_texts_with_benchmark_items_are_found(spark, monkeypatch):
    random_ = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    items = [" ".join(random_.choices(words, k=random_.choice([6, 30, 300]))) for _ in range(60)]
    clean = [" ".join(random_.choices(words, k=400)) for _ in range(40)]
    texts = clean + [f"{clean[i % 40]} {items[i]}, {clean[(i + 1) % 40]}" for i in range(60)] + [None, "", items[0].split()[0]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, leaks string")
    table = spark.createDataFrame([*enumerate(items), (98, None), (99, "too short")], "item_id long, text string")
    monkeypatch.setattr(decontamination, "INDEX_WORDS", 2000)
    got = decontamination.with_leaks(docs, decontamination.question_and_answer(table)).collect()
    assert {(r["doc_id"], leak["item_id"]) for r in got for leak in r["leaks"]} == {(40 + i, i) for i in range(60)}
    assert len(got) == len(texts)
    none = decontamination.with_leaks(docs, decontamination.question_and_answer(table.limit(0)))
    assert none.where("size(leaks) > 0").count() == 0


def test_benchmark_items_with_one_edited_word_are_found(spark):
    random_ = random.Random(9)
    words = [f"w{i}" for i in range(300)]
    items = [random_.choices(words, k=size) for size in (8, 12, 14, 20, 40, 150) * 5]
    texts, want = [], set()
    for i, item in enumerate(items):
        for at in range(0, len(item), 1 + len(item) // 30):
            for edited in (item[:at] + ["new"] + item[at + 1 :], item[:at] + ["new"] + item[at:], item[:at] + item[at + 1 :]):
                want.add((len(texts), i))
                texts.append(" ".join(random_.choices(words, k=50) + edited + random_.choices(words, k=50)))
    # questions without their answers
    texts += [" ".join(item[: -(len(item) // 4)] + ["new"] * 20) for item in items]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    got = decontamination.with_leaks(docs, decontamination.question_and_answer(table)).collect()
    assert {(r["doc_id"], leak["item_id"]) for r in got for leak in r["leaks"]} == want


def test_pipeline_drops_copies_with_scattered_edits(spark):
    words = [f"w{i}" for i in range(200)]
    # one word in 25 replaced: 0.85 of the word pairs are shared, but only 0.66 of the runs of five words
    edited = [f"x{i}" if i % 25 == 7 else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited)), (3, "another text of its own")], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3]


def test_pipeline_keeps_the_columns_and_clean_documents(spark, data_dir, tmp_out):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns = docs.columns
    for place, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before = docs.count()
        stage(spark, docs, root).write.parquet(f"{tmp_out}/{place}")
        docs = spark.read.parquet(f"{tmp_out}/{place}")
        if place < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns, name
            assert 0.5 * before < docs.count() <= before, name
    assert set(columns) < set(docs.columns)
