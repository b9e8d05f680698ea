"""Line dedup, source mix, URL filter, quality rules and top-k search, against plain versions on small rows made for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from epiflow.llm.components import connected_components
from epiflow.llm.line_dedup import drop_repeated_lines
from epiflow.llm.line_quality import judge_quality
from epiflow.llm.source_mix import count_words, mix_documents, mix_sources
from epiflow.llm.topk_search import top_k
from epiflow.llm.url_filter import fit_url_model, judge_urls
from epiflow.llm.url_labels import labelled_urls


def long_line(name):
    return " ".join(f"{name}{i}" for i in range(40))


def test_line_dedup(spark):
    a, b, c, own = (long_line(x) for x in "abcd")
    texts = {1: f"{a}\n\n{b}\nshort line", 2: f"{own}\n {a.upper()}\n{b}\nshort line\nend", 3: f"{b}\nnew words\n{a}", 4: f"{a}\n{b}", 5: "short line", 6: None, 7: ""}
    docs = spark.createDataFrame([(k, t, k) for k, t in texts.items()] + [(None, a, 0), (4, texts[4], 4)], "doc_id long, text string, blocks long")
    rows = drop_repeated_lines(docs, partners="partners").collect()
    got = {r.doc_id: r.text for r in rows if r.doc_id}
    assert len(rows) == 9 and [r.text for r in rows if r.doc_id is None] == [a]
    assert got == {**texts, 2: f"{own}\nend", 3: "new words", 4: ""}
    assert {r.doc_id: r.partners for r in rows}[2] == [1]
    assert drop_repeated_lines(docs.where("false")).count() == 0


def test_line_dedup_needs_one_earlier_holder(spark):
    x, y, z = (" ".join(f"{name}{i}" for i in range(12)) for name in "xyz")
    texts = {1: f"{x}\nfirst", 2: f"{y}\nsecond", 3: f"{z}\nthird", 4: f"{x}\n{y}\n{z}", 5: f"new\n{x}\n{y}\n{z}\nend"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()} == {**texts, 5: "new\nend"}


def test_line_dedup_of_copies_with_repeated_lines(spark):
    x, y = (" ".join(f"{name}{i}" for i in range(11)) for name in "xy")
    texts = {1: f"{y}\nother", 2: f"{x}\n{y}\n{x}", 3: f"{x}\n{y}\n{x}"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()} == {**texts, 3: ""}


def test_line_dedup_against_all_runs(spark):
    rng = random.Random(5)
    lines = [" ".join(f"{name}{i}" for i in range(rng.choice([1, 4, 9, 14, 33]))) for name in "abcdefgh"]
    texts = [[rng.choice(lines) for _ in range(rng.randrange(1, 9))] for _ in range(150)]
    texts += [[lines[0], *texts[3], lines[0]] for _ in range(2)]
    runs = lambda text: [(i, j) for i in range(len(text)) for j in range(i + 1, len(text) + 1) if sum(len(x.split()) for x in text[i:j]) >= 30]
    seen, expected = set(), {}
    for k, text in enumerate(texts):
        gone = {n for i, j in runs(text) if tuple(text[i:j]) in seen for n in range(i, j)}
        expected[k] = "\n".join(x for n, x in enumerate(text) if n not in gone)
        seen |= {tuple(text[i:j]) for i, j in runs(text)}
    docs = spark.createDataFrame([(k, "\n".join(x)) for k, x in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()} == expected


def test_line_dedup_of_a_repeated_id(spark):
    copy, own = long_line("a"), long_line("b")
    docs = spark.createDataFrame([(1, copy), (2, copy), (2, own)], "doc_id long, text string")
    assert sorted(r.text for r in drop_repeated_lines(docs).collect()) == ["", copy, own]


def test_source_mix(spark):
    random.seed(3)
    rows = [(i, random.choice(("a", "b", "c", None, "hot", "hot", "hot")), "w " * random.randint(0, 60)) for i in range(900)] + [(5000, "a", None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    sizes = docs.select(F.col("doc_id").alias("id"), "source", count_words("text").alias("size"))
    mix = mix_sources(sizes, (3, 1, 2)).toPandas()
    assert len(mix) == len(rows) and (mix.taken <= 2 * mix["size"]).all()
    size, own = defaultdict(int), {}
    for _, source, text in rows:
        size[source] += len((text or "").split())
    order = sorted(size, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}
    rest, full = 1.5 * sum(size.values()), set()
    while True:
        left = rest - sum(2 * size[s] for s in full)
        own = {s: 2 * size[s] if s in full else left * weight[s] / sum(weight[x] for x in order if x not in full) for s in order}
        over = {s for s in order if own[s] > 2 * size[s] + 1e-9}
        if not over:
            break
        full |= over
    for source, part in mix.groupby("source", dropna=False):
        source = source if isinstance(source, str) else None
        assert math.isclose(part.target.iloc[0], own[source], rel_tol=1e-9)
        assert abs(part.taken.sum() - own[source]) <= 1
    again = mix_sources(sizes.repartition(7), (3, 1, 2)).toPandas()
    assert sorted(zip(mix.id, mix.taken)) == sorted(zip(again.id, again.taken))
    whole = mix_documents(docs, count_words("text"), (3, 1, 2))
    assert whole.columns == docs.columns
    copies = Counter(r.doc_id for r in whole.collect())
    assert copies == Counter({i: int(n) for i, n in mix.groupby("id").copies.sum().items() if n})
    assert mix_sources(sizes.where("false"), (3, 1, 2)).count() == 0


def test_url_filter(spark):
    urls = ["https://WWW.Example.com/en/1?q#f", "http://a.example.com/en/2", "http://example.com", "no scheme", None, "", "x://h#a/b",
            "http://www.best-casino.example.org/en/5", "http://gardening.example.org/en/5", "http://notexample.com/en/", "https://a.net/es/x"]
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block")]
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id long, url string, features string")
    rows = judge_urls(pages, fit_url_model(labelled_urls(spark)), rules).orderBy("page_id").collect()
    assert [r.features for r in rows] == ["kept"] * len(urls)
    assert [(r.judged.host, r.judged.path, r.judged.rule) for r in rows] == [
        ("www.example.com", "/en/1", "www.example.com/en/"), ("a.example.com", "/en/2", "example.com/en/"), ("example.com", "", None),
        ("", "", None), ("", "", None), ("", "", None), ("h", "", None), ("www.best-casino.example.org", "/en/5", None),
        ("gardening.example.org", "/en/5", None), ("notexample.com", "/en/", "com/"), ("a.net", "/es/x", "net/es/")]
    assert [r.judged.verdict for r in rows if r.page_id in (0, 1, 7, 8, 9, 10)] == ["allow", "block", "block", "allow", "allow", "block"]


def test_quality_counts_and_shared_lines(spark):
    random.seed(5)
    boiler = " ".join(f"menu{i}" for i in range(60))
    texts = [None, "", " \n ", "a b c a b c a b c", "x y\nx y\n z #*$\n\nx y ", "a a a a"]
    texts += [" ".join(random.choice("abcdefgh") for _ in range(random.randint(1, 90))) for _ in range(60)]
    texts += [f"{boiler}\n" + " ".join(f"own{k}x{i}" for i in range(20 if k % 2 else 90)) for k in range(12)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    for r in judge_quality(docs.unionByName(docs), most_documents=10).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        seen = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip()]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)), text
        failed = len(words) < 50 or 2 * len(covered) > len(words)
        shared = boiler in text
        assert (r.base_failed, r.kept) == (failed, not failed and not (shared and r.doc_id % 2 != len(texts) % 2 and len(words) < 120)), text


def test_lines_of_many_copies_count_as_shared(spark):
    copied, own = (" ".join(f"{name}{i}" for i in range(60)) for name in ("copied", "own"))
    rows = [(i, copied, "many") for i in range(12)] + [(20 + i, copied, "few") for i in range(10)] + [(40, f"{own}\n{copied}\n{copied[:200]}", "many"), (41, own, "many")]
    judged = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string"), most_documents=10).collect()
    assert {r.doc_id for r in judged if r.kept} == {*range(20, 30), 40, 41}
    assert {r.words_left for r in judged if r.doc_id < 12} == {0}


def test_top_k_against_all_scores(spark):
    random.seed(11)
    vectors = {i: [random.choice((-0.5, 0.0, 0.25, random.uniform(-1, 1))) for _ in range(9)] for i in range(400)}
    vectors |= {400: vectors[0], 401: vectors[0], 402: [0.1], 403: []}
    rows = list(vectors.items()) + [(0, vectors[0]), (500, None), (501, [None] * 9), (502, [float("nan")] * 9), (503, [float("inf")] * 9), (None, [1.0] * 9)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("embedding", F.col("embedding").cast("array<double>"))
    exact = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in frame.where("vec_id < 404").collect()}
    found = defaultdict(list)
    for r in top_k(frame, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append((-r.score, r.vec_id))
    assert set(found) == {i for i in exact if i % 50 == 0}
    for q, best in found.items():
        assert best == sorted((-sum(a * b for a, b in zip(exact[q], v)), i) for i, v in exact.items() if i != q)[:5]
    assert top_k(frame.where("false"), F.col("vec_id") % 50 == 0).count() == 0


def test_top_k_of_large_components(spark):
    vectors = {0: [1.0, -0.5], 1: [1e5, 3.0], 2: [2e5, 0.0], 3: [2e5, -7.0], 4: [-4e9, 1.0], 5: [1e17, 0.0], 6: [0.0, 2.0]}
    rows = top_k(spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>"), F.lit(True), k=6).collect()
    exact = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()}
    for q in vectors:
        best = sorted((-sum(a * b for a, b in zip(exact[q], v)), i) for i, v in exact.items() if i != q)
        got = [(r.vec_id, r.score) for r in sorted(rows, key=lambda r: r["rank"]) if r.query_id == q]
        assert got == [(i, -score if abs(score) < 2 ** 63 else None) for score, i in best]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (200, 199), (None, 3)]
    random.shuffle(links)
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100), 199: 199, 200: 199}
