"""Collocations: phrases whose words stand together far more often than apart.

Phrases are counted in a weighted de Bruijn graph.  Its nodes are two
neighbouring words, and an edge between overlapping nodes is a phrase of three
words, weighted with its occurrences.  Only edges are gathered from the texts,
and where a piece of text ends its last words lead nowhere.  Whatever is shorter follows
from that flow: a phrase occurs as often as all that goes on from it, plus the pieces that end with it.

Where no other text enters or leaves, starts or ends, a path has no branches and
is compacted into one passage: the wording that its phrases always belong to.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiflow.llm.common import written

#: Bytes that end a piece of text; words end at these, spaces and tabs.
BREAKS = b".,;:!?\n\x0b\x0c\r"
TOKEN = re.compile(rb"[^\x20\x09.,;:!?\x0A-\x0D]+|[.,;:!?\x0A-\x0D]")
GAP = re.compile(rb"[\x20\x09.,;:!?\x0A-\x0D]")

#: Words that a task gathers into one graph, and bytes of a text read at once; together under 2^21 words.
GATHERED, PART = 3 << 19, 1 << 18

#: Phrases that start more than this share of a task's words are dealt out by what follows them; only balance depends on it.
HOT_SHARE, MOST_HOT = 1 / 512, 1000
SALTS = 32


class Numbers(dict):
    """A number for each word, from 1 in order of arrival; 0 for what ends a piece."""

    def __init__(self):
        super().__init__((bytes([b]), 0) for b in BREAKS)

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self) - len(BREAKS) + 1
        return number

    def words(self) -> list[bytes | None]:
        return [None, *list(self)[len(BREAKS):]]


def graphs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes | None], np.ndarray, np.ndarray]]:
    """Edges of the texts' graphs, one graph per language and some million words.

    Each is the language, its words by number, three rows with the edges' word numbers, and
    the edges' weights.  An edge at the end of a piece has 0 for the words it lacks.
    """
    gathered, size = {}, 0

    def edges():
        for lang, (numbers, parts) in gathered.items():
            text, words = np.concatenate(parts), numbers.words()
            x, y, z = text[:-2], text[1:-1], text[2:]
            keys = np.sort((x << 42 | y << 21 | np.where(y > 0, z, 0))[x > 0])
            first = np.flatnonzero(np.diff(keys, prepend=-1))
            if len(keys):
                yield lang, words, keys[first] >> np.array([[42], [21], [0]]) & (1 << 21) - 1, np.diff(first, append=len(keys))
            fresh = Numbers()  # the last two words may go on
            gathered[lang] = fresh, [np.array([fresh[words[w]] if w else 0 for w in text[-2:]], "i8")]

    for batch in batches:
        for lang, text in zip(*batch.columns):
            lang, text, at = lang.as_py(), text.as_py().lower(), 0
            if lang not in gathered:
                gathered[lang] = Numbers(), [np.zeros(2, "i8")]
            while at < len(text):
                gap = GAP.search(text, at + PART)
                end = gap.start() if gap else len(text)
                tokens = TOKEN.findall(text, at, end)
                gathered[lang][1].append(np.fromiter(map(gathered[lang][0].__getitem__, tokens), "i8", len(tokens)))
                at, size = end, size + len(tokens)
                if size >= GATHERED:
                    yield from edges()
                    size = 0
            gathered[lang][1].append(np.zeros(2, "i8"))
    yield from edges()


def hot_phrases(texts: DataFrame) -> list[str]:
    """Words and pairs that start a large share of all phrases, ``MOST_HOT`` at most."""
    def frequent(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, edge, n in graphs(batches):
            for k in (1, 2):
                _, first = np.unique((edge[:k] << np.array([[21], [0]])[-k:]).sum(axis=0), return_index=True)
                total = np.add.reduceat(n, first)
                found = first[(total > HOT_SHARE * n.sum()) & (edge[k - 1][first] > 0)]
                phrases = [b" ".join(words[w] for w in edge[:k, at]) for at in found]
                yield pa.RecordBatch.from_arrays([pa.array(phrases, pa.binary()).cast(pa.string()),
                                                  pa.array(total[np.isin(first, found)], pa.int64())], names=["phrase", "n"])

    found = texts.mapInArrow(frequent, "phrase string, n bigint").groupBy("phrase").agg(F.sum("n").alias("n"))
    return [phrase for phrase, _ in found.orderBy(F.desc("n"), "phrase").limit(MOST_HOT).collect()]


def phrase_counts(docs: DataFrame, hot: list[str], least_count: int, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """``(lang, phrase, n)`` for phrases of one to three words with at least ``least_count`` occurrences.

    The empty phrase has the number of all words.  Edges meet by their first word,
    so that shorter phrases are summed where their edges are; edges of hot phrases
    meet by the first two or all three words, and those phrases' sums are added up at last.
    """
    hot = set(hot)

    def edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, edge, n in graphs(batches):
            texts = pa.array(words, pa.binary()).cast(pa.string())
            number = {word: k for k, word in enumerate(texts.to_pylist())}
            pairs = [[number.get(w, 0) for w in phrase.split(" ")] for phrase in hot]
            hot_word = np.isin(edge[0], [p[0] for p in pairs if len(p) == 1])
            hot_pair = hot_word & np.isin(edge[0] << 21 | edge[1], [p[0] << 21 | p[1] for p in pairs if len(p) == 2])
            x, y, z = (texts.take(pa.array(w)) for w in edge)
            none = pa.scalar(None, pa.string())
            join = lambda *parts: pc.binary_join_element_wise(*parts, " ", null_handling="skip")
            slot = join(x, pc.if_else(hot_word, y, none), pc.if_else(hot_pair, z, none))
            rest = join("", pc.if_else(hot_word, none, y), pc.if_else(hot_pair, none, z))
            for at in range(0, len(n), 1 << 16):
                part = slice(at, at + (1 << 16))
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n[part])), slot[part], rest[part], pa.array(n[part])],
                                                 names=["lang", "slot", "rest", "n"])

    # Grouped by all three after being dealt out by the slot, edges are shuffled once.
    summed = (texts_of(docs, text_column, lang_column).mapInArrow(edges, "lang string, slot string, rest string, n bigint")
              .repartition("slot").groupBy("lang", "slot", "rest").agg(F.sum("n").alias("n")).select("lang", "slot", F.concat("slot", "rest").alias("edge"), "n"))
    word, pair = (F.substring_index("edge", " ", k) for k in (1, 2))
    starts = F.array(F.lit(""), word, F.when(pair != word, pair), F.when((F.col("edge") != pair) & (F.col("n") >= least_count), F.col("edge")))
    shorter = (summed.select("lang", "slot", F.explode(starts).alias("phrase"), "n").where("phrase is not null")
               .groupBy("lang", "slot", "phrase").agg(F.sum("n").alias("n")))
    partial = F.col("phrase").isin("", *hot)
    return (shorter.where(partial | (F.col("n") >= least_count)).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= least_count) | (F.col("phrase") == "")))


def texts_of(docs: DataFrame, text_column: str, lang_column: str) -> DataFrame:
    return docs.select(F.coalesce(F.col(f"`{lang_column}`"), F.lit("und")).alias("lang"),
                       F.coalesce(F.col(f"`{text_column}`"), F.lit("")).cast("binary").alias("text"))


def last_words(phrase: str, words: int) -> Column:
    return F.substring_index(phrase, " ", -words)


def passages(counts: DataFrame) -> DataFrame:
    """``(lang, node, passage)``: compacted paths of the graph, one row per node (two words) on them.

    Two nodes are linked if each occurs only with the other: their edge weighs as much as
    either.  Links can't form a circle, as whatever text enters one makes a node outweigh its edge.
    """
    nodes = counts.where(F.size(F.split("phrase", " ")) == 2)
    edges = counts.where(F.size(F.split("phrase", " ")) == 3).select(
        "lang", F.substring_index("phrase", " ", 2).alias("before"), last_words("phrase", 2).alias("node"), "n")
    links = edges
    for end in ("before", "node"):
        links = links.join(nodes.withColumnRenamed("phrase", end), ["lang", end, "n"])
    # Each step doubles the way back; nodes without a link back are the heads of paths.
    ways = written(links.select("lang", "node", F.col("before").alias("head"), F.lit(1).alias("steps"), F.lit(True).alias("moved")), "paths")
    while not ways.where("moved").isEmpty():
        further = ways.select("lang", F.col("node").alias("head"), F.col("head").alias("next"), F.col("steps").alias("more"))
        ways = written(ways.join(further, ["lang", "head"], "left")
                       .select("lang", "node", F.coalesce("next", "head").alias("head"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
                               F.col("next").isNotNull().alias("moved")), "paths")
    # A path is never longer than a piece of text.
    words = F.transform(F.array_sort(F.collect_list(F.struct("steps", last_words("node", 1).alias("word")))), lambda step: step["word"])
    paths = ways.groupBy("lang", "head").agg(words.alias("words"), F.collect_list("node").alias("nodes"))
    return paths.select("lang", F.explode(F.concat(F.array("head"), "nodes")).alias("node"), F.concat_ws(" ", "head", "words").alias("passage"))


def with_part_counts(cuts: DataFrame, counts: DataFrame, part: str, name: str, hot: list[str]) -> DataFrame:
    """``cuts`` with the count of the phrase in column ``part``; hot phrases are looked up in several places."""
    salts = F.when(F.col("phrase").isin(hot), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    parts = counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name), F.explode(salts).alias("salt"))
    salt = F.when(F.col(part).isin(hot), F.pmod(F.xxhash64("phrase"), F.lit(SALTS)).cast("int")).otherwise(0)
    return cuts.withColumn("salt", salt).join(parts, ["lang", part, "salt"]).drop("salt")


def collocations(docs: DataFrame, least_count: int = 10, inside: float = 0.5, most: int = 2000, text_column: str = "text",
                 lang_column: str = "lang") -> DataFrame:
    """Each language's first ``most`` collocations of two or three words.

    A phrase of ``a`` occurrences, at least ``least_count``, is cut in two parts that occur ``l``
    and ``r`` times; its score is the lowest floor(1000000 * a * a / (l * r)) of all cuts,
    at the first cut on a tie.  Phrases inside a longer one that occurs at least ``inside`` times as often
    are left out.  Columns: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language), ``score``
    and ``passage``, the wording that the phrase always belongs to (null if none).  Equal scores are ranked by ``a``, then
    by the phrase.  Null texts have no words, a null language is ``und``, and repeated rows count each time.
    """
    hot = hot_phrases(texts_of(docs, text_column, lang_column))
    counts = written(phrase_counts(docs, hot, least_count, text_column, lang_column), "phrase-counts")
    size = F.size(F.split("phrase", " "))
    longest = counts.where(size == 3)
    around = (longest.select("lang", F.explode(F.array(F.substring_index("phrase", " ", 2), last_words("phrase", 2))).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("around")))
    free = (counts.where(size == 2).join(around, ["lang", "phrase"], "left")
            .where(F.col("around").isNull() | (F.col("around") < F.lit(inside) * F.col("n"))).drop("around").unionByName(longest))
    cut = lambda k: F.struct(F.lit(k).alias("k"), F.substring_index("phrase", " ", k).alias("left"), last_words("phrase", 1 if k == 2 else 2).alias("right"))
    pair = F.struct(F.lit(1).alias("k"), F.substring_index("phrase", " ", 1).alias("left"), last_words("phrase", 1).alias("right"))
    cuts = free.select("lang", "phrase", F.col("n").alias("a"), F.inline(F.when(size == 2, F.array(pair)).otherwise(F.array(cut(1), cut(2)))))
    cuts = with_part_counts(with_part_counts(cuts, counts, "left", "l", hot), counts, "right", "r", hot)
    exact = {c: f"cast({c} as decimal(20, 0))" for c in "alr"}
    score = F.expr(f"(1000000 * ({exact['a']} * {exact['a']})) div ({exact['l']} * {exact['r']})")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = written(cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.*").drop("k"), "scored-phrases")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language's best are among the best of its parts, so no task ranks all of its phrases.
    salted = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SALTS))).orderBy(*order)
    best = (scored.withColumn("rank", F.row_number().over(salted)).where(F.col("rank") <= most)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most))
    totals = counts.where("phrase = ''").select("lang", "n")
    # An edge lies on a path if both of its nodes do, on the same one.
    paths = written(passages(counts), "passages")
    for node, at in (("start", F.substring_index("phrase", " ", 2)), ("end", last_words("phrase", 2))):
        best = best.withColumn("node", at).join(paths.withColumnRenamed("passage", node), ["lang", "node"], "left").drop("node")
    passage = F.when((F.col("start") == F.col("end")) & F.contains("start", "phrase"), F.col("start"))
    return (best.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score", passage.alias("passage")))
