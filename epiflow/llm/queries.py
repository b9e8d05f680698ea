"""The corpus operators applied to the landed tables, one function per job.

Each takes a session and the folder that holds ``documents.parquet``,
``pages.parquet``, ``embeddings.parquet``, ``benchmark.parquet`` and
``labels.parquet``, and returns its whole result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.llm.benchmark_overlap import find_items
from epiflow.llm.collocations import collocations
from epiflow.llm.common import tokenizer_file
from epiflow.llm.html_extract import fit_chain, main_text
from epiflow.llm.labelled_pages import labelled_pages
from epiflow.llm.line_dedup import drop_repeated_lines
from epiflow.llm.line_quality import judge_quality
from epiflow.llm.packing import pack_documents
from epiflow.llm.simhash import near_duplicates
from epiflow.llm.source_mix import count_words, mix_sources
from epiflow.llm.token_count import token_count
from epiflow.llm.topk_search import top_k
from epiflow.llm.toxicity import learn_toxicity
from epiflow.llm.url_filter import fit_url_model, judge_urls
from epiflow.llm.url_labels import labelled_urls

#: What the crawl's owners have ruled on hosts and paths.
URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]

#: Weights of the sources in turn, and their share of all words.
MIX_WEIGHTS, MIX_SHARE, MIX_MOST = (3, 1, 2), 1.5, 2.0

#: Score from which a document counts as toxic.
TOXIC_FROM = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Documents kept from training, a quarter of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL, by rule or else by the model."""
    model = fit_url_model(labelled_urls(spark))
    return judge_urls(table(spark, folder, "pages").select("page_id", "url"), model, URL_RULES).select("page_id", "judged.*")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document's tokens in training sequences of 1024; each piece's ids as a checksum."""
    pieces = pack_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the blocks of lines that an earlier one holds, and the ids of those earlier ones."""
    return drop_repeated_lines(table(spark, folder, "documents"), partners="partners").select("doc_id", "text", "partners")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text and its length."""
    text = main_text("html", fit_chain(labelled_pages()))
    return table(spark, folder, "pages").select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and whether it is kept, with its source as host."""
    return judge_quality(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    sizes = table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "source", count_words("text").alias("size"))
    return (mix_sources(sizes, MIX_WEIGHTS, MIX_SHARE, MIX_MOST)
            .select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source", "copies"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, from a model that never saw the held-out quarter."""
    docs = table(spark, folder, "documents")
    model = learn_toxicity(docs, table(spark, folder, "labels"), usable=~held_out())
    return (docs.select("doc_id", held_out().alias("held_out"), model.score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    found = near_duplicates(table(spark, folder, "documents"), words=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds a context of 2048 tokens."""
    tokens = token_count(spark, "text", tokenizer_file("word_bpe_49k.json"))
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return (table(spark, folder, "documents").select("doc_id", size.alias("n_bytes"), tokens.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > 2048))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in benchmark items too, and a checksum of these items' ids."""
    found = find_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, run: n + run["end"] - run["first"])
    return (found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"))
            .withColumn("contaminated", F.col("n_hit") > 0))


def set_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's phrases that stand together most."""
    return collocations(table(spark, folder, "documents"))
