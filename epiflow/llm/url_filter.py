"""URL filter: a logistic regression on hashed character n-grams of host and path.

The model learns from a small table of labelled URLs (``url_labels.py``); explicit
rules on hosts and paths come before its verdict.  Everything runs on DataFrame
functions and Spark's own learning library, inside the JVM.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATOR = "://"
FEATURES = 1 << 16


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def ngrams(host: Column, path: Column, sizes: tuple[int, ...] = (3, 4, 5)) -> Column:
    """Distinct character n-grams of the marked host and of the path, each kind apart."""
    def of(text: Column, mark: str, size: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1)))
        return F.transform(starts, lambda at: F.concat(F.lit(mark), F.substring(text, at, F.lit(size))))

    marked, plain = F.concat(F.lit("."), host, F.lit("/")), F.regexp_replace(path, "[0-9]+", "0")
    return F.array_distinct(F.concat(*(of(text, mark, size) for text, mark in ((marked, "h"), (plain, "p")) for size in sizes)))


def fit_url_model(labelled: DataFrame, regularisation: float = 0.001) -> PipelineModel:
    """Fit on rows ``(url, blocked)``; ``blocked`` is 1 for URLs to leave out."""
    rows = labelled.where("url is not null and blocked is not null").select(
        ngrams(url_host(F.col("url")), url_path(F.col("url"))).alias("grams"), F.col("blocked").cast("double").alias("label"))
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features")
    # Unscaled, n-grams that many names share are cheaper to use than those that only tell one name.
    model = LogisticRegression(regParam=regularisation, standardization=False, maxIter=50).fit(hashing.transform(rows))
    return PipelineModel([hashing, model])


def rule_of(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct ``(rule, verdict)``; null if none does.

    A rule is a host and a path, such as ``example.com/en/``.  It fits this host
    and its subdomains if the URL's path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, model: PipelineModel, rules: list[tuple[str, str]] = (), url_column: str = "url",
               threshold: float = 0.5) -> DataFrame:
    """``pages`` with a struct column ``judged``: host, path, rule, verdict and the model's score.

    The verdict (``allow`` or ``block``) is the rule's, or else ``block`` if the model's
    probability reaches the threshold.  Null and malformed URLs have an empty host and
    path; the model judges them like any other.
    """
    url = F.col(url_column)
    rows = pages.select(F.struct(*(F.col(f"`{c}`") for c in pages.columns)).alias("page"),
                        url_host(url).alias("host"), url_path(url).alias("path"))
    scored = model.transform(rows.withColumn("grams", ngrams(F.col("host"), F.col("path"))))
    score = vector_to_array("probability")[1]
    rule = rule_of(F.col("host"), F.col("path"), list(rules))
    judged = F.struct("host", "path", rule["rule"].alias("rule"),
                      F.coalesce(rule["verdict"], F.when(score >= threshold, "block").otherwise("allow")).alias("verdict"),
                      score.alias("score"))
    return scored.select("page.*", judged.alias("judged"))
