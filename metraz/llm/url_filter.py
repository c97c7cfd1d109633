"""Allow and block rules for URLs, matched by digests of host suffixes and path prefixes."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metraz.llm.batches import cut_lineage, read

#: Top-level and regional rules of the crawl: host, path, verdict.
CRAWL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
               ("org", "/fr/", "allow")]


def url_parts(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path``; both are empty for a null URL or one without ``://``."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return (pages.withColumn("host", F.translate(host, ascii_uppercase, ascii_lowercase))
            .withColumn("path", F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, the deciding ``rule`` (null if none fits) and ``verdict`` to every page.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains if the page's path starts with the rule's. The longest rule
    wins, then the one with the longer host, then ``block``. Repeated pages are
    judged each; added columns replace those of the same name.

    Each different host and path is written out as all the host suffixes and
    path prefixes that a rule could have, going by the rules' label counts and
    path lengths. These meet the rules on the first 32 bits of their SHA-256,
    which keeps the join key short; the full digest then confirms the match.
    """
    rules = rules.dropna().select(
        F.translate("host", ascii_uppercase, ascii_lowercase).alias("rule_host"), F.col("path").alias("rule_path"),
        F.col("verdict").alias("rule_verdict"))
    shapes = rules.agg(F.collect_set(F.size(F.split("rule_host", r"\."))).alias("labels"),
                       F.collect_set(F.length("rule_path")).alias("lengths")).first()
    rules = rules.withColumn("rule", F.concat("rule_host", "rule_path")).withColumn("digest", F.sha2("rule", 256))
    parts = url_parts(pages.drop("rule", "verdict"), url_col)
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.filter(F.lit(shapes["labels"]).cast("array<int>"), lambda n: n <= F.size(labels)),
        lambda n: F.array_join(F.slice(labels, -n, n), "."))
    prefixes = F.transform(F.filter(F.lit(shapes["lengths"]).cast("array<int>"), lambda n: n <= F.length("path")),
                           lambda n: F.substr("path", F.lit(1), n))
    expressions = (parts.select("host", "path").distinct()
                   .withColumn("suffix", F.explode(suffixes)).withColumn("prefix", F.explode(prefixes))
                   .select("host", "path", F.sha2(F.concat("suffix", "prefix"), 256).alias("found"), "suffix"))
    fits = (expressions.join(rules, F.left("found", F.lit(8)) == F.left("digest", F.lit(8)))
            .filter((F.col("found") == F.col("digest")) & (F.col("suffix") == F.col("rule_host"))))
    best = F.max(F.struct(F.length("rule").alias("a"), F.length("rule_host").alias("b"),
                          (F.col("rule_verdict") == "block").alias("c"), "rule", F.col("rule_verdict").alias("verdict")))
    judged = cut_lineage(fits.groupBy("host", "path").agg(best.alias("best"))
                         .select("host", "path", "best.rule", "best.verdict"))
    return (parts.join(judged, ["host", "path"], "left")
            .select(*parts.columns, "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")))


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """The crawl's rules applied to every page."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return judge_urls(read(spark, root, "pages").select("page_id", "url"), rules).drop("url")
