"""Allow and block rules for web addresses, matched by hashed host and path expressions.

A rule names a host, with all its subdomains, and a folder path. Each address expands into
the host suffixes and path prefixes that a rule could name; those meet the rules in an
equi-join on the first 32 bits of their digests, and the full digests settle the match.
The rules table may therefore hold millions of entries without being compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestcast.llm.texts import ascii_lower, table

PREFIX = 8  # hexadecimal digits of a digest that the join compares
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

#: The site rules in use: host, path, verdict.
SITE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def rules_table(spark: SparkSession, rules: tuple[tuple[str, str, str], ...]) -> DataFrame:
    """A short list of (host, path, verdict) as a DataFrame. Paths begin and end with ``/``."""
    for _, path, _ in rules:
        if not (path.startswith("/") and path.endswith("/")):
            raise ValueError(f"a rule's path begins and ends with '/': {path!r}")
    row = lambda r: F.struct(*[F.lit(v).alias(k) for k, v in zip(("host", "path", "verdict"), r, strict=True)])
    return spark.range(1).select(F.inline(F.array(*map(row, rules))))


def _expressions(host: Column, path: Column, labels: int, folders: int) -> Column:
    """Every host suffix joined with every path prefix that a rule of that depth could name."""
    parts = F.split(host, r"\.", -1)
    n = F.size(parts)
    hosts = F.transform(F.sequence(F.greatest(n - labels, F.lit(0)), n - 1),
                        lambda i: F.array_join(F.slice(parts, i + 1, n), "."))
    slashes = F.least(F.length(path) - F.length(F.translate(path, "/", "")), F.lit(folders))
    paths = F.when(slashes > 0, F.transform(F.sequence(F.lit(1), slashes), lambda i: F.concat(
        F.array_join(F.slice(F.split(path, "/", -1), F.lit(1), i), "/"), F.lit("/"))))
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id",
               url_column: str = "url", default: str = "allow") -> DataFrame:
    """The verdict on each row's address: id, host, path, rule and verdict.

    ``rules`` has host, path and verdict. The longest rule that fits wins, ``block`` before
    ``allow`` between equal ones. Without one, rule is null and the verdict is ``default``;
    so it is for a null address or one without ``://``, whose host and path are empty.
    Equal rows are judged once and then returned as often as they came.
    """
    rules = rules.select(ascii_lower(F.col("host")).alias("h"), F.col("path").alias("p"), F.col("verdict").alias("v"))
    count = lambda c, x: F.max(F.length(c) - F.length(F.translate(c, x, "")))
    depth = rules.agg(count("h", ".").alias("dots"), count("p", "/").alias("slashes")).first()
    name = F.concat("h", "p")
    listed = rules.select(F.sha2(name, 256).alias("listed"), name.alias("rule"), "v").withColumn(
        "short", F.substring("listed", 1, PREFIX))

    url = F.coalesce(F.col("url"), F.lit(""))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"))
    rows = rows.groupBy("id", "url").agg(F.count(F.lit(1)).cast("int").alias("copies"))
    rows = rows.select("*", ascii_lower(F.regexp_extract(url, PARTS, 1)).alias("host"),
                       F.regexp_extract(url, PARTS, 2).alias("path"))
    tried = _expressions(F.col("host"), F.col("path"), (depth["dots"] or 0) + 1, depth["slashes"] or 0)
    rows = rows.withColumn("digest", F.explode_outer(F.transform(tried, lambda x: F.sha2(x, 256))))
    rows = rows.withColumn("short", F.substring("digest", 1, PREFIX))
    found = F.when(F.col("digest") == F.col("listed"), F.struct(F.length("rule").alias("n"), "v", "rule"))
    best = (rows.join(listed, "short", "left")
            .groupBy("id", "url", "copies", "host", "path").agg(F.max(found).alias("best")))
    return best.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select(
        F.col("id").alias(id_column), "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.v", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the address of every crawled page by the site rules."""
    return judge_urls(table(spark, folder, "pages"), rules_table(spark, SITE_RULES))
