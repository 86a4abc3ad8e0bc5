"""Allow and block rules for URLs, applied by a sorted sweep.

A rule names a host and the start of a path.  With the labels of hosts
reversed, a host and all its subdomains form one interval of the sort order,
and the intervals of two rules are nested or apart.  Where an interval begins
or ends, the set of active rules changes; between two such points it is a
fixed stack.  URLs and points are sorted together, and each URL takes the stack
of the last point before it.  Spark sorts by range; what is active at the start
of a range comes from the ranges before it.  URLs of one host, or equal URLs,
may fill many ranges.

Among the fitting rules the one with the longest text wins, then the one with
the longer host; of equal rules with different verdicts the block wins.

Defined results: a null URL or one without ``://`` has an empty host and path,
which no rule fits; repeated rows are judged one by one; without rules all get
the default verdict; an empty table gives an empty result; columns other than
the id and the URL are ignored.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from behavio.llm.tables import read_table, stored, with_latest

SITE_RULES = ["allow com/", "block example.com/en/", "allow www.example.com/en/", "block net/es/", "block net/fr/"]
END, AFTER_END = "\x01", "\x02"


def interval(host: Column) -> Column:
    """Start of the interval of a host: its labels from the last to the first, each with an end mark."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), END), F.lit(END))


def parsed_rules(spark: SparkSession, rules: list[str]) -> DataFrame:
    """``verdict``, ``rule``, ``host`` and ``path`` of texts like ``block example.com/en/``."""
    texts = spark.range(1).select(F.explode(F.array(*map(F.lit, rules)).cast("array<string>")).alias("text"))
    words = texts.select(F.substring_index("text", " ", 1).alias("verdict"), F.substring_index("text", " ", -1).alias("rule"))
    return words.withColumns({"host": F.substring_index("rule", "/", 1), "path": F.regexp_extract("rule", "/.*", 0)})


def stacks(rules: DataFrame) -> DataFrame:
    """For each ``point`` where the active rules change the array ``active`` of the rules from there on."""
    labels = F.split("host", r"\.")
    parent = lambda skipped: F.array_join(F.slice(labels, skipped + 1, F.greatest(F.size(labels) - skipped, F.lit(0))), ".")
    hosts = rules.select("host").distinct()
    opened = hosts.select(interval(F.col("host")).alias("point"), F.explode(F.transform(F.sequence(F.lit(0), F.size(labels) - 1), parent)).alias("host"))
    start = interval(F.col("host"))
    closed = hosts.select(F.concat(F.substr(start, F.lit(1), F.length(start) - 1), F.lit(AFTER_END)).alias("point"),
                          F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), parent)).alias("host"))
    rule = F.struct(F.length("rule").alias("length"), F.length("host").alias("host_length"), "verdict", "rule", "host", "path")
    return opened.union(closed).join(rules, "host", "left").groupBy("point").agg(F.collect_list(F.when(F.col("rule").isNotNull(), rule)).alias("active"))


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every row of ``pages``."""
    host = F.translate(F.regexp_extract("url", "(?s)^.*?://([^/?#]*)", 1), ascii_uppercase, ascii_lowercase)
    path = F.regexp_extract("url", "(?s)^.*?://[^/?#]*([^?#]*)", 1)
    urls = pages.select("page_id", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    points = stored(stacks(rules))
    both = urls.withColumn("key", interval(F.col("host"))).unionByName(points.select(F.col("point").alias("key"), "point"), allowMissingColumns=True)
    order = [F.col("key"), F.col("point").isNull(), F.col("path"), F.col("page_id")]
    placed = with_latest(both, order, "point").where("point is null").select("page_id", "host", "path", F.col("latest").alias("point"))

    fits = lambda r: F.col("path").startswith(r.path) & ((F.col("host") == r.host) | F.col("host").endswith(F.concat(F.lit("."), r.host)))
    found = placed.join(points, "point", "left").withColumn("best", F.array_max(F.filter("active", fits)))
    return found.select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the site rules on the URL of every page."""
    return judge(read_table(spark, data_dir, "pages"), parsed_rules(spark, SITE_RULES))
