"""URL filtering by rules and, where none fits, by a character language model.

Two smoothed variable-order Markov models learn the characters of accepted and
of rejected URLs; the rules say which are which.  A URL that no rule fits is
judged by the difference of its two log-likelihoods per character.  Everything
is DataFrame expressions: each character is a row with the three before it, and
the models are small tables of such sequences.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.llm.tables import read_table, stored

ORDER = 3
CLASSES = ("allow", "block")
RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def first_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct of verdict and rule, or null."""

    def fits(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        inside = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        return inside & F.col("path").startswith(slash + path)

    ranked = sorted(rules, key=lambda r: -len(r[1]))
    return F.coalesce(*[F.when(fits(r), F.struct(F.lit(v).alias("verdict"), F.lit(r).alias("rule"))) for v, r in ranked])


def _chances(grams: DataFrame) -> DataFrame:
    """Log-likelihood difference of the last character of each sequence in ``grams``.

    Each order leaves to the next shorter one the weight of the different
    characters its context has shown; below order 0 all 256 values are alike.
    """
    out = grams.select("gram", *[F.lit(1 / 256).alias(f"p_{c}") for c in CLASSES])
    for order in range(ORDER + 1):
        tail = F.substring("gram", ORDER + 1 - order, order + 1)
        seen = grams.groupBy(tail.alias("tail")).agg(*[F.sum(c).alias(c) for c in CLASSES])
        context = F.substring("tail", 1, order)
        totals = seen.groupBy(context.alias("context")).agg(
            *[F.sum(c).alias(f"n_{c}") for c in CLASSES], *[F.count_if(F.col(c) > 0).alias(f"kinds_{c}") for c in CLASSES]
        )
        level = seen.withColumn("context", context).join(totals, "context")
        mixed = [
            F.when(F.col(f"n_{c}") > 0, (F.col(c) + F.col(f"kinds_{c}") * F.col(f"p_{c}")) / (F.col(f"n_{c}") + F.col(f"kinds_{c}"))).otherwise(F.col(f"p_{c}")).alias(f"p_{c}")
            for c in CLASSES
        ]
        out = out.withColumn("tail", tail).join(level, "tail").select("gram", *mixed)
    return out.select("gram", (F.ln("p_allow") - F.ln("p_block")).alias("gain"))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Judge each page's ``url`` by ``rules`` or by the two language models.

    ``rules`` are pairs of verdict and ``host/path``; a rule fits its host and all
    subdomains if the path starts with the rule's, and the longest wins.
    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits),
    ``verdict`` and ``score``, the log-likelihood difference per character less
    the threshold halfway, in standard deviations, between accepted and rejected
    URLs.  The models judge the whole URL, also what follows ``?`` or ``#`` and URLs
    without ``://``.  Null and empty URLs, and all URLs if the rules accept or reject
    none, have no score and are allowed.
    """
    host, path = host_and_path(F.col("url"))
    empty = F.lit("")
    parts = pages.select(F.col("page_id").cast("long"), F.coalesce(host, empty).alias("host"), F.coalesce(path, empty).alias("path"), F.coalesce("url", empty).alias("url"))
    parts = parts.withColumn("_found", first_rule(rules)).select("page_id", "host", "path", "url", "_found.*")
    text = F.concat(F.lit("\n" * ORDER), "url")
    every = F.transform(F.sequence(F.lit(1), F.length(text) - ORDER), lambda i: F.substring(text, i, ORDER + 1))
    filled = parts.filter("url <> ''")
    letters = filled.select("page_id", "verdict", F.explode(every).alias("gram"))

    grams = stored(letters.groupBy("gram").agg(*[F.count_if(F.col("verdict") == c).alias(c) for c in CLASSES]), "url-characters")
    model = stored(_chances(grams), "url-model")
    scores = stored(letters.join(model, "gram").groupBy("page_id").agg(F.avg("gain").alias("gain"), F.first("verdict").alias("by_rule")), "url-scores")
    mean, spread = ({c: f(F.when(F.col("by_rule") == c, F.col("gain"))) for c in CLASSES} for f in (F.avg, F.stddev_pop))
    allow, block, allow_spread, block_spread = scores.agg(*mean.values(), *spread.values()).first()
    if allow is None or block is None:
        score = F.lit(None).cast("double")
    else:
        wide = allow_spread + block_spread
        score = F.col("gain") - ((allow * block_spread + block * allow_spread) / wide if wide else (allow + block) / 2)
    judged = parts.join(scores.select("page_id", score.alias("score")), "page_id", "left")
    by_model = F.when(F.col("score") < 0, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", by_model).alias("verdict"), "score")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return filter_urls(read_table(spark, data_dir, "pages"), RULES)
