"""URL filters: fixed rules, and combinations of URL tokens mined from labels.

A fixed rule names a host and a path and decides for the host, its subdomains
and all paths that start with its own. Where none fits, mined rules decide:
FP-growth finds token combinations that are frequent in labelled URLs, and
those with enough bad URLs among them block. Each mined rule is indexed under
one of its tokens, so a URL only meets rules that share a token with it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from probewise.llm.text import ascii_lower
from probewise.operators.dimension import broadcast_if_small, freeze, measure

BAD = "="  # no URL token holds this character
MIN_CONFIDENCE = 0.6
# A combination seen in fewer bad URLs tells nothing, however many are labelled.
MIN_URLS = 20
# A combination of several tokens must also be in this share of the bad URLs. Tokens
# that many URLs share have a combination for each of their subsets, so without a
# share mining would grow with the labels far faster than they do.
MIN_SHARE = 0.01


@dataclass(frozen=True)
class UrlRule:
    """``where`` is a host and a path, as in ``example.org/news/``."""

    verdict: str
    where: str

    def fits(self, host: Column, path: Column) -> Column:
        own_host, slash, rest = self.where.partition("/")
        return ((host == own_host) | host.endswith(f".{own_host}")) & path.startswith(slash + rest)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty for null and for a URL without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))
    return ascii_lower(F.regexp_extract(rest, "^[^/?#]*", 0)), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def fixed_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits, as ``where, verdict``; null if none does."""
    longest_first = sorted(rules, key=lambda r: -len(r.where))
    options = [F.when(r.fits(host, path), F.struct(F.lit(r.where).alias("where"), F.lit(r.verdict).alias("verdict"))) for r in longest_first]
    return F.coalesce(*options, F.lit(None).cast("struct<where: string, verdict: string>"))


def url_tokens(url: Column) -> Column:
    """The distinct letter and digit runs of a URL, in lower case."""
    return F.filter(F.array_distinct(F.split(F.lower(F.coalesce(url, F.lit(""))), r"[^\p{L}\p{N}]+")), lambda t: t != "")


def mine_rules(labelled: DataFrame, min_urls: int = MIN_URLS, min_confidence: float = MIN_CONFIDENCE, min_share: float = MIN_SHARE) -> DataFrame:
    """``tokens, confidence, support``: token combinations that mark bad URLs.

    ``labelled`` has ``id, url, bad``. Tokens that occur in exactly the same
    URLs tell the same, so one stands for all of them while mining; without this,
    a long URL that repeats often would have a combination for each subset of its
    tokens. Each entry of ``tokens`` lists all that it stands for: any of them fits.
    A combination that contains another rule's adds nothing and is left out, so
    tokens that make a rule alone, like the host of a bad site, are not combined.
    A single token needs ``min_urls`` bad URLs, a combination ``min_share`` of all
    bad URLs as well. ``labelled`` is read several times and should be stored.
    """
    each = labelled.select("id", "bad", F.explode(url_tokens(F.col("url"))).alias("token"))
    urls, bad = labelled.agg(F.count(F.lit(1)), F.count_if("bad")).first()
    least = max(min_urls, math.ceil(min_share * bad))
    seen = F.xxhash64("id")
    tokens = each.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(seen).alias("x"), F.sum(F.shiftright(seen, 24)).alias("s"), F.count_if("bad").alias("n_bad"))
    frequent = tokens.filter(F.col("n_bad") >= min_urls).groupBy("n", "x", "s", "n_bad").agg(F.min("token").alias("token"), F.sort_array(F.collect_list("token")).alias("same"))
    confidence = F.col("n_bad") / F.col("n")
    alone = frequent.filter(confidence >= min_confidence).select(F.array("token").alias("tokens"), confidence.alias("confidence"), (F.col("n_bad") / max(urls, 1)).alias("support"))
    marked = labelled.filter("bad").select("id", F.lit(BAD).alias("token"))
    items = each.join(frequent.filter((confidence < min_confidence) & (F.col("n_bad") >= least)), "token", "left_semi").select("id", "token").unionByName(marked)
    baskets = items.groupBy("id").agg(F.collect_set("token").alias("items"))
    size = max(baskets.count(), 1)
    # Half a URL less, as the share is rounded up to whole URLs again.
    share = min(1.0, (least - 0.5) / size)
    found = FPGrowth(minSupport=share, minConfidence=min_confidence).fit(baskets).associationRules
    rules = found.filter(F.col("consequent")[0] == BAD).select(F.sort_array("antecedent").alias("tokens"), "confidence", (F.col("support") * size / max(urls, 1)).alias("support"))
    rules = rules.unionByName(alone)
    short = rules.select(F.col("tokens").alias("part"), F.element_at("tokens", 1).alias("first"))
    longer = rules.select("tokens", F.explode("tokens").alias("first")).join(short, "first").filter(
        (F.size("part") < F.size("tokens")) & (F.size(F.array_except("part", "tokens")) == 0)
    )
    shortest = rules.join(longer.select("tokens").distinct(), "tokens", "left_anti")
    each_token = shortest.select("*", F.explode("tokens").alias("token")).join(frequent, "token")
    return each_token.groupBy("tokens", "confidence", "support").agg(F.sort_array(F.collect_list("same")).alias("same")).select(F.col("same").alias("tokens"), "confidence", "support")


def judge_urls(
    spark: SparkSession, pages: DataFrame, labels: DataFrame, rules: Sequence[UrlRule], folder: str, page_id: str = "page_id", url: str = "url"
) -> DataFrame:
    """``page_id, host, path, rule, verdict, mined``, one row per page.

    ``labels`` has ``id, bad`` for some pages. ``rule`` is the fixed rule that
    decides, null if none fits; ``mined`` is then whether a mined rule blocks.
    Without labels, everything that no fixed rule blocks is allowed. No mined rule
    blocks a page without an id.
    """
    own = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"))
    labelled = own.join(labels.groupBy(F.col("id").alias("page_id")).agg(F.bool_or("bad").alias("bad")), "page_id").select(F.col("page_id").alias("id"), "url", "bad")
    mined = freeze(spark, mine_rules(freeze(spark, labelled, f"{folder}/labelled")), f"{folder}/mined")
    index = mined.select(F.explode(F.element_at("tokens", -1)).alias("token"), F.col("tokens").alias("all"))
    rows, _ = measure(index.select("token"))
    keyed = own.select("page_id", url_tokens(F.col("url")).alias("tokens")).select("page_id", "tokens", F.explode("tokens").alias("token"))
    hits = keyed.join(broadcast_if_small(index, rows), "token").filter(F.forall("all", lambda same: F.arrays_overlap(same, "tokens")))
    blocked = hits.select("page_id").distinct().withColumn("hit", F.lit(True))
    host, path = host_and_path(F.col("url"))
    placed = own.select("page_id", host.alias("host"), path.alias("path")).join(blocked, "page_id", "left")
    fixed = placed.withColumn("fixed", fixed_rule(F.col("host"), F.col("path"), rules)).withColumn("mined", F.coalesce("hit", F.lit(False)))
    verdict = F.coalesce("fixed.verdict", F.when(F.col("mined"), "block").otherwise("allow"))
    return fixed.select("page_id", "host", "path", F.col("fixed.where").alias("rule"), verdict.alias("verdict"), "mined")
