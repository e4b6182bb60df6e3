"""Filtering pages by url rules and, where no rule fits, by their host's place in the link graph.

Trust spreads from allowed hosts along links; distrust spreads from blocked hosts
against them, to the hosts that link there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationfold.session import discard, materialize

DAMPING = 0.85
# What is left of a walk counts as nothing below this.
NOISE = 1e-12
# A host is blocked when its distrust exceeds its trust by this much. A seed
# counts as 1 if all its pages are blocked (or allowed) by rules.
MARGIN = 0.5


def url_host(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def host_rules(spark: SparkSession, hosts: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """``host`` and the rules that fit it or a parent domain, longest first, for hosts with any.

    Rules are (verdict, domain and path) pairs. Hosts meet them by an equality
    join on each of their parent domains.
    """
    rows = [(verdict, *rule.partition("/")[::2], rule) for verdict, rule in rules]
    table = spark.createDataFrame(
        [(v, host, "/" + path, rule) for v, host, path, rule in rows], "verdict string, domain string, path string, rule string"
    )
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fits = hosts.select("host", F.explode(parents).alias("domain")).join(table, "domain")
    rule = F.struct(F.length("rule").alias("length"), F.col("path"), F.col("rule"), F.col("verdict"))
    return fits.groupBy("host").agg(F.sort_array(F.collect_set(rule), asc=False).alias("rules"))


def page_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts, (src, dst, weight): each host's outgoing weights sum to 1.

    Links without a host of their own stay on the page's host and count for nothing.
    """
    found = F.regexp_extract_all(F.col("html"), F.lit(r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*((?:https?:)?//[^"'\s>]+)"""), F.lit(1))
    links = pages.where(F.lower("html").contains("//")).select("host", F.explode(found).alias("url"))
    target = url_host(F.when(F.col("url").startswith("//"), F.concat(F.lit("http:"), "url")).otherwise(F.col("url")))
    counted = links.select(F.col("host").alias("src"), target.alias("dst")).where("src != '' and dst != '' and src != dst")
    counted = counted.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    total = counted.groupBy("src").agg(F.sum("n").alias("total"))
    return counted.join(total, "src").select("src", "dst", (F.col("n") / F.col("total")).alias("weight"))


def balance(spark: SparkSession, links: DataFrame, seeds: DataFrame) -> DataFrame:
    """``host`` and ``balance``, distrust minus trust, of all hosts that either reaches from ``seeds`` (host, allow, block).

    Both are personalised PageRank: seeds keep their share and pass a damped part
    along the links, for distrust against them. Each step passes on only what the
    last one added. The walk ends when nothing still under way can lift a host
    over the margin or bring it below, so a longer walk gives the same verdicts.
    """
    # Against the links, a host passes on the same share that each linking host gives it.
    ways = links.select(F.col("src").alias("host"), F.col("dst").alias("to"), "weight", F.lit(0.0).alias("against")).unionByName(
        links.select(F.col("dst").alias("host"), F.col("src").alias("to"), "weight", F.lit(1.0).alias("against"))
    )
    ways = materialize(spark, ways, "host-ways")
    added = {"trust_added": F.col("allow"), "distrust_added": F.col("block")}
    scores = materialize(spark, seeds.select("host", (F.col("block") - F.col("allow")).alias("balance"), *[c.alias(k) for k, c in added.items()]), "host-scores")
    beyond = DAMPING / (1 - DAMPING)
    while True:
        # A host gets at most the greatest distrust of those it links to, but may gather the trust of all others.
        under_way = scores.agg(F.max("distrust_added"), F.sum("trust_added")).first()
        more, less = (beyond * (x or 0.0) for x in under_way)
        above = F.col("balance") > MARGIN
        open_hosts = scores.where((~above & (F.col("balance") + more > MARGIN)) | (above & (F.col("balance") - less <= MARGIN)))
        if max(more, less) < NOISE or (more <= MARGIN and open_hosts.isEmpty()):
            return scores.select("host", "balance")
        moving = scores.where("trust_added > 0 or distrust_added > 0").join(ways, "host")
        share = F.lit(DAMPING) * F.col("weight")
        passed = moving.select(
            F.col("to").alias("host"),
            F.lit(0.0).alias("balance"),
            (share * F.col("trust_added") * (1 - F.col("against"))).alias("trust_added"),
            (share * F.col("distrust_added") * F.col("against")).alias("distrust_added"),
        )
        stay = scores.select("host", "balance", *[F.lit(0.0).alias(k) for k in added])
        merged = stay.unionByName(passed).groupBy("host").agg(*[F.sum(c).alias(c) for c in ("balance", *added)])
        merged = merged.withColumn("balance", F.col("balance") + F.col("distrust_added") - F.col("trust_added"))
        previous, scores = scores, materialize(spark, merged, "host-scores")
        discard(spark, previous)


def judge_pages(spark: SparkSession, pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) for every row of ``pages`` (page_id, url, html).

    The longest rule that fits a url decides. Other urls follow their host: it is
    blocked when distrust outweighs trust in the link graph. Urls that are NULL
    or have no host are allowed. Repeated rows are judged each time.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    hosts = urls.where("host != ''").select("host").distinct()
    fitting = materialize(spark, host_rules(spark, hosts, rules), "host-rules")
    best = F.get(F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"])), F.lit(0))
    # Hosts have one row each, so a host with very many pages can be split over tasks.
    ruled = urls.join(fitting, "host", "left").select("page_id", "host", "path", best["rule"].alias("rule"), best["verdict"].alias("ruled"))
    ruled = materialize(spark, ruled, "ruled-pages")
    links = materialize(spark, page_links(pages.select(url_host(F.col("url")).alias("host"), "html")), "host-links")
    share = {v: F.avg(F.coalesce((F.col("ruled") == v).cast("double"), F.lit(0.0))) for v in ("allow", "block")}
    seeds = ruled.where("host != ''").groupBy("host").agg(*[s.alias(v) for v, s in share.items()])
    seeds = materialize(spark, seeds, "host-seeds")
    seeds = seeds.where("allow > 0 or block > 0")
    reached = seeds.select("host", (F.col("block") - F.col("allow")).alias("balance")) if links.isEmpty() else balance(spark, links, seeds)
    bad = materialize(spark, reached.where(F.col("balance") > MARGIN), "bad-hosts")
    judged = ruled.join(bad, "host", "left")
    verdict = F.coalesce("ruled", F.when(F.col("balance").isNotNull(), F.lit("block")).otherwise(F.lit("allow")))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"))
