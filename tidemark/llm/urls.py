"""URL filters: host and path rules, and trust spread over the graph of hosts.

Where no rule decides, a host is judged by two personalised PageRanks over host links:
trust flows along links from hosts whose pages the rules allow, and distrust flows
against them from hosts whose pages are blocked, since linking to a bad host is
suspicious while being linked from one isn't.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.joins import snapshot

# (verdict, host, path)
Rule = tuple[str, str, str]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z only) and path; both empty for null or without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule for the url, as a struct of ``rule`` and ``verdict``, or null.

    A rule fits its host and all subdomains if the path starts with the rule's path.
    """
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, h, p in sorted(rules, key=lambda r: (len(r[1] + r[2]), r)):
        fits = ((host == h) | host.endswith("." + h)) & path.startswith(p)
        out = F.when(fits, F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


# Domains under which anyone can have a name: registries' second level, such as co.uk, and hosting services.
SHARED_SUFFIXES = r"(ac|co|com|edu|gob|gov|go|ltd|me|mil|ne|net|nom|or|org|plc|sch)\.[a-z]{2}|(github|gitlab)\.io|(blogspot|wordpress|tumblr|herokuapp)\.com|(netlify|vercel)\.app|pages\.dev"


def host_links(pages: DataFrame, host: str = "host", html: str = "html", shared: str = SHARED_SUFFIXES) -> DataFrame:
    """Distinct links between different hosts: ``src``, ``dst``.

    They come from absolute links in the pages.  A host and the domain above it also count
    as linked to each other, since one owner runs both, unless ``shared`` (a pattern) fits all of that domain.
    """
    link = F.explode(F.regexp_extract_all(F.coalesce(F.col(html), F.lit("")), F.lit(r"""(?i)\bhref\s*=\s*["']?\s*([a-z][a-z0-9+.-]*://[^\s"'<>]+)"""), F.lit(1)))
    absolute = pages.select(F.col(host).alias("src"), link.alias("url")).select("src", host_and_path(F.col("url"))[0].alias("dst"))
    hosts = pages.select(F.col(host).alias("src")).distinct()
    above = hosts.select("src", F.regexp_extract("src", r"^[^.]+\.(.+\..+)$", 1).alias("dst"))
    above = above.where(~F.col("dst").rlike(f"^({shared})$"))
    both = above.union(above.select("dst", "src"))
    return absolute.union(both).where("src <> '' and dst <> '' and src <> dst").distinct()


def propagate(links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-6, keep_every: int = 4) -> DataFrame:
    """Personalised PageRank of several kinds at once: ``kind``, ``host``, ``rank``.

    ``links``: ``kind``, ``src``, ``dst``; ``seeds``: ``kind``, ``host``, ``weight`` with a
    sum of 1 per kind.  Steps are repeated until they reach no new host and the ranks change
    by less than ``tolerance`` in all.  Only sums per host move between tasks, and the ranks
    are written every ``keep_every`` steps, which keeps the plan short and survives lost
    executors.
    """
    out = links.groupBy("kind", "src").agg(F.count("*").alias("links"))
    edges = snapshot(links.join(out, ["kind", "src"]), "host-links")
    start = snapshot(seeds, "host-seeds")
    ranks = start.withColumnRenamed("weight", "rank")
    while True:
        before = ranks
        for _ in range(keep_every):
            flow = edges.join(ranks.withColumnRenamed("host", "src"), ["kind", "src"]).select("kind", F.col("dst").alias("host"), (damping * F.col("rank") / F.col("links")).alias("rank"))
            ranks = flow.union(start.select("kind", "host", (1 - damping) * F.col("weight"))).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        ranks = snapshot(ranks, "host-ranks")
        # Seeds keep a rank, so a host once reached stays reached.
        both = ranks.join(before.withColumnRenamed("rank", "old"), ["kind", "host"], "left")
        change, new = both.agg(F.sum(F.abs(F.col("rank") - F.coalesce("old", F.lit(0.0)))), F.count(F.when(F.col("old").isNull(), 1))).first()
        if not new and (change or 0) < tolerance:
            return ranks


def judge_urls(pages: DataFrame, rules: list[Rule], threshold: float = 1.0, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """One row per page: its id, ``host``, ``path``, ``rule``, ``verdict``, ``trust``, ``distrust``.

    The longest fitting rule decides.  Without one, a page is blocked if its host's distrust
    is above ``threshold`` times its trust, and allowed otherwise, also if nothing is known
    of the host.  Null urls have no host and are allowed.  Repeated pages stay repeated.
    """
    host, path = host_and_path(F.col(url))
    parts = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"), F.col(html).alias("html"))
    ruled = parts.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    links = snapshot(host_links(parts), "host-pairs")
    kinds = links.select(F.lit("trust").alias("kind"), "src", "dst").union(links.select(F.lit("distrust"), "dst", "src"))
    # A host seeds trust by its allowed pages and distrust by its blocked ones.
    seeds = ruled.where("found is not null and host <> ''").groupBy(F.when(F.col("found.verdict") == "allow", "trust").otherwise("distrust").alias("kind"), "host").agg(F.count("*").alias("n"))
    total = seeds.groupBy("kind").agg(F.sum("n").alias("all"))
    ranks = propagate(kinds, seeds.join(F.broadcast(total), "kind").select("kind", "host", (F.col("n") / F.col("all")).alias("weight")))
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(kind)
    known = ranks.groupBy("host").agg(of("trust"), of("distrust"))
    spread = F.when(F.coalesce("distrust", F.lit(0.0)) > threshold * F.coalesce("trust", F.lit(0.0)), "block").otherwise("allow")
    return ruled.drop("html").join(known, "host", "left").select(
        F.col("page_id").alias(page_id), "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", spread).alias("verdict"), F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust")
    )
