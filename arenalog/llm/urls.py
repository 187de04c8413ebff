"""URL filter: rules by host and path, and trust that spreads over links between hosts.

Where no rule fits a url, its host decides. Trust starts at hosts with allowed urls and follows
links; distrust starts at hosts with blocked urls and follows links backwards, because who
links to a bad host is suspect. Both are personalised PageRanks over host edges. A host is blocked
if more distrust than trust reaches it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalog.llm.storage import read_table, saved

# (host, path, verdict): a rule fits its host and all subdomains where the path starts with its own.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

# The share of a host's rank that its links pass on.
DAMPING = 0.5
# Ranks spread until no host's own changes by more than this share of it.
SETTLED = 1e-6

# Under country domains, names like co.uk or com.au are open to everyone and belong to no one.
OPEN_DOMAIN = r"^(ac|co|com|edu|gob|gov|go|mil|ne|net|nom|or|org|sch)\.[a-z]{2}$"

LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_part(url: Column, part: int) -> Column:
    """1: the host as written, 2: the path; empty for a null url or one without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", part), F.lit(""))


def fitting_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; null where none does."""
    rule = verdict = F.lit(None).cast("string")
    for rule_host, rule_path, rule_verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        rule = F.when(fits, rule_host + rule_path).otherwise(rule)
        verdict = F.when(fits, rule_verdict).otherwise(verdict)
    return rule, verdict


def host_edges(pages: DataFrame) -> DataFrame:
    """Distinct edges between hosts (source, target), from ``pages`` (host, html).

    Absolute links count, and a host counts as linking to the domain it is part of, which does
    the same, up to the name that someone registered. Links within a host say nothing about others.
    """
    linked = pages.select("host", F.explode(F.array_distinct(
        F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))).alias("target"))
    links = linked.select("host", lower_ascii(F.col("target")).alias("target")).distinct()
    hosts = pages.select("host").union(links.select("target")).distinct()
    # Addresses made of numbers have no domain.
    labels = hosts.where(~F.col("host").rlike(r"\.[0-9]+(:[0-9]*)?$")).select(F.split("host", r"\.").alias("labels"))
    name = lambda start: F.array_join(F.slice("labels", start, F.size("labels")), ".")
    parents = (labels.where(F.size("labels") > 2)
               .select("labels", F.explode(F.sequence(F.lit(1), F.size("labels") - 2)).alias("start"))
               .select(name(F.col("start")).alias("host"), name(F.col("start") + 1).alias("target"))
               .where(~F.regexp_replace("target", ":.*", "").rlike(OPEN_DOMAIN)))
    return (links.union(parents).where("host != '' and target != '' and host != target")
            .select(F.col("host").alias("source"), "target").distinct())


def spread(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank (kind, host, rank) over ``edges`` (kind, source, target).

    ``seeds`` (kind, host, share) hold where each kind of rank starts; shares sum to 1 per kind.
    """
    degree = edges.groupBy("kind", "source").agg(F.count("*").alias("links"))
    passed = saved(edges.join(degree, ["kind", "source"]).withColumnRenamed("source", "host"), "host_links")
    none = F.lit(0.0)
    start = saved(seeds.select("kind", "host", (F.col("share") * (1 - DAMPING)).alias("rank"), none.alias("before")),
                  "host_seeds")
    ranks = start
    # A host that is reached for the first time has changed, so ranks get as far as links do.
    while not ranks.where(F.abs(F.col("rank") - F.col("before")) > SETTLED * F.col("rank")).isEmpty():
        moved = passed.join(ranks, ["kind", "host"]).select(
            "kind", F.col("target").alias("host"), (F.col("rank") * DAMPING / F.col("links")).alias("rank"),
            none.alias("before"))
        held = ranks.select("kind", "host", none, "rank")
        ranks = saved(moved.union(start).union(held).groupBy("kind", "host")
                      .agg(F.sum("rank").alias("rank"), F.sum("before").alias("before")), "host_ranks")
    return ranks.drop("before")


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html): host, path, rule and verdict.

    ``rule`` is null where no rule fits; the verdict is then that of the host, and ``allow`` for
    hosts that neither trust nor distrust reaches, the empty host among them.
    """
    host, path = lower_ascii(url_part(F.col("url"), 1)), url_part(F.col("url"), 2)
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    judged = parts.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("by_rule"))
    votes = saved(judged.where("host != '' and by_rule is not null")
                  .groupBy(F.col("by_rule").alias("kind"), "host").agg(F.count("*").alias("urls")), "host_votes")
    total = votes.groupBy("kind").agg(F.sum("urls").alias("total"))
    seeds = votes.join(total, "kind").select("kind", "host", (F.col("urls") / F.col("total")).alias("share"))
    edges = saved(host_edges(parts), "host_edges")
    both = (edges.select(F.lit("allow").alias("kind"), "source", "target")
            .union(edges.select(F.lit("block"), "target", "source")))
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0))
    hosts = saved(spread(both, seeds).groupBy("host").agg(of("allow").alias("trust"), of("block").alias("distrust")),
                  "host_verdicts")
    return (judged.join(hosts, "host", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("by_rule", F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow"))
                    .alias("verdict"), "trust", "distrust"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's url."""
    return judge_urls(read_table(spark, sf_dir, "pages"))
