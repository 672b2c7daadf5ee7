"""Allow and block verdicts for urls: rules first, then trust and distrust spread over host links.

Rules name a host with all its subdomains and the beginning of a path; the
longest one that fits decides.  Urls without a rule take the verdict of their
host.  Hosts are the nodes of a graph: absolute links in pages, and every host
with the domain above it.  Trust walks along links from the hosts whose pages
rules allow (a trusted host vouches for what it links to); distrust walks
against them from the hosts whose pages rules block (who links to blocked hosts
is suspect).  Both are personalised PageRanks, computed in one loop of joins and
sums, until next to no weight is on its way.  A host is blocked when its distrust exceeds its trust by ``margin``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.links import free_shuffles
from revlens.operators.tables import apart, materialize
from revlens.session import prepare

#: (verdict, host, beginning of the path)
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
DAMPING = 0.85
#: The walks end when less than this share of the seeds' weight is still on its way.
TOLERANCE = 0.01
#: Steps between two looks at what is left.
STEPS = 4
#: Links for each task of a step: steps are many, and tasks without work leave files and records too.
TASK_LINKS = 50_000
MARGIN = 1.0

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path of a url; both empty for null and for text without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), _CAPITALS, _SMALL)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _domains(host: Column) -> Column:
    """The host and every domain above it: a.b.c, b.c, c."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def _host_links(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """(from_host, to_host, pages) of absolute links, and of each host with the domains above it."""
    linked = pages.select(F.col("host").alias("from_host"), F.explode("links").alias("to_host"), F.lit(1).alias("n"))
    domains = hosts.where("host <> ''").select(F.filter(_domains(F.col("host")), lambda d: F.instr(d, ".") > 0).alias("d"))
    above = domains.select(
        F.explode(F.transform(F.sequence(F.lit(1), F.greatest(F.size("d") - 1, F.lit(1))), lambda i: F.struct(
            F.get("d", i - 1).alias("from_host"), F.get("d", i).alias("to_host")))).alias("e")
    ).select("e.*").where("to_host IS NOT NULL").distinct().withColumn("n", F.lit(1))
    both = above.unionByName(above.select(F.col("to_host").alias("from_host"), F.col("from_host").alias("to_host"), "n"))
    every = linked.unionByName(both).where("from_host <> to_host AND from_host <> '' AND to_host <> ''")
    return every.groupBy("from_host", "to_host").agg(F.sum("n").cast("double").alias("n"))


def propagate(links: DataFrame, seeds: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """(kind, host, score) of two personalised PageRanks.

    ``links`` has from_host, to_host and a weight n.  ``seeds`` has kind, host and a
    positive weight; "trust" walks along links, "distrust" against them.  What
    reaches a host without onward links ends there.  The scores of a kind lack less
    than ``tolerance`` in total.  No seeds, no scores.
    """
    steps = links.select(F.lit("trust").alias("kind"), F.col("from_host").alias("host"), F.col("to_host").alias("next"), "n").unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("to_host").alias("host"), F.col("from_host").alias("next"), "n")
    )
    out = steps.groupBy("kind", "host").agg(F.sum("n").alias("out"))
    steps = materialize(steps.join(apart(out), ["kind", "host"]).select("kind", "host", "next", (F.col("n") / F.col("out")).alias("share")))
    tasks = steps.count() // TASK_LINKS + 1
    steps = materialize(steps.coalesce(tasks))
    total = seeds.groupBy("kind").agg(F.sum("weight").alias("total"))
    weight = F.col("weight") / F.col("total")
    # Each host keeps a part of the weight that reaches it and passes the rest on.
    moving = materialize(seeds.join(total, "kind").select("kind", "host", weight.alias("moving")).coalesce(tasks))
    reached, left = [moving], damping
    while left > tolerance:
        for _ in range(STEPS):
            passed = (F.col("share") * F.col("moving") * damping).alias("moving")
            onward = steps.join(moving, ["kind", "host"]).select("kind", F.col("next").alias("host"), passed)
            moving = materialize(onward.groupBy("kind", "host").agg(F.sum("moving").alias("moving")).coalesce(tasks))
            reached.append(moving)
        free_shuffles(steps.sparkSession)
        still = moving.agg(*(F.sum(F.when(F.col("kind") == kind, F.col("moving"))) for kind in ("trust", "distrust"))).first()
        left = max(part or 0 for part in still) * damping
    return reduce(DataFrame.unionByName, reached).groupBy("kind", "host").agg((F.sum("moving") * (1 - damping)).alias("score"))


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, margin: float = MARGIN, tolerance: float = TOLERANCE
) -> DataFrame:
    """Every page with host, path, the rule that decides (or null), verdict, trust and distrust.

    ``pages`` has page_id, url and html.  Null urls and text without ``://`` have
    an empty host and path, which no rule and no link reaches: they are allowed.
    Hosts that neither walk reaches are allowed too.  Repeated pages count as
    often as they stand; other columns are ignored.
    """
    spark = pages.sparkSession
    prepare(spark)
    host, path = host_and_path(F.col("url"))
    links = F.array_distinct(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(_LINK), 1))
    parsed = materialize(
        pages.select("page_id", host.alias("host"), path.alias("path"), F.transform(links, lambda h: F.translate(h, _CAPITALS, _SMALL)).alias("links"))
    )
    hosts = materialize(parsed.groupBy("host").agg(F.count("*").alias("pages")))
    table = spark.createDataFrame(list(rules), "decision string, domain string, start string")
    fitting = (
        hosts.where("host <> ''").select("host", F.explode(_domains(F.col("host"))).alias("domain")).join(table, "domain")
        .groupBy("host").agg(F.collect_list(F.struct(
            F.length(F.concat("domain", "start")).alias("length"), F.length("domain").alias("depth"),
            F.concat("domain", "start").alias("rule"), "decision", "start")).alias("rules"))
    )
    own = F.array_max(F.filter("rules", lambda r: F.col("path").startswith(r["start"])))
    # A host's rules are at most one for each domain above it and path: a short list beside each page.
    ruled = materialize(parsed.drop("links").join(apart(fitting), "host", "left").withColumn("own", own).drop("rules"))
    seeds = ruled.where("own IS NOT NULL").groupBy(
        F.when(F.col("own.decision") == "allow", "trust").otherwise("distrust").alias("kind"), "host"
    ).agg(F.count("*").cast("double").alias("weight"))
    scores = propagate(_host_links(parsed, hosts), seeds, tolerance=tolerance)
    per_host = scores.groupBy("host").agg(
        *(F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind) for kind in ("trust", "distrust"))
    )
    found = ruled.join(apart(per_host), "host", "left").fillna(0.0, ["trust", "distrust"])
    by_host = F.when(F.col("distrust") > F.col("trust") * margin, "block").otherwise("allow")
    return found.select(
        "page_id", "host", "path", F.col("own.rule").alias("rule"), F.coalesce("own.decision", by_host).alias("verdict"), "trust", "distrust"
    )


def run_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict of every page's url."""
    return judge_urls(spark.read.parquet(f"{base_dir}/pages.parquet"))
