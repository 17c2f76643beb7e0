"""Allow and block rules for web addresses, looked up in a trie.

A rule names a host and a path, written together (``example.org/fr/``). It fits
an address on that host or any subdomain whose path starts with the rule's. The
trie's edges are host labels from the right (``org``, ``example``), then path
segments, so one walk along an address meets every rule that fits it. The
longest rule decides, whether it allows or blocks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Rules reach every executor as one broadcast trie; more than this many is refused.
MAX_RULES = 1_000_000

ALLOW, BLOCK = "allow", "block"

CRAWL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}


@dataclass(slots=True)
class Node:
    """Rules end at a node of the path part; ``labels`` leads on to subdomains."""

    labels: dict[str, Node] = field(default_factory=dict)
    segments: dict[str, Node] = field(default_factory=dict)
    rule: str | None = None
    verdict: str | None = None


def build_trie(rules: dict[str, str]) -> Node:
    """The trie of ``{host + path: 'allow' or 'block'}``. A path is whole segments: it
    starts and ends with a slash."""
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} are broadcast")
    root = Node()
    for rule, verdict in rules.items():
        host, slash, path = rule.partition("/")
        if not host or not slash or not rule.endswith("/") or verdict not in (ALLOW, BLOCK):
            raise ValueError(f"not a rule: {rule!r}: {verdict!r}")
        node = root
        for label in reversed(host.lower().split(".")):
            node = node.labels.setdefault(label, Node())
        for segment in (slash + path).split("/")[:-1]:
            node = node.segments.setdefault(segment, Node())
        node.rule, node.verdict = rule, verdict
    return root


def longest_rule(trie: Node, host: str, path: str) -> tuple[str | None, str | None]:
    """The longest rule that fits and its verdict; of two equally long, the one with the longer host."""
    best: Node | None = None
    segments = path.split("/")[:-1]
    node = trie
    for label in reversed(host.split(".")):
        node = node.labels.get(label)
        if node is None:
            break
        below = node
        for segment in segments:
            below = below.segments.get(segment)
            if below is None:
                break
            if below.rule and (best is None or len(below.rule) >= len(best.rule)):
                best = below
    return (best.rule, best.verdict) if best else (None, None)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to the next ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url",
               default: str = ALLOW) -> DataFrame:
    """``id_col, host, path, rule, verdict`` for every row of ``pages``.

    ``rule`` is null where none fits; the verdict is then ``default``. An address
    that is null or has no ``://`` has an empty host and path and so fits no rule.
    Repeated rows and null ids are judged like any other; other columns are not read.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def look_up(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        found = [longest_rule(trie.value, h, p) for h, p in zip(host, path)]
        return pd.DataFrame(found, columns=["rule", "verdict"], dtype=object)

    parts = pages.select(id_col, host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    judged = parts.withColumn("found", look_up("host", "path"))
    return judged.select(id_col, "host", "path", "found.rule",
                         F.coalesce("found.verdict", F.lit(default)).alias("verdict"))


def judge_pages_job(spark: SparkSession, tables_dir: str, rules: dict[str, str] | None = None) -> DataFrame:
    """Judge every crawled page's address by the crawl rules."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), rules or CRAWL_RULES)


# The same verdicts, rule by rule, for checking.
JUDGED_PAGES_SQL = """
WITH parts AS (
  SELECT page_id,
         translate(coalesce(regexp_extract(url, '^.*?://([^/?#]*)', 1, 's'), ''),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         coalesce(regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1, 's'), '') AS path
  FROM pages),
ruled AS (
  SELECT *, CASE
    WHEN ('.' || host) LIKE '%.example.net' AND path LIKE '/en/%' THEN 'example.net/en/'
    WHEN ('.' || host) LIKE '%.example.com' AND path LIKE '/de/%' THEN 'example.com/de/'
    WHEN ('.' || host) LIKE '%.org' AND path LIKE '/fr/%' THEN 'org/fr/'
    WHEN ('.' || host) LIKE '%.net' AND path LIKE '/%' THEN 'net/' END AS rule
  FROM parts)
SELECT page_id, host, path, rule,
       CASE WHEN rule IN ('net/', 'example.com/de/') THEN 'block' ELSE 'allow' END AS verdict
FROM ruled
"""
