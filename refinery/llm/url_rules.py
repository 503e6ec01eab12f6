"""Allow and block rules for URLs, with the longest fitting rule deciding.

A rule is a host and a path, such as ``example.net/en/``.  It fits its host and all subdomains, where the URL's path starts
with the rule's.  Rules form a trie: host labels from the last to the first, then path segments.  The trie is sent to
all tasks, and each URL walks it once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.runtime import new_workspace, ship_with_tasks

ship_with_tasks(__name__)

# The most rules of one trie: a few hundred MB in each Python worker.  Longer lists take one pass over the URLs for each trie.
TRIE_RULES = 500_000
# Rules for web pages where the caller has none: (rule, verdict).
PAGE_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))

# A node maps host labels or path segments to nodes.  Under PATHS a host's node has the paths of its rules.  Under ENDS a
# path's node has those rules that end there or within the next segment, by what they ask of its start, and under SIZES
# the lengths of these starts.
PATHS, ENDS, SIZES = "/paths", "/ends", "/sizes"


def build_trie(rules: dict[str, str]) -> dict:
    """The trie of ``rules`` (rule to verdict)."""
    trie: dict = {}
    for rule, verdict in rules.items():
        host, slash, path = rule.partition("/")
        node = trie
        for label in reversed(host.split(".")):
            node = node.setdefault(label, {})
        node = node.setdefault(PATHS, {})
        *segments, start = (slash + path).split("/")
        for segment in segments:
            node = node.setdefault(segment, {})
        node.setdefault(ENDS, {})[start] = (rule, verdict)
        node.setdefault(SIZES, set()).add(len(start))
    return trie


def host_paths(trie: dict, host: str) -> list[dict]:
    """The paths of all rules that fit a host."""
    node, found = trie, []
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        if PATHS in node:
            found.append(node[PATHS])
    return found


def rank(rule: str | None) -> tuple[int, int]:
    """Longer rules come first, of equally long ones that with the longer host."""
    return (len(rule), len(rule.partition("/")[0])) if rule else (-1, -1)


def longest_rule(paths: list[dict], path: str) -> tuple[str | None, str | None]:
    """The first by :func:`rank` of the rules, with its verdict, that a path fits; two Nones without any."""
    best = (None, None)
    for node in paths:
        for segment in path.split("/"):
            for size in node.get(SIZES, ()):
                end = node[ENDS].get(segment[:size])
                if end and rank(end[0]) > rank(best[0]):
                    best = end
            node = node.get(segment)
            if node is None:
                break
    return best


def parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for NULL and for text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, n), F.lit("")) for n in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def judge(pages: DataFrame, rules: Iterable[tuple[str, str]], default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``host``, ``path``, the deciding ``rule`` and the ``verdict`` of every URL, with the id.

    ``rules`` are pairs of a rule (host, ``/`` and the start of a path) and ``allow`` or ``block``.  Where no rule fits, ``rule``
    is NULL and the verdict is ``default``; this holds for NULL, empty and malformed URLs too.  A rule listed with both verdicts
    blocks.  Repeated rows and ids are
    judged row by row, other columns are ignored, and an empty table gives an empty result.
    """
    spark = pages.sparkSession
    host, path = parts(F.col(url_col))
    found = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"),
                         F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    clean = ((rule.partition("/")[0].lower() + "".join(rule.partition("/")[1:]), verdict) for rule, verdict in rules)
    rules = list(dict(sorted(set(clean))).items())
    folder = new_workspace(spark, "url-rules") if len(rules) > TRIE_RULES else None
    for at in range(0, len(rules), TRIE_RULES):
        if at:  # the trie before is done with
            found.write.parquet(f"{folder}/{at}")
            found = spark.read.parquet(f"{folder}/{at}")
        found = found.mapInArrow(_walk(spark.sparkContext.broadcast(build_trie(dict(rules[at:at + TRIE_RULES])))), found.schema)
    return found.withColumnRenamed("id", id_col)


def _walk(shared):
    """Replaces each row's rule by a longer one of the trie."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = shared.value
        for batch in batches:
            column = {name: batch.column(name).to_pylist() for name in ("host", "path", "rule", "verdict")}
            known = {host: host_paths(trie, host) for host in set(column["host"])}
            for i, (host, path) in enumerate(zip(column["host"], column["path"])):
                rule, verdict = longest_rule(known[host], path)
                if rank(rule) > rank(column["rule"][i]):
                    column["rule"][i], column["verdict"][i] = rule, verdict
            yield pa.record_batch([batch.column("id"), *(pa.array(column[c], pa.string()) for c in ("host", "path", "rule", "verdict"))],
                                  names=["id", "host", "path", "rule", "verdict"])
    return run


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page's URL judged by :data:`PAGE_RULES`."""
    return judge(spark.read.parquet(f"{folder}/pages.parquet"), PAGE_RULES)


PAGE_VERDICTS_SQL = r"""
WITH page AS (
  SELECT page_id,
         translate(coalesce(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 1, 's'), ''),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         coalesce(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 2, 's'), '') AS path
  FROM pages
), rule(host, start, verdict) AS (
  VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
)
SELECT page_id, any_value(p.host) AS host, any_value(p.path) AS path,
       arg_max(r.host || r.start, length(r.host || r.start)) AS rule,
       coalesce(arg_max(r.verdict, length(r.host || r.start)), 'allow') AS verdict
FROM page p LEFT JOIN rule r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.start)
GROUP BY page_id
"""
