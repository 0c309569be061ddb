"""Allow and block urls by host and path rules; the longest matching rule wins.

Rules form a trie: first over the host's labels from right to left, so that a
rule for ``example.com`` covers all its subdomains, then over the path's
segments. One walk along a url finds its longest rule, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rules in one broadcast trie, about 300 bytes each. More rules make more
#: tries, which are asked one after the other.
RULES_AT_ONCE = 500_000

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

Rule = tuple[str, str, str]


class _Node:
    """A place in the trie: what follows it, and the rules that end here.

    ``ends`` maps the unfinished last segment of a rule's path ('' if the
    path ends with a slash) to (verdict, rule).
    """

    __slots__ = ("labels", "segments", "ends")

    def __init__(self) -> None:
        self.labels: dict[str, _Node] = {}
        self.segments: dict[str, _Node] = {}
        self.ends: dict[str, tuple[str, str]] = {}


def build_trie(rules: Iterable[Rule]) -> _Node:
    """A trie of (verdict, host, path) rules; of equal rules, a block wins."""
    root = _Node()
    for verdict, host, path in rules:
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must say {ALLOW} or {BLOCK}, not {verdict!r}")
        node = root
        for label in reversed(host.translate(str.maketrans(_UPPER, _LOWER)).split(".") if host else []):
            node = node.labels.setdefault(label, _Node())
        *segments, rest = path.split("/")
        for segment in segments:
            node = node.segments.setdefault(segment, _Node())
        if node.ends.get(rest, (ALLOW,))[0] != BLOCK:
            node.ends[rest] = (verdict, host + path)
    return root


def longest_rule(root: _Node, host: str, path: str) -> tuple[int, int, str, str] | None:
    """Labels and characters matched, verdict and rule of the longest match; hosts count before paths."""
    found, node = _in_path(root, path, 0), root
    for depth, label in enumerate(reversed(host.split(".")), 1):
        node = node.labels.get(label)
        if node is None:
            break
        found = _in_path(node, path, depth) or found
    return found


def _in_path(node: _Node, path: str, depth: int) -> tuple[int, int, str, str] | None:
    found, at = None, 0
    while True:
        for rest, (verdict, rule) in node.ends.items():
            if path.startswith(rest, at) and (found is None or at + len(rest) >= found[1]):
                found = (depth, at + len(rest), verdict, rule)
        slash = path.find("/", at)
        node = node.segments.get(path[at:slash]) if slash >= 0 else None
        if node is None:
            return found
        at = slash + 1


def host_of(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else ''."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; '' without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


#: The longest rule of a url; structs compare field by field, so the greatest is the longest.
_FOUND = "struct<labels:int,characters:int,blocks:boolean,rule:string>"


def _matcher(shared):
    """A function from hosts and paths to their longest rule in a shared trie."""

    @F.pandas_udf(_FOUND)
    def match(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        root = shared.value
        rows = [longest_rule(root, h, p) or (-1, -1, ALLOW, None) for h, p in zip(hosts, paths)]
        found = pd.DataFrame(rows, columns=["labels", "characters", "blocks", "rule"])
        return found.assign(blocks=found["blocks"] == BLOCK)

    return match


def judge_urls(
    df: DataFrame,
    rules: list[Rule],
    id_col: str = "page_id",
    url_col: str = "url",
    default: str = ALLOW,
) -> DataFrame:
    """The verdict on every url: ``id_col``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` are (verdict, host, path). A rule fits its host and all
    subdomains, if the url's path starts with the rule's path. The rule with
    most host labels wins, then the one with the longest path, then a block.
    Urls without a fitting rule get a null rule and ``default``; so do null
    and empty urls and those without ``://``, unless a rule has neither host
    nor path. One row per input row: repeated rows and null ids stay, other
    columns are ignored, and an empty table gives an empty result.
    """
    context = df.sparkSession.sparkContext
    url = F.col(url_col).cast("string")
    parts = df.select(F.col(id_col).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"))
    found = [
        _matcher(context.broadcast(build_trie(rules[first : first + RULES_AT_ONCE])))("host", "path")
        for first in range(0, max(1, len(rules)), RULES_AT_ONCE)
    ]
    judged = parts.withColumn("found", F.greatest(*found) if len(found) > 1 else found[0])
    verdict = F.when(F.col("found.rule").isNull(), default).when(F.col("found.blocks"), BLOCK).otherwise(ALLOW)
    return judged.select(
        F.col("id").alias(id_col), "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict")
    )
