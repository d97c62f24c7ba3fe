"""Allow and block rules for URLs, matched through a trie.

A rule names a host and a path.  It fits its host and every subdomain, and
every path that starts with the rule's path.  The longest fitting rule decides;
URLs that no rule fits get the default verdict.

The trie has one level per host label, read from the right (``com``,
``example``, ``www``), and below each host one level per path segment.  It is
built on the driver from the given rules, at most ``MAX_RULES`` of them, and
shipped to the executors as a broadcast variable.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_RULES = 1_000_000


class Rule(NamedTuple):
    """One entry of a rule list; ``verdict`` is ``allow`` or ``block``."""

    verdict: str
    host: str
    path: str


@dataclass
class _PathNode:
    children: dict[str, "_PathNode"] = field(default_factory=dict)
    rule: Rule | None = None
    # Rules ending inside a segment, by that unfinished segment.
    partial: dict[str, Rule] = field(default_factory=dict)


@dataclass
class _HostNode:
    children: dict[str, "_HostNode"] = field(default_factory=dict)
    paths: _PathNode | None = None


def _segments(path: str) -> list[str]:
    """``/en/a`` -> ``/``, ``en/``, ``a``: only the last may lack its slash."""
    return path.replace("/", "/\n").removesuffix("\n").split("\n") if path else []


def _stronger(old: Rule | None, new: Rule) -> Rule:
    """Of two rules for the same host and path, a block wins."""
    return old if old is not None and old.verdict == "block" else new


class RuleTrie:
    """Finds the longest rule for a host and path."""

    def __init__(self, rules: Iterable[Rule]):
        self.root = _HostNode()
        for count, rule in enumerate(rules, 1):
            if count > MAX_RULES:
                raise ValueError(f"more than {MAX_RULES} rules; split the list or raise MAX_RULES")
            if rule.verdict not in ("allow", "block"):
                raise ValueError(f"unknown verdict: {rule.verdict}")
            self._add(rule)

    def _add(self, rule: Rule) -> None:
        host = self.root
        for label in reversed(rule.host.split(".")):
            host = host.children.setdefault(label, _HostNode())
        node = host.paths = host.paths or _PathNode()
        segments = _segments(rule.path)
        unfinished = segments.pop() if segments and not segments[-1].endswith("/") else None
        for segment in segments:
            node = node.children.setdefault(segment, _PathNode())
        if unfinished is None:
            node.rule = _stronger(node.rule, rule)
        else:
            node.partial[unfinished] = _stronger(node.partial.get(unfinished), rule)

    def _fitting(self, host: str, segments: list[str]) -> Iterator[Rule]:
        at: _HostNode | None = self.root
        for label in reversed(host.split(".")):
            at = at.children.get(label)
            if at is None:
                return
            node, depth = at.paths, 0
            while node is not None:
                if node.rule:
                    yield node.rule
                if depth == len(segments):
                    break
                for start, rule in node.partial.items():
                    if segments[depth].startswith(start):
                        yield rule
                node, depth = node.children.get(segments[depth]), depth + 1

    def match(self, host: str, path: str) -> Rule | None:
        """The longest fitting rule by characters; of equally long ones, that with the longer host."""
        return max(self._fitting(host, _segments(path)), default=None,
                   key=lambda r: (len(r.host) + len(r.path), len(r.host)))


_UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: str | None) -> tuple[str, str]:
    """Host and path of a URL; both empty for null and for text without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    for mark in "?#":
        rest = rest.partition(mark)[0]
    host, slash, path = rest.partition("/")
    return host.translate(_UPPER), slash + path


_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in ("host", "path", "rule", "verdict")])


def judge_urls(df: DataFrame, url_col: str, rules: Iterable[Rule], default: str = "allow",
               into: str = "judged") -> DataFrame:
    """Add the struct column ``into`` with host, path, rule and verdict of each URL.

    ``rule`` is the host and path of the deciding rule, null when none fits.
    A null URL, or one without ``://``, has an empty host and path, fits no rule
    and gets ``default``.  Every row is judged by itself, so repeated rows get
    equal verdicts and an empty table stays empty.
    """
    trie = df.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    @F.pandas_udf(_SCHEMA)
    def judge(urls: pd.Series) -> pd.DataFrame:
        rows = []
        for url in urls:
            host, path = split_url(url)
            rule = trie.value.match(host, path)
            rows.append((host, path, rule and rule.host + rule.path, rule.verdict if rule else default))
        return pd.DataFrame(rows, columns=_SCHEMA.names)

    return df.withColumn(into, judge(F.col(url_col)))
