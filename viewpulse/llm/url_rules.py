"""Allow and block rules for web addresses.

A rule is ``host/path``: it fits its host and all subdomains when the path
begins with the rule's; ``*`` in the path stands for any characters.  Each
rule is filed under the rarest of its literal tokens.  An address is cut into
tokens once, these fetch the few rules that can fit at all, and only those run
their regular expression.  Cost per address therefore hardly depends on the
number of rules.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(r"[a-z0-9]+")


class Rule(NamedTuple):
    verdict: str
    pattern: str


def _tokens(rule: Rule) -> list[str]:
    """Literal tokens that every fitting address holds whole: those with no ``*`` beside them and not at an open end."""
    return [m[0] for m in _TOKEN.finditer(rule.pattern)
            if m.end() < len(rule.pattern) and rule.pattern[m.end()] != "*" and rule.pattern[m.start() - 1:m.start()] != "*"]


class RuleIndex:
    """Rules by their rarest token; the longest fitting rule decides, the first of equally long ones."""

    def __init__(self, rules: Iterable[Rule]):
        self.rules = list(dict.fromkeys(rules))
        uses = Counter(token for rule in self.rules for token in set(_tokens(rule)))
        self.by_token: dict[str, list[int]] = defaultdict(list)
        self.anywhere: list[int] = []
        self.expressions = []
        for i, rule in enumerate(self.rules):
            host, slash, path = rule.pattern.partition("/")
            path = ".*".join(re.escape(part) for part in path.split("*"))
            self.expressions.append(re.compile(rf"(?:[^/]*\.)?{re.escape(host)}(?:/{path}{'' if slash else '|$'})", re.DOTALL))
            tokens = _tokens(rule)
            place = self.by_token[min(tokens, key=lambda t: (uses[t], -len(t), t))] if tokens else self.anywhere
            place.append(i)

    def match(self, host: str, path: str) -> Rule | None:
        address = host + path
        fetched = {i for token in set(_TOKEN.findall(address)) for i in self.by_token.get(token, ())}.union(self.anywhere)
        fits = [i for i in fetched if self.expressions[i].match(address)]
        return self.rules[min(fits, key=lambda i: (-len(self.rules[i].pattern), i))] if fits else None


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: Iterable[Rule], url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule (null if none fits) and verdict (that of the rule, else ``otherwise``).

    Columns of these names are replaced.  Null addresses, and texts that are
    none, have an empty host and path, which no rule with a host fits.  The
    rules travel with the tasks: the list given is one the driver can hold.
    """
    index = RuleIndex(rules)

    @F.pandas_udf("rule string, verdict string")
    def judge(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        found = [index.match(h, p) for h, p in zip(host, path)]
        return pd.DataFrame({"rule": [r.pattern if r else None for r in found],
                             "verdict": [r.verdict if r else otherwise for r in found]})

    host, path = url_parts(F.col(url_col))
    judged = pages.withColumns({"host": host, "path": path}).withColumn("_judged", judge("host", "path"))
    return judged.withColumns({"rule": F.col("_judged.rule"), "verdict": F.col("_judged.verdict")}).drop("_judged")
