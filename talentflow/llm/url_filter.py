"""Judging web addresses by host rules and a weighted vocabulary.

One automaton finds every vocabulary term in a whole address at once, its query and
fragment included. Terms count only as whole words, each once. An address is rejected
when their weights reach a limit: one strict term does, two telling ones do, and one
of these with a word that is also common elsewhere. Explicit rules for hosts and paths
come first.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIMIT = 4
# Words that mark a site as unwanted by themselves.
STRICT_TERMS = ("bukkake", "camgirls", "casino", "cialis", "escort", "escorts", "hentai", "milf", "porn", "porno", "pornography",
                "sportsbook", "viagra", "warez", "xvideos", "xxx")
# Words that are rare on other sites.
TELLING_TERMS = ("baccarat", "bets", "betting", "blackjack", "bookmaker", "casinos", "erotic", "erotica", "fetish", "gambling", "jackpot",
                 "keygen", "kamagra", "levitra", "lottery", "nude", "nudes", "payday", "pharma", "phentermine", "pills", "poker", "replica",
                 "roulette", "sex", "sexy", "slots", "spam", "steroids", "stripper", "topless", "torrent", "torrents", "tramadol")
# Words that are common on other sites too.
COMMON_TERMS = ("adult", "adults", "bet", "bonus", "cams", "cheap", "crack", "cracked", "dating", "discount", "free", "girls", "instant",
                "loan", "loans", "naked", "online", "pill", "singles", "webcam")
WEIGHTS = dict.fromkeys(COMMON_TERMS, 1) | dict.fromkeys(TELLING_TERMS, 3) | dict.fromkeys(STRICT_TERMS, LIMIT)
ADDRESS = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
UPPER_TO_LOWER = {i: i + 32 for i in range(65, 91)}


def split_address(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path; both empty without a ``://``."""
    found = ADDRESS.search(url or "")
    return (found[1].translate(UPPER_TO_LOWER), found[2]) if found else ("", "")


class AddressJudge:
    """``rules`` maps ``host/path`` to a verdict; it fits the host with its subdomains and all longer paths."""

    def __init__(self, rules: dict[str, str]):
        self.rules: dict[str, list[tuple[str, str]]] = {}
        for rule in sorted(rules, key=len, reverse=True):
            self.rules.setdefault(rule[:rule.index("/")], []).append((rule[rule.index("/"):], rules[rule]))
        self.terms = ahocorasick.Automaton()
        for term, weight in WEIGHTS.items():
            self.terms.add_word(term, (term, weight))
        self.terms.make_automaton()

    def rule(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest fitting rule and its verdict."""
        labels, fitting = host.split("."), []
        for i in range(len(labels)):
            domain = ".".join(labels[i:])
            fitting += [(domain + start, verdict) for start, verdict in self.rules.get(domain, []) if path.startswith(start)]
        return max(fitting, key=lambda r: len(r[0]), default=None)

    def weight(self, address: str) -> int:
        """The summed weights of the different terms that stand as whole words."""
        text = unquote(address).translate(UPPER_TO_LOWER)
        found = {}
        for last, (term, weight) in self.terms.iter(text):
            first = last - len(term) + 1
            if not (text[first - 1:first].isalnum() or text[last + 1:last + 2].isalnum()):
                found[term] = weight
        return sum(found.values())

    def judge(self, url: str | None) -> tuple[str, str, str | None, str]:
        host, path = split_address(url)
        if ruled := self.rule(host, path):
            return host, path, *ruled
        return host, path, None, "block" if self.weight(url or "") >= LIMIT else "allow"


def judge_addresses(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Adds host, path, rule (null if none fits) and verdict (allow or block) to every row of ``pages`` (url).

    An address without ``://`` has an empty host and path, and is judged by its words. A null one is allowed. Columns of these
    four names are replaced.
    """

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judged(urls: pd.Series) -> pd.DataFrame:
        judge = AddressJudge(rules)
        return pd.DataFrame([judge.judge(u) for u in urls], columns=["host", "path", "rule", "verdict"], dtype=object)

    found = pages.withColumn("_judged", judged(F.col("url")))
    return found.withColumns({c: F.col(f"_judged.{c}") for c in ("host", "path", "rule", "verdict")}).drop("_judged")
