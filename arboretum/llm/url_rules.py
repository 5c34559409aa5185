"""Allow and block decisions for URLs from pattern rules, looked up by their rarest token.

A rule is a regular expression with the literal tokens that any fitting URL must
contain. Each rule is filed under the one of its tokens that fewest URLs have. A
URL's own tokens fetch the rules worth trying, and only those run their expression.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SEPARATORS = "[^0-9a-z]+"


@dataclass(frozen=True)
class Rule:
    """What to do with URLs whose host and path, or query, fit a pattern.

    tokens: lower-case runs of letters and digits that stand whole in every fitting URL.
    Rules of a higher rank win over others; within a rank the longest name wins.
    """

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int = 0


def site_rule(site: str, verdict: str) -> Rule:
    """A rule for a host with all its subdomains and the start of a path, like ``example.com/en/``."""
    tokens = re.split(_SEPARATORS, site.lower())
    # A path may go on after the rule's end, so its last token need not stand whole.
    whole = [t for t in tokens[:-1] if t]
    return Rule(site, verdict, rf"^(?:[^/?#]*\.)?{re.escape(site)}", tuple(whole), 1)


SITE_RULES = (
    site_rule("com/", "allow"),
    site_rule("example.com/en/", "block"),
    site_rule("www.example.com/en/", "allow"),
    site_rule("net/es/", "block"),
    site_rule("net/fr/", "block"),
)
# Pages that repeat others or hold no text of their own.
PAGE_RULES = (
    Rule("campaign link", "block", r"[?&]utm_[a-z]+=", ("utm",)),
    Rule("session link", "block", r"[?&](?i:phpsessid)=", ("phpsessid",)),
    Rule("print view", "block", r"[?&/]print(?:[=/?&#]|$)", ("print",)),
    Rule("login page", "block", r"/login(?:[/?#.]|$)", ("login",)),
    Rule("search page", "block", r"/search(?:[/?#.]|$)", ("search",)),
    Rule("shopping cart", "block", r"/cart(?:[/?#.]|$)", ("cart",)),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(url: Column) -> Column:
    """The distinct tokens of a URL, and an empty one, under which rules without tokens are filed."""
    return F.array_union(F.split(F.lower(url), _SEPARATORS), F.array(F.lit("")))


def index_rules(urls: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """The rules with the token each is filed under: its rarest in ``urls``, counted over all of them."""
    spark = urls.sparkSession
    table = spark.createDataFrame([(r.name, r.verdict, r.pattern, list(r.tokens) or [""], r.rank) for r in rules],
                                  "name string, verdict string, pattern string, tokens array<string>, rank int")
    pairs = table.select("name", F.explode("tokens").alias("token"))
    seen = (urls.select(F.explode(_tokens(F.col("url"))).alias("token")).join(pairs.select("token").distinct(), "token", "left_semi")
            .groupBy("token").agg(F.count("*").alias("n")))
    rarest = pairs.join(seen, "token", "left").groupBy("name").agg(F.min(F.struct(F.coalesce("n", F.lit(0)), "token"))["token"].alias("token"))
    return table.drop("tokens").join(rarest, "name")


def filter_urls(pages: DataFrame, rules: tuple[Rule, ...] = SITE_RULES + PAGE_RULES) -> DataFrame:
    """Add host, path, rule (name of the deciding rule), rule_rank and verdict to every row of ``pages``.

    Each distinct URL is judged once. A URL that no rule fits is allowed, with NULL as its
    rule; so is a NULL one or one without ``://``, whose host and path are empty. Repeated rows
    are judged alike, and columns named like the added ones are replaced.
    """
    added = ("host", "path", "rule", "rule_rank", "verdict")
    pages = pages.drop(*added)
    urls = pages.select("url").where("url is not null").distinct()
    index = index_rules(urls, rules)
    target = F.concat(url_host(F.col("url")), F.regexp_extract("url", r"(?s)^.*?://[^/?#]*(.*)$", 1))
    tried = urls.select("url", target.alias("target"), F.explode(_tokens(F.col("url"))).alias("token")).join(index, "token")
    winner = F.max(F.struct("rank", F.length("name").alias("length"), "name", "verdict")).alias("winner")
    decided = tried.where(F.regexp_like("target", F.col("pattern"))).groupBy("url").agg(winner)
    return pages.join(decided, "url", "left").select(
        *pages.columns, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
        F.col("winner.name").alias("rule"), F.col("winner.rank").alias("rule_rank"),
        F.coalesce("winner.verdict", F.lit("allow")).alias("verdict"))
