"""Judge URLs by a few rules and a long list of unwanted pages.

Rules cover a host with its subdomains and all paths that start with theirs; the longest
that fits decides.  Where none does, the list decides: it blocks exactly its own pages,
however their address is written.  Nearly all pages are on no list, so a blocked Bloom
filter of the listed addresses passes them on in the scan.  Only possible hits are joined
with the list itself, which removes those that the filter let through by chance.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wardline.llm.bloom import in_filter
from wardline.operators.skew import join_grouped
from wardline.session import shared_dir

Rule = tuple[str, str, str]  # host, start of the path, block or allow

# The pages job's own rules.
PAGE_RULES: tuple[Rule, ...] = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def host_of(url: str) -> Column:
    """Host of a URL column: after the first :// up to /, ? or #, A-Z lower-cased; empty without ://."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: str) -> Column:
    """Path of a URL column: after the host up to ? or #; empty without ://."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _escape(found: re.Match) -> str:
    """An escaped letter, digit or one of -._~ as itself; other escapes in capitals."""
    character = chr(int(found[1], 16))
    return character if re.fullmatch(r"[A-Za-z0-9._~-]", character) else found[0].upper()


def canonical_url(url: str | None) -> str | None:
    """One spelling for all addresses of a page; null without a host.

    The scheme, user names, standard ports, a final dot of the host and the fragment are
    left out, the host is in lower case, needless escapes are undone and . and .. in the
    path are resolved.
    """
    _, found, rest = (url or "").partition("://")
    host, tail = re.match(r"([^/?#]*)([^#]*)", rest).groups()
    host = re.sub(r":(80|443)?$", "", host.rpartition("@")[2].lower()).rstrip(".")
    if not found or not host:
        return None
    path, mark, query = re.sub("%([0-9A-Fa-f]{2})", _escape, tail).partition("?")
    parts: list[str] = []
    for part in path.split("/")[1:]:
        if part == "..":
            parts[-1:] = []
        elif part != ".":
            parts.append(part)
    if path.endswith(("/.", "/..")):
        parts.append("")
    return f"{host}/{'/'.join(parts)}{mark}{query}"


@F.pandas_udf(StringType())
def _canonical(url: pd.Series) -> pd.Series:
    return url.map(canonical_url, na_action=None)


def _by_rule(rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The rule (host and path) that decides over columns host and path, and its verdict; null if none fits."""
    names, verdicts = [F.lit(None).cast("string")], [F.lit(None).cast("string")]
    # The longest first; of equals the longer host, then block.
    for host, path, verdict in sorted(rules, key=lambda r: (-len(r[0] + r[1]), -len(r[0]), r[2] != "block")):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        names.append(F.when(fits, host + path))
        verdicts.append(F.when(fits, verdict))
    return F.coalesce(*names), F.coalesce(*verdicts)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], unwanted: DataFrame, url: str = "url") -> DataFrame:
    """Append host, path, rule and verdict (block or allow) to `pages`.

    `rule` is the host and path of the rule that decided; null if none fits, and then
    column `url` of `unwanted` decides.  URLs that are null or without :// are allowed, with
    empty host and path.  Listed URLs may repeat; null ones count for nothing.  Columns of
    `pages` that bear the new names are replaced.  `pages` is read twice.
    """
    shared_dir(pages.sparkSession)
    listed = unwanted.select(_canonical("url").alias("_page")).where("_page IS NOT NULL").distinct().checkpoint()
    rows = pages.withColumns({"host": host_of(url), "path": path_of(url)})
    rule, verdict = _by_rule(rules)
    rows = rows.withColumns({"rule": rule, "verdict": verdict}).withColumn("_page", F.when(F.col("rule").isNull(), _canonical(url)))
    hit = F.col("_page").isNotNull() & in_filter(listed.select(F.xxhash64("_page").alias("key")))(F.xxhash64("_page"))
    found = join_grouped(rows.where(hit), listed.withColumn("_listed", F.lit("block")), ["_page"], "left")
    judged = rows.where(~hit).withColumn("_listed", F.lit(None).cast("string")).unionByName(found)
    return judged.withColumn("verdict", F.coalesce("verdict", "_listed", F.lit("allow"))).drop("_page", "_listed")


def judge_pages(pages: DataFrame, unwanted: DataFrame) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return judge_urls(pages.select("page_id", "url"), PAGE_RULES, unwanted).select("page_id", "host", "path", "rule", "verdict")
