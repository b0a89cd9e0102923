"""URL filtering by rules and by the reputation of hosts.

A host's share of good pages is estimated from labelled pages.  Hosts with
few labels lean on their registered domain, domains on their suffix, and
suffixes on all pages, each through a beta prior whose weight is estimated
from how much the rates differ at that level.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickguard.session import reusable

#: Each level with the one that supplies its prior.
LEVELS = (("suffix", "everything"), ("domain", "suffix"), ("host", "domain"))

#: Suffixes of two labels under which sites register their domains.
TWO_LABEL_SUFFIXES = (
    "ac.jp", "ac.nz", "ac.uk", "ac.za", "co.id", "co.il", "co.in", "co.jp", "co.kr", "co.nz", "co.th", "co.uk", "co.za",
    "com.ar", "com.au", "com.br", "com.cn", "com.co", "com.hk", "com.mx", "com.my", "com.pl", "com.sg", "com.tr",
    "com.tw", "com.ua", "com.vn", "edu.au", "edu.cn", "gov.au", "gov.br", "gov.cn", "gov.in", "gov.uk", "ne.jp",
    "net.au", "net.br", "net.cn", "net.nz", "or.jp", "or.kr", "org.au", "org.br", "org.cn", "org.nz", "org.uk", "org.za")


def with_url_parts(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty without a url or a ``://`` in it."""
    url = F.coalesce("url", F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), ascii_uppercase, ascii_lowercase)
    return pages.withColumns({"host": host, "path": F.regexp_extract(url, pattern, 2)})


def matching_rule(rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits ``host`` and ``path``, else null.

    A rule is (host, path start, verdict).  It fits its host and all
    subdomains of it.  Of equally long rules the one with the longer host wins.
    """
    text = verdict = F.lit(None).cast("string")
    for host, path, what in sorted(rules, key=lambda r: (len(r[0] + r[1]), len(r[0]))):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        text, verdict = F.when(fits, host + path).otherwise(text), F.when(fits, what).otherwise(verdict)
    return text, verdict


def host_reputation(outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """Bounds for the share of good pages: (host, n, rate, low, high), one row per host in ``outcomes``.

    ``outcomes`` has ``host`` and ``good``: 1, 0, or null where nobody judged
    the page.  Hosts without judged pages get the estimate of their domain.
    ``low`` and ``high`` are ``z`` posterior standard deviations away.
    """
    labels = F.split("host", r"\.")

    def last(n: Column) -> Column:
        return F.array_join(F.slice(labels, -F.least(F.size(labels), n), n), ".")

    in_suffix = F.when(last(F.lit(2)).isin(*TWO_LABEL_SUFFIXES), 2).otherwise(1)
    counts = reusable(outcomes.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(
        F.sum(F.col("good").cast("long")), F.lit(0)).alias("k")).select(
        "*", last(in_suffix + 1).alias("domain"), last(in_suffix).alias("suffix"), F.lit("").alias("everything")))
    overall = counts.agg(((F.sum("k") + 1) / (F.sum("n") + 2)).alias("rate")).first().rate or 0.5
    above = counts.select("everything").distinct().withColumn("rate", F.lit(overall))
    for level, parent in LEVELS:
        groups = counts.groupBy(level, parent).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        weight = _prior_weight(groups)
        total = F.col("n") + weight
        groups = groups.join(above.withColumnRenamed("rate", "prior"), parent).withColumn(
            "rate", (F.col("k") + F.col("prior") * weight) / total)
        above = groups.select(level, "rate")
    spread = z * F.sqrt(F.col("rate") * (1 - F.col("rate")) / (total + 1))
    return groups.select("host", "n", "rate", (F.col("rate") - spread).alias("low"),
                         (F.col("rate") + spread).alias("high"))


def _prior_weight(groups: DataFrame) -> float:
    """Pages that the prior counts for, by the method of moments for beta-binomial groups."""
    s = groups.where("n > 0").agg(
        F.count("*").alias("m"), F.sum("n").cast("double").alias("n"), F.sum("k").cast("double").alias("k"),
        F.sum(F.col("n").cast("double") * F.col("n")).alias("nn"),
        F.sum(F.col("k").cast("double") * F.col("k") / F.col("n")).alias("kk")).first()
    if s.m < 2 or not 0 < s.k < s.n:
        return 2.0
    mean = s.k / s.n
    unit = mean * (1 - mean)
    free = s.n - s.nn / s.n - (s.m - 1)
    alike = (s.kk - s.n * mean ** 2 - unit * (s.m - 1)) / (unit * free) if free > 0 else 0.5
    alike = min(max(alike, 0.001), 0.9)
    return (1 - alike) / alike


def page_text(html: Column) -> Column:
    """Readable text of a page: no scripts, styles, navigation, comments or tags; null stays null."""
    # What is never closed reaches to the end, so that no place is searched more than once.
    hidden = r"(?is)<(script|style|nav)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
    text = F.regexp_replace(F.regexp_replace(html, hidden, " "), "<[^<>]*>", " ")
    for name, letter in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "), ("&amp;", "&")):
        text = F.replace(text, F.lit(name), F.lit(letter))
    return text


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], outcome: str | None = None,
               least_good: float = 0.5) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block); columns of these names are replaced.

    A rule decides where one fits.  Of the pages without a rule, those are
    blocked whose host very likely has less than ``least_good`` good pages.
    The column ``outcome`` says of each page whether it is good: 1, 0, or
    null where nobody knows.  Without it, pages decided by a rule for a whole
    host are the labelled outcomes; a rule for some paths says nothing about
    the host's other pages.  Pages without a url, or without ``://`` in it,
    have an empty host and share its reputation; an empty table stays empty.
    """
    rule, decided = matching_rule(rules)
    judged = with_url_parts(pages).withColumn("rule", rule).withColumn("verdict", decided)
    good = F.col(outcome) if outcome else F.when(
        F.col("rule").rlike("^[^/]*/?$"), (F.col("verdict") == "allow").cast("int"))
    hosts = host_reputation(judged.select("host", good.alias("good"))).select(
        "host", F.when(F.col("high") < least_good, "block").otherwise("allow").alias("_by_host"))
    return judged.join(hosts, "host", "left").withColumn("verdict", F.coalesce("verdict", "_by_host")).select(
        *judged.columns)
