"""URL filter: rules by hand, and host reputation for the pages that no rule covers.

Reputation is empirical Bayes.  Labelled page outcomes (blocked or not) are counted for
each host.  A host's blocked share is shrunk towards that of its registered domain, the
domain's towards its suffix and the suffix's towards all pages, each through a
beta-binomial prior as strong as the level's own spread allows.  A page is blocked where
the lower posterior bound of its host's share is above a limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.session import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: (verdict, host, path start)
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

#: Suffixes of two labels under which names are registered, beside all single labels.
SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn", "com.mx", "org.uk")


def url_host(url: Column) -> Column:
    """Lower-cased (A-Z) host: what stands between the first ``://`` and ``/``, ``?``, ``#`` or the end."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as a struct (``rule``, ``verdict``), or null.  Meant for lists kept by hand."""
    fitting = [
        F.when(
            ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(start)),
            F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, name, start in sorted(rules, key=lambda x: -len(x[1] + x[2]))
    ]
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _prior_strength(groups: DataFrame) -> float:
    """Pseudo-count of a beta-binomial prior over the groups' blocked shares, by moments.

    It is never above the number of labels that it rests on.
    """
    share = F.col("blocked") / F.col("labelled")
    labels, mean, spread, noise = (
        groups.where("labelled > 0")
        .agg(F.sum("labelled"), F.sum("blocked") / F.sum("labelled"), F.var_pop(share), F.avg(1 / F.col("labelled")))
        .first()
    )
    if not labels:
        return 1.0
    within = mean * (1 - mean)
    between = spread - within * noise
    most = float(min(1000, labels))
    return min(most, max(1.0, (within - spread) / between)) if between > 0 else most


def host_reputation(outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """Per host of ``outcomes`` (``host``, ``blocked``: true, false or null for no label), its shrunk blocked share.

    Returns ``host``, ``labelled``, ``blocked`` (counts), ``share`` (posterior mean) and
    ``bound`` (lower, ``z`` standard deviations below it).  Without any labels all shares are 0.
    """
    hosts = outcomes.groupBy("host").agg(F.count("blocked").alias("labelled"), F.count_if("blocked").alias("blocked"))
    last_two = F.substring_index("host", ".", -2)
    suffix = F.when(last_two.isin(*SUFFIXES), last_two).otherwise(F.substring_index("host", ".", -1))
    domain = F.when(last_two.isin(*SUFFIXES), F.substring_index("host", ".", -3)).otherwise(last_two)
    hosts = written(hosts.withColumns({"suffix": suffix, "domain": domain}), "hosts")

    counts = [F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")]
    domains = hosts.groupBy("suffix", "domain").agg(*counts)
    suffixes = domains.groupBy("suffix").agg(*counts)
    labelled, blocked = suffixes.agg(*counts).first()
    overall = blocked / labelled if labelled else 0.0

    def shrunk(parent: Column | float, strength: float) -> Column:
        return (F.col("blocked") + F.lit(strength) * parent) / (F.col("labelled") + strength)

    suffixes = suffixes.select("suffix", shrunk(F.lit(overall), _prior_strength(suffixes)).alias("suffix_share"))
    domains = domains.join(suffixes, "suffix").select("domain", shrunk(F.col("suffix_share"), _prior_strength(domains)).alias("domain_share"))
    strength = _prior_strength(hosts)
    share = shrunk(F.col("domain_share"), strength)
    known = hosts.join(domains, "domain").withColumn("share", share)
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("labelled") + strength + 1))
    return known.select("host", "labelled", "blocked", "share", F.greatest(F.lit(0.0), F.col("share") - z * deviation).alias("bound"))


def judge_urls(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    rules: list[tuple[str, str, str]] | None = None,
    blocked_label: Column | None = None,
    most_blocked: float = 0.5,
) -> DataFrame:
    """Verdict on every page: that of the longest rule fitting its url, else by its host's reputation.

    A rule (verdict, host, path start) fits its host and all subdomains.  ``blocked_label``
    is a boolean column of ``pages`` with labelled outcomes; left out, the pages that rules
    decide are the labels.  Returns ``id_col``, ``host``, ``path``, ``rule`` (host and path
    start, or null), ``verdict`` and ``bound`` (the host's lower bound).  A null url, or one
    without ``://``, has an empty host and path, which count as one more host.
    """
    rules = RULES if rules is None else rules
    parts = pages.select(
        F.col(id_col),
        url_host(F.col(url_col)).alias("host"),
        url_path(F.col(url_col)).alias("path"),
        (F.lit(None).cast("boolean") if blocked_label is None else blocked_label).alias("label"),
    ).withColumn("fits", matching_rule(F.col("host"), F.col("path"), rules))
    label = F.col("fits.verdict") == "block" if blocked_label is None else F.col("label")
    reputation = host_reputation(parts.select("host", label.alias("blocked"))).select("host", "bound")
    own = F.when(F.col("bound") > most_blocked, "block").otherwise("allow")
    return parts.join(reputation, "host").select(
        id_col, "host", "path", F.col("fits.rule").alias("rule"), F.coalesce("fits.verdict", own).alias("verdict"), "bound"
    )


def judged_pages(spark, data_dir: str) -> DataFrame:
    """Verdict on every url of the pages table."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
