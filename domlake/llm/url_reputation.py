"""URL filters: fixed rules, and the reputation of hosts.

A host's reputation is its rate of good pages among those that were labelled.
Few labels say little, so rates are shrunk level by level: a suffix towards all
pages, a registered domain towards its suffix, a host towards its domain.  How
strongly is fitted to how much the rates of a level differ beyond chance.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labels under which countries register domains, as in example.co.uk.
COUNTRY_LABELS = ("ac", "co", "com", "edu", "go", "gob", "gouv", "gov", "gv", "mil", "ne", "net", "nom", "or", "org", "sch")


def host_and_path(url: Column) -> Column:
    """Host (ASCII letters in lower case) and path of a url as a struct.

    The host lies between the first ``://`` and the next ``/``, ``?`` or ``#``;
    the path ends at ``?`` or ``#``.  Without ``://`` both are empty.
    """
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.struct(F.translate(part(1), ascii_uppercase, ascii_lowercase).alias("host"), part(2).alias("path"))


def matching_rule(host: Column, path: Column, rules: Iterable[tuple[str, str]]) -> Column:
    """The longest of ``(rule, verdict)`` that fits, as a struct; null if none does.

    A rule ``example.com/en/`` fits that host and its subdomains where the path
    begins with ``/en/``.
    """
    fitting = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        fitting.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    none = F.lit(None).cast("struct<rule: string, verdict: string>")
    return F.coalesce(*fitting, none)


def _shrunk(groups: DataFrame, prior: Column) -> DataFrame:
    """``groups`` (good of n labelled pages) with the parameters a and b of each rate's beta posterior."""
    chance = prior * (1 - prior)
    apart = F.col("n") * (F.col("good") / F.col("n") - prior) ** 2 / chance
    seen = groups.where("n > 0").agg(F.sum(apart - 1).alias("excess"), F.sum(F.col("n") - 1).alias("room")).first()
    share = (seen["excess"] or 0.0) / (seen["room"] or 1)
    strength = 1 / min(max(share, 1e-3), 0.5) - 1
    return groups.withColumns({"a": F.col("good") + strength * prior, "b": F.col("n") - F.col("good") + strength * (1 - prior)})


def registered(host: Column, labels: Iterable[str] = COUNTRY_LABELS) -> Column:
    """The registered domain of a host and that domain's suffix, as a struct.

    A suffix is the last label, or the last two where one of ``labels`` stands
    before a country's two letters.  An IP address is a domain of its own; all
    addresses have the suffix ``[]``.
    """
    bare = F.regexp_replace(host, r"\.?(:[0-9]*)?$", "")
    address = bare.rlike(r"^([0-9]+(\.[0-9]+){3}|\[.*\])$")
    double = bare.rlike(rf"(^|\.)({'|'.join(labels)})\.[a-z]{{2}}$")
    last = lambda n: F.call_function("substring_index", bare, F.lit("."), -n)
    return F.struct(
        F.when(address, bare).otherwise(last(F.when(double, 3).otherwise(2))).alias("domain"),
        F.when(address, "[]").otherwise(last(F.when(double, 2).otherwise(1))).alias("suffix"),
    )


def reputations(pages: DataFrame, z: float = 2.0, labels: Iterable[str] = COUNTRY_LABELS) -> DataFrame:
    """For each host its labelled pages, shrunken rate of good ones, and that rate's bounds.

    ``pages`` has a row per page: host, and good (true, false or null where not
    labelled).  The bounds lie ``z`` standard deviations of the posterior apart
    from its mean.  ``labels`` are those that ``registered`` takes.
    """
    hosts = pages.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.sum(F.col("good").cast("int")), F.lit(0)).alias("good"))
    hosts = hosts.select("*", registered(F.col("host"), labels).alias("_r")).select("*", "_r.*").drop("_r")
    add = [F.sum("n").alias("n"), F.sum("good").alias("good")]
    total = hosts.agg(*add).first()
    overall = F.lit(((total["good"] or 0) + 0.5) / ((total["n"] or 0) + 1))
    rate = F.col("a") / (F.col("a") + F.col("b"))
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*add), overall).select("suffix", rate.alias("prior"))
    domains = hosts.groupBy("suffix", "domain").agg(*add).join(suffixes, "suffix")
    domains = _shrunk(domains, F.col("prior")).select("domain", rate.alias("prior"))
    found = _shrunk(hosts.join(domains, "domain"), F.col("prior"))
    spread = z * F.sqrt(rate * (1 - rate) / (F.col("a") + F.col("b") + 1))
    return found.select("host", "n", rate.alias("rate"), (rate - spread).alias("low"), (rate + spread).alias("high"))


def judge(pages: DataFrame, rules: Iterable[tuple[str, str]], min_good: float = 0.5) -> DataFrame:
    """``pages`` with rule and verdict (allow or block).

    ``pages`` has host, path and good as ``reputations`` takes them.  Where no
    rule fits, a page is blocked if its host's rate of good pages is surely
    below ``min_good``.
    """
    blocked = reputations(pages).where(F.col("high") < min_good).select(F.col("host").alias("_blocked"))
    joined = pages.drop("rule", "verdict").join(blocked, F.col("host") == F.col("_blocked"), "left")
    own = F.when(F.col("_blocked").isNull(), "allow").otherwise("block")
    fitting = joined.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    return fitting.withColumns({"rule": F.col("_rule.rule"), "verdict": F.coalesce("_rule.verdict", own)}).drop("_rule", "_blocked")
