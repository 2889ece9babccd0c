"""Quality rules for documents, and for the hosts that they come from.

``measures`` takes the counts that page rules need from a text with built-in
functions only.  ``reject_hosts`` turns the outcome of such a rule into a
verdict on each host: the failures of a host are summed, its failure rate is
shrunk towards the rate of all hosts (a beta prior fitted to them), and hosts
whose shrunken rate is surely above a limit are rejected with all their pages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BREAK = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once per row, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column, width: int = 3) -> Column:
    """Words inside windows of ``width`` words that occur at least twice in the text.

    The windows' hashes are sorted with their positions, which brings equal
    windows together; the positions of those that repeat give the words that
    they cover, overlaps counted once.
    """
    size = F.size(words)
    keys = F.transform(
        F.sequence(F.lit(0), size - width),
        lambda i: F.struct(F.xxhash64(*[F.get(words, i + k) for k in range(width)]).alias("key"), i.alias("at")),
    )

    def repeats(found):
        pairs = F.zip_with(found, F.slice(found, 2, size), lambda x, y: F.when(x["key"] == y["key"], F.array(x["at"], y["at"])))
        return F.sort_array(F.array_distinct(F.flatten(F.array_compact(pairs))))

    covered = lambda at: F.aggregate(
        at,
        F.struct(F.lit(-width).alias("last"), F.lit(0).alias("n")),
        lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(F.lit(width), i - s["last"])).alias("n")),
        lambda s: s["n"],
    )
    counted = _let(F.sort_array(keys), lambda found: covered(repeats(found)))
    return F.when(size <= width, F.lit(0)).otherwise(counted)


def measures(text: Column) -> Column:
    """Counts of a whole text as a struct of longs; a null text counts as empty.

    n_words (runs of characters other than space, tab and line ends),
    word_chars (their code points), n_symbols (``#*$%&|<>``), n_dup_lines
    (lines with a word that equal an earlier line), n_repeat_words (words in
    3-word windows that occur twice or more, the first included).
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return _let(
        F.array_remove(F.split(text, WORD_BREAK), ""),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
        ),
    )


def host_rates(outcomes: DataFrame, host: str, failed: str, z: float = 2.0) -> DataFrame:
    """Per host: pages, failures, and mean and lower bound of its shrunken failure rate.

    The prior is a beta distribution with the mean of all pages and the spread
    that the hosts' rates show beyond chance (method of moments).  ``z`` is the
    number of posterior standard deviations below the mean for the bound.
    Rows without a host or an outcome are left out.
    """
    bad = F.col(failed).cast("int")
    hosts = (
        outcomes.where(F.col(host).isNotNull() & F.col(failed).isNotNull())
        .groupBy(F.col(host).alias("host"))
        .agg(F.count(F.lit(1)).alias("pages"), F.sum(bad).alias("failures"))
    )
    total = hosts.agg(F.sum("pages").alias("n"), F.sum("failures").alias("bad"), F.count(F.lit(1)).alias("hosts")).first()
    if not total["n"]:
        mean, strength = 0.5, 2.0
    else:
        mean = (total["bad"] + 0.5) / (total["n"] + 1.0)
        rate = F.col("failures") / F.col("pages")
        spread = hosts.agg(
            F.sum(F.col("pages") * (rate - mean) ** 2).alias("seen"),
            F.sum(F.col("pages") * F.col("pages")).alias("squares"),
        ).first()
        chance = mean * (1 - mean)
        between = (spread["seen"] - (total["hosts"] - 1) * chance) / max(total["n"] - spread["squares"] / total["n"], 1.0)
        strength = min(max(chance / max(between, 1e-9) - 1, 2.0), 1000.0)
    a, b = F.col("failures") + mean * strength, F.col("pages") - F.col("failures") + (1 - mean) * strength
    shrunken = a / (a + b)
    return hosts.select(
        "host", "pages", "failures",
        shrunken.alias("rate"),
        (shrunken - z * F.sqrt(shrunken * (1 - shrunken) / (a + b + 1))).alias("rate_low"),
    )


def reject_hosts(pages: DataFrame, host: str, failed: str, max_rate: float = 0.5, out: str = "host_rejected") -> DataFrame:
    """``pages`` with ``out``: whether the page's host surely fails the rule more often than ``max_rate``.

    A page without a host is not rejected.  A column already named ``out`` is
    replaced.  ``pages`` is read three times, so store it first if it is costly.
    """
    rejected = host_rates(pages, host, failed).where(F.col("rate_low") > max_rate).select("host")
    marked = rejected.select(F.struct("host").alias("_rejected_host"))
    joined = pages.drop(out).join(marked, F.col(host) == F.col("_rejected_host.host"), "left")
    return joined.withColumn(out, F.col("_rejected_host").isNotNull()).drop("_rejected_host")
