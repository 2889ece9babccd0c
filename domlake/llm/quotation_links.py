"""Conversations from messages that quote each other.

Mail programs put ``>`` before each quoted line, once more for every reply.
Each passage that a message quotes is looked up among the whole texts that others
wrote, and line by line if it is only a part of one, which tells what the message
answers.  The conversation is then put in reply order, and the quotes are left out.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from domlake.workspace import checkpoint

MARKS = r"^(?: ?>)+"
BLOCK_BITS = 10


def quote_levels(text: Column) -> Column:
    """The lines of a text as structs: level (number of quote marks) and line without them."""
    return F.transform(
        F.split(F.coalesce(text, F.lit("")), "\r?\n"),
        lambda line: F.struct(
            F.length(F.translate(F.regexp_extract(line, MARKS, 0), " ", "")).alias("level"),
            F.regexp_replace(line, MARKS + " ?", "").alias("line"),
        ),
    )


def own_text(text: Column) -> Column:
    """A text without its quoted lines and the blank lines around them; null stays null."""
    own = F.filter(quote_levels(text), lambda x: x["level"] == 0)
    return F.when(text.isNotNull(), F.regexp_replace(F.array_join(F.transform(own, lambda x: x["line"]), "\n"), r"^\s+|\s+$", ""))


def _marks(text: Column) -> Column:
    """Hashes of what a text says itself and of the passages that it quotes once.

    own and lines are those of the own text as a whole and of its lines.
    passages are runs of quoted lines between own ones; ``all`` marks one more
    that joins them, as answers may stand between the lines of one message.  Case,
    white space and blank lines do not count, nor do line ends in whole texts.
    """
    plain = lambda line: F.trim(F.regexp_replace(F.lower(line), r"\s+", " "))
    lines = F.transform(quote_levels(text), lambda x: F.struct(x["level"].alias("level"), plain(x["line"]).alias("line")))
    whole = lambda lines: F.xxhash64(F.lit("whole"), F.array_join(lines, " "))
    each = lambda lines: F.transform(lines, lambda line: F.xxhash64(line))
    passage = lambda lines, joined: F.struct(
        F.lit(joined).alias("all"), F.size(lines).alias("n"), whole(lines).alias("whole"), (F.array().cast("array<long>") if joined else each(lines)).alias("lines")
    )
    of = lambda lines, level: F.transform(F.filter(lines, lambda x: x["level"] == level), lambda x: x["line"])

    def found(lines):
        # Own lines become empty ones, which part the passages.
        runs = F.split(F.array_join(F.transform(lines, lambda x: F.when(x["level"] == 0, "").otherwise(x["line"])), "\n"), "\n\n+")
        runs = F.filter(F.transform(runs, lambda run: F.array_remove(F.split(run, "\n"), "")), lambda run: F.size(run) > 0)
        passages = F.transform(runs, lambda run: passage(run, False))
        joined = F.when(F.size(runs) > 1, F.array(passage(of(lines, 1), True))).otherwise(F.array())
        return F.struct(whole(of(lines, 0)).alias("own"), each(of(lines, 0)).alias("lines"), F.concat(passages, joined).alias("passages"))

    return F.transform(F.array(F.filter(lines, lambda x: (x["level"] < 2) & (x["line"] != ""))), found)[0]


def _sources(written: DataFrame, quoted: DataFrame) -> DataFrame:
    """``quoted`` with the latest earlier message of the thread that wrote the mark, and how many earlier ones did.

    Messages are searched in blocks of numbers, and then the blocks before
    them, so that a line which a long thread repeats is not sorted in one task.
    """
    block = F.shiftright(F.col("message").cast("long"), BLOCK_BITS)
    rows = quoted.withColumn("wrote", F.lit(False)).unionByName(written.withColumn("wrote", F.lit(True)), allowMissingColumns=True)
    rows = rows.withColumn("block", block).withColumn("writer", F.when(F.col("wrote"), F.col("message")))
    key = ["thread", "mark", "block"]
    # A message's quotes sort before what it wrote itself.
    here = Window.partitionBy(*key).orderBy("message", "wrote").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("thread", "mark").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*key).agg(F.max("writer").alias("last"), F.count("writer").alias("n_last"))
    blocks = blocks.select(*key, F.max("last").over(before).alias("last"), F.coalesce(F.sum("n_last").over(before), F.lit(0)).alias("n_last"))
    found = rows.withColumns({"source": F.max("writer").over(here), "writers": F.count("writer").over(here)}).where(~F.col("wrote"))
    found = found.join(blocks, key).withColumns({"source": F.coalesce("source", "last"), "writers": F.col("writers") + F.col("n_last")})
    return found.where("source IS NOT NULL").select(*quoted.columns, "source", "writers")


def _parents(texts: DataFrame) -> DataFrame:
    """For each message that quotes an earlier one of its thread, that message.

    A quoted passage belongs to the latest earlier message with just that text.
    If there is none, those of its lines decide that the fewest messages wrote,
    so greetings and signatures do not.  The message with most of the quoted
    lines is answered; of equals, the latest.
    """
    marks = checkpoint(texts.where("thread IS NOT NULL AND message IS NOT NULL").select("thread", "message", _marks(F.col("text")).alias("m")))
    written = marks.select("thread", "message", F.explode(F.concat(F.array("m.own"), "m.lines")).alias("mark")).distinct()
    passages = marks.select("thread", "message", F.inline("m.passages")).distinct()
    one = lambda mark, part: F.struct(mark.alias("mark"), F.lit(part).alias("part"))
    entries = F.concat(F.array(one(F.col("whole"), False)), F.transform("lines", lambda x: one(x, True)))
    found = _sources(written, passages.select("thread", "message", "all", "n", "whole", F.inline(entries)))

    passage = ["thread", "message", "all", "n", "whole"]
    rank = F.when(F.col("part"), F.col("writers")).otherwise(0)
    votes = found.groupBy(*passage, "source", rank.alias("rank")).agg(F.count(F.lit(1)).alias("votes"))
    votes = votes.groupBy(*passage).agg(F.max_by("source", F.struct(-F.col("rank"), "votes", "source")).alias("source"))
    votes = votes.groupBy("thread", "message", "source").agg(F.max("all").alias("all"), F.sum("n").alias("n"))
    return votes.groupBy("thread", "message").agg(F.max_by("source", F.struct("all", "n", "source")).alias("parent"))


def _places(parents: DataFrame) -> DataFrame:
    """For each answering message its parent, the message that began it all, and the number of steps to that.

    Each pass doubles the steps that are known, so a chain of n replies takes
    log2(n) passes, and messages that have arrived leave the search.
    """
    moving = places = checkpoint(parents.select("*", F.col("parent").alias("root"), F.lit(1).alias("depth")))
    done = places.limit(0)
    while not moving.isEmpty():
        above = places.select("thread", F.col("message").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"))
        joined = checkpoint(moving.join(above, ["thread", "root"], "left"))
        done = done.union(joined.where("next IS NULL").select(places.columns))
        moving = joined.where("next IS NOT NULL").select("thread", "message", "parent", F.col("next").alias("root"), (F.col("depth") + F.col("more")).alias("depth"))
        places = done.union(moving)
    return places


def reply_order(messages: DataFrame, thread: str = "conv_id", message: str = "turn", text: str = "text") -> DataFrame:
    """``messages`` without quotes, each conversation in reply order.

    Adds root (the message that began the exchange), parent (the one answered)
    and depth (replies since the root), and sorts by thread, root, depth and
    message, so that each message follows the one it answers.  Messages that
    answer nothing known are roots.  ``message`` numbers a thread's messages by
    time; rows that repeat a number stay, and count as one message.  Rows with a
    null thread or number are roots too.  Columns named root, parent or depth are
    replaced.
    """
    places = _places(_parents(messages.select(F.col(thread).alias("thread"), F.col(message).alias("message"), F.col(text).alias("text"))))
    places = places.select(F.struct("thread", "message", "parent", "root", "depth").alias("_place"))
    kept = messages.drop(*{"root", "parent", "depth"} - {thread, message, text})
    same = (F.col(thread) == F.col("_place.thread")) & (F.col(message) == F.col("_place.message"))
    found = kept.join(places, same, "left").withColumns(
        {
            text: own_text(F.col(text)),
            "root": F.coalesce("_place.root", message),
            "parent": F.col("_place.parent"),
            "depth": F.coalesce("_place.depth", F.lit(0)),
        }
    )
    return checkpoint(found.drop("_place")).orderBy(thread, "root", "depth", message)
