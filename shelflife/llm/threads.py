"""Conversations rebuilt from messages that quote each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflife.llm.storage import checkpointed

SLICES = 1024
_MARKS = r"^(?:[ \t]{0,3}>)+"
_SENTENCE_END = r"(?<=[.!?…]) |(?<=[。！？])"


def normalised(text: Column) -> Column:
    """Text in lower case with single spaces, so that wrapped and trimmed quotes still match."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _body(lines: Column, least: int, most: int | None = None) -> Column:
    """Lines with ``least`` to ``most`` quote marks; deeper ones keep what is above ``least``."""
    kept = F.filter(lines, lambda x: (x["level"] >= least) & (F.lit(True) if most is None else x["level"] <= most))
    return F.array_join(F.transform(kept, lambda x: F.concat(F.repeat(F.lit(">"), x["level"] - least), F.lit(" "), x["line"])), "\n")


def _with_lines(messages: DataFrame) -> DataFrame:
    """Add ``quote_lines``, the text's lines (level, line), without those that say who wrote a quote."""
    line = F.split(F.coalesce("text", F.lit("")), r"\r?\n")
    marks = lambda x: F.length(F.regexp_replace(F.regexp_extract(x, _MARKS, 0), "[^>]", ""))
    lines = F.transform(line, lambda x: F.struct(marks(x).alias("level"), F.trim(F.regexp_replace(x, _MARKS, "")).alias("line")))
    introduces = lambda x, i: (x["level"] == 0) & x["line"].endswith(":") & (F.coalesce(F.try_element_at("quote_lines", i + 2)["level"], F.lit(0)) > 0)
    return messages.withColumn("quote_lines", lines).withColumn("quote_lines", F.filter("quote_lines", lambda x, i: ~introduces(x, i)))


def parsed_quotes(messages: DataFrame) -> DataFrame:
    """Add ``body`` (the text without quotes) and ``links``, the hashes to find originals by.

    Lines that start with '>' marks are quotes, as deep as they have marks. A last line before a
    quote that ends in a colon (who wrote what follows) goes as well. Each link has a kind:
    0 for a whole message with its own quotes, 1 for its own words alone, 2 for its first line.
    ``says`` holds the message's own hashes and ``quotes`` those of the passage it quotes.
    """
    out = _with_lines(messages)
    first = lambda level: F.try_element_at(F.filter("quote_lines", lambda x: (x["level"] == level) & (x["line"] != "")), F.lit(1))["line"]

    def hashes(level: int) -> Column:
        parts = [_body(F.col("quote_lines"), level), _body(F.col("quote_lines"), level, level), first(level)]
        keys = [F.when(normalised(p) != "", F.xxhash64(F.lit(kind), normalised(p))) for kind, p in enumerate(parts)]
        return F.array(*[F.struct(F.lit(kind).alias("kind"), key.alias("passage")) for kind, key in enumerate(keys)])

    own = F.array_join(F.transform(F.filter("quote_lines", lambda x: x["level"] == 0), lambda x: x["line"]), "\n")
    quoted = F.exists("quote_lines", lambda x: x["level"] > 0)
    return (out.withColumn("says", hashes(0)).withColumn("quotes", F.when(quoted, hashes(1)))
            .withColumn("body", F.trim(F.regexp_replace(own, r"^\s+|\s+$", ""))).drop("quote_lines"))


def passages(messages: DataFrame) -> DataFrame:
    """(message_id, sent, level, passage, size): every paragraph, line and sentence of each text.

    ``level`` counts the quote marks before it, ``passage`` is its hash and ``size`` its length.
    """
    lines = _with_lines(messages).withColumn("quote_lines", F.transform("quote_lines", lambda x: F.struct(x["level"], normalised(x["line"]).alias("line"))))
    above = lambda i: F.try_element_at("quote_lines", F.when(i > 0, i))
    goes_on = lambda x, i: F.coalesce((above(i)["level"] == x["level"]) & (above(i)["line"] != ""), F.lit(False))
    # No line holds a line break, so an empty line can part the paragraphs; each begins with its level.
    marked = F.transform("quote_lines", lambda x, i: F.when(x["line"] == "", "").when(goes_on(x, i), F.concat(F.lit("\n"), x["line"]))
                         .otherwise(F.concat(F.lit("\n\n"), x["level"], F.lit("\n"), x["line"])))
    paragraphs = (lines.select("message_id", "sent", F.explode(F.split(F.array_join(marked, ""), "\n\n")).alias("part")).where("part <> ''")
                  .select("message_id", "sent", F.substring_index("part", "\n", 1).cast("int").alias("level"), F.regexp_replace("part", r"^\d+\n", "").alias("part")))
    whole = F.translate("part", "\n", " ")
    parts = F.array_distinct(F.concat(F.array(whole), F.split("part", "\n"), F.split(whole, _SENTENCE_END)))
    return (paragraphs.select("message_id", "sent", "level", F.explode(parts).alias("part")).where("part <> ''")
            .select("message_id", "sent", "level", F.xxhash64("part").alias("passage"), F.length("part").alias("size")))


def _latest_originals(said: DataFrame, asked: DataFrame, first: int, last: int) -> DataFrame:
    """(message_id, parent_id): the latest earlier row of ``said`` with a passage of ``asked``, by the smallest ``kind`` that finds one.

    Messages that share a passage are split by time into 1024 slices; each slice looks back in
    itself first, then at the last match of the slices before. So a passage that a third of all
    messages share is no single task.
    """
    wanted = said.withColumn("original", F.lit(True)).unionByName(asked.withColumn("original", F.lit(False)))
    wanted = wanted.withColumn("slice", F.floor((F.col("sent") - F.lit(first)) / ((last - first) // SLICES + 1)))
    found = F.when(F.col("original"), F.struct("sent", "message_id"))
    earlier = Window.partitionBy("passage", "slice").orderBy("sent").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("passage").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = wanted.groupBy("passage", "slice").agg(F.max(found).alias("newest")).select("passage", "slice", F.max("newest").over(before).alias("carried"))
    matched = (wanted.withColumn("own", F.max(found).over(earlier)).where(~F.col("original")).join(slices, ["passage", "slice"])
               .select("message_id", (-F.col("kind")).alias("surety"), F.coalesce("own", "carried").alias("parent")).where("parent is not null"))
    return matched.groupBy("message_id").agg(F.max(F.struct("surety", "parent"))["parent"]["message_id"].alias("parent_id"))


def quoted_originals(parsed: DataFrame) -> DataFrame:
    """(message_id, parent_id): for each quoting message, the latest earlier one that it quotes.

    The surest kind of link that finds one decides. Where none does, since the quote is trimmed
    or the quoted message is missing, any paragraph, line or sentence of the quote can find its
    original: those with the fewest quote marks first, and of these the longest.
    """
    span = parsed.agg(F.min("sent").alias("first"), F.max("sent").alias("last")).first()
    first, last = span["first"] or 0, span["last"] or 0
    links = lambda column: parsed.select("message_id", "sent", F.explode(column).alias("link")).select("message_id", "sent", "link.*").where("passage is not null")
    found = checkpointed(_latest_originals(links("says"), links("quotes"), first, last))
    open_quotes = parsed.where(F.exists("quotes", lambda x: x["passage"].isNotNull())).join(found, "message_id", "left_anti")
    if not open_quotes.limit(1).count():
        return found
    kind = (F.col("level") * F.lit(1 << 32) - F.col("size")).alias("kind")
    said = passages(parsed).where("level = 0").select("message_id", "sent", "passage", kind)
    asked = passages(open_quotes).where("level > 0").select("message_id", "sent", "passage", kind)
    return found.unionByName(_latest_originals(said, asked, first, last))


def linked_conversations(messages: DataFrame) -> DataFrame:
    """Rebuild conversations from ``messages`` (message_id long, sent long, role, text).

    Returns every message once: conversation_id (the message_id that began it), turn (replies
    from there to the message, from 0), message_id, parent_id (null for the first), sent, role
    and text, the message without quotes. Ordered by conversation_id, turn and sent, each reply
    comes after what it answers.

    A message belongs to the latest message sent before it whose words it quotes, be it only a
    line or sentence of them, or if that one is missing, to the one quoted within. Without a
    quote, or if nothing earlier matches, it begins a conversation. Null and empty texts begin
    their own. Rows without message_id or sent are left out, since nothing can order them;
    rows that repeat a message_id count once. Other columns are ignored.
    """
    rows = (messages.where("message_id is not null and sent is not null").groupBy("message_id")
            .agg(F.min(F.struct("sent", "role", "text")).alias("row")).select("message_id", "row.*"))
    parsed = checkpointed(parsed_quotes(rows))
    parents = checkpointed(parsed.select("message_id").join(quoted_originals(parsed), "message_id", "left"))
    # Each round doubles how far up a message has looked; those that reached the first message wait.
    up = parents.select("message_id", F.coalesce("parent_id", "message_id").alias("top"), F.col("parent_id").isNotNull().cast("long").alias("turn"), F.col("parent_id").isNotNull().alias("climbs"))
    while up.where("climbs").limit(1).count():
        above = up.select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("turn").alias("more"))
        higher = up.where("climbs").join(above, "top").select("message_id", F.col("next").alias("top"), (F.col("turn") + F.col("more")).alias("turn"), (F.col("more") > 0).alias("climbs"))
        up = checkpointed(up.where("not climbs").unionByName(higher))
    return (parsed.join(up, "message_id").join(parents, "message_id")
            .select(F.col("top").alias("conversation_id"), "turn", "message_id", "parent_id", "sent", "role", F.col("body").alias("text")))
