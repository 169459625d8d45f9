"""Removing passages of lines that repeat anywhere in a corpus.

Lines are hashed, and a chunk of lines ends where the rolling hash over
neighbouring line hashes is less than on either side.  A boundary depends only
on the lines beside it, so a passage is cut alike wherever it stands, whatever
precedes it; chunks of short lines have three lines on average.  A line of
``LINE_WORDS`` words or more never shares a chunk with others and is cut after
each sentence, so that passages which begin or end within a line are found too.
Chunks are then compared over the whole corpus by their bytes, without white
space before them.  Of each repeated chunk of
several lines, and of neighbouring repeated chunks with ``min_words`` words
together, only one copy stays: that in the document with the least id, where it
first occurs.  A line or sentence that repeats alone, such as a heading, is left.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import workspace

#: Short lines and parts of sentences at a passage's edges may fall into chunks with text beside it, so
#: this is somewhat less than the 50 words of a passage that must not be missed.
MIN_WORDS = 40
LINE_WORDS = 8
#: A sentence's last mark, maybe with quotes or brackets after it, before white space.
SENTENCE_END = r"([.!?…:;][\"'”’»)\]]{0,2})(?=\s)"
WHITE = " \t\n\x0b\f\r"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _part(values: Column, first: Column, end: Column) -> Column:
    """``values[first:end]``; unlike ``slice``, which copies the whole array, it takes only as long as the part."""
    none = F.slice(values, F.size(values) + 1, 0)
    return F.when(end > first, F.transform(F.sequence(first, end - 1), lambda i: F.get(values, i))).otherwise(none)


def chunks(text: Column) -> Column:
    """The text as array<struct<text, several>>; joined, the chunk texts give the text again.

    Each chunk begins with the white space that parts it from the one before.
    ``several`` tells whether a chunk has more than one line, blank ones before the first not counted.
    """

    def is_long(line: Column) -> Column:
        # Counting bytes gives the same number of blanks as counting characters, at once.
        return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit(""))) >= LINE_WORDS - 1

    def rolling(hashes: Column) -> Column:
        return F.transform(hashes, lambda h, i: F.shiftleft(F.coalesce(F.get(hashes, i - 1), F.lit(0)), 1).bitwiseXOR(h))

    def cut(lines: Column) -> Column:
        hashes = F.transform(lines, lambda line: F.xxhash64(line))
        return _let(F.transform(lines, is_long), lambda long: _let(hashes, lambda h: _let(rolling(h), lambda r: by_ends(lines, long, r))))

    def by_ends(lines: Column, long: Column, roll: Column) -> Column:
        def is_end(i: Column) -> Column:
            least = (F.get(roll, i) < F.get(roll, i - 1)) & (F.get(roll, i) < F.get(roll, i + 1))
            return F.get(roll, i + 1).isNull() | F.get(long, i) | F.get(long, i + 1) | least

        ends = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), is_end)
        return _let(ends, lambda e: F.flatten(F.transform(e, lambda end, k: pieces(lines, F.coalesce(F.get(e, k - 1) + 1, F.lit(0)), end))))

    def pieces(lines: Column, first: Column, last: Column) -> Column:
        # A line holds no line feed, so one can mark where its sentences end.
        sentences = F.split(F.regexp_replace(F.get(lines, first), SENTENCE_END, "$1\n"), "\n", -1)
        parts = F.when(last > first, F.array(F.array_join(_part(lines, first, last + 1), "\n"))).otherwise(sentences)
        return F.transform(parts, piece(first, last > first))

    def piece(first: Column, joint: Column) -> Callable[[Column, Column], Column]:
        def of(part: Column, k: Column) -> Column:
            several = joint & F.contains(F.ltrim(part, F.lit(WHITE)), F.lit("\n"))
            return F.struct(F.when((k == 0) & (first > 0), F.concat(F.lit("\n"), part)).otherwise(part).alias("text"), several.alias("several"))

        return of

    return _let(F.split(text, "\n", -1), cut)


def _content(chunk: Column) -> Column:
    """What chunks are compared by."""
    return F.ltrim(chunk["text"], F.lit(WHITE))


def _digests(content: Column) -> tuple[Column, Column]:
    """Two independent hashes, ``h1`` and ``h2``."""
    return F.xxhash64(content).alias("h1"), F.xxhash64(content, F.lit(1)).alias("h2")


def remove_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS, with_keeps: bool = False) -> DataFrame:
    """``docs`` with repeated chunks taken out of the text, and ``removed_chunks``, how many each row lost.

    A null text stays null and an empty one empty.  A text may become empty,
    which is left to the caller.  Rows that repeat both id and text are
    treated alike, so each keeps what the first keeps.  Chunks of white space
    never count as repeated.  Other columns pass through, but for one named
    ``removed_chunks``, which is replaced.  An empty table stays empty.
    ``with_keeps`` adds ``keeps_repeated``: whether a row that lost chunks is
    the one in which some other repeated chunk stays.
    """
    spark, text = docs.sparkSession, F.col(text_col)
    ids = F.col(id_col).alias("id"), F.xxhash64(text).alias("mark")
    found = docs.select(ids[0], F.explode(F.transform(chunks(text), _content)).alias("chunk")).where(F.col("chunk") != "")
    # Grouping by the chunk itself compares bytes; its hashes then only address the group.
    repeated = found.groupBy("chunk").agg(F.min("id").alias("keeper"), F.count("*").alias("n")).where("n > 1")
    facts = F.struct("keeper", F.regexp_count("chunk", F.lit(r"\S+")).alias("words"), F.contains("chunk", F.lit("\n")).alias("several"))
    repeated = repeated.select(*_digests(F.col("chunk")), facts.alias("facts"))
    repeated = repeated.groupBy("h1", "h2").agg(F.min("facts").alias("facts"), F.count("*").alias("texts")).where("texts = 1").select("h1", "h2", "facts.*")
    repeated = workspace.materialize(spark, repeated, "repeated_chunks")

    # Arrays are made before they are exploded, so that no row of theirs carries the text.  Without "outer", Spark
    # would first look whether an array is empty, and make it twice for that.
    places = docs.select(*ids, F.transform(F.transform(chunks(text), _content), lambda c: F.struct(*_digests(c))).alias("digests"))
    places = places.select("id", "mark", F.posexplode_outer("digests").alias("k", "digest")).select("id", "mark", "k", "digest.*").join(repeated, ["h1", "h2"])
    is_keeper = F.col("id").eqNullSafe(F.col("keeper"))
    losses = places.groupBy(F.col("id").alias("in_id"), F.col("mark").alias("in_mark")).agg(
        F.collect_list(F.when(~is_keeper, F.col("k"))).alias("elsewhere"),
        F.sort_array(F.collect_list(F.when(is_keeper, F.struct("h1", "h2", "k")))).alias("here"),
        F.sum("words").alias("in_repeats"),
        F.max("several").alias("any_several"),
    )
    # Texts with only a few repeated words lose nothing.
    losses = losses.where(F.col("any_several") | (F.col("in_repeats") >= min_words)).drop("in_repeats", "any_several")

    def is_again(place: Column, i: Column) -> Column:
        before = F.get("here", i - 1)
        return F.coalesce((place["h1"] == before["h1"]) & (place["h2"] == before["h2"]), F.lit(False))

    again = F.transform(F.filter("here", is_again), lambda place: place["k"])
    losses = losses.select("in_id", "in_mark", (F.size("here") > 0).alias("keeps"), F.sort_array(F.concat("elsewhere", again)).alias("repeats_at"))

    def left(all_chunks: Column) -> Column:
        # One character for each chunk up to the last that repeats, so that each is looked up at once.
        signs = F.transform("repeats_at", lambda k, i: F.concat(F.repeat(F.lit("0"), k - F.coalesce(F.get("repeats_at", i - 1), F.lit(-1)) - 1), F.lit("1")))
        flags = F.split(F.array_join(signs, ""), "")
        return _let(flags, lambda f: _let(F.transform(all_chunks, lambda c, k: state(c, f, k)), without_passages))

    def state(chunk: Column, flags: Column, k: Column) -> Column:
        repeats = F.coalesce(F.get(flags, k) == "1", F.lit(False))
        # Of chunks that stay, it only matters whether they have a word.
        words = F.when(repeats, F.regexp_count(chunk["text"], F.lit(r"\S+"))).otherwise(chunk["text"].rlike(r"\S").cast("int"))
        return F.struct(chunk["text"].alias("text"), chunk["several"].alias("several"), (k == 0).alias("first"), words.alias("words"), repeats.alias("repeats"))

    def without_passages(states: Column) -> Column:
        # Each run of repeated chunks, blank ones between them included, ends at a chunk that stays or at the text's end.
        stops = F.filter(F.sequence(F.lit(0), F.size(states)), lambda k: ~F.coalesce(F.get(states, k)["repeats"] | (F.get(states, k)["words"] == 0), F.lit(False)))

        def rest(run: Column, stop: Column) -> Column:
            words = F.aggregate(run, F.lit(0), lambda n, c: n + c["words"])
            few = F.concat(F.filter(run, lambda c: ~(c["several"] & c["repeats"])), stop)
            return _let(words, lambda n: F.when(n < min_words, few).otherwise(F.transform(stop, lambda c: after(F.get(run, F.lit(0)), c))))

        def after(gone: Column, chunk: Column) -> Column:
            # What follows a passage on its last line begins a line if the passage did.
            begins = gone["text"].startswith("\n") & ~chunk["text"].startswith("\n")
            return chunk.withField("text", F.when(begins, F.concat(F.lit("\n"), F.ltrim(chunk["text"]))).otherwise(chunk["text"]))

        def between(end: Column, k: Column, ends: Column) -> Column:
            first = F.coalesce(F.get(ends, k - 1) + 1, F.lit(0))
            return rest(_part(states, first, end), _part(states, end, F.least(end + 1, F.size(states))))

        return _let(stops, lambda ends: F.flatten(F.transform(ends, lambda end, k: between(end, k, ends))))

    rows = docs.select(F.struct("*").alias("row"), *ids)
    text = F.col("row").getField(text_col)
    joined = rows.join(losses, F.col("id").eqNullSafe(F.col("in_id")) & (F.col("mark") == F.col("in_mark")), "left")

    def text_of(kept: Column) -> Column:
        joint = F.array_join(F.transform(kept, lambda x: x["text"]), "")
        return F.when(F.get(kept, F.lit(0))["first"], joint).otherwise(F.regexp_replace(joint, r"^(\n|[^\S\n]+)", ""))

    cleaned = _let(
        chunks(text),
        lambda c: _let(left(c), lambda kept: F.struct(text_of(kept).alias("text"), (F.size(c) - F.size(kept)).alias("removed"))),
    )
    joined = joined.withColumn("cleaned", F.when(F.size("repeats_at") > 0, cleaned))
    changed = F.col("row").withField(text_col, F.coalesce("cleaned.text", text)).withField("removed_chunks", F.coalesce("cleaned.removed", F.lit(0)))
    if with_keeps:
        changed = changed.withField("keeps_repeated", F.coalesce("keeps", F.lit(False)))
    return joined.select(changed.alias("row")).select("row.*")
