"""Quality rules for documents: counts within a text, and lines that a host repeats across documents.

Menus, licence notes and other boilerplate stand in many documents of one host. A line is known by the hash of
its normal form; a line that too many different texts of its host hold is removed, and a document of which too
little remains is rejected. Everything is DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireflow.llm.steps import saved

#: A word is a run of other characters than space and the control characters 9 to 13.
SPACE = r"[\x20\x09-\x0D]+"
_SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: A document needs so many words, and at most this percentage of them in repeated runs of three.
LEAST_WORDS = 50
MOST_REPEATED = 50
#: Different texts of one host that may hold a line.
MOST_TEXTS = 20
#: Percentage of a document's characters, without spaces, that has to remain without such lines.
LEAST_LEFT = 50


def _bind(value: Column, use) -> Column:
    """`use(value)` with the value computed once, however often `use` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def _repeated_words(words: Column) -> Column:
    """Words in runs of three that occur twice or more in the text.

    Runs are sorted by hash with their places, so equal ones are neighbours. The places that have an equal
    neighbour are put in order again, and each adds the words that the run before it hasn't covered."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    runs = _bind(hashes, lambda h: F.transform(F.slice(h, 1, F.greatest(F.size(h) - 2, F.lit(0))), lambda x, i: F.struct(
        F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2)).alias("run"), i.alias("place"))))
    places = _bind(F.sort_array(runs), lambda s: F.sort_array(F.transform(F.filter(s, lambda x, i: F.coalesce(
        x["run"] == F.get(s, i + 1)["run"], F.lit(False)) | F.coalesce(x["run"] == F.get(s, i - 1)["run"], F.lit(False))), lambda x: x["place"])))
    step = lambda done, p: F.struct((done["n"] + F.least(F.lit(3), p - done["last"])).alias("n"), p.alias("last"))
    return F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), step, lambda done: done["n"])


def text_counts(docs: DataFrame) -> DataFrame:
    """Counts of every whole text: doc_id, source, text, n_words, word_chars, n_symbols, n_dup_lines (lines with a
    word that are equal to an earlier one), n_repeat_words (see _repeated_words) and base_failed.

    Null texts count as empty."""
    text = F.col("text")
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    full = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, _SPACES, "")) > 0)
    rows = docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text"))
    counts = _bind(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeated_words(w).cast("long").alias("n_repeat_words")))
    rows = rows.select("*", counts.alias("_counts")).select(
        "doc_id", "source", "text", "_counts.n_words", F.length(F.translate(text, _SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _bind(full, lambda f: F.size(f) - F.size(F.array_distinct(f))).cast("long").alias("n_dup_lines"), "_counts.n_repeat_words")
    return rows.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS)
                           | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))


def _lines(docs: DataFrame) -> DataFrame:
    """A row per line with a word: row, place, text_hash, source, line (hash of its normal form) and line_chars.

    The normal form is lower-cased, without spaces and with every digit as 0."""
    text = F.coalesce("text", F.lit(""))
    lines = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.xxhash64("text").alias("text_hash"), "source",
                        F.posexplode(F.split(text, "\n")).alias("place", "line"))
    normal = F.translate(F.lower("line"), "123456789" + _SPACES, "000000000")
    return lines.withColumn("line", normal).where("line != ''").select(
        "row", "place", "text_hash", "source", F.xxhash64("line").alias("line"), F.length("line").alias("line_chars"))


def common_lines(lines: DataFrame) -> DataFrame:
    """Lines that more than MOST_TEXTS different texts of a host (`source`) hold: source, line, n_texts."""
    return lines.select("source", "line", "text_hash").distinct().groupBy("source", "line").agg(
        F.count("*").alias("n_texts")).where(F.col("n_texts") > MOST_TEXTS)


def _lost(docs: DataFrame) -> DataFrame:
    """What documents hold of their host's common lines: row, n_common_chars and places (of the lines, from 0)."""
    found = saved(_lines(docs), "quality-lines")
    common = common_lines(found).withColumnRenamed("source", "_source").withColumnRenamed("line", "_line")
    lines = found.drop("text_hash").distinct()
    return lines.join(common, (F.col("line") == F.col("_line")) & F.col("source").eqNullSafe(F.col("_source"))).groupBy("row").agg(
        F.sum("line_chars").alias("n_common_chars"), F.collect_list("place").alias("places"))


def without_common_lines(docs: DataFrame) -> DataFrame:
    """`docs` (doc_id, text, source and others) with each text without its host's common lines.

    These are the lines whose characters `quality` counts. Other lines stay as they are and in order."""
    lost = _lost(docs).select(F.col("row").alias("_row"), F.col("places").alias("_places"))
    rest = _bind(F.split("text", "\n"), lambda lines: F.array_join(F.transform(F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), "_places"), lambda i: F.get(lines, i)), "\n"))
    return docs.join(lost, F.xxhash64(docs["doc_id"], docs["text"]) == F.col("_row"), "left").withColumn(
        "text", F.when(F.col("_places").isNull(), F.col("text")).otherwise(rest)).select(*docs.columns)


def quality(docs: DataFrame) -> DataFrame:
    """Judge every document by its counts and by what remains of it without its host's common lines.

    Takes doc_id, text and source of `docs` and returns the columns of `text_counts` but text and source, then
    kept (false if base_failed or if less than LEAST_LEFT percent of its characters remain) and n_common_chars
    (those in common lines). Copies of a text count once towards a line's limit. A null source is a host of its own."""
    lost = _lost(docs).drop("places")
    rows = text_counts(docs).withColumn("row", F.xxhash64("doc_id", F.col("text")))
    left = F.col("word_chars") - F.col("n_common_chars")
    return rows.drop("text", "source").join(lost, "row", "left").withColumn(
        "n_common_chars", F.coalesce("n_common_chars", F.lit(0).cast("long"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (100 * left >= LEAST_LEFT * F.col("word_chars"))).alias("kept"), "n_common_chars")
