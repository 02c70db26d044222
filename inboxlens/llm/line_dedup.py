"""Removal of repeated passages: runs of lines or sentences that occurred earlier in the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.llm.scratch import Scratch, free_name, read_table


#: Lines of more words are cut at sentence ends; one or two units of more words together are a passage of their own.
LONG = 50
_SENTENCE_END = " (?<=[.!?] )"


def _n_words(text: Column) -> Column:
    spaces = F.length(F.trim(text)) - F.length(F.replace(F.trim(text), F.lit(" "), F.lit("")))
    return F.when(text.contains("  ") | text.contains("\t"), F.size(F.split(F.trim(text), r"\s+"))).otherwise(spaces + 1)


def _units(text: Column) -> Column:
    """Lines of a text in order, long ones by sentence, as ``line`` number and ``text``."""
    return F.flatten(F.transform(F.split(text, "\n"), lambda line, at: F.transform(
        F.when(_n_words(line) > LONG, F.split(line, _SENTENCE_END)).otherwise(F.array(line)),
        lambda part: F.struct(at.alias("line"), part.alias("text")))))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Spans that repeat an earlier passage, as ``doc_id``, ``text_key`` and ``spans``.

    Units are non-blank lines, and the sentences of lines of over 50 words.  A
    window is every run of three units, every run of one or two with over 50 words,
    and the whole of a text with fewer than three.  Of equal windows the one with
    the smallest (doc_id, text hash, position) stays; all later ones are covered.
    ``spans`` lists the first and last unit of each, and the lines they stand in.
    """
    scratch = Scratch(docs.sparkSession, "lines")
    units = F.filter(F.transform(_units(F.col("text")), lambda u, at: F.struct(
        at.alias("at"), u["line"].alias("line"), F.xxhash64(F.trim(u["text"])).alias("hash"),
        F.when(F.trim(u["text"]) != "", _n_words(u["text"])).alias("words"))), lambda u: u["words"].isNotNull())
    cut = docs.select("doc_id", F.xxhash64("text").alias("text_key"), units.alias("units")).withColumn("n", F.size("units"))
    zipped = F.arrays_zip(F.col("units").alias("a"), F.slice("units", F.lit(2), F.col("n")).alias("b"),
                          F.slice("units", F.lit(3), F.col("n")).alias("c"))

    def window(*run: Column) -> Column:
        return F.struct(F.xxhash64(*[u["hash"] for u in run]).alias("window"), run[0]["at"].alias("first"), run[-1]["at"].alias("last"),
                        run[0]["line"].alias("top"), run[-1]["line"].alias("bottom"))

    found = F.flatten(F.transform(zipped, lambda w: F.array_compact(F.array(
        F.when((w["a"]["words"] > LONG) | (F.col("n") == 1), window(w["a"])),
        F.when((w["a"]["words"] + w["b"]["words"] > LONG) | ((F.col("n") == 2) & w["b"].isNotNull()), window(w["a"], w["b"])),
        F.when(w["c"].isNotNull(), window(w["a"], w["b"], w["c"]))))))
    rows = cut.select("doc_id", "text_key", F.explode(found).alias("w"))
    windows = scratch.keep(rows.select("doc_id", "text_key", "w.*"), "windows")
    place = F.struct("doc_id", "text_key", "first")
    earliest = scratch.keep(windows.groupBy("window").agg(F.min(place).alias("kept"), F.max(place).alias("latest"))
                            .where("kept != latest").select("window", "kept"), "earliest")
    later = windows.join(earliest, "window").where(place != F.col("kept"))
    return later.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("first", "last", "top", "bottom")).alias("spans"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with later occurrences of repeated passages cut out of ``text``.

    The windows' covered units are merged, so a long repeated passage goes as a
    whole.  At least one copy of every line stays somewhere in the corpus, and a
    text without repeats stays as it is, byte for byte.  All columns of ``docs``
    are kept; ``lines_removed`` is added (replacing a column of that name) and
    counts the lines that went or lost sentences.  Null and blank texts stay
    unchanged; a later copy of a text of one or two lines becomes empty.  Rows
    that repeat both doc_id and text count as one document and are treated alike.
    An empty table gives an empty result.
    """
    found = repeated_lines(docs)
    covered, count, key, own = (free_name(docs, n) for n in ("covered", "line_count", "text_key", "found_id"))

    def all_between(first: str, last: str) -> Column:
        return F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s[first], s[last]))))

    found = found.select(F.col("doc_id").alias(own), F.col("text_key").alias(key), all_between("first", "last").alias(covered),
                         F.size(all_between("top", "bottom")).alias(count))
    joined = docs.join(found, docs["doc_id"].eqNullSafe(found[own]) & (F.xxhash64(docs["text"]) == found[key]), "left")
    marked = _units(F.col("text"))
    # The units are bound to a name first: set difference and lookups by place take time in proportion to the lines.
    left = F.transform(F.array(marked), lambda units: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(units) - 1), F.col(covered)), lambda at: units[at]))[0]
    # A unit begins a new line unless the one left before it stood in the same line.
    whole = F.transform(F.array(left), lambda kept: F.array_join(F.zip_with(
        kept, F.concat(F.array(F.lit(-1)), F.transform(kept, lambda u: u["line"])),
        lambda u, before: F.concat(F.when(before == -1, "").when(before == u["line"], " ").otherwise("\n"), u["text"])), ""))[0]
    text = F.when(F.col(covered).isNull(), F.col("text")).otherwise(whole)
    columns = [text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns if c != "lines_removed"]
    return joined.select(*columns, F.coalesce(count, F.lit(0)).alias("lines_removed"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document, without the passages that an earlier document has."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents"))
