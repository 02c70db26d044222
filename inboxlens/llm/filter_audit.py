"""Audit of document filters: what each removes alone, and what depends on their order.

Every document is reduced to the set of filters that it fails.  How many documents
an order of filters keeps or removes at each step follows from the counts of those
sets alone, so all orders cost one pass over the documents.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.llm.scratch import Scratch, read_table

#: When a document fails, by filter letter: SQL over its ``text`` and its ``words`` between white space.
CONDITIONS = {
    "A": "size(words) < 200",
    "B": "100 * size(array_distinct(words)) < 50 * size(words)",
    "C": "100 * regexp_count(text, '[A-Z]') > 3 * length(text)",
    "D": "text rlike '[#$%&*|]'",
}
#: The filter that removes a text which a smaller doc_id has too.
COPIES = "E"


def failed_filters(docs: DataFrame, conditions: dict[str, str]) -> DataFrame:
    """``doc_id``, ``part`` (the language), ``n`` equal rows, and ``failed``: one bit for each filter, copies last.

    Texts equal to that of a smaller doc_id are found by a left semi join of the
    documents with the smallest doc_id of each repeated text.  That side holds one
    row for a group of copies, and being a table it lets Spark split the other side
    of a large group.
    """
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("hash", F.xxhash64("text"))
    firsts = Scratch(docs.sparkSession, "filter-audit").keep(
        texts.groupBy("hash", "text").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .where("first_id < last_id").select(F.col("hash").alias("same"), F.col("text").alias("as"), "first_id"), "firsts")
    copies = texts.join(firsts, (F.col("hash") == F.col("same")) & (F.col("text") == F.col("as")) & (F.col("doc_id") > F.col("first_id")),
                        "left_semi")
    bits = [F.when(F.expr(rule), 1 << i).otherwise(0) for i, rule in enumerate(conditions.values())]
    own = texts.withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    marks = own.select("doc_id", "part", "hash", sum(bits, F.lit(0)).alias("failed"), F.lit(1).alias("n")).unionByName(
        copies.select("doc_id", "part", "hash", F.lit(1 << len(bits)).alias("failed"), F.lit(0).alias("n")))
    return marks.groupBy("doc_id", "part", "hash").agg(F.bit_or("failed").alias("failed"), F.sum("n").alias("n"))


def audit_filters(docs: DataFrame, labels: DataFrame, conditions: dict[str, str] | None = None) -> DataFrame:
    """What every filter does at every step of every order, for each language.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``, ``labels`` ``doc_id``, ``quality`` and
    ``toxic``; other columns are ignored.  ``conditions`` names further filters than
    the one for copies.  Returns one row for each ``part`` (a language), ``filter_order``
    and ``step`` from 1, zeros included: the documents ``kept`` after the step and
    ``removed`` in it, those ``redundant`` (failing its filter, but removed before), the
    ``unique_fails`` of its filter, ``good_lost`` and ``toxic_lost`` among the removed, and
    ``shapley``: what its filter removes in all orders together.

    A null text counts as empty and a null language as an empty name.  Rows without
    doc_id are never copies of others.  Repeated rows count each.  Of several labels
    for a document the largest holds.  An empty table gives an empty result.
    """
    conditions = CONDITIONS if conditions is None else conditions
    letters = [*conditions, COPIES]
    known = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    marked = failed_filters(docs, conditions)
    counts = marked.join(known, marked.doc_id == known.labelled, "left").groupBy("part", "failed").agg(
        F.sum("n").alias("n"), *[F.sum(F.col("n") * F.coalesce(c, F.lit(0))).alias(c) for c in ("good", "toxic")])

    orders = F.split(F.lit(",".join(map("".join, permutations(letters)))), ",")
    steps = counts.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))))

    def bits(some: Column) -> Column:
        return sum((F.when(some.contains(letter), 1 << i).otherwise(0) for i, letter in enumerate(letters)), F.lit(0))

    steps = steps.withColumns({"filter": F.expr("substring(filter_order, step, 1)"), "own": bits(F.expr("substring(filter_order, step, 1)")),
                               "before": bits(F.expr("substring(filter_order, 1, step - 1)"))})
    fails, gone = F.col("failed").bitwiseAND(F.col("own")) != 0, F.col("failed").bitwiseAND(F.col("before")) != 0

    def total(of: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(of)).otherwise(0))

    report = steps.groupBy("part", "filter_order", "step", "filter").agg(
        total("n", ~fails & ~gone).alias("kept"), total("n", fails & ~gone).alias("removed"), total("n", fails & gone).alias("redundant"),
        total("n", F.col("failed") == F.col("own")).alias("unique_fails"), total("good", fails & ~gone).alias("good_lost"),
        total("toxic", fails & ~gone).alias("toxic_lost"))
    return report.withColumn("shapley", F.expr("sum(removed) over (partition by part, filter)")).drop("filter")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of the five standard filters over all documents."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


# DuckDB statement over the raw tables: every document is tried in every order.
FILTER_INTERACTIONS_SQL = r"""
WITH texts AS (SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text FROM documents),
split AS (SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM texts),
fails AS (SELECT part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic,
  CASE WHEN len(words) < 200 THEN 'A' ELSE '' END || CASE WHEN 2 * len(list_distinct(words)) < len(words) THEN 'B' ELSE '' END
  || CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 3 * length(text) THEN 'C' ELSE '' END
  || CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' ELSE '' END
  || CASE WHEN EXISTS (SELECT 1 FROM texts AS o WHERE o.text = split.text AND o.doc_id < split.doc_id) THEN 'E' ELSE '' END AS failed
  FROM split LEFT JOIN labels USING (doc_id)),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS l),
steps AS (SELECT a.l || b.l || c.l || d.l || e.l AS filter_order, unnest([1, 2, 3, 4, 5]) AS step
  FROM letters AS a, letters AS b, letters AS c, letters AS d, letters AS e
  WHERE len(list_distinct([a.l, b.l, c.l, d.l, e.l])) = 5),
tried AS (SELECT *, filter_order[step] AS filter, contains(failed, filter_order[step]) AS hit,
  step > 1 AND failed <> '' AND regexp_matches(failed, '[' || filter_order[1:step - 1] || '_]') AS gone FROM fails, steps),
report AS (SELECT part, filter_order, step, filter, count(*) FILTER (NOT hit AND NOT gone) AS kept,
  count(*) FILTER (hit AND NOT gone) AS removed, count(*) FILTER (hit AND gone) AS redundant, count(*) FILTER (failed = filter) AS unique_fails,
  count(*) FILTER (hit AND NOT gone AND good) AS good_lost, count(*) FILTER (hit AND NOT gone AND toxic) AS toxic_lost
  FROM tried GROUP BY ALL)
SELECT * EXCLUDE (filter), (sum(removed) OVER (PARTITION BY part, filter))::BIGINT AS shapley FROM report
"""
