"""From raw documents to packed training sequences, in five stages.

Every stage reads what the one before kept, as a written table, and its decisions
take effect: toxic documents leave, repeated passages are cut, one document of
each near-duplicate group stays, documents with benchmark passages leave, and the
rest is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.llm.decontaminate import without_passages
from inboxlens.llm.line_dedup import remove_repeated_lines
from inboxlens.llm.ngram_join import one_per_component
from inboxlens.llm.packing import pack_documents
from inboxlens.llm.scratch import Scratch, read_table
from inboxlens.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity lexicon does not reject."""
    return without_toxic(docs, read_table(spark, sf_dir, "labels"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that occur earlier; one of which nothing is left is a copy and leaves."""
    cut = remove_repeated_lines(docs)
    return cut.where((F.col("lines_removed") == 0) | (F.trim("text") != "")).select(
        *[F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else f"`{c}`" for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group."""
    return one_per_component(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return without_passages(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of the remaining documents in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is written to the shared work folder and read back."""
    scratch = Scratch(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.keep(stage(spark, docs, sf_dir), f"stage-{number}")
        scratch.drop(f"stage-{number - 1}")
    return docs
