"""Toxicity scores from a weighted lexicon, matched by an Aho-Corasick automaton on folded text.

The lexicon is learned from labelled documents: whole words and word beginnings
that toxic documents hold far more often than others, weighted by log odds.
Letters of other scripts and digits that pass for Latin letters are folded
first, as are full-width letters, accents and characters without width.  Exception phrases cancel the terms inside them.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.llm.scratch import Scratch, free_name, read_table

#: The model is fitted on at most so many labelled documents, chosen by a hash of doc_id.
TRAINING_ROWS = 12_000
#: From this score on a document counts as toxic.
THRESHOLD = 0.7
#: A term is learned if at least so many toxic documents hold it and chance explains their share too badly: the
#: likelihood ratio statistic G, which exceeds 15 for one in 10,000 terms that say nothing.
LEAST_DOCUMENTS = 4
LEAST_EVIDENCE = 15.0
#: More repeats of one word in one document say nothing new about it.
REPEATS = 9
#: Harmless phrases that hold a word which is an insult elsewhere.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "idiot proof", "sore loser")

# Cyrillic and Greek letters, then digits, that look like Latin letters.
_LOOKALIKES = str.maketrans({
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y",
    "х": "x", "і": "i", "ј": "j", "ѕ": "s", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p",
    "τ": "t", "υ": "u", "χ": "x", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
})
# Accents set apart from their letters, soft hyphens, and characters without width.
_UNSEEN = re.compile("[\u0300-\u036f\u00ad\u200b-\u200f\u2060\ufeff]")
_SIGNS = re.compile(r"[@$](?=[^\W\d_])")
_GAPS = re.compile(r"[\W_]+")


def fold(text: str | None) -> str:
    """Lower-cased words with lookalikes replaced, a space before and after each."""
    text = text or ""
    if not text.isascii():
        text = _UNSEEN.sub("", unicodedata.normalize("NFKD", text))
    text = _SIGNS.sub(lambda m: "a" if m[0] == "@" else "s", text.lower())
    return " " + _GAPS.sub(" ", text.translate(_LOOKALIKES)).strip() + " "


def _terms(word: str) -> Iterator[str]:
    """The word itself, and its beginnings."""
    yield f" {word} "
    for end in range(3, min(len(word), 9) + 1):
        yield f" {word[:end]}"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    clean, toxic, documents, harmless = Counter(), Counter(), Counter(), Counter()

    def rows() -> pa.RecordBatch:
        terms = list(clean.keys() | toxic.keys())
        return pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *(
            pa.array([c[t] for t in terms], pa.int64()) for c in (clean, toxic, documents, harmless))],
            names=["term", "clean", "toxic", "documents", "harmless"])

    for batch in batches:
        for text, label in zip(batch.column(0), batch.column(1)):
            own = Counter()
            for word, n in Counter(fold(text.as_py()).split()).items():
                own.update(dict.fromkeys(_terms(word), min(n, REPEATS)))
            (toxic if label.as_py() == 1 else clean).update(own)
            (documents if label.as_py() == 1 else harmless).update(own.keys())
            if len(clean) + len(toxic) > 200_000:
                yield rows()
                for c in (clean, toxic, documents, harmless):
                    c.clear()
    yield rows()


def _evidence(clean: int, toxic: int) -> Column:
    """Likelihood ratio statistic of a term's ``documents`` that are toxic and its ``harmless`` ones against the share of each kind."""
    held = F.col("documents") + F.col("harmless")
    return sum(2 * F.col(c) * F.log(F.greatest(F.col(c), F.lit(1)) * (clean + toxic) / (held * max(1, n)))
               for c, n in (("documents", toxic), ("harmless", clean)))


def choose_terms(counts: dict[str, tuple[int, int, int]], clean: int, toxic: int) -> dict[str, float]:
    """Weights of the terms to match, from occurrences in ``clean`` and ``toxic`` documents and the toxic ones that hold it.

    The weight is the log odds of an occurrence.  Of terms that begin alike, the one
    with the most evidence stays: weight times toxic documents.  At a tie it is the longest.
    """
    odds = {term: float(np.log((t + 0.5) / (toxic + 1)) - np.log((c + 0.5) / (clean + 1))) for term, (c, t, _) in counts.items()}
    weights: dict[str, float] = {}
    for term in sorted(odds, key=lambda x: (-counts[x][2] * odds[x], -len(x), x)):
        if odds[term] >= 2 and not any(term.startswith(w) or w.startswith(term) for w in weights):
            weights[term] = odds[term]
    return weights


class Lexicon:
    """Weighted terms and exception phrases in one automaton."""

    def __init__(self, weights: dict[str, float], exceptions: tuple[str, ...] = EXCEPTIONS):
        self.automaton = ahocorasick.Automaton()
        for term, weight in weights.items():
            self.automaton.add_word(term, (len(term), weight))
        for phrase in exceptions:
            self.automaton.add_word(fold(phrase), (len(fold(phrase)), 0.0))
        self.automaton.make_automaton()

    def features(self, text: str | None) -> tuple[float, float, float]:
        """A constant, the weight of all matches, and that weight by length."""
        folded = fold(text)
        found = [(end - size + 1, end, weight) for end, (size, weight) in self.automaton.iter(folded)]
        free = [(a, b) for a, b, w in found if not w]
        total = sum(w for a, b, w in found if w and not any(x <= a and b <= y for x, y in free))
        return 1.0, float(np.log1p(total)), float(np.log1p(1000 * total / (100 + len(folded))))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Coefficients of a logistic regression with a small ridge penalty, by Newton's method."""
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (y - p) - ridge * beta
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(beta)), slope)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return beta


def learn_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> tuple[dict[str, float], list[float]]:
    """Term weights and score coefficients from a bounded sample of labelled documents.

    ``labels`` needs ``doc_id`` and ``toxic`` (0 or 1; null rows are left out).
    """
    scratch = Scratch(docs.sparkSession, "toxicity")
    chosen = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows))
    sample = scratch.keep(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "sample")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sum(n for k, n in sizes.items() if k != 1)
    counts = (sample.mapInArrow(_count_terms, "term string, clean long, toxic long, documents long, harmless long").groupBy("term")
              .agg(*[F.sum(c).alias(c) for c in ("clean", "toxic", "documents", "harmless")])
              .where((F.col("documents") >= LEAST_DOCUMENTS) & (_evidence(clean, toxic) >= LEAST_EVIDENCE) & (F.col("toxic") * (clean + 1) > 5 * F.col("clean") * (toxic + 1))))
    weights = choose_terms({r["term"]: (r["clean"], r["toxic"], r["documents"]) for r in counts.collect()}, clean, toxic)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(weights)
        for batch in batches:
            rows = [lexicon.features(t) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column(1).cast(pa.int32())],
                                             names=["x", "toxic"])

    seen = sample.mapInArrow(describe, "x array<double>, toxic int").toPandas()
    if not toxic or not clean:
        return weights, [-3.0, 1.0, 0.0]
    return weights, fit_logistic(np.stack(seen.x.to_numpy()), (seen.toxic == 1).to_numpy(float)).tolist()


def score_toxicity(docs: DataFrame, weights: dict[str, float], coefficients: list[float]) -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1 for every whole text; null and empty texts get the lowest evidence.

    All columns stay; one named ``score`` is replaced.  Repeated rows score alike,
    and an empty table gives an empty result.
    """
    @F.pandas_udf("double")
    def score(texts):
        lexicon = Lexicon(weights)
        x = np.array([lexicon.features(t) for t in texts]).reshape(-1, 3)
        return type(texts)(1 / (1 + np.exp(-np.clip(x @ np.array(coefficients), -30, 30))))

    return docs.withColumn("score", score("text"))


def training_labels(labels: DataFrame) -> DataFrame:
    """The labelled rows to learn from; the others are held out to measure accuracy."""
    return labels.where("crc32(cast(doc_id as string)) % 3 != 1")


def toxic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity: ``doc_id``, ``held_out``, ``score`` and ``predicted``."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_toxicity(docs, training_labels(read_table(spark, data_dir, "labels")))
    return score_toxicity(docs.select("doc_id", "text"), *model).select(
        "doc_id", F.expr("coalesce(crc32(cast(doc_id as string)) % 3 = 1, false)").alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, with all their columns, that do not count as toxic."""
    name = free_name(docs, "toxicity")
    scored = score_toxicity(docs.select("*", F.col("text").alias(name)) if "score" in docs.columns else docs,
                            *learn_toxicity(docs, training_labels(labels)))
    return scored.where(F.col("score") < THRESHOLD).select(*[f"`{c}`" for c in docs.columns])
