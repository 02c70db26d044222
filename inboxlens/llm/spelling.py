"""Groups of spelling variants: words of a corpus that one edit turns into a much more frequent one.

The pairs of words one edit apart are what the vocabulary's acceptor, composed with
a one-edit transducer and with itself again, accepts.  Of two such words the first
or the second half of the shorter is the same in both.  The composition is
therefore split by that half: its initial states, one for each half that words share,
are spread over tasks, and the edit is sought in the rest of the words only.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.llm.scratch import Scratch, read_table

#: Shorter words have too many neighbours that are other words.
LEAST_LENGTH = 5
#: Rarer words are left out.
LEAST_COUNT = 3
#: A variant's form is at least so many times as frequent.
DOMINANCE = 2
#: A task counts so many different words before it passes the counts on.
WORDS_HELD = 300_000
#: Initial states with about so many words together make one task.
TASK_WORDS = 100_000


def word_counts(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n`` of all runs of Latin letters that are long and frequent enough; A-Z count as a-z."""
    run = re.compile(f"[a-zÀ-ÿ]{{{least_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def passed_on() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                # Bytes lower only A-Z.
                held.update(run.findall((text.as_py() or "").encode().lower().decode()))
                if len(held) > WORDS_HELD:
                    yield passed_on()
                    held.clear()
        yield passed_on()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class Acceptor:
    """Minimal acyclic acceptors of several word lists; equal states are shared between them."""

    def __init__(self) -> None:
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        self._states: dict[tuple, int] = {}

    def _state(self, final: bool, arcs: dict[str, int]) -> int:
        number = self._states.setdefault((final, *arcs.items()), len(self.arcs))
        if number == len(self.arcs):
            self.arcs.append(arcs)
            self.final.append(final)
        return number

    def start(self, words: list[str]) -> int:
        """The initial state for a sorted list of words."""
        open_states: list[tuple[bool, dict[str, int]]] = [(False, {})]
        last = ""

        def close(depth: int) -> None:
            while len(open_states) > depth + 1:
                done = self._state(*open_states.pop())
                open_states[-1][1][last[len(open_states) - 1]] = done

        for word in words:
            shared = 0
            while shared < min(len(last), len(word)) and last[shared] == word[shared]:
                shared += 1
            close(shared)
            open_states.extend((False, {}) for _ in range(len(word) - shared))
            open_states[-1] = (True, open_states[-1][1])
            last = word
        close(0)
        return self._state(*open_states[0])


def one_edit_pairs(words: Acceptor, a: int, b: int) -> Iterator[tuple[str, str]]:
    """Words accepted from state ``a`` and from ``b`` of which the second has one letter replaced by a larger one, or one more.

    Each pair comes once: of a run of equal letters the last counts as the one added.
    """
    todo: list[tuple] = [(a, b, None, False, None)]
    while todo:
        a, b, path, edited, barred = todo.pop()
        if edited and words.final[a] and words.final[b]:
            left, right, at = [], [], path
            while at:
                at, x, y = at
                left.append(x)
                right.append(y)
            yield "".join(reversed(left)), "".join(reversed(right))
        here, there = words.arcs[a], words.arcs[b]
        for letter, after in here.items():
            if letter != barred and letter in there:
                todo.append((after, there[letter], (path, letter, letter), edited, None))
        if not edited:
            for letter, after in there.items():
                todo.append((a, after, (path, "", letter), True, letter))
                todo += [(other, after, (path, small, letter), True, None) for small, other in here.items() if small < letter]


def _near_in_task(rows: pd.DataFrame) -> pd.DataFrame:
    """Pairs of words one edit apart among the words of some initial states."""
    words, found = Acceptor(), []
    rows = rows[rows.duplicated(["size", "back", "half"], keep=False)].sort_values(["size", "back", "half", "rest"])
    keys = zip(rows["size"].tolist(), rows["back"].tolist(), rows["half"].tolist())
    for (size, back, half), group in groupby(zip(keys, rows["rest"].tolist(), rows["n"].tolist()), key=lambda r: r[0]):
        counts = {rest: n for _, rest, n in group}
        short = [rest for rest in counts if len(rest) + len(half) == size]
        if not short or len(counts) < 2:
            continue
        for one, other in one_edit_pairs(words, words.start(short), words.start(list(counts))):
            a, b = (rest[::-1] + half if back else half + rest for rest in (one, other))
            # Words that share the first half too have met there.
            if not back or a[:size // 2] != b[:size // 2]:
                found += [(a, b, counts[other]), (b, a, counts[one])]
    return pd.DataFrame(found, columns=["word", "near", "near_n"])


def near_words(words: DataFrame, scratch: Scratch) -> DataFrame:
    """All pairs of different words of ``words`` (``word``, ``n``) one edit apart, both ways: ``word``, ``near``, ``near_n``."""
    length = F.length("word")
    roles = F.array(length, length - 1)
    sized = words.select("word", "n", F.explode(roles).alias("size")).withColumn("first", F.floor(F.col("size") / 2).cast("int"))
    front = F.struct(F.lit(False).alias("back"), F.expr("left(word, first)").alias("half"), F.expr("substring(word, first + 1)").alias("rest"))
    back = F.struct(F.lit(True).alias("back"), F.expr("right(word, size - first)").alias("half"),
                    F.expr("reverse(left(word, length(word) - size + first))").alias("rest"))
    starts = sized.select("n", "size", F.explode(F.array(front, back)).alias("s")).select("n", "size", "s.*")
    tasks = max(1, 4 * words.count() // TASK_WORDS)
    return scratch.keep(starts.withColumn("task", F.expr(f"pmod(xxhash64(size, back, half), {tasks})")).groupBy("task")
                        .applyInPandas(_near_in_task, "word string, near string, near_n long"), "near")


def spelling_variants(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT,
                      dominance: float = DOMINANCE) -> DataFrame:
    """The words of a corpus with the more frequent spelling that each is a variant of.

    ``docs`` needs ``text``; other columns are ignored.  Words are runs of Latin letters
    with at least ``least_length`` letters and ``least_count`` occurrences; A-Z count as
    a-z.  Returns ``word``, ``form`` (of the words one inserted, deleted or replaced letter
    away the most frequent, if it is ``dominance`` times as frequent; of equals the first
    by code point), ``root`` (the last word that forms lead to), ``n``, ``n_near`` (words one
    edit away) and ``form_n``.  Null and empty texts have no words, repeated rows count
    each, and an empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "spelling")
    words = scratch.keep(word_counts(docs, least_length, least_count), "words")
    best = near_words(words, scratch).groupBy(F.col("word").alias("of")).agg(
        F.count("near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    clear = -F.col("best.less") >= dominance * F.col("n")
    named = scratch.keep(words.join(best, words.word == best.of, "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(clear, F.col("best.near")).alias("form"),
        F.when(clear, -F.col("best.less")).alias("form_n")), "named")

    # Every step doubles the distance that a word has followed its forms.
    ways, step, moving = named.where("form is not null").select("word", F.col("form").alias("root")), 0, True
    while moving:
        step += 1
        beyond = ways.select(F.col("word").alias("via"), F.col("root").alias("end"))
        ways = scratch.keep(ways.join(beyond, F.col("root") == F.col("via"), "left").select(
            "word", F.coalesce("end", "root").alias("root"), F.col("end").isNotNull().alias("moved")), f"roots-{step}")
        moving = not ways.where("moved").isEmpty()
        scratch.drop(f"roots-{step - 1}")
    roots = ways.select(F.col("word").alias("of"), "root")
    return named.join(roots, named.word == roots.of, "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(read_table(spark, data_dir, "documents"))
