"""Documents as token ids in grammar-compressed files that can be read from any position.

The files form a Parquet table with one row for each shard of about
``SHARD_BYTES`` of text.  A shard's ids are compressed by Re-Pair: frequent pairs of
neighbouring symbols are replaced by a new symbol, again and again.  Its row holds

* ``part`` and ``first_id``: the order of the shards, and the ids before this one in its part;
* ``doc_ids`` and ``n_ids``: its documents in order, and how many ids each has;
* ``left``, ``right`` and ``lengths``: for each rule the two symbols that it stands
  for, and the number of ids that it expands to;
* ``symbols``: the compressed sequence.

The last four are little-endian 32-bit numbers.  Symbols from ``first_rule`` on are
rules.  The end id of a document never joins a pair, so every document begins at a
symbol of its own, and the lengths lead to it without expanding those before.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.llm.scratch import Scratch, read_table

#: Bytes of text in one shard; a longer document has a shard of its own.
SHARD_BYTES = 6_000_000
#: A pair must occur so often to become a rule.
LEAST_PAIRS = 8
#: Compression ends when a round shortens the sequence by less than this share.
LEAST_GAIN = 0.02
#: Pairs are counted in so many hashed buckets at a time; of pairs that share one, the others wait for a later round.
PAIR_BUCKETS = 1 << 18
#: Ids of so many different words are remembered at a time.
WORDS_HELD = 1_000_000

#: Words of letters that are one piece for the vocabulary, in any normal form.
_PLAIN = re.compile("[a-z\u00DF-\u00F6\u00F8-\u00FF]+")
#: Byte-level vocabularies write printable bytes as themselves and the others as the letters from 256 on.
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}


class Grammar:
    """A sequence of ids as symbols and rules."""

    def __init__(self, first_rule: int, left: np.ndarray, right: np.ndarray, lengths: np.ndarray, symbols: np.ndarray):
        self.first_rule, self.left, self.right, self.lengths, self.symbols = first_rule, left, right, lengths, symbols

    def _sizes(self) -> np.ndarray:
        sizes = np.ones(len(self.symbols), dtype=np.int64)
        rules = self.symbols >= self.first_rule
        sizes[rules] = self.lengths[self.symbols[rules] - self.first_rule]
        return sizes

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The ids from ``start`` up to ``stop``; only the symbols that cover them are expanded."""
        part, skipped = self.symbols, 0
        if start or stop is not None:
            ends = np.cumsum(self._sizes())
            stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
            low, high = int(np.searchsorted(ends, start, side="right")), int(np.searchsorted(ends, stop, side="left")) + 1
            part, skipped = part[low:high], int(ends[low - 1]) if low else 0
        while True:
            rules = np.flatnonzero(part >= self.first_rule)
            if not len(rules):
                return part[start - skipped:None if stop is None else stop - skipped]
            which = part[rules] - self.first_rule
            longer = np.insert(part, rules + 1, self.right[which])
            longer[rules + np.arange(len(rules))] = self.left[which]
            part = longer


def _alternate(score: np.ndarray) -> np.ndarray:
    """Places whose score beats both neighbours'; of a run of equal scores every other one."""
    before, after = np.concatenate(([0], score[:-1])), np.concatenate((score[1:], [0]))
    top = (score > 0) & (score >= before) & (score >= after)
    places = np.flatnonzero(top)
    if not len(places):
        return places
    new = np.concatenate(([True], np.diff(places) > 1))
    runs = np.flatnonzero(new)
    return places[(np.arange(len(places)) - np.repeat(runs, np.diff(np.append(runs, len(places))))) % 2 == 0]


def compress(ids: np.ndarray, end_id: int) -> Grammar:
    """Re-Pair in rounds: each replaces every frequent pair, the most frequent first where pairs overlap."""
    symbols = ids.astype(np.int32)
    first_rule = rules = int(ids.max(initial=end_id)) + 1
    left, right = [np.empty(0, np.int32)], [np.empty(0, np.int32)]
    lengths = np.ones(first_rule, dtype=np.int32)
    while len(symbols) > 1:
        a, b = symbols[:-1], symbols[1:]
        bucket = ((a.astype(np.uint32) * np.uint32(0x9E3779B1) ^ b.astype(np.uint32) * np.uint32(0x85EBCA77)) * np.uint32(0xC2B2AE3D)
                  >> np.uint32(32 - (PAIR_BUCKETS.bit_length() - 1))).astype(np.int32)
        # One pair stands for its bucket: the last one written there.
        firsts, seconds = np.zeros(PAIR_BUCKETS, dtype=np.int32), np.zeros(PAIR_BUCKETS, dtype=np.int32)
        firsts[bucket], seconds[bucket] = a, b
        same = np.flatnonzero((firsts[bucket] == a) & (seconds[bucket] == b) & (a != end_id) & (b != end_id))
        counts = np.bincount(bucket[same], minlength=PAIR_BUCKETS).astype(np.int32)
        counts[counts < LEAST_PAIRS] = 0
        score = np.zeros(len(bucket), dtype=np.int32)
        score[same] = counts[bucket[same]]
        places = _alternate(score)
        # Where overlaps left too few of a pair, a rule is not worth its room.
        often = np.bincount(bucket[places], minlength=PAIR_BUCKETS) >= LEAST_PAIRS // 2
        places = places[often[bucket[places]]]
        if len(places) < max(1, LEAST_GAIN * len(symbols)):
            break
        made = np.flatnonzero(often)
        number = np.zeros(PAIR_BUCKETS, dtype=np.int32)
        number[made] = rules + np.arange(len(made), dtype=np.int32)
        left.append(firsts[made])
        right.append(seconds[made])
        lengths = np.concatenate((lengths, lengths[left[-1]] + lengths[right[-1]]))
        rules += len(made)
        kept = np.ones(len(symbols), dtype=bool)
        kept[places + 1] = False
        renamed = symbols.copy()
        renamed[places] = number[bucket[places]]
        symbols = renamed[kept]
    return Grammar(first_rule, np.concatenate(left), np.concatenate(right), lengths[first_rule:], symbols)


class WordEncoder:
    """Ids of whole texts, by encoding every different word once.

    The vocabulary is a byte-level one in lower case whose words never reach over white space.
    """

    def __init__(self, path: str, end_id: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer, self.end_id = Tokenizer.from_file(path), end_id
        self._forget()

    def _forget(self) -> None:
        # Number 0 is the end of a document.
        self.known: dict[str, int] = {}
        self.ids, self.bounds = np.array([self.end_id], np.int32), np.array([0, 1], np.int64)

    def _encode(self, words: list[str]) -> list[list[int]]:
        """Ids of single words.  Plain lower-case words need no normalizing and splitting, so the model takes them at once."""
        low = [w.lower() for w in words]
        plain = [_PLAIN.fullmatch(w) is not None for w in low]
        others = self.tokenizer.encode_batch_fast([w for w, p in zip(words, plain) if not p], add_special_tokens=False)
        rest, model = iter(others), self.tokenizer.model
        return [[t.id for t in model.tokenize(w if w.isascii() else w.encode().decode("latin-1").translate(_BYTE_LETTERS))] if p
                else next(rest).ids for w, p in zip(low, plain)]

    def _numbers(self, words: list[str]) -> np.ndarray:
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > WORDS_HELD and self.known:
            self._forget()
            new = words
        if new:
            found = self._encode(new)
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            self.known.update(zip(new, range(len(self.bounds) - 1, len(self.bounds) - 1 + len(new))))
            self.ids = np.concatenate((self.ids, np.fromiter((i for ids in found for i in ids), np.int32, int(sizes.sum()))))
            self.bounds = np.concatenate((self.bounds, self.bounds[-1] + np.cumsum(sizes)))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of several texts in a row, each with its end id, and the number of each text's ids."""
        # A comma or full stop after a letter is a piece of its own anyway; without it there are fewer different words.
        texts = pc.replace_substring_regex(texts, r"([A-Za-z])([.,])([ \n])", r"\1 \2\3")
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        numbers = self._numbers(words.dictionary.to_pylist())[words.indices.to_numpy()]
        ends = np.cumsum(pc.list_value_length(split).to_numpy())
        numbers = np.insert(numbers, ends, 0)
        sizes = np.diff(self.bounds)[numbers]
        stops = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.bounds[numbers] - (stops - sizes), sizes) + np.arange(stops[-1] if len(stops) else 0)]
        return ids, np.diff(stops[ends + np.arange(len(ends))], prepend=0)


@lru_cache(maxsize=1)
def _encoder(path: str, end_id: int) -> WordEncoder:
    return WordEncoder(path, end_id)


def _slices(texts: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``size`` bytes each."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        limit = (ends[first - 1] if first else 0) + size
        last = max(first + 1, int(np.searchsorted(ends, limit, side="right")))
        yield first, last
        first = last


def _little(values: np.ndarray) -> bytes:
    return values.astype("<i4").tobytes()


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      shard_bytes: int = SHARD_BYTES) -> None:
    """Write the ids of every whole text, each followed by ``end_id``, in ascending order of ``doc_id``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Documents are
    sorted over all tasks, so each task writes the shards of one range.  A null text
    counts as empty and has its end id only; rows without doc_id come first, and rows
    that repeat one are written each, in order of their texts.  An empty table gives
    an empty one.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer_file, end_id), TaskContext.get().partitionId()
        first = 0
        for batch in batches:
            texts = batch.column(1).fill_null("")
            for low, high in _slices(texts, shard_bytes):
                ids, sizes = encoder.encode(texts[low:high])
                small = compress(ids, end_id)
                row = {"part": part, "first_id": first, "doc_ids": batch.column(0)[low:high].to_pylist(), "n_ids": sizes,
                       "first_rule": small.first_rule, **{c: _little(getattr(small, c)) for c in ("left", "right", "lengths", "symbols")}}
                types = [pa.int32(), pa.int64(), pa.list_(batch.column(0).type), pa.list_(pa.int64()), pa.int32()] + [pa.binary()] * 4
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], names=list(row))
                first += len(ids)

    rows = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows.mapInArrow(encode, f"part int, first_id long, doc_ids array<{kind}>, n_ids array<long>, first_rule int, "
                            "left binary, right binary, lengths binary, symbols binary").write.parquet(path)


def _grammar(row: dict) -> Grammar:
    return Grammar(row["first_rule"], *(np.frombuffer(row[c], "<i4") for c in ("left", "right", "lengths", "symbols")))


def read_document(files: DataFrame, doc_id) -> list[int] | None:
    """The ids of one document, without expanding the rest of its shard; None if there is no such document."""
    row = files.where(F.array_contains("doc_ids", F.lit(doc_id).cast(files.schema["doc_ids"].dataType.elementType))).first()
    if row is None:
        return None
    at = row["doc_ids"].index(doc_id)
    start = sum(row["n_ids"][:at])
    return _grammar(row.asDict()).expand(start, start + row["n_ids"][at]).tolist()


def read_documents(files: DataFrame) -> DataFrame:
    """Every document in token files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``.

    The checksum is that of the ids as little-endian 32-bit numbers.  The ids of whole
    parts are summed first; there are as many parts as tasks that wrote them.
    """
    before, total = {}, 0
    for row in files.groupBy("part").agg(F.sum(F.expr("aggregate(n_ids, 0L, (a, b) -> a + b)")).alias("n")).orderBy("part").collect():
        before[row["part"]] = total
        total += row["n"]
    kind = files.schema["doc_ids"].dataType.elementType.simpleString()

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {c: batch.column(c)[i].as_py() for c in ("part", "first_id", "first_rule", "left", "right", "lengths", "symbols")}
                sizes = batch.column("n_ids")[i].values.to_numpy()
                ends = np.cumsum(sizes)
                body = memoryview(_little(_grammar(row).expand()))
                sums = [zlib.crc32(body[4 * a:4 * b]) for a, b in zip((ends - sizes).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[i].values, pa.array(before[row["part"]] + row["first_id"] + ends - sizes), pa.array(sizes),
                     pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.mapInArrow(check, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and list what they hold, read back from them.

    The vocabulary is in ``tokenizer_dir`` or the folder that TOKENIZER_DIR names.
    Without ``out_dir`` the files go below ``spark.checkpoint.dir``.
    """
    path = f"{out_dir or Scratch(spark, 'token-files').root}/tokens.parquet"
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_file, end_id=2)
    return read_documents(spark.read.parquet(path))
