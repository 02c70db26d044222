"""Conversations as token sequences with a loss mask, assembled from separately encoded segments.

A turn reads ``### role: text</turn>``.  Its three marks are reserved ids that no
text can produce, and the same strings inside a role or text are escaped with a
backslash, so the rendered string is as unambiguous as the ids.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Control strings of the template, in the order of their reserved ids.
HEAD, BODY, END = "### ", ": ", "</turn>"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_CONTROL = re.compile(r"\\|###|</turn>")
_ESCAPED = re.compile(r"\\(\\|###|</turn>)")


def escape(text: str) -> str:
    """Put a backslash before every backslash and control string."""
    return _CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[1], text)


@lru_cache(maxsize=2)
def _encoding(rank_file: str) -> tiktoken.Encoding:
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("chat", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


class ChatTemplate:
    """Encodes and reads back conversations with the vocabulary of one rank file."""

    def __init__(self, rank_file: str, loss_roles: Iterable[str] = ("assistant",)):
        self.encoding = _encoding(rank_file)
        self.head = self.encoding.n_vocab
        self.body, self.end = self.head + 1, self.head + 2
        self.loss_roles = frozenset(loss_roles)

    def _encode(self, text: str) -> list[int]:
        return self.encoding.encode_ordinary(escape(text))

    def assemble(self, turns: Iterable[tuple[str, str]]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids and loss mask of (role, text) turns."""
        parts, steps, at = [], [], 0
        for role, text in turns:
            name, said = self._encode(role), self._encode(text)
            parts += [[self.head], name, [self.body], said, [self.end]]
            start = at + len(name) + 2
            at = start + len(said) + 1
            if role in self.loss_roles:
                steps += [(start, 1), (at - 1, -1)]
        change = np.zeros(at + 1, dtype=np.int8)
        for place, step in steps:
            change[place] += step
        ids = np.fromiter((i for part in parts for i in part), np.int32, at)
        return ids, np.cumsum(change[:-1]).astype(bool)

    def _decode(self, ids: np.ndarray) -> str:
        return unescape(self.encoding.decode(ids.tolist()))

    def read(self, ids: np.ndarray) -> list[tuple[str, str]]:
        """The (role, text) turns of a token sequence."""
        heads, bodies, ends = (np.flatnonzero(ids == mark) for mark in (self.head, self.body, self.end))
        return [(self._decode(ids[h + 1:b]), self._decode(ids[b + 1:e])) for h, b, e in zip(heads, bodies, ends)]

    def masked(self, ids: np.ndarray, mask: np.ndarray) -> list[str]:
        """The texts under the loss mask, one for each run."""
        edges = np.flatnonzero(np.diff(np.concatenate(([False], mask, [False])).astype(np.int8)))
        return [self._decode(ids[a:b]) for a, b in zip(edges[::2], edges[1::2])]

    def render(self, ids: np.ndarray) -> str:
        """The sequence as one string, with the marks written out."""
        marks = {self.head: HEAD, self.body: BODY, self.end: END}
        cuts = np.flatnonzero(ids >= self.head)
        pieces, at = [], 0
        for cut in cuts:
            pieces += [self.encoding.decode(ids[at:cut].tolist()), marks[int(ids[cut])]]
            at = cut + 1
        return "".join(pieces)


def _by_conversation(rows: DataFrame) -> DataFrame:
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def format_conversations(rows: DataFrame, rank_file: str) -> DataFrame:
    """Each conversation as ``conv_id``, ``ids`` and ``loss`` (the mask, one flag per id).

    ``rows`` needs ``conv_id``, ``turn``, ``role`` and ``text``, a row for each turn;
    other columns are ignored.  Turns follow ``turn``, ties the role and then the
    text; repeated rows are repeated turns.  A null role or text is empty, a null
    turn comes first, and rows without conv_id form one conversation.  An empty
    table gives an empty result.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = ChatTemplate(rank_file)
        for batch in batches:
            for one in range(len(batch)):
                turns = batch.column(1)[one].as_py()
                ids, mask = template.assemble((t["role"], t["text"]) for t in turns)
                yield pa.RecordBatch.from_arrays([batch.column(0)[one:one + 1], pa.array([ids]), pa.array([mask])],
                                                 names=["conv_id", "ids", "loss"])

    kind = rows.schema["conv_id"].dataType.simpleString()
    return _by_conversation(rows).mapInArrow(build, f"conv_id {kind}, ids array<int>, loss array<boolean>")


def conversation_digests(formatted: DataFrame, rank_file: str) -> DataFrame:
    """What formatted conversations say, read back from their ids: turn count, digests and lengths."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = ChatTemplate(rank_file)
        for batch in batches:
            out = []
            for ids, mask in zip(batch.column(1), batch.column(2)):
                ids, mask = ids.values.to_numpy(), ids_mask(mask)
                turns = template.read(ids)
                learned = "".join(template.masked(ids, mask))
                whole = "".join(f"{role}\n{text}\n" for role, text in turns)
                out.append((len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(learned),
                            hashlib.sha256(learned.encode()).hexdigest(), len(template.render(ids))))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([row[k] for row in out], kind) for k, kind in enumerate(kinds))],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    def ids_mask(mask: pa.ListScalar) -> np.ndarray:
        return mask.values.to_numpy(zero_copy_only=False)

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                        "loss_sha256 string, formatted_chars long")


def formatted_conversations(conversations: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of all conversations, formatted with the byte-level vocabulary of ``tokenizer_dir``.

    The folder, by default the one TOKENIZER_DIR names, must exist on every executor.
    """
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return conversation_digests(format_conversations(conversations, rank_file), rank_file)
