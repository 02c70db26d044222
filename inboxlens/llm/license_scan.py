"""License notices in documents, found by how well known notices help to compress a text.

A sentence or title that speaks of licenses, also one wrapped over lines, is compressed alone and once with each notice
as a raw zstandard dictionary.  The notices that save most are compared with the
sentence word by word; the first whose differences leave its meaning alone wins.
"""

from __future__ import annotations

import difflib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.llm.scratch import read_table

#: License, the usual wording of its notice, and the words that tell it from other licenses.
NOTICES = (
    ("MIT", "Released under the MIT License.", "mit"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files.", "permission free charge software copy"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0.", "apache 2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3.", "gnu general 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2.", "gnu general 2"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3.", "gnu lesser 3"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3.", "gnu affero 3"),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1.", "gnu lesser 2.1"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted.", "permission purpose fee granted"),
    ("Unlicense", "This is free and unencumbered software released into the public domain.", "unencumbered public domain"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software.", "neither name contributors endorse"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License.", "bsd 3-clause"),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License.", "bsd 2-clause"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mozilla 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0.", "cc by 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0.", "cc by-sa 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0.", "cc by-nc 4.0"),
    ("CC0-1.0", "Released under CC0 1.0 Universal.", "cc0 1.0"),
)
#: Titles and tags, which count only if all their words follow each other.
TITLES = (
    ("MIT", "MIT License"), ("Apache-2.0", "Apache License, Version 2.0"), ("Apache-2.0", "Apache License 2.0"),
    *((f"{short}-{n}.0", f"GNU {kind}General Public License{how}{n}{end}") for short, kind, numbers in
      (("GPL", "", "23"), ("LGPL", "Lesser ", "3"), ("AGPL", "Affero ", "3")) for n in numbers
      for how, end in ((", version ", ""), (" v", ""), (" v", ".0"))),
    ("BSD-3-Clause", "BSD 3-Clause License"), ("BSD-2-Clause", "BSD 2-Clause License"),
    ("ISC", "ISC License"), ("EPL-2.0", "Eclipse Public License 2.0"), ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("LGPL-2.1", "GNU Lesser General Public License, version 2.1"), ("LGPL-2.1", "GNU Lesser General Public License v2.1"),
    ("MPL-2.0", "Mozilla Public License, Version 2.0"), ("MPL-2.0", "Mozilla Public License 2.0"),
    *((name, f"SPDX-License-Identifier: {name}{end}") for name in dict.fromkeys(n[0] for n in NOTICES)
      for end in (("", "-only", "-or-later") if "GPL" in name else ("",))),
)
_FORMS = NOTICES + tuple((name, text, "") for name, text in TITLES)
#: Only sentences with one of these are compressed.
CUES = re.compile(r"licen[sc]e|permission[\s#*/;%>-]+is[\s#*/;%>-]+hereby|released[\s#*/;%>-]+under|public[\s#*/;%>-]+domain|hereby[\s#*/;%>-]+granted|neither[\s#*/;%>-]+the[\s#*/;%>-]+name", re.IGNORECASE)
#: A notice may be wrapped over so many lines.
WRAPPED = 4
#: At most this share of a notice's words may be missing from the sentence.
MISSING = 0.4
#: Such a word added to a notice, or up to ``BEFORE`` words ahead of it, says that the license does not hold.
DENIALS = {"not", "never", "no", "isn't", "neither", "nor", "unlike", "than", "instead", "except", "formerly", "previously", "incompatible"}
BEFORE = 8

_SENTENCES = re.compile(r"(?<=[.!?])[^\S\n]+(?=[A-Z])")
_MARGIN = re.compile(r"^[\s#*/;%>-]+")
_WORDS = re.compile(r"[\w.'-]*\w")


@lru_cache(maxsize=1)
def _compressors() -> tuple[zstandard.ZstdCompressor, list[zstandard.ZstdCompressor]]:
    def with_notice(text: str) -> zstandard.ZstdCompressor:
        content = zstandard.ZstdCompressionDict(text.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return zstandard.ZstdCompressor(level=9, dict_data=content, write_checksum=False)
    return zstandard.ZstdCompressor(level=9, write_checksum=False), [with_notice(n[1]) for n in _FORMS]


def match_notice(block: str) -> tuple[str, float, list[str]] | None:
    """License of a sentence, the share of its size that the notice saves, and the wording differences."""
    alone, helped = _compressors()
    raw = block.lower().encode()
    size = len(alone.compress(raw))
    saved = sorted(((size - len(c.compress(raw))) / size, -k) for k, c in enumerate(helped))
    words = [w.lower() for w in _WORDS.findall(block)]
    for share, k in reversed(saved):
        name, text, keys = _FORMS[-k]
        if share <= 0:
            break
        usual = [w.lower() for w in _WORDS.findall(text)]
        if not keys and f" {' '.join(usual)} " not in f" {' '.join(words)} ":
            continue
        steps = difflib.SequenceMatcher(None, usual, words, autojunk=False).get_opcodes()
        kept = [(c, d) for op, _, _, c, d in steps if op == "equal"]
        changes = [(op, usual[a:b], words[c:d]) for op, a, b, c, d in steps if op != "equal"]
        if kept and any(w in DENIALS for op, _, _, c, d in steps if op != "equal"
                        for w in words[max(c, kept[0][0] - BEFORE):min(d, kept[-1][1])]):
            continue
        gone = sum(len(old) for _, old, _ in changes)
        if set(keys.split()) <= set(words) and gone <= MISSING * len(usual):
            return name, share, [f"-{w}" for _, old, _ in changes for w in old] + [f"+{w}" for _, _, new in changes for w in new]
    return None


def notices(text: str) -> Iterator[tuple[str, tuple[str, float, list[str]]]]:
    """Every notice of a text, in order, with what ``match_notice`` says of it.

    Sentences within one line come first; lines without a notice of their own are then joined
    with the next ones, up to a blank line or the end of the sentence.
    """
    pieces = [piece.strip() for line in text.split("\n") for piece in _SENTENCES.split(line)]
    plain = [_MARGIN.sub("", p) for p in pieces]
    # Whether a sentence goes on from each piece to the next.
    goes_on = [bool(a and b) and not (a[-1] in ".!?" and b[0].isupper()) for a, b in zip(plain, plain[1:])] + [False]
    cued = [at for at, p in enumerate(pieces) if CUES.search(p)]
    cued += [at for at in range(len(pieces) - 1) if goes_on[at] and CUES.search(f"{plain[at][-40:]} {plain[at + 1][:40]}")]
    found: dict[int, tuple[str, tuple[str, float, list[str]]]] = {}
    taken: set[int] = set()
    for size in range(1, WRAPPED + 1):
        for first in sorted({at - k for at in cued for k in range(size) if at >= k}):
            run = range(first, first + size)
            if run[-1] >= len(pieces) or not taken.isdisjoint(run) or not all(goes_on[at] for at in run[:-1]):
                continue
            block = pieces[first] if size == 1 else " ".join(plain[at] for at in run)
            match = match_notice(block) if CUES.search(block) else None
            if match:
                found[first] = block, match
                taken.update(run)
    for first in sorted(found):
        yield found[first]


def find_licenses(docs: DataFrame) -> DataFrame:
    """License notices of every document, one row for each sentence or title that is one.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``license``, ``notice`` (the sentence, on one line), ``saving`` and ``differences``.
    Null and empty texts have none, repeated rows are reported each, and an empty
    table gives an empty result.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, rows = [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                for block, found in notices(text):
                    at.append(i)
                    rows.append((found[0], block, found[1], found[2]))
            kinds = (pa.string(), pa.string(), pa.float64(), pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), *(pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds))],
                names=["doc_id", "license", "notice", "saving", "differences"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text").where(F.col("text").rlike(f"(?i){CUES.pattern}"))
            .mapInArrow(scan, f"doc_id {kind}, license string, notice string, saving double, differences array<string>"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of all documents."""
    return find_licenses(read_table(spark, data_dir, "documents"))
