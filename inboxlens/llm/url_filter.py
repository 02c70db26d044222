"""Verdicts on page addresses from host and path rules, held as a sorted array of digests.

The 64-bit digests of all rules lie sorted in one file that tasks memory-map, so
a list of many millions of rules costs no memory per worker.  An address is
probed under each of its parent domains and each path length that rules have;
a digest that is found counts only if the stored rule is the same string.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from inboxlens.llm.scratch import read_table
from inboxlens.session import checkpoint_root

#: (rule, verdict): a host with all its subdomains, then the start of the path.
SITE_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)

_UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_END_OF_HOST = re.compile(r"[/?#]")
_END_OF_PATH = re.compile(r"[?#]")


def split_url(url: str | None) -> tuple[str, str]:
    """Lower-cased host and the path of an address; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    end = _END_OF_HOST.search(rest)
    host = rest[:end.start()] if end else rest
    return host.translate(_UPPER), _END_OF_PATH.split(rest[len(host):], maxsplit=1)[0]


def index_rules(rules: Iterable[tuple[str, str]]) -> bytes:
    """One file of rules: a header, then sorted digests, text offsets, verdicts and rule texts.

    The last verdict given for a rule holds.
    """
    unique = dict(rules)
    texts = sorted(unique, key=lambda r: xxhash.xxh64_intdigest(r))
    body = [r.encode() for r in texts]
    header = {"n": len(texts), "labels": sorted({r.partition("/")[0].count(".") + 1 for r in texts}),
              "paths": sorted({len(r) - len(r.partition("/")[0]) for r in texts})}
    head = json.dumps(header).encode()
    head += b" " * (-(len(head) + 8) % 8)
    return b"".join([np.int64(len(head)).tobytes(), head,
                     np.array([xxhash.xxh64_intdigest(r) for r in texts], np.uint64).tobytes(),
                     np.cumsum([0, *map(len, body)], dtype=np.int64).tobytes(),
                     bytes(unique[r] == "block" for r in texts), *body])


class RuleIndex:
    """Longest matching rule of each address, by binary search in the memory-mapped file."""

    def __init__(self, path: str):
        raw = np.memmap(path, dtype=np.uint8, mode="r")
        size = int(raw[:8].view(np.int64)[0])
        header = json.loads(raw[8:8 + size].tobytes())
        n, at = header["n"], 8 + size
        self.labels, self.paths = header["labels"], header["paths"]
        self.digests = raw[at:at + 8 * n].view(np.uint64)
        self.offsets = raw[at + 8 * n:at + 16 * n + 8].view(np.int64)
        self.blocks = raw[at + 16 * n + 8:at + 17 * n + 8]
        self.texts = raw[at + 17 * n + 8:]

    def match(self, parts: list[tuple[str, str]]) -> list[tuple[str | None, str | None]]:
        """(rule, verdict) of each (host, path); the longest rule wins, at a tie the longer host."""
        found: list[tuple[str | None, str | None]] = [(None, None)] * len(parts)
        if not len(self.digests):
            return found
        tries, owner = [], []
        for i, (host, path) in enumerate(parts):
            names = host.split(".")
            for k in self.labels:
                if host and k <= len(names):
                    parent = ".".join(names[-k:])
                    tries += [parent + path[:m] for m in self.paths if m <= len(path)]
            owner += [i] * (len(tries) - len(owner))
        keys = np.fromiter(map(xxhash.xxh64_intdigest, tries), np.uint64, len(tries))
        at = np.searchsorted(self.digests, keys)
        for j in np.flatnonzero(self.digests[np.minimum(at, len(self.digests) - 1)] == keys):
            k = int(at[j])
            while k < len(self.digests) and self.digests[k] == keys[j]:
                text = self.texts[self.offsets[k]:self.offsets[k + 1]].tobytes().decode()
                best = found[owner[j]][0]
                # Later tries of one address have longer hosts, so an equal length replaces.
                if text == tries[j] and (best is None or len(text) >= len(best)):
                    found[owner[j]] = (text, "block" if self.blocks[k] else "allow")
                k += 1
        return found


def _publish(spark: SparkSession, content: bytes) -> str:
    """Put a file into the cluster's shared folder and have Spark hand it to every executor."""
    name = f"rules-{uuid.uuid4().hex[:12]}.bin"
    target = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint_root(spark)}/inboxlens/{name}")
    out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target)
    out.write(content)
    out.close()
    spark.sparkContext.addFile(target.toString())
    return name


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], default: str = "allow") -> DataFrame:
    """The verdict on every page's address.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored.  Returns one
    row per input row: ``page_id``, ``host``, ``path``, ``rule`` (null if none fits)
    and ``verdict``, ``default`` where no rule fits.  A null address, or one without
    ``://``, has an empty host and path and fits no rule.  Repeated rows get a row
    each; an empty table gives an empty result.
    """
    name = _publish(pages.sparkSession, index_rules(rules))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RuleIndex(SparkFiles.get(name))
        for batch in batches:
            parts = [split_url(u) for u in batch.column(1).to_pylist()]
            found = index.match(parts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(list(c), pa.string()) for c in (
                    [h for h, _ in parts], [p for _, p in parts], [r for r, _ in found], [v or default for _, v in found]))],
                names=["page_id", "host", "path", "rule", "verdict"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url").mapInArrow(
        judge, f"page_id {kind}, host string, path string, rule string, verdict string")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's address judged by the site rules."""
    return judge_urls(read_table(spark, data_dir, "pages"), SITE_RULES)
