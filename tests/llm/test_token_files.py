"""Token files: exact round trips, the same ids as the tokenizer gives whole texts, and access to single documents."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from inboxlens.llm import token_files
from inboxlens.llm.token_files import WordEncoder, compress, document_token_files, read_document, read_documents, write_token_files


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@given(st.lists(st.integers(0, 4), max_size=400), st.integers(1, 30), st.integers(0, 500), st.integers(0, 500))
def test_expanding_gives_the_ids_back(ids, times, start, size):
    ids = np.array(ids * times, dtype=np.int32)
    small = compress(ids, end_id=2)
    assert small.expand().tolist() == ids.tolist()
    assert small.expand(start, min(start + size, len(ids))).tolist() == ids[start:start + size].tolist()
    assert not {2} & set(small.left.tolist() + small.right.tolist())
    assert small.lengths.tolist() == [len(token_files.Grammar(small.first_rule, small.left, small.right, small.lengths, np.array([r], np.int32)).expand())
                                      for r in range(small.first_rule, small.first_rule + len(small.left))]


def test_repeated_text_gets_short():
    ids = np.array([5, 6, 7, 8, 9, 10, 11, 2] * 5000 + [3] * 10_000, dtype=np.int32)
    small = compress(ids, end_id=2)
    assert len(small.symbols) < len(ids) / 3 and (small.expand() == ids).all()


ODD = ["", " \n\t\x0b", "And, so. On.\nThe END., x ...,", "don't I'LL 'S", "ÜBER straße Été été ÷ ×", "a b c ́x", "İstanbul ΣΑΣ",
       "x<|endoftext|>y <|ENDOFTEXT|> <|startoftext|>", "1234 5,6. 7", "\U0001f600\U0001f600 中文", "\x00 \x7f\x85z", "ab" * 20_000, "one, " * 30_000]


def test_same_ids_as_whole_texts(vocabulary):
    """The texts are made up for the test; some hold control strings of the vocabulary."""
    ids, sizes = WordEncoder(vocabulary, 2).encode(pa.array(ODD))
    whole = [[*e.ids, 2] for e in Tokenizer.from_file(vocabulary).encode_batch(ODD, add_special_tokens=False)]
    assert np.split(ids, np.cumsum(sizes)[:-1])[0].tolist() == [2]
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == whole


def test_documents_in_order(spark, tmp_path, vocabulary):
    rows = [(7 * i % 211 - 5, f"text {i} " * (i % 40), "n") for i in range(211)] + [(1000 + i, t, "n") for i, t in enumerate(ODD)]
    rows += [(None, "lost", "n"), (5000, None, "n"), (5001, "again", "n"), (5001, "again", "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(4)
    path = f"{tmp_path}/tokens"
    write_token_files(docs, path, vocabulary, 2, shard_bytes=2000)
    files = spark.read.parquet(path)
    expected, start = [], 0
    tokenizer = Tokenizer.from_file(vocabulary)
    for doc, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((doc, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = sorted(map(tuple, read_documents(files).collect()), key=lambda r: r[1])
    assert got == expected
    assert files.count() > 5
    assert read_document(files, 1003) == [*tokenizer.encode(ODD[3], add_special_tokens=False).ids, 2]
    assert read_document(files, 5000) == [2] and read_document(files, -99) is None


def test_no_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert document_token_files(spark, str(tmp_path), out_dir=f"{tmp_path}/out").count() == 0
