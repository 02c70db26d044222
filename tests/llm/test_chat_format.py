"""Conversations survive formatting, and the loss mask covers what the assistant says."""

from __future__ import annotations

import base64
import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from inboxlens.llm.chat_format import BODY, END, HEAD, ChatTemplate, conversation_digests, escape, format_conversations, unescape

# Chat turns made up for the test, full of the template's own control strings.
PIECES = st.lists(st.sampled_from(["\\", "###", "### ", ": ", "</turn>", "assistant", "\n", "é", "ok", " "]) | st.text(max_size=3), max_size=8)
TEXTS = PIECES.map("".join).filter(lambda t: t.isprintable() or "\n" in t).map(lambda t: t.encode("utf-8", "ignore").decode())


@pytest.fixture(scope="module")
def rank_file(tmp_path_factory):
    path = tmp_path_factory.mktemp("ranks") / "bytes.tiktoken"
    path.write_bytes(b"".join(base64.b64encode(bytes([b])) + b" %d\n" % b for b in range(256)))
    return str(path)


@given(turns=st.lists(st.tuples(st.sampled_from(["user", "assistant", "</turn>", ""]), TEXTS), max_size=5))
def test_round_trip(rank_file, turns):
    template = ChatTemplate(rank_file)
    ids, mask = template.assemble(turns)
    assert template.read(ids) == turns and len(ids) == len(mask)
    assert "".join(template.masked(ids, mask)) == "".join(t for r, t in turns if r == "assistant")
    assert template.render(ids) == "".join(HEAD + escape(r) + BODY + escape(t) + END for r, t in turns)
    assert all(unescape(escape(t)) == t and "</turn>" not in escape(t).replace("\\</turn>", "") for _, t in turns)


def test_digests_of_odd_rows(spark, rank_file):
    # Made-up turns: out of order, without text, without role, a repeated row and a very long text.
    rows = [(1, 1, "assistant", "B"), (1, 0, "user", "a"), (2, 0, "assistant", None), (3, 0, None, "x"), (3, 1, "assistant", "y" * 200_000),
            (4, 0, "assistant", "same"), (4, 0, "assistant", "same")]
    table = spark.createDataFrame([(*r, "z") for r in rows], "conv_id long, turn int, role string, text string, ids string")
    got = {r["conv_id"]: r for r in conversation_digests(format_conversations(table, rank_file), rank_file).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got[1]["turns_sha256"] == digest("user\na\nassistant\nB\n") and got[1]["loss_sha256"] == digest("B")
    assert got[2]["n_turns"] == 1 and got[2]["loss_chars"] == 0 and got[2]["turns_sha256"] == digest("assistant\n\n")
    assert got[3]["turns_sha256"] == digest("\nx\nassistant\n" + "y" * 200_000 + "\n") and got[3]["loss_chars"] == 200_000
    assert got[4]["n_turns"] == 2 and got[4]["loss_sha256"] == digest("samesame")
    assert format_conversations(table.limit(0), rank_file).count() == 0
