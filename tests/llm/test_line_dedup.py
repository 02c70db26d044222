"""Removal of repeated passages against a plain loop over all lines."""

from __future__ import annotations

import random

from inboxlens.llm.line_dedup import remove_repeated_lines


def cut(rows: list[tuple[int, str | None]]) -> list[tuple[int, str | None, int]]:
    seen: set[tuple[str, ...]] = set()
    out = []
    for doc, text in sorted(rows, key=lambda r: r[0]):
        lines = (text or "").split("\n")
        full = [i for i, line in enumerate(lines) if line.strip(" ")]
        gone: set[int] = set()
        size = min(3, len(full))
        for run in zip(*(full[k:] for k in range(size))):
            window = tuple(lines[i] for i in run)
            if window in seen:
                gone |= set(range(run[0], run[-1] + 1))
            seen.add(window)
        out.append((doc, "\n".join(x for i, x in enumerate(lines) if i not in gone) if gone else text, len(gone)))
    return out


def test_same_texts_as_a_plain_loop(spark):
    rng = random.Random(4)
    texts: list[str | None] = [None, "", "\n\n", "a\nb", "a\nb\nc", "a\n\nb\n \nc\nlast", "a\nb\nc\n" * 50, "x\nx\nx\nx\nx"]
    texts += ["\n".join(rng.choices(["p", "q", "r", "", "s"], k=rng.randrange(1, 30))) for _ in range(60)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(d, t, "s", "f") for d, t in rows], "doc_id long, text string, spans string, first string")
    got = remove_repeated_lines(docs.repartition(7)).select("doc_id", "text", "lines_removed").collect()
    assert sorted(map(tuple, got)) == cut(rows)


def test_repeated_rows_are_treated_alike_and_one_text_survives(spark):
    docs = spark.createDataFrame([(1, "a\nb\nc"), (1, "a\nb\nc"), (None, "a\nb\nc")], "doc_id int, text string")
    got = remove_repeated_lines(docs).collect()
    assert len(got) == 3 and any(r["text"] == "a\nb\nc" for r in got)
    assert len({tuple(r) for r in got if r["doc_id"] == 1}) == 1
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_long_passages_go_whatever_their_lines(spark):
    say = lambda name, n: " ".join(f"{name}{i}" for i in range(n)) + "."
    one, three = say("One", 60), " ".join(say(name, 20) for name in ("Red", "Green", "Blue"))
    two = say("Left", 30) + "\n" + say("Right", 30)
    rows = [(1, f"a\n{one}\nb"), (2, f"c\n{one}\nd"), (3, f"e\n{three}\nf"), (4, f"g\n{three} {say('More', 9)}\nh"),
            (5, f"i\n{two}\nj"), (6, f"k\n{two}\nl"), (7, "short\ntext"), (8, "short\ntext"), (9, "short\nother")]
    got = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {d: (t, 0) for d, t in rows} | {
        2: ("c\nd", 1), 4: (f"g\n{say('More', 9)}\nh", 1), 6: ("k\nl", 2), 8: ("", 2)}


def test_long_repeated_document(spark):
    text = "\n".join(f"line {i} of a long text" for i in range(60_000))
    docs = spark.createDataFrame([(1, text), (2, f"{text}\nan end of its own")], "doc_id long, text string")
    got = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in remove_repeated_lines(docs).collect()}
    assert got == {1: (text, 0), 2: ("an end of its own", 60_000)}
