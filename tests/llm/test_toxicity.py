"""Toxicity scores on held-out documents, with disguised spellings and exceptions."""

from __future__ import annotations

import random

from inboxlens.llm.toxicity import Lexicon, fold, learn_toxicity, score_toxicity, without_toxic


def invented_rows(n: int) -> list[tuple[int, str, int]]:
    """Made-up documents; a third holds made-up insults."""
    rng = random.Random(n)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(300)]
    rows = []
    for i in range(n):
        text = rng.choices(words, k=rng.randrange(20, 200))
        if i % 3 == 0:
            text += rng.choices(["grumblor", "snarkel", "snarkels", "vexoid"], k=4)
        rng.shuffle(text)
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    return rows


def test_fold():
    assert fold("Іd1оt, YOU!") == " idiot you " and fold(None) == "  " and fold("$cum b@g @ 5") == " scum bag s "


def test_fold_full_width_accented_and_unseen_characters():
    assert fold("\uff29\uff44\uff49\uff4f\uff54 \u00eddi\u00f6t i\u200bd\u00adiot") == " idiot idiot idiot "


def test_rare_but_clear_insult_is_learned(spark):
    # Made-up insults: one in nearly all toxic texts, one in 16 of 708.
    rows = [(i, f"plain words {i} " + ("grumblor" if i % 3 == 0 else "") + (" quibbert" if i % 270 == 0 else ""), int(i % 3 == 0))
            for i in range(2100)]
    rows += [(3000 + i, f"some quibbert {i}", 1) for i in range(8)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    weights, _ = learn_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert any(" quibbert ".startswith(t) for t in weights) and not any(" plain ".startswith(t) for t in weights)


def test_exceptions_cancel_terms():
    lexicon = Lexicon({" trash ": 5.0})
    assert lexicon.features("the trash")[1] > 0 and lexicon.features("the trash can")[1] == 0


def test_held_out_documents(spark):
    rows = invented_rows(900)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(d, y, "t") for d, _, y in rows[:600]] + [(1, None, "t"), (None, 1, "t")], "doc_id long, toxic int, text string")
    model = learn_toxicity(docs, labels)
    assert any(t.startswith(" snark") for t in model[0])
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(docs, *model).collect()}
    assert sum((scores[d] >= 0.7) == (y == 1) for d, _, y in rows[600:]) >= 297
    odd = spark.createDataFrame([(1, None, 9), (2, "", 9), (3, "you gruмbl0r vex0id " * 3, 9), (4, "abcde " * 200_000, 9)],
                                "doc_id long, text string, score int")
    got = {r["doc_id"]: r["score"] for r in score_toxicity(odd, *model).collect()}
    assert got[1] == got[2] < 0.5 and got[3] > 0.7 and got[4] < 0.5
    kept = without_toxic(odd, labels.limit(0))
    assert kept.columns == odd.columns and kept.count() == 4 and score_toxicity(docs.limit(0), *model).count() == 0
