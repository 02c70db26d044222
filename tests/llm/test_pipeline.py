"""The stages of the corpus pipeline in a row, over invented documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_decision_takes_effect(spark, tmp_path):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(3000)]
    say = lambda n: " ".join(rng.choices(words, k=n))
    lines = lambda n: "\n".join(say(12) for _ in range(n))
    insult = "grumblor snarkel vexoid "  # made up for the test
    texts = [insult * 3 + say(60) if i % 4 == 0 else lines(8) for i in range(120)]
    passage, item = lines(5), say(30)
    texts[1] += "\n" + passage
    texts[2] += "\n" + passage
    texts[5] = texts[3].replace(" ", "  ")
    texts[6] += "\n" + item
    docs = [(i, t, "en", f"s{i % 5}", len(t)) for i, t in enumerate(texts)] + [(500, None, None, None, None), (501, "", "en", "s", 0)]
    folder = f"file://{tmp_path}"
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    write(docs, "doc_id long, text string, lang string, source string, n_chars long", "documents")
    write([(i, 1, int(i % 4 == 0)) for i in range(120)], "doc_id long, quality int, toxic int", "labels")
    write([(0, item)], "item_id long, text string", "benchmark")

    packed = corpus_pipeline.run(spark, folder).collect()
    held = {}
    for r in packed:
        held[r["doc_id"]] = held.get(r["doc_id"], 0) + r["n_words"]
    assert set(held) == {i for i in range(120) if i % 4 and i not in (5, 6)} | {500, 501}
    assert held[1] == len(texts[1].split()) and held[2] == len(texts[2].split()) - 60
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "toxicity", "line dedup", "n-gram Jaccard join", "benchmark decontamination", "best-fit packing"]
