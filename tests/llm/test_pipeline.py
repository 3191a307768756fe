"""The five stages of the corpus pipeline on a small corpus with one case for each."""

from __future__ import annotations

import random

import corpus_pipeline
from platewise.session import new_output_path


def sentences(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join(" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(8)) + "." for _ in range(count))


def test_each_stage_takes_out_its_own_case(spark):
    # Made up for the test: an insult is any text with the invented word "grumbol".
    texts = {i: sentences(i, 8) + " grumbol" * (i % 4 == 0) for i in range(80)}
    toxic = {i for i in texts if i % 4 == 0}
    passage = sentences(500, 9)
    texts |= {101: texts[1].upper(), 102: texts[2] + " tail", 103: f"{sentences(501, 6)} {passage}",
              104: f"{passage} {sentences(502, 6)}", 105: passage, 106: None, 107: "", 108: "grumbol " * 9}
    folder = new_output_path(spark, "test_corpus")
    spark.createDataFrame([(i, t, len(t or ""), "x") for i, t in texts.items()],
                          "doc_id long, text string, n_chars long, lang string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i in toxic)) for i in range(60)],
                          "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name.replace(" ", "_"))
        assert docs.columns == ["doc_id", "text", "n_chars", "lang"]
        left.append({r["doc_id"]: r["text"] for r in docs.collect()})
    kept = set(texts) - toxic - {108}
    assert set(left[0]) == kept
    assert set(left[1]) == kept - {1, 106}  # of equal texts the largest id stays; null counts as empty
    assert set(left[2]) == kept - {1, 106, 102}
    assert set(left[3]) == kept - {1, 106, 102, 105, 107}
    assert left[3][103] == texts[103] and left[3][104].strip() == sentences(502, 6)
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in packed} == set(left[3])
