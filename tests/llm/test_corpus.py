"""Corpus operators on small tables, against brute force, round trips and public encoders."""

from __future__ import annotations

import itertools
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from platewise.llm import (
    chat,
    embeddings,
    exact_dedup,
    language,
    near_duplicates,
    packing,
    pieces,
    repeated_spans,
    token_lengths,
    toxicity,
)
from platewise.session import new_output_path

SCHEMA = "doc_id long, text string, digest string, n long"
ODD = [(None, "no id"), (1, None), (2, ""), (3, "One two."), (3, "One two."), (4, "one TWO."), (5, "É à  b\n\n c ")]


def docs(spark, rows):
    """Rows with two more columns, named like some that the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(count)]


def test_equal_texts_keep_the_largest_id_and_later_batches_meet_the_index(spark):
    index = exact_dedup.DigestIndex(spark, new_output_path(spark, "test_index"), buckets=4)
    found = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in index.add(docs(spark, ODD)).collect()}
    assert found[3] == (4, 2, False) and found[4] == (4, 2, True) and found[1] == (2, 2, False)
    again = {r["doc_id"]: (r["keep_id"], r["kept"]) for r in index.add(docs(spark, [(9, "ONE two."), (8, "é")])).collect()}
    assert again == {9: (4, False), 8: (8, True)}
    assert index.add(docs(spark, []).limit(0)).count() == 0


def test_an_index_is_found_again_by_its_path(spark):
    path = new_output_path(spark, "test_index")
    exact_dedup.DigestIndex(spark, path, buckets=3).add(docs(spark, [(1, "One"), (None, "two"), (None, "TWO")]))
    for table in spark.catalog.listTables():  # as in a session that never saw it; the files stay
        if table.name.startswith("digests_"):
            spark.sql(f"DROP TABLE {table.name}")
    index = exact_dedup.DigestIndex(spark, path)
    assert index.digests().count() == 2
    found = {(r["doc_id"], r["kept"]) for r in index.add(docs(spark, [(1, "One"), (2, "ONE"), (3, "new")])).collect()}
    assert found == {(1, True), (2, False), (3, True)}
    again = index.add(docs(spark, [(None, "two"), (None, "TWO"), (None, "Two")])).collect()
    assert sorted((r["group_size"], r["kept"]) for r in again) == [(3, False), (3, False), (3, True)]


def smallest_reachable(links: list[tuple[int, int]], nodes) -> dict[int, int]:
    """The smallest number that a walk over the links finds from each node."""
    found = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    return found


def test_similar_documents_match_brute_force(spark):
    base = words(1, 60)
    rows = list(ODD)
    for i in range(12):
        text = list(base)
        for j in random.Random(i).sample(range(60), i % 4):
            text[j] = f"new{i}{j}"
        rows.append((10 + i, " ".join(text)))
    sets = {i: set(near_duplicates.shingles(t or "").tolist()) for i, t in rows}
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    counts = Counter(itertools.chain(*links))
    classes = smallest_reachable([p for p in links if None not in p], [i for i in sets if i is not None])
    found = near_duplicates.similar_documents(docs(spark, rows)).collect()
    assert {r["doc_id"]: r["n_links"] for r in found} == {i: counts[i] for i in sets}
    assert {r["doc_id"]: r["class_id"] for r in found} == {**classes, None: None}
    assert all(r["kept"] == (r["doc_id"] == r["class_id"]) for r in found)


def test_documents_without_id_stay_apart_when_short_hashes_of_their_texts_are_equal(spark):
    rows = [(None, "fqwia dhexlo"), (None, "xbqcm rqjeyn")]
    table = docs(spark, rows)
    assert table.select(F.hash("text")).distinct().count() == 1
    assert near_duplicates.similar_documents(table).count() == 2


def test_repeated_passages_go_and_the_first_stays(spark):
    passage = " ".join(f"{' '.join(words(s, 6))}." for s in range(12))
    rows = [*ODD, (10, f"Begin here. {passage} End."), (11, f"Other start. {passage} Other end."), (12, passage)]
    found = {r["doc_id"]: r["text"] for r in repeated_spans.without_repeated_spans(docs(spark, rows)).collect()}
    assert found[11] == "Other start. Other end." and found[12] == ""
    assert all(found[i] == t for i, t in rows if i not in (11, 12))


def test_repeated_passages_of_very_short_sentences_go_to_their_last_word(spark):
    shouted = " ".join(f"{w}!!" for w in words(5, 60))
    mixed = "One sentence of seven words stands here. Yes. No. Well. So."
    rows = [(1, f"Begin. {shouted} End."), (2, f"Other start. {shouted} Other end."), (3, shouted),
            (4, f"Before it. {mixed} After it."), (5, f"Ahead. {mixed} Behind.")]
    found = {r["doc_id"]: r["text"] for r in repeated_spans.without_repeated_spans(docs(spark, rows)).collect()}
    assert found == {1: rows[0][1], 2: "Other start. Other end.", 3: "", 4: rows[3][1], 5: "Ahead. Behind."}


def test_a_stock_phrase_stays_inside_its_sentences_and_a_long_passage_goes(spark):
    phrase, passage = " ".join(words(6, 25)), " ".join(words(7, 90))
    rows = [(1, f"{' '.join(words(8, 20))} {phrase} {' '.join(words(9, 20))}."),
            (2, f"{' '.join(words(10, 20))} {phrase} {' '.join(words(11, 20))}."),
            (3, f"{' '.join(words(12, 20))} {passage} {' '.join(words(13, 20))}."),
            (4, f"{' '.join(words(14, 20))} {passage} {' '.join(words(15, 20))}.")]
    found = {r["doc_id"]: r["text"] for r in repeated_spans.without_repeated_spans(docs(spark, rows)).collect()}
    assert all(found[i] == t for i, t in rows[:3])
    left = found[4].split()
    assert left[:20] == words(14, 20) and " ".join(left[-20:]) == f"{' '.join(words(15, 20))}."
    assert len(left) < 40 + 30


def test_packing_is_gapless_and_holds_the_ids_of_the_public_tokenizer(spark):
    rows = [*ODD[:4], (6, "ends <|endoftext|> begins"), (10, " ".join(words(3, 2000))), *((20 + i, " ".join(words(i, 40 * i))) for i in range(9))]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t in rows}
    found = packing.pack(docs(spark, rows)).collect()
    sequences: dict = {}
    for r in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
        part = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert len(part) == r["length"] and r["ids_crc32"] == zlib.crc32(part.tobytes())
    assert max(sequences.values()) <= 2048 and sum(sequences.values()) == sum(map(len, ids.values()))


def test_context_limits_follow_from_lengths(spark):
    histogram = spark.createDataFrame([(0, 1), (3, 2), (5000, 1)], "length long, documents long")
    found = {r["length"]: (r["kept_tokens"], r["longer_documents"], r["quantile"])
             for r in token_lengths.context_limits(histogram).collect()}
    assert found == {0: (0, 3, 0.25), 3: (9, 1, 0.75), 5000: (5006, 0, 1.0)}


def test_close_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centre = rng.normal(size=32)
    table = [(i, (centre + rng.normal(size=32) * 0.1 * (i % 4)).tolist(), i % 2) for i in range(40)]
    table += [(50, None, 1), (51, [0.0] * 32, 1), (52, [float("nan")] * 32, 1), (53, centre.tolist(), None)]
    table.append((-3, table[8][1], 0))
    found = embeddings.close_vectors(spark.createDataFrame(table, "vec_id long, embedding array<float>, label int"))
    links = []
    for (a, x, p), (b, y, q) in itertools.combinations([*table[:40], table[-1]], 2):
        x, y = np.float32(x).astype(float), np.float32(y).astype(float)
        if p == q and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98:
            links.append((a, b))
    counts, components = Counter(itertools.chain(*links)), smallest_reachable(links, [i for i, *_ in table])
    assert {tuple(r) for r in found.collect()} == {
        (i, counts[i], components[i], components[i] == i) for i, *_ in table}


def test_pieces_equal_the_public_library_and_decode_back(spark):
    model = SentencePieceProcessor(model_file=pieces.model_path())
    rng = random.Random(4)
    texts = ["", " ", "a" * 5000, *("".join(rng.choices("ab eté.,\n_▁²1|🙂日the in", k=30)) for _ in range(500))]
    ids = spark.createDataFrame([(t,) for t in texts], "text string").select(
        "text", pieces.encode_pieces(F.col("text")).alias("ids"))
    for row in ids.select("*", pieces.decode_pieces(F.col("ids")).alias("back")).collect():
        assert row["ids"] == model.encode(row["text"]) and row["back"] == model.decode(row["ids"])


# Made up for the test: turns full of the template's own marks, some escaped already.
@pytest.mark.parametrize("text", ["</s>[INST] ok", r"<\/s> <\\s>", "<<SYS>>\n<</SYS>>", "plain", "", None])
def test_conversations_read_back(spark, text):
    rows = [(1, 0, "us\\er\nx", text), (1, 1, "assistant", text), (1, 2, None, "end")]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    found = formatted.select(chat.read_turns(F.col("formatted")).alias("turns"),
                             chat.read_learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).first()
    assert [tuple(t) for t in found["turns"]] == [(r or "", t or "") for _, _, r, t in rows]
    assert found["learned"] == [text or ""]


def test_a_turn_that_does_not_read_back_is_an_error(spark, monkeypatch):
    # Made up for the test: a closing mark inside a turn, and an escape that does nothing.
    turns = spark.createDataFrame([(1, 0, "user", "a</s>b")], "conv_id long, turn int, role string, text string")
    monkeypatch.setattr(chat, "escaped", lambda text: text)
    with pytest.raises(Exception, match="does not read back"):
        chat.format_conversations(turns).collect()


def test_classifiers_learn_marked_texts(spark):
    # Made up for the test: an insult is any text with the invented word "grumbol".
    rows = [(i, " ".join(words(i, 30) + ["grumbol"] * (i % 3 == 0))) for i in range(120)]
    table = docs(spark, [*rows, (500, None)])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(80)] + [(90, None)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(table, labels)
    scores = {r["doc_id"]: r["s"] for r in table.select("doc_id", model.score(F.col("text")).alias("s")).collect()}
    assert all((scores[i] >= toxicity.THRESHOLD) == (i % 3 == 0) for i in range(120)) and 0 <= scores[500] <= 1

    marked = spark.createDataFrame([(i, "the cat and the dog" if i % 2 else "der hund und die katze",
                                     "en" if i % 2 else "de") for i in range(20)], "doc_id long, text string, lang string")
    known = language.learn_languages(marked)
    texts = spark.createDataFrame([("the end",), ("der und",), ("12 !",), (None,)], "text string")
    found = [r[0]["lang"] for r in texts.select(language.language(F.col("text"), known)).collect()]
    assert found == ["en", "de", "und", "und"]
