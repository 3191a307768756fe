"""Aligned tokens, compared with a slow walk over every pair of tokens."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from platewise.llm import alignment
from platewise.llm.pieces import model_path

#: Two texts repeat; one holds a mark that the piece vocabulary turns into a space.
TEXTS = ["The cat sat.", "The cat sat.", None, "", " ", "Two  spaces\tand é 日本 🙂", "odd▁mark",
         "</s> and <|endoftext|> inside", "unbelievable antidisestablishment", "The cat ran on."]


def spans(tokens):
    ends, place = [], 0
    for i, data in tokens:
        ends.append((i, place, place + len(data)))
        place += len(data)
    return ends


def brute_force(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a_encoder = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_encoder.encode_special_tokens = True
    b_encoder = SentencePieceProcessor(model_file=model_path())
    byte_of = {}  # the characters that stand for bytes in the vocabulary file
    for character in {*" ".join(t or "" for t in texts)}:
        shown = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(character)[0][0]
        byte_of.update(zip(shown, character.encode(), strict=True))
    result, counts = [], Counter()
    for text in texts:
        whole = f" {text or ''}".encode()
        a = [(i, bytes(byte_of[c] for c in a_encoder.id_to_token(i)))
             for i in a_encoder.encode(f" {text or ''}", add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if b_encoder.is_byte(i) else p.replace("▁", " ").encode())
             for i in b_encoder.encode(text or "") for p in [b_encoder.id_to_piece(i)]]
        if not text or b"".join(d for _, d in a) != whole or b"".join(d for _, d in b) != whole:
            result.append(([], [], "", []))
            continue
        a, b = spans(a), spans(b)
        links = [(i, j) for i, s, e in a for j, t, f in b if max(s, t) < min(e, f)]
        counts.update(links)
        groups, start = [], 0
        for end in sorted({e for *_, e in a} & {e for *_, e in b}):
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s < end) for side in (a, b)))
            start = end
        result.append((a, b, ";".join(groups), links))
    most = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    return [(len(a), len(b), groups.count(";") + bool(groups), len(links),
             sum(counts[pair] == most[pair[1]] for pair in links), sum(counts[pair] for pair in links), groups)
            for a, b, groups, links in result]


@pytest.mark.parametrize("common", [1, 3, 1_000_000])
def test_alignment_equals_a_walk_over_all_pairs(spark, common):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, a int, groups string")
    aligned = alignment.aligned_texts(docs).cache()
    assert aligned.count() == len({t or "" for t in TEXTS})
    measures = aligned.drop("a", "b", "times").join(
        alignment.link_measures(aligned, alignment.pair_counts(aligned), common), "text_code", "left").fillna(0)
    found = {r["doc_id"]: (r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["n_best"], r["count_sum"], r["groups"])
             for r in alignment.to_documents(docs, measures, common).collect()}
    assert found == dict(enumerate(brute_force(TEXTS)))


def test_no_documents_and_documents_without_tokens(spark):
    docs = spark.createDataFrame([(None, None), (None, None), (2, "")], "doc_id long, text string")
    for table, rows in ((docs, 3), (docs.limit(0), 0)):
        found = alignment.aligned_documents(table, alignment.aligned_texts(table)).collect()
        assert len(found) == rows and all(r["n_links"] == r["count_sum"] == r["n_best"] == 0 for r in found)
