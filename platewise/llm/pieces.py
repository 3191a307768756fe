"""Encoding to the piece ids of a merge-type SentencePiece vocabulary, and back.

A greedy merge encoder gives every prefix of a word exactly one last piece.  Going
through a word once, the encoder therefore notes for each prefix the piece that ends it:
an automaton lists the vocabulary's pieces that end there, and the one is right that
stays apart from the last piece of the prefix before it.  The ids follow backwards from
the end of the word.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
KEPT_WORDS = 200_000
KEPT_BORDERS = 300_000
LONGEST_KEPT = 64
#: Texts encoded before their results leave the Python worker.
ROWS_PER_STEP = 100
#: A word, or the marks between words.  No piece holds characters of both.
PART = re.compile(r"[.,\n]+|[^.,\n]+")


class PieceTable(dict):
    """Ids of words, and texts of ids, for one model file.

    As a mapping it gives the ids of a word that follows a space, as 32-bit integers.
    """

    def __init__(self, path: str):
        super().__init__()
        model = SentencePieceProcessor(model_file=path)
        count = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(count)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(count)]
        self._ids = {names[i]: i for i in range(count) if not special[i] and not model.is_byte(i)}
        self._surface = [b"" if special[i] else name.replace(SPACE, " ").encode()
                         for i, name in enumerate(names)]
        for value in range(256):
            self._surface[model.piece_to_id(f"<0x{value:02X}>")] = bytes([value])
        self._packed = {name: i.to_bytes(4, "little") for name, i in self._ids.items()}
        self._packed_bytes = {b: model.piece_to_id(f"<0x{b:02X}>").to_bytes(4, "little") for b in range(256)}
        #: Order in which merges take place; runs of spaces are merged apart, see _spaces.
        self._order = {name: -model.get_score(i) for name, i in self._ids.items()
                       if len(name) > 1 and name.strip(SPACE)}
        self._halves: dict[str, tuple[str, str]] = {}
        self._borders: dict[tuple[str, str], bool] = {}
        self._parts: dict[str, bytes] = {}
        #: Characters of pieces that do join a word and the marks after or before it.
        self._joining = {c for name in self._ids if len(PART.findall(name.strip(SPACE))) > 1
                         for c in name} - set(".,")
        self._automaton = ahocorasick.Automaton()
        for name in self._ids:
            if len(name) == 1 or name in self._order and self._note_halves(name):
                self._automaton.add_word(name, name)
        self._automaton.make_automaton()

    def _note_halves(self, name: str) -> bool:
        """Remember the last merge that makes a piece; False if merging never makes it."""
        parts = list(name)
        while len(parts) > 2:
            order, at = min((self._order.get(a + b, inf), i)
                            for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if order == inf:
                return False
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        self._halves[name] = (parts[0], parts[1])
        return True

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging leaves a border between two pieces.

        Undoes the merges on both sides of the border from the last one on.  While a
        merge was due, the two parts at the border must not have been due before it; of
        equal merges the left one comes first.
        """
        due, undone_right = inf, False
        while True:
            across = self._order.get(left + right, inf)
            if across < due or across == due != inf and undone_right:
                return False
            of_left = self._order[left] if left in self._halves else -1
            of_right = self._order[right] if right in self._halves else -1
            if of_left < 0 and of_right < 0:
                return True
            undone_right = of_right >= of_left
            if undone_right:
                due, right = of_right, self._halves[right][0]
            else:
                due, left = of_left, self._halves[left][1]

    def _split(self, word: str) -> list[str]:
        """Pieces of a word with one leading space mark at most; unknown characters stay alone."""
        last = ["", *word]
        settled = 0
        for end, piece in self._automaton.iter(word):
            start = end + 1 - len(piece)
            if settled > end:
                continue
            if start:
                border = last[start], piece
                apart = self._borders.get(border)
                if apart is None:
                    apart = self._stay_apart(*border)
                    if len(self._borders) < KEPT_BORDERS:
                        self._borders[border] = apart
                if not apart:
                    continue
            last[end + 1] = piece
            settled = end + 1
        pieces, at = [], len(word)
        while at:
            pieces.append(last[at])
            at -= len(last[at])
        return pieces[::-1]

    def _spaces(self, count: int) -> list[str]:
        """Pieces of a run of spaces: all its merges rank equal, so the leftmost goes first."""
        pieces: list[str] = []
        for _ in range(count):
            pieces.append(SPACE)
            while len(pieces) > 1 and pieces[-2] + pieces[-1] in self._ids:
                pieces[-2:] = [pieces[-2] + pieces[-1]]
        return pieces

    def _to_ids(self, pieces: list[str]) -> bytes:
        known = self._packed
        return b"".join([known[p] if p in known else b"".join(self._packed_bytes[b] for b in p.encode())
                         for p in pieces])

    def _part(self, part: str) -> bytes:
        ids = self._parts.get(part)
        if ids is None:
            ids = self._to_ids(self._split(part))
            if len(self._parts) < KEPT_WORDS and len(part) <= LONGEST_KEPT:
                self._parts[part] = ids
        return ids

    def __missing__(self, word: str) -> bytes:
        spaced = SPACE + word
        parts = PART.findall(spaced) if self._joining.isdisjoint(word) and word[:1] not in ".,\n" else [spaced]
        ids = b"".join(map(self._part, parts)) if len(parts) > 1 else self._to_ids(self._split(spaced))
        if len(self) < KEPT_WORDS and len(word) <= LONGEST_KEPT:
            self[word] = ids
        return ids

    def _run_and_word(self, spaces: int, word: str) -> bytes:
        first, *rest = self._split(SPACE + word)
        alone = first == SPACE
        return self._to_ids([*self._spaces(spaces - (not alone)), *([] if alone else [first]), *rest])

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, as the model's own library gives them without begin and end ids."""
        if not text:
            return np.zeros(0, np.int32)
        if "  " not in text and SPACE not in text and text[0] != " " and text[-1] != " ":
            found = b"".join(map(self.__getitem__, text.split(" ")))
        else:
            found = b"".join(
                self[word] if len(spaces) == 1 else self._run_and_word(len(spaces), word)
                for spaces, word in re.findall(f"({SPACE}+)([^{SPACE}]*)", SPACE + text.replace(" ", SPACE)))
        return np.frombuffer(found, "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """Text of ids, without the space that encoding puts in front."""
        found = b"".join(map(self._surface.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return found[1:] if found[:1] == " " else found


@lru_cache(maxsize=2)
def piece_table(path: str) -> PieceTable:
    """The tables of a model file, built once per Python worker."""
    return PieceTable(path)


def model_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


def encode_pieces(text: Column, path: str | None = None) -> Column:
    """``array<int>`` of piece ids; null and empty texts have none."""
    path = path or model_path()

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        table = piece_table(path)
        return texts.fillna("").map(table.encode)

    return encode(text)


def decode_pieces(ids: Column, path: str | None = None) -> Column:
    """The text that piece ids stand for; null for null."""
    path = path or model_path()

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        table = piece_table(path)
        return rows.map(lambda row: None if row is None else table.decode(row))

    return decode(ids)


def encode_and_decode(text: Column, path: str | None = None) -> Column:
    """``struct<ids: array<int>, decoded: string>``: piece ids and the text they stand for.

    Encodes once, where a query needs both, and hands results on in small steps, so a
    worker never holds those of a whole batch.  Null and empty texts have no ids and
    decode to the empty text.
    """
    path = path or model_path()

    @F.pandas_udf("ids array<int>, decoded string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = piece_table(path)
        for texts in batches:
            for start in range(0, len(texts), ROWS_PER_STEP):
                ids = texts[start:start + ROWS_PER_STEP].fillna("").map(table.encode)
                yield pd.DataFrame({"ids": ids, "decoded": ids.map(table.decode)})

    return both(text)
