"""SentencePiece ids of texts by a Viterbi search that distinct words share.

Only one piece can end a prefix in its correct encoding: the one that fits the
piece before it.  So a forward pass over a word keeps one state per letter, and
words in sorted order, walked like the branches of a trie, go on from the
states of the letters they have in common.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.byte_bpe import tokenizer_path
from tillroll.llm.storage import whole_texts

MARK = "▁"


class PieceEncoder:
    """Encodes words with the pieces of a SentencePiece BPE model with byte fallback.

    Up to ``keep`` words stay in memory; then the store starts anew.
    """

    def __init__(self, path: str, keep: int = 300_000):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        special = {i for i in range(len(pieces))
                   if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        self.bytes = {int(pieces[i][3:5], 16): i for i in special if model.is_byte(i)}
        self._letters = [piece.replace(MARK, " ").encode() for piece in pieces]
        for value, i in self.bytes.items():
            self._letters[i] = bytes([value])
        self._ids = {p: i for i, p in enumerate(pieces) if i not in special}
        self._scores = {p: model.get_score(i) for p, i in self._ids.items()}
        lengths: dict[str, set[int]] = {}
        for piece in self._ids:
            if len(piece) > 1:
                lengths.setdefault(piece[-3:], set()).add(len(piece))
        # Lengths of the pieces that end in the same three letters, longest first.
        self._lengths = {end: sorted(found | ({2} if end[-2:] in self._ids else set()),
                                     reverse=True) for end, found in lengths.items()}
        self._word = _word_pattern(self._ids)
        self._keep = keep
        self._fit: dict[tuple[str, str], bool] = {}
        self._parts: dict[str, tuple] = {}
        self._words: dict[str, bytes] = {}  # each word's ids as 32-bit integers

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; the text's start is marked like that of any word."""
        find = self._word.findall
        split = [find(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        known = self._words
        if len(known) > self._keep:
            known.clear()
            self._fit.clear()
        self._walk(sorted(set().union(*split).difference(known)))
        return [np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32)
                for words in split]

    def _walk(self, words: list[str]) -> None:
        """Encode sorted words, each from the last letter it shares with the one before."""
        pieces, lengths, fit = self._ids, self._lengths, self._fit
        before, last = "", [""]  # last[n]: the piece that ends the first n letters
        for word in words:
            same = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                same += 1
            del last[same + 1:]
            for end in range(same + 1, len(word) + 1):
                for length in (lengths.get(word[end - 3 if end > 2 else 0:end])
                               or lengths.get(word[end - 2 if end > 1 else 0:end], ())):
                    if length <= end and (piece := word[end - length:end]) in pieces:
                        left = last[end - length]
                        found = fit.get((left, piece))
                        if self._fits(left, piece) if found is None else found:
                            last.append(piece)
                            break
                else:  # a letter by itself fits when no longer piece does
                    last.append(word[end - 1])
            ids, end = [], len(word)
            while end:
                piece = last[end]
                if piece in pieces:
                    ids.append(pieces[piece])
                else:
                    ids += [self.bytes[b] for b in reversed(piece.encode("utf-8", "replace"))]
                end -= len(piece)
            self._words[word] = array("i", reversed(ids)).tobytes()
            before = word

    def _fits(self, left: str, right: str) -> bool:
        """Whether merging the letters of both pieces gives these two pieces again.

        It doesn't if the parts at the border merge with each other before the
        next merge within either piece; of equal merges, the one further left is first.
        """
        found, scores = True, self._scores
        ends, starts = self._edges(left)[1], self._edges(right)[0]
        i = j = 0
        while found and i < len(ends) and j < len(starts):
            (a, a_until), (b, b_until) = ends[i], starts[j]
            across = scores.get(a + b)
            found = across is None or across <= a_until or across < b_until
            if a_until >= b_until:
                i += 1
            else:
                j += 1
        self._fit[left, right] = found
        return found

    def _edges(self, piece: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]]]:
        """The first and the last part of ``piece`` as its letters merge.

        Each is given with the score of the merge that ends it, the whole piece with none.
        """
        if piece not in self._parts:
            never = float("-inf")
            parts = list(piece)
            edges: tuple = [], []
            while len(parts) > 1:
                gains = [self._scores.get(a + b, never) for a, b in zip(parts, parts[1:])]
                best = max(gains)
                at = gains.index(best)
                if at == 0:
                    edges[0].append((parts[0], best))
                if at == len(parts) - 2:
                    edges[1].append((parts[-1], best))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            for edge in edges if piece else ():
                edge.append((piece, never))
            self._parts[piece] = edges
        return self._parts[piece]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the mark at its start."""
        data = b"".join(map(self._letters.__getitem__, ids.tolist()))
        return data.decode("utf-8", "replace")[1:]


def _word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Matches the words of a marked text: runs that no piece reaches across.

    No piece has a mark after another letter, so words begin at marks.  They also
    end where letters follow that no piece joins, as at a full stop after a name,
    so that a word is encoded once whatever stands behind it.
    """
    kinds: dict[str, set[str]] = {}  # letters that pieces join, directly or through others
    for piece in pieces:
        letters = set(piece) - {MARK}
        if len(letters) > 1:
            joined = letters.union(*(kinds[c] for c in letters if c in kinds))
            kinds.update(dict.fromkeys(joined, joined))
    distinct = {id(kind): "".join(map(re.escape, sorted(kind))) for kind in kinds.values()}
    runs = [f"[{kind}]+" for kind in sorted(distinct.values(), key=len, reverse=True)]
    return re.compile(f"{MARK}*(?:{'|'.join([*runs, f'[^{MARK}{"".join(distinct.values())}]+'])})"
                      f"|{MARK}+")


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder per process, so that tasks of a worker share what it knows."""
    return PieceEncoder(path)


def encode_texts(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``docs`` with the column ``ids`` (array of int) in place of ``text``.

    A null or empty text has no ids.  A column that is already named ``ids`` is
    replaced.
    """
    path = model or tokenizer_path("piece_bpe_32k.model")

    @F.pandas_udf("array<int>")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(piece_encoder(path).encode([t or "" for t in batch]))

    return whole_texts(docs).withColumn("ids", encode("text")).drop("text")


def decode_texts(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """``encoded`` with the column ``text`` in place of ``ids``; null ids give an empty text.

    Restores what ``encode_texts`` was given, except that a mark character
    (U+2581) becomes a space.
    """
    path = model or tokenizer_path("piece_bpe_32k.model")

    @F.pandas_udf("string")
    def decode(lists: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in lists:
            yield pd.Series([piece_encoder(path).decode(
                np.empty(0, np.int32) if i is None else i) for i in batch])

    return encoded.withColumn("text", decode("ids")).drop("ids")
