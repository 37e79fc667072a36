"""SentencePiece encoding and decoding by a streaming Viterbi search."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from itertools import filterfalse

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from cairn.llm.text import text_or_empty

MARK = "▁"  # stands for a space in pieces
BYTE = re.compile(r"<0x([0-9A-F]{2})>")
MEMO_WORDS = 500_000
MEMO_PAIRS = 500_000
LATIN = "A-Za-zÀ-ɏ"
WINDOW = 256
CHARS_AT_ONCE = 1_000_000
NEVER = float("inf")


def load_pieces(model_path: str) -> tuple[list[str | None], list[float]]:
    """The pieces of a SentencePiece BPE model, None for control pieces, and their scores, both by id."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
    ids = range(model.get_piece_size())
    return [None if special(i) else model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids]


class PieceCodec:
    """Encodes texts as the ids that merging pairs of pieces, highest score first, would give.

    For every prefix of a text, merging gives one last piece: the only piece that ends there and fits the
    last piece of what is before it. So a left-to-right search keeps one backpointer for each boundary,
    and needs no more boundaries than the longest piece has characters.
    """

    def __init__(self, pieces: list[str | None], scores: list[float]):
        self.id_of = {p: i for i, p in enumerate(pieces) if p is not None and not BYTE.fullmatch(p)}
        self.byte_ids = {int(m[1], 16): i for i, p in enumerate(pieces) if p and (m := BYTE.fullmatch(p))}
        if len(self.byte_ids) != 256:
            raise ValueError("the model needs a piece for every byte")
        self.own = {p: p for p in self.id_of}  # one string for each piece, so that memos hold no copies
        self.order = {p: -scores[i] for p, i in self.id_of.items()}
        self.longest = max(map(len, self.id_of))
        self.bytes_of = [b"" if p is None else bytes([int(m[1], 16)]) if (m := BYTE.fullmatch(p))
                         else p.replace(MARK, " ").encode() for p in pieces]
        # No path can cross a place that no piece spans. In most models these are the places before a mark that
        # follows anything else, and after a run of Latin letters: the text is then searched word by word.
        spans = any(re.search(f"[^{MARK}]{MARK}|[{LATIN}][^{LATIN}]", p) for p in self.id_of)
        self.word = re.compile("(?s:.+)" if spans else f"(?=.){MARK}*[^{MARK}{LATIN}]*[{LATIN}]*", re.S)
        self.fitting: dict[tuple[str, str], bool] = {}  # what _stay_apart has found
        self.memo: dict[str, bytes] = {}

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging gives just these two pieces when one follows the other.

        The best pair merges first, of equal ones the leftmost.
        """
        parts, order = [*left, *right], self.order
        scores = [order.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        border = len(left)
        while scores and (best := min(scores)) != NEVER:
            at = scores.index(best)
            if left and at == border - 1:
                return False
            border -= at < border
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = order.get(parts[at - 1] + parts[at], NEVER)
            if at < len(scores):
                scores[at] = order.get(parts[at] + parts[at + 1], NEVER)
        return len(parts) == (2 if left else 1)

    def _extend(self, last: list[str], text: str) -> None:
        """Continue the list of the last pieces before each boundary of the text to its end."""
        own, fitting, longest = self.own, self.fitting, self.longest
        for end in range(len(last), len(text) + 1):
            for begin in range(end - longest if end > longest else 0, end):
                piece = own.get(text[begin:end])
                if piece is not None:
                    pair = last[begin], piece
                    fits = fitting.get(pair)
                    if fits is None:
                        fits = fitting[pair] = self._stay_apart(*pair)
                    if fits:
                        break
            else:
                piece = text[end - 1]  # a character without a piece; nothing merges with it
            last.append(piece)

    def _stream(self, word: str) -> array:
        """The ids of a word of any length, from a window of its characters."""
        ids, window, last = array("i"), "", [""]
        for start in range(0, len(word), WINDOW):
            # Later pieces begin at one of the last boundaries. Follow their paths back until they meet:
            # what is before that is settled.
            paths = set(range(max(len(window) - self.longest + 1, 0), len(window) + 1))
            while len(paths) > 1:
                latest = max(paths)
                paths.remove(latest)
                paths.add(latest - len(last[latest]))
            meet = paths.pop()
            ids += self._path(last, meet)
            window, last = window[meet:] + word[start:start + WINDOW], last[meet:]
            self._extend(last, window)
        return ids + self._path(last, len(window))

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of these words. In ascending order, a word shares its first boundaries with the one before."""
        before, last = "", [""]
        for word in sorted(words):
            same = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                same += 1
            del last[same + 1:]
            self._extend(last, word)
            self.memo[word] = self._path(last, len(word)).tobytes()
            before = word

    def _path(self, last: list[str], end: int) -> array:
        """The ids of the pieces that lead from the first boundary to this one."""
        found = []
        while end > 0:
            found.append(last[end])
            end -= len(last[end])
        ids = array("i")
        for piece in reversed(found):
            if piece in self.id_of:
                ids.append(self.id_of[piece])
            else:
                ids.extend(self.byte_ids[b] for b in piece.encode("utf-8", "surrogatepass"))
        return ids

    def _runs(self, text: str) -> Iterator[list[str]]:
        """The words of a text in order, those of about `CHARS_AT_ONCE` characters at a time."""
        at, width = 0, CHARS_AT_ONCE
        while at < len(text):
            words = self.word.findall(text, at, at + width)
            if at + width < len(text):
                if len(words) == 1:
                    width *= 2
                    continue
                words.pop()  # it may go on
            at += sum(map(len, words))
            yield words

    def _ids_of(self, split: list[list[str]]) -> list[bytes]:
        """The ids of each list of words."""
        memo = self.memo
        if len(memo) > MEMO_WORDS:
            memo.clear()
        if len(self.fitting) > MEMO_PAIRS:
            self.fitting.clear()
        new = set().union(*(filterfalse(memo.__contains__, words) for words in split))
        self._learn([w for w in new if len(w) <= WINDOW])
        long = [w for w in new if len(w) > WINDOW]
        memo.update((w, self._stream(w).tobytes()) for w in long)
        found = [b"".join(map(memo.__getitem__, words)) for words in split]
        for word in long:  # not worth its memory
            del memo[word]
        return found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text. Short texts are best given together, a long one alone: it is read in parts."""
        marked = [MARK + t.replace(" ", MARK) if t else "" for t in texts]
        if len(marked) == 1:
            found = [b"".join(self._ids_of([words])[0] for words in self._runs(marked[0]))]
        else:
            found = self._ids_of([self.word.findall(t) for t in marked])
        return [np.frombuffer(ids, np.int32) for ids in found]

    def decode(self, ids: np.ndarray) -> str:
        parts = (ids[i:i + CHARS_AT_ONCE].tolist() for i in range(0, len(ids), CHARS_AT_ONCE))
        return b"".join(b"".join(map(self.bytes_of.__getitem__, part)) for part in parts).decode("utf-8", "replace")[1:]


def _in_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch's rows in order, texts of about `CHARS_AT_ONCE` bytes at a time; a longer text comes alone."""
    ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = done = 0
    while start < len(batch):
        end = max(start + 1, int(np.searchsorted(ends, done + CHARS_AT_ONCE, "right")))
        yield batch.slice(start, end - start)
        start, done = end, ends[end - 1]


def encode_texts(docs: DataFrame, model: tuple[list[str | None], list[float]], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ids of each whole text under a model that `load_pieces` has read.

    Returns doc_id, ids, n_pieces and exact (the ids decode to the very text).

    One row per input row, in no shuffle. A null text counts as empty and has no ids. Only a text that itself
    holds the character U+2581 isn't exact: it decodes to a space. Further columns of `docs` are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(*model)
        for batch in batches:
            for part in _in_parts(batch):
                texts = part["text"].to_pylist()
                ids = codec.encode(texts)
                exact = [codec.decode(own) == text for text, own in zip(texts, ids)]
                ends = np.cumsum([0, *map(len, ids)])
                column = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                  pa.array(np.concatenate([np.empty(0, np.int32), *ids])))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], column, pa.array(np.diff(ends).astype(np.int32)), pa.array(exact, pa.bool_())],
                    ["doc_id", "ids", "n_pieces", "exact"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), text_or_empty(F.col(text_col)).alias("text")).mapInArrow(
        encode, f"doc_id {id_type}, ids array<int>, n_pieces int, exact boolean")


def decoded(ids: Column, model: tuple[list[str | None], list[float]]) -> Column:
    """The text of an array of ids; null for null."""
    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = PieceCodec(*model)
        for batch in batches:
            yield pd.Series([None if ids is None else codec.decode(ids) for ids in batch], dtype=object)

    return decode(ids)
