"""Aligning the tokens of two tokenizers: where both cut a text, which tokens overlap, and how often in the corpus."""

from __future__ import annotations

import functools
import itertools
import json
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from cairn.llm.storage import stored
from cairn.llm.text import text_or_empty

PART_BYTES = 16_000_000
BYTES_AT_ONCE = 1_000_000
WORDS_AT_ONCE = 64
MEMO_WORDS = 400_000
# Both tokenizers cut a text before a space that follows anything but white space. Spaces at the end go with the last word.
WORD = re.compile(r" *[^ ]+(?:(?<=\s) +[^ ]*)*(?: +\Z)?| +")
ODD_SPACE = re.compile(r"[^\S ] ")
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RESULT = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable ones for themselves."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenPair:
    """Encodes texts, each with a space before it, by a byte-level BPE vocabulary (a) and a SentencePiece model (b)."""

    def __init__(self, vocabulary: bytes, model: bytes):
        import sentencepiece
        import tiktoken
        content = json.loads(vocabulary)
        special = {t["content"] for t in content["added_tokens"]}
        letters = byte_of_letter()
        ranks = {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items()
                 if token not in special}
        self.encoding = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.bytes_b = [self._piece_bytes(i) for i in range(self.pieces.get_piece_size())]
        self.widths = [pa.array(list(map(len, own)), pa.int64()) for own in (self.bytes_a, self.bytes_b)]
        self.names = [pa.array(list(map(str, range(len(own)))), pa.string()) for own in (self.bytes_a, self.bytes_b)]
        self._forget()

    def _forget(self) -> None:
        self.place: dict[str, int] = {}  # of each known word in `ids`
        self.ids = [pa.array([], pa.large_list(pa.int32()))] * 2
        self.unfit: set[str] = set()

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of these words as read one after the other; if those don't spell the words, one by one."""
        text = " " + " ".join(words)
        raw = text.encode()
        ends = np.cumsum([0, *(1 + len(w.encode()) for w in words)])
        found = []
        lines = [" ".join(words[i:i + WORDS_AT_ONCE]) for i in range(0, len(words), WORDS_AT_ONCE)]
        for ids, spelled, widths in ((self.encoding.encode_ordinary(text), self.bytes_a, self.widths[0]),
                                     (list(itertools.chain.from_iterable(self.pieces.encode(lines, num_threads=1))), self.bytes_b, self.widths[1])):
            if b"".join(map(spelled.__getitem__, ids)) != raw:
                if len(words) > 1:
                    for word in words:
                        self._learn([word])
                    return
                self.unfit.add(words[0])
            ids = np.array(ids, np.int32)
            cuts = np.searchsorted(np.cumsum(widths.to_numpy()[ids]), ends[1:]) + 1
            found.append(pa.LargeListArray.from_arrays(np.minimum([0, *cuts], len(ids)), ids))
        self.place.update(zip(words, range(len(self.place), len(self.place) + len(words))))
        self.ids = [pa.concat_arrays(own) for own in zip(self.ids, found)]

    def _runs(self, text: str) -> Iterator[list[str]]:
        """The words of a text in order, without the space before each, those of about `BYTES_AT_ONCE` characters at a time."""
        if len(text) <= BYTES_AT_ONCE and "  " not in f" {text} " and not ODD_SPACE.search(text):
            yield text.split(" ")
            return
        text, at, width = " " + text, 0, BYTES_AT_ONCE
        while at < len(text):
            words = WORD.findall(text, at, at + width)
            if at + width < len(text):
                if len(words) == 1:
                    width *= 2
                    continue
                words.pop()  # it may go on
            at += sum(map(len, words))
            yield [w[1:] for w in words]

    def encode(self, texts: list[str | None]) -> tuple[pa.Array, pa.Array]:
        """The ids of each text under a and b: none where either's ids don't spell the text."""
        if len(self.place) > MEMO_WORDS:
            self._forget()
        split = [list(self._runs(t)) if t else [] for t in texts]
        new = set().union(*(words for runs in split for words in runs)).difference(self.place)
        # A word that ends in white space is the last of its text; before another word it could have other ids.
        if last := [w for w in new if w[-1:].isspace()]:
            new.difference_update(last)
        for words in filter(None, [list(new), *([w] for w in last)]):
            self._learn(words)
        if self.unfit:
            split = [runs if all(map(self.unfit.isdisjoint, runs)) else [] for runs in split]
        ends = np.cumsum([0, *(sum(map(len, runs)) for runs in split)])
        words = itertools.chain.from_iterable(itertools.chain.from_iterable(split))
        places = np.fromiter(map(self.place.__getitem__, words), np.int64, ends[-1])
        by_word = [own.take(pa.array(places)) for own in self.ids]
        return tuple(pa.LargeListArray.from_arrays(own.offsets.take(pa.array(ends)), own.flatten()) for own in by_word)


@functools.lru_cache(maxsize=1)
def _token_pair(vocabulary: bytes, model: bytes) -> TokenPair:
    """One for each worker process, so that it knows the words of earlier calls."""
    return TokenPair(vocabulary, model)


def _ends(ids: pa.Array, widths: pa.Array, name: str) -> pa.Table:
    """Where each token ends, as document * 2 ** 32 + byte, and the token's place among all."""
    document = pc.list_parent_indices(ids)
    total = pc.cumulative_sum(widths.take(pc.list_flatten(ids)))
    starts = pa.concat_arrays([pa.array([0], pa.int64()), total]).take(ids.offsets)
    end = pc.add(pc.shift_left(document, 32), pc.subtract(total, starts.take(document)))
    return pa.table({"end": end, name: pa.array(np.arange(len(total), dtype=np.int32))})


def overlaps(a: pa.Array, b: pa.Array, widths: list[pa.Array]) -> pa.Table:
    """Every pair of overlapping tokens of the same document, in text order.

    Returns document, at_a, at_b (places among all tokens of a and b) and shared (both tokens end here).
    Between two neighbouring ends of either tokenizer lies exactly one pair, so the ends of both, joined by
    document and byte, are the pairs: a token that goes on is the next one to end.
    """
    both = _ends(a, widths[0], "at_a").join(_ends(b, widths[1], "at_b"), "end", join_type="full outer",
                                            use_threads=False).sort_by("end")
    return pa.table({"document": pc.shift_right(both["end"], 32), "at_a": pc.fill_null_backward(both["at_a"]),
                     "at_b": pc.fill_null_backward(both["at_b"]),
                     "shared": pc.and_(pc.is_valid(both["at_a"]), pc.is_valid(both["at_b"]))})


def _slices(texts: pa.ChunkedArray) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about `BYTES_AT_ONCE` bytes of text; a longer text comes alone."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = done = 0
    while start < len(ends):
        end = max(start + 1, int(np.searchsorted(ends, done + BYTES_AT_ONCE, "right")))
        yield start, end
        start, done = end, ends[end - 1]


def _pairs_of(links: pa.Table, a: pa.Array, b: pa.Array) -> pa.Table:
    """The ids of each overlapping pair."""
    return pa.table({"a": a.flatten().take(links["at_a"].combine_chunks()),
                     "b": b.flatten().take(links["at_b"].combine_chunks())})


def _count_pairs(files: tuple[bytes, bytes], table: pa.Table) -> pa.Table:
    """part, a, b, n: how many tokens of each pair of ids overlap in a part of the corpus."""
    found = []
    for start, end in _slices(table["text"]):
        coder = _token_pair(*files)
        a, b = coder.encode(table["text"][start:end].to_pylist())
        found.append(_pairs_of(overlaps(a, b, coder.widths), a, b)
                     .group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")]))
    counts = pa.concat_tables(found).group_by(["a", "b"], use_threads=False).aggregate([("count_all", "sum")])
    part = pa.repeat(table["part"][0], len(counts))
    return pa.table({"part": part, "a": counts["a"], "b": counts["b"], "n": counts["count_all_sum"]})


def _joined_groups(links: pa.Table, a: pa.Array, b: pa.Array, names: list[pa.Array]) -> pa.Array:
    """Each document's groups as text."""
    shared = links.filter(links["shared"])
    sides = []
    for ids, own, at in ((a, names[0], "at_a"), (b, names[1], "at_b")):
        cuts = np.append(0, shared[at].to_numpy() + 1)
        sides.append(pc.binary_join(pa.LargeListArray.from_arrays(cuts, own.take(ids.flatten())), ","))
    groups = pc.binary_join_element_wise(*sides, "|")
    cuts = np.searchsorted(shared["document"].to_numpy(), np.arange(len(a) + 1))
    return pc.binary_join(pa.LargeListArray.from_arrays(cuts, groups), ";")


def _aligned(files: tuple[bytes, bytes], docs: pa.Table, pairs: pa.Table) -> pa.Table:
    """The documents of a part with their alignment; `pairs` holds the corpus-wide count of each pair in it."""
    found = []
    for start, end in _slices(docs["text"]):
        coder = _token_pair(*files)
        a, b = coder.encode(docs["text"][start:end].to_pylist())
        links = overlaps(a, b, coder.widths)
        counted = _pairs_of(links, a, b).append_column("document", links["document"]).join(
            pairs.select(["a", "b", "total", "best"]), ["a", "b"], use_threads=False)
        sums = counted.group_by("document", use_threads=False).aggregate(
            [([], "count_all"), ("best", "sum"), ("total", "sum")])
        place = sums["document"].to_numpy()
        per_document = []
        for name in ("count_all", "best_sum", "total_sum"):
            column = np.zeros(end - start, np.int64)
            column[place] = sums[name].to_numpy()
            per_document.append(column)
        n_a, n_b = (pc.list_value_length(ids).cast(pa.int64()) for ids in (a, b))
        n_links, n_best, count_sum = map(pa.array, per_document)
        found.append(pa.table({
            "doc_id": docs["doc_id"][start:end], "n_a": n_a, "n_b": n_b,
            # Every end is an end of a, of b, or of both.
            "n_groups": pc.subtract(pc.add(n_a, n_b), n_links), "n_links": n_links, "n_best": n_best,
            "count_sum": count_sum, "groups": _joined_groups(links, a, b, coder.names)}))
    return pa.concat_tables(found)


def align_tokens(docs: DataFrame, vocabulary: bytes, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of each whole text, with a space before it, under two tokenizers.

    `vocabulary` is the content of a byte-level BPE file in JSON (tokenizer a), `model` that of a SentencePiece
    BPE model that puts a space before a text and whose pieces have spaces only at their start (tokenizer b).

    Returns one row per input row: doc_id; n_a and n_b (tokens); n_groups (stretches between places where both
    tokenizers cut); n_links (pairs of overlapping tokens); n_best (links whose pair of ids is, of all with its
    b, the most frequent in the corpus, ties included); count_sum (how often the pair of each link occurs in
    the corpus, summed); groups (the ids of each group, as in ``a1,a2|b1;a3|b2,b3``).

    The corpus is dealt into parts of about 16 MB. Each counts its pairs, Spark adds them up, and each part gets
    back the totals of its own pairs, so that no task holds those of the whole corpus.

    * Texts that are null or empty, or that either's tokens don't spell, have zeros and no groups. The latter
      are texts with the character U+2581, which stands for a space in b.
    * Special tokens within texts are ordinary text.
    * Ids may be null or repeat. No rows in, no rows out. Further columns of `docs` are ignored.
    """
    files = vocabulary, model

    def count(table: pa.Table) -> pa.Table:
        return _count_pairs(files, table)

    def align(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        return _aligned(files, texts, pairs)

    docs = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(F.col(text_col)).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = math.ceil(size / PART_BYTES) or 1
    dealt = docs.withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int"))
    pairs = stored(dealt.groupBy("part").applyInArrow(count, "part int, a int, b int, n long"), "token-pairs")
    totals = stored(pairs.groupBy("a", "b").agg(F.sum("n").alias("total")), "token-pair-totals")
    most = totals.groupBy("b").agg(F.max("total").alias("most"))
    ranked = stored(totals.join(most, "b").select("a", "b", "total", (F.col("total") == F.col("most")).cast("long").alias("best")),
                    "ranked-token-pairs")
    known = pairs.join(ranked, ["a", "b"]).select("part", "a", "b", "total", "best")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("part").cogroup(known.groupBy("part")).applyInArrow(
        align, f"doc_id {id_type}, {RESULT}")
