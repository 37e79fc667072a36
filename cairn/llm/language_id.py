"""Language identification by rank-order n-gram profiles (Cavnar and Trenkle, 1994)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

PROFILE_SIZE = 400
SAMPLE_PER_LANGUAGE = 2000
UNKNOWN = "und"
BLOCK_CHARS = 1_000_000
SPACE = 32


def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(text: str, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 1- to 3-grams of a text's words, in ascending order, and their counts.

    Case and everything but letters are ignored; a word's start and end count as a space. An n-gram is
    one number: its code points in 21 bits each.
    """
    grams, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    is_letter = letters[chars]
    kept = is_letter.copy()
    kept[1:] |= is_letter[:-1]
    kept[0] = True
    chars = np.where(is_letter, chars, SPACE)[kept]
    # A very long text is counted block by block, each n-gram where it begins.
    for start in range(0, len(chars), BLOCK_CHARS):
        c = chars[start:start + BLOCK_CHARS + 2].astype(np.uint64)
        two = (c[:-1] << np.uint64(21)) | c[1:]
        three = (two[:-1] << np.uint64(21)) | c[2:]
        within_word = c[1:-1] != SPACE
        one, two, three, within_word = (x[:BLOCK_CHARS] for x in (c, two, three, within_word))
        found = np.concatenate([one[one != SPACE], two, three[within_word]])
        if not len(found):
            continue
        found.sort()
        ends = np.append(np.flatnonzero(found[1:] != found[:-1]), len(found) - 1)
        new, n = found[ends], np.diff(ends, prepend=-1)
        if len(grams):
            merged, at = np.unique(np.concatenate([grams, new]), return_inverse=True)
            grams, counts = merged, np.bincount(at, np.concatenate([counts, n])).astype(np.int64)
        else:
            grams, counts = new, n
    return grams, counts


def fit_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                 sample_per_language: int = SAMPLE_PER_LANGUAGE, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """Each language's most frequent n-grams, most frequent first.

    Learned from about `sample_per_language` documents of each language (all, if there are fewer), chosen
    by a hash of the id. Rows with a null text or language teach nothing. The result has `size` numbers
    for each language.
    """
    labelled = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")
                           ).where("lang IS NOT NULL AND text IS NOT NULL")
    shares = {r["lang"]: min(1.0, sample_per_language / r["n"])
              for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not shares:
        return {}
    share = F.element_at(F.create_map(*[F.lit(x) for kv in shares.items() for x in kv]), F.col("lang"))
    chosen = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = _letters()
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                grams, counts = ngrams(text, letters)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(counts)],
                    ["lang", "gram", "n"])

    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = (chosen.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
           .withColumn("rank", rank).where(F.col("rank") <= size))
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


class ProfileTable:
    """The ranks of all languages' n-grams, arranged so that a document meets every language at once."""

    def __init__(self, profiles: dict[str, list[int]]):
        self.languages = sorted(profiles)
        self.size = max(map(len, profiles.values()), default=0)
        self.grams = np.unique(np.array([g for p in profiles.values() for g in p], np.uint64))
        # One row more than n-grams, for those in no profile: they are `size` places out in every language.
        self.ranks = np.full((len(self.grams) + 1, len(self.languages)), self.size, np.int64)
        for column, lang in enumerate(self.languages):
            at = np.searchsorted(self.grams, np.array(profiles[lang], np.uint64))
            self.ranks[at, column] = np.arange(len(profiles[lang]))

    def classify(self, grams: np.ndarray, counts: np.ndarray) -> tuple[str, float]:
        """The language whose profile has the document's most frequent n-grams least out of place."""
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        top = grams[np.argsort(-counts, kind="stable")[:self.size]]
        at = np.searchsorted(self.grams, top)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != top] = len(self.grams)
        ranks = self.ranks[at]
        places = np.where(ranks < self.size, np.abs(ranks - np.arange(len(top))[:, None]), self.size)
        distance = places.sum(axis=0)
        best = int(distance.argmin())
        return self.languages[best], float(1 - distance[best] / (self.size * len(top)))


def identify_language(docs: DataFrame, profiles: dict[str, list[int]], text_col: str = "text") -> DataFrame:
    """Add `lang_pred` and `score` (0 to 1, 1 for a text that ranks n-grams exactly as its language does).

    The whole text is read, and nothing but the text. A null text, or one without a letter, gets "und"
    and 0. Ties go to the language that comes first in code-point order. All rows and columns stay;
    existing columns of the two names are replaced.
    """
    table = ProfileTable(profiles)

    @F.pandas_udf("lang_pred string, score double")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        letters = _letters()
        for texts in batches:
            yield pd.DataFrame([table.classify(*ngrams(t, letters)) if t else (UNKNOWN, 0.0) for t in texts],
                               columns=["lang_pred", "score"])

    found = docs.withColumn("__found", classify(F.col(text_col)))
    return found.withColumns({"lang_pred": F.col("__found.lang_pred"), "score": F.col("__found.score")}).drop("__found")
