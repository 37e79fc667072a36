"""Licence scans: digests of canonical texts, joined with those of known licences."""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cairn.llm.text import text_or_empty

# Spellings that licence-matching guidelines treat as equal: each is replaced by the other.
EQUIVALENT = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "licencing": "licensing",
    "acknowledgement": "acknowledgment", "analogue": "analog", "analyse": "analyze", "artefact": "artifact",
    "authorisation": "authorization", "authorised": "authorized", "cancelled": "canceled", "centre": "center",
    "favour": "favor", "favourite": "favorite", "fulfil": "fulfill",
    "honour": "honor", "initialise": "initialize", "judgement": "judgment", "labour": "labor",
    "merchantibility": "merchantability", "organisation": "organization", "organise": "organize",
    "practise": "practice", "programme": "program", "recognise": "recognize", "utilisation": "utilization",
    "whilst": "while", "wilful": "wilfull", "https": "http", "noninfringment": "noninfringement",
}
EQUIVALENT_PHRASES = {"copyright owner": "copyright holder", "non commercial": "noncommercial",
                      "non infringement": "noninfringement", "per cent": "percent", "sub license": "sublicense"}
# A line that states whose a text is: "copyright" and a sign, year, placeholder or holder. A licence's own wording
# ("copyright notice", "COPYRIGHT HOLDERS", the item "(c) You must ...") can begin a line too, and stays.
NO_HOLDER = r"(?!(?i:notices?|holders?|owners?|licen[cs]es?|laws?|acts?|treaty|and|or|in|is|to|for|on)\b)"
COPYRIGHT_LINE = re.compile(
    r"\s*(?:(?i:(?:portions\s+)?copyright)(?:\s*(?:(?i:\(c\))|[©:<\[{\d])|\s+(?i:by)\b|\s+" + NO_HOLDER + r"[^\Wa-z])"
    r"|©|(?i:\(c\))\s*(?:[<\[{\d]|[^\Wa-z]\S*\s*(?:[^\Wa-z]|$))|(?i:all rights reserved)\b)")
END_OF_TERMS = re.compile(r"\s*END OF TERMS AND CONDITIONS")
NOT_WORDS = re.compile(r"[\W_]+")

# Notices that stand for a licence: a phrase, then one of its names.
NOTICE_PHRASES = tuple(f"{subject}{verb} under {article}" for subject, verb, article in itertools.product(
    ("", "this work is ", "this software is ", "this file is ", "this project is ", "this code is "),
    ("licensed", "released", "distributed", "available"), ("", "the ", "the terms of the ")))
NAMES = {
    "MIT": ("MIT License", "MIT"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL v2", "GPL-2.0", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL v3", "GPL-3.0", "GPLv3"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "GNU LGPL v3", "LGPL-3.0"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "GNU AGPL v3", "AGPL-3.0"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL-2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "CC0-1.0": ("CC0 1.0", "CC0"),
    **{f"CC-{kind}-{version}": (f"CC {kind} {version}", f"Creative Commons {kind} {version}")
       for kind, version in itertools.product(("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"), ("3.0", "4.0"))},
}


def _line_words(line: str) -> str:
    return " ".join([EQUIVALENT.get(w, w) for w in NOT_WORDS.sub(" ", line.lower()).split()])


def _in_one_spelling(words: str) -> str:
    for phrase, other in EQUIVALENT_PHRASES.items():
        words = words.replace(phrase, other)
    return words


def _digest(words: str) -> bytes:
    return hashlib.sha256(_in_one_spelling(words).encode("utf-8", "surrogatepass")).digest()


def digests(text: str) -> tuple[list[bytes], list[bytes]]:
    """Digests of the text, the canonical one first, and of each of its lines with words; none if no word is left.

    The canonical text leaves copyright lines out, as these differ between copies of a licence. Some licences
    state their own copyright, always in the same words, which line breaks can split. So two more digests keep
    copyright lines: all of them, and all but those before the text.
    """
    stated = [(bool(COPYRIGHT_LINE.match(line)), words) for line in text.splitlines() if (words := _line_words(line))]
    lines = [words for copyright_line, words in stated if not copyright_line]
    if not lines:
        return [], []
    texts = [lines]
    if len(lines) < len(stated):
        texts += [[words for _, words in stated], [words for _, words in itertools.dropwhile(lambda line: line[0], stated)]]
    return [_digest(" ".join(words)) for words in texts], [_digest(words) for words in lines]


def known_licences(folder: str | None = None) -> dict[bytes, str]:
    """Digests of known texts and the licences' names.

    The texts are the files of the folder (by default, those that come with this module), named
    ``<licence>.txt``: a title, an empty line and the text, which counts with and without its title,
    and with and without what follows its terms (how to apply them). Added are short notices such as "Released under the MIT License".
    """
    files = Path(folder) if folder else Path(__file__).parent / "licence_texts"
    texts = {f"{phrase}{name}": licence for licence, names in NAMES.items()
             for phrase, name in itertools.product(NOTICE_PHRASES, names)}
    for path in sorted(files.glob("*.txt")):
        text = path.read_text("utf-8")
        title, _, body = text.partition("\n\n")
        texts |= {text: path.stem, body: path.stem}
        if end := END_OF_TERMS.search(text):
            texts |= {part: path.stem for cut in end.span() for part in (text[:cut], text[:cut].partition("\n\n")[2])}
    return {digest: licence for text, licence in texts.items() for digest in digests(text)[0]}


def scan_licences(docs: DataFrame, known: dict[bytes, str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Look up each whole text, and each of its lines as a whole, among known licence texts.

    Returns one row per input row: doc_id, text_digest (SHA-256 of the canonical text in hex, null if it has no
    word), licence (the whole text is this licence, else null) and notices (licences that single lines stand
    for, each once, in ascending order).

    * A null text has no word and no licence.
    * Rows aren't compared with each other: repeated rows and null ids each get their own result.
    * No rows in, no rows out. Further columns of `docs` are ignored.
    """
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [digests(text) for text in batch["text"].to_pylist()]
            notices = [sorted({known[d] for d in lines if d in known}) for _, lines in found]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([next(iter(whole), None) for whole, _ in found], pa.binary()),
                 pa.array([next((d for d in whole if d in known), None) for whole, _ in found], pa.binary()),
                 pa.array(notices, pa.list_(pa.string()))], ["doc_id", "text_digest", "digest", "notices"])

    id_type = docs.schema[id_col].dataType.simpleString()
    scanned = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(F.col(text_col)).alias("text")).mapInArrow(
        look, f"doc_id {id_type}, text_digest binary, digest binary, notices array<string>")
    # One row for each known text, however many documents there are.
    table = docs.sparkSession.createDataFrame([(bytearray(d), name) for d, name in known.items()],
                                              "digest binary, licence string")
    return scanned.join(F.broadcast(table), "digest", "left").select(
        "doc_id", F.lower(F.hex("text_digest")).alias("text_digest"), "licence", "notices")
