"""Token alignment against a plain walk over the tokens, on small made-up texts."""

from __future__ import annotations

import os
import random
from collections import Counter
from pathlib import Path

import pytest

from cairn.llm import token_alignment

COLUMNS = "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"


@pytest.fixture(scope="module")
def files():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return [(folder / name).read_bytes() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def texts() -> dict[int, str | None]:
    """Made-up texts with odd spaces, special tokens' names, control characters and several scripts."""
    rng = random.Random(1)
    found = [None, "", " ", "  ", "a  b", " a\n  b ", "x\n\n y\t z  ", "<|endoftext|> hi <s>", "▁a b", "a▁", "\0 b",
             "\x1c b  \x85 c", "é中文 字 🙂", "<0x41>", "\n", "don't 's  'll", "x" * 3000, "word " * 2000]
    found += ["".join(rng.choice(" \n\ta'1é中.🙂\0") for _ in range(rng.randint(1, 30))) for _ in range(200)]
    return dict(enumerate(found + found[3:9]))


def walk(a: list[int], b: list[int], bytes_a: list[bytes], bytes_b: list[bytes]) -> tuple[list[tuple[int, int]], str]:
    """All overlapping pairs and the groups, token by token."""
    i = j = 0
    end_a, end_b = len(bytes_a[0]), len(bytes_b[0])
    links, groups, own = [], [], ([a[0]], [b[0]])
    while True:
        links.append((a[i], b[j]))
        both = end_a == end_b
        if both:
            groups.append("|".join(",".join(map(str, side)) for side in own))
            own = [], []
        move_a, move_b = both or end_a < end_b, both or end_b < end_a
        i, j = i + move_a, j + move_b
        if i == len(a):
            return links, ";".join(groups)
        if move_a:
            own[0].append(a[i])
            end_a += len(bytes_a[i])
        if move_b:
            own[1].append(b[j])
            end_b += len(bytes_b[j])


def expected(files) -> dict[int, tuple]:
    import sentencepiece
    from tokenizers import Tokenizer
    first = Tokenizer.from_str(files[0].decode())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    letters = token_alignment.byte_of_letter()
    links, groups, sizes = {}, {}, {}
    for i, text in texts().items():
        links[i], groups[i], sizes[i] = [], "", (0, 0)
        if text:
            a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
            bytes_a = [bytes(letters[c] for c in first.id_to_token(t)) for t in a]
            bytes_b = [bytes([int(second.id_to_piece(t)[3:5], 16)]) if second.is_byte(t)
                       else second.id_to_piece(t).replace("▁", " ").encode() for t in b]
            if b"".join(bytes_b) == b"".join(bytes_a):
                links[i], groups[i] = walk(a, b, bytes_a, bytes_b)
                sizes[i] = len(a), len(b)
    counts = Counter(pair for own in links.values() for pair in own)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    return {i: (*sizes[i], groups[i].count(";") + bool(groups[i]), len(own), sum(counts[p] == best[p[1]] for p in own),
                sum(counts[p] for p in own), groups[i]) for i, own in links.items()}


@pytest.mark.parametrize("part_bytes", [token_alignment.PART_BYTES, 5000])
def test_alignment_equals_a_plain_walk(spark, files, monkeypatch, part_bytes):
    monkeypatch.setattr(token_alignment, "PART_BYTES", part_bytes)
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in texts().items()], "doc_id long, text string, part int, a int")
    got = {r["doc_id"]: tuple(r[c] for c in COLUMNS) for r in token_alignment.align_tokens(docs, *files).collect()}
    assert got == expected(files)


def test_long_texts_are_read_in_parts(files, monkeypatch):
    text = "".join(random.Random(2).choice(" \n ab'c1é.") for _ in range(3000))
    whole = [ids.to_pylist() for ids in token_alignment.TokenPair(*files).encode([text, "x"])]
    monkeypatch.setattr(token_alignment, "BYTES_AT_ONCE", 40)
    assert [ids.to_pylist() for ids in token_alignment.TokenPair(*files).encode([text, "x"])] == whole


def test_no_documents(spark, files):
    none = spark.createDataFrame([], "doc_id string, text string")
    assert token_alignment.align_tokens(none, *files).count() == 0
