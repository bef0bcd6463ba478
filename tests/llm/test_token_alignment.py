"""Token alignment against a plain comparison of byte ranges."""

import os
from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ordercraft.llm import token_alignment
from ordercraft.llm.byte_bpe import byte_letters
from ordercraft.llm.numbering import stored
from ordercraft.llm.token_alignment import BOUNDARY, Fragment, align_tokens, count_links, fragment, join

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
TEXTS = ["the unbelievable internationalization", " x", "x ", "x  ", "a  b   c\n\nd \n x\ty", "foo \nbar\n baz", "<|endoftext|> </s> <s>",
         "größer als é  z", "日本語 のテキスト", "a▁b", "it's don't 12345 !!", " ", "\n", "\r\n x", "x" * 300]


def tokens_of(text):
    """(bytes, id) lists of both tokenizers over the whole text; none if bytes are lost."""
    tokenizer, pieces = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    tokenizer.encode_special_tokens = True
    values = {letter: byte for byte, letter in byte_letters().items()}
    a = [(bytes(values[c] for c in tokenizer.id_to_token(i)), i)
         for i in tokenizer.encode(" " + text, add_special_tokens=False).ids]
    b = [(bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode(), i)
         for i in pieces.encode(text) for p in [pieces.id_to_piece(i)]]
    whole = (" " + text).encode()
    return (a, b) if text and all(b"".join(t for t, _ in side) == whole for side in (a, b)) else ([], [])


def expected(texts):
    """Per text: tokens of each side, groups, links, best links and count sum."""
    found, documents = [], Counter()
    for text in texts:
        spans, sides = [], tokens_of(text or "")
        for side in sides:
            at, rows = 0, []
            for value, i in side:
                rows.append((at, at + len(value), i))
                at += len(value)
            spans.append(rows)
        ends = sorted({end for _, end, _ in spans[0]} & {end for _, end, _ in spans[1]})
        groups = ["|".join(",".join(str(i) for start, stop, i in side if start >= low and stop <= high)
                           for side in spans) for low, high in zip([0, *ends], ends)]
        links = [(a, b) for s, e, a in spans[0] for t, f, b in spans[1] if max(s, t) < min(e, f)]
        documents.update(set(links))
        found.append((len(sides[0]), len(sides[1]), ";".join(groups), links))
    most = defaultdict(int)
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    return [(a, b, groups, len(links), sum(documents[x] == most[x[0]] for x in links),
             sum(documents[x] for x in links)) for a, b, groups, links in found]


def aligned_rows(spark, texts):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_a int")
    rows = count_links(stored(align_tokens(docs, BYTES, PIECES), "test")).orderBy("doc_id").collect()
    assert [r["doc_id"] for r in rows] == list(range(len(texts)))
    assert all(r["n_groups"] == len(r["groups"].split(";")) * bool(r["groups"]) for r in rows)
    return [tuple(r[c] for c in ("n_a", "n_b", "groups", "n_links", "n_best", "count_sum")) for r in rows]


@pytest.mark.parametrize("size", [64 << 10, 7])
def test_equals_a_comparison_of_all_tokens(spark, monkeypatch, size):
    """Also when texts are cut into ranges of a few bytes, in the middle of words."""
    monkeypatch.setattr(token_alignment, "RANGE_BYTES", size)
    texts = [*TEXTS, None, "", TEXTS[0]]
    assert aligned_rows(spark, texts) == expected(texts)


def test_joining_does_not_depend_on_brackets():
    rows = []
    for side, tokens in enumerate(tokens_of("the unbelievable internationalization of größer 日本語 words")):
        ends = np.cumsum([len(value) for value, _ in tokens])
        rows += [(side, i, end) for (_, i), end in zip(tokens, ends)]
    tokens = np.array(rows)
    parts = [fragment(tokens[(tokens[:, 2] > at) & (tokens[:, 2] <= at + 9)]) for at in range(0, 90, 9)]
    assert any(p.head for p in parts) and any(p.tail for p in parts) and not all(p.cut for p in parts)

    def plain(found):
        return [x.tolist() if isinstance(x, np.ndarray) else x for x in found]

    for x, y, z in zip(parts, parts[1:], parts[2:]):
        assert plain(join(join(x, y), z)) == plain(join(x, join(y, z)))
    assert plain(reduce(join, parts, BOUNDARY)) == plain(join(BOUNDARY, fragment(tokens)))
    assert plain(join(Fragment(), parts[0])) == plain(parts[0])


def test_empty_table_and_odd_rows(spark, odd_docs, no_docs):
    assert align_tokens(no_docs, BYTES, PIECES).count() == 0
    assert align_tokens(odd_docs, BYTES, PIECES).count() == odd_docs.count()
