"""Token alignment against a plain version that compares all tokens of a text."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from labcube.llm import token_alignment as ta
from labcube.llm.byte_bpe import byte_characters

# Invented texts with odd white space, split characters, byte pieces and strings of special tokens.
TEXTS = [
    None, "", " ", "a", "  two  spaces ", "one\n two\n  three\n\nfour \n", "tab\t x\t\t y\r\n z", "é 日本語 😀 ÿ́ ﬁ", "▁x y", "it's we'll  don't",
    "<|endoftext|> <s> </s> <0x41> <unk>", "a  b　 c  d\u180e e \x1c f\x85 g", "nul\x00 x", "unusual tokenization " * 300,
    "nospace" * 500, "Größenänderung überall, señor! 12345 67.89 ___ ====", "the cat the dog the cat",
]


def plain(texts):
    """Each text encoded whole; every token a is compared with every token b."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, ta.BYTE_FILE))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, ta.PIECE_FILE))
    written = {c: i for i, c in enumerate(byte_characters())}
    rows = []
    for t in texts:
        groups, links = [], []
        if t:
            ids_a, ids_b = a.encode(" " + t, add_special_tokens=False).ids, b.encode(t)
            bytes_a = [bytes(written[c] for c in a.id_to_token(i)) for i in ids_a]
            bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
            if b"".join(bytes_a) == b"".join(bytes_b) == (" " + t).encode():
                ends_a, ends_b = ([sum(map(len, x[: i + 1])) for i in range(len(x))] for x in (bytes_a, bytes_b))
                done = 0
                for end in sorted({*ends_a} & {*ends_b}):
                    inside = lambda ids, ends: ",".join(str(i) for i, e in zip(ids, ends) if done < e <= end)
                    groups.append(inside(ids_a, ends_a) + "|" + inside(ids_b, ends_b))
                    done = end
                links = [(i, j) for i, x, e in zip(ids_a, bytes_a, ends_a) for j, y, f in zip(ids_b, bytes_b, ends_b) if max(e - len(x), f - len(y)) < min(e, f)]
        rows.append((len(ids_a) if groups else 0, len(ids_b) if groups else 0, ";".join(groups), links))
    counts = Counter(link for r in rows for link in r[3])
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(best.get(j, 0), n)
    return [(n_a, n_b, g.count("|") if g else 0, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
             hashlib.sha256(g.encode()).hexdigest() if g else "") for n_a, n_b, g, links in rows]


@pytest.mark.parametrize("broadcast_rows", [ta.BROADCAST_ROWS, 30])
def test_alignments_match_the_plain_version(spark, broadcast_rows):
    texts = [*TEXTS, TEXTS[-1]]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, links string, row int").repartition(3)
    found = {r[0]: tuple(r)[1:] for r in ta.alignments(docs, broadcast_rows=broadcast_rows).collect()}
    assert found == dict(enumerate(plain(texts)))


def test_empty_table_and_null_keys(spark):
    schema = "doc_id long, text string"
    assert ta.alignments(spark.createDataFrame([], schema)).collect() == []
    found = ta.alignments(spark.createDataFrame([(None, "a b"), (None, "a b"), (3, None)], schema)).collect()
    assert sorted((r["doc_id"] or 0, r["n_a"], r["count_sum"]) for r in found) == [(0, 2, 4), (0, 2, 4), (3, 0, 0)]


def test_pointers_reach_the_end_of_a_long_chain():
    # Tokens of two bytes, one tokenizer a byte behind the other: all of them overlap in one chain.
    a, b = np.append(np.arange(2, 4001, 2), 4001), np.append(np.arange(1, 4001, 2), 4001)
    last_a, last_b = ta.group_ends(a, b)
    assert set(last_a) == set(last_b) == {len(a) - 1}
