"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into pieces by ``SPLIT``; the ``tokenizers`` library encodes each
piece on its own.  Pieces repeat a lot, so every Arrow batch encodes its
distinct pieces only and a bounded memory of pieces carries over to the next
batches of a task.

Byte-level vocabularies write each byte as one printable character.
``byte_characters`` gives that table; decoding maps tokens back through it and
joins bytes, not characters, so characters split over several tokens come out
whole.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from labcube.llm.common import fresh_name, read_table

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
# Pieces that a process remembers before it starts afresh, and texts that it cuts at a time.
MEMORY, TEXTS = 150_000, 200
# Spark runs one task per core, so the library needs no threads of its own.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where printable, else the next one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def read_ranks(folder: str | None = None, name: str = RANKS_FILE) -> list[bytes]:
    """Token bytes by id from a file of base64 tokens and ranks, in ``folder`` or ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, f)}
    return [ranks[i] for i in range(len(ranks))]


class ByteBpe:
    """Encoder and decoder for one vocabulary, given as token bytes by rank."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.characters = byte_characters()
        self.pieces = regex.compile(SPLIT)
        self.known: dict[str, tuple[int, ...]] = {}
        written = {"".join(self.characters[b] for b in t): i for i, t in enumerate(tokens)}
        self.library = Tokenizer(BPE(vocab=written, merges=self._merges(), cache_capacity=0))

    def _merges(self) -> list[tuple[str, str]]:
        """The pair that makes each token of two or more bytes, in order of rank.

        It is what is left of the token's bytes after merging with lower ranks only.
        """
        rank = {t: i for i, t in enumerate(self.tokens)}
        found = []
        for i, token in enumerate(self.tokens):
            parts = [token[j : j + 1] for j in range(len(token))]
            while len(parts) > 2:
                best, j = min((rank.get(parts[j] + parts[j + 1], i), j) for j in range(len(parts) - 1))
                if best >= i:
                    break
                parts[j : j + 2] = [parts[j] + parts[j + 1]]
            if len(parts) == 2:
                found.append(tuple("".join(self.characters[b] for b in p) for p in parts))
        return found

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text."""
        if len(texts) > TEXTS:
            return [ids for i in range(0, len(texts), TEXTS) for ids in self.encode(texts[i : i + TEXTS])]
        cut = [self.pieces.findall(t) for t in texts]
        distinct = set().union(*cut)
        if len(self.known) + len(distinct) > MEMORY:
            self.known = {}
        new = [p for p in distinct if p not in self.known]
        characters = dict(enumerate(self.characters))
        written = [p.encode().decode("latin-1").translate(characters) for p in new]
        self.known.update(zip(new, (e.ids for e in self.library.encode_batch_fast(written, add_special_tokens=False))))
        return [[*chain.from_iterable(map(self.known.__getitem__, pieces))] for pieces in cut]

    def encode_with_offsets(self, texts: list[str]) -> list[tuple[list[int], list[tuple[int, int]]]]:
        """Token ids and, for each token, the bytes of the text that it covers (end exclusive)."""
        out = []
        for ids in self.encode(texts):
            ends = [*accumulate(len(self.tokens[i]) for i in ids)]
            out.append((ids, [*zip([0, *ends[:-1]], ends)] if ids else []))
        return out

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes that the tokens stand for; a character may be split between tokens."""
        return b"".join(map(self.tokens.__getitem__, ids))


_loaded: dict[int, ByteBpe] = {}


def loaded(tokens: list[bytes]) -> ByteBpe:
    """The encoder for a vocabulary, built once per Python process."""
    key = hash((len(tokens), tokens[-1], tokens[len(tokens) // 2]))
    if key not in _loaded:
        _loaded[key] = ByteBpe(tokens)
    return _loaded[key]


def encode_column(docs: DataFrame, text: str = "text", folder: str | None = None) -> tuple[DataFrame, str]:
    """``docs`` with one more column, ``array<int>``, and its name.

    Null and empty texts get an empty array.  Other columns pass through;
    repeated rows are encoded each on its own.
    """
    name = fresh_name(docs, "ids")
    tokens = docs.sparkSession.sparkContext.broadcast(read_ranks(folder))

    @F.arrow_udf("array<int>")
    def ids(column: pa.Array) -> pa.Array:
        encoded = loaded(tokens.value).encode([t or "" for t in column.to_pylist()])
        return pa.array(encoded, pa.list_(pa.int32()))

    return docs.withColumn(name, ids(F.col(f"`{text}`"))), name


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with fingerprints of its ids and of the text decoded from them."""
    import hashlib

    tokens = spark.sparkContext.broadcast(read_ranks())

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(tokens.value)
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for batch in batches:
            encoded = bpe.encode([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.array([len(ids) for ids in encoded], pa.int64()),
                pa.array([sha(np.array(ids, "<u4").tobytes()) for ids in encoded]),
                pa.array([sha(bpe.decode(ids)) for ids in encoded]),
            ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return docs.mapInArrow(fingerprints, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
