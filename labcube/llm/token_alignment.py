"""Aligns the tokens that two tokenizers make of the same text.

Tokens of both overlap in chains; the text falls into *groups* at the byte offsets where a
token of each ends.  Groups are found by pointer jumping: every token points to the token that
overlaps it and reaches farthest to the right, and following all pointers twice as far in each
step ends at the last token of every group, which labels it.

Neither tokenizer makes a token that goes on over a space after a visible character, so texts are cut
there into *units*, and tasks align each distinct unit once.  Spark counts how often the corpus links two ids.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from labcube.llm.byte_bpe import byte_characters
from labcube.llm.common import read_table, saved

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# A unit begins with a space and goes on over further spaces only where white space stands before them.
UNIT = re.compile(r" [^ ]*(?:(?<=[\s\u180e]) [^ ]*)*")
ENDS_OPEN = re.compile(r"[\s\u180e]\Z").search
# Units that are encoded together.
PACK = 200
# A process forgets its units beyond this many characters or units; texts are cut about this many characters at a time.
MEMORY, UNITS, CHARACTERS = 30_000_000, 400_000, 2_000_000
# Id pairs that are sent to all tasks at most; the links of rarer pairs are joined by a shuffle.
BROADCAST_ROWS = 2_000_000

ALIGNED = ("row long, key {key}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "links array<struct<pair: long, times: long>>")


def group_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last token a of the group of each token a, and of each token b.

    Both run over the same bytes without a gap; a token is given by the offset at which it ends.
    """
    n, last_b, last_a = len(a_ends), np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)
    ahead = np.where(b_ends[last_b] > a_ends, n + last_b, np.arange(n)) if n else np.arange(0)
    pointer = np.concatenate([ahead, last_a])
    while True:
        further = pointer[pointer]
        if (further == pointer).all():
            return pointer[:n], pointer[n:]
        pointer = further


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens a and b that share a byte."""
    a_starts = np.concatenate([[0], a_ends[:-1]])
    first, last = np.searchsorted(b_ends, a_starts, "right"), np.searchsorted(b_ends, a_ends)
    a = np.repeat(np.arange(len(a_ends)), last - first + 1)
    return a, runs(first, last - first + 1)


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...`` for ``lengths[i]`` numbers each, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


@dataclass
class Texts:
    """Aligned texts: a number of each kind per text, and the distinct id pairs of all links with their text."""

    counts: np.ndarray
    groups: list[str]
    text: np.ndarray
    pair: np.ndarray
    times: np.ndarray


class Aligner:
    """Aligns texts by a byte-level vocabulary (a) and a piece vocabulary (b), given as their files' contents."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        written = {c: b for b, c in enumerate(byte_characters())}
        ids = self.a.get_vocab(with_added_tokens=False)
        self.a_bytes = [bytes(written[c] for c in token) for token in sorted(ids, key=ids.get)]
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(map(self.b.id_to_piece, range(len(self.b))))]
        self.a_sizes, self.b_sizes = (np.array([*map(len, found)]) for found in (self.a_bytes, self.b_bytes))
        self.written = [*map(str, range(max(len(self.a_bytes), len(self.b_bytes))))]
        self.space = [self.b.piece_to_id("▁")]
        if any(re.search("[^▁]▁", self.b.id_to_piece(i)) for i in range(len(self.b))):
            raise ValueError("pieces go on over a space, so texts can't be cut there")
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.size, self.groups = 0, []
        self.counts = np.zeros((0, 4), np.int64)
        self.good, self.pairs = np.zeros(0, bool), np.zeros(0, np.int64)

    def learn(self, packs: list[list[str]]) -> None:
        """Aligns new units.  Those of a pack are encoded as one text, which gives the same tokens in less time."""
        texts = ["".join(p) for p in packs]
        a_ids = [e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        # The library adds the first space itself, though not to an empty text.
        b_ids = [ids or self.space for ids in self.b.encode([t[1:] for t in texts], num_threads=1)]
        whole = lambda ids, table: b"".join(map(table.__getitem__, ids))
        good = [whole(a, self.a_bytes) == whole(b, self.b_bytes) == t.encode() for t, a, b in zip(texts, a_ids, b_ids)]
        kept = lambda found: [*chain.from_iterable(x for x, ok in zip(found, good) if ok)]
        units, a, b = kept(packs), np.array(kept(a_ids), np.int64), np.array(kept(b_ids), np.int64)
        self.remember(units, a, b)
        single = []
        for pack, ok in zip(packs, good):
            if not ok and len(pack) > 1:
                single += [[u] for u in pack]
            elif not ok:
                self.keep(pack, np.zeros((1, 4), np.int64), [""], np.zeros(0, np.int64), False)
        if single:
            self.learn(single)

    def remember(self, units: list[str], a: np.ndarray, b: np.ndarray) -> None:
        """Aligns the tokens of units that follow one another."""
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        a_last, b_last = group_ends(a_ends, b_ends)
        i, j = overlaps(a_ends, b_ends)
        terminal = np.unique(a_last)

        ends = np.cumsum(np.fromiter((len(u.encode()) for u in units), np.int64, len(units)))
        upto = np.stack([np.searchsorted(e, ends, "right") for e in (a_ends, b_ends, a_ends[terminal], a_ends[i])], 1)
        counts = np.diff(upto, axis=0, prepend=np.zeros((1, 4), np.int64))
        a_text, b_text = ([*map(self.written.__getitem__, ids.tolist())] for ids in (a, b))
        written, x, y = [], 0, 0
        for p, q in zip((terminal + 1).tolist(), np.searchsorted(b_last, terminal, "right").tolist()):
            written.append(f"{','.join(a_text[x:p])}|{','.join(b_text[y:q])}")
            x, y = p, q
        cuts = upto[:, 2].tolist()
        self.keep(units, counts, [";".join(written[x:y]) for x, y in zip([0, *cuts], cuts)], a[i] * len(self.b_bytes) + b[j], True)

    def keep(self, units: list[str], counts: np.ndarray, groups: list[str], pairs: np.ndarray, good: bool) -> None:
        self.known.update(zip(units, range(len(self.known), len(self.known) + len(units))))
        self.size += sum(map(len, units))
        self.groups += groups
        self.counts = np.concatenate([self.counts, counts])
        self.good = np.concatenate([self.good, np.full(len(units), good)])
        self.pairs = np.concatenate([self.pairs, pairs])

    def align(self, texts: list[str]) -> Texts:
        """Null and empty texts have no tokens, nor have texts that either tokenizer doesn't give back byte for byte."""
        cut = [UNIT.findall(" " + t) if t else [] for t in texts]
        if self.size > MEMORY or len(self.known) > UNITS:
            self.forget()
        new = set().union(*cut) - self.known.keys()
        if new:
            # Only units that end in a visible character may be followed by another one.
            closed = [u for u in new if not ENDS_OPEN(u)]
            self.learn([[u] for u in new if ENDS_OPEN(u)] + [closed[i : i + PACK] for i in range(0, len(closed), PACK)])
        sizes = np.array([len(units) for units in cut], np.int64)
        text = np.repeat(np.arange(len(texts)), sizes)
        places = np.fromiter(map(self.known.__getitem__, chain.from_iterable(cut)), np.int64, len(text))
        bad = np.bincount(text[~self.good[places]], minlength=len(texts)) > 0
        groups, done = [], 0
        for size, failed in zip(sizes.tolist(), bad.tolist()):
            groups.append("" if failed else ";".join(map(self.groups.__getitem__, places[done : done + size].tolist())))
            done += size
        kept = ~bad[text]
        text, places = text[kept], places[kept]
        counts = np.stack([np.bincount(text, c, len(texts)) for c in self.counts[places].T], 1).astype(np.int64)
        n = self.counts[:, 3]
        pairs = self.pairs[runs((np.cumsum(n) - n)[places], n[places])]
        span = len(self.a_bytes) * len(self.b_bytes)
        found, times = np.unique(np.repeat(text, n[places]) * span + pairs, return_counts=True)
        return Texts(counts, groups, found // span, found % span, times)


_loaded: dict[int, Aligner] = {}


def loaded(files: tuple[str, bytes]) -> Aligner:
    """The aligner for two vocabularies, built once per Python process."""
    key = hash(files)
    if key not in _loaded:
        _loaded[key] = Aligner(*files)
    return _loaded[key]


def slices(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Cuts a batch so that each slice has about ``CHARACTERS`` characters, or one text."""
    start = size = 0
    for i, t in enumerate(texts):
        if size and size + len(t) > CHARACTERS:
            yield start, i
            start, size = i, 0
        size += len(t)
    yield start, len(texts)


def read_vocabularies(folder: str | None = None) -> tuple[str, bytes]:
    """Both vocabulary files, from ``folder`` or ``TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_FILE), encoding="utf-8") as a, open(os.path.join(folder, PIECE_FILE), "rb") as b:
        return json.dumps(json.load(a)), b.read()


def scored_pairs(links: DataFrame, n_pieces: int) -> DataFrame:
    """``pair, n, best`` for each linked pair of ids: its links in the corpus, and whether no pair of its b has more."""
    counts = saved(links.groupBy("pair").agg(F.sum("times").alias("n")), "token-pairs").withColumn("b", F.col("pair") % n_pieces)
    # One row per id of the vocabulary at most.
    top = F.broadcast(counts.groupBy("b").agg(F.max("n").alias("top")))
    return saved(counts.join(top, "b").select("pair", "n", (F.col("n") == F.col("top")).alias("best")), "token-pair-scores")


def link_sums(links: DataFrame, scores: DataFrame, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``row, n_best, count_sum`` from ``row, pair, times``.

    The most frequent pairs hold nearly all links, so their scores go to all tasks and their links stay
    where they are; only the links of other pairs are shuffled.
    """
    level = F.floor(F.log2("n"))
    sizes = {r["level"]: r["pairs"] for r in scores.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("pairs")).collect()}
    lowest, total = max(sizes, default=0) + 1, 0
    for found in sorted(sizes, reverse=True):
        total += sizes[found]
        if total > broadcast_rows:
            break
        lowest = found
    known = links.join(F.broadcast(scores.where(level >= lowest)), "pair", "left")
    scored = known.where(F.col("n").isNotNull())
    if lowest > min(sizes, default=0):
        rare = known.where(F.col("n").isNull()).drop("n", "best").join(scores.where(level < lowest), "pair")
        scored = scored.unionByName(rare)
    return scored.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("times")).alias("count_sum"))


def alignments(docs: DataFrame, text: str = "text", key: str = "doc_id", folder: str | None = None,
               broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Tokens, groups and links of each row of ``docs``, and how usual its links are in the corpus.

    Columns: ``key, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.  ``count_sum``: over the links,
    how many links of the corpus hold the same two ids; ``n_best``: links whose b is linked to no other a more often.
    Rows without tokens (null or empty texts, or such as a tokenizer changes) have zeros and an empty fingerprint.
    Repeated rows count each on their own.
    """
    files = docs.sparkSession.sparkContext.broadcast(read_vocabularies(folder))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, row = loaded(files.value), TaskContext.get().partitionId() << 33
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for start, end in slices(texts):
                found = aligner.align(texts[start:end])
                cuts = np.searchsorted(found.text, np.arange(end - start + 1)).astype(np.int32)
                links = pa.StructArray.from_arrays([pa.array(found.pair), pa.array(found.times.astype(np.int64))], ["pair", "times"])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(row, row + end - start)), batch.column("key")[start:end], *map(pa.array, found.counts.T.copy()),
                    pa.array([hashlib.sha256(g.encode()).hexdigest() if g else "" for g in found.groups]),
                    pa.ListArray.from_arrays(cuts, links),
                ], ["row", "key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])
                row += end - start

    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    aligned = saved(rows.mapInArrow(align, ALIGNED.format(key=rows.schema["key"].dataType.simpleString())), "aligned")
    links = aligned.select("row", F.inline("links"))
    n_pieces = len(sentencepiece.SentencePieceProcessor(model_proto=files.value[1]))
    sums = link_sums(links, scored_pairs(links, n_pieces), broadcast_rows)
    number = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return aligned.drop("links").join(sums, "row", "left").select(
        F.col("key").alias(key), "n_a", "n_b", "n_groups", "n_links", number("n_best"), number("count_sum"), "groups_sha256")


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level and the piece tokenizer cut every document."""
    return alignments(read_table(spark, data_dir, "documents").select("doc_id", "text"))
