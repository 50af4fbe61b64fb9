"""Scores texts with a log-bilinear language model trained by noise-contrastive estimation.

Words are far too many for a network that normalises over all of them, so a
word's probability has two factors: that of its class given the two classes
before it, which is the neural part, and that of the word within its class,
from counts.  The most frequent words are classes of their own, and the others
fall into classes by their last letters, which tell much about language and
grammar.

The class of the next word is predicted by vectors: each of the two words before
it contributes its context vector times a weight for its place, and the sum is
compared with the output vector of each class.  These vectors are learned in two steps:

* Output vectors, and one context vector for each class, from how often each run of
  three classes occurs in the training texts.
* A context vector of its own for every word seen ``OWN_VECTOR`` times or more,
  from the classes that follow it anywhere in the training texts.  Given the output
  vectors, words don't depend on each other, so Spark trains them in blocks.
  The more text there is, the more words have a vector, and the more it tells.

A sum of two contributions has a product of two exponentials, so batched matrix products
give the normalising sums for all pairs of contexts that a batch of texts needs.

Word counts are gathered from all training texts too.  Scoring reads the
``COMMON`` most frequent ones from memory and joins the others.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labcube.llm.common import read_table, saved

OWN_CLASS, ENDINGS = 160, 95
# The end of a text is a token and the first class.  It isn't a word, so no word is written like it.
END = b" "
CLASSES = 1 + OWN_CLASS + ENDINGS
COMMON = 200_000

SIZE, NOISE, BATCH, STEPS, RATE = 32, 20, 4096, 1500, 0.05
# Occurrences from which a word has a context vector of its own, how many it takes to outweigh its class's vector,
# steps of its training, and words trained at a time.
OWN_VECTOR, PRIOR, WORD_STEPS, BLOCK = 50, 20.0, 60, 512
# Tokens that are counted or scored at a time, unless one text has more.
SLICE = 200_000


def tokens(text: bytes | None) -> list[bytes]:
    """The words of a text in UTF-8 with A-Z in lower case, and the end.

    On bytes, ``lower`` and ``split`` know ASCII letters and white space only.
    """
    found = (text or b"").lower().split()
    found.append(END)
    return found


def ending_class(word: bytes) -> int:
    return 1 + OWN_CLASS + zlib.crc32(word.decode().rstrip(".,;:!?")[-2:].encode()) % ENDINGS


class Classes(dict):
    """Word to class; words without a class of their own are worked out once and kept while there is room."""

    def __init__(self, frequent: list[bytes]):
        super().__init__({END: 0} | {w: i + 1 for i, w in enumerate(frequent)})

    def __missing__(self, word: bytes) -> int:
        found = ending_class(word)
        if len(self) < 1_000_000:
            self[word] = found
        return found


@dataclass
class Model:
    """Vectors of the classes, and of frequent words as contexts.

    ``first`` and ``second`` are what the word two places and one place before add to the state, by class;
    ``words`` is the latter by word, in order of frequency.
    """

    first: np.ndarray
    second: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    noise: np.ndarray
    before: np.ndarray
    words: np.ndarray

    def log_probability(self, earlier: np.ndarray, last: np.ndarray, word: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Of each target class, after a word of class ``earlier`` and one of class ``last``, which is the frequent word ``word`` or none (-1)."""
        needed, at = np.unique(np.where(word < 0, last, CLASSES + word), return_inverse=True)
        states = np.where((needed < CLASSES)[:, None], self.second[needed.clip(0, CLASSES - 1)],
                          self.words[(needed - CLASSES).clip(0)] if len(self.words) else 0)
        by_last, by_earlier = states @ self.output.T, self.first @ self.output.T + self.bias
        tops = by_last.max(1, keepdims=True), by_earlier.max(1, keepdims=True)
        sums = np.log(np.exp(by_last - tops[0]) @ np.exp(by_earlier - tops[1]).T) + tops[0] + tops[1].T
        return by_last[at, target] + by_earlier[earlier, target] - sums[at, earlier]

    def word_vectors(self, follows: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """What each word adds to the state, from how often each class follows it.

        follows: one row for each word.  Noise-contrastive estimation with all classes as noise, weighted by their frequency.
        The word before counts as usual for the class.  Rare words stay near the vector of their class.
        """
        total = follows.sum(1, keepdims=True)
        real, noise = follows / total, NOISE * self.noise
        known = self.before[classes] @ self.output.T + self.bias - np.log(noise)
        start = self.second[classes]
        found, squares = start.copy(), np.full_like(start, 1e-6)
        for _ in range(WORD_STEPS):
            is_real = 1 / (1 + np.exp(-(found @ self.output.T + known)))
            gradient = (real * (1 - is_real) - noise * is_real) @ self.output - PRIOR / total * (found - start)
            squares += gradient**2
            found += 4 * RATE * gradient / np.sqrt(squares)
        return found


def train(counts: np.ndarray, seed: int = 3) -> Model:
    """The vectors of all classes, from counts of runs of three.

    counts: one row ``class, class, next class, number`` for each run seen.
    Noise-contrastive estimation: the model learns to tell real next classes from
    ``NOISE`` times as many drawn by their frequency, which needs no sum over all classes.
    """
    random = np.random.default_rng(seed)
    frequency = np.bincount(counts[:, 2], counts[:, 3], CLASSES) + 1.0
    noise = frequency / frequency.sum()
    context, output = random.normal(0, 0.1, (2, CLASSES, SIZE))
    place, bias = np.ones((2, SIZE)), np.log(noise)
    context, output = context.copy(), output.copy()
    squares = [np.full_like(x, 1e-6) for x in (context, output, place, bias)]
    runs, share = counts[:, :3], np.cumsum(counts[:, 3] / max(1, counts[:, 3].sum()))

    def step(k: int, rows: np.ndarray | slice, gradient: np.ndarray) -> None:
        """AdaGrad ascent on some rows of a parameter; repeated rows add up."""
        parameter = (context, output, place, bias)[k]
        total = np.zeros_like(parameter)
        np.add.at(total, rows, gradient)
        total /= BATCH ** 0.5
        squares[k] += total**2
        parameter += RATE * total / np.sqrt(squares[k])

    for _ in range(STEPS if len(counts) else 0):
        a, b, real = runs[np.searchsorted(share, random.random(BATCH)).clip(0, len(runs) - 1)].T
        drawn = np.searchsorted(np.cumsum(noise), random.random((NOISE,))).clip(0, CLASSES - 1)  # shared by the batch
        state = context[a] * place[0] + context[b] * place[1]
        score = lambda word, s: s - np.log(NOISE * noise[word])
        off_real = 1 - 1 / (1 + np.exp(-score(real, (state * output[real]).sum(1) + bias[real])))
        off_noise = -1 / (1 + np.exp(-score(drawn, state @ output[drawn].T + bias[drawn])))
        to_state = off_real[:, None] * output[real] + off_noise @ output[drawn]
        step(1, np.concatenate([real, drawn]), np.concatenate([off_real[:, None] * state, off_noise.T @ state]))
        step(3, np.concatenate([real, drawn]), np.concatenate([off_real, off_noise.sum(0)]))
        step(0, np.concatenate([a, b]), np.concatenate([to_state * place[0], to_state * place[1]]))
        step(2, slice(None), np.stack([(to_state * context[a]).sum(0), (to_state * context[b]).sum(0)]))

    first, second = context * place[0], context * place[1]
    pairs = np.bincount(counts[:, 1] * CLASSES + counts[:, 0], counts[:, 3], CLASSES**2).reshape(CLASSES, CLASSES)
    before = pairs @ first / pairs.sum(1, keepdims=True).clip(1)
    return Model(*(x.astype(np.float32) for x in (first, second, output, bias, noise, before)), np.empty((0, SIZE), np.float32))


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, n`` over all texts in UTF-8, the end included.  Tasks count before anything is shuffled."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()
        pack = lambda: pa.RecordBatch.from_arrays([pa.array([*held], pa.binary()), pa.array([*held.values()], pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch.column("text").to_pylist():
                held.update(tokens(text))
            if len(held) > 500_000:
                yield pack()
                held.clear()
        yield pack()

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Coder:
    """Turns words into places in the order of frequency and into classes."""

    def __init__(self, common: Iterable[bytes]):
        common = [*common]
        self.classes = Classes(common[:OWN_CLASS])
        self.places = {END: 0} | {w: i for i, w in enumerate(common, 1)}
        self.class_at = np.array([*map(self.classes.__getitem__, self.places), 0])

    def __call__(self, found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The place of each word, -1 for rarer ones, and its class."""
        at = np.fromiter(map(self.places.get, found, repeat(-1)), np.int64, len(found))
        c = self.class_at[at]
        others = np.flatnonzero(at < 0)
        c[others] = [self.classes[found[i]] for i in others]
        return at, c


def after_start(values: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """The value two places and one place before each; a text begins after two ends."""
    before = np.concatenate([[start, start], values])
    return before[:-2], before[1:-1]


def runs(texts: DataFrame, common: Broadcast, own: int) -> DataFrame:
    """``run, n``: how often each run of three classes occurs, and each class after one of the ``own`` most frequent words.

    The latter have numbers from ``CLASSES**3`` on.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, total, held, n_held = Coder(common.value), np.zeros(CLASSES**3, np.int32), [], 0

        def packed(run: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
            for i in range(0, len(run), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(run[i : i + 100_000], pa.int64()), pa.array(n[i : i + 100_000], pa.int64())], ["run", "n"])

        for batch in batches:
            for text in batch.column("text").to_pylist():
                at, c = code(tokens(text))
                earlier, last = after_start(c, 0)
                np.add.at(total, (earlier * CLASSES + last) * CLASSES + c, 1)
                with_vector = np.flatnonzero((at[:-1] > 0) & (at[:-1] <= own))
                held.append(CLASSES**3 + (at[with_vector] - 1) * CLASSES + c[with_vector + 1])
                n_held += len(with_vector)
                if n_held > 10 * SLICE:
                    yield from packed(*np.unique(np.concatenate(held), return_counts=True))
                    held, n_held = [], 0
        if held:
            yield from packed(*np.unique(np.concatenate(held), return_counts=True))
        seen = np.flatnonzero(total)
        yield from packed(seen, total[seen])

    return texts.select("text").mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))


def trained(texts: DataFrame, common: Broadcast, own: int) -> Model:
    """The model for these texts, with a vector for each of the ``own`` most frequent words."""
    counted = saved(runs(texts, common, own), "class-runs")
    found = counted.where(F.col("run") < CLASSES**3).orderBy("run").toArrow()
    run, n = found["run"].to_numpy(), found["n"].to_numpy()
    model = train(np.column_stack([run // CLASSES**2, run // CLASSES % CLASSES, run % CLASSES, n]))

    def fit(block: pa.Table) -> pa.Table:
        pair, n = block["run"].to_numpy() - CLASSES**3, block["n"].to_numpy()
        word, row = np.unique(pair // CLASSES, return_inverse=True)
        follows = np.zeros((len(word), CLASSES), np.float32)
        follows[row, pair % CLASSES] = n
        classes = np.array([i + 1 if i < OWN_CLASS else ending_class(common.value[i]) for i in word.tolist()])
        return pa.table({"word": word, "vector": pa.array([*model.word_vectors(follows, classes)], pa.list_(pa.float32()))})

    block = F.floor((F.col("run") - CLASSES**3) / (CLASSES * BLOCK))
    words = counted.where(F.col("run") >= CLASSES**3).groupBy(block.alias("block")).applyInArrow(fit, "word long, vector array<float>").toArrow()
    # Every one of these words is followed by something, if only by the end.
    model.words = np.empty((own, SIZE), np.float32)
    model.words[words["word"].to_numpy()] = words["vector"].combine_chunks().flatten().to_numpy().reshape(-1, SIZE)
    return model


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for each row of ``doc_id, text``.

    The model learns from the rows for which ``held_out`` isn't true, and scores
    all.  Scores are log10 probabilities of whole texts, with the end as a token; a null
    text counts as empty.  ``base_score`` is that of single words with one added
    to each count; ``n_known`` counts the tokens that occur in training texts.  Repeated rows are scored
    each on its own.
    """
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    texts = docs.where(~F.col("held_out"))
    counts = saved(word_counts(texts), "word-counts")
    n_all, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    top = counts.where(F.col("word") != F.lit(END)).orderBy(F.desc("n"), "word").limit(COMMON).toArrow()
    common = dict(zip(top["word"].to_pylist(), top["n"].to_pylist()))
    frequent = [*common][:OWN_CLASS]

    @F.arrow_udf("int")
    def class_of(word: pa.Array) -> pa.Array:
        classes = Classes(frequent)
        return pa.array([classes[w] for w in word.to_pylist()], pa.int32())

    sizes = np.ones(CLASSES)  # each class keeps one part for words never seen
    for c, size in counts.groupBy(class_of("word").alias("class")).agg(F.sum(F.col("n") + 1).alias("size")).collect():
        sizes[c] += size
    context = docs.sparkSession.sparkContext
    own = sum(n >= OWN_VECTOR for n in common.values())
    model = trained(texts, context.broadcast([*common]), own)
    # At most COMMON words and as many vectors of SIZE numbers.
    shared = context.broadcast((common, np.log10(sizes), model))
    n_end = counts.where(F.col("word") == F.lit(END)).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    def first_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All that doesn't need the counts of rarer words, and those words."""
        common, log_size, model = shared.value
        code = Coder(common)
        # Rarer words have place -1, the last entry, which adds nothing.
        seen = np.append(np.log10(np.array([n_end, *common.values()]) + 1.0), 0.0)

        def class_scores(texts: list[tuple[np.ndarray, np.ndarray]]) -> list[float]:
            """Log10 probability of the classes of each text."""
            earlier, last = (np.concatenate(x) for x in zip(*(after_start(c, 0) for _, c in texts)))
            word = np.concatenate([after_start(at, 0)[1] for at, _ in texts]) - 1
            target = np.concatenate([c for _, c in texts])
            found = model.log_probability(earlier, last, np.where(word < own, word.clip(-1), -1), target) / np.log(10) - log_size[target]
            return np.add.reduceat(found, [0, *accumulate(len(c) for _, c in texts[:-1])], dtype=np.float64).tolist()

        for batch in batches:
            known, within, between, n_tokens, rare, held, n_held = [], [], [], [], [], [], 0
            for text in batch.column("text").to_pylist():
                found = tokens(text)
                at, c = code(found)
                rest = [found[i] for i in np.flatnonzero(at < 0)]
                n_tokens.append(len(found))
                known.append(len(found) - len(rest) - (n_end == 0))
                within.append(float(seen[at].sum()))
                rare.append([*Counter(rest).items()])
                held.append((at, c))
                n_held += len(found)
                if n_held > SLICE:
                    between += class_scores(held)
                    held, n_held = [], 0
            between += class_scores(held) if held else []
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("held_out"), pa.array(n_tokens, pa.int64()), pa.array(known, pa.int64()),
                pa.array(within, pa.float64()), pa.array(between, pa.float64()), pa.array(rare, pa.map_(pa.binary(), pa.int64())),
            ], ["doc_id", "held_out", "n_tokens", "known", "within", "between", "rare"])

    begun = saved(docs.mapInArrow(
        first_part, "doc_id long, held_out boolean, n_tokens long, known long, within double, between double, rare map<binary,long>",
    ).withColumn("row", F.monotonically_increasing_id()), "scores-begun")
    rare = begun.select("row", F.explode("rare").alias("word", "times")).join(counts, "word").groupBy("row").agg(
        F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("logs"))
    done = begun.drop("rare").join(rare, "row", "left").withColumn("logs", F.col("within") + F.coalesce("logs", F.lit(0.0)))
    return done.select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(n_all).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * F.lit(float(np.log10(n_all + n_distinct + 1)))).alias("base_score"),
        (F.col("logs") + F.col("between")).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model that has not seen about a seventh of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
