"""The language model against direct sums and plain counts, on texts made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from labcube.llm import language_model as lm


@pytest.fixture(scope="module")
def model():
    """A model of three classes that follow each other in a ring, and two words that break the rule."""
    ring = np.array([(i, (i + 1) % 3, (i + 2) % 3, 500) for i in range(3)])
    model = lm.train(ring)
    follows = np.zeros((3, lm.CLASSES), np.float32)
    follows[0, 1], follows[1, 2], follows[2, 2] = 5000, 5000, 1
    model.words = model.word_vectors(follows, np.array([1, 1, 1]))
    return model


def test_probabilities_equal_a_direct_sum_over_all_classes(model):
    for earlier, last, word in ((0, 1, -1), (2, 0, -1), (0, 1, 0), (5, 9, 1)):
        state = model.first[earlier] + (model.second[last] if word < 0 else model.words[word])
        scores = (state @ model.output.T + model.bias).astype(float)
        want = scores - np.log(np.exp(scores).sum())
        repeated = lambda x: np.full(lm.CLASSES, x)
        found = model.log_probability(repeated(earlier), repeated(last), repeated(word), np.arange(lm.CLASSES))
        assert found == pytest.approx(want, abs=1e-3) and np.exp(found).sum() == pytest.approx(1, abs=1e-3)


def test_frequent_words_learn_what_follows_them(model):
    after = lambda word, target: model.log_probability(*(np.array([x]) for x in (0, 1, word, target)))[0]
    assert after(-1, 2) > after(-1, 1)
    assert after(0, 1) > after(0, 2) and after(1, 2) > after(1, 1)
    # One occurrence hardly moves a word away from its class.
    assert after(2, 2) == pytest.approx(after(-1, 2), abs=0.2)


def test_base_scores_equal_plain_counts(spark):
    texts = [None, "", "A b\x0bB  é", "É é a", *(f"common word{i % 9} rare{i}" for i in range(200)), "new words a"]
    docs = spark.createDataFrame([*enumerate(texts), (3, texts[3])], "doc_id long, text string").repartition(3)
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    cut = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", lower(t)), None]
    counts = Counter(w for i, t in [*enumerate(texts), (3, texts[3])] if i < 150 for w in cut(t))
    total, distinct = sum(counts.values()), len(counts)
    found = lm.score(docs, F.col("doc_id") >= 150).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        words = cut(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words), rel=1e-9)
