"""Quality filtering by weak supervision.

Rules look at a document and vote that it is good, vote that it is bad, or
abstain.  How far each rule can be trusted isn't set by hand: expectation
maximisation over the votes of the whole corpus estimates each rule's
accuracy from how it agrees with the others.  A document stays when the
posterior probability that it is good, given its votes, reaches
``KEEP_PROBABILITY``.  Only two hard limits (too short, mostly repeated) apply
beside it.

Everything runs as DataFrame expressions.  The corpus is summed up as the
number of documents per combination of votes, of which there are at most 3 to
the power of the number of rules, so the estimation itself is a few loops over
a small table whatever the size of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labcube.llm.common import fresh_name, let, read_table, saved, words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
KEEP_PROBABILITY = 0.5

BAD, ABSTAIN, GOOD = 0, 1, 2

# Starting values of the estimation, each worth PRIOR_VOTES documents, which keeps small corpora stable.
ACCURACY_START = 0.9
GOOD_SHARE_START = 0.8
PRIOR_VOTES = 20.0
# A rule is taken to be better than chance and never infallible.
ACCURACY_RANGE = (0.6, 0.999)
ROUNDS = 50

# The end of a word that prose has few of: a symbol, or more than one exclamation mark.
ODD_END = r"(?:[^A-Za-z0-9\u0080-\uFFFF.,;:!?)\"'\s]|!!)\s"


def _repeated_words(ws: Column) -> Column:
    """Number of words that lie in a 3-word window found twice or more among ``ws``."""
    n = F.size(ws)
    hashes = F.transform(
        F.slice(ws, F.lit(1), F.greatest(n - 2, F.lit(0))), lambda w, i: F.xxhash64(w, F.get(ws, i + 1), F.get(ws, i + 2)))

    def starts(sorted_windows: Column) -> Column:
        """Starts of the repeated windows: equal windows are neighbours once sorted."""
        flagged = F.transform(sorted_windows, lambda x, i: F.when(
            F.coalesce(x["h"] == F.get(sorted_windows, i - 1)["h"], F.lit(False))
            | F.coalesce(x["h"] == F.get(sorted_windows, i + 1)["h"], F.lit(False)), x["i"]))
        return F.sort_array(F.filter(flagged, lambda p: p.isNotNull()))

    def covered(hs: Column) -> Column:
        windows = F.transform(hs, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.aggregate(
            let(F.sort_array(windows), starts),
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda a, p: F.struct((a["n"] + p + 3 - F.greatest(p, a["end"])).alias("n"), (p + 3).alias("end")),
            lambda a: a["n"])

    return let(hashes, lambda hs: F.when(F.size(F.array_distinct(hs)) == F.size(hs), F.lit(0)).otherwise(covered(hs)))


def measures(text: Column) -> Column:
    """What the rules look at, as a struct of counts over the whole text (null counts as empty).

    Windows of words are compared by 64-bit hashes within one document.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(" \t\x0b\x0c\r")) != "")

    def counts(ws: Column) -> Column:
        return F.struct(
            F.size(ws).cast("long").alias("n_words"),
            F.length(F.array_join(ws, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
            let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
            let(lines, F.size).cast("long").alias("n_lines"),
            _repeated_words(ws).cast("long").alias("n_repeat_words"),
            F.regexp_count(text, F.lit(ODD_END)).cast("long").alias("n_odd_ends"),
        )

    return let(words(text), counts)


def base_failed(m: Column) -> Column:
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])


def votes(m: Column) -> list[Column]:
    """The vote of each rule on a document's measures."""
    def vote(bad: Column, good: Column = F.lit(False)) -> Column:
        return F.when(m["n_words"] == 0, ABSTAIN).when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)

    symbols, repeats, odd_ends, length = (
        m[k] / m["n_words"] for k in ("n_symbols", "n_repeat_words", "n_odd_ends", "word_chars"))
    return [
        vote(symbols > 0.25),
        vote(odd_ends > 0.3, odd_ends < 0.1),
        vote(repeats > 0.4),
        vote(2 * m["n_dup_lines"] > m["n_lines"]),
        vote((length > 25) | (length < 2)),
    ]


def estimate(patterns: dict[tuple[int, ...], int]) -> dict[tuple[int, ...], float]:
    """Posterior probability of "good" for each combination of votes, from the number of documents that have it."""
    total = sum(patterns.values())
    share, accuracy = GOOD_SHARE_START, [ACCURACY_START] * len(next(iter(patterns), ()))
    posterior: dict[tuple[int, ...], float] = {}
    for _ in range(ROUNDS):
        for ballot in patterns:
            odds = share / (1 - share)
            for vote, right in zip(ballot, accuracy):
                odds *= (right / (1 - right)) ** (vote - ABSTAIN)
            posterior[ballot] = odds / (1 + odds)
        share = (sum(n * posterior[b] for b, n in patterns.items()) + PRIOR_VOTES * GOOD_SHARE_START) / (total + PRIOR_VOTES)
        for j in range(len(accuracy)):
            cast = [(n, posterior[b] if b[j] == GOOD else 1 - posterior[b]) for b, n in patterns.items() if b[j] != ABSTAIN]
            right = sum(n * p for n, p in cast) + PRIOR_VOTES * ACCURACY_START
            accuracy[j] = min(max(right / (sum(n for n, _ in cast) + PRIOR_VOTES), ACCURACY_RANGE[0]), ACCURACY_RANGE[1])
    return posterior


def vote_code(m: Column) -> Column:
    """The votes on a document as one number in base 3."""
    return sum((v * 3**j for j, v in enumerate(votes(m))), F.lit(0))


def measure(docs: DataFrame, text: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with a struct column of measures added, and that column's name."""
    name = fresh_name(docs, "quality")
    return docs.withColumn(name, measures(F.col(f"`{text}`"))), name


def judge(measured: DataFrame, name: str) -> DataFrame:
    """Adds ``p_good``, ``base_failed`` and ``kept`` to the struct column of measures.

    Null and empty texts have zero counts, fail the length limit and go.
    Repeated rows are judged alike, each on its own.  Other columns, of any
    name, pass through.  An empty table gives an empty result.
    """
    seen = measured.groupBy(let(F.col(name), vote_code).alias("code")).agg(F.count(F.lit(1)).alias("n")).collect()
    n_rules = len(votes(F.struct(F.lit(0))))
    ballots = {r["code"]: tuple(r["code"] // 3**j % 3 for j in range(n_rules)) for r in seen}
    posterior = estimate({ballots[r["code"]]: r["n"] for r in seen})
    codes, chances = F.lit([*ballots] or [-1]), F.lit([posterior[b] for b in ballots.values()] or [0.0])

    def verdict(m: Column) -> Column:
        p_good = F.get(chances, F.array_position(codes, vote_code(m)).cast("int") - 1)
        failed = base_failed(m)
        return m.withField("p_good", p_good).withField("base_failed", failed).withField(
            "kept", ~failed & (p_good >= KEEP_PROBABILITY))

    return measured.withColumn(name, let(F.col(name), verdict))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    measured, name = measure(docs, text)
    return judge(measured, name).where(F.col(name)["kept"]).drop(name)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    measured, name = measure(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judge(saved(measured.drop("text"), "quality"), name).select("doc_id", *(f"{name}.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good")))
