"""Toxicity scores by weak supervision.

Voters are patterns: a lexicon of insults and word beginnings that labelled
rows show to go with toxic texts.  A generative label model estimates how
often each voter fires on toxic and on other texts and how far voters repeat
each other; a linear classifier is trained on its posterior labels and scores
every whole text of the corpus.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read, settled

#: Insults that need no labels to be suspected.
LEXICON = ("asshole", "bastard", "clown", "creep", "disgusting", "dumb", "fool", "garbage", "idiot", "imbecile", "jerk",
           "loser", "moron", "pathetic", "scum", "stupid", "trash", "ugly", "vermin", "worthless")
#: Lengths of word beginnings that can become voters.
PATTERN_LETTERS = range(4, 8)
#: One word in so many with the same beginning makes a voter of its own.
ONE_WORD_IN = (64, 128)
#: The model is fitted on at most so many labelled rows, drawn by a hash of their id.
MAX_LABELLED = 20_000
#: A voter has to be worth so many toxic rows that no other voter covers.
LEAST_GAIN = 2.0
REJECTED_FROM = 0.7


class Model(NamedTuple):
    weights: dict[str, float]
    bias: float


def patterns_of(text: str | None, heads: frozenset[str] | None = None) -> set[str]:
    """The beginnings of the text's distinct words, in lower case and without punctuation.

    ``trea`` stands for a word that begins so, ``trea*2`` and ``trea*3`` for
    two and three different ones, ``trea/64`` for one in 64 or more of all.
    ``heads`` limits the work to words with one of these first letters.
    """
    words = set(re.findall(r"\w+", " ".join(set((text or "").lower().split()))))
    n_words = len(words)
    if heads is not None:
        words = {w for w in words if w[:PATTERN_LETTERS[0]] in heads}
    begin = Counter(w[:n] for w in words for n in PATTERN_LETTERS if len(w) >= n)
    return {*begin, *words.intersection(LEXICON), *(f"{p}*{k}" for p, n in begin.items() if n > 1 for k in (2, 3) if n >= k),
            *(f"{p}/{k}" for p, n in begin.items() for k in ONE_WORD_IN if n * k >= n_words)}


def _pattern_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter(), Counter()

    def summed() -> pa.RecordBatch:
        shown = list({*counts[0], *counts[1]})
        out = pa.record_batch({"pattern": pa.array(shown, pa.string()), "clean": pa.array([counts[0][p] for p in shown], pa.int64()),
                               "toxic": pa.array([counts[1][p] for p in shown], pa.int64())})
        for c in counts:
            c.clear()
        return out

    for batch in batches:
        for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            counts[label == 1].update(patterns_of(text))
            if len(counts[0]) + len(counts[1]) > 500_000:
                yield summed()
    yield summed()


def _found(rows: DataFrame, patterns: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which of the patterns each row has, as pairs of row and pattern numbers, and whether each row is toxic."""
    at = {p: i for i, p in enumerate(patterns)}

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"found": pa.array([sorted(at[p] for p in patterns_of(x) & at.keys()) for x in batch["text"].to_pylist()], pa.list_(pa.int32())),
                                   "toxic": batch["toxic"]})

    table = rows.mapInArrow(matches, "found array<int>, toxic int").toArrow()
    found = table["found"].combine_chunks()
    lengths = np.diff(found.offsets.to_numpy()) if len(found) else np.zeros(0, np.int64)
    return np.repeat(np.arange(len(lengths)), lengths), found.flatten().to_numpy(zero_copy_only=False).astype(np.int64), table["toxic"].to_numpy() == 1


def chosen_voters(row: np.ndarray, pattern: np.ndarray, against: np.ndarray) -> list[int]:
    """Patterns picked one by one for toxic rows that few earlier picks cover, less what speaks ``against`` each.

    ``row`` and ``pattern`` say which toxic row has which pattern.  Patterns
    that only come with copies of one toxic text add little to the voters
    before them and stay out.
    """
    picked, weight = [], np.ones(row.max(initial=-1) + 1)
    free = np.ones(len(against), bool)
    while free.any():
        gain = np.where(free, np.bincount(pattern, weight[row], len(against)) - against, -np.inf)
        best = int(gain.argmax())
        if gain[best] < LEAST_GAIN:
            break
        picked.append(best)
        free[best] = False
        weight[row[pattern == best]] *= 0.5
    return picked


def label_model(votes: np.ndarray, given: np.ndarray, rounds: int = 20, trust: float = 4.0) -> np.ndarray:
    """Posterior probability of the true label of each row, by expectation maximisation from the ``given`` labels.

    The given label is one more voter, with log-odds of ``trust`` either way.
    A voter fires with one rate on toxic and another on other rows, and tells
    nothing when silent; that all are silent is a vote of its own.  A voter's
    log-odds are divided by how many voters repeat it, given the label.
    """
    v, posterior = np.c_[votes, ~votes.any(axis=1)].astype(np.float64), given.astype(np.float64)
    for _ in range(rounds):
        rates = [(w @ v + 0.1) / (w.sum() + 1) for w in (posterior, 1 - posterior)]
        share = np.clip(posterior.mean(), 1e-3, 1 - 1e-3)
        rest = v - np.outer(posterior, rates[0]) - np.outer(1 - posterior, rates[1])
        spread = np.sqrt((rest**2).sum(axis=0)) + 1e-9
        repeats = (rest.T @ rest / np.outer(spread, spread) > 0.5).sum(axis=0)
        total = trust * (2.0 * given - 1) + math.log(share / (1 - share)) + v @ (np.log(rates[0] / rates[1]) / np.maximum(1, repeats))
        posterior = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
    return posterior


def linear_classifier(votes: np.ndarray, target: np.ndarray, rounds: int = 50, penalty: float = 0.1) -> tuple[np.ndarray, float]:
    """Weights and bias of a ridge-penalised logistic regression on soft labels, by Newton steps."""
    x = np.c_[votes, np.ones(len(votes))].astype(np.float64)
    ridge = np.r_[np.full(votes.shape[1], penalty), 0.01]
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + np.diag(ridge), x.T @ (target - p) - ridge * w)
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-4:
            break
    return w[:-1], float(w[-1])


def fitted(docs: DataFrame, labels: DataFrame) -> Model:
    """A model learnt from the ``labels (doc_id, toxic)`` of ``docs (doc_id, text)``; other columns are not looked at.

    Rows without a label are left out.  Without any toxic row the model knows the lexicon only.
    """
    drawn = (labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED))
    rows = settled(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic")))
    n_toxic, n_clean = rows.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum(1 - F.col("toxic")), F.lit(0))).first()
    against = 2 * F.col("clean") * max(1, n_toxic) / max(1, n_clean)
    worth = (rows.mapInArrow(_pattern_counts, "pattern string, clean long, toxic long").groupBy("pattern")
             .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).select("pattern", "toxic", against.alias("against"))
             .where(F.col("toxic") - F.col("against") >= LEAST_GAIN).orderBy("pattern").toPandas())
    patterns = worth["pattern"].tolist()
    row, pattern, _ = _found(rows.where("toxic = 1"), patterns)
    voters = [patterns[i] for i in chosen_voters(row, pattern, worth["against"].to_numpy(float))]
    voters += [p for p in LEXICON if p not in voters]
    row, pattern, is_toxic = _found(rows, voters)
    votes = np.zeros((len(is_toxic), len(voters)), bool)
    votes[row, pattern] = True
    seen = votes.any(axis=0)
    weights = {p: 4.0 for p, known in zip(voters, seen) if not known}
    if not (is_toxic.any() and seen.any()):
        return Model(dict.fromkeys(LEXICON, 4.0), -3.0)
    votes, voters = votes[:, seen], [p for p, known in zip(voters, seen) if known]
    learnt, bias = linear_classifier(votes, label_model(votes, is_toxic))
    return Model(weights | dict(zip(voters, map(float, learnt))), bias)


def scored(docs: DataFrame, model: Model, name: str = "score") -> DataFrame:
    """``docs`` with the column ``name``: a score from 0 to 1 of each whole ``text``.

    Null and blank texts get the score of a text without patterns.  A column
    of that name is replaced.
    """
    heads = frozenset(p[:PATTERN_LETTERS[0]] for p in model.weights)

    @F.pandas_udf("double")
    def score(texts):
        out = []
        for text in texts:
            hit = patterns_of(text, heads) & model.weights.keys()
            out.append(model.bias + sum(map(model.weights.get, hit)))
        return type(texts)(1 / (1 + np.exp(-np.clip(out, -30, 30))), dtype="float64")

    return docs.withColumn(name, score("text"))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Rows kept from training, to measure accuracy on: a third of all, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table, learnt from the rows of ``labels`` that are not held out."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = fitted(docs, read(spark, data_dir, "labels").where(~held_out()))
    return scored(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                      (F.col("score") >= REJECTED_FROM).cast("int").alias("predicted"))
