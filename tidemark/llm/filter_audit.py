"""How document filters overlap: what each one removes, wherever it stands in their order.

Spark counts, for each part of the corpus, the documents of every combination
of passed and failed filters.  These counts are a tensor with one axis of two
for each filter; every figure of every order is one contraction of it, in
which each axis takes the passing, the failing or all documents.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read, settled

PASS, FAIL, ALL = np.array([1, 0]), np.array([0, 1]), np.array([1, 1])
MEASURES = ["n", "good", "toxic"]


def failures() -> dict[str, Column]:
    """The filters that look at one text alone, by letter, as the condition of failing."""
    words = F.filter(F.split("text", "[ \\t-\\r]+"), lambda w: w != "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count("text", F.lit("[A-Z]")) > 3 * F.length("text"),
        "D": F.col("text").rlike("[#$%&*|]"),
    }


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, a boolean ``A`` to ``E`` for each failed filter, ``good`` and ``toxic``: one row per row of ``docs``.

    ``docs`` has ``doc_id, text, lang``, ``labels`` has ``doc_id, quality, toxic``.
    Null texts and langs are empty ones.  Filter E fails a text that a smaller
    doc_id has as well; a row without a doc_id comes after all that have one.
    Rows that repeat with their doc_id both pass E.  A doc_id with several
    labels counts as good or toxic if one of them says so.
    """
    whole = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    marks = settled(whole.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), *[c.alias(k) for k, c in failures().items()]))
    first = (marks.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1 and first is not null")
             .select("digest", "first"))
    known = labels.groupBy("doc_id").agg(*[F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0)).alias(name)
                                           for c, name in (("quality", "good"), ("toxic", "toxic"))])
    later = F.col("first").isNotNull() & F.coalesce(F.col("doc_id") > F.col("first"), F.lit(True))
    return (marks.join(first, "digest", "left").join(known, "doc_id", "left")
            .select("part", *failures(), later.alias("E"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic")]))


def contractions(cells: np.ndarray, names: str) -> pd.DataFrame:
    """All orders and steps of the filters ``names`` over ``cells``: one axis of (passed, failed) each, and one of measures."""
    k = len(names)

    def take(**chosen: np.ndarray) -> np.ndarray:
        return np.einsum(cells, range(k + 1), *[x for i, f in enumerate(names) for x in (chosen.get(f, ALL), [i])], [k])

    fails = {f: take(**{f: FAIL})[0] for f in names}
    only = {f: take(**{g: FAIL if g == f else PASS for g in names})[0] for f in names}
    rows = []
    for order in permutations(names):
        for step, f in enumerate(order):
            before = dict.fromkeys(order[:step], PASS)
            removed, good, toxic = take(**before, **{f: FAIL})
            rows.append(("".join(order), step + 1, f, take(**before, **{f: PASS})[0], removed, fails[f] - removed, only[f], good, toxic))
    out = pd.DataFrame(rows, columns=["filter_order", "step", "filter", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"])
    return out.assign(shapley=out.groupby("filter")["removed"].transform("sum")).drop(columns="filter")


def interactions(failed: DataFrame, names: str = "ABCDE") -> DataFrame:
    """What each filter removes at each step of each order, for every ``part``; see ``failed_filters`` for the input.

    ``kept`` is left after the step, ``removed`` goes at it, ``redundant``
    fails the filter but went earlier, ``unique_fails`` fails no other;
    ``good_lost`` and ``toxic_lost`` are those of the removed that are
    labelled so, and ``shapley`` sums what the filter removes over all orders.
    """
    counts = failed.groupBy("part", *names).agg(F.count(F.lit(1)).alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))

    def contract(rows: pd.DataFrame) -> pd.DataFrame:
        cells = np.zeros((2,) * len(names) + (len(MEASURES),), np.int64)
        np.add.at(cells, tuple(rows[f].astype(int).to_numpy() for f in names), rows[MEASURES].to_numpy(np.int64))
        return contractions(cells, names).assign(part=rows["part"].iat[0])

    return counts.groupBy("part").applyInPandas(
        contract, "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
                  "good_lost long, toxic_lost long, shapley long")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of five filters over the whole ``documents`` table, by language."""
    return interactions(failed_filters(read(spark, data_dir, "documents"), read(spark, data_dir, "labels")))
