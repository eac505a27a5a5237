"""Exact copies, filter interactions and whitening against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import permutations

import numpy as np
import pytest

from tidemark.llm import exact_copies, filter_audit, whitening

SPACE = re.compile("[\x20\x09-\x0D]+")


def made_up_rows() -> list[tuple]:
    """Rows (doc_id, text, lang) with nulls, copies that differ in white space, shared ids, repeats and a very long text."""
    rng = random.Random(8)
    base = [" ".join(rng.choice("ABcdefghij") * rng.randrange(1, 4) for _ in range(n)) for n in (1, 3, 30, 250, 400)] + ["same start " * 20 + end for end in "xyz"]
    base += ["w " * 100_000, "w  " * 100_000, "é\xa0ü", "é ü", "$ & more"]
    rows = [(i, rng.choice((t, t.replace(" ", "\n"), f" {t}\t", t)), rng.choice(("en", "de", None, ""))) for i, t in enumerate(base * 4)]
    return rows + [(900, None, "en"), (901, "", "en"), (902, " \n", None), (None, base[2], "de"), (None, "only here", "de"), (3, base[3], "de"), (5, "other text of an id in use", "en")] + rows[:6]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), "doc_id long, text string, lang string").repartition(3)


@pytest.mark.parametrize("held", [200_000, 1])
def test_copies_are_those_equal_without_white_space(spark, docs, monkeypatch, held):
    monkeypatch.setattr(exact_copies, "BROADCAST_ROWS", held)
    groups: dict[str, list] = {}
    for i, t, _ in made_up_rows():
        groups.setdefault(SPACE.sub("", t or ""), []).append((-len(t or ""), i is None, i or 0, t or ""))
    kept = [min(g) for g in groups.values()]
    got = exact_copies.copy_groups(docs).collect()
    assert sorted((r["doc_id"] or 0, r["keep_id"] or 0, r["group_size"]) for r in got) == sorted((row[2], min(g)[2], len(g)) for g in groups.values() for row in g)
    assert sorted(r["doc_id"] or 0 for r in got if r["kept"]) == sorted(row[2] for row in kept)
    left = exact_copies.without_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in left.collect()) == sorted((row[2], row[3]) for row in kept)


def test_copies_keep_other_columns(spark):
    frame = spark.createDataFrame([(1, "a b", "x", 5, 7), (2, "ab", "y", 6, 8)], "doc_id long, text string, length string, kept int, digest int")
    assert {tuple(r) for r in exact_copies.copy_groups(frame).collect()} == {(1, "x", 7, 1, 2, True), (2, "y", 8, 1, 2, False)}
    assert [tuple(r) for r in exact_copies.without_copies(frame).collect()] == [(1, "a b", "x", 5, 7)]
    assert exact_copies.without_space("text") is not None and exact_copies.copy_groups(frame.limit(0)).count() == exact_copies.without_copies(frame.limit(0)).count() == 0


def test_full_hash_is_that_of_the_text_without_white_space(spark, tmp_path):
    spark.createDataFrame([(1, " é\t\x0bb\n"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r["text_sha256"] for r in exact_copies.exact_copies(spark, str(tmp_path)).collect()}
    assert got == {1: hashlib.sha256("éb".encode()).hexdigest(), 2: hashlib.sha256(b"").hexdigest()}


def fails(rows: list[tuple], i: int | None, text: str) -> dict[str, bool]:
    words = [w for w in SPACE.split(text) if w]
    others = [j for j, t, _ in rows if (t or "") == text and j is not None]
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": any(i is None or j < i for j in others)}


def test_filter_interactions_equal_filters_applied_in_turn(spark, docs):
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 40)] + [(2, None, 1), (41, None, None), (999, 1, 1)]
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    rows = made_up_rows()
    marked = [(lang or "", i, fails(rows, i, t or "")) for i, t, lang in rows]
    got = {(r["part"], r["filter_order"], r["step"]): r for r in filter_audit.interactions(filter_audit.failed_filters(
        docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))).collect()}
    assert len(got) == 3 * 600
    for part in ("", "en", "de"):
        here, shapley = [m for m in marked if m[0] == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = here
            for step, f in enumerate(order, 1):
                gone, r = [m for m in left if m[2][f]], got[part, "".join(order), step]
                left = [m for m in left if not m[2][f]]
                shapley[f] += len(gone)
                assert (r["kept"], r["removed"], r["good_lost"], r["toxic_lost"]) == (len(left), len(gone), sum(m[1] in good for m in gone), sum(m[1] in toxic for m in gone))
                assert r["redundant"] == sum(m[2][f] for m in here) - len(gone)
                assert r["unique_fails"] == sum(m[2][f] and sum(m[2].values()) == 1 for m in here)
        assert all(r["shapley"] == shapley[o[s - 1]] for (p, o, s), r in got.items() if p == part)


def test_filter_interactions_of_an_empty_table(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.interactions(filter_audit.failed_filters(docs.limit(0), labels)).count() == 0


def vectors(kind: str) -> np.ndarray:
    rng = np.random.default_rng(5)
    flat = rng.standard_normal((300, 24))
    return {"flat": flat, "steep": flat * 2.0 ** -np.arange(24) * 40, "few directions": rng.standard_normal((300, 5)) @ rng.standard_normal((5, 24)).round(),
            "equal variances": np.r_[np.eye(24), -np.eye(24)], "one constant": np.c_[flat[:, :23], np.ones(300)]}[kind]


@pytest.mark.parametrize("kind", ["flat", "steep", "few directions", "equal variances", "one constant"])
def test_whitening_equals_the_eigenvectors_of_the_covariance(spark, kind):
    table = vectors(kind)
    rows = [(i, v.tolist(), "own") for i, v in enumerate(np.r_[table, table[:50]])]  # repeated vectors count once in the fit
    rows += [(1000, None, ""), (1001, [1.0] * 23 + [None], ""), (1002, [1.0] * 23 + [float("nan")], ""), (1003, [float("inf")] * 24, ""), (1004, [1.0], ""), (1005, [], "")]
    out = whitening.whitened(spark.createDataFrame(rows, "vec_id long, vector array<double>, component string").repartition(3)).toPandas()
    x = np.floor(64 * np.r_[table, table[:50]]).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    covariance = np.cov((n * fit - sums).T / n, bias=True)
    values = np.linalg.eigvalsh(covariance)[::-1][:16]
    values = values[values > 1e-9 * values[0]]
    wide = out.pivot(index="vec_id", columns="component", values="whitened")
    assert wide.index.tolist() == list(range(len(x))) and wide.columns.tolist() == list(range(1, len(values) + 1))
    assert np.allclose(out.drop_duplicates("component").sort_values("component")["explained"], values / np.trace(covariance), rtol=1e-9)
    assert out["identity_error"].nunique() == 1 and out["identity_error"].iat[0] < 1e-8 and (out["n"] == n).all()
    assert out.drop_duplicates("vec_id").sort_values("vec_id")["deviation"].tolist() == ((n * x - sums)**2).sum(axis=1).tolist()
    # Each component is an eigenvector: centred rows regain it from the coordinates.
    found = np.linalg.lstsq((n * x - sums) / n, wide.to_numpy() * np.sqrt(values), rcond=None)[0]
    assert np.abs(covariance @ found - found * values).max() < 1e-8 * values[0]


def test_whitening_of_tables_without_deviation(spark):
    frame = lambda rows: spark.createDataFrame(rows, "vec_id long, vector array<float>")
    assert [whitening.whitened(frame(rows)).count() for rows in ([], [(1, None)], [(1, [1.0, 2.0])] * 3, [(1, [float("nan")])])] == [0] * 4
    assert whitening.deviations(np.array([[2**40, 0]]), 2**30, np.array([0, 0])) == [None] and whitening.deviations(np.array([[5, 1]]), 3, np.array([12, 3])) == [9]
