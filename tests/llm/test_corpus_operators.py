"""Corpus operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import textwrap
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import decontamination, fingerprints, license_notices, packing, page_text, repeated_passages, sharding, similarity_join, tables, toxicity
from tidemark.llm.token_counts import TokenTree
from tidemark.llm.tokens import default_vocabulary, encoder

SCHEMA = "doc_id long, text string, n_chars long, node string, key string, part int"


def made_up_texts() -> list[str | None]:
    """Random word sequences with copies, near copies, shared passages, nulls, blanks and a long text."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(3000)]
    some = lambda n: [rng.choice(words) for _ in range(n)]
    shared = some(60)
    texts = [some(rng.choice((1, 3, 5, 40, 200))) for _ in range(60)]
    texts += [[*some(30), *shared, *some(30)] for _ in range(5)] + [some(5000)]
    for base in (texts[5], texts[60], some(100)):
        for _ in range(6):
            copy = list(base)
            copy[rng.randrange(len(copy))] = "changed"
            texts.append(copy)
    return [" ".join(t) for t in texts] + [" ".join(texts[60]), None, "", " \n\t", "One two", "one TWO"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, len(t or ""), "a", "b", 1) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None) -> set:
    w = (text or "").lower().split()
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else ({tuple(w)} if w else set())


def smallest_reachable(sets: list[set]) -> list[int]:
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


@pytest.mark.parametrize("task_nodes", [2_000, 4])
def test_near_duplicates_equal_all_pairs(docs, monkeypatch, task_nodes):
    monkeypatch.setattr(similarity_join, "TASK_NODES", task_nodes)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similarity_join.near_duplicates(docs).collect()}
    sets = [shingles(t) for t in made_up_texts()]
    assert got == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, smallest_reachable(sets)))}


def test_template_pages_do_not_meet_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "TASK_NODES", 40)
    rng = random.Random(9)
    template = " ".join(f"menu{i}" for i in range(120))
    texts = [f"{template} " + " ".join(f"own{k}x{i}" for i in range(100)) for k in range(300)]
    texts += [t + " more words at the end" for t in texts[::10]]
    texts += [f"{template} " + " ".join(f"same{i}" if i != k else "other" for i in range(20)) + f" own{k}" for k in range(150)]
    rng.shuffle(texts)
    dealt, groups = similarity_join._links, []
    monkeypatch.setattr(similarity_join, "_links", lambda sets, key: groups.append(sets.groupBy(key).count().agg(F.max("count")).first()[0]) or dealt(sets, key))
    got = {r["doc_id"]: r["component_id"] for r in similarity_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == dict(enumerate(smallest_reachable([shingles(t) for t in texts])))
    assert max(n or 0 for n in groups) <= 120  # a part and a block of 40 each, dealt at random


def test_one_document_of_each_group_stays(docs):
    kept = similarity_join.without_near_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(smallest_reachable([shingles(t) for t in made_up_texts()])))


def test_documents_without_an_own_id_stay(spark):
    text = lambda k: " ".join(f"w{k}x{i}" for i in range(60))
    rows = [(1, text(1)), (None, text(1)), (None, text(2)), (None, text(2)), (None, text(2) + " more"), (7, text(3)), (7, text(4)), (None, text(1) + " more"), (None, " "), (None, None), (8, "")]
    kept = similarity_join.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r["doc_id"], (r["text"] or "")[:3].strip()) for r in kept) == Counter([(1, "w1x"), (None, "w2x"), (7, "w3x"), (7, "w4x"), (None, ""), (None, ""), (8, "")])


def test_components_do_not_depend_on_how_links_are_split(spark, monkeypatch):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(200, 300), (300, 200)], "a long, b long").repartition(4)
    whole = set(tables.components(links).collect())
    monkeypatch.setattr(tables, "PART_LINKS", 20)
    assert set(tables.components(links).collect()) == whole and {r["root"] for r in whole} == {0, 200}


def test_repeated_passages_equal_a_count_of_all_windows(docs):
    words = [(t or "").split() for t in made_up_texts()]
    seen = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    got = {r["doc_id"]: r["text"] for r in repeated_passages.without_repeated_passages(docs).collect()}
    for i, (text, w) in enumerate(zip(made_up_texts(), words)):
        gone = {k for s in range(len(w) - 34) if seen[tuple(w[s:s + 35])] > 1 for k in range(s, s + 35)}
        assert got[i] == (" ".join(x for k, x in enumerate(w) if k not in gone) if gone else text)


def test_benchmark_items_are_found_by_containment(spark, docs):
    texts = made_up_texts()
    items = {1: " ".join(texts[65].split()[100:140]), 2: " ".join(texts[65].split()[300:320]) + " and five words of others", 3: "not in there at all, is it", 4: None, 5: "ONE two"}
    frame = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.contained_items(docs, frame).collect()}
    want = {(i, k) for i, t in enumerate(texts) for k, item in items.items()
            if shingles(item) and 100 * len(shingles(item) & shingles(t)) >= 75 * len(shingles(item))}
    assert got == want and got
    assert decontamination.without_benchmark_items(docs, frame).count() == len(texts) - len({i for i, _ in want})


def test_contaminated_texts_go_whatever_their_id(spark):
    item = " ".join(f"q{i}" for i in range(20))
    rows = [(1, f"see {item} there"), (1, "clean text of the same id"), (None, item), (None, "clean"), (2, None)]
    kept = decontamination.without_benchmark_items(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(5, item)], "item_id long, text string"))
    assert sorted(str(r["text"]) for r in kept.collect()) == ["None", "clean", "clean text of the same id"]


def test_many_copies_of_one_row_and_other_columns(spark):
    text = " ".join(f"w{i}" for i in range(200))
    rows = [(1, text, "a")] * 10_000 + [(2, "short one", "b")]
    cut = repeated_passages.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, kept_text string"))
    assert cut.columns == ["doc_id", "text", "kept_text"]
    assert Counter(map(tuple, cut.collect())) == {(1, "", "a"): 10_000, (2, "short one", "b"): 1}


def test_packing_is_whole_and_nearly_full(docs):
    rows = packing.packed_documents(docs).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    lengths = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for t in made_up_texts()]
    assert rows.groupby("doc_id")["length"].sum().tolist() == lengths
    ends = rows.sort_values(["sequence_id", "offset"]).assign(end=lambda r: r["offset"] + r["length"])
    assert (ends["offset"] == ends.groupby("sequence_id")["end"].shift(fill_value=0)).all() and ends["end"].max() <= 1024
    assert rows["sequence_id"].nunique() <= -(-sum(lengths) // 1024) + 1


def test_shards_are_even_and_keep_copies_together(docs):
    rows = sharding.sharded(docs.union(docs), 4).toPandas()
    assert rows.assign(text=rows["text"].fillna("")).groupby("text")["shard"].nunique().max() == 1
    assert all(sorted(s) == list(range(len(s))) for _, s in rows.groupby("shard")["slot"])
    assert set(sharding.contiguous_shards([5, 1, 1, 1, 5, 2], 3)) == {0, 1, 2}
    sizes, cut = [3, 9, 2, 7, 7, 1, 4], sharding.contiguous_shards([3, 9, 2, 7, 7, 1, 4], 3)
    assert max(sum(s for s, c in zip(sizes, cut) if c == k) for k in range(3)) == 12


def test_token_tree_equals_a_new_count_after_every_edit():
    encode, rng = encoder(default_vocabulary()), random.Random(2)
    tree = TokenTree("It's a text, with 12 numbers  and\n\nlines. " * 60, encode)
    for _ in range(150):
        tree.edit(rng.randrange(len(tree.text) + 5), rng.choice((0, 1, 7, 200)), rng.choice(("", " ", "x", "n't", " new words, ", "\n", "é", " ")))
        assert tree.count == len(encode.ids(tree.text)) // 4
    assert TokenTree("", encode).count == 0


def test_added_token_has_its_own_id():
    encode, rng = encoder(default_vocabulary()), random.Random(6)
    whole = Tokenizer.from_file(default_vocabulary().replace(".tiktoken", ".json"))
    ids = lambda text: np.frombuffer(encode.ids(text), "<u4").tolist()
    assert ids("one <|endoftext|> two") == [505, 220, 50256, 734]
    parts = ("<|endoftext|>", "<|endoftext|", "<", ">", "|", " ", "  ", "\n", "a", "It's", "12", "é", "中", "\xa0", "<b>")
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=8))
        assert ids(text) == whole.encode(text, add_special_tokens=False).ids, text
    tree = TokenTree("some <|endoftext|>words1<|endoftext|> " * 60, encode)
    for _ in range(600):
        tree.edit(rng.randrange(len(tree.text) + 5), rng.choice((0, 1, 13)), rng.choice((*parts[:13], "")))
        assert tree.count == len(encode.ids(tree.text)) // 4


def test_fingerprints_tell_edits_from_other_texts():
    import pyarrow as pa
    rng = random.Random(1)
    texts = [" ".join(f"t{rng.randrange(900)}" for _ in range(150)) for _ in range(40)]
    edited = [t[:len(t) * 3 // 4] + o[-len(t) // 4:] for t, o in zip(texts, texts[1:] + texts[:1])]
    terms = np.unique(fingerprints._distinct_terms(pa.array(texts))[0])
    own, near, far = (fingerprints.subset_hashes(pa.array(x), terms) for x in (texts, edited, texts[1:] + texts[:1]))
    assert fingerprints.likeness(own, own).min() == 1
    assert fingerprints.likeness(own, near).mean() > 0.4 > 0.25 > fingerprints.likeness(own, far).mean()


def test_toxic_patterns_are_learnt_from_labels(spark):
    rng = random.Random(3)
    rows = [(i, " ".join([*(f"word{rng.randrange(500)}" for _ in range(30)), *(("zorkly", "zorkish") if i % 5 == 0 else ())]), i % 5 == 0) for i in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(t)) for i, _, t in rows if i < 250], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.scored(docs, toxicity.fitted(docs, labels)).collect()}
    assert all((scores[i] >= toxicity.REJECTED_FROM) == t for i, _, t in rows) and scores[900] == scores[901] < 0.5


def test_patterns_ignore_punctuation_and_know_how_dense_a_beginning_is():
    assert {"idiot", "worthless"} <= toxicity.patterns_of('"Idiot", they said: worthless!')
    marked = lambda others: toxicity.patterns_of("zorkly " + " ".join(f"w{i}" for i in range(others)))
    assert {"zork/64", "zork/128"} <= marked(63) and "zork/64" not in marked(64) >= {"zork", "zork/128"} and "zork/128" not in marked(128)
    assert toxicity.patterns_of(None) == toxicity.patterns_of(" ?! ") == set()


def test_page_text_leaves_out_what_is_not_the_article():
    page = ('<html><head><title>T</title><script>if (a<b) "</p>"</script></head><body><nav><a href="/">Home</a></nav><article><h1>Caf&eacute; &amp; bar</h1>'
            '<p>First <b>bold</b>\n text.<p>Second one here.</p><div class="ad">Buy now</div><section id="comments"><p>Me too</p></section></article><footer>Us</footer></body></html>')
    weights = {"nav": -3.0, "article": 3.0, "/article": 1.0, "in nav": -3.0, "in footer": -3.0, "p": 0.5, "/p": 0.5, "h1": 0.5, "/h1": 0.5}
    assert page_text.main_text(page, weights) == "Café & bar First bold text. Second one here."
    assert page_text.main_text(None, weights) == page_text.main_text("<p", {}).strip("<p") == ""


@pytest.mark.parametrize("opening", ['<body class="no-sidebar"><article class="post category-social">', '<body id="header"><article class="comments">',
                                     '<body><div class="layout has-sidebar"><article>'])
def test_page_text_does_not_depend_on_theme_classes(opening):
    page = f'<html class="navigation">{opening}<p>All of the text.</p><div class="cookie-notice">We use cookies</div></article></body></html>'
    assert page_text.main_text(page, {"p": 1.0}) == "All of the text."


@pytest.mark.parametrize("body", [
    '<form id="aspnetForm"><div><h1>Title</h1><p>All of the text.</p></div></form>',
    '<form><nav><a>Home</a></nav><article><h1>Title</h1><p>All of the text.</p></article></form>',
    '<nav><a>Home</a><article><h1>Title</h1><p>All of the text.</p></article>',
    '<article><header><h1>Title</h1><span>by Someone</span></header><p>All of the text.</p></article>',
    '<article><h1>Title</h1><p>All of the text.</p><form><p>Join us</p><input></form></article>',
    '<article><h1>Title</h1><svg/><p title="a > b">All of the text.</p><div class="ad"><p>Buy</div></article>'])
def test_page_text_survives_wrappers_and_missing_end_tags(body):
    assert page_text.main_text(f"<html><body>{body}</body></html>", {"in nav": -3.0, "article": 2.0, "h1": 0.5, "/h1": 0.5, "p": 0.5}) == "Title All of the text."


@pytest.mark.parametrize("markup", ["<div>", '<p title="', "<a '", "<nav class=x ", "<!", "</", "<svg><form><p>a"])
def test_page_text_takes_time_in_proportion_to_length(markup):
    seconds = []
    for size in (100_000, 1_000_000):
        start = time.process_time()
        page_text.main_text(markup * (size // len(markup)), {})
        seconds.append(time.process_time() - start)
    assert seconds[1] < 30 * seconds[0] + 1


def test_weights_are_learnt_from_pages_that_mark_their_article(spark):
    page = "<body><nav><a>Home page</a></nav><article><p>Some words here</p></article></body>"
    pages = spark.createDataFrame([(1, "u", page), (1, "u", page), (None, None, page), (2, "u", None), (3, "u", "<p>x")], "page_id long, url string, html string")
    weights = page_text.learnt_weights(pages)
    assert weights["in nav"] < 0 < weights["in p"]
    assert sorted(r["text"] for r in page_text.extracted(pages, weights).collect()) == ["", *["Some words here"] * 3, "x"]
    assert page_text.learnt_weights(pages.where("page_id > 1")) == {}


def test_license_notices_are_named_with_their_differences():
    assert license_notices.notice_in("Released under the MIT License.")[0] == "MIT"
    assert license_notices.notice_in("This work is licensed under the GNU General Public License, version 2.")[0] == "GPL-2.0"
    assert license_notices.notice_in("This work is licensed under the GNU General Public License, version 1.") is None
    assert license_notices.notice_in("This work is now licensed under the GNU General Public License, version 3.")[::3] == ("GPL-3.0", ["now"])
    assert license_notices.notice_in("He lost his driving licence on the way home.") is None


@pytest.mark.parametrize(("line", "name"), [
    ("// SPDX-License-Identifier: MIT", "MIT"), ("# SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"), ("SPDX-License-Identifier: BSD-2-Clause */", "BSD-2-Clause"),
    ("This is free and unencumbered software released into the public domain.", "Unlicense"), ("Licensed under the ISC License.", "ISC")])
def test_license_identifiers_are_found_among_code(line, name):
    code = "\n".join(f"x{i} = f(x{i - 1})" for i in range(50))
    assert [found[0] for _, found in license_notices.notices_of(f"{code}\n{line}\n{code}")] == [name]


def test_license_notices_are_found_in_long_lines():
    rng = random.Random(4)
    around = [" ".join(f"word{rng.randrange(3000)}" for _ in range(800)) for _ in range(2)]
    for name, texts in license_notices.TEMPLATES.items():
        for notice in texts:
            line = f"{around[0]} {notice} {around[1]}"
            assert [(at, found[0]) for at, found in license_notices.notices_of(line)] == [(len(around[0]) + 1, name)]


def test_license_headers_are_found_across_lines(spark):
    wrapped = {name: textwrap.fill(license_notices.TEMPLATES[name][-1], 60, initial_indent=" * ", subsequent_indent=" * ") for name in ("MIT", "BSD-3-Clause", "GPL-3.0")}
    header = "# Copyright (c) 2020, Some Authors. All rights reserved.\n#\n"  # made up for the test
    docs = [(1, wrapped["MIT"]), (2, header + wrapped["BSD-3-Clause"]), (3, "x\n\n" + wrapped["GPL-3.0"]), (4, header),
            (5, "Code: Released under the MIT License. Text: Licensed under CC BY 4.0.")]
    found = license_notices.license_notices(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["line"], r["license"]) for r in found) == [
        (1, 0, "MIT"), (2, 2, "BSD-3-Clause"), (3, 2, "GPL-3.0"), (4, 0, "proprietary"), (5, 0, "CC-BY-4.0"), (5, 0, "MIT")]


def test_empty_tables_give_empty_results(spark, empty):
    items = spark.createDataFrame([], "item_id long, text string")
    for out in (similarity_join.near_duplicates(empty), repeated_passages.without_repeated_passages(empty), packing.packed_documents(empty),
                sharding.sharded(empty), decontamination.contained_items(empty, items), license_notices.license_notices(empty),
                toxicity.scored(empty, toxicity.fitted(empty, spark.createDataFrame([], "doc_id long, toxic int")))):
        assert out.count() == 0
    assert len(fingerprints.lexicon(empty)) == 0


def test_kept_text_digest_is_that_of_the_kept_words(spark):
    out = repeated_passages.repeated_passages(spark.createDataFrame([(1, " a  b\n")], "doc_id long, text string")).first()
    assert out["kept_sha256"] == hashlib.sha256(b"a b").hexdigest() and out["n_removed"] == 0
