"""N-gram Jaccard join: which documents share most of their word shingles, found by T-occurrence search.

Texts with equal shingle sets are one node.  MinHash bands put every pair of
nodes that can be alike into one family; inside a family an inverted index is
searched for nodes that occur in enough of a query's lists (DivideSkip: short
lists are merged, long ones probed by binary search), which decides each
link exactly.  Families of any size are dealt over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import components, read, settled
from tidemark.llm.words import U64, mixed, shingle_sets, slices, words_of

SHINGLE_WORDS = 5
PERCENT = 75
#: MinHash bands of four values each: a pair at 75 % likeness shares none of them with probability (1 - 0.75**4)**56 < 1e-9.
BANDS, BAND_VALUES = 56, 4
#: What one task searches at once.
TASK_NODES, TASK_SHINGLES = 2_000, 1 << 21

_MULTIPLIERS = np.random.Generator(np.random.PCG64(5)).integers(0, 2**31, BANDS * BAND_VALUES, dtype=np.uint32) * 2 + 1


def _nodes(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash for each set; equal sets have equal hashes."""
    sums = np.r_[U64(0), np.cumsum(mixed(sets ^ U64(0x5851F42D4C957F2D)), dtype=U64)]
    return mixed(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(U64)).view(np.int64)


def _bands(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row of band keys for each of the (non-empty) sets."""
    low = (sets >> U64(32)).astype(np.uint32)
    keys = np.zeros((BANDS, len(first) - 1), U64)
    for i, factor in enumerate(_MULTIPLIERS):
        least = np.minimum.reduceat(low * factor, first[:-1])
        keys[i // BAND_VALUES] = mixed(keys[i // BAND_VALUES] + least + U64(i))
    return keys.T.copy().view(np.int64)


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets, first = shingle_sets(words_of(batch["text"], lower=True), SHINGLE_WORDS)
        size = np.diff(first)
        some = size > 0
        keys = np.zeros((len(size), BANDS), np.int64)
        if some.any():
            keys[some] = _bands(sets, np.r_[first[:-1][some], first[-1]])
        yield pa.record_batch({
            "doc_id": batch["doc_id"], "row": batch["row"], "n_shingles": pa.array(size, pa.int64()),
            "node": pa.array(_nodes(sets, first), mask=~some),
            "bands": pa.ListArray.from_arrays(pa.array(np.arange(len(size) + 1) * BANDS, pa.int32()), pa.array(keys.ravel())),
        })


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingle sets of nodes, from the text of one document of each."""
    for batch in slices(batches):
        sets, first = shingle_sets(words_of(batch["text"], lower=True), SHINGLE_WORDS)
        same = _nodes(sets, first) == np.asarray(batch["node"])
        whole = pa.array([sets[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())
        yield pa.record_batch({"family": batch["family"], "node": batch["node"], "shingles": whole}).filter(pa.array(same))


def _unnamed_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Node and shingle set of each text."""
    for batch in slices(batches):
        sets, first = shingle_sets(words_of(batch["text"], lower=True), SHINGLE_WORDS)
        whole = pa.array([sets[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())
        yield pa.record_batch({"node": pa.array(_nodes(sets, first)), "shingles": whole}).filter(pa.array(np.diff(first) > 0))


def _probed(found: np.ndarray, shared: np.ndarray, needed: np.ndarray, lists: list[np.ndarray]) -> np.ndarray:
    """Those of ``found`` that reach their needed overlap once looked up in the (long) lists as well."""
    for i, members in enumerate(lists):
        if i % 8 == 0:
            able = shared + len(lists) - i >= needed
            found, shared, needed = found[able], shared[able], needed[able]
            if not len(found):
                break
        at = np.minimum(members.searchsorted(found), len(members) - 1)
        shared = shared + (members[at] == found)
    return found[shared >= needed]


def search(nodes: np.ndarray, labels: np.ndarray, sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that join all nodes whose sets are alike, leaving out those between nodes that are joined already.

    ``labels``: nodes with equal labels count as joined from the start.  Two
    sets are alike if ``100 * shared >= percent * all``, so a partner of a
    set of n occurs in at least ``percent * n / 100`` of its inverted lists.
    """
    size = np.array([len(s) for s in sets])
    tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), size)
    order = np.lexsort((owner, tokens))
    tokens, owner = tokens[order], owner[order]
    begin = np.flatnonzero(np.r_[True, tokens[1:] != tokens[:-1]])
    length = np.diff(np.r_[begin, len(tokens)])
    own: list[list[np.ndarray]] = [[] for _ in sets]
    for b, n in zip(begin[length > 1], length[length > 1]):
        members = owner[b:b + n]
        for i in members.tolist():
            own[i].append(members)

    joined = np.unique(labels, return_inverse=True)[1]
    links = []
    for q, mine in enumerate(own):
        least = int(-(-percent * size[q] // 100))
        if len(mine) < least:
            continue
        mine.sort(key=len)
        n_long = min(least - 1, int(least / (1 + 0.0085 * math.log2(len(mine[-1])))))
        short, long = mine[:len(mine) - n_long], mine[len(mine) - n_long:]
        merged = np.sort(np.concatenate([x[:x.searchsorted(q)] for x in short]), kind="stable")
        at = np.flatnonzero(np.r_[True, merged[1:] != merged[:-1]][:len(merged)])
        found, times = merged[at], np.diff(np.r_[at, len(merged)])
        needed = np.maximum(least, -(-percent * (size[q] + size[found]) // (100 + percent)))
        open_ = (times + n_long >= needed) & (joined[found] != joined[q])
        found, times, needed = found[open_], times[open_], needed[open_]
        ahead = 16
        while len(found):
            alike = _probed(found[:ahead], times[:ahead], needed[:ahead], long)
            for c in alike.tolist():
                if joined[c] != joined[q]:
                    links.append((int(nodes[q]), int(nodes[c])))
                    joined[joined == joined[c]] = joined[q]
            open_ = (np.arange(len(found)) >= ahead) & (joined[found] != joined[q])
            found, times, needed = found[open_], times[open_], needed[open_]
            ahead *= 4
    return links


def _search_group(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.drop_duplicates("node")
    links = search(rows["node"].to_numpy(), rows["label"].to_numpy(),
                   [np.frombuffer(s, U64) for s in rows["shingles"]])
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _links(sets: DataFrame, key: str) -> DataFrame:
    return sets.groupBy(key).applyInPandas(_search_group, "a long, b long")


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each shingle of each node."""
    for batch in batches:
        sets = [np.frombuffer(s, np.int64) for s in batch["shingles"].to_pylist()]
        if sets:
            of = pa.array(np.repeat(np.arange(len(sets)), [len(s) for s in sets]))
            yield pa.record_batch({"family": batch["family"].take(of), "node": batch["node"].take(of), "shingle": pa.array(np.concatenate(sets))})


def _able(sets: DataFrame) -> DataFrame:
    """``sets`` without the nodes that can have no link in their family: too many of their shingles are theirs alone.

    Texts that share a template and differ in the rest are such nodes, however
    many there are.
    """
    own = (sets.mapInArrow(_occurrences, "family long, node long, shingle long").groupBy("family", "shingle")
           .agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("node")).where("n = 1").groupBy("node").agg(F.count(F.lit(1)).alias("own")))
    size = F.length("shingles") / 8
    return sets.join(own, "node", "left").where(100 * (size - F.coalesce("own", F.lit(0))) >= PERCENT * size).select(sets.columns)


def _load() -> Column:
    """How many tasks a group of sets needs, by number and by length."""
    return F.greatest(F.count(F.lit(1)) / TASK_NODES, F.sum(F.length("shingles")) / (8 * TASK_SHINGLES))


def _links_of_families(sets: DataFrame) -> DataFrame:
    """Links that connect all alike nodes of each family.

    Small families share a task.  A family too large for one first loses the
    nodes that can have no link.  What is left is dealt into parts twice, at
    random, which joins nearly all that belongs together; what then lies
    outside the family's largest component is cut into blocks, and each block
    is searched with each part, so that no link is lost and no task gets more
    than one part and one block.
    """
    sizes = settled(sets.groupBy("family").agg(_load().alias("load")))
    share = lambda loads: max(1, math.ceil(loads.agg(F.sum("load")).first()[0] or 0))
    dealt = sets.join(sizes, "family")
    tasks = share(sizes.where("load <= 1"))
    links = _links(dealt.where("load <= 1").withColumn("label", F.col("node")).withColumn("task", F.pmod(F.xxhash64("family"), F.lit(tasks))), "task")
    if sizes.where("load > 1").isEmpty():
        return links
    large = settled(_able(dealt.where("load > 1").drop("load")))
    large = large.join(large.groupBy("family").agg(F.ceil(_load()).cast("int").alias("parts")), "family")
    part = lambda seed: F.pmod(F.xxhash64("node", F.lit(seed)), F.col("parts")).cast("int")
    joined = settled(_links(large.withColumn("label", F.col("node")).withColumn("task", F.xxhash64("family", part(1))), "task").union(
        _links(large.withColumn("label", F.col("node")).withColumn("task", F.xxhash64("family", part(2))), "task")))
    labelled = large.join(components(joined), "node", "left").withColumn("label", F.coalesce("root", "node")).drop("root").where("parts > 1")
    most = labelled.groupBy("family", "label").count().groupBy("family").agg(F.max_by("label", "count").alias("main"))
    rest = labelled.join(most, "family").where("label <> main").drop("main")
    blocks = rest.groupBy("family").agg(F.ceil(_load()).cast("int").alias("blocks"))
    rest = (rest.join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("node", F.lit(3)), F.col("blocks")).cast("int"))
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    everywhere = labelled.join(blocks, "family").withColumn("part", part(1)).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    final = everywhere.unionByName(rest).withColumn("task", F.xxhash64("family", "part", "block"))
    return links.union(joined).union(_links(final, "task"))


def _row_key() -> Column:
    """Equal for rows that repeat both doc_id and text."""
    return F.xxhash64("doc_id", "text")


def _grouped(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each row's ``doc_id, row, n_shingles, node``, and each node's ``node, id, row, root``.

    ``id`` is the smallest doc_id of a node, ``row`` the key of a row that has
    it, and nodes that links join have the same ``root``.
    """
    marks = settled(docs.select("doc_id", "text", _row_key().alias("row")).mapInArrow(
        _mark, "doc_id long, row long, n_shingles long, node long, bands array<long>"))
    nodes = marks.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("id"), F.min_by("row", F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("row"), F.first("bands").alias("bands"))
    keys = nodes.select("node", F.posexplode("bands").alias("band", "value")).select("node", F.xxhash64("band", "value").alias("key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b <> last").drop("last")
    families = components(keys.join(shared, "key").select(F.col("node").alias("a"), "b")).withColumnRenamed("root", "family")
    of_family = nodes.select("node", "id").join(families, "node")
    texts = docs.select("doc_id", "text").join(of_family, F.col("doc_id") == F.col("id")).select("family", "node", "text")
    unnamed = (docs.where("doc_id is null").select("text").mapInArrow(_unnamed_sets, "node long, shingles binary").dropDuplicates(["node"])
               .join(of_family.where("id is null"), "node").select("family", "node", "shingles"))
    sets = settled(texts.mapInArrow(_sets, "family long, node long, shingles binary").union(unnamed))
    roots = components(_links_of_families(sets))
    return marks.drop("bands"), nodes.drop("bands").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """For each row of ``docs (doc_id, text)``: ``doc_id, n_shingles, component_id``.

    Words are lower-cased (A-Z) and taken from the whole text; a document's
    set holds its distinct five-word shingles.  Two documents are linked when
    their sets are at least 75 % alike, and ``component_id`` is the smallest
    doc_id that links reach.  Null and blank texts have an empty set and only
    themselves; equal texts are always linked; a null doc_id takes part and
    is reported with the component of its text.  Other columns are ignored.
    """
    marks, nodes = _grouped(docs)
    least = nodes.groupBy("root").agg(F.min("id").alias("component_id"))
    known = nodes.select("node", "root").join(least, "root").select("node", "component_id")
    return (marks.join(known, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document, the one of the smallest doc_id, left of each group of near duplicates.

    Rows without a doc_id take part and stay if their group has no other.
    Different texts that share a doc_id are different documents; rows that
    repeat both count as copies.  Blank texts are kept.
    """
    marks, nodes = _grouped(docs)
    kept = (nodes.groupBy("root").agg(F.min_by("row", F.struct(F.col("id").isNull(), "id", "row")).alias("_key")).select("_key")
            .union(marks.where("node is null and doc_id is not null").select("row").distinct()))
    once = Window.partitionBy("_key").orderBy("doc_id")
    blank_unnamed = docs.where(F.col("doc_id").isNull() & ~F.coalesce(F.col("text").rlike(r"[^ \t\n\x0B\f\r]"), F.lit(False)))
    return (docs.withColumn("_key", _row_key()).join(kept, "_key", "left_semi").withColumn("_row", F.row_number().over(once))
            .where("_row = 1").select(docs.columns).union(blank_unnamed))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table."""
    return near_duplicates(read(spark, data_dir, "documents"))
