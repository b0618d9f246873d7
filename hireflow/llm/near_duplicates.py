"""Near-duplicate documents by an LSH forest over MinHash signatures.

Each tree of the forest is one sorted order of the documents by a different run of MinHash values. Documents
that are near each other in an order and share a prefix of it are candidates. How long that prefix is depends
on the region: among few documents the first three values decide, in a crowded region the order goes on to
further values, so the most similar documents still stand side by side. Each candidate pair is then confirmed
on the full shingle sets. Documents of a crowded region that are still outside its largest group are looked up
among all of its documents, so no link depends on standing side by side.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireflow.llm.steps import map_batches, saved
from hireflow.llm.words import Words, in_slices, mix, shingles
from hireflow.operators.components import components

#: A pair at similarity 0.8 shares the first three values of no tree with a chance of 0.488 ** 20, 6e-7.
TREES = 20
#: A region's number, modulo this, is its tree.
TREE_CODES = 32
#: MinHash values in a tree's order: three for the region, then six more.
DEPTH = 9
#: Documents that are compared with each one, after it in a tree's order.
NEIGHBOURS = 3
#: Documents of a region that one task compares with as many others.
BLOCK = 4096
#: Shingles of those documents together, which bounds a task's memory when texts are long.
BLOCK_SHINGLES = 4_000_000
#: Parts of the hash range of which a sketch keeps the smallest member, as one byte.
SKETCH = 192
#: Estimates spread by 0.03 around a similarity of 0.8.
LEAST_ESTIMATE = 0.69

_HASHES = TREES * 3
_TIMES = mix(np.arange(1, _HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_PLUS = mix(np.arange(1001, _HASHES + 1001, dtype=np.uint64))


def _signature(members: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the set."""
    out = np.full(_HASHES, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(members), 4096):
        out = np.minimum(out, ((members[k:k + 4096] ^ _PLUS[:, None]) * _TIMES[:, None]).min(axis=1))
    return (out >> np.uint64(33)).astype(np.int32)


def _sketch(members: np.ndarray) -> bytes:
    """One byte of the smallest member in each part of the hash range, 0 for none."""
    part = ((members >> np.uint64(32)) * np.uint64(SKETCH)) >> np.uint64(32)
    first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
    out = np.zeros(SKETCH, np.uint8)
    out[part[first].astype(np.int64)] = mix(members[first]) % np.uint64(255) + np.uint64(1)
    return out.tobytes()


def _profiles(size: int):
    def job(batches):
        for batch in in_slices(batches):
            words = Words(batch.column("text"))
            sets = [shingles(words.of(i), size) for i in range(batch.num_rows)]
            signatures = [_signature(s) if len(s) else None for s in sets]
            yield {
                "id": batch.column("id"), "n_shingles": [len(s) for s in sets],
                "set_a": [int(mix(s).sum(dtype=np.uint64).view(np.int64)) if len(s) else None for s in sets],
                "set_b": [int(np.bitwise_xor.reduce(mix(s + np.uint64(7))).view(np.int64)) if len(s) else None for s in sets],
                "signature": pa.array(signatures, pa.list_(pa.int32())),
                "sketch": [_sketch(s) if len(s) else None for s in sets]}

    return job


def _orders(profiles: DataFrame) -> DataFrame:
    """Each set once per tree, with the number of its region (a hash and the tree) and the values that follow."""
    value = lambda tree, k: F.get("signature", (tree * 3 + k) % _HASHES)
    tree = F.col("tree")
    pair = lambda k: F.shiftleft(value(tree, k).cast("long"), 32).bitwiseOR(value(tree, k + 1))
    return profiles.select("id", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")).select(
        F.xxhash64("tree", *[value(tree, k) for k in range(3)]).bitwiseAND(-TREE_CODES).bitwiseOR(tree).alias("region"),
        *[pair(k).alias(f"next{k}") for k in range(3, DEPTH, 2)], "id")


def _neighbours(batches):
    """Pairs of rows of one region that stand at most NEIGHBOURS apart; `batches` are in order.

    Regions with more rows than that are crowded: each of their rows is also given alone, without b. So are the
    rows at either end of a partition, as their region may go on in the next one."""
    reach = NEIGHBOURS + 1
    alone = lambda region, ids: {"region": region, "a": ids, "b": pa.nulls(len(ids), pa.int64())}
    last = None
    for batch in batches:
        region, ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("region", "id"))
        if last is None:
            yield alone(region[:reach], ids[:reach])
        else:
            region, ids = np.r_[last[0], region], np.r_[last[1], ids]
        old = 0 if last is None else len(last[0])
        for k in range(1, reach):
            at = np.arange(max(k, old), len(ids))
            at = at[region[at] == region[at - k]]
            yield {"region": region[at], "a": np.minimum(ids[at], ids[at - k]), "b": np.maximum(ids[at], ids[at - k])}
        at = np.arange(max(reach, old), len(ids))
        at = at[region[at] == region[at - reach]]
        at = np.unique(np.concatenate([at - k for k in range(reach + 1)]))
        yield alone(region[at], ids[at])
        last = region[-reach:], ids[-reach:]
    if last is not None:
        yield alone(*last)


def _similar(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Estimated similarity of sketches, row by row."""
    return ((x == y) & (x > 0)).sum(axis=1) / ((x > 0) | (y > 0)).sum(axis=1)


def _sketches(column) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, SKETCH)


def _estimates(batches):
    for batch in batches:
        if not batch.num_rows:
            continue
        estimate = _similar(_sketches(batch.column("of_a")), _sketches(batch.column("of_b")))
        keep = estimate >= LEAST_ESTIMATE
        yield {"a": batch.column("a").filter(pa.array(keep)), "b": batch.column("b").filter(pa.array(keep)), "estimate": estimate[keep]}


def _sets(size: int):
    """The full sets, sorted, with 32 bits of each member."""
    def job(batches):
        for batch in in_slices(batches):
            words = Words(batch.column("text"))
            yield {"id": batch.column("id"),
                   "members": [np.unique((shingles(words.of(i), size) >> np.uint64(32)).astype(np.uint32)).tobytes()
                               for i in range(batch.num_rows)]}

    return job


def _confirmed(percent: int):
    def job(batches):
        for batch in batches:
            x, y = (batch.column(c).to_pylist() for c in ("of_a", "of_b"))
            shared = np.array([np.intersect1d(np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32), True).size
                               for a, b in zip(x, y, strict=True)], np.int64)
            total = sum(batch.column(c).to_numpy() for c in ("n_a", "n_b")) - shared
            keep = pa.array(100 * shared >= percent * total)
            yield {"a": batch.column("a").filter(keep), "b": batch.column("b").filter(keep)}

    return job


def _with_both(pairs: DataFrame, table: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add the columns of both documents of each pair."""
    for side in ("a", "b"):
        own = table.select(F.col("id").alias("_id"), *[F.col(c).alias(f"{name}_{side}") for c, name in columns.items()])
        pairs = pairs.join(own, F.col(side) == F.col("_id")).drop("_id")
    return pairs


def _looked_up(percent: int):
    """Links between the strays of a block and its other rows: as few as join their groups.

    A pair is looked at in the first tree whose region it shares. A stray's likeliest partners come first, and
    once one of a group is confirmed, the others of that group are done."""
    def job(block: pa.Table) -> pa.Table:
        tree = block.column("region")[0].as_py() % TREE_CODES
        stray = block.column("stray").to_numpy()
        ids, size = (block.column(c).to_numpy() for c in ("id", "n_shingles"))
        group = block.column("component").to_numpy().copy()
        sketch = _sketches(block.column("sketch"))
        before = pc.list_flatten(block.column("signature")).to_numpy().reshape(-1, TREES, 3)[:, :tree]
        members = [np.frombuffer(m, np.uint32) for m in block.column("members").to_pylist()]
        among = np.flatnonzero(~stray)
        links = []
        for i in np.flatnonzero(stray):
            at = among[(group[among] != group[i]) & (100 * np.minimum(size[among], size[i]) >= percent * np.maximum(size[among], size[i]))]
            at = at[~(before[at] == before[i]).all(axis=2).any(axis=1)]
            estimate = _similar(sketch[at], sketch[i:i + 1])
            at = at[np.argsort(-estimate, kind="stable")][:np.count_nonzero(estimate >= LEAST_ESTIMATE)]
            while len(at):
                k = at[0]
                shared = np.intersect1d(members[i], members[k], True).size
                if 100 * shared >= percent * (size[i] + size[k] - shared):
                    links.append((ids[i], ids[k]))
                    group[group == group[k]] = group[i]
                    at = at[group[at] != group[i]]
                else:
                    at = at[1:]
        found = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return job


def _stray_links(crowded: DataFrame, firsts: DataFrame, members: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links that the orders may have missed: between a stray and any document of its region.

    Strays are the documents of a crowded region outside its largest group. They are looked up in blocks, so a
    region of any size is spread over tasks."""
    rows = crowded.join(firsts.select("id", "n_shingles"), "id").join(groups, F.col("id") == F.col("node"), "left").select(
        "region", "id", "n_shingles", F.coalesce("component", "id").alias("component"))
    largest = rows.groupBy("region", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size")).groupBy("region").agg(
        F.sum("n").alias("n"), F.sum("size").alias("size"), F.max(F.struct("n", "component", "size")).alias("top")).where("n > top.n")
    blocks = lambda n, size: F.greatest(F.ceil(n / BLOCK), F.ceil(size / BLOCK_SHINGLES)).cast("int")
    rows = rows.drop("n_shingles").join(largest, "region").select(
        "region", "id", "component", (F.col("component") != F.col("top.component")).alias("outside"),
        blocks(F.col("n") - F.col("top.n"), F.col("size") - F.col("top.size")).alias("of_strays"),
        blocks(F.col("n"), F.col("size")).alias("of_all"))
    own = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    strays = rows.where("outside").select("region", "id", "component", F.lit(True).alias("stray"), own(F.col("of_strays")).alias("x"), each("of_all").alias("y"))
    others = rows.select("region", "id", "component", F.lit(False).alias("stray"), each("of_strays").alias("x"), own(F.col("of_all")).alias("y"))
    return strays.unionByName(others).join(firsts.select("id", "signature", "sketch"), "id").join(members, "id").groupBy(
        "region", "x", "y").applyInArrow(_looked_up(percent), "a long, b long")


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """`groups` (node, component) after `links` between documents of different groups; documents in none are their own."""
    group = lambda side: groups.select(F.col("node").alias(side), F.col("component").alias(f"group_{side}"))
    more = components(links.join(group("a"), "a", "left").join(group("b"), "b", "left").select(
        F.coalesce("group_a", "a").alias("a"), F.coalesce("group_b", "b").alias("b"))).select(F.col("node").alias("old"), F.col("component").alias("new"))
    moved = groups.join(more, F.col("component") == F.col("old"), "left").select("node", F.coalesce("new", "component").alias("component"))
    return moved.unionByName(more.join(groups, F.col("old") == F.col("node"), "left_anti").select(F.col("old").alias("node"), F.col("new").alias("component")))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose sets of `shingle`-word runs overlap by `percent` of their union or more.

    Takes doc_id and text of `docs` and returns a row per document: doc_id, n_shingles, component_id (smallest
    doc_id that links reach) and kept (whether it is the document's own). Words are lower-cased in A-Z. A text
    shorter than a run is one run; null, empty and blank texts have none and stand alone. A row without a
    doc_id belongs to no group and is kept, with a null component_id. Rows that share a doc_id count as one
    document in links. Ties in any order are broken by doc_id.

    Equal sets are joined first and compared as one. First each document's best candidate is confirmed; of the
    other candidates, those that could still connect two groups; then what strays of crowded regions find."""
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    profiles = saved(map_batches(docs, _profiles(shingle), "id long, n_shingles long, set_a long, set_b long, "
                                 "signature array<int>, sketch binary"), "near-duplicates")
    sets = saved(profiles.where("n_shingles > 0 and id is not null").groupBy("set_a", "set_b", "n_shingles")
                 .agg(F.min("id").alias("first_id")), "near-duplicates")
    firsts = saved(profiles.join(sets.select(F.col("first_id").alias("id"), "set_a", "set_b"), ["id", "set_a", "set_b"], "left_semi")
                   .dropDuplicates(["id"]), "near-duplicates")

    order = ["region", *[f"next{k}" for k in range(3, DEPTH, 2)], "id"]
    forest = _orders(firsts).repartitionByRange(*order).sortWithinPartitions(*order)
    found = saved(map_batches(forest, _neighbours, "region long, a long, b long"), "near-duplicates")
    crowded = found.where("b is null").select("region", F.col("a").alias("id")).distinct()
    near = saved(map_batches(_with_both(found.where("a != b").select("a", "b").distinct(), firsts, {"sketch": "of"}), _estimates,
                             "a long, b long, estimate double"), "near-duplicates")

    linked = near.select(F.explode(F.array("a", "b")).alias("id")).unionByName(crowded.select("id")).distinct()
    # Linked documents grow with the corpus, so they aren't broadcast where they would still fit.
    members = saved(map_batches(docs.join(linked.hint("merge"), "id", "left_semi").dropDuplicates(["id"]), _sets(shingle), "id long, members binary")
                    .join(firsts.select("id", "n_shingles"), "id"), "near-duplicates")
    confirm = lambda some: map_batches(_with_both(some, members, {"members": "of", "n_shingles": "n"}),
                                       _confirmed(percent), "a long, b long")

    ways = near.unionByName(near.select(F.col("b").alias("a"), F.col("a").alias("b"), "estimate"))
    best = ways.groupBy("a").agg(F.max_by("b", F.struct("estimate", "b")).alias("b"))
    sure = saved(confirm(best.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()), "near-duplicates")
    groups = components(sure)
    group = lambda side: groups.select(F.col("node").alias(side), F.col("component").alias(f"group_{side}"))
    open_pairs = near.join(group("a"), "a", "left").join(group("b"), "b", "left").where(
        "coalesce(group_a, a) != coalesce(group_b, b)").select("a", "b")
    groups = saved(_joined(groups, confirm(open_pairs)), "near-duplicates")
    groups = _joined(groups, _stray_links(crowded, firsts, members, groups, percent))

    named = sets.join(groups, F.col("first_id") == F.col("node"), "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
    return profiles.select("id", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b", "n_shingles"], "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
    ).withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id")))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """`docs` without the documents that repeat another one; each group keeps the one with the smallest doc_id."""
    gone = near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("_gone"))
    return docs.join(gone, docs["doc_id"] == F.col("_gone"), "left_anti")
