"""Joining documents whose sets of word n-grams are similar (Jaccard), exactly.

1. Every text becomes a set of hashed n-grams. Equal sets become one.
2. One exchange counts in how many sets each n-gram occurs. A set can only have
   a partner if enough of its n-grams occur elsewhere; most have not.
3. The n-grams of the others are put in one global order, rarest first. Two
   similar sets share one of their first n-grams, which joins them to a family.
4. In each family a prefix tree holds the ordered sets. Hundreds of sets are looked up
   against all others in one walk, and n-grams on a shared path are counted once.

Families of very many sets (one text copied with small changes all over the
corpus) are split into blocks; see ``_across``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailcast.llm import exchange
from retailcast.llm.arrays import hashes, lists, mix64, runs, slices, windows, word_lists
from retailcast.llm.graph import components
from retailcast.llm.tables import saved

#: Words per n-gram, and the smallest similarity in percent.
WORDS = 5
PERCENT = 75
#: Most sets that one task joins at once.
BLOCK = 5_000
#: Most sets, and about the most n-grams, that one walk down a prefix tree looks up.
WALK_SETS, WALK_GRAMS = 512, 500_000
#: Up to so many nodes that hold an n-gram, they are counted one by one.
FEW_NODES = 16
#: Sets that are looked up before the largest group is known.
FIRST_SETS = 32

ORDERED = "id bigint, size int, grams array<bigint>"
ORDERED_NAMES = ("id", "size", "grams")


def _grams(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-gram hashes with the row that holds them, by row; and the number per row."""
    counts, flat = word_lists(pc.ascii_lower(texts))
    codes, owner = hashes(flat), np.repeat(np.arange(len(counts)), counts)
    keys = windows(codes, words)
    whole = owner[: len(keys)] == owner[len(codes) - len(keys) :]
    keys, rows = keys[whole], owner[: len(keys)][whole]
    starts = np.concatenate([[0], np.cumsum(counts)])
    short = [i for i in np.flatnonzero((counts > 0) & (counts < words)).tolist()]
    if short:  # too few words for an n-gram: all of them together are one
        each = [windows(codes[starts[i] : starts[i + 1]], int(counts[i]))[0] ^ np.uint64(counts[i]) for i in short]
        keys, rows = np.concatenate([keys, np.array(each, np.uint64)]), np.concatenate([rows, short])
    order = np.lexsort((keys, rows))
    keys, rows = keys[order], rows[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
    return keys[new], rows[new], np.bincount(rows[new], minlength=len(counts))


def _identities(keys: np.ndarray, rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each row's whole set."""
    total = np.zeros(len(sizes), np.uint64)
    full = np.flatnonzero(sizes)
    if len(full):
        total[full] = np.add.reduceat(mix64(keys), np.concatenate([[0], np.cumsum(sizes[full])[:-1]]))
    return mix64(total + sizes.astype(np.uint64)).view(np.int64)


def _describe(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys, rows, sizes = _grams(batch.column("text"), words)
            ids = _identities(keys, rows, sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("mark"), pa.array(sizes.astype(np.int64)), pa.array(ids)], names=["doc", "mark", "n_shingles", "id"]
            )

    return run


def _send(words: int, buckets: int):
    """Sends each set's n-grams once per slice; in ``PACKED``, a set is a document and its size the mark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys, rows, sizes = _grams(batch.column("text"), words)
            ids = _identities(keys, rows, sizes)
            first = np.zeros(len(ids), bool)
            first[np.unique(ids, return_index=True)[1]] = True
            keep = first[rows]
            keys, rows = keys[keep], rows[keep]
            if not len(keys):
                continue
            bucket = ((keys >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
            by = np.argsort(bucket.astype(np.uint16) if buckets < 1 << 16 else bucket, kind="stable")
            yield exchange.pack(bucket[by], ids, sizes.astype(np.int64), rows[by], keys[by], np.zeros(len(by), np.int32))

    return run


def _count(buckets: int):
    """Keeps n-grams of two sets or more, with that number in ``places``, and deals them by set."""

    def decide(table: pa.Table) -> pa.Table:
        ids, sizes, keys, _ = exchange.unpacked(table)
        order = np.lexsort((ids, keys))
        ids, sizes, keys = ids[order], sizes[order], keys[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])
        ids, sizes, keys = ids[new], sizes[new], keys[new]
        each = np.diff(runs(keys))
        count = np.repeat(each, each)
        ids, sizes, keys, count = (x[count > 1] for x in (ids, sizes, keys, count))
        if not len(ids):
            return table.slice(0, 0)
        bucket = (ids.view(np.uint64) % np.uint64(buckets)).astype(np.int32)
        order = np.lexsort((ids, bucket))
        ids, sizes, keys, count, bucket = ids[order], sizes[order], keys[order], count[order], bucket[order]
        owner = np.concatenate([[0], np.cumsum(ids[1:] != ids[:-1])])
        at = np.searchsorted(owner, np.arange(owner[-1] + 1))
        return pa.Table.from_batches([exchange.pack(bucket, ids[at], sizes[at], owner, keys, count)])

    return decide


def _in_order(percent: int):
    """The sets that may have a partner, with their shared n-grams from rare to frequent."""

    def collect(table: pa.Table) -> pa.Table:
        ids, sizes, keys, count = exchange.unpacked(table)
        order = np.lexsort((keys, count, ids))
        ids, sizes, keys = ids[order], sizes[order], keys[order]
        ends = runs(ids)
        each = np.diff(ends)
        live = 100 * each >= percent * sizes[ends[:-1]]
        grams = lists(keys[np.repeat(live, each)].view(np.int64), each[live])
        return pa.table({"id": ids[ends[:-1]][live], "size": sizes[ends[:-1]][live].astype(np.int32), "grams": grams})

    return collect


def _prefixes(percent: int, buckets: int):
    """Sends the n-grams of which similar sets share at least one.

    Of ``size`` n-grams, a partner shares ``percent`` or more; so it has one of the first
    ``size - needed + 1``, of which those found in no other set come first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, grams = batch.column("size").to_numpy().astype(np.int64), batch.column("grams")
            flat, have = grams.flatten().to_numpy().view(np.uint64), grams.value_lengths().to_numpy()
            first = have - -(-percent * sizes // 100) + 1
            starts = np.concatenate([[0], np.cumsum(have)])[:-1]
            rows = np.repeat(np.arange(len(sizes)), first)
            keys = flat[np.arange(len(rows)) - np.repeat(np.cumsum(first) - first, first) + starts[rows]]
            if not len(keys):
                continue
            bucket = ((keys >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
            by = np.argsort(bucket, kind="stable")
            yield exchange.pack(bucket[by], batch.column("id").to_numpy(), sizes, rows[by], keys[by], np.zeros(len(by), np.int32))

    return run


def _relate(percent: int):
    """Links the sets under one n-gram to the smallest of them, unless no two of them are close in size."""

    def decide(table: pa.Table) -> pa.Table:
        ids, sizes, keys, _ = exchange.unpacked(table)
        order = np.lexsort((ids, sizes, keys))
        ids, sizes, keys = ids[order], sizes[order], keys[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (100 * sizes[:-1] < percent * sizes[1:])
        head = ids[np.maximum.accumulate(np.where(new, np.arange(len(ids)), 0))]
        pairs = np.unique(np.stack([head[~new], ids[~new]], 1), axis=0)
        pairs = pairs[pairs[:, 0] != pairs[:, 1]]
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return decide


class PrefixTree:
    """Ordered sets in a prefix tree.

    A node holds the n-grams between two branches; ``own`` tells the node in which a set ends.
    """

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray, percent: int):
        self.percent, self.sizes = percent, sizes
        self.lengths = np.array([len(s) for s in sets])
        self.cuts = np.concatenate([[0], np.cumsum(self.lengths)])
        _, self.grams = np.unique(np.concatenate(sets), return_inverse=True)
        raw = [s.astype(">u8").tobytes() for s in sets]
        order = sorted(range(len(sets)), key=raw.__getitem__)
        # per node: its parent, the depths where it starts and ends, and a set that goes through it
        parent, start, end, through = [-1], [0], [0], [order[0]]
        self.own, path, before = np.zeros(len(sets), np.int64), [0], None
        for i in order:
            shared = 0
            if before is not None:
                n = min(len(sets[i]), len(sets[before]))
                differ = np.flatnonzero(sets[i][:n] != sets[before][:n])
                shared = int(differ[0]) if len(differ) else n
            below = None
            while end[path[-1]] > shared:
                below = path.pop()
            if end[path[-1]] < shared:  # branches off inside a node, whose upper part becomes a new one
                parent.append(parent[below]), start.append(start[below]), end.append(shared), through.append(through[below])
                parent[below], start[below] = len(parent) - 1, shared
                path.append(len(parent) - 1)
            if len(sets[i]) > shared:
                parent.append(path[-1]), start.append(shared), end.append(len(sets[i])), through.append(i)
                path.append(len(parent) - 1)
            self.own[i], before = path[-1], i
        self.parent, start, end = parent, np.array(start), np.array(end)
        self.downwards = np.argsort(end).tolist()[1:]  # a node ends after its parent; the root is empty
        # the nodes that hold each n-gram
        size = end - start
        at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(self.cuts[through] + start, size)
        node, gram = np.repeat(np.arange(len(size)), size), self.grams[at]
        self.nodes = node[np.argsort(gram, kind="stable")]
        self.held = np.concatenate([[0], np.cumsum(np.bincount(gram))])

    def blocks(self, probes: np.ndarray) -> Iterator[np.ndarray]:
        """Cuts ``probes`` into runs that fit one walk."""
        weight = np.maximum(np.cumsum(self.lengths[probes]) // WALK_GRAMS, np.arange(len(probes)) // WALK_SETS)
        return iter(np.split(probes, np.flatnonzero(np.diff(weight)) + 1)) if len(probes) else iter(())

    def similar(self, probes: np.ndarray) -> np.ndarray:
        """Which sets (columns) are similar to each of the sets ``probes`` (rows), from one walk down the tree."""
        each = self.lengths[probes]
        which = np.repeat(np.arange(len(probes)), each)
        gram = self.grams[np.arange(len(which)) - np.repeat(np.cumsum(each) - each, each) + np.repeat(self.cuts[probes], each)]
        nodes = self.held[gram + 1] - self.held[gram]
        few = nodes <= FEW_NODES
        times, first = nodes[few], self.held[gram[few]]
        at = self.nodes[np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(first, times)]
        shape = (len(self.parent), len(probes))
        overlap = np.bincount(at * shape[1] + np.repeat(which[few], times), minlength=shape[0] * shape[1]).reshape(shape).astype(np.float32)
        # n-grams in many nodes are counted by a product of two 0/1 matrices
        many, column = np.unique(gram[~few], return_inverse=True)
        for lo in range(0, len(many), WALK_SETS):
            some = many[lo : lo + WALK_SETS]
            held, has = np.zeros((shape[0], len(some)), np.float32), np.zeros((len(some), shape[1]), np.float32)
            for k, g in enumerate(some):
                held[self.nodes[self.held[g] : self.held[g + 1]], k] = 1
            here = (column >= lo) & (column < lo + len(some))
            has[column[here] - lo, which[~few][here]] = 1
            overlap += held @ has
        for node in self.downwards:
            overlap[node] += overlap[self.parent[node]]
        found = overlap[self.own].T.astype(np.int64)
        return 100 * found >= self.percent * (self.sizes[probes][:, None] + self.sizes[None] - found)


def linked(sets: list[np.ndarray], sizes: np.ndarray, percent: int, known: np.ndarray | None = None) -> np.ndarray:
    """The group (smallest index) of each set, groups being joined by similar pairs.

    A first few sets gather those similar to them, unless groups are ``known`` already.
    Then every set outside the largest group is compared with
    all others; two sets inside it need no comparison, as they are joined.
    """
    tree, group = PrefixTree(sets, sizes, percent), np.arange(len(sets))
    if known is not None:
        _, first, inverse = np.unique(known, return_index=True, return_inverse=True)
        group = first[inverse]

    def compare(probes: np.ndarray) -> None:
        for block in tree.blocks(probes):
            for near in tree.similar(block):
                joined = np.unique(group[near])
                if len(joined) > 1:
                    group[np.isin(group, joined)] = joined[0]

    tried = np.arange(0 if known is not None else min(len(sets), FIRST_SETS))
    compare(tried)
    outside = group != np.bincount(group).argmax()
    outside[tried] = False
    compare(np.flatnonzero(outside))
    return group


def _join(percent: int, fresh: bool = True):
    """Joins the sets of each ``family``: (``id``, ``label``), ids being what ``label`` held unless ``fresh``."""

    def run(table: pa.Table) -> pa.Table:
        ids, family = table["id"].to_numpy(), table["family"].to_numpy()
        sizes, grams = table["size"].to_numpy().astype(np.int64), table["grams"].combine_chunks()
        flat = grams.flatten().to_numpy().view(np.uint64)
        cuts = np.concatenate([[0], np.cumsum(grams.value_lengths().to_numpy())])
        names = ids if fresh else table["label"].to_numpy()
        order = np.lexsort((ids, family))
        ends, label = runs(family[order]), np.empty(len(ids), np.int64)
        for a, b in zip(ends[:-1], ends[1:]):
            rows = order[a:b]
            group = linked([flat[cuts[r] : cuts[r + 1]] for r in rows], sizes[rows], percent, None if fresh else names[rows])
            label[rows] = names[rows[group]]
        return pa.table({"id": names, "label": label})

    return run


def _dealt(rows: DataFrame, counts: DataFrame, block: int) -> DataFrame:
    """Adds ``part``, which cuts each family into blocks, and their number ``parts``."""
    parts = F.ceil(F.col("count") / block)
    return rows.join(counts.select("family", parts.alias("parts")), "family").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))


def _across(members: DataFrame, percent: int, block: int) -> DataFrame:
    """Labels for families too large for one task, exactly.

    Each family is joined in blocks, then one set of every group that this
    gives is joined with the others' again. That leaves one group with nearly all
    sets. Two sets inside it need no comparison, so only the sets outside it
    are compared with every block.
    """
    result, of = "id bigint, label bigint", ["family", "part"]
    count = members.groupBy("family").count()
    blocks = saved(_dealt(members, count, block), "family-blocks")
    once = saved(blocks.groupBy(*of).applyInArrow(_join(percent), result), "family-groups")
    heads = blocks.drop("part", "parts").join(once.where("id = label").select("id"), "id")
    heads = _dealt(heads, heads.groupBy("family").count(), block)
    twice = heads.groupBy(*of).applyInArrow(_join(percent), result).select(F.col("id").alias("label"), F.col("label").alias("group"))
    grouped = saved(blocks.join(once.join(twice, "label").select("id", F.col("group").alias("label")), "id"), "family-groups")

    largest = grouped.groupBy("family", "label").count().groupBy("family").agg(F.max_by("label", F.struct("count", "label")).alias("most"))
    outside = grouped.join(largest, "family").where("label != most").drop("most")
    per_block = outside.select(*ORDERED_NAMES, "family", "label", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    outside = _dealt(outside.drop("part", "parts"), outside.groupBy("family").count(), block)
    chunks = outside.groupBy("family").agg(F.max("parts").alias("chunks"))
    per_block = per_block.join(chunks, "family").withColumn("chunk", F.pmod(F.xxhash64("id"), F.col("chunks"))).drop("chunks")
    others = grouped.join(chunks, "family").select(
        *ORDERED_NAMES, "family", "label", "part", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk")
    )
    both = per_block.unionByName(others).dropDuplicates(["id", "family", "part", "chunk"])
    pairs = both.groupBy("family", "part", "chunk").applyInArrow(_join(percent, fresh=False), result)
    joined = components(pairs.where("id != label"), "id", "label").select(F.col("node").alias("label"), F.col("label").alias("final"))
    return grouped.join(joined, "label", "left").select("id", F.coalesce("final", "label").alias("label"))


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", words: int = WORDS, percent: int = PERCENT, block: int = BLOCK) -> DataFrame:
    """Groups of documents joined by a Jaccard similarity of ``percent`` or more.

    Returns ``doc_id``, ``mark`` (a hash of the text), ``n_shingles`` (distinct
    ``words``-word sequences, ASCII letters in lower case) and ``component_id``
    (smallest ``doc_id`` reachable over similar pairs, its own included), one row per row of
    ``docs``. A shorter text is one sequence; a text without words, or a null one, has
    none and is similar to nothing. ``block`` is the most sets that one task joins at once.
    """
    n = exchange.buckets(docs)
    corpus = exchange.keyed(docs, text, doc_id, deal=False)
    described = saved(corpus.mapInArrow(_describe(words), "doc bigint, mark bigint, n_shingles bigint, id bigint"), "shingle-sets")
    counted = corpus.mapInArrow(_send(words, n), exchange.PACKED).groupBy("bucket").applyInArrow(_count(n), exchange.PACKED)
    live = saved(counted.groupBy("bucket").applyInArrow(_in_order(percent), ORDERED), "shared-ngrams")
    related = live.mapInArrow(_prefixes(percent, n), exchange.PACKED).groupBy("bucket").applyInArrow(_relate(percent), "a bigint, b bigint")
    families = components(related).withColumnRenamed("label", "family")
    families = families.withColumnRenamed("node", "id")
    large = saved(families.groupBy("family").count().where(F.col("count") > block).select("family"), "large-families")
    members = live.join(families.join(large, "family", "left_anti"), "id")
    joined = members.groupBy(F.pmod(F.xxhash64("family"), F.lit(n)).alias("bucket")).applyInArrow(_join(percent), "id bigint, label bigint")
    if not large.isEmpty():
        joined = joined.union(_across(live.join(families.join(large, "family"), "id"), percent, block))

    labelled = described.join(joined, "id", "left").withColumn("label", F.coalesce("label", "id"))
    labelled = saved(labelled, "near-duplicates")
    first = labelled.where("n_shingles > 0").groupBy("label").agg(F.min("doc").alias("first"))
    ids = {c: F.when(F.col(c) != -(1 << 63), F.col(c)) for c in ("doc", "first")}
    out = labelled.join(first, "label", "left").withColumn("first", F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("doc")))
    return out.select(ids["doc"].alias(doc_id), "mark", "n_shingles", ids["first"].alias("component_id"))


def keep_first(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row of each group of ``near_duplicates``, that of the smallest ``doc_id``.

    Texts without words are similar to nothing, so all of them stay, but of rows that
    repeat in id and text one is kept.
    """
    key = F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63)))
    groups = near_duplicates(docs, text, doc_id).where(F.col("component_id").eqNullSafe(F.col(doc_id)))
    first = groups.groupBy(key.alias("_doc"), F.when(F.col("n_shingles") == 0, F.col("mark")).alias("_empty")).agg(F.min("mark").alias("_mark"))
    marked = docs.withColumns({"_doc": key, "_mark": F.xxhash64(F.coalesce(F.col(text), F.lit("")))})
    return marked.join(first.drop("_empty"), ["_doc", "_mark"], "left_semi").dropDuplicates(["_doc", "_mark"]).drop("_doc", "_mark")
