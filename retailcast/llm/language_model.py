"""A hashed maximum-entropy language model, trained and applied on Spark.

The probability of a token is that of its path through a tree whose nodes have
``WIDTH`` branches, each chosen by a softmax on what stands before the token.
Frequent words are leaves, the most frequent ones close to the root; all but
``HEAD`` of them lie below the node of their ending. The other words of an ending
share one leaf and have their relative frequency there. Context is described by
hashed n-gram and skip features of the last three tokens. The number of frequent
words and that of weight rows grow with the square root of the tokens.

1. Word counts. The corpus is dealt into units; each asks for the counts of its
   distinct words, and every bucket of words adds up and answers.
2. Training. Every turn takes other texts. Each task follows the gradient through
   its own; the updates of all tasks are averaged, and the next turn starts from
   there. Turns and tasks are as many as the tokens call for, however the input
   is partitioned.
3. Scoring. A unit's texts meet the answers to its questions and are scored in
   batches: a few rows of the weight table are added per token.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailcast.llm import exchange
from retailcast.llm.arrays import lists, mix64, runs, slices, string_hashes, word_lists
from retailcast.llm.tables import partitions, saved

#: Branches of a node.
WIDTH = 32
#: Words that a node holds two levels below itself; the others lie deeper.
HEAD = 512
#: Classes of the words outside the root's two levels, by their ending.
ENDINGS = 16
#: Frequent words, and rows of the hashed weight table, per square root of the number of tokens.
GROWTH = 4
#: Fewest rows of the weight table, rows in a block of it, and features per token.
ROWS = 1 << 16
BLOCK = 1 << 12
FEATURES = 4
#: Turns of training: two below four times ``TURN`` tokens, and one more for each doubling beyond.
TURN = 1 << 20
#: Tokens that a task trains on in a turn, per weight row. Each task sends the whole table, so it must have enough to learn.
SHARE = 32
#: Tokens per step of training, and tokens scored at once.
STEP = 16384
SCORED_STEP = 8192
#: Branches whose probabilities are worked out at once, so few that they stay in the processor's cache.
PIECE = 2048
RATE = 3.0
#: Rows with more gradients in a step are added up one by one, the others side by side.
FREQUENT = 24
#: Bytes of text in a unit.
UNIT = 16 << 20
#: Bytes of text that are trained on or scored at once; each token takes a few hundred bytes of memory then.
SLICE = 4 << 20
#: Logarithms of branches are kept this close to that of their node, so that no power is too large.
LARGEST = 80
#: Added to every count, as for the plain frequencies that scores are compared with.
SMOOTH = 0.1
#: The word that ends a text.
END = np.uint64(1 << 40)

COUNTS = "unit int, words array<bigint>, counts array<bigint>"
SCORED = "doc bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"


class Model(NamedTuple):
    """``words``: frequent words in order of their hash, with their ``leaf``; ``steps``: per level and
    leaf, node times ``WIDTH`` plus branch, or -1 below the leaf; ``prior``: logarithms of the branches' shares per
    node; ``weights``: hashed rows, each with the number of times it was trained in ``seen``."""

    words: np.ndarray
    leaf: np.ndarray
    steps: np.ndarray
    prior: np.ndarray
    weights: np.ndarray
    seen: np.ndarray


class Tokens(NamedTuple):
    """Texts as ``index`` into their distinct words ``keys``, and tokens per text."""

    keys: np.ndarray
    index: np.ndarray
    counts: np.ndarray


def _tokens(texts: pa.Array) -> Tokens:
    """Words of every text, each text closed by ``END``, the last of ``keys``.

    The lowest bits of a key are the word's class by ending (its last two bytes).
    """
    counts, words = word_lists(pc.ascii_lower(texts))
    ending = string_hashes(pc.binary_slice(words.dictionary.cast(pa.binary()), -2)) & np.uint64(ENDINGS - 1)
    keys = (string_hashes(words.dictionary) & ~np.uint64(ENDINGS - 1)) | ending
    index = np.full(len(words) + len(counts), len(keys), np.int32)
    inner = np.ones(len(index), bool)
    inner[np.cumsum(counts + 1) - 1] = False
    index[inner] = words.indices.to_numpy()
    return Tokens(np.append(keys, END), index, counts + 1)


def _in_training(docs: Column) -> Column:
    return F.pmod(F.crc32(F.coalesce(docs.cast("string"), F.lit(""))), F.lit(10)) != 0


def _ask(buckets: int):
    """Per slice: its distinct words, with the number of times they stand in training texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=UNIT):
            units = batch.column("unit").to_numpy()
            for unit in np.unique(units):
                part = batch.filter(pa.array(units == unit))
                words, index, counts = _tokens(part.column("text"))
                weight = np.repeat(part.column("training").to_numpy(zero_copy_only=False), counts)
                number = np.bincount(index[weight], minlength=len(words))
                bucket = (words >> np.uint64(32)) % np.uint64(buckets)
                order = np.argsort(bucket, kind="stable")
                ends = runs(bucket[order])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(bucket[order][ends[:-1]].astype(np.int32)),
                        pa.array(np.full(len(ends) - 1, unit, np.int32)),
                        lists(words[order].view(np.int64), np.diff(ends)),
                        lists(number[order], np.diff(ends)),
                    ],
                    names=["bucket", "unit", "words", "counts"],
                )

    return run


def _growing(tokens: float) -> int:
    return int(GROWTH * tokens**0.5)


def _answer(buckets: int):
    """Adds up a bucket's words and answers every unit.

    Also tells, as unit -1, each ending's tokens and distinct words and, as unit -2, the most frequent words:
    twice the bucket's share of those that the model takes, as buckets differ.
    """

    def run(table: pa.Table) -> pa.Table:
        asked = table["words"].combine_chunks()
        flat, n = asked.flatten().to_numpy(), asked.value_lengths().to_numpy()
        words, inverse = np.unique(flat, return_inverse=True)
        total = np.bincount(inverse, weights=table["counts"].combine_chunks().flatten().to_numpy()).astype(np.int64)
        ending = words & (ENDINGS - 1)
        sums = np.bincount(ending, weights=total, minlength=ENDINGS).astype(np.int64)
        kinds = np.bincount(ending, weights=total > 0, minlength=ENDINGS).astype(np.int64)
        top = np.argsort(-total, kind="stable")[: HEAD + 2 * _growing(total.sum() * buckets) // buckets]
        top = top[total[top] > 0]
        return pa.table(
            {
                "unit": pa.array(np.concatenate([table["unit"].to_numpy(), [-1, -2]]).astype(np.int32)),
                "words": lists(np.concatenate([flat, sums, words[top]]), np.concatenate([n, [ENDINGS, len(top)]])),
                "counts": lists(np.concatenate([total[inverse], kinds, total[top]]), np.concatenate([n, [ENDINGS, len(top)]])),
            }
        )

    return run


def _tree(endings: np.ndarray) -> np.ndarray:
    """``steps`` of a model whose frequent words, most frequent first, have these endings.

    Leaves are numbered like the words; the shared leaf of each ending follows. In every node the first
    ``HEAD`` words take half of the branches, ``WIDTH`` words each, and the others are dealt over the rest.
    """
    size = len(endings) + ENDINGS
    ending = np.concatenate([endings, np.arange(ENDINGS)])
    at, rank, node, last, nodes, steps = np.arange(size), np.arange(size), np.zeros(size, np.int64), np.zeros(size, bool), 1, []
    while len(at):
        shared = at >= len(endings)
        near = ~shared & (rank < HEAD)
        half = HEAD // WIDTH
        far = half + ending[at] if not steps else np.where(shared, WIDTH - 1, half + rank % (WIDTH - 1 - half))
        step = node * WIDTH + np.where(last, rank, np.where(near, rank // WIDTH, far))
        steps.append(np.full(size, -1, np.int32))
        steps[-1][at] = step
        on = ~last & ~(shared & (len(steps) > 1))
        at, last = at[on], near[on]
        found, node = np.unique(step[on], return_inverse=True)
        order = np.argsort(node, kind="stable")
        ends = runs(node[order])
        rank = np.empty(len(at), np.int64)
        rank[order] = np.arange(len(at)) - np.repeat(ends[:-1], np.diff(ends))
        node, nodes = node + nodes, nodes + len(found)
    return np.stack(steps)


def _codes(keys: np.ndarray, model: Model) -> np.ndarray:
    """Leaf of each word: its own or that of its ending."""
    at = np.searchsorted(model.words, keys).clip(max=len(model.words) - 1)
    return np.where(model.words[at] == keys, model.leaf[at], len(model.words) + (keys & np.uint64(ENDINGS - 1)).astype(np.int64))


def _features(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Hashes of each token's context: the last token, the last two, the second last and the third last."""
    place = np.arange(len(codes)) - np.repeat(np.cumsum(counts) - counts, counts)
    last = [np.where(place >= k, np.roll(codes, k) + 1, 0).astype(np.uint64) for k in (1, 2, 3)]
    seen = (last[0], last[0] << np.uint64(30) | last[1], last[1], last[2])
    return np.stack([mix64(x * np.uint64(FEATURES) + np.uint64(i)) >> np.uint64(32) for i, x in enumerate(seen)]).astype(np.int64)


def _choices(model: Model, features: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All branches taken on the way to the tokens' leaves: token, weight rows, node and branch."""
    steps = model.steps.take(codes, axis=1)
    level, token = np.nonzero(steps >= 0)
    node, branch = np.divmod(steps[level, token].astype(np.int64), WIDTH)
    return token, (features.take(token, axis=1) + node * 2654435761) % len(model.weights), node, branch


def _softmax(rows: np.ndarray, table: np.ndarray, prior: np.ndarray, node: np.ndarray) -> np.ndarray:
    """Probabilities of the branches of each ``node``, from its ``prior`` and the sum of the weight rows."""
    out = np.empty((len(node), WIDTH), np.float32)
    for a in range(0, len(node), PIECE):
        z = prior.take(node[a : a + PIECE], axis=0, out=out[a : a + PIECE], mode="clip")
        for r in rows[:, a : a + PIECE]:
            z += table.take(r, axis=0, mode="clip")
        np.exp(np.clip(z, -LARGEST, LARGEST, out=z), out=z)
        z /= (z @ np.ones(WIDTH, np.float32))[:, None]  # a product adds up short rows faster than sum()
    return out


def _sums(rows: np.ndarray, gradient: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct weight rows, most frequent first, how often each occurs and the sum of its gradients.

    Most rows occur once or a few times, so all first gradients are taken at once, then
    all second ones are added, and so on.
    """
    flat = np.sort(rows.ravel() << 32 | np.arange(rows.size))  # faster than argsort
    flat, source = flat >> 32, (flat & 0xFFFFFFFF) % rows.shape[1]
    ends = runs(flat)
    order = np.argsort(-np.diff(ends), kind="stable")
    start, n = ends[:-1][order], np.diff(ends)[order]
    total = gradient.take(source[start], axis=0, mode="clip")
    frequent = int(np.count_nonzero(n > FREQUENT))
    for i in range(frequent):
        total[i] = np.ones(n[i], np.float32) @ gradient.take(source[start[i] : start[i] + n[i]], axis=0, mode="clip")
    for k in range(1, int(n[frequent:].max(initial=1))):
        more = int(np.searchsorted(-n, -k))  # rows that occur more than k times
        total[frequent:more] += gradient.take(source[start[frequent:more] + k], axis=0, mode="clip")
    return flat[start], n, total


def _descend(table: np.ndarray, seen: np.ndarray, rows: np.ndarray, gradient: np.ndarray) -> None:
    """Moves each weight row against its mean gradient, less the more often the row has been seen."""
    row, n, total = _sums(rows, gradient)
    times = seen.take(row) + n.astype(np.float32)
    seen[row] = times
    total *= (RATE / (times + 20) ** np.float32(0.9)).astype(np.float32)[:, None]
    table[row] = np.subtract(table.take(row, axis=0), total, out=total)


def _train(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: Model = shared.value
        weights, seen, examples = model.weights.copy(), model.seen.copy(), 0
        for batch in slices(batches, limit=SLICE):
            keys, index, counts = _tokens(batch.column("text"))
            codes = _codes(keys, model)[index]
            features = _features(codes, counts)
            # neighbours are alike, so each step takes tokens from all over the slice
            steps = max(1, len(codes) // STEP)
            for i in range(steps):
                _, rows, node, branch = _choices(model, features[:, i::steps], codes[i::steps])
                p = _softmax(rows, weights, model.prior, node)
                p[np.arange(len(p)), branch] -= 1
                _descend(weights, seen, rows, p)
            examples += len(codes)
        if examples:
            change = np.column_stack([weights - model.weights, seen - model.seen]) * np.float32(examples)
            for i in range(0, len(change), BLOCK):
                yield pa.RecordBatch.from_pydict(
                    {"block": pa.array([i // BLOCK], pa.int32()), "examples": [examples], "change": pa.array([change[i : i + BLOCK].tobytes()], pa.binary())}
                )

    return run


def _add(key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, examples = None, 0
    for batch in batches:
        for n, change in zip(batch.column("examples").to_pylist(), batch.column("change")):
            change = np.frombuffer(change.as_py(), np.float32)
            total, examples = change.copy() if total is None else total + change, examples + n
    yield pa.RecordBatch.from_pydict({"block": pa.array([key[0].as_py()], pa.int32()), "examples": [examples], "change": pa.array([total.tobytes()], pa.binary())})


def _score(shared, space: float, ending_space: np.ndarray):
    model: Model | None = None

    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        nonlocal model
        model = model or shared.value
        known = answers["words"].combine_chunks().flatten().to_numpy().view(np.uint64)
        number = answers["counts"].combine_chunks().flatten().to_numpy()
        order = np.argsort(known)
        known, number = known[order], number[order]
        parts = []
        for batch in texts.combine_chunks().to_batches():
            for part in slices(iter([batch]), limit=SLICE):
                keys, index, counts = _tokens(part.column("text"))
                c = number[np.searchsorted(known, keys)]
                logs, c, codes = np.log10(c + SMOOTH)[index], c[index], _codes(keys, model)[index]
                features = _features(codes, counts)
                score = np.where(codes < len(model.words), 0.0, logs - ending_space[(codes - len(model.words)).clip(0)])
                for a in range(0, len(codes), SCORED_STEP):
                    token, rows, node, branch = _choices(model, features[:, a : a + SCORED_STEP], codes[a : a + SCORED_STEP])
                    p = _softmax(rows, model.weights, model.prior, node)[np.arange(len(token)), branch]
                    score[a : a + SCORED_STEP] += np.bincount(token, weights=np.log10(p.astype(float) + 1e-30))
                starts = np.cumsum(counts) - counts
                parts.append(
                    pa.table(
                        {
                            "doc": part.column("doc"),
                            "held_out": pc.invert(part.column("training")),
                            "n_tokens": counts,
                            "n_known": np.add.reduceat((c > 0).astype(np.int64), starts),
                            "base_score": np.add.reduceat(logs, starts) - counts * space,
                            "score": np.add.reduceat(score, starts),
                        }
                    )
                )
        return pa.concat_tables(parts) if parts else pa.table({c: [] for c in ("doc", "held_out", "n_tokens", "n_known", "base_score", "score")})

    return run


def _start(answers: DataFrame) -> tuple[Model, int, float, np.ndarray]:
    """The untrained model, which knows frequencies only; the number of tokens; and the logs of what
    counts are divided by: among all words, and among those of each ending that aren't frequent."""
    totals = [(r.words, r.counts) for r in answers.where("unit = -1").collect()]
    sums, kinds = (np.sum([t[i] for t in totals] or [[0] * ENDINGS], 0) for i in (0, 1))
    top = answers.where("unit = -2").select("words", "counts").toArrow()
    words, number = (top[c].combine_chunks().flatten().to_numpy() for c in ("words", "counts"))
    order = np.lexsort((words, -number, words != int(END)))[: max(HEAD, _growing(sums.sum()))]
    words, number = (words[order].view(np.uint64), number[order].astype(float)) if len(order) else (np.array([END]), np.zeros(1))
    ending = (words & np.uint64(ENDINGS - 1)).astype(np.int64)
    rest = sums - np.bincount(ending, weights=number, minlength=ENDINGS)
    rest_kinds = kinds - np.bincount(ending, weights=number > 0, minlength=ENDINGS)
    steps = _tree(ending)
    taken = steps >= 0
    weight = np.broadcast_to(np.concatenate([number, rest]) + SMOOTH, steps.shape)[taken]
    prior = np.bincount(steps[taken], weights=weight, minlength=(steps.max() // WIDTH + 1) * WIDTH).reshape(-1, WIDTH)
    with np.errstate(divide="ignore"):
        prior = np.maximum(np.log(prior) - np.log(prior.sum(1, keepdims=True)), -1e4).astype(np.float32)
    rows = max(ROWS, _growing(sums.sum()))
    leaf = np.argsort(words)
    model = Model(words[leaf], leaf, steps, prior, np.zeros((rows, WIDTH), np.float32), np.zeros(rows, np.float32))
    return model, int(sums.sum()), np.log10(sums.sum() + SMOOTH * (kinds.sum() + 1)), np.log10(rest + SMOOTH * (rest_kinds + 1))


def score_texts(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Trains on nine tenths of the documents and scores all.

    Texts are lower-cased (A-Z) and split at white space; an end token closes each. Documents
    whose ``crc32(doc_id) mod 10`` is 0 are held out. Returns, per row of ``docs``:
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by word frequency) and ``score`` (by the model). A null text is
    empty; a null id is trained on or held out like an empty one. Rows that repeat in id and text
    each count, in training and in the result.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63))).alias("doc"), F.xxhash64(body).alias("mark"), body.alias("text"), _in_training(F.col(doc_id)).alias("training"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n_units, buckets = max(partitions(spark), -(-size // UNIT)), exchange.buckets(docs)
    units = rows.withColumn("unit", F.pmod(F.xxhash64("doc", "mark"), F.lit(n_units)).cast("int"))
    units = units.repartition(n_units, "unit")

    asked = units.sortWithinPartitions("unit").mapInArrow(_ask(buckets), f"bucket int, {COUNTS}")
    answers = saved(asked.groupBy("bucket").applyInArrow(_answer(buckets), COUNTS), "word-counts")
    model, train_tokens, space, ending_space = _start(answers)
    turns = max(2, (train_tokens // TURN).bit_length())
    tasks = max(1, train_tokens // (turns * SHARE * len(model.weights)))
    for turn in range(turns):
        texts = rows.where(F.col("training") & (F.pmod(F.xxhash64("mark", "doc"), F.lit(turns)) == turn)).select("text").coalesce(tasks)
        changes = texts.mapInArrow(_train(spark.sparkContext.broadcast(model)), "block int, examples bigint, change binary")
        blocks = changes.groupBy("block").applyInArrow(_add, "block int, examples bigint, change binary").orderBy("block").collect()
        if blocks:
            change = np.concatenate([np.frombuffer(b.change, np.float32) / np.float32(b.examples) for b in blocks]).reshape(-1, WIDTH + 1)
            model = model._replace(weights=model.weights + change[:, :WIDTH], seen=model.seen + change[:, WIDTH])
    score = _score(spark.sparkContext.broadcast(model), space, ending_space)
    scored = units.groupBy("unit").cogroup(answers.where("unit >= 0").groupBy("unit")).applyInArrow(score, SCORED)
    back = F.when(F.col("doc") != -(1 << 63), F.col("doc")).alias(doc_id)
    return scored.select(back, "held_out", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"), "base_score", "score")
