"""Packing tokenized documents into as few sequences as possible.

Documents become token ids, longer ones are cut, and the pieces are packed by
best-fit decreasing in partitions. A bound from dual feasible functions tells
how many sequences a partition needs at least. Where that many were used, only
sequences under half full are opened again; elsewhere every sequence with a gap
is. Their pieces are exchanged between the partitions and packed anew, until
they fit into one partition or packing them again gains nothing.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailcast.llm.arrays import slices
from retailcast.llm.tables import saved

#: Tokens of a sequence.
SIZE = 2048
#: Id that ends each document.
END = 0
#: Mean number of pieces that one task packs.
PART = 100_000
#: A sequence filled to this share has no gap worth another try.
FULL = 0.995
#: Most rounds of exchange; each leaves far fewer pieces.
ROUNDS = 6
#: Most words whose ids a Python worker remembers.
REMEMBERED = 600_000

#: How the vocabulary's tokenizer splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


class WordIds(dict):
    """Token ids, as little-endian bytes, of words after a space; filled as words come up."""

    def __init__(self, vocabulary: dict[str, int], special: dict[str, int]):
        import tiktoken

        super().__init__()
        # byte-level vocabularies write each byte as a printable character: itself, or the next free one from 256
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}
        ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if all(c in byte for c in token)}
        self.special = list(special)
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = self.ids(f" {word}")
        return found

    def document(self, text: str) -> bytes:
        """Ids of a whole text. A word's ids don't depend on the others, except
        where a space stands between white space or before a special token; such texts are encoded whole."""
        if re.search(r"\s (?:\s|$)", text) or any(s in text for s in self.special):
            return self.ids(text)
        first, *words = text.split(" ")
        return self.ids(first) + b"".join(map(self.__getitem__, words))


@lru_cache(1)
def _words(tokenizer: str) -> WordIds:
    model = json.loads(tokenizer)
    special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
    return WordIds({k: v for k, v in model["model"]["vocab"].items() if k not in special}, special)


def _tokenize(tokenizer, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(tokenizer.value)
        for batch in slices(batches):
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = memoryview(words.document(text or "") + END.to_bytes(4, "little"))
                n = len(ids) // 4
                cuts = [0, *range(n % size or size, n + 1, size)]
                rows += [(doc, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            columns = list(zip(*rows))
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def pieces(docs: DataFrame, tokenizer_path: str, size: int = SIZE) -> DataFrame:
    """Token pieces of every document: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    ``tokenizer_path`` names a byte-level BPE file whose ids follow the order of its
    merges. Documents of more than ``size`` tokens are cut so that only the first
    piece may be shorter. A text that spells out a special token gets that token's id. A null text is
    empty; repeated rows are cut and packed like all others.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_tokenize(tokenizer, size), PIECES)


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: sequence and offset of each piece."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_: list[list[int]] = [[] for _ in range(size + 1)]  # sequences by room left
    rooms, n = 0, 0  # bit r is set if a sequence has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fits = rooms >> need
        if fits:
            room = need + (fits & -fits).bit_length() - 1
            k = open_[room].pop()
            if not open_[room]:
                rooms ^= 1 << room
        else:
            room, k, n = size, n, n + 1
        sequence[i], offset[i] = k, size - room
        if left := room - need:
            open_[left].append(k)
            rooms |= 1 << left
    return sequence, offset


def fewest(lengths: np.ndarray, size: int) -> int:
    """A lower bound on the number of sequences.

    For each threshold t up to half the size, the dual feasible function counts
    pieces longer than ``size - t`` as whole sequences, drops those under t
    and leaves the others as they are.
    """
    count = np.bincount(lengths, minlength=size + 1)
    tokens = np.cumsum(count * np.arange(size + 1))
    number = np.cumsum(count)
    t = np.arange(1, size // 2 + 1)
    middle = tokens[size - t] - tokens[t - 1]
    return int(max((number[-1] - number[size - t] - (-middle // size)).max(), -(-tokens[-1] // size)))


def _pack(size: int, turn: int, final: bool):
    def run(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        sequence, offset = best_fit(lengths, size)
        filled = np.bincount(sequence, weights=lengths)
        enough = size / 2 if len(filled) == fewest(lengths, size) else FULL * size
        number = sequence + (turn << 58) + (table["part"][0].as_py() << 28)
        return (
            table.append_column("sequence_id", pa.array(number))
            .append_column("offset", pa.array(offset))
            .append_column("done", pa.array(np.full(len(lengths), True) if final else (filled >= enough)[sequence]))
        )

    return run


def pack(cut: DataFrame, size: int = SIZE, part: int = PART) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` of at most ``size``.

    Sequences are filled from 0 without gaps. An empty table gives an empty result.
    """
    names = cut.columns
    left, done, before = saved(cut, "pieces"), None, None
    for turn in range(ROUNDS):
        count = left.count()
        parts = max(1, -(-count // part))
        # pieces that were packed again to no avail stay as they are
        final = parts == 1 or turn == ROUNDS - 1 or (before is not None and count > 0.9 * before)
        dealt = left.withColumn("part", F.pmod(F.xxhash64(F.lit(turn), *names), F.lit(parts)))
        schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in dealt.schema)}, sequence_id bigint, offset bigint, done boolean"
        packed = saved(dealt.groupBy("part").applyInArrow(_pack(size, turn, final), schema), "packed")
        kept = packed.where("done").select(*names, "sequence_id", "offset")
        done = kept if done is None else done.union(kept)
        if final:
            break
        left, before = packed.where("not done").select(*names), count
    return done
