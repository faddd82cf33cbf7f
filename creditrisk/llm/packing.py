"""Packing tokenised documents into fixed-length training sequences by bin completion.

A document longer than a sequence is cut into whole sequences and one shorter first piece.
What is left to pack is a multiset of at most ``capacity - 1`` different lengths, which makes
a branch-and-bound search cheap: take the longest piece left, enumerate the undominated ways
to fill the rest of its sequence, try the least wasteful first, and give up a branch as soon
as its waste rules out fewer sequences than the best packing known, at first best fit. A first
search tries a few quickly built fillings for each sequence, a second one all of them.

Pieces are packed in groups of some thousand, dealt out evenly over the tasks. A group wastes
about one sequence at most, so the total stays within a few in ten thousand of one big search.
"""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditrisk.llm.text import documents, parts
from creditrisk.session import ship_package
from creditrisk.sources.sinks import materialise

CAPACITY = 1024
END_ID = 2
VOCABULARY = "byte_bpe_50k.tiktoken"
GROUP_PIECES = 16_384
#: Steps of each search in one group before it settles for the best packing found.
MAX_STEPS = 20_000
#: Fillings tried for one sequence in the first search.
MAX_FILLINGS = 6
#: How the vocabulary's byte-pair encoding splits text.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

Filling = tuple[int, ...]


@lru_cache(maxsize=2)
def load_tokenizer(folder: str):
    """The byte-level vocabulary of ``folder``; strings of special tokens count as ordinary text."""
    import tiktoken

    with open(os.path.join(folder, VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of each piece: whole sequences, after a shorter first piece if need be."""
    first = length % capacity or min(length, capacity)
    return [(0, first), *((start, capacity) for start in range(first, length, capacity))]


def token_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Each document's token ids and ``end_id``, cut into pieces of at most ``capacity``.

    Null and empty texts are the end token alone. ``with_ids`` adds the ids themselves.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_tokenizer(tokenizer_dir).encode_ordinary
        for batch in batches:
            for part in parts(batch.column(1)):
                rows = []
                for row, text in enumerate(part.texts(), part.first):
                    ids = np.array([*encode(text.decode("utf-8", "replace")), end_id], "<u4")
                    for piece, (start, length) in enumerate(cut(len(ids), capacity)):
                        own = ids[start : start + length]
                        rows.append((row, piece, start, length, zlib.crc32(own.tobytes()), *([own.astype(np.int32)] if with_ids else [])))
                row, piece, start, length, crc, *ids = zip(*rows, strict=True)
                columns = [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
                columns += [pa.array(list(x), pa.list_(pa.int32())) for x in ids]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: len(columns)])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def best_fit(lengths: Counter, capacity: int) -> list[tuple[Filling, int]]:
    """Best fit decreasing: each length into the fullest sequence that still has room."""
    room: dict[int, list[list[int]]] = {capacity: []}
    open_rooms, bins = 0, []  # bit r is set while a sequence has room r
    for length in sorted(lengths, reverse=True):
        for _ in range(lengths[length]):
            fitting = open_rooms >> length
            if fitting:
                left = length + (fitting & -fitting).bit_length() - 1
                own = room[left].pop()
                if not room[left]:
                    open_rooms ^= 1 << left
            else:
                left, own = capacity, []
                bins.append(own)
            own.append(length)
            left -= length
            room.setdefault(left, []).append(own)
            if left:
                open_rooms |= 1 << left
    return list(Counter(map(tuple, bins)).items())


def fillings(counts: np.ndarray, capacity: int) -> list[tuple[int, Filling]]:
    """Waste and lengths of some good ways to fill a sequence around the longest piece, least waste first.

    Each available length is tried as the second piece, and the room after it goes to the
    longest that fits, again and again. A filling is dominated, and left out, if one of its
    pieces could be swapped for a longer one that still fits.
    """
    lengths = np.flatnonzero(counts)
    longest = int(lengths[-1])
    fits = np.zeros(capacity + 1, np.int64)  # the longest available length up to each room
    fits[lengths] = lengths
    np.maximum.accumulate(fits, out=fits)
    second = lengths[lengths <= capacity - longest][::-1]
    if not len(second):
        return [(capacity - longest, (longest,))]
    chosen, room = [second], capacity - longest - second
    while (more := fits[room]).any():
        chosen.append(more)
        room = room - more
    table = np.column_stack(chosen)
    found, seen = [], set()
    for i in np.argsort(room, kind="stable"):
        filling = (longest, *sorted((int(x) for x in table[i] if x), reverse=True))
        waste = int(room[i])
        if filling in seen or any(fits[min(x + waste, capacity)] > x for x in filling[1:]):
            continue
        seen.add(filling)
        if all(n <= counts[x] for x, n in Counter(filling).items()):
            found.append((waste, filling))
            if not waste or len(found) == MAX_FILLINGS:
                break
    if not found:  # too few of each length: fill with what there is
        rest, filling, waste = counts.copy(), [longest], capacity - longest
        rest[longest] -= 1
        while len(fit := np.flatnonzero(rest[: waste + 1])):
            filling.append(int(fit[-1]))
            rest[fit[-1]] -= 1
            waste -= int(fit[-1])
        found.append((waste, tuple(filling)))
    return found


def is_dominated(filling: Filling, waste: int, free: int) -> bool:
    """Whether some pieces of ``filling``, or none, could make way for one longer or as long, of the lengths set in ``free``."""
    one, more = 0, 0  # bit t is set if one piece, or several, have length t together
    for x in filling:
        more |= (more | one) << x
        one |= 1 << x
    return bool(more & free) or any((more | one | 1) << w & free for w in range(1, waste + 1))


def all_fillings(counts: np.ndarray, capacity: int) -> Iterator[tuple[int, Filling | None]]:
    """Waste and lengths of every way to fill a sequence around the longest piece, least waste first.

    A filling is dominated if some of its pieces could be swapped for a single one that is
    longer or as long and still fits: what is left is then easier to pack. Dominated fillings
    come as None, so that the search can count the work.
    """
    lengths = np.flatnonzero(counts)
    longest = int(lengths[-1])
    room = capacity - longest
    left = dict(zip(lengths.tolist(), counts[lengths].tolist(), strict=True))
    left[longest] -= 1
    if left.get(room):  # dominates all others
        yield 0, (longest, room)
        return
    short = [x for x, n in left.items() if n and x <= room]
    sums = [1]  # bit t of sums[k] is set if pieces of the k shortest lengths add up to t
    for x in short:
        reached, n, step = sums[-1], min(left[x], room // x), 1
        while n:
            step = min(step, n)
            reached |= reached << step * x
            n, step = n - step, 2 * step
        sums.append(reached & (2 << room) - 1)

    def adding_up(total: int, k: int) -> Iterator[Filling]:
        if not total:
            yield ()
        for i in range(bisect_right(short, total, hi=k) - 1, -1, -1):
            if not sums[i + 1] >> total & 1:
                return
            for n in range(min(left[short[i]], total // short[i]), 0, -1):
                if sums[i] >> total - n * short[i] & 1:
                    for rest in adding_up(total - n * short[i], i):
                        yield (short[i],) * n + rest

    available = sum(1 << x for x in short)
    for total in range(room, -1, -1):
        if sums[-1] >> total & 1:
            for filling in [(total,)] if left.get(total) else adding_up(total, len(short)):
                used_up = sum(1 << x for x, n in Counter(filling).items() if n == left[x])
                yield room - total, None if is_dominated(filling, room - total, available ^ used_up) else (longest, *filling)


def complete_bins(lengths: Counter, capacity: int = CAPACITY, max_steps: int = MAX_STEPS) -> list[tuple[Filling, int]]:
    """Fillings and how often each is used, for as few sequences as the searches find."""
    best = best_fit(lengths, capacity)
    for ways in (fillings, all_fillings):
        best = search(lengths, capacity, max_steps, best, ways)
    return best


def search(lengths: Counter, capacity: int, max_steps: int, best: list[tuple[Filling, int]], ways: Callable) -> list[tuple[Filling, int]]:
    """``best``, or a packing in fewer sequences if one turns up; ``ways`` lists the fillings to try for a sequence."""
    used = sum(n for _, n in best)
    total = sum(x * n for x, n in lengths.items())
    least = max(-(-total // capacity), sum(n for x, n in lengths.items() if 2 * x > capacity))
    counts = np.zeros(capacity + 1, np.int64)
    for x, n in lengths.items():
        counts[x] = n
    path: list[tuple[Filling, int]] = []
    waste, steps = 0, 0
    open_nodes = [iter(ways(counts, capacity))] if total else []
    while open_nodes and used > least and steps < max_steps:
        steps += 1
        option = next(open_nodes[-1], None)
        if option is None or waste + option[0] > (used - 1) * capacity - total:  # later ones waste more
            open_nodes.pop()
            if path:
                filling, times = path.pop()
                waste -= times * (capacity - sum(filling))
                for x in filling:
                    counts[x] += times
            continue
        lost, filling = option
        if filling is None:
            continue
        times = min(int(counts[x]) // n for x, n in Counter(filling).items())
        if lost:  # repeat only as far as the bound allows
            times = min(times, max(1, ((used - 1) * capacity - total - waste) // lost))
        path.append((filling, times))
        waste += times * lost
        for x in filling:
            counts[x] -= times
        if counts.any():
            open_nodes.append(iter(ways(counts, capacity)))
        else:
            best, used = list(path), sum(n for _, n in path)
            open_nodes.append(iter(()))
    return best


def place(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for every piece of the given lengths."""
    order = np.argsort(lengths, kind="stable")
    values, first = np.unique(lengths[order], return_index=True)
    free = dict(zip(values.tolist(), first.tolist(), strict=True))
    sequence, offset, number = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for filling, times in complete_bins(Counter(lengths.tolist()), capacity):
        at = 0
        for length in filling:
            rows = order[free[length] : free[length] + times]
            free[length] += times
            sequence[rows], offset[rows] = np.arange(number, number + times), at
            at += length
        number += times
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to stored pieces; only ``length`` decides.

    A piece as long as a sequence is one by itself. The numbering of rows that deals out the
    groups needs a stored table, so that a task that runs again sees the same rows.
    """
    ship_package(pieces.sparkSession)
    numbered = pieces.withColumn("_row", F.monotonically_increasing_id())
    short = numbered.where(F.col("length") < capacity)
    groups = max(1, -(-short.count() // group_pieces))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_row", ignore_index=True)
        sequence, offset = place(rows["length"].to_numpy(), capacity)
        return rows.drop(columns=["_row", "_group"]).assign(sequence_id=sequence * groups + rows["_group"], offset=offset)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    packed = short.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups))).groupBy("_group").applyInPandas(pack, schema)
    whole = numbered.where(F.col("length") == capacity).select(*pieces.columns, (-1 - F.col("_row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(whole)


def pack_documents(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Where each piece of each document goes: one row per piece. Repeated rows are packed as often as they occur.

    ``with_ids`` adds each piece's token ids, which the packing itself doesn't move.
    """
    if not with_ids:
        return pack_pieces(materialise(token_pieces(docs, tokenizer_dir, capacity), "token-pieces"), capacity)
    numbered = token_pieces(docs, tokenizer_dir, capacity, with_ids=True).withColumn("piece_row", F.monotonically_increasing_id())
    stored = materialise(numbered, "token-pieces")
    return pack_pieces(stored.drop("ids"), capacity).join(stored.select("piece_row", "ids"), "piece_row").drop("piece_row")


def packed_sequences(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY) -> DataFrame:
    """The sequences themselves: ``sequence_id`` and the token ``ids`` in place."""
    placed = pack_documents(docs, tokenizer_dir, capacity, with_ids=True)
    in_place = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.flatten(F.transform(in_place, lambda p: p["ids"])).alias("ids"))


def packed_document_pieces(spark: SparkSession, table_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with the vocabulary in TOKENIZER_DIR."""
    return pack_documents(documents(spark, table_dir), os.environ["TOKENIZER_DIR"])
