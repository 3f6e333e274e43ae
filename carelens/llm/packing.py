"""Packing tokenised documents into fixed-length training sequences by bin completion."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from carelens.llm.words import small_batches
from carelens.sources.checkpoints import saved

#: How the byte-level vocabulary splits text before merging, and the one special token that texts may hold.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


@cache
def _encoding(folder: str) -> tiktoken.Encoding:
    """The vocabulary of byte_bpe_50k.json in a faster tokeniser: the same ids.

    The file writes a byte as the character of its number where that is
    printable, and all other bytes, in order, as the characters from 256 on.
    """
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + place): byte for place, byte in enumerate(others)}
    ranks = {bytes(map(byte_of.get, token)): rank for token, rank in vocabulary.items() if token not in SPECIAL}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


@cache
def _tokenizer(folder: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def _token_ids(text: str, folder: str) -> np.ndarray:
    try:
        return _encoding(folder).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # a run of blanks too long for its pattern matcher
        return np.array(_tokenizer(folder).encode(text, add_special_tokens=False).ids)


def token_pieces(
    docs: DataFrame, length: int = 2048, end_id: int = 0, tokenizer_dir: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Token ids of every whole text and an end id, in pieces of at most ``length``.

    Only documents longer than ``length`` are cut; their first piece takes the
    remainder, so that all others are full. One row per piece: ``doc_id``,
    ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for, ``ids``
    (little-endian 32-bit numbers). ``tokenizer_dir`` defaults to the executors'
    TOKENIZER_DIR.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
        for batch in small_batches(batches, "text"):
            rows = []
            for document, text in enumerate(batch.column("text").to_pylist()):
                ids = np.append(_token_ids(text or "", folder), end_id).astype("<u4")
                edges = [0, *range((len(ids) - 1) % length + 1, len(ids) + 1, length)]
                for piece, (start, end) in enumerate(zip(edges, edges[1:])):
                    data = ids[start:end].tobytes()
                    rows.append((document, piece, start, end - start, crc32(data), data if with_ids else None))
            document, *columns, ids = zip(*rows)
            arrays = [batch.column("doc_id").take(pa.array(document)), *(pa.array(x, pa.int64()) for x in columns)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                arrays, names = [*arrays, pa.array(ids, pa.binary())], [*names, "ids"]
            arrays[1] = arrays[1].cast(pa.int32())
            yield pa.record_batch(arrays, names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


class Stock:
    """How many items of each length are left, with bit sets that find lengths and pairs of lengths at once."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.capacity = capacity
        self.counts = np.bincount(lengths, minlength=capacity + 1).tolist()
        self.bits = sum(1 << size for size, count in enumerate(self.counts) if count)
        self.mirrored = sum(1 << (capacity - size) for size, count in enumerate(self.counts) if count)

    def move(self, size: int, by: int) -> None:
        before, self.counts[size] = self.counts[size], self.counts[size] + by
        if not before or not self.counts[size]:
            self.bits ^= 1 << size
            self.mirrored ^= 1 << (self.capacity - size)

    def largest(self, room: int) -> int:
        """The largest length that fits, 0 if none."""
        return max((self.bits & ((2 << room) - 1)).bit_length() - 1, 0)

    def pair(self, total: int) -> int:
        """The larger of two lengths that add up to ``total``, 0 if there are none."""
        both = self.bits & (self.mirrored >> (self.capacity - total))
        size = both.bit_length() - 1
        if 2 * size == total and self.counts[size] < 2:
            return 0
        return max(size, 0)


def fillings(stock: Stock, room: int, branches: int) -> Iterator[tuple[int, ...]]:
    """Undominated ways to fill ``room``, tightest first, ``branches`` at most.

    Whatever fits inside the largest single item that fits is dominated by it,
    so other fillings have to be fuller than that item.
    """
    single = stock.largest(room)
    if not single:
        yield ()
        return
    if single == room:
        yield (single,)
        return
    stock.move(single, -1)
    second = stock.largest(room - single)
    if second and single + second < room and stock.largest(room - single - second):
        rest = [(single, *more) for more in fillings(stock, room - single, branches)]
    else:
        rest = [(single, second)] if second else [(single,)]
    stock.move(single, 1)
    fullest = sum(rest[0])
    for total in range(room, max(fullest, single), -1):
        if branches > 1 and (size := stock.pair(total)):
            yield (size, total - size)
            branches -= 1
    yield from rest[:branches]


def every_filling(stock: Stock, room: int) -> Iterator[tuple[int, ...]]:
    """All undominated ways to fill ``room``, the most promising first.

    Between two results the stock may change, if it is as before when the next one is asked for.
    """
    first = list(fillings(stock, room, 3))
    yield from first
    sizes = [size for size in range(room, 0, -1) if stock.counts[size]]
    left = {size: stock.counts[size] for size in sizes}
    known, single = {tuple(sorted(one, reverse=True)) for one in first}, sizes[0] if sizes else 0

    def extend(chosen: tuple[int, ...], begin: int, room: int) -> Iterator[tuple[int, ...]]:
        for at in range(begin, len(sizes)):
            size = sizes[at]
            if size <= room and left[size]:
                left[size] -= 1
                yield from extend((*chosen, size), at, room - size)
                left[size] += 1
        if not any(size <= room and left[size] for size in reversed(sizes)):
            yield chosen

    for chosen in extend((), 0, room):
        if sum(chosen) > single and chosen not in known:
            yield chosen


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Longest first, each into the fullest sequence that still has room."""
    bins: list[list[int]] = []
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0
    for size in np.sort(lengths)[::-1].tolist():
        above = open_rooms >> size
        if above:
            room = size + (above & -above).bit_length() - 1
            number = rooms[room].pop()
            if not rooms[room]:
                open_rooms ^= 1 << room
        else:
            room, number = capacity, len(bins)
            bins.append([])
        bins[number].append(size)
        if room > size:
            rooms[room - size].append(number)
            open_rooms |= 1 << (room - size)
    return bins


def complete_bins(lengths: np.ndarray, capacity: int, most_steps: int = 20_000) -> list[list[int]]:
    """Pack lengths into as few bins as the search finds, by branch and bound over bin completions.

    Each step takes the largest item left and tries the undominated fillings of
    the room around it. The best-fit packing is the first incumbent; a branch
    is dropped once its waste shows that it can't save a bin. The search ends
    at the bound given by the total length, or after ``most_steps`` further
    steps, with the best packing found.
    """
    best = best_fit(lengths, capacity)
    total = int(lengths.sum())
    least = max(-(-total // capacity), int((2 * lengths > capacity).sum()))
    stock, bins, wasted = Stock(lengths, capacity), [], 0
    choices: list[Iterator[tuple[int, ...]]] = []
    steps = 0
    while len(best) > least and steps < most_steps + len(best):
        allowed = (len(best) - 1) * capacity - total
        largest = stock.largest(capacity)
        if not largest and wasted <= allowed:
            best = [list(one) for one in bins]
            continue
        if largest and wasted <= allowed:
            stock.move(largest, -1)
            choices.append(every_filling(stock, capacity - largest))
            bins.append((largest,))
        else:
            if not bins:
                break
            wasted -= _take_back(stock, bins, capacity)
        while choices and (filling := next(choices[-1], None)) is None:
            choices.pop()
            stock.move(bins.pop()[0], 1)
            if bins:
                wasted -= _take_back(stock, bins, capacity)
        if not choices:
            break
        for size in filling:
            stock.move(size, -1)
        bins[-1] = (bins[-1][0], *filling)
        wasted += capacity - sum(bins[-1])
        steps += 1
    return best


def _take_back(stock: Stock, bins: list[tuple[int, ...]], capacity: int) -> int:
    """Return the filling of the last bin to the stock, leaving its largest item; gives the waste it had."""
    waste = capacity - sum(bins[-1])
    for size in bins[-1][1:]:
        stock.move(size, 1)
    bins[-1] = bins[-1][:1]
    return waste


def pack_pieces(pieces: DataFrame, capacity: int = 2048, group_rows: int = 100_000) -> DataFrame:
    """Give every row a place: ``sequence_id`` and ``offset``, gapless from 0 within a sequence.

    ``pieces`` needs ``length`` (1 to ``capacity``); its other columns and
    repeated rows stay. Rows are dealt evenly into groups of about
    ``group_rows``, which are packed in parallel; a group loses less than one
    sequence against packing everything at once. The search for fewer sequences
    ends where the total length allows no fewer, or after a fixed number of
    steps, with the best packing found until then.
    """
    pieces = saved(pieces)
    groups = -(-pieces.count() // group_rows) or 1

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy()
        bins = complete_bins(lengths, capacity)
        sizes = np.array([size for one in bins for size in one])
        numbers = np.repeat(np.arange(len(bins)), [len(one) for one in bins])
        ends = np.cumsum(sizes)
        offsets = ends - sizes
        offsets -= np.repeat(offsets[np.flatnonzero(np.diff(numbers, prepend=-1))], [len(one) for one in bins])
        rows, places = np.argsort(lengths, kind="stable"), np.argsort(sizes, kind="stable")
        sequence, offset = np.empty(len(group), np.int64), np.empty(len(group), np.int64)
        sequence[rows] = numbers[places] * groups + int(group["packing_group"].iloc[0])
        offset[rows] = offsets[places]
        return group.drop(columns="packing_group").assign(sequence_id=sequence, offset=offset)

    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in pieces.schema)
    return (
        pieces.withColumn("packing_group", F.pmod(F.monotonically_increasing_id(), F.lit(groups)))
        .groupBy("packing_group")
        .applyInPandas(pack, f"{schema}, sequence_id long, offset long")
    )
