"""SimHash near-duplicates, found with a hierarchical index over fingerprints in Gray order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh64_intdigest

from carelens.llm.components import components
from carelens.llm.tables import in_bounded_groups
from carelens.llm.words import small_batches
from carelens.sources.checkpoints import saved

BITS = 64
FANOUT = 16


def fingerprint(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """The SimHash of a text: each bit is 1 where it is set in over half of the hashes of its word shingles.

    A-Z count as a-z, shingles count as often as they occur, a text with fewer
    words is one shingle, and one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    spans = list(zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()))
    totals = np.zeros(BITS, np.int64)
    for i in range(0, len(spans), 1 << 14):
        hashes = np.array([xxh64_intdigest(joined[a:b], seed) for a, b in spans[i : i + (1 << 14)]], "<u8")
        totals += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * totals > len(spans), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, code): the fingerprint of every whole text as a signed long."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            codes = np.array([fingerprint(text, shingle_words) for text in batch.column("text").to_pylist()], np.uint64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(codes.view(np.int64))], ["doc_id", "code"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, code long")


class GrayIndex:
    """Fingerprints in Gray order under a tree of masked bit patterns.

    Neighbours in Gray order share many bits. An inner node keeps the bits that
    all codes below it share; a query that differs from these in more bits than
    allowed can't match any of them, so the whole group is left out.
    """

    def __init__(self, codes: np.ndarray, exact: int):
        """``exact``: a mask of bits in which matches must not differ at all; they lead the order."""
        rank = codes.copy()
        for shift in (1, 2, 4, 8, 16, 32):
            rank ^= rank >> np.uint64(shift)
        self.order = np.argsort(rank, kind="stable")
        self.codes = codes[self.order]
        self.exact = np.uint64(exact)
        ones, zeros = self.codes, ~self.codes
        self.levels = [(ones, np.full(len(ones), 2**64 - 1, np.uint64))]
        while len(ones) > FANOUT:
            cuts = np.arange(0, len(ones), FANOUT)
            ones, zeros = np.bitwise_and.reduceat(ones, cuts), np.bitwise_and.reduceat(zeros, cuts)
            self.levels.append((ones, ones | zeros))

    def links(self, most_bits: int, queries_at_once: int = 2048) -> np.ndarray:
        """For every code, in the order given, the position of the first code of its linked group.

        Links that only join what is already joined aren't followed, so a
        group of n alike codes doesn't cost n * n comparisons of its members.
        """
        codes, n = self.codes, len(self.codes)
        alike = (np.bitwise_count(codes[1:] ^ codes[:-1]) <= most_bits) & ((codes[1:] ^ codes[:-1]) & self.exact == 0)
        group = np.concatenate(([0], np.cumsum(~alike)))
        low, high = [group], [group]
        while len(low) < len(self.levels):
            cuts = np.arange(0, len(low[-1]), FANOUT)
            low.append(np.minimum.reduceat(low[-1], cuts))
            high.append(np.maximum.reduceat(high[-1], cuts))
        parent = np.arange(group[-1] + 1)

        def root(x: int) -> int:
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        for start in range(0, n, queries_at_once):
            top = len(self.levels) - 1
            block = np.arange(start, min(start + queries_at_once, n))
            query, node = np.repeat(block, len(self.levels[top][0])), np.tile(np.arange(len(self.levels[top][0])), len(block))
            for level in range(top, -1, -1):
                ones, mask = self.levels[level]
                differing = (codes[query] ^ ones[node]) & mask[node]
                joined = (low[level][node] == group[query]) & (high[level][node] == group[query])
                near = (np.bitwise_count(differing) <= most_bits) & (differing & self.exact == 0) & ~joined
                query, node = query[near], node[near]
                if level:
                    below = len(self.levels[level - 1][0])
                    query, node = np.repeat(query, FANOUT), (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                    query, node = query[node < below], node[node < below]
            for a, b in np.unique(np.stack((group[query], group[node]), axis=1), axis=0):
                a, b = root(a), root(b)
                parent[max(a, b)] = min(a, b)
        roots = np.array([root(x) for x in range(len(parent))])
        first = np.searchsorted(group, roots[group])
        result = np.empty(n, np.int64)
        result[self.order] = self.order[first]
        return result


def simhash_groups(docs: DataFrame, shingle_words: int = 3, most_bits: int = 3, group_rows: int = 50_000) -> DataFrame:
    """(doc_id, code, component_id) per document: its fingerprint and the smallest document id reachable by links.

    Fingerprints link at ``most_bits`` or fewer differing bits. Of
    ``most_bits + 1`` equal parts of such a pair's bits, at least one is the
    same in both; for each part, the distinct fingerprints that share its value
    are searched together through a :class:`GrayIndex`, a bounded number at a
    time. Copies share one fingerprint and cost nothing more. Texts without
    words have fingerprint 0; documents without an id are left out; repeated
    rows stay.
    """
    codes = saved(fingerprints(docs.where("doc_id IS NOT NULL"), shingle_words))
    distinct = codes.groupBy("code").agg(F.min("doc_id").alias("first_id"))
    edges = [BITS * i // (most_bits + 1) for i in range(most_bits + 2)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    signed = [mask - 2**64 if mask >= 2**63 else mask for mask in masks]
    total = distinct.count()
    shards = max(1, total // group_rows)
    parts = F.array(*[
        F.struct(F.lit(i).alias("part"), F.pmod(F.xxhash64(F.col("code").bitwiseAND(F.lit(mask))), F.lit(shards)).alias("shard"))
        for i, mask in enumerate(signed)
    ])
    rows = distinct.select("code", "first_id", F.inline(parts))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        mask = masks[group["part"].iloc[0]]
        # The exact bits are moved to the top, so that they lead the Gray order.
        shift = np.uint64(BITS - mask.bit_length())
        values = group["code"].to_numpy().view(np.uint64)
        values = (values << shift) | (values >> (np.uint64(BITS) - shift)) if shift else values
        first = GrayIndex(values, (mask << int(shift)) & (2**64 - 1)).links(most_bits)
        ids = group["first_id"].to_numpy()
        linked = first != np.arange(len(first))
        return pd.DataFrame({"one": ids[linked], "other": ids[first[linked]]})

    links = (
        in_bounded_groups(rows, ["part", "shard"], "code", group_rows)
        .groupBy("part", "shard", "first_block", "second_block")
        .applyInPandas(search, "one long, other long")
    )
    grouped = (
        distinct.join(components(links).withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("code", F.coalesce("component_id", "first_id").alias("component_id"))
    )
    return codes.join(grouped, "code").select("doc_id", "code", "component_id")
