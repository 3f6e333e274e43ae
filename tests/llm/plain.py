"""Plain one-machine versions of the corpus operators, written for clarity: the tests compare results with these."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
from xxhash import xxh64_intdigest

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def covered(size: int, starts: list[int], window: int) -> set[int]:
    return {at for start in starts for at in range(start, min(start + window, size))}


def measures(text: str | None) -> tuple[int, int, int, int, int]:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)"""
    found = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    windows = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
    counts = Counter(windows)
    starts = [i for i, window in enumerate(windows) if counts[window] > 1]
    return (
        len(found),
        sum(map(len, found)),
        sum(c in "#*$%&|<>" for c in text or ""),
        len(lines) - len(set(lines)),
        len(covered(len(found), starts, 8)),
    )


def without_passages(docs: dict[int, str | None], window: int = 50) -> dict[int, tuple[int, int, str]]:
    """doc_id -> (n_words, n_removed, digest of the kept words)"""
    split = {doc_id: words(text) for doc_id, text in docs.items()}
    first: dict[tuple[str, ...], int] = {}
    for doc_id in sorted(split):
        for i in range(len(split[doc_id]) - window + 1):
            first.setdefault(tuple(split[doc_id][i : i + window]), doc_id)
    result = {}
    for doc_id, found in split.items():
        starts = [i for i in range(len(found) - window + 1) if first[tuple(found[i : i + window])] < doc_id]
        gone = covered(len(found), starts, window)
        kept = " ".join(word for i, word in enumerate(found) if i not in gone)
        result[doc_id] = len(found), len(gone), sha256(kept.encode()).hexdigest()
    return result


def fingerprint(text: str | None, width: int = 3) -> int:
    lower = re.sub("[A-Z]", lambda letter: letter.group().lower(), text or "")
    found = words(lower)
    if not found:
        return 0
    shingles = [" ".join(found[i : i + width]) for i in range(max(1, len(found) - width + 1))]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))


def smallest_reachable(ids: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    near = defaultdict(set)
    for one, other in links:
        near[one].add(other)
        near[other].add(one)
    found: dict[int, int] = {}
    for start in sorted(ids):
        if start not in found:
            stack = [start]
            while stack:
                if (node := stack.pop()) not in found:
                    found[node] = start
                    stack += near[node]
    return found


def fingerprint_groups(docs: dict[int, str | None], most_bits: int = 3) -> dict[int, tuple[int, int]]:
    """doc_id -> (fingerprint, smallest id of its group)"""
    codes = {doc_id: fingerprint(text) for doc_id, text in docs.items()}
    ids, values = list(codes), np.array(list(codes.values()), np.uint64)
    links = [
        (one, ids[other])
        for i, one in enumerate(ids)
        for other in np.flatnonzero(np.bitwise_count(values ^ values[i]) <= most_bits)
    ]
    groups = smallest_reachable(ids, links)
    return {doc_id: (codes[doc_id], groups[doc_id]) for doc_id in ids}


def linked_vectors(rows: list[tuple[int, list | None, object]], least: float) -> dict[int, tuple[int, int]]:
    """vec_id -> (number of links, smallest id of its group)"""

    def usable(vector: list | None, label: object) -> bool:
        return label is not None and bool(vector) and None not in vector and np.isfinite(vector).all() and any(vector)

    good = [row for row in rows if usable(row[1], row[2])]
    units = [np.array(vector, float) / np.linalg.norm(np.array(vector, float)) for _, vector, _ in good]
    links = [
        (good[i][0], good[j][0])
        for i in range(len(good))
        for j in range(i)
        if good[i][2] == good[j][2] and len(units[i]) == len(units[j]) and units[i] @ units[j] >= least
    ]
    groups = smallest_reachable([row[0] for row in rows], links)
    counts = Counter(end for link in links for end in link)
    return {row[0]: (counts[row[0]], groups[row[0]]) for row in rows}


def mix_targets(sizes: dict[str | None, int], weights: list[float], share: float, most: float) -> dict[str | None, float]:
    """Deal out by weight, clamp what is above its limit, deal the excess again among the others."""
    order = sorted(sizes, key=lambda source: (source is None, source or ""))
    weight = {source: weights[i % len(weights)] for i, source in enumerate(order)}
    left, target, open_sources = share * sum(sizes.values()), {}, set(sizes)
    while open_sources:
        level = left / sum(weight[source] for source in open_sources)
        above = {source for source in open_sources if level * weight[source] > most * sizes[source]}
        if not above:
            return target | {source: level * weight[source] for source in open_sources}
        for source in above:
            target[source] = most * sizes[source]
            left -= target[source]
        open_sources -= above
    return target


def best_phrases(rows: list[tuple[str | None, str | None]], most_words: int, least: int, percent: int, best: int) -> list[tuple]:
    """(lang, rank, phrase, a, l, r, n, score)"""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda letter: letter.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            found = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(found)
            for size in range(1, most_words + 1):
                counts[lang or "und"].update(zip(*(found[i:] for i in range(size))))
    result = []
    for lang, count in counts.items():
        frequent = {phrase: a for phrase, a in count.items() if len(phrase) > 1 and a >= least}
        inside = {
            phrase[start : start + size]
            for phrase, a in frequent.items()
            for size in range(2, len(phrase))
            for start in range(len(phrase) - size + 1)
            if 100 * a >= percent * count[phrase[start : start + size]]
        }
        scored = []
        for phrase, a in frequent.items():
            if phrase not in inside:
                parts = [(count[phrase[:k]], count[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, left, right = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(parts))
                scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return result
