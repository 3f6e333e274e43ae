"""Licence notices in texts, recognised by how well each licence's wording helps to compress them."""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from zstandard import DICT_TYPE_RAWCONTENT, ZstdCompressionDict, ZstdCompressor

from carelens.llm.license_texts import TEMPLATES
from carelens.llm.words import small_batches

#: Words without which a text holds no notice.
MARKERS = r"(?i)licen[cs]e|copyright|rights reserved|permission|redistribut|warrant|creative commons|\bCC0\b|\bCC BY\b"


def wording(text: str) -> list[str]:
    """Lower-case words and version numbers, without punctuation and the numbers of listed conditions."""
    unnumbered = re.sub(r"\b\d[.)]\s+(?=redistributions|neither)", "", text.lower())
    return re.findall(r"\d+(?:\.\d+)*|[^\W\d_]+", unnumbered)


#: Matching words that identify a licence even where no sentence of it is complete.
TELLING = 12
#: Words, such as a holder's name, that may stand between matching runs of one notice.
GAP = 8


class Template:
    """One licence: its words, and a compressor that knows its text as a raw dictionary."""

    def __init__(self, name: str, text: str):
        self.name, self.words = name, wording(text)
        self.pairs = set(zip(self.words, self.words[1:]))
        self.triples = set(zip(self.words, self.words[1:], self.words[2:]))
        sentences = [wording(sentence) for sentence in re.split(r"\.\s", text)]
        self.sentences = [f" {' '.join(words)} " for words in sentences if len(words) > 2]
        self.before_numbers = {word for word, number in self.pairs if number[0].isdigit()}
        known = ZstdCompressionDict(" ".join(self.words).encode(), dict_type=DICT_TYPE_RAWCONTENT)
        self.compressor = ZstdCompressor(level=9, dict_data=known, write_content_size=False, write_dict_id=False)

    def runs(self, words: list[str], hits: list[int], gap: int) -> Iterator[tuple[int, int, list[int]]]:
        """Start and end of stretches of a text that keep to the licence but for ``gap`` words at a time, and the hits in each.

        ``hits`` are the places of three words in a row that the licence has,
        too. A number that follows where the licence has one belongs to the stretch.
        """
        begin = 0
        for at in range(1, len(hits) + 1):
            if at == len(hits) or hits[at] - hits[at - 1] > 3 + gap or hits[at] - hits[begin] > 2 * len(self.words):
                end = hits[at - 1] + 3
                end += end < len(words) and words[end - 1] in self.before_numbers and words[end][0].isdigit()
                yield hits[begin], end, hits[begin:at]
                begin = at

    def is_told_by(self, words: list[str], changed: list[str]) -> bool:
        """Whether a stretch holds a whole sentence of the licence, or enough of its words."""
        same = len(words) - sum(word[0] == "+" for word in changed)
        text = f" {' '.join(words)} "
        return same >= TELLING or any(sentence in text for sentence in self.sentences)

    def differences(self, words: list[str]) -> list[str]:
        """Words of a block that the licence doesn't have in this place (+), and words it has between them (-)."""
        steps = SequenceMatcher(None, self.words, words, autojunk=False).get_opcodes()
        changed = []
        for kind, a, b, c, d in steps:
            changed += [f"+{word}" for word in words[c:d]] if kind in ("insert", "replace") else []
            if kind in ("delete", "replace") and 0 < c and d < len(words):
                changed += [f"-{word}" for word in self.words[a:b]]
        return changed


@cache
def _templates() -> tuple[list[Template], dict[tuple[str, ...], list[Template]], ZstdCompressor]:
    templates = [Template(*item) for item in TEMPLATES.items()]
    by_triple: dict[tuple[str, ...], list[Template]] = {}
    for template in templates:
        for triple in template.triples:
            by_triple.setdefault(triple, []).append(template)
    return templates, by_triple, ZstdCompressor(level=9, write_content_size=False)


def _other_version(changed: list[str]) -> bool:
    """Whether a number differs that isn't a year."""
    return any(word[1].isdigit() and not re.fullmatch(r"(19|20)\d\d", word[1:]) for word in changed)


def _reductions(words: list[str], templates: list[Template]) -> list[tuple[float, Template]]:
    """How much smaller the words get when each licence's text is known, best first."""
    data = " ".join(words).encode()
    alone = len(_templates()[2].compress(data))
    return sorted(((1 - len(t.compressor.compress(data)) / alone, t) for t in templates), key=lambda x: (-x[0], x[1].name))


def _best_notice(words: list[str], least_reduction: float, most_changed: float) -> tuple | None:
    """(start, end, licence, size reduction, differences) of the stretch that a licence's text shrinks by most, or None."""
    by_triple = _templates()[1]
    hits: dict[Template, list[int]] = {}
    for at, triple in enumerate(zip(words, words[1:], words[2:])):
        for template in by_triple.get(triple, ()):
            hits.setdefault(template, []).append(at)
    found = []
    for template, places in hits.items():
        stretches = [(*run, GAP) for run in template.runs(words, places, GAP)]
        while stretches:
            start, end, inside, gap = stretches.pop()
            stretch = words[start:end]
            changed = template.differences(stretch)
            if _other_version(changed):
                continue
            if len(changed) > most_changed * len(stretch):
                # Two notices with other text between them: each may hold by itself.
                stretches += [(*run, 0) for run in template.runs(words, inside, 0)] if gap else []
            elif template.is_told_by(stretch, changed):
                [(reduction, _)] = _reductions(stretch, [template])
                if reduction >= least_reduction:
                    saved = reduction * len(" ".join(stretch))
                    found.append((-saved, len(changed), template.name, start, end, reduction, changed))
    if not found:
        return None
    *_, name, start, end, reduction, changed = min(found)
    return start, end, name, reduction, changed


def _whole_notice(words: list[str], least_reduction: float, most_changed: float) -> tuple | None:
    """The same for words that are a notice as a whole, however short."""
    pairs = set(zip(words, words[1:]))
    likely = [template for template in _templates()[0] if template.pairs & pairs]
    for reduction, template in _reductions(words, likely) if likely else ():
        if reduction < least_reduction:
            break
        changed = template.differences(words)
        if len(changed) <= most_changed * len(words) and not _other_version(changed):
            return 0, len(words), template.name, reduction, changed
    return None


def notices(text: str, least_reduction: float, most_changed: float) -> list[tuple[int, int, str, float, list[str]]]:
    """(first line, last line, licence, size reduction, wording differences) of all notices in a text.

    Lines don't matter to a notice: it may be wrapped, or stand within a line.
    Of all stretches that keep to some licence's wording, the one that shrinks
    by most when that licence's text is known is taken; then the text before and
    after it is searched alike. Wording holds if few words differ and none of
    those is a version number, since versions tell licences apart; years may
    differ. Lines outside all notices found are also judged as a whole.
    """
    by_line = [wording(line) for line in text.split("\n")]
    words = [word for line in by_line for word in line]
    line_of = [number for number, line in enumerate(by_line) for _ in line]
    found, parts, covered = [], [(0, len(words))], set()
    while parts:
        begin, finish = parts.pop()
        if notice := _best_notice(words[begin:finish], least_reduction, most_changed):
            start, end, *rest = notice
            first, last = line_of[begin + start], line_of[begin + end - 1]
            found.append((first, last, *rest))
            covered.update(range(first, last + 1))
            parts += [(begin, begin + start), (begin + end, finish)]
    for number, line in enumerate(by_line):
        if number not in covered and (notice := _whole_notice(line, least_reduction, most_changed)):
            found.append((number, number, *notice[2:]))
    return sorted(found)


def scan_licenses(docs: DataFrame, least_reduction: float = 0.3, most_changed: float = 0.2) -> DataFrame:
    """One row per licence notice in a text, whether it fills many lines or stands within one.

    ``docs`` needs ``doc_id`` and ``text``. The result has ``doc_id``, the first
    and the last ``line`` (from 0), ``license``, ``size_reduction``,
    ``differences`` from the licence's own wording, and ``notice``, the lines
    themselves. Every text that holds a marker word is looked at whole; null and
    empty texts hold no notice, and repeated rows give repeated results.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            found = []
            for document, text in enumerate(batch.column("text").to_pylist()):
                lines = text.split("\n")
                for first, last, *match in notices(text, least_reduction, most_changed):
                    found.append((document, first, last, *match, "\n".join(lines[first : last + 1])))
            document, *columns = zip(*found) if found else [()] * 7
            kinds = [pa.int32(), pa.int32(), pa.string(), pa.float64(), pa.list_(pa.string()), pa.string()]
            yield pa.record_batch(
                [batch.column("doc_id").take(pa.array(document, pa.int64())), *map(pa.array, columns, kinds)],
                ["doc_id", "line", "last_line", "license", "size_reduction", "differences", "notice"],
            )

    schema = "doc_id long, line int, last_line int, license string, size_reduction double, differences array<string>, notice string"
    return docs.select(F.col("doc_id").cast("long"), "text").where(F.col("text").rlike(MARKERS)).mapInArrow(scan, schema)
