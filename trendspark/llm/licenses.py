"""Finding licence notices in text, also when a notice was mistyped or slightly reworded.

A notice with at most k errors, cut into k + 1 pieces, holds at least one piece unchanged.
Those pieces are looked up exactly; around each hit the regex library looks for the whole
notice with at most k errors and reports where it stands and how many edits it took.  The names and
numbers that tell one licence from another have to stand there unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from trendspark.llm.text import documents

#: Words are runs of letters a-z, digits and characters beyond ASCII, after lower-casing A-Z.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_DOUBLED = re.compile(r"([a-z])\1+")
_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}

#: Phrases that always name a licence, word for word.
EXACT_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


@dataclass(frozen=True)
class Notice:
    """A short notice in normalised words, its label, and the character edits allowed.

    ``names`` are the words that tell it from other licences; of them, only a doubled letter is forgiven.
    """

    words: str
    label: str
    errors: int
    names: str = ""

    @cached_property
    def seeds(self) -> list[tuple[int, str]]:
        """``errors + 1`` pieces that make up the notice, with their offsets."""
        cuts = [len(self.words) * k // (self.errors + 1) for k in range(self.errors + 2)]
        return [(a, self.words[a:b]) for a, b in zip(cuts, cuts[1:])]

    @cached_property
    def pattern(self) -> regex.Pattern:
        return regex.compile(rf"(?b)(?<![^ ])(?:{regex.escape(self.words, literal_spaces=True)}){{e<={self.errors}}}(?![^ ])")

    def named(self, found: str) -> bool:
        """Whether the words of ``found`` include the names of this notice, in order."""
        words = iter(_DOUBLED.sub(r"\1", found).split(" "))
        return all(name in words for name in _DOUBLED.sub(r"\1", self.names).split())

    def find(self, text: str) -> Iterator[tuple[int, int, int]]:
        """``start, end, edits`` of each place, none twice, for a text of words parted by one space."""
        windows = set()
        for offset, seed in self.seeds:
            at = text.find(seed)
            while at >= 0:
                windows.add(max(0, at - offset - self.errors))
                at = text.find(seed, at + 1)
        found = {}
        for start in sorted(windows):
            end = start + len(self.words) + 3 * self.errors + 1
            match = self.pattern.search(text, start, min(len(text), end))
            if match and self.named(match[0]):
                edits = sum(match.fuzzy_counts)
                found[match.start()] = min(found.get(match.start(), (match.end(), edits)), (match.end(), edits), key=lambda m: m[1])
        last = -1
        for start, (end, edits) in sorted(found.items()):
            if start >= last:
                yield start, end, edits
                last = end


NOTICES = (
    Notice("under the mit license", "mit", 2, "mit"),
    Notice("permission is hereby granted free of charge to any person obtaining a copy", "mit", 4),
    Notice("apache license version 2", "apache-2", 2, "apache 2"),
    Notice("gnu general public license", "gpl", 3, "gnu general"),
    Notice("gnu lesser general public license", "lgpl", 3, "gnu lesser general"),
    Notice("gnu affero general public license", "agpl", 3, "gnu affero general"),
    Notice("mozilla public license", "mpl", 2, "mozilla"),
    Notice("eclipse public license", "epl", 2, "eclipse"),
    Notice("bsd 2 clause license", "bsd-2-clause", 1, "bsd 2"),
    Notice("bsd 3 clause license", "bsd-3-clause", 1, "bsd 3"),
    Notice("boost software license", "boost", 2, "boost"),
    Notice("sil open font license", "ofl", 2, "sil font"),
    Notice("common development and distribution license", "cddl", 3, "development distribution"),
    Notice("free and unencumbered software released into the public domain", "unlicense", 3, "unencumbered"),
    Notice("creative commons attribution", "cc-by", 2, "attribution"),
    Notice("creative commons attribution noncommercial", "cc-by-nc", 3, "attribution noncommercial"),
    Notice("creative commons attribution sharealike", "cc-by-sa", 3, "attribution sharealike"),
    Notice("all rights reserved", "all-rights-reserved", 2, "rights"),
)

_SPAN = "struct<label:string,first_word:int,last_word:int,edits:int>"
_FOUND = f"struct<n_words:bigint,exact:array<{_SPAN}>,fuzzy:array<{_SPAN}>>"
_SPAN_TYPE = pa.list_(
    pa.struct([("label", pa.string()), ("first_word", pa.int32()), ("last_word", pa.int32()), ("edits", pa.int32())])
)


def scan_text(text: str, phrases: dict[str, str], notices: tuple[Notice, ...]) -> dict:
    """The number of words, the exact places of ``phrases`` and the places of ``notices``."""
    words = _WORD.findall(text.translate(_LOWER))
    joined = " ".join(words)
    padded = f" {joined} "

    def span(label: str, start: int, end: int, edits: int) -> dict:
        first = joined.count(" ", 0, start)
        return {"label": label, "first_word": first, "last_word": first + joined.count(" ", start, end), "edits": edits}

    exact = []
    for phrase, label in phrases.items():
        at = padded.find(f" {phrase} ")
        while at >= 0:
            exact.append(span(label, at, at + len(phrase), 0))
            at = padded.find(f" {phrase} ", at + 1)
    places = [(notice.label, *place) for notice in notices for place in notice.find(joined)]
    # Where a longer notice starts with a shorter one, it alone counts.
    longest = {start: max(e for _, s, e, _ in places if s == start) for _, start, _, _ in places}
    fuzzy = [span(*place) for place in places if place[2] == longest[place[1]]]
    return {"n_words": len(words), "exact": exact, "fuzzy": fuzzy}


def scan_licenses(
    docs: DataFrame, phrases: dict[str, str] = EXACT_PHRASES, notices: tuple[Notice, ...] = NOTICES
) -> DataFrame:
    """``doc_id, n_words, exact, fuzzy`` for every row of ``docs``.

    ``exact`` and ``fuzzy`` are arrays of places: label, first and last word (from 0) and
    edits.  A null or empty text has no words and no places; repeated rows and null ids are
    scanned like any other row.
    """

    def scan(texts: pa.Array) -> pa.Array:
        found = [scan_text(text, phrases, notices) for text in texts.to_pylist()]
        kind = pa.struct([("n_words", pa.int64()), ("exact", _SPAN_TYPE), ("fuzzy", _SPAN_TYPE)])
        return pa.array(found, kind)

    return documents(docs).select("doc_id", F.arrow_udf(scan, _FOUND)("text").alias("found")).select("doc_id", "found.*")


def license_labels(places: DataFrame) -> DataFrame:
    """One line for each scanned document: its exact places, labels and a score.

    ``score`` is 1 with an exact phrase, else 1 less the smallest number of edits over 10, and 0
    without any notice.  ``first_word`` and ``last_word`` are null without an exact phrase.
    """
    starts = F.transform("exact", lambda p: p["first_word"].cast("long"))
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda p: p["label"]))), ",")
    edits = F.array_min(F.transform("fuzzy", lambda p: p["edits"]))
    return places.select(
        "doc_id",
        "n_words",
        F.size("exact").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels("exact").alias("base_labels"),
        labels(F.concat("exact", "fuzzy")).alias("labels"),
        F.when(F.size("exact") > 0, 1.0).otherwise(F.coalesce(1 - edits / 10, F.lit(0.0))).alias("score"),
        "fuzzy",
    )
