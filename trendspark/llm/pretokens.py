"""Splitting text into pre-tokens, the units that byte-level BPE encodes one by one."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import regex

#: The split pattern that goes with byte-level BPE vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Letters, numbers and white space of the Latin blocks, U+0000 to U+024F.
_L = r"A-Za-zªµºÀ-ÖØ-öø-ɏ"
_N = r"0-9²³¹¼-¾"
_S = r"\t-\r \x85\xa0"
#: Texts of Latin letters and common typographic marks, which the next pattern covers.
LATIN = re.compile(r"[\x00-ɏ‐-‧‰-⁞]*+")
#: PATTERN for such texts: the same pieces in less than half the time.
_LATIN_PIECE = re.compile(
    rf""" ?[{_L}]++|'(?:[stmd]|re|ve|ll)| ?[{_N}]++| ?[^{_S}{_L}{_N}]++|[{_S}]+(?![^{_S}])|[{_S}]+"""
)
_ANY_PIECE = regex.compile(PATTERN)


def pre_tokens(text: str) -> list[str]:
    """The pieces of a text in order; joined, they are the text."""
    return (_LATIN_PIECE if LATIN.fullmatch(text) else _ANY_PIECE).findall(text)


class PieceCache(dict):
    """What an encoder makes of each pre-token, kept by a worker for later texts.

    ``encode`` turns a list of pieces into a list of values.  ``kept`` stays for good; beyond
    it the cache holds ``limit`` entries and what one text needs, then starts afresh.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable], kept: dict | None = None, limit: int = 200_000):
        super().__init__(kept or {})
        self.encode, self.kept, self.limit = encode, kept or {}, limit

    def missing(self, pieces: list[str]) -> list[str]:
        """The pieces without an entry, each once, in time that grows with the pieces alone."""
        return [piece for piece in set(pieces) if piece not in self]

    def values_of(self, pieces: list[str]) -> Iterable:
        """The value of each piece, in order; pieces met for the first time are encoded together."""
        missing = self.missing(pieces)
        if missing:
            if len(self) > len(self.kept) + self.limit:
                self.clear()
                self.update(self.kept)
                missing = self.missing(pieces)
            self.update(zip(missing, self.encode(missing), strict=True))
        return map(self.__getitem__, pieces)
