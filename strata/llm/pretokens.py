"""Texts cut where subword tokenizers cut them too, so that each distinct part is encoded only once.

A part ends before a space or newline that follows another character than white space. No byte-level or
sentence-piece vocabulary used here has a token that reaches over such a place, so a text's
tokens are those of its parts, one after the other.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # white space by the Unicode standard
_UNUSUAL = re.compile(f"[{_SPACE}][{_SPACE}]|\0")
_PLACES = re.compile(f"(?<=[^{_SPACE}])(?=[ \n])")


def parts_of(text: str) -> list[str]:
    """The parts of ``text``, which together give it again; none for an empty text."""
    if not text:
        return []
    if _UNUSUAL.search(text):
        return _PLACES.split(text)
    parts = text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
    return parts if parts[0] else parts[1:]


class Remembered:
    """What was learned of recent words, for at most twice ``limit`` of them.

    Words in use are carried over when the store is renewed, so common ones are learned only once.
    """

    def __init__(self, learn: Callable[[list[str]], Iterable], limit: int):
        self._learn, self._limit = learn, limit
        self._recent: dict = {}
        self._older: dict = {}

    def of(self, words: set[str]) -> dict:
        """A mapping that holds at least ``words``."""
        if len(self._recent) > self._limit:
            self._older, self._recent = self._recent, {}
        unknown = []
        for word in words.difference(self._recent):
            if word in self._older:
                self._recent[word] = self._older[word]
            else:
                unknown.append(word)
        self._recent.update(zip(unknown, self._learn(unknown)))
        return self._recent
