"""Words of texts, read in bounded pieces."""

from __future__ import annotations

import re
from collections.abc import Iterator

_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def lowered(text: str | None) -> str:
    """The text with only A to Z in lower case; null counts as empty."""
    if not text:
        return ""
    return text.lower() if text.isascii() else text.translate(_LOWER)


class Words:
    """Words are the longest runs of characters outside `separators`, the inside of a regular expression's class."""

    def __init__(self, separators: str):
        self.word, self.gap = re.compile(f"[^{separators}]+"), re.compile(f"[{separators}]")

    def lists(self, text: str, size: int = 1 << 20) -> Iterator[list[str]]:
        """The words in order, in lists from about `size` characters each; no word is cut."""
        at = 0
        while at < len(text):
            gap = self.gap.search(text, at + size)
            end = gap.start() if gap else len(text)
            yield self.word.findall(text, at, end)
            at = end
