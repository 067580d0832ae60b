"""A bounded memory of what was computed for parts of texts.

Most parts of a text, such as words, come up again and again. A worker keeps the
results for short parts until they take a set number of bytes, then starts anew.
Long parts, such as whole paragraphs of scripts without blanks, are never kept.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Sequence

REMEMBERED_BYTES = 96 << 20
LONGEST_PART = 64
_OVERHEAD = 200  # bytes that Python needs for a key, a value and their place in a dictionary


class PartMemory:
    """Looks up ``compute(parts)`` part by part; ``compute`` gives one result for each of its parts."""

    def __init__(self, compute: Callable[[list], Iterable], limit: int = REMEMBERED_BYTES, longest: int = LONGEST_PART):
        self.compute, self.limit, self.longest = compute, limit, longest
        self.known: dict[Hashable, object] = {}

    def __call__(self, rows: Sequence[Sequence[Hashable]]) -> list[list]:
        """The result of every part of every row, in order."""
        if len(self.known) * (_OVERHEAD + self.longest) > self.limit:
            self.known = {}
        new = list(set().union(*rows).difference(self.known))
        self.known.update(zip(new, self.compute(new)))
        results = [list(map(self.known.__getitem__, row)) for row in rows]
        for part in new:
            if len(part) > self.longest:
                del self.known[part]
        return results
