"""Encoding of texts part by part with a SentencePiece model.

Tokens never cross from a word into the blanks before the next one if no piece
of the vocabulary has a blank after another character. The start of each run of
blanks is then a safe boundary: a text of any length can be split there, and
its parts encoded on their own give exactly the whole text's tokens. Most parts
are words that come up again and again, which each worker remembers (see
``part_memory``).
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable

from sentencepiece import SentencePieceProcessor

from portflow.llm.part_memory import PartMemory

DEFAULT_MODEL = "piece_bpe_32k.model"
_SPACE = "▁"  # SentencePiece's mark of a blank; in a text it means the same as a blank
_RUNS = re.compile(" +[^ ]*")


def default_model() -> str:
    """The default model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def split_parts(text: str) -> list[str]:
    """The parts of a text, each without the one blank that the encoder adds in front."""
    text = text.replace(_SPACE, " ")
    if text and "  " not in text and text[0] != " " and text[-1] != " ":
        return text.split(" ")
    return [run[1:] for run in _RUNS.findall(" " + text)] if text else []


class PartEncoder:
    """Gives ``keep(ids)`` for every part of a text."""

    def __init__(self, path: str, keep: Callable[[list[int]], object]):
        self.model = SentencePieceProcessor(model_file=path)
        self.keep = keep
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        # The part "" is a lone blank at the end of a text; encoding it alone would give nothing.
        self.blank = self.model.encode("a ")[len(self.model.encode("a")):]
        self.parts = PartMemory(self._encode)
        self.splits = not any(_SPACE in p.lstrip(_SPACE) for p in pieces) and self._agrees(" a  b\tc, \n d  ")

    def _encode(self, parts: list[str]) -> list:
        return [self.keep(ids if part else self.blank) for part, ids in zip(parts, self.model.encode(parts, num_threads=1))]

    def _agrees(self, text: str) -> bool:
        """False for models that change blanks before they encode."""
        return self.model.encode(text) == [i for p in split_parts(text) for i in (self.model.encode(p) if p else self.blank)]

    def __call__(self, texts: Iterable[str | None]) -> list[list]:
        """What is kept of each text's parts; a null text has none."""
        if not self.splits:
            return [[self.keep(ids)] for ids in self.model.encode([t or "" for t in texts], num_threads=1)]
        return self.parts([split_parts(t or "") for t in texts])
