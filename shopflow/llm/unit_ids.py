"""Token ids of whole texts, encoding each distinct piece of text only once.

A tokenizer splits a text before it merges characters, and it always splits
in front of a single space between two other characters. The parts between
such spaces can therefore be encoded on their own, and most of them recur.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: A space with a character other than white space on both sides.
_SINGLE_SPACE = re.compile(r" (?<=\S )(?=\S)")
_WIDE_SPACE = re.compile(r"\s\s")
#: Signs that a unit may end with, and the most units remembered within a task, about 200 MB.
SIGNS = ".,;:!?*%$#&"
REMEMBERED = 1 << 20


class UnitIds(dict):
    """Maps a unit, without its leading space, to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        # How the tokenizer hands " word." to its model: as a mark for the space with the letters, then the signs?
        word = "abCDefGHIj"
        normalized = tokenizer.normalizer.normalize_str(f" {word}{SIGNS}") if tokenizer.normalizer else f" {word}{SIGNS}"
        letters, *rest = [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)]
        self.lowers = letters.endswith(word.lower())
        self.space_mark = letters[:-len(word)] if rest == [SIGNS] and (self.lowers or letters.endswith(word)) else None

    def encode_alone(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode_part(self, part: str) -> bytes:
        return np.array([token.id for token in self.model.tokenize(part)], "<u4").tobytes()

    def __missing__(self, unit: str) -> bytes:
        if self.space_mark is None:
            ids = self.encode_alone(" " + unit)
        elif unit.isascii() and unit.isalpha():
            ids = self.encode_part(self.space_mark + (unit.lower() if self.lowers else unit))
        elif (word := unit.rstrip(SIGNS)) != unit and word.lower().isalpha():  # lower case may add a mark
            ids = self[word] + self.encode_part(unit[len(word):])
        else:
            ids = self.encode_alone(" " + unit)
        if len(self) < REMEMBERED:
            self[unit] = ids
        return ids

    def encode(self, text: str) -> bytes:
        plain = not (text[:1].isspace() or text[-1:].isspace() or _WIDE_SPACE.search(text))
        first, *rest = text.split(" ") if plain else _SINGLE_SPACE.split(text)
        return self.encode_alone(first) + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=1)
def unit_ids(tokenizer_json: str) -> UnitIds:
    """The encoder of a tokenizer's JSON text, kept for the later tasks of a worker; tasks `clear` it when they end.

    The string of a special token inside a text gives that token's id.
    """
    return UnitIds(Tokenizer.from_str(tokenizer_json))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()
