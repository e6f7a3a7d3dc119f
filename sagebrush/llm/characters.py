"""Texts as arrays of letters."""

from __future__ import annotations

import functools
import sys

import numpy as np

SPACE = 32


@functools.lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """Per code point: its lower-case letter, a space for white space, 0 for the rest."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for code in range(sys.maxunicode + 1):
        character = chr(code)
        if character.isalpha():
            table[code] = ord(character.lower()[0])
        elif character.isspace():
            table[code] = SPACE
    return table


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
