"""A byte-pair vocabulary with word ends, read from a ``tokenizers`` JSON file.

A text is cut at special strings, put into composed lower-case form and cut into
*words* at ASCII white space; the file's split pattern cuts these into *pieces*,
which merges never cross.  A piece is a run of byte symbols of which the last carries the word-end
mark.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata

import regex

WORD_END = "</w>"


def default_vocabulary() -> str:
    """``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level
    vocabularies: itself if printable, else the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class Vocabulary:
    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.ids: dict[str, int] = dict(spec["model"]["vocab"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (1 + max([*self.ids.values(), *self.special.values()]))
        for token, i in [*self.ids.items(), *self.special.items()]:
            self.tokens[i] = token
        #: Merges in order of rank: the ids of both parts and of the result.
        self.merges = [(self.ids[a], self.ids[b], self.ids[a + b]) for a, b in spec["model"]["merges"]]
        characters = byte_characters()
        self.inner = [self.ids[c] for c in characters]
        self.final = [self.ids[c + WORD_END] for c in characters]
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"]
                     if p["type"] == "Split")
        self._split = regex.compile(split)
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

    def words(self, text: str) -> list[bytes]:
        """The text's words in UTF-8, normalized; a special string is the byte FF,
        which no UTF-8 holds, and its id."""
        if "<|" not in text:
            return _normalized(text).split()
        found: list[bytes] = []
        for part in self._special.split(text):
            special = self.special.get(part)
            found += _normalized(part).split() if special is None else [b"\xff%d" % special]
        return found

    def pieces(self, word: bytes) -> list[bytes]:
        """What the split pattern makes of one of :meth:`words`."""
        if word.isalpha():  # true of ASCII letters only
            return [word]
        if word[:-1].isalpha() and word[-1] < 128:
            return [word[:-1], word[-1:]]
        return [piece.encode() for piece in self._split.findall(word.decode())]


def _normalized(text: str) -> bytes:
    if not text.isascii():
        # A last sigma is replaced first: str.lower() alone gives it another form.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
    return text.lower().encode()


@functools.lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    """One copy per process, kept for later tasks."""
    return Vocabulary(path)
