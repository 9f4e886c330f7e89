"""Byte-level BPE vocabularies read from ``tokenizers`` JSON files.

The driver reads the file once and tasks get its text as a broadcast variable: a
vocabulary has a fixed size of a few megabytes, and executors need no copy of the file.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import lru_cache

# How byte-level vocabularies cut text into words before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_path(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """``path``, or the file ``name`` in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_text(path: str | None = None) -> str:
    with open(default_path(path), encoding="utf-8") as file:
        return file.read()


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte: itself where visible, else the next from U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@dataclass(frozen=True)
class Vocabulary:
    tokens: dict[int, bytes]        # bytes of every ordinary token
    special: dict[str, int]         # tokens that stand for themselves in a text
    merges: dict[tuple[int, int], tuple[int, int]]  # pair of ids: rank and merged id


@lru_cache(maxsize=2)
def parse(text: str) -> Vocabulary:
    """A vocabulary from the text of its file."""
    spec = json.loads(text)
    letters = _byte_letters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ids = {t: i for t, i in spec["model"]["vocab"].items() if t not in special}
    pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
    return Vocabulary(
        {i: bytes(letters[c] for c in t) for t, i in ids.items()}, special,
        {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)})
