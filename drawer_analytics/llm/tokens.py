"""Token ids of whole texts by a byte-level BPE vocabulary."""

from __future__ import annotations

import json
import os
import re
from functools import cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Where the vocabulary cuts a text before it merges bytes; no merge crosses a cut.
CUTS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def default_vocabulary() -> str:
    """The vocabulary file used when a caller names none."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@cache
def text_encoder(vocabulary: str) -> TextEncoder:
    """One encoder per process, so that later tasks need not load it again."""
    return TextEncoder(vocabulary)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file.

    Bytes with a visible Latin-1 character are that character; the others take the
    code points from 256 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class TextEncoder:
    """The ids that the vocabulary's own library gives with ``add_special_tokens=False``.

    Texts are encoded by their bytes' merge ranks, which skips the offsets and token
    texts that the library works out too.  Tokens added to the vocabulary, such as
    ``<|endoftext|>``, have no rank; the library itself encodes texts that hold one.
    """

    def __init__(self, vocabulary: str):
        self._tokenizer = Tokenizer.from_file(vocabulary)
        self.size = self._tokenizer.get_vocab_size()
        added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._added = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        with open(vocabulary, encoding="utf-8") as file:
            model = json.load(file)["model"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        merged = [model["vocab"][a + b] for a, b in pairs]
        if model["type"] != "BPE" or merged != sorted(merged):
            raise ValueError(f"{vocabulary}: needs byte pairs numbered in the order of their merges")
        letters = byte_letters()
        ranks = {bytes(map(letters.__getitem__, token)): i
                 for token, i in model["vocab"].items() if token not in added}
        self._ranks = tiktoken.Encoding("ranks", pat_str=CUTS, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str | None) -> np.ndarray:
        """The token ids of ``text`` as unsigned 32-bit integers; none for null."""
        if text and self._added.search(text):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        return np.array(self._ranks.encode_ordinary(text or ""), "<u4")
