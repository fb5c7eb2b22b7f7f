"""Exact token counts of every prefix of a text, without encoding the prefixes.

The tokens of a prefix are those of a shorter prefix and one more piece: the
only piece that ends there and that the vocabulary's merges leave apart from the
piece before it.  One pass over a text so counts the tokens of each of its
prefixes.  How many tokens the first characters take, and how many characters
fit a number of tokens, is then looked up.
"""

from __future__ import annotations

import os
import re
from collections import ChainMap
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from .tables import read

SPACE = "▁"
"""Stands for a blank in the pieces of a vocabulary."""
CHARACTERS = 1 << 20
"""Texts are counted together until they hold this many characters."""


def default_model() -> str:
    """The vocabulary file used when a caller names none."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@cache
def prefix_counter(model: str) -> PrefixCounter:
    """One counter per process, so that later tasks find its words counted."""
    return PrefixCounter(model)


class PrefixCounter:
    """Counts tokens at every prefix for a byte-pair vocabulary of text pieces.

    At most ``memory`` words are remembered, the first ones met, which the
    common words are among.
    """

    def __init__(self, model: str, memory: int = 750_000):
        spec = sentencepiece_model_pb2.ModelProto()
        with open(model, "rb") as file:
            spec.ParseFromString(file.read())
        normal = [p.piece for p in spec.pieces if p.type == p.NORMAL]
        if (spec.trainer_spec.model_type != spec.trainer_spec.BPE
                or spec.normalizer_spec.precompiled_charsmap
                or spec.normalizer_spec.remove_extra_whitespaces
                or any(p.type == p.USER_DEFINED for p in spec.pieces)):
            raise ValueError(f"{model}: needs byte pairs over unchanged text")
        self._start = SPACE if spec.normalizer_spec.add_dummy_prefix else ""
        spec.normalizer_spec.add_dummy_prefix = False
        encoder = SentencePieceProcessor(model_proto=spec.SerializeToString())
        # Some pieces are never made by merges; they end no prefix.
        self._pieces = {p: ids for p, ids in zip(normal, encoder.encode(normal)) if len(ids) == 1}
        # A piece that spans a blank after a letter would join words.
        apart = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in normal)
        self._words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else "(?s).+")
        self._memory = memory
        self._known: dict[str, bytes] = {}
        pieces = self._pieces

        @lru_cache(1 << 20)
        def apart(left: str, right: str) -> bool:
            """Whether encoding both pieces side by side gives them back."""
            ids = [i for p in (left, right) for i in pieces.get(p) or encoder.encode(p)]
            return encoder.encode(left + right) == ids

        self._apart = apart

    def _steps(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """How each character of a word changes the count; a shared beginning is counted once."""
        pieces, apart = self._pieces, self._apart
        before, last, counts = "", [""], [0]
        for word in sorted(words):
            same = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                same += 1
            del last[same + 1:], counts[same + 1:]
            for end in range(same + 1, len(word) + 1):
                start = end - 1
                piece = word[start]
                # A character outside the vocabulary takes a token for each of its bytes.
                tokens = 1 if piece in pieces else len(piece.encode())
                while start and not apart(last[start], piece):
                    start -= 1
                    piece = word[start:end]
                    while piece not in pieces:
                        start -= 1
                        piece = word[start:end]
                    tokens = 1
                last.append(piece)
                counts.append(counts[start] + tokens)
            before = word
            yield word, np.diff(np.array(counts, "<i4")).tobytes()

    def counts(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """For each text, the tokens of its first 1, 2, ... characters; null counts as empty."""
        split = [self._words.findall(self._start + t.replace(" ", SPACE)) if t else []
                 for t in texts]
        known = self._known
        new = list(set(chain.from_iterable(split)).difference(known))
        if len(known) + len(new) <= self._memory:
            known.update(self._steps(new))
        elif new:
            known = ChainMap(dict(self._steps(new)), known)
        for words in split:
            steps = np.frombuffer(b"".join(map(known.__getitem__, words)), "<i4")
            yield np.cumsum(steps, dtype="i4")[len(self._start):]


def prefix_counts(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``counts``: the tokens of every prefix of the text.

    Entry k of ``counts`` (from 1) is the number of tokens of the first k
    characters, encoded on their own without begin or end tokens.  Null and
    empty texts have no entries; a repeated row gives its counts again.
    Columns besides id and text are unused.
    """
    model = model or default_model()

    def count(batches):
        counter = prefix_counter(model)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0)
            ends = np.cumsum(sizes.to_numpy()) // CHARACTERS
            cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(ends)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                counts = list(counter.counts(batch.column(1)[a:b].to_pylist()))
                offsets = np.cumsum([0, *map(len, counts)], dtype="i4")
                values = np.concatenate([np.empty(0, "i4"), *counts])
                yield pa.record_batch(
                    [batch.column(0)[a:b], sizes[a:b].cast(pa.int64()),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))],
                    ["doc_id", "n_bytes", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_bytes long, counts array<int>")


def tokens_of(counts: str, characters: Column | int) -> Column:
    """The tokens of a text cut after so many characters, or of all of it if it is shorter."""
    at = F.least(F.size(counts), F.lit(characters))
    return F.when(at > 0, F.get(counts, at - 1)).otherwise(0).cast("long")


def characters_within(counts: str, budget: int) -> Column:
    """The length of the longest beginning of a text that takes at most ``budget`` tokens."""
    size = F.size(counts)
    fits = F.reverse(F.transform(counts, lambda n: n <= budget))
    behind = F.array_position(fits, True)
    cut = F.when(behind > 0, size - behind + 1).otherwise(0)
    # A character adds at most a few tokens, but a long text is searched only if it must be.
    return F.when(tokens_of(counts, size) <= budget, size).otherwise(cut).cast("long")


def counted_tokens(spark: SparkSession, data_dir: str, limit: int = 4096) -> DataFrame:
    """Tokens of every document, whether they exceed ``limit``, and the characters that fit it."""
    counts = prefix_counts(read(spark, data_dir, "documents"))
    n_tokens = tokens_of("counts", F.size("counts"))
    return counts.select("doc_id", "n_bytes", n_tokens.alias("n_tokens"),
                         (n_tokens > limit).alias("over_limit"),
                         characters_within("counts", limit).alias("n_chars_within"))
