"""Token ids of texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re

import numpy as np

#: How the vocabulary splits a text before merging bytes.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Strings with an id of their own, which the rank file does not hold.
SPECIAL_IDS = {"<|endoftext|>": 50256}
#: The splitting pattern gives up within white space of a million characters. Runs of
#: this length are taken out before it is applied.
LONG_SPACE = 100_000
#: All characters that the pattern counts as white space.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}"
                         % LONG_SPACE)


def default_ranks() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


class Encoder:
    """Special tokens get their own id wherever a text holds them."""

    def __init__(self, ranks_path: str):
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._vocabulary = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks,
                                             special_tokens=SPECIAL_IDS)

    def encode(self, text: str) -> list[int]:
        if len(text) < LONG_SPACE:
            return self._vocabulary.encode(text, allowed_special="all")
        ids, at = [], 0
        for run in _LONG_SPACE.finditer(text):
            # The last space belongs to the word that follows, if one does.
            rest = text[run.end():run.end() + max(map(len, SPECIAL_IDS))]
            stop = run.end() - (bool(rest) and not rest.startswith(tuple(SPECIAL_IDS)))
            ids += self._vocabulary.encode(text[at:run.start()], allowed_special="all")
            ids += self._vocabulary._encode_single_piece(text[run.start():stop])
            at = stop
        return ids + self._vocabulary.encode(text[at:], allowed_special="all")

    def ids(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers."""
        return np.array(self.encode(text), "<u4").tobytes()


_encoders: dict[str, Encoder] = {}


def encoder(ranks_path: str) -> Encoder:
    """The encoder of a rank file, made once in each Python worker."""
    if ranks_path not in _encoders:
        _encoders[ranks_path] = Encoder(ranks_path)
    return _encoders[ranks_path]
