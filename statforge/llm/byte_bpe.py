"""Token ids of a byte-level BPE tokenizer file, computed fast enough for whole corpora.

The file's content travels with a job, so executors need no copy of it.  ``tiktoken``
gives the same ids several times faster than the file's own library, which remains the
way for texts that are too repetitive for the fast one (millions of blanks in a row).
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How a byte-level tokenizer with its standard split cuts texts into words.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_file() -> str:
    """The 50k byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes behind each id.  Byte-level vocabularies write every byte as a printable character."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = {i: t.content for i, t in tokenizer.get_added_tokens_decoder().items()}
    out = [b""] * tokenizer.get_vocab_size()
    for token, i in tokenizer.get_vocab().items():
        out[i] = special[i].encode() if i in special else bytes(byte_of[c] for c in token)
    return out


class ByteBpe:
    """Encoder for the tokenizer file with the content ``model``.

    With ``special`` a special token's string in a text becomes that token's id;
    without, it is text like any other.  No special tokens are ever added.
    """

    def __init__(self, model: str, special: bool = True):
        self.exact = Tokenizer.from_str(model)
        self.exact.no_truncation()
        self.exact.no_padding()
        self.exact.encode_special_tokens = not special
        self.bytes_of = token_bytes(self.exact)
        names = {t.content: i for i, t in self.exact.get_added_tokens_decoder().items()}
        # Ids follow the order of the merges, which makes them the ranks that the fast encoder wants.
        ranks = {b: i for i, b in enumerate(self.bytes_of) if i not in names.values()}
        self.fast = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=names)
        self.allowed = set(names) if special else set()

    def ids(self, text: str) -> np.ndarray:
        """Token ids of the whole text as unsigned 32-bit integers."""
        try:
            return self.fast.encode_to_numpy(text, allowed_special=self.allowed, disallowed_special=())
        except ValueError:  # a run of blanks too long for the fast encoder's split
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=2)
def byte_bpe(model: str, special: bool = True) -> ByteBpe:
    """The encoder of a file's content, built once per Python worker."""
    return ByteBpe(model, special)
