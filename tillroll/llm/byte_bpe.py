"""Token ids of whole texts under a byte-level BPE."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np

# How a byte-level BPE splits a text before it merges bytes.
_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
            r"|\s+(?!\S)|\s+")
_END_OF_TEXT = "<|endoftext|>"


def tokenizer_path(name: str) -> str:
    """The file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def byte_level_bpe(path: str):
    """The BPE whose ranked byte strings are listed in ``path``, once per process.

    Its ids are those of the ``tokenizers`` library for the same vocabulary, in
    a fifth of the time.
    """
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=_PATTERN, mergeable_ranks=ranks,
                             special_tokens={_END_OF_TEXT: len(ranks)})


def token_ids(text: str, path: str) -> np.ndarray:
    """The ids of ``text`` as unsigned 32-bit integers."""
    return byte_level_bpe(path).encode_to_numpy(text, allowed_special="all")
