"""Token ids of texts under a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import tiktoken

RANK_FILE = "byte_bpe_50k.tiktoken"

# The vocabulary's token for the end of a text, which a text may hold too.
ADDED_TOKENS = {"<|endoftext|>": 50256}

# How the vocabulary splits a text before merging bytes.
SPLIT = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s")


def rank_path(tokenizer_dir: str | None = None) -> str:
    """The rank file in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file, loaded once per worker.  ``encode_ordinary`` encodes the
    names of added tokens inside a text as ordinary text; ``encode_whole`` gives their own ids."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=ADDED_TOKENS)


def encode_whole(path: str, text: str) -> list[int]:
    """The ids of a text under the rank file ``path``, with the ids of added tokens that it names."""
    return encoding(path).encode(text, allowed_special="all")
