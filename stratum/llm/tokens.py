"""A byte-level tokenizer from public vocabulary files, kept once per Python process."""

from __future__ import annotations

import base64
import os
from functools import cache
from hashlib import sha256

import numpy as np
import tiktoken
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.tiktoken"
FULL_TOKENIZER = "byte_bpe_50k.json"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


def tokenizer_folder() -> str:
    """The folder of tokenizer files that the environment names."""
    return os.environ["TOKENIZER_DIR"]


def tokenizer_version(folder: str) -> str:
    """A digest of everything that decides how a text is split into tokens."""
    with open(os.path.join(folder, VOCABULARY), "rb") as file:
        return sha256(file.read() + repr((PATTERN, SPECIAL_TOKENS)).encode()).hexdigest()[:16]


def load_tokenizer(folder: str) -> tiktoken.Encoding:
    """Read the vocabulary on first use in a process; later calls find it in the library's own register.

    The special token is recognised inside texts, as the vocabulary's own
    library does it: encode with ``allowed_special="all"``.
    """
    known = tiktoken.registry.ENCODINGS
    path = os.path.join(folder, VOCABULARY)
    if path not in known:
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        known[path] = tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)
    return known[path]


@cache
def full_tokenizer(folder: str) -> Tokenizer:
    """The same vocabulary in its own library, which is slower but takes every text."""
    return Tokenizer.from_file(os.path.join(folder, FULL_TOKENIZER))


def encode(text: str, folder: str) -> np.ndarray:
    """The tokens of a whole text.

    The fast library fails on very long runs of white space, about a million
    characters; such texts go to the vocabulary's own library.
    """
    try:
        return load_tokenizer(folder).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(full_tokenizer(folder).encode(text, add_special_tokens=False).ids, dtype=np.uint32)
