"""Encoders made from vocabulary files in rank format."""

from __future__ import annotations

import base64
from functools import cache
from typing import TYPE_CHECKING

if TYPE_CHECKING:
    import tiktoken

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def ranks(lines: bytes) -> dict[bytes, int]:
    """Each token's bytes and number, from a file with one token per line in base 64."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


@cache
def encoder(lines: bytes) -> tiktoken.Encoding:
    """The encoder of a rank file; made once per process.  Needs the package ``tiktoken``."""
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks(lines), special_tokens={})
