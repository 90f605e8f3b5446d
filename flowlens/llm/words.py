"""Words of texts of any length, for functions that run inside Spark tasks."""

from __future__ import annotations

import re
from collections.abc import Iterator

SPACE = re.compile(rb"[\x20\x09-\x0D]")
#: Bytes of a text whose words are held in memory at once.
BLOCK_BYTES = 1 << 20


def word_blocks(text: bytes, block_bytes: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """Runs of bytes other than spaces and ``\\t`` to ``\\r``, in lists from one portion of the text each."""
    start = 0
    while start < len(text):
        space = SPACE.search(text, start + block_bytes)
        end = space.start() if space else len(text)
        yield text[start:end].split()
        start = end
