"""Words of long texts, a bounded block at a time."""

from __future__ import annotations

import re
from collections.abc import Iterator

BLOCK_BYTES = 1 << 20
SPACE = re.compile(rb"[\x09-\x0D\x20]")


def word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """The words between ASCII white space, in lists that cover about a megabyte each."""
    at = 0
    while at < len(text):
        space = SPACE.search(text, at + BLOCK_BYTES)
        end = space.start() if space else len(text)
        yield text[at:end].split()
        at = end
