"""Cut texts where every byte-pair tokenizer cuts them, and encode each distinct cut once.

Byte-level tokenizers first split a text by a pattern whose matches hold blanks only at their start, so
a place where a blank follows a non-blank is a split point whatever stands around it. A segment (a run
of blanks with the run of non-blanks after it) can therefore be encoded alone: the ids of a text are
the ids of its segments, one after another. Special strings hold no blank and stay inside a segment.
"""

from __future__ import annotations

import functools
import os
import re

from marquee.llm.corpus import BLANKS

SEGMENT = re.compile(f"[{BLANKS}]*[^{BLANKS}]+|[{BLANKS}]+")


@functools.lru_cache(maxsize=2)
def load_tokenizer(definition: bytes):
    """The tokenizer of a ``tokenizers`` JSON definition, built once per Python process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_segments(definition: bytes, segments: list[str]) -> list[list[int]]:
    encoded = load_tokenizer(definition).encode_batch_fast(segments, add_special_tokens=False)
    return [e.ids for e in encoded]
