"""Token ids for operators that need a text's ids, whatever method merges them."""

from __future__ import annotations

import json
import re

import numpy as np

from roadwatch.llm.bpe import EXACT_PATTERN, ByteBpe, _byte_characters

LONG_SPACE = re.compile(r"\s{50000}")  # tiktoken gives up on some hundred thousand


class TokenIds:
    """Ids of a byte-level BPE tokenizer file, merged by ``tiktoken``.

    They equal those of the ``tokenizers`` library with
    ``add_special_tokens=False``, at a fraction of its time.
    """

    def __init__(self, tokenizer_json: str):
        import tiktoken

        spec = json.loads(tokenizer_json)
        byte_of = _byte_characters()
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in added}
        self.tokenizer_json, self.own = tokenizer_json, None
        self.library = tiktoken.Encoding("vocabulary", pat_str=EXACT_PATTERN, mergeable_ranks=ranks, special_tokens=added)

    def encode(self, text: str | None) -> np.ndarray:
        """Ids as little-endian unsigned 32-bit integers; a null text has none."""
        if text and LONG_SPACE.search(text):
            self.own = self.own or ByteBpe(self.tokenizer_json)
            return np.frombuffer(self.own.encode_bytes([text])[0], "<u4")
        return self.library.encode_to_numpy(text or "", allowed_special="all").astype("<u4", copy=False)
