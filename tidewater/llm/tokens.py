"""Token ids of whole texts, for tokenizer files of the ``tokenizers`` library.

Prose repeats its words, and a byte-level BPE never joins text across a blank that is
followed by a visible character.  Texts are therefore cut there and each distinct piece is
encoded once per worker, with a bounded memory of recent pieces.
"""

from __future__ import annotations

import json
from array import array

#: The split pattern of byte-level BPE vocabularies of this family.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class _Memo(dict):
    """Ids by piece, as little-endian bytes; None marks a piece that must not stand alone."""

    def __init__(self, encode, limit: int):
        super().__init__()
        self._encode, self._limit = encode, limit

    def __missing__(self, piece: str):
        if len(self) >= self._limit:
            self.clear()
        ids = None if not piece or piece[0].isspace() else array("I", self._encode(" " + piece)).tobytes()
        self[piece] = ids
        return ids


class TokenIds:
    """``encode(text)`` gives the ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str, memory: int = 300_000):
        import tokenizers
        self._whole = tokenizers.Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self._added = [t["content"] for t in spec.get("added_tokens", [])]
        ranks = _byte_ranks(spec)
        self._memo = None
        if ranks:
            import tiktoken
            self._plain = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks,
                                            special_tokens={}).encode_ordinary
            self._memo = _Memo(self._plain, memory)

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        if self._memo is None or any(t in text for t in self._added):
            return array("I", self._whole.encode(text, add_special_tokens=False).ids).tobytes()
        first, *rest = text.split(" ")
        memo = self._memo
        try:
            head = array("I", self._plain(first)).tobytes() if first else b""
            return head + b"".join([memo[piece] for piece in rest])
        except TypeError:  # runs of white space are tokens of their own
            return array("I", self._plain(text)).tobytes()


def _byte_ranks(spec: dict) -> dict[bytes, int] | None:
    """Ids by byte string if the file is a plain byte-level BPE whose ids follow its merges."""
    pre, model = spec.get("pre_tokenizer") or {}, spec["model"]
    if (pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or spec.get("normalizer")
            or not pre.get("use_regex", True) or model.get("type") != "BPE" or model.get("dropout")):
        return None
    # Printable bytes stand for themselves in the file, the others for characters from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    added = {t["content"] for t in spec.get("added_tokens", [])}
    vocab = {s: i for s, i in model["vocab"].items() if s not in added}
    pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
    merged = [vocab.get("".join(m)) for m in pairs]
    if None in merged or merged != sorted(merged) or any(c not in byte for s in vocab for c in s):
        return None
    return {bytes(byte[c] for c in s): i for s, i in vocab.items()}
