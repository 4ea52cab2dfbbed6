"""Public tokenizers with the words they have met kept at hand.

Both classes give exactly what their library gives for the whole text.  They rest on a property of
the vocabulary, checked when it is loaded: no token reaches across a space.  So a text's tokens are
those of its words one after another, and a word needs encoding once per worker instead of at each
of its occurrences.  A vocabulary without the property is used on whole texts.
"""

from __future__ import annotations

import functools
import json
import os
import struct
from pathlib import Path

#: Words kept per worker process, about 350 MB; beyond it the store starts anew.
MOST_WORDS = 1_500_000


class WordIds:
    """Token ids of a ``tokenizers`` file as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
        from tokenizers import Tokenizer

        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        self.whole = Tokenizer.from_str(json.dumps(spec))
        steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        self.apart = (steps[0].get("type"), steps[0].get("behavior"), steps[0].get("invert")) == ("Split", "Removed", True) \
            and r"\s" in steps[0]["pattern"].get("Regex", "") and "Lowercase" in json.dumps(spec["normalizer"])
        # below U+0130 normalising is nothing but lower-casing, which str.lower does faster
        self.lowered = Tokenizer.from_str(json.dumps(spec | {"normalizer": None}))
        self.words: dict[str, bytes] = {"": b""}

    def _pack(self, tokenizer, texts: list[str]) -> list[bytes]:
        found = (e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in found]

    def __call__(self, text: str) -> bytes:
        if not self.apart or "<|" in text or not _latin(text):
            return self._pack(self.whole, [text])[0]
        if len(self.words) > MOST_WORDS:
            self.words = {"": b""}
        words = text.lower().replace("\n", " ").split(" ")
        found = list(map(self.words.get, words))
        if None in found:
            self._learn({w for w, ids in zip(words, found) if ids is None})
            found = map(self.words.__getitem__, words)
        return b"".join(found)

    def _learn(self, words: set[str]) -> None:
        # marks after a letter or digit are tokens of their own: "word," needs "word" and "," only
        cut = {w: len(w.rstrip(".,")) for w in words}
        cut = {w: n if n and w[n - 1].isalnum() else len(w) for w, n in cut.items()}
        parts = {p for w, n in cut.items() for p in (w[:n], w[n:]) if p not in self.words}
        new = list(parts)
        self.words.update(zip(new, self._pack(self.lowered, new)))
        self.words.update((w, self.words[w[:n]] + self.words[w[n:]]) for w, n in cut.items() if n < len(w))


def _latin(text: str) -> bool:
    if text.isascii():
        return True
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


class PieceCounts:
    """Number of tokens of a ``sentencepiece`` model, without begin and end."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        plain = self.model.normalize("a ﬁ  b ") == "▁a ﬁ▁▁b▁"
        self.apart = plain and not any("▁" in p.lstrip("▁") for p in pieces)
        self.words: dict[str, int] = {}

    def __call__(self, text: str) -> int:
        if not text:
            return 0
        words = text.split(" ")
        if not self.apart or "" in words or "▁" in text:  # runs of spaces have tokens of their own
            return len(self.model.encode(text))
        found = list(map(self.words.get, words))
        if None in found:
            if len(self.words) > MOST_WORDS:
                self.words = {}
            new = list({w for w in words if w not in self.words})
            self.words.update(zip(new, map(len, self.model.encode(new, num_threads=1))))
            found = map(self.words.__getitem__, words)
        return sum(found)


@functools.cache
def word_ids(path: str) -> WordIds:
    """One encoder per worker process and file."""
    return WordIds(path)


@functools.cache
def token_counter(path: str):
    """Text -> number of tokens, for ``.json`` (tokenizers) and ``.model`` (sentencepiece) files."""
    if path.endswith(".json"):
        ids = word_ids(path)
        return lambda text: len(ids(text)) // 4
    return PieceCounts(path)
