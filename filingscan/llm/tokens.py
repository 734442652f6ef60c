"""Exact token ids of whole texts, with a bounded cache of the words already encoded.

Corpora repeat their words, so most of a text's ids are looked up instead of
computed. A text is cut only where the tokenizer itself always cuts: before a
white-space character that follows a visible one. The ids are therefore those
of encoding the whole text at once.
"""

from __future__ import annotations

import json
import os
import re
from array import array

# Words kept per Python worker. A full cache takes no more words, and starts
# afresh once it has missed as many as it holds.
CACHE_WORDS = 1_000_000
# Longer words are encoded but not kept.
CACHE_WORD_CHARS = 48

# Letters for which Unicode normalisation and word splitting hold no surprises.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
# A word of such letters, perhaps after a line break or before punctuation. The
# tokenizers always cut between these parts.
_word_parts = re.compile(rf"(\n?)([{LETTERS}]+)([!-&(-/:-@\[-`{{-~]*)").fullmatch
# Control characters that Python counts as white space and the tokenizers don't.
UNSAFE_SPACES = "\x1c\x1d\x1e\x1f"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the process's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write each byte as a printable character."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordEncoder(dict):
    """``encode(text)`` gives the ids as bytes: little-endian, unsigned, 32 bits each.

    As a dict it maps a word to its packed ids. Tokenizers of a kind for which
    the cuts are not known to be safe encode every text as a whole.
    """

    def __init__(self, path: str, cache_words: int = CACHE_WORDS):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        super().__init__()
        self.cache_words = cache_words
        self.missed = 0
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = tuple(t["content"] for t in spec.get("added_tokens") or ())
        pre, norm = spec.get("pre_tokenizer") or {}, spec.get("normalizer")
        byte_level = pre.get("type") == "ByteLevel" and pre.get("use_regex", True) and not pre.get("add_prefix_space")
        # "spaced": a word's ids include the space before it; "bare": white space is dropped.
        self.kind = None
        if spec["model"]["type"] == "BPE":
            if byte_level and norm is None:
                self.kind = "spaced"
            elif self._drops_space(pre) and spec["model"].get("end_of_word_suffix"):
                self.kind = "bare"
        self.letters = _byte_letters()
        self.lower = "Lowercase" in json.dumps(norm)

    @staticmethod
    def _drops_space(pre: dict) -> bool:
        steps = pre.get("pretokenizers") or []
        return any(s["type"] == "Split" and s["behavior"] == "Removed" and s.get("invert") for s in steps)

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _letters(self, word: str) -> bytes:
        """Ids of one word of plain letters, with its space if it has one."""
        if word[0] == " " or not word.isascii():
            word = word.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.model.tokenize(word)]).tobytes()

    def _missing(self, word: str) -> bytes:
        """A key is a word after one space, after a line break of its own or, marked by a 0, after nothing."""
        joined = word[0] == "\0" if word else False
        parts = _word_parts(word[1:] if joined else word)
        if parts is None:
            text = word[1:] if joined else word if self.kind == "bare" or word[:1] == "\n" else " " + word
            return self.whole(text)
        line, letters, marks = parts.groups()
        if self.kind == "bare":
            plain = letters.lower() if self.lower else letters
            if marks or plain != word:
                return self[plain] + (self["\0" + marks] if marks else b"")
            return self._letters(plain)
        if line:
            return self["\0\n"] + self["\0" + letters + marks]
        if marks:
            return self["\0" + letters if joined else letters] + self["\0" + marks]
        return self._letters(letters if joined else " " + letters)

    def __missing__(self, word: str) -> bytes:
        ids = self._missing(word)
        if len(word) > CACHE_WORD_CHARS:
            return ids
        if len(self) >= self.cache_words:
            self.missed += 1
            if self.missed < self.cache_words:
                return ids
            self.clear()
            self.missed = 0
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        if self.kind is None or "\0" in text or any(s in text for s in (*self.special, *UNSAFE_SPACES)):
            return self.whole(text)
        words = text.split()
        if self.kind == "bare":
            return b"".join(map(self.__getitem__, words))
        spaces = text.count(" ") + text.count("\n")
        if len(words) == spaces + 1 and len("".join(words)) + spaces == len(text):
            # Every word but the first follows exactly one space or line break.
            words = text.replace("\n", " \n").split(" ")
            words[0] = "\0" + words[0]
            return b"".join(map(self.__getitem__, words))
        words = re.findall(r"\s*\S+|\s+", text)
        return b"".join([
            self[w[1:] if w[0] == " " and len(w) > 1 and not w[1].isspace() else "\0" + w] for w in words
        ])


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str, cache_words: int = CACHE_WORDS) -> WordEncoder:
    """The process's encoder of a vocabulary file; its cache outlives a task."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path, cache_words)
    return _ENCODERS[path]
