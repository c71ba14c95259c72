"""Token ids word by word, for tokenizers that drop white space."""

from __future__ import annotations

import os
import re
from array import array

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Lower-case letters of Western European languages, then ASCII marks other than the apostrophe.
PLAIN_WORD = re.compile(r"([a-z\u00df-\u00f6\u00f8-\u00ff]+)([!-&(-/:-@\[-`{-~]*)")
#: Vocabularies over bytes spell each byte of an accented letter as a character of its own.
LETTER_BYTES = {code: ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))[0][0]
                for code in range(0xDF, 0x100)}

_encoders: dict[str, WordEncoder] = {}


class WordEncoder(dict):
    """The ids of words, worked out when a word is first looked up.

    Encoding word by word equals encoding whole texts when the tokenizer drops
    white space and never joins characters across it.  Two shortcuts are taken
    if the tokenizer allows them: capitals are folded before the lookup, and a
    word of plain letters goes straight to the vocabulary's merges, apart from
    the marks that close it.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model
        self.special = [token.content.lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.folds = self._ids("Bridge") == self._ids("bridge")
        self.direct = all(self._ids(f"{word}{marks}") == self._merged(word) + self._merged(marks)
                          for word in ("bridge", "q", "xqzv", "stra\u00dfe", "\u00e0\u00ed\u00ff")
                          for marks in ("", *".,!?;:", "...", "&&#", ")\"", "$|<>"))

    def _ids(self, word: str) -> list[int]:
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _merged(self, word: str) -> list[int]:
        spelled = word if word.isascii() else word.translate(LETTER_BYTES)
        return [token.id for token in self.merges.tokenize(spelled)] if word else []

    @staticmethod
    def of(path: str) -> WordEncoder:
        """The Python worker's encoder; workers serve many tasks."""
        if path not in _encoders:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
            _encoders[path] = WordEncoder(path)
        return _encoders[path]

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        plain = PLAIN_WORD.fullmatch(text) if self.direct else None
        if plain and plain[2]:
            letters = plain[1].encode()
            found = self[letters] + self[word[len(letters):]]
        else:
            found = array("I", self._merged(text) if plain else self._ids(text)).tobytes()
        self[word] = found
        return found

    def folded(self, texts: pa.StringArray) -> pa.StringArray:
        """ASCII capitals folded, unless that would make a special token of ordinary text."""
        folded = pc.ascii_lower(texts) if self.folds else texts
        for token in self.special:
            folded = pc.if_else(pc.match_substring(folded, token), texts, folded)
        return folded
