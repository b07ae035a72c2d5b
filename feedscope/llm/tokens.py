"""Count the tokens that a byte-pair tokenizer gives a text, merging as little as possible.

A tokenizer first cuts a text into pre-tokens and merges each on its own. For a
vocabulary string that encodes alone as one token, no merging is needed: these are
proved once, before the job, and counted directly. Any other pre-token is merged by
the tokenizer the first time it is met and remembered for the rest of the task.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The pre-token pattern that the shortcut knows; other tokenizers encode whole texts.
KNOWN_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# The same pattern for lower-case texts of Latin letters, and what such a text may not hold: characters whose
# class, case or normal form needs the tokenizer's own tables, and marks of special tokens.
_LETTER, _NUMBER = "a-zªµºß-öø-ɏ", "0-9²³¹¼½¾"
_PRETOKEN = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTER}]+|[{_NUMBER}]|[^\s{_LETTER}{_NUMBER}]+")
_BEYOND = re.compile(r"[^\t\n\r\x20-\x7e\xa1-įı-ɏ]|<\|")
#: Remembered pre-tokens of a task at most; then it starts afresh.
REMEMBERED = 500_000


def single_tokens(tokenizer_json: str) -> list[str]:
    """Vocabulary strings that the tokenizer encodes, alone, as exactly one token."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    suffix = json.loads(tokenizer_json)["model"].get("end_of_word_suffix") or ""
    # Byte-level vocabularies write each byte as a printable character: itself, or the next free one from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    as_byte = {chr(b): b for b in plain}
    as_byte |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    words = []
    for word in tokenizer.get_vocab(with_added_tokens=False):
        if word.endswith(suffix):
            data = bytes(as_byte[c] for c in word.removesuffix(suffix))
            words.append(data.decode("utf-8", "replace"))
    words = [w for w in words if w and not _BEYOND.search(w) and _PRETOKEN.fullmatch(w)]
    return [w for w, e in zip(words, tokenizer.encode_batch(words, add_special_tokens=False)) if len(e.ids) == 1]


class TokenCounter(dict):
    """Number of tokens by pre-token; what is missing is merged by the tokenizer."""

    def __init__(self, tokenizer_json: str, singles: list[str]):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.singles = singles
        self.shortcut = bool(singles)

    def __missing__(self, piece: str) -> int:
        if len(self) > REMEMBERED + len(self.singles) or not self:
            self.clear()
            self.update(dict.fromkeys(self.singles, 1))
            if piece in self:
                return 1
        self[piece] = n = self.whole(piece)
        return n

    def whole(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        lowered = text.lower()
        if not self.shortcut or _BEYOND.search(text) or _BEYOND.search(lowered):
            return self.whole(text)
        return sum(map(self.__getitem__, _PRETOKEN.findall(lowered)))


def token_count(tokenizer_path: str, text_col: str = "text") -> Column:
    """Tokens of each whole text as the tokenizer's library counts them, without added special tokens.

    ``tokenizer_path`` is a JSON file of the ``tokenizers`` library, read on the
    driver and sent to the tasks. Special strings inside a text count as the library
    counts them by default. A null text counts as empty.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        content = f.read()
    singles = single_tokens(content) if KNOWN_SPLIT in json.dumps(json.loads(content)["pre_tokenizer"],
                                                                  ensure_ascii=False).replace("\\\\", "\\") else []
    shared: list[TokenCounter] = []

    def run(texts: pd.Series) -> pd.Series:
        if not shared:
            shared.append(TokenCounter(content, singles))
        return pd.Series([shared[0].count(t) for t in texts], dtype="int64")

    return F.pandas_udf(run, "long")(F.col(text_col))
