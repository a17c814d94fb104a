"""Token ids of words under a BPE vocabulary with word ends.

Such a tokenizer splits at white space and between letters and punctuation,
and ignores case.  So a text's ids are those of its words in a row, and a
word's are those of its stem and of the marks that end it.  Each word is
looked up once while it is remembered: plain Latin stems go through a fast encoder holding
the same merges, anything else through the tokenizer itself.
"""

from __future__ import annotations

import json
import re

import numpy as np

WORD_END = "</w>"
#: Per line, a lower-case Latin stem and marks that the tokenizer always splits off, or another word.
PARTS = re.compile(r"([a-zß-öø-ÿ]+)([.,!?;:$*#%&|]*)\n|([^\n]+)\n")


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordIds(dict):
    """Words (UTF-8) to their ids as little-endian unsigned 32-bit bytes."""

    def __init__(self, vocabulary: str, most: int):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.most = most
        self.marks = {"": b""}
        spec, symbols = json.loads(vocabulary), byte_symbols()
        special = {t["content"] for t in spec["added_tokens"]}
        # A line feed, which no word holds, stands for the word end.
        ranks = {bytes(symbols[c] for c in token.removesuffix(WORD_END))
                 + b"\n" * token.endswith(WORD_END): i
                 for token, i in spec["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks,
                                      special_tokens={})
        self.ends = np.zeros(max(ranks.values()) + 1, bool)
        self.ends[[i for token, i in ranks.items() if token.endswith(b"\n")]] = True

    def learn(self, texts: list[list[bytes]]) -> None:
        """Look up all words of some texts; forgets earlier ones when it holds too many."""
        new = set().union(*texts)
        if len(self) + len(new) > self.most:
            self.clear()
        new = list(new.difference(self))
        found = PARTS.findall(b"\n".join([*new, b""]).decode().lower())
        stems = [stem for stem, _, _ in found if stem]
        for m in {marks for _, marks, _ in found} - self.marks.keys():
            self.marks[m] = self.slow(m)
        if stems:
            ids = np.array(self.fast.encode_ordinary("\n".join(stems) + "\n"), "<u4")
            cuts, raw, marks = (4 * np.flatnonzero(self.ends[ids]) + 4).tolist(), ids.tobytes(), self.marks
            plain = [(word, m) for word, (stem, m, _) in zip(new, found) if stem]
            self.update({word: raw[a:b] + marks[m] for (word, m), a, b in zip(plain, [0, *cuts], cuts)})
        self.update({word: self.slow(word.decode()) for word, (_, _, other) in zip(new, found) if other})

    def slow(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
