"""Token ids of whole texts, word by word.

The vocabulary drops white space and never joins tokens across it, so a text's
ids are those of its words in a row. Each worker keeps the ids of words it has
seen, since few words make up most of any corpus.

New words of Latin letters go through the vocabulary as ranks of byte strings,
which is several times faster than its own tokenizer; all others go through
the tokenizer itself. The two merge alike if every token is what its own
bytes merge to, which is checked when the vocabulary is read.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np

#: Words kept by each worker process, about 15 MB.
KEPT_WORDS = 50_000
#: Characters of text whose words are looked up together.
BATCH_CHARS = 2_000_000

_WORD_END = "</w>"
#: Letters, then punctuation without apostrophes: the tokenizer always cuts
#: such a word between the two, and Python and it agree on these characters.
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@[-_{-~]*)")


def _bytes_by_character() -> dict[str, int]:
    """How byte-level vocabularies write bytes: visible ones as themselves, the
    others in turn from U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class WordEncoder:
    """Ids of a byte-level vocabulary that marks word ends with ``</w>``."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = {token.content for token in self.tokenizer.get_added_tokens_decoder().values()}
        vocab = {k: v for k, v in self.tokenizer.get_vocab().items() if k not in special}
        self.ends = np.zeros(max(vocab.values()) + 1, bool)
        self.ends[[i for token, i in vocab.items() if token.endswith(_WORD_END)]] = True
        # A line feed stands for the word end: it is one byte and never inside a word.
        to_byte = _bytes_by_character()
        ranks = {bytes(to_byte[c] for c in token.removesuffix(_WORD_END)) + b"\n" * token.endswith(_WORD_END): i
                 for token, i in vocab.items()}
        self.ranks = tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})
        for token, i in ranks.items():
            if token.endswith(b"\n") and len(token) > 1 and token.isascii() and b"\n" not in token[:-1] and (
                    self.ranks.encode_ordinary(token.decode()) != [i]):
                raise ValueError(f"{token!r} isn't what its bytes merge to")
        self.known: dict[bytes, bytes] = {}

    def _pieces(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of pieces that are never cut and so have one word end each: all
        are encoded as one text, which is cut at the ends again."""
        ids = np.array(self.ranks.encode_ordinary("".join([p.lower() + "\n" for p in pieces])), "<u4")
        cuts = (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
        raw = ids.tobytes()
        return {piece: raw[a:b] for piece, a, b in zip(pieces, [0, *cuts], cuts, strict=False)}

    def learn(self, words: set[bytes]) -> dict[bytes, bytes]:
        plain, other, pieces = [], [], set()
        for raw in words:
            word = raw.decode("utf-8", "replace")
            if match := _PLAIN.fullmatch(word):
                plain.append((raw, match[1], match[2]))
                pieces.update(match.groups())
            else:
                other.append((raw, word))
        ids = self._pieces([p for p in pieces if p]) | {"": b""}
        codes = self.tokenizer.encode_batch_fast([word for _, word in other], add_special_tokens=False)
        return {raw: ids[a] + ids[b] for raw, a, b in plain} | {
            raw: np.array(code.ids, "<u4").tobytes() for (raw, _), code in zip(other, codes)}

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text as unsigned little-endian 32-bit numbers; none
        for a null or empty one."""
        start = 0
        while start < len(texts):
            split, chars = [], 0
            while start < len(texts) and chars < BATCH_CHARS:
                text = texts[start] or ""
                words = text.encode("utf-8", "replace").split()
                split.append((words, [*map(self.known.get, words)]))
                chars += len(text)
                start += 1
            new = self.learn({w for words, ids in split for w, i in zip(words, ids) if i is None})
            for words, ids in split:
                yield b"".join([new[w] if i is None else i for w, i in zip(words, ids)])
            if len(self.known) < KEPT_WORDS:  # what comes first is what comes most
                self.known |= new


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each file and worker process."""
    return WordEncoder(path)
