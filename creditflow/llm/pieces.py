"""Encoding of texts with a byte-level BPE tokenizer, piece by piece.

Most pieces of a text, words with the space before them, occur again and again.
A ``PieceEncoder`` asks for the ids of each new piece once and keeps them.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import filterfalse

import tiktoken
from tokenizers import Tokenizer

_CUT = re.compile(r"(?= \S)")
#: White space after a space, which makes a run that mustn't be cut; and the mark that ``split_pieces`` cuts at.
_ODD_ASCII = ["\0", *[" " + chr(c) for c in (9, 10, 11, 12, 13, 32)]]
_ODD = [*_ODD_ASCII, *[" " + chr(c) for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]]
#: How byte-level BPE tokenizers of this kind split text into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of pieces and their ids that one Python worker keeps, about.
KEPT_BYTES = 48_000_000
#: What Python needs for a kept piece besides its characters and ids.
_PIECE_BYTES = 150
#: Characters of a piece that is worth keeping; longer ones hardly occur twice.
LONGEST_KEPT = 64
#: Characters of text that are looked up together.
_AT_ONCE = 1_000_000


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, without truncation and padding; each Python worker reads it once."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs as many tasks as there are cores
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def special_texts(path: str) -> tuple[str, ...]:
    return tuple(t.content for t in load_tokenizer(path).get_added_tokens_decoder().values())


def split_pieces(text: str, special: Iterable[str] = ()) -> list[str]:
    """Cut a text before every space that a character other than white space follows.

    A byte-level BPE tokenizer with the usual word pattern always starts a new word there, and
    what stands on one side doesn't change how the other side is split.  So the
    ids of a text are those of its pieces in order.  Only texts with an added token such as
    an end mark stay whole, because the tokenizer cuts those first.
    """
    if any(s in text for s in special):
        return [text]
    if any(odd in text for odd in (_ODD_ASCII if text.isascii() else _ODD)):
        return _CUT.split(text)
    return text.replace(" ", "\0 ").split("\0")


@lru_cache(maxsize=1)
def byte_letters() -> dict[int, str]:
    """The printable character by which a byte-level vocabulary writes each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def token_bytes(path: str) -> list[bytes]:
    """The bytes of every token, by its id."""
    tokenizer, byte_of = load_tokenizer(path), {letter: byte for byte, letter in byte_letters().items()}
    table = [b""] * tokenizer.get_vocab_size(with_added_tokens=True)
    for token, number in tokenizer.get_vocab(with_added_tokens=True).items():
        table[number] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
    return table


@lru_cache(maxsize=2)
def rank_merger(path: str) -> Callable[[str], bytes]:
    """Encode a text of any length by merging its bytes by the ranks of the tokenizer's vocabulary.

    Gives the ids that the tokenizer itself gives, as little-endian unsigned 32-bit integers, several times as fast.
    """
    added = {number: token.content for number, token in load_tokenizer(path).get_added_tokens_decoder().items()}
    ranks = {token: number for number, token in enumerate(token_bytes(path)) if number not in added}
    encoding = tiktoken.Encoding("merges", pat_str=WORD_PATTERN, mergeable_ranks=ranks,
                                 special_tokens={token: number for number, token in added.items()})
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()


class PieceEncoder:
    """Turns texts into ids; ``encode_new`` gives the ids of pieces it hasn't met lately.

    What it keeps is bounded in bytes, whatever the texts hold: long pieces, such as whole
    texts without spaces, are encoded each time.
    """

    def __init__(self, encode_new: Callable[[list[str]], list[bytes]], special: Iterable[str] = (),
                 kept_bytes: int = KEPT_BYTES):
        self._encode_new, self._special, self._limit = encode_new, tuple(special), kept_bytes
        self._known: dict[str, bytes] = {}
        self.kept_bytes = 0

    def __call__(self, texts: Iterable[str]) -> Iterator[bytes]:
        group, size = [], 0
        for text in texts:
            group.append(split_pieces(text, self._special))
            size += len(text)
            if size >= _AT_ONCE:
                yield from self._encode(group)
                group, size = [], 0
        yield from self._encode(group)

    def _encode(self, group: list[list[str]]) -> list[bytes]:
        new: set[str] = set()
        for pieces in group:
            new.update(filterfalse(self._known.__contains__, pieces))
        fresh = list(new)
        ids = self._encode_new(fresh)
        self._known.update(zip(fresh, ids))
        encoded = [b"".join(map(self._known.__getitem__, pieces)) for pieces in group]
        for piece in fresh:
            if len(piece) > LONGEST_KEPT:
                del self._known[piece]
        self.kept_bytes += sum(_PIECE_BYTES + len(p) + len(i) for p, i in zip(fresh, ids) if len(p) <= LONGEST_KEPT)
        if self.kept_bytes > self._limit:
            self._known.clear()
            self.kept_bytes = 0
        return encoded
