"""Token ids of whole texts through the ``tokenizers`` library, remembered word by word.

The byte-level and word-level BPE tokenizers used here never form a token that
reaches from a character that is not white space into white space.  A text cut
at such places therefore has the same ids as its pieces one after the other,
so each distinct piece (a word with the white space before it) goes through the
library once per Python worker and is looked up afterwards.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

# Unicode White_Space as a regular-expression set: what \s means to the tokenizers (Python's \s has four more).
WHITE = "\t\n\v\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECE = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
_CUT = re.compile(f"(?<=[^{WHITE}])[{WHITE}]")
_RUN = re.compile(f"[{WHITE}][ \n]")
_RARE_WHITE = [c for c in map(chr, range(0x3001)) if c not in " \n" and re.match(f"[{WHITE}]", c)]
# Bytes of words that a worker remembers: over half a million, as learning one anew takes far longer than a lookup.
CACHE_BYTES = 140_000_000
_ENTRY_BYTES = 200


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ids_as_bytes(ids: list[int]) -> bytes:
    """Little-endian unsigned 32-bit ids."""
    return array("I", ids).tobytes()


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level BPE: printable ones for themselves, others from 256 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return {b: chr(b if b in own else next(others)) for b in range(0x100)}


class _Pieces:
    """Ids of short pieces of text by one tokenizer file.

    Most pieces are a plain Latin word with white space before and punctuation
    after it.  For those the places where the tokenizer cuts are known, and its
    BPE model is asked directly, which takes a fraction of a full call.
    Which form of a word the model expects is found by trial when the file is
    loaded; all other pieces, and all if no form fits, take the full call.
    """

    # Letters that lower-case and compose one by one (U+0130 does not), then ASCII punctuation.
    WORD = re.compile("([ \n]?)([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]{1,99})([!-/:-@\\[-`{-~]*)")
    TRIAL = [" Word", "\n\u00c9t\u00e9,", "stop...", " stra\u00dfe!", "\nin", " a|", " end$$*", "it'"]

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenize, self.letters = self.tokenizer.model.tokenize, _byte_letters()
        self.around: dict[str, list[int]] = {}
        want = [self.full(p) for p in self.TRIAL]
        # The model expects words with the blank before them, or in small letters and without it.
        for self.lower in (False, True):
            self.direct = True
            self.direct = [self.ids(p) for p in self.TRIAL] == want
            if self.direct:
                break

    def full(self, piece: str) -> list[int]:
        return self.tokenizer.encode(piece, add_special_tokens=False).ids

    def beside(self, part: str) -> list[int]:
        """Ids of a newline or of punctuation next to a word."""
        if part not in self.around:
            self.around[part] = self.full(part)
        return self.around[part]

    def ids(self, piece: str) -> list[int]:
        if not self.direct:
            return self.full(piece)
        if piece[:1] == " " and len(piece) < 100 and piece.isascii() and piece[1:].isalpha():
            return [t.id for t in self.tokenize(piece[1:].lower() if self.lower else self.letters[32] + piece[1:])]
        found = self.WORD.fullmatch(piece)
        if not found:
            return self.full(piece)
        space, word, marks = found.groups()
        if self.lower:
            word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.letters)
        if space == " " and not self.lower:
            word = self.letters[32] + word
        ids = [t.id for t in self.tokenize(word)]
        if space == "\n":
            ids = self.beside(space) + ids
        return ids + self.beside(marks) if marks else ids


class _Memo(dict):
    """Values of words; a missing one is learnt when it is looked up."""

    def __init__(self, learn: Callable[[str], object]):
        super().__init__()
        self.learn, self.size = learn, 0
        self.before: dict[str, object] = {}

    def __missing__(self, word: str) -> object:
        value = self.before.get(word)
        if value is None:
            value = self.learn(word)
        self[word] = value
        self.size += len(word) + _ENTRY_BYTES
        return value

    def trim(self) -> None:
        """Once the words fill half of CACHE_BYTES, forgets those not looked up since this last happened."""
        if self.size > CACHE_BYTES // 2:
            self.before = dict(self)
            self.clear()
            self.size = 0


class WordEncoder:
    """Encodes texts with one tokenizer file; ``value`` turns a piece's ids into what is kept."""

    def __init__(self, path: str, value: Callable[[list[int]], object]):
        ids = _Pieces(path).ids
        # Keys of ``spaced`` leave out the space before a word; a word that starts a line keeps its newline.
        self.spaced = _Memo(lambda w: value(ids(w if w[:1] == "\n" else " " + w)))
        self.plain = _Memo(lambda w: value(ids(w)))

    def values(self, texts: Iterable[str]) -> Iterator[Iterable]:
        """Per text, the kept values of its pieces in order; to be used up before the next text is asked for."""
        for text in texts:
            self.spaced.trim()
            self.plain.trim()
            first, *words = text.replace("\n", " \n").split(" ")
            # Only an empty word, a lone newline or a rarer white character can come from a run; that is quick to rule out.
            if ("" in words or "\n" in words or any(c in text for c in _RARE_WHITE)) and _RUN.search(text):
                yield map(self.plain.__getitem__, _PIECE.findall(text))  # cut only in front of runs of white space
                continue
            values = map(self.spaced.__getitem__, words)
            yield chain([self.plain[first]], values) if first else values


@lru_cache(maxsize=4)
def id_encoder(path: str) -> WordEncoder:
    """The worker's encoder of ``path`` that keeps ids as bytes."""
    return WordEncoder(path, ids_as_bytes)


@lru_cache(maxsize=4)
def length_encoder(path: str) -> WordEncoder:
    """The worker's encoder of ``path`` that keeps only the number of ids."""
    return WordEncoder(path, len)


def cut_safely(text: str, limit: int) -> Iterator[str]:
    """``text`` in pieces of about ``limit`` characters, cut only where no token can cross."""
    start = 0
    while len(text) - start > limit:
        found = _CUT.search(text, start + limit)
        if not found:
            break
        yield text[start:found.start()]
        start = found.start()
    yield text[start:]


def balanced(texts: Iterable[str | None], limit: int = 100_000) -> Iterator[tuple[list[int], list[str]]]:
    """Groups of about ``limit`` characters: the row number of each piece, and the pieces.

    Null counts as the empty text.  A text over the limit is cut safely and may
    lie in several groups.
    """
    rows: list[int] = []
    pieces: list[str] = []
    size = 0
    for row, text in enumerate(texts):
        for piece in cut_safely(text or "", limit):
            rows.append(row)
            pieces.append(piece)
            size += len(piece)
            if size >= limit:
                yield rows, pieces
                rows, pieces, size = [], [], 0
    if rows:
        yield rows, pieces


def id_bytes(texts: Iterable[str | None], path: str, end_id: int) -> Iterator[bytes]:
    """Per text its ids and ``end_id`` as bytes, one text's ids in memory at a time beside its group."""
    encoder, end = id_encoder(path), ids_as_bytes([end_id])
    row, parts = 0, []
    for rows, pieces in balanced(texts):
        for at, values in zip(rows, encoder.values(pieces)):
            if at != row:
                yield b"".join([*parts, end])
                row, parts = at, []
            parts.append(b"".join(values))
    if parts:
        yield b"".join([*parts, end])
