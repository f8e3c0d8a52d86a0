"""Token ids of whole texts, with the words of a text encoded once and remembered."""

from __future__ import annotations

from array import array
from functools import lru_cache
from unicodedata import normalize

from tokenizers import Tokenizer

# Words remembered by one Python worker, and bytes of the longest; about 100 MB together. Forgetting them only costs time.
REMEMBERED_WORDS, LONGEST_REMEMBERED = 600_000, 48


def _byte_letters() -> dict[int, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else the next after U+00FF."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {b: 256 + n for n, b in enumerate(others)}


BYTE_LETTERS = _byte_letters()


def little_endian(ids: list[int]) -> bytes:
    """Ids as unsigned 32-bit integers."""
    return array("I", ids).tobytes()


class WordEncoder(dict):
    """Maps a word (UTF-8 bytes without white space) to the bytes of its ids.

    Right for tokenizers that drop white space and never join pieces across
    it, so that a text's ids are those of its words in a row. ``fits`` tells
    whether a tokenizer is of that kind. Long words, such as a text without
    spaces, are encoded anew each time, which bounds the memory by bytes.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    @staticmethod
    def fits(tokenizer: Tokenizer) -> bool:
        def ids(text: str) -> list[int]:
            return tokenizer.encode(text, add_special_tokens=False).ids

        split = ids("One, two") == ids("one,") + ids("two") == ids("one") + ids(",") + ids("two")
        letters = WordEncoder(tokenizer)._letters
        same = all(letters(word) == ids(word) for word in ("word", "Été", "E\u0301tude", "Straße", "서울"))
        return split and same and ids(" one \n two ") == ids("one two")

    def _letters(self, word: str) -> list[int] | None:
        """Ids of a word made of letters only, which is one piece for the model; None for any other word."""
        if not word.isascii():
            word = "".join(map(str.lower, normalize("NFC", word)))
            if not word.isalpha():
                return None
            word = word.encode().decode("latin-1").translate(BYTE_LETTERS)
        elif not word.isalpha():
            return None
        return [t.id for t in self.tokenizer.model.tokenize(word)]

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if len(text) > 1 and text[-1] in ",." and text[:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            known = self._letters(text)
            ids = little_endian(self.tokenizer.encode(text, add_special_tokens=False).ids if known is None else known)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                # The words met last go. Frequent ones are met early, so they stay.
                while len(self) > REMEMBERED_WORDS // 2:
                    self.popitem()
            self[word] = ids
        return ids


class TextEncoder:
    """Encodes whole texts, given as UTF-8 bytes, into little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.words = WordEncoder(self.tokenizer) if WordEncoder.fits(self.tokenizer) else None

    def __call__(self, text: bytes | None) -> bytes:
        if not text:
            return b""
        # A special token's own text is found before lower-casing, so such texts take the long way.
        if self.words is None or b"<|" in text:
            return little_endian(self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids)
        return b"".join(map(self.words.__getitem__, text.lower().split()))


@lru_cache(maxsize=4)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, made once in each Python worker."""
    return TextEncoder(path)
