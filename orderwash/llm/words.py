"""Hashes of the words and word runs of many texts at once."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from typing import AnyStr

import numpy as np

#: Words are runs of letters, digits and non-ASCII characters, in lower case.
#: ``spaced`` first parts them where they have no ASCII character between them.
WORD = re.compile(r"[0-9a-z\x80-\U0010ffff]+")
_IN_WORD = np.array([chr(i).isalnum() or i >= 128 for i in range(256)])
_random = np.random.default_rng(20)
_OF_BYTE = _random.integers(1, 2**64, 256, dtype=np.uint64)
_OF_PLACE = _random.integers(1, 2**64, 4096, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_IN_PREFIX = np.random.default_rng(50).integers(1, 2**63, 256, dtype=np.uint64)
#: Characters of text that are hashed at once.
CHUNK = 1_000_000
#: Punctuation, symbols and spaces outside ASCII.
_BORDER = re.compile("[" + "".join(re.escape(c) for c in map(chr, range(0x80, 0x10000)) if unicodedata.category(c)[0] in "PSZ") + "]")
#: Thai and Lao, Burmese, Khmer, kana, and Chinese characters: scripts that put no spaces between words.
_ALONE = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def spaced(text: str) -> str:
    """The text in lower case, with spaces for punctuation and around each character of a script without spaces."""
    text = text.lower()
    return text if text.isascii() else _ALONE.sub(r" \g<0> ", _BORDER.sub(" ", text))


def split_words(text: str) -> list[str]:
    return WORD.findall(spaced(text))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information in each 64-bit number over all its bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    done = 1
    while done < n:
        out[done:2 * done] = out[:min(done, n - done)] * np.uint64(pow(base, done, 2**64))
        done *= 2
    return out


class PrefixHashes:
    """Hashes of all prefixes of ``data``, from which that of any piece follows."""

    _up = _down = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        cls = PrefixHashes
        if len(cls._up) <= len(data):
            cls._up, cls._down = (_powers(b, len(data) * 2) for b in (_BASE, pow(_BASE, -1, 2**64)))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_IN_PREFIX[data] * self._up[:len(data)], dtype=np.uint64)])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each piece from a start to an end."""
        return mixed((self.sums[ends] - self.sums[starts]) * self._down[starts])

    def of_all(self, length: int) -> np.ndarray:
        """Hash of the piece of ``length`` bytes at each place that has as many."""
        sums = self.sums[length:] - self.sums[:-length]
        return mixed(sums * self._down[:len(sums)])


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words start, with the end last."""
    octets = [spaced(t).encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" " + b" ".join(octets) + b" ", np.uint8)
    starts_of_texts = np.cumsum([1, *[len(o) + 1 for o in octets]])
    inside = _IN_WORD[data]
    change = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, lengths = change[::2], change[1::2] - change[::2]
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    first = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    values = _OF_BYTE[data[inside]] * _OF_PLACE[place & 4095]
    return mixed(np.add.reduceat(values, first)), np.searchsorted(starts, starts_of_texts)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` words; runs may cross the borders of texts."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n]
    return mixed(total)


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` values in a row, along the last axis."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[..., :-done], values[..., done:])
        done *= 2
    rest = width - done
    return np.minimum(values[..., :values.shape[-1] - rest], values[..., rest:]) if rest else values


def in_chunks(texts: list[AnyStr | None], empty: AnyStr = "") -> Iterator[tuple[int, list[AnyStr]]]:
    """Cut a list into parts of about CHUNK characters, each with its place; null becomes ``empty``."""
    part, size, at = [], 0, 0
    for i, text in enumerate(texts):
        part.append(text or empty)
        size += len(part[-1])
        if size >= CHUNK or i == len(texts) - 1:
            yield at, part
            part, size, at = [], 0, i + 1
