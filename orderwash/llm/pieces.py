"""Encode texts with a SentencePiece model of the merge type (BPE), and decode them.

A text starts as single characters.  An agenda holds all neighbouring pairs that make up a piece of
the vocabulary, best score first and leftmost first among equals.  Each pair taken from it becomes one symbol,
which may form new pairs with its neighbours.  Words don't share pairs, so the agendas of many short words are kept in
arrays and give up their best pairs at the same time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from orderwash.llm.words import in_chunks

#: The library writes spaces as this character.
SPACE = "▁"
#: Words whose ids each Python worker remembers.
KNOWN_WORDS = 300_000
#: Characters of words that are merged together with others, and remembered.
SHORT = 40


class PieceEncoder:
    """The merges of one model; ``encode`` gives each text's ids as little-endian unsigned 32-bit integers."""

    def __init__(self, library: SentencePieceProcessor):
        self.library = library
        special = {i for i in range(len(library)) if library.is_control(i) or library.is_unknown(i) or library.is_byte(i)}
        if any(library.is_unused(i) for i in range(len(library))):
            raise ValueError("models with unused pieces are not supported")
        self.pieces = {library.id_to_piece(i): i for i in range(len(library)) if i not in special}
        #: Pieces with a high score are merged first.
        self.rank = {piece: -library.get_score(i) for piece, i in self.pieces.items()}
        in_bytes = [library.piece_to_id(f"<0x{i:02X}>") for i in range(256)]
        self.of_byte = in_bytes if library.is_byte(in_bytes[0]) else None
        #: Characters that occur in pieces only, and a number for each symbol that can be part of a pair.
        self.lone = sorted({c for piece in self.pieces for c in piece} - set(self.pieces))
        self.numbers = self.pieces | {c: len(library) + i for i, c in enumerate(self.lone)}
        pairs = sorted((self.numbers[piece[:i]] << 32 | self.numbers[piece[i:]], self.rank[piece], n) for piece, n in self.pieces.items()
                       for i in range(1, len(piece)) if piece[:i] in self.numbers and piece[i:] in self.numbers)
        self.pairs, self.pair_ranks, self.pair_pieces = (np.array(column, kind) for column, kind in zip(zip(*pairs), (np.int64, float, np.int64)))
        # No merge crosses the start of a word if no piece has a space after another character.
        apart = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.pieces)
        self.word = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else ".+", re.DOTALL)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        words = [self.word.findall(self.library.normalize(text)) for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        known = self.known
        new = [word for word in {word for some in words for word in some} if word not in known]
        short = [word for word in new if len(word) <= SHORT]
        known.update(zip(short, self._merged_together(short)))
        long = {word: self._merged(word) for word in new if len(word) > SHORT}
        found = [b"".join([known[word] if word in known else long[word] for word in some]) for some in words]
        return found if self.of_byte else [self._one_unknown(ids) for ids in found]

    def _one_unknown(self, ids: bytes) -> bytes:
        """Without pieces for bytes, neighbouring unknown characters share one id."""
        all_ids = np.frombuffer(ids, "<u4")
        unknown = all_ids == self.library.unk_id()
        return all_ids[~(unknown & np.concatenate([[False], unknown[:-1]]))].tobytes()

    def _merged_together(self, words: list[str]) -> list[bytes]:
        """The ids of each word, after all merges in it; each round merges the best pair of every word that has one."""
        if not words:
            return []
        codes, place = np.unique(np.frombuffer("".join(words).encode("utf-32-le"), "<u4"), return_inverse=True)
        characters = [chr(code) for code in codes]
        # Characters without a piece get numbers beyond the vocabulary.
        symbols = np.array([self.numbers.get(c, len(self.library) + len(self.lone) + i) for i, c in enumerate(characters)])[place]
        of_word = np.repeat(np.arange(len(words)), [len(word) for word in words])

        def look_up(left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Rank and piece of the pairs that start at these places; the rank is infinite where there is none."""
            right = np.minimum(left + 1, len(symbols) - 1)
            pair = symbols[left] << 32 | symbols[right]
            at = np.searchsorted(self.pairs, pair).clip(max=len(self.pairs) - 1)
            real = (self.pairs[at] == pair) & (of_word[left] == of_word[right]) & (left < right)
            return np.where(real, self.pair_ranks[at], np.inf), self.pair_pieces[at]

        rank, piece = look_up(np.arange(len(symbols)))
        finished = []  # symbols and their words
        while len(symbols):
            starts = np.flatnonzero(np.diff(of_word, prepend=-1))
            sizes = np.diff(starts, append=len(symbols))
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            keep = best < np.inf
            finished.append((symbols[~keep], of_word[~keep]))
            chosen = np.flatnonzero((rank == best) & keep)
            chosen = chosen[np.diff(of_word[chosen], prepend=-1) > 0]
            symbols[chosen] = piece[chosen]
            keep[chosen + 1] = False
            now = (np.cumsum(keep) - 1)[chosen]
            symbols, of_word, rank, piece = symbols[keep], of_word[keep], rank[keep], piece[keep]
            for changed in (now, now[now > 0] - 1):
                rank[changed], piece[changed] = look_up(changed)
        symbols, of_word = (np.concatenate(column) for column in zip(*finished))
        order = np.argsort(of_word, kind="stable")
        symbols, ends = symbols[order], np.cumsum(np.bincount(of_word, minlength=len(words)))
        ids = symbols.astype("<u4").tobytes()
        done = [ids[4 * start:4 * end] for start, end in zip([0, *ends.tolist()], ends.tolist())]
        for n in np.unique(of_word[order][symbols >= len(self.library)]).tolist():
            done[n] = self._ids(symbols[ends[n - 1] if n else 0:ends[n]], characters)
        return done

    def _ids(self, symbols: np.ndarray, characters: list[str]) -> bytes:
        """The ids of a word in which some characters have no piece."""
        vocabulary = len(self.library)
        beyond = self.lone + characters
        parts = [[i] if i < vocabulary else self._parts(beyond[i - vocabulary]) for i in symbols.tolist()]
        return np.array([i for part in parts for i in part], "<u4").tobytes()

    def _merged(self, word: str) -> bytes:
        """The ids of a stretch of text, after all merges in it."""
        rank, end = self.rank, len(word)
        symbols = list(word)
        agenda = [(rank[both], i, i + 1, both) for i in range(end - 1) if (both := word[i:i + 2]) in rank]
        heapify(agenda)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        while agenda:
            _, left, right, both = heappop(agenda)
            # A pair is out of date once either symbol has been merged with another.
            if not symbols[right] or symbols[left] + symbols[right] != both:
                continue
            symbols[left], symbols[right] = both, ""
            right = after[left] = after[right]
            if right < end:
                before[right] = left
                if (pair := both + symbols[right]) in rank:
                    heappush(agenda, (rank[pair], left, right, pair))
            left = before[left]
            if left >= 0 and (pair := symbols[left] + both) in rank:
                heappush(agenda, (rank[pair], left, after[left], pair))
        ids = [self.pieces.get(symbol) for symbol in symbols if symbol]
        if None in ids:
            ids = [i for symbol in filter(None, symbols) for i in self._parts(symbol)]
        return pack(f"<{len(ids)}I", *ids)

    def _parts(self, symbol: str) -> list[int]:
        """The id of a piece, else the ids of a character's bytes."""
        if symbol in self.pieces:
            return [self.pieces[symbol]]
        return [self.of_byte[octet] for octet in symbol.encode()] if self.of_byte else [self.library.unk_id()]


@lru_cache(1)
def _encoder(model: bytes) -> PieceEncoder:
    """One encoder for all tasks of a Python worker, so that it keeps its words."""
    return PieceEncoder(SentencePieceProcessor(model_proto=model))


def encode(docs: DataFrame, model: str | Path, check: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``tokens``, the ids of each whole text between the model's begin and end ids.

    ``tokens`` holds them as little-endian unsigned 32-bit integers, as training shards do.  ``model`` is the path of
    the model's file, which is read once and sent to the tasks.  With ``check`` each text is also encoded by the
    library, and the job fails if one differs.  A null text counts as empty.  Rows stay as they are, repeated ids included.
    """
    content = Path(model).read_bytes()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _encoder(content)
        library = own.library
        first, last = (np.array([i], "<u4").tobytes() for i in (library.bos_id(), library.eos_id()))
        for batch in batches:
            for at, texts in in_chunks(batch["text"].to_pylist()):
                tokens = [first + ids + last for ids in own.encode(texts)]
                if check:
                    expected = library.encode(texts, add_bos=True, add_eos=True, num_threads=1)
                    for n, (ids, wanted) in enumerate(zip(tokens, expected)):
                        if ids != np.array(wanted, "<u4").tobytes():
                            raise ValueError(f"the library encodes the text of {id_col} {batch['id'][at + n]} in another way")
                yield pa.RecordBatch.from_arrays([batch["id"].slice(at, len(texts)), pa.array(tokens, pa.binary())], names=[id_col, "tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encoded, f"`{id_col}` {rows.schema['id'].dataType.simpleString()}, tokens binary")


def decode(encoded: DataFrame, model: str | Path) -> DataFrame:
    """The rows of ``encode`` with their ``text``, as the library decodes it from the ids."""
    content = Path(model).read_bytes()
    names = encoded.columns

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = SentencePieceProcessor(model_proto=content)
        for batch in batches:
            texts = [library.decode(np.frombuffer(ids or b"", "<u4").tolist()) for ids in batch["tokens"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*names, "text"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decoded, f"{kinds}, text string")
