"""Tokenising with a public tokenizer file, with ids remembered per piece of text."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mercato.llm.words import blocks

# White space outside ASCII just before ASCII white space: the only place where
# a split pattern can join characters across the pieces used here.
MIXED_SPACE = r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}][\t-\r ]"
SLOT_BITS = 23
MOST_IDS = 32_000_000


def read_tokenizer(path: str) -> str:
    """The tokenizer's definition, to be sent to the executors with the task."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def load_tokenizer(definition: str):
    # One thread per task: Spark already runs a task on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class PieceEncoder:
    """Encodes texts as the library does, looking repeated pieces up in a table.

    A piece is a word with the white space before it; no token of the supported
    tokenizers crosses the end of one.  The table has a fixed number of slots,
    each holding the last piece that fell into it, so its memory is bounded and
    a lost piece is merely encoded again.
    """

    def __init__(self, definition: str):
        self.tokenizer = load_tokenizer(definition)
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(1 << SLOT_BITS, np.uint64)
        self.at = np.zeros(1 << SLOT_BITS, np.int32)
        self.size = np.zeros(1 << SLOT_BITS, np.int32)
        self.ids = np.zeros(1 << 16, np.uint32)
        self.used = 0

    def _learn(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        coded = [code.ids for code in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        size = np.fromiter(map(len, coded), np.int32, len(coded))
        end = self.used + int(size.sum())
        if end > len(self.ids):
            self.ids = np.concatenate([self.ids[:self.used], np.zeros(max(end, 2 * self.used) - self.used, np.uint32)])
        self.ids[self.used:end] = [i for ids in coded for i in ids]
        at = self.used + np.cumsum(size) - size
        self.used = end
        return at, size

    def _spans(self, block) -> tuple[np.ndarray, np.ndarray]:
        """Place and number of each piece's ids in ``self.ids``."""
        slot = (block.hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        at, size = self.at[slot], self.size[slot]
        missing = np.flatnonzero(self.keys[slot] != block.hashes)
        if len(missing):
            new, first, inverse = np.unique(block.hashes[missing], return_index=True, return_inverse=True)
            raw = block.data.tobytes()
            sample = missing[first]
            texts = [raw[a:b].decode() for a, b in zip(block.starts[sample].tolist(), block.ends[sample].tolist())]
            new_at, new_size = self._learn(texts)
            at[missing], size[missing] = new_at[inverse], new_size[inverse]
            slot = (new >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
            # Of pieces that share a slot one must win all three columns.
            slot, winner = np.unique(slot, return_index=True)
            self.keys[slot], self.at[slot], self.size[slot] = new[winner], new_at[winner], new_size[winner]
        return at, size

    def encode(self, texts: pa.Array, counts_only: bool = False):
        """Per block of rows: the number of ids of each row, and all ids one after another."""
        apart = pc.match_substring_regex(texts, MIXED_SPACE)
        whole = np.flatnonzero(apart.to_numpy(zero_copy_only=False))
        for block in blocks(texts, pieces=True):
            if self.used > MOST_IDS:
                self._forget()
            at, size = self._spans(block)
            total = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
            counts = np.diff(total[block.first])
            special = whole[(whole >= block.row) & (whole < block.row + block.rows)] - block.row
            ids = None
            if not counts_only:
                ids = self.ids[np.repeat(at - total[:-1], size) + np.arange(total[-1])]
            if len(special):
                rows = [ids[a:b] for a, b in zip(total[block.first[:-1]], total[block.first[1:]])] if ids is not None else None
                for row in special:
                    own = self.tokenizer.encode(texts[block.row + int(row)].as_py(), add_special_tokens=False).ids
                    counts[row] = len(own)
                    if rows is not None:
                        rows[row] = np.array(own, np.uint32)
                ids = np.concatenate(rows) if rows is not None else None
            yield counts, ids


_encoders: dict[int, PieceEncoder] = {}


def encoder(definition: str) -> PieceEncoder:
    """One encoder per worker process, so that later tasks find the pieces of earlier ones."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(definition)
    return _encoders[key]
