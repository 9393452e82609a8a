"""Byte-pair merging of many short byte strings at once.

All strings of a block lie in one flat array of symbols. In every round each
string merges its own lowest-rank pair (the leftmost one on a tie), all
strings at the same time, until no string has a pair left that the
vocabulary knows. That is the order a one-string encoder follows, so the
symbols are the same.
"""

from __future__ import annotations

import heapq
import json
from base64 import b64decode
from functools import lru_cache

import numpy as np

BLOCK_SYMBOLS = 200_000
REMEMBERED = 200_000
LONG = 96  # strings with more bytes are merged one by one with a heap
_NONE = np.int64(1) << 62
_RANK_BITS = 24
_RANK_MASK = (1 << _RANK_BITS) - 1


class PairTable:
    """Ranks of symbol pairs, looked up for whole arrays.

    The pairs sit in a few hash tables: a pair whose slot is taken in one
    table goes to the next. An entry holds the pair above its rank.
    """

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray, symbols: int) -> None:
        self.symbols = symbols
        key = left.astype(np.int64) * symbols + right
        _, keep = np.unique(key, return_index=True)
        key, rank = key[keep], rank[keep].astype(np.int64)
        self.pairs = key, rank
        self.tables = []
        factor = 0x9E3779B97F4A7C15
        while len(key):
            bits = max(4, int(len(key)).bit_length() + 2)
            slot = self._slot(key, factor, bits)
            _, first = np.unique(slot, return_index=True)
            entries = np.full(1 << bits, -1, np.int64)
            entries[slot[first]] = key[first] << _RANK_BITS | rank[first]
            self.tables.append((factor, bits, entries))
            rest = np.ones(len(key), bool)
            rest[first] = False
            key, rank = key[rest], rank[rest]
            factor = (factor * 0xBF58476D1CE4E5B9 + 2) % (1 << 64) | 1

    @staticmethod
    def _slot(key: np.ndarray, factor: int, bits: int) -> np.ndarray:
        return ((key.view(np.uint64) * np.uint64(factor)) >> np.uint64(64 - bits)).view(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or a value above all ranks for unknown ones."""
        key = left * self.symbols + right
        found = np.full(len(key), _NONE, np.int64)
        for factor, bits, entries in self.tables:
            entry = entries[self._slot(key, factor, bits)]
            hit = entry >> _RANK_BITS == key
            found[hit] = entry[hit] & _RANK_MASK
        return found


class Merger:
    """Merges byte strings to token ids by a vocabulary's ranked pairs.

    ``first`` and ``last`` give the symbol of each byte value, ``last`` for
    the final byte of a string (the two differ in vocabularies that mark word
    ends). ``merged`` gives the symbol that a pair of each rank becomes.
    """

    def __init__(self, first: np.ndarray, last: np.ndarray, table: PairTable, merged: np.ndarray) -> None:
        self.first, self.last, self.table, self.merged = first, last, table, merged
        self._lookup: dict[int, int] | None = None
        self.known: dict[bytes, bytes] = {}

    def encode_all(self, pieces: list[bytes]) -> list[bytes]:
        """Like ``encode``, merging each different piece once while it is remembered."""
        missing = set(pieces).difference(self.known)
        if len(self.known) + len(missing) > REMEMBERED:
            self.known.clear()
            missing = set(pieces)
        new = list(missing)
        self.known.update(zip(new, self.encode(new)))
        return list(map(self.known.__getitem__, pieces))

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece as little-endian unsigned 32-bit integers."""
        out: list[bytes] = [b""] * len(pieces)
        for rows, ids, counts in self._blocks(pieces):
            data, ends = ids.astype("<u4").tobytes(), (np.cumsum(counts) * 4).tolist()
            start = 0
            for row, end in zip(rows, ends):
                out[row] = data[start:end]
                start = end
        return out

    def count(self, pieces: list[bytes]) -> list[int]:
        """The number of ids of each piece."""
        out = [0] * len(pieces)
        for rows, _, counts in self._blocks(pieces):
            for row, n in zip(rows, counts.tolist()):
                out[row] = n
        return out

    def _blocks(self, pieces: list[bytes]):
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        order = np.argsort(lengths, kind="stable")
        order = order[np.searchsorted(lengths[order], 1) :]
        short = order[: np.searchsorted(lengths[order], LONG, "right")]
        block = np.cumsum(lengths[short]) // BLOCK_SYMBOLS
        for rows in np.split(short, np.flatnonzero(np.diff(block)) + 1) if len(short) else ():
            index = rows.tolist()
            data = np.frombuffer(b"".join([pieces[i] for i in index]), np.uint8)
            yield index, *self._merge(data, lengths[rows])
        for i in order[len(short) :].tolist():
            ids = self._merge_long(pieces[i])
            yield [i], np.array(ids, np.int64), np.array([len(ids)])

    def _merge(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n, ends = len(data), np.cumsum(lengths)
        starts = ends - lengths
        symbol = np.append(self.first[data], self.table.symbols - 1)  # position n ends every string
        symbol[ends - 1] = self.last[data[ends - 1]]
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends - 1] = n
        before[starts] = n
        place = np.arange(n + 1)

        def keys(at: np.ndarray) -> np.ndarray:
            rank = self.table.ranks(symbol[at], symbol[after[at]])
            return np.where(rank < _NONE, (rank << 32) | at, _NONE)

        after[n] = n
        key, alive = keys(place), np.ones(n, bool)
        while True:
            best = np.minimum.reduceat(key[:n], starts)
            best = best[best < _NONE]
            if not len(best):
                return symbol[:n][alive], np.add.reduceat(alive, starts, dtype=np.int64)
            at = best & 0xFFFFFFFF
            gone = after[at]
            symbol[at] = self.merged[best >> 32]
            after[at] = after[gone]
            before[after[gone]] = at
            alive[gone] = False
            key[gone] = _NONE
            key[at] = keys(at)
            left = before[at]
            key[left] = keys(left)

    def _merge_long(self, piece: bytes) -> list[int]:
        if self._lookup is None:
            self._lookup = dict(zip(*(x.tolist() for x in self.table.pairs)))
        data = np.frombuffer(piece, np.uint8)
        symbol = self.first[data].tolist()
        symbol[-1] = int(self.last[data[-1]])
        n, width, lookup = len(symbol), self.table.symbols, self._lookup
        after, before = [*range(1, n), -1], [*range(-1, n - 1)]

        def pair(i: int) -> tuple[int, int, int, int] | None:
            if i < 0 or after[i] < 0:
                return None
            rank = lookup.get(symbol[i] * width + symbol[after[i]])
            return None if rank is None else (rank, i, symbol[i], symbol[after[i]])

        heap = [x for x in map(pair, range(n)) if x]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if symbol[i] != left or j < 0 or symbol[j] != right:
                continue
            symbol[i], symbol[j], after[i] = int(self.merged[rank]), -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for k in (before[i], i):
                if found := pair(k):
                    heapq.heappush(heap, found)
        return [s for s in symbol if s >= 0]


def byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte value.

    Printable bytes stand for themselves; the others take the code points
    from 256 on, in order.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


@lru_cache(maxsize=2)
def merger_from_json(content: bytes) -> tuple[Merger, dict[str, int]]:
    """The merger of a byte-level BPE ``tokenizer.json``, and its special tokens."""
    spec = json.loads(content)
    model = spec["model"]
    vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    letters = byte_letters()
    symbols = max(vocab.values()) + 2
    table = PairTable(
        np.array([vocab[a] for a, _ in pairs], np.int64),
        np.array([vocab[b] for _, b in pairs], np.int64),
        np.arange(len(pairs)),
        symbols,
    )
    merger = Merger(
        np.array([vocab[x] for x in letters], np.int64),
        np.array([vocab[x + suffix] for x in letters], np.int64),
        table,
        np.array([vocab[a + b] for a, b in pairs], np.int64),
    )
    return merger, {t["content"]: t["id"] for t in spec.get("added_tokens", [])}


def read_ranks(content: bytes) -> dict[bytes, int]:
    """The token bytes and ids of a rank file: a base64 token and its id per line."""
    return {b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


@lru_cache(maxsize=2)
def merger_from_ranks(content: bytes) -> Merger:
    """The merger of a rank file, where two tokens merge if their joined bytes are a token."""
    ranks = read_ranks(content)
    found = [
        (ranks[token[:cut]], ranks[token[cut:]], rank)
        for token, rank in ranks.items()
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    left, right, rank = np.array(found, np.int64).T
    singles = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
    return Merger(singles, singles, PairTable(left, right, rank, max(ranks.values()) + 2), np.arange(max(ranks.values()) + 1))
