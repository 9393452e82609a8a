r"""Pre-token boundaries of byte-level vocabularies, found without a regex.

The split pattern is

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point gets a class that already holds what follows it (a space that
joins the next word, an apostrophe that may begin a contraction). A small
automaton then reads the classes from left to right. Every class is a function
from state to state, and these functions compose associatively, so the text is
cut into equal blocks that are scanned side by side: first each block's composed
function, then the state in which each block begins, then all boundaries.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np

LETTER, NUMBER, OTHER, SHORT, LONG, JOINING, LONE, SPACE = range(8)
_CLASSES = 8
# States: in a run of letters, numbers, other signs or spaces; after a space
# that joins the next run; before a forced boundary; before the last or the
# last two letters of a contraction.
_IN_LETTERS, _IN_NUMBERS, _IN_OTHERS, _IN_SPACES, _JOIN, _CUT, _ONE_MORE, _TWO_MORE = range(8)
_FRESH = {
    LETTER: _IN_LETTERS, NUMBER: _IN_NUMBERS, OTHER: _IN_OTHERS, SHORT: _ONE_MORE,
    LONG: _TWO_MORE, JOINING: _JOIN, LONE: _CUT, SPACE: _IN_SPACES,
}
_RUNS = {LETTER: _IN_LETTERS, NUMBER: _IN_NUMBERS, OTHER: _IN_OTHERS, SHORT: _IN_OTHERS, LONG: _IN_OTHERS}
_BLOCK = 512


def _step(state: int, kind: int) -> tuple[int, bool]:
    """The next state, and whether a pre-token begins at this code point."""
    if state == _TWO_MORE:
        return _ONE_MORE, False
    if state == _ONE_MORE:
        return _CUT, False
    if state == _JOIN:
        return _RUNS[kind] if kind in _RUNS else _FRESH[kind], kind not in _RUNS
    if state == _IN_SPACES and kind == SPACE or state != _CUT and state == _RUNS.get(kind):
        return state, False
    return _FRESH[kind], True


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Composition of all functions that classes can form, the functions, the
    transitions, and the class of every code point.

    The first code point of a text has a class of its own, 8 higher, whose
    function forgets the state. Entries of the first and third table are
    multiplied by 16, so that adding a class gives the next index; transitions
    carry 128 where a pre-token begins.
    """
    steps = [[_step(s, k) for s in range(8)] for k in range(_CLASSES)]
    steps += [[_step(_CUT, k)] * 8 for k in range(_CLASSES)]
    kinds = [tuple(s for s, _ in row) for row in steps]
    functions = [tuple(range(8))]
    known = {functions[0]: 0}
    for f in functions:  # grows while it is read, until no new function appears
        for g in kinds:
            if (h := tuple(g[x] for x in f)) not in known:
                known[h] = len(functions)
                functions.append(h)
    compose = np.array([known[tuple(g[x] for x in f)] * 16 for f in functions for g in kinds], np.int16)
    to = np.array([steps[k][s % 8][0] * 16 + steps[k][s % 8][1] * 128 for s in range(16) for k in range(16)], np.uint8)
    return compose, np.array(functions, np.uint8), to, _classes()


def _classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or SPACE for every code point."""
    table = np.full(0x110000, OTHER, np.uint8)
    for i in range(0x110000):
        kind = unicodedata.category(chr(i))[0]
        if kind == "L":
            table[i] = LETTER
        elif kind == "N":
            table[i] = NUMBER
    # Characters with the Unicode property White_Space.
    table[[*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = SPACE
    return table


def boundaries(text: str, starts: np.ndarray) -> np.ndarray:
    """The offsets in code points at which pre-tokens begin.

    ``text`` holds several texts one after another, which begin at ``starts``;
    no pre-token crosses from one to the next.
    """
    compose, functions, to, classes = _tables()
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    n = len(points)
    if not n:
        return np.empty(0, np.int64)
    starts = starts[starts < n]
    kind = classes[points]
    first = np.zeros(n + 1, bool)
    first[starts] = True
    first[n] = True

    space = kind == SPACE
    last = np.flatnonzero(space[:-1] & ~space[1:] & ~first[1:-1])
    kind[last] = np.where(points[last] == 32, JOINING, LONE)

    quote = np.flatnonzero(points[:-1] == ord("'"))
    quote = quote[~first[quote + 1]]
    one = points[quote + 1]
    kind[quote[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    wide = (quote + 2 < n) & ~first[np.minimum(quote + 2, n)]
    quote, one = quote[wide], one[wide]
    two = points[quote + 2]
    pair = np.isin(one, [ord("r"), ord("v")]) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    kind[quote[pair]] = LONG
    kind[starts] += _CLASSES

    blocks = -(-n // _BLOCK)
    rows = np.zeros((blocks, _BLOCK), np.uint8)
    rows.ravel()[:n] = kind
    rows = np.ascontiguousarray(rows.T)
    total = np.zeros(blocks, np.int16)
    for row in rows:
        total = compose.take(total + row, mode="clip")
    state, now = np.empty(blocks, np.uint8), _CUT
    for i, f in enumerate((total >> 4).tolist()):
        state[i] = now * 16
        now = functions[f, now]
    states = np.empty((_BLOCK, blocks), np.uint8)
    for i, row in enumerate(rows):
        states[i] = state = to.take(state + row, mode="clip")
    return np.flatnonzero(states.T.ravel()[:n] >= 128)


def locate(texts: list[str]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """All texts as UTF-8, the byte offsets where their pre-tokens begin, and how many come up to each text's end."""
    joined = "".join(texts)
    ends = np.cumsum([len(t) for t in texts])
    cuts = boundaries(joined, np.concatenate(([0], ends[:-1])))
    last = np.searchsorted(cuts, ends)
    data = joined.encode()
    if len(data) > len(joined):  # from code points to bytes
        leads = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
        cuts = leads[cuts]
    return data, cuts, last


def split(texts: list[str]) -> tuple[list[bytes], list[int]]:
    """The pre-tokens of all texts in order as UTF-8, and where each text's end."""
    data, cuts, last = locate(texts)
    cuts = [*cuts.tolist(), len(data)]
    return [data[a:b] for a, b in zip(cuts, cuts[1:])], last.tolist()
