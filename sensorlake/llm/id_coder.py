"""Lossless coding of token ids in independent blocks.

Ids are cut into blocks.  Each block starts with a fresh model and has its own
checksum, so it can be read without the others and damage stays inside it.
For every id, the ids that last followed the same two ids and the same one id
are its order-2 and order-1 predictions.  One symbol says which prediction
holds or, if none does, how many bits the id has.  The symbol's frequencies
mix an order-0 count with a count for the present state of the predictions,
and drive a range coder.

All blocks advance together, one id of each at a time, as numpy vectors.  The
model learns from a stretch of ids at once when the stretch is coded.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 2048
#: The model learns after this many ids of each block; divides BLOCK_IDS.
STRETCH = 128
#: Ids must be below 2 ** MAX_BITS.
MAX_BITS = 17

_U32, _ONE = np.uint64(32), np.uint64(1)
_LOW32 = np.uint64(2**32 - 1)
#: Symbols: order-2 prediction holds, order-1 prediction holds, id of 0 to MAX_BITS bits.
_SYMBOLS = 3 + MAX_BITS
#: Hashed slots of the two prediction tables, as powers of two.
_SLOTS2, _SLOTS1 = 11, 10
#: How much the count for the predictions' state weighs against the order-0 count.
_STATE_WEIGHT = 4
#: Multiplying rows by this matrix gives their running sums, from 0 to the sum of all.
_RUNNING = np.triu(np.ones((_SYMBOLS, _SYMBOLS + 1), np.float32), 1)
_ALL = np.ones(_SYMBOLS + 1, np.float32)
#: The frequencies in each state are scaled to add up to 2 ** _SCALE_BITS, or one less.
_SCALE_BITS = 16
_SCALE = np.uint64(_SCALE_BITS)
_PLACES = np.arange(_SYMBOLS + 1, dtype=np.float32)
#: Of each symbol: the number of bits below an id's highest one, and the value of that highest one.
_PLAIN = np.maximum(np.arange(_SYMBOLS) - 3, 0).astype(np.uint64)
_HIGHEST = np.where(np.arange(_SYMBOLS) > 2, 1 << _PLAIN.astype(np.int64), 0)


class _Model:
    """Adaptive model of many blocks at once; row b of every table belongs to block b."""

    def __init__(self, blocks: int) -> None:
        lane = np.arange(blocks)
        self.first2, self.first1, self.first_state = lane << _SLOTS2, lane << _SLOTS1, lane << 4
        #: The two ids before the next stretch.
        self.past = np.zeros((2, blocks), np.int64)
        # a slot holds the id plus one, 0 for none, and how often it held lately in the lowest two bits
        self.order2 = np.zeros(blocks << _SLOTS2, np.int32)
        self.order1 = np.zeros(blocks << _SLOTS1, np.int32)
        # counts are small whole numbers, which float32 holds exactly and adds up fastest
        self.counts = np.zeros((blocks, 16, _SYMBOLS), np.float32)
        self._sum_up(blocks)

    def _sum_up(self, n: int) -> None:
        """Running sums of the symbols' scaled frequencies, all above 0, in each state of the first ``n`` blocks."""
        counts = self.counts[:n]
        mixed = counts * np.float32(_STATE_WEIGHT)
        mixed += counts.sum(axis=1, keepdims=True) + np.float32(1)
        sums = mixed.reshape(n * 16, _SYMBOLS) @ _RUNNING
        sums *= np.float32((1 << _SCALE_BITS) - _SYMBOLS) / sums[:, -1:]
        self.sums = np.floor(sums, out=sums)
        self.sums += _PLACES

    def look_up(self, before: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
        """Slots of the predictions after two ids, what they hold, and the row of ``sums`` for their state."""
        n = last.shape[-1]
        slot2 = self.first2[:n] + (((before * 40503 + last * 30011) >> 3) & ((1 << _SLOTS2) - 1))
        slot1 = self.first1[:n] + (last & ((1 << _SLOTS1) - 1))
        held2, held1 = self.order2.take(slot2), self.order1.take(slot1)
        return slot2, slot1, held2, held1, self.first_state[:n] + ((held2 & 3) << 2 | (held1 & 3))

    def learn(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Take in a stretch of ids, one column per block.

        Returns the symbols that say them and, by what was known before, the
        symbols' frequencies and the sums of those below.
        """
        n = ids.shape[1]
        seen = np.concatenate([self.past[:, :n], ids])
        self.past = seen[-2:]
        slot2, slot1, held2, held1, state = self.look_up(seen[:-2], seen[1:-1])
        own = ids + 1
        symbol = np.frexp(ids.astype(np.float32))[1].astype(np.int64) + 2
        symbol[held1 >> 2 == own] = 1
        symbol[held2 >> 2 == own] = 0
        place = state * (_SYMBOLS + 1) + symbol
        lower = self.sums.take(place)
        often = self.sums.take(place + 1) - lower
        fresh = (own << 2).astype(np.int32)
        for table, slot, held in ((self.order2, slot2, held2), (self.order1, slot1, held1)):
            # of several ids for one slot the latest stays
            table[slot.ravel()] = (fresh + np.minimum((held & 3) + 1, 3) * ((held ^ fresh) < 4)).ravel()
        new = np.bincount((state * _SYMBOLS + symbol).ravel(), minlength=n * 16 * _SYMBOLS)
        self.counts[:n] += new.astype(np.float32).reshape(n, 16, _SYMBOLS)
        self._sum_up(n)
        return symbol, often, lower


def rank_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids, most frequent first, and each id's place among them.

    Places take the ids' own stead in the coder: the more frequent an id, the
    fewer bits its place has.  ``distinct[places]`` gives the ids back.
    """
    often = np.bincount(ids)
    order = np.argsort(-often, kind="stable")[: np.count_nonzero(often)]
    places = np.zeros(len(often), np.uint32)
    places[order] = np.arange(len(order), dtype=np.uint32)
    return order.astype(np.uint32), places[ids]


def _block_sizes(n_ids: int) -> np.ndarray:
    """Every block is full but the last."""
    blocks = -(-n_ids // BLOCK_IDS)
    return np.minimum(BLOCK_IDS, n_ids - np.arange(blocks) * BLOCK_IDS)


def _stretches(sizes: np.ndarray) -> list[tuple[int, int]]:
    """First id of each stretch and the number of blocks that reach it; zeros fill up the last block's last stretch."""
    return [(at, len(sizes) if at < sizes[-1] else len(sizes) - 1) for at in range(0, int(sizes[0]), STRETCH)]


def encode_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Number of 32-bit words and checksum of each block, and all blocks' words."""
    sizes = _block_sizes(len(ids))
    blocks = len(sizes)
    if not blocks:
        return np.zeros(0, np.uint32), np.zeros(0, np.uint32), b""
    if int(ids.max()) >> MAX_BITS:
        raise ValueError(f"ids must be below {1 << MAX_BITS}")
    padded = np.zeros(blocks * BLOCK_IDS, np.int64)
    padded[: len(ids)] = ids
    grid = np.ascontiguousarray(padded.reshape(blocks, BLOCK_IDS).T)
    model = _Model(blocks)
    low, span = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64)
    # a word may grow past 32 bits by carries, which are settled at the end
    words, used = np.zeros((blocks, BLOCK_IDS + 3), np.uint64), np.ones(blocks, np.int64)
    for at, n in _stretches(sizes):
        now = grid[at : at + STRETCH, :n]
        symbol, often, lower = model.learn(now)
        often, lower, plain = often.astype(np.uint64), lower.astype(np.uint64), _PLAIN.take(symbol)
        rest = np.where(symbol > 2, now - _HIGHEST.take(symbol), 0).astype(np.uint64)
        base, width = low[:n], span[:n]
        for step in range(STRETCH):
            unit = width >> _SCALE
            part = (unit * often[step]) >> plain[step]
            start = base + unit * lower[step] + part * rest[step]
            carried = np.flatnonzero(start < base)
            words[carried, used[carried] - 1] += _ONE
            small = part <= _LOW32
            full = np.flatnonzero(small)
            words[full, used[full]] = start[full] >> _U32
            used[full] += 1
            shift = small * _U32
            base, width = start << shift, part << shift
        low[:n], span[:n] = base, width
    lanes = np.arange(blocks)
    words[lanes, used], words[lanes, used + 1] = low >> _U32, low & _LOW32
    for k in range(words.shape[1] - 1, 0, -1):
        words[:, k - 1] += words[:, k] >> _U32
    inside = np.arange(words.shape[1]) < (used + 2)[:, None]
    inside[:, 0] = False  # takes carries only, and there are none into it
    raw = ids.astype("<u4")
    checks = [zlib.crc32(raw[b * BLOCK_IDS : (b + 1) * BLOCK_IDS].tobytes()) for b in range(blocks)]
    return (used + 1).astype(np.uint32), np.array(checks, np.uint32), (words[inside] & _LOW32).astype("<u4").tobytes()


def decode_ids(n_ids: int, n_words: np.ndarray, checks: np.ndarray, payload: bytes) -> np.ndarray:
    """The ids of ``encode_ids``; raises ValueError if a block does not match its checksum."""
    sizes = _block_sizes(n_ids)
    blocks = len(sizes)
    if not blocks:
        return np.zeros(0, np.uint32)
    words = np.append(np.frombuffer(payload, "<u4").astype(np.uint64), np.zeros(2, np.uint64))
    at = np.cumsum(n_words.astype(np.int64)) - n_words
    model = _Model(blocks)
    grid = np.zeros((BLOCK_IDS, blocks), np.int64)
    ahead, span = (words[at] << _U32) | words[at + 1], np.full(blocks, 2**64 - 1, np.uint64)
    at += 2
    row = np.arange(blocks) * (_SYMBOLS + 1)
    for first, n in _stretches(sizes):
        before, last = model.past[:, :n]
        left, width = ahead[:n], span[:n]
        for step in range(first, first + STRETCH):
            *_, held2, held1, state = model.look_up(before, last)
            total = model.sums.take(state, axis=0)
            unit = width >> _SCALE
            reached = (left // unit).astype(np.float32)
            below = (total <= reached[:, None]).astype(np.float32) @ _ALL
            symbol = np.minimum(below, _SYMBOLS).astype(np.int64) - 1  # damaged words may point past the last symbol
            place = row[:n] + symbol
            lower = total.take(place)
            often = total.take(place + 1) - lower
            highest = _HIGHEST.take(symbol)
            part = (unit * often.astype(np.uint64)) >> _PLAIN.take(symbol)
            left = left - unit * lower.astype(np.uint64)
            rest = left // part
            left -= part * rest
            now = highest + (rest.astype(np.int64) & (highest - (highest > 0)))
            held = np.flatnonzero(symbol < 2)
            now[held] = np.maximum(np.where(symbol[held] == 0, held2[held], held1[held]) >> 2, 1) - 1  # or an empty prediction
            small = part <= _LOW32
            full = np.flatnonzero(small)
            left[full] = (left[full] << _U32) | words[np.minimum(at[full], len(words) - 1)]
            at[full] += 1
            width = part << (small * _U32)
            grid[step, :n] = now
            before, last = last, now
        ahead[:n], span[:n] = left, width
        model.learn(grid[first : first + STRETCH, :n])
    ids = grid.T.reshape(-1)[:n_ids].astype("<u4")
    for b in range(blocks):
        if zlib.crc32(ids[b * BLOCK_IDS : (b + 1) * BLOCK_IDS].tobytes()) != checks[b]:
            raise ValueError(f"block {b} is damaged")
    return ids
