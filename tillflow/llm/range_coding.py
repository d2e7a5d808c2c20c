"""A static range asymmetric numeral system for token ids.

One frequency table serves a segment of ids. Its blocks are coded independently,
each by many interleaved coders that numpy steps together. A block keeps the
coders' states, which are the checkpoint its decoding starts from, and a CRC-32
of its ids.
"""

from __future__ import annotations

import zlib

import numpy as np

#: Frequencies of a table add up to this power of two.
SCALE_BITS = 20
#: Ids coded at once, and ids in a block.
LANES = 512
BLOCK_IDS = 1 << 17

#: States stay in [2**31, 2**63); 32 bits move to or from the stream at once.
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SCALE = np.uint64(SCALE_BITS)
_ROOM = np.uint64(63 - SCALE_BITS)


class FrequencyTable:
    """The ids that occur and how often, scaled so that each has at least one slot."""

    def __init__(self, ids: np.ndarray, slots: np.ndarray):
        self.ids, self.slots = ids.astype("<u4"), slots.astype("<u4")
        self._size = self.slots.astype(np.uint64)
        self._start = np.cumsum(self._size) - self._size

    @classmethod
    def of(cls, ids: np.ndarray) -> FrequencyTable:
        counts = np.bincount(ids)
        found = np.flatnonzero(counts)
        counts = counts[found]
        slots = 1 + counts * ((1 << SCALE_BITS) - len(found)) // counts.sum()
        slots[np.argmax(counts)] += (1 << SCALE_BITS) - slots.sum()
        return cls(found, slots)

    def encode(self, ids: np.ndarray) -> dict:
        """One block: n_ids, states, words, crc32."""
        at = np.searchsorted(self.ids, ids)
        size, start = self._size[at], self._start[at]
        states = np.full(min(LANES, len(ids)), _LOW)
        words = []
        for i in reversed(range(0, len(ids), LANES)):
            f, state = size[i : i + LANES], states[: len(ids) - i]
            full = state >= f << _ROOM
            words.append(state[full].astype("<u4"))
            whole, part = np.divmod(np.where(full, state >> _WORD, state), f)
            states[: len(f)] = (whole << _SCALE) + part + start[i : i + LANES]
        return {
            "n_ids": len(ids),
            "states": states.astype("<u8").tobytes(),
            "words": np.concatenate(words[::-1]).tobytes(),
            "crc32": zlib.crc32(ids.astype("<u4").tobytes()),
        }

    def slot_owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.ids)), self.slots)

    def decode(self, block: dict, owners: np.ndarray) -> np.ndarray:
        """The ids of a block; ``owners`` is what ``slot_owners`` gives. Raises ValueError on damage."""
        states = np.frombuffer(block["states"], "<u8").copy()
        words = np.frombuffer(block["words"], "<u4").astype(np.uint64)
        at, read = np.empty(block["n_ids"], np.int64), 0
        for i in range(0, len(at), LANES):
            state = states[: len(at) - i]
            slot = state & np.uint64((1 << SCALE_BITS) - 1)
            found = at[i : i + LANES] = owners[slot]
            state[:] = self._size[found] * (state >> _SCALE) + slot - self._start[found]
            low = np.flatnonzero(state < _LOW)
            state[low] = state[low] << _WORD | words[read : read + len(low)]
            read += len(low)
        ids = self.ids[at]
        if zlib.crc32(ids.tobytes()) != block["crc32"]:
            raise ValueError("a block of token ids doesn't match its checksum")
        return ids


def encode_segment(ids: np.ndarray) -> dict:
    """A table and the blocks it serves."""
    table = FrequencyTable.of(ids)
    return {
        "table_ids": table.ids.tobytes(),
        "table_slots": table.slots.tobytes(),
        "blocks": [table.encode(ids[i : i + BLOCK_IDS]) for i in range(0, len(ids), BLOCK_IDS)],
    }


def decode_segment(segment: dict) -> np.ndarray:
    table = FrequencyTable(*(np.frombuffer(segment[k], "<u4") for k in ("table_ids", "table_slots")))
    owners = table.slot_owners()
    return np.concatenate([table.decode(block, owners) for block in segment["blocks"]])
