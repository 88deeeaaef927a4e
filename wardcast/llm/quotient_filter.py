"""A counting quotient filter (Pandey et al., SIGMOD 2017) that is built and read in bulk."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from wardcast.llm.words import lengths_to_offsets, concat_ranges

MAX_LOAD_FACTOR = 0.95
FILTER_SCHEMA = (
    "quotient_bits long, remainder_bits long, "
    "occupieds binary, run_ends binary, counters binary, slots binary"
)


def _pack_bitmap(size: int, set_indices: np.ndarray) -> bytes:
    bits = np.zeros(size, bool)
    bits[set_indices] = True
    return np.packbits(bits).tobytes()


def _unpack_bitmap(bitmap: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool)


def _slot_dtype(remainder_bits: int) -> np.dtype:
    return np.min_scalar_type((1 << remainder_bits) - 1)


class QuotientFilter(NamedTuple):
    """A multiset of fingerprints, each split into a quotient (the high bits) and a remainder.

    Remainders with the same quotient form a sorted run, which starts at the quotient's home slot
    or the first later slot not used by earlier runs. The n-th set bit in ``occupieds`` is the
    quotient of the run that ends at the n-th set bit in ``run_ends``. A remainder that occurs more
    than once is followed by the digits of ``count - 1``, in slots flagged by ``counters``, so a
    count of a billion needs only a few slots.
    """

    quotient_bits: int
    remainder_bits: int
    occupieds: bytes
    run_ends: bytes
    counters: bytes
    slots: bytes

    @classmethod
    def build(
        cls, fingerprints: np.ndarray, counts: np.ndarray, num_bits: int
    ) -> QuotientFilter:
        """Build a filter from ascending, distinct fingerprints of 2 to 62 bits and their counts."""
        quotient_bits = min(
            int(len(fingerprints) / MAX_LOAD_FACTOR).bit_length(), num_bits - 2
        )
        remainder_bits = num_bits - quotient_bits
        quotients = fingerprints >> remainder_bits
        mask = (1 << remainder_bits) - 1
        num_digits = -(-np.frexp(counts - 1)[1] // remainder_bits)
        packed_offsets = lengths_to_offsets(1 + num_digits)[:-1]
        positions = packed_offsets + np.maximum.accumulate(quotients - packed_offsets)
        ends = (positions + num_digits)[
            np.diff(quotients, append=1 << quotient_bits) > 0
        ]

        slots = np.zeros(
            max(1 << quotient_bits, ends.max(initial=0) + 1),
            _slot_dtype(remainder_bits),
        )
        slots[positions] = fingerprints & mask
        counter_positions = concat_ranges(positions + 1, num_digits)
        shifts = (
            counter_positions - np.repeat(positions + 1, num_digits)
        ) * remainder_bits
        slots[counter_positions] = (np.repeat(counts - 1, num_digits) >> shifts) & mask
        return cls(
            quotient_bits,
            remainder_bits,
            _pack_bitmap(1 << quotient_bits, quotients),
            _pack_bitmap(len(slots), ends),
            _pack_bitmap(len(slots), counter_positions),
            slots.tobytes(),
        )

    @classmethod
    def merge(cls, filters: Sequence[QuotientFilter]) -> QuotientFilter:
        """Losslessly merge filters of any size with the same fingerprint width, summing counts."""
        fingerprints, counts = map(np.concatenate, zip(*(qf.items() for qf in filters)))
        # Each filter's items are already sorted, and a stable sort merges presorted runs directly.
        order = np.argsort(fingerprints, kind="stable")
        fingerprints = fingerprints[order]
        group_starts = np.flatnonzero(np.diff(fingerprints, prepend=-1))
        num_bits = filters[0].quotient_bits + filters[0].remainder_bits
        return cls.build(
            fingerprints[group_starts],
            np.add.reduceat(counts[order], group_starts),
            num_bits,
        )

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        remainder_bits = self.remainder_bits
        quotients = np.flatnonzero(_unpack_bitmap(self.occupieds))
        ends = np.flatnonzero(_unpack_bitmap(self.run_ends)) + 1
        starts = np.maximum(quotients, np.append(0, ends)[:-1])
        used_slots = concat_ranges(starts, ends - starts)
        values = np.frombuffer(self.slots, _slot_dtype(remainder_bits))[
            used_slots
        ].astype(np.int64)
        is_digit = _unpack_bitmap(self.counters)[used_slots]
        remainder_idx = np.flatnonzero(~is_digit)
        digit_idx = np.flatnonzero(is_digit)

        counts = np.ones(len(remainder_idx), np.int64)
        entry_idx = np.searchsorted(remainder_idx, digit_idx) - 1
        np.add.at(
            counts,
            entry_idx,
            values[digit_idx]
            << (digit_idx - remainder_idx[entry_idx] - 1) * remainder_bits,
        )
        return (np.repeat(quotients, ends - starts) << remainder_bits | values)[
            remainder_idx
        ], counts
