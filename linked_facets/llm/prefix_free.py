"""Suffix sorting via prefix-free parsing (Boucher et al., 2019; Kuhnle et al., 2020).

A window of text is a trigger if its rolling hash falls in a fixed range. A phrase spans from one
trigger to the end of the next, so phrases overlap by one window, and repeated text is split into
the same phrases regardless of position. The distinct phrases form the dictionary, and the sequence
of phrases is the parse. For repetitive text, both are much smaller than the input.

No phrase suffix longer than a window is a proper prefix of another, because it ends in a trigger
and contains no other trigger. Suffixes of the text can therefore be sorted by their phrase
suffixes, with ties broken by the parse suffixes that follow.
"""

import numpy as np

from linked_facets.llm.arrays import (
    HASH_MULTIPLIER,
    to_binary_array,
    sizes_to_offsets,
    change_mask,
    flatten_to_bytes,
    ranges,
)

# Byte values are incremented by one to reserve 0 as the end-of-text sentinel.
_SYMBOL_BITS = 9
_PACKED_SYMBOLS = 4


def compute_window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of every `width`-byte window by combining half-window hashes."""
    if len(data) < width:
        return np.zeros(0, np.uint64)
    hashes = byte_hashes = data + np.uint64(1)
    current_width = 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-current_width]
            * np.uint64(pow(HASH_MULTIPLIER, current_width, 2**64))
            + hashes[current_width:]
        )
        current_width *= 2
        if bit == "1":
            hashes = (
                hashes[:-1] * np.uint64(HASH_MULTIPLIER) + byte_hashes[current_width:]
            )
            current_width += 1
    return hashes * np.uint64(HASH_MULTIPLIER)


def find_triggers(data: np.ndarray, width: int, spacing: int) -> np.ndarray:
    """Return the start offsets of trigger windows, on average one every `spacing` positions."""
    return np.flatnonzero(
        compute_window_hashes(data, width) <= np.uint64((2**64 - 1) // spacing)
    )


def argsort_suffixes(
    text: np.ndarray, starts: np.ndarray, width: int = 2, spacing: int = 8
) -> np.ndarray:
    """Return the indices into `starts` that sort the suffixes of `text` at those byte offsets."""
    if not len(starts):
        return np.zeros(0, np.int64)
    symbols = np.pad(text + np.uint16(1), (0, width))
    triggers = find_triggers(text, width, spacing)
    boundaries = np.concatenate([[0], triggers[triggers > 0], [len(text)]])
    sizes = np.diff(boundaries) + width
    phrases = to_binary_array(
        symbols[ranges(boundaries[:-1], sizes)], sizes
    ).dictionary_encode()

    dictionary, dictionary_offsets = flatten_to_bytes(phrases.dictionary)
    dictionary = dictionary.view(np.uint16)
    dictionary_offsets = dictionary_offsets // 2
    dictionary_ranks = _compute_suffix_ranks(
        dictionary, np.diff(dictionary_offsets), _PACKED_SYMBOLS
    )
    parse = dictionary_offsets[phrases.indices.to_numpy()]
    parse_ranks = np.append(
        _compute_suffix_ranks(dictionary_ranks[parse], np.array([len(parse)]), 1), 0
    )

    phrase_indices = np.repeat(np.arange(len(parse)), np.diff(boundaries))[starts]
    phrase_suffix_ranks = dictionary_ranks[
        parse[phrase_indices] + starts - boundaries[phrase_indices]
    ]
    return fast_argsort(
        phrase_suffix_ranks * len(parse_ranks) + parse_ranks[phrase_indices + 1]
    )


def fast_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort non-negative keys by packing indices into the low bits, which sorts much faster."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    return (
        np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys)))
        & (1 << index_bits) - 1
    )


def _compute_suffix_ranks(
    symbols: np.ndarray, sizes: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Return 1-based ranks for all suffixes of concatenated strings of positive symbols.

    This is the inverse suffix array, with equal suffixes sharing a rank. It uses prefix doubling:
    the first pass compares `prefix_length` symbols, and each later pass doubles that length and
    re-sorts only the suffixes that are still tied.
    """
    positions = active = np.arange(len(symbols))
    suffix_lengths = np.repeat(sizes_to_offsets(sizes)[1:], sizes) - positions
    keys = symbols.astype(np.int64)
    for offset in range(1, prefix_length):
        keys = keys << _SYMBOL_BITS | np.roll(symbols, -offset) * (
            suffix_lengths > offset
        )

    ranks = np.zeros(len(symbols), np.int64)
    while len(active):
        order = fast_argsort(keys)
        active = active[order]
        is_first = change_mask(keys[order])
        ranks[active] = np.maximum.accumulate(positions * is_first) + 1
        is_tied = ~(is_first & np.append(is_first[1:], True)) & (
            suffix_lengths[active] >= prefix_length
        )
        active = active[is_tied]
        positions = positions[is_tied]
        next_ranks = ranks.take(active + prefix_length, mode="clip") * (
            suffix_lengths[active] > prefix_length
        )
        keys = ranks[active] * (len(ranks) + 1) + next_ranks
        prefix_length *= 2
    return ranks
