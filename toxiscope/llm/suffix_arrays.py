"""Suffix arrays by induced sorting, a bucket of suffixes at a time.

Suffixes are classed as smaller (S) or larger (L) than their right neighbour.  The order of
the leftmost S suffixes of each run fixes that of all others: buckets are visited in
alphabetical order, and each sorted part of a bucket places the suffixes one to its left.
"""

from __future__ import annotations

import numpy as np

from toxiscope.llm.text_blocks import BYTE_VALUES, SliceHashes


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """For each position, whether its suffix is smaller than the next one; the last is."""
    changes = np.flatnonzero(text[1:] != text[:-1])
    runs = np.diff(np.concatenate([[-1], changes, [len(text) - 1]]))
    return np.repeat(np.append(text[changes] < text[changes + 1], True), runs)


def _deal(suffixes: np.ndarray, text: np.ndarray, buckets: list[list[np.ndarray]]) -> None:
    """Append suffixes to the buckets of their first letters, in order."""
    letters = text[suffixes]
    order = np.argsort(letters, kind="stable")
    ends = np.cumsum(np.bincount(letters, minlength=len(buckets)))
    for letter in np.unique(letters).tolist():
        buckets[letter].append(suffixes[order[ends[letter - 1] if letter else 0:ends[letter]]])


def _induce(text: np.ndarray, small: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order all suffixes from the leftmost S suffixes, given in order (within each letter)."""
    n_letters = int(text.max()) + 1
    given, larger, smaller = ([[] for _ in range(n_letters)] for _ in range(3))
    _deal(seeds, text, given)

    def to_left(suffixes, want_small):
        left = suffixes[suffixes > 0] - 1
        return left[small[left] == want_small]

    sorted_large = []
    for letter in range(n_letters):
        at = 0
        while at < len(larger[letter]):  # grows while suffixes with the same first letter are found
            wave = larger[letter][at]
            at += 1
            _deal(to_left(wave, False), text, larger)
        for wave in given[letter]:
            _deal(to_left(wave, False), text, larger)
        sorted_large.append(np.concatenate([np.zeros(0, np.int64), *larger[letter]]))
    parts = []
    smaller[0].append(np.array([len(text) - 1]))  # nothing follows the last, so nothing places it
    for letter in reversed(range(n_letters)):
        at = 0
        while at < len(smaller[letter]):
            wave = smaller[letter][at]
            at += 1
            _deal(to_left(wave, True), text, smaller)
        _deal(to_left(sorted_large[letter][::-1], True), text, smaller)
        parts += [np.concatenate([np.zeros(0, np.int64), *smaller[letter]]), sorted_large[letter][::-1]]
    return np.concatenate(parts)[::-1]


def _ranks(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.diff(keys[order], prepend=keys[order[:1]]) != 0)
    return ranks


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``text`` (small integers, the last its only 0) in order."""
    small = smaller_than_next(text)
    leftmost = np.flatnonzero(small & ~np.concatenate([[True], small[:-1]]))
    if len(leftmost) < 2:
        return _induce(text, small, leftmost)
    # First by the pieces from one leftmost S suffix to the next, then by runs of 2, 4, 8 ... pieces.
    induced = _induce(text, small, leftmost)
    is_leftmost = np.zeros(len(text), bool)
    is_leftmost[leftmost] = True
    induced = induced[is_leftmost[induced]]
    ends = np.append(leftmost[1:] + 1, len(text))[np.searchsorted(leftmost, induced)]
    pieces = SliceHashes(BYTE_VALUES[text % 256] + text.astype(np.uint64)).of(induced, ends) + (ends - induced).astype(np.uint64)
    ranks = np.empty(len(leftmost), np.int64)
    ranks[np.searchsorted(leftmost, induced)] = np.cumsum(np.diff(pieces, prepend=pieces[:1]) != 0)
    reach = 1
    while ranks.max() < len(ranks) - 1:
        following = np.concatenate([ranks[reach:] + 1, np.zeros(min(reach, len(ranks)), np.int64)])
        ranks = _ranks(ranks * (len(ranks) + 1) + following)
        reach *= 2
    order = np.empty(len(ranks), np.int64)
    order[ranks] = leftmost
    return _induce(text, small, order)


def shared_with_previous(order: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """By text position: whether a suffix shares its first window with the one before it in order.

    These are the permuted common prefixes, compared at the one length that matters:
    ``hashes`` has the hash of the window that starts at each position.
    """
    before = np.full(len(order), -1)
    before[order[1:]] = order[:-1]
    shared = np.zeros(len(order), bool)
    at = np.flatnonzero((before >= 0) & (before < len(hashes)) & (np.arange(len(order)) < len(hashes)))
    shared[at] = hashes[at] == hashes[before[at]]
    return shared
