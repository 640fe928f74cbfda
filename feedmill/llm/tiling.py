"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from feedmill.llm import arrays

_FIRST_SEARCH_LENGTH = 32


class Tile(NamedTuple):
    """A token span that matches between the pattern and the text. Tiles never overlap."""

    pattern_start: int
    text_start: int
    length: int


def greedy_tiles(pattern: np.ndarray, text: np.ndarray, min_length: int) -> list[Tile]:
    """Repeatedly mark the longest match among unmarked tokens, down to `min_length`.

    Tokens are unsigned 64-bit integers. Ties are broken by earliest position in the pattern, then
    in the text. The search length starts large and is halved on each pass, so a pass only
    considers tokens not already covered by longer tiles.
    """
    unmarked = np.ones(len(pattern), bool), np.ones(len(text), bool)
    tiles = []
    search_length = 2 * max(_FIRST_SEARCH_LENGTH, min_length)
    while search_length > min_length:
        search_length = max(search_length // 2, min_length)
        if unmarked[0].sum() < search_length:
            continue
        heap = sorted(_maximal_matches(pattern, text, unmarked, search_length))
        while heap:
            neg_length, pattern_start, text_start = heapq.heappop(heap)
            match_masks = (
                unmarked[0][pattern_start:][:-neg_length],
                unmarked[1][text_start:][:-neg_length],
            )
            both_unmarked = match_masks[0] & match_masks[1]
            if both_unmarked.all():
                match_masks[0][:] = match_masks[1][:] = False
                tiles.append(Tile(pattern_start, text_start, -neg_length))
            elif both_unmarked.any():
                for offset, length in np.transpose(
                    arrays.runs(arrays.run_start_mask(both_unmarked))
                ).tolist():
                    if both_unmarked[offset] and length >= search_length:
                        heapq.heappush(
                            heap, (-length, pattern_start + offset, text_start + offset)
                        )
    return tiles


def _maximal_matches(
    pattern: np.ndarray,
    text: np.ndarray,
    unmarked: tuple[np.ndarray, np.ndarray],
    search: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield (-length, pattern_start, text_start) per unmarked match of at least `search` tokens."""
    pattern_starts, pattern_hashes = _unmarked_windows(pattern, unmarked[0], search)
    text_starts, text_hashes = _unmarked_windows(text, unmarked[1], search)
    order = np.argsort(text_hashes)
    text_starts, text_hashes = text_starts[order], text_hashes[order]
    lows, highs = (
        np.searchsorted(text_hashes, pattern_hashes, side) for side in ("left", "right")
    )

    for window in np.flatnonzero(lows < highs):
        pattern_start = int(pattern_starts[window])
        hits = text_starts[lows[window] : highs[window]]
        if pattern_start and unmarked[0][pattern_start - 1]:
            extends_left = (
                (hits > 0)
                & unmarked[1][hits - 1]
                & (text[hits - 1] == pattern[pattern_start - 1])
            )
            hits = hits[~extends_left]
        for text_start in hits.tolist():
            max_length = min(len(pattern) - pattern_start, len(text) - text_start)
            pattern_slice = slice(pattern_start, pattern_start + max_length)
            text_slice = slice(text_start, text_start + max_length)
            is_match = (
                (pattern[pattern_slice] == text[text_slice])
                & unmarked[0][pattern_slice]
                & unmarked[1][text_slice]
            )
            length = max_length if is_match.all() else int(is_match.argmin())
            if length >= search:
                yield -length, pattern_start, text_start


def _unmarked_windows(
    tokens: np.ndarray, unmarked: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and hash of each window that contains no marked tokens."""
    starts = np.flatnonzero(arrays.rolling_minima(unmarked, size))
    return starts, arrays.rolling_hashes(tokens, size)[starts]
