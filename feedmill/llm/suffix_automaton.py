"""Build the suffix automaton of a reference text and cross-parse other texts against it.

Construction follows Blumer et al., 1985; parsing follows Ziv and Merhav, 1993.
"""

import numpy as np

# Pads a lane past the end of its text. A reference may only contain it as a separator.
PAD_BYTE = 0
# Two parses of the same prose almost always synchronize within this many bytes.
_WARMUP_BYTES = 48


def build_automaton(reference: bytes) -> np.ndarray:
    """Return the transitions as (state, byte, next state) rows. State 0 is the initial state."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0

    def add_state(outgoing: dict[int, int], suffix_link: int, length: int) -> int:
        transitions.append(outgoing)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    for byte in reference:
        state, last = last, add_state({}, 0, lengths[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_links[target], lengths[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    edges = [
        (state, *edge)
        for state, state_edges in enumerate(transitions)
        for edge in state_edges.items()
    ]
    return np.array(edges, np.int32).reshape(-1, 3)


def count_phrases(
    edges: np.ndarray, lanes: np.ndarray, is_continuation: np.ndarray
) -> np.ndarray:
    """Parse texts into longest reference matches and count the phrases starting in each lane.

    A lane is a column of bytes, and `is_continuation` flags lanes that continue the previous
    lane's text. A byte that is missing from the reference counts as its own phrase.

    Lanes are parsed speculatively in lockstep, each from a state predicted by a short warm-up. The
    few mispredicted lanes are then reparsed in order, so the counts match a sequential parse.
    """
    table, byte_to_symbol, initial_state = _build_transition_table(edges)

    def parse_lanes(
        states: np.ndarray, byte_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        num_phrases = np.zeros(len(states), np.uint32)
        for byte_row in byte_rows:
            entries = table.take(states + byte_to_symbol.take(byte_row))
            num_phrases += entries & 1
            states = entries >> 1
        return states, num_phrases

    def parse_single_lane(state: int, lane: np.ndarray) -> tuple[int, int]:
        entries, num_phrases = memoryview(table), 0
        for symbol in byte_to_symbol[lane].tolist():
            state, starts_phrase = divmod(entries[state + symbol], 2)
            num_phrases += starts_phrase
        return state, num_phrases

    predicted_states, _ = parse_lanes(
        np.full(len(is_continuation), initial_state, np.uint32), lanes[-_WARMUP_BYTES:]
    )
    start_states = np.where(
        is_continuation, np.roll(predicted_states, 1), initial_state
    )
    end_states, counts = parse_lanes(start_states, lanes)
    for i in np.flatnonzero(is_continuation & (start_states != np.roll(end_states, 1))):
        while (
            i < len(start_states)
            and is_continuation[i]
            and start_states[i] != end_states[i - 1]
        ):
            start_states[i] = end_states[i - 1]
            end_states[i], counts[i] = parse_single_lane(
                int(start_states[i]), lanes[:, i]
            )
            i += 1
    return counts


def _build_transition_table(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the flat (state, symbol) table, byte-to-symbol map and initial parse state offset."""
    alphabet = np.setdiff1d(
        np.flatnonzero(np.bincount(edges[:, 1], minlength=1)), [PAD_BYTE]
    )
    num_symbols = len(alphabet) + 2
    byte_to_symbol = np.ones(256, np.uint32)
    byte_to_symbol[PAD_BYTE], byte_to_symbol[alphabet] = 0, np.arange(2, num_symbols)

    # Each entry is twice the next state's table offset, plus 1 if a phrase starts. A mismatch
    # falls back to the transition from state 0. From `no_match_state`, every byte starts a phrase.
    no_match_state = int(edges[:, 2].max(initial=0)) + 1
    state = edges[:, 0]
    symbol = byte_to_symbol[edges[:, 1]]
    entry = 2 * num_symbols * edges[:, 2]
    fallback_row = np.full(num_symbols, 2 * num_symbols * no_match_state + 1, np.uint32)
    fallback_row[symbol[state == 0]] = entry[state == 0] + 1
    table = np.tile(fallback_row, (no_match_state + 1, 1))
    table[state, symbol] = entry
    table[:, 0] = 2 * num_symbols * no_match_state
    return table.ravel(), byte_to_symbol, num_symbols * no_match_state
