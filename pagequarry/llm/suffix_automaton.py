"""Suffix automaton of a reference text (Blumer et al., 1985), with vectorized parsing of many texts at once."""

from array import array
from typing import NamedTuple

import numpy as np

from pagequarry.llm.batches import concat_ranges

# Long texts are parsed in chunks of this many bytes and then reconciled. The chunk size does not affect the counts.
STRETCH_BYTES = 1000

# Reserved states: one with no transitions, so any byte starts a new phrase, and the root (the empty string).
_BETWEEN_PHRASES, _ROOT = 0, 1


class SuffixAutomaton(NamedTuple):
    """Greedy phrase parser. Each phrase is the longest matching substring of the reference, or a single unknown byte.

    `classes` maps bytes to symbol classes, with class 0 for bytes absent from the reference. Each state has one cell
    per 32 classes and is identified by the index of its first cell. A cell's low 32 bits are a bitmask of the classes
    that have a transition, and its high 32 bits are their offset into `targets`. `targets` begins with one entry per
    class: the state reached after the first byte of a new phrase.
    """

    classes: np.ndarray
    cells: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, reference: bytes) -> "SuffixAutomaton":
        """Build the automaton that accepts exactly the substrings of `reference`, at about 30 bytes per input byte."""
        alphabet = sorted(set(reference))
        classes = np.zeros(256, np.uint8)
        classes[alphabet] = np.arange(1, len(alphabet) + 1)
        n_states, source, label, target = _build_transitions(
            reference.translate(classes)
        )
        cells_per_state = len(alphabet) // 32 + 1
        cell = source * cells_per_state + (label >> 5)
        target = target * cells_per_state
        root_targets = np.zeros(len(alphabet) + 1, np.uint32)
        root_targets[label[source == _ROOT]] = target[source == _ROOT]
        masks = np.zeros(n_states * cells_per_state, np.uint32)
        np.add.at(masks, cell, np.uint32(1) << (label & 31))
        return cls.from_masks(
            classes,
            masks,
            np.concatenate([root_targets, target[np.lexsort((label, source))]]),
        )

    @classmethod
    def from_masks(
        cls, classes: np.ndarray, masks: np.ndarray, targets: np.ndarray
    ) -> "SuffixAutomaton":
        """Build an automaton from its transition bitmasks. Offsets are derived from them and need not be stored."""
        sizes = np.bitwise_count(masks)
        return cls(
            classes,
            (sizes.cumsum(dtype=np.uint64) - sizes + classes.max()) << 32 | masks,
            targets,
        )

    def count_phrases(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Count the phrases in each text, given by its start offset and length in `data`."""
        symbols = self.classes[data]
        n_chunks = -(-lengths // STRETCH_BYTES)
        text_idx = np.repeat(np.arange(len(starts)), n_chunks)
        begins = starts[text_idx] + concat_ranges(n_chunks) * STRETCH_BYTES
        ends = np.minimum(begins + STRETCH_BYTES, (starts + lengths)[text_idx])
        counts, end_states = self._parse_apart(symbols, begins, ends)

        start_states = np.roll(end_states, 1)
        is_continuation = np.append(begins > starts[text_idx], False)
        for chunk in self._rejoin(
            symbols, begins, ends, np.flatnonzero(is_continuation), counts, end_states
        ):
            # This chunk's end state changed, so reparse the following chunks until the states match again.
            while (
                is_continuation[chunk := chunk + 1]
                and start_states[chunk] != end_states[chunk - 1]
            ):
                start_states[chunk] = end_states[chunk - 1]
                chunk_symbols = symbols[begins[chunk] : ends[chunk]].tobytes()
                counts[chunk], end_states[chunk] = self._parse_one(
                    chunk_symbols, int(start_states[chunk])
                )
        return np.bincount(text_idx, counts, len(starts)).astype(np.int64)

    def _step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next states and a mask of the symbols that start a new phrase."""
        cells = self.cells.take(states + (symbols >> 5))
        shifted_masks = cells << (63 - (symbols & 31))
        is_new_phrase = shifted_masks.view(np.int64) >= 0
        target_indices = (cells >> 32).view(np.int64) + np.bitwise_count(shifted_masks)
        return (
            self.targets.take(np.where(is_new_phrase, symbols, target_indices)),
            is_new_phrase,
        )

    def _parse_apart(
        self, symbols: np.ndarray, begins: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Parse all chunks in lockstep, assuming each starts a new phrase. Return phrase counts and end states."""
        longest_first = np.argsort(begins - ends, kind="stable")
        begins, lengths = begins[longest_first], (ends - begins)[longest_first]
        states = np.full(len(begins), _BETWEEN_PHRASES, np.uint32)
        counts = np.zeros(len(begins), np.int32)
        for step, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths.max(initial=0))).tolist()
        ):
            states[:n_active], is_new_phrase = self._step(
                states[:n_active], symbols[step:].take(begins[:n_active])
            )
            counts[:n_active] += is_new_phrase
        inverse_order = np.argsort(longest_first)
        return counts[inverse_order], states[inverse_order]

    def _rejoin(self, symbols, begins, ends, chunks, counts, end_states) -> list[int]:
        """Reparse each chunk from the previous chunk's end state, correcting `counts` and `end_states` in place.

        Reparsing stops once both parses reach the same state, which usually happens quickly. Returns the sorted
        indices of the chunks that never converged.
        """
        positions, actual, unconverged = begins[chunks], end_states[chunks - 1], []
        assumed = np.full_like(actual, _BETWEEN_PHRASES)
        while len(chunks):
            (actual, is_new), (assumed, was_new) = (
                self._step(states, symbols[positions]) for states in (actual, assumed)
            )
            counts[chunks] += is_new.astype(np.int32) - was_new
            positions = positions + 1
            states_differ = actual != assumed
            has_ended = positions == ends[chunks]
            end_states[chunks[has_ended]] = actual[has_ended]
            unconverged += chunks[states_differ & has_ended].tolist()
            active = states_differ & ~has_ended
            chunks, positions, actual, assumed = (
                chunks[active],
                positions[active],
                actual[active],
                assumed[active],
            )
        return sorted(unconverged)

    def _parse_one(self, symbols: bytes, state: int) -> tuple[int, int]:
        get_cell = self.cells.item
        get_target = self.targets.item
        count = 0
        for symbol in symbols:
            cell = get_cell(state + (symbol >> 5))
            bit = 1 << (symbol & 31)
            if cell & bit:
                state = get_target((cell >> 32) + (cell & (2 * bit - 1)).bit_count())
            else:
                state, count = get_target(symbol), count + 1
        return count, state


def _build_transitions(
    symbols: bytes,
) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Run the online construction and return the state count and each transition's source, label and target.

    Each state's transitions are stored contiguously in flat arrays and reallocated at double the capacity when full.
    """
    offsets, degree, link, max_length = (array("I", [0, 0]) for _ in range(4))
    labels, targets = bytearray(), array("I")

    def copy_arcs(state: int) -> int:
        start, size = offsets[state], degree[state]
        padding = (1 << size.bit_length()) - size
        labels.extend(labels[start : start + size] + bytes(padding))
        targets.extend(targets[start : start + size] + array("I", bytes(4 * padding)))
        return len(labels) - size - padding

    def add_state(length: int, copy_from: int = _BETWEEN_PHRASES) -> int:
        offsets.append(copy_from and copy_arcs(copy_from))
        degree.append(degree[copy_from])
        link.append(link[copy_from] or _ROOT)
        max_length.append(length)
        return len(offsets) - 1

    def find_arc(state: int) -> int:
        return labels.find(symbol, offsets[state], offsets[state] + degree[state])

    last = _ROOT
    for symbol in symbols:
        state, last = last, add_state(max_length[last] + 1)
        while state and (arc := find_arc(state)) < 0:
            if not degree[state] & (degree[state] - 1):
                offsets[state] = copy_arcs(state)
            (
                labels[offsets[state] + degree[state]],
                targets[offsets[state] + degree[state]],
            ) = (symbol, last)
            degree[state] += 1
            state = link[state]
        if not state:
            continue
        link[last] = next_state = targets[arc]
        # Split the state by cloning it if the repeated suffix is shorter than the state's longest string.
        if max_length[next_state] > max_length[state] + 1:
            link[last] = link[next_state] = clone = add_state(
                max_length[state] + 1, next_state
            )
            while state and targets[arc := find_arc(state)] == next_state:
                targets[arc], state = clone, link[state]
    used = concat_ranges(np.array(degree), np.array(offsets))
    sources = np.arange(len(offsets), dtype=np.uint32).repeat(degree)
    return (
        len(offsets),
        sources,
        np.frombuffer(labels, np.uint8)[used],
        np.frombuffer(targets, np.uint32)[used],
    )
