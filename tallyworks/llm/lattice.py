"""Subword segmentation lattices for batches of texts, with sampling without replacement.

Adding independent Gumbel noise to each segmentation's log-probability and taking the top k samples k segmentations
without replacement. A* search finds them without enumerating the rest (Maddison, Tarlow and Minka, 2014; Kool, van Hoof
and Welling, 2019), because the maximum perturbed score of any set of paths can be sampled from its total probability.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np

from tallyworks.llm.arrays import binary_column, flat_bytes, lengths_to_offsets, runs


class PieceTrie:
    """A trie of vocabulary pieces stored as a byte transition table. State 0 is the root and also means no match."""

    def __init__(
        self, pieces: Mapping[bytes, int], byte_ids: np.ndarray, scores: np.ndarray
    ):
        self.byte_ids, self.scores = byte_ids, scores
        states = {b"": 0}
        for piece in pieces:
            for end in range(1, len(piece) + 1):
                states.setdefault(piece[:end], len(states))
        prefixes = [*states][1:]
        self.piece_ids = np.array(
            [-1, *(pieces.get(prefix, -1) for prefix in prefixes)], np.int32
        )

        # Only states with outgoing transitions get their own row. Leaf states share the empty last row.
        internal_states, rows = np.unique(
            [states[prefix[:-1]] for prefix in prefixes], return_inverse=True
        )
        self.row_starts = np.full(len(states), 256 * len(internal_states))
        self.row_starts[internal_states] = 256 * np.arange(len(internal_states))
        self.transitions = np.zeros(
            256 * (len(internal_states) + 1), np.min_scalar_type(len(states))
        )
        self.transitions[256 * rows + [prefix[-1] for prefix in prefixes]] = np.arange(
            1, len(states)
        )

        # Whether two bytes can be adjacent within one piece or UTF-8 character.
        self.joinable = np.zeros((256, 256), bool)
        self.joinable[:, 0x80:0xC0] = True
        self.joinable.put(
            [int.from_bytes(prefix[-2:]) for prefix in prefixes if len(prefix) > 1],
            True,
        )

    def matches(
        self, data: np.ndarray, bytes_left: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (length, start positions, piece IDs) for matches that fit within ``bytes_left`` at each position.

        Out-of-vocabulary characters fall back to single-byte pieces.
        """
        char_widths = (
            1 + (data >= 0xC0).astype(np.int8) + (data >= 0xE0) + (data >= 0xF0)
        )
        needs_fallback = np.ones(len(data), bool)
        positions = np.arange(len(data))
        states = np.zeros(len(data), np.intp)
        length = 0
        while len(positions):
            states = self.transitions.take(
                self.row_starts.take(states)
                + data.take(positions + length, mode="clip")
            )
            length += 1
            (active,) = (
                (states > 0) & (bytes_left.take(positions) >= length)
            ).nonzero()
            positions = positions.take(active)
            states = states.take(active)
            ids = self.piece_ids.take(states)
            (matched,) = (ids >= 0).nonzero()
            match_starts = positions.take(matched)
            needs_fallback[match_starts[char_widths.take(match_starts) == length]] = (
                False
            )
            yield length, match_starts, ids.take(matched)
        yield 1, np.flatnonzero(needs_fallback), self.byte_ids[data[needs_fallback]]


class Lattice:
    """A segmentation lattice for a batch of texts. Edges are pieces, with probabilities conditional on the source node.

    Texts are split into words wherever no piece can span two adjacent bytes. Identical words share nodes and edges.
    """

    def __init__(self, trie: PieceTrie, data: np.ndarray, offsets: np.ndarray):
        self.offsets = offsets
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~trie.joinable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        (self._cuts,) = is_boundary.nonzero()
        self._n_words = np.diff(self._cuts.searchsorted(offsets))
        words = binary_column(data, self._cuts).dictionary_encode()
        word_bytes, word_offsets = flat_bytes(words.dictionary)
        self._node_shifts = (
            word_offsets.take(words.indices.to_numpy()) - self._cuts[:-1]
        )

        bytes_left = word_offsets[1:].repeat(np.diff(word_offsets)) - np.arange(
            len(word_bytes)
        )
        node_order = bytes_left.astype(
            np.min_scalar_type(bytes_left.max(initial=0))
        ).argsort(kind="stable")
        self._lay_edges(list(trie.matches(word_bytes, bytes_left)), node_order)
        self.log_chances = self._backward(
            trie.scores.take(self.piece_ids), bytes_left, node_order
        )

        self._chances = np.exp(self.log_chances)
        # Computing 1 - p loses precision for p near 1, so sum the probabilities of a likely edge's siblings instead.
        is_likely = self._chances > 0.75
        unlikely_mass = np.bincount(self._sources, self._chances * ~is_likely)
        with np.errstate(divide="ignore"):
            self.log_rivals = np.log(
                np.where(
                    is_likely, unlikely_mass.take(self._sources), 1 - self._chances
                )
            )
        self._chances[self._first_edges + self._degrees - 1] = np.inf

    def _lay_edges(
        self, matches: list[tuple[int, np.ndarray, np.ndarray]], node_order: np.ndarray
    ) -> None:
        """Index the edges by source node, starting with the nodes nearest a word's end, longest edge first."""
        self._degrees = np.bincount(
            np.concatenate([nodes for _, nodes, _ in matches]),
            minlength=len(node_order),
        )
        self._first_edges = np.empty(len(node_order), np.intp)
        self._first_edges[node_order] = lengths_to_offsets(
            self._degrees.take(node_order)
        )[:-1]
        self._sources = node_order.repeat(self._degrees.take(node_order))
        self.piece_ids, self.lengths = np.empty((2, len(self._sources)), np.int32)
        next_slots = self._first_edges.copy()
        for length, nodes, ids in reversed(matches):
            edges = next_slots.take(nodes)
            self.piece_ids[edges], self.lengths[edges], next_slots[nodes] = (
                ids,
                length,
                edges + 1,
            )

    def _backward(
        self, scores: np.ndarray, bytes_left: np.ndarray, node_order: np.ndarray
    ) -> np.ndarray:
        """Compute edge log-probabilities with the backward algorithm, marginalizing over all word completions."""
        # The extra last entry is a sentinel for the end of every word.
        log_beta = np.zeros(len(bytes_left) + 1)
        targets = self._sources + self.lengths
        targets[self.lengths == bytes_left.take(self._sources)] = len(bytes_left)
        starts, n_nodes = runs(bytes_left.take(node_order))
        offsets = self._first_edges.take(node_order)
        edge_bounds = [*offsets[starts].tolist(), len(scores)]
        node_bounds = lengths_to_offsets(n_nodes).tolist()
        offsets -= offsets[starts].repeat(n_nodes)
        for nodes, edges in zip(
            starmap(slice, pairwise(node_bounds)), starmap(slice, pairwise(edge_bounds))
        ):
            log_beta[node_order[nodes]] = np.logaddexp.reduceat(
                scores[edges] + log_beta.take(targets[edges]), offsets[nodes]
            )
        return scores + log_beta.take(targets) - log_beta.take(self._sources)

    def siblings(self, edge: int) -> range:
        """Return all edges with the same source node as ``edge``, including ``edge`` itself."""
        node = self._sources[edge]
        return range(
            self._first_edges[node], self._first_edges[node] + self._degrees[node]
        )

    def complete(self, resume_at: np.ndarray, uniforms: np.ndarray) -> list[np.ndarray]:
        """Sample edges from each text's ``resume_at`` position to its end, given one uniform random value per byte."""
        starts = np.maximum(self._cuts[:-1], resume_at.repeat(self._n_words))
        positions = starts
        ends = self._cuts[1:]
        shifts = self._node_shifts
        sampled_edges = np.full(len(uniforms), -1, np.int32)
        while len(unfinished := np.flatnonzero(positions < ends)):
            positions = positions.take(unfinished)
            ends = ends.take(unfinished)
            shifts = shifts.take(unfinished)
            edges = self._first_edges.take(positions + shifts)
            residuals = uniforms.take(positions) - self._chances.take(edges)
            active = np.arange(len(edges))
            while len(to_advance := np.flatnonzero(residuals >= 0)):
                active = active.take(to_advance)
                edges[active] = candidates = edges.take(active) + 1
                residuals = residuals.take(to_advance) - self._chances.take(candidates)
            sampled_edges[positions] = edges
            positions += self.lengths.take(edges)
        (piece_starts,) = (sampled_edges >= 0).nonzero()
        return np.split(
            sampled_edges.take(piece_starts).astype(np.intp),
            piece_starts.searchsorted(self.offsets[1:-1]),
        )


class Sample(NamedTuple):
    ids: np.ndarray
    log_prob: float
    log_inclusion: float


@dataclass(order=True)
class _Branch:
    """The set of paths that start with ``prefix`` and whose next edge is not in ``barred``, which may be empty."""

    # The maximum perturbed score of these paths, negated so that a min-heap pops the best branch first.
    cost: float
    prefix: np.ndarray = field(compare=False)
    log_prefix: float = field(compare=False)
    barred: tuple[int, ...] = field(compare=False)


class _Search:
    """A* search state for one text. The best branch yields the next sample, and its remaining paths are requeued."""

    def __init__(self, lattice: Lattice, seed: int, n_samples: int):
        self._lattice = lattice
        self._n_samples = n_samples
        self.generator = np.random.Generator(np.random.PCG64(seed % 2**64))
        self.agenda = [
            _Branch(-self.generator.gumbel(), np.zeros(0, np.int32), 0.0, ())
        ]
        self._found: list[tuple[np.ndarray, float]] = []

    def _open_edges(self, excluded: tuple[int, ...]) -> list[int]:
        return [
            edge for edge in self._lattice.siblings(excluded[0]) if edge not in excluded
        ]

    def _add(
        self,
        bound: float,
        perturbed: float,
        prefix: np.ndarray,
        log_prefix: float,
        excluded: tuple,
    ) -> None:
        """Push a branch, truncating its perturbed score to lie below that of the sample it was split from."""
        heapq.heappush(
            self.agenda,
            _Branch(np.logaddexp(bound, -perturbed), prefix, log_prefix, excluded),
        )

    def enter_best(self) -> _Branch:
        """Pop the best branch and sample its next edge. The rest of its best path follows by ancestral sampling."""
        best = heapq.heappop(self.agenda)
        if not best.barred:
            return best
        log_probs = self._lattice.log_chances
        edges = self._open_edges(best.barred)
        edge = edges.pop(
            (log_probs[edges] + self.generator.gumbel(size=len(edges))).argmax()
        )
        if edges:
            perturbed = (
                best.log_prefix
                + np.logaddexp.reduce(log_probs[edges])
                + self.generator.gumbel()
            )
            self._add(
                best.cost, perturbed, best.prefix, best.log_prefix, (*best.barred, edge)
            )
        return _Branch(
            best.cost,
            np.append(best.prefix, np.int32(edge)),
            best.log_prefix + log_probs[edge],
            (),
        )

    def record(self, branch: _Branch, suffix: np.ndarray) -> None:
        """Record a completed path and partition the branch's other paths by where they first diverge from it."""
        path = np.concatenate([branch.prefix, suffix])
        log_prefixes = np.concatenate(
            [[branch.log_prefix], self._lattice.log_chances.take(suffix)]
        ).cumsum()
        self._found.append((self._lattice.piece_ids.take(path), log_prefixes[-1]))
        gumbels = -np.log(self.generator.standard_exponential(len(suffix)))
        perturbed = log_prefixes[:-1] + self._lattice.log_rivals.take(suffix) + gumbels
        # Only push branches that can still be used: one per remaining sample, plus one for the threshold.
        for _ in range(min(self._n_samples - len(self._found) + 1, len(suffix))):
            step = perturbed.argmax()
            if perturbed[step] == -np.inf:
                break
            prefix = path[: len(branch.prefix) + step].copy()
            self._add(
                branch.cost,
                perturbed[step],
                prefix,
                log_prefixes[step],
                (suffix[step],),
            )
            perturbed[step] = -np.inf

    def samples(self) -> list[Sample]:
        """Return the sampled paths, each with its log-probability of exceeding the best unsampled perturbed score."""
        threshold = -self.agenda[0].cost if self.agenda else -math.inf
        return [
            Sample(ids, log_prob, _log_gumbel_exceeds(threshold - log_prob))
            for ids, log_prob in self._found
        ]


def _log_gumbel_exceeds(x: float) -> float:
    """Return the log-probability that standard Gumbel noise exceeds ``x``, using its asymptotes for ``|x| > 40``."""
    return -x if x > 40 else math.log(-math.expm1(-math.exp(-max(x, -40))))


def sample_paths(
    lattice: Lattice, seeds: Sequence[int], n_samples: int
) -> list[list[Sample]]:
    """Return up to ``n_samples`` distinct segmentations per text, in sampling order.

    A text's samples are determined by its own seed, regardless of the other texts in the batch.
    """
    searches = [_Search(lattice, seed, n_samples) for seed in seeds]
    offsets = lattice.offsets
    uniforms = np.empty(lattice.offsets[-1])
    for _ in range(n_samples):
        branches = {
            text_id: search.enter_best()
            for text_id, search in enumerate(searches)
            if search.agenda
        }
        resume_at = offsets[1:].copy()
        for text_id, branch in branches.items():
            resume_at[text_id] = (
                offsets[text_id] + lattice.lengths.take(branch.prefix).sum()
            )
            searches[text_id].generator.random(
                out=uniforms[resume_at[text_id] : offsets[text_id + 1]]
            )
        suffixes = lattice.complete(resume_at, uniforms)
        for text_id, branch in branches.items():
            searches[text_id].record(branch, suffixes[text_id])
    return [search.samples() for search in searches]
