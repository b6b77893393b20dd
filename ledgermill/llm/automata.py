"""Probabilistic automata for credential formats, inferred by state merging.

Implements the red-blue variant of ALERGIA (Carrasco and Oncina, 1994). It builds a prefix tree from
the examples and merges each state into an earlier one unless a Hoeffding test distinguishes their
suffix distributions. Random characters would give every example its own branch, so transitions are
keyed by character *class*, while each state counts individual characters. A fixed prefix therefore
remains a chain of states, and a random body collapses into a loop.
"""

import math
import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

import numpy as np

CHAR_CLASSES = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    *"+/_-=.",
)
ALPHABET = "".join(CHAR_CLASSES)
END_CODE = len(ALPHABET)
# Lookup table for `bytes.translate`. Bytes outside the alphabet map to the end-of-string code.
BYTE_TO_CODE = bytes(ALPHABET.find(chr(byte)) % (END_CODE + 1) for byte in range(256))
CODE_TO_CLASS = np.repeat(
    np.arange(len(CHAR_CLASSES)), [len(chars) for chars in CHAR_CLASSES]
)

# Smoothing pseudocounts per state, for the format's character distribution and a uniform prior.
_USUAL_COUNT, _ANY_COUNT = 1.0, 0.001


@dataclass(eq=False, slots=True)
class _State:
    visits: int = 0
    counts: dict[int, int] = field(default_factory=dict)
    children: dict[int, "_State"] = field(default_factory=dict)


@dataclass(frozen=True)
class Automaton:
    """A probabilistic automaton with a log probability and successor per state and character code.

    `shortest` is the minimum example length, and `most_dots` is the maximum dot count per example.
    """

    log_chances: list[list[float]]
    successors: list[list[int]]
    shortest: int
    most_dots: int

    @classmethod
    def infer(cls, examples: Sequence[str], significance: float = 1e-4) -> "Automaton":
        """Fit to strings over `ALPHABET`. A lower `significance` merges more states."""
        root = _build_prefix_tree(examples)
        red_states = [root]
        hoeffding_factor = math.sqrt(math.log(2 / significance) / 2)
        while frontier := [
            (parent, label, child)
            for parent in red_states
            for label, child in parent.children.items()
            if child not in red_states
        ]:
            parent, label, child = max(frontier, key=lambda edge: edge[2].visits)
            compatible = [
                state
                for state in red_states
                if _are_compatible(state, child, hoeffding_factor)
            ]
            if compatible:
                # A state with few visits passes every test, so pick the maximum-likelihood merge.
                parent.children[label] = max(
                    compatible, key=lambda state: _merge_log_likelihood(state, child)
                )
                _merge_states(parent.children[label], child)
            else:
                red_states.append(child)
        return cls._of(red_states, examples)

    @classmethod
    def _of(cls, states: list[_State], examples: Sequence[str]) -> "Automaton":
        counts = np.array(
            [[s.counts.get(code, 0) for code in range(END_CODE + 1)] for s in states]
        )
        counts = (
            counts
            + _USUAL_COUNT * counts.sum(axis=0) / max(counts.sum(), 1)
            + _ANY_COUNT
        )
        # Character classes not observed in a state become self-loops.
        successors = [
            [
                states.index(state.children.get(label, state))
                for label in CODE_TO_CLASS.tolist()
            ]
            for state in states
        ]
        return cls(
            np.log(counts / counts.sum(axis=1, keepdims=True)).tolist(),
            successors,
            min(map(len, examples), default=0),
            max((example.count(".") for example in examples), default=0),
        )

    def log_likelihood(self, codes: bytes, cutoff: float = -math.inf) -> float:
        """Return the log probability of this exact sequence of character codes.

        Each character can only lower the total, so the partial sum is returned as soon as it
        drops below `cutoff`.
        """
        state, total = 0, 0.0
        for code in codes:
            total += self.log_chances[state][code]
            if total < cutoff:
                return total
            state = self.successors[state][code]
        return total + self.log_chances[state][END_CODE]


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    code_to_class = CODE_TO_CLASS.tolist()
    for example in examples:
        state = root
        for code in (*example.encode().translate(BYTE_TO_CODE), END_CODE):
            state.visits += 1
            state.counts[code] = state.counts.get(code, 0) + 1
            if code == END_CODE:
                break
            if code_to_class[code] not in state.children:
                state.children[code_to_class[code]] = _State()
            state = state.children[code_to_class[code]]
    return root


def _are_compatible(
    red_state: _State, blue_state: _State, hoeffding_factor: float
) -> bool:
    """Run the Hoeffding test on the emissions of two states and their corresponding descendants."""
    pairs = [(red_state, blue_state)]
    while pairs:
        left, right = pairs.pop()
        bound = hoeffding_factor * (left.visits**-0.5 + right.visits**-0.5)
        if bound >= 1:
            continue
        freq_diffs = np.zeros(END_CODE + 1)
        for state, sign in ((left, 1), (right, -1)):
            freq_diffs[list(state.counts)] += (
                sign * np.array(list(state.counts.values())) / state.visits
            )
        if (
            max(
                np.abs(freq_diffs).max(),
                np.abs(np.bincount(CODE_TO_CLASS, freq_diffs[:END_CODE])).max(),
            )
            > bound
        ):
            return False
        labels = left.children.keys() & right.children.keys()
        pairs += [(left.children[label], right.children[label]) for label in labels]
    return True


def _merge_log_likelihood(red_state: _State, blue_state: _State) -> float:
    """Return the log likelihood of the blue state's emissions under the red state."""
    return sum(
        count
        * math.log((red_state.counts.get(code, 0) + _ANY_COUNT) / red_state.visits)
        for code, count in blue_state.counts.items()
    )


def _merge_states(red_state: _State, blue_state: _State) -> None:
    """Merge the subtree rooted at `blue_state` into the automaton, starting at `red_state`."""
    pairs = [(red_state, blue_state)]
    while pairs:
        target, source = pairs.pop()
        target.visits += source.visits
        for code, count in source.counts.items():
            target.counts[code] = target.counts.get(code, 0) + count
        for label, child in source.children.items():
            if (successor := target.children.setdefault(label, child)) is not child:
                pairs.append((successor, child))
