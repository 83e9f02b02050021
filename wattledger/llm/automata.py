"""Probabilistic automata inferred from example strings by merging the states of their prefix tree.

Implements ALERGIA: Carrasco and Oncina, "Learning stochastic regular grammars by means of a state merging
method" (1994). Two states are merged when their suffix distributions do not differ significantly. As a
result, a fixed prefix remains a chain of states, while a random body collapses into a loop.
"""

import math
import string
from collections import Counter
from collections.abc import Iterable, Sequence

END_SYMBOL = ""

# Transition table indexed by state (0 is the start state): symbol -> (next state, log2 probability).
Automaton = list[dict[str, tuple[int, float]]]

# In a large alphabet, individual symbols are too rare to differ significantly, so these classes are also compared.
_SYMBOL_CLASSES = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
_ALPHABET_SIZE = 64

# Symbols beyond this depth get no prefix tree states. They are counted against the states left after merging.
_MAX_TREE_DEPTH = 512


class _State:
    """An automaton state with its outgoing transitions and symbol counts, including the end symbol."""

    def __init__(self) -> None:
        self.counts: Counter[str] = Counter()
        self.next: dict[str, _State] = {}


def infer_automaton(
    examples: Sequence[str], significance: float | None = None
) -> Automaton:
    """Learn an automaton by repeatedly merging the most frequent blue (frontier) state or promoting it to red.

    The default ``significance`` level decreases with sample size. A fixed level would merge distinct states on
    small samples and split states by chance on large ones.
    """
    red_states = [_build_prefix_tree(sorted(examples))]
    tolerance = math.sqrt(
        math.log(2 / (significance or min(0.5, (16 / len(examples)) ** 2))) / 2
    )
    while frontier := [
        (state, symbol)
        for state in red_states
        for symbol, child in state.next.items()
        if child not in red_states
    ]:
        parent, symbol = max(frontier, key=lambda edge: edge[0].counts[edge[1]])
        candidate = parent.next[symbol]
        if matches := [
            state for state in red_states if _is_compatible(state, candidate, tolerance)
        ]:
            parent.next[symbol] = max(
                matches, key=lambda state: _score_merge(state, candidate)
            )
            _merge_subtree(parent.next[symbol], candidate)
        else:
            red_states.append(candidate)
    for example in sorted(examples):
        if len(example) > _MAX_TREE_DEPTH:
            _count_suffix(red_states[0], example)
    state_ids = {state: state_id for state_id, state in enumerate(red_states)}
    return [
        {
            symbol: (
                state_ids[state.next.get(symbol, state)],
                math.log2(count / state.counts.total()),
            )
            for symbol, count in state.counts.items()
        }
        for state in red_states
    ]


def log_likelihood(automaton: Automaton, value: str) -> float:
    """Return the log2 probability that the automaton generates ``value``, or ``-inf`` if it cannot."""
    state, total = 0, 0.0
    for symbol in (*value, END_SYMBOL):
        if symbol not in automaton[state]:
            return -math.inf
        state, log_prob = automaton[state][symbol]
        total += log_prob
    return total


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in example[:_MAX_TREE_DEPTH]:
            state.counts[symbol] += 1
            state = state.next.setdefault(symbol, _State())
        if len(example) <= _MAX_TREE_DEPTH:
            state.counts[END_SYMBOL] += 1
    return root


def _count_suffix(state: _State, example: str) -> None:
    """Count the symbols beyond the maximum tree depth. A symbol with no existing transition adds a self-loop."""
    for symbol in example[:_MAX_TREE_DEPTH]:
        state = state.next[symbol]
    for symbol in example[_MAX_TREE_DEPTH:]:
        state.counts[symbol] += 1
        state = state.next.setdefault(symbol, state)
    state.counts[END_SYMBOL] += 1


def _is_compatible(state: _State, candidate: _State, tolerance: float) -> bool:
    """Check that symbol frequencies agree within the Hoeffding bound for both states and their successors."""
    pairs = [(state, candidate)]
    while pairs:
        first, second = pairs.pop()
        n, m = first.counts.total(), second.counts.total()
        bound = tolerance * (n**-0.5 + m**-0.5) if n and m else math.inf
        if bound < 1:
            for event in (
                *([symbol] for symbol in first.counts | second.counts),
                *_SYMBOL_CLASSES,
            ):
                if (
                    abs(
                        sum(
                            first.counts[symbol] / n - second.counts[symbol] / m
                            for symbol in event
                        )
                    )
                    > bound
                ):
                    return False
            pairs += [
                (first.next[symbol], child)
                for symbol, child in second.next.items()
                if symbol in first.next
            ]
    return True


def _score_merge(state: _State, candidate: _State, lookahead: int = 3) -> float:
    """Return the log-likelihood of the candidate's next ``lookahead`` symbols under ``state``.

    Used to rank merge targets, since a rare candidate is compatible with almost any state. Witten-Bell smoothing
    gives unseen symbols more probability in states with more distinct symbols.
    """
    total_count = state.counts.total()
    n_distinct = len(state.counts) or 1
    score = 0.0
    for symbol, count in candidate.counts.items():
        score += count * math.log(
            (state.counts[symbol] + n_distinct / _ALPHABET_SIZE)
            / (total_count + n_distinct)
        )
        if lookahead > 1 and symbol != END_SYMBOL:
            score += _score_merge(
                state.next.get(symbol) or _State(),
                candidate.next[symbol],
                lookahead - 1,
            )
    return score


def _merge_subtree(state: _State, subtree: _State) -> None:
    pairs = [(state, subtree)]
    while pairs:
        target, source = pairs.pop()
        target.counts.update(source.counts)
        for symbol, child in source.next.items():
            if target.next.setdefault(symbol, child) is not child:
                pairs.append((target.next[symbol], child))
