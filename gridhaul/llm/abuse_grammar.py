"""A weighted finite-state grammar for detecting abusive clauses.

Words are mapped to symbols and rewritten by a cascade of five small transducers: two recognise
``abuse``, two downgrade it to a ``mention`` when it is negated or in reported speech, and one detects its
target. Each arc lists the names of the weights that it adds to the clause's log-odds. The five
transducers are composed and compiled into a single deterministic transition table.
"""

from collections.abc import Callable, Hashable, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np

# The closed word classes of the grammar, in English, German, French and Spanish.
WORD_CLASSES = {
    "intensifier": "absolute bloody complete damn fucking total utter verdammter sale putain maldito",
    "intent": "will ll shall gonna going go werde werden vais allons voy vamos",
    "harm": "kill murder hurt stab shoot strangle punch beat töten umbringen tuer frapper matar matarte",
    "speaker": "i we ich wir je j nous yo",
    "target": "you your yours yourself du dich dir euch tu toi te vous eres usted",
    "negator": "not no never nobody isn aren wasn weren don doesn didn wouldn nicht kein keine nie pas jamais nunca",
    "reporting": "said says called calls wrote told shouted claimed quoted sagte nannte dit traité dijo llamó",
}
# Common English insults. Insults in other languages and corpus-specific ones are learned from labels.
INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumb dumbass fool idiot idiots imbecile jerk loser losers "
    "moron morons pathetic scum scumbag stupid trash vermin worthless"
).split()
# Punctuation that ends a clause or marks a pause within one.
PUNCTUATION = {"end": ".!?;\n", "pause": ",:"}

SYMBOLS = ("word", "insult", *PUNCTUATION, *WORD_CLASSES)
# Initial log-odds weights, before fitting to labels. An insult also adds its per-word weight unless it
# is only a mention; otherwise a word with a high learned weight would outweigh any negation.
ARC_WEIGHTS = {
    "intensified": 1.0,
    "threat": 2.0,
    "negated": -1.0,
    "reported": -1.0,
    "targeted": 2.0,
}

_THREAT_WINDOW = 4
_NEGATION_WINDOW = 4

type Arc = tuple[Hashable, str, Sequence[str]]


class Transducer(NamedTuple):
    """A transducer whose ``step(state, symbol)`` returns the next state, output symbol and weight names."""

    start: Hashable
    step: Callable[[Hashable, str], Arc]


class CompiledTransducer(NamedTuple):
    """A transducer as lookup tables indexed by state and symbol. It starts in state 0 and resets on ``end``."""

    following: list[list[int]]
    writes_abuse: np.ndarray
    weights: np.ndarray

    def states(self, symbols: np.ndarray) -> np.ndarray:
        """Return the state before each symbol is consumed."""
        transitions = self.following
        visited = accumulate(
            symbols.tolist(),
            lambda state, symbol: transitions[state][symbol],
            initial=0,
        )
        return np.fromiter(visited, np.intp, len(symbols))


def _insult_step(intensified: bool, symbol: str) -> Arc:
    if symbol == "insult":
        return False, "abuse", ["intensified"] if intensified else []
    return symbol == "intensifier", symbol, []


def _threat_step(reach: int, symbol: str) -> Arc:
    """Mark a ``harm`` word as a threat only within the window after an ``intent`` word."""
    if symbol == "harm" and reach:
        return 0, "abuse", ["threat"]
    return (
        _THREAT_WINDOW if symbol == "intent" else _decrement_window(reach, symbol),
        symbol,
        [],
    )


def _negation_step(reach: int, symbol: str) -> Arc:
    if symbol == "abuse" and reach:
        return reach - 1, "mention", ["negated"]
    return (
        _NEGATION_WINDOW if symbol == "negator" else _decrement_window(reach, symbol),
        symbol,
        [],
    )


def _reported_speech_step(voice: str, symbol: str) -> Arc:
    """Downgrade abuse in reported speech ("she said") to a mention, except in the first person ("I said")."""
    if voice == "reported" and symbol != "end":
        return (
            (voice, "mention", ["reported"])
            if symbol == "abuse"
            else (voice, symbol, [])
        )
    if symbol == "reporting" and voice == "own":
        return "reported", symbol, []
    return "first person" if symbol == "speaker" else "own", symbol, []


def _target_step(seen: frozenset, symbol: str) -> Arc:
    """Add the ``targeted`` weight when a clause contains both abuse and a target, in either order."""
    if symbol == "end":
        return frozenset(), symbol, ["targeted"] if len(seen) == 2 else []
    return seen | ({symbol} & {"target", "abuse"}), symbol, []


def _decrement_window(reach: int, symbol: str) -> int:
    return 0 if symbol in PUNCTUATION else max(reach - 1, 0)


def compose(*transducers: Transducer) -> Transducer:
    """Compose transducers so that each consumes the previous one's output, accumulating their weights."""

    def step(states: tuple, symbol: str) -> Arc:
        next_states, weights = [], []
        for transducer, state in zip(transducers, states):
            state, symbol, arc_weights = transducer.step(state, symbol)
            next_states.append(state)
            weights.extend(arc_weights)
        return tuple(next_states), symbol, weights

    return Transducer(tuple(transducer.start for transducer in transducers), step)


def compile_transducer(transducer: Transducer) -> CompiledTransducer:
    """Build lookup tables from the arcs of all reachable states."""
    states, arcs = [transducer.start], []
    while len(arcs) < len(states):
        arcs.append([transducer.step(states[len(arcs)], symbol) for symbol in SYMBOLS])
        states = list(dict.fromkeys([*states, *(state for state, _, _ in arcs[-1])]))
    state_ids = {state: state_id for state_id, state in enumerate(states)}
    return CompiledTransducer(
        [[state_ids[state] for state, _, _ in row] for row in arcs],
        np.array([[output == "abuse" for _, output, _ in row] for row in arcs]),
        np.array(
            [
                [
                    [name in arc_weights for name in ARC_WEIGHTS]
                    for _, _, arc_weights in row
                ]
                for row in arcs
            ]
        ),
    )


GRAMMAR = compile_transducer(
    compose(
        Transducer(False, _insult_step),
        Transducer(0, _threat_step),
        Transducer(0, _negation_step),
        Transducer("own", _reported_speech_step),
        Transducer(frozenset(), _target_step),
    )
)
