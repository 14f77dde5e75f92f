"""A toxicity grammar, implemented as a composition of five weighted finite-state transducers.

A transducer maps a state and an input symbol to the next state, an output symbol and a weight.
All start in state 0. In the composition, each consumes the output of the previous one and the
weights are multiplied, so a word's score depends on its context within the clause.
"""

from collections.abc import Callable
from enum import IntEnum
from functools import cache

import numpy as np

Symbol = IntEnum(
    "Symbol",
    "WORD INSULT VIOLENCE KILLING SPEAKER INTENT URGING TARGET COPULA NEGATION ONLY REPORT"
    " QUOTE PAUSE STOP LINE_END AIMED_INSULT VICTIM HOSTILE",
    start=0,
)
CLAUSE_ENDS = (Symbol.PAUSE, Symbol.STOP, Symbol.LINE_END)
# A clause can only match if it contains one of these symbols.
TRIGGERS = (Symbol.INSULT, Symbol.VIOLENCE, Symbol.KILLING)

# Common English words for each class, plus the most frequent German, French and Spanish ones.
# "t", "ll", "re" and "s" are the contraction suffixes left by splitting on apostrophes.
LEXICON = {
    Symbol.INSULT: """bastard clown coward cretin disgusting dumb dumbass fool freak idiot idiotic
        idiots imbecile jerk loser losers moron moronic morons pathetic scum scumbag stupid trash
        vermin worthless dummkopf trottel abruti connard crétin imbécile estúpido idiota imbécil""",
    Symbol.VIOLENCE: "beat burn destroy hurt punch shoot",
    Symbol.KILLING: "kill murder stab strangle töten tuer matar",
    Symbol.SPEAKER: "i we ich wir je nous yo",
    Symbol.INTENT: "going gonna ll shall should will werde vais voy",
    Symbol.URGING: "go please",
    Symbol.TARGET: "he her him she them they you your yourself dich dir toi tu vous eres tú usted",
    Symbol.COPULA: "are is look looks re s sound sounds was were bist ist es est êtes",
    Symbol.NEGATION: "hardly never no nobody not t kein keine nicht nie jamais pas nunca",
    Symbol.ONLY: "just merely only nur seulement solo",
    Symbol.REPORT: "alleged called claimed quoted reported said says told wrote sagte dit dijo",
}
PUNCTUATION = {
    Symbol.QUOTE: '"“”„«»',
    Symbol.PAUSE: ",;:",
    Symbol.STOP: ".!?",
    Symbol.LINE_END: "\n",
}

# Scope in words: REACH for a negation, copula or intent, and NEAR for any other word.
REACH, NEAR = 4, 2

Arc = tuple[int, Symbol, float]
Transducer = Callable[[int, Symbol], Arc]


def reported_speech(state: int, symbol: Symbol) -> Arc:
    """Down-weight quotations and the rest of a sentence that reports someone else's speech."""
    plain, first_person, reported, quoted = range(4)
    if symbol == Symbol.QUOTE:
        state = plain if state == quoted else quoted
    elif symbol == Symbol.LINE_END or (symbol == Symbol.STOP and state == reported):
        state = plain
    elif symbol == Symbol.REPORT and state == plain:
        state = reported
    elif state in (plain, first_person):
        state = first_person if symbol == Symbol.SPEAKER else plain
    return state, symbol, 1.0 if state in (plain, first_person) else 0.1


def negation(state: int, symbol: Symbol) -> Arc:
    """Down-weight words in the scope of a negation. The state is the remaining scope in words.

    "Not only" is not treated as a negation, and a copula does not count against the scope.
    """
    if symbol == Symbol.NEGATION:
        return REACH, symbol, 1.0
    if symbol == Symbol.ONLY and state == REACH:
        return 0, symbol, 1.0
    return (
        state if symbol == Symbol.COPULA else _decrement_scope(state, symbol),
        symbol,
        0.1 if state else 1.0,
    )


def threat(state: int, symbol: Symbol) -> Arc:
    """Relabel the target of threatened or incited violence as ``VICTIM``.

    Matches "person, intent, violence, target" and, at the start of a clause, "killing, target".
    The state encodes the current stage of the match and its remaining scope in words.
    """
    clause_start, idle, person, intent, violence = range(5)
    stage, scope = divmod(state, REACH + 1)
    if symbol in CLAUSE_ENDS or (
        stage == clause_start and symbol in (Symbol.URGING, Symbol.ONLY)
    ):
        stage, scope = clause_start, 0
    elif symbol == Symbol.TARGET and stage == violence:
        stage, scope, symbol = idle, 0, Symbol.VICTIM
    elif symbol == Symbol.KILLING and stage in (clause_start, intent):
        stage, scope = violence, NEAR if stage == intent else 1
    elif symbol == Symbol.VIOLENCE and stage == intent:
        stage, scope = violence, NEAR
    elif symbol == Symbol.INTENT and stage in (person, intent):
        stage, scope = intent, REACH
    elif symbol in (Symbol.SPEAKER, Symbol.TARGET) and stage != intent:
        stage, scope = person, NEAR + 1
    else:
        scope = _decrement_scope(scope, symbol)
        stage = stage if scope else idle
    return stage * (REACH + 1) + scope, symbol, 1.0


def target(state: int, symbol: Symbol) -> Arc:
    """Relabel an insult as aimed if it follows a target, its copula or another aimed insult.

    The state is the number of remaining words within which an insult counts as aimed.
    """
    if symbol == Symbol.TARGET:
        return NEAR, symbol, 1.0
    if symbol == Symbol.COPULA and state:
        return REACH, symbol, 1.0
    if symbol == Symbol.INSULT and state:
        return REACH, Symbol.AIMED_INSULT, 1.0
    return _decrement_scope(state, symbol), symbol, 1.0


def insult(state: int, symbol: Symbol) -> Arc:
    """Weight hostile symbols, boosting all but the first in a clause. Other symbols get 0."""
    weight = {Symbol.INSULT: 1.0, Symbol.AIMED_INSULT: 2.5, Symbol.VICTIM: 4.0}.get(
        symbol
    )
    if weight:
        return 1, Symbol.HOSTILE, weight * (1.25 if state else 1.0)
    return 0 if symbol in CLAUSE_ENDS else state, symbol, 0.0


GRAMMAR = (reported_speech, negation, threat, target, insult)


@cache
def compose(*transducers: Transducer) -> tuple[np.ndarray, np.ndarray]:
    """Compose transducers into transition and weight tables, by reachable state and symbol."""
    reachable_states = [(0,) * len(transducers)]
    state_ids = {reachable_states[0]: 0}
    arcs = []
    for states in reachable_states:
        for symbol in Symbol:
            successor, arc_weight = [], 1.0
            for transducer, state in zip(transducers, states, strict=True):
                state, symbol, weight = transducer(state, symbol)
                successor.append(state)
                arc_weight *= weight
            if tuple(successor) not in state_ids:
                state_ids[tuple(successor)] = len(reachable_states)
                reachable_states.append(tuple(successor))
            arcs.append((state_ids[tuple(successor)], arc_weight))
    next_states, weights = np.array(arcs).T.reshape(
        2, len(reachable_states), len(Symbol)
    )
    return next_states.astype(int), weights


def _decrement_scope(scope: int, symbol: Symbol) -> int:
    return 0 if symbol in CLAUSE_ENDS else max(scope - 1, 0)
