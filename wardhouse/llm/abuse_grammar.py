"""A weighted finite-state grammar for detecting insults and threats.

Five small transducers each implement one rule. Each reads a sequence of token kinds, optionally
rewrites them and assigns weights. They are composed into one transition table that is applied in a
single pass. For example, "you are trash" scores as abuse while "take out the trash" does not, and
negated or quoted insults are down-weighted.
"""

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from enum import IntEnum
from functools import reduce


class TokenKind(IntEnum):
    """Token classes. All come from the lexicon except `THREAT`, which only the grammar emits."""

    WORD = 0
    STOP = 1
    PAUSE = 2
    QUOTE = 3
    TARGET = 4
    NEGATION = 5
    REPORTING = 6
    INTENSIFIER = 7
    INTENT = 8
    VIOLENCE = 9
    DEMEANING = 10
    INSULT = 11
    THREAT = 12


# Space-separated tokens for each class in English, French, German and Spanish.
# A demeaning word counts as an insult only when it targets a person.
VOCABULARY = {
    TokenKind.STOP: ". ! ? …",
    TokenKind.PAUSE: ", ; : but mais aber pero",
    TokenKind.QUOTE: '" “ ” „ « »',
    TokenKind.TARGET: "you you're your yourself tu toi vous dich euch bist eres usted",
    TokenKind.NEGATION: (
        "not no never nobody isn't aren't wasn't ain't don't won't wouldn't "
        "pas jamais nicht kein keine nie nunca"
    ),
    TokenKind.REPORTING: (
        "said says wrote writes called calls shouted claimed quoted "
        "dit écrit traité sagte schrieb nannte dijo escribió llamó"
    ),
    TokenKind.INTENSIFIER: "total complete utter absolute filthy damn fucking sale verdammter maldito",
    TokenKind.INTENT: "will i'll we'll gonna going should go vais allons werde werden voy vamos",
    TokenKind.VIOLENCE: (
        "kill hurt stab shoot strangle murder tuer frapper töten umbringen erschlagen matar golpear"
    ),
    TokenKind.DEMEANING: (
        "trash garbage dirt pig rat clown joke failure dumb ugly useless worthless pathetic "
        "disgusting nul porc dumm schwein basura cerdo"
    ),
    TokenKind.INSULT: (
        "idiot idiots moron morons imbecile cretin stupid loser losers scum scumbag jerk asshole "
        "bastard dumbass abruti crétin imbécile connard dummkopf trottel arschloch vollidiot "
        "idiota imbécil estúpido gilipollas"
    ),
}

_ABUSE_KINDS = (TokenKind.INSULT, TokenKind.THREAT)
_CLAUSE_ENDS = (TokenKind.STOP, TokenKind.PAUSE)

Rule = Callable[[Hashable, TokenKind], tuple[Hashable, TokenKind, float]]


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer that starts in state 0.

    `arcs[state][kind]` is a tuple of (next state, output kind, weight).
    """

    arcs: list[list[tuple[int, int, float]]]

    @classmethod
    def of(cls, initial_state: Hashable, rule: Rule) -> "Transducer":
        """Build a transducer by evaluating `rule` on every state reachable from `initial_state`."""
        states, arcs = [initial_state], []
        for state in states:
            arcs.append([])
            for kind in TokenKind:
                next_state, output_kind, weight = rule(state, kind)
                if next_state not in states:
                    states.append(next_state)
                arcs[-1].append((states.index(next_state), int(output_kind), weight))
        return cls(arcs)

    def then(self, other: "Transducer") -> "Transducer":
        """Compose two transducers, feeding this one's output to `other` and multiplying weights."""

        def composed_rule(
            states: tuple[int, int], kind: TokenKind
        ) -> tuple[Hashable, TokenKind, float]:
            next_state, intermediate_kind, weight = self.arcs[states[0]][kind]
            other_next_state, output_kind, other_weight = other.arcs[states[1]][
                intermediate_kind
            ]
            return (
                (next_state, other_next_state),
                TokenKind(output_kind),
                weight * other_weight,
            )

        return Transducer.of((0, 0), composed_rule)

    def weights(self, kinds: Iterable[int]) -> list[float]:
        """Run the transducer over `kinds` and return the arc weight for each token."""
        state, arc_weights = 0, []
        for kind in kinds:
            state, _, weight = self.arcs[state][kind]
            arc_weights.append(weight)
        return arc_weights


def build_abuse_grammar() -> Transducer:
    """Compose the rules into one transducer. Abuse has positive weight; `STOP` resets the state."""
    transducers = [
        Transducer.of((0, False, False), _threat_rule),
        Transducer.of(0, _target_rule),
        Transducer.of(False, _insult_rule),
        Transducer.of(0, _negation_rule),
        Transducer.of((False, False), _reported_speech_rule),
    ]
    return reduce(Transducer.then, transducers)


def _advance_scope(
    words_left: int, kind: TokenKind, trigger: TokenKind, scope_size: int
) -> int:
    """Return the number of words left in the trigger's scope. A clause boundary ends the scope."""
    if kind == trigger:
        return scope_size
    return 0 if kind in _CLAUSE_ENDS else max(words_left - 1, 0)


def _threat_rule(
    state: tuple[int, bool, bool], kind: TokenKind
) -> tuple[Hashable, TokenKind, float]:
    """An intent, then violence and its target in either order: "I will hurt you"."""
    words_left, has_violence, has_target = state
    has_violence = has_violence or kind == TokenKind.VIOLENCE
    has_target = has_target or kind == TokenKind.TARGET
    if words_left and has_violence and has_target:
        return (0, False, False), TokenKind.THREAT, 1.5
    next_words_left = _advance_scope(words_left, kind, TokenKind.INTENT, 4)
    in_scope = words_left > 0 and next_words_left > 0
    return (
        (next_words_left, has_violence and in_scope, has_target and in_scope),
        kind,
        1.0,
    )


def _target_rule(words_left: int, kind: TokenKind) -> tuple[Hashable, TokenKind, float]:
    """Up-weight insults and relabel demeaning words as insults shortly after a target ("you")."""
    next_words_left = _advance_scope(words_left, kind, TokenKind.TARGET, 4)
    if words_left and kind in (TokenKind.INSULT, TokenKind.DEMEANING):
        return (
            next_words_left,
            TokenKind.INSULT,
            1.5 if kind == TokenKind.INSULT else 1.0,
        )
    return next_words_left, kind, 1.0


def _insult_rule(
    intensified: bool, kind: TokenKind
) -> tuple[Hashable, TokenKind, float]:
    """Give non-abusive tokens zero weight and up-weight insults that follow an intensifier."""
    weight = (
        1.25
        if intensified and kind == TokenKind.INSULT
        else float(kind in _ABUSE_KINDS)
    )
    return kind == TokenKind.INTENSIFIER, kind, weight


def _negation_rule(
    words_left: int, kind: TokenKind
) -> tuple[Hashable, TokenKind, float]:
    """Down-weight abuse shortly after a negation, since it is usually being denied."""
    weight = 0.2 if words_left and kind in _ABUSE_KINDS else 1.0
    return _advance_scope(words_left, kind, TokenKind.NEGATION, 3), kind, weight


def _reported_speech_rule(
    state: tuple[bool, bool], kind: TokenKind
) -> tuple[Hashable, TokenKind, float]:
    """Down-weight abuse in quotes or after a reporting verb ("said") in the same sentence."""
    if kind == TokenKind.STOP:
        return (False, False), kind, 1.0
    reported, quoted = state
    weight = 0.25 if (reported or quoted) and kind in _ABUSE_KINDS else 1.0
    return (
        (reported or kind == TokenKind.REPORTING, quoted != (kind == TokenKind.QUOTE)),
        kind,
        weight,
    )
