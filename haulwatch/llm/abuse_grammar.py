"""A weighted grammar for detecting abusive clauses, composed of five small finite-state transducers.

The lexicon maps each token to one or more weighted symbols. The insult and threat transducers
rewrite these into attack symbols. The target transducer accepts exactly one attack per path and
weights it by whether it targets a person. Negation and reported speech then reduce the weight. A
clause's weight is the sum over its paths, so each attack is counted once, in its own context.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from functools import reduce
from typing import NamedTuple

import ahocorasick

from haulwatch.llm.transducers import (
    Arc,
    Automaton,
    Transducer,
    compose,
    build_automaton,
)

# English vocabulary for each closed word class.
WORD_CLASSES = {
    "person": "you your yours yourself u ur he she him her they them people everyone",
    "intensifier": "absolute complete damn fucking such total totally utter utterly",
    "intent": "deserve deserves go going gonna hope shall should wanna want will",
    "negation": "cannot hardly neither never no nobody nor not",
    "report": "accused called claimed claims described quoted said says shouted told wrote yelled",
    "violence": "hurt kill lynch maim murder shoot slaughter stab strangle torture",
    "pause": ", : but",
    "quote": '" “ ” „ « »',
}
# Seed lexicon of English insults, available without training.
COMMON_INSULTS = "asshole bastard bitch cretin dumbass idiot imbecile jerk loser moron scum stupid".split()
# A lexicon entry that ends in this wildcard matches every word with that prefix.
STEM_MARK = "*"
STEM_LENGTHS = (4, 5, 6, 7)

# Scope, in tokens, of a person, intent or negation word.
_SCOPE_TOKENS = 4
_INTENSIFIER_WEIGHT = 1.25
_NO_INTENT_WEIGHT = 0.2
_UNTARGETED_INSULT_WEIGHT = 0.6
_NEGATION_WEIGHT = 0.1
_REPORTED_SPEECH_WEIGHT = 0.25

_ATTACK_SYMBOLS = ("insulting", "threatening")
_WORD_TO_CLASS = {
    word: name for name, words in WORD_CLASSES.items() for word in words.split()
}
_CLAUSE_END = re.compile(r"[.!?;\n]|\Z")
_QUOTE_OR_LINE = re.compile(f"[{''.join(WORD_CLASSES['quote'].split())}\n]")
_TOKEN = re.compile(r"[^\W_]+|[,:\"“”„«»]")
_CONTRACTIONS = {"’": "'", "n't": " not", "'ll": " will", "'re": " are", "'s": " is"}


class Clause(NamedTuple):
    """The span and weight of an abusive clause. Offsets are in code points, and ``end`` is exclusive."""

    start: int
    end: int
    weight: float


def _insult_transitions(intensified: bool, symbol: str) -> Iterator[Arc]:
    if symbol == "insult":
        yield Arc("insulting", False, _INTENSIFIER_WEIGHT if intensified else 1.0)
    else:
        yield Arc(symbol, symbol == "intensifier")


def _threat_transitions(intent: int, symbol: str) -> Iterator[Arc]:
    if symbol == "violence":
        yield Arc("threatening", 0, 1.0 if intent else _NO_INTENT_WEIGHT)
    else:
        yield Arc(symbol, _SCOPE_TOKENS if symbol == "intent" else max(intent - 1, 0))


def _target_transitions(state: tuple[str, int], symbol: str) -> Iterator[Arc]:
    """Track the last person word's scope before the attack, then look for one within the same window after it."""
    phase, scope = state
    if symbol in _ATTACK_SYMBOLS:
        if phase == "before":
            is_targeted = scope and symbol == "insulting"
            yield Arc(
                symbol, ("addressed", 0) if is_targeted else (symbol, _SCOPE_TOKENS)
            )
    elif symbol == "person" and phase == "before":
        yield Arc(symbol, (phase, _SCOPE_TOKENS + 1))
    elif symbol == "person" and scope:
        yield Arc(symbol, ("addressed", 0))
    else:
        yield Arc(symbol, (phase, max(scope - 1, 0)))


def _target_final_weight(state: tuple[str, int]) -> float:
    return {"addressed": 1.0, "insulting": _UNTARGETED_INSULT_WEIGHT}.get(state[0], 0.0)


def _negation_transitions(scope: int, symbol: str) -> Iterator[Arc]:
    if symbol in _ATTACK_SYMBOLS:
        yield Arc(symbol, 0, _NEGATION_WEIGHT if scope else 1.0)
    else:
        yield Arc(
            symbol,
            {"negation": _SCOPE_TOKENS, "pause": 0}.get(symbol, max(scope - 1, 0)),
        )


def _reported_speech_transitions(voice: str, symbol: str) -> Iterator[Arc]:
    if symbol in _ATTACK_SYMBOLS:
        yield Arc(symbol, voice, 1.0 if voice == "own" else _REPORTED_SPEECH_WEIGHT)
    elif symbol == "quote":
        yield Arc(symbol, "own" if voice == "quoted" else "quoted")
    elif voice == "quoted":
        yield Arc(symbol, voice)
    else:
        yield Arc(symbol, {"report": "indirect", "pause": "own"}.get(symbol, voice))


def build_grammar() -> Automaton:
    """Compose the five transducers and compile them into a transition table."""
    cascade = (
        Transducer(False, _insult_transitions),
        Transducer(0, _threat_transitions),
        Transducer(("before", 0), _target_transitions, _target_final_weight),
        Transducer(0, _negation_transitions),
        Transducer("own", _reported_speech_transitions),
    )
    return build_automaton(reduce(compose, cascade), [*WORD_CLASSES, "insult", "other"])


class ClauseMatcher:
    """Finds abusive clauses using the grammar and a lexicon of ``insults`` with severities from 0 to 1."""

    def __init__(self, insults: Mapping[str, float]) -> None:
        self._insults = dict(insults)
        self._grammar = build_grammar()
        self._spellings = ahocorasick.Automaton()
        for term in [*insults, *WORD_CLASSES["violence"].split()]:
            keyword = term.removesuffix(STEM_MARK)
            self._spellings.add_word(
                keyword, (len(keyword), keyword + STEM_MARK in insults)
            )
        self._spellings.make_automaton()

    def match(self, text: str) -> list[Clause]:
        """Return the clauses with positive weight. Those without an insult or violent word have no accepting path."""
        # Preserve offsets: the dotted capital I is the only letter that gets longer when lowercased.
        lower_text = text.replace("İ", "i").lower()
        trigger_offsets = list(self._triggers(lower_text))
        if not trigger_offsets:
            return []
        clause_ends = [
            delimiter.start() for delimiter in _CLAUSE_END.finditer(lower_text)
        ]
        quote_bounds = _find_quotation_bounds(lower_text)
        clauses = []
        for index in sorted(
            {bisect_left(clause_ends, offset) for offset in trigger_offsets}
        ):
            start = clause_ends[index - 1] + 1 if index else 0
            end = clause_ends[index]
            quote_prefix = '"' * (bisect_left(quote_bounds, start) % 2)
            if weight := self._weigh(quote_prefix + lower_text[start:end]):
                clauses.append(Clause(start, end, weight))
        return clauses

    def _triggers(self, lower_text: str) -> Iterator[int]:
        """Yield the start offsets of insults and violent words, in one pass regardless of lexicon size."""
        for last, (length, is_stem) in self._spellings.iter(lower_text):
            start = last + 1 - length
            if not lower_text[start - 1 : start].isalnum() and (
                is_stem or not lower_text[last + 1 : last + 2].isalnum()
            ):
                yield start

    def _weigh(self, clause: str) -> float:
        for contraction, expansion in _CONTRACTIONS.items():
            clause = clause.replace(contraction, expansion)
        return self._grammar.total_weight(map(self._readings, _TOKEN.findall(clause)))

    def _readings(self, word: str) -> list[tuple[str, float]]:
        """Return a word's weighted symbols. Attack words also get a neutral one, for paths scoring another attack."""
        symbol = _WORD_TO_CLASS.get(word, "other")
        weighted_symbols = (
            [(symbol, 1.0), ("other", 1.0)] if symbol == "violence" else [(symbol, 1.0)]
        )
        stems = (word[:length] + STEM_MARK for length in STEM_LENGTHS)
        severity = max(self._insults.get(term, 0) for term in (word, *stems))
        return (
            [*weighted_symbols, ("insult", severity)] if severity else weighted_symbols
        )


def _find_quotation_bounds(text: str) -> list[int]:
    """Return alternating start and end offsets of quotations. An unclosed quotation ends at the next newline."""
    bounds = []
    for delimiter in _QUOTE_OR_LINE.finditer(text):
        if delimiter[0] != "\n" or len(bounds) % 2:
            bounds.append(delimiter.start())
    return bounds
