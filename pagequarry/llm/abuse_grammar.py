"""A grammar for detecting abusive clauses, composed from five small weighted finite-state transducers.

A lexicon maps each token to a symbol. The symbols then pass through these transducers in order:

    negation          tags negated terms                        you are not an idiot
    reported speech   tags terms attributed to someone else     she called him an idiot
    threat            tags intended or commanded harm           I will hurt ...
    insult            separates predicates from literal nouns   it is trash; take out the trash
    target            detects the targeted person and emits the clause's category

Only the final arc of a clause is weighted: the category weight times the intensity (`Finding.heat`), which sums the
severities of the clause's insults. The same word can therefore score high in one clause and near zero in another.
"""

from collections.abc import Iterable, Sequence
from enum import IntEnum, auto
from functools import lru_cache, partial, reduce
from typing import NamedTuple

from pagequarry.llm.transducers import Transducer


class TokenClass(IntEnum):
    # Symbols produced by the lexicon. An insult's enum value is its severity.
    WORD = 0
    MILD_INSULT = auto()
    INSULT = auto()
    GRAVE_INSULT = auto()
    HARM = auto()
    SPEAKER = auto()
    INTENT = auto()
    SPEAKER_INTENT = auto()
    ADDRESSEE = auto()
    PERSON = auto()
    # EARLY_PERSON is an object pronoun that can precede the verb. THEM can refer to either people or things.
    EARLY_PERSON = auto()
    THEM = auto()
    COPULA = auto()
    DETERMINER = auto()
    NEGATION = auto()
    # Ambiguous: either a negation or an interjection.
    NO = auto()
    REPORT = auto()
    QUOTE = auto()
    PAUSE = auto()
    STOP = auto()
    # Symbols emitted by the threat transducer for the target transducer.
    COMMANDED_HARM = auto()
    VOWED_HARM = auto()


class AbuseCategory(IntEnum):
    """How a clause uses its offensive words, ordered from least to most severe."""

    DENIED = 0
    REPORTED = auto()
    REFERRING = auto()
    DISPARAGING = auto()
    INSULTING = auto()
    ATTACKING = auto()
    THREATENING = auto()


# Cue words and seed insults (which need no labeled data) for English, German, French and Spanish, in that order.
_WORDS_BY_CLASS = {
    TokenClass.MILD_INSULT: (
        "dumb fool fools jerk liar ugly useless",
        "dumm lügner",
        "bête menteur",
        "mentiroso tonto",
    ),
    TokenClass.INSULT: (
        "bastard cretin idiot idiots imbecile loser losers moron morons scum stupid vermin",
        "abschaum dummkopf idioten trottel",
        "abruti crétin imbécile",
        "escoria estúpido idiota imbécil",
    ),
    TokenClass.HARM: (
        "beat burn destroy hang hurt kill murder punch shoot stab strangle",
        "erschießen schlagen töten umbringen",
        "abattre frapper tuer",
        "disparar golpear matar",
    ),
    TokenClass.SPEAKER: ("i i'm we we're", "ich wir", "je nous", "nosotros yo"),
    TokenClass.INTENT: (
        "going gonna shall want will",
        "werde werden",
        "allons vais veux",
    ),
    TokenClass.SPEAKER_INTENT: ("i'll let's we'll", "quiero vamos voy"),
    TokenClass.ADDRESSEE: ("you you're", "du", "tu", "tú usted"),
    TokenClass.PERSON: ("her him yourself yourselves", "toi", "eres"),
    TokenClass.EARLY_PERSON: ("dich euch ihn", "te vous"),
    TokenClass.THEM: ("them",),
    TokenClass.COPULA: (
        "are is it's was were",
        "bist ist seid sind",
        "c'est es est êtes sont",
        "está",
    ),
    TokenClass.DETERMINER: (
        "my the your",
        "das dem den der die",
        "la le les",
        "el las los",
    ),
    TokenClass.NEGATION: (
        "ain't aren't didn't don't isn't neither never nobody nor not wasn't weren't won't wouldn't",
        "kein keine keinen nicht nie",
        "jamais pas",
        "jamás nunca",
    ),
    TokenClass.NO: ("no",),
    TokenClass.REPORT: (
        "alleged called claimed claims quoted reported said says shouted told wrote",
        "nannte sagt sagte schrieb",
        "disait dit écrit traité",
        "dijo escribió llamó",
    ),
    TokenClass.QUOTE: ('" “ ”', "„", "« »"),
    TokenClass.PAUSE: (", : but", "aber sondern", "mais", "pero sino"),
    TokenClass.STOP: (". ! ? ; … \n",),
}
LEXICON = {
    word: symbol
    for symbol, languages in _WORDS_BY_CLASS.items()
    for word in " ".join(languages).split(" ")
}

# Default (untrained) weight of each category per unit of intensity. A text scoring 1 or more is toxic.
CATEGORY_WEIGHTS = (0.0, 1 / 32, 1 / 16, 1 / 4, 1 / 4, 1.0, 3.0)
MAX_INTENSITY = 6
# Window sizes in words: the scope of a negation, and the distance from a copula to its predicate or from a harm verb
# to its target.
NEGATION_WINDOW = 4
CONTEXT_WINDOW = 3
# A clause must contain one of these symbols to match.
INSULTS = (TokenClass.MILD_INSULT, TokenClass.INSULT, TokenClass.GRAVE_INSULT)
OFFENSIVE = (*INSULTS, TokenClass.HARM)

_PERSONS = (TokenClass.ADDRESSEE, TokenClass.PERSON, TokenClass.EARLY_PERSON)
_BREAKS = (TokenClass.PAUSE, TokenClass.STOP)


class Finding(NamedTuple):
    """The category (`kind`) and intensity (`heat`) assigned to an offensive word or a whole clause."""

    kind: AbuseCategory
    heat: int


def match_clause(
    grammar: Transducer, symbols: Iterable[int]
) -> tuple[Finding | None, float]:
    """Return the finding and path weight for one clause. `symbols` must exclude the trailing STOP."""
    arc, state, total_weight = grammar.arc, 0, 0.0
    for symbol in (*symbols, int(TokenClass.STOP)):
        state, output, weight = arc(state, symbol)
        total_weight += weight
    return output, total_weight


def build_cascade(weights: Sequence[float] = CATEGORY_WEIGHTS) -> list[Transducer]:
    """Build the five transducers in the order they are applied."""
    return [
        Transducer(_negation_step, (0, None)),
        Transducer(_reported_speech_step, "own"),
        Transducer(_threat_step, "command"),
        Transducer(_insult_step, (0, False)),
        Transducer(partial(_target_step, weights), _ClauseState()),
    ]


@lru_cache(maxsize=4)
def composed_grammar(weights: tuple[float, ...] = CATEGORY_WEIGHTS) -> Transducer:
    """Compose the cascade into a single transducer that makes one transition per token."""
    return reduce(Transducer.compose, build_cascade(weights))


def _negation_step(state: tuple[int, int | None], symbol):
    window, cue = state
    if symbol in (TokenClass.NEGATION, TokenClass.NO):
        return (NEGATION_WINDOW, symbol), TokenClass.WORD, 0.0
    if (
        not window
        or symbol in _BREAKS
        or (cue, symbol) == (TokenClass.NO, TokenClass.ADDRESSEE)
    ):
        return (0, None), symbol, 0.0
    output = (
        Finding(AbuseCategory.DENIED, symbol)
        if symbol in INSULTS
        else TokenClass.WORD if symbol == TokenClass.HARM else symbol
    )
    return (window - 1, cue), output, 0.0


def _reported_speech_step(voice: str, symbol):
    if symbol == TokenClass.STOP or (voice, symbol) in (
        ("quoted", TokenClass.QUOTE),
        ("paused", TokenClass.ADDRESSEE),
    ):
        return "own", symbol, 0.0
    if voice != "quoted" and symbol in (TokenClass.SPEAKER, TokenClass.SPEAKER_INTENT):
        return "first person", symbol, 0.0
    if voice in ("own", "first person"):
        # First-person reports ("I said ...") are still the speaker's own words, so they are not reported speech.
        return (
            "reported" if (voice, symbol) == ("own", TokenClass.REPORT) else "own",
            symbol,
            0.0,
        )
    if voice != "quoted":
        voice = {TokenClass.QUOTE: "quoted", TokenClass.PAUSE: "paused"}.get(
            symbol, "reported"
        )
    return (
        voice,
        (
            Finding(AbuseCategory.REPORTED, min(symbol, TokenClass.GRAVE_INSULT))
            if symbol in OFFENSIVE
            else symbol
        ),
        0.0,
    )


def _threat_step(mood: str, symbol):
    if symbol == TokenClass.HARM and mood in ("command", "resolved"):
        return (
            mood,
            TokenClass.COMMANDED_HARM if mood == "command" else TokenClass.VOWED_HARM,
            0.0,
        )
    if symbol == TokenClass.SPEAKER_INTENT or (mood, symbol) == (
        "first person",
        TokenClass.INTENT,
    ):
        return "resolved", symbol, 0.0
    transitions = {
        TokenClass.STOP: "command",
        TokenClass.PAUSE: "plain",
        TokenClass.SPEAKER: "first person",
    }
    return transitions.get(symbol, "plain" if mood == "command" else mood), symbol, 0.0


def _insult_step(state: tuple[int, bool], symbol):
    copula_window, after_determiner = state
    if symbol in INSULTS:
        category = (
            AbuseCategory.DISPARAGING
            if copula_window
            else (
                AbuseCategory.REFERRING if after_determiner else AbuseCategory.INSULTING
            )
        )
        return (copula_window, False), Finding(category, symbol), 0.0
    copula_window = (
        CONTEXT_WINDOW
        if symbol == TokenClass.COPULA
        else 0 if symbol in _BREAKS else max(copula_window - 1, 0)
    )
    return (copula_window, symbol == TokenClass.DETERMINER), symbol, 0.0


class _ClauseState(NamedTuple):
    """The most severe finding so far, whether a person is targeted, and any partial threat match with its window."""

    finding: Finding | None = None
    has_target: bool = False
    waiting: int | None = None
    reach: int = 0


def _target_step(weights: Sequence[float], clause: _ClauseState, symbol):
    finding, has_target, pending_symbol, window = clause
    if symbol == TokenClass.STOP:
        if (
            finding
            and has_target
            and finding.kind in (AbuseCategory.DISPARAGING, AbuseCategory.INSULTING)
        ):
            finding = finding._replace(kind=AbuseCategory.ATTACKING)
        return (
            _ClauseState(),
            finding,
            weights[finding.kind] * finding.heat if finding else 0.0,
        )
    if _is_threat(pending_symbol, symbol):
        finding = Finding(AbuseCategory.THREATENING, 1)
    elif isinstance(symbol, Finding):
        same_category = finding and finding.kind == symbol.kind
        candidate = (
            symbol._replace(heat=min(MAX_INTENSITY, finding.heat + symbol.heat))
            if same_category
            else symbol
        )
        finding = max(finding or candidate, candidate)
    if symbol in (
        TokenClass.COMMANDED_HARM,
        TokenClass.VOWED_HARM,
        TokenClass.EARLY_PERSON,
    ):
        pending_symbol, window = symbol, CONTEXT_WINDOW
    else:
        pending_symbol, window = (
            (pending_symbol, window - 1) if window > 1 else (None, 0)
        )
    return (
        _ClauseState(finding, has_target or symbol in _PERSONS, pending_symbol, window),
        None,
        0.0,
    )


def _is_threat(pending_symbol: int | None, symbol) -> bool:
    if (
        pending_symbol in (TokenClass.COMMANDED_HARM, TokenClass.VOWED_HARM)
        and symbol in _PERSONS
    ):
        return True
    return (pending_symbol, symbol) in (
        (TokenClass.VOWED_HARM, TokenClass.THEM),
        (TokenClass.EARLY_PERSON, TokenClass.VOWED_HARM),
    )
