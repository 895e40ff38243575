"""A weighted pattern grammar for detecting verbal attacks, composed of five transducers over word classes.

The first two rewrite insults and threats to ``ATTACK``. The others weight each attack by its context: higher
if it targets someone, lower if it is negated or in reported speech.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstone.llm.transducers import Arc, Transducer
from tillstone.llm.words import Words, build_byte_mask

SYMBOLS = (
    WORD,
    LINK,
    INSULT,
    HARM,
    INTENT,
    TARGET,
    NEGATION,
    REPORT,
    QUOTE,
    PAUSE,
    STOP,
    BREAK,
    ATTACK,
) = range(13)

# Closed word classes for English, German, French and Spanish, plus punctuation. Insults are learnt from data.
VOCABULARY = {
    LINK: "a an the is are am was were be being really such so very just all that to go think complete total absolute "
    "little ein eine bist seid sind wirklich un une es êtes vraiment una eres sois muy",
    HARM: "kill murder hurt beat stab shoot strangle punch destroy töten umbringen schlagen tuer frapper matar golpear",
    INTENT: "will i'll we'll shall gonna going want wanna werde werden vais allons voy vamos",
    TARGET: "you you're your yourself yourselves u he he's him she she's her they they're them du dich ihr euch tu toi "
    "te vous tú usted ustedes",
    NEGATION: "not no never nobody isn't aren't wasn't weren't don't doesn't didn't won't wouldn't nicht kein keine "
    "nie niemals pas jamais nunca",
    REPORT: "said says wrote writes called claimed claims told shouted quoted alleged sagte schrieb nannte dit écrit "
    "dijo escribió",
    QUOTE: '"',
    PAUSE: ", :",
    STOP: ". ! ? ;",
    BREAK: "\n",
}
WORD_CLASSES = {
    word: symbol for symbol, words in VOCABULARY.items() for word in words.split(" ")
}

_LETTERS = build_byte_mask(rb"[a-z0-9'\x80-\xFF]")
_MARKS = build_byte_mask(rb'[",:.!?;\n]')
# Regex replacements for typographic quotes, other non-ASCII punctuation, and apostrophes outside words.
_NORMALISATION_RULES = {"[“”„«»]": '"', "’": "'", r"[^\x00-\x7F\pL\pM\pN]|\B'|'\B": " "}


@dataclass(frozen=True)
class ClauseWeights:
    """The base weight of a threat, and the context multipliers applied to any attack."""

    threat: float = 8.0
    piled_on: float = 1.25
    aimed: float = 2.0
    negated: float = 0.1
    reported: float = 0.15


def build_attack_grammar(weights: ClauseWeights = ClauseWeights()) -> Transducer:
    """Build a transducer that emits ``ATTACK``, weighted by its clause, at the end of each attack."""
    insult = [
        Arc("calm", [INSULT], "abusing", writes=ATTACK),
        Arc("abusing", [INSULT], "abusing", weights.piled_on, writes=ATTACK),
        Arc("abusing", [LINK, PAUSE], "abusing"),
    ]
    # Matches "I will hurt you", and target-first word order as in "ich werde dich schlagen".
    threat = [
        Arc("calm", [INTENT], "intending"),
        Arc("intending", [INTENT, LINK, NEGATION], "intending"),
        Arc("intending", [HARM], "harming", writes=LINK),
        Arc("harming", [LINK], "harming"),
        Arc("harming", [TARGET], "calm", weights.threat, writes=ATTACK),
        Arc("intending", [TARGET], "aiming", writes=LINK),
        Arc("aiming", [LINK, NEGATION], "aiming"),
        Arc("aiming", [HARM], "calm", weights.threat, writes=ATTACK),
    ]
    target = [
        Arc("nobody", [TARGET], "somebody"),
        Arc("somebody", [TARGET, LINK, NEGATION], "somebody"),
        Arc("somebody", [ATTACK], "somebody", weights.aimed),
    ]
    negation = [
        Arc("affirmed", [NEGATION], "denied"),
        Arc("denied", [NEGATION, LINK, TARGET, INTENT], "denied"),
        Arc("denied", [ATTACK], "denied", weights.negated),
    ]
    reported_speech = [
        Arc("own voice", [REPORT], "reporting"),
        Arc("own voice", [QUOTE], "quoting"),
        Arc("reporting", set(SYMBOLS) - {STOP, BREAK}, "reporting"),
        Arc("reporting", [ATTACK], "reporting", weights.reported),
        Arc("reporting", [QUOTE], "quoting"),
        Arc("quoting", set(SYMBOLS) - {QUOTE, BREAK}, "quoting"),
        Arc("quoting", [ATTACK], "quoting", weights.reported),
    ]
    stages = (insult, threat, target, negation, reported_speech)
    return reduce(
        Transducer.then, (Transducer.of(len(SYMBOLS), arcs) for arcs in stages)
    )


def tokenize_texts(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase words and clause-delimiting punctuation."""
    normalised = pc.utf8_lower(texts)
    for pattern, replacement in _NORMALISATION_RULES.items():
        normalised = pc.replace_substring_regex(normalised, pattern, replacement)
    return Words.of(normalised, _LETTERS, _MARKS)


def classify_terms(terms: pa.Array) -> np.ndarray:
    """Map each term to the symbol of its closed word class, defaulting to ``WORD``."""
    indices = pc.index_in(terms, pa.array(list(WORD_CLASSES), terms.type)).fill_null(
        len(WORD_CLASSES)
    )
    return np.array([*WORD_CLASSES.values(), WORD])[indices.to_numpy()]


def find_unclosed_quotes(symbols: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return the positions of quotation marks left unclosed on their line, given each symbol's text index."""
    quote_positions = np.flatnonzero(symbols == QUOTE)
    line_ids = (
        np.searchsorted(np.flatnonzero(symbols == BREAK), quote_positions)
        + text_indices[quote_positions]
    )
    _, quotes_per_line = np.unique(line_ids, return_counts=True)
    return quote_positions[np.cumsum(quotes_per_line) - 1][quotes_per_line % 2 == 1]
