"""A weighted pattern grammar for detecting abusive clauses, composed of five transducers.

A lexicon tags each word with a token kind. The transducers then mark negation, reported speech and
targeting, and match insults and threats. As a result, "you are an idiot" scores far higher than both
"you are not an idiot" and "she said that he was an idiot", while "could you take out the trash" does not match.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from churnmill.llm.texts import Words
from churnmill.llm.transducers import Transducer

# Built-in English lexicon by token kind. Additional insults, in any language, are learned from labels.
WORDS_BY_KIND = {
    "insult": "asshole bastard bitch coward cretin dumbass idiot idiotic imbecile loser moron moronic scum scumbag",
    "ambiguous": "clown creep disgusting dumb filth fool freak garbage jerk pathetic stupid trash ugly useless vermin "
    "worthless",
    "violence": "beat bury choke destroy hang hurt kill murder punch rape shoot stab strangle",
    "intent": "will shall gonna going should must i'll we'll go",
    "addressee": "you you're yourself yourselves u",
    "possessive": "your ur",
    "other": "him her them",
    "victim": "children dad daughter face family father head husband kids mom mother neck parents son wife",
    "link": "a absolute all an are complete just little look looks really so sound such total truly utter very were",
    "determiner": "the this that these those my our their his its some any",
    "negator": "no not never nobody neither nor hardly cannot ain't aren't can't couldn't didn't doesn't don't isn't "
    "shouldn't wasn't weren't won't wouldn't",
    "reporter": "said says wrote writes called calls told claimed shouted quoted reported according",
}
STEM_LENGTHS = (4, 5, 6, 7)

SEED_WEIGHT = 3.0
THREAT_WEIGHT = 6.0
_NEGATED, _REPORTED, _TARGETED = 0.1, 0.25, 2.5
_NEGATION_WINDOW = 4

_TOKEN_KINDS = (*WORDS_BY_KIND, "word", "quote", "pause", "stop", "line")
_KIND_BY_WORD = {
    word: kind for kind, words in WORDS_BY_KIND.items() for word in words.split()
}
_CLAUSE_END_KINDS = ("stop", "line")
_INSULT_KINDS = ("insult", "ambiguous")
_ABUSE_KINDS = (*_INSULT_KINDS, "violence")
SEED_INSULTS = [word for word, kind in _KIND_BY_WORD.items() if kind in _INSULT_KINDS]
# Apostrophes stay inside words; all other ASCII punctuation acts as a separator.
_SEPARATORS = (string.whitespace + string.punctuation.replace("'", "")).encode()
_SEPARATOR_TABLE = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_PUNCTUATION_REPLACEMENTS = [
    (char.encode(), replacement.encode())
    for char, replacement in zip("“”„«»’…—", '"""""\'. ')
]
_DELIMITER_PATTERN = re.compile(rb'\n|"|,|[.!?;]+')
_DELIMITER_KINDS = {b"\n": "line", b'"': "quote", b",": "pause"}


class Token(NamedTuple):
    kind: str
    negated: bool = False
    reported: bool = False
    targeted: bool = False
    match: str | None = None


class Clause(NamedTuple):
    """A matched clause with its pattern (e.g. ``targeted insult``), matched terms and weight."""

    pattern: str
    terms: list[str]
    weight: float

    @property
    def is_asserted(self) -> bool:
        return not self.pattern.startswith(("reported", "negated"))


def _negation_rule(reach: int, token: Token):
    """Mark abuse within a few tokens after a negator as negated. A comma or clause end closes the scope."""
    if token.kind in ("negator", "pause", *_CLAUSE_END_KINDS):
        return _NEGATION_WINDOW * (token.kind == "negator"), token, 1.0
    negated = reach > 0 and token.kind in _ABUSE_KINDS
    return (
        max(reach - 1, 0),
        token._replace(negated=negated),
        _NEGATED if negated else 1.0,
    )


def _reported_speech_rule(state: tuple[bool, bool], token: Token):
    """Mark abuse as reported if it is quoted or follows a reporting verb in the same clause."""
    quoted, attributed = state
    reported = (quoted or attributed) and token.kind in _ABUSE_KINDS
    quoted = token.kind != "line" and quoted != (token.kind == "quote")
    attributed = token.kind not in _CLAUSE_END_KINDS and (
        attributed or token.kind == "reporter"
    )
    return (
        (quoted, attributed),
        token._replace(reported=reported),
        _REPORTED if reported else 1.0,
    )


def _target_rule(state: tuple[str, bool], token: Token):
    """Detect targeted abuse, as in "you (are such an) idiot", "idiots, (all of) you" and "kill you".

    The state tracks the current position in these patterns and whether one has matched. After a match,
    the clause-ending token boosts the clause's weight.
    """
    position, is_targeted = state
    if token.kind in _CLAUSE_END_KINDS:
        return (
            ("start", False),
            token._replace(targeted=is_targeted),
            _TARGETED if is_targeted else 1.0,
        )
    if token.kind in ("addressee", "possessive"):
        completes_pattern = (
            position == "violence"
            or position == "called out"
            and token.kind == "addressee"
        )
        return (
            (
                "addressed" if token.kind == "addressee" else "start",
                is_targeted or completes_pattern,
            ),
            token,
            1.0,
        )
    if position == "addressed" and token.kind in (
        "link",
        "negator",
        "pause",
        *_INSULT_KINDS,
    ):
        is_insult = token.kind in _INSULT_KINDS
        return (
            (position, is_targeted or is_insult),
            token._replace(targeted=is_insult),
            1.0,
        )
    if position == "called out" or position == "insult" and token.kind == "pause":
        return ("called out", is_targeted), token, 1.0
    return (
        (token.kind if token.kind in ("insult", "violence") else "start", is_targeted),
        token,
        1.0,
    )


def _insult_rule(is_definite: bool, token: Token):
    """Match insults, skipping ambiguous terms after a determiner or possessive ("the trash", "your trash")."""
    is_match = token.kind == "insult" or token.kind == "ambiguous" and not is_definite
    return (
        token.kind in ("determiner", "possessive"),
        token._replace(match="insult") if is_match else token,
        1.0,
    )


def _threat_rule(state: Token | str, token: Token):
    """Match threats: an intent word, then a violent verb, then a person as its object.

    The final transition inherits the verb's negated and reported flags.
    """
    if token.kind in _CLAUSE_END_KINDS:
        return "start", token, 1.0
    if isinstance(state, Token) and token.kind in ("addressee", "other", "victim"):
        weight = (_NEGATED if state.negated else 1.0) * (
            _REPORTED if state.reported else 1.0
        )
        return "start", state._replace(match="threat"), weight
    if token.kind == "violence" and state != "start":
        return token, token, 1.0
    should_discard_verb = isinstance(state, Token) and token.kind != "possessive"
    return (
        "intent" if token.kind == "intent" or should_discard_verb else state,
        token,
        1.0,
    )


# The transition function and initial state of each transducer, in composition order.
RULES = (
    (_negation_rule, 0),
    (_reported_speech_rule, (False, False)),
    (_target_rule, ("start", False)),
    (_insult_rule, False),
    (_threat_rule, "start"),
)


def clause_grammar() -> Transducer:
    """Compose the five rules into a single transducer over token kinds."""
    grammar = Transducer.of(
        None, lambda state, kind: (state, Token(kind), 1.0), _TOKEN_KINDS
    )
    for transition, initial_state in RULES:
        grammar = grammar.compose(
            Transducer.of(initial_state, transition, grammar.outputs)
        )
    return grammar


def normalize_word(word: bytes) -> str:
    return word.decode(errors="replace").lower().strip("'")


def candidate_lexicon_entries(word: str) -> list[str]:
    """Return the lexicon entries that could match a word: the word itself and its ``*``-suffixed stems."""
    return [
        word,
        *(f"{word[:length]}*" for length in STEM_LENGTHS if length <= len(word)),
    ]


class Tokens(NamedTuple):
    """Dictionary-encoded texts, stored as indices into ``vocabulary``.

    ``codes`` starts with a separator, then alternates words and separators. Each text ends with a newline.
    """

    vocabulary: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> "Tokens":
        for char, replacement in _PUNCTUATION_REPLACEMENTS:
            texts = [
                text.replace(char, replacement) if char[0] in text else text
                for text in texts
            ]
        words = Words.of(texts, _SEPARATOR_TABLE)
        data = b"\n".join([b"", *texts, b""])
        offsets = np.concatenate(
            ([0], np.column_stack((words.starts, words.ends)).ravel(), [len(data)])
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        dict_array = segments.dictionary_encode()
        return cls(
            dict_array.dictionary.to_numpy(zero_copy_only=False),
            dict_array.indices.to_numpy(),
            2 * words.bounds,
        )


@dataclass(frozen=True)
class AbuseMatcher:
    """Finds abusive clauses in texts. ``insults`` maps learned words and stems to their weights.

    A seed insult with weight 0 in ``insults`` only counts when it targets the addressee.
    """

    insults: dict[str, float]
    grammar: Transducer = field(default_factory=clause_grammar)

    def clauses(self, tokens: Tokens) -> list[list[Clause]]:
        """Return the matched clauses of each text, skipping lines with no insult or violent verb."""
        tagged_vocab = [self._part(segment) for segment in tokens.vocabulary]
        abuse_positions = np.flatnonzero(
            np.array([weight > 0 for _, _, weight in tagged_vocab])[tokens.codes]
        )
        line_breaks = np.flatnonzero(
            np.array(["line" in kinds for kinds, _, _ in tagged_vocab])[tokens.codes]
        )
        clauses_by_text: list[list[Clause]] = [[] for _ in tokens.bounds[1:]]
        for line_index in np.unique(
            np.searchsorted(line_breaks, abuse_positions)
        ).tolist():
            codes = tokens.codes[
                line_breaks[line_index - 1] : line_breaks[line_index] + 1
            ].tolist()
            text_index = (
                np.searchsorted(tokens.bounds, line_breaks[line_index - 1], "right") - 1
            )
            clauses_by_text[text_index] += self._match(
                [
                    (kind, *tagged_vocab[code][1:])
                    for code in codes
                    for kind in tagged_vocab[code][0]
                ]
            )
        return clauses_by_text

    def _part(self, segment: bytes) -> tuple[tuple[str, ...], str, float]:
        """Return the token kinds, normalized form and abuse weight of a word or separator."""
        if segment[0] in _SEPARATORS:
            return (
                tuple(
                    _DELIMITER_KINDS.get(delimiter, "stop")
                    for delimiter in _DELIMITER_PATTERN.findall(segment)
                ),
                "",
                0.0,
            )
        word = normalize_word(segment)
        singular_kind = _KIND_BY_WORD.get(word.removesuffix("s"))
        kind = _KIND_BY_WORD.get(word) or (
            singular_kind if singular_kind in _INSULT_KINDS else "word"
        )
        if kind not in ("word", *_INSULT_KINDS):
            return (kind,), word, THREAT_WEIGHT * (kind == "violence")
        weight = self.insults.get(word) or max(
            (self.insults.get(stem, 0.0) for stem in candidate_lexicon_entries(word)),
            default=0,
        )
        if kind in _INSULT_KINDS:
            return (kind,), word, max(weight, SEED_WEIGHT)
        return ("insult" if weight else "word",), word, weight

    def _match(self, line: list[tuple[str, str, float]]) -> Iterator[Clause]:
        matches = []
        for (_, word, term_weight), (token, weight) in zip(
            line, self.grammar.run(kind for kind, _, _ in line)
        ):
            if token.kind == "violence" and not token.match:
                violent_verb = word
            elif token.match == "threat":
                matches.append((weight * THREAT_WEIGHT, token, violent_verb))
            elif token.match and (token.targeted or self.insults.get(word) != 0):
                matches.append((weight * term_weight, token, word))
            elif token.kind in _CLAUSE_END_KINDS and matches:
                _, top_token, _ = max(matches, key=lambda match: match[0])
                modifiers = (
                    ["reported"] * top_token.reported
                    + ["negated"] * top_token.negated
                    + ["targeted"] * token.targeted
                )
                weights, _, terms = zip(*matches)
                yield Clause(
                    " ".join([*modifiers, top_token.match]),
                    list(terms),
                    weight * sum(weights),
                )
                matches = []
