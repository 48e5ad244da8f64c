"""Dense features for toxicity scoring, extracted from the whitespace-separated tokens of the full text."""

import re
from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np

from marketloom.llm.tasks import WordCache

LETTERS_PATTERN = re.compile(r"[^\W\d_]+")
# Matches digits or symbols inside a word, the same letter three times in a row, or a word spelled letter by letter.
OBFUSCATION_PATTERN = re.compile(
    r"([^\W\d_])(?:[\d@$*!]+[^\W\d_]|\1\1|(?:[._-][^\W\d_]){3})"
)
REPEATED_CHARACTER_PATTERN = re.compile(r"(.)\1{2,}")
# Maps digits and symbols to the letters they resemble.
LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself yourselves u ur du dich dir dein deine euch "
    "tu toi ton tes vous votre tú usted ustedes vosotros".split()
)
STEM_LENGTHS = range(3, 9)
PROXIMITY_WINDOW = 5

# Bit flags for token properties. The first three indicate lexicon membership.
CERTAIN, LEADING, RELATED, ADDRESSING, CAPITALS, EXCLAIMING, PUNCTUATED, DISGUISED = (
    1 << bit for bit in range(8)
)
LEXICONS = {"certain": CERTAIN, "leading": LEADING, "related": RELATED}
STYLES = {
    "second_person": ADDRESSING,
    "capitals": CAPITALS,
    "exclamation": EXCLAIMING,
    "punctuation": PUNCTUATED,
    "obfuscation": DISGUISED,
}
FEATURES = (
    *(f"{name}_hits" for name in LEXICONS),
    *(f"{name}_density" for name in LEXICONS),
    *(f"{name}_rate" for name in STYLES),
    "second_person_proximity",
    "tokens",
)


def deobfuscate_token(token: str) -> tuple[list[str], bool]:
    """Return the case-folded candidate words for a token, and whether the token is obfuscated."""
    token = token.casefold()
    words = [token] if token.isalpha() else LETTERS_PATTERN.findall(token)
    if not OBFUSCATION_PATTERN.search(token):
        return words, False
    deobfuscated = "".join(
        LETTERS_PATTERN.findall(token.rstrip("!").translate(LEETSPEAK_TABLE))
    )
    return [*words, REPEATED_CHARACTER_PATTERN.sub(r"\1", deobfuscated)], True


def terms_of(word: str) -> list[str]:
    """Return the lexicon lookup keys for a word: the word itself, and its prefixes followed by ``-``."""
    return [
        word,
        *[f"{word[:length]}-" for length in STEM_LENGTHS if length <= len(word)],
    ]


class FeatureExtractor:
    """Computes ``FEATURES`` using a lexicon that maps terms to the bit flags in ``LEXICONS``."""

    def __init__(self, lexicon: Mapping[str, int], cached_tokens: int = 500_000):
        self.lexicon = dict(lexicon)
        self._beginnings = {term[: STEM_LENGTHS[0]] for term in lexicon}
        self._cached_tokens = cached_tokens

    def features(self, texts: Sequence[str]) -> np.ndarray:
        """Return a feature matrix with one row per text."""
        flags_per_text = [
            bytes(map(self._kinds.__getitem__, text.split())) for text in texts
        ]
        token_counts = np.array([len(flags) for flags in flags_per_text])
        token_flags = np.frombuffer(b"".join(flags_per_text), np.uint8)
        text_indices = np.repeat(np.arange(len(texts)), token_counts)

        def count_matches(flag: int) -> np.ndarray:
            return np.bincount(
                text_indices[(token_flags & flag) > 0], minlength=len(texts)
            )

        hits = [count_matches(flag) for flag in LEXICONS.values()]
        rates = [
            total / np.maximum(token_counts, 1)
            for total in (*hits, *map(count_matches, STYLES.values()))
        ]
        return np.column_stack(
            [
                *hits,
                *rates,
                _compute_proximity_scores(token_flags, text_indices, len(texts)),
                token_counts,
            ]
        )

    @cached_property
    def _kinds(self) -> WordCache:
        return WordCache(self._kind, self._cached_tokens)

    def _kind(self, token: str) -> int:
        words, is_obfuscated = deobfuscate_token(token)
        flags = DISGUISED * is_obfuscated | CAPITALS * (
            len(token) > 1 and token.isupper()
        )
        if not token.isalnum():
            flags |= PUNCTUATED | EXCLAIMING * ("!" in token or "??" in token)
        for word in words:
            if word in SECOND_PERSON:
                flags |= ADDRESSING
            if word[: STEM_LENGTHS[0]] in self._beginnings:
                for term in terms_of(word):
                    flags |= self.lexicon.get(term, 0)
        return flags


def _compute_proximity_scores(
    token_flags: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> np.ndarray:
    """For each text, sum 1 / distance over pairs of an offensive token and a nearby second-person pronoun."""
    offensive_positions = np.flatnonzero(token_flags & (CERTAIN | LEADING))
    scores = np.zeros(num_texts)
    for offset in (*range(-PROXIMITY_WINDOW, 0), *range(1, PROXIMITY_WINDOW + 1)):
        positions = offensive_positions[
            (offensive_positions + offset >= 0)
            & (offensive_positions + offset < len(token_flags))
        ]
        has_pronoun = ((token_flags[positions + offset] & ADDRESSING) > 0) & (
            text_indices[positions + offset] == text_indices[positions]
        )
        scores += np.bincount(
            text_indices[positions[has_pronoun]], minlength=num_texts
        ) / abs(offset)
    return scores
