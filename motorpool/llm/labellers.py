"""Cheap, overlapping text quality heuristics. Each labeller votes good or bad, or abstains.

The absence of one defect does not imply quality, so a good vote requires evidence of prose.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable
from operator import eq

GOOD, ABSTAIN, BAD = 1, 0, -1
# Used when the text is too short for a rule. Unlike an abstention, it carries no information.
NOT_EVALUATED = 2

# The most frequent function words in English, German, French and Spanish.
_FUNCTION_WORDS = frozenset("""
    the of and to a in is that it for on with as was are be by this at from
    der die das und den von zu mit ist sich auf für im dem eine ein als nicht
    le la les de des et un une en du que qui est dans pour sur au pas avec
    el los las y del se por con una para es no al lo su
    """.encode().split())
_LOWER = string.ascii_lowercase.encode()
_UPPER = string.ascii_uppercase.encode()
_SYMBOLS = b"!#$%&*+<=>@\\^_`{|}~"
_NOT_LETTERS = (string.punctuation + string.digits).encode()
_PLAIN_WORD = re.compile(rb"(?<!\S)[A-Za-z\x80-\xff][a-z\x80-\xff]*+[.,?:;]?(?!\S)")

Labeller = Callable[[bytes, list[bytes]], int]


def votes(text: bytes) -> list[int]:
    """Apply each labeller in ``LABELLERS`` to the full UTF-8 text and return the votes."""
    words = text.lower().split()
    return [
        labeller(text, words) if len(words) >= min_words else NOT_EVALUATED
        for labeller, min_words in LABELLERS
    ]


def _vote(good: bool = False, bad: bool = False) -> int:
    return BAD if bad else GOOD if good else ABSTAIN


def _count_bytes(text: bytes, byte_set: bytes) -> int:
    return len(text) - len(text.translate(None, byte_set))


def shouting(text: bytes, words: list[bytes]) -> int:
    return _vote(bad=_count_bytes(text, _UPPER) > 0.35 * len(text))


def symbols(text: bytes, words: list[bytes]) -> int:
    return _vote(bad=_count_bytes(text, _SYMBOLS) > max(1, 0.25 * len(words)))


def wordless_tokens(text: bytes, words: list[bytes]) -> int:
    return _vote(
        bad=len(text.translate(None, _NOT_LETTERS).split()) < 0.75 * len(words)
    )


def bare_words(text: bytes, words: list[bytes]) -> int:
    """Vote bad if too few words end in a letter, since most words in prose do."""
    alpha_end_ratio = sum(word[-1] not in _NOT_LETTERS for word in words) / len(words)
    return _vote(bad=alpha_end_ratio < 0.55)


def function_words(text: bytes, words: list[bytes]) -> int:
    """Vote on the number of distinct function words, which is high in prose.

    The word list only covers four languages, so text in non-Latin scripts is not penalised.
    """
    n_distinct = len(_FUNCTION_WORDS.intersection(words))
    is_latin = 2 * _count_bytes(text, _LOWER + _UPPER) > len(text)
    has_too_few = is_latin and len(words) >= 30 and n_distinct < 2
    return _vote(good=n_distinct >= min(8, len(words) / 8), bad=has_too_few)


def stutter(text: bytes, words: list[bytes]) -> int:
    return _vote(bad=sum(map(eq, words, words[1:])) > 0.25 * len(words))


def repeated_phrases(text: bytes, words: list[bytes]) -> int:
    unique_trigram_ratio = len(set(zip(words, words[1:], words[2:]))) / (len(words) - 2)
    return _vote(bad=unique_trigram_ratio < 0.5)


def vocabulary(text: bytes, words: list[bytes]) -> int:
    """Vote bad if lexical diversity is low.

    By Heaps' law, the vocabulary of prose grows at least as fast as the square root of its length.
    """
    lexical_diversity = len(set(words)) / len(words) ** 0.5
    return _vote(bad=lexical_diversity < 2)


def sentences(text: bytes, words: list[bytes]) -> int:
    """Vote good if sentences have a readable length and end in varied words."""
    sentence_endings = {word for word in words if word[-1] in b".?"}
    return _vote(good=len(words) / 60 <= len(sentence_endings) <= len(set(words)) / 3)


def plain_spelling(text: bytes, words: list[bytes]) -> int:
    """Vote good if tokens are varied and mostly well-formed words. Works on very short texts."""
    is_varied = len(set(words)) >= min(0.6 * len(words), 4 * len(words) ** 0.5)
    return _vote(good=is_varied and len(_PLAIN_WORD.findall(text)) >= 0.5 * len(words))


# Each labeller and the minimum word count it requires.
LABELLERS: tuple[tuple[Labeller, int], ...] = (
    (shouting, 5),
    (symbols, 2),
    (wordless_tokens, 20),
    (bare_words, 20),
    (function_words, 10),
    (stutter, 5),
    (repeated_phrases, 10),
    (vocabulary, 10),
    (sentences, 10),
    (plain_spelling, 1),
)
