"""Tokenize texts into templates, replacing numbers, names and units with typed placeholders.

"Mary ran 3.5 km" and "John Doe ran twelve miles" both become ``NAME ran NUMBER UNIT``. Case,
whitespace and punctuation are ignored except to distinguish names from other words.
"""

import unicodedata
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from clickmill.llm.hashing import run_starts, mix64
from clickmill.llm.texts import (
    DIGIT,
    LOWERCASE_TABLE,
    CHAR_CLASSES,
    LOWER,
    UPPER,
    find_runs,
    hash_units,
    utf16_units,
)
from clickmill.operators.arrays import positions_in_runs

LITERAL, NUMBER, NAME, UNIT, _COMMON = range(5)

# English number words.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, currency, etc. Each also matches with a plural "s".
_UNIT_WORDS = """
    mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre
    inch inches foot feet ft yard mile mg g kg gram kilogram ton tonne ounce oz pound lb
    ml l liter litre cup pint quart gallon second minute hour day week month year
    cent dollar euro yen percent degree mph kph
""".split()

# Words that are capitalised at the start of a sentence or question but are not names.
_COMMON_WORDS = """
    a after all an and are as at before but by calculate can did do does each every find for from
    given he her his how if in is it its of on she so suppose that the their then there these they
    this to was we were what when where which while who why will with you
""".split()

_LETTER, _FIGURE, _ALONE = 1, 2, 3


def _is_unit_sign(character: str) -> bool:
    return character in "%°" or unicodedata.category(character) == "Sc"


_UNIT_SIGNS = np.array(
    [_is_unit_sign(chr(code_unit)) for code_unit in range(len(CHAR_CLASSES))]
)
_CLASSES = np.select(
    [(CHAR_CLASSES == LOWER) | (CHAR_CLASSES == UPPER), CHAR_CLASSES == DIGIT],
    [_LETTER, _FIGURE],
)
# Treat unit signs, kana and ideographs as single-character words.
_CLASSES[_UNIT_SIGNS] = _CLASSES[0x3040:0xA000] = _ALONE
_CLASSES = _CLASSES.astype(np.uint8)


class Tokens(NamedTuple):
    """The type, content hash and text index of each token.

    A placeholder may span several ``words``. Consecutive ``word_offsets`` delimit a token's words.
    """

    kinds: np.ndarray
    values: np.ndarray
    owners: np.ndarray
    words: np.ndarray
    word_offsets: np.ndarray

    @property
    def symbols(self) -> np.ndarray:
        """The template symbols: content hashes for literals and one hash per placeholder type."""
        placeholders = mix64(np.arange(_COMMON, dtype=np.uint64))
        return np.where(self.kinds == LITERAL, self.values, placeholders[self.kinds])

    @property
    def wording(self) -> np.ndarray:
        """A case-insensitive hash of each word, distinct from the word's template symbol."""
        return ~self.words


def _lexicon() -> tuple[pd.Index, np.ndarray]:
    """Return the lexicon's word hashes and types, with a final default type for unlisted words."""
    word_types = {
        **dict.fromkeys([*_UNIT_WORDS, *(f"{word}s" for word in _UNIT_WORDS)], UNIT),
        **dict.fromkeys(_NUMBER_WORDS, NUMBER),
        **dict.fromkeys(_COMMON_WORDS, _COMMON),
    }
    code_units, offsets = utf16_units(pa.array(list(word_types)))
    hashes = hash_units(code_units, find_runs(_CLASSES[code_units], offsets))
    return pd.Index(hashes), np.array([*word_types.values(), LITERAL], np.uint8)


_LISTED, _LISTED_KINDS = _lexicon()


def template_tokens(texts: pa.Array) -> Tokens:
    """Tokenize texts into literals and typed placeholders.

    A *number* is a digit sequence or a number word. A *name* is a capitalised word other than a
    common sentence starter. A *unit* is a currency, percent or degree sign, or a unit word after a
    number. Numbers or names separated by a single character, as in "1,200.5" and "Mary-Ann Lee",
    are merged into one placeholder.
    """
    code_units, offsets = utf16_units(texts)
    words = find_runs(_CLASSES.take(code_units), offsets, alone=_ALONE)
    word_hashes = hash_units(LOWERCASE_TABLE.take(code_units), words)
    initials = code_units[words.starts]

    lexicon_types = _LISTED_KINDS[_LISTED.get_indexer(word_hashes)]
    is_number = (lexicon_types == NUMBER) | (CHAR_CLASSES[initials] == DIGIT)
    follows_number = np.roll(is_number, 1) & ~run_starts(words.owners)
    is_capitalised = (CHAR_CLASSES[initials] == UPPER) & (
        CHAR_CLASSES[code_units[words.starts + 1]] == LOWER
    )
    word_types = np.zeros(len(word_hashes), np.uint8)
    word_types[is_capitalised & (lexicon_types != _COMMON)] = NAME
    word_types[_UNIT_SIGNS[initials] | (lexicon_types == UNIT) & follows_number] = UNIT
    word_types[is_number] = NUMBER

    is_token_start = run_starts(word_types, words.owners) | (word_types == LITERAL)
    is_token_start |= words.starts - np.roll(words.stops, 1) > 1
    token_starts = np.flatnonzero(is_token_start)
    positions_in_token = positions_in_runs(
        np.diff(token_starts, append=len(word_hashes))
    ).view(np.uint64)
    token_hashes = np.add.reduceat(
        word_hashes * (2 * positions_in_token + 1), token_starts
    )
    word_offsets = np.append(token_starts, len(word_hashes))
    return Tokens(
        word_types[token_starts],
        token_hashes,
        words.owners[token_starts],
        word_hashes,
        word_offsets,
    )
