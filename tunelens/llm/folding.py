"""Normalize obfuscated spellings, such as homoglyphs and leetspeak, for word list matching."""

import unicodedata
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from tunelens.llm.batches import code_points, map_characters, lengths_to_offsets

# Cyrillic, Greek and phonetic homoglyphs, keyed by the Latin letter they resemble.
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "ВΒ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "һНΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "q": "ԛ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
# Leetspeak substitutions: the letters that digits and symbols represent within a word.
DIGIT_TO_LETTER = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
SYMBOL_TO_LETTER = {"@": "a", "$": "s", "!": "i"}

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_LETTER, _DIGIT, _SIGN, _BREAK, _INVISIBLE = range(5)
_MAX_SYMBOLS_PER_WORD = 2


def normalize_texts(texts: Sequence[str]) -> list[str]:
    """Normalize each text to lowercase words, separated and surrounded by single spaces.

    Homoglyphs and styled letters are mapped to Latin letters, and invisible characters are removed.
    Digits and symbols adjacent to a letter are decoded as leetspeak. Accents are preserved because
    they distinguish words.
    """
    padded = [f" {unicodedata.normalize('NFKC', text)} " for text in texts]
    offsets = lengths_to_offsets([len(text) for text in padded])
    codes = code_points("".join(padded))
    char_types = map_characters(codes, _classify_character, np.uint8)
    is_visible = char_types != _INVISIBLE
    codes, char_types, offsets = (
        codes[is_visible],
        char_types[is_visible],
        _remap_offsets(offsets, is_visible),
    )

    normalized = map_characters(codes, _normalize_character, np.uint32)
    _restore_plain_numbers(normalized, codes, char_types)
    keep_mask = normalized != ord(" ")
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[offsets[:-1]] = True
    joined = normalized[keep_mask].tobytes().decode("utf-32-le")
    return [
        joined[start:stop]
        for start, stop in pairwise(_remap_offsets(offsets, keep_mask).tolist())
    ]


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Cf":
        return _INVISIBLE
    if character in SYMBOL_TO_LETTER:
        return _SIGN
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(category[0], _BREAK)


def _normalize_character(character: str) -> int:
    if _classify_character(character) == _BREAK:
        return ord(" ")
    replacement = (
        _HOMOGLYPH_TO_LATIN.get(character)
        or DIGIT_TO_LETTER.get(character)
        or SYMBOL_TO_LETTER.get(character)
    )
    return ord(replacement or character.lower()[0])


def _restore_plain_numbers(
    normalized: np.ndarray, codes: np.ndarray, char_types: np.ndarray
) -> None:
    """Undo leetspeak decoding outside words in place: restore digits and turn symbols to spaces."""
    indices = np.flatnonzero((char_types == _DIGIT) | (char_types == _SIGN))
    if not len(indices):
        return
    is_run_start = np.diff(indices, prepend=-1) > 1
    run_ids = np.cumsum(is_run_start) - 1
    starts = indices[is_run_start][run_ids]
    lengths = np.bincount(run_ids)[run_ids]
    after_letter = char_types[starts - 1] == _LETTER
    before_letter = char_types[starts + lengths] == _LETTER
    is_symbol = char_types[indices] == _SIGN
    in_word = np.where(
        codes[indices] == ord("!"),
        after_letter & before_letter,
        after_letter | before_letter,
    )
    in_word &= ~is_symbol | (
        np.bincount(run_ids, is_symbol)[run_ids] <= _MAX_SYMBOLS_PER_WORD
    )
    normalized[indices[~in_word]] = np.where(is_symbol, ord(" "), codes[indices])[
        ~in_word
    ]


def _remap_offsets(offsets: np.ndarray, keep_mask: np.ndarray) -> np.ndarray:
    """Map ``offsets`` to their positions after the characters are filtered by ``keep_mask``."""
    return offsets - np.flatnonzero(~keep_mask).searchsorted(offsets)
