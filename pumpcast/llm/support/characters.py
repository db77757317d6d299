"""Text batches represented as flat arrays of code points and character classes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from pumpcast.llm.support.arrays import SpanHasher, lengths_to_offsets

# Character classes, ordered so that DIGIT and above are word characters. LOWER covers every letter
# that is not uppercase, including letters of caseless scripts.
SPACE, SYMBOL, DIGIT, MARK, LOWER, UPPER = range(6)


def _build_char_class_table() -> np.ndarray:
    all_chars = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    patterns = {
        SPACE: r"\s+",
        DIGIT: r"\d+",
        MARK: r"\p{M}+",
        LOWER: r"\p{L}+",
        UPPER: r"\p{Lu}+",
    }
    table = np.full(len(all_chars), SYMBOL, np.uint8)
    for char_class, pattern in patterns.items():
        for match in regex.finditer(pattern, all_chars):
            table[match.start() : match.end()] = char_class
    # Only the first four Unicode planes contain letters. Higher code points clip to the last entry.
    return table[:0x40000].copy()


KINDS = _build_char_class_table()


class CharacterBatch:
    """Concatenated texts, with a newline before each text and one after the last."""

    def __init__(self, texts: pa.Array, lower_case: bool = False):
        # Arrow lowercases one code point at a time, so positions still match the original text.
        strings = (pc.utf8_lower(texts) if lower_case else texts).to_pylist()
        self.codes = np.frombuffer(
            "\n".join(["", *strings, ""]).encode("utf-32-le"), "<u4"
        )
        self.kinds = KINDS.take(self.codes, mode="clip")
        self.lengths = np.array([len(string) for string in strings], np.int64)
        self.offsets = lengths_to_offsets(self.lengths + 1) + 1


class WordSpans:
    """Maximal runs of characters whose class is at least `min_char_class`, grouped by text."""

    def __init__(self, characters: CharacterBatch, min_char_class: int):
        boundaries = np.flatnonzero(np.diff(characters.kinds >= min_char_class)) + 1
        self.characters = characters
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, characters.offsets)
        self.counts = np.diff(self.offsets)
        self.hashes = SpanHasher(characters.codes)(self.starts, self.ends)
