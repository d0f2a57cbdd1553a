"""Pre-tokenize text into the pieces that byte-pair encoding processes independently.

Which code points count as letters and digits depends on the Unicode version, so the tokens do too. The character
classes here come from Arrow's tables, which match tiktoken's on every code point: both use Unicode 16.
"""

import re
from itertools import accumulate, pairwise

import pyarrow as pa
import pyarrow.compute as pc

# The reference pattern, for regex engines that support Unicode property escapes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Unicode whitespace. Python's `\s` matches four additional control characters.
_SPACE = r"\t-\r \x85\xa0  -     　"

# There is always a piece boundary between a non-whitespace character and a following space, regardless of context.
_NEXT_CUT = re.compile(f"[^{_SPACE}] ")
_LAST_CUT = re.compile(f"(?s).*[^{_SPACE}] ")

_SUPPLEMENTARY = re.compile(r"[\U00010000-\U0010FFFF]")


def next_boundary(text: str, pos: int) -> int:
    """Return the first guaranteed piece boundary after `pos`, or the end of the text."""
    return match.end() - 1 if (match := _NEXT_CUT.search(text, pos)) else len(text)


def previous_boundary(text: str, pos: int) -> int:
    """Return the last guaranteed piece boundary before `pos`, or the start of the text."""
    return match.end() - 1 if (match := _LAST_CUT.match(text, 0, pos)) else 0


class PreTokenizer:
    """Splits text according to `SPLIT_PATTERN`.

    Python's character class lookup is constant-time only within the Basic Multilingual Plane (BMP). The pattern
    therefore lists only BMP code points, and other characters are matched via a placeholder of the same class.
    """

    def __init__(self) -> None:
        bmp_chars = pa.array(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
        letters = "".join(bmp_chars.filter(pc.utf8_is_alpha(bmp_chars)).to_pylist())
        digits = "".join(bmp_chars.filter(pc.utf8_is_numeric(bmp_chars)).to_pylist())
        self._pattern = re.compile(
            f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{digits}]+| ?[^{_SPACE}{letters}{digits}]+"
            f"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
        )

    def __call__(self, text: str) -> list[str]:
        """Split `text` into pieces that concatenate back to the original."""
        if text.isascii() or not (non_bmp := list(set(_SUPPLEMENTARY.findall(text)))):
            return self._pattern.findall(text)
        placeholders = pc.if_else(
            pc.utf8_is_alpha(non_bmp),
            "x",
            pc.if_else(pc.utf8_is_numeric(non_bmp), "0", "#"),
        )
        pieces = self._pattern.findall(
            text.translate(dict(zip(map(ord, non_bmp), placeholders.to_pylist())))
        )
        return [
            text[start:end]
            for start, end in pairwise(accumulate(map(len, pieces), initial=0))
        ]
