"""Pre-tokenization: split text into the segments that byte-level BPE encodes independently.

Letter and number classes follow Unicode 16.0, matching tiktoken. The pattern lists their Basic Multilingual Plane
(BMP) members explicitly, so a class check is one table lookup. Non-BMP characters are matched through
placeholders of the same class.
"""

from __future__ import annotations

import re
from itertools import accumulate, pairwise

import regex

# Maximum number of characters the pattern reads past the end of a match. It has no lookbehind.
LOOKAHEAD = 2

# Code points of letters and numbers added after Unicode 16.0, which are therefore treated as symbols.
NEWER_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686
    16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2
    1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
    1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
""".split()

_NEWER_CHAR_RANGES = "".join(
    "-".join(chr(int(bound, 16)) for bound in entry.split("-"))
    for entry in NEWER_CODE_POINTS
)
_LETTERS, _NUMBERS, _SPACES = (
    regex.compile(f"(?V1)[{char_class}--[{_NEWER_CHAR_RANGES}]]+")
    for char_class in (r"\p{L}", r"\p{N}", r"\s")
)
_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")


def _to_char_ranges(pattern: regex.Pattern) -> str:
    runs = pattern.findall("".join(map(chr, range(0x10000))))
    return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in runs)


# The split pattern used to train byte-level vocabularies of about 50,000 tokens. Letters come first because they
# are the most common case, and no other alternative can match at the same position.
PRE_TOKEN = re.compile(
    " ?[{L}]++|'(?:[stmd]|re|ve|ll)| ?[{N}]++| ?[^{S}{L}{N}]++|[{S}]+(?![^{S}])|[{S}]+".format(
        L=_to_char_ranges(_LETTERS),
        N=_to_char_ranges(_NUMBERS),
        S=_to_char_ranges(_SPACES),
    )
)


def _get_placeholder(found: re.Match) -> str:
    return "A" if _LETTERS.match(found[0]) else "0" if _NUMBERS.match(found[0]) else "!"


def replace_with_placeholders(text: str) -> str:
    """Replace non-BMP characters one for one, so ``PRE_TOKEN`` finds the original text's pre-token boundaries."""
    return text if text.isascii() else _NON_BMP_PATTERN.sub(_get_placeholder, text)


def split(text: str) -> list[str]:
    """Split text into pre-tokens."""
    bmp_text = replace_with_placeholders(text)
    pre_tokens = PRE_TOKEN.findall(bmp_text)
    if bmp_text == text:
        return pre_tokens
    return [
        text[start:end]
        for start, end in pairwise(accumulate(map(len, pre_tokens), initial=0))
    ]
