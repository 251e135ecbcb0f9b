"""Streaming pre-tokenization for byte-level BPE, which never merges across pre-token boundaries."""

import re
import sys
from collections.abc import Collection, Iterator
from functools import cache

import numpy as np
from tokenizers import Regex, normalizers

# Byte-level BPE split pattern: contractions, letters, numbers, other characters, and whitespace.
_PRETOKEN_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)

_CHARACTER_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}

_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")

# Matching can resume from a run's last two characters without changing its character class.
# Every pre-token except a contraction is such a run.
_RESUME_LENGTH = 2
_MAX_CONTRACTION_LENGTH = 3


@cache
def piece_patterns() -> tuple[re.Pattern, re.Pattern]:
    """Return the split patterns for BMP-only text (up to U+FFFF) and for full Unicode (several times slower).

    The letter and number classes vary by Unicode version. They are derived from the tokenizers library so that
    token ids match its output for every character.
    """
    code_points = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")
    class_points = {}
    for name, pattern in _CHARACTER_CLASSES.items():
        matched_chars = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            all_chars
        )
        class_points[name] = np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")
    bmp_pattern, full_pattern = (
        re.compile(
            _PRETOKEN_PATTERN.format(
                **{
                    name: _format_char_ranges(points[points <= max_point])
                    for name, points in class_points.items()
                }
            )
        )
        for max_point in (0xFFFF, sys.maxunicode)
    )
    return bmp_pattern, full_pattern


class StreamingPretokenizer:
    """Pre-tokenizes chunks as one continuous text. `held` buffers the trailing characters that need more input."""

    def __init__(
        self, patterns: tuple[re.Pattern, re.Pattern], added_tokens: Collection[str]
    ):
        self._basic, self._full = patterns
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._undecided = len(longest_first[0]) - 1 if added_tokens else 0
        self.held = ""

    def feed(self, text: str, last: bool) -> Iterator[tuple[list[str], str, str]]:
        """Consume a chunk and yield `(pretokens, prefix, added_token)` tuples. The last two items may be empty.

        `prefix` is the start of an incomplete pre-token, continued by the next prefix or pre-token.
        """
        text, position = self.held + text, 0
        # An added token that starts beyond this point may still be incomplete.
        safe_end = len(text) if last else len(text) - self._undecided
        for added_match in self._added.finditer(text):
            if added_match.start() >= safe_end:
                break
            yield self._pieces(
                text[position : added_match.start()]
            ), "", added_match.group()
            position = added_match.end()
        safe_end = max(safe_end, position)
        pretokens = self._pieces(text[position:safe_end])
        pending = ""
        prefix = ""
        if pretokens and not last:
            pending = pretokens.pop()
            if len(pending) == 1 and pretokens[-1:] == ["'"]:
                pending = pretokens.pop() + pending
            elif len(pending) > _MAX_CONTRACTION_LENGTH:
                prefix = pending[:-_RESUME_LENGTH]
                pending = pending[-_RESUME_LENGTH:]
        self.held = pending + text[safe_end:]
        yield pretokens, prefix, ""

    def _pieces(self, text: str) -> list[str]:
        return (self._full if _NON_BMP_PATTERN.search(text) else self._basic).findall(
            text
        )


def _format_char_ranges(code_points: np.ndarray) -> str:
    """Format ascending code points as ranges for use inside a regex character class."""
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)
