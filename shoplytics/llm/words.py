"""Words as the corpus jobs count them: runs of anything but ASCII white space."""

from __future__ import annotations

WORD = r"[^\\x20\\x09-\\x0D]+"
SPACES = r"[\\x20\\x09-\\x0D]+"


def word_count(text: str) -> str:
    """SQL for the number of words of the text in column ``text``, as a long; 0 for null."""
    return f"bigint(coalesce(regexp_count({text}, '{WORD}'), 0))"
