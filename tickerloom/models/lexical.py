"""Tokenisation shared by the offline models."""

import re

_WORD = re.compile(r"[^\W_]+")


def terms(text: str) -> list[str]:
    """Split the text into case-folded alphanumeric tokens."""
    return _WORD.findall(text.casefold())
