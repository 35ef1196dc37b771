"""Header-name cleaning for raw CSV exports.

The rule, applied in this order: each space becomes an underscore, the name is
lower-cased, every character that is neither a word character (Unicode
letters, digits, underscore) nor whitespace is deleted, and one trailing
underscore is stripped. Tabs, non-ASCII letters and repeated underscores stay.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

_NOT_WORD_OR_SPACE = re.compile(r"[^\w\s]")


def clean_header(name: str) -> str:
    """Clean one header name by the rule above."""
    out = name.replace(" ", "_").lower()
    out = _NOT_WORD_OR_SPACE.sub("", out)
    if out.endswith("_"):
        out = out[:-1]
    return out


def clean_headers(names: Sequence[str]) -> list[str]:
    """Clean every name; raise if two names collide or one becomes empty."""
    cleaned = [clean_header(n) for n in names]
    empty = [n for n, c in zip(names, cleaned) if not c]
    if empty:
        raise ValueError(f"header names clean to nothing: {empty}")
    dupes = sorted(c for c, k in Counter(cleaned).items() if k > 1)
    if dupes:
        raise ValueError(f"header names collide once cleaned: {dupes}")
    return cleaned
