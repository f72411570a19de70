"""Secrets in texts: known forms, and strings too random to be words.

Passwords and keys of a known form are found by patterns.  Others are found by their randomness: a
window slides over every long run of key characters, the counts of the characters in it are kept up
to date by one in and one out, and with them the window's Shannon entropy.  Each character class has
its own limit, as sixteen different characters can't be as random as sixty-four.  An allow-list lets
harmless strings pass.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Pattern, group whose length counts, and least length of it, for each kind of known form.
KNOWN = {
    "assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 1, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
WINDOW = 24
#: Runs of a character class, and the entropy in bits from which a window of it counts as random.
CLASSES = {"random_hex": (re.compile(rf"[0-9A-Fa-f]{{{WINDOW},}}"), 3.2),
           "random_text": (re.compile(rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}"), 4.0)}
#: Harmless although varied: alphabets, paths, and keys that call themselves examples.
ALLOWED = (r"(?i)abcdefgh", r"01234567", r"/[^/]+/[^/]+/", r"(?i)example")
KINDS = [*KNOWN, *CLASSES]

_BITS = np.arange(WINDOW + 1) * np.log2(np.maximum(np.arange(WINDOW + 1), 1))
_GAIN = (np.diff(_BITS) / WINDOW).tolist()  # what one more of a character takes from the entropy


def random_spans(run: str, least: float) -> list[tuple[int, int]]:
    """Start and end of the stretches of ``run`` covered by windows of at least ``least`` bits."""
    counts: dict[str, int] = {}
    entropy, spans = float(np.log2(WINDOW)), []
    for i, new in enumerate(run):
        if i >= WINDOW:
            old = run[i - WINDOW]
            counts[old] -= 1
            entropy += _GAIN[counts[old]]
        n = counts.get(new, 0)
        entropy -= _GAIN[n]
        counts[new] = n + 1
        start = i + 1 - WINDOW
        if start >= 0 and entropy >= least:
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], i + 1)
            else:
                spans.append((start, i + 1))
    return spans


def find_secrets(text: str | None, allowed: list[re.Pattern]) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of each secret, by start and then in the order of ``KINDS``."""
    text, found = text or "", []
    for kind, (pattern, group, least) in KNOWN.items():
        found += [(kind, *m.span()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    for kind, (pattern, least) in CLASSES.items():
        known = sorted((start, end) for _, start, end in found)
        ends = list(accumulate((end for _, end in known), max))
        for m in pattern.finditer(text):
            before = bisect_right(known, (m.start(), len(text)))
            inside = before and ends[before - 1] >= m.end()
            if not inside and not any(a.search(m.group()) for a in allowed):
                found += [(kind, m.start() + a, m.start() + b) for a, b in random_spans(m.group(), least)]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0]), f[2]))


def secrets_of(text: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """Array of the secrets in each whole text: ``kind``, ``start``, ``end`` (characters, end excluded).

    ``allowed`` are patterns; a run of key characters that one of them occurs in is no random string.
    They don't excuse the known forms.  A string inside a known form isn't reported again.  Null and
    empty texts have no secrets.
    """
    patterns = [re.compile(a) for a in allowed]

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def apply(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in
                           find_secrets(t if isinstance(t, str) else None, patterns)] for t in texts], dtype=object)

    return apply(text)
