"""Text normalization expressions: bot logins, free-text locations and company names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def _nfc(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: unicodedata.normalize("NFC", t) if isinstance(t, str) else t)


def nfc(text: Column) -> Column:
    """Unicode NFC composition (Spark has no built-in for it; Arrow-batched, one call per batch)."""
    return _nfc(text)


def is_bot_login(login: Column) -> Column:
    """True when a login ends with ``[bot]``, ignoring case (null login -> null)."""
    return F.lower(login).endswith("[bot]")


def normalize_place(text: Column) -> Column:
    """Unicode NFC, lower case, trimmed, runs of white space collapsed to one space."""
    return F.trim(F.regexp_replace(F.lower(nfc(text)), r"\s+", " "))


def normalize_company(text: Column) -> Column:
    """Canonical employer key, so ``Opalmind Labs``, ``@opalmindlabs`` and ``OPALMIND LABS`` agree.

    NFC, lower case, trim, drop one leading ``@``, drop one trailing `` inc``/`` inc.``/
    `` ltd``/`` ltd.``, then remove all white space.  An empty result is null.
    """
    t = F.trim(F.lower(nfc(text)))
    t = F.regexp_replace(t, r"^@", "")
    t = F.regexp_replace(t, r" (inc|ltd)\.?$", "")
    t = F.regexp_replace(t, r"\s+", "")
    return F.when(t != "", t)
