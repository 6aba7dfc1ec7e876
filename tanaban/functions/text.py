"""Codec and Unicode helpers that Spark has no built-in for.

Spark decodes legacy Japanese charsets only behind a legacy flag, and then turns bad
bytes into U+FFFD instead of dropping them; it has no NFKC normalisation at all. These
vectorised pandas UDFs run Python's codecs over Arrow batches inside the tasks.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType, StringType


def _decode_strip(values: pd.Series, encoding: str) -> pd.Series:
    return values.map(
        lambda b: None if b is None else bytes(b).decode(encoding, "ignore").strip()
    )


# Expensive Python steps are marked non-deterministic so that Catalyst evaluates each
# exactly once where it is written, instead of copying it into pushed-down filters.
@pandas_udf(StringType())
def _cp932_line_udf(values: pd.Series) -> pd.Series:
    return _decode_strip(values, "cp932")


_cp932_line = _cp932_line_udf.asNondeterministic()


def _decode_keep(values: pd.Series, encoding: str) -> pd.Series:
    def one(b):
        text = bytes(b).decode(encoding, "ignore")
        return text[:-1] if text.endswith("\r") else text

    return values.map(lambda b: None if b is None else one(b))


def decode_line(raw: Column, encoding: str = "cp932", strip: bool = True) -> Column:
    """Decode line bytes, dropping undecodable bytes, then strip Unicode whitespace.

    With `strip=False` only a CR left by a CRLF line end is removed (for keys where
    spaces matter)."""
    if encoding == "cp932" and strip:
        return _cp932_line(raw)

    @pandas_udf(StringType())
    def _decode(values: pd.Series) -> pd.Series:
        return _decode_strip(values, encoding) if strip else _decode_keep(values, encoding)

    return _decode.asNondeterministic()(raw)


def _encoder(encoding: str, suffix: str):
    @pandas_udf(BinaryType())
    def _encode(values: pd.Series) -> pd.Series:
        return values.map(
            lambda s: None if s is None else (s + suffix).encode(encoding, "ignore")
        )

    return _encode.asNondeterministic()


_ENCODERS: dict = {}


def encode_text(text: Column, encoding: str = "cp932", suffix: str = "") -> Column:
    """Encode text, dropping characters the charset cannot map; `suffix` is appended first."""
    key = (encoding, suffix)
    if key not in _ENCODERS:
        _ENCODERS[key] = _encoder(encoding, suffix)
    return _ENCODERS[key](text)


@pandas_udf(StringType())
def _nfkc_udf(values: pd.Series) -> pd.Series:
    return values.map(lambda s: None if s is None else unicodedata.normalize("NFKC", s))


_nfkc = _nfkc_udf.asNondeterministic()


def nfkc(text: Column) -> Column:
    """Unicode NFKC. Pure-ASCII text is already normal, so only other text crosses to Python."""
    needs = F.when(~text.rlike("^[\\x00-\\x7f]*$"), text)
    return F.coalesce(_nfkc(needs), text)
