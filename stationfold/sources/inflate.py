"""Gzip decompression of file contents, run inside Arrow-batched Python tasks.

Spark has no built-in gunzip for binary columns, so this small helper runs in
the Python workers. It is shipped by value, so workers need no installed copy
of this package.
"""

from __future__ import annotations

import gzip
import zlib

import pandas as pd


def inflate(data: bytes | None) -> bytes | None:
    """Gunzipped bytes, or None when the data is missing or not valid gzip."""
    if data is None:
        return None
    try:
        return gzip.decompress(data)
    except (OSError, EOFError, zlib.error):
        return None


def gunzip_where_gz(path: pd.Series, content: pd.Series) -> pd.Series:
    """Decompress the content of paths ending in ``.gz``; other content passes through."""
    gz = path.str.endswith(".gz").fillna(False)
    out = content.copy()
    out[gz] = content[gz].map(inflate)
    return out
