"""Text measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def char_length(col) -> Column:
    """Unicode code points (a decomposed accent counts two); nothing trimmed."""
    col = F.col(col) if isinstance(col, str) else col
    return F.char_length(col)


def byte_length(col) -> Column:
    """UTF-8 bytes."""
    col = F.col(col) if isinstance(col, str) else col
    return F.octet_length(col)



def loose_key(col) -> Column:
    """NFC-normalised, trimmed, case-folded text, for near matches of names.

    Spark has no Unicode normalisation or case folding built in, so this is an
    Arrow-batched pandas UDF; callers apply it to distinct names only.  The
    function body is a closure so that it ships to executors by value.
    """
    from pyspark.sql.functions import pandas_udf

    def fold(values):
        import unicodedata

        return values.map(lambda s: unicodedata.normalize("NFC", s).strip().casefold(), na_action="ignore")

    return pandas_udf(fold, "string")(F.col(col) if isinstance(col, str) else col)


def nfc(col) -> Column:
    """Unicode NFC normal form (composed accents), nothing else changed; pandas UDF."""
    from pyspark.sql.functions import pandas_udf

    def compose(values):
        import unicodedata

        return values.map(lambda s: unicodedata.normalize("NFC", s), na_action="ignore")

    return pandas_udf(compose, "string")(F.col(col) if isinstance(col, str) else col)
