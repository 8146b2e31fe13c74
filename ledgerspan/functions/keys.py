"""Surrogate keys, and a short form of text ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerspan.functions.time import utc_text


def period_key(natural_key: Column | str, valid_from: Column | str, *, binary: bool = False) -> Column:
    """Key of one version of an entity: MD5 of the natural key and its start.

    The hashed text is the natural key directly followed by the start instant
    as UTC text with a ``+00`` suffix (see ``utc_text``).  The result is
    lower-case hex, which sorts like the digest bytes; ``binary=True`` returns
    the 16 bytes instead.  A NULL key or start gives NULL.
    """
    key = F.col(natural_key) if isinstance(natural_key, str) else natural_key
    text = F.concat(key, utc_text(valid_from), F.lit("+00"))
    digest = F.md5(text)
    return F.unhex(digest) if binary else digest


_TEXT, _HEX = b"\x00", b"\x01"


def packed_id(text: Column | str) -> Column:
    """A text id as bytes, for moving many rows: ids in lower-case hex, such as hashes, take half their length.

    Any other text is kept as it is, so two packed ids are equal exactly where
    their texts are.  NULL stays NULL.  ``unpacked_id`` gives the text back.
    """
    text = F.col(text) if isinstance(text, str) else text
    digits = F.unhex(text)
    return F.when(F.lower(F.hex(digits)) == text, F.concat(F.lit(_HEX), digits)).otherwise(
        F.concat(F.lit(_TEXT), text.cast("binary"))
    )


def unpacked_id(packed: Column | str) -> Column:
    """The text that ``packed_id`` packed."""
    packed = F.col(packed) if isinstance(packed, str) else packed
    content = F.substr(packed, F.lit(2))
    return F.when(F.substr(packed, F.lit(1), F.lit(1)) == F.lit(_HEX), F.lower(F.hex(content))).otherwise(content.cast("string"))
