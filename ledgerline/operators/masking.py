"""Tokens in place of customer ids, for tables that leave the bank."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLOCK = 64


def with_tokens(df: DataFrame, column: str, secret: str, token: str) -> DataFrame:
    """``df`` with the column ``token`` in place of ``column``.

    A token is the HMAC-SHA-256 of the value: equal values get equal tokens in every table and run,
    and without the secret a token can't be worked out.  A null gets a token too.  The keys travel
    as a table of one row, not as literals, so that plans and event logs don't show them.
    """
    key = hashlib.sha256(secret.encode()).digest().ljust(_BLOCK, b"\0")
    pads = tuple(bytearray(byte ^ pad for byte in key) for pad in (0x36, 0x5C))
    keys = df.sparkSession.createDataFrame([pads], "_inner binary, _outer binary")
    # The first byte tells a null from every text.
    value = F.coalesce(F.concat(F.lit(bytearray(b"\1")), F.col(column).cast("binary")), F.lit(bytearray(b"\0")))
    inner = F.unhex(F.sha2(F.concat("_inner", value), 256))
    made = F.sha2(F.concat("_outer", inner), 256).alias(token)
    return df.crossJoin(F.broadcast(keys)).select(*(made if c == column else F.col(c) for c in df.columns))
