"""Deterministic assignment of keys to shards."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_shard(key: Column, shards: int) -> Column:
    """Return the key's MD5 digest, interpreted as an unsigned 128-bit integer, modulo `shards`.

    The result is reproducible in any language. Spark has no 128-bit integer type, so the digest is
    reduced 32 bits at a time.
    """
    if not 0 < shards < 2**31:
        raise ValueError(
            f"the number of shards must be from 1 to {2**31 - 1}, not {shards}"
        )
    digest = F.md5(key)
    shard = F.lit(0).cast("bigint")
    for start in range(1, 33, 8):
        shard = (
            shard * 2**32 + F.conv(digest.substr(start, 8), 16, 10).cast("bigint")
        ) % shards
    return shard.cast("int")
