"""HMAC-SHA256 (RFC 2104) built from Spark's own ``sha2`` expression.

Spark has no HMAC function.  HMAC(K, m) = H((K0 ^ opad) || H((K0 ^ ipad) || m))
with K0 the key padded with zero bytes to the 64-byte SHA-256 block (keys
longer than a block are hashed first).  The two padded keys depend only on
the secret, so they are derived once on the small secrets table and joined to
the deliveries as columns; the per-delivery work is two ``sha2`` calls on
binary concatenations, all inside whole-stage codegen.  Keeping the keys as
columns (never literals) also keeps secrets out of query plans and logs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 64
IPAD_BYTE = 0x36  # inner padding byte of RFC 2104
OPAD_BYTE = 0x5C  # outer padding byte of RFC 2104


def _padded_key_hex(secret: Column) -> Column:
    key = secret.cast("binary")
    key = F.when(F.octet_length(key) > BLOCK_BYTES, F.unhex(F.sha2(key, 256))).otherwise(key)
    return F.rpad(F.lower(F.hex(key)), 2 * BLOCK_BYTES, "0")


def _xor_key(secret: Column, pad: int) -> Column:
    """The block-sized key XOR-ed byte by byte with ``pad``, as binary."""
    hexkey = _padded_key_hex(secret)
    byte_hex = F.transform(
        F.sequence(F.lit(0), F.lit(BLOCK_BYTES - 1)),
        lambda i: F.lpad(
            F.hex(F.conv(F.substring(hexkey, i * 2 + 1, 2), 16, 10).cast("int").bitwiseXOR(F.lit(pad))),
            2, "0"),
    )
    return F.unhex(F.array_join(byte_hex, ""))


def hmac_keys(secret: Column) -> tuple[Column, Column]:
    """(inner key, outer key) columns for a secret column; compute on small tables."""
    return _xor_key(secret, IPAD_BYTE), _xor_key(secret, OPAD_BYTE)


def hmac_sha256_hex(inner_key: Column, outer_key: Column, message: Column) -> Column:
    """Lower-case hex HMAC-SHA256 of the UTF-8 bytes of ``message``."""
    inner = F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
    return F.sha2(F.concat(outer_key, inner), 256)
