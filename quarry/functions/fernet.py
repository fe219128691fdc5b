"""Fernet tokens as Spark column expressions.

A Fernet token is URL-safe base64 (with padding) of: version byte 0x80, an 8-byte
big-endian creation time in seconds, a 16-byte random IV, the AES-128-CBC ciphertext of
the PKCS7-padded message, and an HMAC-SHA256 over all preceding bytes. The 32-byte key is
itself URL-safe base64; its first half signs and its second half encrypts.

Spark has AES (``aes_encrypt`` in CBC mode returns IV and ciphertext with a fresh random
IV) and SHA-256 but no HMAC, so HMAC is built from two nested ``sha2`` calls over the
padded key. The key enters the plan as a literal: it is visible in query plans and event
logs, so pass keys only on clusters whose plans are as protected as the data.
"""

from __future__ import annotations

import base64
import os

from pyspark.sql import Column
from pyspark.sql import functions as F

VERSION = b"\x80"
MAC_BYTES = 32
HEADER_BYTES = 1 + 8 + 16


def generate_key() -> str:
    """A new random Fernet key, URL-safe base64 of 32 bytes."""
    return base64.urlsafe_b64encode(os.urandom(32)).decode("ascii")


def split_key(key: str) -> tuple[bytes, bytes]:
    raw = base64.urlsafe_b64decode(key.encode("ascii") if isinstance(key, str) else key)
    if len(raw) != 32:
        raise ValueError("a Fernet key is 32 bytes of URL-safe base64")
    return raw[:16], raw[16:]


def _hmac_sha256(key: bytes, message: Column) -> Column:
    block = key.ljust(64, b"\x00")
    ipad = bytes(b ^ 0x36 for b in block)
    opad = bytes(b ^ 0x5C for b in block)
    inner = F.unhex(F.sha2(F.concat(F.lit(ipad), message), 256))
    return F.unhex(F.sha2(F.concat(F.lit(opad), inner), 256))


def _urlsafe_b64(binary: Column) -> Column:
    # base64() breaks long output into lines; strip them and switch to the URL-safe alphabet.
    return F.translate(F.regexp_replace(F.base64(binary), "[\\r\\n]", ""), "+/", "-_")


def encrypt_text(text: Column, key: str) -> Column:
    """The Fernet token of the UTF-8 bytes of ``text`` under ``key``.

    Catalyst treats ``aes_encrypt`` as deterministic although each call draws a new IV, so
    the ciphertext is bound once through a one-element ``transform`` and both the token
    body and its MAC use the same value.
    """
    signing, encryption = split_key(key)
    now = F.unhex(F.lpad(F.hex(F.unix_seconds(F.current_timestamp())), 16, "0"))
    ciphertext = F.aes_encrypt(F.encode(text, "UTF-8"), F.lit(encryption), F.lit("CBC"), F.lit("PKCS"))

    def token(iv_and_ciphertext: Column) -> Column:
        body = F.concat(F.lit(VERSION), now, iv_and_ciphertext)
        return _urlsafe_b64(F.concat(body, _hmac_sha256(signing, body)))

    return F.transform(F.array(ciphertext), token)[0]


def token_bytes(token: Column) -> Column:
    """The bytes of a token; null when it is not base64."""
    return F.try_to_binary(F.translate(token, "-_", "+/"), F.lit("base64"))


def bytes_are_valid(raw: Column, key: str) -> Column:
    """True when token bytes have version 0x80 and their HMAC verifies under ``key``."""
    signing, _ = split_key(key)
    n = F.octet_length(raw)
    body = raw.substr(F.lit(1), n - MAC_BYTES)
    mac = raw.substr(n - (MAC_BYTES - 1), F.lit(MAC_BYTES))
    return F.coalesce(
        (n > HEADER_BYTES + MAC_BYTES)
        & (raw.substr(F.lit(1), F.lit(1)) == F.lit(VERSION))
        & (_hmac_sha256(signing, body) == mac),
        F.lit(False),
    )


def token_is_valid(token: Column, key: str) -> Column:
    """True when the token has version 0x80 and its HMAC verifies under ``key``."""
    return bytes_are_valid(token_bytes(token), key)


def decrypt_bytes(raw: Column, key: str) -> Column:
    """The text inside token bytes (see ``token_bytes``); bytes that fail verification
    fail the query. Give it a column computed beforehand, so the bytes are decoded once."""
    _, encryption = split_key(key)
    n = F.octet_length(raw)
    iv_and_ciphertext = raw.substr(F.lit(10), n - 9 - MAC_BYTES)
    plain = F.aes_decrypt(iv_and_ciphertext, F.lit(encryption), F.lit("CBC"), F.lit("PKCS"))
    return F.when(raw.isNull(), F.lit(None).cast("string")).when(
        bytes_are_valid(raw, key), plain.cast("string")
    ).otherwise(F.raise_error(F.lit("Fernet token failed verification")).cast("string"))


def decrypt_token(token: Column, key: str) -> Column:
    """The text inside a Fernet token. A token that fails verification fails the query;
    text that is not base64 fails too."""
    raw = token_bytes(token)
    return F.when(token.isNotNull() & raw.isNull(),
                  F.raise_error(F.lit("Fernet token failed verification")).cast("string")
                  ).otherwise(decrypt_bytes(raw, key))
