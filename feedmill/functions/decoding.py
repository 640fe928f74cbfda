"""Decode bytes to strings using a declared character encoding."""

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F

UTF_8 = "UTF-8"


def try_decode(raw_bytes: Column, encoding: str) -> Column:
    """Decode bytes, returning null for invalid input instead of using replacement characters.

    Supports UTF-8 and single-byte ASCII supersets such as Latin-1 and cp1252.
    """
    if codecs.lookup(encoding).name == "utf-8":
        return F.try_validate_utf8(raw_bytes.cast("string"))
    char_map = {chr(byte): _decode_byte(byte, encoding) for byte in range(256)}
    if any(
        dst == "" or (src.isascii() and dst != src) for src, dst in char_map.items()
    ):
        raise ValueError(
            f"{encoding} is neither UTF-8 nor a single-byte extension of ASCII"
        )

    text = latin1_text = F.decode(raw_bytes.cast("binary"), "ISO-8859-1")
    if remapped := {
        src: dst for src, dst in char_map.items() if dst not in (src, None)
    }:
        text = F.translate(latin1_text, "".join(remapped), "".join(remapped.values()))
    if undefined_chars := "".join(src for src, dst in char_map.items() if dst is None):
        text = F.when(~latin1_text.rlike(f"[{undefined_chars}]"), text)
    return text


def _decode_byte(byte: int, encoding: str) -> str | None:
    """Decode one byte. Return an empty string for a multibyte prefix, or None if undefined."""
    try:
        return codecs.getincrementaldecoder(encoding)().decode(bytes([byte]))
    except UnicodeDecodeError:
        return None
