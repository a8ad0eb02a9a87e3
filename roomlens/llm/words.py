"""Words of a text for the Python operators."""

from __future__ import annotations

#: Letters in lower case, digits and all bytes beyond ASCII stay; the rest separates words.
_PLAIN = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in bytes(range(256)).lower())


def plain_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A to Z in lower case, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN).split()
