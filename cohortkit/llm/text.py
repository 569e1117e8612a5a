"""Word splitting shared by the text operators.

All functions work on UTF-8 bytes, where ``bytes.translate`` and ``bytes.split`` do the whole text
in one pass each; bytes of non-ASCII characters always count as word characters.
"""

from __future__ import annotations

#: Maps A-Z to a-z, keeps a-z, 0-9 and non-ASCII bytes, and turns every other byte into a space.
ALNUM_LOWER = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def alnum_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters; none for null."""
    return text.encode().translate(ALNUM_LOWER).split() if text else []


def alnum_text(text: str | None) -> bytes:
    """The words of :func:`alnum_words` with one space between them."""
    return b" ".join(alnum_words(text))


def space_words(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, with A-Z lower-cased; none for null."""
    return text.encode().lower().split() if text else []
