"""String clean-up as native Column expressions (no Python on executors)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the phone cleaner removes: brackets, parentheses, backslash,
# hyphen and space. Dots, plus signs, letters and digits stay.
PHONE_JUNK = "[()[\\]- ]"

# Characters the special-character cleaner removes, as one literal string:
# ASCII punctuation except straight quotes, '-' and '_', plus the curly
# quotes ” and ’ (the brackets and backslash are members too).
SPECIAL_CHARS = "[!”#$%&’()*+,./:;<=>?@[\\]^`{|}~]"

# White space as the cleaners see it: tab to carriage return, 0x1c-0x1f, space.
WS_CLASS = "\\t\\n\\x0B\\f\\r\\x1C-\\x1F "


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _drop_chars(c: Column, chars: str) -> Column:
    # translate() with an empty replacement deletes every listed character.
    return F.translate(c, "".join(dict.fromkeys(chars)), "")


def clean_phone(c) -> Column:
    """Remove '[', ']', '(', ')', '\\', '-' and spaces; NULL stays NULL."""
    return _drop_chars(_col(c), PHONE_JUNK)


def clean_special(c) -> Column:
    """Remove the special-character set; everything else is kept."""
    return _drop_chars(_col(c), SPECIAL_CHARS)


def strip_ws(c) -> Column:
    """Trim leading and trailing white space, 0x1c-0x1f included."""
    return F.regexp_replace(_col(c), f"^[{WS_CLASS}]+|[{WS_CLASS}]+$", "")


def clean_text(c) -> Column:
    """Free-text normaliser used for names and service keys.

    Non-ASCII characters become spaces, 'http' runs up to the next white
    space are removed, line breaks, digits and quotes become spaces, the
    ends are trimmed and the result is lower-cased. Inner space runs stay.
    """
    s = F.regexp_replace(_col(c), "[^\\x00-\\x7F]", " ")
    s = F.regexp_replace(s, f"http[^{WS_CLASS}]+", "")
    s = F.regexp_replace(s, "[\\n\\r0-9'\"]", " ")
    return F.lower(strip_ws(s))


def service_key(c) -> Column:
    """Lookup key of a service name: clean_text, then clean_special."""
    return clean_special(clean_text(c))


def slug_base(c) -> Column:
    """Base slug: special characters removed, spaces to '-', lower, 30 chars."""
    s = F.translate(clean_special(c), " ", "-")
    return F.substring(F.lower(s), 1, 30)


def phone_key(c) -> Column:
    """Ten-digit phone key: extension after 'x' dropped, non-digits removed,
    a leading '1' dropped from 11 digits; other lengths give NULL."""
    no_ext = F.regexp_replace(_col(c), "x.*$", "")
    digits = F.regexp_replace(no_ext, "[^0-9]", "")
    ten = F.when((F.length(digits) == 11) & digits.startswith("1"),
                 F.substring(digits, 2, 10)).otherwise(digits)
    return F.when(F.length(ten) == 10, ten)


def word_set(c) -> Column:
    """Distinct words of clean_text(c), split on non letter-or-digit runs."""
    words = F.split(clean_text(c), "[^\\p{L}\\p{Nd}]+", -1)
    return F.array_distinct(F.filter(words, lambda w: w != ""))
