"""Text expressions: column length limits and percent-decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def too_long(text: Column, limit: int) -> Column:
    """True when ``text`` has more than ``limit`` characters, unless only spaces follow them.

    Lengths count Unicode code points. A value whose excess is all U+0020 spaces
    passes and is stored cut (see :func:`fit`).
    """
    return (F.length(text) > limit) & (F.length(F.rtrim(F.substring(text, limit + 1, 2**31 - 1))) > 0)


def fit(text: Column, limit: int) -> Column:
    """``text`` cut to ``limit`` characters when the excess is only spaces."""
    cut = (F.length(text) > limit) & ~too_long(text, limit)
    return F.when(cut, F.substring(text, 1, limit)).otherwise(text)


def percent_decode(text: Column, plus_is_space: bool) -> Column:
    """Percent-decode ``text`` as UTF-8, leaving malformed escapes as literal text.

    Form bodies treat '+' as a space; paths keep it. Invalid UTF-8 byte runs
    become U+FFFD.
    """
    s = F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    if not plus_is_space:
        s = F.regexp_replace(s, r"\+", "%2B")
    # most values carry no escape at all; they skip the regex and the decoder
    plain = (F.instr(text, "%") == 0) & (F.instr(text, "+") == 0)
    return F.when(plain, text).otherwise(F.url_decode(s))
