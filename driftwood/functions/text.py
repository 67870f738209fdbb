"""Tokenising helpers for the whitespace-separated corpus files.

``F.split`` keeps empty leading/trailing tokens and ``F.trim`` leaves tabs,
either of which would invent an empty id, so tokens are taken as maximal runs
of non-whitespace instead.  Whitespace here is Java's ``\\s`` class: space,
tab, newline, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One token: a maximal run of characters outside Java's \s class.
WHITESPACE_TOKEN = r"[^ \t\n\x0B\f\r]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_whitespace(c: Column | str) -> Column:
    """Array of the non-blank tokens of ``c``; leading/trailing blanks ignored."""
    return F.regexp_extract_all(_col(c), F.lit(WHITESPACE_TOKEN), 0)


def first_colon_part(c: Column | str) -> Column:
    """Text before the first ``:``, or the whole token when it has none."""
    return F.substring_index(_col(c), ":", 1)


def token_weight(c: Column | str) -> Column:
    """The text after the first ``:`` read as a double; 0.0 when missing or unreadable."""
    tok = _col(c)
    rest = F.when(F.instr(tok, ":") > 0, F.substring(tok, F.instr(tok, ":") + 1, 1 << 30))
    return F.coalesce(rest.try_cast("double"), F.lit(0.0))
