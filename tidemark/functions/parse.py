"""Parsing of numbers and lists that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_money(text: Column | str) -> Column:
    """'$1,250.00' -> 1250.0: delete every '$' and ',' and read a number; NULL if that fails."""
    text = F.col(text) if isinstance(text, str) else text
    cleaned = F.btrim(F.regexp_replace(text, r"[$,]", ""))
    return F.when(cleaned == "", F.lit(None).cast("double")).otherwise(cleaned.try_cast("double"))


def parse_number(text: Column | str) -> Column:
    """A number held as text; empty or unreadable text gives NULL."""
    text = F.col(text) if isinstance(text, str) else text
    cleaned = F.btrim(text)
    return F.when(cleaned == "", F.lit(None).cast("double")).otherwise(cleaned.try_cast("double"))


def parse_token_list(text: Column | str) -> Column:
    """"['email', 'phone']" -> array('email', 'phone').

    Brackets are stripped, the rest split on commas, and each token trimmed of
    white space and quotes; empty tokens are dropped and repeats kept once.
    """
    text = F.col(text) if isinstance(text, str) else text
    inner = F.regexp_replace(F.btrim(text), r"^\[|\]$", "")
    tokens = F.transform(F.split(inner, ","), lambda t: F.regexp_replace(t, r"^[\s'\"]+|[\s'\"]+$", ""))
    return F.array_distinct(F.filter(tokens, lambda t: t != ""))


def first_word(text: Column | str) -> Column:
    """First white-space separated word; leading and repeated spaces do not matter."""
    text = F.col(text) if isinstance(text, str) else text
    return F.element_at(F.split(F.btrim(F.regexp_replace(text, r"\s+", " ")), " "), 1)
