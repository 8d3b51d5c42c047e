"""User and game keys.

A user is the pair (site_id, account). Providers deliver the same account in
several spellings, so the account is normalised by dropping trailing blanks
and lower-casing before it is used as a key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

USER = ("site_id", "account")
MEMBER = ("site_code", "member_id")

# A published list slot holds "<provider_id>,<game_code>".
DECODED_KEY_PATTERN = r"^[0-9]+,[^,]+$"


def norm_account(col: str | Column = "account") -> Column:
    """Trailing blanks removed, lower-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))


def game_key(provider: str | Column = "provider_id", code: str | Column = "game_code") -> Column:
    """The published text key of a game: provider id, a comma, the game code."""
    p = F.col(provider) if isinstance(provider, str) else provider
    c = F.col(code) if isinstance(code, str) else code
    return F.concat(p.cast("string"), F.lit(","), c)


def is_decoded_key(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(DECODED_KEY_PATTERN)
