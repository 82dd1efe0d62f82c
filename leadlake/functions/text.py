"""Normalization rules for names, email addresses and enum values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlake.entities import ACTIVITY_TYPES, STAGES
from leadlake.functions.columns import ColumnLike, column

UNKNOWN = "UNKNOWN"


def standard_email(email: ColumnLike) -> Column:
    """Trim and lowercase an email address. The address is not validated."""
    return F.lower(F.trim(email))


def proper_name(name: ColumnLike) -> Column:
    """Capitalize each word. Only a space starts a word, so "mary-ann o'NEIL" gives "Mary-ann O'neil".

    Initials are put in upper case, which for a few letters is not the title case of `initcap`.
    """
    words = F.split(F.lower(F.trim(name)), " ")
    capitalized = F.transform(
        words, lambda word: F.overlay(word, F.upper(F.left(word, F.lit(1))), 1, 1)
    )
    return F.array_join(capitalized, " ")


def or_unknown(value: ColumnLike) -> Column:
    return F.coalesce(value, F.lit(UNKNOWN))


def restrict_to(value: ColumnLike, allowed: Sequence[str], default: str) -> Column:
    """Keep exact matches from `allowed` and replace everything else, including null, with `default`."""
    return F.when(column(value).isin(*allowed), column(value)).otherwise(default)


def known_activity_type(value: ColumnLike) -> Column:
    """Return the value if it is one of `ACTIVITY_TYPES`, otherwise OTHERS."""
    return restrict_to(value, ACTIVITY_TYPES, "OTHERS")


def stage_rank(stage: ColumnLike) -> Column:
    """Return a stage's 1-based position in the funnel, or null for an unrecognized stage."""
    return F.nullif(
        F.array_position(F.lit(list(STAGES)), column(stage)), F.lit(0)
    ).cast("int")


def stage_name(rank: ColumnLike) -> Column:
    """Return the stage name for a funnel rank. This is the inverse of `stage_rank`."""
    return F.try_element_at(F.lit(list(STAGES)), column(rank))
