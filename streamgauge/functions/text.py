"""String expressions for normalizing labels and deriving catalog names."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, translate, trim

SCHEMA_SUFFIX = "_streams"

# Characters in email-style user names that are not allowed in schema names.
USER_NAME_PUNCTUATION = "+@."


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only. Unicode case folding would merge distinct labels."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_label(text: Column | str) -> Column:
    """Trim surrounding spaces from a label and lowercase its ASCII letters."""
    return ascii_lower(trim(text))


def schema_name(user_name: Column | str) -> Column:
    """Return the name of the schema that contains a user's event tables."""
    return translate(
        concat(user_name, lit(SCHEMA_SUFFIX)),
        USER_NAME_PUNCTUATION,
        "_" * len(USER_NAME_PUNCTUATION),
    )


def is_valid_identifier(name: Column) -> Column:
    """Check that a name contains only ASCII letters, digits and underscores, as catalogs require."""
    return name.rlike(r"\A[A-Za-z0-9_]+\z")
