"""Labels derived from free text: channels, embed sites and email addresses."""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# (keyword, channel) pairs matched against the lowercased title. The first match wins.
CHANNEL_RULES = (("youtube", "YouTube"), ("facebook", "Facebook"))


def channel(
    title: Column | str, rules: Sequence[tuple[str, str]] = CHANNEL_RULES
) -> Column:
    """Infer the distribution channel from the title, since the API has no channel field."""
    lowercase_title = F.lower(title)
    return F.coalesce(
        *[F.when(lowercase_title.contains(keyword), name) for keyword, name in rules],
        F.lit(UNKNOWN)
    )


def fill_unknown(label: Column | str) -> Column:
    """Replace null labels with ``UNKNOWN`` for display in reports."""
    return F.coalesce(label, F.lit(UNKNOWN))


def has_text(text: Column | str) -> Column:
    """Return whether the string is neither null nor empty. The result is never null."""
    return F.coalesce(text, F.lit("")) != ""


def embed_site(url: Column | str) -> Column:
    """Extract the lowercased host from an HTTP(S) URL, returning null for any other input."""
    return F.nullif(
        F.lower(F.regexp_extract(url, r"(?i)^https?://([^/:?#]*)", 1)), F.lit("")
    )


def mail_address(email: Column | str) -> Column:
    """Normalize an email address by trimming spaces and lowercasing ASCII letters. Return null if blank."""
    normalized_email = F.translate(
        F.trim(email), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.when(F.trim(email) != "", normalized_email)
