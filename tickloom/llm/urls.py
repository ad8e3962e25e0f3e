"""Column expressions for parsing URLs."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def lower_ascii(text: str | Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: str | Column) -> Column:
    """Extract the lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    Return an empty string if the URL is null or has no ``://``.
    """
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1))


def url_path(url: str | Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``.

    Return an empty string if the URL is null or has no ``://``.
    """
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)
