"""URL parsing and domain normalization.

These functions use regular expressions because ``parse_url`` fails on the spaces, braces and pipe characters
found in real browsing histories.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    contains,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    sha2,
    substr,
    when,
)

from tabtrail.functions.text import WHITE_SPACE, null_if_empty

_SCHEME_PATTERN = r"[A-Za-z][A-Za-z0-9+.\-]*+:"
_SITE_PATTERN = (
    rf"(?s)\A{WHITE_SPACE}*+(?:https?://)?+(?:www\.)?+"
    # Match common host characters possessively, leaving very little work for the lazy quantifier.
    r"([a-z0-9.\-]*+.*?)"
    rf"(?::[0-9]++)?/*+{WHITE_SPACE}*+\z"
)
_PATH_PATTERN = rf"\A(?:{_SCHEME_PATTERN}//[^/?#]*+)?+(?:/(?![^?#]))?+([^?#]*+)"


def url_domain(url: Column | str) -> Column:
    """Extract the host, preserving case, port and user info. Return null if it is missing or has an unmatched bracket."""
    host = regexp_extract(url, rf"\A(?:{_SCHEME_PATTERN})?//([^/?#]*+)", 1)
    return when((host.contains("[") == host.contains("]")) & (host != ""), host)


def normalize_domain(domain: Column | str) -> Column:
    """Lowercase the domain and strip the scheme, trailing slashes, port and one ``www.``. Return null if empty."""
    text = lower(domain)
    # Fast path: most domains have no scheme, port, slash or surrounding whitespace and can skip the expensive regex.
    is_trimmed = text.between("!", "~") & text.substr(-1, 1).between("!", "~")
    is_bare_domain = (
        is_trimmed & ~text.contains(":") & ~text.contains("/") & (text != "www.")
    )
    without_www = when(text.startswith("www."), substr(text, lit(5))).otherwise(text)
    return when(is_bare_domain, without_www).otherwise(
        null_if_empty(regexp_extract(text, _SITE_PATTERN, 1))
    )


def has_query(url: Column | str) -> Column:
    """Return whether the URL has a query string or a fragment."""
    return contains(url, lit("?")) | contains(url, lit("#"))


def url_origin(url: Column | str) -> Column:
    """Extract the scheme, host and port without user info. Return null if the URL has no scheme."""
    origin = regexp_extract(url, rf"\A{_SCHEME_PATTERN}//[^/?#]*", 0)
    return null_if_empty(regexp_replace(origin, "(?s)//.*@", "//"))


def path_token(url: Column | str, secret: str = "") -> Column:
    """Hash the URL path to a deterministic SHA-256 token. Return null if the path is empty or just ``/``.

    Without a ``secret``, the tokens are vulnerable to dictionary attacks.
    """
    return sha2(
        concat(null_if_empty(regexp_extract(url, _PATH_PATTERN, 1)), lit(secret)), 256
    )
