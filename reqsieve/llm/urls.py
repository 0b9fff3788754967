"""Extract URL components. Each function returns null if the component is missing."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, regexp_extract

# Matches the scheme, user info, host (group 1), port, and path with query string (group 2).
URL_PATTERN = (
    r"^\s*(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)(?::\d*)?([^#]*)"
)
# A domain name and its suffix, which may have a second level under a country code, as in example.co.uk.
DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][^.]*))$"
)


def _extract_group(text: Column, pattern: str, group: int) -> Column:
    return nullif(regexp_extract(text, pattern, group), lit(""))


def extract_host(url: Column) -> Column:
    """Return the host name in lower case."""
    return lower(_extract_group(url, URL_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Return the path and query string, without the fragment."""
    return _extract_group(url, URL_PATTERN, 2)


def extract_domain(host: Column) -> Column:
    """Return the registered domain of a host name."""
    return _extract_group(host, DOMAIN_PATTERN, 1)


def extract_tld(host: Column) -> Column:
    """Return the top-level domain of a host name."""
    return _extract_group(host, r"\.([a-z][^.]*)$", 1)
