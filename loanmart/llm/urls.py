"""Column expressions for parsing URLs."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    translate,
    when,
)

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Common second-level public suffixes under country-code TLDs, such as co.uk and com.br.
_COUNTRY_SUFFIX_PATTERN = r"(?:ac|co|com|edu|go|gob|gov|ne|net|or|org)\.[a-z]{2}"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`; empty if absent."""
    host = regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)", 1)
    return translate(host, _UPPER, _UPPER.lower())


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to `?` or `#`; empty if there is no `://`."""
    return regexp_extract(coalesce(url, lit("")), r"://[^/?#]*([^?#]*)", 1)


def domain_and_suffix(
    host: Column, extra_suffixes: Sequence[str] = ()
) -> tuple[Column, Column]:
    """Return a host's registered domain and public suffix, ignoring userinfo, port and trailing dot.

    The suffix is the longest match among the TLD, a country-code second-level domain and
    `extra_suffixes`. An IP address or bare suffix is its own domain; IP addresses have an empty
    suffix.
    """
    hostname = regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")
    suffix_pattern = "|".join(
        [*map(re.escape, extra_suffixes), _COUNTRY_SUFFIX_PATTERN, r"[^.]*+"]
    )
    is_ip_address = hostname.rlike(r"^(\[|[\d.]+\z)")
    suffix = regexp_extract(hostname, rf"(?:^|\.)({suffix_pattern})\z", 1)
    domain = regexp_extract(
        hostname, rf"(?:^|\.)((?:[^.]++\.)?(?:{suffix_pattern}))\z", 1
    )
    return when(is_ip_address, hostname).otherwise(domain), when(
        is_ip_address, ""
    ).otherwise(suffix)
