"""Sentence patterns and matching rules for licence detection."""

from dataclasses import dataclass

# An unmatched sentence still counts as legal text if its lowercase form contains one of these.
LEGAL_FRAGMENTS = (
    "licen",
    "copyright",
    "©",
    "rights",
    "permission",
    "redistribut",
    "released under",
    "distributed under",
    "available under",
    "the terms",
    "warrant",
    "liab",
    "domain",
    "commons",
    "gpl",
    "cc0",
    "cc by",
    "cc-by",
)

# Regex replacements that normalise spelling variants, applied after punctuation becomes spaces.
EQUIVALENT_PHRASES = {
    r"\blicenc": "licens",
    r"\b(?:version |ver |v ?)(?=\d)": "",
    r"(?<=gpl)v?(?=\d)": " ",
    r"\b(?:gnu )?affero general public license": "agpl",
    r"\b(?:gnu )?(?:lesser|library) general public license": "lgpl",
    r"\b(?:gnu )?general public license": "gpl",
    r"\bgnu (?=[al]?gpl)": "",
    r"\bmozilla public license": "mpl",
    r"\bcreative commons attribution": "cc by",
    r"\bnon ?commercial\b": "nc",
    r"\bshare ?alike\b": "sa",
    r"\bno ?deriv(?:ative)?s\b": "nd",
}

# Patterns for licence names in normalised text, keyed by SPDX identifier. Longer names come first.
LICENCE_NAMES = {
    "MIT": "mit",
    "ISC": "isc",
    "Apache-2.0": "apache (?:software )?(?:license )?2",
    "MPL-2.0": "mpl 2",
    "BSD-2-Clause": "(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "BSD-3-Clause": "(?:bsd 3 clause|3 clause bsd|new bsd)",
    "CC0-1.0": "(?:creative commons )?cc0",
    "Unlicense": "unlicense",
    **{
        f"{family}-{version}": f"{family.lower()} (?:as published by [a-z ]{{1,60}})?{version_pattern}"
        for family, version, version_pattern in (
            ("AGPL", "3.0", "3"),
            ("LGPL", "3.0", "3"),
            ("LGPL", "2.1", "2 1"),
            ("LGPL", "2.0", "2"),
            ("GPL", "3.0", "3"),
            ("GPL", "2.0", "2"),
        )
    },
    **{
        f"CC-{terms}-{version}.0": f"cc {terms.lower().replace('-', ' ')} (?:license )?{version}"
        for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
        for version in (3, 4)
    },
}
# Phrases that precede a licence name. They also occur in ordinary prose, so they do not mark a
# sentence as legal text on their own.
GRANT_PHRASES = ("under", "subject to", "governed by")
_GRANT_PATTERN = (
    rf"(?:(?:{'|'.join(GRANT_PHRASES)}) (?:the terms (?:and conditions )?of )?(?:the |an? )?"
    r"|spdx license identifier |^license )"
)

# Patterns for normalised sentences, keyed by sentence id. The first match takes precedence.
SENTENCE_PATTERNS = {
    "denial": r"(?:not|never|no longer) (?:be )?(?:licensed|released|distributed|available) under",
    **{
        f"grant:{licence}": _GRANT_PATTERN + pattern
        for licence, pattern in LICENCE_NAMES.items()
    },
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "copyright notice and this permission notice shall be included in all copies",
    "isc-permission": "permission to use copy modify and (?:or )?distribute this software for any "
    "purpose with or without fee",
    "bsd-preamble": "redistribution and use in source and binary forms",
    "bsd-source": "redistributions of source code must retain",
    "bsd-binary": "redistributions in binary form must reproduce",
    "bsd-endorsement": "to endorse or promote products derived from this software without specific "
    "prior written permission",
    "unencumbered": "free and unencumbered software released into the public domain",
    "public-domain": "(?:released|placed|dedicated|work is) (?:in|to|into) the public domain",
    "no-warranty": "(?:without (?:any )?warrant(?:y|ies)|implied warranties"
    "|disclaims all warranties)",
    "rights-reserved": "all rights reserved",
    "copyright": r"copyright (?:c |copyright )?\d{4}",
}

# Usage categories for corpus building, ordered from least to most restrictive.
USAGE_CATEGORIES = (
    "public_domain",
    "permissive",
    "share_alike",
    "restricted",
    "proprietary",
)


@dataclass(frozen=True)
class LicenceRule:
    """A rule that maps a sequence of consecutive legal sentence ids to a licence.

    An id ending in `?` is optional.
    """

    licence: str
    usage: str
    sentences: tuple[str, ...]


def _classify_usage(licence: str) -> str:
    if licence in ("CC0-1.0", "Unlicense", "LicenseRef-Public-Domain"):
        return "public_domain"
    if "-NC" in licence or "-ND" in licence:
        return "restricted"
    return "share_alike" if "PL-" in licence or "-SA" in licence else "permissive"


def _make_rule(licence: str, *sentence_ids: str) -> LicenceRule:
    return LicenceRule(licence, _classify_usage(licence), sentence_ids)


_BSD_SENTENCES = ("rights-reserved?", "bsd-preamble", "bsd-source", "bsd-binary")

# Each rule consumes the sentences it matches, so a licence must precede any whose text it contains.
RULES = (
    _make_rule("BSD-3-Clause", *_BSD_SENTENCES, "bsd-endorsement"),
    _make_rule("BSD-2-Clause", *_BSD_SENTENCES),
    _make_rule("MIT", "rights-reserved?", "mit-permission", "mit-notice"),
    _make_rule("MIT-0", "mit-permission", "no-warranty"),
    _make_rule("ISC", "isc-permission", "no-warranty"),
    _make_rule("Unlicense", "unencumbered"),
    *(_make_rule(licence, f"grant:{licence}") for licence in LICENCE_NAMES),
    _make_rule("LicenseRef-Public-Domain", "public-domain"),
    LicenceRule("LicenseRef-All-Rights-Reserved", "proprietary", ("rights-reserved",)),
)
