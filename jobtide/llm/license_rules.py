"""License detection rules: patterns for common notice sentences, and the sequences that identify each license.

Patterns are Java regular expressions matched against normalized sentences, which consist of lowercase words and
numbers separated by single spaces: "Licence: CC BY-NC 4.0" becomes "license cc by nc 4 0".
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A rule that detects `license` when the sentence identifiers in `sequence` appear consecutively."""

    license: str
    category: str
    sequence: str


# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "no_derivatives",
    "non_commercial",
)

# Prefilter patterns match raw text case-insensitively, so they must accept any separator that normalizes to a space.
_SEPARATOR_PATTERN = r"[\W_]+"
# Any of these terms marks a sentence as legal text, even if it matches no known sentence pattern.
LEGAL_TERMS_PATTERN = (
    r"licen[sc]|copyright|©|reserved|permission|warrant|distribut|endorse|public domain|creative commons"
    r"|(?:released|available|published|provided|offered|shared) under"
).replace(" ", _SEPARATOR_PATTERN)
# These phrases also occur in ordinary prose, so they count only as part of a known sentence pattern.
_GENERIC_PHRASES_PATTERN = (
    r"modify it under|subject to the terms of|governed by|provided|copy of the gnu|unencumbered"
).replace(" ", _SEPARATOR_PATTERN)
# Only sentences that match this prefilter are scanned. Every known sentence matches it.
LEGAL_PREFILTER_PATTERN = f"{LEGAL_TERMS_PATTERN}|{_GENERIC_PHRASES_PATTERN}"

# Matches a license grant phrase, up to the start of the license name.
GRANT_PATTERN = (
    r"(?:(?:licensed|released|distributed|available|published|provided|offered|shared|modify it) under"
    r"|licenses this file to you under|subject to the terms of|governed by|spdx license identifier|^license)"
    r"(?: (?:either|of|the|an?|terms|and|conditions))*(?:(?: \w+){1,8}? (?:or|and)(?: under)?(?: the)?)? "
)
NEGATED_GRANT_PATTERN = r"\b(?:not|never|no longer|\w+n t)(?: be| been)? (?:licensed|released|distributed|available|published) under\b"

_VERSION_PATTERN = r"(?: license)?(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?v?"
_GPL_PATTERN = r"(?:gnu )?(?:general public license(?: gpl)?|gpl)"
_CC_PATTERN = r"(?:cc by|creative commons attribution)"
_NC = r" (?:nc|non ?commercial)"
_SA = r" (?:sa|share ?alike)"
_ND = r" (?:nd|no ?deriv\w*)"

# Licenses identifiable from a single grant sentence, as (identifier, category, name pattern).
NAMED_LICENSES = (
    (
        "AGPL-3.0",
        "copyleft",
        rf"(?:gnu )?(?:affero general public license|agpl)(?:{_VERSION_PATTERN}3)?",
    ),
    (
        "LGPL",
        "weak_copyleft",
        rf"(?:gnu )?(?:(?:lesser|library) general public license|lgpl)(?:{_VERSION_PATTERN}[23])?",
    ),
    ("GPL-3.0", "copyleft", rf"{_GPL_PATTERN}{_VERSION_PATTERN}3"),
    ("GPL-2.0", "copyleft", rf"{_GPL_PATTERN}{_VERSION_PATTERN}2"),
    ("GPL", "copyleft", rf"(?>{_GPL_PATTERN})(?!{_VERSION_PATTERN}[23]\b)"),
    ("MPL-2.0", "weak_copyleft", rf"(?:mozilla public license|mpl){_VERSION_PATTERN}2"),
    ("EPL", "weak_copyleft", r"(?:eclipse public license|epl)"),
    ("Apache-2.0", "permissive", rf"apache(?: software)?{_VERSION_PATTERN}2"),
    ("MIT", "permissive", r"mit"),
    ("ISC", "permissive", r"isc"),
    ("BSD-3-Clause", "permissive", r"(?:bsd 3 clause|3 clause bsd|new bsd)"),
    ("BSD-2-Clause", "permissive", r"(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("BSD", "permissive", r"bsd(?! \d clause)"),
    ("CC-BY-NC-SA", "non_commercial", rf"{_CC_PATTERN}{_NC}{_SA}"),
    ("CC-BY-NC-ND", "non_commercial", rf"{_CC_PATTERN}{_NC}{_ND}"),
    ("CC-BY-NC-4.0", "non_commercial", rf"{_CC_PATTERN}{_NC} 4 0"),
    ("CC-BY-NC", "non_commercial", rf"{_CC_PATTERN}{_NC}(?!{_SA}|{_ND}| 4 0)"),
    ("CC-BY-ND", "no_derivatives", rf"{_CC_PATTERN}{_ND}"),
    ("CC-BY-SA-4.0", "copyleft", rf"{_CC_PATTERN}{_SA} 4 0"),
    ("CC-BY-SA", "copyleft", rf"{_CC_PATTERN}{_SA}(?! 4 0)"),
    ("CC-BY-4.0", "permissive", rf"{_CC_PATTERN} 4 0"),
    ("CC-BY", "permissive", rf"{_CC_PATTERN}(?!{_NC}|{_SA}|{_ND}| 4 0)"),
    ("CC0-1.0", "public_domain", r"(?:cc0|creative commons zero)"),
    ("Unlicense", "public_domain", r"unlicense"),
)

# Maps each sentence identifier to a pattern for its published wording.
SENTENCE_PATTERNS = {
    f"grant:{name}": GRANT_PATTERN + name_pattern
    for name, _, name_pattern in NAMED_LICENSES
} | {
    "copyright": r"copyright(?: c)? (?:19|20)\d\d",
    "rights-reserved": r"all rights reserved",
    "mit-permission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": r"the above copyright notice and this permission notice shall be included",
    "isc-permission": r"permission to use copy modify and(?: or)? distribute this software for any purpose",
    "isc-notice": r"provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-permission": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": r"redistributions of source code must retain the above copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd-endorsement": r"be used to endorse or promote products derived from this software",
    "apache-compliance": r"you may not use this file except in compliance with the license",
    "apache-copy": r"you may obtain a copy of the license at",
    "gnu-warranty": r"is distributed in the hope that it will be useful but without any warranty",
    "gnu-copy": r"you should have received a copy of the gnu",
    "unlicense-release": r"this is free and unencumbered software",
    "public-domain": r"(?:released into|dedicated to|placed in|placed into) the public domain",
    "as-is": r"(?:provided|distributed)(?: \w+){0,8}? as is",
}

# Rules are applied in order and consume the sentences they match, so longer sequences must precede their prefixes.
RULES = (
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "bsd-permission bsd-source bsd-binary bsd-endorsement",
    ),
    LicenseRule("BSD-2-Clause", "permissive", "bsd-permission bsd-source bsd-binary"),
    LicenseRule("MIT", "permissive", "mit-permission mit-notice"),
    LicenseRule("MIT-0", "permissive", "mit-permission as-is"),
    LicenseRule("ISC", "permissive", "isc-permission isc-notice"),
    LicenseRule("0BSD", "permissive", "isc-permission as-is"),
    LicenseRule("Unlicense", "public_domain", "unlicense-release public-domain"),
    LicenseRule("public-domain", "public_domain", "public-domain"),
    *(
        LicenseRule(name, category, f"grant:{name}")
        for name, category, _ in NAMED_LICENSES
    ),
)
