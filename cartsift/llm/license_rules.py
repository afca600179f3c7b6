"""Patterns for known licence sentences, and the rules that map sequences of them to licences."""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "share_alike", "restricted", "proprietary")

# The lower-cased raw text of every known sentence contains one of these, regardless of line wrapping.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "(c)",
    "reserved",
    "under",
    "domain",
    "commons",
    "permission",
    "redistribut",
    "warrant",
    "liable",
    "software",
    "altered",
    "notice",
)

# Applied in order to a lower-cased sentence.
NORMALISATIONS = (
    (r"licence", "license"),
    (r"license(?:-identifier)?\s*:", " licensed under "),
    (r"©|\(c\)", " copyright "),
    (r"n['’]t\b", " not"),
    (r"[^\p{L}\p{N}.]++|(?<!\d)\.|\.(?!\d)", " "),
    (r"(?:\bversion|\bv|(?<=gpl)v?) *+(?=\d)", " "),
    (r" ++", " "),
)

# Marks a sentence as licence-related even if it matches no known sentence pattern.
LEGAL_TERMS_PATTERN = r"\b(?:licensed? under|this license|license agreement|copyrighted|redistribut\w+|warrant(?:y|ies) of)\b"

_GRANT_PHRASES = r"(?:licensed|released|distributed|available|published|provided|offered|modify it) under|subject to"
NEGATED_GRANT_PATTERN = rf"\b(?:not|never|no longer)(?: be| been)? (?:{_GRANT_PHRASES}|(?:in|into|to) the public domain)"


def _grant_pattern(name: str) -> str:
    """Build a regex for a grant of the named licence, alone or as one of several. Captures the version."""
    prefix = r"(?:.{0,120}? (?:or|and) )??(?:either )?(?:the |an? )?(?:terms (?:and conditions )?of (?:the )?)?"
    return rf"(?:{_GRANT_PHRASES}) {prefix}(?:{name})(?: (\d(?:\.\d)?))?"


def _gnu_pattern(name: str, acronym: str) -> str:
    publisher = "(?: as published by the free software foundation)?(?: either)?"
    return _grant_pattern(
        rf"(?:gnu )?(?:{name}(?: {acronym})?|{acronym}(?: license)?){publisher}"
    )


def _title(name: str) -> str:
    """Build a regex for a licence's title, capturing the version. The trailing date distinguishes it from a mention."""
    return rf"{name} (\d(?:\.\d)?)(?: \d\d?)? (?:january|february|march|june|november) (?:19|20)\d\d"


def _creative_commons_pattern(*elements: str) -> str:
    aliases = {
        "nc": "nc|non ?commercial",
        "nd": "nd|no ?deriv(?:s|atives|ative works)",
        "sa": "sa|share ?alike",
    }
    name = " ".join(
        f"(?:{pattern})" for pattern in ("by|attribution", *map(aliases.get, elements))
    )
    no_more_elements = rf"(?! (?:{'|'.join(aliases.values())})\b)"
    return rf"(?:cc|creative commons|creativecommons org licenses) {name}{no_more_elements}(?: (\d\.\d))?"


# Maps each sentence ID to a regex that matches the normalised sentence.
SENTENCE_PATTERNS = {
    "copyright": r"copyright (?:19|20)\d\d",
    "rights_reserved": r"all rights reserved",
    "public_domain": r"(?:released|dedicated|placed|is) (?:in|into|to) the public domain",
    "unlicense": r"this is free and unencumbered software",
    "mit_permission": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit_notice": r"the above copyright notice and this permission notice shall be included in all copies",
    "json_good_not_evil": r"the software shall be used for good not evil",
    "isc_permission": r"permission to use copy modify and (?:or )?distribute this software for any purpose",
    "isc_notice": r"provided that the above copyright notice and this permission notice appear in all copies",
    "bsd_permission": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": r"redistributions of source code must retain the above copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": r"be used to endorse or promote products derived from this software",
    "zlib_permission": r"permission is granted to anyone to use this software for any purpose including commercial",
    "zlib_origin": r"the origin of this software must not be misrepresented",
    "boost_permission": r"permission is hereby granted free of charge to any person or organization obtaining a copy",
    "boost_notice": r"the copyright notices in the software and this entire statement",
    "as_is": r"software is provided (?:by .{0,100}? )?as is",
    "no_liability": r"in no event (?:shall|will) .{0,100}? be (?:held )?liable",
    "apache_copy": r"you may obtain a copy of the license at",
    "apache_as_is": r"software distributed under the license is distributed on an as is basis",
    "apache_see": r"see the license for the specific language governing permissions",
    "gnu_later": r"or (?:at your option )?(?:any later version|later)",
    "gnu_no_warranty": r"distributed in the hope that it will be useful but without any warranty",
    "gnu_copy": r"you should have received a copy of the gnu",
    "apache_title": _title("apache license"),
    "gpl_title": _title("gnu general public license"),
    "lgpl_title": _title("gnu (?:lesser|library) general public license"),
    "agpl_title": _title("gnu affero general public license"),
    "gfdl_title": _title("gnu free documentation license"),
    "mit": _grant_pattern(r"mit|expat license"),
    "isc": _grant_pattern(r"isc"),
    "zlib": _grant_pattern(r"zlib"),
    "unlicense_name": _grant_pattern(r"unlicense"),
    "bsd_2": _grant_pattern(r"bsd 2 clause|(?:2 clause|two clause|simplified) bsd"),
    "bsd_3": _grant_pattern(
        r"bsd 3 clause|(?:3 clause|three clause|new|modified|revised) bsd"
    ),
    "bsd": _grant_pattern(r"bsd (?:style )?license"),
    "apache": _grant_pattern(r"apache(?: software)?(?: license)?"),
    "boost": _grant_pattern(r"boost software license"),
    "mozilla": _grant_pattern(r"mozilla public license|mpl"),
    "eclipse": _grant_pattern(r"eclipse public license|epl"),
    "open_database": _grant_pattern(r"open database license|odbl"),
    "gpl": _gnu_pattern("general public license", "gpl"),
    "lgpl": _gnu_pattern("(?:lesser|library) general public license", "lgpl"),
    "agpl": _gnu_pattern("affero general public license", "agpl"),
    "gfdl": _gnu_pattern("free documentation license", "gfdl"),
    "cc0": r"(?:cc0|creative commons zero|creativecommons org publicdomain zero)(?: (\d\.\d))?",
    "cc_by": _creative_commons_pattern(),
    "cc_by_sa": _creative_commons_pattern("sa"),
    "cc_by_nd": _creative_commons_pattern("nd"),
    "cc_by_nc": _creative_commons_pattern("nc"),
    "cc_by_nc_sa": _creative_commons_pattern("nc", "sa"),
    "cc_by_nc_nd": _creative_commons_pattern("nc", "nd"),
}


class LicenseRule(NamedTuple):
    """Maps a sequence of sentence IDs to a licence. ``{}`` is a placeholder for the version in the first sentence."""

    license: str
    category: str
    sentences: str


_GNU_LICENCES = ("gpl", "lgpl", "agpl", "gfdl")

# Order matters: a rule consumes the sentences it matches, so a licence must precede any licence it extends.
RULES = (
    LicenseRule("JSON", "restricted", "mit_permission mit_notice json_good_not_evil"),
    LicenseRule("MIT", "permissive", "mit_permission mit_notice"),
    LicenseRule("MIT-0", "permissive", "mit_permission as_is"),
    LicenseRule("MIT", "permissive", "mit"),
    LicenseRule("ISC", "permissive", "isc_permission isc_notice"),
    LicenseRule("0BSD", "permissive", "isc_permission as_is"),
    LicenseRule("ISC", "permissive", "isc"),
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "bsd_permission bsd_source bsd_binary bsd_advertising bsd_endorsement",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "bsd_permission bsd_source bsd_binary bsd_endorsement",
    ),
    LicenseRule("BSD-2-Clause", "permissive", "bsd_permission bsd_source bsd_binary"),
    LicenseRule("BSD-3-Clause", "permissive", "bsd_3"),
    LicenseRule("BSD-2-Clause", "permissive", "bsd_2"),
    LicenseRule("BSD", "permissive", "bsd"),
    LicenseRule("Apache{}", "permissive", "apache"),
    LicenseRule("Apache{}", "permissive", "apache_title"),
    LicenseRule("BSL-1.0", "permissive", "boost_permission boost_notice"),
    LicenseRule("BSL{}", "permissive", "boost"),
    LicenseRule("Zlib", "permissive", "zlib_permission zlib_origin"),
    LicenseRule("Zlib", "permissive", "zlib"),
    LicenseRule("MPL{}", "share_alike", "mozilla"),
    LicenseRule("EPL{}", "share_alike", "eclipse"),
    LicenseRule("ODbL{}", "share_alike", "open_database"),
    *(
        LicenseRule(name.upper() + "{}-or-later", "share_alike", f"{name} gnu_later")
        for name in _GNU_LICENCES
    ),
    *(LicenseRule(name.upper() + "{}", "share_alike", name) for name in _GNU_LICENCES),
    *(
        LicenseRule(name.upper() + "{}", "share_alike", f"{name}_title")
        for name in _GNU_LICENCES
    ),
    LicenseRule("CC-BY{}", "permissive", "cc_by"),
    LicenseRule("CC-BY-SA{}", "share_alike", "cc_by_sa"),
    LicenseRule("CC-BY-ND{}", "restricted", "cc_by_nd"),
    LicenseRule("CC-BY-NC{}", "restricted", "cc_by_nc"),
    LicenseRule("CC-BY-NC-SA{}", "restricted", "cc_by_nc_sa"),
    LicenseRule("CC-BY-NC-ND{}", "restricted", "cc_by_nc_nd"),
    LicenseRule("CC0-1.0", "public_domain", "cc0"),
    LicenseRule("Unlicense", "public_domain", "unlicense public_domain"),
    LicenseRule("Unlicense", "public_domain", "unlicense_name"),
    LicenseRule("Public-Domain", "public_domain", "public_domain"),
    LicenseRule("All-Rights-Reserved", "proprietary", "rights_reserved"),
)
