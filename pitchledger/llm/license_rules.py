"""Sentence patterns for well-known licence notices, and the rules that map sentence sequences to licences."""

from __future__ import annotations

# Prefilter: a sentence without any of these terms is not about licensing. Must be valid in both RE2 and Python.
LEGAL_TERMS = (
    r"(?i)licen[sc]|copyright|©|\(c\)|reserved|warrant|redistribut|permission|public[\W_]+domain"
    r"|creative[\W_]*commons|\bcc[\W_]*(?:by\b|0)|gpl|\bmpl|apache|\bbsd|under[\W_]+(?:the[\W_]+)?mit\b|advertising"
    r"|proprietary|commercial[\W_]+(?:use|purposes)"
)

# Normalise equivalent phrases. Applied in order, after a sentence is reduced to lower-case words and version numbers.
PHRASE_REPLACEMENTS = (
    (r"licenc", "licens"),
    (r"\b(?:gnu )?(?:lesser|library) general public license", "lgpl"),
    (r"\b(?:gnu )?affero general public license", "agpl"),
    (r"\b(?:gnu )?general public license", "gpl"),
    (r"\b(?:gnu )?free documentation license", "gfdl"),
    (r"\b(?:gnu )?([al]?gpl)(?=v?\d)", r"\1 "),
    (r"\bgnu (?=[al]?gpl)", ""),
    (r"\bmozilla public license", "mpl"),
    (r"\beclipse public license", "epl"),
    (r"\bcommon development and distribution license(?: cddl)?", "cddl"),
    (r"\beuropean union public license(?: eupl)?", "eupl"),
    (r"\bapache (?:software )?license", "apache"),
    (r"\bboost software license", "boost"),
    (r"\bcreative commons", "cc"),
    (r"\bcc attribution", "cc by"),
    (r"\bcc (?:zero|0|cc0)\b", "cc0"),
    (r"\bnon ?commercial", "nc"),
    (r"\bshare ?alike", "sa"),
    (r"\bno ?deriv(?:s|atives|ative works)\b", "nd"),
    (r"\b(?:bsd ([234])(?: clause)?|([234]) clause bsd)\b", r"bsd\1\2"),
    (r"\b(?:new|modified|revised|three clause) bsd", "bsd3"),
    (r"\b(?:simplified|two clause) bsd", "bsd2"),
    (r"\b(?:zero clause bsd|bsd zero clause)", "0bsd"),
    (r"\bpython software foundation license", "psf license"),
    (r"\b(?:either )?(?:version |v ?)(?=\d)", ""),
    (r"(?<![\w.])(\d)(?![\w.])", r"\1.0"),
    (r"\bor (?:at your option )?(?:any )?(?:later|newer)(?: version)?", "or later"),
    (r" as published by the free software foundation(?: inc)?", ""),
    (r"(?<=\d\.\d) of the license", ""),
    (
        r"(\d\.\d(?: or later)?) of the ([al]?gpl|gfdl|mpl|epl|cddl|eupl|apache)\b",
        r"\2 \1",
    ),
    (
        r"\b(?:is|are) ((?:mit|isc|bsd|[al]?gpl|mpl|apache)[\d. ]*) licensed\b",
        r"is licensed under \1",
    ),
)

# Grant grammar, matched against normalised text: GRANT followed by licence names separated by a CONJUNCTION, each
# between a NAME_PREFIX and a NAME_SUFFIX.
GRANT = (
    r"(?:(?P<licensed>licensed|released)|distributed|published|available|provided|offered|used|licenses this file"
    r"|redistribute it and or modify it|copy distribute and or modify this document"
    r"|you (?:may|can) (?:\w+ ){0,4}(?:re)?distribute (?:it|this \w+))"
    r"(?: to you| freely| only| solely| either| both)* under"
    r"|(?:covered|governed) (?:by|under)|(?:is|are) subject to|(?:but|except) (?:rather |only )?under"
)
NAME_PREFIX = r"(?: (?:the|an?|either|both|one|any|of|terms and conditions|terms|following licenses))*"
CONJUNCTION = r"(?: (?:and|or|plus|as well as|also|alternatively|under|at your option))"
NAME_SUFFIX = r"(?: licenses?| international| only)*"

# Licence names that a grant may list. Each match produces the sentence identifier "<key>Grant".
NAMES = {
    "MIT": r"(?:mit|expat)(?: style)?",
    "ISC": r"isc",
    "BSD": r"bsd(?P<clauses>\d)",
    "AnyBSD": r"bsd(?: style| like)?",
    "ZeroBSD": r"0bsd",
    "Python": r"psf(?: license 2\.0)?",
    "Zlib": r"zlib",
    "Boost": r"boost(?: 1\.0)?",
    "Artistic": r"artistic license(?: (?P<version>\d\.\d))?",
    "Apache": r"apache(?: (?P<version>\d\.\d))?",
    "GNU": r"(?P<family>[al]?gpl|gfdl)(?: (?P=family))?(?: (?P<version>\d\.\d)(?P<later> or later)?)?",
    "MPL": r"mpl(?: mpl)?(?: (?P<version>\d\.\d))?",
    "Other": r"(?P<family>epl|cddl|eupl)(?: (?P<version>\d\.\d))?",
    "CC": r"cc (?P<terms>by(?: nc)?(?: sa| nd)?)(?: license)?(?: (?P<version>\d\.\d))?",
    "CC0": r"cc0(?: 1\.0)?",
    "Unlicense": r"unlicense",
    "Proprietary": r"proprietary",
    "Unlisted": r"(?:(?!(?:th\w+|same|such|its|and|or|in|to|for|see|file|licenses?)\b)[\w.]+ ){1,5}license",
}

# The next three patterns match the raw sentence. Grants are ignored from a negation or hedge word until the next clause.
# Commas and "and" do not end the scope of a negated subject, since they may be part of that subject.
NEGATION = (
    r"(?i:\b(?P<subject>no(?![\s-]*(?:deriv|charge|cost|warrant|fee|\d))|none|neither|nothing)\b"
    r"|\b(?:not(?!\s+(?:only|limited))|cannot|never|nor|prohibited|forbidden|whether|would|could|were\s+it"
    r"|if(?=\s+(?:it|th\w+)\b)|formerly|previously|used\s+to\s+be|other\s+software\s+that"
    r"|illegal|unlawful|unlike|(?:will|might|should|going\s+to)\s+be\s+(?:re)?(?:licen[sc]ed|leased))\b|n['’]t\b)"
)
NEW_STATEMENT = (
    r"[;:]|(?i:\b(?:but|however|although|whereas|instead|because|except(?=\s+under))\b)"
    r"|\n[^\w\n]*(?=(?:Licen[sc]ed?|Released|Distributed|This)\b)|(?i:(?:,|\band)\s+(?:it|this|they|we|you)\b)"
)
NEW_CLAUSE = (
    rf"{NEW_STATEMENT}|(?i:\band\s+(?:is|are)\b|(?:,\s+(?!(?:that|which|and|or)\b)\w+|\band\s+(?:the|all|its|our))"
    r"(?=(?:\s+(?:\w+|\([^()]*\))){0,3}\s+(?:is|are)\b))"
)

# Sentence patterns by identifier. Named groups supply the parameters for a rule's name template. Identifiers ending in
# "Title" match the heading of a full licence text, and those ending in "Permission" match its opening sentence.
SENTENCES = {
    "Copyright": r"(?:copyright (?:c )?|^c )\d{4}",
    "AllRightsReserved": r"all rights reserved",
    "MITPermission": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "MITKeepNotice": r"the above copyright notice and this permission notice shall be included in all copies",
    "MITNoWarranty": r"the software is provided as is without warranty of any kind",
    "ISCPermission": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or",
    "ISCKeepNotice": r"provided that the above copyright notice and this permission notice appear in all copies",
    "ISCNoWarranty": r"the software is provided as is and the authors? disclaims? all warranties",
    "BSDPermission": r"redistribution and use in source and binary forms with or without modification are permitted",
    "BSDSource": r"redistributions of source code must retain the above copyright notice",
    "BSDBinary": r"redistributions in binary form must reproduce the above copyright notice",
    "BSDAdvertising": r"all advertising materials mentioning features or use of this software must display",
    "BSDNoEndorsement": r"be used to endorse or promote products derived from this software",
    "BSDProvider": r"this software is provided by",
    "BSDNoWarranty": r"as is and any express(?:ed)? or implied warranties",
    "ZlibNoWarranty": r"this software is provided as is without any express or implied warranty",
    "ZlibPermission": r"permission is granted to anyone to use this software for any purpose including commercial",
    "BoostTitle": r"^boost 1\.0 august",
    "ArtisticTitle": r"^the artistic license(?: (?P<version>\d\.\d))?$",
    "ApacheTitle": r"^apache (?P<version>2\.0) january 2004",
    "ApacheCompliance": r"you may not use this file except in compliance with the license",
    "ApacheCopy": r"you may obtain a copy of the license at",
    "ApacheNoWarranty": r"software distributed under the license is distributed on an as is basis",
    "ApacheSeeLicense": r"see the license for the specific language governing permissions",
    "GNUTitle": r"(?P<family>[al]?gpl|gfdl) (?P<version>\d\.\d) (?:[\d.]+ )?[a-z]+ \d{4}",
    "GNUVerbatim": r"everyone is permitted to copy and distribute verbatim copies of this license document",
    "GNUHowToApply": r"it is safest to attach them to the start of each source file",
    "GNUNoWarranty": r"is distributed in the hope that it will be useful but without any warranty",
    "GNUSeeLicense": r"see the [al]?gpl for more details",
    "GNUCopy": r"you should have received a copy of the [al]?gpl",
    "GFDLHowToApply": r"to use this license in a document you have written",
    "MPLTitle": r"^mpl (?P<version>\d\.\d)$",
    "MPLAlternative": r"a recipient may use your version of this file under either the mpl or",
    "MPLCopy": r"if a copy of the mpl was not distributed with this file",
    "OtherTitle": r"^(?P<family>epl|cddl|eupl) (?P<version>\d\.\d)$",
    "HPNDPermission": r"permission to use copy modify and distribute this software and its documentation for any",
    "PythonPermission": r"(?:psf|cnri|beopen) hereby grants licensee a non ?exclusive royalty free world wide.*",
    "Restriction": r"commons clause|for nc (?:use|purposes) only|not for commercial use",
    "ProprietaryGrant": r"this \w+ is proprietary|proprietary and confidential",
    "UnlicenseGrant": r"this is free and unencumbered software released into the public domain",
    "PublicDomain": r"(?:released into|dedicated to|placed in(?:to)?|work is in) the public domain",
}

# Reported when a grant names a licence that has no rule, or when a text starts like a known licence and then diverges.
UNKNOWN_LICENSE = "LicenseRef-Unknown"

# SPDX-style licence name templates and their sentence sequences. "?" marks an optional sentence, and "..." allows other
# sentences of the same full text before it. Rules are applied in order and consume the sentences they match, so a notice
# is not also reported as a shorter licence that it contains, nor a full text as the sample notice in its appendix.
RULES = (
    (
        "{family} {version}",
        "GNUTitle Copyright? GNUVerbatim ...GNUHowToApply ...GNUCopy",
    ),
    (
        "{family} {version}",
        "GNUTitle Copyright? GNUVerbatim ...GFDLHowToApply ...GNUGrant",
    ),
    ("{family} {version}", "GNUTitle Copyright? GNUVerbatim"),
    ("MPL {version}", "MPLTitle ...MPLAlternative"),
    ("MPL {version}", "MPLTitle"),
    ("Apache {version}", "ApacheTitle"),
    ("Artistic {version}", "ArtisticTitle"),
    ("BSL-1.0", "BoostTitle"),
    ("{family} {version}", "OtherTitle"),
    ("{tag}", "SPDXTag"),
    (
        "BSD-4-Clause",
        "BSDPermission BSDSource BSDBinary BSDAdvertising BSDNoEndorsement BSDProvider? BSDNoWarranty",
    ),
    (
        "BSD-3-Clause",
        "BSDPermission BSDSource BSDBinary BSDNoEndorsement BSDProvider? BSDNoWarranty",
    ),
    ("BSD-2-Clause", "BSDPermission BSDSource BSDBinary BSDProvider? BSDNoWarranty"),
    ("MIT", "MITPermission MITKeepNotice MITNoWarranty?"),
    ("MIT-0", "MITPermission MITNoWarranty"),
    ("ISC", "ISCPermission ISCKeepNotice ISCNoWarranty?"),
    ("0BSD", "ISCPermission ISCNoWarranty"),
    ("Zlib", "ZlibNoWarranty ZlibPermission"),
    ("HPND", "HPNDPermission"),
    ("Python-2.0", "PythonPermission"),
    (UNKNOWN_LICENSE, "BSDPermission"),
    (UNKNOWN_LICENSE, "MITPermission"),
    (
        "Apache {version}",
        "ApacheGrant ApacheCompliance? ApacheCopy? ApacheNoWarranty? ApacheSeeLicense?",
    ),
    ("{family} {version} {later}", "GNUGrant GNUNoWarranty? GNUSeeLicense? GNUCopy?"),
    ("MPL {version}", "MPLGrant MPLCopy?"),
    ("BSD {clauses} Clause", "BSDGrant"),
    ("BSD", "AnyBSDGrant"),
    ("0BSD", "ZeroBSDGrant"),
    ("Python-2.0", "PythonGrant"),
    ("MIT", "MITGrant"),
    ("ISC", "ISCGrant"),
    ("Zlib", "ZlibGrant"),
    ("BSL-1.0", "BoostGrant"),
    ("Artistic {version}", "ArtisticGrant"),
    ("{family} {version}", "OtherGrant"),
    ("CC {terms} {version}", "CCGrant"),
    ("CC0-1.0", "CC0Grant"),
    ("Unlicense", "UnlicenseGrant"),
    (UNKNOWN_LICENSE, "UnlistedGrant"),
    ("LicenseRef-Non-Commercial", "Restriction"),
    ("LicenseRef-Proprietary", "ProprietaryGrant"),
    ("LicenseRef-Public-Domain", "PublicDomain"),
    ("LicenseRef-All-Rights-Reserved", "AllRightsReserved"),
)

# Licence kinds from most to least restrictive, each with a pattern for its unversioned licence names. Unmatched names are
# "unknown", which ranks above "permissive" because they may forbid what an accompanying permissive licence allows.
KINDS = {
    "proprietary": r"LicenseRef-All-Rights-Reserved|LicenseRef-Proprietary",
    "restricted": r"CC-BY-N[CD].*|LicenseRef-Non-Commercial",
    "copyleft": r"[AL]?GPL|GFDL|MPL|EPL|CDDL|EUPL|Artistic|CC-BY-SA",
    "unknown": None,
    "permissive": r"MIT|ISC|0BSD|BSD(?:-\d-Clause)?|Zlib|BSL-1\.0|Apache|CC-BY|HPND|Python|PSF",
    "public_domain": r"CC0|Unlicense|LicenseRef-Public-Domain",
}
VERSION = r"(?:-[\d.]+)?(?:-only|-or-later|\+)?"
