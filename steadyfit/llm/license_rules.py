"""License detection signatures, each with a label, prefilter keywords and a regex pattern.

Patterns run on normalized text (lowercase words separated by single spaces), so "v2.0" becomes
`v2 0`. They match whole words, and every match must contain one of the rule's keywords.
"""

from typing import NamedTuple


class Signature(NamedTuple):
    """A license detection rule. `priority` (at most 100) also serves as the match confidence.

    Matches from a pinned rule are never suppressed.
    """

    label: str
    keywords: str
    pattern: str
    priority: int
    is_pinned: bool = False


LIC = "licen[sc]e"
VERSION_PREFIX = "(?:version |ver |v ?)?"
ATTACHED_VERSION_PREFIX = f"(?:v| {VERSION_PREFIX})?"
GPL = f"(?:gnu )?general public {LIC}"
FSF = f"(?: as published by the free software foundation)?(?: either)? {VERSION_PREFIX}"
OR_LATER = f"(?: of the {LIC})? or (?:at your option )?(?:any )?later(?: version)?"
CC = "creative commons attribution"
NC = "non ?commercial"
ND = "no ?deriv(?:s|atives|ative works)"
SA = "share ?alike"
CC_URL = "creativecommons org licenses"
OSI_URL = f"opensource org {LIC}s?"
SPDX = "spdx license identifier"

# These three phrases are always reported, regardless of overlapping matches.
_PINNED_RULES = [
    ("mit", "mit", "under the mit license"),
    ("apache-2", "apache", "apache license version 2"),
    ("cc-by-nc", "nc", "cc by nc"),
]

# Statements that a license does not apply. These take priority over the license name they contain.
_NEGATION_RULES = [
    (
        "not-public-domain",
        "domain",
        "not (?:in|part of|released into) the public domain",
    ),
    ("not-open-source", "source", "(?:is|are) not (?:free or )?open source"),
    ("unlicensed", "granted", f"no {LIC} is granted"),
    (
        "not-gpl",
        "gpl",
        "not (?:licen[sc]ed|released|covered) (?:under|by) the (?:gnu )?gpl",
    ),
]

# SPDX identifiers and license URLs.
_TAG_RULES = [
    ("mit-0", "spdx", f"{SPDX} mit 0"),
    ("mit", "spdx", f"{SPDX} mit"),
    ("apache-2", "spdx", f"{SPDX} apache 2 0"),
    ("gpl-2-or-later", "spdx", f"{SPDX} gpl 2 0 or later"),
    ("gpl-2", "spdx", f"{SPDX} gpl 2 0(?: only)?"),
    ("gpl-3-or-later", "spdx", f"{SPDX} gpl 3 0 or later"),
    ("gpl-3", "spdx", f"{SPDX} gpl 3 0(?: only)?"),
    ("lgpl-2.1", "spdx", f"{SPDX} lgpl 2 1"),
    ("lgpl-3", "spdx", f"{SPDX} lgpl 3 0"),
    ("agpl-3", "spdx", f"{SPDX} agpl 3 0"),
    ("bsd-2-clause", "spdx", f"{SPDX} bsd 2 clause"),
    ("bsd-3-clause", "spdx", f"{SPDX} bsd 3 clause"),
    ("0bsd", "spdx", f"{SPDX} 0bsd"),
    ("mpl-2", "spdx", f"{SPDX} mpl 2 0"),
    ("epl-2", "spdx", f"{SPDX} epl 2 0"),
    ("isc", "spdx", f"{SPDX} isc"),
    ("zlib", "spdx", f"{SPDX} zlib"),
    ("bsl-1", "spdx", f"{SPDX} bsl 1 0"),
    ("busl-1.1", "spdx", f"{SPDX} busl 1 1"),
    ("unlicense", "spdx", f"{SPDX} unlicense"),
    ("unlicensed", "spdx", f"{SPDX} unlicensed"),
    ("cc0", "spdx", f"{SPDX} cc0 1 0"),
    ("apache-2", "apache", "apache org licenses license 2 0"),
    ("apache-1.1", "apache", "apache org licenses license 1 1"),
    ("mit", "opensource", f"{OSI_URL} mit"),
    ("mit", "mit", "mit license org"),
    ("bsd-2-clause", "opensource", f"{OSI_URL} bsd 2 clause"),
    ("bsd-3-clause", "opensource", f"{OSI_URL} bsd 3 clause"),
    ("isc", "opensource", f"{OSI_URL} isc"),
    ("gpl-2", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3", "gnu", "gnu org licenses gpl 3 0"),
    ("lgpl-2.1", "gnu", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3", "gnu", "gnu org licenses lgpl 3 0"),
    ("agpl-3", "gnu", "gnu org licenses agpl(?: 3 0)?"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("mpl-2", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1", "eclipse", "eclipse org legal epl v10"),
    ("epl-2", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1", "boost", "boost org license 1 0"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
    ("ofl", "ofl", "scripts sil org ofl"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
    ("cc-by-nc-nd", "creativecommons", f"{CC_URL} by (?:nc nd|nd nc)"),
    ("cc-by-nc-sa", "creativecommons", f"{CC_URL} by nc sa"),
    ("cc-by-nc", "creativecommons", f"{CC_URL} by nc"),
    ("cc-by-nd", "creativecommons", f"{CC_URL} by nd"),
    ("cc-by-sa", "creativecommons", f"{CC_URL} by sa"),
    ("cc-by", "creativecommons", f"{CC_URL} by"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
]

# Excerpts from the license texts.
_LICENSE_TEXT_RULES = [
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    ("mit", "substantial", "shall be included in all copies or substantial portions"),
    ("x11", "consortium", "the name of the x consortium shall not be used"),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "bsl-1",
        "hereby",
        "hereby granted free of charge to any person or organization obtaining",
    ),
    ("ncsa", "deal", "to deal with the software without restriction"),
    (
        "isc",
        "fee",
        "for any purpose with or without fee is hereby granted provided that",
    ),
    ("0bsd", "fee", "with or without fee is hereby granted the software is provided"),
    (
        "hpnd",
        "fee",
        "its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "postgresql",
        "fee",
        "without fee and without a written agreement is hereby granted",
    ),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    (
        "bsd-3-clause",
        "endorse",
        r"neither the name of (?:\S+ ){1,24}may be used to endorse",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use",
    ),
    (
        "bsd-3-clause-clear",
        "patent",
        f"no express or implied {LIC}s to any party s patent rights",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "apache-2",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "apache-2",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    (
        "apache-1.1",
        "apache",
        "includes software developed by the apache software foundation",
    ),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    (
        "ssleay",
        "cryptographic",
        "includes cryptographic software written by eric young",
    ),
    ("php", "php", "this product includes php software freely available"),
    (
        "gpl-3",
        "copyleft",
        f"{GPL} is a free copyleft {LIC} for software and other kinds of works",
    ),
    (
        "agpl-3",
        "cooperation",
        "cooperation with the community in the case of network server",
    ),
    (
        "classpath-exception",
        "linking",
        "linking this library statically or dynamically with other",
    ),
    ("mpl-2", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("gfdl", "invariant", "with no invariant sections no front cover texts"),
    ("artistic", "semblance", "maintains some semblance of artistic control"),
    (
        "unlicense",
        "unencumbered",
        "unencumbered software released into the public domain",
    ),
    ("cc0", "waived", "has waived all copyright and related or neighbou?ring rights"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    ("ofl", "font", "neither the font software nor any of its individual components"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright",
    ),
    ("fsful", "unlimited", "gives unlimited permission to copy (?:and or )?distribute"),
    (
        "fair",
        "instrument",
        "usage of the works is permitted provided that this instrument",
    ),
    ("gutenberg", "ebook", "this ebook is for the use of anyone anywhere"),
]

# License names with an explicit version or variant.
_EXACT_NAME_RULES = [
    ("agpl-3", "affero", f"(?:gnu )?affero {GPL}{FSF}3(?: 0)?(?:{OR_LATER})?"),
    ("agpl-1", "affero", f"affero {GPL}{FSF}1(?: 0)?"),
    ("agpl-3", "agpl agplv3 agpl3", f"agpl{ATTACHED_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-3", "lesser", f"(?:gnu )?lesser {GPL}{FSF}3(?: 0)?(?:{OR_LATER})?"),
    ("lgpl-2.1", "lesser", f"(?:gnu )?lesser {GPL}{FSF}2 1(?:{OR_LATER})?"),
    (
        "lgpl-2",
        "library lesser",
        f"(?:gnu )?(?:library|lesser) {GPL}{FSF}2(?: 0)?(?:{OR_LATER})?",
    ),
    ("lgpl-3", "lgpl lgplv3 lgpl3", f"lgpl{ATTACHED_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-2.1", "lgpl lgplv2 lgpl2", f"lgpl{ATTACHED_VERSION_PREFIX}2 1"),
    ("lgpl-2", "lgpl lgplv2 lgpl2", f"lgpl{ATTACHED_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-3-or-later", "general", f"{GPL}{FSF}3(?: 0)?{OR_LATER}"),
    ("gpl-2-or-later", "general", f"{GPL}{FSF}2(?: 0)?{OR_LATER}"),
    ("gpl-3", "general", f"{GPL}{FSF}3(?: 0)?"),
    ("gpl-2", "general", f"{GPL}{FSF}2(?: 0)?"),
    ("gpl-1", "general", f"{GPL}{FSF}1(?: 0)?"),
    ("gpl-3", "general", f"version 3 of the {GPL}"),
    ("gpl-2", "general", f"version 2 of the {GPL}"),
    (
        "gpl-3-or-later",
        "gpl gplv3 gpl3",
        f"gpl{ATTACHED_VERSION_PREFIX}3(?: 0)?{OR_LATER}",
    ),
    (
        "gpl-2-or-later",
        "gpl gplv2 gpl2",
        f"gpl{ATTACHED_VERSION_PREFIX}2(?: 0)?{OR_LATER}",
    ),
    ("gpl-3", "gpl gplv3 gpl3", f"gpl{ATTACHED_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-2", "gpl gplv2 gpl2", f"gpl{ATTACHED_VERSION_PREFIX}2(?: 0)?"),
    (
        "gfdl-1.3",
        "documentation gfdl",
        f"(?:free documentation {LIC}|gfdl) {VERSION_PREFIX}1 3",
    ),
    (
        "gfdl-1.2",
        "documentation gfdl",
        f"(?:free documentation {LIC}|gfdl) {VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.1",
        "documentation gfdl",
        f"(?:free documentation {LIC}|gfdl) {VERSION_PREFIX}1 1",
    ),
    (
        "apache-2",
        "apache",
        f"apache (?:software |public )?{LIC} {VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-2", "apache", f"apache {VERSION_PREFIX}2(?: 0)? {LIC}d?"),
    ("apache-2", "apache", f"(?:under(?: the)?|{LIC}) apache {VERSION_PREFIX}2 0"),
    ("apache-1.1", "apache", f"apache (?:software )?{LIC} {VERSION_PREFIX}1 1"),
    ("apache-1", "apache", f"apache (?:software )?{LIC} {VERSION_PREFIX}1 0"),
    ("mit-0", "mit", f"mit (?:no attribution|0 {LIC})"),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd (?:4|four) clause|(?:(?:4|four) clause|original) bsd {LIC}",
    ),
    ("bsd-3-clause", "bsd", "bsd (?:3|three) clause|(?:3|three) clause bsd"),
    ("bsd-3-clause", "bsd", f"(?:new|revised|modified) bsd {LIC}"),
    ("bsd-2-clause", "bsd", "bsd (?:2|two) clause|(?:2|two) clause bsd"),
    ("bsd-2-clause", "bsd freebsd", f"(?:simplified bsd|freebsd) {LIC}"),
    ("0bsd", "bsd 0bsd", "0bsd|bsd zero clause|zero clause bsd"),
    ("mpl-2", "mozilla mpl", f"(?:mozilla public {LIC}|mpl) {VERSION_PREFIX}2(?: 0)?"),
    ("mpl-1.1", "mozilla mpl", f"(?:mozilla public {LIC}|mpl) {VERSION_PREFIX}1 1"),
    ("mpl-1", "mozilla mpl", f"(?:mozilla public {LIC}|mpl) {VERSION_PREFIX}1 0"),
    ("epl-2", "eclipse epl", f"(?:eclipse public {LIC}|epl) {VERSION_PREFIX}2 0"),
    ("epl-1", "eclipse epl", f"(?:eclipse public {LIC}|epl) {VERSION_PREFIX}1 0"),
    (
        "cddl-1.1",
        "distribution cddl",
        f"(?:development and distribution {LIC}|cddl) {VERSION_PREFIX}1 1",
    ),
    (
        "cddl-1",
        "distribution cddl",
        f"(?:development and distribution {LIC}|cddl) {VERSION_PREFIX}1 0",
    ),
    (
        "eupl-1.2",
        "european eupl",
        f"(?:european union public {LIC}|eupl) {VERSION_PREFIX}1 2",
    ),
    (
        "eupl-1.1",
        "european eupl",
        f"(?:european union public {LIC}|eupl) {VERSION_PREFIX}1 1",
    ),
    ("artistic-2", "artistic", f"artistic {LIC} {VERSION_PREFIX}2(?: 0)?"),
    ("artistic-1", "artistic", f"artistic {LIC} {VERSION_PREFIX}1(?: 0)?"),
    ("afl-3", "academic afl", f"(?:academic free {LIC}|afl) {VERSION_PREFIX}3 0"),
    ("afl-2.1", "academic afl", f"(?:academic free {LIC}|afl) {VERSION_PREFIX}2 1"),
    ("osl-3", "software osl", f"(?:open software {LIC}|osl) {VERSION_PREFIX}3 0"),
    ("ecl-2", "educational", f"educational community {LIC} {VERSION_PREFIX}2(?: 0)?"),
    ("apsl-2", "apple", f"apple public source {LIC} {VERSION_PREFIX}2(?: 0)?"),
    ("zpl-2.1", "zope zpl", f"(?:zope public {LIC}|zpl) {VERSION_PREFIX}2 1"),
    (
        "lppl-1.3",
        "latex lppl",
        f"(?:latex project public {LIC}|lppl) {VERSION_PREFIX}1 3[abc]?",
    ),
    ("ofl-1.1", "font ofl", f"(?:open font {LIC}|ofl) {VERSION_PREFIX}1 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("cecill-2", "cecill", f"cecill (?:{LIC} )?{VERSION_PREFIX}2"),
    ("busl-1.1", "business", f"business source {LIC} {VERSION_PREFIX}1 1"),
    ("elastic-2", "elastic", f"elastic {LIC} {VERSION_PREFIX}2(?: 0)?"),
    ("mulan-2", "mulan", f"mulan (?:psl|permissive software {LIC}) {VERSION_PREFIX}2"),
    ("cc-by-nc-nd", "attribution", f"(?:creative commons )?attribution {NC} {ND}"),
    ("cc-by-nc-sa", "attribution", f"(?:creative commons )?attribution {NC} {SA}"),
    ("cc-by-nc", "attribution", f"(?:creative commons )?attribution {NC}"),
    ("cc-by-nd", "attribution", f"(?:creative commons )?attribution {ND}"),
    ("cc-by-sa", "attribution", f"(?:creative commons )?attribution {SA}"),
    ("cc-by", "attribution", CC),
    ("cc-by-nc-nd", "nc", "(?:cc|creative commons) by nc nd"),
    ("cc-by-nc-sa", "nc", "(?:cc|creative commons) by nc sa"),
    ("cc-by-nc", "nc", "creative commons by nc"),
    ("cc-by-nd", "cc commons", "(?:cc|creative commons) by nd"),
    ("cc-by-sa", "cc commons", "(?:cc|creative commons) by sa"),
    ("cc-by", "cc commons", f"(?:cc|creative commons) by (?:[1-4] [05]|{LIC})"),
    ("cc0", "cc0 zero", "cc0(?: 1 0)?|(?:cc|creative commons) zero"),
    (
        "cc-by-nc",
        "namensnennung",
        "namensnennung (?:nicht ?kommerziell|keine kommerzielle)",
    ),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nd", "namensnennung", "namensnennung keine ?bearbeitung(?:en)?"),
    (
        "cc-by-nc",
        "commerciale",
        f"(?:{CC}|attribution) pas d(?: |’)utilisation commerciale",
    ),
    (
        "cc-by-sa",
        "partage",
        "(?:creative commons )?attribution partage dans les mêmes conditions",
    ),
    (
        "cc-by-nc",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) no ?comercial",
    ),
    (
        "cc-by-sa",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) compartir ?igual",
    ),
    (
        "cdla-permissive",
        "permissive",
        f"(?:community data {LIC} agreement|cdla) permissive",
    ),
    ("cdla-sharing", "sharing", f"(?:community data {LIC} agreement|cdla) sharing"),
    ("dl-de-by", "datenlizenz", "datenlizenz deutschland (?:– )?namensnennung"),
    ("dl-de-zero", "datenlizenz", "datenlizenz deutschland (?:– )?zero"),
    ("ogl-canada", "canada", f"open government {LIC} (?:– )?canada"),
    ("ogl-uk-3", "government", f"open government {LIC} {VERSION_PREFIX}3(?: 0)?"),
    ("polyform-noncommercial", "polyform", f"polyform {NC}"),
    ("polyform-shield", "polyform", "polyform shield"),
    ("polyform-small-business", "polyform", "polyform small business"),
]

# License names without a version.
_NAME_RULES = [
    ("mit", "mit expat", f"(?:mit|expat) (?:style )?{LIC}d?"),
    ("mit", "mit", f"(?:{LIC}|(?:licen[sc]ed|released) under(?: the)?) mit"),
    ("x11", "x11", f"x11 {LIC}"),
    ("isc", "isc", f"isc {LIC}|{LIC} isc"),
    ("bsd", "bsd", f"bsd (?:style |like )?{LIC}d?"),
    ("apache", "apache", f"apache (?:software )?{LIC}"),
    ("agpl", "affero agpl", f"(?:gnu )?affero (?:{GPL}|gpl)|agpl"),
    ("lgpl", "lesser library lgpl", f"(?:gnu )?(?:lesser|library) (?:{GPL}|gpl)|lgpl"),
    ("gpl", "general", GPL),
    ("gpl", "gpl", f"(?:gnu|under(?: the)?) gpl|gpl {LIC}d?"),
    ("gfdl", "documentation gfdl", f"gnu free documentation {LIC}|gfdl"),
    ("mpl", "mozilla", f"mozilla public {LIC}"),
    ("npl", "netscape", f"netscape public {LIC}"),
    ("epl", "eclipse", f"eclipse public {LIC}"),
    ("edl", "eclipse", f"eclipse distribution {LIC}"),
    ("cpl", "common", f"common public {LIC}"),
    ("cpal", "attribution", f"common public attribution {LIC}"),
    (
        "cddl",
        "distribution cddl",
        f"common development and distribution {LIC}|cddl {LIC}",
    ),
    ("ipl", "ibm", f"ibm public {LIC}"),
    ("spl", "sun", f"sun public {LIC}"),
    ("sissl", "sun", f"sun industry standards source {LIC}"),
    ("eupl", "european eupl", f"european union public {LIC}|eupl"),
    ("cecill", "cecill", f"cecill (?:free software )?{LIC}|{LIC} cecill"),
    (
        "artistic",
        "artistic",
        f"(?:perl|clarified|under the|terms of the) artistic {LIC}",
    ),
    ("perl", "perl", "under the same terms as perl itself"),
    ("ruby", "ruby", f"ruby (?:s )?{LIC}|under the same terms as ruby"),
    ("psf", "python psf", f"(?:python software foundation|psf) {LIC}"),
    ("php", "php", f"php {LIC}"),
    ("zend", "zend", f"zend (?:engine )?{LIC}"),
    ("zpl", "zope", f"zope public {LIC}"),
    ("erlang", "erlang", f"erlang public {LIC}"),
    ("tcl", "tcl", f"tcl (?:tk )?{LIC}"),
    ("vim", "vim", f"vim {LIC}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{LIC}"),
    ("libpng", "libpng", f"libpng {LIC}"),
    ("curl", "curl", f"curl {LIC}"),
    ("openssl", "openssl", f"openssl {LIC}"),
    ("openldap", "openldap", f"openldap public {LIC}"),
    ("postgresql", "postgresql", f"postgresql {LIC}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{LIC}"),
    ("freetype", "freetype", f"freetype (?:project )?{LIC}"),
    ("imagemagick", "imagemagick", f"imagemagick {LIC}"),
    ("icu", "icu", f"icu {LIC}"),
    ("unicode", "unicode", f"unicode (?:inc )?{LIC}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document)(?: and document)?(?: notice and)? {LIC}",
    ),
    ("ncsa", "ncsa", f"ncsa (?:open source )?{LIC}"),
    ("nasa", "nasa", "nasa open source agreement"),
    ("bsl-1", "boost", f"boost software {LIC}"),
    ("afl", "academic", f"academic free {LIC}"),
    ("osl", "software", f"open software {LIC}"),
    ("upl", "permissive", f"universal permissive {LIC}"),
    ("ms-pl", "microsoft ms", f"microsoft (?:public|permissive) {LIC}|ms pl"),
    ("ms-rl", "microsoft ms", f"microsoft reciprocal {LIC}|ms rl"),
    ("apsl", "apple", f"apple public source {LIC}"),
    ("qpl", "q", f"q public {LIC}"),
    ("rpl", "reciprocal", f"reciprocal public {LIC}"),
    ("lucent", "lucent", f"lucent public {LIC}"),
    ("cpol", "project cpol", f"code project open {LIC}|cpol"),
    ("lppl", "latex", f"latex project public {LIC}"),
    ("ofl", "font", f"(?:sil )?open font {LIC}"),
    ("ubuntu-font", "ubuntu", f"ubuntu font {LIC}"),
    ("cern-ohl", "cern", f"cern (?:ohl|open hardware {LIC})"),
    ("solderpad", "solderpad", f"solderpad (?:hardware )?{LIC}"),
    ("blue-oak", "oak", f"blue oak model {LIC}"),
    ("hippocratic", "hippocratic", f"hippocratic {LIC}"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beer beerware", f"beer ?ware {LIC}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("sspl", "server sspl", f"server side public {LIC}|sspl"),
    ("busl", "business", f"business source {LIC}"),
    ("fsl", "functional", f"functional source {LIC}"),
    ("commons-clause", "clause", f"commons clause (?:{LIC}|restriction)"),
    ("openrail", "openrail rail", f"open ?rail m|openrail|rail {LIC}"),
    ("odbl", "database odbl", f"open database {LIC}|odbl"),
    ("odc-by", "commons odc", f"open data commons attribution {LIC}|odc by"),
    ("pddl", "dedication", f"public domain dedication (?:and )?{LIC}"),
    ("ogl", "government", f"open government {LIC}"),
    ("etalab", "ouverte etalab", f"licence ouverte|etalab (?:open )?{LIC}"),
    ("free-art", "art", f"free art {LIC}|licence art libre"),
    ("open-publication", "publication", f"open publication {LIC}"),
    ("open-game", "game", f"open game {LIC}"),
    ("gutenberg", "gutenberg", f"project gutenberg (?:tm )?{LIC}"),
    ("llvm-exception", "llvm", "with llvm exceptions?"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
    ("classpath-exception", "classpath", "classpath exception"),
]

# Notices that grant or reserve rights without naming a license.
_NOTICE_RULES = [
    (
        "creative-commons",
        "commons",
        f"creative commons {LIC}|(?:{LIC}|licencia) creative commons",
    ),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    ("public-domain", "domain", "(?:is|are) in the public domain"),
    ("public-domain", "domain", "public domain (?:mark|dedication)"),
    ("public-domain", "gemeinfrei", "(?:ist|sind) gemeinfrei"),
    ("public-domain", "domaine", "dans le domaine public"),
    ("public-domain", "dominio", "(?:de|en el) dominio público"),
    (
        "us-government",
        "government",
        "work of the (?:united states|u s) (?:federal )?government",
    ),
    ("crown-copyright", "crown", "crown copyright"),
    ("all-rights-reserved", "reserved", "all rights (?:are )?reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "réservés", "tous droits réservés"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("some-rights-reserved", "reserved", "some rights reserved"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {LIC} agreement"),
    ("no-copying", "reproduced", r"no part of this (?:\S+ ){1,3}may be reproduced"),
    (
        "no-copying",
        "prohibited",
        r"unauthori[sz]ed (?:copying|use) (?:\S+ ){0,12}prohibited",
    ),
    (
        "no-copying",
        "redistributed",
        "may not be published broadcast rewritten or redistributed",
    ),
    ("non-commercial", "commercial noncommercial", f"for {NC} (?:use|purposes) only"),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
    (
        "no-model-training",
        "train training",
        "not be used (?:to train|for training) (?:ai|machine)",
    ),
    (
        "mining-reserved",
        "mining",
        "reserved including (?:those|rights) for text and data mining",
    ),
]

_RULES_BY_PRIORITY = {
    100: _TAG_RULES,
    95: _NEGATION_RULES,
    90: _LICENSE_TEXT_RULES,
    80: _EXACT_NAME_RULES,
    60: _NAME_RULES,
    40: _NOTICE_RULES,
}

SIGNATURES = (
    *(Signature(*rule, 80, is_pinned=True) for rule in _PINNED_RULES),
    *(
        Signature(*rule, priority)
        for priority, rules in _RULES_BY_PRIORITY.items()
        for rule in rules
    ),
)
