"""Signature rules that name a text's licenses.

The patterns see lower-case words with single blanks between them: "CC BY-NC
4.0" reads "cc by nc 4 0".  Each license has a keyword that its pattern needs, so
that most patterns are never tried on a text.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """One signature; ``rank`` is its priority, and a proven one is never suppressed."""

    label: str
    keyword: str
    pattern: str
    rank: int
    confidence: float
    proven: bool = False


# Phrases that always count: words that must stand consecutively, and their label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Label, keyword and name of each license.
NAMES = [
    ("0bsd", "0bsd", "0bsd(?: licen[cs]e)?"),
    ("afl-3", "academic free", "academic free licen[cs]e(?: version| v)? ?3(?: 0)?"),
    ("agpl", "affero", "(?:gnu )?affero general public licen[cs]e"),
    ("agpl-3", "affero", "(?:gnu )?affero general public licen[cs]e(?: version| v)? ?v?3(?: 0)?"),
    ("agpl-3", "agpl", "(?:gnu )?agpl(?: version| v)? ?v?3(?: 0)?"),
    ("apache", "apache", "apache (?:software )?licen[cs]e"),
    ("apache-1.1", "apache", "apache (?:software )?licen[cs]e(?: version| v)? ?1 1"),
    ("apache-2", "apache", "apache (?:software )?(?:licen[cs]e )?(?:version |v)?2(?: 0)?(?: licen[cs]e)?"),
    ("apsl-2", "apple public", "apple public source licen[cs]e(?: version)? ?2(?: 0)?"),
    ("artistic", "artistic", "artistic licen[cs]e"),
    ("artistic-2", "artistic", "artistic licen[cs]e(?: version| v)? ?2(?: 0)?"),
    ("beerware", "beerware", "beerware licen[cs]e"),
    ("blueoak-1", "blue oak", "blue oak model licen[cs]e(?: 1 0 0)?"),
    ("boost-1", "boost", "boost software licen[cs]e(?: version)?(?: 1 0)?"),
    ("bsd", "bsd", "bsd(?: style)? licen[cs]e"),
    ("bsd-2-clause", "bsd", "(?:simplified|freebsd|2 clause|two clause) bsd licen[cs]e|bsd 2 clause(?: licen[cs]e)?"),
    ("bsd-3-clause", "bsd", "(?:new|modified|revised|3 clause|three clause) bsd licen[cs]e|bsd 3 clause(?: licen[cs]e)?"),
    ("bsd-4-clause", "bsd", "(?:original|4 clause|four clause) bsd licen[cs]e|bsd 4 clause(?: licen[cs]e)?"),
    ("busl-1.1", "business source", "business source licen[cs]e(?: 1 1)?"),
    ("cc-by", "cc by", "cc by(?: licen[cs]e)?"),
    ("cc-by", "attribution", "creative commons attribution(?: \\d \\d)?(?: international| unported| generic)?(?: licen[cs]e)?"),
    ("cc-by-3", "cc by", "cc by 3 0"),
    ("cc-by-4", "cc by", "cc by 4 0"),
    ("cc-by-nc", "noncommercial", "creative commons attribution noncommercial"),
    ("cc-by-nc", "non commercial", "creative commons attribution non commercial"),
    ("cc-by-nc-3", "cc by nc", "cc by nc 3 0"),
    ("cc-by-nc-4", "cc by nc", "cc by nc 4 0"),
    ("cc-by-nc-nd", "cc by nc nd", "cc by nc nd(?: \\d \\d)?"),
    ("cc-by-nc-nd", "noderiv", "creative commons attribution non ?commercial noderiv(?:ative)?s"),
    ("cc-by-nc-sa", "cc by nc sa", "cc by nc sa(?: \\d \\d)?"),
    ("cc-by-nc-sa", "share", "creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nd", "cc by nd", "cc by nd(?: \\d \\d)?"),
    ("cc-by-nd", "noderiv", "creative commons attribution noderiv(?:ative)?s"),
    ("cc-by-sa", "cc by sa", "cc by sa(?: \\d \\d)?"),
    ("cc-by-sa", "share", "creative commons attribution share ?alike"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc0", "commons zero", "creative commons zero"),
    ("cddl-1", "common development", "common development and distribution licen[cs]e(?: version)?(?: 1 0)?"),
    ("cecill", "cecill", "cecill(?: \\d \\d)?(?: free software)? licen[cs]e"),
    ("cpl-1", "common public", "common public licen[cs]e(?: version)?(?: 1 0)?"),
    ("ecl-2", "educational community", "educational community licen[cs]e(?: version)?(?: 2 0)?"),
    ("elastic-2", "elastic", "elastic licen[cs]e(?: version)?(?: v?2(?: 0)?)?"),
    ("epl", "eclipse", "eclipse public licen[cs]e"),
    ("epl-1", "eclipse", "eclipse public licen[cs]e(?: version| v)? ?1 0"),
    ("epl-2", "eclipse", "eclipse public licen[cs]e(?: version| v)? ?2(?: 0)?"),
    ("eupl", "european union", "european union public licen[cs]e(?: version| v)?(?: \\d \\d)?"),
    ("gfdl", "free documentation", "(?:gnu )?free documentation licen[cs]e(?: version)?(?: 1 \\d)?"),
    ("gpl", "general public", "(?:gnu )?general public licen[cs]e"),
    ("gpl", "gpl", "(?:gnu )?gpl(?: licen[cs]e)?"),
    ("gpl-2", "general public", "(?:gnu )?general public licen[cs]e(?: version| v)? ?v?2(?: 0)?"),
    ("gpl-2", "gpl", "(?:gnu )?gpl(?: version| v)? ?v?2(?: 0)?"),
    ("gpl-3", "general public", "(?:gnu )?general public licen[cs]e(?: version| v)? ?v?3(?: 0)?"),
    ("gpl-3", "gpl", "(?:gnu )?gpl(?: version| v)? ?v?3(?: 0)?"),
    ("hippocratic", "hippocratic", "hippocratic licen[cs]e"),
    ("isc", "isc", "isc licen[cs]e"),
    ("json", "json", "json licen[cs]e"),
    ("lgpl", "lesser general", "(?:gnu )?lesser general public licen[cs]e"),
    ("lgpl", "library general", "(?:gnu )?library general public licen[cs]e"),
    ("lgpl-2.1", "lesser general", "(?:gnu )?lesser general public licen[cs]e(?: version| v)? ?v?2 1"),
    ("lgpl-2.1", "lgpl", "(?:gnu )?lgpl(?: version| v)? ?v?2 1"),
    ("lgpl-3", "lesser general", "(?:gnu )?lesser general public licen[cs]e(?: version| v)? ?v?3(?: 0)?"),
    ("lgpl-3", "lgpl", "(?:gnu )?lgpl(?: version| v)? ?v?3(?: 0)?"),
    ("lppl", "latex project", "latex project public licen[cs]e"),
    ("mit", "mit", "mit (?:x11 )?licen[cs]e"),
    ("mit-0", "mit no", "mit no attribution(?: licen[cs]e)?"),
    ("mpl", "mozilla", "mozilla public licen[cs]e"),
    ("mpl-1.1", "mozilla", "mozilla public licen[cs]e(?: version| v)? ?1 1"),
    ("mpl-2", "mozilla", "mozilla public licen[cs]e(?: version| v)? ?2(?: 0)?"),
    ("ms-pl", "microsoft public", "microsoft public licen[cs]e"),
    ("ms-rl", "microsoft reciprocal", "microsoft reciprocal licen[cs]e"),
    ("mulan-psl-2", "mulan", "mulan permissive software licen[cs]e(?: v?2)?"),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa open source licen[cs]e"),
    ("odbl", "open database", "open (?:data commons open )?database licen[cs]e"),
    ("odc-by", "open data commons", "open data commons attribution licen[cs]e"),
    ("ofl-1.1", "open font", "(?:sil )?open font licen[cs]e(?: version)?(?: 1 1)?"),
    ("openssl", "openssl", "openssl licen[cs]e"),
    ("osl-3", "open software", "open software licen[cs]e(?: version| v)? ?3(?: 0)?"),
    ("php-3", "php", "php licen[cs]e(?: version| v)?(?: 3(?: 0\\d?)?)?"),
    ("polyform-nc", "polyform", "polyform noncommercial licen[cs]e(?: 1 0 0)?"),
    ("postgresql", "postgresql", "postgresql licen[cs]e"),
    ("psf-2", "python software", "python software foundation licen[cs]e(?: version)?(?: 2)?"),
    ("qpl-1", "q public", "q public licen[cs]e"),
    ("sspl-1", "server side", "server side public licen[cs]e(?: version)?(?: v?1)?"),
    ("unlicense", "unlicense", "unlicense"),
    ("vim", "vim", "vim licen[cs]e"),
    ("w3c", "w3c", "w3c software(?: notice and)? licen[cs]e"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("zlib", "zlib", "zlib(?: libpng)? licen[cs]e"),
    ("zpl-2", "zope", "zope public licen[cs]e(?: version| v)?(?: 2 \\d)?"),
]

# Sentences of the licenses' own texts.
TEXTS = [
    ("apache-2", "apache org", "you may obtain a copy of the licen[cs]e at https? www apache org licenses license 2 0"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("cc0", "waives", "waives? all (?:of )?(?:his|her|their) rights? to the work worldwide under copyright law"),
    ("gpl", "free software", "is free software you can redistribute it and or modify it under the terms of the gnu general public licen[cs]e"),
    ("isc", "permission to use", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "permission is hereby", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("proprietary", "all rights reserved", "all rights reserved"),
    ("public-domain", "public domain", "(?:dedicated to|released into|placed in|in) the public domain"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("zlib", "altered source", "altered source versions must be plainly marked as such"),
]

# How a name can stand in a text: what comes before it, the rule's priority and its confidence.
FORMS = [
    ("", 1, 0.6),
    ("(?:licen[cs]ed|released|distributed|published|provided|available|covered) (?:under|by) (?:the )?(?:terms of (?:the )?)?", 2, 0.9),
    ("(?:spdx licen[cs]e identifier|licen[cs]e) ", 3, 0.95),
]


def rules() -> list[Rule]:
    """All rules in order: earlier ones win between equals."""
    found = [Rule(label, phrase, phrase, 1, 0.9, True) for phrase, label in PHRASES.items()]
    found += [Rule(label, keyword, text, 4, 1.0) for label, keyword, text in TEXTS]
    found += [
        Rule(label, keyword, f"{before}(?:{name})", rank, confidence)
        for before, rank, confidence in reversed(FORMS)
        for label, keyword, name in NAMES
    ]
    return found


# Beginnings of words without which no rule can match.
ANCHORS = [" licen", " unlicen", " gpl", " lgpl", " agpl", " cc ", " cc0", " 0bsd", " apache", " bsd", " wtfpl", " mit no",
           " creative commons", " public domain", " permi", " rights", " source"]
