"""Signature rules for licences in text, over lower-case words joined by single spaces."""

from __future__ import annotations

from dataclasses import dataclass

#: Label, the word that must occur for its rules to be tried, and how the licence is named.
LICENSES = (
    ("mit", "mit", r"(?:the )?mit(?: x11| expat)?(?! press)"),
    ("mit-0", "attribution", r"mit no attribution"),
    ("apache-1.1", "apache", r"apache(?: software)?(?: license)?(?: version| v)? 1 1"),
    ("apache-2.0", "apache", r"apache(?: software)?(?: license)?(?: version| v)? 2(?: 0)?"),
    ("lgpl-2.1", "lesser", r"(?:gnu )?lesser general public license(?: version| v)? 2 1"),
    ("lgpl-3.0", "lesser", r"(?:gnu )?lesser general public license(?: version| v)? 3(?: 0)?"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public license"),
    ("lgpl-2.0", "library", r"(?:gnu )?library general public license(?:(?: version| v)? 2(?: 0)?)?"),
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public license(?:(?: version| v)? 3(?: 0)?)?"),
    ("gpl-2.0", "gnu", r"gnu general public license(?: version| v)? 2(?: 0)?"),
    ("gpl-3.0", "gnu", r"gnu general public license(?: version| v)? 3(?: 0)?"),
    ("lgpl-2.1", "lgpl", r"(?:the )?(?:gnu )?lgpl ?(?:version |v ?)?2 1"),
    ("lgpl-3.0", "lgpl", r"(?:the )?(?:gnu )?lgpl ?(?:version |v ?)?3(?: 0)?"),
    ("lgpl", "lgpl", r"(?:the )?(?:gnu )?lgpl"),
    ("agpl-3.0", "agpl", r"(?:the )?(?:gnu )?agpl(?: ?(?:version |v ?)?3(?: 0)?)?"),
    ("gpl-2.0", "gpl", r"(?:the )?(?:gnu )?gpl ?(?:version |v ?)?2(?: 0)?"),
    ("gpl-3.0", "gpl", r"(?:the )?(?:gnu )?gpl ?(?:version |v ?)?3(?: 0)?"),
    ("gpl", "gpl", r"(?:the )?(?:gnu )?gpl"),
    ("gfdl", "documentation", r"(?:gnu )?free documentation license"),
    ("bsd", "berkeley", r"(?:the )?berkeley software distribution(?: style)?"),
    ("bsd", "bsd", r"(?:the )?bsd(?: style)?"),
    ("bsd-2-clause", "bsd", r"(?:simplified bsd|freebsd|bsd 2 clause|2 clause bsd|two clause bsd)"),
    ("bsd-3-clause", "bsd", r"(?:new bsd|revised bsd|modified bsd|bsd 3 clause|3 clause bsd|three clause bsd)"),
    ("bsd-4-clause", "bsd", r"(?:original bsd|bsd 4 clause|4 clause bsd|four clause bsd)"),
    ("0bsd", "bsd", r"(?:0bsd|zero clause bsd|bsd zero clause)"),
    ("mpl-1.1", "mozilla", r"mozilla public license(?: version| v)? 1 1"),
    ("mpl-2.0", "mozilla", r"mozilla public license(?:(?: version| v)? 2(?: 0)?)?"),
    ("epl-1.0", "eclipse", r"eclipse public license(?: version| v)? 1(?: 0)?"),
    ("epl-2.0", "eclipse", r"eclipse public license(?:(?: version| v)? 2(?: 0)?)?"),
    ("edl-1.0", "eclipse", r"eclipse distribution license(?:(?: version| v)? 1(?: 0)?)?"),
    ("cddl-1.0", "distribution", r"common development and distribution license(?:(?: version| v)? 1(?: 0)?)?"),
    ("cpl-1.0", "common", r"common public license(?:(?: version| v)? 1(?: 0)?)?"),
    ("ipl-1.0", "ibm", r"ibm public license(?:(?: version| v)? 1(?: 0)?)?"),
    ("eupl-1.2", "european", r"european union public licen[cs]e(?:(?: version| v)? 1 [12])?"),
    ("isc", "isc", r"(?:the )?isc"),
    ("zlib", "zlib", r"(?:the )?zlib(?: libpng)?"),
    ("libpng", "libpng", r"(?:the )?libpng"),
    ("bsl-1.0", "boost", r"boost software license(?:(?: version| v)? 1(?: 0)?)?"),
    ("artistic-1.0", "artistic", r"(?:perl )?artistic license(?: version| v)? 1(?: 0)?"),
    ("artistic-2.0", "artistic", r"artistic license(?:(?: version| v)? 2(?: 0)?)?"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "wtfpl", r"(?:the )?wtfpl"),
    ("cc0-1.0", "cc0", r"(?:creative commons )?cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-3.0", "cc", r"cc by 3 0"),
    ("cc-by-4.0", "cc", r"cc by 4 0"),
    ("cc-by-sa-3.0", "cc", r"cc by sa 3 0"),
    ("cc-by-sa-4.0", "cc", r"cc by sa 4 0"),
    ("cc-by-nc-4.0", "cc", r"cc by nc 4 0"),
    ("cc-by-nd-4.0", "cc", r"cc by nd 4 0"),
    ("cc-by-nc-sa-4.0", "cc", r"cc by nc sa 4 0"),
    ("cc-by-nc-nd-4.0", "cc", r"cc by nc nd 4 0"),
    ("cc-by-3.0", "commons", r"creative commons attribution(?: license)? 3 0"),
    ("cc-by-4.0", "commons", r"creative commons attribution(?: license)? 4 0"),
    ("cc-by-sa-3.0", "sharealike", r"creative commons attribution sharealike(?: license)? 3 0"),
    ("cc-by-sa-4.0", "sharealike", r"creative commons attribution sharealike(?: license)? 4 0"),
    ("cc-by-nc-4.0", "noncommercial", r"creative commons attribution noncommercial(?: license)? 4 0"),
    ("cc-by-nd-4.0", "noderivatives", r"creative commons attribution noderivatives(?: license)? 4 0"),
    ("cc-by-nc-sa-4.0", "noncommercial", r"creative commons attribution noncommercial sharealike(?: license)? 4 0"),
    ("cc-by-nc-nd-4.0", "noncommercial", r"creative commons attribution noncommercial noderivatives(?: license)? 4 0"),
    ("odbl-1.0", "database", r"open(?: data commons open)? database license(?: 1 0)?"),
    ("odc-by-1.0", "commons", r"open data commons attribution license(?: 1 0)?"),
    ("pddl-1.0", "dedication", r"(?:open data commons )?public domain dedication and licen[cs]e"),
    ("ofl-1.1", "font", r"(?:sil )?open font license(?:(?: version| v)? 1 1)?"),
    ("psf-2.0", "psf", r"psf(?: license)?(?:(?: version| v)? 2(?: 0)?)?"),
    ("psf-2.0", "python", r"python software foundation(?: license)?(?:(?: version| v)? 2(?: 0)?)?"),
    ("ruby", "ruby", r"(?:the )?ruby"),
    ("php-3.01", "php", r"php(?: license)?(?: version| v)? 3 01?"),
    ("postgresql", "postgresql", r"(?:the )?postgresql"),
    ("openssl", "openssl", r"(?:the )?openssl"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa(?: open source)?"),
    ("ms-pl", "microsoft", r"microsoft public license"),
    ("ms-rl", "microsoft", r"microsoft reciprocal license"),
    ("apsl-2.0", "apple", r"apple public source license(?:(?: version| v)? 2(?: 0)?)?"),
    ("qpl-1.0", "public", r"(?:the )?q public license(?:(?: version| v)? 1(?: 0)?)?"),
    ("sspl-1.0", "server", r"server side public license(?:(?: version| v)? 1)?"),
    ("busl-1.1", "business", r"business source license(?: 1 1)?"),
    ("elastic-2.0", "elastic", r"elastic license(?:(?: version| v)? 2(?: 0)?)?"),
    ("osl-3.0", "open", r"open software license(?:(?: version| v)? 3(?: 0)?)?"),
    ("afl-3.0", "academic", r"academic free license(?:(?: version| v)? 3(?: 0)?)?"),
)

#: Label, keyword and a sentence of the licence's own text.
SENTENCES = (
    ("mit", "granted", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", "copyright", r"the above copyright notice and this permission notice shall be included in all copies"),
    ("isc", "purpose", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse", r"neither the name of (?:[^ ]+ ){1,12}may be used to endorse or promote products"),
    ("bsd-4-clause", "advertising", r"all advertising materials mentioning features or use of this software must display"),
    ("apache-2.0", "apache", r"licensed under the apache license version 2 0 the license you may not use this file except in compliance"),
    ("gpl", "redistribute", r"free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "redistribute", r"free software you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("agpl-3.0", "redistribute", r"free software you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("mpl-2.0", "mozilla", r"this source code form is subject to the terms of the mozilla public license"),
    ("zlib", "provided", r"this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
    ("bsl-1.0", "organization", r"permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("ofl-1.1", "font", r"this font software is licensed under the sil open font license"),
    ("cc0-1.0", "waived", r"has waived all copyright and related or neighboring rights"),
    ("public-domain", "domain", r"(?:released|placed|dedicated)(?: in| into| to)? the public domain"),
    ("proprietary", "reserved", r"all rights reserved(?: [^ ]+){0,12}? (?:confidential|proprietary|trade secrets?|unauthorized|no part of|may not be (?:copied|reproduced|distributed))"),
    ("proprietary", "confidential", r"(?:confidential and proprietary|proprietary and confidential)"),
    ("proprietary", "unauthorized", r"unauthorized copying of this (?:file|software|document) via any medium is strictly prohibited"),
    ("no-warranty", "warranties", r"without warranties or conditions of any kind"),
    ("no-warranty", "warranty", r"without any warranty without even the implied warranty of merchantability"),
)

#: Phrases whose every occurrence is reported, whatever else covers it.
PHRASES = (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license"))


#: What stands before "under" where a licence is granted by name.
GRANTS = "licensed|released|distributed|available|published|provided"


@dataclass(frozen=True)
class Rule:
    """A pattern with its label. Lower ``priority`` goes first; ``score`` is how sure a match is; ``kept``
    rules are never suppressed. A match must contain ``must``.
    """

    label: str
    keyword: str
    pattern: str
    priority: int
    score: float
    kept: bool = False
    must: str = ""


def signature_rules() -> tuple[Rule, ...]:
    """All rules in order: phrases, licence texts, tags, grants, then bare names."""
    rules = [Rule(label, phrase.split()[0], phrase, 0, 0.8, True) for label, phrase in PHRASES]
    rules += [Rule(label, keyword, pattern, 1, 1.0) for label, keyword, pattern in SENTENCES]
    for label, keyword, name in LICENSES:
        tag = label.replace("-", " ").replace(".", " ")
        rules.append(Rule(label, "spdx", rf"spdx license identifier {tag}(?: only| or later)?", 2, 0.95))
        rules.append(Rule(label, keyword, rf"(?:{GRANTS}) under (?:the )?(?:terms of )?(?:the )?(?:{name})(?: licen[cs]e)?", 3, 0.9))
        rules.append(Rule(label, keyword, rf"(?:{name})(?: licen[cs]e)?", 4, 0.6, must="" if label in ("cc0-1.0", "wtfpl") else "licen"))
    return tuple(sorted(rules, key=lambda r: r.priority))
