"""The licence rules: names of licences, and the phrases that refer to them.

Names are regular expressions over lower-case words with single spaces between
them, each with a keyword that every match contains. Rules are made for every
name in each form of reference, so a new licence needs one line.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    priority: int
    keyword: str
    pattern: str


#: Label, keyword and name. Where names overlap, the longer match wins.
NAMES = [
    ("mit", "mit", "mit(?: x11| expat)? licen[cs]e"),
    ("mit-0", "mit", "mit(?: 0| no attribution) licen[cs]e"),
    ("x11", "x11", "x11 licen[cs]e"),
    ("isc", "isc", "isc licen[cs]e"),
    ("apache-1", "apache", "apache(?: software)? licen[cs]e(?: version)? 1(?: [01])?"),
    ("apache-2", "apache", "apache(?: software)? licen[cs]e(?: version| v)? ?2(?: 0)?"),
    ("apache", "apache", "apache(?: software)? licen[cs]e"),
    ("bsd", "bsd", "bsd(?: style)? licen[cs]e"),
    ("bsd-0", "bsd", "(?:bsd 0 clause|zero clause bsd)(?: licen[cs]e)?"),
    ("bsd-2", "bsd", "(?:bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd|freebsd)(?: licen[cs]e)?"),
    ("bsd-3", "bsd", "(?:bsd 3 clause|3 clause bsd|three clause bsd|new bsd|modified bsd|revised bsd)(?: licen[cs]e)?"),
    ("bsd-4", "bsd", "(?:bsd 4 clause|4 clause bsd|four clause bsd|original bsd)(?: licen[cs]e)?"),
    ("gpl-1", "general public", "(?:gnu )?general public licen[cs]e(?: as published by the free software foundation)?(?: either)? (?:version |v)1(?: 0)?"),
    ("gpl-2", "general public", "(?:gnu )?general public licen[cs]e(?: as published by the free software foundation)?(?: either)? (?:version |v)2(?: 0)?"),
    ("gpl-3", "general public", "(?:gnu )?general public licen[cs]e(?: as published by the free software foundation)?(?: either)? (?:version |v)3(?: 0)?"),
    ("gpl", "general public", "(?:gnu )?general public licen[cs]e"),
    ("gpl-2", "gpl", "gpl ?v?2(?: 0)?"),
    ("gpl-3", "gpl", "gpl ?v?3(?: 0)?"),
    ("lgpl-2", "library general", "(?:gnu )?library general public licen[cs]e(?:(?: as published by the free software foundation)?(?: either)? version 2(?: 0)?)?"),
    ("lgpl-2-1", "lesser general", "(?:gnu )?lesser general public licen[cs]e(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?2 1"),
    ("lgpl-3", "lesser general", "(?:gnu )?lesser general public licen[cs]e(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?3(?: 0)?"),
    ("lgpl", "lesser general", "(?:gnu )?lesser general public licen[cs]e"),
    ("lgpl-2", "lgpl", "lgpl ?v?2(?: 0)?"),
    ("lgpl-2-1", "lgpl", "lgpl ?v?2 1"),
    ("lgpl-3", "lgpl", "lgpl ?v?3(?: 0)?"),
    ("lgpl", "lgpl", "lgpl"),
    ("agpl-3", "affero", "(?:gnu )?affero general public licen[cs]e(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?3(?: 0)?"),
    ("agpl", "affero", "(?:gnu )?affero general public licen[cs]e"),
    ("agpl-3", "agpl", "agpl ?v?3(?: 0)?"),
    ("agpl", "agpl", "agpl"),
    ("gfdl", "free documentation", "(?:gnu )?free documentation licen[cs]e(?: version 1 [123])?"),
    ("mpl-1", "mozilla", "mozilla public licen[cs]e(?: version| v)? ?1(?: [01])?"),
    ("mpl-2", "mozilla", "mozilla public licen[cs]e(?: version| v)? ?2(?: 0)?"),
    ("mpl", "mozilla", "mozilla public licen[cs]e"),
    ("epl-1", "eclipse", "eclipse public licen[cs]e(?: version| v)? ?1(?: 0)?"),
    ("epl-2", "eclipse", "eclipse public licen[cs]e(?: version| v)? ?2(?: 0)?"),
    ("epl", "eclipse", "eclipse public licen[cs]e"),
    ("edl", "eclipse", "eclipse distribution licen[cs]e"),
    ("eupl", "european union", "european union public licen[cs]e(?: version 1 [012])?"),
    ("cddl", "common development", "common development and distribution licen[cs]e(?: version 1 [01])?"),
    ("cpl", "common public", "common public licen[cs]e(?: version 1 0)?"),
    ("cpal", "common public attribution", "common public attribution licen[cs]e(?: version 1 0)?"),
    ("artistic-1", "artistic", "artistic licen[cs]e(?: version)? 1(?: 0)?"),
    ("artistic-2", "artistic", "artistic licen[cs]e(?: version)? 2(?: 0)?"),
    ("artistic", "artistic", "artistic licen[cs]e"),
    ("zlib", "zlib", "zlib(?: libpng)? licen[cs]e"),
    ("libpng", "libpng", "libpng licen[cs]e(?: version 2)?"),
    ("boost", "boost", "boost software licen[cs]e(?: version 1 0)?"),
    ("python", "python", "python(?: software foundation)? licen[cs]e(?: version 2)?"),
    ("php", "php", "php licen[cs]e(?: version 3(?: 01?)?)?"),
    ("ruby", "ruby", "ruby licen[cs]e"),
    ("perl", "perl", "same terms as perl(?: itself)?"),
    ("openssl", "openssl", "openssl licen[cs]e"),
    ("postgresql", "postgresql", "postgresql licen[cs]e"),
    ("unlicense", "unlicen", "(?:the )?unlicen[cs]e"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beer", "beer ?ware licen[cs]e"),
    ("ms-pl", "microsoft public", "microsoft public licen[cs]e"),
    ("ms-rl", "microsoft reciprocal", "microsoft reciprocal licen[cs]e"),
    ("osl", "open software", "open software licen[cs]e(?: version)?(?: [123](?: [01])?)?"),
    ("afl", "academic free", "academic free licen[cs]e(?: version)?(?: [123](?: [01])?)?"),
    ("ecl", "educational community", "educational community licen[cs]e(?: version)?(?: [12](?: 0)?)?"),
    ("ofl", "open font", "(?:sil )?open font licen[cs]e(?: version 1 [01])?"),
    ("odbl", "open database", "open database licen[cs]e"),
    ("odc-by", "open data commons", "open data commons attribution licen[cs]e"),
    ("pddl", "public domain dedication", "public domain dedication and licen[cs]e"),
    ("ogl", "open government", "open government licen[cs]e(?: version [123](?: 0)?)?"),
    ("cecill", "cecill", "cecill(?: [abc])?(?: licen[cs]e)?(?: version 2(?: [01])?)?"),
    ("mulan", "mulan", "mulan permissive software licen[cs]e(?: version [12])?"),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa open source licen[cs]e"),
    ("w3c", "w3c", "w3c software(?: notice and)? licen[cs]e"),
    ("qpl", "q public", "q public licen[cs]e"),
    ("sspl", "server side", "server side public licen[cs]e"),
    ("busl", "business source", "business source licen[cs]e(?: version)?(?: 1 1)?"),
    ("elastic", "elastic", "elastic licen[cs]e(?: version)?(?: 2(?: 0)?)?"),
    ("commons-clause", "commons clause", "commons clause(?: licen[cs]e)?"),
    ("rail", "responsible ai", "responsible ai licen[cs]e"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc-by", "cc by", "cc by(?: [1234] [05])?"),
    ("cc-by-sa", "cc by", "cc by sa(?: [1234] [05])?"),
    ("cc-by-nd", "cc by", "cc by nd(?: [1234] [05])?"),
    ("cc-by-nc", "cc by", "cc by nc(?: [1234] [05])?"),
    ("cc-by-nc-sa", "cc by", "cc by nc sa(?: [1234] [05])?"),
    ("cc-by-nc-nd", "cc by", "cc by nc nd(?: [1234] [05])?"),
    ("cc-by", "creative commons", "creative commons attribution(?: [1234] [05])?(?: international| unported)?(?: licen[cs]e)?"),
    ("cc-by-sa", "creative commons", "creative commons attribution share ?alike(?: [1234] [05])?(?: international| unported)?(?: licen[cs]e)?"),
    ("cc-by-nd", "creative commons", "creative commons attribution no ?deriv(?:ative)?s(?: [1234] [05])?(?: international| unported)?(?: licen[cs]e)?"),
    ("cc-by-nc", "creative commons", "creative commons attribution non ?commercial(?: [1234] [05])?(?: international| unported)?(?: licen[cs]e)?"),
    ("cc", "creative commons", "creative commons(?: licen[cs]e)?"),
]

#: The forms in which a text refers to a licence, with their priority: the more binding one wins.
FORMS = [
    (3, "(?:licen[cs]ed|released|distributed|available|provided|published|redistributed|covered|governed|used)"
        "(?: only| freely| solely)? (?:under|by|with)(?: the)?(?: terms of)?(?: the| an| a)? {name}"),
    (4, "spdx licen[cs]e identifier(?: #license)? {name}"),
    (2, "{name}"),
]

#: Label and SPDX identifier, where no name above is the identifier.
SPDX = [
    ("mit", "mit"), ("mit-0", "mit 0"), ("x11", "x11"), ("isc", "isc"), ("apache-1", "apache 1 [01]"), ("apache-2", "apache 2 0"),
    ("bsd-0", "0bsd"), ("bsd-2", "bsd 2 clause"), ("bsd-3", "bsd 3 clause"), ("bsd-4", "bsd 4 clause"),
    ("gpl-1", "gpl 1 0(?: only| or later)?"), ("gpl-2", "gpl 2 0(?: only| or later)?"), ("gpl-3", "gpl 3 0(?: only| or later)?"),
    ("lgpl-2", "lgpl 2 0(?: only| or later)?"), ("lgpl-2-1", "lgpl 2 1(?: only| or later)?"), ("lgpl-3", "lgpl 3 0(?: only| or later)?"),
    ("agpl-3", "agpl 3 0(?: only| or later)?"), ("gfdl", "gfdl 1 [123](?: only| or later)?"),
    ("mpl-1", "mpl 1 [01]"), ("mpl-2", "mpl 2 0"), ("epl-1", "epl 1 0"), ("epl-2", "epl 2 0"), ("eupl", "eupl 1 [012]"),
    ("cddl", "cddl 1 [01]"), ("cpl", "cpl 1 0"), ("cpal", "cpal 1 0"), ("artistic-1", "artistic 1 0"), ("artistic-2", "artistic 2 0"),
    ("zlib", "zlib"), ("libpng", "libpng(?: 2 0)?"), ("boost", "bsl 1 0"), ("python", "(?:psf|python) 2 0"), ("php", "php 3 01?"),
    ("ruby", "ruby"), ("openssl", "openssl"), ("postgresql", "postgresql"), ("beerware", "beerware"), ("ms-pl", "ms pl"), ("ms-rl", "ms rl"),
    ("osl", "osl [123] [01]"), ("afl", "afl [123] [012]"), ("ecl", "ecl [12] 0"), ("ofl", "ofl 1 [01]"), ("odbl", "odbl 1 0"),
    ("odc-by", "odc by 1 0"), ("pddl", "pddl 1 0"), ("ogl", "ogl uk [123] 0"), ("cecill", "cecill [12] [01]"), ("mulan", "mulanpsl [12] 0"),
    ("ncsa", "ncsa"), ("w3c", "w3c"), ("qpl", "qpl 1 0"), ("sspl", "sspl 1 0"), ("busl", "busl 1 1"), ("elastic", "elastic 2 0"),
]
_KNOWN = "|".join(sorted([name for _, name in SPDX] + [name for _, _, name in NAMES], key=lambda name: (-len(name), name)))
#: Identifiers behind an SPDX tag, joined by ``OR`` or ``AND`` in any number, each with its exception, if it has one.
#: No word has a ``#``, so ``#license`` put before each identifier marks it for the rules.
SPDX_EXPRESSION = (
    r"( spdx licen[cs]e identifier|(?!\A)\G (?:or|and))"
    rf" ((?:{_KNOWN})(?= )(?: with(?: [a-z0-9]+){{1,5}}? exception(?: [0-9]+ [0-9]+)?(?= ))?)"
)
SPDX_MARKED = "$1 #license $2"

#: Forms in which texts refer to a licence by its identifier.
SPDX_FORMS = [(4, "#license", "#license {name}"), (3, "licen", "licen[cs]ed under(?: the)? {name}"), (3, "licen", "{name} licen[cs]ed")]

#: Addresses of licence texts, and identifiers that mean nothing else.
ADDRESSES = [
    ("mit", "opensource org", "opensource org licen[cs]es? mit"),
    ("isc", "opensource org", "opensource org licen[cs]es? isc"),
    ("bsd-2", "opensource org", "opensource org licen[cs]es? bsd 2 clause"),
    ("bsd-3", "opensource org", "opensource org licen[cs]es? bsd 3 clause"),
    ("apache-2", "apache org", "apache org licen[cs]es licen[cs]e 2 0"),
    ("gpl-2", "gnu org", "gnu org licen[cs]es(?: old licen[cs]es)? gpl 2 0"),
    ("gpl-3", "gnu org", "gnu org licen[cs]es gpl 3 0"),
    ("lgpl-2-1", "gnu org", "gnu org licen[cs]es(?: old licen[cs]es)? lgpl 2 1"),
    ("lgpl-3", "gnu org", "gnu org licen[cs]es lgpl 3 0"),
    ("agpl-3", "gnu org", "gnu org licen[cs]es agpl 3 0"),
    ("mpl-2", "mozilla org", "mozilla org(?: en us)? mpl 2 0"),
    ("cc-by", "creativecommons org", "creativecommons org licen[cs]es by [1234] [05]"),
    ("cc-by-sa", "creativecommons org", "creativecommons org licen[cs]es by sa [1234] [05]"),
    ("cc-by-nc", "creativecommons org", "creativecommons org licen[cs]es by nc [1234] [05]"),
    ("cc-by-nd", "creativecommons org", "creativecommons org licen[cs]es by nd [1234] [05]"),
    ("cc0", "creativecommons org", "creativecommons org publicdomain zero 1 0"),
    ("apache-2", "apache 2 0", "apache 2 0"),
]

#: Sentences of the licences' own texts, which often stand without a title.
TEXTS = [
    ("mit", "hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("boost", "hereby granted", "permission is hereby granted free of charge to any person or organi[sz]ation obtaining a copy of the software and accompanying documentation"),
    ("isc", "hereby granted", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that"),
    ("bsd-0", "hereby granted", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted(?! provided)"),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("bsd-3", "endorse or promote", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd-4", "advertising materials", "all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("apache-2", "each contributor", "subject to the terms and conditions of this licen[cs]e each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable"),
    ("zlib", "held liable", "without any express or implied warranty in no event will the authors be held liable for any damages arising from the use of this software"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
]

#: Statements that name no licence.
STATEMENTS = [
    Rule("proprietary", 1, "all rights reserved", "all rights reserved"),
    Rule("proprietary", 3, "confidential", "proprietary and confidential"),
    Rule("proprietary", 3, "prohibited", "unauthori[sz]ed (?:copying|use|distribution)(?: of this \\w+)? is(?: strictly)? prohibited"),
    Rule("public-domain", 3, "public domain", "(?:released|placed|dedicated|is) (?:in|into|to) the public domain"),
    Rule("permission", 1, "permission", "(?:used|reprinted|reproduced) (?:with|by) permission"),
]

RULES = [
    Rule(label, priority, keyword, form.format(name=name)) for label, keyword, name in NAMES for priority, form in FORMS
] + [
    Rule(label, priority, keyword, form.format(name=name)) for label, name in SPDX for priority, keyword, form in SPDX_FORMS
] + [
    Rule(label, 3, keyword, address) for label, keyword, address in ADDRESSES
] + [
    Rule(label, 3, keyword, sentence) for label, keyword, sentence in TEXTS
] + STATEMENTS

#: Every keyword above stands only in texts that have one of these.
GATES = ["licen", "gpl", "cc by", "cc0", "creative commons", "wtfpl", "cecill", "bsd", "clause", "perl",
         "rights reserved", "confidential", "prohibited", "public domain", "permission",
         "redistribution and use", "advertising materials", "express or implied",
         "apache 2 0", "mozilla org", "creativecommons org"]
