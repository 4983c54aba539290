"""Signature rules for license names, notices and grants.

Texts are matched as lower-case words with single spaces, so ``2.0`` reads
``2 0``.  A rule has a rank (0: a license and its version or wording, 1: a
license by name, 2: a hint), a label, a keyword that must occur before the
regular expression is tried, and that expression.
"""

from __future__ import annotations

import re

# Plain names, and their labels.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_TABLE = r"""
0 | agpl-3.0-or-later | gnu affero | gnu affero general public license (?:as published by the free software foundation )?(?:either )?(?:version|v) ?3(?: 0)?(?: of the license)? or (?:at your option )?any later version
0 | agpl-3.0 | gnu affero | gnu affero general public license (?:version |v )?v?3(?: 0)?
0 | agpl-3.0 | licen | agpl(?: license)? v?3(?: 0)? licen[sc]ed?
0 | agpl-1.0 | affero | affero general public license (?:version |v )?v?1(?: 0)?
1 | agpl | gnu affero | gnu affero general public licen[sc]e
0 | lgpl-3.0-or-later | gnu lesser | gnu lesser general public license (?:as published by the free software foundation )?(?:either )?(?:version |v )?v?3(?: 0)?(?: of the license)? or (?:at your option )?any later version
0 | lgpl-3.0 | gnu lesser | gnu lesser general public license (?:version |v )?v?3(?: 0)?
0 | lgpl-2.1-or-later | gnu lesser | gnu lesser general public license (?:as published by the free software foundation )?(?:either )?(?:version |v )?v?2 1(?: of the license)? or (?:at your option )?any later version
0 | lgpl-2.1 | gnu lesser | gnu lesser general public license (?:version |v )?v?2 1
0 | lgpl-2.0-or-later | gnu library | gnu library general public license (?:as published by the free software foundation )?(?:either )?(?:version |v )?v?2(?: 0)?(?: of the license)? or (?:at your option )?any later version
0 | lgpl-2.0 | gnu library | gnu library general public license (?:version |v )?v?2(?: 0)?
1 | lgpl | gnu l | gnu (?:lesser|library) general public licen[sc]e
1 | lgpl | lgpl | (?:licensed under (?:the )?)lgpl
0 | gfdl-1.3 | gnu free | gnu free documentation license (?:version |v )?v?1 3
0 | gfdl-1.2 | gnu free | gnu free documentation license (?:version |v )?v?1 2
0 | gfdl-1.1 | gnu free | gnu free documentation license (?:version |v )?v?1 1
1 | gfdl | gnu free | gnu free documentation licen[sc]e
0 | gpl-3.0-or-later | gnu general | gnu general public license (?:as published by the free software foundation )?(?:either )?(?:version |v )?v?3(?: 0)?(?: of the license)? or (?:at your option )?any later version
0 | gpl-2.0-or-later | gnu general | gnu general public license (?:as published by the free software foundation )?(?:either )?(?:version |v )?v?2(?: 0)?(?: of the license)? or (?:at your option )?any later version
0 | gpl-3.0 | gnu general | gnu general public license (?:version |v )?v?3(?: 0)?
0 | gpl-2.0 | gnu general | gnu general public license (?:version |v )?v?2(?: 0)?
0 | gpl-1.0 | gnu general | gnu general public license (?:version |v )?v?1(?: 0)?
0 | gpl-2.0-classpath | classpath exception | (?:gpl|general public license)(?: v?2)? with (?:the )?classpath exception
1 | gpl | gpl | (?:licensed under |released under |under )(?:the )?(?:terms of the )?gnu gpl(?: licen[sc]e)?
1 | gpl | gpl | gpl licen[sc]ed?
0 | apache-2.0 | apache | apache (?:software )?license (?:version |v )?v?2(?: 0)?
0 | apache-1.1 | apache | apache software license (?:version )?1 1
0 | apache-1.0 | apache | apache software license (?:version )?1 0
0 | apache-2.0 | www apache org | www apache org licenses license 2 0
1 | apache | apache | apache software licen[sc]e
0 | mit | permission is hereby | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
0 | mit-0 | mit no attribution | mit no attribution(?: license)?
0 | x11 | x11 | x11 license(?: distribution modification variant)?
0 | mit-cmu | cmu | cmu licen[sc]e
1 | mit | mit | (?:licensed under |released under )(?:the )?(?:terms of the )?mit(?: licen[sc]e)?
1 | mit | expat | expat licen[sc]e
0 | isc | permission to use | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that
0 | 0bsd | permission to use | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
1 | isc | isc | isc licen[sc]e
1 | 0bsd | zero clause | (?:bsd )?zero clause (?:bsd )?licen[sc]e
0 | bsd-4-clause | all advertising | redistribution and use in source and binary forms .{0,900}? all advertising materials mentioning features
0 | bsd-3-clause | neither the name | redistribution and use in source and binary forms .{0,900}? neither the name of
0 | bsd-2-clause | redistribution and use | redistribution and use in source and binary forms with or without modification are permitted
0 | bsd-4-clause | bsd 4 | bsd 4 clause(?: original)?(?: or old)?(?: licen[sc]e)?
0 | bsd-3-clause | bsd 3 | bsd 3 clause(?: new)?(?: or revised)?(?: licen[sc]e)?
0 | bsd-2-clause | bsd 2 | bsd 2 clause(?: simplified)?(?: licen[sc]e)?
0 | bsd-1-clause | bsd 1 | bsd 1 clause(?: licen[sc]e)?
0 | bsd-4-clause | clause bsd | (?:4|four) clause bsd(?: licen[sc]e)?
0 | bsd-3-clause | clause bsd | (?:3|three) clause bsd(?: licen[sc]e)?
0 | bsd-2-clause | clause bsd | (?:2|two) clause bsd(?: licen[sc]e)?
0 | bsd-3-clause | new bsd | new bsd licen[sc]e
0 | bsd-3-clause | modified bsd | modified bsd licen[sc]e
0 | bsd-3-clause | revised bsd | revised bsd licen[sc]e
0 | bsd-2-clause | simplified bsd | simplified bsd licen[sc]e
0 | bsd-2-clause | freebsd | freebsd licen[sc]e
1 | bsd | bsd | (?:bsd(?: style)? licen[sc]ed?|licensed under (?:the )?bsd)
0 | mpl-2.0 | mozilla public | mozilla public license (?:version |v )?v?2(?: 0)?
0 | mpl-1.1 | mozilla public | mozilla public license (?:version |v )?v?1 1
0 | mpl-1.0 | mozilla public | mozilla public license (?:version |v )?v?1 0
0 | mpl-2.0 | source code form | this source code form is subject to the terms of the mozilla public license v 2 0
1 | mpl | mozilla public | mozilla public licen[sc]e
0 | npl-1.1 | netscape public | netscape public license (?:version )?1 1
1 | npl | netscape public | netscape public licen[sc]e
0 | epl-2.0 | eclipse public | eclipse public license (?:version |v )?v?2(?: 0)?
0 | epl-1.0 | eclipse public | eclipse public license (?:version |v )?v?1(?: 0)?
1 | epl | eclipse public | eclipse public licen[sc]e
0 | edl-1.0 | eclipse distribution | eclipse distribution license (?:version |v )?v?1(?: 0)?
0 | cddl-1.1 | common development | common development and distribution license (?:cddl )?(?:version |v )?v?1 1
0 | cddl-1.0 | common development | common development and distribution license (?:cddl )?(?:version |v )?v?1 0
1 | cddl | common development | common development and distribution licen[sc]e
0 | cpl-1.0 | common public | common public license (?:version |v )?v?1 0
1 | cpl | common public | common public licen[sc]e
0 | cpal-1.0 | common public attribution | common public attribution license (?:version )?1 0
1 | cpal | common public attribution | common public attribution licen[sc]e
0 | ipl-1.0 | ibm public | ibm public license (?:version )?1 0
1 | ipl | ibm public | ibm public licen[sc]e
0 | eupl-1.2 | european union public | european union public licen[sc]e (?:eupl )?(?:version |v )?v?1 2
0 | eupl-1.1 | european union public | european union public licen[sc]e (?:eupl )?(?:version |v )?v?1 1
0 | eupl-1.0 | european union public | european union public licen[sc]e (?:eupl )?(?:version |v )?v?1 0
1 | eupl | european union public | european union public licen[sc]e
0 | cecill-2.1 | cecill | cecill (?:free software )?licen[sc]e (?:agreement )?(?:version |v )?v?2 1
0 | cecill-2.0 | cecill | cecill (?:free software )?licen[sc]e (?:agreement )?(?:version |v )?v?2 0
0 | cecill-b | cecill b | cecill b (?:free software )?licen[sc]e
0 | cecill-c | cecill c | cecill c (?:free software )?licen[sc]e
1 | cecill | cecill | cecill (?:free software )?licen[sc]e
0 | osl-3.0 | open software | open software license (?:version |v )?v?3 0
0 | osl-2.1 | open software | open software license (?:version |v )?v?2 1
1 | osl | open software | open software licen[sc]e
0 | afl-3.0 | academic free | academic free license (?:version |v )?v?3 0
0 | afl-2.1 | academic free | academic free license (?:version |v )?v?2 1
1 | afl | academic free | academic free licen[sc]e
0 | artistic-2.0 | artistic license | (?:the )?artistic license (?:version )?2 0
0 | artistic-1.0 | artistic license | (?:the )?artistic license (?:version )?1 0
1 | artistic | artistic license | (?:the )?artistic license
0 | perl | same terms as perl | (?:licensed )?under the same terms as perl itself
0 | python-2.0 | python software | python software foundation license (?:version )?2
1 | python | python software | python software foundation licen[sc]e
1 | php | php licen | php licen[sc]e(?: version)?(?: 3 01?)?
1 | ruby | ruby licen | ruby licen[sc]e
0 | zlib | provided as is without | this software is provided as is without any express or implied warranty in no event will the authors be held liable
1 | zlib | zlib | zlib(?: libpng)? licen[sc]e
1 | libpng | libpng | libpng licen[sc]e
0 | bsl-1.0 | boost software | boost software license (?:version )?1 0
1 | bsl-1.0 | boost software | boost software licen[sc]e
0 | busl-1.1 | business source | business source license (?:version )?1 1
1 | busl | business source | business source licen[sc]e
0 | sspl-1.0 | server side public | server side public license (?:version |v )?v?1
1 | sspl | server side public | server side public licen[sc]e
0 | elastic-2.0 | elastic license | elastic license (?:version |v )?v?2(?: 0)?
1 | elastic | elastic license | elastic license
1 | commons-clause | commons clause | commons clause licen[sc]e condition
1 | polyform | polyform | polyform (?:noncommercial|small business|shield|strict|perimeter|free trial|internal use) licen[sc]e
0 | unlicense | free and unencumbered | this is free and unencumbered software released into the public domain
1 | unlicense | unlicense | (?:the )?unlicense
1 | wtfpl | do what the | do what the f\S+ you want to public licen[sc]e
1 | beerware | beer ware | beer ware licen[sc]e
1 | ncsa | university of illinois | university of illinois ncsa open source licen[sc]e
1 | postgresql | postgresql | postgresql licen[sc]e
1 | openssl | openssl | openssl licen[sc]e
1 | ssleay | ssleay | ssleay licen[sc]e
1 | curl | curl licen | curl licen[sc]e
1 | vim | vim licen | vim licen[sc]e
1 | tcl | tcl | tcl tk licen[sc]e
1 | w3c | w3c | w3c (?:software|document)(?: notice and)? licen[sc]e
1 | unicode | unicode | unicode (?:license agreement|terms of use license)
1 | icu | icu licen | icu licen[sc]e
0 | ofl-1.1 | sil open font | sil open font license (?:version )?1 1
1 | ofl | sil open font | sil open font licen[sc]e
1 | ofl | open font | open font licen[sc]e
1 | ubuntu-font | ubuntu font | ubuntu font licen[sc]e
0 | ms-pl | microsoft public | microsoft public licen[sc]e
0 | ms-rl | microsoft reciprocal | microsoft reciprocal licen[sc]e
1 | ms-eula | microsoft software | microsoft software license terms
0 | apsl-2.0 | apple public | apple public source license (?:version )?2 0
1 | apsl | apple public | apple public source licen[sc]e
0 | mulan-2.0 | mulan | mulan (?:permissive software|psl) license (?:version |v )?v?2
1 | mulan | mulan | mulan permissive software licen[sc]e
1 | upl-1.0 | universal permissive | universal permissive licen[sc]e
1 | lppl | latex project | latex project public licen[sc]e
1 | qpl | q public | q public licen[sc]e
1 | sleepycat | sleepycat | sleepycat licen[sc]e
1 | watcom | sybase open | sybase open watcom public licen[sc]e
1 | nasa | nasa open | nasa open source agreement licen[sc]e
1 | hippocratic | hippocratic | hippocratic licen[sc]e
1 | json | json licen | json licen[sc]e
1 | blueoak-1.0.0 | blue oak | blue oak model licen[sc]e
1 | cern-ohl | cern open | cern open hardware licen[sc]e
1 | solderpad | solderpad | solderpad (?:hardware )?licen[sc]e
1 | oclc | oclc | oclc research public licen[sc]e
1 | ecl-2.0 | educational community | educational community licen[sc]e
1 | efl | eiffel forum | eiffel forum licen[sc]e
1 | entessa | entessa | entessa public licen[sc]e
1 | fair | fair licen | fair licen[sc]e
1 | frameworx | frameworx | frameworx open licen[sc]e
1 | lucent | lucent public | lucent public licen[sc]e
1 | miros | miros | miros licen[sc]e
1 | motosoto | motosoto | motosoto licen[sc]e
1 | multics | multics | multics licen[sc]e
1 | naumen | naumen | naumen public licen[sc]e
1 | nokia | nokia open | nokia open source licen[sc]e
1 | oset-pl | oset | oset (?:foundation )?public licen[sc]e
1 | rpl | reciprocal public | reciprocal public licen[sc]e
1 | ricoh | ricoh | ricoh source code public licen[sc]e
1 | simpl | simple public | simple public licen[sc]e
1 | sun-spl | sun public | sun public licen[sc]e
1 | vsl | vovida | vovida software licen[sc]e
1 | xnet | x net | x net licen[sc]e
1 | zpl | zope public | zope public licen[sc]e
0 | odbl-1.0 | open database | open database license (?:odbl )?(?:version |v )?v?1 0
1 | odbl | open database | open database licen[sc]e
1 | odc-by | open data commons | open data commons attribution licen[sc]e
1 | pddl | open data commons | open data commons public domain dedication and licen[sc]e
0 | cdla-permissive-2.0 | community data | community data license agreement permissive (?:version )?2 0
1 | cdla-permissive | community data | community data license agreement permissive
1 | cdla-sharing | community data | community data license agreement sharing
0 | ogl-3.0 | open government | open government licen[sc]e (?:version |v )?v?3(?: 0)?
1 | ogl | open government | open government licen[sc]e
1 | llama | llama | llama (?:2|3|3 1|3 2|3 3|4) community licen[sc]e(?: agreement)?
1 | gemma | gemma | gemma (?:licen[sc]e|terms of use licen[sc]e)
1 | rail | rail | (?:creativeml )?open rail(?: m| s)? licen[sc]e
0 | cc0-1.0 | cc0 | cc0 1 0(?: universal)?
1 | cc0 | cc0 | cc0
0 | cc0-1.0 | creative commons | creative commons (?:cc0|zero) (?:v )?1 0(?: universal)?
1 | cc0 | creative commons | creative commons (?:cc0|zero)
1 | pdm | public domain mark | (?:creative commons )?public domain mark(?: 1 0)?
0 | cc-by-nc-nd | creative commons | creative commons attribution non ?commercial no ?deriv(?:s|atives|ative works)(?: [1-4] [05])?(?: international| unported)?
0 | cc-by-nc-sa | creative commons | creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?(?: international| unported)?
0 | cc-by-nd | creative commons | creative commons attribution no ?deriv(?:s|atives|ative works)(?: [1-4] [05])?(?: international| unported)?
0 | cc-by-nc | creative commons | creative commons attribution non ?commercial(?: [1-4] [05])?(?: international| unported)?
0 | cc-by-sa | creative commons | creative commons attribution share ?alike(?: [1-4] [05])?(?: international| unported)?
1 | cc-by | creative commons | creative commons attribution(?: [1-4] [05])?(?: international| unported)?
2 | creative-commons | creative commons | creative commons
2 | public-domain | public domain | (?:released into|placed in|dedicated to|in) the public domain
2 | copyleft | copyleft | copyleft
2 | all-rights-reserved | copyright | copyright .{0,80}? all rights reserved
2 | proprietary | licen | (?:proprietary|commercial|end user) licen[sc]e(?: agreement)?
2 | unknown-license | licen | (?:see|read) (?:the )?licen[sc]e (?:file|txt|md)
"""


def _creative_commons() -> list[tuple[int, str, str, str]]:
    """Short forms such as ``cc by nc sa 4 0``: each kind with each of its versions, then without."""
    kinds = ("by nc nd", "by nc sa", "by nd", "by nc", "by sa", "by")
    dated = [
        (0, f"cc-{kind.replace(' ', '-')}-{version}", f"cc {kind}", f"cc {kind} {version.replace('.', ' ')}")
        for kind in kinds for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
    ]
    return dated + [(1, f"cc-{kind.replace(' ', '-')}", f"cc {kind}", f"cc {kind}") for kind in kinds]


def _identifiers(rules: list[tuple[int, str, str, str]]) -> list[tuple[int, str, str, str]]:
    """``spdx license identifier`` lines for every label with a version."""
    labels = dict.fromkeys(label for rank, label, _, _ in rules if rank == 0)
    return [(0, label, "spdx", "spdx license identifier " + label.replace("-", " ").replace(".", " ")) for label in labels]


_WRITTEN = [(int(r), label, keyword, pattern) for r, label, keyword, pattern in (line.split(" | ") for line in _TABLE.strip().splitlines())]
RULES = _WRITTEN + _creative_commons()
RULES += _identifiers(RULES)


def _anchors(wanted: list[tuple[str, str]]) -> list[str]:
    """Word beginnings of which every match of a (keyword, pattern) has one: ``licen`` where it always occurs, else the keyword."""
    found = set()
    for keyword, pattern in wanted:
        always, groups = pattern, 1
        while groups:
            always, groups = re.subn(r"\([^()]*\)\??", "", always)
        found.add("licen" if " licen" in always else keyword)
    return sorted(a for a in found if not any(a != b and a.startswith(b) for b in found))


# A text without any of these word beginnings has no license mention that the names and rules know.
ANCHORS = _anchors([(name, name) for name in NAMES] + [(keyword, pattern) for _, _, keyword, pattern in RULES])
