"""Pattern rules for license detection.

Each pattern is a regular expression over lowercase words separated by single spaces, so
"Version 2.0" is normalized to ``version 2 0``. The one uppercase word in a pattern is its prefilter
keyword: every match contains that word, and the pattern is run only on texts that contain it.
Rules are grouped by type of evidence, strongest first.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    """A detection rule. A ``base`` rule matches a license family; its label is never suppressed."""

    label: str
    keyword: str
    pattern: str
    priority: int
    confidence: float
    base: bool = False


# Regex fragments shared by many patterns.
_PATTERN_MACROS = {
    "{license}": "licen[cs]e",
    "{licensed}": "(?:available|distributed|licen[cs]ed|provided|published|released)",
    "{version}": "(?:version |ver |v ?)?",
    "{or later}": "(?:only )?or (?:at your option )?(?:any )?(?:later|newer)",
    "{by the fsf}": "as published by the free software foundation (?:either )?",
    "{nc}": "non ?commercial",
    "{nd}": "no ?deriv(?:s|atives|ative works)",
    "{sa}": "share ?alike",
}

_SPDX_RULES = """
    0bsd             SPDX license identifier 0bsd
    agpl-3.0         SPDX license identifier agpl 3 0(?: only| or later)?
    apache-2.0       SPDX license identifier apache 2 0
    artistic-2.0     SPDX license identifier artistic 2 0
    bsd-2-clause     SPDX license identifier bsd 2 clause
    bsd-3-clause     SPDX license identifier bsd 3 clause
    bsd-4-clause     SPDX license identifier bsd 4 clause
    bsl-1.0          SPDX license identifier bsl 1 0
    busl-1.1         SPDX license identifier busl 1 1
    cc-by            SPDX license identifier cc by [1-4] [05]
    cc-by-nc         SPDX license identifier cc by nc [1-4] [05]
    cc-by-sa         SPDX license identifier cc by sa [1-4] [05]
    cc0              SPDX license identifier cc0 1 0
    cddl             SPDX license identifier cddl 1 [01]
    epl-1.0          SPDX license identifier epl 1 0
    epl-2.0          SPDX license identifier epl 2 0
    eupl             SPDX license identifier eupl 1 [012]
    gfdl             SPDX license identifier gfdl 1 [123]
    gpl-2.0          SPDX license identifier gpl 2 0(?: only)?
    gpl-2.0-or-later SPDX license identifier gpl 2 0 or later
    gpl-3.0          SPDX license identifier gpl 3 0(?: only)?
    gpl-3.0-or-later SPDX license identifier gpl 3 0 or later
    isc              SPDX license identifier isc
    lgpl-2.1         SPDX license identifier lgpl 2 1(?: only| or later)?
    lgpl-3.0         SPDX license identifier lgpl 3 0(?: only| or later)?
    mit              SPDX license identifier mit
    mit-0            SPDX license identifier mit 0
    mpl-2.0          SPDX license identifier mpl 2 0
    ofl              SPDX license identifier ofl 1 [01]
    postgresql       SPDX license identifier postgresql
    unlicense        SPDX license identifier unlicense
    zlib             SPDX license identifier zlib
"""

_CLAUSE_RULES = """
    agpl-3.0         gnu AFFERO general public {license} {by the fsf}version 3
    agpl-3.0         users interacting with it REMOTELY through a computer network
    apache-1.1       includes software developed by the APACHE software foundation
    apache-2.0       licensed to the apache software foundation ASF under one or more
    apache-2.0       {licensed} under (?:the )?APACHE {license} {version}2(?: 0)?
    artistic         maintains some SEMBLANCE of artistic control
    beerware         you can buy me a BEER in return
    bsd              REDISTRIBUTION and use in source and binary forms
    bsd              REDISTRIBUTIONS of source code must retain the above copyright notice
    bsd              REDISTRIBUTIONS in binary form must reproduce the above copyright notice
    bsd-3-clause     be used to ENDORSE or promote products derived from this software
    bsd-4-clause     all advertising materials MENTIONING features or use of this software
    bsl-1.0          to any person or organization OBTAINING a copy of the software
    busl-1.1         LICENSOR may make an additional use grant
    cc0              has WAIVED all copyright and related or neighbou?ring rights
    commons-clause   provided to you by the LICENSOR under the {license} as defined below
    elastic-2.0      provide the software to third parties as a HOSTED or managed service
    epl              accompanying program is provided under the terms of this ECLIPSE public
    fsfap            are permitted in any medium without ROYALTY provided the copyright notice
    gfdl             with no INVARIANT sections no front cover texts
    gpl-2.0          GNU general public {license} {by the fsf}version 2
    gpl-2.0-or-later GNU general public {license} {by the fsf}version 2 of the {license} {or later}
    gpl-3.0          GNU general public {license} {by the fsf}version 3
    gpl-3.0-or-later GNU general public {license} {by the fsf}version 3 of the {license} {or later}
    hpnd             and its documentation for any purpose and without fee is HEREBY granted
    isc              this software for any purpose with or without fee is HEREBY granted
    json             the software shall be used for good not EVIL
    lgpl-2.0         GNU library general public {license} {by the fsf}version 2
    lgpl-2.1         GNU lesser general public {license} {by the fsf}version 2 1
    lgpl-3.0         GNU lesser general public {license} {by the fsf}version 3
    mit              permission is HEREBY granted free of charge to any person obtaining a copy
    mpl-1.1          contents of this file are subject to the MOZILLA public {license}
    mpl-2.0          source code form is subject to the terms of the MOZILLA public {license}
    mpl-2.0          if a copy of the MPL was not distributed with this file
    ofl              this font software is licensed under the SIL open font {license}
    postgresql       without fee and without a written agreement is HEREBY granted
    proprietary      UNAUTHORIZED (?:copying|distribution|use)(?: [^ ]+){0,9} prohibited
    proprietary      UNAUTHORISED (?:copying|distribution|use)(?: [^ ]+){0,9} prohibited
    proprietary      no part of this (?:book|document|publication|work) may be REPRODUCED
    proprietary      may not be published broadcast rewritten or REDISTRIBUTED
    public-domain    the authors? DISCLAIMS copyright to this source code
    unlicense        this is free and UNENCUMBERED software released into the public domain
    zlib             the origin of this software must not be MISREPRESENTED
    zlib             altered source versions must be PLAINLY marked as such
"""

_URL_RULES = """
    agpl-3.0         GNU org licenses agpl(?: 3 0)?
    apache-2.0       APACHE org licenses license 2 0
    apache-2.0       OPENSOURCE org licenses? apache 2 0
    artistic-2.0     PERLFOUNDATION org artistic license (?:2 0|20)
    blueoak-1.0      BLUEOAKCOUNCIL org license 1 0 0
    bsd-2-clause     OPENSOURCE org licenses? bsd 2 clause
    bsd-3-clause     OPENSOURCE org licenses? bsd 3 clause
    bsl-1.0          BOOST org license 1 0 txt
    cc-by            CREATIVECOMMONS org licenses by
    cc-by-nc         CREATIVECOMMONS org licenses by nc
    cc-by-nc-nd      CREATIVECOMMONS org licenses by nc nd
    cc-by-nc-sa      CREATIVECOMMONS org licenses by nc sa
    cc-by-nd         CREATIVECOMMONS org licenses by nd
    cc-by-sa         CREATIVECOMMONS org licenses by sa
    cc0              CREATIVECOMMONS org publicdomain zero
    cecill           CECILL info
    epl-1.0          eclipse org legal EPL v10
    epl-2.0          eclipse org legal EPL (?:2 0|v20)
    gfdl             GNU org (?:copyleft|licenses) fdl
    gpl              GNU org (?:copyleft|licenses) gpl
    gpl-2.0          GNU org licenses (?:old licenses )?gpl 2 0
    gpl-3.0          GNU org licenses gpl 3 0
    isc              OPENSOURCE org licenses? isc
    lgpl             GNU org licenses (?:old licenses )?lgpl
    lppl             latex project org LPPL
    mit              OPENSOURCE org licenses? mit
    mit              CHOOSEALICENSE com licenses mit
    mpl-2.0          MOZILLA org (?:en us )?mpl 2 0
    odbl             OPENDATACOMMONS org licenses odbl
    odc-by           OPENDATACOMMONS org licenses by
    ofl              scripts SIL org ofl
    ogl              NATIONALARCHIVES gov uk doc open government licence
    pddl             OPENDATACOMMONS org licenses pddl
    php              PHP net license 3 01?
    public-domain    CREATIVECOMMONS org publicdomain mark
    unicode          UNICODE org (?:copyright html|license txt)
    unlicense        UNLICENSE org
    w3c              W3 org consortium legal (?:[0-9]+ )?copyright software
    wtfpl            WTFPL net
"""

_NAME_RULES = """
    0bsd             (?:0|zero) clause BSD
    0bsd             BSD zero clause {license}
    afl              ACADEMIC free {license}
    agpl             (?:gnu )?AFFERO (?:gpl|general public {license})
    agpl-3.0         (?:gnu )?AFFERO general public {license} {version}3(?: 0)?
    apache-1.1       APACHE (?:software )?{license} {version}1 1
    apache-2.0       APACHE (?:software )?{license} {version}2(?: 0)?
    apache-2.0       APACHE {version}2(?: 0)? {license}d?
    apsl             APPLE public source {license}
    artistic         (?:perl|under the) ARTISTIC {license}
    artistic-2.0     ARTISTIC {license} {version}2 0
    bsd-2-clause     (?:2 clause|two clause|simplified) BSD(?: {license})?
    bsd-2-clause     BSD 2 clause
    bsd-3-clause     (?:3 clause|three clause|modified|new|revised) BSD {license}
    bsd-3-clause     BSD 3 clause
    bsd-4-clause     (?:4 clause|four clause|original) BSD {license}
    bsl-1.0          BOOST software {license}
    busl-1.1         business source LICENSE
    cc-by            creative COMMONS attribution
    cc-by            CC by (?:[1-4] [05]|{license})
    cc-by            creative COMMONS (?:namensnennung|paternité|reconocimiento|atribución)
    cc-by-nc         creative COMMONS attribution {nc}
    cc-by-nc         CC by nc(?: [1-4] [05])?
    cc-by-nc-nd      (?:creative commons )?ATTRIBUTION {nc} {nd}
    cc-by-nc-nd      CC by nc nd
    cc-by-nc-sa      (?:creative commons )?ATTRIBUTION {nc} {sa}
    cc-by-nc-sa      CC by nc sa
    cc-by-nd         (?:creative commons )?ATTRIBUTION {nd}
    cc-by-nd         CC by nd
    cc-by-sa         (?:creative commons )?ATTRIBUTION {sa}
    cc-by-sa         CC by sa
    cc0              creative COMMONS (?:zero|cc0)
    cc0              CC0 1 0(?: universal)?
    cddl             common development and distribution LICENSE
    cdla             community data LICENSE agreement
    cecill           {license} CECILL|CECILL (?:[bc] )?{license}
    cpal             common public ATTRIBUTION {license}
    cpl              common public LICENSE
    ecl              educational community LICENSE
    elastic-2.0      ELASTIC {license} {version}2(?: 0)?
    epl              ECLIPSE public {license}
    epl-1.0          ECLIPSE public {license} {version}1 0
    epl-2.0          ECLIPSE public {license} {version}2 0
    etalab           licence OUVERTE
    eupl             european union public LICENCE
    eupl             european union public LICENSE
    gfdl             GNU free documentation {license}
    gpl              GNU (?:gpl|(?:general )?public {license})
    gpl              licence publique générale GNU
    gpl              licencia pública general (?:de )?GNU
    gpl-1.0          (?:gnu )?general public LICENSE {version}1(?: 0)?
    gpl-2.0          (?:gnu )?general public LICENSE (?:gpl )?{version}2(?: 0)?
    gpl-2.0-or-later (?:gnu )?general public LICENSE {version}2(?: 0)? {or later}
    gpl-3.0          (?:gnu )?general public LICENSE (?:gpl )?{version}3(?: 0)?
    gpl-3.0-or-later (?:gnu )?general public LICENSE {version}3(?: 0)? {or later}
    isc              ISC {license}
    lgpl             (?:gnu )?(?:lesser|library) general public LICENSE
    lgpl             (?:gnu )?(?:lesser|library) general public LICENCE
    lgpl-2.0         (?:gnu )?library general public LICENSE {version}2(?: 0)?(?: {or later})?
    lgpl-2.1         (?:gnu )?lesser general public LICENSE {version}2(?: 1)?(?: {or later})?
    lgpl-3.0         (?:gnu )?lesser general public LICENSE {version}3(?: 0)?(?: {or later})?
    lppl             LATEX project public {license}
    mit              {licensed} under (?:an? |the )?(?:terms of the )?MIT(?: {license})?
    mit              EXPAT {license}
    mit-0            MIT no attribution
    mpl              MOZILLA public {license}
    mpl-1.1          MOZILLA public {license} {version}1 1
    mpl-2.0          MOZILLA public {license} {version}2(?: 0)?
    ms-pl            microsoft public LICENSE
    ms-rl            microsoft RECIPROCAL {license}
    mulan            MULAN (?:psl|permissive software {license})
    ncsa             illinois NCSA open source {license}
    odbl             open database LICENSE
    odc-by           open data COMMONS attribution {license}
    ofl              open FONT {license}
    ogl              open government LICENCE
    openrail         CREATIVEML open ?rail
    openssl          OPENSSL {license}
    osl              open software LICENSE
    pddl             public domain DEDICATION and {license}
    php              PHP {license}
    polyform         POLYFORM (?:noncommercial|perimeter|shield|small business|strict)
    postgresql       POSTGRESQL {license}
    psf              PYTHON software foundation {license}
    ruby             RUBY {license}
    sleepycat        SLEEPYCAT (?:public )?{license}
    sspl             server side public LICENSE
    unlicense        under the UNLICENSE
    upl              universal PERMISSIVE {license}
    w3c              W3C (?:software|document)(?: and document)?(?: notice and)? {license}
    x11              X11 {license}
    zlib             ZLIB (?:libpng )?{license}
    zpl              ZOPE public {license}
"""

_FAMILY_RULES = """
    apache           apache LICENSE
    gpl              general public LICENSE
    mit              mit LICENSE
"""

_MENTION_RULES = """
    agpl             AGPL
    agpl-3.0         AGPL {version}3
    agpl-3.0         AGPLV3
    bsd              BSD (?:style )?{license}d?
    cc               creative COMMONS (?:{license}|lizenz)
    cc0              CC0
    cddl             CDDL
    eupl             EUPL
    gfdl             GFDL
    gpl              under (?:the )?(?:terms of the )?GPL
    gpl              GPL {license}d?
    gpl-2.0          GPL {version}2
    gpl-2.0          GPLV2
    gpl-3.0          GPL {version}3
    gpl-3.0          GPLV3
    lgpl             LGPL
    lgpl-2.1         LGPL {version}2 1
    lgpl-3.0         LGPL {version}3
    lgpl-3.0         LGPLV3
    mit              mit LICENSED
    mit              mit LICENCE
    mpl-2.0          MPL {version}2
    non-commercial   for (?:personal (?:and )?)?non COMMERCIAL (?:use|purposes) only
    non-commercial   for NONCOMMERCIAL (?:use|purposes) only
    odbl             ODBL
    proprietary      all rights RESERVED
    proprietary      alle rechte VORBEHALTEN
    proprietary      tous DROITS réservés
    proprietary      todos los derechos RESERVADOS
    proprietary      todos os direitos RESERVADOS
    proprietary      tutti i diritti RISERVATI
    proprietary      PROPRIETARY and confidential
    public-domain    (?:dedicated|placed|released) (?:in|into|to) the public DOMAIN
    sspl             SSPL
    wtfpl            WTFPL
"""


def parse_rules(
    table: str, priority: int, confidence: float, base: bool = False
) -> Iterator[Rule]:
    """Parse rules from a text table with one label and pattern per line, expanding macros."""
    for line in table.strip().splitlines():
        label, pattern = line.split(maxsplit=1)
        (keyword,) = set(re.findall(r"[A-Z][A-Z0-9]+", pattern))
        for macro, expansion in _PATTERN_MACROS.items():
            pattern = pattern.replace(macro, expansion)
        yield Rule(label, keyword.lower(), pattern.lower(), priority, confidence, base)


RULES = (
    *parse_rules(_SPDX_RULES, priority=6, confidence=1.0),
    *parse_rules(_CLAUSE_RULES, priority=5, confidence=0.95),
    *parse_rules(_URL_RULES, priority=4, confidence=0.9),
    *parse_rules(_NAME_RULES, priority=3, confidence=0.85),
    *parse_rules(_FAMILY_RULES, priority=2, confidence=0.7, base=True),
    *parse_rules(_MENTION_RULES, priority=1, confidence=0.5),
)
