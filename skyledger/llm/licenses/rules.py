"""License detection rules for SPDX identifiers, URLs, names, notices and distinctive clauses.

Each rule has the format `label : keyword : pattern` and may continue on indented lines. Patterns
match whole words in normalised text (lower-cased words separated by single spaces), so
"Apache-2.0" becomes "apache 2 0". The keyword is a prefilter: a rule only runs on texts that
contain it, so it must occur in every match, starting at a word boundary. Earlier rules win ties.
"""

import re
from typing import NamedTuple


class EvidenceKind(NamedTuple):
    """An evidence category, with a priority for resolving overlaps and a confidence score."""

    name: str
    priority: int
    confidence: float


class Rule(NamedTuple):
    """A license detection rule. A rule without a label only suppresses other matches."""

    label: str | None
    kind: EvidenceKind
    keyword: str
    pattern: str


DISCLAIMER = EvidenceKind("disclaimer", 8, 0.0)
TAG = EvidenceKind("tag", 7, 1.0)
NOTICE = EvidenceKind("notice", 6, 0.95)
CLAUSE = EvidenceKind("clause", 5, 0.9)
URL = EvidenceKind("address", 4, 0.85)
PHRASE = EvidenceKind("phrase", 3, 0.8)
NAME = EvidenceKind("name", 2, 0.6)
HINT = EvidenceKind("hint", 1, 0.3)

_SHORTHANDS = {
    "<granted>": "(licen[cs]ed|released|distributed|published|available|provided|offered|shared)"
    " under (the terms (and conditions )?of )?(the |an? )?",
    "<license>": "licen[cs]e",
    "<v>": "(version |ver |v ?)?",
    "<spdx>": "spdx license identifier",
    "<gnu>": "as published by the free software foundation (either )?version",
    "<nc>": "non ?commercial",
    "<nd>": "no ?deriv(s|atives|ative works)",
    "<sa>": "share ?alike",
    "<cc>": "creativecommons org licenses",
}


def parse_rules(kind: EvidenceKind, rule_text: str) -> tuple[Rule, ...]:
    """Expand shorthands and parse rule definitions. The label `-` is parsed as None."""
    for shorthand, expansion in _SHORTHANDS.items():
        rule_text = rule_text.replace(shorthand, expansion)
    lines = re.sub(r"\n +", " ", rule_text).strip().splitlines()
    entries = (line.split(" : ") for line in lines)
    return tuple(
        Rule(None if label == "-" else label, kind, *rest) for label, *rest in entries
    )


# Literal phrases. Reports count every occurrence, including suppressed matches.
_PHRASES = """
mit : mit license : under the mit license
apache-2 : apache : apache license version 2
cc-by-nc : cc by : cc by nc
"""

# Negated or comparative mentions, which would otherwise be false positives.
_DISCLAIMERS = """
- : mit licen : (not|never|no longer) <granted>mit <license>
- : apache : (not|never|no longer) <granted>apache( <license>)?( <v>2( 0)?)?( <license>)?
- : gpl : (not|never|no longer) <granted>(gnu )?gpl( ?<v>[123]( 0)?)?
- : general public : (not|never|no longer) <granted>(gnu )?(lesser |affero )?general public
    <license>( <v>[123]( [01])?)?
- : bsd : (not|never|no longer) <granted>bsd( [234] clause)?( <license>)?
- : cc by : (not|never|no longer) <granted>cc by( nc)?( sa| nd)?( [1-4] [05])?
- : public domain : (not|never|no longer) (in|released into|dedicated to) the public domain
- : gpl : (in)?compatible with (the )?(gnu )?gpl( ?<v>[123]( 0)?)?
- : gpl : (gnu )?gpl( ?<v>[123]( 0)?)? (in)?compatib(le|ility)
- : mit licen : (unlike|similar to|compared (to|with)|instead of) the mit <license>
- : apache : (unlike|similar to|compared (to|with)|instead of) the apache <license>( <v>2( 0)?)?
- : public domain : (in the )?public domain (name|controller|registry|suffix)s?
"""

# SPDX short-form identifiers.
_TAGS = """
mit : spdx : <spdx> mit
mit-0 : spdx : <spdx> mit 0
apache-1.1 : spdx : <spdx> apache 1 1
apache-2 : spdx : <spdx> apache 2 0
gpl-1 : spdx : <spdx> gpl 1 0
gpl-2 : spdx : <spdx> gpl 2 0
gpl-3 : spdx : <spdx> gpl 3 0
lgpl-2 : spdx : <spdx> lgpl 2 0
lgpl-2.1 : spdx : <spdx> lgpl 2 1
lgpl-3 : spdx : <spdx> lgpl 3 0
agpl-3 : spdx : <spdx> agpl 3 0
gfdl : spdx : <spdx> gfdl 1 [123]
bsd-0 : spdx : <spdx> 0bsd
bsd-2 : spdx : <spdx> bsd 2 clause
bsd-3 : spdx : <spdx> bsd 3 clause
bsd-4 : spdx : <spdx> bsd 4 clause
isc : spdx : <spdx> isc
mpl-1.1 : spdx : <spdx> mpl 1 1
mpl-2 : spdx : <spdx> mpl 2 0
epl-1 : spdx : <spdx> epl 1 0
epl-2 : spdx : <spdx> epl 2 0
cddl : spdx : <spdx> cddl 1 [01]
eupl : spdx : <spdx> eupl 1 [012]
boost-1 : spdx : <spdx> bsl 1 0
busl-1.1 : spdx : <spdx> busl 1 1
artistic-2 : spdx : <spdx> artistic 2 0
zlib : spdx : <spdx> zlib
ofl : spdx : <spdx> ofl 1 [01]
unlicense : spdx : <spdx> unlicense
cc0 : spdx : <spdx> cc0 1 0
cc-by : spdx : <spdx> cc by [1-4] [05]
cc-by-sa : spdx : <spdx> cc by sa [1-4] [05]
cc-by-nd : spdx : <spdx> cc by nd [1-4] [05]
cc-by-nc : spdx : <spdx> cc by nc [1-4] [05]
cc-by-nc-sa : spdx : <spdx> cc by nc sa [1-4] [05]
cc-by-nc-nd : spdx : <spdx> cc by nc nd [1-4] [05]
"""

# Notices that grant a license or restrict use.
_NOTICES = """
mit : mit : <granted>mit( expat| x11)?( <license>)?
mit : mit style : governed by an? mit style <license>
mit : mit lizenz : unter der mit lizenz
mit : licence mit : sous (la )?licence mit
mit : licencia mit : bajo (la )?licencia mit
apache-2 : apache : <granted>apache( software)?( <license>)? <v>2( 0)?
apache-2 : apache : licensed to the apache software foundation asf under one or more contributor
apache-2 : apache : (unter der apache lizenz|sous (la )?licence apache|bajo (la )?licencia apache)
    <v>2( 0)?
gpl-2 : general public : <granted>gnu general public <license>( gpl)? <v>2( 0)?
gpl-3 : general public : <granted>gnu general public <license>( gpl)? <v>3( 0)?
gpl-1 : general public : gnu general public <license> <gnu> 1
gpl-2 : general public : gnu general public <license> <gnu> 2
gpl-3 : general public : gnu general public <license> <gnu> 3
gpl-2 : gpl : <granted>(gnu )?gpl ?<v>2( 0)?
gpl-3 : gpl : <granted>(gnu )?gpl ?<v>3( 0)?
lgpl-2 : library general : gnu library general public <license> <gnu> 2
lgpl-2.1 : lesser general : gnu lesser general public <license> <gnu> 2 1
lgpl-3 : lesser general : gnu lesser general public <license> <gnu> 3
lgpl-2.1 : lgpl : <granted>(gnu )?lgpl ?<v>2 1
lgpl-3 : lgpl : <granted>(gnu )?lgpl ?<v>3( 0)?
agpl-3 : affero : gnu affero general public <license> <gnu> 3
agpl-3 : agpl : <granted>(gnu )?agpl ?<v>3( 0)?
gfdl : free documentation : modify this document under the terms of the gnu free documentation
    <license>
bsd : bsd style : governed by a bsd style <license>
bsd-2 : bsd : <granted>(bsd (2|two) clause|(2|two) clause bsd|simplified bsd)( <license>)?
bsd-3 : bsd : <granted>(bsd (3|three) clause|(3|three) clause bsd|new bsd)( <license>)?
isc : isc licen : <granted>isc <license>
mpl-1.1 : mozilla : contents of this file are subject to the mozilla public <license> <v>1 1
mpl-2 : mozilla : subject to the terms of the mozilla public <license> <v>2 0
epl-1 : eclipse : <granted>eclipse public <license> <v>1 0
epl-2 : eclipse : <granted>eclipse public <license> <v>2 0
cddl : common development : subject to the terms of the common development and distribution
    <license>
eupl : eupl : <granted>eupl( <v>1 [012])?
boost-1 : boost software : <granted>boost software <license>
artistic-1 : perl itself : under the same terms as perl itself
ofl : open font : <granted>sil open font <license>
lppl : latex project : under the conditions of the latex project public <license>
ogl : open government : <granted>open government <license>
odbl : open database : <granted>open database <license>
cc0 : cc0 : <granted>cc0( 1 0)?
cc0 : waived all : has waived all copyright and related or neighbou?ring rights
cc-by : cc by : <granted>cc by(?! (nc|nd|sa) )( [1-4] [05])?
cc-by-sa : cc by : <granted>cc by sa
cc-by-nd : cc by : <granted>cc by nd
cc-by-nc : cc by : <granted>cc by nc
cc-by-nc-sa : cc by : <granted>cc by nc sa
cc-by-nc-nd : cc by : <granted>cc by nc nd
cc-by : creative commons : <granted>creative commons attribution
cc-by-sa : creative commons : <granted>creative commons attribution <sa>
cc-by-nd : creative commons : <granted>creative commons attribution <nd>
cc-by-nc : creative commons : <granted>creative commons attribution <nc>
cc-by-nc-sa : creative commons : <granted>creative commons attribution <nc> <sa>
cc-by-nc-nd : creative commons : <granted>creative commons attribution <nc> <nd>
public-domain : public domain : (released|placed|dedicated|put) (in|into|to) the public domain
proprietary : no part of : no part of this (publication|book|work|document|website) may be
    (reproduced|copied)
proprietary : unauthori : unauthori[sz]ed (copying|reproduction|distribution)( [^ ]+){0,8} is
    (strictly )?prohibited
proprietary : written : may not be (reproduced|copied|redistributed)( [^ ]+){0,12} without
    (the )?(prior |express )*written (permission|consent)
no-text-mining : data mining : rights (are )?reserved including (those|rights) for text and
    data mining
no-text-mining : to train : (may|must) not be used to train (ai|artificial intelligence|machine
    learning|(large )?language models)
"""

# Clauses that uniquely identify the full text of a license.
_CLAUSES = """
mit : free of charge : permission is hereby granted free of charge to any person obtaining a copy
mit : substantial portions : shall be included in all copies or substantial portions of the
    software
x11 : x consortium : name of the x consortium shall not be used in advertising
apache-1.1 : apache : this product includes software developed by the apache software foundation
apache-2 : through 9 : reproduction and distribution as defined by sections 1 through 9
gpl-2 : june 1991 : gnu general public license version 2 june 1991
gpl-3 : copyleft license : general public license is a free copyleft license for software and
    other kinds of works the licenses
lgpl-2.1 : lesser gpl : this is the first released version of the lesser gpl
lgpl-3 : lesser general : gnu lesser general public license incorporates the terms and conditions
    of version 3 of the gnu general public license
agpl-3 : network server : cooperation with the community in the case of network server software
gfdl : manual textbook : purpose of this license is to make a manual textbook or other
bsd : binary forms : redistribution and use in source and binary forms with or without
    modification are permitted
bsd-3 : endorse or promote : neither the name of( [^ ]+){1,16} may be used to endorse or promote
bsd-4 : advertising materials : all advertising materials mentioning features or use of this
    software must display
isc : without fee : for any purpose with or without fee is hereby granted provided that the above
bsd-0 : without fee : for any purpose with or without fee is hereby granted the software is
    provided
zlib : misrepresented : the origin of this software must not be misrepresented
boost-1 : or organization : free of charge to any person or organization obtaining a copy of the
    software
ncsa : deal with the software : to deal with the software without restriction
postgresql : written agreement : without fee and without a written agreement is hereby granted
unlicense : unencumbered : free and unencumbered software released into the public domain
cc0 : affirmer : affirmer hereby overtly fully permanently irrevocably and unconditionally waives
mpl-2 : secondary licenses : incompatible with secondary licenses (means|as defined by)
artistic-1 : artistic control : copyright holder maintains some semblance of artistic control
ofl : font software : neither the font software nor any of its individual components
python : python software : agreement is between the python software foundation psf and
openssl : openssl project : includes software developed by the openssl project
json : not evil : the software shall be used for good not evil
beerware : a beer : you can buy me a beer in return
ms-pl : accompanying software : this license governs use of the accompanying software if you use
"""

# URLs where licenses are published.
_URLS = """
mit : opensource org : opensource org licenses? mit
apache-2 : apache org : apache org licenses license 2 0
gpl-2 : gnu org : gnu org licenses (old licenses )?gpl 2 0
gpl-3 : gnu org : gnu org licenses gpl 3 0
gpl : gnu org : gnu org (licenses|copyleft) gpl (html|txt)
lgpl-2.1 : gnu org : gnu org licenses (old licenses )?lgpl 2 1
lgpl-3 : gnu org : gnu org licenses lgpl 3 0
agpl-3 : gnu org : gnu org licenses agpl( 3 0)?
gfdl : gnu org : gnu org (licenses|copyleft) fdl
bsd-2 : opensource org : opensource org licenses? bsd 2 clause
bsd-3 : opensource org : opensource org licenses? bsd 3 clause
isc : opensource org : opensource org licenses? isc
mpl-2 : mozilla org : mozilla org (en us )?mpl 2 0
epl-1 : eclipse org : eclipse org legal epl v10
epl-2 : eclipse org : eclipse org legal epl (2 0|v20)
boost-1 : boost org : boost org license 1 0
artistic-2 : perlfoundation : perlfoundation org artistic license 2 ?0
ofl : sil org : scripts sil org ofl
lppl : latex project : latex project org lppl
unlicense : unlicense : unlicense org
wtfpl : wtfpl : wtfpl net
odbl : opendatacommons : opendatacommons org licenses odbl
odc-by : opendatacommons : opendatacommons org licenses by
pddl : opendatacommons : opendatacommons org licenses pddl
ogl : nationalarchives : nationalarchives gov uk doc open government licence
cc0 : creativecommons : creativecommons org publicdomain zero
public-domain : creativecommons : creativecommons org publicdomain mark
cc-by : creativecommons : <cc> by
cc-by-sa : creativecommons : <cc> by sa
cc-by-nd : creativecommons : <cc> by nd
cc-by-nc : creativecommons : <cc> by nc
cc-by-nc-sa : creativecommons : <cc> by nc sa
cc-by-nc-nd : creativecommons : <cc> by (nc nd|nd nc)
"""

# License names and abbreviations, including German, French and Spanish Creative Commons names.
_NAMES = """
mit : mit licen : mit <license>
mit : expat : expat <license>
mit-0 : mit no : mit no attribution
x11 : x11 : x11 <license>
apache-1.1 : apache : apache( software)?( <license>)? <v>1 1
apache-2 : apache : apache (software )?<license> <v>2( 0)?
apache-2 : apache : apache ?2( 0)? <license>
gpl-1 : general public : (gnu )?general public <license> <v>1( 0)?
gpl-2 : general public : (gnu )?general public <license>( gpl)? <v>2( 0)?
gpl-3 : general public : (gnu )?general public <license>( gpl)? <v>3( 0)?
gpl-2 : general public : version 2 of the gnu general public <license>
gpl-3 : general public : version 3 of the gnu general public <license>
gpl-2 : gpl : (gnu )?gpl ?<v>2( 0)?
gpl-3 : gpl : (gnu )?gpl ?<v>3( 0)?
gpl : general public : gnu general public <license>
gpl : gnu gpl : gnu gpl
lgpl-2 : library general : (gnu )?library general public <license>( <v>2( 0)?)?
lgpl-2.1 : lesser general : (gnu )?lesser general public <license>( lgpl)? <v>2 1
lgpl-3 : lesser general : (gnu )?lesser general public <license>( lgpl)? <v>3( 0)?
lgpl-2.1 : lgpl : (gnu )?lgpl ?<v>2 1
lgpl-3 : lgpl : (gnu )?lgpl ?<v>3( 0)?
lgpl : lesser general : (gnu )?lesser general public <license>
lgpl : gnu lgpl : gnu lgpl
agpl-3 : affero : (gnu )?affero general public <license>( agpl)? <v>3( 0)?
agpl-3 : agpl : (gnu )?agpl ?<v>3( 0)?
agpl : affero : (gnu )?affero (general public <license>|gpl)
gfdl : free documentation : gnu free documentation <license>
gfdl : gfdl : gfdl( <v>1 [123])?
bsd : bsd : bsd( style)? <license>
bsd-0 : bsd : (zero clause bsd|bsd zero clause)( <license>)?
bsd-2 : bsd : (bsd (2|two) clause|(2|two) clause bsd|simplified bsd)( <license>)?
bsd-2 : freebsd : freebsd <license>
bsd-3 : bsd : (bsd (3|three) clause|(3|three) clause bsd)( <license>)?
bsd-3 : bsd : (new|modified|revised) bsd <license>
bsd-4 : bsd : (bsd (4|four) clause|(4|four) clause bsd|original bsd)( <license>)?
isc : isc licen : isc <license>
mpl-1.1 : mozilla : mozilla public <license> <v>1 1
mpl-2 : mozilla : mozilla public <license> <v>2( 0)?
mpl-2 : mpl : mpl ?<v>2( 0)?
mpl : mozilla : mozilla public <license>
epl-1 : eclipse : eclipse public <license> <v>1( 0)?
epl-2 : eclipse : eclipse public <license> <v>2( 0)?
epl : eclipse : eclipse public <license>
cpl : common public : common public <license>
cddl : common development : common development and distribution <license>
eupl : union public : european union public <license>
cecill : cecill : cecill( [bc]| <v>[12]( [01])?)?
artistic-1 : artistic : artistic <license> <v>1 0
artistic-2 : artistic : artistic <license> <v>2( 0)?
boost-1 : boost software : boost software <license>
zlib : zlib : zlib( libpng)? <license>
python : python software : python software foundation <license>
php : php licen : php <license> <v>3( 01?)?
ruby : ruby : ruby( s)? <license>
postgresql : postgresql : postgresql <license>
openssl : openssl : openssl <license>
ncsa : ncsa : ncsa open source <license>
afl : academic free : academic free <license>
osl : open software : open software <license>
ecl : educational community : educational community <license>
upl : universal permissive : universal permissive <license>
blue-oak : blue oak : blue oak model <license>
mulan : mulan : mulan (psl|permissive software <license>)
ms-pl : microsoft public : microsoft public <license>
ms-rl : microsoft reciprocal : microsoft reciprocal <license>
apsl : apple public : apple public source <license>
zpl : zope public : zope public <license>
w3c : w3c software : w3c software (and document )?(notice and )?<license>
unicode : unicode : unicode (inc )?<license> (agreement|v3)
lppl : latex project : latex project public <license>
ofl : open font : (sil )?open font <license>
sspl : server side public : server side public <license>
busl-1.1 : business source : business source <license>
elastic-2 : elastic licen : elastic <license> <v>2( 0)?
commons-clause : commons clause : commons clause( <license> condition)?
polyform : polyform : polyform (<nc>|shield|strict|perimeter|small business|free trial)
openrail : openrail : (creativeml |bigscience |bigcode )?openrail( m)?
unlicense : unlicense : the unlicense
wtfpl : wtfpl : wtfpl
beerware : beer : beer ?ware <license>
odbl : open database : open database <license>
odbl : odbl : odbl( <v>1 0)?
odc-by : open data commons : open data commons attribution <license>
pddl : domain dedication : public domain dedication (and )?<license>
cdla : community data : community data <license> agreement
ogl : open government : open government <license>
etalab : licence ouverte : licence ouverte( open licence)?
dl-de : datenlizenz : datenlizenz deutschland
free-art : free art : free art <license>
free-art : art libre : licence art libre
cc0 : cc0 : cc0( 1 0)?( universal)?
cc0 : creative commons : creative commons zero
cc-by : cc by : cc by ([1-4] [05]|<license>)
cc-by-sa : cc by : cc by sa
cc-by-nd : cc by : cc by nd
cc-by-nc-sa : cc by : cc by nc sa
cc-by-nc-nd : cc by : cc by nc nd
cc-by : creative commons : creative commons attribution
cc-by-sa : attribution : (creative commons )?attribution <sa>
cc-by-nd : attribution : (creative commons )?attribution <nd>
cc-by-nc : attribution : (creative commons )?attribution <nc>
cc-by-nc-sa : attribution : (creative commons )?attribution <nc> <sa>
cc-by-nc-nd : attribution : (creative commons )?attribution <nc> <nd>
cc-by : namensnennung : namensnennung [1-4] [05]
cc-by-sa : namensnennung : namensnennung weitergabe unter gleichen bedingungen
cc-by-nd : namensnennung : namensnennung keine ?bearbeitung(en)?
cc-by-nc : namensnennung : namensnennung nicht ?kommerziell
cc-by-nc-sa : namensnennung : namensnennung nicht ?kommerziell weitergabe unter gleichen
cc-by-nc-nd : namensnennung : namensnennung nicht ?kommerziell keine ?bearbeitung(en)?
cc-by-sa : attribution : (creative commons )?attribution partage dans les mêmes conditions
cc-by-nd : attribution : (creative commons )?attribution pas de modification
cc-by-nc : attribution : (creative commons )?attribution pas d[ ’]utilisation commerciale
cc-by-nc-sa : attribution : (creative commons )?attribution pas d[ ’]utilisation commerciale
    partage dans les mêmes conditions
cc-by-nc-nd : attribution : (creative commons )?attribution pas d[ ’]utilisation commerciale pas
    de modification
cc-by : atribución : atribución [1-4] [05]
cc-by-sa : atribución : atribución compartir ?igual
cc-by-nd : atribución : atribución sin ?derivadas
cc-by-nc : atribución : atribución no ?comercial
cc-by-nc-sa : atribución : atribución no ?comercial compartir ?igual
cc-by-nc-nd : atribución : atribución no ?comercial sin ?derivadas
"""

# Weak signals that do not identify a specific license.
_HINTS = """
all-rights-reserved : all rights : all rights (are )?reserved
all-rights-reserved : alle rechte : alle rechte vorbehalten
all-rights-reserved : tous droits : tous droits r[ée]serv[ée]s
all-rights-reserved : los derechos : todos los derechos reservados
creative-commons : some rights : some rights reserved
creative-commons : creative commons : creative commons (<license>|lizenz)
public-domain : public domain : in the public domain
proprietary : confidential : proprietary and confidential|confidential and proprietary
non-commercial : use only : for (personal (and )?)?<nc> use only
non-commercial : purposes only : for (research|academic|educational) purposes only
"""

RULES = (
    *parse_rules(DISCLAIMER, _DISCLAIMERS),
    *parse_rules(TAG, _TAGS),
    *parse_rules(NOTICE, _NOTICES),
    *parse_rules(CLAUSE, _CLAUSES),
    *parse_rules(URL, _URLS),
    *parse_rules(PHRASE, _PHRASES),
    *parse_rules(NAME, _NAMES),
    *parse_rules(HINT, _HINTS),
)
