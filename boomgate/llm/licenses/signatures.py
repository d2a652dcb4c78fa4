"""Licence signature rules, in descending order of priority.

Patterns are written for normalised text: lower-case words of letters and digits, joined by single spaces, so that
"GPL-3.0" becomes "gpl 3 0". They match whole words. The part in angle brackets is the rule's keyword: a literal that
every match contains. A pattern runs only if its keyword is present. ``~`` stands for an optional "v" or "version".
"""

import re
from dataclasses import dataclass
from functools import cached_property

# Phrases that are always reported, regardless of context.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Label for rules that only suppress overlapping matches.
NO_LICENSE = "none"

_NEGATION_RULES = r"""
none  <not> (licen[cs]ed|released|distributed|available|covered) (under|by) (the |an? |any )?(\S+ ){1,4}?licen[cs]e
none  <no longer> (licen[cs]ed|released|distributed|available) under (the |an? )?(\S+ ){1,4}?licen[cs]e
none  <incompatible with> (the )?(\S+ ){1,4}?licen[cs]e
none  not in the <public domain>
none  (mit|apache|bsd|isc) licen[cs]e <plate>s?
none  <cc by> (e ?mail|mistake|default|accident)
"""

_SPDX_TAG_RULES = r"""
0bsd                <spdx license identifier> 0bsd
afl-3.0             <spdx license identifier> afl 3 0
agpl-3.0-or-later   <spdx license identifier> agpl 3 0 or later
agpl-3.0            <spdx license identifier> agpl 3 0( only)?
apache-1.1          <spdx license identifier> apache 1 1
apache-2.0          <spdx license identifier> apache 2 0
artistic-2.0        <spdx license identifier> artistic 2 0
bsd-2-clause        <spdx license identifier> bsd 2 clause
bsd-3-clause        <spdx license identifier> bsd 3 clause
bsd-4-clause        <spdx license identifier> bsd 4 clause
bsl-1.0             <spdx license identifier> bsl 1 0
busl-1.1            <spdx license identifier> busl 1 1
cc0-1.0             <spdx license identifier> cc0 1 0
cddl-1.0            <spdx license identifier> cddl 1 0
curl                <spdx license identifier> curl
epl-1.0             <spdx license identifier> epl 1 0
epl-2.0             <spdx license identifier> epl 2 0
eupl-1.2            <spdx license identifier> eupl 1 2
gpl-2.0-or-later    <spdx license identifier> gpl 2 0 or later
gpl-2.0             <spdx license identifier> gpl 2 0( only)?
gpl-3.0-or-later    <spdx license identifier> gpl 3 0 or later
gpl-3.0             <spdx license identifier> gpl 3 0( only)?
isc                 <spdx license identifier> isc
lgpl-2.1-or-later   <spdx license identifier> lgpl 2 1 or later
lgpl-2.1            <spdx license identifier> lgpl 2 1( only)?
lgpl-3.0-or-later   <spdx license identifier> lgpl 3 0 or later
lgpl-3.0            <spdx license identifier> lgpl 3 0( only)?
mit-0               <spdx license identifier> mit 0
mit                 <spdx license identifier> mit
mpl-2.0             <spdx license identifier> mpl 2 0
ms-pl               <spdx license identifier> ms pl
ncsa                <spdx license identifier> ncsa
ofl-1.1             <spdx license identifier> ofl 1 1
openssl             <spdx license identifier> openssl
postgresql          <spdx license identifier> postgresql
psf-2.0             <spdx license identifier> (psf|python) 2 0
unlicense           <spdx license identifier> unlicense
upl-1.0             <spdx license identifier> upl 1 0
x11                 <spdx license identifier> x11
zlib                <spdx license identifier> zlib
"""

_URL_RULES = r"""
apache-2.0          <apache org licenses> license 2 0
apache-1.1          <apache org licenses> license 1 1
agpl-3.0            <gnu org> licenses agpl( 3 0)?
gfdl                <gnu org> (licenses|copyleft) fdl( 1 [123])?
gpl-2.0             <gnu org> licenses (old licenses )?gpl 2 0
gpl-3.0             <gnu org> licenses gpl 3 0
gpl                 <gnu org> (licenses|copyleft) gpl
lgpl-2.1            <gnu org> licenses (old licenses )?lgpl 2 1
lgpl-3.0            <gnu org> licenses lgpl 3 0
cc-by-nc-nd         <creativecommons org> licenses by (nc nd|nd nc)( \d \d)?
cc-by-nc-sa         <creativecommons org> licenses by nc sa( \d \d)?
cc-by-nc            <creativecommons org> licenses by nc( \d \d)?
cc-by-nd            <creativecommons org> licenses by nd( \d \d)?
cc-by-sa            <creativecommons org> licenses by sa( \d \d)?
cc-by               <creativecommons org> licenses by( \d \d)?
cc0-1.0             <creativecommons org> publicdomain zero( 1 0)?
public-domain       <creativecommons org> (publicdomain mark|licenses publicdomain)
apache-2.0          <opensource org> licenses? apache ?2 0
bsd-2-clause        <opensource org> licenses? bsd (2 clause|license)
bsd-3-clause        <opensource org> licenses? bsd 3 clause
isc                 <opensource org> licenses? isc
mit                 <opensource org> licenses? mit( license)?
mit                 <mit license org>
mpl-1.1             <mozilla org> (en us )?mpl (mpl )?1 1
mpl-2.0             <mozilla org> (en us )?mpl 2 0
epl-1.0             <eclipse org legal> epl v10
epl-2.0             <eclipse org legal> epl (2 0|v20)
bsl-1.0             <boost org license> 1 0
odbl-1.0            <opendatacommons org> licenses odbl
odc-by-1.0          <opendatacommons org> licenses by
pddl-1.0            <opendatacommons org> licenses pddl
ofl-1.1             scripts <sil org ofl>
ogl-uk              <nationalarchives gov uk> doc open government licence
unlicense           <unlicense org>
wtfpl               <wtfpl net>
"""

_VERSIONED_NAME_RULES = r"""
agpl-3.0-or-later   (gnu )?<affero> general public licen[cs]e (\S+ ){0,9}?version 3 (\S+ ){0,8}?later version
lgpl-2.1-or-later   (gnu )?<lesser general public> licen[cs]e (\S+ ){0,9}?version 2 1 (\S+ ){0,8}?later version
lgpl-3.0-or-later   (gnu )?<lesser general public> licen[cs]e (\S+ ){0,9}?version 3 (\S+ ){0,8}?later version
gpl-2.0-or-later    gnu <general public> licen[cs]e (\S+ ){0,9}?version 2 (\S+ ){0,8}?later version
gpl-3.0-or-later    gnu <general public> licen[cs]e (\S+ ){0,9}?version 3 (\S+ ){0,8}?later version
gpl-2.0-or-later    (gnu )?<gpl>~2( 0)? or (any )?(later|newer|higher)
gpl-3.0-or-later    (gnu )?<gpl>~3( 0)? or (any )?(later|newer|higher)
agpl-3.0            (gnu )?<affero> (general public licen[cs]e|gpl)~3( 0)?
agpl-3.0            (gnu )?<agpl>~3( 0)?
lgpl-2.0            (gnu )?<library general public> licen[cs]e~2( 0)?
lgpl-2.1            (gnu )?<lesser general public> licen[cs]e~2 1
lgpl-3.0            (gnu )?<lesser general public> licen[cs]e~3( 0)?
lgpl-2.1            (gnu )?<lgpl>~2 1
lgpl-3.0            (gnu )?<lgpl>~3( 0)?
gpl-1.0             (gnu )?<general public> licen[cs]e~1( 0)?
gpl-2.0             (gnu )?<general public> licen[cs]e( gpl)?~2( 0)?
gpl-3.0             (gnu )?<general public> licen[cs]e( gpl)?~3( 0)?
gpl-2.0             version 2 of the gnu <general public> licen[cs]e
gpl-3.0             version 3 of the gnu <general public> licen[cs]e
gpl-2.0             (gnu )?<gpl>~2( 0)?
gpl-3.0             (gnu )?<gpl>~3( 0)?
gfdl-1.2            (gnu )?<free documentation> licen[cs]e~1 2
gfdl-1.3            (gnu )?<free documentation> licen[cs]e~1 3
apache-1.0          <apache> (software )?licen[cs]e~1 0
apache-1.1          <apache> (software )?licen[cs]e~1 1
apache-2.0          <apache> (software |public )?licen[cs]e~2( 0)?
apache-2.0          <apache>~2( 0)? licen[cs]ed?
apache-2.0          (licen[cs]e|licen[cs]ed under|released under)( the)? <apache>~2( 0)?
mpl-1.0             <mozilla public> licen[cs]e~1 0
mpl-1.1             <mozilla public> licen[cs]e~1 1
mpl-2.0             <mozilla public> licen[cs]e~2( 0)?
mpl-1.1             <mpl>~1 1
mpl-2.0             <mpl>~2 0
epl-1.0             <eclipse public> licen[cs]e~1 0
epl-2.0             <eclipse public> licen[cs]e~2 0
cddl-1.0            <common development and distribution> licen[cs]e( cddl)?~1 0
cddl-1.1            <common development and distribution> licen[cs]e( cddl)?~1 1
cpl-1.0             <common public> licen[cs]e~1 0
eupl-1.1            <european union public> licen[cs]e( eupl)?~1 1
eupl-1.2            <european union public> licen[cs]e( eupl)?~1 2
eupl-1.2            <eupl>~1 2
afl-2.1             <academic free> licen[cs]e~2 1
afl-3.0             <academic free> licen[cs]e~3 0
osl-3.0             <open software> licen[cs]e~3 0
artistic-1.0        <artistic licen>[cs]e~1 0
artistic-2.0        <artistic licen>[cs]e~2 0
bsl-1.0             <boost software> licen[cs]e~1 0
busl-1.1            <business source> licen[cs]e~1 1
sspl-1.0            <server side public> licen[cs]e~1( 0)?
elastic-2.0         <elastic licen>[cs]e~2( 0)?
ecl-2.0             <educational community> licen[cs]e~2 0
lppl-1.3            <latex project public> licen[cs]e~1 3[abc]?
ofl-1.1             (sil )?<open font> licen[cs]e~1 1
zpl-2.1             <zope public> licen[cs]e( zpl)?~2 1
cecill-2.1          <cecill>( licen[cs]e)?~2 1
mulanpsl-2.0        <mulan> (psl|permissive software licen[cs]e)~2
upl-1.0             <universal permissive> licen[cs]e( upl)?~1 0
apsl-2.0            <apple public source> licen[cs]e~2 0
cdla-permissive     <community data> licen[cs]e agreement permissive(~[12] 0)?
cdla-sharing        <community data> licen[cs]e agreement sharing(~1 0)?
0bsd                (zero|0) <clause bsd>( licen[cs]e)?
bsd-2-clause        (2|two) <clause bsd>( licen[cs]e)?
bsd-3-clause        (3|three) <clause bsd>( licen[cs]e)?
bsd-4-clause        (4|four) <clause bsd>( licen[cs]e)?
bsd-2-clause        <bsd> (2|two) clause
bsd-3-clause        <bsd> (3|three) clause
bsd-4-clause        <bsd> (4|four) clause
bsd-2-clause        <simplified bsd> licen[cs]e
bsd-3-clause        (new|modified|revised) <bsd> licen[cs]e
bsd-4-clause        (original|old) <bsd> licen[cs]e
mit-0               <mit no attribution>( licen[cs]e)?
cc-by-nc-nd         <cc by> nc nd( \d \d)?
cc-by-nc-sa         <cc by> nc sa( \d \d)?
cc-by-nc            <cc by> nc( \d \d)?
cc-by-nd            <cc by> nd( \d \d)?
cc-by-sa            <cc by> sa( \d \d)?
cc-by               <cc by> \d \d
cc-by-nc-nd         (creative commons )?<attribution> non ?commercial no ?deriv(s|atives?)( works)?
cc-by-nc-sa         (creative commons )?<attribution> non ?commercial share ?alike
cc-by-nc            (creative commons )?<attribution> non ?commercial
cc-by-nd            (creative commons )?<attribution> no ?deriv(s|atives?)( works)?
cc-by-sa            (creative commons )?<attribution> share ?alike
cc-by               <creative commons> attribution( \d \d)?
cc-by-nc            (creative commons )?<namensnennung> (nicht ?kommerziell|keine kommerzielle nutzung)
cc-by-sa            (creative commons )?<namensnennung> weitergabe unter gleichen bedingungen
cc-by-nc            (creative commons )?<attribution> pas d(’| )utilisation commerciale
cc-by-sa            (creative commons )?<attribution> partage dans les mêmes conditions
cc-by-nc            (creative commons )?(atribución|reconocimiento) <nocomercial>
cc-by-sa            (creative commons )?(atribución|reconocimiento) <compartir> ?igual
cc-by               <creative commons> (namensnennung|atribución|reconocimiento|paternité)
cc0-1.0             <cc0>( 1 0)?( universal)?( public domain dedication)?
cc0-1.0             <creative commons> zero
"""

# Sentences unique to the text of a single licence.
_LICENSE_TEXT_RULES = r"""
mit                 permission is <hereby granted> free of charge to any person obtaining a copy of this software
mit                 this permission notice shall be included in all copies or <substantial portions> of the software
isc                 to use copy modify and( or)? distribute this software for any purpose <with or without fee>
bsd                 redistribution and use in <source and binary forms> with or without modification are permitted
bsd-3-clause        may be used to <endorse or promote> products derived from this software without specific prior
bsd-4-clause        all <advertising materials> mentioning features or use of this software must display
apache-2.0          licensed to the <apache software foundation> asf under one or more contributor license agreements
gpl                 this program is <free software> you can redistribute it and or modify it
lgpl                this library is <free software> you can redistribute it and or modify it
agpl                all users interacting with it <remotely through> a computer network
gfdl                with no <invariant sections> (with )?no front cover texts
mpl-2.0             this <source code form> is subject to the terms of the
epl                 this program and the <accompanying materials> are made available under the
bsl-1.0             permission is <hereby granted> free of charge to any person or organization obtaining a copy
zlib                the origin of this software must not be <misrepresented>
unlicense           this is free and <unencumbered> software released into the public domain
ofl-1.1             permission is <hereby granted> free of charge to any person obtaining a copy of the font software
postgresql          for any purpose without fee and <without a written agreement> is hereby granted
beerware            you can <buy me a beer> in return
json                the software shall be used for <good not evil>
fsfap               copying and distribution of this file with or without modification are <permitted in any medium>
blessing            in place of a legal notice here is a <blessing>
"""

_NAME_RULES = r"""
agpl                (gnu )?<affero> (general public licen[cs]e|gpl)
lgpl                (gnu )?(lesser|library) <general public> licen[cs]e
lgpl                (lesser|library) gnu <general public> licen[cs]e
gpl                 gnu <general public> licence
gpl                 <gnu> (gpl|public licen[cs]e)
gpl                 <licence publique> générale gnu
gpl                 <licencia pública> general (de )?gnu
gfdl                gnu <free documentation> licen[cs]e
apache              <apache> (licence|software licen[cs]e|lizenz)
apache              (licence|licencia) <apache>
mit                 <mit li>(cence|cen[cs]ed)
mit                 <mit style> licen[cs]e
mit                 (licen[cs]ed|released|distributed) <under mit>
mit                 unter der <mit lizenz>
mit                 sous (la )?<licence mit>
mit                 <licencia mit>
mit                 <expat licen>[cs]e
x11                 <x11 licen>[cs]e
bsd                 <bsd>( style| like)? (licen[cs]ed?|lizenz)
isc                 <isc licen>[cs]ed?
mpl                 <mozilla public> licen[cs]e
epl                 <eclipse public> licen[cs]e
bsd-3-clause        <eclipse distribution> licen[cs]e
cddl                <common development and distribution> licen[cs]e
eupl                <european union public> licen[cs]e
afl                 <academic free> licen[cs]e
artistic            (perl|clarified) <artistic licen>[cs]e
artistic            under the same terms as <perl itself>
bsl-1.0             <boost software> licen[cs]e
busl                <business source> licen[cs]e
sspl                <server side public> licen[cs]e
ms-pl               <microsoft public> licen[cs]e
ms-rl               <microsoft reciprocal> licen[cs]e
ncsa                (university of illinois )?<ncsa> open source licen[cs]e
psf-2.0             <python software foundation> licen[cs]e
php                 <php licen>[cs]e
ruby                <ruby licen>[cs]e
openssl             <openssl licen>[cs]e
postgresql          <postgresql licen>[cs]e
zlib                <zlib>( libpng)? licen[cs]e
ofl                 (sil )?<open font> licen[cs]e
lppl                <latex project public> licen[cs]e
cecill              <cecill>( [bc])? (free software )?licen[cs]e
odbl-1.0            <open database> licen[cs]e
odc-by-1.0          <open data commons> attribution licen[cs]e
pddl-1.0            <public domain> dedication and licen[cs]e
ogl-uk              <open government> licen[cs]e
etalab              <licence ouverte>
dl-de               <datenlizenz deutschland>
free-art            <free art licen>[cs]e
openrail            <creativeml> open ?rail( m)?
polyform            <polyform> (noncommercial|shield|strict|small business) licen[cs]e
commons-clause      <commons clause> licen[cs]e condition
unlicense           the <unlicense>
wtfpl               <wtfpl>
public-domain       (released|placed|dedicated) (in|into|to) the <public domain>
public-domain       this (work|file|software|code|text|image) is in the <public domain>
"""

_HINT_RULES = r"""
all-rights-reserved  <all rights reserved>
all-rights-reserved  <alle rechte vorbehalten>
all-rights-reserved  <tous droits réservés>
all-rights-reserved  todos los <derechos reservados>
all-rights-reserved  tutti i <diritti riservati>
all-rights-reserved  todos os <direitos reservados>
all-rights-reserved  <alle rechten voorbehouden>
proprietary          <proprietary and confidential>
proprietary          <confidential and proprietary>
proprietary          <unauthori>[sz]ed (copying|reproduction|distribution) (\S+ ){0,8}?prohibited
proprietary          <no part of this> (publication|book|work|document) may be reproduced
proprietary          <end user licen>[cs]e agreement
non-commercial       for (personal (and |or )?)?non <commercial> (use|purposes) only
non-commercial       for <noncommercial> (use|purposes) only
non-commercial       for (academic|research|educational) <purposes only>
no-ai-training       not be used (to|for) <train>(ing)? (of )?(ai|artificial intelligence|machine learning)
creative-commons     <creative commons>( licen[cs]e)?
agpl                 <agpl>
lgpl                 <lgpl>
gpl                  <gpl> licen[cs]ed?
gpl                  under (the )?<gpl>
gfdl                 <gfdl>
"""


@dataclass(frozen=True)
class Signature:
    label: str
    # Confidence that a matching text is under this licence. Also used as the rule's priority.
    confidence: float
    keyword: str
    source: str
    is_base: bool = False

    @cached_property
    def pattern(self) -> re.Pattern:
        """The compiled regex. A match includes the leading space but not the trailing one."""
        return re.compile(
            " (?:" + self.source.replace("~", "(?: version | ?v ?| ?)") + ")(?= )"
        )


def _parsed(rules: str, confidence: float) -> list[Signature]:
    signatures = []
    for line in rules.strip().splitlines():
        label, prefix, keyword, suffix = re.fullmatch(
            r"(\S+) +(.*)<(.+)>(.*)", line
        ).groups()
        signatures.append(
            Signature(label, confidence, keyword, prefix + keyword + suffix)
        )
    return signatures


SIGNATURES = (
    *_parsed(_NEGATION_RULES, 1.0),
    *_parsed(_SPDX_TAG_RULES, 1.0),
    *_parsed(_URL_RULES, 0.95),
    *_parsed(_VERSIONED_NAME_RULES, 0.9),
    *_parsed(_LICENSE_TEXT_RULES, 0.85),
    *(
        Signature(label, 0.7, phrase, phrase, is_base=True)
        for phrase, label in BASE_PHRASES.items()
    ),
    *_parsed(_NAME_RULES, 0.7),
    *_parsed(_HINT_RULES, 0.4),
)
