"""Licence detection rules, grouped from highest to lowest priority.

Patterns match whole lower-case words separated by single spaces, so ``Apache-2.0`` is normalised
to ``apache 2 0``. A rule's keyword must appear as a word in every match, and should be rare.
Names in braces are macros, such as ``{v}`` for an optional version prefix.
"""

from typing import NamedTuple


class Rule(NamedTuple):
    """A licence detection rule, evaluated only on texts that contain its ``keyword``."""

    label: str
    keyword: str
    pattern: str
    priority: int
    confidence: float


_PATTERN_MACROS = {
    "{v}": "(?:version |v |v)?",
    "{license}": "licen[cs]e",
    "{gpl}": "general public licen[cs]e",
    "{later}": "or (?:at your option )?(?:any )?later",
    "{denied}": (
        "(?:not|no longer|never) (?:licensed|released|available|distributed) under (?:the )?"
    ),
    "{fsf}": "as published by the free software foundation",
    "{cc}": "creative commons",
}


def _parse_rules(priority: int, confidence: float, table: str) -> list[Rule]:
    """Expand macros and parse each ``label keyword pattern`` line into a rule."""
    for macro, pattern in _PATTERN_MACROS.items():
        table = table.replace(macro, pattern)
    return [
        Rule(*line.split(None, 2), priority, confidence)
        for line in table.strip().splitlines()
    ]


_NEGATIONS = """
not-gpl            gpl         {denied}(?:gnu )?gpl
not-gpl            gnu         {denied}gnu {gpl}
not-apache         apache      {denied}apache
not-mit            mit         {denied}mit
not-bsd            bsd         {denied}bsd
not-cc             cc          {denied}cc by
not-cc             commons     {denied}(?:a )?{cc}
not-public-domain  domain      not (?:in|part of) the public domain
"""

_SPDX_TAGS = """
0bsd               spdx  spdx license identifier 0bsd
agpl-3.0           spdx  spdx license identifier agpl 3 0(?: only)?
agpl-3.0-or-later  spdx  spdx license identifier agpl 3 0 or later
apache-2.0         spdx  spdx license identifier apache 2 0
apache-2.0-llvm    spdx  spdx license identifier apache 2 0 with llvm exception
bsd-2-clause       spdx  spdx license identifier bsd 2 clause
bsd-3-clause       spdx  spdx license identifier bsd 3 clause
bsl-1.0            spdx  spdx license identifier bsl 1 0
busl-1.1           spdx  spdx license identifier busl 1 1
cc0-1.0            spdx  spdx license identifier cc0 1 0
epl-2.0            spdx  spdx license identifier epl 2 0
gpl-2.0            spdx  spdx license identifier gpl 2 0(?: only)?
gpl-2.0-or-later   spdx  spdx license identifier gpl 2 0 or later
gpl-2.0-syscall    spdx  spdx license identifier gpl 2 0(?: only)? with linux syscall note
gpl-3.0            spdx  spdx license identifier gpl 3 0(?: only)?
gpl-3.0-or-later   spdx  spdx license identifier gpl 3 0 or later
isc                spdx  spdx license identifier isc
lgpl-2.1           spdx  spdx license identifier lgpl 2 1(?: only)?
lgpl-2.1-or-later  spdx  spdx license identifier lgpl 2 1 or later
lgpl-3.0           spdx  spdx license identifier lgpl 3 0(?: only)?
lgpl-3.0-or-later  spdx  spdx license identifier lgpl 3 0 or later
mit                spdx  spdx license identifier mit
mit-0              spdx  spdx license identifier mit 0
mit-or-apache-2.0  spdx  spdx license identifier (?:mit or apache 2 0|apache 2 0 or mit)
mpl-2.0            spdx  spdx license identifier mpl 2 0
ncsa               spdx  spdx license identifier ncsa
postgresql         spdx  spdx license identifier postgresql
unlicense          spdx  spdx license identifier unlicense
zlib               spdx  spdx license identifier zlib
"""

_URLS = """
agpl-3.0       agpl             gnu org licenses agpl(?: 3 0)?
apache-1.1     apache           apache org licenses license 1 1
apache-2.0     apache           apache org licenses license 2 0
artistic-2.0   perlfoundation   perlfoundation org artistic license 2 ?0
bsd-2-clause   opensource       opensource org licenses? bsd 2 clause
bsd-3-clause   opensource       opensource org licenses? bsd 3 clause
bsl-1.0        boost            boost org license 1 0
cc-by          creativecommons  creativecommons org licenses by
cc-by-nc       creativecommons  creativecommons org licenses by nc
cc-by-nc-nd    creativecommons  creativecommons org licenses by nc nd
cc-by-nc-sa    creativecommons  creativecommons org licenses by nc sa
cc-by-nd       creativecommons  creativecommons org licenses by nd
cc-by-sa       creativecommons  creativecommons org licenses by sa
cc0-1.0        creativecommons  creativecommons org publicdomain zero
cecill         cecill           cecill info licences
epl-1.0        eclipse          eclipse org legal epl v10
epl-2.0        eclipse          eclipse org legal epl (?:v20|2 0)
gfdl           fdl              gnu org (?:licenses|copyleft) fdl
gpl-2.0        gnu              gnu org licenses (?:old licenses )?gpl 2 0
gpl-3.0        gnu              gnu org licenses gpl 3 0
isc            opensource       opensource org licenses? isc
lgpl-2.1       lgpl             gnu org licenses (?:old licenses )?lgpl 2 1
lgpl-3.0       lgpl             gnu org licenses lgpl 3 0
lppl           lppl             latex project org lppl
mit            opensource       opensource org licenses? mit
mpl-2.0        mozilla          mozilla org mpl 2 0
odbl-1.0       opendatacommons  opendatacommons org licenses odbl
odc-by-1.0     opendatacommons  opendatacommons org licenses by
ofl-1.1        ofl              scripts sil org ofl
ogl-uk         nationalarchives nationalarchives gov uk doc open government licence
pddl-1.0       opendatacommons  opendatacommons org licenses pddl
public-domain  creativecommons  creativecommons org publicdomain mark
unlicense      unlicense        unlicense org
"""

# Excerpts from licence texts and their required notices.
_CLAUSES = """
agpl-3.0          remotely         all users interacting with it remotely through a computer network
apache-2.0        asf              licensed to the apache software foundation asf under one or more
apache-2.0        conditions       as is basis without warranties or conditions of any kind
beerware          beer             you can buy me a beer in return
bsd               redistribution   redistribution and use in source and binary forms
bsd-3-clause      endorse          may be used to endorse or promote products derived from this
bsd-4-clause      advertising      all advertising materials mentioning features or use of this
bsl-1.0           accompanying     copy of the software and accompanying documentation covered by
cc0-1.0           waived           has waived all copyright and related or neighbou?ring rights
gfdl              invariant        with no invariant sections no front cover texts
gpl               verbatim         everyone is permitted to copy and distribute verbatim copies
gpl-2.0-or-later  foundation       gnu {gpl} {fsf} either {v}2
gpl-3.0-or-later  foundation       gnu {gpl} {fsf} either {v}3
isc               fee              this software for any purpose with or without fee is hereby
json              evil             the software shall be used for good not evil
mit               hereby           permission is hereby granted free of charge to any person
mpl-2.0           mpl              if a copy of the mpl was not distributed with this file
ofl-1.1           font             neither the font software nor any of its individual components
openssl           openssl          includes software developed by the openssl project
postgresql        fee              without fee and without a written agreement is hereby granted
proprietary       unauthorized     unauthorized copying of this file via any medium is strictly
public-domain     blessing         in place of a legal notice here is a blessing
unlicense         unencumbered     free and unencumbered software released into the public domain
us-government     government       work of the (?:united states|u ?s) (?:federal )?government
zlib              misrepresented   the origin of this software must not be misrepresented
"""

_VERSIONED_NAMES = """
afl-2.1            academic     academic free {license} {v}2 1
afl-3.0            academic     academic free {license} {v}3(?: 0)?
agpl-3.0           affero       (?:gnu )?affero (?:{gpl}|gpl) {v}3(?: 0)?
agpl-3.0           agpl         (?:gnu )?agpl {v}3(?: 0)?
agpl-3.0           agplv3       agplv3
agpl-3.0-or-later  agpl         (?:gnu )?agpl {v}3(?: 0)? {later}
apache-1.1         apache       apache (?:software )?{license} {v}1 1
apache-2.0         apache       apache (?:software )?{license} {v}2(?: 0)?
apache-2.0         apache       apache {v}2(?: 0)? {license}d?
apsl-2.0           apple        apple public source {license} {v}2(?: 0)?
artistic-1.0       artistic     artistic {license} {v}1(?: 0)?
artistic-2.0       artistic     artistic {license} {v}2(?: 0)?
blueoak-1.0.0      oak          blue oak model {license}
bsd-2-clause       bsd          (?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)
bsd-3-clause       bsd          (?:bsd (?:3|three) clause|(?:3|three) clause bsd)
bsd-3-clause       bsd          (?:new|modified|revised) bsd {license}
bsd-4-clause       bsd          (?:bsd (?:4|four) clause|(?:4|four) clause bsd)
bsd-4-clause       bsd          original bsd {license}
0bsd               bsd          (?:bsd zero clause|zero clause bsd)
bsl-1.0            boost        boost software {license}(?: {v}1 0)?
busl-1.1           business     business source {license}(?: {v}1 1)?
cc-by-2.0          cc           cc by 2 0
cc-by-3.0          cc           cc by 3 0
cc-by-4.0          cc           cc by 4 0
cc-by-3.0          attribution  {cc} attribution 3 0
cc-by-4.0          attribution  {cc} attribution 4 0
cc-by-nc-3.0       nc           cc by nc 3 0
cc-by-nc-4.0       nc           cc by nc 4 0
cc-by-nc-nd-3.0    nc           cc by nc nd 3 0
cc-by-nc-nd-4.0    nc           cc by nc nd 4 0
cc-by-nc-sa-3.0    nc           cc by nc sa 3 0
cc-by-nc-sa-4.0    nc           cc by nc sa 4 0
cc-by-nd-3.0       cc           cc by nd 3 0
cc-by-nd-4.0       cc           cc by nd 4 0
cc-by-sa-2.5       cc           cc by sa 2 5
cc-by-sa-3.0       cc           cc by sa 3 0
cc-by-sa-4.0       cc           cc by sa 4 0
cc0-1.0            cc0          cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?
cddl-1.0           cddl         cddl {v}1 0
cddl-1.1           cddl         cddl {v}1 1
cdla-permissive    permissive   (?:community data {license} agreement|cdla) permissive
cdla-sharing       sharing      (?:community data {license} agreement|cdla) sharing
cecill-2.1         cecill       cecill (?:{license} )?{v}2 1
cecill-b           cecill       cecill b
cecill-c           cecill       cecill c
ecl-2.0            educational  educational community {license} {v}2(?: 0)?
elastic-2.0        elastic      elastic {license} {v}2(?: 0)?
epl-1.0            eclipse      eclipse public {license} {v}1(?: 0)?
epl-2.0            eclipse      eclipse public {license} {v}2(?: 0)?
epl-1.0            epl          epl {v}1 0
epl-2.0            epl          epl {v}2 0
eupl-1.1           eupl         eupl {v}1 1
eupl-1.2           eupl         eupl {v}1 2
gfdl-1.2           gnu          gnu (?:free documentation {license}|fdl) {v}1 2
gfdl-1.3           gnu          gnu (?:free documentation {license}|fdl) {v}1 3
gpl-1.0            gnu          gnu {gpl} {v}1(?: 0)?
gpl-2.0            gnu          (?:gnu {gpl} {v}2(?: 0)?|version 2 of the gnu {gpl})
gpl-2.0            gpl          (?:gnu )?gpl {v}2(?: 0)?
gpl-2.0            gplv2        gplv2
gpl-2.0-or-later   gnu          gnu {gpl} {v}2(?: 0)? {later}
gpl-2.0-or-later   gpl          (?:gnu )?gpl {v}2(?: 0)? {later}
gpl-2.0-or-later   gplv2        gplv2 {later}
gpl-3.0            gnu          (?:gnu {gpl} {v}3(?: 0)?|version 3 of the gnu {gpl})
gpl-3.0            gpl          (?:gnu )?gpl {v}3(?: 0)?
gpl-3.0            gplv3        gplv3
gpl-3.0-or-later   gnu          gnu {gpl} {v}3(?: 0)? {later}
gpl-3.0-or-later   gpl          (?:gnu )?gpl {v}3(?: 0)? {later}
gpl-3.0-or-later   gplv3        gplv3 {later}
lgpl-2.0           library      (?:gnu )?library {gpl} {v}2(?: 0)?
lgpl-2.1           lesser       (?:gnu )?lesser (?:{gpl}|gpl) {v}2 1
lgpl-2.1           lgpl         (?:gnu )?lgpl {v}2 1
lgpl-2.1           lgplv2       lgplv2 1
lgpl-3.0           lesser       (?:gnu )?lesser (?:{gpl}|gpl) {v}3(?: 0)?
lgpl-3.0           lgpl         (?:gnu )?lgpl {v}3(?: 0)?
lgpl-3.0           lgplv3       lgplv3
lppl-1.3           latex        latex project public {license} (?:either )?{v}1 3[abc]?
mit-0              attribution  mit no attribution
mpl-1.1            mozilla      mozilla public {license} {v}1 1
mpl-2.0            mozilla      mozilla public {license} {v}2(?: 0)?
mpl-1.1            mpl          mpl {v}1 1
mpl-2.0            mpl          mpl {v}2(?: 0)?
mulanpsl-2.0       mulan        mulan (?:psl|permissive software {license}) {v}2
odbl-1.0           odbl         odbl(?: {v}1 0)?
ofl-1.1            font         (?:sil )?open font {license} {v}1 1
ogl-uk-3.0         government   open government {license} {v}3(?: 0)?
osl-3.0            software     open software {license} {v}3(?: 0)?
python-2.0         python       python software foundation {license} {v}2
upl-1.0            permissive   universal permissive {license}(?: {v}1 0)?
zpl-2.1            zope         zope public {license} (?:zpl )?{v}2 1
"""

_FAMILY_NAMES = """
gpl     gnu     gnu general public license
apache  apache  apache license
cc-by   cc      cc by
mit     license mit license
"""

_NAMES = """
agpl                    affero         (?:gnu )?affero (?:gnu )?(?:{gpl}|gpl)
apache                  apache         apache (?:software {license}|licence)
artistic                artistic       (?:perl )?artistic {license}
artistic-or-gpl         perl           under the same terms as perl itself
bsd                     bsd            bsd (?:style |like )?{license}d?
cc-by                   attribution    {cc} attribution
cc-by                   namensnennung  {cc} (?:lizenz )?namensnennung
cc-by                   commons        {cc} (?:atribución|reconocimiento|paternité|attribuzione)
cc-by-nc                nc             cc by nc
cc-by-nc                attribution    {cc} attribution non ?commercial
cc-by-nc                attribution    {cc} attribution pas d utilisation commerciale
cc-by-nc                namensnennung  {cc} (?:lizenz )?namensnennung nicht ?kommerziell
cc-by-nc                commons        {cc} (?:atribución|reconocimiento) no ?comercial
cc-by-nc-nd             nc             cc by nc nd
cc-by-nc-nd             attribution    {cc} attribution non ?commercial no ?deriv[a-z]+
cc-by-nc-sa             nc             cc by nc sa
cc-by-nc-sa             attribution    {cc} attribution non ?commercial share ?alike
cc-by-nd                cc             cc by nd
cc-by-nd                attribution    {cc} attribution no ?deriv[a-z]+
cc-by-sa                cc             cc by sa
cc-by-sa                attribution    {cc} attribution share ?alike
cc-by-sa                attribution    {cc} attribution partage dans les mêmes conditions
cc-by-sa                namensnennung  {cc} (?:lizenz )?namensnennung weitergabe unter
cc-by-sa                commons        {cc} (?:atribución|reconocimiento) compartir ?igual
cc0-1.0                 commons        {cc} zero
cddl                    distribution   common development and distribution {license}
classpath-exception     classpath      classpath exception
cpal                    attribution    common public attribution {license}
cpl                     common         common public {license}
dl-de                   datenlizenz    datenlizenz deutschland
epl                     eclipse        eclipse public {license}
etalab                  ouverte        licence ouverte
eupl                    european       european union public {license}
free-art                libre          licence art libre
ftl                     freetype       freetype (?:project )?{license}
gcc-exception           gcc            gcc runtime library exception
gfdl                    gnu            gnu (?:free documentation {license}|fdl)
gpl                     gnu            gnu (?:general public licence|public {license}|gpl)
gpl                     gnu            licence publique générale gnu
gpl                     gnu            licencia pública general (?:de )?gnu
gpl                     gpl            (?:under the gpl|gpl {license}d?)
hippocratic             hippocratic    hippocratic {license}
isc                     isc            isc {license}d?
lgpl                    lesser         (?:gnu )?lesser (?:gnu )?(?:{gpl}|gpl)
lgpl                    library        (?:gnu )?library {gpl}
lgpl                    lgpl           (?:gnu )?lgpl
lppl                    latex          latex project public {license}
mit                     licence        (?:mit licence|licence mit)
mit                     licensed       (?:mit licensed|licensed under mit)
mit                     lizenz         mit lizenz veröffentlicht
mit                     licencia       licencia mit
mit                     expat          expat {license}
mpl                     mozilla        mozilla public {license}
ms-pl                   microsoft      microsoft public {license}
ms-rl                   microsoft      microsoft reciprocal {license}
ncsa                    ncsa           ncsa open source {license}
odbl-1.0                database       open database {license}
odc-by-1.0              attribution    open data commons attribution {license}
ofl                     font           (?:sil )?open font {license}
openrail                openrail       openrail(?: m)?
openssl                 openssl        openssl {license}
pddl-1.0                dedication     public domain dedication and {license}
php                     php            the php {license}
polyform-noncommercial  polyform       polyform non ?commercial
postgresql              postgresql     postgresql {license}
python                  python         python software foundation {license}
ruby                    ruby           (?:ruby s? ?{license}|same terms as ruby)
sspl                    server         server side public {license}
unicode                 unicode        unicode (?:inc )?{license}
unlicense               unlicense      the unlicense
w3c                     w3c            w3c (?:software (?:and document |notice and )?)?{license}
wtfpl                   wtfpl          wtfpl
x11                     x11            x11 {license}
zlib                    zlib           zlib (?:libpng )?{license}
"""

_RIGHTS_RESERVED_NOTICES = """
all-rights-reserved  reserved      all rights reserved
all-rights-reserved  vorbehalten   alle rechte vorbehalten
all-rights-reserved  droits        tous droits r[ée]serv[ée]s
all-rights-reserved  reservados    todos (?:los derechos|os direitos) reservados
all-rights-reserved  riservati     tutti i diritti (?:sono )?riservati
all-rights-reserved  voorbehouden  alle rechten voorbehouden
copyright-notice     copyright     copyright (?:c |© )?(?:19|20)[0-9][0-9]
no-redistribution    reproduced    (?:may|must) not be (?:copied (?:or )?)?reproduced
no-redistribution    reproduced    no part of this (?:book|publication|work) may be reproduced
no-redistribution    rewritten     may not be published broadcast rewritten or redistributed
no-text-mining       mining        (?:including (?:those )?for|not be used for) text and data mining
no-training          train         not be used to train (?:ai|artificial intelligence)
no-training          train         not be used to train (?:machine learning|large language) models
non-commercial       commercial    for (?:personal (?:and )?)?non commercial (?:use|purposes) only
proprietary          proprietary   (?:proprietary and confidential|confidential and proprietary)
proprietary          agreement     end user {license} agreement
public-domain        domain        (?:is in|placed in|released into|dedicated to) the public domain
research-only        research      for (?:academic )?research (?:use|purposes) only
"""

# Unversioned names of the four most common licence families. These come first in RULES.
FAMILY_RULES = _parse_rules(1, 0.6, _FAMILY_NAMES)

RULES = (
    *FAMILY_RULES,
    *_parse_rules(6, 0.3, _NEGATIONS),
    *_parse_rules(5, 1.0, _SPDX_TAGS),
    *_parse_rules(4, 0.95, _URLS),
    *_parse_rules(3, 0.9, _CLAUSES),
    *_parse_rules(2, 0.8, _VERSIONED_NAMES),
    *_parse_rules(1, 0.6, _NAMES),
    *_parse_rules(0, 0.4, _RIGHTS_RESERVED_NOTICES),
)
