"""Rules for detecting licenses and rights notices, in descending order of priority.

Patterns match normalized text: lower-cased, with ASCII punctuation treated as whitespace and a
single space between words. For example, "GPL-2.0+" becomes "gpl 2 0". Each line of a rule table has
a label, keywords and a regex pattern. Every match must contain at least one of the keywords as a
whole word. Labels follow SPDX identifiers where available.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A license pattern and the confidence that a matching text is under those terms."""

    label: str
    keywords: frozenset[str]
    pattern: str
    priority: int
    confidence: float


# Label for matches that are not reported and only suppress overlapping matches.
NO_LICENSE = "-"

# Phrases reported at every occurrence, even inside a more specific or higher-priority match.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

_PATTERN_MACROS = {
    "<license>": "licen[cs]e",
    "<v>": "(?:version |ver |v ?)?",
    "<-v>": "(?: version | ver | v ?| |v)?",
    "<under>": "(?:licen[cs]ed|released|distributed|published|available|provided|offered) under "
    "(?:the terms of )?(?:the |an? )?",
    "<fsf>": "(?:as published by the free software foundation )?(?:either )?",
    "<later>": "(?:of the license )?or (?:at your option )?(?:any )?(?:later|newer|higher)",
    "<nc>": "non ?commercial",
    "<nd>": "no ?deriv(?:s|atives|ative works)",
    "<sa>": "share ?alike",
}

_NEGATION_RULES = r"""
-  not,never,longer  (?:not|never|no longer) <under>(?:gnu )?(?:(?:lesser |affero )?general public|mozilla public|creative commons|cc by(?: nc| sa| nd)*|mit|bsd|apache|[al]?gpl(?:v\d)?)(?: <license>)?(?: <v>\d(?: \d)?)?
-  not               not (?:yet )?(?:in|part of|released into|dedicated to) the public domain
-  domain            public domain (?:names?|registry|controller|server)
-  cc                (?:\d+|in|on|a) cc by (?:the|a|an|mistake|email|default|accident)
-  artistic          (?:takes?|taking|took|taken|some|with|of|little|considerable) artistic <license>
-  apache            apache (?:helicopters?|tribes?|nation|county) <license>
-  plate,plates      (?:mit|isc|bsd|commercial) <license> plates?
"""

_LICENSE_TEXT_RULES = r"""
mit           permission       permission is hereby granted free of charge to any person obtaining a copy of this software
bsl-1.0       permission       permission is hereby granted free of charge to any person or organization obtaining a copy of the software
ofl-1.1       permission       permission is hereby granted free of charge to any person obtaining a copy of the font software
unicode       unicode          to any person obtaining a copy of the unicode data files
isc           permission       permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that
0bsd          permission       permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted the software is provided
postgresql    permission       permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement
hpnd          permission       permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted
bsd-4-clause  redistribution   redistribution and use in source and binary forms(?: \S+){1,120}? all advertising materials mentioning features(?:(?: \S+){1,80}? endorse or promote products)?
bsd-3-clause  redistribution   redistribution and use in source and binary forms(?: \S+){1,160}? endorse or promote products
bsd-2-clause  redistribution   redistribution and use in source and binary forms with or without modification are permitted
apache-2.0    apache           apache <license> version 2 0 the license you may not use this file except in compliance
apache-2.0    asf              licensed to the apache software foundation asf under one or more contributor license agreements
mpl-2.0       mozilla          this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1       mozilla          the contents of this file are subject to the mozilla public license version 1 1
unlicense     unencumbered     this is free and unencumbered software released into the public domain
zlib          misrepresented   the origin of this software must not be misrepresented
cc0-1.0       waived           waived all copyright and related or neighbou?ring rights
pdm-1.0       restrictions     identified as being free of known restrictions under copyright law
beerware      beer             you can buy me a beer in return
json          evil             the software shall be used for good not evil
fsfap         royalty          copying and distribution of this file with or without modification are permitted in any medium without royalty
fsful         unlimited        the free software foundation gives unlimited permission to copy
blessing      blessing         in place of a legal notice here is a blessing
gfdl          invariant        with no invariant sections(?: with)? no front cover texts
fair          instrument       usage of the works is permitted provided that this instrument is retained
ms-pl         governs          this license governs use of the accompanying software if you use the software you accept this license
ogl-uk        sector           contains public sector information licensed under the open government licence
commons-clause  sell           the license does not grant to you the right to sell the software
"""

_LICENSE_NAME_RULES = r"""
agpl-3.0-or-later  affero      (?:gnu )?affero (?:general public <license>|gpl) <fsf><v>3(?: 0)? <later>
agpl-3.0-or-later  agpl,agplv3,agpl3  agpl<-v>3(?: 0)? <later>
agpl-3.0           affero      (?:gnu )?affero (?:general public <license>|gpl) <fsf><v>3(?: 0)?
agpl-3.0           agpl,agplv3,agpl3  (?:gnu )?agpl<-v>3(?: 0)?
agpl               affero      (?:gnu )?affero (?:general public <license>|gpl)
lgpl-3.0-or-later  lesser      (?:gnu )?lesser (?:general public <license>|gpl) <fsf><v>3(?: 0)? <later>
lgpl-2.1-or-later  lesser      (?:gnu )?lesser (?:general public <license>|gpl) <fsf><v>2 1 <later>
lgpl-3.0-or-later  lgpl,lgplv3,lgpl3  lgpl<-v>3(?: 0)? <later>
lgpl-2.1-or-later  lgpl,lgplv2,lgpl2  lgpl<-v>2 1 <later>
lgpl-3.0           lesser      (?:gnu )?lesser (?:general public <license>|gpl) <fsf><v>3(?: 0)?
lgpl-2.1           lesser      (?:gnu )?lesser (?:general public <license>|gpl) <fsf><v>2 1
lgpl-2.0           library     (?:gnu )?library general public <license>(?: <fsf><v>2(?: 0)?)?
lgpl-3.0           lgpl,lgplv3,lgpl3  (?:gnu )?lgpl<-v>3(?: 0)?
lgpl-2.1           lgpl,lgplv2,lgpl2  (?:gnu )?lgpl<-v>2 1
lgpl               lesser      (?:gnu )?lesser (?:general public <license>|gpl)
gpl-3.0-or-later   general     (?:gnu )?general public <license> <fsf><v>3(?: 0)? <later>
gpl-2.0-or-later   general     (?:gnu )?general public <license> <fsf><v>2(?: 0)? <later>
gpl-3.0-or-later   gpl,gplv3,gpl3  (?:gnu )?gpl<-v>3(?: 0)? <later>
gpl-2.0-or-later   gpl,gplv2,gpl2  (?:gnu )?gpl<-v>2(?: 0)? <later>
gpl-3.0            general     (?:gnu )?general public <license> (?:gpl )?<fsf><v>3(?: 0)?
gpl-2.0            general     (?:gnu )?general public <license> (?:gpl )?<fsf><v>2(?: 0)?
gpl-1.0            general     (?:gnu )?general public <license> (?:gpl )?<fsf><v>1(?: 0)?
gpl-3.0            general     version 3 of the gnu general public <license>
gpl-2.0            general     version 2 of the gnu general public <license>
gpl-3.0            gpl,gplv3,gpl3  (?:gnu )?gpl<-v>3(?: 0)?
gpl-2.0            gpl,gplv2,gpl2  (?:gnu )?gpl<-v>2(?: 0)?
gpl                general     (?:gnu )?general public <license>
gpl                gpl         gnu gpl
gpl                publique    licence publique générale(?: gnu)?
gpl                pública     licencia pública general(?: de gnu)?
gpl                allgemeine  gnu allgemeine öffentliche lizenz
gfdl-1.3           documentation  gnu free documentation <license> <v>1 3
gfdl-1.2           documentation  gnu free documentation <license> <v>1 2
gfdl               documentation,gfdl,fdl  gnu free documentation <license>|gfdl|gnu fdl
classpath-exception  classpath classpath exception
gcc-exception      gcc         gcc runtime library exception
llvm-exception     llvm        llvm exceptions?
cc-by-nc-nd        cc          cc by nc nd
cc-by-nc-sa        cc          cc by nc sa
cc-by-nc           cc          cc by nc
cc-by-nd           cc          cc by nd
cc-by-sa           cc          cc by sa
cc-by              cc          cc by
cc-by-nc-nd        attribution (?:creative commons )?attribution <nc> <nd>
cc-by-nc-sa        attribution (?:creative commons )?attribution <nc> <sa>
cc-by-nc           attribution (?:creative commons )?attribution <nc>
cc-by-nd           attribution (?:creative commons )?attribution <nd>
cc-by-sa           attribution (?:creative commons )?attribution <sa>
cc-by              attribution creative commons attribution
cc-by-nc-nd        namensnennung  namensnennung nicht ?kommerziell keine ?bearbeitung(?:en)?
cc-by-nc-sa        namensnennung  namensnennung nicht ?kommerziell weitergabe unter gleichen bedingungen
cc-by-nc           namensnennung  namensnennung nicht ?kommerziell
cc-by-nd           namensnennung  namensnennung keine ?bearbeitung(?:en)?
cc-by-sa           namensnennung  namensnennung weitergabe unter gleichen bedingungen
cc-by              namensnennung  namensnennung \d \d (?:international|deutschland|unported)
cc-by-nc-nd        commerciale (?:creative commons )?attribution pas d(?: |’)utilisation commerciale pas de modifications?
cc-by-nc-sa        commerciale (?:creative commons )?attribution pas d(?: |’)utilisation commerciale partage dans les mêmes conditions
cc-by-nc           commerciale (?:creative commons )?attribution pas d(?: |’)utilisation commerciale
cc-by-nd           attribution (?:creative commons )?attribution pas de modifications?
cc-by-sa           partage     (?:creative commons )?attribution partage dans les mêmes conditions
cc-by-nc-nd        atribución,reconocimiento  (?:atribución|reconocimiento) no ?comercial sin ?(?:obra ?)?derivadas?
cc-by-nc-sa        atribución,reconocimiento  (?:atribución|reconocimiento) no ?comercial compartir ?igual
cc-by-nc           atribución,reconocimiento  (?:atribución|reconocimiento) no ?comercial
cc-by-nd           atribución,reconocimiento  (?:atribución|reconocimiento) sin ?(?:obra ?)?derivadas?
cc-by-sa           atribución,reconocimiento  (?:atribución|reconocimiento) compartir ?igual
cc-by              atribución,reconocimiento  (?:atribución|reconocimiento) \d \d (?:internacional|españa)
cc0-1.0            cc0,zero    (?:creative commons )?cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?|(?:creative commons|cc) zero
pdm-1.0            mark        public domain mark
apache-2.0         apache      apache (?:software )?<license> <v>2(?: 0)?
apache-2.0         apache      apache <v>2 0(?! \d)(?: <license>)?|apache <v>2 <license>
apache-1.1         apache      apache (?:software )?<license> <v>1 1
apache-1.0         apache      apache (?:software )?<license> <v>1 0
apache             apache      apache (?:software )?<license>
mit-0              attribution mit no attribution(?: <license>)?
mit                license,licence,licensed,licenced,lizenz  mit (?:style |x11 |expat )?(?:<license>d?|lizenz)
mit                under       <under>mit(?! 0| no attribution)(?: <license>)?
mit                licence,licencia  (?:sous licence|licencia) mit
mit                expat       expat <license>
x11                x11         x11 <license>
bsd-4-clause       bsd         bsd (?:4|four) clause(?: <license>)?|(?:(?:4|four) clause|original) bsd(?: <license>)?
bsd-3-clause-clear bsd         bsd 3 clause clear(?: <license>)?|clear bsd <license>
bsd-3-clause       bsd         bsd (?:3|three) clause(?: <license>)?|(?:3|three) clause bsd(?: <license>)?
bsd-3-clause       bsd         (?:new|modified|revised) bsd <license>
bsd-2-clause-patent  bsd       bsd 2 clause (?:plus )?patent
bsd-2-clause       bsd         bsd (?:2|two) clause(?: <license>)?|(?:2|two) clause bsd(?: <license>)?
bsd-2-clause       bsd,freebsd (?:simplified bsd|freebsd) <license>
0bsd               bsd,0bsd    0bsd|(?:zero clause bsd|bsd zero clause)(?: <license>)?
bsd                bsd         bsd (?:style |like )?<license>d?
isc                isc         isc <license>d?
mpl-2.0            mozilla,mpl (?:mozilla public <license>|mpl) <v>2(?: 0)?
mpl-1.1            mozilla,mpl (?:mozilla public <license>|mpl) <v>1 1
mpl-1.0            mozilla,mpl (?:mozilla public <license>|mpl) <v>1 0
mpl                mozilla     mozilla public <license>
npl                netscape    netscape public <license>
epl-2.0            eclipse,epl (?:eclipse public <license>|epl) <v>2 0
epl-1.0            eclipse,epl (?:eclipse public <license>|epl) <v>1 0
epl                eclipse     eclipse public <license>
bsd-3-clause       eclipse     eclipse distribution <license>
cpl-1.0            common      common public <license>
cpal-1.0           attribution common public attribution <license>
ipl-1.0            ibm         ibm public <license>
cddl-1.1           development,cddl  (?:common development and distribution <license>|cddl) <v>1 1
cddl-1.0           development,cddl  (?:common development and distribution <license>|cddl) <v>1 0
cddl               development common development and distribution <license>
eupl-1.2           european,eupl  (?:european union public <license>|eupl) <v>1 2
eupl-1.1           european,eupl  (?:european union public <license>|eupl) <v>1 1
eupl               european,eupl  european union public <license>|eupl
cecill-b           cecill      cecill b
cecill-c           cecill      cecill c
cecill             cecill      cecill
artistic-2.0       artistic    artistic (?:<license> )?<v>2 0
artistic-1.0       artistic    artistic (?:<license> )?<v>1 0
artistic           artistic    (?:the|perl) artistic <license>
artistic           perl        under the same terms as perl(?: 5)? itself
psf-2.0            python,psf  (?:python software foundation|psf) <license>
php                php         php <license>
ruby               ruby        ruby(?: s)? <license>
vim                vim         vim <license>
tcl                tcl         tcl(?: tk)? <license>
zend               zend        zend engine <license>
zpl                zope        zope public <license>
zlib               zlib        zlib(?: libpng)? <license>
libpng             libpng      libpng <license>
curl               curl        curl <license>
openssl            openssl,ssleay  (?:openssl|ssleay) <license>
oldap              openldap    openldap public <license>
postgresql         postgresql  postgresql <license>
sleepycat          sleepycat   sleepycat (?:public )?<license>
imagemagick        imagemagick imagemagick <license>
ftl                freetype    freetype (?:project )?<license>
ijg                jpeg        independent jpeg group(?: s)? <license>
icu                icu         icu <license>
unicode            unicode     unicode (?:inc )?(?:<license>|terms of use)
w3c                w3c         w3c (?:software |document )?(?:and document |notice and )?<license>
bsl-1.0            boost       boost software <license>
ncsa               ncsa        (?:university of illinois )?ncsa open source <license>
afl                academic    academic free <license>
osl                software    open software <license>
ecl                educational educational community <license>
efl                eiffel      eiffel forum <license>
upl-1.0            permissive  universal permissive <license>
blueoak-1.0.0      oak         blue oak model <license>
mulanpsl           mulan,mulanpsl  mulan (?:permissive software <license>|psl)|mulanpsl
ms-pl              microsoft,pl  microsoft public <license>|ms pl <license>
ms-rl              microsoft,rl  microsoft reciprocal <license>|ms rl <license>
apsl               apple       apple public source <license>
spl-1.0            sun         sun public <license>
sissl              sun         sun industry standards source <license>
qpl-1.0            q           q public <license>
rpl                reciprocal  reciprocal public <license>
rpsl-1.0           realnetworks  realnetworks public source <license>
nasa-1.3           nasa        nasa open source agreement
nokia              nokia       nokia open source <license>
lpl                lucent      lucent public <license>
erlpl-1.1          erlang      erlang public <license>
lppl               latex,lppl  latex project public <license>|lppl
cpol               cpol,project  code project open <license>|cpol <license>
cal-1.0            cryptographic  cryptographic autonomy <license>
cern-ohl           cern        cern (?:open hardware <license>|ohl)
tapr-ohl-1.0       tapr        tapr open hardware <license>
shl                solderpad   solderpad hardware <license>
ofl-1.1            font,ofl    (?:sil )?open font <license>|sil ofl|ofl 1 1
ufl-1.0            ubuntu      ubuntu font <license>
ipa                ipa         ipa font <license>
unlicense          unlicense   (?:the )?unlicense
wtfpl              wtfpl,want  wtfpl|do what the \S+ you want to public <license>
beerware           beerware,ware  beerware|beer ware <license>
hippocratic        hippocratic hippocratic <license>
odbl-1.0           database,odbl  open database <license>|odbl
odc-by-1.0         odc,commons odc by|open data commons attribution <license>
pddl-1.0           dedication,pddl  public domain dedication and <license>|odc pddl
cdla-permissive    cdla,community  (?:cdla|community data <license> agreement) permissive
cdla-sharing       cdla,community  (?:cdla|community data <license> agreement) sharing
c-uda-1.0          computational  computational use of data agreement
o-uda-1.0          agreement   open use of data agreement
ogl-canada-2.0     canada      open government <license> canada
ogl-uk             government  open government <license>
opl-uk-3.0         parliament  open parliament <license>
etalab-2.0         ouverte,etalab  licence ouverte|etalab 2 0
dl-de              datenlizenz datenlizenz deutschland
nlod               norwegian   norwegian <license> for open government data
opubl-1.0          publication open publication <license>
open-game          game        open game <license>
lal                art         free art <license>|licence art libre
sspl-1.0           server,sspl server side public <license>|sspl
busl-1.1           business,busl  business source <license>|busl 1 1
elastic-2.0        elastic     elastic <license>
fsl                functional  functional source <license>
confluent-community  confluent confluent community <license>
rsal               redis       redis source available <license>
commons-clause     clause      commons clause
polyform-noncommercial  polyform  polyform <nc>
polyform-small-business polyform  polyform small business
polyform-shield    polyform    polyform shield
prosperity         prosperity  prosperity public <license>
parity             parity      parity public <license>
openrail           openrail,rail  (?:creativeml |bigscience |bigcode )?open ?rail m|openrail
"""

_URL_RULES = r"""
cc-by-nc-nd  creativecommons  creativecommons org licenses by nc nd
cc-by-nc-sa  creativecommons  creativecommons org licenses by nc sa
cc-by-nc     creativecommons  creativecommons org licenses by nc
cc-by-nd     creativecommons  creativecommons org licenses by nd
cc-by-sa     creativecommons  creativecommons org licenses by sa
cc-by        creativecommons  creativecommons org licenses by
cc0-1.0      creativecommons  creativecommons org publicdomain zero
pdm-1.0      creativecommons  creativecommons org publicdomain mark
apache-2.0   apache           apache org licenses license 2 0
mit          opensource,org   opensource org licenses? mit|mit license org
isc          opensource       opensource org licenses? isc
gfdl         gnu              gnu org (?:licenses|copyleft) fdl
bsl-1.0      boost            boost org license 1 0
odbl-1.0     opendatacommons  opendatacommons org licenses odbl
ofl-1.1      sil,openfontlicense  scripts sil org ofl|openfontlicense org
mit-0        spdx             spdx license identifier mit 0
mit          spdx             spdx license identifier mit
isc          spdx             spdx license identifier isc
zlib         spdx             spdx license identifier zlib
bsl-1.0      spdx             spdx license identifier bsl 1 0
psf-2.0      spdx             spdx license identifier (?:psf|python) 2 0
upl-1.0      spdx             spdx license identifier upl 1 0
"""

_NOTICE_RULES = r"""
reserved        reserved       all rights (?:are )?reserved
reserved        vorbehalten    alle rechte vorbehalten
reserved        réservés       tous droits réservés
reserved        reservados     todos los derechos reservados|reservados todos los derechos
reserved        reservados     todos os direitos reservados
reserved        riservati      tutti i diritti (?:sono )?riservati
reserved        voorbehouden   alle rechten voorbehouden
reserved        zastrzeżone    wszelkie prawa zastrzeżone
reserved        förbehållna    alla rättigheter förbehållna
some-reserved   reserved       some rights reserved
public-domain   domain         (?:released|placed|dedicated|put) (?:in|into|to) the public domain
public-domain   domain         (?:work|file|text|image|code|software|document) is (?:in the )?public domain
public-domain   gemeinfrei     (?:ist|sind) gemeinfrei
public-domain   domaine        (?:est|placée?|tombée?) dans le domaine public
public-domain   dominio        (?:es de|está en el) dominio público
us-government   government     work of the (?:united states|u s) (?:federal )?government
crown-copyright crown          crown copyright
gutenberg       gutenberg      project gutenberg(?: tm)? <license>
proprietary     proprietary    proprietary and confidential|confidential and proprietary
proprietary     proprietary    unpublished proprietary (?:source code|information|work)|proprietary <license>
proprietary     materials      licensed materials property of
eula            agreement      end user <license> agreement
commercial      commercial     <under>commercial <license>
no-copying      reproduced     no part of this \S+ may be (?:\S+ ){0,3}reproduced
no-copying      unauthorized,unauthorised  unauthori[sz]ed (?:copying|reproduction|distribution)(?: \S+){0,10} prohibited
no-copying      rewritten      may not be published broadcast rewritten or redistributed
no-copying      permission     may not be (?:reproduced|copied|redistributed)(?: \S+){0,12} without(?: \S+){0,4} permission
no-copying      nachdruck      nachdruck (?:verboten|nur mit genehmigung)
no-copying      interdite      reproduction interdite
no-copying      prohibida      prohibida (?:su|la) reproducción
non-commercial  only           for (?:personal (?:and |or )?)?<nc> (?:use|purposes) only
non-commercial  commercial     not for commercial (?:use|purposes)|commercial use is (?:strictly )?prohibited
research-only   only           for (?:academic |educational |research )(?:(?:and|or) \S+ )?(?:use|purposes) only
no-ai-training  train,training (?:may|must|shall) not be used (?:to train|for training)(?: \S+){0,3} (?:ai|artificial intelligence|machine learning|language models?)
no-ai-training  mining         rights (?:are )?reserved including(?: \S+){0,3} text and data mining
"""

_MENTION_RULES = r"""
agpl              agpl        agpl
lgpl              lgpl        lgpl
gpl               gpl         gpl
creative-commons  commons     creative commons
copyright         copyright   copyright (?:c |© ?)?(?:19|20)\d\d
copyright         ©           © (?:19|20)\d\d
copyright         copyright   protected by (?:\S+ ){0,2}copyright
copyright         urheberrechtlich  urheberrechtlich geschützt
dual-license      dual        dual <license>d?
"""


def _rules(table: str, priority: int, confidence: float) -> list[LicenseRule]:
    for macro, pattern in _PATTERN_MACROS.items():
        table = table.replace(macro, pattern)
    fields = (line.split(maxsplit=2) for line in table.strip().splitlines())
    return [
        LicenseRule(
            label, frozenset(keywords.split(",")), pattern, priority, confidence
        )
        for label, keywords, pattern in fields
    ]


RULES = (
    *_rules(_NEGATION_RULES, priority=5, confidence=0.0),
    *_rules(_LICENSE_TEXT_RULES, priority=4, confidence=1.0),
    *_rules(_URL_RULES, priority=3, confidence=0.95),
    *_rules(_LICENSE_NAME_RULES, priority=2, confidence=0.9),
    *_rules(_NOTICE_RULES, priority=1, confidence=0.8),
    *_rules(_MENTION_RULES, priority=0, confidence=0.4),
)
