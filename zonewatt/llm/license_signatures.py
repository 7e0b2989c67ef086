"""Signatures of common licenses, as regular expressions over normalized text.

Normalized text is lowercase words separated by single spaces, so "GPL-3.0" becomes "gpl 3 0". Each
rule below has a label, a keyword that must appear as a word in every match, and a pattern.
"""

import re
from typing import NamedTuple


class Signature(NamedTuple):
    """A detection rule. ``priority`` (0 to 100) is the confidence in its type of evidence."""

    label: str
    keyword: str
    pattern: str
    evidence: str
    priority: int


# Phrases from license texts and their standard notices.
_LICENSE_TEXT_RULES = r"""
mit          hereby        permission is hereby granted free of charge to any person obtaining
mit          substantial   notice shall be included in all copies or substantial portions
isc          fee           and (or )?distribute this software for any purpose with or without fee
hpnd         fee           documentation for any purpose (and|is hereby granted) without fee
bsd          binary        redistribution and use in source and binary forms
bsd          retain        redistributions of source code must retain the above copyright
bsd          reproduce     redistributions in binary form must reproduce the above copyright
bsd-3-clause endorse       neither the names? of (\S+ ){1,16}may be used to endorse or promote
bsd-4-clause advertising   all advertising materials mentioning features or use of this software
apache-2     compliance    you may not use this file except in compliance with the license
apache-2     asf           licensed to the apache software foundation asf under one or more
apache-2     reproduction  terms and conditions for use reproduction and distribution
gpl-2        freedom       licenses for most software are designed to take away your freedom
gpl-3        copyleft      gnu general public license is a free copyleft license for software
agpl-3       cooperation   cooperation with the community in the case of network server software
lgpl-2.1     designated    applies to some specially designated software packages typically
lgpl-3       incorporates  lesser general public license incorporates the terms and conditions
gfdl         invariant     with no invariant sections no front cover texts
mpl-2        mpl           if a copy of the mpl was not distributed with this file
mpl-2        secondary     source code form is incompatible with secondary licenses
epl          accompanying  accompanying program is provided under the terms of this eclipse
cddl         cddl          include this cddl header in each file
zlib         misrepresented the origin of this software must not be misrepresented
zlib         plainly       altered source versions must be plainly marked as such
bsl-1        organization  free of charge to any person or organization obtaining
unlicense    unencumbered  free and unencumbered software released into the public domain
cc0          waived        has waived all copyright and related or neighbou?ring rights
cc0          dedicated     dedicated all copyright and related and neighbou?ring rights
beerware     beer          you can buy me a beer in return
json         evil          the software shall be used for good not evil
postgresql   agreement     for any purpose without fee and without a written agreement
ncsa         deal          to deal with the software without restriction
ofl-1.1      font          neither the font software nor any of its individual components
artistic     semblance     maintains some semblance of artistic control
ms-pl        governs       this license governs use of the accompanying software
fsfap        royalty       are permitted in any medium without royalty provided the copyright
fsful        unlimited     gives unlimited permission to copy (and or )?distribute
openssl      openssl       includes software developed by the openssl project
php-3        php           this product includes php software freely available
python-2     psf           psf hereby grants licensee a nonexclusive royalty free
blessing     blessing      in place of a legal notice here is a blessing
x11          consortium    name of the x consortium shall not be used in advertising
ogl-uk       sector        contains public sector information licensed under
"""

# URLs where the licenses are published.
_URL_RULES = r"""
apache-2     apache        apache org licenses license 2 0
apache-1.1   apache        apache org licenses license 1 1
apache-2     opensource    opensource org licenses? apache 2 0
mit          opensource    opensource org licenses? mit( license)?
mit          mit           mit license org
isc          opensource    opensource org licenses? isc
bsd-2-clause opensource    opensource org licenses? bsd 2 clause
bsd-3-clause opensource    opensource org licenses? bsd 3 clause
gpl          gnu           gnu org (licenses|copyleft) gpl
gpl-2        gnu           gnu org licenses (old licenses )?gpl 2 0
gpl-3        gnu           gnu org licenses gpl 3 0
lgpl         gnu           gnu org (licenses|copyleft) (lgpl|lesser)
lgpl-2.1     gnu           gnu org licenses (old licenses )?lgpl 2 1
lgpl-3       gnu           gnu org licenses lgpl 3 0
agpl-3       gnu           gnu org licenses agpl( 3 0)?
gfdl         gnu           gnu org (licenses|copyleft) fdl
mpl-2        mozilla       mozilla org (en us )?mpl 2 0
mpl-1.1      mozilla       mozilla org (en us )?mpl (mpl )?1 1
epl-1        eclipse       eclipse org legal epl v10
epl-2        eclipse       eclipse org legal epl (2 0|v20)
bsl-1        boost         boost org license 1 0
unlicense    unlicense     unlicense org
ofl-1.1      sil           scripts sil org ofl
cc0          creativecommons creativecommons org publicdomain zero
public-domain creativecommons creativecommons org publicdomain mark
odbl-1       opendatacommons opendatacommons org licenses odbl
odc-by-1     opendatacommons opendatacommons org licenses by
pddl-1       opendatacommons opendatacommons org licenses pddl
lppl         latex         latex project org lppl
php-3        php           php net license 3 01?
"""

# Names that identify a specific license. VERSION is a placeholder for an optional version prefix.
_FULL_NAME_RULES = r"""
mit          mit           mit (x11 |expat )?licen[cs]ed?
mit          mit           (licen[cs]e|licencia|licensed under( the)?) mit
mit          lizenz        unter der mit lizenz
mit          expat         expat licen[cs]e
mit-0        mit           mit no attribution( licen[cs]e)?
x11          x11           x11 licen[cs]e
isc          isc           isc licen[cs]ed?
0bsd         bsd           (zero|0) clause bsd( licen[cs]e)?|bsd zero clause( licen[cs]e)?
bsd-2-clause bsd           (2|two) clause bsd( licen[cs]e)?|bsd (2|two) clause( licen[cs]e)?
bsd-2-clause simplified    simplified bsd licen[cs]e
bsd-2-clause freebsd       freebsd licen[cs]e
bsd-3-clause bsd           (3|three) clause bsd( licen[cs]e)?|bsd (3|three) clause( licen[cs]e)?
bsd-3-clause bsd           (new|revised|modified) bsd licen[cs]e
bsd-4-clause bsd           (4 clause|four clause|original) bsd licen[cs]e|bsd 4 clause
apache-2     apache        apache (software |public )?(licen[cs]e|lizenz) VERSION2( 0)?
apache-2     apache        apache (VERSION2 0( licen[cs]e)?|VERSION2 licen[cs]e)
apache-1.1   apache        apache (software )?licen[cs]e VERSION1 1
mpl-1.1      mozilla       mozilla public licen[cs]e VERSION1 1
mpl-2        mozilla       mozilla public licen[cs]e VERSION2( 0)?
mpl-1.1      mpl           mpl VERSION1 1
mpl-2        mpl           mpl VERSION2( 0)?
epl-1        eclipse       eclipse public licen[cs]e VERSION1( 0)?
epl-2        eclipse       eclipse public licen[cs]e VERSION2( 0)?
edl-1        eclipse       eclipse distribution licen[cs]e
cddl         development   common development and distribution licen[cs]e
cpl-1        common        common public licen[cs]e
cpal-1       attribution   common public attribution licen[cs]e
ipl-1        ibm           ibm public licen[cs]e
eupl         union         european union public licen[cs]e
eupl         eupl          eupl VERSION1 [012]
cecill       cecill        cecill (free software )?licen[cs]e|licence cecill
cecill-b     cecill        (licence )?cecill b
cecill-c     cecill        (licence )?cecill c
artistic-1   artistic      artistic licen[cs]e VERSION1( 0)?
artistic-2   artistic      artistic licen[cs]e VERSION2( 0)?
artistic     perl          under the same terms as perl( itself)?
bsl-1        boost         boost software licen[cs]e
busl-1.1     business      business source licen[cs]e
sspl-1       server        server side public licen[cs]e
elastic-2    elastic       elastic licen[cs]e VERSION2( 0)?
fsl          functional    functional source licen[cs]e
commons-clause commons     commons clause licen[cs]e( condition)?
polyform-noncommercial polyform polyform non ?commercial
polyform-small-business polyform polyform small business
afl          academic      academic free licen[cs]e
osl          software      open software licen[cs]e VERSION[123]
ecl-2        educational   educational community licen[cs]e
upl-1        permissive    universal permissive licen[cs]e
blueoak-1    oak           blue oak model licen[cs]e
mulanpsl-2   mulan         mulan (psl|permissive software licen[cs]e)
ms-pl        microsoft     microsoft public licen[cs]e
ms-rl        microsoft     microsoft reciprocal licen[cs]e
apsl         apple         apple public source licen[cs]e
npl          netscape      netscape public licen[cs]e
spl-1        sun           sun public licen[cs]e
qpl-1        q             q public licen[cs]e
rpl          reciprocal    reciprocal public licen[cs]e
nasa-1.3     nasa          nasa open source agreement
ncsa         ncsa          ncsa open source licen[cs]e
zlib         zlib          zlib (libpng )?licen[cs]e
zpl          zope          zope public licen[cs]e
python-2     python        python software foundation licen[cs]e
python-2     psf           psf licen[cs]e( agreement)?
php-3        php           php licen[cs]e
ruby         ruby          ruby (s )?licen[cs]e
postgresql   postgresql    postgresql licen[cs]e
openssl      openssl       openssl licen[cs]e
openldap     openldap      openldap public licen[cs]e
sleepycat    sleepycat     sleepycat (public )?licen[cs]e
vim          vim           vim licen[cs]e
w3c          w3c           w3c (software|document) (and document |notice and )?licen[cs]e
unicode      unicode       unicode (inc )?licen[cs]e( agreement)?
ftl          freetype      freetype (project )?licen[cs]e
lppl         latex         latex project public licen[cs]e
ofl-1.1      font          (sil )?open font licen[cs]e
ufl-1        ubuntu        ubuntu font licen[cs]e
unlicense    unlicense     the unlicense
wtfpl        wtfpl         wtfpl
beerware     beerware      beerware( licen[cs]e)?
beerware     ware          beer ware licen[cs]e
hippocratic  hippocratic   hippocratic licen[cs]e
cern-ohl     cern          cern (ohl|open hardware licen[cs]e)
gfdl         documentation gnu free documentation licen[cs]e
gfdl         gfdl          gfdl
gfdl         dokumentation gnu lizenz für freie dokumentation
opl-1        publication   open publication licen[cs]e
fal          art           free art licen[cs]e|licence art libre
cc0          cc0           cc0( 1 0)?( universal)?( public domain dedication)?
cc0          creative      creative commons (zero|public domain dedication)
odbl-1       database      open database licen[cs]e
odbl-1       odbl          odbl
odc-by-1     commons       open data commons attribution licen[cs]e
pddl-1       dedication    public domain dedication and licen[cs]e
cdla-permissive community  community data licen[cs]e agreement permissive
cdla-sharing community     community data licen[cs]e agreement sharing
ogl-uk       government    open government licen[cs]e
ogl-canada   government    open government licen[cs]e canada
etalab       ouverte       licence ouverte( etalab)?
dl-de        datenlizenz   datenlizenz deutschland
openrail     openrail      openrail( m)?
openrail     responsible   responsible ai licen[cs]e
"""

# License family names, and statements that do not identify exact license terms.
_FAMILY_NAME_RULES = r"""
apache       apache        apache (software )?licen[cs]ed?
bsd          bsd           bsd (style |like )?licen[cs]ed?
mpl          mozilla       mozilla public licen[cs]e
epl          eclipse       eclipse public licen[cs]e
artistic     artistic      under the (terms of the )?artistic licen[cs]e
cc           creative      creative commons (licen[cs]ed?|lizenz)
cc           creative      (licence|licencia) creative commons
gpl          générale      licence publique générale gnu
gpl          pública       licencia pública general (de )?gnu
public-domain domain       (released|placed|dedicated|put) (in|into|to) the public domain
public-domain domain       this (work|file|code|text|image) is (in the )?public domain
public-domain domain       public domain mark
public-domain gemeinfrei   (ist|sind) gemeinfrei
public-domain domaine      (placée?|est) dans le domaine public
public-domain dominio      (es de|está en el) dominio público
"""

_RIGHTS_RESERVED_RULES = r"""
all-rights-reserved reserved    all rights reserved
all-rights-reserved vorbehalten alle rechte vorbehalten
all-rights-reserved droits      tous droits (réservés|reserves)
all-rights-reserved derechos    todos los derechos reservados|reservados todos los derechos
all-rights-reserved diritti     tutti i diritti (sono )?riservati
all-rights-reserved direitos    todos os direitos reservados
all-rights-reserved voorbehouden alle rechten voorbehouden
proprietary  proprietary   proprietary and confidential|confidential and proprietary
proprietary  prohibited    unauthori[sz]ed (copying|reproduction|distribution) (\S+ ){0,9}prohibited
proprietary  reproduced    no part of this (\S+ ){1,3}may be reproduced
proprietary  redistributed may not be published broadcast rewritten or redistributed
proprietary  agreement     end user licen[cs]e agreement
proprietary  nachdruck     nachdruck (auch auszugsweise )?(verboten|nur mit genehmigung)
non-commercial only        for (personal (and )?)?non ?commercial (use|purposes) only
non-commercial research    for (academic )?research (use|purposes) only
no-ai-training mining      text and data mining (rights )?(is |are )?(prohibited|reserved)
no-ai-training train       not be used to train (ai|artificial intelligence|machine learning)
"""

# GNU license families: label, name prefix before "general public license", and versions.
_GNU_FAMILIES = (
    ("agpl", "affero (gnu )?", ("3",)),
    ("lgpl", "(lesser|library) (gnu )?", ("2.1", "2", "3")),
    ("gpl", "", ("1", "2", "3")),
)
# Creative Commons conditions other than attribution, mapped to patterns for their full names.
_CC_CONDITIONS = {
    "nc": "non ?commercial",
    "nd": r"no ?deriv\S*( works)?",
    "sa": "share ?alike",
}
_CC_VARIANTS = ("by nc nd", "by nc sa", "by nc", "by nd", "by sa", "by")


def _build_gnu_name_rules() -> str:
    lines = []
    publisher = "(as published by the free software foundation )?(either )?"
    for label, prefix, versions in _GNU_FAMILIES:
        name = f"(gnu )?{prefix}general public licen[cs]e( {label})?"
        for version in versions:
            number = version.replace(".", " ")
            lines += [
                f"{label}-{version} general {name} {publisher}VERSION{number}",
                f"{label}-{version} general version {number}( 0)? of the {name}",
                f"{label}-{version} {label} (gnu )?{label} VERSION{number}",
                f"{label}-{version} {label}v{version[0]} (gnu )?{label}v{number}",
            ]
    return "\n".join(lines)


def _build_gnu_family_rules() -> str:
    return "\n".join(
        f"{label} general (gnu )?{prefix}general public licen[cs]e\n"
        f"{label} {label} gnu {label}|{label} licen[cs]ed?|under the {label}"
        for label, prefix, _ in _GNU_FAMILIES
    )


def _build_creative_commons_rules() -> str:
    lines = []
    for variant in _CC_VARIANTS:
        label = f"cc-{variant.replace(' ', '-')}"
        name = " ".join(
            ["attribution", *(_CC_CONDITIONS[code] for code in variant.split()[1:])]
        )
        lines += [
            f"{label} cc cc {variant}",
            f"{label} creative creative commons (licen[cs]e )?({name}|{variant})",
            f"{label} attribution {name} [1-4] [05] (international|unported|generic)",
            f"{label} creativecommons creativecommons org licenses {variant}",
        ]
    return "\n".join(lines)


def _parse_signatures(evidence: str, priority: int, *tables: str) -> list[Signature]:
    rules = (
        line.split(maxsplit=2)
        for table in tables
        for line in table.strip().splitlines()
    )
    return [
        Signature(
            label,
            keyword,
            pattern.replace("VERSION", "(version |v ?)?"),
            evidence,
            priority,
        )
        for label, keyword, pattern in rules
    ]


def _build_spdx_tag_rules(name_signatures: list[Signature]) -> str:
    """Build an SPDX tag rule for each named license, allowing ".0" after a major-only version."""
    return "\n".join(
        f"{label} spdx spdx licen[cs]e identifier {re.sub('[-.]', ' ', label)}"
        + "( 0)?" * bool(re.search(r"-[1-9]$", label))
        for label in dict.fromkeys(signature.label for signature in name_signatures)
    )


_NAME_SIGNATURES = _parse_signatures(
    "name",
    80,
    _FULL_NAME_RULES,
    _build_gnu_name_rules(),
    _build_creative_commons_rules(),
)

SIGNATURES: tuple[Signature, ...] = (
    *_parse_signatures("tag", 100, _build_spdx_tag_rules(_NAME_SIGNATURES)),
    *_parse_signatures("wording", 90, _LICENSE_TEXT_RULES),
    *_parse_signatures("address", 85, _URL_RULES),
    *_NAME_SIGNATURES,
    *_parse_signatures("family", 60, _FAMILY_NAME_RULES, _build_gnu_family_rules()),
    *_parse_signatures("reservation", 50, _RIGHTS_RESERVED_RULES),
)
