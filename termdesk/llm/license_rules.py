"""Signatures of licenses, in the order of their priority.

A line gives the label, a part that every match contains, and the signature: a regular expression over
lower-case words with one blank between them, where "CC BY-NC 4.0" reads ``cc by nc 4 0``. Words are
letters, digits and non-ASCII characters. What a line finds hides what later lines find inside it.
"""

from __future__ import annotations

from typing import NamedTuple

# Sentences of the license texts themselves.
TEXTS = r"""
mit | without restriction including | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including
mit | portions of the software | the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
mit-0 | deal in the software without | to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so the software is provided
isc | with or without fee is | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies
0bsd | with or without fee is | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
hpnd | and without fee is hereby | permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted
bsd-4-clause | all advertising materials | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsd-3-clause | endorse or promote products | neither the names? of (?:[^ ]{1,40} ){1,12}may be used to endorse or promote products derived from this software without specific prior written permission
bsd-2-clause | redistributions in binary form | redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution
bsd | source and binary forms | redistribution and use in source and binary forms with or without modification are permitted(?: provided that the following conditions are met)?
apache-2.0 | you may not use this file | licensed under the apache licen[cs]e version 2 0 the licen[cs]e you may not use this file except in compliance with the licen[cs]e
apache-2.0 | agreed to in writing | unless required by applicable law or agreed to in writing software distributed under the licen[cs]e is distributed on an as is basis
apache-1.1 | apache software foundation | this product includes software developed by the apache software foundation
agpl-3.0-or-later | affero general public | under the terms of the gnu affero general public licen[cs]e as published by the free software foundation either version 3 of the licen[cs]e or at your option any later version
lgpl-3.0-or-later | lesser general public | under the terms of the gnu lesser general public licen[cs]e as published by the free software foundation either version 3(?: 0)? of the licen[cs]e or at your option any later version
lgpl-2.1-or-later | lesser general public | under the terms of the gnu lesser general public licen[cs]e as published by the free software foundation either version 2 1 of the licen[cs]e or at your option any later version
lgpl-2.0-or-later | library general public | under the terms of the gnu library general public licen[cs]e as published by the free software foundation either version 2 of the licen[cs]e or at your option any later version
gpl-3.0-or-later | gnu general public | under the terms of the gnu general public licen[cs]e as published by the free software foundation either version 3 of the licen[cs]e or at your option any later version
gpl-2.0-or-later | gnu general public | under the terms of the gnu general public licen[cs]e as published by the free software foundation either version 2 of the licen[cs]e or at your option any later version
gpl-3.0-only | gnu general public | under the terms of the gnu general public licen[cs]e version 3 as published by the free software foundation
gpl-2.0-only | gnu general public | under the terms of the gnu general public licen[cs]e version 2 as published by the free software foundation
gpl | received a copy of the gnu | you should have received a copy of the gnu general public licen[cs]e along with this program
lgpl | received a copy of the gnu | you should have received a copy of the gnu lesser general public licen[cs]e along with this (?:library|program)
agpl | received a copy of the gnu | you should have received a copy of the gnu affero general public licen[cs]e along with this program
gpl-3.0 | copyleft licen | the gnu general public licen[cs]e is a free copyleft licen[cs]e for software and other kinds of works
gfdl | free documentation | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation licen[cs]e
mpl-2.0 | mozilla public | this source code form is subject to the terms of the mozilla public licen[cs]e v(?:ersion)? ?2 0
mpl-1.1 | mozilla public | the contents of this file are subject to the mozilla public licen[cs]e version 1 1
cddl-1.0 | development and distribution | the contents of this file are subject to the terms of the common development and distribution licen[cs]e
epl-2.0 | eclipse public | made available under the terms of the eclipse public licen[cs]e (?:v )?(?:version )?v?2 0
epl-1.0 | eclipse public | made available under the terms of the eclipse public licen[cs]e (?:v )?(?:version )?v?1 0
zlib | in no event will the authors | this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages
zlib | origin of this software | the origin of this software must not be misrepresented you must not claim that you wrote the original software
bsl-1.0 | obtaining a copy of the software | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this licen[cs]e
unlicense | unencumbered software | this is free and unencumbered software released into the public domain
wtfpl | what the fuck | everyone is permitted to copy and distribute verbatim or modified copies of this licen[cs]e document and changing it is allowed as long as the name is changed do what the fuck you want to public licen[cs]e
wtfpl | what the fuck | you just do what the fuck you want to
beerware | buy me a beer | if we meet some day and you think this stuff is worth it you can buy me a beer
ofl-1.1 | open font | this font software is licensed under the sil open font licen[cs]e version 1 1
cc0-1.0 | dedicated the work to the public | the person who associated a work with this deed has dedicated the work to the public domain by waiving all of his or her rights to the work worldwide under copyright law
artistic-2.0 | standard version | you are permitted to use and copy(?: and distribute)? verbatim copies of the source form of the standard version of this package
python-2.0 | python software foundation | this licen[cs]e agreement is between the python software foundation psf and the individual or organization
openssl | openssl toolkit | this product includes software developed by the openssl project for use in the openssl toolkit
php-3.01 | php software | this product includes php software freely available from
ijg | independent jpeg group | this software is based in part on the work of the independent jpeg group
json | good not evil | the software shall be used for good not evil
commons-clause | right to sell | the licen[cs]e does not include and the licen[cs]e does not grant to you the right to sell the software
busl-1.1 | production use | the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work
proprietary | without the express | no part of this (?:[^ ]{1,40} ){1,3}may be reproduced (?:[^ ]{1,40} ){0,20}without the express(?: prior)?(?: written)? (?:permission|consent)
proprietary | prior written permission | no part of this (?:[^ ]{1,40} ){1,3}may be reproduced (?:[^ ]{1,40} ){0,20}without the prior written permission
proprietary | strictly prohibited | unauthori[sz]ed (?:copying|reproduction|distribution|use) (?:[^ ]{1,40} ){0,12}is strictly prohibited
proprietary | confidential | this (?:file|document|software|material) (?:contains|is) (?:[^ ]{1,40} ){0,3}proprietary and confidential
"""

# Statements that place a work under a license.
NOTICES = r"""
agpl-3.0 | affero general public | (?:licensed|released|distributed|available|published|provided) under the (?:terms of the )?(?:gnu )?affero general public licen[cs]e(?: agpl)? (?:version |v )?v?3(?: 0)?
lgpl-3.0 | lesser general public | (?:licensed|released|distributed|available|published|provided) under the (?:terms of the )?(?:gnu )?lesser general public licen[cs]e(?: lgpl)? (?:version |v )?v?3(?: 0)?
lgpl-2.1 | lesser general public | (?:licensed|released|distributed|available|published|provided) under the (?:terms of the )?(?:gnu )?lesser general public licen[cs]e(?: lgpl)? (?:version |v )?v?2 1
gpl-3.0 | general public | (?:licensed|released|distributed|available|published|provided) under the (?:terms of the )?(?:gnu )?general public licen[cs]e(?: gpl)? (?:version |v )?v?3(?: 0)?
gpl-2.0 | general public | (?:licensed|released|distributed|available|published|provided) under the (?:terms of the )?(?:gnu )?general public licen[cs]e(?: gpl)? (?:version |v )?v?2(?: 0)?
gpl | general public | (?:licensed|released|distributed|available|published|provided) under the (?:terms of the )?(?:gnu )?general public licen[cs]e
gpl | gpl | (?:licensed|released|distributed|available|published|provided) under the (?:terms of the )?(?:gnu )?gpl(?: v?[123])?
apache-2.0 | the apache | (?:licensed|released|distributed|available|published|provided) under the (?:terms of the )?apache(?: software)? licen[cs]e (?:version |v )?v?2(?: 0)?
apache | the apache | (?:licensed|released|distributed|available|published|provided) under the (?:terms of the )?apache(?: software)? licen[cs]e
mit | mit licen | (?:licensed|released|distributed|available|published|provided) under (?:the |an )?(?:terms of the )?mit licen[cs]e
mit | expat | (?:licensed|released|distributed|available|published|provided) under the (?:terms of the )?expat licen[cs]e
x11 | x11 licen | (?:licensed|released|distributed|available|published|provided) under the (?:terms of the )?(?:mit )?x11 licen[cs]e
isc | isc licen | (?:licensed|released|distributed|available|published|provided) under the (?:terms of the )?isc licen[cs]e
bsd-3-clause | bsd | (?:licensed|released|distributed|available|published|provided) under (?:the |a )?(?:terms of the )?(?:bsd 3 clause|3 clause bsd|three clause bsd|new bsd|modified bsd|revised bsd)(?: licen[cs]e)?
bsd-2-clause | bsd | (?:licensed|released|distributed|available|published|provided) under (?:the |a )?(?:terms of the )?(?:bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd|freebsd)(?: licen[cs]e)?
bsd | bsd | (?:licensed|released|distributed|available|published|provided) under (?:the |a )?(?:terms of the )?bsd(?: style)? licen[cs]e
mpl-2.0 | mozilla public | (?:licensed|released|distributed|available|published|provided) under the (?:terms of the )?mozilla public licen[cs]e (?:version |v )?v?2(?: 0)?
mpl | mozilla public | (?:licensed|released|distributed|available|published|provided) under the (?:terms of the )?mozilla public licen[cs]e
epl | eclipse public | (?:licensed|released|distributed|available|published|provided) under the (?:terms of the )?eclipse public licen[cs]e
bsl-1.0 | boost software | (?:licensed|released|distributed|available|published|provided) under the (?:terms of the )?boost software licen[cs]e
eupl | european union public | (?:licensed|released|distributed|available|published|provided) under the (?:terms of the )?european union public licen[cs]e
artistic | artistic licen | (?:licensed|released|distributed|available|published|provided) under the (?:terms of the )?artistic licen[cs]e
perl | same terms as perl | (?:redistribute it and or modify it )?under the same terms as perl(?: itself)?
zlib | zlib | (?:licensed|released|distributed|available|published|provided) under the (?:terms of the )?zlib(?: libpng)? licen[cs]e
wtfpl | wtfpl | (?:licensed|released|distributed|available|published|provided) under the (?:terms of the )?wtfpl
unlicense | the unlicense | (?:licensed|released|distributed|available|published|provided) under the (?:terms of the )?unlicense
odbl-1.0 | open database | (?:licensed|released|distributed|available|published|provided) under the (?:terms of the )?open (?:data commons open )?database licen[cs]e
gfdl | free documentation | (?:licensed|released|distributed|available|published|provided) under the (?:terms of the )?gnu free documentation licen[cs]e
cc-by-nc-nd | noncommercial no | (?:under a |under the )?creative commons attribution noncommercial no ?deriv(?:ative)?s?(?: works)?(?: [1-4] [05])?(?: (?:international|unported|generic))?(?: (?:public )?licen[cs]e)?
cc-by-nc-nd | non commercial no | (?:under a |under the )?creative commons attribution non commercial no ?deriv(?:ative)?s?(?: works)?(?: [1-4] [05])?(?: (?:international|unported|generic))?(?: (?:public )?licen[cs]e)?
cc-by-nc-sa | commercial share | (?:under a |under the )?creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?(?: (?:international|unported|generic))?(?: (?:public )?licen[cs]e)?
cc-by-nc | commons attribution non | (?:under a |under the )?creative commons attribution non ?commercial(?: [1-4] [05])?(?: (?:international|unported|generic))?(?: (?:public )?licen[cs]e)?
cc-by-nd | commons attribution no | (?:under a |under the )?creative commons attribution no ?deriv(?:ative)?s?(?: works)?(?: [1-4] [05])?(?: (?:international|unported|generic))?(?: (?:public )?licen[cs]e)?
cc-by-sa | commons attribution share | (?:under a |under the )?creative commons attribution share ?alike(?: [1-4] [05])?(?: (?:international|unported|generic))?(?: (?:public )?licen[cs]e)?
cc-by | commons attribution | (?:under a |under the )?creative commons attribution(?: [1-4] [05])?(?: (?:international|unported|generic))?(?: (?:public )?licen[cs]e)?
cc0-1.0 | commons zero | creative commons zero(?: v?1 0)?(?: universal)?(?: (?:public domain dedication|licen[cs]e))?
cc0-1.0 | cc0 1 0 | cc0 1 0 universal(?: public domain dedication)?
cc-pdm-1.0 | public domain mark | (?:creative commons )?public domain mark(?: 1 0)?
public-domain | public domain | (?:released|placed|dedicated|put|published) (?:in|into|to) the public domain
public-domain | public domain | (?:this|the) (?:[^ ]{1,40} ){1,3}is (?:now )?in the public domain
public-domain | known copyright | no known copyright(?: restrictions)?
commercial | commercial licen | (?:requires|purchase|obtain|buy|under) an? (?:separate )?commercial licen[cs]e
proprietary | proprietary licen | (?:licensed |distributed )?under a proprietary licen[cs]e
evaluation | evaluation purposes | for evaluation purposes only
non-commercial | commercial | for (?:personal and )?non ?commercial (?:use|purposes) only
research-only | purposes only | for (?:academic|research|scientific|academic and research) purposes only
editorial-use | editorial use | (?:for )?editorial use only
spdx-mit | identifier mit | spdx licen[cs]e identifier mit
spdx-apache-2.0 | identifier apache | spdx licen[cs]e identifier apache 2 0
spdx-gpl-2.0 | identifier gpl | spdx licen[cs]e identifier gpl 2 0(?: only| or later)?
spdx-gpl-3.0 | identifier gpl | spdx licen[cs]e identifier gpl 3 0(?: only| or later)?
spdx-lgpl-2.1 | identifier lgpl | spdx licen[cs]e identifier lgpl 2 1(?: only| or later)?
spdx-lgpl-3.0 | identifier lgpl | spdx licen[cs]e identifier lgpl 3 0(?: only| or later)?
spdx-agpl-3.0 | identifier agpl | spdx licen[cs]e identifier agpl 3 0(?: only| or later)?
spdx-bsd-2-clause | identifier bsd | spdx licen[cs]e identifier bsd 2 clause
spdx-bsd-3-clause | identifier bsd | spdx licen[cs]e identifier bsd 3 clause
spdx-isc | identifier isc | spdx licen[cs]e identifier isc
spdx-mpl-2.0 | identifier mpl | spdx licen[cs]e identifier mpl 2 0
spdx-epl-2.0 | identifier epl | spdx licen[cs]e identifier epl 2 0
spdx-cc0-1.0 | identifier cc0 | spdx licen[cs]e identifier cc0 1 0
spdx-cc-by-4.0 | identifier cc by | spdx licen[cs]e identifier cc by 4 0
spdx-unlicense | identifier unlicense | spdx licen[cs]e identifier unlicense
spdx-bsl-1.0 | identifier bsl | spdx licen[cs]e identifier bsl 1 0
"""

# Names of licenses.
NAMES = r"""
cc-by-nc-nd | cc by nc nd | cc by nc nd(?: [1-4] [05])?
cc-by-nc-sa | cc by nc sa | cc by nc sa(?: [1-4] [05])?
cc-by-nc | cc by nc | cc by nc(?: [1-4] [05])?
cc-by-nd | cc by nd | cc by nd(?: [1-4] [05])?
cc-by-sa | cc by sa | cc by sa(?: [1-4] [05])?
cc-by | cc by | cc by(?: [1-4] [05])?
cc0-1.0 | cc0 | cc0(?: 1 0)?
cc-sampling | sampling plus | creative commons sampling plus(?: 1 0)?
agpl-3.0 | affero general public | (?:gnu )?affero general public licen[cs]e (?:version |v )?v?3(?: 0)?
agpl-1.0 | affero general public | affero general public licen[cs]e (?:version |v )?v?1(?: 0)?
agpl | affero general public | (?:gnu )?affero general public licen[cs]e
agpl-3.0 | agpl | (?:gnu )?agpl ?v?3(?: 0)?(?: only| or later)?
agpl | agpl | gnu agpl
lgpl-3.0 | lesser general public | (?:gnu )?lesser general public licen[cs]e (?:version |v )?v?3(?: 0)?
lgpl-2.1 | lesser general public | (?:gnu )?lesser general public licen[cs]e (?:version |v )?v?2 1
lgpl | lesser general public | (?:gnu )?lesser general public licen[cs]e
lgpl-2.0 | library general public | (?:gnu )?library general public licen[cs]e(?: version 2(?: 0)?)?
lgpl-3.0 | lgpl | (?:gnu )?lgpl ?v?3(?: 0)?(?: only| or later)?
lgpl-2.1 | lgpl | (?:gnu )?lgpl ?v?2 1(?: only| or later)?
lgpl | lgpl | gnu lgpl
gpl-3.0 | general public | (?:gnu )?general public licen[cs]e (?:version |v )?v?3(?: 0)?
gpl-2.0 | general public | (?:gnu )?general public licen[cs]e (?:version |v )?v?2(?: 0)?
gpl-1.0 | general public | (?:gnu )?general public licen[cs]e (?:version |v )?v?1(?: 0)?
gpl-3.0 | gpl | (?:gnu )?gpl ?v?3(?: 0)?(?: only| or later)?
gpl-2.0 | gpl | (?:gnu )?gpl ?v?2(?: 0)?(?: only| or later)?
gpl | general public | gnu general public licen[cs]e
gpl | gnu gpl | gnu gpl
gfdl-1.3 | free documentation | gnu free documentation licen[cs]e (?:version |v )?1 3
gfdl-1.2 | free documentation | gnu free documentation licen[cs]e (?:version |v )?1 2
gfdl | free documentation | gnu free documentation licen[cs]e
classpath-exception | classpath exception | (?:with )?(?:the )?classpath exception
gcc-exception | runtime library exception | gcc runtime library exception
apache-2.0 | apache | apache(?: software)? licen[cs]e (?:version |v )?v?2(?: 0)?
apache-1.1 | apache | apache(?: software)? licen[cs]e (?:version |v )?v?1 1
apache-1.0 | apache | apache(?: software)? licen[cs]e (?:version |v )?v?1 0
apache-2.0 | apache 2 0 | apache 2 0
apache | apache | apache(?: software)? licen[cs]e
mit-0 | mit no attribution | mit no attribution(?: licen[cs]e)?
mit | mit licen | (?:the )?mit licen[cs]e(?: mit)?
mit | expat licen | expat licen[cs]e
x11 | x11 licen | (?:mit )?x11 licen[cs]e
isc | isc licen | isc licen[cs]e
bsd-4-clause | bsd | (?:bsd 4 clause|4 clause bsd|original bsd)(?: licen[cs]e)?
bsd-3-clause | bsd | (?:bsd 3 clause|3 clause bsd|three clause bsd|new bsd|modified bsd|revised bsd)(?: licen[cs]e)?
bsd-2-clause | bsd | (?:bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd)(?: licen[cs]e)?
0bsd | 0bsd | 0bsd
0bsd | zero clause bsd | zero clause bsd(?: licen[cs]e)?
bsd | bsd | bsd(?: style)? licen[cs]e
ncsa | ncsa | (?:university of illinois )?ncsa(?: open source)? licen[cs]e
mpl-2.0 | mozilla public | mozilla public licen[cs]e (?:version |v )?v?2(?: 0)?
mpl-1.1 | mozilla public | mozilla public licen[cs]e (?:version |v )?v?1 1
mpl-1.0 | mozilla public | mozilla public licen[cs]e (?:version |v )?v?1 0
mpl | mozilla public | mozilla public licen[cs]e
mpl-2.0 | mpl | mpl ?v?2 0
epl-2.0 | eclipse public | eclipse public licen[cs]e (?:version |v )?v?2(?: 0)?
epl-1.0 | eclipse public | eclipse public licen[cs]e (?:version |v )?v?1(?: 0)?
epl | eclipse public | eclipse public licen[cs]e
edl-1.0 | eclipse distribution | eclipse distribution licen[cs]e(?: v?1 0)?
cpl-1.0 | common public licen | common public licen[cs]e(?: version)?(?: 1 0)?
cpal-1.0 | public attribution | common public attribution licen[cs]e(?: version)?(?: 1 0)?
ipl-1.0 | ibm public | ibm public licen[cs]e(?: version)?(?: 1 0)?
cddl-1.1 | development and distribution | common development and distribution licen[cs]e(?: cddl)?(?: version| v)? 1 1
cddl-1.0 | development and distribution | common development and distribution licen[cs]e(?: cddl)?(?:(?: version| v)? 1 0)?
spl-1.0 | sun public | sun public licen[cs]e
npl-1.1 | netscape public | netscape public licen[cs]e
apsl-2.0 | apple public source | apple public source licen[cs]e
ms-pl | microsoft public | microsoft public licen[cs]e(?: ms pl)?
ms-rl | microsoft reciprocal | microsoft reciprocal licen[cs]e(?: ms rl)?
bsl-1.0 | boost software | boost software licen[cs]e(?: version)?(?: 1 0)?
busl-1.1 | business source | business source licen[cs]e(?: 1 1)?
sspl-1.0 | server side public | server side public licen[cs]e(?: v?1)?
elastic-2.0 | elastic licen | elastic licen[cs]e(?: v?2(?: 0)?)?
commons-clause | commons clause | commons clause(?: licen[cs]e)?
polyform | polyform | polyform (?:noncommercial|small business|shield|strict|perimeter|internal use)(?: licen[cs]e)?
eupl-1.2 | european union public | european union public licen[cs]e(?: eupl)? (?:version |v )?v?1 2
eupl | european union public | european union public licen[cs]e
cecill | cecill | cecill(?: b| c)?(?: free software)?(?: licen[cs]e)?(?: agreement)?
osl-3.0 | open software licen | open software licen[cs]e(?: version)?(?: v?3 0)?
afl-3.0 | academic free | academic free licen[cs]e(?: version)?(?: v?3 0)?
ecl-2.0 | educational community | educational community licen[cs]e(?: version)?(?: 2 0)?
artistic-2.0 | artistic licen | artistic licen[cs]e (?:version )?2 0
artistic-1.0 | artistic licen | artistic licen[cs]e (?:version )?1 0
artistic | artistic licen | artistic licen[cs]e
python-2.0 | python software foundation | python software foundation licen[cs]e(?: version 2)?
ruby | ruby licen | ruby licen[cs]e
php-3.01 | php licen | php licen[cs]e(?: version)?(?: 3 01)?
openssl | openssl licen | openssl licen[cs]e
postgresql | postgresql licen | postgresql licen[cs]e
zlib | zlib | zlib(?: libpng)? licen[cs]e
libpng | libpng licen | libpng licen[cs]e
curl | curl licen | curl licen[cs]e
w3c | w3c software | w3c software (?:notice and |and document )?licen[cs]e
unicode | unicode licen | unicode licen[cs]e(?: agreement)?
ofl-1.1 | open font | (?:sil )?open font licen[cs]e(?: version)?(?: 1 1)?
ubuntu-font-1.0 | ubuntu font | ubuntu font licen[cs]e
lppl-1.3c | latex project public | latex project public licen[cs]e(?: 1 3c?)?
odbl-1.0 | open database | (?:odc )?open database licen[cs]e(?: odbl)?(?: v?1 0)?
odbl-1.0 | odbl | odbl(?: 1 0)?
odc-by-1.0 | data commons attribution | open data commons attribution licen[cs]e
pddl-1.0 | domain dedication and | (?:open data commons )?public domain dedication and licen[cs]e
ogl-uk-3.0 | open government | open government licen[cs]e v(?:ersion )?3 0
ogl | open government | open government licen[cs]e
dl-de-by-2.0 | datenlizenz | datenlizenz deutschland(?: namensnennung)?(?: version 2 0)?
etalab-2.0 | licence ouverte | licence ouverte(?: 2 0)?
cdla-permissive | community data | community data licen[cs]e agreement permissive
cdla-sharing | community data | community data licen[cs]e agreement sharing
openrail | openrail | (?:creativeml |bigscience )?openrail(?: m| rail m)?(?: licen[cs]e)?
free-art-1.3 | free art | free art licen[cs]e(?: 1 3)?
wtfpl | wtfpl | wtfpl
unlicense | unlicense | unlicense
beerware | beer | beer ?ware(?: licen[cs]e)?
json | json licen | json licen[cs]e
vim | vim licen | vim licen[cs]e
sleepycat | sleepycat | sleepycat licen[cs]e
qpl-1.0 | q public licen | q public licen[cs]e
nasa-1.3 | nasa open source | nasa open source agreement(?: 1 3)?
upl-1.0 | universal permissive | universal permissive licen[cs]e
mulan-psl-2.0 | mulan | mulan (?:psl|permissive software licen[cs]e)(?: v?2)?
"""

# Statements of rights that name no license.
HINTS = r"""
gpl | general public license | general public license
reserved | all rights reserved | all rights reserved
reserved | alle rechte vorbehalten | alle rechte vorbehalten
reserved | droits réservés | tous droits réservés
reserved | derechos reservados | todos los derechos reservados
reserved | some rights reserved | some rights reserved
copyright | copyright | copyright (?:c )?(?:19|20)[0-9]{2}(?: (?:19|20)[0-9]{2})?
copyright | copyright | (?:is )?protected by copyright(?: law)?
copyleft | copyleft | copyleft
eula | user licen | end user licen[cs]e agreement
royalty-free | royalty free | royalty free(?: licen[cs]e)?
open-source | open source licen | (?:an )?open source licen[cs]e
"""


class Rule(NamedTuple):
    priority: int
    label: str
    keyword: str
    pattern: str
    strength: float


def read_rules(*groups: tuple[str, float]) -> list[Rule]:
    lines = [(line.split(" | "), strength) for text, strength in groups for line in text.strip().splitlines()]
    return [Rule(i, label, keyword, pattern, strength) for i, ((label, keyword, pattern), strength) in enumerate(lines)]


RULES = read_rules((TEXTS, 1.0), (NOTICES, 0.9), (NAMES, 0.7), (HINTS, 0.4))

# Every signature's matches contain at least one of these; texts without any are not searched.
CUES = (
    "licen", "copy", "rights", "domain", "cc ", "cc0", "gpl", "software", "purposes", "prohibited", "commons", "permi", "part of this", "proprietary",
    "commercial use", "fuck", "me a beer", "beerware", "beer ware", "as perl", "editorial", "exception", "apache", "attribution", "bsd", " mpl", "polyform",
    "cecill", "odbl", "lizenz", "openrail", "wtfpl", "nasa open", "mulan psl", "rechte", "droits", "derechos", "royalty",
)
