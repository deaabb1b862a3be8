"""Wordings of licence notices, as they stand in headers, licence texts and links.

One signature a line: label, keyword, words.  The words are a regular
expression over lower-case words with single spaces between them; ``<v>`` stands
for an optional "version" or "v".  A signature is only tried on texts that hold
its keyword.  Of two signatures the upper one has priority.
"""

from __future__ import annotations

import re

SIGNATURES = """
mit          | sublicense      | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell
mit-0        | mit             | mit no attribution(?: license)?
mit          | hereby          | permission is hereby granted free of charge to any person obtaining a copy
mit          | opensource      | opensource org licenses mit(?: license)?
mit          | mit             | the mit license(?: mit)?
mit          | mit             | use of this source code is governed by an mit style license
x11          | consortium      | the name of the x consortium shall not be used in advertising
apache-2     | apache          | licensed under the apache license <v>2(?: 0)? the license you may not use this file except in compliance with the license
apache-2     | apache          | licensed under the apache license <v>2(?: 0)?
apache-2     | apache          | apache org licenses license 2 0
apache-2     | asf             | licensed to the apache software foundation asf under one or more contributor license agreements
apache-2     | apache          | apache license <v>2(?: 0)?(?: january 2004)?
apache-1.1   | apache          | the apache software license <v>1 1
apache-1.1   | apache          | the names apache and apache software foundation must not be used to endorse or promote products
apache-1     | apache          | this product includes software developed by the apache group
bsd-4-clause | advertising     | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsd-3-clause | endorse         | neither the names? of .{1,120}? may be used to endorse or promote products derived from this software without specific prior written permission
bsd-3-clause | bsd             | governed by a bsd style license that can be found in the license file
bsd-3-clause | opensource      | opensource org licenses bsd 3 clause
bsd-2-clause | opensource      | opensource org licenses bsd 2 clause
bsd          | redistributions | redistributions of source code must retain the above copyright notice
bsd          | redistributions | redistributions in binary form must reproduce the above copyright notice
bsd          | redistribution  | redistribution and use in source and binary forms with or without modification are permitted
bsd          | redistribution  | redistribution and use in source and binary forms with or without modification
0bsd         | zero            | bsd zero clause license
0bsd         | fee             | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided as is
isc          | fee             | permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice
isc          | modify          | permission to use copy modify and (?:or )?distribute this software for any purpose
isc          | isc             | the isc license
hpnd         | documentation   | permission to use copy modify and distribute this software and its documentation for any purpose
agpl-3       | affero          | gnu affero general public license as published by the free software foundation either version 3
agpl-3       | affero          | (?:gnu )?affero general public license <v>3(?: 0)?
agpl-3       | agplv3          | (?:gnu )?agplv3(?: or later)?
agpl-3       | agpl            | gnu org licenses agpl 3 0
agpl         | affero          | gnu affero general public license
lgpl-2.1     | lesser          | gnu lesser general public license as published by the free software foundation either version 2 1
lgpl-3       | lesser          | gnu lesser general public license as published by the free software foundation either version 3
lgpl-2.1     | lesser          | (?:gnu )?lesser general public license <v>2 1
lgpl-3       | lesser          | (?:gnu )?lesser general public license <v>3(?: 0)?
lgpl-2       | library         | gnu library general public license as published by the free software foundation either version 2
lgpl-2       | library         | gnu library general public license <v>2(?: 0)?
lgpl-2.1     | lgplv2          | (?:gnu )?lgplv2 1(?: or later)?
lgpl-3       | lgplv3          | (?:gnu )?lgplv3(?: or later)?
lgpl         | lesser          | gnu lesser general public license
lgpl         | library         | gnu library general public license
gpl-2        | gnu             | gnu general public license as published by the free software foundation either version 2
gpl-3        | gnu             | gnu general public license as published by the free software foundation either version 3
gpl-2        | gnu             | gnu general public license version 2 as published by the free software foundation
gpl-3        | gnu             | gnu general public license version 3 as published by the free software foundation
gpl-1        | gnu             | gnu general public license <v>1(?: 0)?
gpl-2        | gnu             | (?:gnu )?general public license gnu gpl <v>2(?: 0)?
gpl-3        | gnu             | (?:gnu )?general public license gnu gpl <v>3(?: 0)?
gpl-2        | gnu             | gnu general public license <v>2(?: 0)?
gpl-3        | gnu             | gnu general public license <v>3(?: 0)?
gpl-2        | gplv2           | (?:gnu )?gplv2(?: or later| only)?
gpl-3        | gplv3           | (?:gnu )?gplv3(?: or later| only)?
gpl-2        | gpl             | gnu org licenses (?:old licenses )?gpl 2 0
gpl-3        | gpl             | gnu org licenses gpl 3 0
gpl          | gnu             | gnu general public license as published by the free software foundation
gpl          | gnu             | you should have received a copy of the gnu general public license
gpl          | gnu             | gnu general public license
gfdl-1.3     | documentation   | gnu free documentation license <v>1 3
gfdl-1.2     | documentation   | gnu free documentation license <v>1 2
gfdl-1.1     | documentation   | gnu free documentation license <v>1 1
gfdl         | invariant       | with no invariant sections no front cover texts and no back cover texts
gfdl         | documentation   | gnu free documentation license
mpl-2        | mozilla         | this source code form is subject to the terms of the mozilla public license <v>2 0
mpl-1.1      | mozilla         | the contents of this file are subject to the mozilla public license <v>1 1
mpl-1.0      | mozilla         | mozilla public license <v>1 0
mpl-1.1      | mozilla         | mozilla public license <v>1 1
mpl-2        | mozilla         | mozilla public license <v>2(?: 0)?
mpl-2        | mozilla         | mozilla org mpl 2 0
npl-1.1      | netscape        | netscape public license <v>1 1
epl-1        | eclipse         | eclipse public license <v>1(?: 0)?
epl-2        | eclipse         | eclipse public license <v>2(?: 0)?
epl-1        | epl             | eclipse org legal epl v10
epl-2        | epl             | eclipse org legal epl (?:2 0|v20)
edl-1        | eclipse         | eclipse distribution license <v>1(?: 0)?
cpl-1        | common          | common public license <v>1(?: 0)?
ipl-1        | ibm             | ibm public license <v>1(?: 0)?
cddl-1.1     | distribution    | common development and distribution license (?:cddl )?<v>1 1
cddl-1       | distribution    | common development and distribution license(?: cddl)?(?: <v>1(?: 0)?)?
cpal-1       | attribution     | common public attribution license <v>1(?: 0)?
eupl-1.1     | european        | european union public licen[cs]e (?:eupl )?<v>1 1
eupl-1.2     | european        | european union public licen[cs]e (?:eupl )?<v>1 2
eupl-1.2     | eupl            | eupl <v>1 2
osl-3        | open            | open software license <v>3(?: 0)?
afl-3        | academic        | academic free license <v>3(?: 0)?
ms-pl        | microsoft       | microsoft public license(?: ms pl)?
ms-rl        | microsoft       | microsoft reciprocal license(?: ms rl)?
artistic-2   | artistic        | artistic license <v>2(?: 0)?
artistic-1   | artistic        | the artistic license(?: <v>1(?: 0)?)?
perl         | perl            | you can redistribute it and or modify it under the same terms as perl itself
python-2     | python          | python software foundation license(?: <v>2)?
ruby         | ruby            | under the same terms as ruby
php-3.01     | php             | subject to version 3 01 of the php license
php-3.01     | php             | php license <v>3 01
zpl-2.1      | zope            | zope public license (?:zpl )?<v>2 1
w3c          | w3c             | w3c software (?:and document )?(?:notice and )?license
openssl      | openssl         | this product includes software developed by the openssl project for use in the openssl toolkit
curl         | copying         | licensed as described in the file copying
libpng       | png             | png reference library license <v>2
zlib         | misrepresented  | the origin of this software must not be misrepresented you must not claim that you wrote the original software
zlib         | implied         | this software is provided as is without any express or implied warranty in no event will the authors be held liable
boost-1      | boost           | distributed under the boost software license <v>1 0
boost-1      | boost           | boost org license 1 0 txt
boost-1      | boost           | boost software license(?: <v>1 0)?
ncsa         | ncsa            | university of illinois ncsa open source license
postgresql   | postgresql      | released under the postgresql license
icu          | unicode         | unicode license (?:agreement )?(?:v3|data files and software)
blueoak-1    | oak             | blue oak model license(?: 1 0 0)?
mulan-2      | mulan           | mulan psl <v>2
unlicense    | unencumbered    | this is free and unencumbered software released into the public domain
unlicense    | unlicense       | unlicense org
wtfpl        | wtfpl           | wtfpl net
wtfpl        | fuck            | do what the fuck you want to public license
beerware     | beer            | the beer ware license(?: revision 42)?
ofl-1.1      | sil             | licensed under the sil open font license <v>1 1
ofl-1.1      | sil             | sil open font license(?: <v>1 1)?
ubuntu-font  | ubuntu          | ubuntu font licen[cs]e(?: <v>1 0)?
cc0          | creativecommons | creativecommons org publicdomain zero 1 0
cc0          | creative        | creative commons (?:zero|cc0)(?: <v>1 0)?(?: universal)?
cc0          | waived          | has waived all copyright and related or neighboring rights
cc-pdm       | creativecommons | creativecommons org publicdomain mark 1 0
cc-by-nc-sa  | creativecommons | creativecommons org licenses by nc sa [1-4] [05]
cc-by-nc-nd  | creativecommons | creativecommons org licenses by nc nd [1-4] [05]
cc-by-nc     | creativecommons | creativecommons org licenses by nc [1-4] [05]
cc-by-sa     | creativecommons | creativecommons org licenses by sa [1-4] [05]
cc-by-nd     | creativecommons | creativecommons org licenses by nd [1-4] [05]
cc-by        | creativecommons | creativecommons org licenses by [1-4] [05]
cc-by-nc-sa  | creative        | creative commons attribution non ?commercial share ?alike(?: <v>[1-4] [05])?(?: international| unported| generic)?
cc-by-nc-nd  | creative        | creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?(?: <v>[1-4] [05])?(?: international| unported| generic)?
cc-by-nc     | creative        | creative commons attribution non ?commercial(?: <v>[1-4] [05])?(?: international| unported| generic)?
cc-by-sa     | creative        | creative commons attribution share ?alike(?: <v>[1-4] [05])?(?: international| unported| generic)?
cc-by-nd     | creative        | creative commons attribution no ?deriv(?:ative)?s?(?: works)?(?: <v>[1-4] [05])?(?: international| unported| generic)?
cc-by        | creative        | creative commons attribution(?: <v>[1-4] [05])?(?: international| unported| generic)?
cc-by-nc-sa  | cc              | cc by nc sa(?: [1-4] [05])?
cc-by-nc-nd  | cc              | cc by nc nd(?: [1-4] [05])?
cc-by-nc     | cc              | cc by nc(?: [1-4] [05])?
cc-by-sa     | cc              | cc by sa(?: [1-4] [05])?
cc-by-nd     | cc              | cc by nd(?: [1-4] [05])?
cc-by        | cc              | cc by [1-4] [05]
odbl-1       | database        | open (?:data commons open )?database license(?: odbl)?(?: <v>1 0)?
odc-by-1     | commons         | open data commons attribution license(?: <v>1 0)?
pddl-1       | dedication      | public domain dedication and license(?: pddl)?(?: <v>1 0)?
cdla-perm-2  | community       | community data license agreement permissive <v>2 0
ogl-uk-3     | government      | open government licence <v>3 0
ogl-uk       | government      | open government licence
openrail     | responsible     | (?:creativeml )?open responsible ai license
openrail     | openrail        | (?:bigscience|creativeml|bigcode) openrail m(?: license)?
busl-1.1     | business        | business source license <v>1 1
sspl-1       | server          | server side public license <v>1
elastic-2    | elastic         | elastic license <v>2(?: 0)?
commons-clause | clause        | commons clause license condition <v>1 0
polyform-nc  | polyform        | polyform noncommercial license(?: 1 0 0)?
public-domain | domain          | (?:released|dedicated|placed) (?:in ?to|to|in) the public domain
public-domain | domain          | this work is in the public domain
proprietary  | confidential    | confidential and proprietary
proprietary  | prohibited      | unauthori[sz]ed copying of this file via any medium is strictly prohibited
proprietary  | reproduced      | no part of this (?:publication|book|document|work) may be reproduced
proprietary  | reserved        | all rights reserved
"""


def signatures() -> list[tuple[str, str, str]]:
    """Label, keyword and pattern of every signature, in order of priority."""
    rows = [re.split(r" +\| ", line, maxsplit=2) for line in SIGNATURES.strip().splitlines()]
    return [(label, keyword, words.replace("<v>", "(?:version |v ?)?")) for label, keyword, words in rows]
