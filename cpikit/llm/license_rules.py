"""Hand-written signatures of software and content licences.

Each entry reads: label, keywords, patterns from the most to the least
specific.  Patterns are regular expressions over lower-case words joined by
single spaces, so punctuation, line breaks and capitals never matter:
"Apache License, Version 2.0" is ``apache license version 2 0``.  A text is
searched for an entry's patterns only if it holds one of the keywords as a whole
word, so every text that a pattern matches must hold one.

Short names that plain text may hold by chance ("sent to cc by Anna", "EPL 2-0") count only
next to a word about licences.
"""

#: What may stand before a short name, and after it.
BEFORE = "(?:under|under the|licen[sc]e|licen[sc]ed|terms of|terms of the) "
AFTER = " licen[sc]ed?"

#: label, keywords, patterns.
SIGNATURES = [
    ("apache-2.0", "apache", ["licensed under the apache license version 2(?: 0)?", "apache license version 2(?: 0)?", "apache(?: software)? license 2 0", BEFORE + "apache 2(?: 0)?", "apache 2(?: 0)?" + AFTER, "spdx license identifier apache 2 0", "www apache org licenses license 2 0"]),
    ("apache-1.1", "apache", ["apache software license version 1 1", "spdx license identifier apache 1 1", "www apache org licenses license 1 1"]),
    ("apache", "apache", ["licensed under the apache license", "apache license", "apache software license"]),
    ("mit", "mit|permission", ["permission is hereby granted free of charge to any person obtaining a copy of this software", "(?:released|licensed|distributed|available) under the(?: terms of the)? mit licen[sc]e", "spdx license identifier mit", "opensource org licenses mit", "the mit licen[sc]e", "mit licen[sc]e", "mit licensed"]),
    ("mit-0", "mit", ["mit no attribution", "spdx license identifier mit 0"]),
    ("agpl-3.0", "affero|agpl|agpl3", ["gnu affero general public license(?: as published by the free software foundation)?(?: either)? version 3", "agpl(?: v)? ?3(?: 0)?", "spdx license identifier agpl 3 0(?: only| or later)?", "www gnu org licenses agpl 3 0"]),
    ("agpl", "affero|agpl", ["gnu affero general public license", "affero general public license", "agpl"]),
    ("lgpl-3.0", "lesser|lgpl|lgpl3", ["gnu lesser general public license(?: as published by the free software foundation)?(?: either)? version 3", "lgpl(?: v)? ?3(?: 0)?", "spdx license identifier lgpl 3 0(?: only| or later)?", "www gnu org licenses lgpl 3 0"]),
    ("lgpl-2.1", "lesser|lgpl|lgpl2", ["gnu lesser general public license(?: as published by the free software foundation)?(?: either)? version 2 1", "lgpl(?: v)? ?2 1", "spdx license identifier lgpl 2 1(?: only| or later)?", "www gnu org licenses old licenses lgpl 2 1"]),
    ("lgpl-2.0", "library|lgpl", ["gnu library general public license(?: as published by the free software foundation)?(?: either)? version 2", "spdx license identifier lgpl 2 0(?: only| or later)?"]),
    ("lgpl", "lesser|lgpl", ["gnu lesser general public license", "lgpl"]),
    ("gpl-3.0", "gnu|gpl|gpl3|gplv3", ["gnu general public license(?: as published by the free software foundation)?(?: either)? version 3", "gnu gpl(?: version| v)? ?3", "gpl(?: version| v)? ?3(?: 0)?", "gplv3", "spdx license identifier gpl 3 0(?: only| or later)?", "www gnu org licenses gpl 3 0"]),
    ("gpl-2.0", "gnu|gpl|gpl2|gplv2", ["gnu general public license(?: as published by the free software foundation)?(?: either)? version 2", "gnu gpl(?: version| v)? ?2", "gpl(?: version| v)? ?2(?: 0)?", "gplv2", "spdx license identifier gpl 2 0(?: only| or later)?", "www gnu org licenses old licenses gpl 2 0"]),
    ("gpl", "gnu|gpl", ["gnu general public license", "gnu public license", "gnu gpl", "www gnu org licenses", "licensed under the gpl", "gpl licensed"]),
    ("gfdl", "documentation|gfdl", ["gnu free documentation license(?: version 1 [123])?", "gfdl", "spdx license identifier gfdl 1 [123]"]),
    ("bsd-3-clause", "bsd|redistribution|endorse", ["neither the name of .{1,80}? nor the names of its contributors may be used to endorse", "(?:3|three) clause bsd", "bsd 3 clause", "(?:new|modified|revised) bsd license", "spdx license identifier bsd 3 clause", "opensource org licenses bsd 3 clause"]),
    ("bsd-2-clause", "bsd|freebsd|simplified", ["(?:2|two) clause bsd", "bsd 2 clause", "(?:simplified|freebsd) (?:bsd )?license", "spdx license identifier bsd 2 clause", "opensource org licenses bsd 2 clause"]),
    ("bsd-4-clause", "bsd|advertising", ["(?:4|four) clause bsd", "bsd 4 clause", "original bsd license", "all advertising materials mentioning features or use of this software"]),
    ("bsd-0-clause", "bsd|0bsd", ["zero clause bsd", "bsd zero clause", "0bsd"]),
    ("bsd", "bsd|redistribution", ["redistribution and use in source and binary forms with or without modification are permitted", "bsd style license", "bsd license", "bsd licensed"]),
    ("mpl-2.0", "mozilla|mpl", ["mozilla public license(?: version| v)? ?2(?: 0)?", BEFORE + "mpl 2 0", "mpl 2 0" + AFTER, "spdx license identifier mpl 2 0", "mozilla org mpl 2 0"]),
    ("mpl-1.1", "mozilla|mpl", ["mozilla public license(?: version| v)? ?1 1", BEFORE + "mpl 1 1", "mpl 1 1" + AFTER, "spdx license identifier mpl 1 1"]),
    ("mpl", "mozilla", ["mozilla public license"]),
    ("epl-2.0", "eclipse|epl", ["eclipse public license(?: version| v)? ?2(?: 0)?", BEFORE + "epl 2 0", "epl 2 0" + AFTER, "spdx license identifier epl 2 0", "www eclipse org legal epl 2 0"]),
    ("epl-1.0", "eclipse|epl", ["eclipse public license(?: version| v)? ?1(?: 0)?", BEFORE + "epl 1 0", "epl 1 0" + AFTER, "spdx license identifier epl 1 0", "www eclipse org legal epl v10"]),
    ("epl", "eclipse", ["eclipse public license"]),
    ("cddl-1.0", "cddl|distribution", ["common development and distribution license(?: version)? ?1 0", "cddl 1 0"]),
    ("cddl", "cddl|distribution", ["common development and distribution license", "cddl"]),
    ("cpl-1.0", "common", ["common public license(?: version)?(?: 1 0)?"]),
    ("isc", "isc|permission", ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "the isc license", "isc license", "spdx license identifier isc", "opensource org licenses isc"]),
    ("zlib", "zlib|altered", ["altered source versions must be plainly marked as such", "zlib libpng license", "zlib license", "spdx license identifier zlib"]),
    ("boost-1.0", "boost|bsl", ["boost software license(?: version)? ?1 0", "boost software license", BEFORE + "bsl 1 0", "bsl 1 0" + AFTER, "www boost org license 1 0"]),
    ("unlicense", "unlicense|unencumbered", ["this is free and unencumbered software released into the public domain", "the unlicense", "unlicense org", "spdx license identifier unlicense"]),
    ("wtfpl", "wtfpl|fuck", ["do what the fuck you want to public license", "wtfpl"]),
    ("artistic-2.0", "artistic", ["artistic license(?: version)? ?2(?: 0)?", "spdx license identifier artistic 2 0"]),
    ("artistic-1.0", "artistic|perl", ["artistic license(?: version)? ?1(?: 0)?", "artistic license", "same terms as perl itself"]),
    ("python-2.0", "python|psf", ["python software foundation license(?: version)?(?: 2)?", "psf license(?: agreement)?", "spdx license identifier python 2 0"]),
    ("php-3.01", "php", ["php license(?: version)?(?: 3(?: 0)?1?)?", "www php net license"]),
    ("ruby", "ruby", ["ruby license", "same terms as ruby"]),
    ("openssl", "openssl", ["openssl license", "for use in the openssl toolkit"]),
    ("postgresql", "postgresql", ["postgresql license", "spdx license identifier postgresql"]),
    ("ms-pl", "microsoft|ms", ["microsoft public license", "ms pl license", "spdx license identifier ms pl"]),
    ("ms-rl", "microsoft|ms", ["microsoft reciprocal license", "spdx license identifier ms rl"]),
    ("eupl-1.2", "eupl|eupl1|european", ["european union public licen[sc]e(?: version| v)?(?: ?1 2)?", "eupl(?: v)?(?: ?1 2)?"]),
    ("ecl-2.0", "educational", ["educational community license(?: version)?(?: 2 0)?"]),
    ("afl-3.0", "academic", ["academic free license(?: version| v)?(?: ?3 0)?"]),
    ("osl-3.0", "open", ["open software license(?: version| v)?(?: ?3 0)?"]),
    ("ncsa", "ncsa|illinois", ["university of illinois ncsa open source license", "ncsa license"]),
    ("ofl-1.1", "sil|ofl", ["sil open font license(?: version)?(?: 1 1)?", "ofl 1 1", "scripts sil org ofl"]),
    ("upl-1.0", "upl|universal", ["universal permissive license(?: version| v)?(?: ?1 0)?", "spdx license identifier upl 1 0"]),
    ("sspl-1.0", "sspl|server", ["server side public license(?: version| v)?(?: ?1)?", "sspl(?: 1 0)?"]),
    ("busl-1.1", "business|busl", ["business source license(?: version)?(?: 1 1)?", "spdx license identifier busl 1 1"]),
    ("elastic-2.0", "elastic", ["elastic license(?: version| v)?(?: ?2 0)?", "elastic license"]),
    ("commons-clause", "commons", ["commons clause license condition(?: v1 0)?", "commons clause"]),
    ("json", "evil", ["the software shall be used for good not evil"]),
    ("beerware", "beer|beerware", ["beer ?ware license", "buy me a beer in return"]),
    ("x11", "x11|consortium", ["x11 license", "except as contained in this notice the name of the x consortium"]),
    ("w3c", "w3c", ["w3c software (?:notice and )?license", "spdx license identifier w3c"]),
    ("vim", "vim", ["vim license", "vim charityware"]),
    ("curl", "curl", ["curl license", "spdx license identifier curl"]),
    ("cc0-1.0", "cc0|creativecommons|creative", ["cc0 1 0(?: universal)?", "creative commons zero(?: v1 0)?(?: universal)?", "creativecommons org publicdomain zero 1 0", "cc0"]),
    ("cc-by-nc-nd", "cc|creativecommons|attribution", ["cc by nc nd(?: [1234] [05])?", "creativecommons org licenses by nc nd(?: [1234] [05])?", "attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?(?: [1234] [05])?"]),
    ("cc-by-nc-sa", "cc|creativecommons|attribution", ["cc by nc sa(?: [1234] [05])?", "creativecommons org licenses by nc sa(?: [1234] [05])?", "attribution non ?commercial share ?alike(?: [1234] [05])?"]),
    ("cc-by-nc", "cc|creativecommons|attribution", ["cc by nc(?: [1234] [05])?", "creativecommons org licenses by nc(?: [1234] [05])?", "creative commons attribution non ?commercial(?: [1234] [05])?", "attribution non ?commercial(?: [1234] [05])?"]),
    ("cc-by-nd", "cc|creativecommons|attribution", ["cc by nd(?: [1234] [05])?", "creativecommons org licenses by nd(?: [1234] [05])?", "attribution no ?deriv(?:ative)?s?(?: works)?(?: [1234] [05])?"]),
    ("cc-by-sa", "cc|creativecommons|attribution", ["cc by sa(?: [1234] [05])?", "creativecommons org licenses by sa(?: [1234] [05])?", "creative commons attribution share ?alike(?: [1234] [05])?", "attribution share ?alike(?: [1234] [05])?"]),
    ("cc-by", "cc|creativecommons|creative", ["cc by [1234] [05]", BEFORE + "cc by", "cc by" + AFTER, "creativecommons org licenses by(?: [1234] [05])?", "creative commons attribution(?: [1234] [05])?"]),
    ("cc", "creativecommons|creative", ["licensed under a creative commons license", "creative commons licen[sc]e", "creativecommons org licenses"]),
    ("odbl-1.0", "odbl|database", ["open (?:data commons open )?database license(?: odbl)?(?: v1 0)?", "odbl(?: 1 0)?", "opendatacommons org licenses odbl"]),
    ("odc-by-1.0", "odc|commons", ["open data commons attribution license(?: v1 0)?", "odc by(?: 1 0)?"]),
    ("pddl-1.0", "pddl|dedication", ["public domain dedication and license", "pddl(?: 1 0)?"]),
    ("ogl-uk-3.0", "government", ["open government licen[sc]e(?: v(?:ersion )?3(?: 0)?)?", "www nationalarchives gov uk doc open government licence"]),
    ("openrail", "openrail|rail", ["bigscience (?:open)?rail(?: m)? license", "creativeml openrail(?: m)?", "openrail(?: m)?"]),
    ("llama-community", "llama", ["llama [23](?: [0-9])? community license(?: agreement)?"]),
    ("public-domain", "public", ["dedicated to the public domain", "released (?:in)?to the public domain", "placed in the public domain", "is in the public domain"]),
    ("proprietary", "proprietary|confidential|reserved|unauthorized", ["proprietary and confidential", "unauthorized copying of this file via any medium is strictly prohibited", "all rights reserved", "confidential and proprietary"]),
    ("unknown-license", "licensed|license|licence", ["licensed under the following licen[sc]e", "see the license file", "see license txt", "see the accompanying license"]),
]

#: Phrases reported at every place, whatever other rule covers them: phrase, label.
BASE_PHRASES = [
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
]
