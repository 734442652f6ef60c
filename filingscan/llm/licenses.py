"""Licence detection by ordered signature rules, with built-in functions only.

A text is reduced to lower-case words joined by single spaces, so that rules need
not care about punctuation or line breaks. A few gate words decide whether a text
is looked at at all, and each rule runs only where its own keyword occurs. Rules
overlap on purpose: of nested detections, the one of higher confidence (or, if
equal, the longer one) wins and suppresses those inside it.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, functions as F

# Every match of a rule contains one of these, those of WORD_STARTS at the start of a word.
ANYWHERE = (
    "licen", "copyright", "rights reserved", "public domain", "spdx", "creative commons", "cc by", "cc0", "gpl", "copyleft",
)
WORD_STARTS = (
    "apache", "bsd", "0bsd", "mpl 1", "mpl 2", "mpl v", "mplv", "epl 1", "epl 2", "epl v", "eplv", "epl1", "epl2",
    "ofl 1", "ofl v", "cddl", "eupl", "sspl", "wtfpl", "cecill", "gfdl", "mulan psl", "hereby grant", "permission is granted",
    "redistribut", "permission to use", "prior written permission", "advertising materials", "unencumbered", "to deal with the software",
    "take away your freedom", "artistic control", "same terms as perl", "altered source", "creativecommons", "good not evil",
    "buy me a beer", "do what the", "openssl", "php software", "independent jpeg", "held liable for any damages",
    "parties as a service",
)
GATES = ANYWHERE + WORD_STARTS

# label | keyword | pattern of the licence's name, as words. A keyword occurs in every match.
NAMES = """
agpl-3.0 | affero | gnu affero general public license(?: v(?:ersion)? ?3)?
gpl-2.0 | general public | gnu general public license,? (?:v|version )2(?: 0)?
gpl-3.0 | general public | gnu general public license (?:v|version )3(?: 0)?
lgpl-2.1 | lesser | gnu lesser general public license (?:v|version )2 1
lgpl-3.0 | lesser | gnu lesser general public license (?:v|version )3(?: 0)?
lgpl | lesser | gnu lesser general public license
gfdl | free documentation | gnu free documentation license
apache-2.0 | apache | apache license (?:v|version )?2(?: 0)?
apache-1.1 | apache | apache (?:software )?license (?:v|version )?1 1
bsd-2-clause | bsd | (?:simplified bsd|freebsd|bsd 2 clause) license
bsd-3-clause | bsd | (?:new bsd|modified bsd|revised bsd|bsd 3 clause) license
bsd-4-clause | bsd | (?:original bsd|bsd 4 clause) license
isc | isc | isc license
mpl-1.1 | mozilla | mozilla public license (?:v|version )?1 1
mpl-2.0 | mozilla | mozilla public license (?:v|version )?2(?: 0)?
epl-1.0 | eclipse | eclipse public license (?:v|version )?1(?: 0)?
epl-2.0 | eclipse | eclipse public license (?:v|version )?2(?: 0)?
cddl-1.0 | common development | common development and distribution license
cpl-1.0 | common public | common public license
eupl-1.2 | european union | european union public licen[cs]e
artistic-2.0 | artistic | artistic license (?:v|version )?2(?: 0)?
artistic-1.0 | artistic | artistic license (?:v|version )?1(?: 0)?
bsl-1.0 | boost | boost software license
zlib | zlib | zlib(?: libpng)? license
unlicense | unlicense | (?:the )?unlicense(?: license)?
wtfpl | what the | do what the (?:fuck|f) you want to public license
ofl-1.1 | open font | (?:sil )?open font license
openssl | openssl | openssl license
php-3.01 | php | php license
postgresql | postgresql | postgresql license
psf-2.0 | python software | python software foundation license
ms-pl | microsoft | microsoft public license
ms-rl | microsoft | microsoft reciprocal license
ncsa | ncsa | (?:university of illinois )?ncsa open source license
odbl-1.0 | open database | open database license
odc-by-1.0 | open data commons | open data commons attribution license
w3c | w3c | w3c software (?:notice and )?license
x11 | x11 | x11 license
osl-3.0 | open software | open software license
busl-1.1 | business source | business source license
sspl-1.0 | server side | server side public license
cc0-1.0 | cc0 | cc0(?: 1 0)?
cc-by-4.0 | cc by | cc by 4 0
cc-by-3.0 | cc by | cc by 3 0
cc-by-sa | cc by sa | cc by sa(?: [1-4] [05])?
cc-by-nd | cc by nd | cc by nd(?: [1-4] [05])?
cc-by-nc | cc by nc | cc by nc(?: [1-4] [05])?
cc-by-nc-sa | cc by nc sa | cc by nc sa(?: [1-4] [05])?
cc-by-nc-nd | cc by nc nd | cc by nc nd(?: [1-4] [05])?
cc-by-sa | creative commons attribution share | creative commons attribution share ?alike(?: [1-4] [05])?(?: \\w+)? license
cc-by-nc | creative commons attribution non | creative commons attribution non ?commercial(?: [1-4] [05])?(?: \\w+)? license
cc-by | creative commons attribution | creative commons attribution(?: [1-4] [05])?(?: \\w+)? license
""".strip().splitlines()

# How sure a mention makes us, and what surrounds the name. Each rule is a form of a name.
FORMS = (
    (0.6, "{name}"),
    (0.9, "(?:licensed|released|distributed|published|available|provided|covered|governed) (?:under|by) (?:the )?(?:terms of (?:the )?)?{name}"),
    (0.8, "(?:terms|conditions|copy|text|version) of (?:the )?{name}"),
    (0.8, "(?:see|read|under) (?:the )?{name}(?: for (?:more )?details)?"),
    (1.0, "spdx license identifier {id}"),
)

# Notices that name no licence: confidence, label, keyword, pattern.
NOTICES = (
    (0.5, "all-rights-reserved", "rights reserved", "all rights reserved"),
    (0.7, "all-rights-reserved", "rights reserved", "copyright (?:c )?(?:[0-9]{4} )?(?:[^ ]+ ){0,6}all rights reserved"),
    (0.6, "public-domain", "public domain", "(?:released into|dedicated to|placed in(?:to)?|in) the public domain"),
    (0.5, "copyleft", "copyleft", "copyleft licen[cs]e"),
    (0.6, "proprietary", "licen", "(?:proprietary|commercial) (?:software )?licen[cs]e(?: agreement)?"),
    (0.6, "proprietary", "licen", "end user licen[cs]e agreement"),
)

# Abbreviations, plain family names, and sentences of the licence texts and headers:
# confidence | label | keyword | pattern. A keyword occurs in every match.
SIGNATURES = """
0.6 | gpl | gpl | (?:gnu )?gpl(?: licen[cs]ed?)?
0.7 | gpl-1.0 | gpl | (?:gnu )?gpl ?(?:v|version)? ?1(?: 0)?
0.7 | gpl-2.0 | gpl | (?:gnu )?gpl ?(?:v|version)? ?2(?: 0)?
0.7 | gpl-3.0 | gpl | (?:gnu )?gpl ?(?:v|version)? ?3(?: 0)?
0.9 | gpl | gpl | (?:licensed|released|distributed|published|available) under (?:the )?(?:terms of (?:the )?)?(?:gnu )?gpl
0.9 | gpl-2.0 | gpl | (?:licensed|released|distributed|published|available) under (?:the )?(?:terms of (?:the )?)?(?:gnu )?gpl ?(?:v|version)? ?2(?: 0)?
0.9 | gpl-3.0 | gpl | (?:licensed|released|distributed|published|available) under (?:the )?(?:terms of (?:the )?)?(?:gnu )?gpl ?(?:v|version)? ?3(?: 0)?
0.6 | gpl | general public licence | gnu general public licence
0.6 | gpl | gnu public licen | gnu public licen[cs]e
1.0 | gpl-2.0 | general public license | under the terms of the gnu general public license as published by the free software foundation (?:either )?version 2
1.0 | gpl-3.0 | general public license | under the terms of the gnu general public license as published by the free software foundation (?:either )?version 3
1.0 | gpl-2.0 | general public license | under the terms of the gnu general public license version 2 as published by the free software foundation
0.9 | gpl | free software you can redistribute | this (?:program|software|file|library) is free software you can redistribute it and or modify it under the terms of the gnu general public license
0.9 | gpl-3.0 | copyleft license for software | the gnu general public license is a free copyleft license for software and other kinds of works
0.9 | gpl-2.0 | take away your freedom | the licenses for most software are designed to take away your freedom to share and change it
0.6 | lgpl | lgpl | (?:gnu )?lgpl(?: licen[cs]ed?)?
0.7 | lgpl-2.0 | lgpl | (?:gnu )?lgpl ?(?:v|version)? ?2(?: 0)?
0.8 | lgpl-2.1 | lgpl | (?:gnu )?lgpl ?(?:v|version)? ?2 1
0.7 | lgpl-3.0 | lgpl | (?:gnu )?lgpl ?(?:v|version)? ?3(?: 0)?
0.7 | lgpl-2.0 | library general public | gnu library general public licen[cs]e
1.0 | lgpl-2.1 | lesser general public license | under the terms of the gnu lesser general public license as published by the free software foundation (?:either )?version 2 1
1.0 | lgpl-3.0 | lesser general public license | under the terms of the gnu lesser general public license as published by the free software foundation (?:either )?version 3
1.0 | lgpl-2.0 | library general public license | under the terms of the gnu library general public license as published by the free software foundation (?:either )?version 2
0.6 | agpl-3.0 | agpl | (?:gnu )?agpl(?: ?(?:v|version)? ?3(?: 0)?)?
1.0 | agpl-3.0 | affero general public license | under the terms of the gnu affero general public license as published by the free software foundation (?:either )?version 3
0.6 | gfdl | gfdl | (?:gnu )?gfdl(?: 1 [1-3])?
1.0 | gfdl | free documentation license | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
0.6 | apache | apache licen | apache (?:software )?licen[cs]ed?
0.6 | apache | apache style | apache style licen[cs]e
0.7 | apache-2.0 | apache | apache (?:v|version )?2 0(?! (?:web |http )?(?:server|httpd|module))(?: licen[cs]ed?)?
0.7 | apache-2.0 | apache | apache ?(?:v|version )?2 licen[cs]ed?
0.7 | apache-2.0 | apachev2 | apachev2
0.8 | apache-2.0 | apache | apache (?:software )?licen[cs]e (?:v|version) ?2(?: 0)?
0.8 | apache-2.0 | apache org licenses | (?:http |https )?(?:www )?apache org licenses license 2 0
1.0 | apache-2.0 | contributor license agreements | licensed to the apache software foundation asf under one or more contributor license agreements
1.0 | apache-2.0 | except in compliance with the license | licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license
0.9 | apache-2.0 | january 2004 | apache license version 2 0 january 2004
0.9 | apache-1.1 | apache software foundation | this product includes software developed by the apache software foundation http www apache org
0.6 | mit | mit licen | mit licen[cs]ed?
0.6 | mit | mit style | mit style licen[cs]e
0.6 | mit | expat | expat licen[cs]e
0.7 | mit | mit | licen[cs]ed? (?:is |under (?:the )?)?mit
1.0 | mit | identifier mit | spdx license identifier mit
0.9 | mit | any person obtaining a copy of this software | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
0.8 | mit | substantial portions | the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
1.0 | json | good not evil | the software shall be used for good not evil
0.9 | ncsa | to deal with the software | to deal with the software without restriction
0.9 | unicode | unicode data files | permission is hereby granted free of charge to any person obtaining a copy of the unicode data files
0.9 | bsl-1.0 | person or organization obtaining | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
0.7 | bsl-1.0 | boost | boost (?:software )?licen[cs]e(?: version)? 1 0
0.6 | bsd | bsd | bsd licen[cs]ed?
0.6 | bsd | bsd | bsd (?:style|like|type) licen[cs]ed?
0.7 | bsd | bsd | (?:licensed|released|distributed|published|available) under (?:the |a )?(?:terms of the )?bsd(?: licen[cs]e)?
0.7 | bsd-2-clause | bsd | (?:2|two) clause bsd(?: licen[cs]e)?
0.7 | bsd-3-clause | bsd | (?:3|three) clause bsd(?: licen[cs]e)?
0.7 | bsd-4-clause | bsd | (?:4|four) clause bsd(?: licen[cs]e)?
0.7 | bsd-2-clause | bsd 2 | bsd 2 clause
0.7 | bsd-3-clause | bsd 3 | bsd 3 clause
0.7 | bsd-4-clause | bsd 4 | bsd 4 clause
0.7 | 0bsd | 0bsd | 0bsd
0.7 | 0bsd | zero clause bsd | zero clause bsd(?: licen[cs]e)?
0.8 | bsd | redistribution and use in source | redistribution and use in source and binary forms with or without modification are permitted
0.9 | bsd-3-clause | endorse or promote products | neither the names? of (?:[^ ]+ ){1,16}may be used to endorse or promote products derived from this software without specific prior written permission
0.9 | bsd-4-clause | advertising materials | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
0.9 | isc | this software for any purpose | permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted provided
0.9 | 0bsd | this software for any purpose | permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted(?! provided)
0.9 | postgresql | without a written agreement | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
0.9 | hpnd | its documentation for any purpose | permission to use copy modify (?:and )?distribute (?:and sell )?this software and its documentation for any purpose (?:and without fee is hereby granted|is hereby granted without fee)
0.6 | mpl | mozilla public | mozilla public licen[cs]e
0.7 | mpl-1.1 | mpl | mpl (?:v ?|version )?1 1
0.7 | mpl-2.0 | mpl | mpl (?:v ?|version )?2(?: 0)?
0.7 | mpl-2.0 | mplv2 | mplv2(?: 0)?
0.8 | mpl-2.0 | mozilla public | mozilla public licen[cs]e (?:v|version) ?2(?: 0)?
1.0 | mpl-2.0 | source code form is subject | this source code form is subject to the terms of the mozilla public license v 2 0
1.0 | mpl-1.1 | contents of this file are subject | the contents of this file are subject to the mozilla public license version 1 1
0.6 | epl | eclipse public | eclipse public licen[cs]e
0.7 | epl-1.0 | epl | (?:under|licen[cs]ed?) (?:the )?epl ?(?:v|version)? ?1(?: 0)?
0.7 | epl-2.0 | epl | (?:under|licen[cs]ed?) (?:the )?epl ?(?:v|version)? ?2(?: 0)?
1.0 | epl-1.0 | accompanying materials are made available | this program and the accompanying materials are made available under the terms of the eclipse public license v ?1 0
1.0 | epl-2.0 | accompanying materials are made available | this program and the accompanying materials are made available under the terms of the eclipse public license (?:v ?)?2 0
0.6 | cddl-1.0 | cddl | cddl(?: (?:v|version )?1 [01])?
1.0 | cddl-1.0 | common development and distribution | the contents of this file are subject to the terms of the common development and distribution license
0.7 | eupl-1.2 | eupl | eupl(?: (?:v|version )?1 2)?
0.7 | cecill | cecill | cecill(?: [bc])?(?: licen[cs]e)?
1.0 | cecill | cecill | this software is governed by the cecill(?: [bc])? license under french law
0.6 | artistic | artistic | (?:perl )?artistic licen[cs]e
0.9 | artistic-1.0 | artistic control | the intent of this document is to state the conditions under which a package may be copied such that the copyright holder maintains some semblance of artistic control
0.7 | perl | same terms as perl | (?:licen[cs]ed? |redistribute it and or modify it )under the same terms as perl itself
0.9 | zlib | altered source versions | altered source versions must be plainly marked as such and must not be misrepresented as being the original software
0.8 | zlib | held liable for any damages | in no event will the authors be held liable for any damages arising from the use of this software
1.0 | unlicense | unencumbered | this is free and unencumbered software released into the public domain
0.7 | wtfpl | wtfpl | wtfpl
1.0 | wtfpl | you just do what the | you just do what the (?:fuck|f) you want to
0.9 | beerware | buy me a beer | you can buy me a beer in return
0.6 | beerware | beer | beer ?ware licen[cs]e
0.7 | ofl-1.1 | ofl | (?:sil )?ofl (?:v|version )?1 1
1.0 | ofl-1.1 | this font software | this font software is licensed under the sil open font license
0.9 | openssl | openssl toolkit | this product includes software developed by the openssl project for use in the openssl toolkit
0.9 | php-3.01 | php software | this product includes php software freely available from
0.9 | psf-2.0 | making python | psf is making python (?:[^ ]+ ){0,3}available to licensee
0.8 | ijg | independent jpeg | this software is based in part on the work of the independent jpeg group
0.8 | ftl | freetype | (?:the )?freetype (?:project )?licen[cs]e
0.8 | ms-pl | accompanying software | this license governs use of the accompanying software if you use the software you accept this license
0.7 | ms-pl | ms pl | ms pl licen[cs]e
0.9 | w3c | this work | by obtaining (?:using and or copying )?this work you the licensee agree
0.9 | sspl-1.0 | as a service | if you make the functionality of the program or a modified version available to third parties as a service
0.7 | sspl-1.0 | sspl | (?:licen[cs]ed? )?under (?:the )?sspl
0.9 | busl-1.1 | non production use | the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work
0.7 | elastic-2.0 | elastic | elastic licen[cs]e(?: (?:v|version )?2(?: 0)?)?
0.7 | vim | vim licen | vim licen[cs]e
0.7 | ruby | ruby licen | ruby licen[cs]e
0.7 | openldap | openldap | openldap public licen[cs]e
0.7 | qpl-1.0 | q public | q public licen[cs]e
0.7 | ipl-1.0 | ibm public | ibm public licen[cs]e
0.7 | apsl-2.0 | apple public source | apple public source licen[cs]e
0.7 | afl-3.0 | academic free | academic free licen[cs]e
0.7 | ecl-2.0 | educational community | educational community licen[cs]e
0.7 | mulanpsl-2.0 | mulan | mulan (?:psl|permissive software licen[cs]e)(?: ?v?2)?
0.7 | npl-1.1 | netscape public | netscape public licen[cs]e
0.7 | ogl-uk-3.0 | open government | open government licen[cs]e
0.7 | pddl-1.0 | public domain dedication | public domain dedication and licen[cs]e
0.9 | cc0-1.0 | neighboring rights | has waived all copyright and related or neighboring rights
0.8 | cc0-1.0 | publicdomain zero | creativecommons org publicdomain zero 1 0
0.7 | cc0-1.0 | creative commons zero | creative commons zero
0.5 | cc | creative commons | (?:a )?creative commons licen[cs]ed?
0.8 | cc-by | licenses by | creativecommons org licenses by(?: [1-4] [05])?
0.9 | cc-by-sa | licenses by sa | creativecommons org licenses by sa(?: [1-4] [05])?
0.9 | cc-by-nd | licenses by nd | creativecommons org licenses by nd(?: [1-4] [05])?
0.9 | cc-by-nc | licenses by nc | creativecommons org licenses by nc(?: [1-4] [05])?
1.0 | cc-by-nc-sa | licenses by nc sa | creativecommons org licenses by nc sa(?: [1-4] [05])?
1.0 | cc-by-nc-nd | licenses by nc nd | creativecommons org licenses by nc nd(?: [1-4] [05])?
""".strip().splitlines()

# Phrases that always count, wherever their words stand in a row: phrase, label.
PHRASES = (
    ("gnu general public license", "gpl"), ("apache license", "apache"), ("cc by", "cc-by"), ("mit license", "mit"),
)

# A match spans at most this many words, and as many rules can start at one word
# as there are forms; a detection's container is found that far back at most.
LOOK_BACK = 160

WORD = "0-9A-Za-z\\x{80}-\\x{10FFFF}"


def rules() -> list[dict]:
    """All signature rules in order of definition."""
    out = [{"confidence": 0.6, "label": label, "keyword": phrase, "pattern": phrase, "base": True} for phrase, label in PHRASES]
    for line in NAMES:
        label, keyword, name = (part.strip() for part in line.split(" | "))
        name = name.replace("license", "licen[cs]e")
        for confidence, form in FORMS:
            spdx = "{id}" in form
            spelled = label.replace("-", " ").replace(".", " ")
            out.append({
                "confidence": confidence, "label": label, "keyword": f"identifier {spelled}" if spdx else keyword,
                "pattern": form.format(name=name, id=spelled), "base": False,
            })
    for line in SIGNATURES:
        confidence, label, keyword, pattern = line.split(" | ")
        out.append({"confidence": float(confidence), "label": label, "keyword": keyword, "pattern": pattern, "base": False})
    for phrase, label in PHRASES[1:]:
        for confidence, form in FORMS[1:4]:
            out.append({"confidence": confidence, "label": label, "keyword": phrase, "pattern": form.format(name=phrase), "base": False})
    out += [{"confidence": c, "label": n, "keyword": k, "pattern": p, "base": False} for c, n, k, p in NOTICES]
    return out


def _gate() -> str:
    """Pattern of all gate words; those at word starts are tried by their first letter, after a space only."""
    initials = sorted({g[0] for g in WORD_STARTS})
    starts = "|".join(f"{c}(?:{'|'.join(g[1:] for g in WORD_STARTS if g[0] == c)})" for c in initials)
    return f"(?i){'|'.join(ANYWHERE)}| (?:{starts})"


def _rule_table() -> Column:
    return F.array(*[
        F.struct(
            F.lit(r["keyword"]).alias("keyword"), F.lit(f" ({r['pattern']})(?= )").alias("pattern"),
            F.lit(r["label"]).alias("label"), F.lit(float(r["confidence"])).alias("confidence"), F.lit(r["base"]).alias("base"),
        )
        for r in rules()
    ])


def _words(text: Column) -> Column:
    """Number of words of a text in which a space stands before each."""
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _matches(words: Column, rule: Column) -> Column:
    """Detections of one rule: first word, end word, confidence, label and whether it is a counted phrase."""
    marked = F.split(F.regexp_replace(words, rule["pattern"], F.lit(" \x01$1")), " ")
    starts = F.filter(F.transform(marked, lambda w, i: F.when(F.startswith(w, F.lit("\x01")), i - 1)), lambda i: i.isNotNull())
    found = F.regexp_extract_all(words, rule["pattern"], F.lit(0))
    return F.zip_with(starts, found, lambda start, text: F.struct(
        start.alias("start"), (-(start + _words(text))).alias("minus_end"), (-rule["confidence"]).alias("minus_confidence"),
        rule["label"].alias("label"), rule["base"].alias("base"),
    ))


def _contained(spans: Column, span: Column, place: Column) -> Column:
    """Whether a detection of at least the same confidence encloses this one and says more.

    Sorted by start, then longest first, the enclosing ones come before.
    """
    first = F.greatest(place - LOOK_BACK + 1, F.lit(1))
    return F.exists(F.slice(spans, first, place - first + 1), lambda other: (
        (other["minus_end"] <= span["minus_end"]) & (other["minus_confidence"] <= span["minus_confidence"])
        & (other["label"] != span["label"])
    ))


def detect_licenses(docs: DataFrame) -> DataFrame:
    """Detected licences of every row of ``docs`` (``doc_id``, ``text``), by built-in functions.

    ``n_words`` counts the words; ``n_base``, ``first_word``, ``last_word`` and
    ``base_labels`` tell how often, where and which of ``PHRASES`` occur; ``labels``
    adds what the signature rules found and ``score`` is their highest confidence.
    ``spans`` lists the detections that stand (first word, end, confidence, label).
    Null and empty texts have no words and no labels. Only A to Z are lower-cased.
    """
    words = F.trim(F.regexp_replace(F.coalesce(F.col("text").cast("string"), F.lit("")), f"[^{WORD}]+", " "))
    lowered = F.translate("words", string.ascii_uppercase, string.ascii_lowercase)
    found = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), words.alias("words"))
        .withColumn("n_words", F.when(F.col("words") == "", 0).otherwise(_words(F.col("words")) + 1).cast("long"))
        .withColumn("words", F.when(F.concat(F.lit(" "), "words").rlike(_gate()), F.concat(F.lit(" "), lowered, F.lit(" "))))
    )
    text = F.col("words")
    active = F.filter(_rule_table(), lambda r: F.contains(text, r["keyword"]) & F.rlike(text, r["pattern"]))
    every = F.array_sort(F.flatten(F.transform(active, lambda r: _matches(text, r))))
    spans = found.select("doc_id", "n_words", F.when(text.isNotNull(), every).alias("every"))
    counted = F.filter("every", lambda s: s["base"])
    standing = F.filter("every", lambda s, i: ~_contained(F.col("every"), s, i))
    marked = spans.select("doc_id", "n_words", counted.alias("counted"), standing.alias("standing"))
    starts = F.transform("counted", lambda s: s["start"].cast("long"))
    base = F.coalesce(F.transform("counted", lambda s: s["label"]), F.array().cast("array<string>"))
    more = F.coalesce(F.transform("standing", lambda s: s["label"]), F.array().cast("array<string>"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return marked.select(
        "doc_id", "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, more)).alias("labels"),
        F.coalesce(F.array_max(F.transform("standing", lambda s: -s["minus_confidence"])), F.lit(0.0)).alias("score"),
        F.transform("standing", lambda s: F.struct(
            s["start"].alias("start"), (-s["minus_end"]).alias("end"), (-s["minus_confidence"]).alias("confidence"), s["label"].alias("label")
        )).alias("spans"),
    )
