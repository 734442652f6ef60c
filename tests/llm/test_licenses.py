"""Licence rules against a plain word search and hand-made sentences."""

from __future__ import annotations

import random
import re

from filingscan.llm import licenses

SCHEMA = "doc_id long, text string, words string, every string, labels string"


def plain_search(text: str):
    """Words, places of the counted phrases and their labels, by comparing lists of words."""
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = [
        (i, label) for phrase, label in licenses.PHRASES for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    places = [i for i, _ in found]
    labels = ",".join(sorted({label for _, label in found}))
    return len(words), len(found), min(places, default=None), max(places, default=None), labels


def test_counted_phrases_equal_a_plain_search(spark):
    chance = random.Random(6)
    parts = ["GNU", "general", "public", "License", "apache", "cc", "BY", "mit", "é", "K", "İ", "x1", " ", "-", "\n", ". ", "_", "\x01", "\x7f", "­"]
    texts = [None, "", "...", "cc by cc by", "CC-BY", "mit license mit license", "MİT license", "MITK license"]
    texts += [" ".join(chance.choice(parts) for _ in range(chance.randrange(40))) for _ in range(300)]
    texts += ["The Apache License. " * 3000]
    docs = spark.createDataFrame([(i, t, "x", "x", "x") for i, t in enumerate(texts)], SCHEMA).repartition(4)
    got = {r.doc_id: r for r in licenses.detect_licenses(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain_search(text or ""), repr(text)
        assert 0 <= r.score <= 1 and set(r.base_labels.split(",")) <= {*r.labels.split(","), ""}


def test_the_surer_and_longer_detection_wins(spark):
    cases = {
        "Licensed under the Apache License, Version 2.0.": ("apache,apache-2.0", 0.9),
        "This work is licensed under the GNU General Public License, version 3.": ("gpl,gpl-3.0", 0.9),
        "Licensed under CC BY-NC 4.0.": ("cc-by,cc-by-nc", 0.9),
        "Released under the MIT License.": ("mit", 0.9),
        "SPDX-License-Identifier: MPL-2.0": ("mpl-2.0", 1.0),
        "All rights reserved.": ("all-rights-reserved", 0.5),
        "See the GNU Lesser General Public License for more details.": ("lgpl", 0.8),
        "A licence to print money": ("", 0.0),
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    got = {r.doc_id: (r.labels, round(r.score, 6)) for r in licenses.detect_licenses(docs).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())


# Usual notices and the licence that each must be found to name.
NOTICES = {
    "Distributed under the BSD license.": "bsd",
    "This module is GPLv3.": "gpl-3.0",
    "License: GPL 2": "gpl-2.0",
    "You may use it under the LGPL.": "lgpl",
    "The code is LGPL-2.1.": "lgpl-2.1",
    "AGPLv3 applies.": "agpl-3.0",
    "Apache 2.0": "apache-2.0",
    "We chose MPL 2.0 for this.": "mpl-2.0",
    "Released under the MIT Licence": "mit",
    "SPDX-License-Identifier: MIT": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\")": "mit",
    "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation": "bsl-1.0",
    "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that": "bsd",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.": "bsd-3-clause",
    "All advertising materials mentioning features or use of this software must display the following acknowledgement:": "bsd-4-clause",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above": "isc",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.": "0bsd",
    "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.": "apache-2.0",
    "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License": "gpl-3.0",
    "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the": "lgpl-2.1",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2.0",
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0": "epl-2.0",
    "The contents of this file are subject to the terms of the Common Development and Distribution License": "cddl-1.0",
    "Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.": "zlib",
    "This is free and unencumbered software released into the public domain.": "unlicense",
    "The Software shall be used for Good, not Evil.": "json",
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": "cc-by-nc-sa",
    "You can buy me a beer in return.": "beerware",
}


def test_usual_notices_are_found(spark):
    docs = spark.createDataFrame(list(enumerate(NOTICES)), "doc_id long, text string")
    got = {r.doc_id: r.labels.split(",") for r in licenses.detect_licenses(docs).collect()}
    missed = {text: got[i] for i, (text, label) in enumerate(NOTICES.items()) if label not in got[i]}
    assert not missed


def test_each_signature_finds_its_own_sentence(spark):
    """Each pattern, its options left out, is a text that must bring its label or a surer one."""
    texts = []
    for line in licenses.SIGNATURES:
        text = line.split(" | ")[3]
        text = re.sub(r"\(\?![^()]*(?:\([^()]*\)[^()]*)*\)", "", text)
        text = text.replace("(?:[^ ]+ ){1,16}", "the owner ").replace("(?:[^ ]+ ){0,3}", "").replace("[cs]", "s")
        while "(?:" in text:
            text = re.sub(r"\(\?:([^()|]*)[^()]*\)(\??)", lambda m: "" if m[2] else m[1], text)
        texts.append(re.sub(r"\w\?| \?", "", text))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.detect_licenses(docs).collect()}
    missed = [
        (text, got[i].labels) for i, (line, text) in enumerate(zip(licenses.SIGNATURES, texts))
        if line.split(" | ")[1] not in got[i].labels.split(",") or got[i].score < float(line.split(" | ")[0])
    ]
    assert not missed


def test_rules_are_reachable():
    for rule in licenses.rules():
        words = re.sub(r"\(\?:([^()|]*)[^()]*\)\??", r"\1", rule["pattern"])
        assert any(g in rule["pattern"] or g in words or g in rule["keyword"] for g in licenses.GATES), rule
    assert len(licenses.rules()) > 200


def test_empty_table(spark):
    assert licenses.detect_licenses(spark.createDataFrame([], SCHEMA)).collect() == []
