"""License notices against a comparison of every run of words with every template."""

import random
import re

from txnguard.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_phrases(text):
    words = WORD.findall(lower(text))
    found = []
    for label, phrases in licenses.PHRASES.items():
        for phrase in phrases:
            own = phrase.split()
            found += [(label, i) for i in range(len(words)) if words[i:i + len(own)] == own]
    return len(words), sorted(found)


def test_phrases_and_notices_match_brute_force(documents):
    rng = random.Random(11)
    notices = [n for texts in licenses.NOTICES.values() for n in texts]
    parts = ["CC-BY", "cc", "by", "General public LICENSE", "general", "public license", "All rights reserved.", "rights", "é１",
             "under the", "\x00", "word", "x_y", "\n", "Éa", *notices]
    texts = [None, "", "...", "All-Rights\nReserved all rights reserved", "word " * 50_000 + "all rights reserved"]
    texts += [" ".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(150)]
    docs = documents(texts)
    rows = {r.doc_id: r for r in licenses.license_spans(docs).collect()}
    templates = licenses.make_templates({}, licenses.NOTICES, {})
    for i, text in enumerate(texts):
        n_words, found = brute_phrases(text)
        assert rows[i].n_words == n_words
        assert sorted((s.label, s.first_word) for s in rows[i].spans if s.phrase) == found
        words = [w.encode() for w in WORD.findall(lower(text))] if i != 4 else []
        want = {t.label for t in templates for k in range(len(words))
                if len(set(words[k:k + t.span]) & set(t.words)) >= t.least}
        assert {s.label for s in rows[i].spans if not s.phrase} == want


def test_notices_with_changes(documents):
    # made-up notices
    docs = documents(["Released under the MIT License.", "Released under the Foo License.", "the license of MIT was released long before",
                      "Permission is hereby granted, free of charge, to any person who is obtaining a copy of this software and "
                      "its associated documentation files"])
    got = {r.doc_id: {s.label for s in r.spans} for r in licenses.license_spans(docs).collect()}
    assert got == {0: {"mit"}, 1: set(), 2: set(), 3: {"mit"}}


def test_rare_words_come_first(documents):
    docs = documents(["apache license", "the license", "the license", None])
    frequency = licenses.text_frequencies(docs, {b"the", b"license", b"apache", b"none"})
    assert frequency == {b"the": 2, b"license": 3, b"apache": 1}
    template, = licenses.make_templates({"a": ["the apache license"]}, {}, frequency)
    assert template.rare_first == (b"apache", b"the", b"license") and template.prefix() == (b"apache",)


def test_empty_table(documents):
    assert licenses.license_spans(documents(["x"]).limit(0)).count() == 0
