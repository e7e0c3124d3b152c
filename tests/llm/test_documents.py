"""Operators that judge, group or scan single documents."""

import random
import re
from collections import Counter

import numpy as np
import xxhash

from tests.llm.samples import no_documents, odd_documents, prose
from toxiscope.llm.license_scan import scan_licenses
from toxiscope.llm.personal_data import KINDS, contact_spans, estimate_labels, find_personal_data
from toxiscope.llm.quality_rules import cutoff_distance, judge_quality
from toxiscope.llm.simhash import near_duplicates, on_pigeonring, segment_masks
from toxiscope.llm.source_mixing import mix_sources


def test_simhash_groups_match_all_pairs(spark):
    docs = odd_documents(spark)
    prints = {}
    for r in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[r.doc_id, r.text] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b], key=lambda k: (k[0] is None, k[0]))
    rows = near_duplicates(docs).collect()
    assert len(rows) == docs.count() and near_duplicates(no_documents(spark)).count() == 0
    ids = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in rows}
    assert ids == {k[0]: (prints[k], group[k][0]) for k in prints}


def test_pigeonring_never_loses_a_close_pair():
    rng = random.Random(3)
    close = np.array([sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for _ in range(3000)], np.uint64)
    assert on_pigeonring(close, segment_masks(6), 4).all()
    assert not on_pigeonring(np.array([2**64 - 1], np.uint64), segment_masks(6), 4).any()


def test_licences(spark):
    # Made-up files around real licence wording.
    notice = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
              "documentation files (the Software), to deal in the Software without restriction")
    texts = ["x Under the MIT License, under the mit\nlicense", notice, notice.replace("free of charge", "for a fee"), None,
             "Licensed under the GNU General Public License, version 3.", "mit license apache version 2", "CC BY-NC 4.0"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(p.label, p.phrase, p.start) for p in r.places] for r in scan_licenses(docs).collect()}
    assert found == {0: [("mit", True, 1), ("mit", True, 5)], 1: [("mit", False, 0)], 2: [], 3: [],
                     4: [("gpl-3", False, 0)], 5: [], 6: [("cc-by-nc", True, 0)]}
    assert scan_licenses(no_documents(spark)).count() == 0


def test_licence_notices_may_lack_their_first_words(spark):
    # Made-up files around real licence wording.
    common = ["This work is licensed under the terms of an international license"] * 9
    texts = [*common, "GNU GENERAL PUBLIC LICENSE Version 3", "", "Creative Commons Attribution-ShareAlike 4.0 International"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {r.doc_id: [(p.label, p.start, p.end) for p in r.places] for r in scan_licenses(docs).collect() if r.places}
    assert found == {9: [("gpl-3", 0, 6)], 11: [("cc-by-sa", 0, 7)]}


def test_contact_patterns():
    # Invented addresses and numbers; the card number only has a right check digit.
    text = "a@b@mail.example.com +1 (555) 123-4567 300.1.1.1 1.2.3.4.5 4111 1111 1111 1111 4111111111111112"
    # The phone pattern runs on over too many digits, and so do the two card numbers.
    assert [(KINDS[k], text[a:b]) for a, k, b in contact_spans(text)] == [("email", "b@mail.example.com"), ("ip", "1.2.3.4")]


def test_credentials_are_learned_from_disagreeing_labelers(spark):
    rng = random.Random(2)
    # Invented credentials and harmless identifiers.
    secret = [f"{prose(rng, 9)} password={rng.getrandbits(72):018x} {prose(rng, 4)}" for _ in range(60)]
    harmless = [f"{prose(rng, 9)} see page-{rng.randrange(9)}-of-the-annual-report-{rng.randrange(99)} {prose(rng, 4)}" for _ in range(60)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*secret, *harmless, None, ""])], "doc_id long, text string")
    found = {r.doc_id: len(r.spans) for r in find_personal_data(docs).collect()}
    assert found == {i: int(i < 60) for i in range(122)}
    assert find_personal_data(no_documents(spark)).count() == 0
    chance = estimate_labels(np.array([[1, 1, 2], [0, 0, 0], [1, 0, 0]]), np.array([50.0, 50.0, 5.0]))
    assert chance[0] > 0.9 and chance[1] < 0.1 and chance[2] < 0.5


def test_personal_data_of_all_kinds_is_proposed(spark):
    # Invented people, numbers and credentials.
    cases = [("password = Tr0ub4dor&3", "secret", "Tr0ub4dor&3"), ("my pwd: correcthorse.", "secret", "correcthorse"),
             ("her SSN is 123-45-6789.", "identity", "123-45-6789"), ("we met Maria Lopez there", "name", "Maria Lopez"),
             ("ask Dr. Quill", "name", "Quill"), ("he lives at 12 Garden Street now", "address", "12 Garden Street"),
             ("order 000-12-3456 of the list", None, None), ("near John Adams Airport", None, None)]
    cases *= 20
    docs = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(cases)], "doc_id long, text string")
    found = {r.doc_id: [(KINDS[s.kind], cases[r.doc_id][0][s.start:s.end]) for s in r.spans] for r in find_personal_data(docs).collect()}
    assert found == {i: [(kind, value)] if kind else [] for i, (_, kind, value) in enumerate(cases)}


def test_numbers_without_a_right_check_are_not_reported(spark):
    # Invented numbers: plain digits, and identity and account numbers with a wrong and a right check.
    cases = [("batch 4929123412341234 done", None), ("ref 1234567890123456789012", None), ("dni 12345678A", None), ("dni 12345678Z", "identity"),
             ("iban GB82 WEST 1234 5698 7654 33", None), ("iban GB82 WEST 1234 5698 7654 32", "identity"), ("secret=4929123412341234", "secret"),
             ("key: 9f86d081884c7d659a2feaa0c55ad015", "secret")] * 15
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string")
    found = {r.doc_id: [KINDS[s.kind] for s in r.spans] for r in find_personal_data(docs).collect()}
    assert found == {i: [kind] if kind else [] for i, (_, kind) in enumerate(cases)}


def test_contact_data_equals_plain_patterns():
    """The fast scanners find what the patterns say, leftmost and without overlaps."""
    def luhn(digits):
        return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    def plain(text):
        found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                  if all(int(p) <= 255 for p in m[0].split("."))]
        for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
            digits = re.sub("[^0-9]", "", m[0])
            found += [(m.start(), 2, m.end())] if 12 <= len(digits) <= 19 and luhn(digits) else []
        found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        return sorted(found)

    rng = random.Random(8)
    pieces = ["a", "Z.", "@", "-", ".", "%", "+", " ", "(", "1", "23", "255", "256", "10.0.0.1", "4111 1111 1111 1111", "@b.co", "\n", "é", "+49 30 1234567"]
    hits = 0
    for _ in range(30000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(1, 14)))
        assert contact_spans(text) == plain(text)
        hits += bool(plain(text))
    assert hits > 5000


def test_quality_rejects_outliers_only(spark):
    rng = random.Random(4)
    clean = [prose(rng, rng.randrange(60, 900)) for _ in range(300)]
    junk = [" ".join(w + "%%$" for w in prose(rng, 200).split()) for _ in range(12)]
    rows = [(i, t, "en", "a" if i % 3 else "b", True) for i, t in enumerate([*clean, *junk, None, "", "too short"])]
    judged = {r.doc_id: r for r in judge_quality(spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, kept boolean")).collect()}
    assert sum(judged[i].kept for i in range(300)) >= 299
    assert not any(judged[i].kept for i in range(300, 315))
    assert all(judged[i].base_failed for i in range(312, 315))
    assert judge_quality(no_documents(spark)).count() == 0
    assert judge_quality(odd_documents(spark)).count() == odd_documents(spark).count()


def test_quality_cutoff_follows_from_the_chance_of_false_alarms():
    # Tabled quantiles of the chi-square distribution.
    assert [round(cutoff_distance(c) ** 2, 2) for c in (0.05, 0.001)] == [11.07, 20.52]


def test_quality_rejects_moderate_junk(spark):
    rng = random.Random(4)
    clean = [prose(rng, rng.randrange(60, 900)) for _ in range(300)]
    # Made-up table rows: a column mark after every third word.
    junk = [" ".join(w + "|" * (i % 3 == 0) for i, w in enumerate(prose(rng, 200).split())) for _ in range(12)]
    rows = [(i, t, "en", "a") for i, t in enumerate([*clean, *junk])]
    judged = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in judged if not r.kept} == {*range(300, 312)}


def test_mixing_reaches_weights_and_repeats_exactly(spark):
    docs = spark.range(20000).selectExpr("id as doc_id", "string(id) as text", "if(id % 10 = 0, 'rare', null) as source", "'x' as copy")
    mixed = mix_sources(docs, {"rare": 3, "": 1}).cache()
    by = Counter(r.source for r in mixed.select("source").collect())
    assert abs(by["rare"] - 15000) < 700 and abs(by[None] - 5000) < 350
    again = mix_sources(docs.repartition(7), {"rare": 3, "": 1})
    assert mixed.exceptAll(again).count() == again.exceptAll(mixed).count() == 0
    copies = Counter(r.doc_id for r in mixed.where("source = 'rare'").collect())
    share = sum(n == 7 for n in copies.values()) / 2000  # mean 7.5: P(7) = 0.1465
    assert abs(share - 0.1465) < 0.03
    heavy = mix_sources(docs.where("doc_id < 10"), size=1000.0)
    assert abs(heavy.count() - 10000) < 500
    assert mix_sources(no_documents(spark)).count() == 0 and mix_sources(docs, {}).count() == 0
