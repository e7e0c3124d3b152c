"""Find personal data and credentials in texts.

Contact and payment data follow fixed patterns.  Credentials, identity numbers, names and
addresses have no single pattern: several weak labelers propose candidates and vote on all of
them, expectation-maximisation estimates how far each labeler can be trusted, and the resulting
soft labels train the classifier that decides.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from toxiscope.session import shared_dir

KINDS = ("email", "ip", "card", "phone", "secret", "identity", "name", "address")
SECRET, IDENTITY, NAME, ADDRESS = range(4, 8)
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
TOKEN = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_+/-")
AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TOKEN_FROM_DIGIT = re.compile(r"[0-9][A-Za-z0-9_+/-]*")
LEAST_SECRET = 16

KEY_FORMATS = re.compile(r"AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}|sk-[0-9A-Za-z-]{20,}|xox[abp]-[0-9A-Za-z-]+"
                         r"|(?=[0-9]*[a-f])[0-9a-f]{16,}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}")
SLUG = re.compile(r"[0-9]+|[A-Za-z]+(?:[-_/][A-Za-z]+)*[-_/]?[0-9]{0,4}|(?:[A-Za-z0-9]{1,12}[-_/])+[A-Za-z0-9]{0,12}")
CREDENTIAL_WORDS = frozenset("password passwd pwd secret token key apikey api_key auth bearer credential credentials login".split())
REFERENCE_WORDS = frozenset("id isbn issn doi page figure table section version build revision commit order invoice "
                            "sha1 sha256 md5 checksum".split())
WORD_BEFORE = re.compile(r"[A-Za-z_0-9]+")

#: What is assigned to a credential word; after "is" only values with a digit.
ASSIGNED = re.compile(r"(?<![A-Za-z0-9])(?:" + "|".join(sorted(CREDENTIAL_WORDS, key=len, reverse=True)) + r")[\"']?\s{0,3}"
                      r"(?:[:=]\s{0,3}|is\s(?=[^\s0-9]{0,40}[0-9]))[\"']?((?:(?!&\w{1,40}=)[^\s\"'<>,;]){4,})", re.IGNORECASE)
#: US social security, UK national insurance, Spanish identity and international bank account numbers.
IDENTITY_FORMATS = re.compile(r"(?<![0-9A-Za-z-])(?:(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"
                              r"|[A-CEGHJ-PR-TW-Z][A-CEGHJ-NPR-TW-Z] ?[0-9]{2} ?[0-9]{2} ?[0-9]{2} ?[A-D]"
                              r"|[0-9]{8}-?[A-HJ-NP-TV-Z]|[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![0-9A-Za-z-])")
#: Check letters of Spanish identity numbers, by the number modulo 23.
IDENTITY_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"
IDENTITY_WORDS = frozenset("ssn social security insurance nino dni nif passport identity iban account tax".split())
UPPER, LOWER = "A-ZÀ-ÖØ-Þ", "a-zß-öø-ÿ"
CAPITALISED = re.compile(f"\\b[{UPPER}][{LOWER}]+(?:[ -][{UPPER}][{LOWER}]+)*\\b")
TITLES = frozenset("Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Señor Señora".split())
GIVEN_NAMES = frozenset((
    "James John Robert Michael William David Richard Joseph Thomas Charles Christopher Daniel Matthew Anthony Mark Steven Paul "
    "Andrew Kevin Brian George Edward Peter Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Nancy Lisa "
    "Margaret Emily Emma Olivia Anna Alice Laura Julia Hans Klaus Jürgen Wolfgang Stefan Andreas Ursula Monika Petra Sabine Heike "
    "Jean Pierre Michel Jacques François Philippe Marie Nathalie Isabelle Sylvie Camille José Juan Carlos Luis Miguel Javier "
    "Antonio Manuel María Maria Carmen Ana Lucía Pilar Mohammed Ahmed Ali Fatima Wei Yuki Priya Ivan Olga").split())
NAME_WORDS = frozenset("name contact dear from by signed patient customer client".split())
STREET_WORDS = "Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Boulevard|Blvd|Court|Square"
PLACE_WORDS = frozenset([*STREET_WORDS.split("|"), *"University College School Airport Hospital Bridge Park Prize".split()])
ADDRESSES = re.compile(
    f"\\b[0-9]{{1,5}}[A-Za-z]? (?:[{UPPER}][{LOWER}]+ ){{1,3}}(?:{STREET_WORDS})\\b"
    f"|\\b[{UPPER}][{LOWER}]{{2,30}}(?:straße|strasse|weg|platz|gasse|allee) [0-9]{{1,4}}[a-z]?\\b"
    f"|\\b[0-9]{{1,4}},? (?:rue|avenue|boulevard|place|chemin) (?:de la |de |du |des )?[{UPPER}][{LOWER}]+\\b"
    f"|\\b(?:[Cc]alle|[Aa]venida|[Pp]laza) (?:de la |de |del )?[{UPPER}][{LOWER}]+,? [0-9]{{1,4}}\\b")
ADDRESS_WORDS = frozenset("address at live lives in home adresse wohnhaft dirección".split())
#: Words that speak for a candidate of each kind when they stand before it.
HINTS = {SECRET: CREDENTIAL_WORDS, IDENTITY: IDENTITY_WORDS, NAME: NAME_WORDS | {t.lower() for t in TITLES}, ADDRESS: ADDRESS_WORDS}

Span = tuple[int, int, int]  # start, kind, end


def _luhn(digits: str) -> bool:
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def _true_identity(number: str) -> bool:
    """Whether the check letter of a Spanish identity number or the check digits of a bank account are right."""
    plain = number.replace(" ", "").replace("-", "")
    if re.fullmatch("[0-9]{8}[A-Z]", plain):
        return IDENTITY_LETTERS[int(plain[:8]) % 23] == plain[8]
    if re.match("[A-Z]{2}[0-9]{2}", plain) and len(plain) >= 12:
        return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    return True


def contact_spans(text: str) -> list[Span]:
    """Emails, IP addresses, payment cards and phone numbers, ordered by start and kind."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        match = AT_DOMAIN.match(text, at) if start < at else None
        if match:
            done = match.end()
            found.append((start, 0, done))
        at = text.find("@", max(done, at + 1))
    for m in DIGITS.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "." in text:
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
                  if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))]
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found)


def long_tokens(text: str, taken: list[Span]) -> list[tuple[int, int]]:
    """Tokens of at least 16 characters with digits and letters, outside the spans already found."""
    found, done = [], 0
    for m in TOKEN_FROM_DIGIT.finditer(text):
        start, end = m.span()
        while start > done and text[start - 1] in TOKEN:
            start -= 1
        done = end
        if end - start >= LEAST_SECRET and re.search("[A-Za-z]", text[start:end]) and not any(a < end and start < b for a, _, b in taken):
            found.append((start, end))
    return found


def person_names(text: str) -> list[tuple[int, int]]:
    """Capitalised words from a known given name on, or after a title."""
    found = []
    for m in CAPITALISED.finditer(text):
        words = re.split("[ -]", m[0])
        first = next((i for i, w in enumerate(words[:-1]) if w in GIVEN_NAMES or w in TITLES), None)
        if first is not None:
            first += words[first] in TITLES
        elif text[max(0, m.start() - 2):m.start()] == ". " and text[max(0, m.start() - 12):m.start() - 2].split(" ")[-1] in TITLES:
            first = 0
        if first is not None:
            found.append((m.start() + sum(len(w) + 1 for w in words[:first]), m.end()))
    return found


def candidates(text: str, taken: list[Span]) -> list[Span]:
    """What any labeler proposes outside the spans already found; of overlapping proposals the first kind stays."""
    assigned = [(m.start(1), m.start(1) + len(m[1].rstrip(".:!?)]}"))) for m in ASSIGNED.finditer(text)]
    proposed = [
        *((a, SECRET, b) for a, b in assigned if b - a >= 4),
        *((m.start(), IDENTITY, m.end()) for m in IDENTITY_FORMATS.finditer(text) if _true_identity(m[0])),
        *((a, SECRET, b) for a, b in long_tokens(text, taken)),
        *((m.start(), ADDRESS, m.end()) for m in ADDRESSES.finditer(text)),
        *((a, NAME, b) for a, b in person_names(text))]
    # Kept spans don't overlap, so only the neighbours of a new one can touch it.
    kept = sorted({(a, b) for a, _, b in taken})
    found = []
    for a, kind, b in proposed:
        at = bisect_left(kept, (a, b))
        if not (at and kept[at - 1][1] > a) and not (at < len(kept) and kept[at][0] < b):
            kept.insert(at, (a, b))
            found.append((a, kind, b))
    return sorted(found)


def labeler_votes(text: str, start: int, end: int, kind: int = SECRET) -> str:
    """Votes of the labelers on a candidate: 1 personal, 0 harmless, 2 no opinion."""
    token, before = text[start:end], text[max(0, start - 40):start]
    words = [w.lower() for w in WORD_BEFORE.findall(before)[-2:]]
    if kind != SECRET:
        known = kind == IDENTITY or kind == ADDRESS or token.split(" ")[0] in GIVEN_NAMES
        place = kind == NAME and not PLACE_WORDS.isdisjoint(token.split(" "))
        hint = "1" if HINTS[kind] & {*words} else "0" if place or REFERENCE_WORDS & {*words} else "2"
        return ("0" if place else "1" if known else "2") + hint + ("0" if before[-1:] in ("/", "#", "&") else "1" if hint == "1" else "2")
    pattern = "1" if KEY_FORMATS.fullmatch(token) else "0" if SLUG.fullmatch(token) else "2"
    gazetteer = "1" if CREDENTIAL_WORDS & {*words} else "0" if REFERENCE_WORDS & {*words} else "2"
    last = before.rstrip()[-1:]
    context = "1" if last and last in "=:\"'" and "://" not in before else "0" if last and last in "/.?&#" else "2"
    return pattern + gazetteer + context


def token_features(text: str, start: int, end: int, kind: int = SECRET) -> str:
    """What the classifier sees of a candidate and its surroundings, as a string of 0 and 1."""
    token, before = text[start:end], text[max(0, start - 40):start].rstrip()
    digits = sum(map(str.isdigit, token)) / len(token)
    parts = re.split(r"[-_/]", token)
    words = {w.lower() for w in WORD_BEFORE.findall(before)[-2:]}
    if kind != SECRET:
        return "0" * 10 + "".join("01"[bool(x)] for x in (
            kind == IDENTITY, kind == NAME, kind == ADDRESS, words & HINTS[kind], words & REFERENCE_WORDS,
            kind == NAME and PLACE_WORDS & {*token.split(" ")}))
    return "".join("01"[bool(x)] for x in (
        len(token) >= 32, 0.15 <= digits <= 0.85, digits > 0.85, len({*token}) >= 9, token != token.lower(),
        token != token.upper(), len(parts) > 2, max(map(len, parts)) >= 14, before[-1:] in ("=", ":", '"', "'"),
        words & CREDENTIAL_WORDS)) + "0" * 6


def estimate_labels(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Chance that each vote pattern marks a credential, by expectation-maximisation.

    votes: one row of 0, 1 and 2 (no opinion) per pattern, counts: how often it occurs.
    Labelers start out as right in four of five cases, which also weighs as ten prior votes.
    """
    right, wrong = np.full(votes.shape[1], 0.8), np.full(votes.shape[1], 0.2)  # P(votes 1 | credential), P(votes 1 | harmless)
    share = 0.5
    for _ in range(rounds):
        odds = np.log(share / (1 - share)) + np.where(votes == 1, np.log(right / wrong), np.where(
            votes == 0, np.log((1 - right) / (1 - wrong)), 0)).sum(1)
        chance = 1 / (1 + np.exp(-odds))
        for of, weight, prior in ((right, counts * chance, 0.8), (wrong, counts * (1 - chance), 0.2)):
            of[:] = ((weight[:, None] * (votes == 1)).sum(0) + 10 * prior) / ((weight[:, None] * (votes != 2)).sum(0) + 10)
        share = ((counts * chance).sum() + 1) / (counts.sum() + 2)
    return chance


def fit_classifier(features: np.ndarray, labels: np.ndarray, counts: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Ridge logistic regression on soft labels, weighted by counts; the last weight is the intercept."""
    x = np.column_stack([features, np.ones(len(features))])
    weights, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (counts * (labels - p)) - ridge @ weights
        weights += np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + ridge, gradient)
    return weights


def _train(candidates: DataFrame) -> dict[str, float]:
    """Chance of being a credential for each feature pattern.

    All tokens count, but only the numbers of each pattern of votes and features leave the
    executors: at most 27 * 1088 rows, whatever the input.
    """
    seen = (candidates.select(F.explode("tokens").alias("t")).groupBy("t.votes", "t.features").count().collect())
    if not seen:
        return {}
    votes, features = (np.array([[int(x) for x in r[name]] for r in seen]) for name in ("votes", "features"))
    counts = np.array([r["count"] for r in seen], float)
    weights = fit_classifier(features, estimate_labels(votes, counts), counts)
    return {r["features"]: float(1 / (1 + np.exp(-(np.append(f, 1) @ weights)))) for r, f in zip(seen, features)}


def find_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Spans of personal data in documents (doc_id, text).

    Emails, IP addresses, payment cards (by check digit) and phone numbers are always
    reported.  Credentials (``secret``), identity numbers, names and addresses are reported if
    the classifier trained on this corpus gives them at least ``threshold``.

    Returns one row per input row: doc_id and spans, an array of (start, kind, end,
    confidence) in characters, end exclusive, ordered by start and then as ``KINDS``;
    ``kind`` is an index into it.  A null text has none.
    """
    shared_dir(docs.sparkSession)
    span = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])
    token = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("votes", pa.string()), ("features", pa.string())])

    def marked(batches):
        for batch in batches:
            spans, tokens = [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                own = contact_spans(text)
                spans.append([{"start": a, "kind": k, "end": b} for a, k, b in own])
                tokens.append([{"start": a, "kind": k, "end": b, "votes": labeler_votes(text, a, b, k),
                                "features": token_features(text, a, b, k)} for a, k, b in candidates(text, own)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(spans, pa.list_(span)), pa.array(tokens, pa.list_(token))],
                names=["doc_id", "spans", "tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInArrow(
        marked, f"doc_id {kind}, spans array<struct<start:long,kind:int,end:long>>, "
                "tokens array<struct<start:long,kind:int,end:long,votes:string,features:string>>").checkpoint()
    chances = [F.lit(x) for pair in _train(found).items() for x in pair]
    chance = F.create_map(*chances) if chances else F.expr("cast(map() as map<string,double>)")
    certain = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"),
                                                      F.lit(1.0).alias("confidence")))
    judged = F.transform("tokens", lambda t: F.struct(t["start"].alias("start"), t["kind"].alias("kind"),
                                                      t["end"].alias("end"), chance[t["features"]].alias("confidence")))
    return found.select("doc_id", F.sort_array(F.concat(certain, F.filter(
        judged, lambda s: s["confidence"] >= threshold))).alias("spans"))
