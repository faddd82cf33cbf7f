"""Personal data: the patterns against their regular expressions, and what the field adds. All values are made up."""

import random
import re
import time

import pytest

from creditrisk.llm.pii import ATOM, _made_up, all_spans, best_spans, candidates, field_spans, find_personal_data, mask_personal_data, pattern_spans, train_field

TEXTS = [
    "mail a.b+c@x-y.example.com, z@q.r_s@t.uv and @x.y a@b a@b..c %@a.b.c.",
    "ips 1.2.3.4 256.1.1.1 1.2.3.4.5 001.002.003.004 0000255.1.1.1 12.34.56.7890",
    "cards 4111 1111 1111 1111, 4111-1111-1111-1112, 4111111111111111 4111111111111111 5",
    "phones +1 (555) 010-9999, +49.30.1234567 +12 +1 ) 555 010 99",
    "über ä@b.de ✓ c@d.de 😀 +44 20 7946 0958",
]
PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(d := re.sub("[^0-9]", "", s)) <= 19 and checksum(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(re.sub("[^0-9]", "", s)) <= 15),
}


def checksum(digits):
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 if v > 9 else v for v in values) % 10 == 0


@pytest.mark.parametrize("text", [*TEXTS, " ".join(TEXTS), "a" * 200_000 + "@", "1" * 200_000, "1." * 50_000, "@" * 50_000])
def test_pattern_spans_match_the_expressions(text):
    if len(text) < 10_000:
        want = {(*m.span(), kind) for kind, (p, ok) in PATTERNS.items() for m in re.finditer(p, text) if ok(m[0])}
        assert set(pattern_spans(text)) == want
    assert pattern_spans(text) == pattern_spans(text)


@pytest.mark.parametrize(
    ("text", "span", "kind"),
    [
        ("call (555) 010-1234 now", "(555) 010-1234", "phone"),
        ("write to jo (at) example (dot) org today", "jo (at) example (dot) org", "email"),
        ("paid with 4111.1111.1111.1111 then", "4111.1111.1111.1111", "card"),
        ("call 06 12 34 56 78 now", "06 12 34 56 78", "phone"),
        ("06-12-34-56-78", "06-12-34-56-78", "phone"),
        ("blocked 93[.]18[.]44[.]27 today", "93[.]18[.]44[.]27", "ip"),
        ("WRITE TO JO (AT) EXAMPLE (DOT) ORG TODAY", "JO (AT) EXAMPLE (DOT) ORG", "email"),
    ],
)
def test_field_finds_other_spellings(text, span, kind):
    assert [(text[a:b], k) for a, b, k in field_spans(text, train_field())] == [(span, kind)]


@pytest.mark.parametrize("text", ["on 2021-03-04 we sold 12,345,678 units", "version 1.2.345, room 117", 'key="9f8a7d6c5b4a39281706ffee12345678"', "he was at home",
    "at 2021-03-04 12:34:56 and 2021-03-04T12:34:56.789", "2019 2020 2021 2022", "table 101 202 303 404 505", "12.05.21 - 14.05.21", "ages 23 45 31 52 44 38 29", "from 1.2.2020 to 31/12/2021, 09:15"])
def test_field_leaves_other_numbers_alone(text):
    assert all_spans(text, train_field()) == ([], [])


def test_best_spans_match_all_choices():
    rng, weights = random.Random(3), train_field()
    for _ in range(40):
        atoms = ATOM.findall("".join(piece for piece, _ in _made_up(rng)))[:40]
        spans, features = candidates(atoms)
        scores = (features @ weights).max(axis=1) if spans else []
        best = [0.0]
        for at in range(len(atoms)):
            best.append(max(best[at], *(best[i] + s for (i, j), s in zip(spans, scores) if j == at), best[at]))
        kept = dict(zip(spans, scores))
        for block in (1, 7, 5000):
            found = best_spans(atoms, weights, block)
            assert sum(kept[i, j] for i, j, _ in found) == pytest.approx(best[-1])
            assert all(a[1] < b[0] for a, b in zip(found, found[1:]))


def test_time_follows_length():
    def seconds(n):
        text, start = " ".join(f"{i % 900 + 100}{',.'[i % 7 == 0]}" for i in range(n)), time.process_time()
        all_spans(text, train_field())
        return time.process_time() - start

    seconds(100)
    assert seconds(16_000) < 10 * seconds(4_000)


def test_report_and_masking(spark):
    rows = [(1, "to a@b.cd or +1 555 010 9999.", 29, "x"), (2, None, None, None), (3, "", 0, "y"), (3, "", 0, "y"), (None, "clean", 5, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, spans string")
    got = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert (got[1].n_email, got[1].n_phone, got[1].spans) == (1, 1, "email:3:9,phone:13:28")
    assert got[2].spans == "" and got[2].base_sha256 == got[3].base_sha256
    clean = mask_personal_data(docs)
    assert clean.schema == docs.schema
    assert sorted(clean.collect(), key=str) == sorted([(1, "to <email> or <phone>.", 22, "x"), *rows[1:]], key=str)
    assert find_personal_data(docs.where("false")).collect() == []
