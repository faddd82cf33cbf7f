"""Finding and masking personal data: fixed patterns, and a semi-Markov random field beside them.

The patterns find e-mail addresses, IP addresses, payment cards and phone numbers as they are
usually written. A semi-Markov conditional random field adds what is written otherwise: phone
numbers without a country code, cards split by dots, "name (at) host (dot) com". It scores
whole candidate spans (how many digits, which separators, whether a checksum holds, what
stands beside them) and picks boundaries and kinds of all spans in a passage together, by
dynamic programming over spans of bounded length.

The field is trained on made-up passages, written from templates with a fixed seed, so it
takes no personal data to train and every run scores alike.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from creditrisk.llm.text import Part, documents, parts, per_text
from creditrisk.session import ship_package

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A digit run is entered at its start only, which keeps long runs linear and finds the same.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

#: Longest span that the field considers, in atoms (words, numbers, single signs).
MAX_ATOMS = 20
#: Spans scored at once.
SCORED_SPANS = 5_000
#: What makes a passage worth scoring, and how many characters around it are read. Numbers
#: written in short groups count from four groups on: "06 12 34 56 78", "93[.]18[.]44[.]27".
TRIGGER = re.compile(r"[0-9]{3}|@|[(\[](?:at|dot)[)\]]|[0-9]{1,2}(?:[\W_]{1,3}[0-9]{1,2}){3}", re.I)
#: Numbers that are no personal data: dates, times of day, lists of years, and rows of at least four
#: numbers of three digits or six of two.
PLAIN = re.compile(
    r"(?<![0-9])(?<![0-9][-./])(?:"
    r"(?:19|20)[0-9]{2}[-./](?:0?[1-9]|1[0-2])[-./](?:0?[1-9]|[12][0-9]|3[01])(?:T[0-9]{2})?"
    r"|(?:0?[1-9]|[12][0-9]|3[01])[-./](?:0?[1-9]|[12][0-9]|3[01])[-./](?:(?:19|20)[0-9]{2}|[0-9]{2})"
    r"|[0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?"
    r"|(?:19|20)[0-9]{2}(?:[\s,;/–-]{1,3}(?:19|20)[0-9]{2})+"
    r"|[0-9]{3}(?:[\s,;]{1,3}[0-9]{3}){3,}"
    r"|[0-9]{2}(?:[\s,;]{1,3}[0-9]{2}){5,}"
    r")(?![-./]?[0-9])"
)
REACH = 48
ATOM = re.compile(r"[^\W\d_]+|[0-9]+|\s+|[\W\d_]")
EPOCHS = 45
EXAMPLES = 700

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans that the fixed patterns find: leftmost and not overlapping within a kind."""
    found = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        host = HOST.match(text, at + 1) if start < at else None
        free = host.end() if host else at + 1
        if host:
            found.append((start, free, "email"))
        at = text.find("@", free)
    if re.search("[0-9]", text):
        found += [(*m.span(), "ip") for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 12 and 12 <= len(digits := NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
                found.append((*m.span(), "card"))
        found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def span_features(atoms: list[str], first: int, last: int) -> list[float]:
    """What a whole candidate span, atoms ``first`` to ``last`` inclusive, looks like."""
    span = "".join(atoms[first : last + 1])
    groups = re.findall("[0-9]+", span)
    digits = "".join(groups)
    signs = set(re.sub(r"[\w]+", "", span))
    words = re.findall(r"[^\W\d_]+", span)
    at = span.count("@") + len(re.findall(r"(?i)[(\[]at[)\]]", span))
    dot = re.search(r"(?i)(?:@|at[)\]]).*(?:\.|dot[)\]])", span) is not None
    left, right = (atoms[first - 1] if first else " "), (atoms[last + 1] if last + 1 < len(atoms) else " ")
    n = len(digits)
    number = not words and n > 0
    quad = number and len(groups) == 4 and signs <= set(".[]") and all(len(g) <= 3 and int(g) <= 255 for g in groups)
    dialled = number and signs <= set("+ ().-/")
    address = at == 1 and dot
    return [
        1.0,
        address,
        address and " " in span.replace(" (", "(").replace(") ", ")").replace(" [", "[").replace("] ", "]"),
        at > 1,
        bool(words) and not address,
        quad,
        number and 12 <= n <= 19 and luhn(digits),
        number and 12 <= n <= 19 and not luhn(digits),
        number and 13 <= n <= 16 and max(map(len, groups)) == 4,
        dialled and 9 <= n <= 13,
        dialled and (n < 9 or n > 15),
        dialled and len(groups) >= 3 and 2 <= len(groups[-1]) <= 4,
        dialled and len(groups) < 3,
        atoms[first] in "+(",
        any(len(g) == 1 for g in groups[1:]),
        bool(signs & set(",;:'\"=|#")),
        left.isalnum() or left in "_-.@+/=",
        right.isalnum() or right in "_-@/=",
        len(re.findall(r"\s", span)) > 4 or "\n" in span,
        len(signs - set("()+")) > 2,
    ]


def candidate_spans(atoms: list[str]) -> Iterator[tuple[int, int]]:
    """Spans that begin and end like an entity and hold no plain numbers, by their first atom."""
    starts = [i for i, a in enumerate(atoms) if (a.isalnum() or a in "+(") and not (i and atoms[i - 1].isalnum())]
    ends = [i for i, a in enumerate(atoms) if a.isalnum() and not (i + 1 < len(atoms) and atoms[i + 1].isalnum())]
    marks = np.cumsum([0, *(a[0] in "0123456789@" or a.lower() in ("at", "dot") for a in atoms)]).tolist()
    edges = np.cumsum([0, *map(len, atoms)])
    plain = np.zeros(len(atoms) + 1, np.int64)
    for m in PLAIN.finditer("".join(atoms)):
        plain[np.searchsorted(edges, m.start(), "right") : np.searchsorted(edges, m.end()) + 1] = 1
    plain = np.cumsum(plain).tolist()  # up to and including the atom before
    for i in starts:
        for j in ends[bisect_left(ends, i) : bisect_left(ends, i + MAX_ATOMS)]:
            if plain[j + 1] > plain[i]:
                break
            if marks[j + 1] - marks[i] and (j > i or len(atoms[i]) > 6):
                yield i, j


def candidates(atoms: list[str]) -> tuple[list[tuple[int, int]], np.ndarray]:
    """All candidate spans and their features."""
    spans = list(candidate_spans(atoms))
    return spans, np.array([span_features(atoms, i, j) for i, j in spans], float)


def best_spans(atoms: list[str], weights: np.ndarray, block: int = SCORED_SPANS) -> list[tuple[int, int, int]]:
    """Highest-scoring set of spans that don't overlap: ``(first, last, kind)``. Atoms outside score 0.

    Spans come by their first atom, so the best total before it is known, and are scored a block
    at a time: work and memory follow the number of atoms.
    """
    size, spans = len(atoms), candidate_spans(atoms)
    total, back = [0.0] + [-math.inf] * size, [None] * (size + 1)
    reached = 0
    while own := list(islice(spans, block)):
        scores = np.array([span_features(atoms, i, j) for i, j in own], float) @ weights
        for (i, j), kind, score in zip(own, scores.argmax(axis=1).tolist(), scores.max(axis=1).tolist(), strict=True):
            while reached < i:
                reached += 1
                if total[reached - 1] >= total[reached]:
                    total[reached], back[reached] = total[reached - 1], None
            if total[i] + score > max(total[j + 1], total[i]):
                total[j + 1], back[j + 1] = total[i] + score, (i, j, kind)
    for at in range(reached + 1, size + 1):
        if total[at - 1] >= total[at]:
            total[at], back[at] = total[at - 1], None
    found, at = [], size
    while at:
        if back[at] is None:
            at -= 1
        else:
            found.append(back[at])
            at = back[at][0]
    return found[::-1]


def expected_spans(size: int, spans: list[tuple[int, int]], scores: np.ndarray) -> np.ndarray:
    """Probability of each span and kind over all segmentations, by the forward-backward sums."""
    each = np.logaddexp.reduce(scores, axis=1).tolist()
    ahead, behind = [0.0] * (size + 1), [0.0] * (size + 1)
    add = lambda a, b: max(a, b) + math.log1p(math.exp(-abs(a - b)))
    ending, starting = {}, {}
    for k, (first, last) in enumerate(spans):
        ending.setdefault(last, []).append(k)
        starting.setdefault(first, []).append(k)
    for at in range(size):
        ahead[at + 1] = ahead[at]
        for k in ending.get(at, ()):
            ahead[at + 1] = add(ahead[at + 1], ahead[spans[k][0]] + each[k])
    for at in range(size - 1, -1, -1):
        behind[at] = behind[at + 1]
        for k in starting.get(at, ()):
            behind[at] = add(behind[at], behind[spans[k][1] + 1] + each[k])
    around = np.array([ahead[i] + behind[j + 1] for i, j in spans]) - ahead[size]
    return np.exp(scores + around[:, None])


def _made_up(rng: random.Random) -> list[tuple[str, str | None]]:
    """A passage in pieces, each with its kind or None. All values are random."""
    d = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    w = lambda: "".join(rng.choice("abcdefghilmnoprstuvz") for _ in range(rng.randint(2, 9)))
    octets = lambda: [str(rng.randint(0, 255)) for _ in range(4)]

    def card() -> list[str]:
        digits = d(rng.choice((15, 15, 15, 12, 14)))
        digits += next(c for c in "0123456789" if luhn(digits + c))
        return [digits[i : i + 4] for i in range(0, len(digits), 4)]

    sep = rng.choice(" -.")
    personal = [
        lambda: (f"{w()}.{d(2)}@{w()}.{w()}", "email"),
        lambda: (f"{w()}@{w()}-{w()}.com", "email"),
        lambda: (rng.choice(("{} (at) {} (dot) {}", "{} [at] {} [dot] {}", "{}(at){}.{}", "{}[at]{}[dot]{}")).format(w(), w(), rng.choice(("com", "org", "net"))), "email"),
        lambda: (rng.choice((".", ".", "[.]")).join(octets()), "ip"),
        lambda: (rng.choice(("", " ", "-", ".")).join(card()), "card"),
        lambda: (f"+{d(1)} ({d(3)}) {d(3)}-{d(4)}", "phone"),
        lambda: (f"+{d(2)} {d(3)} {d(3)} {d(4)}", "phone"),
        lambda: (f"({d(3)}) {d(3)}-{d(4)}", "phone"),
        lambda: (f"{d(3)}{sep}{d(3)}{sep}{d(4)}", "phone"),
    ]
    other = [
        lambda: d(rng.randint(1, 11)),
        lambda: d(rng.choice((12, 13, 16, 20, 24))),
        lambda: f"{rng.randint(1900, 2030)}-{d(2)}-{d(2)}",
        lambda: f"{d(2)}.{d(2)}.{rng.randint(1900, 2030)}",
        lambda: f"{d(3)}.{d(2)}",
        lambda: f"{d(1)},{d(3)},{d(3)}",
        lambda: f"{d(3)} {d(3)}",
        lambda: f"{rng.randint(1900, 2030)} {rng.randint(1900, 2030)} {d(3)}",
        lambda: f"{d(1)}.{d(1)}.{d(3)}",
        lambda: f"{w()}={rng.randbytes(12).hex()}",
        lambda: f'"{rng.randbytes(16).hex()}"',
        lambda: f"@{w()}",
        lambda: f"{w()} @ {w()}",
        lambda: f"{w()}{d(3)}",
        lambda: f"{w()} (at) {w()}",
    ]
    pieces: list[tuple[str, str | None]] = []
    for _ in range(rng.randint(1, 3)):
        piece = rng.choice(personal)() if rng.random() < 0.5 else (rng.choice(other)(), None)
        pieces += [(" ".join(w() for _ in range(rng.randint(0, 3))) + " ", None), piece, (rng.choice((" ", ". ", ", ", "\n")), None)]
    return pieces


@lru_cache(maxsize=1)
def train_field(seed: int = 2, examples: int = EXAMPLES, epochs: int = EPOCHS) -> np.ndarray:
    """Feature weights for each kind, by gradient ascent on the likelihood of whole segmentations."""
    rng = random.Random(seed)
    data = []
    for _ in range(examples):
        atoms, gold = [], set()
        for text, kind in _made_up(rng):
            own = ATOM.findall(text)
            if kind:
                gold.add((len(atoms), len(atoms) + len(own) - 1, KINDS.index(kind)))
            atoms += own
        spans, features = candidates(atoms)
        if spans:
            truth = np.array([[(i, j, k) in gold for k in range(len(KINDS))] for i, j in spans], float)
            data.append((len(atoms), spans, features, truth))
    weights = np.zeros((data[0][2].shape[1], len(KINDS)))
    weights[0] = -2.0
    speed = np.full_like(weights, 1e-6)
    for _ in range(epochs):
        slope = -1e-3 * weights * len(data)
        for size, spans, features, truth in data:
            slope += features.T @ (truth - expected_spans(size, spans, features @ weights))
        slope /= len(data)
        speed += slope**2
        weights += 0.5 * slope / np.sqrt(speed)
    return weights


def field_spans(text: str, weights: np.ndarray) -> list[Span]:
    """Spans that the random field finds around digits, @ and its spelt-out forms."""
    found, done = [], 0
    regions: list[list[int]] = []
    for m in TRIGGER.finditer(text):
        if regions and m.start() - REACH <= regions[-1][1]:
            regions[-1][1] = m.end() + REACH
        else:
            regions.append([max(done, m.start() - REACH), m.end() + REACH])
    for start, end in regions:
        while start and text[start - 1 : start + 1].isalnum() and start > done:  # whole words only
            start -= 1
        while end < len(text) and text[end - 1 : end + 1].isalnum():
            end += 1
        atoms = ATOM.findall(text[start:end])
        at = np.concatenate(([start], start + np.cumsum(list(map(len, atoms))))).tolist()
        found += [(at[i], at[j + 1], KINDS[k]) for i, j, k in best_spans(atoms, weights)]
        done = end
    return found


def all_spans(text: str, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """Spans of the patterns, and those together with what the field adds beside them."""
    base = pattern_spans(text)
    taken = sorted((a, b) for a, b, _ in base)
    added = [s for s in field_spans(text, weights) if not any(a < s[1] and s[0] < b for a, b in taken)]
    return base, sorted(base + added, key=lambda s: (s[0], KINDS.index(s[2])))


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document: number of pattern spans of each kind, a digest of them, and all spans as text.

    Offsets count code points. Null and empty texts have no spans; repeated rows each give a row.
    """
    weights = train_field()

    def measure(part: Part) -> dict[str, object]:
        both = [all_spans(text.decode("utf-8", "replace"), weights) for text in part.texts()]
        counts = {f"n_{kind}": np.array([sum(s[2] == kind for s in base) for base, _ in both], np.int64) for kind in KINDS}
        digests = [hashlib.sha256(joined(base).encode()).hexdigest() for base, _ in both]
        return counts | {"base_sha256": pa.array(digests), "spans": pa.array([joined(spans) for _, spans in both])}

    return per_text(docs, measure, ", ".join(f"n_{kind} long" for kind in KINDS) + ", base_sha256 string, spans string")


def mask(text: str, spans: list[Span]) -> str:
    """``text`` with each stretch of spans replaced by the first one's kind in angle brackets."""
    out, free = [], 0
    for start, end, kind in spans:
        if start >= free:
            out += [text[free:start], f"<{kind}>"]
        free = max(free, end)
    return "".join([*out, text[free:]])


def mask_personal_data(docs: DataFrame, text: str = "text", length: str = "n_chars") -> DataFrame:
    """All documents with personal data masked, and ``length``, if there is such a column, brought up to date."""
    ship_package(docs.sparkSession)
    weights = train_field()
    at = docs.columns.index(text)
    length_at = docs.columns.index(length) if length in docs.columns else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch.column(at)):
                rows = batch.slice(part.first, part.stop - part.first)
                columns = list(rows.columns)
                whole = columns[at].to_pylist()
                clean = [t and mask(t, all_spans(t, weights)[1]) for t in whole]
                columns[at] = pa.array(clean, columns[at].type)
                if length_at is not None:
                    sizes = [n if new == old else len(new) for n, old, new in zip(columns[length_at].to_pylist(), whole, clean, strict=True)]
                    columns[length_at] = pa.array(sizes, columns[length_at].type)
                yield pa.RecordBatch.from_arrays(columns, rows.schema.names)

    return docs.mapInArrow(run, docs.schema)


def document_personal_data(spark: SparkSession, table_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(documents(spark, table_dir))
