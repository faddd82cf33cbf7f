"""Language identification in two steps: first the family, then the language within it.

Telling German from French is easy, telling it from Dutch is not, and one flat classifier
spends its weights on the easy part. Here linear support vector machines first choose a
family; within it, one machine for each pair of languages votes by its margin. All read the
same hashed letter trigrams of the whole text.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditrisk.llm.text import ASCII_LOWER, Part, documents, per_text

#: Branches of related languages, by ISO 639-1 code. A language not listed is a family by itself.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fy", "is", "lb", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
FEATURES = 4096
#: Documents that the machines are trained on, about, shared evenly among the languages.
TRAIN_DOCUMENTS = 3000
PENALTY, STEPS, SEED = 1e-4, 150, 8
UNKNOWN = "und"

_BYTES = np.arange(256)
_LETTER = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) & (_BYTES < 128) | (_BYTES >= 128)
_FOLD = np.where(_LETTER, ASCII_LOWER, 32).astype(np.uint32)


class LanguageModel(NamedTuple):
    """Columns of ``weights`` are machines: one for each family, then one for each pair of related languages."""

    families: list[list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray


def trigram_features(part: Part) -> np.ndarray:
    """Unit vectors of hashed letter trigrams; anything but letters is a space. All zero without any."""
    texts = len(part.offsets) - 1
    folded = np.concatenate([_FOLD[part.data], np.full(2, 32, np.uint32)])
    grams = (folded[:-2] << np.uint32(16)) | (folded[1:-1] << np.uint32(8)) | folded[2:]
    slots = ((grams * np.uint32(0x9E3779B1)) >> np.uint32(20)).astype(np.int64)
    slots += np.repeat(np.arange(texts) * FEATURES, np.diff(part.offsets))
    counts = np.bincount(slots[grams != 0x202020], minlength=texts * FEATURES).reshape(texts, FEATURES)
    features = np.sqrt(counts, dtype=np.float32)
    return features / np.maximum(np.linalg.norm(features, axis=1, keepdims=True), 1e-9)


def has_letter(part: Part) -> np.ndarray:
    """Whether each text has a letter of any script."""
    marks = np.concatenate(([0], np.cumsum(_LETTER[part.data] & (part.data < 128))))
    found = np.diff(marks[part.offsets]) > 0
    texts = None
    for i in np.flatnonzero(~found & (np.diff(part.offsets) > 0)):
        texts = texts or list(part.texts())
        found[i] = any(map(str.isalpha, texts[i].decode("utf-8", "replace")))
    return found


def train_machine(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Linear support vector machine with squared hinge loss; ``y`` is 1 or -1, both sides weigh alike."""
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(STEPS):
        missing = np.maximum(0, 1 - y * (x @ ahead))
        slope = PENALTY * ahead - 2 * (share * y * missing) @ x
        before, w = w, ahead - 0.5 * slope  # rows have unit length, so this step is safe
        ahead = w + step / (step + 3) * (w - before)
    return w


def train_languages(x: np.ndarray, langs: Sequence[str]) -> LanguageModel:
    langs = np.array(langs, object)
    known = sorted(set(langs))
    branch = {lang: name for name, members in FAMILIES.items() for lang in members}
    grouped: dict[str, list[str]] = {}
    for lang in known:
        grouped.setdefault(branch.get(lang, lang), []).append(lang)
    families = list(grouped.values())
    sign = lambda hit: np.where(hit, 1, -1).astype(np.float32)
    machines = [train_machine(x, sign(np.isin(langs, members))) for members in families]
    pairs = [pair for members in families for pair in combinations(members, 2)]
    for a, b in pairs:
        rows = (langs == a) | (langs == b)
        machines.append(train_machine(x[rows], sign(langs[rows] == a)))
    return LanguageModel(families, pairs, np.array(machines, np.float32).reshape(-1, x.shape[1]).T)


def predict_languages(model: LanguageModel, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language and a score between 0 and 1 that falls with the closest decision on the way."""
    margins = features @ model.weights
    families = margins[:, : len(model.families)]
    family = families.argmax(axis=1)
    top = np.sort(families, axis=1)
    sure = top[:, -1] - top[:, -2] if len(model.families) > 1 else np.full(len(features), 2.0)
    langs = np.empty(len(features), object)
    for f, members in enumerate(model.families):
        rows = np.flatnonzero(family == f)
        votes = np.zeros((len(rows), len(members)), np.float32)
        for k, (a, b) in enumerate(model.pairs, len(model.families)):
            if a in members:
                votes[:, members.index(a)] += margins[rows, k]
                votes[:, members.index(b)] -= margins[rows, k]
        langs[rows] = np.array(members, object)[votes.argmax(axis=1)]
        if len(members) > 1:
            top = np.sort(votes, axis=1)
            sure[rows] = np.minimum(sure[rows], top[:, -1] - top[:, -2])
    return langs, 1 / (1 + np.exp(-2.0 * sure))


def held_out(doc_id: Column) -> Column:
    """Documents that are never learnt from: crc32 of the id leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_languages(docs: DataFrame, limit: int = TRAIN_DOCUMENTS) -> LanguageModel | None:
    """Train on about ``limit`` documents with a known language; None if there are none."""
    known = docs.where(F.col("lang").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return None
    shares = docs.sparkSession.createDataFrame([(lang, limit / len(counts) / n) for lang, n in counts.items()], "lang string, share double")
    place = F.pmod(F.xxhash64(F.lit(SEED), "doc_id"), F.lit(1 << 20)) / (1 << 20)
    chosen = known.join(F.broadcast(shares), "lang").where(place < F.col("share"))

    def measure(part: Part) -> dict[str, object]:
        return {"features": pa.array([row.tobytes() for row in trigram_features(part)], pa.binary())}

    # The language rides along as the key.
    rows = per_text(chosen, measure, "features binary", key="lang").collect()
    if not rows:
        return None
    return train_languages(np.stack([np.frombuffer(r["features"], np.float32) for r in rows]), [r["lang"] for r in rows])


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` for every document.

    Null texts and texts without a letter are ``und`` with score 0, as is everything without a model.
    """

    def measure(part: Part) -> dict[str, object]:
        langs, scores = np.full(len(part.offsets) - 1, UNKNOWN, object), np.zeros(len(part.offsets) - 1)
        if model is not None:
            found, sure = predict_languages(model, trigram_features(part))
            letters = has_letter(part)
            langs, scores = np.where(letters, found, UNKNOWN), np.where(letters, sure, 0.0)
        return {"lang_pred": pa.array(langs, pa.string()), "score": pa.array(scores, pa.float64())}

    found = per_text(docs, measure, "lang_pred string, score double")
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Language of every document, learnt from part of the known ones."""
    docs = documents(spark, table_dir)
    return identify_languages(docs, fit_languages(docs))
