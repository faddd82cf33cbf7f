"""Quality, language and toxicity: accuracy on documents that were not learnt from. All texts are made up."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from creditrisk.llm.language import document_languages
from creditrisk.llm.quality import document_quality, tree_rules
from creditrisk.llm.text import parts
from creditrisk.llm.toxicity import WINDOW, backward, batch_words, document_toxicity, embed, forward, new_weights, read_words, score_part, train_network, window_starts

SUFFIXES = ("a", "ix", "ov", "ums", "ty", "est", "ok", "al")
LETTERS = {"en": "etaoinshrdlu", "de": "enisratdhulcü", "fr": "esaitnrulodcé", "xx": "zxkqjwvypbgm"}


def prose(rng, lang, n):
    return " ".join("".join(rng.choices(LETTERS[lang], k=rng.randint(2, 8))) for _ in range(n)).capitalize() + "."


def crc(i):
    return zlib.crc32(str(i).encode())


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng, docs, labels = random.Random(4), [], []
    for i in range(2400):
        lang = rng.choice(list(LETTERS))
        words = prose(rng, lang, rng.randint(30, 120)).split()
        good, toxic = rng.random() < 0.7, rng.random() < 0.3
        if toxic:
            words.insert(rng.randrange(len(words)), "grubl" + rng.choice(SUFFIXES))
        docs.append((i, " ".join(w if good else w + rng.choice(("$$$", "&&&")) for w in words), lang if i % 9 else None, "s"))
        labels.append((i, int(good) if i % 7 else None, int(toxic)))
    docs += [(9001, None, "en", None), (9002, "", None, None), (9003, "12 + 3 …", "de", "s"), (9004, "12 + 3 …", "de", "s"), (9004, "12 + 3 …", "de", "s")]
    folder = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(docs, "doc_id long, text string, lang string, score string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder), {d[0]: d for d in docs}, {x[0]: x for x in labels}


def test_quality(spark, tables):
    folder, docs, labels = tables
    rows = document_quality(spark, folder).collect()
    assert len(rows) == 2405 and all(r.held_out == (crc(r.doc_id) % 3 == 1) and 0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id in labels and labels[r.doc_id][1] is not None]
    assert np.mean([r.predicted == labels[r.doc_id][1] for r in held]) > 0.97


def test_quality_learns_from_texts_without_words(spark):
    from creditrisk.llm.quality import fit_document_quality, score_quality, text_statistics

    rng = random.Random(8)
    docs = [(i, prose(rng, "en", 40).replace(" ", " &&& " if i % 2 else " ")) for i in range(300)] + [(1000 + i, t) for i, t in enumerate([None, "", " \n "] * 20)]
    labels = [(i, int(i % 2 == 0)) for i, t in docs]
    docs, labels = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int")
    model = fit_document_quality(docs, labels)
    figures = {r.doc_id: r for r in docs.select("doc_id", *[c.alias(n) for n, c in text_statistics(docs.text).items()]).collect()}
    assert all(v == 0 for n, v in figures[1001].asDict().items() if n != "doc_id")
    for r in score_quality(docs, model).collect():  # a plain evaluation of the rules
        fits = lambda rule: all((figures[r.doc_id][n] <= v) == (sign == "<=") for n, sign, v in rule)
        odds = model.intercept + sum(w for rule, w in model.rules if fits(rule))
        assert r.score == pytest.approx(1 / (1 + np.exp(-odds)))


def test_rules_are_whole_paths():
    forest = "  Tree 0 (weight 1.0):\n    If (feature 0 <= 2.0)\n     If (feature 1 <= 5.0)\n      Predict: 0.0\n     Else (feature 1 > 5.0)\n      Predict: 1.0\n    Else (feature 0 > 2.0)\n     Predict: 1.0\n"
    assert tree_rules(forest, ["a", "b"]) == [
        (("a", "<=", 2.0),),
        (("a", "<=", 2.0), ("b", "<=", 5.0)),
        (("a", "<=", 2.0), ("b", ">", 5.0)),
        (("a", ">", 2.0),),
    ]


def test_languages(spark, tables):
    folder, docs, _ = tables
    rows = {r.doc_id: r for r in document_languages(spark, folder).collect()}
    assert all(r.held_out == (crc(i) % 4 == 2) for i, r in rows.items())
    assert all((rows[i].lang_pred, rows[i].score) == ("und", 0.0) for i in (9001, 9002, 9003, 9004))
    held = [r for i, r in rows.items() if r.held_out and docs[i][2] and i < 9000]
    assert np.mean([r.lang_pred == docs[r.doc_id][2] for r in held]) > 0.97


def test_toxicity(spark, tables):
    folder, _, labels = tables
    rows = document_toxicity(spark, folder).collect()
    assert len(rows) == 2405 and all(r.predicted == (r.score >= 0.7) for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id in labels]
    assert np.mean([r.predicted == labels[r.doc_id][2] for r in held]) > 0.95


@pytest.mark.parametrize("job", [document_quality, document_languages, document_toxicity])
def test_without_labels_or_rows(spark, tables, tmp_path, job):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tables[0]}/{name}.parquet").where("doc_id < 0" if name == "labels" else "doc_id < 3").write.parquet(f"{tmp_path}/{name}.parquet")
    assert job(spark, str(tmp_path)).count() == 3


def test_windows_cover_every_word():
    first = np.array([0, 0, 5, 5 + WINDOW, 6 + 2 * WINDOW, 300])
    starts, lengths, text = window_starts(first)
    assert {w for s, n in zip(starts, lengths) for w in range(s, s + n)} == set(range(300))
    assert all(first[t] <= s and s + n <= first[t + 1] and n <= WINDOW for s, n, t in zip(starts, lengths, text))


def test_gradients_match_differences():
    words = read_words(np.frombuffer(b"one two three four five one six", np.uint8), np.array([0, 18, 31]))
    starts, lengths, _ = window_starts(words.first)
    rows, grams, counts, index, mask = batch_words(words, starts, lengths)
    w = {k: v.astype(np.float64) for k, v in new_weights(np.random.default_rng(1)).items()}
    x = embed(w, rows, grams, counts).astype(np.float64)
    odds, kept = forward(w, x, index, mask, keep=True)
    grads, dx = backward(w, x, index, mask, kept, np.array([1.0, -2.0]))
    value = lambda: float(forward(w, x, index, mask)[0] @ [1.0, -2.0])
    for array, grad in [(w[k], g) for k, g in grads.items()] + [(x, dx)]:
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        old = array[at]
        array[at] = old + 1e-2
        up = value()
        array[at] = old - 1e-2
        change = (up - value()) / 2e-2
        array[at] = old
        assert change == pytest.approx(grad[at], rel=0.02, abs=1e-3)


def test_one_insult_in_a_long_text_counts():
    rng = random.Random(2)
    clean = [prose(rng, "en", 60) for _ in range(300)]
    toxic = [t.replace(" ", f" grubl{rng.choice(SUFFIXES)} ", 1) for t in clean[:100]]
    weights = train_network([t.encode() for t in clean + toxic], np.arange(400) >= 300)
    long = prose(rng, "en", 3000)
    got = np.concatenate([score_part(weights, p) for p in parts(pa.array([long, long + " grublen. " + long, None, " "]))])
    assert got[1] >= 0.7 and list(got[2:]) == [0.0, 0.0]
