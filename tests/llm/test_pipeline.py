"""The corpus pipeline from made-up documents to training sequences."""

import os
import random
from collections import defaultdict

import pytest

import corpus_pipeline
from creditrisk.llm.packing import END_ID, load_tokenizer

FOLDER = os.environ.get("TOKENIZER_DIR", "")


def prose(rng, words):
    return " ".join("".join(rng.choices("abcdeilmnorstu", k=rng.randint(3, 9))) for _ in range(words))


@pytest.mark.skipif(not FOLDER, reason="needs TOKENIZER_DIR")
def test_documents_become_sequences(spark, tmp_path):
    rng = random.Random(6)
    texts = [prose(rng, rng.randint(60, 900)) for _ in range(60)]
    texts[3] += " write to jo@example.org or +1 555 010 9999 now"
    docs = [(i, t, "en", "ab"[i % 2], len(t)) for i, t in enumerate(texts)]
    docs += [(100, texts[5], "en", "a", None), (101, texts[5] + " end", "en", "a", None), (102, "too short", "en", "a", 9), (103, "again and " * 300, "en", "b", None), (104, None, None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, schema).repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()

    sequences, taken = defaultdict(list), defaultdict(dict)
    for p in pieces:
        assert len(p.ids) == p.length
        sequences[p.sequence_id].append((p.offset, p.length))
        taken[p.doc_id][p.start] = p.ids
    for places in sequences.values():  # gapless from 0, and no longer than a sequence
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 1024
    assert set(taken) <= set(range(60)) and len(taken) > 50
    decode = load_tokenizer(FOLDER).decode
    for doc_id, own in taken.items():
        ids = [i for start in sorted(own) for i in own[start]]
        clean = texts[doc_id].replace("jo@example.org", "<email>").replace("+1 555 010 9999", "<phone>")
        assert ids[-1] == END_ID and decode(ids[:-1]) == clean


def test_missing_vocabulary_fails_first(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    with pytest.raises(FileNotFoundError):
        corpus_pipeline.run(spark, str(tmp_path / "no-such-tables"))
