"""Quality rules on repetition: how much of a text lies in passages that it repeats itself.

Rolling hashes find every word n-gram that occurs twice or more in a text, for several n,
and every line that occurs before. The measure is the share of the text's word characters
that such n-grams or lines cover, so a long repeated passage weighs more than a stock phrase.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from creditrisk.llm.text import IS_CHAR, IS_SPACE, Part, RollingHash, documents, mix, parts, per_text, totals, word_spans
from creditrisk.session import ship_package

MIN_WORDS = 20
WINDOW = 8
MAX_REPEATED_WORDS_PCT = 30
#: Largest share of word characters that repeated n-grams of so many words may cover.
MAX_NGRAM_COVERAGE = {5: 0.35, 10: 0.32, 20: 0.30}
#: Largest share of word characters in lines that stood before in the text.
MAX_LINE_COVERAGE = 0.30
IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, line_coverage double, ngram_coverage array<double>"
)


def _repeated(keys: np.ndarray) -> np.ndarray:
    """True where a key occurs more than once."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = out[order[:-1][same]] = True
    return out


def _covered(words: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Words inside n-grams that occur at least twice in their text. ``words``: hashes; ``owner``: each word's text."""
    count = len(words) - n + 1
    out = np.zeros(len(words), bool)
    if count < 1:
        return out
    grams, size = words, 1
    while size < n:  # double the length while it fits, then overlap the last two halves
        step = min(size, n - size)
        grams = mix(grams[: len(grams) - step] * np.uint64(0x9E3779B97F4A7C15) + grams[step:])
        size += step
    inside = np.flatnonzero(owner[:count] == owner[n - 1 :])
    hits = inside[_repeated(grams[inside] ^ mix(owner[inside].astype(np.uint64) + np.uint64(1)))]
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, hits, 1)
    np.add.at(steps, hits + n, -1)
    return np.cumsum(steps)[:-1] > 0


def measure_repetition(
    part: Part, ngram_limits: Mapping[int, float] = MAX_NGRAM_COVERAGE, line_limit: float = MAX_LINE_COVERAGE
) -> dict[str, object]:
    data, offsets = part.data, part.offsets
    texts = len(offsets) - 1
    starts, ends, first_word = word_spans(data, offsets)
    n_words = np.diff(first_word)
    owner = np.repeat(np.arange(texts), n_words)
    hashes = RollingHash(data)
    words = hashes.spans(starts, ends)
    chars = np.concatenate(([0], np.cumsum(IS_CHAR[data], dtype=np.int64)))
    word_len = chars[ends] - chars[starts]
    word_chars = np.bincount(owner, word_len, texts).astype(np.int64)

    # Lines: from one \n or text start to the next; only those with a word count.
    breaks = np.flatnonzero(data == 0x0A)
    line_starts = np.union1d(offsets[:-1][n_words > 0], breaks + 1)
    line_ends = np.minimum(np.append(line_starts[1:], len(data)), len(data))
    line_owner = np.searchsorted(offsets, line_starts, "right") - 1
    inner = (line_owner < texts) & (line_ends > line_starts)
    line_starts, line_ends, line_owner = line_starts[inner], line_ends[inner], line_owner[inner]
    line_ends = np.minimum(line_ends, offsets[line_owner + 1])
    line_ends = line_ends - ((line_ends > line_starts) & (data[line_ends - 1] == 0x0A))
    first, last = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    full = last > first
    first, last, line_owner = first[full], last[full], line_owner[full]
    keys = hashes.spans(line_starts[full], line_ends[full]) ^ mix(line_owner.astype(np.uint64) + np.uint64(1))
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False
    letters = np.concatenate(([0], np.cumsum(word_len)))
    repeated_line = np.bincount(line_owner[again], (letters[last] - letters[first])[again], texts)

    share = lambda covered: covered / np.maximum(word_chars, 1)
    n_repeat = np.bincount(owner[_covered(words, owner, WINDOW)], minlength=texts)
    coverage = np.column_stack([share(np.bincount(owner, word_len * _covered(words, owner, n), texts)) for n in ngram_limits])
    line_coverage = share(repeated_line)
    failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEATED_WORDS_PCT * n_words)
    kept = ~failed & (line_coverage <= line_limit) & (coverage <= np.array(list(ngram_limits.values()))).all(axis=1)
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": totals(IS_SYMBOL[data], offsets),
        "n_dup_lines": np.bincount(line_owner[again], minlength=texts),
        "n_repeat_words": n_repeat,
        "base_failed": failed,
        "kept": kept,
        "line_coverage": line_coverage,
        "ngram_coverage": pa.array(list(coverage), pa.list_(pa.float64())),
    }


def repetition_report(docs: DataFrame) -> DataFrame:
    """Repetition figures and verdict of every document, in one pass without a shuffle.

    Null and empty texts have no words and fail the length rule. Repeated rows each get their
    own row. Columns other than doc_id and text are not read.
    """
    return per_text(docs, measure_repetition, SCHEMA)


def drop_repetitive(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass the rules, with all their columns as they were."""
    ship_package(docs.sparkSession)
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch.column(at)):
                yield batch.slice(part.first, part.stop - part.first).filter(pa.array(measure_repetition(part)["kept"]))

    return docs.mapInArrow(run, docs.schema)


def document_repetition(spark: SparkSession, table_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    return repetition_report(documents(spark, table_dir))
