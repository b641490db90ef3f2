"""Quality rules whose thresholds follow the data.

Each document's measures are taken in one pass.  Quantile sketches of the
measures are built per language and source, and merged to languages and to the
whole corpus.  Each level gives fences from its lower quantiles, which stay those of
proper texts when half of the documents are junk.  A group with many documents follows
its own fences, so that an unusual source is kept; the fewer it has, the more those of
its language, and of the corpus, count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import byte_texts, map_batches
from tickloom.llm.hashing import SPACE, mix, shingles, slices, word_hashes
from tickloom.plans.storage import materialize

#: Measures with a fence, and the least spread taken for each, so that a group
#: whose documents are nearly all alike does not reject small differences.
MEASURES = {
    "symbol_rate": 0.05,
    "exclamation_rate": 0.05,
    "capital_share": 0.025,
    "repeat_share": 0.05,
    "repeated_line_share": 0.05,
}
#: A document is rejected beyond the centre by this many times the spread.
FENCE = 8.0
#: Quantiles that the centre and the spread are taken from.  Junk has high measures,
#: so that a share of it below 60% does not reach the centre.
LOW, CENTRE = 0.2, 0.4
#: Distance between the quartiles of a normal distribution, in distances from LOW to
#: CENTRE.
_QUARTILES = 2.3
#: Documents at which a group's own fences count as much as the wider ones.
EVEN_GROUP = 100
#: Size of a sketch: about 1.3% rank error, a few KB whatever it has seen.
SKETCH_K = 200
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50

_SCHEMA = (
    "doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, n_lines long, n_capitals long, n_exclamations long"
)
_BLANK = " \t\n\x0b\x0c\r"


def _table(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


_COUNTED = {
    "n_symbols": _table(b"#*$%&|<>"),
    "n_capitals": _table(bytes(range(65, 91))),
    "n_exclamations": _table(b"!"),
    # Every code point has one byte that does not continue another.
    "word_chars": ~SPACE & ((np.arange(256) & 0xC0) != 0x80),
}


def _repeat_words(texts: list[bytes], width: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text, and those inside a window of ``width`` words that
    occurs at least twice in the text."""
    words, offsets = word_hashes(texts)
    sizes = np.diff(offsets)
    if len(words) < width:
        return sizes, np.zeros_like(sizes)
    of = np.repeat(np.arange(len(texts), dtype=np.uint64), sizes)
    inside = np.flatnonzero(of[: len(words) - width + 1] == of[width - 1 :])
    keys = mix(shingles(words, width)[inside] + mix(of[inside] + np.uint64(1)))
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    starts = inside[counts[inverse] > 1]
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    for i in range(width):
        covered[starts + i] = 1
    sums = np.concatenate(([0], np.cumsum(covered)))
    return sizes, sums[offsets[1:]] - sums[offsets[:-1]]


def _measure(batch: pa.RecordBatch) -> dict:
    texts = byte_texts(batch)
    out: dict[str, list] = {name: [] for name in ("n_words", "n_repeat_words", *_COUNTED)}
    for first, last in slices(texts):
        part = texts[first:last]
        data = np.frombuffer(b"".join(part), dtype=np.uint8)
        ends = np.cumsum([0, *map(len, part)])
        for name, table in _COUNTED.items():
            sums = np.concatenate(([0], np.cumsum(table[data])))
            out[name].append(sums[ends[1:]] - sums[ends[:-1]])
        words, repeated = _repeat_words(part)
        out["n_words"].append(words)
        out["n_repeat_words"].append(repeated)
    columns = {name: np.concatenate(parts).astype(np.int64) for name, parts in out.items()}
    written = [[line for line in text.split(b"\n") if line.strip(_BLANK.encode())] for text in texts]
    columns["n_lines"] = np.array([len(lines) for lines in written], dtype=np.int64)
    columns["n_dup_lines"] = np.array([len(lines) - len(set(lines)) for lines in written], dtype=np.int64)
    return columns | {name: batch.column(name) for name in ("doc_id", "lang", "source")}


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts of each whole text of ``docs`` (doc_id, text, lang, source)."""
    columns = [F.col("doc_id").cast("long"), F.col("text"), F.col("lang").cast("string"), F.col("source").cast("string")]
    return map_batches(docs.select(*columns), _measure, _SCHEMA)


def _with_rates(measures: DataFrame) -> DataFrame:
    def rate(count: str, of: str) -> Column:
        return F.col(count) / F.greatest(F.col(of), F.lit(1))

    return measures.withColumns({
        "symbol_rate": rate("n_symbols", "n_words"),
        "exclamation_rate": rate("n_exclamations", "n_words"),
        "capital_share": rate("n_capitals", "word_chars"),
        "repeat_share": rate("n_repeat_words", "n_words"),
        "repeated_line_share": rate("n_dup_lines", "n_lines"),
    })


def _fences(sketches: DataFrame, suffix: str) -> list[Column]:
    out = [F.col("n_docs").alias(f"n_docs{suffix}")]
    for name, least in MEASURES.items():
        low, centre = (F.call_function("kll_sketch_get_quantile_double", F.col(name), F.lit(q)) for q in (LOW, CENTRE))
        spread = F.greatest(F.lit(_QUARTILES) * (centre - low), F.lit(least))
        out.append((centre + F.lit(FENCE) * spread).alias(name + suffix))
    return out


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, lang, source): its counts,
    whether the fixed floor rules reject it, and whether it is kept.

    A missing text has no words.  Missing languages and sources are groups of
    their own.  Other columns are ignored; no rows give no rows.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept.
    """
    rows = _with_rates(materialize(docs.sparkSession, text_measures(docs)))

    def merged(sketches: DataFrame, *keys: str) -> DataFrame:
        return sketches.groupBy(*keys).agg(
            F.sum("n_docs").alias("n_docs"), *(F.call_function("kll_merge_agg_double", F.col(m)).alias(m) for m in MEASURES)
        )

    by_group = rows.groupBy("lang", "source").agg(
        F.count("*").alias("n_docs"),
        *(F.call_function("kll_sketch_agg_double", F.col(m), F.lit(SKETCH_K)).alias(m) for m in MEASURES),
    )
    by_group = materialize(docs.sparkSession, by_group)
    by_lang = merged(by_group, "lang").select(F.col("lang").alias("lang_of"), *_fences(by_group, "_lang"))
    overall = merged(by_group).select(F.lit(1).alias("all_of"), *_fences(by_group, "_all"))
    fences = (
        by_group.select("lang", "source", F.lit(1).alias("one"), *_fences(by_group, "_group"))
        .join(by_lang, F.col("lang").eqNullSafe(F.col("lang_of")))
        .join(overall, F.col("one") == F.col("all_of"))
    )

    def blended(measure: str) -> Column:
        limit = F.col(f"{measure}_all")
        for level in ("lang", "group"):
            own = F.col(f"n_docs_{level}") / (F.col(f"n_docs_{level}") + EVEN_GROUP)
            limit = own * F.col(f"{measure}_{level}") + (1 - own) * limit
        return limit.alias(f"most_{measure}")

    fences = fences.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *(blended(m) for m in MEASURES))
    joined = rows.join(fences, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")))
    inside = F.lit(True)
    for m in MEASURES:
        inside = inside & (F.col(m) <= F.col(f"most_{m}"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & inside).alias("kept"),
    )
