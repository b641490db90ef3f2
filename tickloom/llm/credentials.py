"""Finding secrets in texts.

Known patterns find the credentials that announce themselves.  Their values are
labelled examples from which a probabilistic automaton of credential formats is
inferred; another is inferred from the other code-like strings, without those that
look like credentials themselves.  Every such string in the corpus is then scored by
how much likelier it is under the first, which finds secrets that stand without a
telling name, however many there are.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.automata import FormatAutomaton
from tickloom.plans.storage import materialize

KINDS = ("assign", "access", "hex", "format")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_LEAST_VALUE = 6
#: Code-like strings: runs of credential characters with a digit.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{12,}")
#: Distinct strings of each label that the automata are inferred from.
SAMPLE = 2000
#: Characters of such a string at most.  Longer ones teach nothing, but are scored whole.
LONGEST_LEARNED = 1024
#: A string is reported when it is this many nats likelier as a credential, and has
#: more than half the evidence per character of the weakest known credentials.
LEAST_EVIDENCE = 5.0
#: Share of the known credentials that count as weakest, and one in how many is held
#: out of the automaton to measure them.
_WEAKEST, _HELD_OUT = 0.05, 5
#: Times that the other strings are sorted anew at most.
_ROUNDS = 10

_CLASSES = {ord(c): "x" for c in "abcdef"} | {ord(c): "a" for c in "ghijklmnopqrstuvwxyz"} | {ord(c): "X" for c in "ABCDEF"}
_CLASSES |= {ord(c): "A" for c in "GHIJKLMNOPQRSTUVWXYZ"} | {ord(c): "0" for c in "0123456789"}

Span = tuple[int, int, int]


def shape(value: str) -> str:
    """A value's characters as classes: hexadecimal and other letters, digits."""
    return value.translate(_CLASSES)


def pattern_spans(text: str) -> tuple[list[Span], list[str]]:
    """Credentials found by pattern as (start, kind number, end) in code points,
    and their values.  Matches of a kind do not overlap."""
    spans, values = [], []
    for match in _ASSIGN.finditer(text):
        if len(match[2]) >= _LEAST_VALUE:
            spans.append((match.start(), 0, match.end()))
            values.append(match[2])
    for kind, pattern in ((1, _ACCESS), (2, _HEX)):
        for match in pattern.finditer(text):
            spans.append((match.start(), kind, match.end()))
            values.append(match[0])
    return sorted(spans), values


def _other_strings(text: str, spans: list[Span]) -> Iterator[tuple[int, str]]:
    for match in _CANDIDATE.finditer(text):
        if not any(start < match.end() and match.start() < end for start, _, end in spans):
            yield match.start(), match[0]


def _texts(batch: pa.RecordBatch) -> list[str]:
    return [t or "" for t in batch.column("text").to_pylist()]


def labelled_strings(docs: DataFrame) -> DataFrame:
    """Distinct code-like strings of ``docs``: (value, secret)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, bool] = {}
            for text in _texts(batch):
                spans, values = pattern_spans(text)
                found |= dict.fromkeys((v for _, v in _other_strings(text, spans)), False) | dict.fromkeys(values, True)
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.bool_())], ["value", "secret"])

    return docs.select("text").mapInArrow(run, "value string, secret boolean").groupBy("value").agg(F.max("secret").alias("secret"))


class FormatScorer:
    """How much likelier a string is a credential than another code-like string."""

    def __init__(self, secrets: list[str], others: list[str]):
        held = [v for v in secrets if zlib.crc32(v.encode()) % _HELD_OUT == 0]
        learned = [v for v in secrets if zlib.crc32(v.encode()) % _HELD_OUT]
        self._secret = FormatAutomaton(map(shape, learned or held))
        self._other = FormatAutomaton(map(shape, others))
        # The other strings hold the credentials that are looked for.
        plain = others
        for _ in range(_ROUNDS):
            left = [v for v in others if self.score(v) <= 0]
            if left == plain:
                break
            plain = left
            self._other = FormatAutomaton(map(shape, plain))
        rates = [self.score(v) / len(v) for v in held or learned]
        self.least_rate = float(np.quantile(rates, _WEAKEST)) / 2

    def score(self, value: str) -> float:
        value = shape(value)
        return self._secret.log_likelihood(value) - self._other.log_likelihood(value)

    def is_secret(self, value: str) -> bool:
        return self.score(value) > max(LEAST_EVIDENCE, self.least_rate * len(value))


def fit_scorer(docs: DataFrame, sample: int = SAMPLE) -> FormatScorer | None:
    """Infer the formats from at most ``sample`` strings of each label, drawn by hash
    from those of up to ``LONGEST_LEARNED`` characters.  Without labelled credentials
    there is nothing to infer."""
    strings = materialize(docs.sparkSession, labelled_strings(docs).where(F.length("value") <= LONGEST_LEARNED))
    drawn = {
        secret: sorted(r["value"] for r in strings.where(F.col("secret") == secret).orderBy(F.xxhash64("value"), "value").limit(sample).collect())
        for secret in (True, False)
    }
    return FormatScorer(drawn[True], drawn[False]) if drawn[True] else None


def find_secrets(docs: DataFrame, scorer: FormatScorer | None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id and ``spans``, an array
    of (kind, start, end) in code points by start, then kind.

    A missing text has no spans.  Other columns are ignored; no rows give no rows.
    """
    kind_type = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in _texts(batch):
                spans, _ = pattern_spans(text)
                if scorer:
                    spans = sorted(spans + [(at, 3, at + len(v)) for at, v in _other_strings(text, spans) if scorer.is_secret(v)])
                rows.append([{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in spans])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(kind_type))], ["doc_id", "spans"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "doc_id long, spans array<struct<kind:string,start:int,end:int>>")


def secret_report(found: DataFrame) -> DataFrame:
    """Counts and digests of the spans of :func:`find_secrets`."""

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_pattern = F.filter("spans", lambda s: s["kind"] != "format")
    return found.select(
        "doc_id", *(count(kind) for kind in KINDS[:3]),
        F.sha2(written(by_pattern), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"), count(KINDS[3]),
    )
