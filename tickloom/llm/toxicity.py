"""Toxic spans by a linear-chain conditional random field.

Document labels say which documents are toxic, not where.  Words, and word
beginnings, that stand in toxic documents far more often than in others label the
tokens; the field learns to tag them with their neighbours in view.  Its
forward-backward marginals give each token a probability, the offending offsets,
and, through a calibration on the labelled documents, a score per document.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Labelled documents of each class that the field is fitted on, drawn by hash.
SAMPLE = 2000
#: Characters that these have together at most.  One with over a sixteenth of that
#: teaches nothing, but is scored like any other.
SAMPLE_CHARACTERS = 1 << 24
#: Documents with this score or a higher one are toxic.
TOXIC = 0.5
_WORD = re.compile(r"\w+")
_FEATURE_BITS = 18
_WINDOW = 64
_STEPS = 60
#: Windows whose marginals are computed at once while fitting.
_WINDOWS = 1024
#: Words whose weight a task remembers; the memory is emptied when full.
_REMEMBERED = 1 << 18
_BATCH = 256
#: Tokens, padding included, of the texts that are tagged together.  A longer text is
#: tagged alone.
_TOKENS = 1 << 17


def _words(text: str) -> list[str]:
    """The text's words in lower case, as many as it has in its own."""
    lowered = text.lower()
    # A letter that becomes two can cut its word.
    return _WORD.findall(lowered) if len(lowered) == len(text) else [w.lower() for w in _WORD.findall(text)]


def _features(word: str) -> tuple[str, ...]:
    """The word itself and its beginnings, by which inflected forms agree."""
    return (f"w{word}", f"5{word[:5]}", f"4{word[:4]}")


def _slots(word: str) -> list[int]:
    return [zlib.crc32(f.encode()) & ((1 << _FEATURE_BITS) - 1) for f in _features(word)]


class ToxicityModel(NamedTuple):
    weights: np.ndarray  # of each feature, for the toxic tag
    bias: float
    moves: np.ndarray  # log potentials from tag to tag; 1 is toxic
    scale: float
    shift: float

    def word_score(self, word: str) -> float:
        return float(self.word_scores([word])[0])

    def word_scores(self, words: list[str]) -> np.ndarray:
        return self.weights[[_slots(w) for w in words]].sum(axis=1) + self.bias

    def document_score(self, marginals: np.ndarray) -> float:
        """Probability that a document with these token marginals is toxic."""
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.scale * _evidence(marginals) + self.shift))))


def _evidence(marginals: np.ndarray) -> float:
    """Toxic words of a document on a log scale.  Squares keep the many words that
    are hardly suspicious from adding up in long texts."""
    return math.log(1e-2 + float(np.square(marginals).sum()))


def forward_backward(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray, with_pairs: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Marginals of a batch of padded sequences: the probability of the toxic tag
    at each token, and, for fitting, expected tag pairs summed over each sequence.

    ``scores`` (sequence, token) are log potentials of the toxic tag; that of the
    clean tag is 0."""
    n, longest = scores.shape
    move = np.exp(moves)
    potential = np.stack([np.ones_like(scores), np.exp(np.clip(scores, -30, 30))], axis=2)
    inside = np.arange(longest)[None, :] < lengths[:, None]
    ahead, behind = np.empty((longest, n, 2)), np.ones((longest, n, 2))
    state = potential[:, 0]
    ahead[0] = state / state.sum(axis=1, keepdims=True)
    for t in range(1, longest):
        state = (ahead[t - 1] @ move) * potential[:, t]
        ahead[t] = state / state.sum(axis=1, keepdims=True)
    for t in range(longest - 2, -1, -1):
        state = (behind[t + 1] * potential[:, t + 1]) @ move.T
        state /= state.sum(axis=1, keepdims=True)
        behind[t] = np.where(inside[:, t + 1, None], state, 1.0)
    joint = ahead * behind
    marginals = (joint[:, :, 1] / joint.sum(axis=2)).T * inside
    if not with_pairs:
        return marginals, None
    pairs = ahead[:-1, :, :, None] * move * (potential.transpose(1, 0, 2)[1:] * behind[1:])[:, :, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    return marginals, (pairs * inside.T[1:, :, None, None]).sum(axis=0)


def _shared_words(texts: list[str]) -> Iterator[list[str]]:
    """The words of each text; texts that hold the same word share it in memory."""
    known: dict[str, str] = {}
    for text in texts:
        yield [known.setdefault(w, w) for w in _words(text)]


def without_near_copies(texts: Iterable[list[str]], kept_hashes: int = 8) -> list[list[str]]:
    """One of each group of near copies, whose chance words would else seem to
    recur: texts that share half of their smallest shingle hashes."""
    seen: set[int] = set()
    out = []
    for words in texts:
        hashes = sorted({zlib.crc32(" ".join(words[i : i + 3]).encode()) for i in range(max(1, len(words) - 2))})[:kept_hashes]
        if 2 * len(seen.intersection(hashes)) < len(hashes):
            out.append(words)
        seen.update(hashes)
    return out


def toxic_features(toxic: list[list[str]], clean: list[list[str]]) -> set[str]:
    """Features that mark a token as toxic in a toxic document: those that stand
    in toxic documents more often than chance explains for any of the features."""
    def documents_with(texts: list[list[str]]) -> Counter:
        return Counter(f for words in texts for f in {f for w in set(words) for f in _features(w)})

    there, elsewhere = documents_with(toxic), documents_with(clean)
    share = len(toxic) / max(1, len(toxic) + len(clean))
    least = math.log(1 + len(there.keys() | elsewhere.keys())) + 1
    marks = set()
    for feature, n in there.items():
        m = elsewhere[feature]
        seen = n / (n + m)
        if seen > max(share, 0.8):
            surprise = n * math.log(seen / share) + (m * math.log((1 - seen) / (1 - share)) if m else 0)
            if surprise > least:
                marks.add(feature)
    return marks


def fit_model(toxic: list[str], clean: list[str]) -> ToxicityModel:
    """Fit the field and its calibration to labelled texts."""
    toxic_words, clean_words = (without_near_copies(_shared_words(texts)) for texts in (toxic, clean))
    marks = toxic_features(toxic_words, clean_words)
    # Words by number, which take far less memory; 0 fills the windows up.
    numbers: dict[str, int] = {}
    texts = [np.array([numbers.setdefault(w, len(numbers) + 1) for w in words], dtype=np.int32) for words in toxic_words + clean_words]
    n_toxic, n_clean = len(toxic_words), len(clean_words)
    del toxic_words, clean_words
    windows = [ids[at : at + _WINDOW] for ids in texts for at in range(0, len(ids), _WINDOW)]
    of_toxic = np.repeat(np.arange(len(texts)) < n_toxic, [-(-len(ids) // _WINDOW) for ids in texts])
    lengths = np.array([len(w) for w in windows], dtype=np.int64)
    inside = np.arange(_WINDOW)[None, :] < lengths[:, None]
    tokens = np.zeros(inside.shape, dtype=np.int32)
    if windows:
        tokens[inside] = np.concatenate(windows)
    marked = np.array([False, *(any(f in marks for f in _features(w)) for w in numbers)])
    target = marked[tokens] & of_toxic[:, None]
    slots = np.array([[0, 0, 0], *map(_slots, numbers)], dtype=np.int64)
    follows = 2 * target[:, :-1] + target[:, 1:]
    seen = np.bincount(follows[inside[:, 1:]], minlength=4).reshape(2, 2).astype(float)
    weights, bias, moves = np.zeros(1 << _FEATURE_BITS), -6.0, np.zeros((2, 2))
    grown = [np.full_like(weights, 1e-6), 1e-6, np.full((2, 2), 1e-6)]
    for _ in range(_STEPS if windows else 0):
        of_word = weights[slots].sum(axis=1) + bias
        missed, pairs = np.zeros(len(slots)), np.zeros((2, 2))
        for at in range(0, len(windows), _WINDOWS):
            part = slice(at, at + _WINDOWS)
            marginals, expected = forward_backward(of_word[tokens[part]], lengths[part], moves, with_pairs=True)
            missed += np.bincount(tokens[part].ravel(), ((target[part] - marginals) * inside[part]).ravel(), len(slots))
            pairs += expected.sum(axis=0)
        steps = [
            np.bincount(slots.ravel(), np.repeat(missed, 3), 1 << _FEATURE_BITS) - 0.01 * weights,
            missed.sum() - 0.01 * bias,
            seen - pairs - 0.01 * moves,
        ]
        grown = [g + s * s for g, s in zip(grown, steps)]
        weights, bias, moves = (x + 0.5 * s / np.sqrt(g) for x, s, g in zip((weights, bias, moves), steps, grown))
    model = ToxicityModel(weights, float(bias), moves, 1.0, 0.0)
    of_word = weights[slots].sum(axis=1) + bias
    evidence = np.array([_evidence(m) for m in _marginals([len(ids) for ids in texts], lambda i: of_word[texts[i]], moves)])
    label = np.repeat([1.0, 0.0], [n_toxic, n_clean])
    # Each class counts alike; targets short of 0 and 1 keep the scale finite.
    share = np.where(label == 1, 0.5 / max(1, n_toxic), 0.5 / max(1, n_clean))
    scale, shift, goal = 1.0, 0.0, np.where(label == 1, 0.995, 0.005)
    for _ in range(500):
        off = share * (goal - 1 / (1 + np.exp(-np.clip(scale * evidence + shift, -30, 30))))
        scale, shift = scale + 2 * float(off @ evidence), shift + 2 * float(off.sum())
    return model._replace(scale=max(scale, 1e-3), shift=shift)


def _alike_in_length(lengths: list[int]) -> Iterator[list[int]]:
    """Numbers of the texts that have words, in groups that need little padding."""
    part: list[int] = []
    for i in sorted((i for i, length in enumerate(lengths) if length), key=lengths.__getitem__):
        if part and (len(part) == _BATCH or (len(part) + 1) * lengths[i] > _TOKENS):
            yield part
            part = []
        part.append(i)
    if part:
        yield part


def _marginals(lengths: list[int], scores_of: Callable[[int], np.ndarray], moves: np.ndarray) -> list[np.ndarray]:
    """Marginals of texts of these ``lengths``; ``scores_of`` gives the tokens' scores."""
    out = [np.zeros(0)] * len(lengths)
    for part in _alike_in_length(lengths):
        sizes = np.array([lengths[i] for i in part])
        scores = np.zeros((len(part), sizes[-1]))
        for row, i in enumerate(part):
            scores[row, : sizes[row]] = scores_of(i)
        marginals, _ = forward_backward(scores, sizes, moves)
        for row, i in enumerate(part):
            # A copy, so that the padded array can go.
            out[i] = marginals[row, : sizes[row]].copy()
    return out


def token_marginals(model: ToxicityModel, texts: Iterable[list[str]], known: dict[str, float] | None = None) -> list[np.ndarray]:
    """Probability of each word of each text to be toxic.  Words go as soon as they have
    their scores, so ``texts`` may form them one text at a time."""
    known = {} if known is None else known
    scores = []
    for words in texts:
        new = list(set(words).difference(known))
        if len(known) + len(new) > _REMEMBERED:
            known.clear()
            new = list(set(words))
        if new:
            known.update(zip(new, model.word_scores(new).tolist()))
        scores.append(np.fromiter(map(known.__getitem__, words), np.float64, len(words)))
    return _marginals([len(s) for s in scores], scores.__getitem__, model.moves)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit to at most ``sample`` labelled documents of each class of ``labels``
    (doc_id, toxic), of ``SAMPLE_CHARACTERS`` at most.  Rows without an id or a label
    teach nothing."""
    labelled = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").alias("label"))
    texts = {}
    for label in (1, 0):
        drawn = labelled.where(F.col("label") == label).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(drawn), "doc_id").limit(sample)
        rows = rows.withColumn("size", F.length("text")).where(F.col("size") <= SAMPLE_CHARACTERS // 16)
        rows = rows.withColumn("so_far", F.sum("size").over(Window.orderBy(F.xxhash64("doc_id"), "doc_id", "text")))
        texts[label] = sorted(r["text"] for r in rows.where(F.col("so_far") <= SAMPLE_CHARACTERS).select("text").collect())
    return fit_model(texts[1], texts[0])


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, ``score`` from 0 to 1,
    and ``spans``, the (start, end) in code points of the words that are more
    likely toxic than not.

    A missing text is empty and scores as a text without toxic words.  Other
    columns are ignored; no rows give no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = ToxicityModel(*shared.value), {}
        for whole in batches:
            for at in range(0, whole.num_rows, _BATCH * 4):
                batch = whole.slice(at, _BATCH * 4)
                texts = [t or "" for t in batch.column("text").to_pylist()]
                marginals = token_marginals(model, map(_words, texts), known)
                spans = []
                for text, found in zip(texts, marginals):
                    toxic = set(np.flatnonzero(found > 0.5).tolist())
                    matches = enumerate(_WORD.finditer(text)) if toxic else ()
                    spans.append([{"start": m.start(), "end": m.end()} for i, m in matches if i in toxic])
                scores = [model.document_score(m) for m in marginals]
                columns = [batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(spans, pa.list_(span))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "spans"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "doc_id long, score double, spans array<struct<start:int,end:int>>")


def held_out(doc_id: str = "doc_id") -> Column:
    """Every fifth document by checksum of its id is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def without_toxic(docs: DataFrame, model: ToxicityModel, least: float = TOXIC) -> DataFrame:
    """``docs`` without the documents that score ``least`` or more; all columns are
    kept, whatever their names."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = ToxicityModel(*shared.value), {}
        for whole in batches:
            for at in range(0, whole.num_rows, _BATCH * 4):
                batch = whole.slice(at, _BATCH * 4)
                words = (_words(t or "") for t in batch.column("text").to_pylist())
                kept = [model.document_score(m) < least for m in token_marginals(model, words, known)]
                yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
