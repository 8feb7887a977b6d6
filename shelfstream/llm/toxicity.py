"""Score documents for toxicity and find their toxic passages.

1. Words of labelled documents are counted by label.  Words found in fewer than
   `LEAST_SEEN` labelled texts, or in none, are weighed by their stem, the first
   `STEM_CHARACTERS` characters, over all words that share it.  In scripts without
   blanks every two neighbouring characters are a word.  A word's weight is its
   log-odds between the labels with a Dirichlet prior (a constant plus a part in
   proportion to its overall frequency), so rare words weigh little; weights that
   could be chance are dropped.
2. A linear scan of each text finds all maximal-scoring segments.  Words without a
   weight cost a little, so that segments end.
3. By extreme-value theory a text of n words holds K n exp(-L s) segments of score s
   or more by chance.  A segment is significant if it expects less than one; the
   evidence of a document is the sum of its segments' -log(K n exp(-L s)).
4. A logistic curve over the evidence, fitted to the labelled documents, gives the score.

Labels are learned from at most `MOST_LABELS` rows, those with the smallest hashes
of their ids.  All words that tell the labels apart in these texts have a weight and
are sent to the tasks, so their number grows with this sample, not with the documents.
Every document is scored on its whole text.

Defined results: null and empty texts have no evidence and get the lowest score;
without labels of both kinds every score is 0; labels that are null are not used;
repeated rows are scored each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.llm import text as W
from shelfstream.storage import stored

MOST_LABELS = 400_000
STEM_CHARACTERS = 5
LEAST_SEEN = 10
PRIOR_WORDS = 1_000.0       # weight of the prior, in words
LEAST_Z = 3.0
LEAST_WEIGHT = 1.5
GAP_COST = 0.02
K = 0.1
THRESHOLD = 0.7
PIECE = 2 << 20             # bytes of text searched at once


@dataclass
class Lexicon:
    """Weights of words and stems by their hash, ascending, and the decay rate of chance scores.

    A word with weight 0 has none and does not take that of its stem.
    """

    hashes: np.ndarray
    weights: np.ndarray
    rate: float


def _words(text: pa.Array) -> tuple[W.Words, np.ndarray]:
    """The words of each text and the hashes of their stems."""
    data, offsets = W.text_bytes(text)
    data = W.LOWER[data]
    starts, ends = W.spans(data, offsets, W.ALPHANUMERIC)
    signs = W.unspaced(data)
    if len(signs):
        after = signs + 3 + (data[signs] >= 0xF0)
        inside = after[after < len(data)]
        begins = np.unique(np.concatenate([starts, signs, inside[W.ALPHANUMERIC[data[inside]]]]))
        ends = np.minimum(np.append(begins[1:], len(data)), ends[np.searchsorted(starts, begins, side="right") - 1])
        starts = begins
    hashes = W.span_hashes(data, starts, ends)
    letters = np.append(np.flatnonzero((data & 0xC0) != 0x80), np.full(STEM_CHARACTERS, len(data)))
    cut = np.minimum(ends, letters[np.searchsorted(letters, starts) + STEM_CHARACTERS])
    stems = W.span_hashes(data, starts, cut)
    if len(signs):
        sign = np.isin(starts, signs)
        pair = np.flatnonzero(sign[:-1] & sign[1:] & (ends[:-1] == starts[1:]) & ~np.isin(starts[1:], offsets))
        hashes[pair] = W.window_hashes(hashes, 2)[pair]
        stems[sign] = hashes[sign]
    return W.Words(starts, ends, hashes, np.searchsorted(starts, offsets)), W.mix(stems + np.uint64(1))


def _label_sample(labels: DataFrame, id_col: str, label_col: str, most: int) -> dict[str, np.ndarray]:
    chosen = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(F.col(id_col).cast("bigint").alias("id"))
    chosen = chosen.agg(F.max(F.col(label_col).cast("int")).alias("label")).orderBy(F.xxhash64("id"), "id").limit(most)
    rows = chosen.toPandas().sort_values("id")
    return {"id": rows["id"].to_numpy(np.int64), "label": rows["label"].to_numpy(np.int64)}


def _word_counts(docs: DataFrame, labels: dict[str, np.ndarray]) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, label = sent.value["id"], sent.value["label"]
        for batch in batches:
            ids = batch.column(0).fill_null(-1).to_numpy()
            at = np.minimum(np.searchsorted(known, ids), max(len(known) - 1, 0))
            own = (known[at] == ids) & batch.column(0).is_valid().to_numpy(zero_copy_only=False) if len(known) else np.zeros(len(ids), bool)
            rows = batch.filter(pa.array(own))
            marked = label[at[own]]
            for value in (0, 1):
                part = rows.filter(pa.array(marked == value))
                for _, text in W.pieces(part, part.column(1), PIECE):
                    words, stems = _words(text)
                    doc = np.repeat(np.arange(len(text), dtype=np.uint64), words.counts())
                    once = np.unique(words.hashes ^ W.mix(doc), return_index=True)[1]     # a word counts once in a text
                    found, at, counts = np.unique(words.hashes[once], return_index=True, return_counts=True)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(found.view(np.int64)), pa.array(stems[once][at].view(np.int64)), pa.array(counts * value), pa.array(counts * (1 - value))],
                        ["word", "stem", "toxic", "clean"])

    counted = docs.select("id", "text").mapInArrow(run, "word bigint, stem bigint, toxic bigint, clean bigint")
    return counted.groupBy("word", "stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def fit_lexicon(docs: DataFrame, labels: dict[str, np.ndarray]) -> Lexicon:
    """Weights of the words whose share differs between the labels beyond chance."""
    counts = stored(_word_counts(docs, labels), "word-counts")
    toxic, clean = (float(x or 0) for x in counts.agg(F.sum("toxic"), F.sum("clean")).first())
    if not toxic or not clean:
        return Lexicon(np.zeros(0, np.uint64), np.zeros(0), 1.0)
    prior = F.lit(0.5) + PRIOR_WORDS * (F.col("toxic") + F.col("clean")) / (toxic + clean)
    odds = lambda n, total: F.log((n + prior) / (total + PRIOR_WORDS - n - prior))
    weight = odds(F.col("toxic"), toxic) - odds(F.col("clean"), clean)
    z = weight / F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    telling = (F.abs("z") >= LEAST_Z) & (F.abs("weight") >= LEAST_WEIGHT)
    seen = F.col("toxic") + F.col("clean") >= LEAST_SEEN
    # `share` is that of the clean words which take this weight; a stem's are its rare ones.
    stems = counts.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.sum(F.when(~seen, F.col("clean")).otherwise(0)).alias("rare"))
    stems = stems.select(F.col("stem").alias("word"), ((F.col("rare") + prior) / (clean + PRIOR_WORDS)).alias("share"), weight.alias("weight"), z.alias("z")).where(telling)
    words = counts.where(seen).select("word", "stem", ((F.col("clean") + prior) / (clean + PRIOR_WORDS)).alias("share"), weight.alias("weight"), z.alias("z"))
    plain = words.where(~telling).join(stems.select(F.col("word").alias("stem"), F.col("z").alias("stem_z")), "stem")
    kept = words.where(telling).drop("stem").union(stems).union(plain.select("word", F.lit(0.0), F.lit(0.0), "stem_z"))
    rows = kept.toPandas()
    hashes, weights = rows["word"].to_numpy(np.int64).view(np.uint64), rows["weight"].to_numpy(np.float64)
    share = rows["share"].to_numpy()
    low, high = 1e-3, 20.0
    for _ in range(60):                 # E[exp(rate * score)] = 1 over the words of clean texts
        rate = (low + high) / 2
        mean = np.exp(-rate * GAP_COST) * (1 - share.sum() + (share * np.exp(np.minimum(rate * weights, 500))).sum())
        low, high = (rate, high) if mean < 1 else (low, rate)
    order = np.argsort(hashes)
    return Lexicon(hashes[order], weights[order], rate)


def best_segments(places: list[int], weights: list[float]) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first word, word after, score) of a text.

    `places` and `weights` are of the words that have a weight; others cost GAP_COST
    each.  Every candidate is merged to the left as long as that raises its score.
    """
    found: list[tuple[int, int, float, float]] = []      # first, after, sum before, sum up to its end
    total, last = 0.0, 0
    for place, weight in zip(places, weights):
        total -= GAP_COST * (place - last)
        last = place + 1
        before, total = total, total + weight
        if weight <= 0:
            continue
        first, after, left, right = place, place + 1, before, total
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= left:
                k -= 1
            if k < 0 or found[k][3] >= right:
                break
            first, left = found[k][0], found[k][2]
            del found[k:]
        found.append((first, after, left, right))
    return [(first, after, right - left) for first, after, left, right in found]


PASSAGES = "array<struct<start:bigint,stop:bigint,score:double>>"


def find_toxic_passages(docs: DataFrame, lexicon: Lexicon, *, text_col: str = "text") -> DataFrame:
    """`row` (the document's columns), its `evidence`, and its significant `passages` as word ranges."""
    row = docs.select(F.struct("*").alias("row"))
    sent = docs.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        known = np.append(model.hashes, np.uint64(0))
        for batch in batches:
            for piece, text in W.pieces(batch, batch.column(0).field(text_col), PIECE):
                words, stems = _words(text)
                at = np.searchsorted(model.hashes, words.hashes)
                unseen = np.flatnonzero(known[at] != words.hashes)
                at[unseen] = np.searchsorted(model.hashes, stems[unseen])
                stems[known[at] == words.hashes] = words.hashes[known[at] == words.hashes]
                own = np.flatnonzero((known[at] == stems) & (at < len(model.hashes)))
                own = own[model.weights[at[own]] != 0]
                weights, cuts = model.weights[at[own]].tolist(), np.searchsorted(own, words.first).tolist()
                evidence, counts, passages = [], [], []
                for doc, n in enumerate(words.counts().tolist()):
                    a, b = cuts[doc], cuts[doc + 1]
                    found = best_segments((own[a:b] - words.first[doc]).tolist(), weights[a:b]) if b > a else []
                    least = np.log(K * max(n, 1))
                    found = [(x, y, model.rate * s - least) for x, y, s in found if model.rate * s > least]
                    evidence.append(sum(s for *_, s in found))
                    counts.append(len(found))
                    passages += found
                parts = [pa.array([p[k] for p in passages], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.float64()))]
                yield pa.RecordBatch.from_arrays([
                    piece.column(0), pa.array(evidence, pa.float64()),
                    W.lists(pa.StructArray.from_arrays(parts, ["start", "stop", "score"]), np.array(counts))], ["row", "evidence", "passages"])

    return row.mapInArrow(run, f"row {row.schema['row'].dataType.simpleString()}, evidence double, passages {PASSAGES}")


def _curve(evidence: np.ndarray, toxic: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through counts of labels by evidence."""
    x = np.column_stack([np.log1p(evidence), np.ones(len(evidence))])
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        hessian = x.T @ (x * (n * p * (1 - p))[:, None]) + np.diag([1e-3, 1e-3])
        step = np.linalg.solve(hessian, x.T @ (toxic - n * p) - 1e-3 * beta)
        beta += np.clip(step, -3, 3)
    return float(beta[0]), float(beta[1])


def score_toxicity(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                   label_id_col: str = "doc_id", label_col: str = "toxic", most_labels: int = MOST_LABELS) -> DataFrame:
    """`row` (the document's columns), `passages` and `score` from 0 to 1."""
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    known = _label_sample(labels, label_id_col, label_col, most_labels)
    lexicon = fit_lexicon(texts, known)
    found = find_toxic_passages(docs, lexicon, text_col=text_col)
    if not len(lexicon.hashes):
        return found.select("row", "passages", F.lit(0.0).alias("score"))
    evidence = find_toxic_passages(texts, lexicon).select("row.id", F.round("evidence", 1).alias("evidence"))
    marked = labels.select(F.col(label_id_col).cast("bigint").alias("id"), F.col(label_col).cast("int").alias("label")).where("label is not null")
    steps = evidence.join(marked, "id").groupBy("evidence").agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
    rows = steps.orderBy("evidence").toPandas()
    slope, offset = _curve(*(rows[c].to_numpy(np.float64) for c in ("evidence", "toxic", "n")))
    return found.select("row", "passages", (1 / (1 + F.exp(-(slope * F.log1p("evidence") + offset)))).alias("score"))


def is_toxic(score: str | Column = "score", threshold: float = THRESHOLD) -> Column:
    return (F.col(score) if isinstance(score, str) else score) >= threshold


def remove_toxic(docs: DataFrame, labels: DataFrame, *, threshold: float = THRESHOLD, **options) -> DataFrame:
    """The documents, with their columns, that score below the threshold."""
    return score_toxicity(docs, labels, **options).where(~is_toxic("score", threshold)).select("row.*")
