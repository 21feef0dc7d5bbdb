"""Toxicity scores from a support vector machine over a gap-weighted subsequence kernel.

Texts are read as short spellings: the letters of a word, or of a run of single letters, with punctuation
between them left out. The kernel of two spellings sums, over all ordered letter triples they share, a
decay for every character the triple spans, so an insult written with gaps or inserted characters stays
close to its plain form. Landmark spellings turn the kernel into features (Nystroem), a linear machine is
trained on them, and because the kernel is an inner product over letter triples, the trained machine folds
into one table of triple weights that scores text in a single pass. A text is as toxic as its worst
spelling.

Labels name documents, not the words at fault. Training takes as examples the spellings of toxic
documents whose letter quadruples mark toxic documents, and as counterexamples spellings of clean ones,
each round adding those that the machine so far finds worst.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terralayer.llm.text_arrays import WORD_BASE, Fingerprints, TextSlice, mix, slices
from terralayer.sources.tables import load

#: Labelled documents of each class that training reads, at most, and the longest it reads.
TRAINING_DOCUMENTS = 1500
TRAINING_CHARS = 20_000
TOXIC_FROM = 0.7
DECAY = 0.7
#: Characters from the first to the last letter of a triple, at most.
LONGEST_SPAN = 6
LANDMARKS = 160
ROUNDS = 3
#: Toxic documents that must share a telling quadruple before spellings with it become examples.
LEAST_DOCUMENTS = 2
EXAMPLES_PER_DOCUMENT = 4

_LETTERS = 64
_QUADRUPLES = 1 << 20


def _letter_table() -> np.ndarray:
    """Letter number of each UTF-8 byte: a-z in either case, then other scripts by their last bytes."""
    table = np.zeros(256, np.int32)
    table[65:91] = table[97:123] = np.arange(1, 27)
    table[0x80:0xC0] = 27 + np.arange(64) % 37
    return table


@dataclass
class Spellings:
    """`letters` of all spellings end to end; spelling i starts at `start[i]` and belongs to `row[i]`."""

    letters: np.ndarray
    start: np.ndarray
    row: np.ndarray

    @classmethod
    def of(cls, text: TextSlice) -> Spellings:
        row, start, end = text.words
        letter = _letter_table()[text.data]
        places = np.flatnonzero(letter)
        first, last = np.searchsorted(places, start), np.searchsorted(places, end)
        some = last > first
        row, first, length = row[some], first[some], (last - first)[some]
        joined = np.zeros(len(row), bool)
        joined[1:] = (length[1:] == 1) & (length[:-1] == 1) & (row[1:] == row[:-1])
        return cls(letter[places], first[~joined], row[~joined])

    @property
    def length(self) -> np.ndarray:
        return np.diff(np.append(self.start, len(self.letters)))

    def take(self, chosen: np.ndarray) -> Spellings:
        length = self.length[chosen]
        start = np.cumsum(length) - length
        places = np.arange(length.sum()) - np.repeat(start - self.start[chosen], length)
        return Spellings(self.letters[places], start, self.row[chosen])

    @staticmethod
    def join(parts: list[Spellings]) -> Spellings:
        shift = np.cumsum([0, *(len(p.letters) for p in parts)])
        return Spellings(
            np.concatenate([p.letters for p in parts]),
            np.concatenate([p.start + s for p, s in zip(parts, shift, strict=False)]),
            np.concatenate([p.row for p in parts]),
        )

    def triples(self) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """(place of the first letter, triple number, weight) of all triples with one shape, by shape."""
        owner = np.repeat(np.arange(len(self.start)), self.length)
        for span in range(2, LONGEST_SPAN):
            if len(owner) <= span:
                return
            place = np.flatnonzero(owner[:-span] == owner[span:])
            ends = self.letters[place] * _LETTERS**2 + self.letters[place + span]
            for middle in range(1, span):
                yield place, ends + self.letters[place + middle] * _LETTERS, DECAY ** (span + 1)

    def norm(self) -> np.ndarray:
        """Root of the summed squared triple weights of each spelling, one for those without a triple."""
        total = np.zeros(len(self.start))
        for span in range(2, LONGEST_SPAN):
            total += np.maximum(self.length - span, 0) * (span - 1) * DECAY ** (2 * span + 2)
        return np.sqrt(np.where(total > 0, total, 1.0))

    def weigh(self, table: np.ndarray) -> np.ndarray:
        """Inner product of each spelling's normed triples with a table of triple weights."""
        if not len(self.start):
            return np.zeros(0)
        total = np.zeros(len(self.letters))
        for place, triple, weight in self.triples():
            total[place] += weight * table[triple]
        return np.add.reduceat(total, self.start) / self.norm()

    def summed(self, factors: np.ndarray) -> np.ndarray:
        """Table of triple weights of all spellings, each normed and multiplied by its factor."""
        table = np.zeros(_LETTERS**3, np.float32)
        owner = np.repeat(factors / self.norm(), self.length)
        for place, triple, weight in self.triples():
            np.add.at(table, triple, (weight * owner[place]).astype(np.float32))
        return table


@dataclass(frozen=True)
class ToxicityModel:
    """`table` weighs letter triples; a document's worst spelling, `slope` and `offset` give its score."""

    table: np.ndarray
    bias: float
    slope: float
    offset: float

    def worst(self, text: TextSlice) -> np.ndarray:
        """Machine output of each row's worst spelling; a row without one gets that of an empty spelling."""
        spellings = Spellings.of(text)
        worst = np.full(text.n_rows, min(self.bias, -1.0))
        np.maximum.at(worst, spellings.row, spellings.weigh(self.table) + self.bias)
        return worst

    def score(self, text: TextSlice) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.worst(text) + self.offset, -50, 50)))


def _machine(features: np.ndarray, toxic: np.ndarray, cost: float = 10.0) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear support vector machine with squared hinge loss, by Newton steps. Both
    classes weigh the same."""
    x = np.hstack([features, np.ones((len(features), 1))])
    sign = np.where(toxic, 1.0, -1.0)
    share = cost * np.where(toxic, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))
    w = np.zeros(x.shape[1])
    for _ in range(30):
        active = sign * (x @ w) < 1
        scaled = x[active] * share[active, None]
        step = np.linalg.solve(np.eye(len(w)) + scaled.T @ x[active], scaled.T @ sign[active])
        if np.allclose(step, w, atol=1e-6):
            break
        w = step
    return w[:-1], float(w[-1])


def _kernel_machine(examples: Spellings, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Train on landmark features and fold the machine into a table of triple weights."""
    prints = Fingerprints(examples.letters, WORD_BASE).of(examples.start, examples.start + examples.length)
    picks = []
    for side in (True, False):
        mine = np.flatnonzero(toxic == side)
        _, first, often = np.unique(prints[mine], return_index=True, return_counts=True)
        picks.append(mine[first[np.argsort(-often, kind="stable")[: LANDMARKS // 2]]])
    landmarks = examples.take(np.concatenate(picks))
    count = len(landmarks.start)
    against, among = np.empty((len(examples.start), count)), np.empty((count, count))
    for i in range(count):
        table = landmarks.take(np.array([i])).summed(np.ones(1))
        against[:, i], among[:, i] = examples.weigh(table), landmarks.weigh(table)
    values, vectors = np.linalg.eigh(among)
    useful = values > 1e-3 * values.max()
    to_features = vectors[:, useful] / np.sqrt(values[useful])
    weights, bias = _machine(against @ to_features, toxic)
    return landmarks.summed(to_features @ weights), bias


def _worst_few(spellings: Spellings, scores: np.ndarray, count: int) -> np.ndarray:
    """Up to `count` spellings with the highest scores of each row."""
    order = np.lexsort((-scores, spellings.row))
    row = spellings.row[order]
    return order[np.arange(len(row)) - np.searchsorted(row, row) < count]


def _first_scores(parts: list[Spellings], toxic: np.ndarray) -> list[np.ndarray]:
    """For each spelling, how much more often its most telling letter quadruple occurs in toxic documents."""
    found, seen = [], np.zeros((2, _QUADRUPLES))
    for part in parts:
        owner = np.repeat(np.arange(len(part.start)), part.length)
        place = np.flatnonzero(owner[:-3] == owner[3:])
        code = sum(part.letters[place + i].astype(np.uint64) << np.uint64(6 * i) for i in range(4))
        quadruple = (mix(code) % np.uint64(_QUADRUPLES)).astype(np.int64)
        found.append((owner[place], quadruple))
        pairs = np.unique(part.row[owner[place]] * _QUADRUPLES + quadruple)
        for side in (0, 1):
            mine = toxic[pairs // _QUADRUPLES] == side
            seen[side] += np.bincount(pairs[mine] % _QUADRUPLES, minlength=_QUADRUPLES)
    n_clean, n_toxic = max((~toxic).sum(), 1), max(toxic.sum(), 1)
    clean_share, toxic_share = seen[0] / n_clean, seen[1] / n_toxic
    # Less what chance alone brings about.
    contrast = toxic_share - 3 * clean_share - 4 * np.sqrt((clean_share + 1 / n_clean) / n_toxic)
    scores = []
    for part, (owner, quadruple) in zip(parts, found, strict=True):
        score = np.full(len(part.start), -1.0)
        np.maximum.at(score, owner, contrast[quadruple])
        scores.append(score)
    return scores


def without_copies(texts: list[str]) -> np.ndarray:
    """Places of the texts that are no near copy of an earlier one: none of their few least runs of five
    words is an earlier text's. Copies would make any of their words look telling."""
    keys = np.zeros((len(texts), 4), np.uint64)
    for text in slices(pa.array(texts, pa.string())):
        row = text.words[0]
        first, runs = text.word_windows(5)
        rows, begin = np.unique(row[first], return_index=True)
        for i in range(keys.shape[1]):
            if len(rows):
                keys[text.first_row + rows, i] = np.minimum.reduceat(mix(runs + np.uint64(i)), begin)
    seen: set[int] = set()
    kept = []
    for place, own in enumerate(keys.tolist()):
        if own[0] == 0 or seen.isdisjoint(own):
            kept.append(place)
        seen.update(own)
    return np.array(kept, int)


def train(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Fit the machine on three quarters of each class and its scale to probabilities on the rest.
    With one class only, every score is the share of toxic documents."""
    kept = without_copies(texts)
    texts, toxic = [texts[i] for i in kept], toxic[kept]
    share = float(np.clip(toxic.mean() if len(toxic) else 0.0, 0.01, 0.99))
    fitted = np.where(toxic, np.cumsum(toxic), np.cumsum(~toxic)) % 4 != 0
    if len(np.unique(toxic[fitted])) < 2:
        return ToxicityModel(np.zeros(_LETTERS**3, np.float32), 0.0, 0.0, float(np.log(share / (1 - share))))
    text_slices = list(slices(pa.array(texts, pa.string())))
    parts = []
    for text in text_slices:
        part = Spellings.of(text)
        part.row = part.row + text.first_row
        parts.append(part.take(np.flatnonzero(fitted[part.row])))
    parts = [part for part in parts if len(part.start)]
    scores = _first_scores(parts, toxic & fitted)
    chosen = [_worst_few(p, s, EXAMPLES_PER_DOCUMENT) for p, s in zip(parts, scores, strict=True)]
    examples = Spellings.join([p.take(c) for p, c in zip(parts, chosen, strict=True)])
    telling = np.concatenate([s[c] for s, c in zip(scores, chosen, strict=True)])
    guilty = toxic[examples.row] & (telling >= LEAST_DOCUMENTS / max((toxic & fitted).sum(), 1))
    if not guilty.any():
        guilty = toxic[examples.row]
    used = np.flatnonzero(guilty | ~toxic[examples.row])
    examples, guilty = examples.take(used), guilty[used]
    for _ in range(ROUNDS):
        table, bias = _kernel_machine(examples, guilty)
        # What the machine finds worst in clean documents joins the clean examples.
        clean = [p.take(np.flatnonzero(~toxic[p.row])) for p in parts]
        worst = Spellings.join([p.take(_worst_few(p, p.weigh(table), 2)) for p in clean])
        examples = Spellings.join([examples, worst])
        guilty = np.append(guilty, np.zeros(len(worst.start), bool))
    model = ToxicityModel(table.astype(np.float32), bias, 1.0, 0.0)
    output = np.concatenate([model.worst(text) for text in text_slices])
    held = ~fitted if len(np.unique(toxic[~fitted])) == 2 else fitted
    slope, offset = _probability_scale(output[held], toxic[held])
    return ToxicityModel(model.table, bias, slope, offset)


def _probability_scale(output: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve from machine output to probability, lightly damped."""
    x = np.stack([output, np.ones(len(output))], axis=1)
    w = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - toxic) + 0.01 * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), slope)
        w = w - np.clip(step, -2, 2)
    return float(max(w[0], 0.0)), float(w[1])


def train_on(documents: DataFrame, labels: DataFrame, per_class: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Train on labelled documents: at most `per_class` toxic and as many clean ones, chosen by a hash of
    their id, of up to TRAINING_CHARS characters."""
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    by_hash = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = [known.where(F.col("toxic") == side).orderBy(*by_hash).limit(per_class) for side in (0, 1)]
    sample = (
        documents.where(F.length("text") <= TRAINING_CHARS).select("doc_id", "text")
        .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
        .toPandas()
        .sort_values(["doc_id", "text"])
    )
    return train(sample["text"].tolist(), sample["toxic"].to_numpy() == 1)


def _scorer(model: ToxicityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches):
        for batch in batches:
            for text in slices(batch.column("text")):
                ids = batch.column("doc_id").slice(text.first_row, text.n_rows)
                yield pa.RecordBatch.from_pydict({"doc_id": ids, "score": model.score(text)})

    return score


def toxicity_scores(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every row; null and empty texts score like a text without a spelling."""
    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(_scorer(model), f"doc_id {doc_id}, score double")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score of every document. A third of the ids, by checksum, is held out of training."""
    documents = load(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_on(documents, load(spark, base_dir, "labels").where(~held_out))
    return toxicity_scores(documents, model).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )
