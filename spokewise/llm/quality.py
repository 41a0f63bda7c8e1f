"""Document quality by co-training: a classifier of contents and one of metadata teach each other.

One view of a document is its text: shares of letters, signs and capitals, word lengths, repeated
words, lines. The other is what its page says about it: source, declared language and length. Both
start from the labelled documents. In each round, each names the unlabelled documents that it is sure
of, and the other learns from them as well. Labelled documents kept aside then calibrate the two views
and weigh them against each other, so a view that knows little has little say.

All unlabelled documents are scored in each round, and what a view learns from is drawn from all that
the other is sure of, evenly over sources. Texts are measured once; rounds and scores read the measures.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm.arrow_words import NOT_BLANK, cut_words, slices, text_buffer

#: About so many labelled documents are learned from.
LABELLED = 10_000
ROUNDS = 3
#: In a round, a view learns from about so many good and as many bad documents of which the other is so sure.
TAUGHT, SURE = 1_000, 0.95
#: A language has a weight of its own once so many of the documents learned from declare it.
LANG_DOCS = 4
SIGNS = [ord(x) for x in ".,!?|*#$%&-:;/<>{}[]()=_\"'@"]


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[offsets]).astype(np.float64)


def content_features(texts: pa.Array) -> np.ndarray:
    """A row of measures for each text."""
    data, offsets = text_buffer(texts)
    words = cut_words(texts, NOT_BLANK)
    size, count = np.maximum(1, np.diff(offsets)), np.maximum(1, np.diff(words.first))
    upper, digit = (data >= 65) & (data <= 90), (data >= 48) & (data <= 57)
    letter = upper | ((data >= 97) & (data <= 122)) | (data >= 128)
    again = np.append(False, words.hash[1:] == words.hash[:-1])[: len(words.hash)]
    distinct = np.array([len(np.unique(words.hash[a:b])) for a, b in zip(words.first[:-1], words.first[1:], strict=True)])
    columns = [np.log1p(np.diff(offsets)), *(_sums(x, offsets) / size for x in (upper, digit, letter, data == 10))]
    columns += [np.sqrt(_sums(data == x, offsets) / size) for x in SIGNS]
    columns += [_sums(words.end - words.start, words.first) / count, _sums(again, words.first) / count, distinct / np.sqrt(count), distinct / count]
    return np.stack(columns, axis=1)


def numbered(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Each value's place in the sorted ``known``, from 1; 0 for others."""
    place = np.searchsorted(known, values)
    return np.where(np.append(known, 0)[place] == values, place + 1, 0) * (place < len(known))


class Rows:
    """Measures of some documents; a missing source or language is 0."""

    def __init__(self, rows: pa.Table | pa.RecordBatch):
        self.source, self.lang, self.length = (np.asarray(rows[c]) for c in ("source", "lang", "length"))
        self.content = np.frombuffer(b"".join(rows["content"].to_pylist()), np.float32).astype(np.float64).reshape(len(self.source), -1)


class Logistic:
    """Logistic regression with standardised inputs, fitted by Newton's method.

    With ``groups``, the first input numbers a row's group, from 1, and each group has a weight of its
    own; 0 is no group. No two groups share a row, so their weights are eliminated from each step and
    many groups cost little.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray, penalty: float = 1.0, groups: int = 0):
        self.own = np.zeros(groups + 1)
        group, x = self.parts(x)
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-6
        z = self.inputs(x)
        self.weights = np.zeros(z.shape[1])
        ridge = np.full(z.shape[1], penalty)
        ridge[-1] = 1e-6
        for _ in range(25):
            p = self.probability(z @ self.weights + self.own[group])
            spread = p * (1 - p) + 1e-9
            both = np.zeros((groups + 1, z.shape[1]))
            np.add.at(both, group, z * spread[:, None])
            size = np.bincount(group, spread, groups + 1) + penalty
            slope = np.bincount(group, y - p, groups + 1) - penalty * self.own
            both[0] = slope[0] = 0
            step = np.linalg.solve(
                (z.T * spread) @ z + np.diag(ridge) - both.T @ (both / size[:, None]), z.T @ (y - p) - ridge * self.weights - both.T @ (slope / size)
            )
            own_step = (slope - both @ step) / size
            self.weights += step
            self.own += own_step
            if max(np.abs(step).max(), np.abs(own_step).max()) < 1e-6:
                break

    def parts(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's group and its other inputs."""
        return (x[:, 0].astype(np.int64), x[:, 1:]) if len(self.own) > 1 else (np.zeros(len(x), np.int64), x)

    def inputs(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.clip((x - self.mean) / self.scale, -8, 8), np.ones(len(x))])

    @staticmethod
    def probability(logit: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))

    def logit(self, x: np.ndarray) -> np.ndarray:
        group, x = self.parts(x)
        return np.clip(self.inputs(x) @ self.weights + self.own[group], -30, 30)


class QualityModel:
    """The two views and what combines them."""

    def __init__(self, learned: list[pa.Table], aside: pa.Table):
        """``learned``: labelled rows for the content view and for the metadata view; ``aside``: those that calibrate both."""
        content, metadata = map(Rows, learned)
        self.sources = np.setdiff1d(metadata.source, [0])
        langs, documents = np.unique(metadata.lang, return_counts=True)
        self.langs = langs[(langs != 0) & (documents >= LANG_DOCS)]
        labels = [np.asarray(x["label"]) for x in (*learned, aside)]
        self.views = [Logistic(content.content, labels[0]), Logistic(self.metadata(metadata), labels[1], groups=len(self.sources))]
        logits = self.logits(Rows(aside))
        self.calibrated = [Logistic(logits[:, [i]], labels[2]) for i in range(2)]
        self.combined = Logistic(logits, labels[2])

    def metadata(self, rows: Rows) -> np.ndarray:
        """The source's number, an indicator for each language, and the declared length."""
        langs = numbered(rows.lang, self.langs)[:, None] == np.arange(1, len(self.langs) + 1)
        return np.column_stack([numbered(rows.source, self.sources), langs, rows.length])

    def logits(self, rows: Rows) -> np.ndarray:
        return np.stack([self.views[0].logit(rows.content), self.views[1].logit(self.metadata(rows))], axis=1)

    def scores(self, rows: Rows) -> list[np.ndarray]:
        """Calibrated probabilities of good quality: by content, by metadata, by both."""
        logits = self.logits(rows)
        found = [model.logit(logits[:, [i]]) for i, model in enumerate(self.calibrated)] + [self.combined.logit(logits)]
        return [Logistic.probability(x) for x in found]


MEASURES = "source long, lang long, length double, content binary"
MEASURED = ["source", "lang", "length", "content"]
SCORES = ["content_score", "metadata_score", "score"]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            content = pa.array([x.tobytes() for x in content_features(part["text"]).astype(np.float32)], pa.binary())
            yield pa.RecordBatch.from_arrays([*(part[c] for c in ("doc_id", "source", "lang", "length")), content], ["doc_id", *MEASURED])


def measure_documents(docs: DataFrame) -> DataFrame:
    """What scores depend on, for each of ``docs`` (``doc_id, text, source, lang, n_chars``).

    Missing texts are empty, other missing values say nothing. Store the result: it is read many times.
    """
    known = [F.coalesce(F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c).cast("string"))), F.lit(0).cast("long")).alias(c) for c in ("source", "lang")]
    length = F.log1p(F.greatest(F.lit(0), F.coalesce(F.col("n_chars").cast("long"), F.lit(0))).cast("double")).alias("length")
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *known, length).mapInArrow(_measure, f"doc_id long, {MEASURES}")


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                scores = [pa.array(x) for x in model.value.scores(Rows(batch))]
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("doc_id", *MEASURED)), *scores], ["doc_id", *MEASURED, *SCORES])

    return run


def _scored(measured: DataFrame, model: QualityModel) -> DataFrame:
    sent = measured.sparkSession.sparkContext.broadcast(model)
    return measured.select("doc_id", *MEASURED).mapInArrow(_score(sent), f"doc_id long, {MEASURES}, " + ", ".join(f"{c} double" for c in SCORES))


def _taught(unlabelled: DataFrame, model: QualityModel) -> list[pa.Table]:
    """Documents that one view is sure of, with its labels, for the content view and for the metadata view.

    Equal documents count once, and each source gives about as many as any other, as far as it has them.
    """
    taught_by = ["metadata_score", "content_score"]
    sure = [F.struct(F.lit(i).alias("view"), F.when(F.col(c) >= SURE, 1).when(F.col(c) <= 1 - SURE, 0).alias("label")) for i, c in enumerate(taught_by)]
    named = _scored(unlabelled, model).select(*MEASURED, F.inline(F.array(*sure))).where("label is not null").distinct()
    sizes = named.groupBy("view", "label", "source").agg(F.count(F.lit(1)).alias("documents"))
    sources = sizes.groupBy("view", "label").agg(F.count(F.lit(1)).alias("sources"))
    place = F.pmod(F.xxhash64(*MEASURED), F.lit(1_000_000_007)) / 1_000_000_007
    drawn = named.join(sizes.join(sources, ["view", "label"]), ["view", "label", "source"]).where(place * F.col("sources") * F.col("documents") < TAUGHT)
    rows = drawn.select("view", "label", *MEASURED).toArrow().sort_by([(c, "ascending") for c in ("label", *MEASURED)])
    return [rows.filter(pc.equal(rows["view"], i)).drop_columns("view") for i in range(2)]


def learn_quality(measured: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Co-train on documents from :func:`measure_documents` and ``labels`` (``doc_id, quality``: 1 good, 0 bad).

    Rows without a label count as unlabelled; where labels of a document differ, most decide, and good
    wins a tie. Of rows with the same labelled doc_id, one is learned from. Returns None unless both
    classes have at least eight labelled documents.
    """
    labels = labels.where("quality is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.round(F.avg("quality")).cast("int").alias("label"))
    share = LABELLED / max(1, labels.count())
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * share)
    one = measured.join(chosen, "doc_id").groupBy("doc_id", "label").agg(F.min(F.struct(*MEASURED)).alias("row"))
    known = one.select("doc_id", "label", "row.*").toArrow().sort_by("doc_id").drop_columns("doc_id")
    classes = [np.flatnonzero(np.asarray(known["label"]) == x) for x in (0, 1)]
    if min(map(len, classes)) < 8:
        return None
    aside = np.concatenate([x[::4] for x in classes])
    learned, aside = known.take(np.setdiff1d(np.arange(len(known)), aside)), known.take(aside)
    model = QualityModel([learned, learned], aside)
    unlabelled = measured.join(labels, "doc_id", "left_anti")
    for _ in range(ROUNDS):
        model = QualityModel([pa.concat_tables([learned, more.cast(learned.schema)]) for more in _taught(unlabelled, model)], aside)
    return model


def score_quality(measured: DataFrame, model: QualityModel | None, threshold: float = 0.5) -> DataFrame:
    """Score all documents from :func:`measure_documents`.

    Returns ``doc_id``, the calibrated ``content_score`` and ``metadata_score``, their combination
    ``score`` (probability of good quality) and ``kept`` (score at or above the threshold). Without a
    model all scores are null and every document is kept.
    """
    if model is None:
        return measured.select("doc_id", *[F.lit(None).cast("double").alias(c) for c in SCORES], F.lit(True).alias("kept"))
    return _scored(measured, model).select("doc_id", *SCORES, (F.col("score") >= threshold).alias("kept"))
