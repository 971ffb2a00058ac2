"""A toxicity classifier that does not hold the mention of a group against a text.

The classifier is a logistic regression on words and word beginnings. Besides fitting
the labels, it is penalised for every change of score when an identity term in a
sentence of the training texts is swapped for another one. Terms that merely occur
more often in toxic texts so lose their weight, and neutral mentions stay neutral.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Identity terms by kind; a term is swapped for the others of its kind.
IDENTITY_TERMS: tuple[tuple[str, ...], ...] = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrant", "refugee", "foreigner", "native"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("deaf", "blind", "disabled", "autistic"),
    ("old", "young", "elderly", "teenage"),
)
WORD = re.compile(r"\w+")
SENTENCE_END = re.compile(r"[.!?\n]+")
#: Lengths of the word beginnings that are features, besides whole words.
BEGINNINGS = (3, 4, 5)


def word_features(word: str) -> list[int]:
    """Signed 64-bit names of a word's features: the word itself and its beginnings."""
    names = [word, *(f"{word[:n]}-" for n in BEGINNINGS if len(word) >= n)]
    return [xxhash.xxh64_intdigest(name) - (1 << 63) for name in names]


def text_features(text: str) -> set[int]:
    """The features that occur in a text."""
    return {f for word in set(WORD.findall(text.lower())) for f in word_features(word)}


def swapped_sentences(text: str, terms: Sequence[Sequence[str]] = IDENTITY_TERMS) -> list[tuple[str, str]]:
    """Every sentence that has an identity term, with the same sentence after the term's swap for the next of its kind."""
    others = {term: kind[(at + 1) % len(kind)] for kind in terms for at, term in enumerate(kind)}
    pairs = []
    for sentence in SENTENCE_END.split(text.lower()):
        swapped = WORD.sub(lambda m: others.get(m[0], m[0]), sentence)
        if swapped != sentence:
            pairs.append((sentence, swapped))
    return pairs


def fit_weights(
    examples: Sequence[tuple[set[int] | np.ndarray, int, list[tuple[set[int], set[int]]]]],
    least_texts: int = 3,
    least_distance: float = 4.0,
    most_features: int = 20_000,
    penalty: float = 10.0,
    decay: float = 1e-4,
    steps: int = 300,
) -> dict[int, float]:
    """Fit the regression; feature 0 is the intercept.

    An example has its features, its label and, for every swap, the features before and
    after it. Features take part if they are in at least ``least_texts`` examples and their
    share of toxic ones lies ``least_distance`` standard errors off the overall share, which
    chance hardly reaches; of more than ``most_features``, the furthest do. Features of swapped
    terms always take part. ``penalty`` weighs the mean squared change of score over all swaps.
    """
    labels = np.array([label for _, label, _ in examples], float)
    if not len(labels) or labels.min() == labels.max():
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        return {0: float(np.log(share / (1 - share)))}
    sizes = np.array([len(features) for features, _, _ in examples])
    flat = np.concatenate([np.fromiter(features, np.int64, len(features)) for features, _, _ in examples])
    names, counts = np.unique(flat, return_counts=True)
    # Looked up, for ``return_inverse`` needs several more arrays as large as the sample.
    column = np.searchsorted(names, flat)
    del flat
    row = np.repeat(np.arange(len(labels), dtype=np.int32), sizes)
    toxic = np.bincount(column, labels[row], len(names))
    share = labels.mean()
    # How far the label's share among a feature's texts lies from the overall share, in standard errors.
    distance = np.abs(toxic - counts * share) / np.sqrt(counts * share * (1 - share))
    swaps = [swap for _, _, pairs in examples for swap in pairs]
    swapped = np.isin(names, np.fromiter((f for a, b in swaps for f in a ^ b), np.int64))
    distance[((counts < least_texts) | (distance < least_distance)) & ~swapped] = -1
    distance[swapped] = np.inf
    chosen = np.argsort(-distance, kind="stable")[:most_features]
    chosen = np.sort(chosen[distance[chosen] >= 0])
    place = np.full(len(names), -1)
    place[chosen] = np.arange(len(chosen))
    used = place[column] >= 0
    row, column, names = row[used], place[column[used]], names[chosen]

    at = {int(name): k for k, name in enumerate(names)}
    moves = [(k, at[f], sign) for k, (a, b) in enumerate(swaps) for fs, sign in ((a - b, 1.0), (b - a, -1.0)) for f in fs if f in at]
    move_row, move_column, move_sign = (np.array(x) for x in zip(*moves, strict=True)) if moves else (np.zeros(0, int),) * 3

    # Adam on the whole sample.
    weights, intercept = np.zeros(len(names)), 0.0
    mean, square = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    for step in range(1, steps + 1):
        score = intercept + np.bincount(row, weights[column], len(labels))
        error = (1 / (1 + np.exp(-np.clip(score, -50, 50))) - labels) / len(labels)
        slope = np.bincount(column, error[row], len(names)) + decay * weights
        if moves:
            change = np.bincount(move_row, weights[move_column] * move_sign, len(swaps))
            slope += 2 * penalty / len(swaps) * np.bincount(move_column, change[move_row] * move_sign, len(names))
        slope = np.append(slope, error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        weights, intercept = weights - move[:-1], intercept - move[-1]
    return {0: float(intercept)} | {int(n): float(w) for n, w in zip(names, weights, strict=True) if w}


def read_examples(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, int, list[tuple[set[int], set[int]]]]]:
    """The examples of a batch of ``label, features, swaps``; features stay in the batch's own memory."""
    labels, features, swaps = batch.columns
    for label, numbers, pairs in zip(labels, features, swaps, strict=True):
        yield numbers.values.to_numpy(), label.as_py(), [(set(a), set(b)) for a, b in pairs.as_py()]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    most_examples: int = 10_000,
    terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> dict[int, float]:
    """Learn feature weights from a bounded sample of labelled rows.

    At most ``most_examples`` labels take part, chosen by a hash of their id. Features are
    computed where the texts are; one task fits the sample, and only the weights reach the
    driver. Null labels and ids are ignored, null texts count as empty, and a repeated id
    counts as often as it is there. Without usable labels, every text gets the score 0.5.
    """
    sample = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .where("id is not null and label is not null")
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(most_examples)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(1).to_pylist():
                swaps = [(text_features(a), text_features(b)) for a, b in swapped_sentences(text, terms)]
                found.append((list(text_features(text)), [[list(a - b), list(b - a)] for a, b in swaps]))
            columns = [pa.array([f[0] for f in found], pa.list_(pa.int64()))]
            columns.append(pa.array([f[1] for f in found], pa.list_(pa.list_(pa.list_(pa.int64())))))
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["label", "features", "swaps"])

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = fit_weights([example for batch in batches for example in read_examples(batch)])
        columns = [pa.array(weights.keys(), pa.int64()), pa.array(weights.values(), pa.float64())]
        yield pa.RecordBatch.from_arrays(columns, ["feature", "weight"])

    examples = (
        texts.join(F.broadcast(sample), "id")
        .select("label", "text")
        .mapInArrow(described, "label int, features array<bigint>, swaps array<array<array<bigint>>>")
    )
    model = examples.repartition(1).mapInArrow(fitted, "feature bigint, weight double").toArrow()
    return dict(zip(model["feature"].to_pylist(), model["weight"].to_pylist(), strict=True)) or {0: 0.0}


def score_toxicity(
    docs: DataFrame, weights: dict[int, float], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is likelier toxic) of every row, from its whole text alone.

    A null text counts as empty; empty texts get the score that the intercept gives.
    Repeated rows give repeated results; other columns are ignored, whatever their names.
    """
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = model.value
        known: dict[str, tuple[int, ...]] = {}
        for batch in batches:
            scores = []
            for text in batch.column(1):
                present: set[int] = {0}
                for word in set(WORD.findall(text.as_py().lower())):
                    features = known.get(word)
                    if features is None:
                        if len(known) > 500_000:
                            known.clear()
                        features = known[word] = tuple(f for f in word_features(word) if f in weight)
                    if features:
                        present.update(features)
                scores.append(sum(weight[f] for f in sorted(present)))
            score = 1 / (1 + np.exp(-np.clip(scores, -50, 50)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], ["doc_id", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scored, f"doc_id {kind}, score double")


def is_held_out(id_col: str = "doc_id"):
    """Whether a row is kept from training: a fifth of all ids, by their checksum."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents by a classifier that never saw the labels of the held-out fifth.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.5 on).
    """
    weights = fit_toxicity(docs, labels.where(~is_held_out()))
    return score_toxicity(docs, weights).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep the documents with a score below 0.5, with all their columns.

    Rows without an id are judged together: they stay only if none of them is toxic.
    """
    weights = fit_toxicity(docs, labels.where(~is_held_out()), id_col, text_col)
    toxic = score_toxicity(docs, weights, id_col, text_col).where("score >= 0.5")
    toxic = toxic.select(F.col("doc_id").alias("toxic_id")).distinct().alias("toxic")
    same = F.col(f"docs.{id_col}").eqNullSafe(F.col("toxic.toxic_id"))
    return docs.alias("docs").join(toxic, same, "left_anti").select("docs.*")
