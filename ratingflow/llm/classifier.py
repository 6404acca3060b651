"""A quality classifier trained on weak labels.

Several simple labellers look at every document, and each votes for keeping it, against it,
or not at all; people's labels of some documents are one more labeller. Expectation
maximisation over how often each combination of votes occurs estimates how far each labeller
can be trusted, without knowing the truth, and gives every combination a probability that the
document should go. These probabilities train a linear scorer on hashed words and word
beginnings, which then judges all documents, also those on which no labeller voted.

Defined results: a text without words has no features and gets the scorer's base rate; rows
that repeat an id are judged one by one; without documents the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.llm.texts import Texts, mix, plain_words, slices
from ratingflow.workspace import run_dir, write_table

# Words that insult a reader; one may be a quotation, several rarely are.
INSULTS = [
    "clown", "disgusting", "dumb", "fool", "garbage", "idiot", "idiots", "imbecile", "jerk", "loser", "losers", "moron",
    "morons", "pathetic", "scum", "stupid", "trash", "ugly", "vermin", "worthless",
]
LABELLERS = ["symbols", "shouting", "repetition", "insults", "people"]
GO, STAY, NONE = 1, 0, 2

# The scorer is fitted on at most about this many documents, chosen by a hash of their ids.
TRAINING_DOCUMENTS = 8_000
FEATURE_BITS = 18
BEGINNINGS = (5, 6, 7)  # bytes of a word
THRESHOLD = 0.5


def raw_and_plain(column: pa.Array) -> Iterator[tuple[Texts, Texts]]:
    """Slices of the column as they are, and the same texts in lower case without punctuation."""
    done = 0
    for raw in slices(column):
        (plain,) = plain_words(column.slice(done, len(raw)), limit=1 << 62)
        yield raw, plain
        done += len(raw)


def _per_text(texts: Texts, marks: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(marks)])[texts.bounds])


_SYMBOL = np.isin(np.arange(256), [*b"#*$%&|<>"])
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_LETTER = _UPPER | np.isin(np.arange(256), np.arange(97, 123))


def distinct_words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text number and word number of the first occurrence of every word in every text."""
    doc = np.repeat(np.arange(len(texts)), np.diff(texts.first_word))
    _, first = np.unique(mix(texts.word_hashes + mix(doc.astype(np.uint64) + np.uint64(1))), return_index=True)
    return doc[first], first


def votes(raw: Texts, plain: Texts) -> np.ndarray:
    """One column of votes per labeller but the last, one row per text."""
    words = np.maximum(np.diff(plain.first_word), 1)
    doc, first = distinct_words(plain)
    (insults,) = plain_words(pa.array([" ".join(INSULTS)]))
    insulting = np.bincount(doc[np.isin(plain.word_hashes[first], insults.word_hashes)], minlength=len(raw))
    distinct = np.bincount(doc, minlength=len(raw))
    symbols = _per_text(raw, _SYMBOL[raw.data]) / words
    upper = _per_text(raw, _UPPER[raw.data]) / np.maximum(_per_text(raw, _LETTER[raw.data]), 1)
    out = np.full((len(raw), len(LABELLERS) - 1), NONE)
    for i, (value, stay, go) in enumerate([(symbols, 0.02, 0.1), (upper, 0.1, 0.3), (-distinct / words, -0.5, -0.3), (insulting, -1, 2)]):
        out[value <= stay, i] = STAY
        out[value >= go, i] = GO
    out[np.diff(plain.first_word) == 0] = NONE
    return out


def features(raw: Texts, plain: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hashed feature of each distinct word, its beginnings, and each vote."""
    doc, first = distinct_words(plain)
    starts, ends = (spans[first] for spans in plain.word_spans)
    codes = [plain.word_hashes[first]]
    codes += [mix(plain.byte_hash(starts, np.minimum(ends, starts + n)) + np.uint64(n << 32)) for n in BEGINNINGS]
    cast = votes(raw, plain)
    voter, vote = np.nonzero(cast == GO)
    codes.append(mix(vote.astype(np.uint64) + np.uint64(1 << 50)))
    docs = np.concatenate([np.tile(doc, len(BEGINNINGS) + 1), voter])
    return docs, (np.concatenate(codes) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Probability of GO for each pattern of votes, and P(vote | truth) as [labeller, truth, vote].

    Starts from the majority of the votes cast, which says which of the two classes is which.
    """
    go, stay = (patterns == GO).sum(axis=1), (patterns == STAY).sum(axis=1)
    posterior = np.where(go > 0, 0.5 + 0.5 * go / np.maximum(go + stay / 4, 1), 0.05)
    posterior = np.clip(posterior, 0.05, 0.95)
    for _ in range(rounds):
        weight = np.stack([counts * (1 - posterior), counts * posterior])  # [truth, pattern]
        prior = (weight.sum(axis=1) + 1) / (counts.sum() + 2)
        rates = np.stack([[(weight * (patterns[:, i] == v)).sum(axis=1) for v in (STAY, GO, NONE)] for i in range(patterns.shape[1])])
        rates = rates.transpose(0, 2, 1) + 0.5
        rates /= rates.sum(axis=2, keepdims=True)
        log = np.log(prior)[:, None] + sum(np.log(rates[i][:, patterns[:, i]]) for i in range(patterns.shape[1]))
        posterior = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
    return posterior, rates


def train(doc: np.ndarray, feature: np.ndarray, target: np.ndarray, rounds: int = 180) -> np.ndarray:
    """Weights of a logistic scorer (the last one is the base rate), by Adam with an L1 penalty."""
    rate, shrink = 0.1, 3e-4
    size = 1 << FEATURE_BITS
    weights, mean, square = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, rounds + 1):
        score = np.bincount(doc, weights[feature], len(target)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(score, -50, 50))) - target) / len(target)
        slope = np.append(np.bincount(feature, error[doc], size), error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = rate / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        weights -= move * mean / (1 - 0.9**step)
        weights[:-1] = np.sign(weights[:-1]) * np.maximum(np.abs(weights[:-1]) - move[:-1] * shrink, 0)
    return weights


def _cast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) to (id, votes), the votes as digits of a number."""
    for batch in batches:
        cast = [votes(raw, plain) for raw, plain in raw_and_plain(batch.column(1))]
        code = np.concatenate([np.zeros((0, len(LABELLERS) - 1), int), *cast]) @ 3 ** np.arange(len(LABELLERS) - 1)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(code.astype(np.int32))], ["id", "votes"])


def fit(docs: DataFrame, people: DataFrame | None = None, doc_id: str = "doc_id", text: str = "text") -> np.ndarray:
    """Train the scorer on ``docs``. ``people`` may hold labels (id, go) for some of them.

    The driver gets a count per combination of votes and the texts of the training documents.
    """
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    cast = docs.mapInArrow(_cast, f"id {kind}, votes int")
    told = F.lit(None).cast("boolean") if people is None else F.col("go")
    cast = cast if people is None else cast.join(people.select("id", "go").where("go IS NOT NULL"), "id", "left")
    cast = cast.select("id", "votes", F.coalesce(told.cast("int"), F.lit(NONE)).alias("told"))
    cast = write_table(cast, run_dir(docs.sparkSession, "votes"))

    found = cast.groupBy("votes", "told").count().collect()
    if not found:
        return np.zeros((1 << FEATURE_BITS) + 1)
    patterns = np.array([[r.votes // 3**i % 3 for i in range(len(LABELLERS) - 1)] + [r.told] for r in found])
    posterior, _ = estimate(patterns, np.array([r["count"] for r in found], float))
    target = {(r.votes, r.told): float(p) for r, p in zip(found, posterior)}

    # Where people have looked, the posterior is firmest.
    pool = cast.where(F.col("told") != NONE) if any(r.told != NONE for r in found) else cast
    chosen = pool.where("id IS NOT NULL").orderBy(F.xxhash64("id"), "id").limit(TRAINING_DOCUMENTS).collect()
    chosen = docs.sparkSession.createDataFrame(
        [(r.id, target[r.votes, r.told]) for r in chosen], f"id {kind}, target double"
    )
    sample = docs.join(F.broadcast(chosen), "id").orderBy("id", "text").toArrow()
    doc, feature, done = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], 0
    for chunk in sample["text"].chunks:
        for raw, plain in raw_and_plain(chunk):
            of, code = features(raw, plain)
            doc.append(of + done)
            feature.append(code)
            done += len(raw)
    return train(np.concatenate(doc), np.concatenate(feature), sample["target"].to_numpy())


def judge(docs: DataFrame, weights: np.ndarray, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, go_probability, kept) for every document."""
    scorer = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = scorer.value
        for batch in batches:
            scores = [np.zeros(0)]
            for raw, plain in raw_and_plain(batch.column(1)):
                doc, feature = features(raw, plain)
                scores.append(np.bincount(doc, weights[feature], len(raw)) + weights[-1])
            chance = 1 / (1 + np.exp(-np.clip(np.concatenate(scores), -50, 50)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(chance), pa.array(chance < THRESHOLD)], [doc_id, "go_probability", "kept"]
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(score, f"{doc_id} {kind}, go_probability double, kept boolean")


def people_labels(labels: DataFrame) -> DataFrame:
    """Documents that people found toxic or of low quality should go."""
    return labels.select(F.col("doc_id").alias("id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("go"))


def classified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being toxic or of low quality, and whether to keep it."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    return judge(docs, fit(docs, people_labels(labels)))
