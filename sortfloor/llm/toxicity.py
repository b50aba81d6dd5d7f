"""Toxicity scores from weak supervision.

Many voters, each a word or the beginning of a word, say that a text is
toxic if it has them.  Some come from a word list, the others are found in
a sample of labelled texts.  A generative label model estimates how often
each voter fires in toxic and in clean texts, and how far voters only
repeat each other.  Its posterior labels then train a linear classifier over
a larger set of words, which scores every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sortfloor.llm.common import read_table, stored

#: Common insults, the word-list voters.
INSULTS = ("asshole", "bastard", "bitch", "clown", "cretin", "cunt", "disgusting", "dumb", "fool", "idiot", "imbecile",
           "loser", "moron", "pathetic", "scum", "slut", "stupid", "trash", "vermin", "whore", "worthless",
           "abschaum", "arschloch", "blödmann", "dummkopf", "hurensohn", "schlampe", "trottel",
           "abruti", "connard", "crétin", "débile", "ordure", "salaud", "salope",
           "cabrón", "escoria", "estúpido", "gilipollas", "imbécil", "inútil", "puta")

#: Beginnings of words, by their length, count as patterns too: ``idiot*`` is in a text that has a longer word which
#: begins with idiot, and ``idiot**`` in one that has several.
BEGINNINGS = (4, 5, 6, 7)

HELD_OUT = "crc32(cast(cast(doc_id AS string) AS binary)) % 5 = 0"

WORDS = re.compile(r"[^\W\d_]+")


def patterns(text: str | None) -> set[str]:
    """The lower-case words of a text and their beginnings."""
    found = set(WORDS.findall((text or "").lower()))
    words = list(found)
    for n in BEGINNINGS:
        once: set[str] = set()
        for word in words:
            if len(word) > n:
                start = f"{word[:n]}*"
                found.add(f"{start}*" if start in once else start)
                once.add(start)
    return found


def label_model(votes: np.ndarray, guess: np.ndarray, trust: float = 50.0, rounds: int = 50) -> np.ndarray:
    """How likely each row is toxic, by expectation-maximisation over voters that fire or abstain.

    ``guess`` is the first estimate of how often each voter is right and
    counts like ``trust`` rows.  That no voter fires is a vote as well, for a
    clean text.  Voters whose errors go together share one voter's weight.
    """
    silent = ~votes.any(axis=1, keepdims=True)
    fired = np.concatenate([votes, silent], axis=1).astype(np.float64)
    guess = np.append(guess, 0.05)
    right, toxic = guess, np.full(len(votes), 0.5)
    logit = lambda p: np.log(np.clip(p, 1e-3, 1 - 1e-3)) - np.log(1 - np.clip(p, 1e-3, 1 - 1e-3))
    left = fired - fired.mean(axis=0)
    for _ in range(rounds):
        spread = np.sqrt((left**2).sum(axis=0)) + 1e-9
        together = np.clip(left.T @ left / np.outer(spread, spread), 0, 1)
        weight = 1 / np.maximum(1, np.where(together > 0.7, together, 0).sum(axis=0))
        prior = logit(toxic.mean())
        new = 1 / (1 + np.exp(-np.clip(prior + fired @ (weight * (logit(right) - prior)), -30, 30)))
        right = (new @ fired + trust * guess) / (fired.sum(axis=0) + trust)
        # What a voter does beyond its rate in toxic and in clean texts.
        rates = [w @ fired / max(w.sum(), 1e-9) for w in (1 - new, new)]
        left = fired - (1 - new)[:, None] * rates[0] - new[:, None] * rates[1]
        done, toxic = np.abs(new - toxic).max() < 1e-4, new
        if done:
            break
    return toxic


def fit_linear(rows: np.ndarray, target: np.ndarray, ridge: float = 0.5, rounds: int = 25) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression on soft labels, by Newton steps."""
    design = np.concatenate([rows.astype(np.float64), np.ones((len(rows), 1))], axis=1)
    penalty = np.full(design.shape[1], ridge)
    penalty[-1] = 1e-6
    beta = np.zeros(design.shape[1])
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (target - guess) - penalty * beta
        step = np.linalg.solve((design * (guess * (1 - guess) + 1e-6)[:, None]).T @ design + np.diag(penalty), slope)
        beta += step
        if np.abs(step).max() < 1e-4:
            break
    return beta[:-1], float(beta[-1])


@dataclass
class ToxicityModel:
    """A weight for each pattern, and an intercept."""

    weights: dict[str, float]
    intercept: float

    def score(self, text: str | None) -> float:
        total = self.intercept + sum(self.weights.get(p, 0.0) for p in patterns(text))
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def train(docs: DataFrame, labels: DataFrame, sample: int = 3000, voters: int = 200, features: int = 600) -> ToxicityModel:
    """Fit a model on at most ``sample`` toxic and as many clean rows of ``labels`` (``doc_id``, ``toxic``).

    The rows are chosen by a hash of their id.  Labels help to find voters
    and tell how common toxic texts are; what the classifier learns are the
    label model's posteriors.
    """
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    few = known.where("false")
    for label in (0, 1):
        few = few.union(known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def occurring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([sorted(patterns(t)) for t in batch.column(0).to_pylist()], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([found, batch.column(1)], names=["patterns", "toxic"])

    rows = stored(docs.select("doc_id", "text").join(F.broadcast(few), "doc_id").select("text", "toxic")
                  .mapInArrow(occurring, "patterns array<string>, toxic int"), "labelled-patterns")
    toxic, clean = F.sum("toxic"), F.sum(1 - F.col("toxic"))
    taken = {label: min(n, sample) for label, n in counts.items()}
    odds = F.log((toxic + 0.5) / (clean + 0.5) * ((taken.get(0, 0) + 1) / (taken.get(1, 0) + 1)))
    table = rows.select(F.explode("patterns").alias("pattern"), "toxic").groupBy("pattern").agg(
        toxic.alias("toxic"), clean.alias("clean"), odds.alias("odds"))
    often = table.where("toxic + clean >= 5")
    telling = [r["pattern"] for r in often.orderBy(F.desc(F.abs("odds") * F.sqrt(F.col("toxic") + F.col("clean"))), "pattern").limit(features).collect()]
    firing = {r["pattern"]: (r["toxic"] + 1) / (r["toxic"] + r["clean"] + 2) for r in
              often.where("toxic >= 8 * clean").orderBy(F.desc("toxic"), "pattern").limit(voters).collect()}
    voting = dict.fromkeys(INSULTS, 0.8) | firing
    columns = sorted({*telling, *voting})
    place = {p: i for i, p in enumerate(columns)}
    wanted = F.array_intersect("patterns", F.array(*map(F.lit, columns)))
    found = rows.select(wanted.alias("patterns")).toArrow()["patterns"].to_pylist()
    present = np.zeros((len(found), len(columns)), dtype=bool)
    for i, row in enumerate(found):
        present[i, [place[p] for p in row]] = True
    if not len(present):
        return ToxicityModel({}, -5.0)
    posterior = label_model(present[:, [place[p] for p in voting]], np.array([*voting.values()]))
    weights, intercept = fit_linear(present, posterior)
    if len(counts) == 2:  # the sample has more toxic rows than the table
        intercept += float(np.log(counts[1] / counts[0]) - np.log(taken[1] / taken[0]))
    return ToxicityModel({p: float(w) for p, w in zip(columns, weights)}, intercept)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; a null text scores like an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(each, "doc_id long, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the four fifths of the labels that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(f"NOT ({HELD_OUT})")
    return score(docs, train(docs, labels)).selectExpr(
        "doc_id", f"{HELD_OUT} AS held_out", "score", "cast(score >= 0.5 AS int) AS predicted")
