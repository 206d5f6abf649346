"""Toxic passages and document scores from a linear-chain conditional random field.

Documents are labelled, words are not. So words and word beginnings that occur far more often in
toxic documents than in others become evidence, and the words of toxic documents with strong
evidence are the labelled tokens. On these a two-state chain is trained. Its forward-backward
marginals say how likely each word is offensive; a document's score is a logistic function of
its most likely words.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.llm.common import checkpointed, read_documents

WORD = re.compile(r"[^\W\d_]+")
PREFIXES = (4, 5, 6)
# Labelled rows that are learned from, at most, by label.
SAMPLE_ROWS = {1: 4000, 0: 6000}
MIN_TOXIC_DOCS = 3
# Evidence is a cautious log odds: the estimate less so many standard errors.
CAUTION = 2.5
LEVELS = 8  # of evidence, each half a unit of log odds; 0 is a neutral word
TOXIC_LEVEL = 2  # from which a word of a toxic document is labelled offensive
SENTENCE_WORDS = 24  # longer sentences are learned from in parts of this length
MAX_WORDS_KNOWN = 500_000
MAX_WEIGHT = 12.0
STEP = 0.1  # by which a weight changes at a time

TOXICITY = "score double, spans array<struct<start int, stop int, probability double>>"


def units(word: str) -> list[str]:
    """What a word is known by: itself and its beginnings."""
    return [word, *(f"{word[:size]}*" for size in PREFIXES if len(word) >= size)]


@dataclass
class Tagger:
    """Evidence of words, weights of the chain and of the document score."""

    evidence: dict[str, int]  # unit -> level
    emission: np.ndarray  # level -> log weight of the offensive state
    transition: np.ndarray  # 2 x 2 log weights
    document: np.ndarray  # of a constant, the two most likely words and their number

    def level(self, word: str) -> int:
        return max((self.evidence.get(unit, 0) for unit in units(word)), default=0)


def marginals(tagger: Tagger, levels: list[int]) -> list[tuple[int, float]]:
    """Position and probability of being offensive for each word that isn't neutral.

    Runs of neutral words between them all apply one matrix, whose powers come from its
    eigenvalues, so the result is that of the whole chain.
    """
    at = [i for i, level in enumerate(levels) if level]
    if not at:
        return []
    weights = np.exp(tagger.emission)
    step = np.exp(tagger.transition)
    neutral = step * np.array([1.0, weights[0]])
    values, vectors = np.linalg.eig(neutral)
    inverse, top = np.linalg.inv(vectors), np.abs(values).max()

    def passed(count: int) -> np.ndarray:
        return (vectors * (values / top) ** count) @ inverse

    def scaled(vector: np.ndarray) -> np.ndarray:
        return vector / vector.sum()

    forward, before = [], -1
    state = np.ones(2)
    for i in at:
        gap = i - before - 1
        if before < 0 and gap:  # the first word has no transition into it
            state = np.array([1.0, weights[0]]) @ passed(gap - 1)
        elif gap:
            state = state @ passed(gap)
        into = state @ step if i else state
        state = scaled(into * np.array([1.0, weights[levels[i]]]))
        forward.append(state)
        before = i
    backward, after, found = np.ones(2), len(levels), []
    for i, ahead in zip(reversed(at), reversed(forward)):
        if after == len(levels):
            backward = passed(after - i - 1) @ np.ones(2)
        else:
            next_word = np.array([1.0, weights[levels[after]]]) * backward
            backward = passed(after - i - 1) @ (step @ next_word)
        backward = scaled(backward)
        found.append((i, float(scaled(ahead * backward)[1])))
        after = i
    return found[::-1]


def document_features(probabilities: list[float]) -> list[float]:
    """A constant, the two highest probabilities and the expected number of offensive words."""
    first, second = sorted([0.0, 0.0, *probabilities])[:-3:-1]
    return [1.0, first, second, math.log1p(sum(probabilities))]


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression, by Newton steps."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (labels - p) - ridge * weights
        curve = (features * (p * (1 - p))[:, None]).T @ features + ridge * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def fit_chain(levels: np.ndarray, labels: np.ndarray, times: np.ndarray,
              steps: int = 150) -> tuple:
    """Emission and transition weights that make the labels of padded sentences most likely.

    ``levels`` has a sentence per row, padded with -1; ``labels`` is 1 for offensive words;
    ``times`` says how often the sentence occurs. The slope is the labels' counts less those
    expected under forward-backward marginals.
    """
    real = levels >= 0
    emission, transition = np.zeros(LEVELS + 1), np.zeros((2, 2))
    kinds = np.where(real, levels, 0)
    both = real[:, 1:]
    pair = labels[:, :-1] * 2 + labels[:, 1:]
    weight = np.broadcast_to(times[:, None], levels.shape)
    seen_pairs = np.array([times @ (both & (pair == k)).sum(axis=1) for k in range(4)])
    seen_pairs = seen_pairs.reshape(2, 2)
    seen = np.bincount(kinds[real], (labels * weight)[real], LEVELS + 1)
    total = weight[real].sum()
    # Offensive words are rare, so each weight has its own measure of how far a step goes: the
    # usual size of its slope (Adam).
    weights = np.zeros(emission.size + transition.size)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for turn in range(1, steps + 1):
        local = np.stack([np.ones(kinds.shape), np.exp(emission)[kinds]], axis=2)
        local[~real] = 1
        step = np.exp(transition)
        ahead, behind = np.empty_like(local), np.empty_like(local)
        ahead[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, levels.shape[1]):
            state = np.where(real[:, t, None], (ahead[:, t - 1] @ step) * local[:, t],
                             ahead[:, t - 1])
            ahead[:, t] = state / state.sum(axis=1, keepdims=True)
        behind[:, -1] = 1
        for t in range(levels.shape[1] - 2, -1, -1):
            state = np.where(real[:, t + 1, None], (local[:, t + 1] * behind[:, t + 1]) @ step.T,
                             behind[:, t + 1])
            behind[:, t] = state / state.sum(axis=1, keepdims=True)
        odds = ahead * behind
        odds /= odds.sum(axis=2, keepdims=True)
        joint = (ahead[:, :-1, :, None] * step * (local[:, 1:] * behind[:, 1:])[:, :, None, :])
        joint /= joint.sum(axis=(2, 3), keepdims=True)
        slope_e = (seen - np.bincount(kinds[real], (odds[..., 1] * weight)[real],
                                      LEVELS + 1)) / total
        slope_t = (seen_pairs - np.einsum("i,itab->ab", times, joint * both[..., None, None])) / total
        slope = np.concatenate([slope_e, slope_t.ravel()]) - 1e-7 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        step_size = STEP * (mean / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.99 ** turn)) + 1e-9)
        # Labels that the evidence settles would otherwise drive the weights without end.
        weights = np.clip(weights + step_size, -MAX_WEIGHT, MAX_WEIGHT)
        emission, transition = weights[:LEVELS + 1], weights[LEVELS + 1:].reshape(2, 2)
    return emission, transition


def _word_evidence(sample: DataFrame) -> dict[str, int]:
    """Levels of the words and beginnings that speak for a toxic document."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                words = set(WORD.findall(text.lower()))
                counts[toxic].update({unit for word in words for unit in units(word)})
            for toxic, found in counts.items():
                yield pa.RecordBatch.from_pydict({
                    "unit": pa.array(found.keys(), pa.string()),
                    "toxic": pa.array([toxic] * len(found), pa.int32()),
                    "docs": pa.array(found.values(), pa.int64())})

    rows = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    toxic, clean = (F.coalesce(F.sum(F.when(F.col("toxic") == label, F.col("docs"))), F.lit(0))
                    + 0.5 for label in (1, 0))
    counts = sample.select("text", "toxic").mapInArrow(
        counted, "unit string, toxic int, docs long").groupBy("unit").agg(
        toxic.alias("toxic"), clean.alias("clean"))
    odds = (F.log(F.col("toxic") / (rows.get(1, 0) + 1)) - F.log(F.col("clean") / (rows.get(0, 0) + 1))
            - CAUTION * F.sqrt(1 / F.col("toxic") + 1 / F.col("clean")))
    strong = counts.where(F.col("toxic") > MIN_TOXIC_DOCS).select(
        "unit", F.least(F.floor(odds * 2), F.lit(LEVELS)).cast("int").alias("level"))
    # Bounded by the words of the sample.
    return {row["unit"]: row["level"] for row in strong.where("level > 0").collect()}


def fit_tagger(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
               text_col: str = "text") -> Tagger:
    """Learn from ``labels`` (id, toxic 0 or 1), at most ``SAMPLE_ROWS`` rows of each label.

    Rows are chosen by a hash of their id. Labels without a text or with another value are left
    out. Without toxic or other rows, every text later scores alike.
    """
    chosen = [labels.where((F.col("toxic") == label) & F.col(id_col).isNotNull()).select(
        id_col, F.col("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64(id_col)).limit(rows)
        for label, rows in SAMPLE_ROWS.items()]
    sample = checkpointed(docs.select(id_col, F.col(text_col).alias("text")).where(
        "text IS NOT NULL").join(F.broadcast(chosen[0].union(chosen[1])), id_col))
    tagger = Tagger(_word_evidence(sample), np.zeros(LEVELS + 1), np.zeros((2, 2)), np.zeros(4))

    def sentences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The evidence in all sentences, each kind of sentence with how often it occurs."""
        for batch in batches:
            found = Counter()
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                for part in re.split(r"[.\n]", text.lower()):
                    levels = bytes([tagger.level(word) for word in WORD.findall(part)])
                    found.update((toxic, levels[at:at + SENTENCE_WORDS])
                                 for at in range(0, len(levels), SENTENCE_WORDS))
            yield pa.RecordBatch.from_pydict({
                "toxic": pa.array([toxic for toxic, _ in found], pa.int32()),
                "levels": pa.array([levels for _, levels in found], pa.binary()),
                "times": pa.array(found.values(), pa.int64())})

    # Most words are neutral, so few sentences differ in their evidence.
    parts = sample.select("text", "toxic").mapInArrow(
        sentences, "toxic int, levels binary, times long").groupBy("toxic", "levels").agg(
        F.sum("times").alias("times")).collect()
    if {row["toxic"] for row in parts} != {0, 1}:
        return tagger
    levels = np.full((len(parts), SENTENCE_WORDS), -1)
    for at, row in enumerate(parts):
        levels[at, :len(row["levels"])] = list(row["levels"])
    offensive = (levels >= TOXIC_LEVEL) & np.array([row["toxic"] for row in parts], bool)[:, None]
    tagger.emission, tagger.transition = fit_chain(
        levels, offensive.astype(np.int64), np.array([row["times"] for row in parts]))
    scored = with_toxicity(sample, tagger, into="toxicity", features=True).select(
        "toxic", "toxicity").collect()
    tagger.document = fit_logistic(np.array([row["toxicity"] for row in scored]),
                                   np.array([row["toxic"] for row in scored]))
    return tagger


def with_toxicity(docs: DataFrame, tagger: Tagger, text_col: str = "text",
                  into: str = "toxicity", features: bool = False) -> DataFrame:
    """Add the struct ``into``: a score from 0 to 1 and the offensive spans of each text.

    A span is a word (start and stop in code points) that is more likely offensive than not. A
    null counts as an empty text, which scores like any without offensive words. With
    ``features`` the column has what the document score is computed from instead.
    """

    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, int] = {}
        for texts in batches:
            rows = []
            for text in texts:
                text = text.as_py() or ""
                words = WORD.findall(text)
                for word in set(words).difference(known):
                    known[word] = tagger.level(word.lower())
                found = marginals(tagger, [known[word] for word in words])
                row = document_features([p for _, p in found])
                if not features:
                    likely = {at: p for at, p in found if p > 0.5}
                    spans = [{"start": match.start(), "stop": match.end(), "probability": likely[at]}
                             for at, match in enumerate(WORD.finditer(text)) if at in likely
                             ] if likely else []
                    row = {"score": 1 / (1 + math.exp(-float(np.dot(row, tagger.document)))),
                           "spans": spans}
                rows.append(row)
                if len(known) > MAX_WORDS_KNOWN:
                    known.clear()
            span = pa.struct([("start", pa.int32()), ("stop", pa.int32()),
                              ("probability", pa.float64())])
            yield pa.array(rows, pa.list_(pa.float64()) if features else pa.struct(
                [("score", pa.float64()), ("spans", pa.list_(span))]))

    score = F.arrow_udf(scored, "array<double>" if features else TOXICITY,
                        F.ArrowUDFType.SCALAR_ITER).asNondeterministic()
    return docs.withColumn(into, score(F.col(text_col)))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out from learning."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out)
    scored = with_toxicity(docs, fit_tagger(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "toxicity.score",
                         (F.col("toxicity.score") >= 0.3).cast("int").alias("predicted"),
                         "toxicity.spans")
