"""Toxic spans and scores from a linear-chain conditional random field.

Documents are labelled, words are not.  Words and word beginnings that occur in
toxic documents far more often than chance allows, and hardly elsewhere, give
labels to the words of a bounded sample; on those the field is trained.  Forward-backward gives every word of every document its probability
of being offensive in context; the probabilities make the document's score, and
runs of likely words its offending spans.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.columns import named, packed, unpacked, with_columns
from recordflow.llm.text_hashes import Block, Words, blocks, mixed_bits, stretch_hashes, words
from recordflow.sources.tables import read_table

#: Per label, most documents that the field is trained on and most characters of each.
#: Clean texts show which words are harmless, and any stretch of them does.
TRAINING = {1: (500, 8000), 0: (3000, 2000)}
#: Most chains with, and about as many without an offence that it is trained on.
TRAINING_CHAINS = 3500
THRESHOLD = 0.3
#: Words in one chain; a longer text is several chains.
CHAIN = 64
BEGINNINGS = (4, 5, 6)
SLOT_BITS = 20
#: Probability from which a word counts as evidence, and as part of a span.
EVIDENCE, OFFENSIVE = 0.25, 0.5


def word_features(found: Words) -> list[np.ndarray]:
    """Per word, hashes of its features: the word, its beginnings of 4 to 6
    bytes, and the words before and after it."""
    own = found.hash
    features = [own]
    for size in BEGINNINGS:
        end = np.minimum(found.end, found.start + size)
        features.append(stretch_hashes(found.sums, found.start, end) ^ np.uint64(size))
    for step in (1, -1):
        near = np.roll(own, step)
        near[np.roll(found.text, step) != found.text] = 0
        features.append(mixed_bits(near + np.uint64(step + 2)))
    return features


class Chains(NamedTuple):
    """Words laid out as chains: position of each chain's words, and which
    places hold a word."""

    place: np.ndarray
    real: np.ndarray


def chains(text: np.ndarray, size: int = CHAIN) -> Chains:
    """Cut the words of every text into chains of up to ``size`` words."""
    count = np.bincount(text) if len(text) else np.zeros(0, int)
    pieces = -(-count // size)
    owner = np.repeat(np.arange(len(count)), pieces)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = (np.cumsum(count) - count)[owner] + nth * size
    length = np.minimum(size, np.cumsum(count)[owner] - begin)
    real = np.arange(size) < length[:, None]
    return Chains(np.where(real, begin[:, None] + np.arange(size), 0), real)


def marginals(evidence: np.ndarray, real: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all chains at once.

    ``evidence`` holds each place's log-odds for the offensive tag, ``steps``
    the logarithmic weights between tags.  Returns the probability of the tag
    at every place and the expected number of each pair of adjacent tags."""
    n, size = evidence.shape
    weight, step = np.exp(np.clip(evidence, -30, 30)), np.exp(steps)
    ahead, back = np.empty((size, n, 2)), np.ones((size, n, 2))
    state = np.stack([np.ones(n), weight[:, 0]], 1)
    ahead[0] = state / state.sum(1, keepdims=True)
    for t in range(1, size):
        state = ahead[t - 1] @ step
        state[:, 1] *= weight[:, t]
        state /= state.sum(1, keepdims=True)
        ahead[t] = np.where(real[:, t, None], state, ahead[t - 1])
    pairs = np.zeros((2, 2))
    for t in range(size - 2, -1, -1):
        following = back[t + 1].copy()
        following[:, 1] *= weight[:, t + 1]
        joint = ahead[t][:, :, None] * step * following[:, None, :]
        joint *= (real[:, t + 1] / joint.sum((1, 2)))[:, None, None]
        pairs += joint.sum(0)
        state = following @ step.T
        state /= state.sum(1, keepdims=True)
        back[t] = np.where(real[:, t + 1, None], state, 1.0)
    both = ahead * back
    return (both[..., 1] / both.sum(2)).T, pairs


class ToxicityModel(NamedTuple):
    """Weights of the field.  Features sit in a table by the low bits of
    their hash; the rest of the hash tells them from unknown ones."""

    tags: np.ndarray
    weights: np.ndarray
    bias: float
    steps: np.ndarray

    def evidence(self, found: Words) -> np.ndarray:
        total = np.full(len(found.hash), self.bias)
        for feature in word_features(found):
            slot = (feature & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)
            total += np.where(self.tags[slot] == feature >> np.uint64(32), self.weights[slot], 0)
        return total

    def tag(self, found: Words) -> np.ndarray:
        """Probability that each word is offensive."""
        laid = chains(found.text)
        result = np.zeros(len(found.hash))
        if len(laid.place):
            likely, _ = marginals(self.evidence(found)[laid.place], laid.real, self.steps)
            result[laid.place[laid.real]] = likely[laid.real]
        return result


def telling_features(features: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Word forms that tell toxic texts from others.

    ``features`` has a row for the words, for each of their beginnings, and for
    the words before and after.  A form counts once for each pair of neighbours,
    so copies of one text don't add up.  It tells if it hardly occurs in other
    texts, and so often in toxic ones that chance would not make one such form
    among all of them.
    """
    *forms, before, after = features
    context = mixed_bits(before ^ (after << np.uint64(1)))
    names, good, bad = [], [], []
    for form in forms:
        _, first = np.unique(mixed_bits(form ^ context), return_index=True)
        name, index = np.unique(form[first], return_inverse=True)
        in_toxic = toxic[text[first]]
        names.append(name)
        good.append(np.bincount(index, in_toxic))
        bad.append(np.bincount(index, ~in_toxic))
    share = min(max(toxic[text].mean(), 1e-3), 0.999)
    good, bad = np.concatenate(good), np.concatenate(bad)
    rare_by_chance = good * np.log(1 / share) > np.log(10 * len(good))
    return np.concatenate(names)[rare_by_chance & (bad * 50 <= good)]


def train(texts: list[str], toxic: list[int], rounds: int = 40) -> ToxicityModel:
    """Fit the field to labelled documents by gradient ascent (Adam)."""
    flags = np.array(toxic, bool)
    pieces = [(block.first, words(block)) for block in blocks(pa.array(texts, pa.string()))]
    text = np.concatenate([np.zeros(0, np.int64), *[found.text + first for first, found in pieces]])
    empty = ToxicityModel(np.zeros(1 << SLOT_BITS, np.uint64), np.zeros(1 << SLOT_BITS), -9.0, np.zeros((2, 2)))
    if not len(text) or not flags.any():
        return empty
    features = np.concatenate([np.stack(word_features(found)) for _, found in pieces], axis=1)
    del pieces  # larger than the features
    telling = telling_features(features, text, flags)
    label = np.isin(features[:-2], telling).any(0) & flags[text]
    laid = chains(text)
    # Chains with an offence, and evenly spaced ones without.
    offends = (label[laid.place] & laid.real).any(1)
    others = np.flatnonzero(~offends)
    step = max(1, len(others) // TRAINING_CHAINS)
    others = others[::step]
    use = np.concatenate([np.flatnonzero(offends)[:TRAINING_CHAINS], others])
    laid = Chains(laid.place[use], laid.real[use])
    used = np.zeros(len(label), bool)
    used[laid.place[laid.real]] = True
    laid = Chains((np.cumsum(used) - 1)[laid.place] * laid.real, laid.real)
    label, features = label[used], features[:, used]
    names, index = np.unique(features, return_inverse=True)
    index = index.reshape(features.shape)
    # A feature seen once says nothing.
    often = np.bincount(index.ravel(), minlength=len(names)) > 1
    real, truth = laid.real, label[laid.place] & laid.real
    parameters = [np.zeros(len(names)), np.array([-4.0]), np.zeros((2, 2))]
    pairs = np.zeros((2, 2))
    np.add.at(pairs, (truth[:, :-1].astype(int)[real[:, 1:]], truth[:, 1:].astype(int)[real[:, 1:]]), 1)
    momentum, spread = [0 * p for p in parameters], [0 * p for p in parameters]
    for turn in range(1, rounds + 1):
        weights, bias, steps = parameters
        evidence = weights[index].sum(0) + bias
        likely, expected = marginals(evidence[laid.place], real, steps)
        missing = np.zeros(len(label))
        missing[laid.place[real]] = (truth - likely)[real]
        pull = np.bincount(index.ravel(), np.tile(missing, len(index)), len(names)) * often - 0.5 * weights
        for k, slope in enumerate([pull, np.array([missing.sum()]), pairs - expected - 0.05 * steps]):
            momentum[k] = 0.9 * momentum[k] + 0.1 * slope
            spread[k] = 0.99 * spread[k] + 0.01 * slope ** 2
            parameters[k] = parameters[k] + 0.3 * (momentum[k] / (1 - 0.9 ** turn)) / (
                np.sqrt(spread[k] / (1 - 0.99 ** turn)) + 1e-3)
    weights, bias, steps = parameters
    tags, table = empty.tags.copy(), empty.weights.copy()
    strong = np.flatnonzero(np.abs(weights) > 0.2)
    strong = strong[np.argsort(np.abs(weights[strong]))]  # of two in one slot, the heavier stays
    slot = (names[strong] & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)
    tags[slot], table[slot] = names[strong] >> np.uint64(32), weights[strong]
    # Chains without an offence are more common than in training.
    return ToxicityModel(tags, table, float(bias[0]) - np.log(step), steps)


def fit_toxicity(docs: DataFrame, labels: DataFrame, training: dict[int, tuple[int, int]] = TRAINING) -> ToxicityModel:
    """Train on a bounded sample, chosen by a hash of the ids: ``training`` has
    the most documents of each label and the most characters of each.  Of a longer
    text, a stretch is taken whose place the hash sets.  ``labels`` has (doc_id,
    toxic); null labels are ignored."""
    chosen: dict[int, int] = {}
    for label, (most, _) in training.items():
        rows = (labels.filter(F.col("toxic") == label).select("doc_id").filter(F.col("doc_id").isNotNull()).distinct()
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).collect())
        chosen |= {row[0]: label for row in rows}
    texts: list[tuple[int, str]] = []
    for label, (_, size) in training.items():
        ids = [key for key, toxic in chosen.items() if toxic == label]
        start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - size + 1, F.lit(1))).cast("int") + 1
        texts += (docs.filter(F.col("doc_id").isin(ids) & F.col("text").isNotNull())
                  .select("doc_id", F.substring("text", start, F.lit(size))).collect() if ids else [])
    texts.sort()
    return train([text for _, text in texts], [chosen[key] for key, _ in texts])


SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
RESULT = pa.struct([("score", pa.float64()), ("spans", pa.list_(SPAN))])
RESULT_TYPE = "struct<score:double,spans:array<struct<start:bigint,`end`:bigint,score:double>>>"


def _scored(block: Block, model: ToxicityModel) -> list[dict]:
    found = words(block)
    likely = model.tag(found)
    n = len(block.offsets) - 1
    top, clean = np.zeros(n), np.ones(n)
    np.maximum.at(top, found.text, likely)
    strong = likely >= EVIDENCE
    np.multiply.at(clean, found.text[strong], 1 - likely[strong])
    score = np.clip(np.maximum(top, 1 - clean), 0, 1)
    results = [{"score": s, "spans": []} for s in score.tolist()]
    hits = np.flatnonzero(likely >= OFFENSIVE)
    for run in np.split(hits, np.flatnonzero((np.diff(hits) > 1) | (np.diff(found.text[hits]) > 0)) + 1) if len(hits) else []:
        text = int(found.text[run[0]])
        begin = block.offsets[text]
        # Continuation bytes of UTF-8 don't start a character.
        characters = lambda to: int(((block.data[begin:to] & 0xC0) != 0x80).sum())
        results[text]["spans"].append({"start": characters(found.start[run[0]]), "end": characters(found.end[run[-1]]),
                                       "score": float(likely[run].max())})
    return results


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score and offending spans of a text column."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array([row for block in blocks(texts) for row in _scored(block, model)], RESULT)

    return F.arrow_udf(score, RESULT_TYPE)(text)


def scored_toxicity(docs: DataFrame, model: ToxicityModel, *, text: str = "text") -> DataFrame:
    """Score every row's whole text.

    Returns the rows with ``toxicity`` (0 to 1) and ``toxic_spans`` (start and
    end in characters, score); columns of these names are replaced.  Null and
    empty texts score 0 and have no spans; repeated rows score alike.
    """
    scored = with_columns(docs, toxicity_result=toxicity(named(text), model))
    return with_columns(scored, toxicity=F.col("toxicity_result.score"),
                        toxic_spans=F.col("toxicity_result.spans")).drop("toxicity_result")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels that training may see."""
    return labels.filter(~held_out(F.col("doc_id")))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows whose text scores below THRESHOLD, by a model trained on the
    labels of these documents."""
    model = fit_toxicity(docs, training_labels(labels))
    rows = docs.select(packed(docs), named("text").alias("text"))
    return unpacked(scored_toxicity(rows, model).filter(F.col("toxicity") < THRESHOLD), docs.columns)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that a quarter of the labels is
    kept from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, training_labels(read_table(spark, tables_dir, "labels")))
    return scored_toxicity(docs, model).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"), (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"), "toxic_spans")
