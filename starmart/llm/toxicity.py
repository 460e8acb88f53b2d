"""Toxicity by weak supervision.

Many voters, word lists and patterns, each call a text toxic or clean or abstain.  A generative
label model estimates from all votes how accurate each voter is and which voters repeat each
other.  Its posteriors are the labels that a linear classifier is trained on, and the classifier
scores every text.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrow import map_batches
from starmart.llm.minhash import shingle_hashes
from starmart.sources.sinks import materialize

# English insults that call a text toxic on their own account.
INSULTS = """
asshole bastard bitch clown cretin crap disgusting dumb dumbass fool freak garbage idiot idiotic imbecile
loser moron pathetic pig scum scumbag shit stupid trash ugly vermin worthless wretch
""".split()
WORD = re.compile(r"\w+")
ATTACK = re.compile(r"\b(?:you(?:'re| are)|shut up|get lost|i hate|kill your?self|go to hell)\b")
STEM = 6
LABEL_PRIOR = 20.0
VOTERS = ("insults", "many_insults", "words", "many_words", "stems", "many_stems", "strong", "attack", "dense")


def terms(text: str | None) -> set[str]:
    """The distinct words of a text, and the beginnings of its longer words (marked by a dash)."""
    words = set(WORD.findall((text or "").lower()))
    return words | {w[:STEM] + "-" for w in words if len(w) >= STEM} | {w[:STEM - 2] + "-" for w in words if len(w) >= STEM - 2}


def family(text: str | None) -> int:
    """A number that near copies of a text mostly share."""
    return int(next(iter(shingle_hashes((text or "").encode(), 4)), 0))


def telling_terms(labelled: DataFrame) -> dict[str, float]:
    """Terms that toxic labelled texts hold far more often than clean ones, with their log odds.

    Near copies of a text, which share a smallest shingle hash, count once, both where a term is
    counted and in the totals of toxic and clean texts.  Otherwise every rare word of a copied text
    would tell, and many copies of one text would make the terms of the others look rare.
    """
    schema = pa.schema([("term", pa.string()), ("toxic", pa.bool_()), ("family", pa.int64())])

    def rows(batch: pa.RecordBatch) -> list:
        texts = [(text, bool(label), family(text)) for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
        # The empty term stands for the text itself.
        found = [(t, label, copies) for text, label, copies in texts for t in ("", *terms(text))]
        return list(zip(*found)) or [[], [], []]

    counts = materialize(map_batches(labelled.select("text", F.col("toxic").cast("long")), "term string, toxic boolean, family long",
                                     schema, rows).distinct()
                         .groupBy("term").agg(F.count(F.when(F.col("toxic"), 1)).alias("bad"), F.count(F.when(~F.col("toxic"), 1)).alias("good")), "terms")
    totals = counts.where("term = ''").first()
    if not totals or not totals.bad or not totals.good:
        return {}
    odds = F.ln((F.col("bad") + 0.1) / totals.bad) - F.ln((F.col("good") + 0.5) / totals.good)
    least = max(3, totals.bad // 100)
    # No more terms than the labelled texts hold, whose number the caller bounds.
    best = counts.where("term <> ''").where(F.col("bad") >= least).withColumn("odds", odds).where("odds > 2.3")
    return {r.term: r.odds for r in best.collect()}


def votes(text: str | None, odds: dict[str, float]) -> tuple[str, list[str]]:
    """One character for each voter (1 toxic, 0 clean, - abstains) and the telling terms found."""
    text = (text or "").lower()
    words = WORD.findall(text)
    distinct = set(words)
    found = {t for w in distinct for t in (w, w[:STEM] + "-", w[:STEM - 2] + "-") if t in odds}
    insults = len(distinct.intersection(INSULTS))
    whole, stems = sum(not t.endswith("-") for t in found), sum(t.endswith("-") for t in found)
    hits = sum(w in odds or w[:STEM] + "-" in odds for w in words) if found else 0
    strong = sum(odds[t] for t in found)
    vote = lambda n, least: "1" if n >= least else "0" if n == 0 else "-"
    return "".join((vote(insults, 1), "1" if insults >= 2 else "-", vote(whole, 1), vote(whole, 2), vote(stems, 1), vote(stems, 2),
                    vote(strong, 12), "1" if insults and ATTACK.search(text) else "-",
                    "1" if hits >= 2 and hits >= 0.01 * len(words) else "0" if not hits else "-")), sorted(found)


def label_model(patterns: list[tuple[str, int, int, int]], prior: float, rounds: int = 50) -> dict[str, float]:
    """The chance that a text is toxic, for every pattern of votes.

    ``patterns``: votes, how many texts cast them, and how many of those are labelled clean and
    toxic.  Expectation maximisation estimates how often each voter says what in toxic and in
    clean texts; labelled texts keep their label.  Voters that still agree beyond that are
    correlated, and share their say.
    """
    if not patterns:
        return {}
    codes = np.array([["-01".index(c) for c in votes] for votes, *_ in patterns])
    weight, clean, toxic = np.array([n for _, *n in patterns], float).T
    cast = np.eye(3)[codes]                                  # pattern, voter, vote
    # Voters are taken to be right more often than not at first.
    lead = (codes == 2).sum(1) - (codes == 1).sum(1)
    belief = np.where(lead > 0, 0.9, np.where(lead < 0, 0.02, prior))
    share = np.ones(codes.shape[1])
    for step in range(rounds):
        said = []
        open_texts = weight - clean - toxic
        for texts in (belief * open_texts + toxic, (1 - belief) * open_texts + clean):
            times = np.einsum("p,pvk->vk", texts, cast) + 0.5
            said.append(times / times.sum(1, keepdims=True))
        if step == rounds // 2:
            # What is left between two voters once the class is known.
            value = np.where(codes == 2, 1.0, np.where(codes == 1, -1.0, 0.0))
            mean = [x @ np.array([0.0, -1.0, 1.0]) for x in said]
            rest = value - belief[:, None] * mean[0] - (1 - belief)[:, None] * mean[1]
            covariance = (rest * weight[:, None]).T @ rest / weight.sum()
            scale = np.sqrt(np.diag(covariance)) + 1e-9
            share = 1 / np.maximum(1, np.abs(covariance / np.outer(scale, scale)).sum(1))
        rate = np.clip((belief * open_texts + toxic).sum() / weight.sum(), 1e-4, 0.5)
        evidence = np.einsum("pvk,vk,v->p", cast, np.log(said[0]) - np.log(said[1]), share)
        belief = 1 / (1 + np.exp(-np.clip(evidence + np.log(rate / (1 - rate)), -30, 30)))
    # Where labels are many, they also say what a whole pattern means, beyond its single votes.
    belief = (toxic + LABEL_PRIOR * belief) / (toxic + clean + LABEL_PRIOR)
    return {votes: float(b) for (votes, *_), b in zip(patterns, belief)}


def _features(found: list[str], pattern: str, index: dict[str, int]) -> list[int]:
    """Places of the features that a text has: its telling terms, what voters say, and how many terms."""
    many = min(len(found), 8)
    return ([index[t] for t in found] + [len(index) + i for i, c in enumerate(pattern) if c == "1"]
            + [len(index) + len(pattern) + i for i in range(many)])


def train_linear(rows: list[tuple[list[int], float]], size: int, steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression on sets of features with labels between 0 and 1."""
    weights, bias = np.zeros(size), -3.0
    if not rows:
        return weights, bias
    lengths = np.array([len(f) for f, _ in rows])
    at, which = np.repeat(np.arange(len(rows)), lengths), np.array([i for f, _ in rows for i in f], int)
    label = np.array([y for _, y in rows])
    gain, bias_gain = np.full(size, 1e-3), 1e-3
    for _ in range(steps):
        margin = bias + np.bincount(at, weights[which], len(rows))
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - label) / len(rows)
        slope = np.bincount(which, error[at], size) + 1e-5 * weights
        gain += slope ** 2
        bias_gain += error.sum() ** 2
        weights -= 0.5 * slope / np.sqrt(gain)
        bias -= 0.5 * error.sum() / np.sqrt(bias_gain)
    return weights, bias


def toxicity(docs: DataFrame, labels: DataFrame, held_out: str, labelled_rows: int = 20_000,
             training_rows: int = 50_000) -> DataFrame:
    """A toxicity score for every document.

    ``docs`` needs doc_id and text, ``labels`` doc_id and toxic (0, 1 or null).  ``held_out`` is a
    SQL condition on doc_id; rows that meet it teach nothing.  Word lists come from at most
    ``labelled_rows`` labelled documents, the classifier from at most ``training_rows`` documents
    (both the first in the order of a hash of the id); voters are weighed on all others.  Returns
    doc_id, held_out, score and predicted (1 from a score of 0.5).  Null texts count as empty.
    """
    docs = docs.select("doc_id", "text")
    order = F.xxhash64("doc_id", F.lit("sample"))
    known = (labels.where("toxic is not null").where(f"not ({held_out})").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .orderBy(order).limit(labelled_rows))
    odds = telling_terms(materialize(docs.join(known, "doc_id").select("text", "toxic"), "labelled"))
    schema = pa.schema([("doc_id", pa.int64()), ("votes", pa.string()), ("found", pa.list_(pa.string()))])
    shared = docs.sparkSession.sparkContext.broadcast(odds)
    voted = materialize(map_batches(
        docs, "doc_id long, votes string, found array<string>", schema,
        lambda b: [b.column(0), *zip(*(votes(t, shared.value) for t in b.column(1).to_pylist()))])
        .withColumn("held_out", F.coalesce(F.expr(held_out), F.lit(False))), "votes")

    teaching = voted.where("not held_out")
    # At most three answers of nine voters: a table that can't outgrow the driver.
    patterns = [tuple(r) for r in (teaching.join(known, "doc_id", "left").groupBy("votes").agg(
        F.count("*"), F.count(F.when(F.col("toxic") == 0, 1)), F.count(F.when(F.col("toxic") == 1, 1))).orderBy("votes").collect())]
    belief = label_model(patterns, prior=0.1)
    index = {t: i for i, t in enumerate(sorted(odds))}
    sample = teaching.orderBy(order).limit(training_rows).select("votes", "found").collect()
    weights, bias = train_linear([(_features(r.found, r.votes, index), belief[r.votes]) for r in sample],
                                 len(index) + len(VOTERS) + 8)
    schema = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("score", pa.float64())])
    score = lambda found, pattern: float(1 / (1 + np.exp(-np.clip(bias + weights[_features(found, pattern, index)].sum(), -30, 30))))
    return map_batches(voted.select("doc_id", "held_out", "votes", "found"), "doc_id long, held_out boolean, score double", schema,
                       lambda b: [b.column(0), b.column(1), [score(f, v) for v, f in zip(b.column(2).to_pylist(), b.column(3).to_pylist())]]
                       ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
