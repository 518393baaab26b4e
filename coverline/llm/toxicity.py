"""Toxicity scores by weak supervision.

Many voters look at a text: lexicons of insults, writing patterns, and word stems
that labelled texts suggest.  A generative label model treats the given labels as one
more noisy voter, estimates by expectation maximisation how often each voter speaks
up in toxic and in clean texts, and how far voters repeat each other, and yields a
posterior for every training text.  A linear classifier learned on these posteriors
scores all texts from the terms they hold.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverline.llm.common import training_rows

#: Insults by theme, in the four languages of the corpus; a text votes for a theme by holding any of its words.
LEXICONS = {
    "stupidity": "idiot idiots moron morons stupid dumb imbecile fool dummkopf trottel depp blöd imbécile crétin débile estúpido idiota imbécil tonto",
    "contempt": "loser losers pathetic worthless clown useless versager wertlos erbärmlich minable raté inútil patético fracasado",
    "disgust": "scum trash disgusting filth vermin garbage abschaum dreck ekelhaft ordure dégoûtant racaille escoria basura asqueroso",
    "abuse": "bastard bitch asshole fuck shit arschloch scheiße hurensohn connard salope merde putain cabrón puta mierda pendejo",
    "threat": "kill die hurt destroy töten sterben umbringen tuer crever matar morir",
}
_THEMES = {word: theme for theme, words in LEXICONS.items() for word in words.split()}
PATTERNS = {"shouting": re.compile(r"\b[A-Z]{4,} [A-Z]{4,}\b"), "exclaiming": re.compile(r"!{2,}"), "addressing": re.compile(r"(?i)\byou (are|re)\b|\bdu bist\b|\btu es\b|\beres\b")}
_EDGES = ".,;:!?\"'()[]{}*#$%&|<>=+~^_-/\\"
_STEMS = range(4, 9)


def terms_of(word: str) -> tuple[str, ...]:
    """What a word can match: itself, its theme and its stems of four to eight letters."""
    word = word.strip(_EDGES).lower()
    theme = (f"theme {_THEMES[word]}",) if word in _THEMES else ()
    return (word, *theme, *(f"{word[:k]}*" for k in _STEMS if len(word) > k))


class _Terms(dict):
    """The known terms of each word, as numbers; words are remembered up to a limit."""

    def __init__(self, vocabulary: dict[str, int]) -> None:
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) > 400_000:
            self.clear()
        self[word] = found = tuple(self.vocabulary[t] for t in terms_of(word) if t in self.vocabulary)
        return found


def votes(text: str | None, terms: _Terms) -> set[int]:
    """Numbers of all voters that speak up for a text; NULL and empty texts have none."""
    if not text:
        return set()
    found = {k for some in filter(None, map(terms.__getitem__, set(text.split()))) for k in some}
    return found | {terms.vocabulary[name] for name, pattern in PATTERNS.items() if name in terms.vocabulary and pattern.search(text)}


def suggest_terms(labelled: DataFrame, least: int, most: int) -> list[str]:
    """Terms that labelled toxic texts hold far more often than clean ones, the strongest first.

    ``labelled`` has ``text`` and ``y``; a term needs ``least`` toxic texts, and at most ``most`` are returned.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, y in zip(batch["text"], batch["y"]):
                seen[y].update({t for w in set((text or "").split()) for t in terms_of(w)})
        toxic, clean = seen[1], seen[0]
        yield pd.DataFrame([(t, toxic[t], clean[t]) for t in toxic.keys() | clean.keys()], columns=["term", "toxic", "clean"])

    sizes = {r["y"]: r["count"] for r in labelled.groupBy("y").count().collect()}
    share = F.expr(f"((toxic + 0.5) / {sizes.get(1, 0) + 1}) / ((clean + 0.5) / {sizes.get(0, 0) + 1})")
    sums = labelled.mapInPandas(counted, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    strong = sums.where((F.col("toxic") >= least) & (share > 4) & (F.length("term") > 1))
    return [r["term"] for r in strong.orderBy(F.desc(F.col("toxic") * F.log(share)), "term").limit(most).collect()]


def label_model(spoken: np.ndarray, given: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Posterior of toxicity per text from 0/1 votes and the given labels, by expectation maximisation.

    Voters that still agree once the class is accounted for share their weight, so a
    stem and the words under it do not count as independent witnesses.  The given labels
    are taken to be right nine times in ten at least, which ties the classes to them.
    """
    seen = np.column_stack([spoken, given]).astype(np.float64)
    posterior = np.clip(given.astype(np.float64), 0.05, 0.95)
    weight = np.ones(seen.shape[1])
    for step in range(rounds):
        prior = np.clip(posterior.mean(), 1e-3, 1 - 1e-3)
        in_toxic = (posterior @ seen + 0.5) / (posterior.sum() + 1)
        in_clean = ((1 - posterior) @ seen + 0.5) / ((1 - posterior).sum() + 1)
        in_toxic[-1], in_clean[-1] = max(in_toxic[-1], 0.9), min(in_clean[-1], 0.1)
        if step % 10 == 5:
            rest = seen - np.outer(posterior, in_toxic) - np.outer(1 - posterior, in_clean)
            spread = np.sqrt((rest**2).sum(0)) + 1e-9
            repeats = np.clip((rest.T @ rest) / np.outer(spread, spread), 0, 1)
            weight = 1 / np.maximum(repeats[:, :-1].sum(1), 1)
            weight[-1] = 1
        odds = np.log(prior / (1 - prior)) + seen @ (weight * np.log(in_toxic / in_clean)) + (1 - seen) @ (weight * np.log((1 - in_toxic) / (1 - in_clean)))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def fit_linear(x: np.ndarray, target: np.ndarray, ridge: float = 1.0, rounds: int = 25) -> np.ndarray:
    """Logistic regression on soft labels by Newton steps; the last weight is the intercept."""
    x = np.column_stack([x, np.ones(len(x))]).astype(np.float64)
    w = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + np.diag(penalty), x.T @ (target - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def train(docs: DataFrame, labels: DataFrame, in_training: Column, label: str = "toxic", max_rows: int = 10_000, max_terms: int = 400) -> dict[str, float]:
    """Weight per term (``''``: the intercept), learned from at most ``max_rows`` labelled texts."""
    chosen = training_rows(labels, label, in_training, max_rows)
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "y")
    suggested = suggest_terms(labelled, 5, max_terms)
    vocabulary = {t: k for k, t in enumerate(dict.fromkeys([*suggested, *(f"theme {t}" for t in LEXICONS), *PATTERNS]))}

    @F.pandas_udf("array<int>")
    def spoken(texts: pd.Series) -> pd.Series:
        terms = _Terms(vocabulary)
        return pd.Series([sorted(votes(t, terms)) for t in texts])

    rows = labelled.select("doc_id", "y", spoken("text").alias("votes")).toPandas().sort_values("doc_id", kind="stable")
    x = np.zeros((len(rows), len(vocabulary)), np.float32)
    for k, some in enumerate(rows["votes"]):
        x[k, np.asarray(some, np.int64)] = 1
    y = rows["y"].to_numpy(np.float64)
    if len(np.unique(y)) < 2:
        share = (y.sum() + 0.5) / (len(y) + 1)
        return {"": float(np.log(share / (1 - share)))}
    weights = fit_linear(x, label_model(x, y))
    return dict(zip([*vocabulary, ""], weights.tolist()))


def score(docs: DataFrame, weights: dict[str, float], column: str = "score") -> DataFrame:
    """Add the probability that a whole text is toxic; NULL and empty texts get the intercept's."""
    names = [t for t in weights if t]
    vocabulary, worth = {t: k for k, t in enumerate(names)}, np.array([weights[t] for t in names])

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        terms = _Terms(vocabulary)
        for texts in batches:
            total = np.array([sum(worth[k] for k in votes(t, terms)) for t in texts], np.float64) + weights[""]
            yield pd.Series(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    return docs.withColumn(column, scored("text"))
