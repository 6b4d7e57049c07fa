"""Toxic words and documents, tagged by a linear-chain conditional random field.

Each word of a text is tagged toxic or not. What the tagger sees of a word is
how surely its beginnings occur in toxic documents only, counted over a
bounded sample of labelled documents; the words that stand out there are the
labelled words that the field is trained on. Forward and backward passes
give each word's probability, and the surest word decides the document's score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.llm.tables import labelled_sample, stored

WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that are counted.
BEGINNINGS = (4, 6)
FEATURES = len(BEGINNINGS) + 2
#: Words at least this surely toxic are the labelled words that the tagger learns from.
SURE = 0.65
#: Words of a training sequence, and code points of the texts that are tagged at once.
SEQUENCE = 64
CHARS_AT_ONCE = 4_000_000


def surely_toxic(toxic, seen):
    """Lower bound (95 %) of the share of toxic documents among those in which something was seen."""
    share, z = toxic / seen, 1.96
    spread = z * np.sqrt(share * (1 - share) / seen + z * z / (4 * seen * seen))
    return (share + z * z / (2 * seen) - spread) / (1 + z * z / seen)


def _count_beginnings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen, toxic = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch.text, batch.label):
            words = set(_words(text))
            found = {(n, w[:n]) for w in words for n in BEGINNINGS}
            seen.update(found)
            if label:
                toxic.update(found)
    yield pd.DataFrame(
        {"n": [k[0] for k in seen], "beginning": pd.Series([k[1] for k in seen], dtype=object), "seen": list(seen.values()), "toxic": [toxic[k] for k in seen]}
    ).astype({"n": "int32", "seen": "int64", "toxic": "int64"})


def forward_backward(odds: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probability of tag 1 for each word, and the forward and backward weights of both tags that it comes from.

    odds: each word's weight of tag 1 against tag 0, sequence after sequence.
    lengths: words per sequence, longest first. moves[i, j]: weight of tag j
    after tag i. Each step handles the same position of all sequences at once.
    """
    starts = np.cumsum(lengths) - lengths
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), side="left")
    ahead, behind = np.empty((len(odds), 2)), np.empty((len(odds), 2))
    for t in range(steps):
        at = starts[:active[t]] + t
        now = ahead[at - 1] @ moves if t else np.ones((len(at), 2))
        now[:, 1] *= odds[at]
        ahead[at] = now / now.sum(1, keepdims=True)
    behind[starts + lengths - 1] = 1.0
    for t in range(steps - 2, -1, -1):
        after = starts[:active[t + 1]] + t + 1
        now = behind[after]
        now[:, 1] *= odds[after]
        now = now @ moves.T
        behind[after - 1] = now / now.sum(1, keepdims=True)
    both = ahead * behind
    return both[:, 1] / both.sum(1), ahead, behind


def neighbouring_tags(odds: np.ndarray, ahead: np.ndarray, behind: np.ndarray, moves: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Summed probabilities of each pair of tags, for the words `at` and those before them."""
    right = behind[at]
    right[:, 1] *= odds[at]
    pairs = ahead[at - 1][:, :, None] * moves * right[:, None, :]
    return (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)


@dataclass
class ToxicityModel:
    """A trained tagger. `score` and `offsets` are columns over whole texts; null texts count as empty."""

    beginnings: tuple[dict[str, float], ...]
    weights: np.ndarray
    moves: np.ndarray
    scale: tuple[float, float]

    def features(self, words: list[str]) -> np.ndarray:
        x = np.ones((len(words), FEATURES))
        for k, (n, known) in enumerate(zip(BEGINNINGS, self.beginnings)):
            x[:, k + 1] = [known.get(w[:n], 0.0) for w in words]
        x[:, -1] = x[:, 1:-1].max(1) >= SURE
        return x

    def probabilities(self, texts: list[str]) -> list[np.ndarray]:
        """Each text's word probabilities."""
        words = [_words(t) for t in texts]
        lengths = np.array([len(w) for w in words])
        order = np.argsort(-lengths, kind="stable")
        order = order[lengths[order] > 0]
        out = [np.empty(0)] * len(texts)
        if len(order):
            odds = np.exp(self.features([w for i in order for w in words[i]]) @ self.weights)
            tagged = forward_backward(odds, lengths[order], self.moves)[0]
            for i, part in zip(order, np.split(tagged, np.cumsum(lengths[order])[:-1])):
                out[i] = part
        return out

    def document_score(self, tagged: np.ndarray) -> float:
        top = np.clip(tagged.max(initial=0.0), 1e-6, 1 - 1e-6)
        return float(1 / (1 + np.exp(-(self.scale[0] + self.scale[1] * np.log(top / (1 - top))))))

    def surest_word(self, text):
        """Column: the highest probability of any word of the document; 0 if it has none."""

        @F.pandas_udf("double")
        def of(texts: pd.Series) -> pd.Series:
            return pd.Series([p.max(initial=0.0) for part in _slices(texts.fillna("")) for p in self.probabilities(part)], dtype=float)

        return of(text)

    def score(self, text):
        """Column: probability that the document is toxic."""

        @F.pandas_udf("double")
        def of(texts: pd.Series) -> pd.Series:
            texts = texts.fillna("")
            return pd.Series([self.document_score(p) for part in _slices(texts) for p in self.probabilities(part)], dtype=float)

        return of(text)

    def offsets(self, text):
        """Column: array of (start, end, probability) of the words tagged toxic, in code points."""

        @F.pandas_udf("array<struct<start:int,end:int,probability:double>>")
        def of(texts: pd.Series) -> pd.Series:
            out = []
            for part in _slices(texts.fillna("")):
                for content, tagged in zip(part, self.probabilities(part)):
                    hit = tagged > 0.5
                    spans = [m.span() for m in WORD.finditer(content)] if hit.any() else []
                    out.append([{"start": a, "end": b, "probability": float(p)} for (a, b), p in zip(spans, tagged) if p > 0.5])
            return pd.Series(out, dtype=object)

        return of(text)


def _words(text: str) -> list[str]:
    """The words of a text in lower case, one for each match of WORD in the text itself."""
    lower = text.lower()
    # Some capitals become two characters, of which the second would split a word.
    return WORD.findall(lower) if len(lower) == len(text) else [w.lower() for w in WORD.findall(text)]


def _slices(texts: pd.Series) -> Iterator[list[str]]:
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size > CHARS_AT_ONCE:
            yield part
            part, size = [], 0
    if part:
        yield part


def _sequences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All words of each text, in sequences of at most SEQUENCE."""
    for batch in batches:
        cut = [(words[k:k + SEQUENCE], label) for words, label in ((_words(t), l) for t, l in zip(batch.text, batch.label)) for k in range(0, len(words), SEQUENCE)]
        yield pd.DataFrame({"words": pd.Series([w for w, _ in cut], dtype=object), "label": np.array([l for _, l in cut], "int32")})


def _train(model: ToxicityModel, sequences: list[list[str]], toxic: np.ndarray, rounds: int = 100) -> None:
    """Fit the field's weights to the labelled words of sequences; `toxic` marks those of toxic documents."""
    lengths = np.array([len(words) for words in sequences])
    order = np.argsort(-lengths, kind="stable")
    lengths = lengths[order]
    x = model.features([w for i in order for w in sequences[i]])
    tags = (x[:, -1] > 0) & np.repeat(toxic[order], lengths)
    inside = np.ones(len(tags), bool)
    inside[np.cumsum(lengths) - lengths] = False
    at = np.nonzero(inside)[0]
    pairs = np.zeros((2, 2))
    np.add.at(pairs, (tags[at - 1].astype(int), tags[at].astype(int)), 1)
    moves = np.zeros((2, 2))
    memory_w, memory_m, size = np.zeros(FEATURES), np.zeros((2, 2)), max(1, tags.sum())
    for _ in range(rounds):
        odds, factors = np.exp(x @ model.weights), np.exp(moves)
        tagged, ahead, behind = forward_backward(odds, lengths, factors)
        expected = neighbouring_tags(odds, ahead, behind, factors, at)
        step_w = (x.T @ (tags - tagged)) / size - 0.01 * model.weights
        step_m = (pairs - expected) / size - 0.01 * moves
        memory_w, memory_m = memory_w + step_w**2, memory_m + step_m**2
        model.weights = model.weights + 0.5 * step_w / np.sqrt(memory_w + 1e-12)
        moves = moves + 0.5 * step_m / np.sqrt(memory_m + 1e-12)
    model.moves = np.exp(moves)


def _scale(top: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic fit of the labels of whole documents to their surest words."""
    top = np.clip(top, 1e-6, 1 - 1e-6)
    z = np.column_stack([np.ones(len(top)), np.log(top / (1 - top))])
    scale = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-z @ scale))
        scale = scale + np.linalg.solve((z.T * (p * (1 - p))) @ z + 0.05 * np.eye(2), z.T @ (labels - p) - 0.05 * scale)
    return tuple(scale)


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 30_000, sequence_rows: int = 300, sequences: int = 10_000, least_share: float = 0.01) -> ToxicityModel:
    """Train on documents (doc_id, text) that `labels` (doc_id, toxic) marks.

    sample_rows bounds the labelled documents whose words are counted,
    sequence_rows those of each label that train the field, by at most `sequences`
    passages of SEQUENCE words from anywhere in them. A word beginning counts
    as toxic only if at least least_share of the toxic documents have it,
    which keeps out the chance words of a few copied passages. Without any
    labels every score is near the middle.
    """
    sample = stored(labelled_sample(docs, labels, "toxic", sample_rows))
    counts = sample.repartition(32, "text").mapInPandas(_count_beginnings, "n int, beginning string, seen long, toxic long")
    total = counts.groupBy("n", "beginning").agg(F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic"))
    least = max(3.0, least_share * sample.where("label = 1").count())
    # Each toxic document has a bounded number of such beginnings, so at most 1 / least_share times that many remain.
    rows = total.where((F.col("toxic") >= least) & (3 * F.col("toxic") >= F.col("seen"))).toPandas()
    rows["sure"] = surely_toxic(rows.toxic, rows.seen) if len(rows) else []
    known = tuple(dict(zip(part.beginning, part.sure.astype(float))) for part in (rows[rows.n == n] for n in BEGINNINGS))
    model = ToxicityModel(known, np.zeros(FEATURES), np.ones((2, 2)), (0.0, 0.0))
    parts = [sample.where(F.col("label") == k).orderBy(F.xxhash64("text"), "text").limit(sequence_rows) for k in (0, 1)]
    chosen = stored(parts[0].union(parts[1]))
    passages = chosen.mapInPandas(_sequences, "words array<string>, label int").orderBy(F.xxhash64("words"), "words", "label").limit(sequences).toPandas()
    if len(passages):
        _train(model, passages.words.tolist(), passages.label.to_numpy() == 1)
        tops = chosen.select(model.surest_word(F.col("text")).alias("top"), "label").toPandas()
        model.scale = _scale(tops.top.to_numpy(), tops.label.to_numpy())
    return model
