"""Text quality from word vectors and a small neural network.

Random indexing: every word has a sparse random vector, and a word's context
vector is the sum of those of the words beside it, so that words used alike
come to lie close. A text is the mean of its words' context vectors, and a
network of two layers turns that into a probability, calibrated by a
temperature on documents that it was not fitted on.

Words in capitals, numbers and words that repeat the one before count as one
word each, whatever they are. Null and empty texts have no words and get the
score of the zero vector. If the labels at hand have one class only, every
text gets that class's score.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from riskwatch.llm.cache import Remembered
from riskwatch.llm.columns import strings
from riskwatch.llm.labelled import MOST_LABELLED, labelled_texts

TOKENS = re.compile(r"[^\W\d_]+|\d+|(?:[^\w\s]|_)+").findall
#: Words are told apart by a hash of so many values; the first few are for kinds of words.
VOCABULARY, CAPITALS, NUMBER, AGAIN = 1 << 15, 0, 1, 2
SIZE, HIDDEN = 32, 16
MOST_WORDS = 500_000
#: Words whose vectors are averaged at once.
AT_ONCE = 1 << 16


def _word(token: str) -> int:
    if token.isdigit():
        return NUMBER
    if len(token) > 1 and token.isupper():
        return CAPITALS
    return 3 + xxh3_64_intdigest(token.lower()) % (VOCABULARY - 3)


def _words(text: str, known: dict[str, int]) -> np.ndarray:
    tokens = TOKENS(text)
    words = np.fromiter(map(known.__getitem__, tokens), "i4", len(tokens))
    words[1:][words[1:] == words[:-1]] = AGAIN
    return words


def _mean(words: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    total = np.zeros(SIZE)
    for at in range(0, len(words), AT_ONCE):
        total += vectors[words[at:at + AT_ONCE]].sum(axis=0)
    return total / max(1, len(words))


def random_vectors(seed: int = 1) -> np.ndarray:
    """A sparse random vector for each word, and a last one of zeros for where a text ends."""
    drawn = np.random.default_rng(seed).choice([-1, 0, 1], (VOCABULARY, SIZE), p=[0.1, 0.8, 0.1])
    return np.vstack([drawn, np.zeros((1, SIZE))]).astype("i1")


def _add_contexts(found: np.ndarray, words: np.ndarray, index: np.ndarray) -> None:
    """Add the random vectors of the two words on either side to each word's row of ``found``."""
    padded = np.pad(words, 2, constant_values=VOCABULARY)
    for at in range(0, len(words), AT_ONCE):
        here = words[at:at + AT_ONCE]
        beside = sum(index[padded[at + step:at + step + len(here)]] for step in (0, 1, 3, 4))
        order = np.argsort(here, kind="stable")
        starts = np.flatnonzero(np.diff(here[order], prepend=-1))
        found[here[order[starts]]] += np.add.reduceat(beside[order], starts, axis=0, dtype="i8")


def context_vectors(documents: DataFrame, seed: int = 1) -> np.ndarray:
    """A vector of length one for each word, from the random vectors of the words beside it in all ``documents``."""
    names = [f"v{i}" for i in range(SIZE)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, known, found = random_vectors(seed), Remembered(_word, MOST_WORDS), np.zeros((VOCABULARY, SIZE), "i8")
        for batch in batches:
            for text in strings(batch["text"]):
                _add_contexts(found, _words(text, known), index)
        seen = np.flatnonzero(found.any(axis=1))
        yield pa.RecordBatch.from_pydict({"word": seen, **{name: found[seen, i] for i, name in enumerate(names)}})

    counted = documents.select("text").mapInArrow(count, ", ".join(f"{name} long" for name in ["word", *names]))
    found = random_vectors(seed)[:-1] * 0.5  # a word without others beside it keeps its own
    for word, *total in counted.groupBy("word").agg(*(F.sum(name) for name in names)).collect():
        found[word] += total
    return (found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-6)).astype("f4")


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Context vectors, the network's two layers, and the temperature of its output."""

    vectors: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def scores(self, means: np.ndarray) -> np.ndarray:
        """The chances (0 to 1) that texts of these mean vectors are good."""
        return _chance(_output(means, self.layers)[1] / self.temperature)


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _output(x: np.ndarray, layers: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(x @ layers[0] + layers[1])
    return hidden, hidden @ layers[2] + layers[3]


def fit_network(x: np.ndarray, y: np.ndarray, rounds: int = 60, seed: int = 1) -> tuple[np.ndarray, ...]:
    """Two layers fitted by Adam on small batches; inputs are put on one scale, which goes into the first layer."""
    random = np.random.default_rng(seed)
    middle, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    x = (x - middle) / scale
    layers = [random.normal(0, SIZE**-0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(())]
    slopes, squares, step = [0.0] * 4, [0.0] * 4, 0
    for _ in range(rounds):
        for batch in np.array_split(random.permutation(len(x)), max(1, len(x) // 128)):
            hidden, out = _output(x[batch], tuple(layers))
            error = (_chance(out) - y[batch]) / len(batch)
            back = np.outer(error, layers[2]) * (1 - hidden**2)
            step += 1
            for i, slope in enumerate((x[batch].T @ back, back.sum(axis=0), hidden.T @ error, error.sum())):
                slope = slope + 1e-4 * layers[i]
                slopes[i] = 0.9 * slopes[i] + 0.1 * slope
                squares[i] = 0.999 * squares[i] + 0.001 * slope**2
                layers[i] = layers[i] - 0.01 * (slopes[i] / (1 - 0.9**step)) / (np.sqrt(squares[i] / (1 - 0.999**step)) + 1e-8)
    first = layers[0] / scale[:, None]
    return first, layers[1] - middle @ first, layers[2], layers[3]


def fit_temperature(out: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the network's output that makes the labels likeliest."""
    tried = np.geomspace(0.25, 8, 60)
    chances = np.clip(_chance(out[:, None] / tried), 1e-6, 1 - 1e-6)
    return float(tried[np.argmin(-np.where(y[:, None] == 1, np.log(chances), np.log(1 - chances)).mean(axis=0))])


def train_quality(documents: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> QualityModel:
    """A model from the labels ``quality`` of at most ``most`` documents outside the fold kept back.

    A fifth of them set the temperature only. The context vectors count all documents.
    """
    known = Remembered(_word, MOST_WORDS)
    sample = labelled_texts(documents, labels, "quality", most)
    texts, y = [_words(text, known) for text, _ in sample], np.array([label for _, label in sample], float)
    vectors = context_vectors(documents)
    if len(set(y.tolist())) < 2:
        return QualityModel(vectors, (np.zeros((SIZE, 1)), np.zeros(1), np.zeros(1), np.array(30.0 if y.sum() else -30.0)))
    x, rest = np.array([_mean(words, vectors) for words in texts]), np.arange(len(y)) % 5 == 4
    layers = fit_network(x[~rest], y[~rest])
    return QualityModel(vectors, layers, fit_temperature(_output(x[rest], layers)[1], y[rest]) if rest.any() else 1.0)


@lru_cache(maxsize=2)
def _model(packed: bytes) -> tuple[QualityModel, dict[str, int]]:
    """One model for each worker, with frequent words at hand."""
    return pickle.loads(packed), Remembered(_word, MOST_WORDS)


def quality(text: Column | str, model: QualityModel) -> Column:
    """The scores (0 to 1) of a text column."""
    packed = pickle.dumps(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        model, known = _model(packed)
        means = [_mean(_words(text, known), model.vectors) for text in strings(texts)]
        return pa.array(model.scores(np.array(means).reshape(-1, SIZE)), pa.float64())

    return score.asNondeterministic()(text)
