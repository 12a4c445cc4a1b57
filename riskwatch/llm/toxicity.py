"""Toxicity of texts, also where insults are disguised.

Letters written as digits or signs, single letters kept apart and letters
repeated at length are read as the output of a noisy channel: each such word
gives a lattice of the characters it may stand for, and the path that a
character model of the corpus finds likeliest is the restored word. Letters kept apart
may belong to several words, which the words of the corpus tell. Word
beginnings that mark toxic texts are learned from labelled documents, and a
text is scored by the worst of its restored words.

Null and empty texts have no words and get the score of harmless ones. If
the labels at hand have one class only, every text gets the score 0 or 1 of
that class.
"""

from __future__ import annotations

import pickle
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskwatch.llm.cache import Remembered
from riskwatch.llm.columns import strings
from riskwatch.llm.labelled import MOST_LABELLED, labelled_texts

THRESHOLD = 0.7
#: The letters that digits and signs are written for.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c"}
SIGNS = re.escape("".join(STANDS_FOR))
APART = re.compile(rf"(?<!\w)(?:[^\W_][ .*_-]){{3,}}[^\W_](?!\w)")
DISGUISED = re.compile(rf"[^\W\d_][{SIGNS}]+[^\W\d_]|^[{SIGNS}]+[^\W\d_]{{2}}|[^\W\d_]{{2}}[013457@]+$|([^\W\d_])\1\1")
EDGES = re.compile(r"^[^\w@$]+|[^\w@$]+$|(?<=\w)[@$]+$")
#: Characters of the model: none, a to z, and the accented letters of Western European languages.
CODES = 64
CODE = bytes(0 if not chr(i).islower() else i - 96 if i < 123 else 27 + i % 32 for i in range(256))
#: Word beginnings told apart by length, besides whole words.
BEGINNINGS = range(4, 8)
MOST_WORDS = 500_000
#: Letters kept apart are put together to words that make up at least this share of all words, thus to half a
#: million at most. Others are spelled by the character model, at this log-chance.
KNOWN_SHARE, UNKNOWN = 2e-6, -7.0
#: Words that a task counts before it passes them on.
COUNTED = 100_000
#: Log-odds from which a word counts as bad.
BAD = 2.0


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("latin-1", "replace").translate(CODE), "u1").astype("i4")


def character_model(documents: DataFrame) -> np.ndarray:
    """Log-likelihood of each character after the two before it, from all texts of ``documents``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CODES**3, "i8")
        for batch in batches:
            for text in strings(batch["text"]):
                for at in range(0, len(text), 1 << 20):
                    a = _codes(f" {text[max(0, at - 2):at + (1 << 20)]} ")
                    counts += np.bincount((a[:-2] * CODES + a[1:-1]) * CODES + a[2:], minlength=CODES**3)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"gram": seen, "n": counts[seen]})

    rows = documents.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect()
    counts = np.full(CODES**3, 0.1)
    for gram, n in rows:
        counts[gram] += n
    counts = counts.reshape(CODES, CODES, CODES)
    return np.log(counts / counts.sum(axis=2, keepdims=True)).astype("f4")


def word_shares(documents: DataFrame, least: float = KNOWN_SHARE) -> dict[str, float]:
    """Log-share of each word that makes up at least the share ``least`` of all words of ``documents``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in strings(batch["text"]):
                counts.update(text.lower().split())
                if len(counts) > COUNTED:
                    yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        yield pa.RecordBatch.from_pydict({"word": pa.array(counts, pa.string()), "n": pa.array(counts.values(), pa.int64())})

    counted = documents.select("text").mapInArrow(count, "word string, n long")
    counted = counted.withColumn("word", F.regexp_replace("word", r"^[^\p{L}]+|[^\p{L}]+$", ""))
    counted = counted.where(F.col("word").rlike(r"^\p{L}+$")).groupBy("word").agg(F.sum("n").alias("n"))
    total = counted.agg(F.sum("n").alias("total"))  # one row, from the same shuffle
    rows = counted.join(F.broadcast(total), F.col("n") >= F.col("total") * least).select("word", "n", "total").collect()
    return {word: float(np.log(n / total)) for word, n, total in rows}


def _choices(word: str) -> list[list[str]]:
    """What each run of equal characters may stand for; signs between letters may stand for nothing."""
    steps = []
    for character, run in groupby(word.lower()):
        n = sum(1 for _ in run)
        letters = STANDS_FOR.get(character, character if character.isalpha() else "")
        steps.append([letter * times for letter in letters for times in (1, 2)[:n]] or [""])
    return steps


def _code(character: str) -> int:
    return CODE[character.encode("latin-1", "replace")[0]]


def _read(last: tuple | None) -> str:
    """The choices of a path, which holds the last one and the path before it."""
    read = []
    while last:
        last, choice = last
        read.append(choice)
    return "".join(reversed(read))


def restore_word(word: str, likelihood: np.ndarray) -> str:
    """The likeliest reading of a disguised word."""
    table = memoryview(likelihood)
    paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    for choices in _choices(word):
        reached: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for choice in choices:
            codes = [*map(_code, choice)]
            for (a, b), (score, last) in paths.items():
                for code in codes:
                    score += table[a, b, code]
                    a, b = b, code
                if (a, b) not in reached or score > reached[a, b][0]:
                    reached[a, b] = score, (last, choice)
        paths = reached
    return _read(max(((score + table[a, b, 0], last) for (a, b), (score, last) in paths.items()), key=lambda end: end[0])[1])


class Separator:
    """Finds the words in letters that were kept apart, where any letter may begin a new one.

    A path is inside a known word, whose letters so far are its state, or
    inside an unknown one, which the character model spells.
    """

    def __init__(self, shares: dict[str, float], likelihood: np.ndarray):
        self.shares, self.table, self.order = shares, memoryview(likelihood), sorted(shares)

    def _begins(self, letters: str) -> bool:
        at = bisect_left(self.order, letters)
        return at < len(self.order) and self.order[at].startswith(letters)

    def _step(self, paths: dict, character: str) -> dict:
        """The paths after one more letter, or after the end of a word."""
        reached: dict = {}

        def reach(state: str | tuple[int, int], score: float, last: tuple | None) -> None:
            if state not in reached or score > reached[state][0]:
                reached[state] = score, last

        code = _code(character)
        for state, (score, last) in paths.items():
            if isinstance(state, tuple):
                reach("" if character == " " else (state[1], code), score + self.table[*state, code], last)
            elif character == " ":
                if state in self.shares:
                    reach("", score + self.shares[state], last)
            else:
                if self._begins(state + character):
                    reach(state + character, score, last)
                if not state:
                    reach((0, code), score + UNKNOWN + self.table[0, 0, code], last)
        return reached

    def words(self, letters: str) -> str:
        """The likeliest words, with spaces between them."""
        paths: dict = {"": (0.0, None)}
        for choices in _choices(letters):
            choices = choices + [f"{choice[0]} {choice[0]}" for choice in choices if len(choice) == 2]
            reached: dict = {}
            for begin, before in (("", paths), (" ", self._step(paths, " "))):
                for choice in choices:
                    after = before
                    for character in choice:
                        after = self._step(after, character)
                    for state, (score, last) in after.items():
                        if state not in reached or score > reached[state][0]:
                            reached[state] = score, (last, begin + choice)
            paths = reached
        end = self._step(paths, " ") or paths
        return _read(max(end.values(), key=lambda path: path[0])[1])


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """What scoring needs: the character model, the known words, the weights of word beginnings and of a text's worst words."""

    likelihood: np.ndarray
    shares: dict[str, float] = field(default_factory=dict)
    beginnings: dict[str, float] = field(default_factory=dict)
    weights: tuple[float, ...] = ()
    constant: float = 0.0


def _beginnings(word: str) -> list[str]:
    return [word[:n] for n in BEGINNINGS if len(word) > n] + [word + " "]


class Reader:
    """Restores and scores texts with one model, with frequent words at hand."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.restored = Remembered(self._restored, MOST_WORDS // 5)
        self.badness = Remembered(self._badness, MOST_WORDS)
        self.separator = Separator(model.shares, model.likelihood)
        self.together = Remembered(self._together, MOST_WORDS // 50)

    def _restored(self, word: str) -> str:
        core = EDGES.sub("", word)
        return restore_word(core, self.model.likelihood) if DISGUISED.search(core) else core.lower()

    def _badness(self, word: str) -> float:
        core = EDGES.sub("", word)
        word = self.restored[word] if DISGUISED.search(core) else core.lower()
        return max(map(self.model.beginnings.get, _beginnings(word), [0.0] * 9))

    def _together(self, apart: str) -> str:
        letters = re.sub("[ .*_-]", "", apart)
        return self.separator.words(letters) if letters.isalpha() or DISGUISED.search(letters) else letters

    def words(self, text: str) -> list[str]:
        """The text's words, with letters kept apart put together."""
        return APART.sub(lambda found: self.together[found[0]], text).split()

    def restore(self, text: str) -> str:
        """The text in lower case with disguised words restored."""
        return " ".join(map(self.restored.__getitem__, self.words(text)))

    def features(self, text: str) -> list[float]:
        """The three worst words, each as often as it stands there, and how many are bad."""
        words = self.words(text)
        known = {word: self.badness[word] for word in set(words)}
        bad = [value for word, value in known.items() if value > BAD for _ in range(words.count(word))]
        values = sorted(bad or known.values(), reverse=True)
        return [*values, 0.0, 0.0, 0.0][:3] + [float(np.log1p(len(bad)))]

    def score(self, text: str) -> float:
        """The chance that the text is toxic."""
        total = self.model.constant + float(np.dot(self.features(text), self.model.weights)) if self.model.weights else self.model.constant
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def _learned_beginnings(texts: list[tuple[set[str], int]]) -> dict[str, float]:
    """Log-odds of each word beginning in toxic against other texts, drawn to zero where it is rare."""
    counts: tuple[Counter, Counter] = Counter(), Counter()
    totals = Counter(label for _, label in texts)
    for words, label in texts:
        counts[label].update({start for word in words for start in _beginnings(word)})
    share = {label: totals[label] / len(texts) for label in (0, 1)}
    return {start: weight for start, n in counts[1].items() if n > 1 and (weight := float(np.log(
        (n + 4 * share[1]) / share[1] / ((counts[0][start] + 4 * share[0]) / share[0])))) > 0.5}


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression by Newton's method, the constant last."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), x.T @ (y - p) - penalty * w)
    return w


def train_toxicity(documents: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> ToxicityModel:
    """A model from the labels ``toxic`` of at most ``most`` documents outside the fold kept back.

    Half of them teach the word beginnings, the others how much these tell.
    The character model and the known words count all documents.
    """
    likelihood, shares = character_model(documents), word_shares(documents)
    sample = labelled_texts(documents, labels, "toxic", most)
    half = len(sample) // 2
    reader = Reader(ToxicityModel(likelihood, shares))
    read = [(set(reader.restore(text).split()), label) for text, label in sample[:half]]
    if len({label for _, label in read}) < 2 or len({label for _, label in sample[half:]}) < 2:
        return ToxicityModel(likelihood, shares, constant=30.0 if sample and all(label for _, label in sample) else -30.0)
    beginnings = _learned_beginnings(read)
    # learned words are known ones, however rare
    shares = dict.fromkeys((start[:-1] for start in beginnings if start.endswith(" ")), min(shares.values(), default=0.0)) | shares
    reader = Reader(ToxicityModel(likelihood, shares, beginnings))
    weights = _logistic(np.array([reader.features(text) for text, _ in sample[half:]]),
                        np.array([label for _, label in sample[half:]]))
    return ToxicityModel(likelihood, shares, beginnings, tuple(weights[:-1].tolist()), float(weights[-1]))


@lru_cache(maxsize=2)
def _reader(packed: bytes) -> Reader:
    """One reader for each worker and model."""
    return Reader(pickle.loads(packed))


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """The scores (0 to 1) of a text column."""
    packed = pickle.dumps(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(map(_reader(packed).score, strings(texts)), pa.float64())

    return score.asNondeterministic()(text)


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` without those scored ``threshold`` or more."""
    return documents.where(toxicity("text", model) < threshold)
