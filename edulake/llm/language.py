"""Language identification in two steps: first the family, then the language within it.

Both steps use linear support vector machines on hashed character n-grams.
Families are told apart first, because their languages share little; each pair
of languages of one family then has a machine of its own, and the language with
the most votes wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from edulake.llm.common import documents, fold, lean

# Different labelled texts that the machines are fitted on, at most; shared evenly among the languages, at least one each.
TRAINING_ROWS = 4_000
FEATURES = 1 << 12

# ISO 639-1 codes of common languages by family; any other code is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "indic": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
    "turkic": ["az", "kk", "tr", "uz"],
    "uralic": ["et", "fi", "hu"],
    "semitic": ["ar", "he", "mt"],
}

_LETTERS = np.array([chr(c).isalpha() for c in range(1 << 16)])
_KEYS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def family(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def ngram_features(text: str) -> np.ndarray:
    """Hashed counts of the text's letter n-grams (1 to 3, word edges included), damped and of length 1."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = np.where(codes < len(_LETTERS), _LETTERS[np.minimum(codes, len(_LETTERS) - 1)], True)
    codes = np.concatenate(([0], np.where(letters, codes, 0), [0])).astype(np.uint32)
    mixed, counts = np.zeros(len(codes), np.uint32), np.zeros(FEATURES)
    for n, key in enumerate(_KEYS):
        mixed = (mixed[:len(codes) - n] ^ codes[n:]) * key
        mixed ^= mixed >> np.uint32(15)
        counts += np.bincount(mixed & np.uint32(FEATURES - 1), minlength=FEATURES)
    counts = np.sqrt(counts)
    return (counts / np.sqrt(counts @ counts)).astype(np.float32)


def fit_svm(x: np.ndarray, positive: np.ndarray, steps: int = 100, penalty: float = 1e-4) -> np.ndarray:
    """Weights and bias of a linear machine: squared hinge loss, classes weighted equally, accelerated gradient steps."""
    y = np.where(positive, 1, -1).astype(np.float32)
    share = np.where(positive, 0.5 / positive.sum(), 0.5 / (~positive).sum()).astype(np.float32)
    w = ahead = np.zeros(x.shape[1] + 1, np.float32)
    for k in range(steps):
        pull = share * np.maximum(0, 1 - y * (x @ ahead[:-1] + ahead[-1])) * y
        gradient = -2 * np.append(pull @ x, pull.sum()) + penalty * ahead
        before, w = w, ahead - 0.2 * gradient
        ahead = w + np.float32(k / (k + 3)) * (w - before)
    return w


@dataclass
class Voters:
    """One machine for each pair of classes."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> Voters:
        classes = sorted(set(labels.tolist()))
        weights = []
        for a, b in combinations(classes, 2):
            both = (labels == a) | (labels == b)
            weights.append(fit_svm(x if both.all() else x[both], labels[both] == a))
        return cls(classes, np.array(weights).reshape(len(weights), x.shape[1] + 1))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row the class with the most votes and the mean certainty of its votes, 0.5 to 1 or 1 if it is alone."""
        margins = x @ self.weights[:, :-1].T + self.weights[:, -1]
        sure = 1 / (1 + np.exp(-4 * margins))
        votes = np.zeros((len(x), len(self.classes)))
        for k, (a, b) in enumerate(combinations(range(len(self.classes)), 2)):
            votes[:, a] += sure[:, k]
            votes[:, b] += 1 - sure[:, k]
        best = votes.argmax(1)
        rivals = len(self.classes) - 1
        return np.array(self.classes)[best], votes.max(1) / rivals if rivals else np.ones(len(x))


@dataclass
class LanguageModel:
    families: Voters
    languages: dict[str, Voters]

    @classmethod
    def fit(cls, x: np.ndarray, languages: np.ndarray) -> LanguageModel:
        families = np.array([family(v) for v in languages])
        return cls(Voters.fit(x, families), {f: Voters.fit(x[families == f], languages[families == f]) for f in set(families.tolist())})

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language of each row and the product of both steps' certainties."""
        families, score = self.families.predict(x)
        names = np.empty(len(x), object)
        for f in set(families.tolist()):
            rows = families == f
            names[rows], inner = self.languages[f].predict(x[rows])
            score[rows] *= inner
        return names, score


def fit_languages(labelled: DataFrame) -> LanguageModel | None:
    """Fit on (text, lang) rows that have both and a letter; None if there are none."""
    rows = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    languages = rows.select("lang").distinct().count()
    if not languages:
        return None
    rows = rows.withColumn("key", F.xxhash64("text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    chosen = rows.select("lang", "key").distinct().withColumn("place", place).where(
        F.col("place") <= max(1, TRAINING_ROWS // languages)).select("lang", "key")

    def features(batches: Iterator) -> Iterator:
        for batch in batches:
            found = [ngram_features(t).astype(np.float16).tobytes() for t in batch["text"].to_pylist()]
            yield pa.record_batch([batch["lang"], pa.array(found, pa.binary())], ["lang", "features"])

    sample = rows.join(F.broadcast(chosen), ["lang", "key"]).dropDuplicates(["lang", "key"]).select("text", "lang").mapInArrow(
        lean(features), "lang string, features binary").collect()
    sample.sort()
    x = np.empty((len(sample), FEATURES), np.float32)
    for k, row in enumerate(sample):
        x[k] = np.frombuffer(row[1], np.float16)
    names = np.array([row[0] for row in sample], object)
    del sample  # as large as half of x
    return LanguageModel.fit(x, names)


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) to every document.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if there was nothing to learn from.  Columns of these names are
    replaced; all others stay.
    """
    own = docs.drop("lang_pred", "lang_score")
    schema = StructType([*own.schema, StructField("lang_pred", StringType()), StructField("lang_score", DoubleType())])

    def run(batches: Iterator) -> Iterator:
        # A few texts at a time: an Arrow batch may hold thousands of long ones.
        for batch in (whole.slice(start, 512) for whole in batches for start in range(0, whole.num_rows, 512)):
            texts = batch["text"].to_pylist()
            names, scores = np.full(len(texts), "und", object), np.zeros(len(texts))
            known = [k for k, t in enumerate(texts) if model and t and any(map(str.isalpha, t))]
            for start in range(0, len(known), 256):
                part = known[start:start + 256]
                names[part], scores[part] = model.predict(np.stack([ngram_features(texts[k]) for k in part]))
            yield pa.record_batch([*batch.columns, pa.array(names, pa.string()), pa.array(scores)],
                                  [*batch.schema.names, "lang_pred", "lang_score"])

    return own.mapInArrow(lean(run), schema)


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """The language of all documents; fold 2 of 4 is held out: doc_id, held_out, lang_pred, score."""
    docs, held_out = documents(spark, input_dir), fold(F.col("doc_id"), 4) == 2
    model = fit_languages(docs.where(~held_out))
    return predict_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
