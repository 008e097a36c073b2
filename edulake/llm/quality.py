"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled documents.  Every path from a root to a
node is a rule, a conjunction of bounds on statistics; logistic regression
with a lasso penalty keeps few of them.  The kept rules and their weights
become one Spark column expression, so scoring needs no model at run time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from edulake.llm.common import LABELS, documents, fold, lean, shingle_hashes, stored, word_hashes
from edulake.sources.tables import read_table

# Labelled documents that the rules are fitted on, at most; chosen by a hash of their id.
TRAINING_ROWS = 20_000

STATISTICS = ["log_bytes", "word_bytes", "upper", "digits", "other_bytes", "stops", "commas", "bars", "exclamations",
              "symbols", "brackets", "line_breaks", "distinct_words", "top_word", "repeated_runs"]

_BYTES = {"upper": range(65, 91), "digits": range(48, 58), "other_bytes": range(128, 256), "stops": b".", "commas": b",",
          "bars": b"|", "exclamations": b"!?", "symbols": b"#$%&*+/<=>@\\^_`~", "brackets": b"()[]{}", "line_breaks": b"\n"}
_CLASSES = np.zeros((256, len(_BYTES)))
for _k, _members in enumerate(_BYTES.values()):
    _CLASSES[list(_members), _k] = 1


def text_statistics(text: str, words: np.ndarray) -> list[float]:
    """The numbers that rules look at, in the order of STATISTICS; all shares are per byte or word."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    size, n = max(len(raw), 1), max(len(words), 1)
    shares = np.bincount(raw, minlength=256) @ _CLASSES / size
    _, counts = np.unique(words, return_counts=True)
    runs = shingle_hashes(words, 3)
    repeated = 1 - len(np.unique(runs)) / max(len(runs), 1)
    return [float(np.log(size)), len(raw) / n, *shares.tolist(), len(counts) / n, float(counts.max(initial=0)) / n, repeated]


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add a struct column ``statistics`` on every whole text; a null text is an empty one.

    A column of that name is replaced; all others stay.
    """
    own = docs.drop("statistics")

    def measure(batches: Iterator) -> Iterator:
        for batch in batches:
            text = batch["text"].to_pylist()
            found = []
            for start in range(0, len(text), 64):
                part = text[start:start + 64]
                found += [text_statistics(t or "", words) for t, words in zip(part, word_hashes(part))]
            columns = np.array(found).reshape(-1, len(STATISTICS)).T
            yield pa.record_batch([*batch.columns, pa.StructArray.from_arrays(list(map(pa.array, columns)), STATISTICS)],
                                  [*batch.schema.names, "statistics"])

    kinds = StructType([StructField(name, DoubleType()) for name in STATISTICS])
    return own.mapInArrow(lean(measure), StructType([*own.schema, StructField("statistics", kinds)]))


def tree_rules(description: str, names: list[str]) -> set[str]:
    """The SQL condition of every path in Spark's description of a tree ensemble."""
    rules, path = set(), {}
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)", line)
        if found:
            depth = len(found[1])
            path = {d: c for d, c in path.items() if d < depth} | {depth: (names[int(found[2])], found[3], float(found[4]))}
            rules.add(_condition(list(path.values())))
    return rules


def _condition(bounds: list[tuple[str, str, float]]) -> str:
    """A conjunction with the tightest bound of each statistic on either side."""
    tight: dict[tuple[str, str], float] = {}
    for name, side, value in bounds:
        pick = min if side == "<=" else max
        tight[name, side] = pick(value, tight.get((name, side), value))
    return " AND ".join(f"statistics.{name} {side} {value!r}D" for (name, side), value in sorted(tight.items()))


def fit_rules(measured: DataFrame, penalty: float = 0.002) -> Column:
    """Fit on (quality, statistics); return the probability that quality is 1 as an expression over ``statistics``.

    Without both labels there is nothing to tell apart, and the score is the
    one label that occurs, or 0.5 without any.
    """
    # The sample is small by its bound, so one file holds it and each step of the fit is one short job.
    rows = stored(measured.repartition(1), "quality-training")
    labels = [r[0] for r in rows.select("quality").distinct().collect()]
    if len(labels) < 2:
        return F.lit(float(next(iter(labels), 0.5)))
    plain = rows.select("quality", array_to_vector(F.array("statistics.*")).alias("features"))
    forest = RandomForestClassifier(labelCol="quality", numTrees=20, maxDepth=4, featureSubsetStrategy="onethird", seed=11,
                                    minInstancesPerNode=5).fit(plain)
    rules = sorted(tree_rules(forest.toDebugString, STATISTICS)) or ["true"]
    held = rows.select("quality", array_to_vector(F.array(*(F.expr(r).cast("double") for r in rules))).alias("features"))
    model = LogisticRegression(labelCol="quality", regParam=penalty, elasticNetParam=1.0, maxIter=40, tol=1e-4,
                               standardization=False).fit(held)
    total = F.lit(float(model.intercept))
    for rule, weight in zip(rules, model.coefficients.toArray().tolist()):
        if abs(weight) > 1e-6:
            total = total + F.when(F.expr(rule), weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def learn_quality(docs: DataFrame, labels: DataFrame) -> Column:
    """Fit the rules on labelled documents; at most TRAINING_ROWS labels are used, chosen by a hash of the doc_id.

    Labels that are null, neither 0 nor 1 or of unknown documents are ignored;
    of several labels of one document the larger counts.
    """
    chosen = (labels.where("quality in (0, 1) and doc_id is not null")
              .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col("quality").cast("int")).alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return fit_rules(with_statistics(rows.join(F.broadcast(chosen), "doc_id")).select("quality", "statistics"))


def document_quality(spark: SparkSession, input_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality of all documents; fold 0 of 5 is held out: doc_id, held_out, score, predicted.

    Repeated rows are scored alike, and an empty text is scored as any other.
    """
    docs, held_out = documents(spark, input_dir).select("doc_id", "text"), fold(F.col("doc_id"), 5) == 0
    score = learn_quality(docs, read_table(spark, input_dir, LABELS).where(~held_out))
    return (with_statistics(docs).select("doc_id", held_out.alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
