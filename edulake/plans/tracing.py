"""Probability that a learner has mastered a knowledge point (Bayesian knowledge tracing).

Each (learner, course, point) is a hidden two-state process: not yet
mastered or mastered.  Before the first answer it is mastered with
probability ``p_init``; an answer is right with probability ``1 - p_slip``
when mastered and ``p_guess`` when not; after each answer an unmastered
point becomes mastered with probability ``p_learn``.

One answer maps the unnormalised state ``(m, n)`` (mastered, not) to

    right:  (m (1-s) + n g l,     n g (1-l))
    wrong:  (m s     + n (1-g) l, n (1-g) (1-l))

which is an upper-triangular 2x2 matrix.  The posterior after a sequence
is the ordered product of its matrices applied to ``(p_init, 1-p_init)``.
The product is associative, so it is computed as a tree over time:
matrices of one minute are multiplied in order, then the minutes of a day,
then the days of a key.  Every group in the tree is bounded by time (one
learner's answers to one point in a minute, minutes in a day, days in the
history), so no task ever holds a whole learner's sequence, however many
answers that learner sends.  Products are rescaled at each step; the
posterior is a ratio and does not change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake.functions import columns as C
from edulake.plans.topics import MASTERY_KEYS
from edulake.sources import tables as T
from edulake.sources import topics as TP

P_INIT = 0.2
P_LEARN = 0.15
P_SLIP = 0.1
P_GUESS = 0.2
MASTERED = 0.95


def _step_matrix(right: Column, p_learn: float, p_slip: float, p_guess: float) -> Column:
    s, g, lr = F.lit(p_slip), F.lit(p_guess), F.lit(p_learn)
    return F.struct(
        F.when(right, 1 - s).otherwise(s).alias("a"),
        F.when(right, g * lr).otherwise((1 - g) * lr).alias("b"),
        F.when(right, g * (1 - lr)).otherwise((1 - g) * (1 - lr)).alias("c"))


def _ordered_product(items: Column) -> Column:
    """Product M_n ... M_1 of upper-triangular matrices (a, b, c) given in time order, rescaled."""
    identity = F.struct(F.lit(1.0).alias("a"), F.lit(0.0).alias("b"), F.lit(1.0).alias("c"))

    def step(acc: Column, x: Column) -> Column:
        a = x["m"]["a"] * acc["a"]
        b = x["m"]["a"] * acc["b"] + x["m"]["b"] * acc["c"]
        c = x["m"]["c"] * acc["c"]
        top = F.greatest(a, b, c)
        return F.struct((a / top).alias("a"), (b / top).alias("b"), (c / top).alias("c"))

    return F.aggregate(F.array_sort(items), identity, step)


def _reduce(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    return (df.groupBy(*keys)
              .agg(_ordered_product(F.collect_list(F.struct(F.col(order).alias("o"), F.col("m").alias("m"))))
                   .alias("m"), F.sum("answers").alias("answers"), F.sum("correct").alias("correct")))


def trace_rows(answers: DataFrame, p_init: float = P_INIT, p_learn: float = P_LEARN, p_slip: float = P_SLIP,
               p_guess: float = P_GUESS) -> DataFrame:
    """Per (userid, courseid, pointid): answers, right answers and the posterior mastery probability.

    ``answers`` needs the key columns, ``istrue`` and an ``order`` column
    (a struct sorting answers in time) plus ``minute`` and ``day`` texts.
    """
    right = F.col("istrue") == "1"
    ev = answers.select(*MASTERY_KEYS, "minute", "day", F.col("order").alias("o0"),
                        _step_matrix(right, p_learn, p_slip, p_guess).alias("m"),
                        F.lit(1).cast("bigint").alias("answers"), right.cast("bigint").alias("correct"))
    minutes = _reduce(ev, MASTERY_KEYS + ["day", "minute"], "o0")
    days = _reduce(minutes, MASTERY_KEYS + ["day"], "minute")
    keys = _reduce(days, MASTERY_KEYS, "day")
    m0, n0 = F.lit(p_init), F.lit(1 - p_init)
    mastered = F.col("m.a") * m0 + F.col("m.b") * n0
    p = mastered / (mastered + F.col("m.c") * n0)
    return keys.select(*MASTERY_KEYS, "answers", "correct", p.alias("p_mastery"),
                       (p >= MASTERED).alias("mastered"))


def ordered_answers(messages: DataFrame) -> DataFrame:
    """Parsed answer messages with their time order: event time, then arrival, partition and offset.

    Messages whose event time is not a valid time are placed by arrival time.
    """
    a = TP.parse_answers(messages, keep=("timestamp", "partition", "offset"))
    event = C.utc_timestamp("createtime")
    when = F.coalesce(event, F.col("timestamp"))
    return a.select(*MASTERY_KEYS, "istrue",
                    F.date_format(when, "yyyy-MM-dd HH:mm").alias("minute"),
                    F.date_format(when, "yyyy-MM-dd").alias("day"),
                    F.struct(when.alias("t"), F.col("timestamp").alias("arrival"), "partition", "offset")
                     .alias("order"))


def point_mastery_tracing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mastery probability per learner, course and point from the whole answer topic."""
    msgs = T.topic_messages(spark, input_dir, TP.ANSWER_TOPIC)
    return trace_rows(ordered_answers(msgs))
