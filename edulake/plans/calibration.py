"""Question difficulty and learner ability from right and wrong answers (Rasch model).

Model: a learner ``u`` with ability ``theta_u`` answers question ``q`` of
difficulty ``b_q`` correctly with probability ``sigmoid(theta_u - b_q)``.
Abilities and difficulties are fitted jointly by alternating Newton steps
on the penalised log-likelihood (a normal prior with variance ``prior_var``
keeps learners or questions with all-right or all-wrong answers finite);
difficulties are centred per site after each step.

Distributed plan:

* answers are first reduced to one cell per (learner, question, site) with
  its attempt and correct counts; a cell is bounded by the question bank,
  so a learner who sends a third of all answers still has few cells;
* cells are hash-partitioned by learner once and checkpointed, and so are
  the abilities; each iteration joins them where they lie and broadcasts the
  difficulties, which are bounded by the question bank, so cells never move
  again; sums per question are partial aggregates;
* parameters are checkpointed every iteration, so lineage stays one
  iteration long and a lost executor recomputes at most one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake import session as sess
from edulake.operators.joins import checked_broadcast
from edulake.plans.quiz import answer_rows
from edulake.sources.warehouse import Warehouse

# Steps end when no difficulty moves by more than this; the limit only guards against data that never settle.
TOLERANCE = 0.001
ITERATIONS = 100
PRIOR_VAR = 4.0
MAX_STEP = 2.0


def response_cells(answers: DataFrame) -> DataFrame:
    """Per (userid, questionid, dn): attempts and correct attempts, from answers marked '0' or '1'."""
    judged = answers.where(F.col("istrue").isin("0", "1") & F.col("userid").isNotNull()
                           & F.col("questionid").isNotNull())
    return (judged.groupBy("userid", "questionid", "dn")
                  .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("istrue") == "1").alias("k")))


def _newton(value: F.Column, grad: F.Column, hess: F.Column) -> F.Column:
    step = grad / hess
    return value + F.greatest(F.lit(-MAX_STEP), F.least(F.lit(MAX_STEP), step))


def fit(cells: DataFrame, iterations: int = ITERATIONS, prior_var: float = PRIOR_VAR,
        tolerance: float = TOLERANCE) -> tuple[DataFrame, DataFrame]:
    """Fit abilities and difficulties from response cells.

    Returns ``(learners, questions)``: (userid, dn, answers, correct, theta)
    and (questionid, dn, answers, correct, b).
    """
    # Adaptive plans do not tell how a checkpoint is partitioned, and every join would move the cells again.
    with sess.settings(cells.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return _fit(cells, iterations, prior_var, tolerance)


def _fit(cells: DataFrame, iterations: int, prior_var: float, tolerance: float) -> tuple[DataFrame, DataFrame]:
    cells = cells.repartition("userid", "dn").sortWithinPartitions("userid", "dn").checkpoint()
    theta = (cells.groupBy("userid", "dn").agg(F.sum("n").alias("answers"), F.sum("k").alias("correct"))
                  .withColumn("theta", F.lit(0.0)).checkpoint())
    diff = (cells.groupBy("questionid", "dn").agg(F.sum("n").alias("answers"), F.sum("k").alias("correct"))
                 .withColumn("b", F.lit(0.0)).checkpoint())
    inv_var = 1.0 / prior_var
    send = F.broadcast if checked_broadcast(diff) is not None else (lambda df: df)
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(F.col("b") - F.col("theta")))
    for _ in range(iterations):
        j = cells.join(theta.select("userid", "dn", "theta"), ["userid", "dn"]).join(
            send(diff.select("questionid", "dn", "b")), ["questionid", "dn"])
        # Ability step: d/dtheta = sum(k - n p) - theta / var.
        g = (j.groupBy("userid", "dn")
              .agg(F.sum(F.col("k") - F.col("n") * p).alias("g"), F.sum(F.col("n") * p * (1 - p)).alias("h")))
        theta = (theta.join(g, ["userid", "dn"])
                      .select("userid", "dn", "answers", "correct",
                              _newton(F.col("theta"), F.col("g") - F.col("theta") * inv_var,
                                      F.col("h") + inv_var).alias("theta"))
                      .checkpoint())
        j = cells.join(theta.select("userid", "dn", "theta"), ["userid", "dn"]).join(
            send(diff.select("questionid", "dn", "b")), ["questionid", "dn"])
        # Difficulty step: d/db = sum(n p - k) - b / var; then centre per site.
        g = (j.groupBy("questionid", "dn")
              .agg(F.sum(F.col("n") * p - F.col("k")).alias("g"), F.sum(F.col("n") * p * (1 - p)).alias("h")))
        stepped = diff.join(g, ["questionid", "dn"]).select(
            "questionid", "dn", "answers", "correct", F.col("b").alias("before"),
            _newton(F.col("b"), F.col("g") - F.col("b") * inv_var, F.col("h") + inv_var).alias("b")).checkpoint()
        means = stepped.groupBy("dn").agg(F.avg("b").alias("mean_b"))
        diff = (stepped.join(means, ["dn"])
                       .select("questionid", "dn", "answers", "correct", (F.col("b") - F.col("mean_b")).alias("b"), "before")
                       .checkpoint())
        moved = diff.agg(F.max(F.abs(F.col("b") - F.col("before")))).first()[0]
        diff = diff.drop("before")
        if moved is None or moved <= tolerance:
            break
    return theta, diff


def predict(cells: DataFrame, theta: DataFrame, diff: DataFrame) -> DataFrame:
    """Cells with the fitted probability of a right answer (null when learner or question is unseen)."""
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(F.col("b") - F.col("theta")))
    return (cells.join(theta, ["userid", "dn"], "left").join(diff, ["questionid", "dn"], "left")
                 .withColumn("p", p))


def question_difficulty_model(spark: SparkSession, input_dir: str, iterations: int = ITERATIONS) -> DataFrame:
    """Fitted difficulty per question and ability per learner, over all answers.

    Returns one row per question (``entity`` 'question') and per learner
    (``entity`` 'learner') with its attempts, right answers and estimate,
    and writes them to the warehouse.
    """
    wh = Warehouse.for_inputs(spark, input_dir)
    theta, diff = fit(response_cells(answer_rows(spark, input_dir)), iterations)
    questions = diff.select(F.lit("question").alias("entity"), F.col("questionid").cast("bigint").alias("id"), "dn",
                            "answers", "correct", F.col("b").alias("estimate"))
    learners = theta.select(F.lit("learner").alias("entity"), F.col("userid").alias("id"), "dn", "answers",
                            "correct", F.col("theta").alias("estimate"))
    return wh.write(questions.unionByName(learners), "model/question_difficulty", partition_by=("entity", "dn"),
                    mode="replace")
