"""Quiz warehouse: question-bank and answer logs to clean tables, dimensions,
the answer wide table and the paper reports.

Clean tables
    One schema-driven loader (`edulake.sources.jsonlines.parse_log`) per log;
    each writes a table partitioned by (dt, dn), replacing only the
    partitions it writes.

Dimensions
    Built from the bank's clean rows reduced to the latest version of each
    record per site (greatest dt, ties to the greatest raw line).  They are
    small and fixed-size; they are written as tables so that the planner
    sees their real size when it chooses a broadcast or a shuffle join.

Answer wide table
    The answer fact joined to the five dimensions on (id, dn).  The chapter
    dimension has one row per chapter, point and linked question; an answer
    joins the rows of its own question.

Reports
    Score bands with the distinct learners per band, and pass counts with
    the pass rate, per published paper, day and site.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake import schemas as S
from edulake.functions import columns as C
from edulake.operators.days import latest_day
from edulake.operators.joins import checked_broadcast
from edulake.plans.concurrent import run_all
from edulake.sources import tables
from edulake.sources.jsonlines import field, parse_log, parse_objects, reference_load_sql, spec_keys, text, typed_columns
from edulake.sources.warehouse import Warehouse

QUIZ_LOAD_ORDER = [
    "question", "chapter", "chapter_list", "point", "point_question", "site_course", "course",
    "course_edusubject", "website", "major", "business", "paper_view", "center_paper", "paper",
    "center", "question_type",
]

PASS_MARK = 60

# Shares that a day and site of the answer wide table is moved in, where it has to be moved.
WIDE_SLOTS = 16

# Name of each load in the load-all report: the load's own name, which
# differs from its log name only for the course-subject links.
LOAD_NAMES = {log: ("course_subject" if log == "course_edusubject" else log)
              for log in QUIZ_LOAD_ORDER + ["answer"]}

# DuckDB SQL stating the rows of each clean quiz table, for tests.
CLEAN_TABLE_SQL = {
    **{log: reference_load_sql(spec, "quiz_lines", f"log_name = '{log}'") for log, spec in S.QUIZ_LOGS.items()},
    "answer": reference_load_sql(S.ANSWER, "answer_lines"),
}


def clean_table(name: str) -> str:
    return f"clean/{name}"
QUIZ_LOAD_ALL_SQL = " UNION ALL ".join(
    f"SELECT '{LOAD_NAMES[log]}' AS table_name, count(*) AS rows FROM ({CLEAN_TABLE_SQL[log]})"
    for log in QUIZ_LOAD_ORDER + ["answer"])


# --- loads -----------------------------------------------------------------

class QuizBank:
    """Question-bank logs of one input, parsed once per job; all sixteen unless some are named.

    The bank is fixed-size reference data (it does not grow with the
    answers), so its parsed lines are kept in memory for the job's several
    loads and dimensions instead of re-reading the raw lines for each.
    """

    def __init__(self, spark: SparkSession, input_dir: str, *logs: str):
        self.logs = logs or tuple(S.QUIZ_LOGS)
        lines = tables.quiz_lines(spark, input_dir, *self.logs)
        keys = spec_keys(*(S.QUIZ_LOGS[log] for log in self.logs))
        self.parsed = parse_objects(lines, keys, keep=("log_name", "value")).persist(StorageLevel.MEMORY_AND_DISK)
        # Fill the cache once, before several jobs read it at the same time.
        self.parsed.count()
        self._latest: DataFrame | None = None

    def rows(self, log: str, keep_raw: bool = False) -> DataFrame:
        """Typed rows of one bank log."""
        keep = [F.col("value")] if keep_raw else []
        return (self.parsed.where(F.col("log_name") == log)
                           .select(*keep, *typed_columns(S.QUIZ_LOGS[log])))

    def _latest_all(self) -> DataFrame:
        """Latest version of every bank record, all logs in one aggregation.

        Records are keyed by (log, typed record key, site); the winner has the
        greatest dt, ties to the greatest raw line.  One shuffle serves all
        logs, and the result (one row per record) is cached.
        """
        if self._latest is None:
            key = None
            for log in self.logs:
                typed = F.array(*[c.cast("bigint") for c in typed_columns(S.QUIZ_LOGS[log], only=S.QUIZ_KEYS[log])])
                key = (F.when(F.col("log_name") == log, typed) if key is None
                       else key.when(F.col("log_name") == log, typed))
            day, site = text(field("__obj", "dt")), text(field("__obj", "dn"))
            winners = (self.parsed.groupBy("log_name", key.alias("__key"), site.alias("__dn"))
                                  .agg(F.max_by(F.col("__obj"), F.struct(day, F.col("value")))
                                        .alias("__obj")))
            self._latest = winners.select("log_name", "__obj").persist(StorageLevel.MEMORY_AND_DISK)
            self._latest.count()
        return self._latest

    def latest(self, log: str) -> DataFrame:
        """Latest version of each record per site: greatest dt, ties to the greatest raw line."""
        return (self._latest_all().where(F.col("log_name") == log)
                                  .select(*typed_columns(S.QUIZ_LOGS[log])))

    def close(self) -> None:
        self.parsed.unpersist()
        if self._latest is not None:
            self._latest.unpersist()


def bank_rows(spark: SparkSession, input_dir: str, log: str) -> DataFrame:
    """Typed rows of one question-bank log, read on their own."""
    return parse_log(tables.quiz_lines(spark, input_dir, log), S.QUIZ_LOGS[log])


def answer_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Typed rows of the answer log (the fact)."""
    return parse_log(tables.log_lines(spark, input_dir, tables.ANSWER_LINES), S.ANSWER)


def load_bank_log(spark: SparkSession, input_dir: str, log: str, wh: Warehouse | None = None) -> DataFrame:
    wh = wh or Warehouse.for_inputs(spark, input_dir)
    return wh.write(bank_rows(spark, input_dir, log), clean_table(log))


def load_answer(spark: SparkSession, input_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Answer log lines to the clean answer fact table."""
    wh = wh or Warehouse.for_inputs(spark, input_dir)
    return wh.write(answer_rows(spark, input_dir), clean_table("answer"))


def load_question(spark: SparkSession, input_dir: str) -> DataFrame:
    return load_bank_log(spark, input_dir, "question")


def load_chapter(spark: SparkSession, input_dir: str) -> DataFrame:
    return load_bank_log(spark, input_dir, "chapter")


def load_chapter_list(spark: SparkSession, input_dir: str) -> DataFrame:
    return load_bank_log(spark, input_dir, "chapter_list")


def load_point(spark: SparkSession, input_dir: str) -> DataFrame:
    return load_bank_log(spark, input_dir, "point")


def load_point_question(spark: SparkSession, input_dir: str) -> DataFrame:
    return load_bank_log(spark, input_dir, "point_question")


def load_site_course(spark: SparkSession, input_dir: str) -> DataFrame:
    return load_bank_log(spark, input_dir, "site_course")


def load_course(spark: SparkSession, input_dir: str) -> DataFrame:
    return load_bank_log(spark, input_dir, "course")


def load_course_subject(spark: SparkSession, input_dir: str) -> DataFrame:
    return load_bank_log(spark, input_dir, "course_edusubject")


def load_website(spark: SparkSession, input_dir: str) -> DataFrame:
    return load_bank_log(spark, input_dir, "website")


def load_major(spark: SparkSession, input_dir: str) -> DataFrame:
    return load_bank_log(spark, input_dir, "major")


def load_business(spark: SparkSession, input_dir: str) -> DataFrame:
    return load_bank_log(spark, input_dir, "business")


def load_paper_view(spark: SparkSession, input_dir: str) -> DataFrame:
    return load_bank_log(spark, input_dir, "paper_view")


def load_center_paper(spark: SparkSession, input_dir: str) -> DataFrame:
    return load_bank_log(spark, input_dir, "center_paper")


def load_paper(spark: SparkSession, input_dir: str) -> DataFrame:
    return load_bank_log(spark, input_dir, "paper")


def load_center(spark: SparkSession, input_dir: str) -> DataFrame:
    return load_bank_log(spark, input_dir, "center")


def load_question_type(spark: SparkSession, input_dir: str) -> DataFrame:
    return load_bank_log(spark, input_dir, "question_type")


def load_all(spark: SparkSession, input_dir: str, wh: Warehouse | None = None,
             bank: QuizBank | None = None) -> DataFrame:
    """All seventeen quiz loads; one row per clean table with its row count.

    The bank's lines are parsed once for the sixteen bank tables; counts are
    observed while writing, not by a second pass.
    """
    wh = wh or Warehouse.for_inputs(spark, input_dir)
    own = bank is None
    bank = bank or QuizBank(spark, input_dir)
    jobs = [lambda log=log: wh.write_counted(bank.rows(log), clean_table(log))[1] for log in QUIZ_LOAD_ORDER]
    jobs.append(lambda: wh.write_counted(answer_rows(spark, input_dir), clean_table("answer"))[1])
    try:
        rows = run_all(jobs)
    finally:
        if own:
            bank.close()
    counts = [(LOAD_NAMES[log], n) for log, n in zip(QUIZ_LOAD_ORDER + ["answer"], rows)]
    return spark.createDataFrame(counts, "table_name string, rows bigint")


# --- dimensions --------------------------------------------------------------

def chapter_dimension_rows(bank: QuizBank) -> DataFrame:
    """Each chapter with its chapter list, knowledge points and their linked questions."""
    ch = bank.latest("chapter")
    cl = bank.latest("chapter_list").select(
        "chapterlistid", "dn", "chapterlistname", "chapterallnum")
    pt = bank.latest("point").select(
        "pointid", "chapterid", "dn", "pointname", "pointyear", "chapter", "excisenum", "pointlistid",
        "pointdescribe", "pointlevel", "typelist", F.col("score").alias("point_score"), "thought", "remid",
        "pointnamelist", "typelistids", "pointlist")
    pq = bank.latest("point_question").select("pointid", "questionid", "dn", "questype")
    j = (ch.join(cl, ["chapterlistid", "dn"])
           .join(pt, ["chapterid", "dn"])
           .join(pq, ["pointid", "dn"]))
    return j.select(
        "chapterid", "chapterlistid", "chaptername", "sequence", "showstatus", "status",
        F.col("creator").alias("chapter_creator"), F.col("createtime").alias("chapter_createtime"),
        F.col("courseid").alias("chapter_courseid"), "chapternum", "chapterallnum", "outchapterid",
        "chapterlistname", "pointid", "questionid", "questype", "pointname", "pointyear", "chapter",
        "excisenum", "pointlistid", "pointdescribe", "pointlevel", "typelist", "point_score", "thought",
        "remid", "pointnamelist", "typelistids", "pointlist", "dt", "dn")


def course_dimension_rows(bank: QuizBank) -> DataFrame:
    """Each site course with its course and the course's subject links."""
    sc = bank.latest("site_course").drop("dt")
    co = bank.latest("course").select(
        "courseid", "dn", "majorid", "coursename", "isadvc", "chapterlistid", "pointlistid")
    ce = bank.latest("course_edusubject").select("courseid", "dn", "courseeduid", "edusubjectid")
    j = sc.join(co, ["courseid", "dn"]).join(ce, ["courseid", "dn"])
    return j.select(
        "sitecourseid", "siteid", "courseid", "sitecoursename", "coursechapter",
        F.col("sequence").alias("course_sequence"), F.col("status").alias("course_status"),
        F.col("creator").alias("sitecourse_creator"), F.col("createtime").alias("sitecourse_createtime"),
        "helppaperstatus", "servertype", "boardid", "showstatus", "majorid", "coursename", "isadvc",
        "chapterlistid", "pointlistid", "courseeduid", "edusubjectid", "dn")


def major_dimension_rows(bank: QuizBank) -> DataFrame:
    """Each major with its quiz website and business line."""
    mj = bank.latest("major")
    ws = bank.latest("website").select(
        "siteid", "dn", "sitename", "domain", "multicastserver", "templateserver", "multicastgateway",
        "multicastport")
    bs = bank.latest("business").select("businessid", "dn", "businessname")
    j = mj.join(ws, ["siteid", "dn"]).join(bs, ["businessid", "dn"])
    return j.select(
        "majorid", "businessid", "majorname", "shortname", F.col("status").alias("major_status"),
        F.col("sequence").alias("major_sequence"), F.col("creator").alias("major_creator"),
        F.col("createtime").alias("major_createtime"), "businessname", "sitename", "domain",
        "multicastserver", "templateserver", "multicastgateway", "multicastport", "dn")


def paper_dimension_rows(bank: QuizBank) -> DataFrame:
    """Each published paper with its exam paper and, if any, its topics."""
    pv = bank.latest("paper_view")
    pp = bank.latest("paper").select(
        "paperid", "dn", "papercatid", "courseid", "paperyear", "suitnum", "papername", "totalscore")
    cp = bank.latest("center_paper").select(
        "paperviewid", "dn", "centerid", F.col("sequence").alias("paper_sequence"))
    ce = bank.latest("center").select(
        "centerid", "dn", "centername", "centeryear", "centertype", "provideuser", "centerviewtype",
        F.col("stage").alias("paper_stage"))
    j = (pv.join(pp, ["paperid", "dn"])
           .join(cp, ["paperviewid", "dn"], "left")
           .join(ce, ["centerid", "dn"], "left"))
    return j.select(
        "paperviewid", "paperid", "paperviewname", "paperparam", "openstatus", "explainurl", "iscontest",
        "contesttime", "conteststarttime", "contestendtime", "contesttimelimit", "dayiid",
        F.col("status").alias("paper_status"), F.col("creator").alias("paper_view_creator"),
        F.col("createtime").alias("paper_view_createtime"), "paperviewcatid", "modifystatus", "description",
        "paperuse", "testreport", "centerid", "paper_sequence", "centername", "centeryear", "centertype",
        "provideuser", "centerviewtype", "paper_stage", "papercatid", "courseid", "paperyear", "suitnum",
        "papername", "totalscore", "dn")


def question_dimension_rows(bank: QuizBank) -> DataFrame:
    """Each question with its question type."""
    q = bank.latest("question")
    t = bank.latest("question_type").select(
        "quesviewtype", "dn", F.col("description").alias("question_description"),
        F.col("splitscoretype").alias("question_splitscoretype"))
    j = q.join(t, ["quesviewtype", "dn"])
    return j.select(
        "questionid", F.col("parentid").alias("question_parentid"), "questypeid", "quesviewtype",
        F.col("content").alias("question_content"), F.col("answer").alias("question_answer"),
        F.col("analysis").alias("question_analysis"), F.col("limitminute").alias("question_limitminute"),
        F.col("score").alias("question_score"), "splitscore", "lecture",
        F.col("creator").alias("question_creator"), F.col("createtime").alias("question_createtime"),
        F.col("modifystatus").alias("question_modifystatus"), F.col("attanswer").alias("question_attanswer"),
        F.col("questag").alias("question_questag"), F.col("vanalysisaddr").alias("question_vanalysisaddr"),
        F.col("difficulty").alias("question_difficulty"), "quesskill", "vdeoaddr", "question_description",
        "question_splitscoretype", "dn")


# Each dimension's rows, partition columns and the logs that it reads.
DIMENSIONS = {
    "chapter": (chapter_dimension_rows, ("dt", "dn"), ["chapter", "chapter_list", "point", "point_question"]),
    "course": (course_dimension_rows, ("dn",), ["site_course", "course", "course_edusubject"]),
    "major": (major_dimension_rows, ("dn",), ["major", "website", "business"]),
    "paper": (paper_dimension_rows, ("dn",), ["paper_view", "paper", "center_paper", "center"]),
    "question": (question_dimension_rows, ("dn",), ["question", "question_type"]),
}


def build_dimension(spark: SparkSession, input_dir: str, name: str, wh: Warehouse | None = None,
                    bank: QuizBank | None = None) -> DataFrame:
    wh = wh or Warehouse.for_inputs(spark, input_dir)
    own = bank is None
    rows, parts, logs = DIMENSIONS[name]
    bank = bank or QuizBank(spark, input_dir, *logs)
    try:
        return wh.write(rows(bank), f"dim/{name}", partition_by=parts, mode="replace")
    finally:
        if own:
            bank.close()


def chapter_dimension(spark: SparkSession, input_dir: str) -> DataFrame:
    return build_dimension(spark, input_dir, "chapter")


def course_dimension(spark: SparkSession, input_dir: str) -> DataFrame:
    return build_dimension(spark, input_dir, "course")


def major_dimension(spark: SparkSession, input_dir: str) -> DataFrame:
    return build_dimension(spark, input_dir, "major")


def paper_dimension(spark: SparkSession, input_dir: str) -> DataFrame:
    return build_dimension(spark, input_dir, "paper")


def question_dimension(spark: SparkSession, input_dir: str) -> DataFrame:
    return build_dimension(spark, input_dir, "question")


def build_dimensions(spark: SparkSession, input_dir: str, wh: Warehouse,
                     bank: QuizBank | None = None) -> dict[str, DataFrame]:
    """All five dimensions, written as tables; the bank is parsed once for all of them."""
    own = bank is None
    bank = bank or QuizBank(spark, input_dir, *(log for _, _, logs in DIMENSIONS.values() for log in logs))
    try:
        bank._latest_all()
        names = list(DIMENSIONS)
        built = run_all([lambda n=n: build_dimension(spark, input_dir, n, wh, bank) for n in names])
        return dict(zip(names, built))
    finally:
        if own:
            bank.close()


# --- answer wide table ---------------------------------------------------------

ANSWER_WIDE_COLUMNS = (
    "userid courseid questionid useranswer istrue lasttime opertype paperid spendtime chapterid "
    "chaptername chapternum chapterallnum outchapterid chapterlistname pointid questype pointyear chapter "
    "pointname excisenum pointdescribe pointlevel typelist point_score thought remid pointnamelist "
    "typelistids pointlist sitecourseid siteid sitecoursename coursechapter course_sequence course_status "
    "course_creator course_createtime servertype helppaperstatus boardid showstatus majorid coursename "
    "isadvc chapterlistid pointlistid courseeduid edusubjectid businessid majorname shortname major_status "
    "major_sequence major_creator major_createtime businessname sitename domain multicastserver "
    "templateserver multicastgateway multicastport paperviewid paperviewname paperparam openstatus "
    "explainurl iscontest contesttime conteststarttime contestendtime contesttimelimit dayiid paper_status "
    "paper_view_creator paper_view_createtime paperviewcatid modifystatus description paperuse testreport "
    "centerid paper_sequence centername centeryear centertype provideuser centerviewtype paper_stage "
    "papercatid paperyear suitnum papername totalscore question_parentid questypeid quesviewtype "
    "question_content question_answer question_analysis question_limitminute score splitscore lecture "
    "question_creator question_createtime question_modifystatus question_attanswer question_questag "
    "question_vanalysisaddr question_difficulty quesskill vdeoaddr question_description "
    "question_splitscoretype user_question_answer dt dn"
).split()


def _latest_sql(log: str) -> str:
    keys = ", ".join(list(S.QUIZ_KEYS[log]) + ["dn"])
    rows = reference_load_sql(S.QUIZ_LOGS[log], "quiz_lines", f"log_name = '{log}'", keep_line=True)
    return (f"SELECT * EXCLUDE (value, rn) FROM (SELECT *, row_number() OVER (PARTITION BY {keys} "
            f"ORDER BY dt DESC NULLS LAST, value DESC) AS rn FROM ({rows})) WHERE rn = 1")


_LATEST = ",\n".join(f"{log} AS ({_latest_sql(log)})" for log in S.QUIZ_LOGS)

# DuckDB SQL stating the dimensions, the answer wide table and the reports, for tests.
CHAPTER_DIMENSION_SQL = f"""WITH {_LATEST}
SELECT ch.chapterid, ch.chapterlistid, ch.chaptername, ch.sequence, ch.showstatus, ch.status,
       ch.creator AS chapter_creator, ch.createtime AS chapter_createtime, ch.courseid AS chapter_courseid,
       ch.chapternum, cl.chapterallnum, ch.outchapterid, cl.chapterlistname, pt.pointid, pq.questionid, pq.questype,
       pt.pointname, pt.pointyear, pt.chapter, pt.excisenum, pt.pointlistid, pt.pointdescribe, pt.pointlevel,
       pt.typelist, pt.score AS point_score, pt.thought, pt.remid, pt.pointnamelist, pt.typelistids, pt.pointlist,
       ch.dt, ch.dn
FROM chapter ch
JOIN chapter_list cl ON cl.chapterlistid = ch.chapterlistid AND cl.dn = ch.dn
JOIN point pt ON pt.chapterid = ch.chapterid AND pt.dn = ch.dn
JOIN point_question pq ON pq.pointid = pt.pointid AND pq.dn = pt.dn"""

COURSE_DIMENSION_SQL = f"""WITH {_LATEST}
SELECT sc.sitecourseid, sc.siteid, sc.courseid, sc.sitecoursename, sc.coursechapter, sc.sequence AS course_sequence,
       sc.status AS course_status, sc.creator AS sitecourse_creator, sc.createtime AS sitecourse_createtime,
       sc.helppaperstatus, sc.servertype, sc.boardid, sc.showstatus, co.majorid, co.coursename, co.isadvc,
       co.chapterlistid, co.pointlistid, ce.courseeduid, ce.edusubjectid, sc.dn
FROM site_course sc
JOIN course co ON co.courseid = sc.courseid AND co.dn = sc.dn
JOIN course_edusubject ce ON ce.courseid = sc.courseid AND ce.dn = sc.dn"""

MAJOR_DIMENSION_SQL = f"""WITH {_LATEST}
SELECT mj.majorid, mj.businessid, mj.majorname, mj.shortname, mj.status AS major_status, mj.sequence AS major_sequence,
       mj.creator AS major_creator, mj.createtime AS major_createtime, bs.businessname, ws.sitename, ws.domain,
       ws.multicastserver, ws.templateserver, ws.multicastgateway, ws.multicastport, mj.dn
FROM major mj
JOIN website ws ON ws.siteid = mj.siteid AND ws.dn = mj.dn
JOIN business bs ON bs.businessid = mj.businessid AND bs.dn = mj.dn"""

PAPER_DIMENSION_SQL = f"""WITH {_LATEST}
SELECT pv.paperviewid, pv.paperid, pv.paperviewname, pv.paperparam, pv.openstatus, pv.explainurl, pv.iscontest,
       pv.contesttime, pv.conteststarttime, pv.contestendtime, pv.contesttimelimit, pv.dayiid,
       pv.status AS paper_status, pv.creator AS paper_view_creator, pv.createtime AS paper_view_createtime,
       pv.paperviewcatid, pv.modifystatus, pv.description, pv.paperuse, pv.testreport, cp.centerid,
       cp.sequence AS paper_sequence, ce.centername, ce.centeryear, ce.centertype, ce.provideuser, ce.centerviewtype,
       ce.stage AS paper_stage, pp.papercatid, pp.courseid, pp.paperyear, pp.suitnum, pp.papername, pp.totalscore, pv.dn
FROM paper_view pv
JOIN paper pp ON pp.paperid = pv.paperid AND pp.dn = pv.dn
LEFT JOIN center_paper cp ON cp.paperviewid = pv.paperviewid AND cp.dn = pv.dn
LEFT JOIN center ce ON ce.centerid = cp.centerid AND ce.dn = pv.dn"""

QUESTION_DIMENSION_SQL = f"""WITH {_LATEST}
SELECT q.questionid, q.parentid AS question_parentid, q.questypeid, q.quesviewtype, q.content AS question_content,
       q.answer AS question_answer, q.analysis AS question_analysis, q.limitminute AS question_limitminute,
       q.score AS question_score, q.splitscore, q.lecture, q.creator AS question_creator,
       q.createtime AS question_createtime, q.modifystatus AS question_modifystatus,
       q.attanswer AS question_attanswer, q.questag AS question_questag,
       q.vanalysisaddr AS question_vanalysisaddr, q.difficulty AS question_difficulty, q.quesskill, q.vdeoaddr,
       t.description AS question_description, t.splitscoretype AS question_splitscoretype, q.dn
FROM question q JOIN question_type t ON t.quesviewtype = q.quesviewtype AND t.dn = q.dn"""

# The columns of the answer wide table that the paper reports read.
_WIDE_FOR_REPORTS_SQL = f"""
WITH a AS ({CLEAN_TABLE_SQL["answer"]}),
cd AS ({COURSE_DIMENSION_SQL}), hd AS ({CHAPTER_DIMENSION_SQL}), md AS ({MAJOR_DIMENSION_SQL}),
pd AS ({PAPER_DIMENSION_SQL}), qd AS ({QUESTION_DIMENSION_SQL})
SELECT a.userid, a.score, a.dt, a.dn, pd.paperviewid, pd.paperviewname FROM a
JOIN cd ON cd.sitecourseid = a.sitecourseid AND cd.dn = a.dn
JOIN hd ON hd.chapterid = a.chapterid AND hd.dn = a.dn
JOIN md ON md.majorid = a.majorid AND md.dn = a.dn
JOIN pd ON pd.paperviewid = a.paperviewid AND pd.dn = a.dn
JOIN qd ON qd.questionid = a.questionid AND qd.dn = a.dn"""

PAPER_PASS_RATE_SQL = f"""
WITH w AS ({_WIDE_FOR_REPORTS_SQL}),
c AS (SELECT paperviewid, paperviewname, dt, dn,
             count(*) FILTER (WHERE score >= 0 AND score <= {PASS_MARK}) AS unpass_count,
             count(*) FILTER (WHERE score > {PASS_MARK}) AS pass_count FROM w GROUP BY paperviewid, paperviewname, dt, dn)
SELECT paperviewid, paperviewname, unpass_count, pass_count,
       CASE WHEN pass_count + unpass_count > 0 THEN
            ((20 * pass_count + pass_count + unpass_count) // (2 * (pass_count + unpass_count)) / 10.0)::DECIMAL(4,1)
       END AS rate, dt, dn
FROM c"""

PAPER_SCORE_SEGMENTS_SQL = f"""
WITH w AS ({_WIDE_FOR_REPORTS_SQL}),
b AS (SELECT *, CASE WHEN score >= 0 AND score <= 20 THEN '0-20' WHEN score > 20 AND score <= 40 THEN '20-40'
                     WHEN score > 40 AND score <= 60 THEN '40-60' WHEN score > 60 AND score <= 80 THEN '60-80'
                     WHEN score > 80 AND score <= 100 THEN '80-100' END AS score_segment FROM w)
SELECT paperviewid, paperviewname, score_segment,
       coalesce(array_to_string(list_sort(list(DISTINCT userid) FILTER (WHERE userid IS NOT NULL)), ','), '') AS userids,
       dt, dn
FROM b GROUP BY paperviewid, paperviewname, score_segment, dt, dn"""

QUIZ_WAREHOUSE_DAY_SQL = f"""
SELECT * FROM ({PAPER_PASS_RATE_SQL}) r
WHERE dt = (SELECT max(dt) FROM ({CLEAN_TABLE_SQL["answer"]}) WHERE regexp_full_match(dt, '[0-9]{{8}}'))"""

# Which answers the wide table's joins lose: the report's column, the dimension and the answer's key in it.
JOIN_LOSSES = [("no_course", "course", "sitecourseid"), ("no_chapter", "chapter", "chapterid"),
               ("no_major", "major", "majorid"), ("no_paper", "paper", "paperviewid"),
               ("no_question", "question", "questionid")]

ANSWER_JOIN_LOSSES_SQL = f"""
WITH a AS ({CLEAN_TABLE_SQL["answer"]}),
cd AS ({COURSE_DIMENSION_SQL}), hd AS ({CHAPTER_DIMENSION_SQL}), md AS ({MAJOR_DIMENSION_SQL}),
pd AS ({PAPER_DIMENSION_SQL}), qd AS ({QUESTION_DIMENSION_SQL}),
f AS (SELECT a.dt, a.dn,
             NOT EXISTS (SELECT 1 FROM cd WHERE cd.sitecourseid = a.sitecourseid AND cd.dn = a.dn) AS c,
             NOT EXISTS (SELECT 1 FROM hd WHERE hd.chapterid = a.chapterid AND hd.dn = a.dn) AS h,
             NOT EXISTS (SELECT 1 FROM md WHERE md.majorid = a.majorid AND md.dn = a.dn) AS m,
             NOT EXISTS (SELECT 1 FROM pd WHERE pd.paperviewid = a.paperviewid AND pd.dn = a.dn) AS p,
             NOT EXISTS (SELECT 1 FROM qd WHERE qd.questionid = a.questionid AND qd.dn = a.dn) AS q FROM a)
SELECT dt, dn, count(*) AS answers, count(*) FILTER (WHERE NOT (c OR h OR m OR p OR q)) AS kept,
       count(*) FILTER (WHERE c) AS no_course, count(*) FILTER (WHERE h) AS no_chapter,
       count(*) FILTER (WHERE m) AS no_major, count(*) FILTER (WHERE p) AS no_paper,
       count(*) FILTER (WHERE q) AS no_question
FROM f GROUP BY dt, dn"""


# What the answer wide table takes from a chapter itself; its other chapter columns belong to a linked question.
CHAPTER_OWN_COLUMNS = ["chapterlistid", "chaptername", "chapternum", "chapterallnum", "outchapterid", "chapterlistname"]


def answer_wide_rows(answers: DataFrame, dims: dict[str, DataFrame], per_question: bool = True) -> DataFrame:
    """Answers joined to the five dimensions, each join also on dn.

    An answer gets the links of its own question in its chapter; without such
    a link it stays, with null point columns.  Without ``per_question`` it is
    paired with every question link of its chapter, as the paper reports
    count it.
    """
    fact = answers.select(
        "userid", "paperviewid", "chapterid", "sitecourseid", "questionid", "majorid", "useranswer", "istrue",
        "lasttime", "opertype", "spendtime", "score", F.col("question_answer").alias("user_question_answer"),
        "dt", "dn")
    course = dims["course"].select(
        "sitecourseid", "dn", "siteid", "courseid", "sitecoursename", "coursechapter", "course_sequence",
        "course_status", F.col("sitecourse_creator").alias("course_creator"),
        F.col("sitecourse_createtime").alias("course_createtime"), "helppaperstatus", "servertype", "boardid",
        "showstatus", "coursename", "isadvc", "courseeduid", "edusubjectid")
    chapter = dims["chapter"].select(
        "chapterid", "dn", *CHAPTER_OWN_COLUMNS, "pointid", "questionid", "questype", "pointname",
        "pointyear", "chapter", "excisenum", "pointlistid", "pointdescribe", "pointlevel", "typelist",
        "point_score", "thought", "remid", "pointnamelist", "typelistids", "pointlist")
    major = dims["major"].select(
        "majorid", "dn", "businessid", "majorname", "shortname", "major_status", "major_sequence",
        "major_creator", "major_createtime", "businessname", "sitename", "domain", "multicastserver",
        "templateserver", "multicastgateway", "multicastport")
    paper = dims["paper"].drop("courseid")
    question = dims["question"].drop("question_score")
    j = fact.join(course, ["sitecourseid", "dn"])
    if per_question:
        j = j.join(chapter.select("chapterid", "dn", *CHAPTER_OWN_COLUMNS).distinct(), ["chapterid", "dn"])
        j = j.join(chapter.drop(*CHAPTER_OWN_COLUMNS), ["chapterid", "dn", "questionid"], "left")
    else:
        j = j.join(chapter.drop("questionid"), ["chapterid", "dn"])
    j = (j.join(major, ["majorid", "dn"])
          .join(paper, ["paperviewid", "dn"])
          .join(question, ["questionid", "dn"]))
    return j.select(*ANSWER_WIDE_COLUMNS)


def write_answer_wide(wh: Warehouse, answers: DataFrame, dims: dict[str, DataFrame],
                      per_question: bool = True) -> DataFrame:
    """Write the answer wide table of stored clean answers.

    The question bank is small, so its dimensions go to the tasks that read the
    answers.  Stored answers already lie by day and site, and each task writes
    its own: the wide rows, many times as long as an answer, are never moved.
    Only dimensions too large to broadcast are joined by a shuffle; a task's wide
    rows of one day and site are then too many for a single writer.
    """
    small = dict(zip(dims, run_all([lambda dim=dim: checked_broadcast(dim) for dim in dims.values()])))
    fits = all(dim is not None for dim in small.values())
    return wh.write(answer_wide_rows(answers, small if fits else dims, per_question), "wide/answer", rebalance=not fits,
                    slots=WIDE_SLOTS)


def answer_wide(spark: SparkSession, input_dir: str, wh: Warehouse | None = None,
                per_question: bool = True, load: bool = True, bank: QuizBank | None = None) -> DataFrame:
    """Build and write the answer wide table, partitioned by (dt, dn)."""
    wh = wh or Warehouse.for_inputs(spark, input_dir)
    dims = build_dimensions(spark, input_dir, wh, bank)
    answers = load_answer(spark, input_dir, wh) if load else wh.read(clean_table("answer"))
    return write_answer_wide(wh, answers, dims, per_question)


# --- reports -------------------------------------------------------------------

def weighted_report_input(answers: DataFrame, dims: dict[str, DataFrame], per_question: bool = False) -> DataFrame:
    """The answer wide table's report columns, one row per answer with its multiplicity ``w``.

    Each dimension is reduced to one row per join key with the number of
    its rows, so joining keeps the fact one row per answer; the product of
    the counts is how many wide-table rows the answer becomes.  Sums of
    ``w`` equal row counts of the wide table, and answers with no match in
    some dimension drop out as in the inner joins.  The fact is never
    multiplied, however many links a chapter has.
    """
    def counts(df: DataFrame, keys: list[str], *extra: F.Column) -> DataFrame:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(f"w_{keys[0]}"), *extra)

    course = counts(dims["course"], ["sitecourseid", "dn"])
    chapter = counts(dims["chapter"], ["chapterid", "dn"])
    major = counts(dims["major"], ["majorid", "dn"])
    paper = counts(dims["paper"], ["paperviewid", "dn"], F.first("paperviewname").alias("paperviewname"))
    question = counts(dims["question"], ["questionid", "dn"])
    fact = answers.select("userid", "sitecourseid", "chapterid", "majorid", "paperviewid", "questionid", "score",
                          "dt", "dn")
    j = fact.join(course, ["sitecourseid", "dn"]).join(chapter, ["chapterid", "dn"])
    if per_question:
        links = counts(dims["chapter"], ["chapterid", "dn", "questionid"]).withColumnRenamed("w_chapterid", "__links")
        j = j.join(links, ["chapterid", "dn", "questionid"], "left").withColumn(
            "w_chapterid", F.coalesce("__links", F.lit(1)))
    j = j.join(major, ["majorid", "dn"]).join(paper, ["paperviewid", "dn"]).join(question, ["questionid", "dn"])
    w = F.col("w_sitecourseid") * F.col("w_chapterid") * F.col("w_majorid") * F.col("w_paperviewid") * F.col(
        "w_questionid")
    return j.select("paperviewid", "paperviewname", "userid", "score", w.alias("w"), "dt", "dn")


def score_segment_rows(wide: DataFrame) -> DataFrame:
    """Distinct learners per paper, day, site and score band, ids ascending as numbers.

    Reads the wide table's columns, or the weighted report input (repeats
    of a row do not change a set).
    """
    banded = wide.select("paperviewid", "paperviewname", C.score_band("score").alias("score_segment"),
                         "userid", "dt", "dn")
    return (banded.groupBy("paperviewid", "paperviewname", "score_segment", "dt", "dn")
                  .agg(C.sorted_id_list(F.collect_set("userid")).alias("userids"))
                  .select("paperviewid", "paperviewname", "score_segment", "userids", "dt", "dn"))


def pass_rate_rows(wide: DataFrame, pass_mark: int = PASS_MARK) -> DataFrame:
    """Failed rows (0 <= score <= pass mark), passed rows (score > pass mark) and the pass rate.

    Rows are weighted by ``w`` when present (one row standing for ``w`` rows
    of the wide table).
    """
    s = F.col("score")
    w = F.col("w") if "w" in wide.columns else F.lit(1)
    agg = (wide.groupBy("paperviewid", "paperviewname", "dt", "dn")
               .agg(F.coalesce(F.sum(F.when((s >= 0) & (s <= pass_mark), w)), F.lit(0)).cast("bigint")
                     .alias("unpass_count"),
                    F.coalesce(F.sum(F.when(s > pass_mark, w)), F.lit(0)).cast("bigint").alias("pass_count")))
    return agg.select(
        "paperviewid", "paperviewname", "unpass_count", "pass_count",
        C.ratio_tenths("pass_count", F.col("pass_count") + F.col("unpass_count")).alias("rate"),
        "dt", "dn")


def _wide_for_reports(spark: SparkSession, input_dir: str, wh: Warehouse, day: str | None) -> DataFrame:
    dims, answers = build_dimensions(spark, input_dir, wh), answer_rows(spark, input_dir)
    return weighted_report_input(wh.read_day(clean_table("answer"), day, answers.schema) if day else answers, dims)


def paper_score_segments(spark: SparkSession, input_dir: str, wh: Warehouse | None = None,
                         wide: DataFrame | None = None, day: str | None = None) -> DataFrame:
    """Report of distinct learners per score band, written partitioned by (dt, dn).

    With a ``day``, only that day is made, from the stored clean answers.
    """
    wh = wh or Warehouse.for_inputs(spark, input_dir)
    wide = wide if wide is not None else _wide_for_reports(spark, input_dir, wh, day)
    return wh.write(score_segment_rows(wide), "report/paper_score_segments")


def paper_pass_rate(spark: SparkSession, input_dir: str, wh: Warehouse | None = None,
                    wide: DataFrame | None = None, day: str | None = None) -> DataFrame:
    """Report of failed and passed rows and the pass rate, written partitioned by (dt, dn).

    With a ``day``, only that day is made, from the stored clean answers.
    """
    wh = wh or Warehouse.for_inputs(spark, input_dir)
    wide = wide if wide is not None else _wide_for_reports(spark, input_dir, wh, day)
    return wh.write(pass_rate_rows(wide), "report/paper_pass_rate")


def quiz_warehouse_run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Raw logs to clean tables, dimensions, the answer wide table and both reports.

    Returns the pass-rate report.  Every write replaces what it writes, so a
    rerun leaves each table as after one run.
    """
    wh = Warehouse.for_inputs(spark, input_dir)
    bank = QuizBank(spark, input_dir)
    try:
        load_all(spark, input_dir, wh, bank)
        dims = build_dimensions(spark, input_dir, wh, bank)
    finally:
        bank.close()
    return _write_wide_and_reports(spark, input_dir, wh, wh.written(clean_table("answer")), dims)


def _write_wide_and_reports(spark: SparkSession, input_dir: str, wh: Warehouse, answers: DataFrame,
                            dims: dict[str, DataFrame]) -> DataFrame:
    """The answer wide table and both paper reports of the given stored answers; returns the pass rates."""
    report_input = weighted_report_input(answers, dims)
    _, _, rates = run_all([lambda: write_answer_wide(wh, answers, dims),
                           lambda: paper_score_segments(spark, input_dir, wh, report_input),
                           lambda: paper_pass_rate(spark, input_dir, wh, report_input)])
    return rates


def quiz_warehouse_day(spark: SparkSession, input_dir: str, day: str | None = None,
                       wh: Warehouse | None = None) -> DataFrame:
    """One day of the quiz warehouse: its clean answers, wide table and both reports; returns its pass rates.

    The day (yyyyMMdd) is by default the latest one in the answer log.  Every
    table is partitioned by day and only this day's partitions are replaced,
    so other days keep their files and a rerun repeats nothing.
    """
    wh = wh or Warehouse.for_inputs(spark, input_dir)
    answers = answer_rows(spark, input_dir)
    day = day or latest_day(answers)
    stored = wh.write(answers.where(F.col("dt") == F.lit(day)), clean_table("answer"))
    return _write_wide_and_reports(spark, input_dir, wh, stored, build_dimensions(spark, input_dir, wh))


# --- join losses -----------------------------------------------------------------

def join_loss_rows(answers: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per day and site: answers, those the wide table keeps, and those that lack each dimension.

    Each dimension is reduced to its distinct keys, so an answer stays one
    row through all five joins.  A null id or site is never found.
    """
    keys = [key for _, _, key in JOIN_LOSSES]
    found = answers.select("dt", "dn", *keys)
    for lost, name, key in JOIN_LOSSES:
        present = dims[name].select(key, "dn").distinct().withColumn(lost, F.lit(False))
        found = found.join(present, [key, "dn"], "left")
    missing = {lost: F.col(lost).isNull() for lost, _, _ in JOIN_LOSSES}
    kept = ~F.greatest(*missing.values())
    return found.groupBy("dt", "dn").agg(F.count("*").alias("answers"), F.count_if(kept).alias("kept"),
                                         *[F.count_if(gone).alias(lost) for lost, gone in missing.items()])


def answer_join_losses(spark: SparkSession, input_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """How many answers the wide table loses per day and site, and to which missing dimension."""
    wh = wh or Warehouse.for_inputs(spark, input_dir)
    return join_loss_rows(answer_rows(spark, input_dir), build_dimensions(spark, input_dir, wh))
