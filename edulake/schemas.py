"""Clean-table schemas of the raw logs, declared once and bound by name.

Each log is described by a `LogSpec`: the clean table's columns in order,
each with a kind that says how its text is typed, and the JSON keys it may
come from (a corrected spelling first, then a misspelling some producers
send).  The generic loader in `edulake.sources.jsonlines` turns a spec into
one `from_json` pass plus typed column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Column kinds.
INT = "int"          # 32-bit integer
BIGINT = "bigint"    # 64-bit integer
TEXT = "text"        # string, unchanged
SCORE = "score"      # decimal(10,1), half away from zero
MONEY = "money"      # decimal(10,4), half away from zero
TIME = "time"        # 'yyyy-MM-dd HH:mm:ss' read as a UTC timestamp

SQL_TYPES = {
    INT: "int",
    BIGINT: "bigint",
    TEXT: "string",
    SCORE: "decimal(10,1)",
    MONEY: "decimal(10,4)",
    TIME: "timestamp",
}


@dataclass(frozen=True)
class Col:
    name: str
    kind: str = TEXT
    keys: tuple[str, ...] = ()

    @property
    def json_keys(self) -> tuple[str, ...]:
        return self.keys or (self.name,)


@dataclass(frozen=True)
class LogSpec:
    """How one raw log becomes one clean table."""

    name: str                     # short name, e.g. 'question'
    table: str                    # clean table name
    columns: tuple[Col, ...]
    missing_int: int | None = 0   # value of an absent integer (quiz logs: 0, sales logs: null)
    extra: dict = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def ddl(self) -> str:
        return ", ".join(f"`{c.name}` {SQL_TYPES[c.kind]}" for c in self.columns)


def _cols(spec: str) -> tuple[Col, ...]:
    """Parse 'a:int b c:score' into columns; a bare name is text."""
    out = []
    for tok in spec.split():
        name, _, kind = tok.partition(":")
        out.append(Col(name, kind or TEXT))
    return tuple(out)


def _with_keys(cols: tuple[Col, ...], name: str, keys: tuple[str, ...]) -> tuple[Col, ...]:
    return tuple(Col(c.name, c.kind, keys) if c.name == name else c for c in cols)


# --- Quiz logs: the question bank (one row per record, tagged by log_name) ---

QUIZ_LOGS: dict[str, LogSpec] = {}


def _quiz(name: str, table: str, spec: str, **aliases: tuple[str, ...]) -> None:
    cols = _cols(spec + " dt dn")
    for col, keys in aliases.items():
        cols = _with_keys(cols, col, keys)
    QUIZ_LOGS[name] = LogSpec(name, table, cols, missing_int=0)


_quiz("question", "qz_question",
      "questionid:int parentid:int questypeid:int quesviewtype:int content answer analysis limitminute "
      "score:score splitscore:score status optnum:int lecture creator createtime modifystatus attanswer "
      "questag vanalysisaddr difficulty quesskill vdeoaddr")
_quiz("chapter", "qz_chapter",
      "chapterid:int chapterlistid:int chaptername sequence showstatus status creator createtime "
      "courseid:int chapternum:int outchapterid:int")
_quiz("chapter_list", "qz_chapter_list",
      "chapterlistid:int chapterlistname courseid:int chapterallnum:int sequence status creator createtime")
_quiz("point", "qz_point",
      "pointid:int courseid:int pointname pointyear chapter creator createtime status modifystatus "
      "excisenum:int pointlistid:int chapterid:int sequence pointdescribe pointlevel typelist score:score "
      "thought remid pointnamelist typelistids pointlist")
_quiz("point_question", "qz_point_question",
      "pointid:int questionid:int questype:int creator createtime")
_quiz("site_course", "qz_site_course",
      "sitecourseid:int siteid:int courseid:int sitecoursename coursechapter sequence status creator "
      "createtime helppaperstatus servertype boardid:int showstatus")
# Course lines often spell the sequence key 'sequnece'; the right spelling wins.
_quiz("course", "qz_course",
      "courseid:int majorid:int coursename coursechapter sequence isadvc creator createtime status "
      "chapterlistid:int pointlistid:int",
      sequence=("sequence", "sequnece"))
_quiz("course_edusubject", "qz_course_edusubject",
      "courseeduid:int edusubjectid:int courseid:int creator createtime majorid:int")
_quiz("website", "qz_website",
      "siteid:int sitename domain sequence multicastserver templateserver status creator createtime "
      "multicastgateway multicastport")
# Major lines often spell 'columm_sitetype'; the right spelling wins.
_quiz("major", "qz_major",
      "majorid:int businessid:int siteid:int majorname shortname status sequence creator createtime "
      "column_sitetype",
      column_sitetype=("column_sitetype", "columm_sitetype"))
_quiz("business", "qz_business",
      "businessid:int businessname sequence status creator createtime siteid:int")
_quiz("paper_view", "qz_paper_view",
      "paperviewid:int paperid:int paperviewname paperparam openstatus explainurl iscontest contesttime "
      "conteststarttime contestendtime contesttimelimit dayiid:int status creator createtime "
      "paperviewcatid:int modifystatus description papertype downurl paperuse paperdifficult testreport "
      "paperuseshow")
_quiz("center_paper", "qz_center_paper",
      "paperviewid:int centerid:int openstatus sequence creator createtime")
_quiz("paper", "qz_paper",
      "paperid:int papercatid:int courseid:int paperyear chapter suitnum papername status creator "
      "createtime totalscore:score chapterid:int chapterlistid:int")
_quiz("center", "qz_center",
      "centerid:int centername centeryear centertype openstatus centerparam description creator "
      "createtime sequence provideuser centerviewtype stage")
_quiz("question_type", "qz_question_type",
      "quesviewtype:int viewtypename questypeid:int description status creator createtime papertypename "
      "sequence remark splitscoretype")

# The answer fact: learners' answers to questions of published papers.
ANSWER = LogSpec(
    "answer", "qz_member_paper_question",
    _cols("userid:bigint paperviewid:int chapterid:int sitecourseid:int questionid:int majorid:int "
          "useranswer istrue lasttime opertype paperid:int spendtime:int score:score "
          "question_answer:int dt dn"),
    missing_int=0,
)

# Keys that identify a record of each bank log, used to keep its latest version.
QUIZ_KEYS = {
    "question": ("questionid",),
    "chapter": ("chapterid",),
    "chapter_list": ("chapterlistid",),
    "point": ("pointid",),
    "point_question": ("pointid", "questionid"),
    "site_course": ("sitecourseid",),
    "course": ("courseid",),
    "course_edusubject": ("courseeduid",),
    "website": ("siteid",),
    "major": ("majorid",),
    "business": ("businessid",),
    "paper_view": ("paperviewid",),
    "center_paper": ("paperviewid", "centerid"),
    "paper": ("paperid",),
    "center": ("centerid",),
    "question_type": ("quesviewtype",),
}

# --- Sales logs: absent integers stay null ---

SALE_COURSE = LogSpec(
    "sale_course", "sale_course",
    _cols("courseid:int coursename status pointlistid:int majorid:int chapterid:int chaptername "
          "edusubjectid:int edusubjectname teacherid:int teachername coursemanager money:money dt dn"),
    missing_int=None,
)
COURSE_PAY = LogSpec(
    "course_pay", "course_pay",
    _with_keys(_cols("orderid discount:money paymoney:money createtime:time dt dn"),
               "createtime", ("createtime", "createitme")),
    missing_int=None,
)
CART = LogSpec(
    "cart", "cart",
    _cols("courseid:int orderid coursename discount:money sellmoney:money createtime:time dt dn"),
    missing_int=None,
)

SALES_LOGS = {s.name: s for s in (SALE_COURSE, COURSE_PAY, CART)}

# --- Member tables (typed at the source) ---

MEMBER_COLUMNS = ("uid ad_id email fullname iconurl lastlogin mailaddr memberlevel password phone qq "
                  "register regupdatetime unitname userip zipcode dt dn").split()

# The 41 columns of the member wide table, in order.
MEMBER_WIDE_COLUMNS = (
    "uid ad_id fullname iconurl lastlogin mailaddr memberlevel password paymoney phone qq register "
    "regupdatetime unitname userip zipcode appkey appregurl bdp_uuid reg_createtime isranreg regsource "
    "regsourcename adname siteid sitename siteurl site_delete site_createtime site_creator vip_id "
    "vip_level vip_start_time vip_end_time vip_last_modify_time vip_max_free vip_min_free vip_next_level "
    "vip_operator dt dn"
).split()

HISTORY_COLUMNS = ["uid", "paymoney", "vip_level", "start_time", "end_time", "dn"]
