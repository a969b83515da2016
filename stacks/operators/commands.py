"""Command payload parsing and actor screening.

Every change to the library arrives as a command row: ``seq`` (order of
application), ``ts``, ``actor_id``, ``kind`` and a JSON ``payload``.  This
module turns the raw log into typed columns, entirely JVM side:

* payloads are parsed once into Spark's VARIANT type, so each field can be
  checked for its JSON type (a quoted number is accepted where an integer
  is expected, a number is not accepted where text is expected) without a
  Python round trip;
* lengths are checked before trimming, then text is trimmed of Unicode
  white space and blank author names are dropped;
* ``screen_actors`` marks commands whose actor is unknown or lacks the
  role the kind needs.

``prepare_commands`` combines both into the frame that every batch job
starts from: one row per distinct ``seq``, with ``pre_outcome`` set to the
first failing check (actor, then payload), or NULL when the command may
go on to its own checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import TRIM_PATTERN
from ..session import materialize
from ..model import FORBIDDEN, INVALID_PAYLOAD, OK, RULE_VIOLATION, UNAUTHENTICATED, Library
from ..sources.tables import distinct_commands

KINDS = (
    "book", "branch", "faculty", "register", "profile", "issue", "return", "request", "decision",
    "delete_book", "delete_branch", "delete_faculty",
)
ADMIN_KINDS = ("book", "branch", "faculty", "delete_book", "delete_branch", "delete_faculty", "decision")
MEMBER_KINDS = ("issue", "return", "request")
MEMBER_ROLES = ("client", "admin")

# Text that counts as an integer (digits, optional sign and surrounding spaces), and as a number.
_INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"
_NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# --- payload rules as SQL expressions ---------------------------------------------
#
# The rules are written as SQL expression text and handed to ``selectExpr``:
# a few calls into the JVM build the whole projection, and each payload
# field is extracted once per stage into its own column.

INT_FIELDS = (
    "id_book", "publication_year", "pages_count", "illustrations_count", "id_branch", "id_faculty",
    "faculty_id", "book_id", "branch_id", "loan_id", "loan_seq", "request_id", "request_seq",
)
TEXT_FIELDS = (
    "title", "publisher_name", "name", "email", "password", "full_name", "new_password", "confirm_password",
    "request_type", "status",
)
NUMBER_FIELDS = ("price",)
LIST_FIELDS = ("authors", "branch_faculties", "inventory")
FIELDS = INT_FIELDS + TEXT_FIELDS + NUMBER_FIELDS + LIST_FIELDS
_INT_TYPE_LIST = "('BIGINT', 'INT', 'SMALLINT', 'TINYINT')"


def _strip_sql(x: str) -> str:
    return f"regexp_replace({x}, r'{TRIM_PATTERN}', '')"


def _int_ok_sql(x: str) -> str:
    """Whether the VARIANT ``x`` holds an integer (a quoted one included)."""
    t = f"schema_of_variant({x})"
    d = f"try_variant_get({x}, '$', 'double')"
    return (f"(({t} IN {_INT_TYPE_LIST} "
            f"OR (({t} IN ('DOUBLE', 'FLOAT') OR startswith({t}, 'DECIMAL')) AND {d} = floor({d})) "
            f"OR ({t} = 'STRING' AND try_variant_get({x}, '$', 'string') RLIKE r'{_INT_TEXT}')) "
            f"AND {_int_value_sql(x)} IS NOT NULL)")


def _int_value_sql(x: str) -> str:
    return (f"CASE WHEN schema_of_variant({x}) = 'STRING' "
            f"THEN try_cast(trim(try_variant_get({x}, '$', 'string')) AS BIGINT) "
            f"ELSE try_variant_get({x}, '$', 'bigint') END")


def _req_int_sql(x: str) -> str:
    return f"({x} IS NOT NULL AND NOT is_variant_null({x}) AND {_int_ok_sql(x)})"


def _opt_nonneg_sql(x: str) -> str:
    """Absent (defaults to 0), or a non-negative integer; an explicit null is refused."""
    return f"({x} IS NULL OR (NOT is_variant_null({x}) AND {_int_ok_sql(x)} AND {_int_value_sql(x)} >= 0))"


def _member_sql(e: str, name: str) -> str:
    return f"variant_get({e}, '$.{name}', 'variant')"


def _holding_ok_sql(e: str) -> str:
    ids = _member_sql(e, "faculty_ids")
    ids_ok = (f"({ids} IS NULL OR (NOT is_variant_null({ids}) AND startswith(schema_of_variant({ids}), 'ARRAY') "
              f"AND forall(try_variant_get({ids}, '$', 'array<variant>'), y -> {_req_int_sql('y')})))")
    return (f"(startswith(schema_of_variant({e}), 'OBJECT') "
            f"AND {_req_int_sql(_member_sql(e, 'branch_id'))} "
            f"AND {_opt_nonneg_sql(_member_sql(e, 'copies_count'))} AND {ids_ok})")


def _stock_entry_ok_sql(e: str) -> str:
    return (f"(startswith(schema_of_variant({e}), 'OBJECT') "
            f"AND {_req_int_sql(_member_sql(e, 'book_id'))} AND {_opt_nonneg_sql(_member_sql(e, 'copies_count'))})")


def _stage_fields(commands: DataFrame) -> DataFrame:
    """Extract every payload field once, in stages, into plain columns.

    ``{f}__v`` is the field as a VARIANT, ``{f}__t`` its JSON type (ABSENT
    when missing, VOID when JSON null), ``{f}__s`` its text, and for
    numeric fields ``{f}__ok`` (type check) with the value in ``{f}__i`` or
    ``{f}__n``.
    """
    df = commands.selectExpr("*", "try_parse_json(payload) AS _v")
    df = df.selectExpr("*", *[f"variant_get(_v, '$.{f}', 'variant') AS {f}__v" for f in FIELDS])
    df = df.selectExpr(
        "*",
        *[f"CASE WHEN {f}__v IS NULL THEN 'ABSENT' ELSE schema_of_variant({f}__v) END AS {f}__t" for f in FIELDS],
        *[f"try_variant_get({f}__v, '$', 'string') AS {f}__s" for f in INT_FIELDS + TEXT_FIELDS + NUMBER_FIELDS],
    )
    staged = []
    for f in INT_FIELDS:
        staged.append(f"CASE WHEN {f}__t IN ('ABSENT', 'VOID') THEN false ELSE {_int_ok_sql(f + '__v')} END AS {f}__ok")
        staged.append(f"CASE WHEN {f}__t IN ('ABSENT', 'VOID') THEN NULL ELSE {_int_value_sql(f + '__v')} END AS {f}__i")
    for f in NUMBER_FIELDS:
        staged.append(
            f"({f}__t IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT', 'BOOLEAN', 'DOUBLE', 'FLOAT') "
            f"OR startswith({f}__t, 'DECIMAL') OR ({f}__t = 'STRING' AND {f}__s RLIKE r'{_NUMBER_TEXT}')) AS {f}__ok")
        staged.append(
            f"CASE WHEN {f}__t = 'STRING' THEN try_cast(trim({f}__s) AS DOUBLE) "
            f"WHEN {f}__t IN ('ABSENT', 'VOID') THEN NULL ELSE try_variant_get({f}__v, '$', 'double') END AS {f}__n")
    for f in TEXT_FIELDS:
        staged.append(f"({f}__t = 'STRING') AS {f}__ok")
    return df.selectExpr("*", *staged)


def _absent(f: str) -> str:
    return f"({f}__t IN ('ABSENT', 'VOID'))"


def _int_rule(f: str, lo: int | None = None, hi: int | None = None, required: bool = False) -> str:
    ok = f"{f}__ok"
    if lo is not None:
        ok += f" AND {f}__i >= {lo}"
    if hi is not None:
        ok += f" AND {f}__i <= {hi}"
    return f"(NOT {_absent(f)} AND {ok})" if required else f"({_absent(f)} OR ({ok}))"


def _text_rule(f: str, lo: int, hi: int, required: bool) -> str:
    ok = f"{f}__ok AND length({f}__s) BETWEEN {lo} AND {hi}"
    return f"(NOT {_absent(f)} AND {ok})" if required else f"({_absent(f)} OR ({ok}))"


def _choice_rule(f: str, *values: str) -> str:
    listed = ", ".join(f"'{v}'" for v in values)
    return f"(NOT {_absent(f)} AND {f}__ok AND {f}__s IN ({listed}))"


def _list_rule(f: str, element_ok: str) -> str:
    return (f"({_absent(f)} OR (startswith({f}__t, 'ARRAY') "
            f"AND forall(try_variant_get({f}__v, '$', 'array<variant>'), e -> {element_ok})))")


def _valid_by_kind() -> dict[str, str]:
    return {
        "book": " AND ".join([
            _int_rule("id_book"), _text_rule("title", 1, 300, True),
            _int_rule("publication_year", 1500, 3000), _int_rule("pages_count", 1),
            _int_rule("illustrations_count", 0),
            f"({_absent('price')} OR (price__ok AND price__n >= 0))",
            _text_rule("publisher_name", 0, 200, False),
            _list_rule("authors", "schema_of_variant(e) = 'STRING'"),
            _list_rule("branch_faculties", _holding_ok_sql("e")),
        ]),
        "branch": " AND ".join([_int_rule("id_branch"), _text_rule("name", 1, 200, True),
                                _list_rule("inventory", _stock_entry_ok_sql("e"))]),
        "faculty": f"{_int_rule('id_faculty')} AND {_text_rule('name', 1, 200, True)}",
        "register": " AND ".join([_text_rule("email", 3, 250, True), _text_rule("password", 1, 100, True),
                                  _text_rule("full_name", 2, 250, True), _int_rule("faculty_id")]),
        "profile": " AND ".join([_text_rule("full_name", 2, 250, True),
                                 _text_rule("new_password", 6, 100, False),
                                 _text_rule("confirm_password", 6, 100, False)]),
        "issue": f"{_int_rule('book_id', required=True)} AND {_int_rule('branch_id', required=True)}",
        "request": " AND ".join([_int_rule("book_id", required=True), _int_rule("branch_id", required=True),
                                 _choice_rule("request_type", "take", "return")]),
        "return": (f"(({_int_rule('loan_id', required=True)} AND {_int_rule('loan_seq')}) "
                   f"OR ({_absent('loan_id')} AND {_int_rule('loan_seq', required=True)}))"),
        "decision": (f"(({_int_rule('request_id', required=True)} AND {_int_rule('request_seq')}) "
                     f"OR ({_absent('request_id')} AND {_int_rule('request_seq', required=True)})) "
                     f"AND {_choice_rule('status', 'approved', 'rejected')}"),
        "delete_book": _int_rule("book_id", required=True),
        "delete_branch": _int_rule("branch_id", required=True),
        "delete_faculty": _int_rule("faculty_id", required=True),
    }


# Numbers that pass their checks but don't fit the column they are meant for.
_HIGHEST_INT = 2 ** 31 - 1
_HIGHEST_PRICE = 10 ** 8 - 0.005

# A salt derived from the command itself, so a retried task writes the same row.
_SALT = "substring(sha2(concat_ws(':', 'salt', CAST(seq AS STRING), CAST(ts AS STRING)), 256), 1, 32)"


def _parsed_sql() -> list[str]:
    def present(f: str, value: str) -> str:
        return f"CASE WHEN {_absent(f)} THEN NULL ELSE {value} END"

    v = _member_sql
    chosen = (f"CASE WHEN kind = 'register' THEN {present('password', 'password__s')} "
              f"ELSE {present('new_password', 'new_password__s')} END")
    narrow = {"publication_year": "INT", "pages_count": "INT", "illustrations_count": "INT"}
    out = [f"try_cast({f}__i AS {narrow.get(f, 'BIGINT')}) AS {f}" for f in INT_FIELDS]
    holding = (f"named_struct('branch_id', {_int_value_sql(v('h', 'branch_id'))}, "
               f"'copies_count', try_cast(coalesce({_int_value_sql(v('h', 'copies_count'))}, 0) AS INT), "
               f"'faculty_ids', coalesce(transform(try_variant_get({v('h', 'faculty_ids')}, '$', 'array<variant>'), "
               f"y -> {_int_value_sql('y')}), CAST(array() AS ARRAY<BIGINT>)))")
    entry = (f"named_struct('book_id', {_int_value_sql(v('h', 'book_id'))}, "
             f"'copies_count', try_cast(coalesce({_int_value_sql(v('h', 'copies_count'))}, 0) AS INT))")
    publisher = _strip_sql("publisher_name__s")
    author_text = "try_variant_get(a, '$', 'string')"
    out += [
        f"{present('title', _strip_sql('title__s'))} AS title",
        "try_cast(round(try_cast(price__n AS DECIMAL(38, 10)), 2) AS DECIMAL(10, 2)) AS price",
        f"CASE WHEN {_absent('publisher_name')} OR {publisher} = '' THEN NULL ELSE {publisher} END AS publisher_name",
        present("authors", "filter(transform(try_variant_get(authors__v, '$', 'array<variant>'), "
                           f"a -> {_strip_sql(author_text)}), n -> n <> '')") + " AS authors",
        present("branch_faculties",
                f"transform(try_variant_get(branch_faculties__v, '$', 'array<variant>'), h -> {holding})")
        + " AS branch_faculties",
        f"{present('name', _strip_sql('name__s'))} AS name",
        present("inventory", f"transform(try_variant_get(inventory__v, '$', 'array<variant>'), h -> {entry})")
        + " AS inventory",
        f"lower({present('email', _strip_sql('email__s'))}) AS email",
        f"{present('full_name', _strip_sql('full_name__s'))} AS full_name",
        f"CASE WHEN {chosen} IS NOT NULL THEN {_SALT} END AS password_salt",
        f"sha2(concat({_SALT}, ':', {chosen}), 256) AS password_hash",
        f"NOT ({present('new_password', 'new_password__s')} <=> {present('confirm_password', 'confirm_password__s')}) "
        "AS passwords_differ",
        f"{present('request_type', 'request_type__s')} AS request_type",
        f"{present('status', 'status__s')} AS status",
        f"coalesce(kind = 'book' AND (pages_count__i > {_HIGHEST_INT} OR illustrations_count__i > {_HIGHEST_INT} "
        f"OR price__n >= {_HIGHEST_PRICE}), false) AS too_large",
    ]
    return out


def parse_commands(commands: DataFrame) -> DataFrame:
    """Typed payload fields and a ``valid`` flag for each command row.

    Passwords leave as a salt and the lower-case hex SHA-256 of ``salt:password``,
    so that no written copy of the commands holds one in clear.
    """
    staged = _stage_fields(commands)
    rules = _valid_by_kind()
    cases = " ".join(f"WHEN kind = '{k}' THEN ({rules[k]})" for k in KINDS)
    valid = (f"coalesce(_v IS NOT NULL AND startswith(schema_of_variant(_v), 'OBJECT') "
             f"AND CASE {cases} ELSE false END, false) AS valid")
    return staged.selectExpr("seq", "ts", "actor_id", "kind", valid, *_parsed_sql())


def validate_commands(lib: Library) -> DataFrame:
    """One row per distinct seq: whether its payload passes the checks of its kind."""
    return parse_commands(distinct_commands(lib)).select("seq", "kind", "valid")


def split_commands(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean commands, and rejected ones with the reason ``invalid_payload``."""
    clean = parsed.where(F.col("valid")).drop("valid")
    rejected = parsed.where(~F.col("valid")).select("seq", "ts", "actor_id", "kind",
                                                    F.lit(INVALID_PAYLOAD).alias("reason"))
    return clean, rejected


def screen_outcome(kind: Column, role: Column, known: Column) -> Column:
    """Actor check of one command: ok, unauthenticated or forbidden."""
    return (
        F.when(kind == "register", F.lit(OK))
        .when(~known, F.lit(UNAUTHENTICATED))
        .when(kind.isin(*ADMIN_KINDS) & ~F.coalesce(role == "admin", F.lit(False)), F.lit(FORBIDDEN))
        .when(kind.isin(*MEMBER_KINDS) & ~F.coalesce(role.isin(*MEMBER_ROLES), F.lit(False)), F.lit(FORBIDDEN))
        .otherwise(F.lit(OK))
    )


def _with_actor(commands: DataFrame, lib: Library) -> DataFrame:
    actors = lib.app_users.select(
        F.col("id_user").alias("actor_id"), F.col("role").alias("actor_role"),
        F.col("id_faculty").alias("actor_faculty"), F.lit(True).alias("actor_known"))
    return commands.join(actors, "actor_id", "left").withColumn(
        "actor_known", F.coalesce("actor_known", F.lit(False)))


def screen_actors(lib: Library) -> DataFrame:
    """One row per distinct seq with the actor check's outcome."""
    cmds = _with_actor(distinct_commands(lib).select("seq", "kind", "actor_id"), lib)
    return cmds.select("seq", "kind", "actor_id",
                       screen_outcome(F.col("kind"), F.col("actor_role"), F.col("actor_known")).alias("outcome"))


def _does_not_fit() -> Column:
    """Whether a number of the command is too large for its column; a count that is reads as null once parsed."""
    lists = (("book", "branch_faculties"), ("branch", "inventory"))
    counts = [(F.col("kind") == kind) & F.exists(name, lambda e: e["copies_count"].isNull()) for kind, name in lists]
    return F.coalesce(F.col("too_large") | F.coalesce(counts[0], F.lit(False)) | F.coalesce(counts[1], F.lit(False)), F.lit(False))


def prepare_commands(lib: Library, kinds: tuple[str, ...] | None = None,
                     materialized: bool = True) -> DataFrame:
    """Distinct, parsed and screened commands, optionally of some kinds only.

    ``pre_outcome`` is the actor outcome when it is not ok, else
    ``invalid_payload`` for a payload that fails its checks, else
    ``rule_violation`` for a number that its column can't hold, else NULL.
    The result is materialized by default: batch jobs read it in many
    branches, and the payload checks are large expressions that should be
    evaluated once.
    """
    cmds = distinct_commands(lib)
    if kinds is not None:
        cmds = cmds.where(F.col("kind").isin(*kinds))
    parsed = _with_actor(parse_commands(cmds), lib)
    screen = screen_outcome(F.col("kind"), F.col("actor_role"), F.col("actor_known"))
    out = parsed.withColumn(
        "pre_outcome",
        F.when(screen != OK, screen).when(~F.col("valid"), F.lit(INVALID_PAYLOAD)).when(_does_not_fit(), F.lit(RULE_VIOLATION)))
    return materialize(out) if materialized else out


# Reference SQL (DuckDB) for the actor screen, used by the tests.
SCREEN_ACTORS_SQL = f"""
SELECT c.seq, c.kind, c.actor_id,
  CASE WHEN c.kind = 'register' THEN 'ok'
       WHEN u.id_user IS NULL THEN 'unauthenticated'
       WHEN c.kind IN ({", ".join(repr(k) for k in ADMIN_KINDS)}) AND coalesce(u.role = 'admin', false) = false
         THEN 'forbidden'
       WHEN c.kind IN ({", ".join(repr(k) for k in MEMBER_KINDS)}) AND coalesce(u.role IN ('client', 'admin'), false) = false
         THEN 'forbidden'
       ELSE 'ok' END AS outcome
FROM (SELECT DISTINCT * FROM api_commands) c LEFT JOIN app_users u ON u.id_user = c.actor_id
"""
