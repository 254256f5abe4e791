"""Registry jobs over a folder of input tables.

Each job takes ``(spark, base)``, where ``base`` holds ``<table>.parquet``
files, and returns a DataFrame. Jobs that store results (snapshots, rejects)
write them below a fresh run folder in the cluster's shared folder and return
what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ficharia.functions import text as T
from ficharia.operators import registry as R
from ficharia.operators import requests as Q
from ficharia.operators import search as S
from ficharia.operators.numbering import dense_index
from ficharia.session import materialize, read_table, run_dir
from ficharia.sinks import exports

SEARCH_QUERY = "brandao"
SEARCH_STATUS = "PENDENTE"
SHIPPED_INDEX = 9


def _requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "signup_requests")


def _registry(spark: SparkSession, base: str) -> DataFrame:
    return R.registry_schema_select(read_table(spark, base, "registry_rows"))


def _changes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "registry_changes")


# ------------------------------------------------------- per-request columns

def fold_names(spark: SparkSession, base: str) -> DataFrame:
    """Search keys of each request's first name and surname."""
    return Q.per_row_projection(_requests(spark, base),
                                folded_nome=T.fold_text("nome"),
                                folded_sobrenome=T.fold_text("sobrenome"))


def cpf_digits(spark: SparkSession, base: str) -> DataFrame:
    """Each request's CPF reduced to ASCII digits, and whether eleven remain."""
    return Q.per_row_projection(_requests(spark, base),
                                cpf_digits=T.digits_only("cpf"), cpf_ok=T.cpf_ok("cpf"))


def email_check(spark: SparkSession, base: str) -> DataFrame:
    """Whether each request's e-mail passes the registry's loose rule."""
    return Q.per_row_projection(_requests(spark, base), email_ok=T.check_email("email"))


def full_names(spark: SparkSession, base: str) -> DataFrame:
    """Each request's full name as the registry stores it."""
    return Q.per_row_projection(_requests(spark, base),
                                nome_completo=T.full_name("nome", "sobrenome"))


def stored_statuses(spark: SparkSession, base: str) -> DataFrame:
    """Each request's status as the registry stores it."""
    return Q.per_row_projection(_requests(spark, base),
                                status_norm=T.normalize_status("status"))


def birth_dates(spark: SparkSession, base: str) -> DataFrame:
    """Each request's birth date when it is a real yyyy-MM-dd date, else ''."""
    return Q.per_row_projection(_requests(spark, base),
                                birth_date=T.clean_birth_date("nascimento"))


def normalized_requests(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct request as the person record the entry form would store, unvalidated."""
    return Q.normalize_requests(_requests(spark, base))


def basic_checks(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct request with its first failing basic check: name, cpf or email."""
    return Q.validate_rows(_requests(spark, base))


def form_checks(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct request with its first failing entry-form rule."""
    return Q.check_form_constraints(_requests(spark, base))


def first_requests(spark: SparkSession, base: str) -> DataFrame:
    """The first ten requests in arrival order, as the shipped load takes them."""
    return Q.take_first(_requests(spark, base), 10)


# ------------------------------------------------------------------- loads


def applicants_without_record(spark: SparkSession, base: str) -> DataFrame:
    """Applicants whose every request the bulk load refuses, with the reasons and how to reach them."""
    checked = materialize(Q.checked_requests(_requests(spark, base)), "checked_requests")
    return R.applicants_without_record(checked, R.accept_requests(checked))


def reject_reason_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per CSV file, accepted requests and rejects per reason."""
    registry, rejects = R.bulk_load(_requests(spark, base))
    outcomes = registry.select("source_file", F.lit("accepted").alias("reason")).unionByName(
        rejects.select("source_file", "reason"))
    return outcomes.groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("requests"))


def first_per_cpf(spark: SparkSession, base: str) -> DataFrame:
    """Per CPF, the earliest request passing the basic checks and how many passed."""
    return R.dedup_first_cpf(_requests(spark, base)).drop("landed_at")


def new_ids(spark: SparkSession, base: str) -> DataFrame:
    """Consecutive ids after the registry's highest for first-per-CPF requests."""
    firsts = R.dedup_first_cpf(_requests(spark, base))
    return R.assign_ids(firsts, R.next_id_value(_registry(spark, base)))


def next_free_id(spark: SparkSession, base: str) -> DataFrame:
    """The next free customer id of the stored registry."""
    return R.next_id(_registry(spark, base))


def already_registered(spark: SparkSession, base: str) -> DataFrame:
    """Valid requests with whether their CPF is stored and under which ids."""
    return R.requests_already_registered(_registry(spark, base), _requests(spark, base))


# ---------------------------------------------------------- registry views

def severities(spark: SparkSession, base: str) -> DataFrame:
    """Each stored row's upper-cased status and the badge severity it shows."""
    reg = _registry(spark, base)
    return reg.select("pos", T.status_label("status").alias("status_label")).withColumn(
        "severity", T.status_severity("status_label"))


def statuses(spark: SparkSession, base: str) -> DataFrame:
    """Rows per upper-cased status with its severity."""
    return R.status_counts(_registry(spark, base))


def display_positions(spark: SparkSession, base: str) -> DataFrame:
    """Each stored row's dense 0-based display index."""
    return R.display_order(_registry(spark, base)).select("row_index", "pos", "id")


def duplicate_ids(spark: SparkSession, base: str) -> DataFrame:
    """Ids held by more than one stored row, which lookups and edits cannot fully reach."""
    return R.registry_duplicate_ids(_registry(spark, base))


def deleted_rows(spark: SparkSession, base: str) -> DataFrame:
    """Registry rows left after every exact 'delete' change."""
    ch = R.distinct_changes(_changes(spark, base).filter(F.col("op") == "delete"))
    return R.delete_by_id(_registry(spark, base), ch).select("pos", "id")


def edit_targets(spark: SparkSession, base: str) -> DataFrame:
    """Full first record for each id an exact 'edit' change names."""
    ch = R.distinct_changes(_changes(spark, base).filter(F.col("op") == "edit"))
    return R.lookup_by_id(_registry(spark, base), ch)


def conflicting_cpfs(spark: SparkSession, base: str) -> DataFrame:
    """Insert and edit changes whose CPF already belongs to a row with another id."""
    return R.cpf_conflicts(_registry(spark, base), _changes(spark, base))


def text_matches(spark: SparkSession, base: str) -> DataFrame:
    """Stored rows whose folded names, CPF or e-mail contain the search text."""
    return S.search_text(_registry(spark, base), SEARCH_QUERY).select("pos", "id")


def status_matches(spark: SparkSession, base: str) -> DataFrame:
    """Stored rows whose upper-cased status equals the chosen status."""
    return S.filter_status(_registry(spark, base), SEARCH_STATUS).select("pos", "id")


def registry_search(spark: SparkSession, base: str) -> DataFrame:
    """Rows matching both text and status, numbered in display order, for the list view."""
    return S.search_registry(_registry(spark, base), SEARCH_QUERY, SEARCH_STATUS)


def match_count(spark: SparkSession, base: str) -> DataFrame:
    """How many rows the text and status search returns."""
    return S.count_matches(_registry(spark, base), SEARCH_QUERY, SEARCH_STATUS)


def extracted_rows(spark: SparkSession, base: str) -> DataFrame:
    """The seven form fields of every row in display order, as a form shows them."""
    return S.extract_all(_registry(spark, base)).drop("pos")


def extracted_row(spark: SparkSession, base: str) -> DataFrame:
    """The seven form fields of the row at the shipped display index, clamped."""
    return S.extract_nth(spark, _registry(spark, base), SHIPPED_INDEX).drop("id")


def cpf_lookups(spark: SparkSession, base: str) -> DataFrame:
    """Distinct non-empty trimmed CPF texts of the requests."""
    raw = _requests(spark, base)
    return (raw.select(T.js_trim(T.blank_if_null("cpf")).alias("lookup"))
               .filter(F.col("lookup") != "").distinct())


def extracted_by_cpf(spark: SparkSession, base: str) -> DataFrame:
    """For each CPF text in the requests, the first registry row its search finds."""
    return S.extract_by_cpf(_registry(spark, base), cpf_lookups(spark, base))


def html_rows(spark: SparkSession, base: str) -> DataFrame:
    """Escaped list fields of every row for the table view, in display order."""
    return R.display_order(_registry(spark, base)).select(
        "row_index", "id",
        T.html_escape("nome_completo").alias("nome_completo_html"),
        T.html_escape("cpf").alias("cpf_html"),
        T.html_escape("email").alias("email_html"),
        T.status_label("status").alias("status_label"))


def html_details(spark: SparkSession, base: str) -> DataFrame:
    """Escaped detail fields of every row for the record view."""
    reg = _registry(spark, base)
    fields = ["nome_completo", "nome", "sobrenome", "cpf", "email", "telefone",
              "nascimento", "endereco", "observacao"]
    return reg.select(
        "pos", "id", T.status_label("status").alias("status_label"),
        T.status_severity(T.status_label("status")).alias("severity"),
        *[T.html_escape(F.col(c)).alias(c + "_html") for c in fields])


# ------------------------------------------------------------------ changes

def edits_applied(spark: SparkSession, base: str) -> DataFrame:
    """Apply every exact 'edit' to the stored registry; store result and rejects."""
    out = run_dir(spark, "upsert_rows")
    result, rejects = R.upsert_rows(_registry(spark, base), _changes(spark, base))
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    result.write.mode("overwrite").parquet(f"{out}/result")
    stored = spark.read.parquet(f"{out}/result")
    return stored.select("row_index", "id", *Q.REGISTRY_FIELDS, "change_seq")


# ------------------------------------------------------------------ exports

def csv_export(spark: SparkSession, base: str) -> DataFrame:
    """Export the registry as ordered semicolon-CSV parts; list each record."""
    _, lines = exports.export_csv(_registry(spark, base), run_dir(spark, "export_csv"))
    return lines


def json_export(spark: SparkSession, base: str) -> DataFrame:
    """Export the registry as ordered JSON-array parts; list each record."""
    _, records = exports.export_json(_registry(spark, base), run_dir(spark, "export_json"))
    return records


def loaded_search(spark: SparkSession, base: str) -> DataFrame:
    """After loading every request, the pending customers matching 'brandao'."""
    registry, _ = R.bulk_load(_requests(spark, base))
    reg = registry.select(F.col("row_index").alias("pos"), "id", *Q.REGISTRY_FIELDS)
    return S.search_registry(reg, SEARCH_QUERY, SEARCH_STATUS)


# ---------------------------------------- the same results as SQL (DuckDB)
# Plain SQL statements of what some jobs return, over the input tables
# registered as views under their own names; the tests compare them.

NEXT_FREE_ID_SQL = """
SELECT CAST(greatest(coalesce(max(id), 0), 0) + 1 AS BIGINT) AS next_id FROM registry_rows
"""

DISPLAY_ORDER_SQL = """
SELECT CAST(row_number() OVER (ORDER BY pos) - 1 AS BIGINT) AS row_index, pos, id
FROM registry_rows
"""

DUPLICATE_IDS_SQL = """
SELECT id, count(*) AS rows, list_sort(list(pos)) AS positions, min(pos) AS first_pos
FROM registry_rows GROUP BY id HAVING count(*) > 1
"""

ROWS_AFTER_DELETES_SQL = """
SELECT r.pos, r.id FROM registry_rows r
WHERE NOT EXISTS (SELECT 1 FROM registry_changes c
                  WHERE c.op = 'delete' AND c.id IS NOT NULL AND c.id = r.id)
"""

EDIT_TARGETS_SQL = """
SELECT pos, id, nome, sobrenome, nome_completo, cpf, email, telefone, nascimento, status,
       endereco, observacao
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos) AS rn FROM registry_rows
      WHERE id IN (SELECT id FROM registry_changes WHERE op = 'edit' AND id IS NOT NULL))
WHERE rn = 1
"""

CPF_DIGITS_SQL = """
SELECT DISTINCT source_file, line_no,
       regexp_replace(coalesce(cpf, ''), '[^0-9]', '', 'g') AS cpf_digits,
       length(regexp_replace(coalesce(cpf, ''), '[^0-9]', '', 'g')) = 11 AS cpf_ok
FROM signup_requests
"""

FIRST_REQUESTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY landed_at, source_file, line_no) AS BIGINT) AS seq,
       source_file, line_no
FROM (SELECT DISTINCT landed_at, source_file, line_no FROM signup_requests)
ORDER BY seq LIMIT 10
"""

CPF_CONFLICTS_SQL = """
WITH ch AS (
  SELECT DISTINCT change_seq, id, regexp_replace(coalesce(cpf, ''), '[^0-9]', '', 'g') AS cpf
  FROM registry_changes WHERE op IN ('insert', 'edit'))
SELECT ch.change_seq, ch.cpf, list_sort(list(DISTINCT r.id)) AS conflicting_ids
FROM ch JOIN registry_rows r ON r.cpf = ch.cpf AND (ch.id IS NULL OR r.id <> ch.id)
GROUP BY ch.change_seq, ch.cpf
"""

HTML_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY pos) - 1 AS BIGINT) AS row_index, id,
  replace(replace(replace(replace(replace(nome_completo, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'),
          '"', '&quot;'), '''', '&#039;') AS nome_completo_html,
  replace(replace(replace(replace(replace(cpf, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'),
          '"', '&quot;'), '''', '&#039;') AS cpf_html,
  replace(replace(replace(replace(replace(email, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'),
          '"', '&quot;'), '''', '&#039;') AS email_html,
  upper(status) AS status_label
FROM registry_rows
"""

STATUS_COUNTS_SQL = """
SELECT upper(status) AS status_label, count(*) AS rows,
       CASE upper(status) WHEN 'ATIVO' THEN 'ok' WHEN 'PENDENTE' THEN 'warn'
                          WHEN 'BLOQUEADO' THEN 'bad' END AS severity
FROM registry_rows GROUP BY upper(status)
"""

SEVERITIES_SQL = """
SELECT pos, upper(status) AS status_label,
       CASE upper(status) WHEN 'ATIVO' THEN 'ok' WHEN 'PENDENTE' THEN 'warn'
                          WHEN 'BLOQUEADO' THEN 'bad' END AS severity
FROM registry_rows
"""

STATUS_MATCHES_SQL = """
SELECT pos, id FROM registry_rows WHERE upper(status) = 'PENDENTE'
"""

# Distinct requests passing the three basic checks, as a common table expression.
VALID_REQUESTS_CTE = """
WITH req AS (
  SELECT DISTINCT source_file, line_no, landed_at,
         replace(replace(coalesce(nome, ''), chr(13), ''), chr(10), '') AS nome,
         replace(replace(coalesce(sobrenome, ''), chr(13), ''), chr(10), '') AS sobrenome,
         regexp_replace(coalesce(cpf, ''), '[^0-9]', '', 'g') AS cpf,
         replace(replace(coalesce(email, ''), chr(13), ''), chr(10), '') AS email
  FROM signup_requests),
ok AS (
  SELECT * FROM req
  WHERE trim(nome, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(160) || chr(5760)
             || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198)
             || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239)
             || chr(8287) || chr(12288) || chr(65279)) <> ''
    AND trim(sobrenome, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(160) || chr(5760)
             || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198)
             || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239)
             || chr(8287) || chr(12288) || chr(65279)) <> ''
    AND length(cpf) = 11
    AND regexp_full_match(trim(email, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(160)
             || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197)
             || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233)
             || chr(8239) || chr(8287) || chr(12288) || chr(65279)),
         '[^\\s\\x{0b}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}\\x{feff}@]+@'
         || '[^\\s\\x{0b}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}\\x{feff}@]+\\.'
         || '[^\\s\\x{0b}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}\\x{feff}@]+'))
"""

FIRST_PER_CPF_SQL = VALID_REQUESTS_CTE + """
SELECT cpf, arg_min(source_file, (landed_at, source_file, line_no)) AS source_file,
       arg_min(line_no, (landed_at, source_file, line_no)) AS line_no, count(*) AS copies
FROM ok GROUP BY cpf
"""

ALREADY_REGISTERED_SQL = VALID_REQUESTS_CTE + """
SELECT ok.source_file, ok.line_no, ok.cpf, count(r.id) > 0 AS registered,
       coalesce(list_sort(list(DISTINCT r.id) FILTER (WHERE r.id IS NOT NULL)),
                CAST([] AS BIGINT[])) AS registry_ids
FROM ok LEFT JOIN registry_rows r ON r.cpf = ok.cpf
GROUP BY ok.source_file, ok.line_no, ok.cpf
"""
