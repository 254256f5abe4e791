"""Registration requests: dedupe, clean, validate and normalise.

A request is one CSV data line, keyed by ``(source_file, line_no)``; a file
delivered twice repeats identical rows, which count once. Arrival order is
``(landed_at, source_file, line_no)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ficharia.functions import text as T
from ficharia.operators.numbering import dense_index

REQUEST_FIELDS = [
    "id_solicitacao", "nome", "sobrenome", "cpf", "email", "telefone", "nascimento",
    "status", "endereco", "observacao", "solicitante", "prioridade", "canal",
]
KEY = ["source_file", "line_no"]
ARRIVAL = ["landed_at", "source_file", "line_no"]

# The ten stored person fields, in registry column order.
REGISTRY_FIELDS = [
    "nome", "sobrenome", "nome_completo", "cpf", "email", "telefone",
    "nascimento", "status", "endereco", "observacao",
]
# The nine fields a request or change carries into the registry.
ENTRY_FIELDS = [
    "nome", "sobrenome", "cpf", "email", "telefone", "nascimento",
    "status", "endereco", "observacao",
]

BASIC_REASONS = ["name", "cpf", "email"]
FORM_REASONS = ["cpf_length", "email_format", "birth_date", "status"]


def distinct_requests(raw: DataFrame) -> DataFrame:
    """One row per ``(source_file, line_no)``, every text field null -> ''.

    Copies collapse in the map-side partial aggregate, so a file delivered
    many times adds no shuffle volume beyond one row per key and task.
    """
    present = [c for c in REQUEST_FIELDS if c in raw.columns]
    return (raw.dropDuplicates(KEY)
               .select("source_file", "line_no", "landed_at",
                       *[T.blank_if_null(c).alias(c) for c in present]))


def basic_reason(nome: Column, sobrenome: Column, cpf: Column, email: Column) -> Column:
    """First failing basic check: 'name', 'cpf', 'email' or null."""
    return (F.when((T.js_trim(nome) == "") | (T.js_trim(sobrenome) == ""), F.lit("name"))
             .when(~T.cpf_ok(cpf), F.lit("cpf"))
             .when(~T.check_email(email), F.lit("email")))


def form_reason(cpf: Column, email: Column, nascimento: Column, status: Column) -> Column:
    """First failing entry-form rule: cpf_length, email_format, birth_date, status."""
    return (F.when(F.length(cpf) > 11, F.lit("cpf_length"))
             .when(~T.form_email_ok(email), F.lit("email_format"))
             .when((nascimento != "") & (T.clean_birth_date(nascimento) == ""), F.lit("birth_date"))
             .when(~T.normalize_status(status).isin(T.FORM_STATUSES), F.lit("status")))


def entry_reason(prefix: str = "") -> Column:
    """Basic checks, then form rules, over single-line fields named ``prefix + field``."""
    c = {f: F.col(prefix + f) for f in ENTRY_FIELDS}
    return F.coalesce(basic_reason(c["nome"], c["sobrenome"], c["cpf"], c["email"]),
                      form_reason(c["cpf"], c["email"], c["nascimento"], c["status"]))


def single_line(df: DataFrame, fields: list[str], prefix: str = "") -> DataFrame:
    """Copy ``fields`` under ``prefix`` with CR and LF removed (null -> '')."""
    return df.select("*", *[T.strip_line_breaks(T.blank_if_null(f)).alias(prefix + f)
                            for f in fields])


def stored_fields(prefix: str = "") -> list[Column]:
    """The ten registry fields as the entry form stores them."""
    c = {f: F.col(prefix + f) for f in ENTRY_FIELDS}
    return [
        T.js_trim(c["nome"]).alias("nome"),
        T.js_trim(c["sobrenome"]).alias("sobrenome"),
        T.full_name(c["nome"], c["sobrenome"]).alias("nome_completo"),
        T.digits_only(c["cpf"]).alias("cpf"),
        T.js_trim(c["email"]).alias("email"),
        T.js_trim(c["telefone"]).alias("telefone"),
        c["nascimento"].alias("nascimento"),
        T.normalize_status(c["status"]).alias("status"),
        T.js_trim(c["endereco"]).alias("endereco"),
        T.js_trim(c["observacao"]).alias("observacao"),
    ]


def checked_requests(raw: DataFrame) -> DataFrame:
    """Distinct requests with ``_l_*`` single-line fields, ``reason`` and ``cpf_digits``.

    ``reason`` is the first basic or form failure, null when the request
    may be stored; duplicate CPFs are decided later, against a registry.
    """
    req = single_line(distinct_requests(raw), ENTRY_FIELDS, "_l_")
    return req.select("*", entry_reason("_l_").alias("reason"),
                      T.digits_only("_l_cpf").alias("cpf_digits"))


def normalize_requests(raw: DataFrame) -> DataFrame:
    """Each request as the person record the form would store, unvalidated."""
    req = single_line(distinct_requests(raw), ENTRY_FIELDS, "_l_")
    return req.select(*KEY, *stored_fields("_l_"))


def validate_rows(raw: DataFrame) -> DataFrame:
    """Each request with its first failing basic check, or null."""
    req = single_line(distinct_requests(raw), ["nome", "sobrenome", "cpf", "email"], "_l_")
    return req.select(*KEY, basic_reason(F.col("_l_nome"), F.col("_l_sobrenome"),
                                         F.col("_l_cpf"), F.col("_l_email")).alias("reason"))


def check_form_constraints(raw: DataFrame) -> DataFrame:
    """Each request with its first failing entry-form rule, or null."""
    req = single_line(distinct_requests(raw), ["cpf", "email", "nascimento", "status"], "_l_")
    return req.select(*KEY, form_reason(F.col("_l_cpf"), F.col("_l_email"),
                                        F.col("_l_nascimento"), F.col("_l_status")).alias("reason"))


def take_first(raw: DataFrame, n: int | None = 10) -> DataFrame:
    """The first ``n`` distinct requests in arrival order (all when n is 0 or None).

    A bounded ``n`` plans as a top-k (``TakeOrderedAndProject``): each task
    keeps n rows, so nothing large reaches one task.
    """
    if n is not None and n < 0:
        raise ValueError("n must be >= 0")
    req = distinct_requests(raw).select(*ARRIVAL)
    if n:
        top = req.orderBy(*ARRIVAL).limit(n)
        # At most n rows remain, so a global window here is one small task.
        return top.select(F.row_number().over(Window.orderBy(*ARRIVAL)).cast("bigint").alias("seq"),
                          "source_file", "line_no")
    return dense_index(req, ARRIVAL, "seq").select(
        (F.col("seq") + 1).alias("seq"), "source_file", "line_no")


def per_row_projection(raw: DataFrame, **cols: Column) -> DataFrame:
    """Distinct requests projected to their key plus the given columns."""
    return distinct_requests(raw).select(*KEY, *[c.alias(n) for n, c in cols.items()])
