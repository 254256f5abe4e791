"""JSON registry imports with Spark's Variant type.

An import file is a JSON array of loosely typed person objects. Each file is
split into elements while it is parsed, so that Variant's limit of 128 MiB
holds for an element and not for the file (a duplicate key or truncated text
gives null, which reports the file as ``parse``), exploded with its positions, coerced to the fixed registry fields, validated and deduplicated
by CPF within the file. Every element is handled by built-in expressions;
nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ficharia.functions import text as T
from ficharia.operators.numbering import dense_index
from ficharia.operators.requests import REGISTRY_FIELDS

IMPORT_KEYS = ["id", "nome", "sobrenome", "nome_completo", "cpf", "email", "telefone",
               "nascimento", "status", "endereco", "observacao"]
END_MARK = "end of the import file"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
# Decimal notation a string id may use: sign, digits, fraction, exponent.
DECIMAL_TEXT = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_files(files: DataFrame) -> DataFrame:
    """Add ``doc`` (the body's elements, each a variant of its own) and ``error`` ('parse', 'not_array' or null).

    One leading U+FEFF is ignored. A repeated key inside any object makes the
    whole body unparseable, as do truncated bodies.
    """
    cores = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < cores:
        # Each file is parsed whole by one task; spread few large files over the cores.
        files = files.repartition(cores, "file_name")
    body = F.regexp_replace("body", "\\A\ufeff", "")
    # Parsing stops after the first value; a mark behind it shows whether the text ended there.
    arrays = F.from_json(F.concat(F.lit("["), body, F.lit(f',["{END_MARK}"]]')), "array<array<variant>>", STRICT_JSON)
    ended = (F.size("arrays") == 2) & (F.try_variant_get(F.get(F.get("arrays", F.lit(1)), F.lit(0)), "$", "string") == END_MARK)
    parsed = files.withColumn("arrays", arrays).withColumn("doc", F.when(ended, F.get("arrays", F.lit(0)))).drop("arrays")
    # What is no array of sound elements may still be another JSON value.
    other = F.try_parse_json(F.when(F.col("doc").isNull(), F.concat(F.lit("["), body, F.lit(f',"{END_MARK}"]'))))
    whole = (F.try_variant_get("other", "$[1]", "string") == END_MARK) & F.try_variant_get("other", "$[2]", "variant").isNull()
    return parsed.withColumn("other", other).withColumn(
        "error", F.when(F.col("doc").isNull(), F.when(whole, F.lit("not_array")).otherwise(F.lit("parse")))).drop("other")


def failed_files(files: DataFrame) -> DataFrame:
    """Files that cannot be imported, with their error."""
    return (parse_files(files).filter(F.col("error").isNotNull())
            .select("file_name", "uploaded_at", "error"))


def json_kind(v: Column) -> Column:
    """JSON kind of a variant value: object, array, string, number, boolean or null."""
    t = F.schema_of_variant(v)
    return (F.when(t.startswith("OBJECT"), F.lit("object"))
             .when(t.startswith("ARRAY"), F.lit("array"))
             .when(t == "STRING", F.lit("string"))
             .when(t == "BOOLEAN", F.lit("boolean"))
             .when(t == "VOID", F.lit("null"))
             .otherwise(F.lit("number")))


def elements(files: DataFrame) -> DataFrame:
    """One row per array element of each importable file: file_name, ordinal, kind, value.

    ``raw`` keeps each element's own JSON text, in the file's key order, for
    values that are written out as JSON.
    """
    ok = parse_files(files).filter(F.col("error").isNull())
    body = F.regexp_replace("body", "\\A\ufeff", "")
    pairs = F.arrays_zip(F.col("doc").alias("value"),
                         F.from_json(body, "array<string>").alias("raw"))
    exploded = ok.select("file_name", "uploaded_at", F.posexplode(pairs).alias("ordinal", "e"))
    return exploded.select("file_name", "uploaded_at", F.col("ordinal").cast("bigint"),
                           json_kind(F.col("e.value")).alias("kind"), F.col("e.value").alias("value"),
                           F.col("e.raw").alias("raw"))


def _js_number_text(v: Column) -> Column:
    """A JSON number as JavaScript's String(n) writes it.

    Every number is a double there, written with the fewest digits that give it
    back: plainly from 1e-6 up to 1e21, in exponent form (``1.5e-7``, ``1e+21``)
    outside that range.
    """
    dbl = F.try_variant_get(v, "$", "double")
    size = F.abs(dbl)
    shown = F.format_string("%.16e", size)
    every = F.concat(F.substring(shown, 1, 1), F.substring(shown, 3, 16)).try_cast("decimal(18,0)")
    power = F.regexp_extract(shown, "e([+-][0-9]+)", 1).try_cast("int")

    def rounded(n: Column) -> Column:
        """The number's first ``n`` digits, rounded, with zeros up to 17 of them (18 if 9.99 became 10)."""
        unit = F.pow(F.lit(10.0), 17 - n).cast("decimal(18,0)")
        return (F.floor((every + F.floor(unit / 2)) / unit) * unit).cast("decimal(18,0)")

    # The runtime's own text of a double is not always the shortest, so fewer digits are tried first.
    fewest = F.get(F.filter(F.transform(F.sequence(F.lit(1), F.lit(17)), rounded), lambda d: F.concat(
        d.cast("string"), F.lit("e"), (power - 16).cast("string")).try_cast("double") == size), F.lit(0))
    all_digits = F.coalesce(fewest, every).cast("string")
    power = power + F.length(all_digits) - 17
    digits = F.regexp_replace(all_digits, r"0+\z", "")
    n = F.length(digits)
    exponent_form = F.concat(F.substring(digits, 1, 1), F.when(n > 1, F.concat(F.lit("."), digits.substr(F.lit(2), n))).otherwise(""),
                             F.when(power > 0, "e+").otherwise("e"), power.cast("string"))
    text = (F.when((power >= 21) | (power < -6), exponent_form)
             .when(power < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits))
             .when(n <= power + 1, F.rpad(digits, power + 1, "0"))
             .otherwise(F.concat(digits.substr(F.lit(1), power + 1), F.lit("."), digits.substr(power + 2, n))))
    text = F.concat(F.when(dbl < 0, "-").otherwise(""), text)
    return F.when((size < 1e15) & (dbl == F.floor(dbl)), dbl.try_cast("bigint").cast("string")).otherwise(F.coalesce(text, dbl.cast("string")))


def field_text(v: Column, t: Column) -> Column:
    """Text of a key's value ``v`` (its variant type ``t``), or null when missing.

    Missing means absent, null, false, a zero number or "".
    """
    number_zero = ~t.isin("STRING", "BOOLEAN", "VOID") & ~t.startswith("OBJECT") \
        & ~t.startswith("ARRAY") & (F.try_variant_get(v, "$", "double") == 0)
    missing = (v.isNull() | (t == "VOID")
               | ((t == "BOOLEAN") & ~F.try_variant_get(v, "$", "boolean"))
               | ((t == "STRING") & (v.cast("string") == ""))
               | number_zero)
    text = (F.when(t == "STRING", v.cast("string"))
             .when(t == "BOOLEAN", F.lit("true"))
             .when(t.startswith("OBJECT") | t.startswith("ARRAY"), F.to_json(v))
             .otherwise(_js_number_text(v)))
    return F.when(~missing, text)


def given_id(v: Column, t: Column) -> Column:
    """A usable id from value ``v`` of type ``t``: a non-zero integer in bigint range."""
    dbl = F.try_variant_get(v, "$", "double")
    from_double = F.when((dbl == F.floor(dbl)) & (dbl >= -2.0 ** 63) & (dbl < 2.0 ** 63), dbl.try_cast("bigint"))
    # Decimals keep all digits of ids near the limits, where doubles are too coarse.
    whole = lambda d: F.when(d == F.floor(d), d.try_cast("decimal(38,0)").try_cast("bigint"))
    s = T.js_trim(v.cast("string"))
    n = (F.when(t.isin(INTEGER_TYPES), F.try_variant_get(v, "$", "bigint"))
          .when(t.startswith("DECIMAL"), whole(F.try_variant_get(v, "$", "decimal(38,18)")))
          .when(t.isin("DOUBLE", "FLOAT"), from_double)
          .when(t == "STRING", F.when(s.rlike(DECIMAL_TEXT), whole(s.try_cast("decimal(38,18)"))))
          .when(t == "BOOLEAN", F.when(F.try_variant_get(v, "$", "boolean"), F.lit(1).cast("bigint"))))
    return F.when(n != 0, n)


def coerce_fields(elems: DataFrame) -> DataFrame:
    """Object elements as the registry's eleven fields, with the import's defaults."""
    return _coerced(elems.filter(F.col("kind") == "object"), [])


def _coerced(objs: DataFrame, keep: list[str]) -> DataFrame:
    """The eleven fields of each element, and the columns ``keep``.

    The object is read as a map of variants and every value's text is taken
    once by one lambda, which keeps the generated code small however many
    keys are read.
    """
    as_map = F.try_variant_get("value", "$", "map<string,variant>")
    texts = F.transform_values(as_map, lambda k, v: field_text(v, F.schema_of_variant(v)))
    raw_id = F.try_element_at(as_map, F.lit("id"))
    # Objects and arrays are written out as JSON in the file's own key order.
    nested = [F.when(F.schema_of_variant(F.try_element_at(as_map, F.lit(k))).rlike("^(OBJECT|ARRAY)"),
                     F.get_json_object("raw", f"$.{k}")).alias(f"_j_{k}") for k in IMPORT_KEYS if k != "id"]
    staged = objs.select("file_name", "uploaded_at", "ordinal", *keep,
                         F.coalesce(given_id(raw_id, F.schema_of_variant(raw_id)),
                                    F.col("ordinal") + 1).alias("id"),
                         texts.alias("_texts"), *nested)

    def text(k: str) -> Column:
        return F.coalesce(F.col(f"_j_{k}"), F.try_element_at(F.col("_texts"), F.lit(k)))

    def blank(k: str) -> Column:
        return F.coalesce(text(k), F.lit(""))

    trimmed = staged.select(
        "*", T.js_trim(blank("nome")).alias("nome"), T.js_trim(blank("sobrenome")).alias("sobrenome"))
    return trimmed.select(
        "file_name", "uploaded_at", "ordinal", *keep, "id", "nome", "sobrenome",
        F.coalesce(text("nome_completo"), T.full_name("nome", "sobrenome")).alias("nome_completo"),
        T.digits_only(blank("cpf")).alias("cpf"),
        T.js_trim(blank("email")).alias("email"),
        blank("telefone").alias("telefone"),
        blank("nascimento").alias("nascimento"),
        F.coalesce(F.upper(text("status")), F.lit("ATIVO")).alias("status"),
        blank("endereco").alias("endereco"),
        blank("observacao").alias("observacao"),
    )


def invalid_reason() -> Column:
    """First failing basic check on coerced fields: name, cpf, email or null."""
    return (F.when((F.col("nome") == "") | (F.col("sobrenome") == ""), F.lit("name"))
             .when(F.length("cpf") != 11, F.lit("cpf"))
             .when(~T.check_email("email"), F.lit("email")))


def drop_invalid(coerced: DataFrame) -> DataFrame:
    """Coerced rows passing the name, CPF and e-mail checks."""
    return coerced.filter(invalid_reason().isNull())


def judged_elements(files: DataFrame) -> DataFrame:
    """Every element of every file in one pass: its coerced fields and the ``reason`` to skip it, if any.

    A file that cannot be imported has one row, with its ``error``, and so has
    an empty array, without one; both have no ``ordinal``. Jobs store these rows
    and take failed files, kept rows and the latest file from them.
    """
    parsed = parse_files(files)
    raw = F.from_json(F.when(F.col("error").isNull(), F.regexp_replace("body", "\\A\ufeff", "")), "array<string>")
    pairs = F.arrays_zip(F.col("doc").alias("value"), raw.alias("raw"))
    rows = parsed.select("file_name", "uploaded_at", "error", F.posexplode_outer(pairs).alias("ordinal", "e"))
    rows = rows.select("file_name", "uploaded_at", "error", F.col("ordinal").cast("bigint"),
                       F.when(F.col("ordinal").isNotNull(), json_kind(F.col("e.value"))).alias("kind"),
                       F.col("e.value").alias("value"), F.col("e.raw").alias("raw"))
    reason = F.when(F.col("kind") != "object", F.lit("not_object")).when(F.col("ordinal").isNotNull(), invalid_reason())
    return _coerced(rows, ["error", "kind"]).withColumn("reason", reason).drop("kind")


def kept_rows(judged: DataFrame) -> DataFrame:
    """The rows that each file keeps, numbered per file by ``row_index``.

    Valid rows claim their CPF in file order; the per-file first is found by
    a grouped ``min`` on ordinal, so repeated CPFs collapse map-side.
    """
    valid = judged.filter(F.col("ordinal").isNotNull() & F.col("reason").isNull())
    firsts = valid.groupBy("file_name", "cpf").agg(F.min("ordinal").alias("ordinal"))
    kept = valid.join(firsts, ["file_name", "cpf", "ordinal"], "left_semi")
    return dense_index(kept, ["file_name", "ordinal"], per=["file_name"]).select(
        "file_name", "uploaded_at", "ordinal", "row_index", "id", *REGISTRY_FIELDS)


def import_rows(files: DataFrame) -> DataFrame:
    """Kept rows of every importable file."""
    return kept_rows(judged_elements(files))


def failures(judged: DataFrame) -> DataFrame:
    """The files that cannot be imported, with their error."""
    return judged.filter(F.col("error").isNotNull()).select("file_name", "uploaded_at", "error")


def latest_file(judged: DataFrame) -> str | None:
    """Name of the most recently uploaded file that imports; on equal times the greatest name."""
    last = judged.filter(F.col("error").isNull()).agg(F.max(F.struct("uploaded_at", "file_name")).alias("last")).first()["last"]
    return last and last["file_name"]


def skipped_elements(files: DataFrame) -> DataFrame:
    """Elements the import skips, with the reason."""
    elems = elements(files)
    not_obj = elems.filter(F.col("kind") != "object").select(
        "file_name", "ordinal", F.lit("not_object").alias("reason"))
    coerced = coerce_fields(elems).withColumn("reason", invalid_reason())
    bad = coerced.filter(F.col("reason").isNotNull()).select("file_name", "ordinal", "reason")
    valid = coerced.filter(F.col("reason").isNull())
    firsts = valid.groupBy("file_name", "cpf").agg(F.min("ordinal").alias("ordinal"))
    dups = valid.join(firsts, ["file_name", "cpf", "ordinal"], "left_anti").select(
        "file_name", "ordinal", F.lit("duplicate_cpf").alias("reason"))
    return not_obj.unionByName(bad).unionByName(dups)
