"""Registry loads and changes as set operations.

The registry is a table ``(pos, id, nome .. observacao)``. ``pos`` is the
display order (ascending is top to bottom, may be negative and have gaps);
``id`` is the customer id, which may repeat. New rows go on top by taking
positions below the current minimum.

Every "first per key" rule is a grouped ``min`` over a struct that starts
with the order key, so map-side partial aggregation collapses hot keys (the
placeholder CPF) before the shuffle. Joins back are on unique keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from ficharia.functions import text as T
from ficharia.operators.numbering import dense_index
from ficharia.operators.requests import (
    ARRIVAL, ENTRY_FIELDS, KEY, REGISTRY_FIELDS, basic_reason, checked_requests, entry_reason,
    single_line, stored_fields,
)
from ficharia.session import compact, materialize

REGISTRY_COLUMNS = ["pos", "id", *REGISTRY_FIELDS]
CHANGE_OPS = ["insert", "edit", "delete", "clear"]


def registry_schema_select(df: DataFrame) -> DataFrame:
    """The registry columns with their stored types."""
    return df.select(F.col("pos").cast("bigint"), F.col("id").cast("bigint"),
                     *[F.col(c).cast("string") for c in REGISTRY_FIELDS])


def first_per_key(df: DataFrame, key: str, order_cols: list[str], carry: list[str],
                  copies: str | None = None) -> DataFrame:
    """The earliest row per ``key`` by ``order_cols`` (a unique order)."""
    aggs = [F.min(F.struct(*order_cols, *carry)).alias("_first")]
    if copies:
        aggs.append(F.count(F.lit(1)).alias(copies))
    out = df.groupBy(key).agg(*aggs)
    return out.select(key, "_first.*", *([copies] if copies else []))


def next_id(reg: DataFrame) -> DataFrame:
    """One row: the highest id (negatives count as 0) plus one."""
    return reg.agg((F.greatest(F.coalesce(F.max("id"), F.lit(0)), F.lit(0)) + 1)
                   .cast("bigint").alias("next_id"))


def next_id_value(reg: DataFrame) -> int:
    """The next free id as a Python int (one small aggregate)."""
    return int(next_id(reg).first()["next_id"])


def display_order(reg: DataFrame) -> DataFrame:
    """Each row with its dense 0-based rank in ascending ``pos``."""
    return dense_index(reg, ["pos"])


def cpf_holders(reg: DataFrame) -> DataFrame:
    """Per stored CPF: bounded facts about the ids holding it.

    ``min_id``/``max_id`` over non-null ids and ``null_id`` tell whether an
    id other than a given one holds the CPF without collecting the ids.
    """
    return reg.groupBy("cpf").agg(
        F.min("id").alias("min_id"), F.max("id").alias("max_id"),
        F.max(F.col("id").isNull()).alias("null_id"), F.count(F.lit(1)).alias("holders"))


def held_by_other(id_col: Column) -> Column:
    """Over a join with ``cpf_holders``: some row with the CPF has another id."""
    return (F.col("null_id")
            | (F.col("min_id").isNotNull()
               & (id_col.isNull() | (F.col("min_id") != id_col) | (F.col("max_id") != id_col))))


# ---------------------------------------------------------------- requests

def accept_requests(checked: DataFrame, taken: DataFrame | None = None) -> DataFrame:
    """The requests stored by a load: valid, CPF unused, first per CPF.

    ``taken`` holds CPFs (column ``cpf``) already in the target registry.
    Returns one row per accepted request with its arrival key, ``_k`` (0-based
    arrival rank among accepted) and ``_n`` (accepted count).
    """
    fields = stored_fields("_l_")
    passing = checked.filter(F.col("reason").isNull()).select(*ARRIVAL, *fields)
    carry = [c for c in REGISTRY_FIELDS if c != "cpf"]
    firsts = first_per_key(passing, "cpf", ARRIVAL, carry)
    if taken is not None:
        firsts = firsts.join(taken.select("cpf").distinct(), "cpf", "left_anti")
    return dense_index(firsts, ARRIVAL, "_k", total="_n")


def load_rejects(checked: DataFrame, accepted: DataFrame) -> DataFrame:
    """Requests a load refused, with the first rule broken, raw values as read."""
    return (checked.join(accepted.select(*KEY), KEY, "left_anti")
                   .select("source_file", "line_no",
                           F.coalesce("reason", F.lit("duplicate_cpf")).alias("reason"),
                           "nome", "sobrenome", "cpf", "email", "nascimento", "status"))


def bulk_load(raw_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Load requests into an empty registry under the form rules.

    Returns ``(registry, rejects)``: registry rows carry ``row_index`` (0 is
    the newest), ids 1..N in arrival order and the request key.
    """
    checked = checked_requests(raw_requests)
    accepted = accept_requests(checked)
    return registry_rows_of(accepted), load_rejects(checked, accepted)


def applicants_without_record(checked: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per e-mail address of which no request was accepted: how many came, why they were refused, and the latest one.

    Addresses are compared trimmed and in lower case; requests without one are left out.
    """
    sent = checked.join(accepted.select(*KEY, F.lit(True).alias("_accepted")), KEY, "left").select(
        F.lower(T.js_trim("_l_email")).alias("email"), "_accepted", F.coalesce("reason", F.lit("duplicate_cpf")).alias("reason"), *ARRIVAL,
        T.full_name("_l_nome", "_l_sobrenome").alias("nome_completo"), T.js_trim("_l_telefone").alias("telefone"))
    latest = F.max(F.struct(*ARRIVAL, "nome_completo", "telefone"))
    return (sent.filter(F.col("email") != "").groupBy("email")
                .agg(F.count(F.lit(1)).alias("requests"), F.array_sort(F.collect_set("reason")).alias("reasons"), latest.alias("_last"),
                     F.max("_accepted").alias("_accepted"))
                .filter(F.col("_accepted").isNull())
                .select("email", "requests", "reasons", "_last.source_file", "_last.line_no", "_last.nome_completo", "_last.telefone"))


def registry_rows_of(accepted: DataFrame) -> DataFrame:
    """Accepted requests as registry rows: ids 1..N in arrival order, newest at row 0."""
    return accepted.select(
        (F.col("_n") - 1 - F.col("_k")).alias("row_index"),
        (F.col("_k") + 1).alias("id"),
        *REGISTRY_FIELDS, "source_file", "line_no")


def dedup_first_cpf(raw_requests: DataFrame) -> DataFrame:
    """Per CPF, the earliest request passing the basic checks and its copy count."""
    req = checked_requests(raw_requests)
    ok = req.filter(basic_reason(F.col("_l_nome"), F.col("_l_sobrenome"),
                                 F.col("_l_cpf"), F.col("_l_email")).isNull())
    return (first_per_key(ok.select(*ARRIVAL, F.col("cpf_digits").alias("cpf")),
                          "cpf", ARRIVAL, [], copies="copies")
            .select("cpf", "source_file", "line_no", "copies", "landed_at"))


def assign_ids(firsts: DataFrame, base: int) -> DataFrame:
    """Consecutive ids from ``base`` in arrival order of the kept requests."""
    return (dense_index(firsts, ARRIVAL, "_k")
            .select("source_file", "line_no", (F.col("_k") + F.lit(base)).alias("id")))


def insert_rows(reg: DataFrame, raw_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Put valid requests with unused CPFs on top of ``reg``.

    Returns ``(result, rejects)``. The result lists inserted rows newest first,
    then the old rows by ``pos``, numbered by ``row_index``.
    """
    checked = checked_requests(raw_requests)
    result = inserted_registry(reg, checked)
    return result, load_rejects(checked, result.filter(F.col("source_file").isNotNull()))


def inserted_registry(reg: DataFrame, checked: DataFrame) -> DataFrame:
    """``reg`` with the accepted checked requests on top, numbered by ``row_index``."""
    base = next_id_value(reg)
    accepted = accept_requests(checked, taken=reg)
    new_rows = accepted.select(
        F.lit(0).alias("_grp"), (-F.col("_k")).alias("_ord"),
        (F.col("_k") + F.lit(base)).alias("id"), *REGISTRY_FIELDS, "source_file", "line_no")
    old_rows = reg.select(
        F.lit(1).alias("_grp"), F.col("pos").alias("_ord"), "id", *REGISTRY_FIELDS,
        F.lit(None).cast("string").alias("source_file"), F.lit(None).cast("bigint").alias("line_no"))
    result = dense_index(new_rows.unionByName(old_rows), ["_grp", "_ord"])
    return result.select("row_index", "id", *REGISTRY_FIELDS, "source_file", "line_no")


def requests_already_registered(reg: DataFrame, raw_requests: DataFrame) -> DataFrame:
    """Valid requests with whether their CPF is stored and under which ids."""
    req = checked_requests(raw_requests)
    ok = req.filter(basic_reason(F.col("_l_nome"), F.col("_l_sobrenome"),
                                 F.col("_l_cpf"), F.col("_l_email")).isNull())
    ids = reg.groupBy("cpf").agg(F.sort_array(F.collect_set("id")).alias("registry_ids"))
    out = ok.select(*KEY, F.col("cpf_digits").alias("cpf")).join(ids, "cpf", "left")
    return out.select(
        *KEY, "cpf", F.col("registry_ids").isNotNull().alias("registered"),
        F.coalesce("registry_ids", F.array().cast("array<bigint>")).alias("registry_ids"))


# ----------------------------------------------------------------- changes

def distinct_changes(raw_changes: DataFrame) -> DataFrame:
    """One row per ``change_seq`` with text fields null -> ''.

    Rows sharing a ``change_seq`` are identical copies, so callers filter the
    raw rows (by op or batch) before this step and the filter reaches the scan.
    """
    return (raw_changes.dropDuplicates(["change_seq"])
            .select("change_seq", "batch_no", "changed_at", "op", "id",
                    *[T.blank_if_null(f).alias(f) for f in ENTRY_FIELDS]))


def checked_changes(changes: DataFrame) -> DataFrame:
    """Changes with the ten fields as the registry would store them and the entry ``reason`` against it, if any."""
    return single_line(changes, ENTRY_FIELDS, "_l_").select(
        "change_seq", "batch_no", "changed_at", "op", "id", entry_reason("_l_").alias("reason"), *stored_fields("_l_"))


def delete_by_id(table: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``table`` whose id is not in ``ids`` (every holder goes)."""
    return table.join(ids.select("id").filter(F.col("id").isNotNull()).distinct(), "id", "left_anti")


def judge_changes(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """What becomes of each passing edit and insert, all compared with ``rows`` at once.

    ``changes`` has ``change_seq``, ``id`` (null for inserts) and ``cpf``;
    ``rows`` are the table's rows with these ids (``_named``) or CPFs. An
    edit's CPF may be held by no row of another id. Per id the last such edit
    stays, then per CPF the earliest. An insert's CPF must be free after the
    edits; per CPF the earliest is taken. Returns ``change_seq``, ``id``,
    ``taken``, ``refused`` (neither: a later edit took its place) and ``pos``, the
    first row with the id. The rows enter as one fact per CPF and one per named
    id, so a CPF that very many rows hold is no large group.
    """
    holders = cpf_holders(rows.filter(F.col("cpf").isNotNull()))
    firsts = first_per_key(rows.filter("_named"), "id", ["pos"], ["cpf"])
    facts = compact(changes.unionByName(holders, allowMissingColumns=True).unionByName(firsts, allowMissingColumns=True))
    seq, changed = F.col("change_seq"), F.col("change_seq").isNotNull()
    is_edit = changed & F.col("id").isNotNull()
    # Rows without an id have nothing to compare by id, so they are kept apart instead of forming one group.
    cpf, own = Window.partitionBy("cpf"), Window.partitionBy("id", F.when(F.col("id").isNull(), F.coalesce(F.hash("cpf"), seq)))

    held = facts.select("change_seq", "id", "cpf", "pos", *[F.max(c).over(cpf).alias(c) for c in ("min_id", "max_id", "null_id", "holders")])
    free = held.withColumn("_free", is_edit & ~F.coalesce(held_by_other(F.col("id")), F.lit(False)))
    last = free.withColumn("_last", F.col("_free") & (seq == F.max(F.when(F.col("_free"), seq)).over(own))) \
               .withColumn("_first_pos", F.max("pos").over(own))
    won = last.withColumn("_won", F.coalesce(F.col("_last") & (seq == F.min(F.when(F.col("_last"), seq)).over(cpf)), F.lit(False)))
    edited = won.withColumn("_replaced", F.col("pos").isNotNull() & F.max("_won").over(own))
    left = F.coalesce("holders", F.lit(0)) - F.sum(F.col("_replaced").cast("int")).over(cpf)
    earliest = F.min(F.when(changed & ~is_edit, seq)).over(cpf)
    judged = edited.withColumn("_new", changed & ~is_edit & (left <= 0) & ~F.max("_won").over(cpf) & (seq == earliest))
    taken = F.col("_won") | F.col("_new")
    return judged.filter(changed).select(
        "change_seq", "id", taken.alias("taken"), (~taken & (~F.col("_free") | F.col("_last"))).alias("refused"),
        F.col("_first_pos").alias("pos"))


@dataclass
class TableChanges:
    """What a set of changes does to a registry table.

    ``written`` holds the rows that the changes stored, with their ``pos`` and
    ``change_seq``; ``gone`` the positions they removed; ``log`` one row per
    change: ``outcome`` is 'applied', 'refused' (with ``reason``) or
    'superseded', ``customer_id`` the id the change is about, and the ten
    fields are those an applied insert or edit stored.
    """

    written: DataFrame
    gone: DataFrame
    log: DataFrame

    def apply_to(self, table: DataFrame) -> DataFrame:
        """``table`` after the changes; rows they left alone keep all their columns."""
        moved = self.written.select("pos").union(self.gone.select("pos"))
        return table.join(moved, "pos", "left_anti").unionByName(self.written, allowMissingColumns=True)

    def rejects(self) -> DataFrame:
        """The refused changes with the first rule they break."""
        return self.log.filter(F.col("outcome") == "refused").select("change_seq", "batch_no", "op", "reason")


def table_changes(table: DataFrame, changes: DataFrame) -> TableChanges:
    """Work out distinct changes together: clears, deletes, edits, then inserts.

    An edit without an id is an insert. The rules only ever look at rows whose
    id or CPF occurs in the changes, so only those leave the table; the rest is
    read once, for its top position and highest id. An edit replaces the first
    row with its id in place, or goes on top when no row has it; inserts go above
    the edits, newer ones higher, with the next free ids in order. Edits on top
    take positions by ``change_seq``, with gaps, so they need no ranking.

    A batch is often small, and then planning costs more than the work: each
    step is one short plan, written to the shared folder for the next.
    """
    ch = compact(materialize(checked_changes(changes), "checked_changes"))
    last_clear, first_seq, last_seq = ch.agg(F.max(F.when(F.col("op") == "clear", F.col("change_seq"))), F.min("change_seq"), F.max("change_seq")).first()
    first_seq, last_seq = first_seq or 0, last_seq or 0
    is_live = F.lit(True) if last_clear is None else F.col("change_seq") > F.lit(last_clear)
    live = ch.filter(is_live)
    is_entry = F.col("op").isin("insert", "edit")
    passing = live.filter(is_entry & F.col("reason").isNull()).select(
        "change_seq", F.when(F.col("op") == "edit", F.col("id")).alias("id"), "cpf")

    ids = (live.filter(F.col("op").isin("delete", "edit") & F.col("id").isNotNull())
               .groupBy("id").agg(F.max(F.col("op") == "delete").alias("_deleted")))
    cpfs = passing.select("cpf").distinct().withColumn("_held", F.lit(True))
    marked = (table.select(*REGISTRY_COLUMNS).join(ids, "id", "left").join(cpfs, "cpf", "left")
                   .withColumn("_named", F.col("_deleted").isNotNull())
                   .withColumn("_gone", F.lit(last_clear is not None) | F.coalesce("_deleted", F.lit(False))))
    seen = Observation()
    marked = marked.observe(seen, F.min("pos").alias("top"), F.max(F.when(~F.col("_gone"), F.col("id"))).alias("top_id"))
    touched = compact(materialize(marked.filter(F.col("_named") | F.col("_held") | F.col("_gone"))
                                        .select("pos", "id", "cpf", "_named", "_gone"), "touched_rows"))
    top = seen.get["top"] or 0

    judged = compact(materialize(judge_changes(touched.filter(~F.col("_gone")), passing), "judged_changes"))
    top_edit = judged.filter("taken").agg(F.max("id")).first()[0]
    next_free = max(seen.get["top_id"] or 0, top_edit or 0, 0) + 1
    order = dense_index(judged.filter(F.col("taken") & F.col("id").isNull()).select("change_seq"), ["change_seq"], "_k")

    entry_fields = [F.when(F.col("taken"), F.col(f)).alias(f) for f in REGISTRY_FIELDS]
    refusal = F.when(is_live & ~F.col("op").isin(CHANGE_OPS), "op").when(is_live & is_entry, F.coalesce(
        "reason", F.when(F.col("refused"), "duplicate_cpf")))
    applied = F.col("taken") | (F.col("op").isin("delete", "clear") & (F.lit(True) if last_clear is None else F.col("change_seq") >= F.lit(last_clear)))
    new_pos = F.coalesce(F.lit(top - 2 - last_seq + first_seq) - F.col("_k"), "pos", F.lit(top - 1 + first_seq) - F.col("change_seq"))
    done = compact(materialize(
        ch.join(judged.drop("id").hint("merge"), "change_seq", "left").join(order.hint("merge"), "change_seq", "left")
          .withColumn("taken", F.coalesce("taken", F.lit(False))).withColumn("reason", refusal)
          .select("change_seq", "batch_no", "changed_at", "op", F.coalesce(F.lit(next_free) + F.col("_k"), "id").alias("customer_id"),
                  F.when(F.col("reason").isNotNull(), "refused").when(applied, "applied").otherwise("superseded").alias("outcome"),
                  "reason", *entry_fields, F.when(F.col("taken"), new_pos).alias("pos")), "judged_changes"))
    return TableChanges(
        done.filter(F.col("pos").isNotNull()).select("pos", F.col("customer_id").alias("id"), *REGISTRY_FIELDS, "change_seq"),
        touched.filter("_gone").select("pos"), done.drop("pos"))


def apply_change_batch(table: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply one delivery batch of distinct changes; returns the new table and the rejects.

    The table's rows keep ``pos``; ``change_seq`` names the change of this
    batch that wrote a row, null for all others.
    """
    done = table_changes(table, batch)
    return done.apply_to(table.select(*REGISTRY_COLUMNS)), done.rejects()


def upsert_rows(reg: DataFrame, raw_changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply every exact 'edit' change to ``reg``; returns (result, rejects)."""
    table, rejects = apply_change_batch(reg, distinct_changes(raw_changes.filter(F.col("op") == "edit")))
    return dense_index(table, ["pos"]), rejects


def change_history(logs: DataFrame, registry: DataFrame) -> DataFrame:
    """The logs of all batches as one history per customer.

    ``step`` numbers the changes of a ``customer_id`` by batch and sequence
    (null without an id); ``current`` tells whether a row of ``registry``, the
    table after the last batch, is as this change wrote it.
    """
    step = F.row_number().over(Window.partitionBy("customer_id").orderBy("batch_no", "change_seq")).cast("long")
    known = logs.filter(F.col("customer_id").isNotNull()).withColumn("step", step)
    whole = known.unionByName(logs.filter(F.col("customer_id").isNull()), allowMissingColumns=True)
    live = registry.select("change_seq").filter(F.col("change_seq").isNotNull()).distinct().withColumn("_live", F.lit(True))
    return whole.join(live, "change_seq", "left").select(
        "customer_id", "step", "change_seq", "batch_no", "changed_at", "op", "outcome", "reason",
        F.coalesce("_live", F.lit(False)).alias("current"), *REGISTRY_FIELDS)


def cpf_conflicts(reg: DataFrame, raw_changes: DataFrame) -> DataFrame:
    """Insert/edit changes whose digit CPF is held by a row with another id."""
    ch = distinct_changes(raw_changes.filter(F.col("op").isin("insert", "edit")))
    ch = ch.select("change_seq", F.col("id").alias("change_id"), T.digits_only("cpf").alias("cpf"))
    holders = reg.groupBy("cpf").agg(F.collect_set("id").alias("_ids"),
                                     F.max(F.col("id").isNull()).alias("_null_id"))
    joined = ch.join(holders, "cpf")
    others = F.filter("_ids", lambda x: F.col("change_id").isNull() | (x != F.col("change_id")))
    return (joined.select("change_seq", "cpf", F.sort_array(others).alias("conflicting_ids"))
                  .filter(F.size("conflicting_ids") > 0))


def lookup_by_id(reg: DataFrame, ids: DataFrame) -> DataFrame:
    """The first row (smallest pos) for each listed id that some row has."""
    firsts = first_per_key(reg, "id", ["pos"], REGISTRY_FIELDS)
    wanted = ids.select("id").filter(F.col("id").isNotNull()).distinct()
    return firsts.join(wanted, "id", "left_semi").select(*REGISTRY_COLUMNS)


def registry_duplicate_ids(reg: DataFrame) -> DataFrame:
    """Ids held by two or more rows, with their positions."""
    return (reg.groupBy("id")
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.sort_array(F.collect_list("pos")).alias("positions"),
                    F.min("pos").alias("first_pos"))
               .filter(F.col("rows") > 1))


def status_counts(reg: DataFrame) -> DataFrame:
    """Rows per upper-cased status with its badge severity."""
    return (reg.groupBy(T.status_label("status").alias("status_label"))
               .agg(F.count(F.lit(1)).alias("rows"))
               .withColumn("severity", T.status_severity("status_label")))
