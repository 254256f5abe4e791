"""Jobs against plain SQL statements of the same results, run by DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from ficharia.plans import registry_jobs as J

CASES = [
    (J.next_free_id, J.NEXT_FREE_ID_SQL),
    (J.display_positions, J.DISPLAY_ORDER_SQL),
    (J.duplicate_ids, J.DUPLICATE_IDS_SQL),
    (J.deleted_rows, J.ROWS_AFTER_DELETES_SQL),
    (J.edit_targets, J.EDIT_TARGETS_SQL),
    (J.cpf_digits, J.CPF_DIGITS_SQL),
    (J.first_requests, J.FIRST_REQUESTS_SQL),
    (J.conflicting_cpfs, J.CPF_CONFLICTS_SQL),
    (J.html_rows, J.HTML_ROWS_SQL),
    (J.statuses, J.STATUS_COUNTS_SQL),
    (J.severities, J.SEVERITIES_SQL),
    (J.status_matches, J.STATUS_MATCHES_SQL),
    (J.first_per_cpf, J.FIRST_PER_CPF_SQL),
    (J.already_registered, J.ALREADY_REGISTERED_SQL),
]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for name in ("registry_rows", "registry_changes", "signup_requests"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    return tuple(v) if isinstance(v, list) else v


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, data_dir, name, job, sql):
    folder = os.path.join(data_dir, name)
    cols, want = duck(folder, sql)
    got = job(spark, folder).select(*cols).collect()
    assert sorted(tuple(norm(v) for v in r) for r in got) == sorted(tuple(norm(v) for v in r) for r in want)
