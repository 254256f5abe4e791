"""JSON imports on the real import files against a single-machine version."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from ficharia.operators import imports as I
from tests import serial_rules as ref

FIELDS = ["id", "nome", "sobrenome", "nome_completo", "cpf", "email", "telefone", "nascimento",
          "status", "endereco", "observacao"]


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_import_matches_serial_version(spark, data_dir, name):
    path = os.path.join(data_dir, name, "json_imports.parquet")
    files = pq.read_table(path).to_pylist()
    df = spark.read.parquet(path)
    got_rows = {(r["file_name"], r["ordinal"]): r for r in I.import_rows(df).collect()}
    got_skips = {(r["file_name"], r["ordinal"]): r["reason"] for r in I.skipped_elements(df).collect()}
    got_failed = {r["file_name"]: r["error"] for r in I.failed_files(df).collect()}
    want_rows, want_skips, want_failed = {}, {}, {}
    for f in files:
        error, kept, skipped = ref.import_file(f["body"])
        if error:
            want_failed[f["file_name"]] = error
        for i, row in enumerate(kept):
            want_rows[(f["file_name"], row["ordinal"])] = {**row, "row_index": i}
        want_skips.update({(f["file_name"], o): why for o, why in skipped.items()})
    assert got_failed == want_failed
    assert got_skips == want_skips
    assert set(got_rows) == set(want_rows)
    for key, want in want_rows.items():
        got = got_rows[key]
        assert got["row_index"] == want["row_index"], key
        for c in FIELDS:
            assert got[c] == want[c], (key, c, got[c], want[c])
