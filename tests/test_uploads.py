"""The registry kept from uploaded files, against applying them one after another."""

from __future__ import annotations

import datetime as dt
import itertools
import json

import pytest

from ficharia.operators import uploads as U
from ficharia.operators.requests import REGISTRY_FIELDS
from tests import serial_rules as ref

# Made up for the test: people by number, files by hour of arrival.
START = dt.datetime(2024, 3, 1)
REQUEST = ("source_file string, line_no long, landed_at timestamp, " + ", ".join(f"{f} string" for f in (
    "id_solicitacao", "nome", "sobrenome", "cpf", "email", "telefone", "nascimento", "status", "endereco", "observacao", "solicitante", "prioridade", "canal")))


def at(hour: float) -> dt.datetime:
    return START + dt.timedelta(hours=hour)


def request(file: str, line: int, hour: float, n: int, **other) -> dict:
    return {"source_file": file, "line_no": line, "landed_at": at(hour), "nome": f"Nome{n}", "sobrenome": "Silva", "cpf": f"{n:011d}",
            "email": f"n{n}@x.test", "telefone": "", "nascimento": "", "status": "", "endereco": "", "observacao": "", "id_solicitacao": None,
            "solicitante": None, "prioridade": None, "canal": None, **other}


def import_file(name: str, hour: float, people: list[int] | None) -> tuple:
    rows = [{"id": 100 + n, "nome": f"Import{n}", "sobrenome": "Souza", "cpf": f"{n:011d}", "email": f"i{n}@x.test"} for n in people or []]
    return name, at(hour), "[1," if people is None else json.dumps(rows)


REQUESTS = [request("a.csv", 1, 1, 1), request("a.csv", 2, 1, 2), request("a.csv", 3, 1, 1), request("b.csv", 1, 30, 2), request("b.csv", 2, 30, 3),
            request("b.csv", 3, 30, 4, email="broken"), request("c.csv", 1, 60, 2), request("c.csv", 2, 60, 7), request("c.csv", 3, 60, 5),
            request("d.csv", 1, 61, 8), request("d.csv", 2, 61, 7), request("d.csv", 2, 61, 7), request("e.csv", 1, 900, 9)]
FILES = [import_file("1.json", 30, [3, 5, 3]), import_file("2.json", 50, []), import_file("3.json", 55, None), import_file("4.json", 60, [5, 6])]


def one_by_one(requests: list[dict], files: list[tuple]) -> tuple[list[tuple], dict]:
    """Rows from top to bottom and the reason of every refused request."""
    rows, refused = [], {}
    distinct = {(r["source_file"], r["line_no"]): r for r in requests}
    events = [((t, 0, name, 0), body) for name, t, body in files] + [((r["landed_at"], 1, *k), r) for k, r in distinct.items()]
    for (_, kind, name, line), event in sorted(events, key=lambda e: e[0]):
        if kind == 0:
            error, kept, _ = ref.import_file(event)
            if error is None:
                rows = [(r["id"], *(r[f] for f in REGISTRY_FIELDS), name, None) for r in kept]
            continue
        entry = ref.single_line(event)
        why = ref.reason(entry) or ("duplicate_cpf" if ref.digits(entry["cpf"]) in {r[4] for r in rows} else None)
        if why:
            refused[name, line] = why
        else:
            rows.insert(0, (max([0, *(r[0] for r in rows)]) + 1, *(ref.stored(entry)[f] for f in REGISTRY_FIELDS), name, line))
    return rows, refused


def test_an_import_is_compared_with_the_stored_rows(spark):
    fields = "id long, " + ", ".join(f"{f} string" for f in REGISTRY_FIELDS)
    def row(i, cpf, **other):
        return {"id": i, **{f: "x" for f in REGISTRY_FIELDS}, "cpf": cpf, **other}
    stored = spark.createDataFrame([{"pos": p, **r} for p, r in enumerate([row(1, "a"), row(2, "b"), row(3, "b"), row(4, "c"), row(5, "d")])], "pos long, " + fields)
    incoming = spark.createDataFrame([row(1, "a"), row(2, "b", nome="X", observacao=""), row(9, "c"), row(6, "e")], fields)
    got = {r["cpf"]: (r["change"], r["changed_fields"], r["stored_rows"]) for r in U.compare_rows(stored, incoming).collect()}
    assert got == {"a": ("unchanged", [], 1), "b": ("changed", ["nome", "observacao"], 2), "c": ("changed", ["id"], 1),
                   "d": ("removed", [], 1), "e": ("added", [], 0)}
