"""Straightforward single-machine versions of the registry rules, for tests.

They follow the rules one request at a time in arrival order, the way the
interactive registry does, and serve as the brute-force answer the Spark jobs
must match on small inputs.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json
import re
import unicodedata

WS = ("\t\n\u000b\u000c\r\u0020\u00a0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
      + "\u2028\u2029\u202f\u205f\u3000\ufeff")
LOOSE_EMAIL = re.compile(r"[^%s@]+@[^%s@]+\.[^%s@]+" % ((re.escape(WS),) * 3))
LABEL = r"[A-Za-z0-9](?:[A-Za-z0-9-]{0,61}[A-Za-z0-9])?"
FORM_EMAIL = re.compile(r"[A-Za-z0-9.!#$%&'*+/=?^_`{|}~-]+@" + LABEL + r"(?:\." + LABEL + r")*")
FIELDS = ["nome", "sobrenome", "cpf", "email", "telefone", "nascimento", "status", "endereco", "observacao"]


def js_trim(s: str) -> str:
    return s.strip(WS)


def digits(s: str) -> str:
    return "".join(ch for ch in s if "0" <= ch <= "9")


def real_date(s: str) -> bool:
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s) or s[:4] == "0000":
        return False
    try:
        dt.date(int(s[:4]), int(s[5:7]), int(s[8:10]))
        return True
    except ValueError:
        return False


def status_norm(s: str) -> str:
    return "ATIVO" if s == "" else s.upper()


def reason(r: dict) -> str | None:
    if js_trim(r["nome"]) == "" or js_trim(r["sobrenome"]) == "":
        return "name"
    if len(digits(r["cpf"])) != 11:
        return "cpf"
    if not LOOSE_EMAIL.fullmatch(js_trim(r["email"])):
        return "email"
    if len(r["cpf"]) > 11:
        return "cpf_length"
    if not FORM_EMAIL.fullmatch(r["email"].strip("\t\n\f\r ")):
        return "email_format"
    if r["nascimento"] != "" and not real_date(r["nascimento"]):
        return "birth_date"
    if status_norm(r["status"]) not in ("ATIVO", "PENDENTE", "BLOQUEADO"):
        return "status"
    return None


def single_line(r: dict) -> dict:
    out = dict(r)
    for f in FIELDS:
        out[f] = (r.get(f) or "").replace("\r", "").replace("\n", "")
    return out


def stored(r: dict) -> dict:
    nome, sob = js_trim(r["nome"]), js_trim(r["sobrenome"])
    return {"nome": nome, "sobrenome": sob, "nome_completo": " ".join(p for p in (nome, sob) if p),
            "cpf": digits(r["cpf"]), "email": js_trim(r["email"]), "telefone": js_trim(r["telefone"]),
            "nascimento": r["nascimento"], "status": status_norm(r["status"]),
            "endereco": js_trim(r["endereco"]), "observacao": js_trim(r["observacao"])}


def bulk_load(requests: list[dict]) -> tuple[list[dict], dict]:
    """Accepted rows (with id) and {key: reason} for rejects, one request at a time."""
    seen: set[str] = set()
    accepted, rejected = [], {}
    for raw in sorted(requests, key=lambda r: (r["landed_at"], r["source_file"], r["line_no"])):
        r = single_line(raw)
        why = reason(r)
        cpf = digits(r["cpf"])
        if why is None and cpf in seen:
            why = "duplicate_cpf"
        key = (r["source_file"], r["line_no"])
        if why is None:
            seen.add(cpf)
            accepted.append({"id": len(accepted) + 1, "source_file": key[0], "line_no": key[1],
                             **stored(r)})
        else:
            rejected[key] = why
    return accepted, rejected


def fold(s: str) -> str:
    s = js_trim(s or "").lower()
    s = unicodedata.normalize("NFD", s)
    marks = [(0x5E, 0x5E), (0x60, 0x60), (0xA8, 0xA8), (0xAF, 0xAF), (0xB4, 0xB4), (0xB7, 0xB8),
             (0x2B0, 0x34E), (0x350, 0x357), (0x35D, 0x362), (0x1AB0, 0x1ABD), (0x1DC4, 0x1DCF)]
    return "".join(ch for ch in s if not any(a <= ord(ch) <= b for a, b in marks))


REG_FIELDS = ["nome", "sobrenome", "nome_completo", "cpf", "email", "telefone", "nascimento",
              "status", "endereco", "observacao"]


def apply_batch(table: list[dict], changes: list[dict]) -> tuple[list[dict], dict]:
    """One delivery batch by the batch rules; returns rows top to bottom and rejects."""
    changes = sorted(changes, key=lambda c: c["change_seq"])
    rejects: dict[int, str] = {}
    clears = [c["change_seq"] for c in changes if c["op"] == "clear"]
    rows = sorted((dict(r) for r in table), key=lambda r: r["pos"])
    if clears:
        rows = []
        changes = [c for c in changes if c["change_seq"] > max(clears)]
    for c in changes:
        if c["op"] not in ("insert", "edit", "delete", "clear"):
            rejects[c["change_seq"]] = "op"
    deleted = {c["id"] for c in changes if c["op"] == "delete" and c["id"] is not None}
    rows = [r for r in rows if r["id"] not in deleted]
    passing = []
    for c in (c for c in changes if c["op"] == "edit" and c["id"] is not None):
        line = single_line(c)
        why = reason(line)
        if why:
            rejects[c["change_seq"]] = why
            continue
        st = stored(line)
        if any(r["cpf"] == st["cpf"] and (r["id"] is None or c["id"] is None or r["id"] != c["id"])
               for r in rows):
            rejects[c["change_seq"]] = "duplicate_cpf"
            continue
        passing.append((c["change_seq"], c["id"], st))
    latest = {}
    for seq, cid, st in sorted(passing, key=lambda p: p[0]):
        latest[cid] = (seq, cid, st)
    winners = {}
    for seq, cid, st in sorted(latest.values(), key=lambda p: p[0]):
        if st["cpf"] in winners:
            rejects[seq] = "duplicate_cpf"
        else:
            winners[st["cpf"]] = (seq, cid, st)
    prepended = []
    for seq, cid, st in sorted(winners.values(), key=lambda p: p[0]):
        holders = [r for r in rows if cid is not None and r["id"] == cid]
        if holders:
            holders[0].update({"id": cid, **st})
        else:
            prepended.append({"id": cid, **st})
    rows = list(reversed(prepended)) + rows
    held = {r["cpf"] for r in rows}
    new = []
    for c in (c for c in changes if c["op"] == "insert" or c["op"] == "edit" and c["id"] is None):
        line = single_line(c)
        why = reason(line)
        st = stored(line) if why is None else None
        if why is None and st["cpf"] in held:
            why = "duplicate_cpf"
        if why:
            rejects[c["change_seq"]] = why
            continue
        held.add(st["cpf"])
        new.append(st)
    base = max([0] + [r["id"] for r in rows if r["id"] is not None]) + 1
    inserted = [{"id": base + k, **st} for k, st in enumerate(new)]
    return list(reversed(inserted)) + rows, rejects


def searchable(rows: list[dict]) -> list[tuple[str, dict]]:
    """Rows by pos with their folded searchable text."""
    return [(fold(" ".join(r[c] or "" for c in ("nome_completo", "nome", "sobrenome", "cpf", "email"))), r)
            for r in sorted(rows, key=lambda r: r["pos"])]


def search_first(texts: list[tuple[str, dict]], query: str) -> dict | None:
    """First row (by pos) whose folded searchable text contains the folded query."""
    q = fold(query)
    for text, r in texts:
        if q in text:
            return r
    return None


IMPORT_KEYS = ["nome", "sobrenome", "nome_completo", "cpf", "email", "telefone", "nascimento",
               "status", "endereco", "observacao"]


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def js_text(v) -> str | None:
    """JavaScript's String(v) for present values; None when missing."""
    if v is None or v is False or v == "" or (isinstance(v, (int, float)) and not isinstance(v, bool) and v == 0):
        return None
    if v is True:
        return "true"
    if isinstance(v, str):
        return v
    if isinstance(v, (dict, list)):
        return json.dumps(v, ensure_ascii=False, separators=(",", ":"))
    if isinstance(v, int):
        return str(v)
    f = float(v)
    if f.is_integer() and abs(f) < 1e21:
        return str(int(f))
    if 1e-6 <= abs(f) < 1e21:
        return format(decimal.Decimal(repr(f)), "f")
    return re.sub(r"e([+-])0*(\d)", r"e\1\2", repr(f))


def import_file(body: str):
    """(error, kept rows, skipped {ordinal: reason}) for one import file."""
    text = body[1:] if body.startswith("﻿") else body
    try:
        doc = json.loads(text, object_pairs_hook=_no_repeats, parse_float=decimal.Decimal)
    except ValueError:
        return "parse", [], {}
    if not isinstance(doc, list):
        return "not_array", [], {}
    kept, skipped, seen = [], {}, set()
    for ordinal, e in enumerate(doc):
        if not isinstance(e, dict):
            skipped[ordinal] = "not_object"
            continue
        t = {k: js_text(float(e[k]) if isinstance(e.get(k), decimal.Decimal) else e.get(k))
             for k in IMPORT_KEYS}
        nome, sob = js_trim(t["nome"] or ""), js_trim(t["sobrenome"] or "")
        row = {"ordinal": ordinal, "id": import_id(e.get("id"), ordinal), "nome": nome, "sobrenome": sob,
               "nome_completo": t["nome_completo"] if t["nome_completo"] is not None
               else " ".join(p for p in (nome, sob) if p),
               "cpf": digits(t["cpf"] or ""), "email": js_trim(t["email"] or ""),
               "telefone": t["telefone"] or "", "nascimento": t["nascimento"] or "",
               "status": (t["status"] or "").upper() or "ATIVO",
               "endereco": t["endereco"] or "", "observacao": t["observacao"] or ""}
        if not row["nome"] or not row["sobrenome"]:
            skipped[ordinal] = "name"
        elif len(row["cpf"]) != 11:
            skipped[ordinal] = "cpf"
        elif not LOOSE_EMAIL.fullmatch(row["email"]):
            skipped[ordinal] = "email"
        elif row["cpf"] in seen:
            skipped[ordinal] = "duplicate_cpf"
        else:
            seen.add(row["cpf"])
            kept.append(row)
    return None, kept, skipped


def import_id(v, ordinal: int) -> int:
    """The element's id when it is a usable non-zero integer, else its 1-based position."""
    n = None
    if v is True:
        n = 1
    elif isinstance(v, int) and not isinstance(v, bool):
        n = v
    elif isinstance(v, decimal.Decimal) and v == v.to_integral_value():
        n = int(v)
    elif isinstance(v, str):
        s = js_trim(v)
        if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
            f = float(s)
            if f.is_integer():
                n = int(s) if re.fullmatch(r"[+-]?[0-9]+", s) else int(f)
    if n is None or n == 0 or not (-2**63 <= n < 2**63):
        return ordinal + 1
    return n
