"""Who still has to be written to: applicants without a record, customers without documents, wrong confirmations."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

from ficharia.operators import intake as IN
from ficharia.plans import registry_jobs
from tests import serial_rules as ref
from tests.conftest import rows_of


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 5, n)


@pytest.fixture(scope="module")
def checked(spark):
    # Requests made up for the test.
    return spark.createDataFrame(
        [("r1", "ana@x.test", day(1), 2, True, []), ("r2", "ana@x.test", day(3), 1, False, ["form"]), ("r3", "bia@x.test", day(2), 0, False, ["form", "photo_id"]),
         ("r4", "bia@x.test", day(2), 1, False, ["photo_id"]), ("r5", "caio@x.test", day(1), 2, True, [])],
        "request_id string, sender string, received_at timestamp, attachment_count int, complete boolean, missing array<string>")


RECEIPTS = [("<r1>", day(4), "Desk A"), ("r1", day(5), None), ("r4 ", day(6), "Desk B"), ("<r4>", day(5), "desk b"), ("<r9>", day(7), None), ("R5", day(8), "A")]


def test_applicants_equal_one_by_one(spark, small):
    requests = pq.read_table(f"{small}/signup_requests.parquet").to_pylist()
    distinct = {(r["source_file"], r["line_no"]): r for r in requests}
    accepted, rejected = ref.bulk_load(list(distinct.values()))
    known = {r["email"].lower() for r in accepted}
    want: dict = {}
    for key, r in sorted(distinct.items(), key=lambda x: (x[1]["landed_at"], x[0])):
        entry = ref.stored(ref.single_line(r))
        email = entry["email"].lower()
        if email and email not in known:
            _, reasons, *_ = old = want.get(email, (0, set()))
            want[email] = (old[0] + 1, reasons | {rejected[key]}, *key, entry["nome_completo"], entry["telefone"])
    got = registry_jobs.applicants_without_record(spark, small).collect()
    assert want and {r[0]: tuple(r)[1:] for r in got} == {e: (n, sorted(reasons), *rest) for e, (n, reasons, *rest) in want.items()}


def test_wrong_confirmations(spark, checked):
    receipts = spark.createDataFrame(RECEIPTS, "request_ref string, confirmed_at timestamp, confirmed_by string")
    assert rows_of(IN.receipt_mismatches(checked, receipts)) == [
        ("R5", "unknown_request", day(8), day(8), ["a"]), ("r4", "not_complete", day(5), day(6), ["desk b"]), ("r9", "unknown_request", day(7), day(7), [])]


def test_progress_of_customers(spark, checked):
    receipts = spark.createDataFrame(RECEIPTS, "request_ref string, confirmed_at timestamp, confirmed_by string")
    people = spark.createDataFrame([(1, "1", "Ana@X.test"), (2, "2", "bia@x.test"), (3, "3", "caio@x.test"), (4, "4", "davi@x.test"), (5, "5", "ana@x.test")],
                                   "id long, cpf string, email string")
    got = IN.onboarding_progress(people, checked, IN.request_outcomes(checked, receipts), ["photo_id", "form"])
    assert {r["id"]: (r["requests"], r["stage"], r["missing"]) for r in got.collect()} == {
        1: (2, "concluded", []), 2: (2, "pending", ["photo_id"]), 3: (1, "forwarded", []), 4: (0, "no_request", ["form", "photo_id"]), 5: (2, "concluded", [])}
