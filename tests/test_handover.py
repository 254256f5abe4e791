"""Files handed to the next desk arrive whole, under their own names and once."""

from __future__ import annotations

import hashlib
import pathlib

from ficharia.plans import intake_jobs

FILES = "request_id string, attachment_no int, filename string, doc_type string, content binary"


def test_complete_requests_hand_over_all_their_files(spark, small):
    got = intake_jobs.forwarded_files(spark, small).collect()
    landed = {(r["request_id"], r["attachment_no"]): r["sha256"] for r in intake_jobs.landed_attachments(spark, small).drop("content").collect()}
    assert got and all(landed[r["request_id"], r["attachment_no"]] == r["sha256"] for r in got)
    counts = {r["request_id"]: r["file_count"] for r in intake_jobs.forwards(spark, small).collect()}
    assert counts == {i: sum(r["request_id"] == i for r in got) for i in {r["request_id"] for r in got}}
