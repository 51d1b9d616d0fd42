"""Raw export texts: what counts as one document, and files loaded over several runs.

All texts are made up for the test.
"""

from __future__ import annotations

import json

import pytest

from paylens import jobs


def _document(oid="d1", hour=1, **more):
    return {"_id": {"$oid": oid}, "createdAt": {"$date": "2021-01-01T00:00:00Z"},
            "updatedAt": {"$date": f"2021-01-01T{hour:02}:00:00.5Z"}, **more}


WHOLE = json.dumps(_document())
BROKEN = {
    "null": None, "blank": " \n ", "cut": WHOLE[:-5], "two": WHOLE + WHOLE, "two with comma": f"{WHOLE},{WHOLE}", "list": f"[{WHOLE}]",
    "closes the list": WHOLE + '],"x":[1', "closes the list for a document": WHOLE + '],"x":[' + WHOLE, "closes a list of lists": WHOLE + "],[1",
    "closes everything": WHOLE + '],"end":1}', "single quotes": WHOLE.replace('"', "'"), "trailing word": WHOLE + " x", "trailing comma": WHOLE + ",",
    "no id": '{"a": 1}', "number": "1", "bad time": WHOLE.replace("2021-01-01T00", "yesterday"), "leading comma": "," + WHOLE,
}


def test_broken_lines_go_to_quarantine(spark, sources_dir, tmp_path):
    bodies = [WHOLE, WHOLE + '],"x":[1', WHOLE.replace('"', "'"), json.dumps(_document(hour=3)), json.dumps(_document(hour=3))]
    root = sources_dir({"chain_exports": [dict(lineid=i, exportfile="f", body=b) for i, b in enumerate(bodies)]})
    assert [r["lineid"] for r in jobs.ingest_chain_exports(spark, root, str(tmp_path / "out")).collect()] == [4]
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect())) == [(1, bodies[1]), (2, bodies[2])]
