"""The whole job, the retry of failed replies, and the provider contract."""

from __future__ import annotations

import hashlib
import os
import uuid

from filingscan.operators import extraction


def test_no_call_for_pools_without_evidence(spark, tmp_path):
    pools = spark.createDataFrame([(1, "V", 0), (2, "V", 2)], "source_pos long, variable string, n_hits int")
    calls = spark.createDataFrame([(2, "V", '{"values": ["5"]}', None)], "source_pos long, variable string, raw_response string, error string")
    got = {r.source_pos: (list(r["values"]), r.called) for r in extraction.extract_all(pools, calls).collect()}
    assert got == {1: ([], False), 2: (["5"], True)}
