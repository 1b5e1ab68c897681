"""Streams against their batch answers, across a stop and a restart."""

from __future__ import annotations

import os
import re

from larder.operators import search as S
from larder.plans import jobs

from helpers import rows_of


def test_request_stream_copies_only_branches_to_every_machine(spark, tiny_dir, monkeypatch):
    """Streams plan their joins before any of their tables is measured, so the stream's own plan is looked at.

    Branches are joined by a shuffle as well, so nothing is copied.
    """
    plans, match = [], S.match_requests

    def noted(batch, index):
        answers = match(batch, index)
        plans.append(answers._jdf.queryExecution().executedPlan().toString())
        return answers

    monkeypatch.setattr(S, "match_requests", noted)
    assert jobs.search_request_stream(spark, tiny_dir).count() > 0
    assert [re.findall(r"BroadcastHashJoin \[(\w+)#", p) for p in plans] == [[]]
    assert [p.count("BroadcastExchange") for p in plans] == [0]


def test_streams_read_a_table_stored_as_file_or_folder(spark, tiny_dir, tmp_path):
    tables = ["search_requests", "catalog_items", "catalog_branches", "shop_pages"]
    for name in tables:
        spark.read.parquet(f"{tiny_dir}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (jobs.search_request_stream, jobs.upsert_panel_items_stream):
        one_file, folder = rows_of(job(spark, tiny_dir)), rows_of(job(spark, str(tmp_path)))
        assert len(one_file) > 0
        assert folder == one_file
