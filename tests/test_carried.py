"""Streams that carry state from batch to batch: the rows of the batch jobs, whatever the split, and nothing lost in a stop."""

from __future__ import annotations

import pytest

from calora.plans import  monitoring, topics


def test_status_board_against_one_record_at_a_time(spark, odd_dir):
    records = topics.ingest_parse(topics.distinct_records(spark, odd_dir)).where("reason is null").collect()
    board, jumps = {}, 0
    for r in sorted(records, key=lambda r: (r.append_time, r.topic, r.partition_no, r.record_offset)):
        n, last, _, jumped = board.get(r.sensor_id, (0, r.temperature, None, 0))
        board[r.sensor_id] = n + 1, r.temperature, r.append_time, jumped + (abs(r.temperature - last) > 10)
    ledger = monitoring.status_updates(spark, odd_dir, slices=3, target_rows=500)
    found = ledger.state("board", monitoring.BOARD, ["sensor_id"], ledger.committed() + 1).collect()
    assert {r.sensor_id: tuple(r)[1:] for r in found} == board
    assert ledger.read("jumps", "previous double, current double").count() == sum(b[3] for b in board.values()) > 0
    assert ledger.read("quarantine", "reason string").count() == topics.distinct_records(spark, odd_dir).count() - len(records)
