"""What keeps the work of a task small when tables are large."""

import re

from spokewise import jobs
from spokewise.operators.quality import classify_order_lines
from spokewise.sources.tables import load_raw


def test_lines_are_not_dealt_anew_to_find_repeated_ones(spark, sf001, capsys):
    classify_order_lines(load_raw(spark, sf001)).explain()
    assert not re.search(r"hashpartitioning\(order_id#\d+L, item_id", capsys.readouterr().out)


def test_more_lines_are_dealt_to_more_tasks(spark, sf001, monkeypatch):
    monkeypatch.setattr(jobs, "LINES_PER_TASK", 1_000)
    t = jobs.clean_by_order(spark, sf001)
    tasks = -(-load_raw(spark, sf001).order_items.count() // 1_000)
    assert tasks > jobs.MIN_ORDER_TASKS
    assert [df.rdd.getNumPartitions() for df in (t.store_orders, t.order_items)] == [tasks, tasks]
