"""Token ids made from the first events of a history against those of the whole text."""

import os
from datetime import datetime, timedelta

import pytest

from relgraph.plans import toy
from relgraph.sources.tables import Tables


def plain_ids(text, length):
    kept = [b + 3 for b in text.encode()[:length - 1]] + [1]
    return kept + [0] * (length - len(kept)), [1] * len(kept) + [0] * (length - len(kept))


@pytest.mark.parametrize("folder, length", [("sf0.001", 192), ("odd", 192), ("odd", 21)])
def test_token_ids_are_those_of_the_whole_history(spark, data_root, folder, length):
    path = os.path.join(data_root, folder)
    whole = {r.pid: (*plain_ids(r.history, length), r.label) for r in toy.history_table(Tables(spark, path)).collect()}
    assert {r.pid: (r.input_ids, r.mask, r.label) for r in toy.tokenize_histories(spark, path, length).collect()} == whole


def test_shortest_tokens_fill_the_text(spark):
    """Events without letter or age have tokens of one byte; made up for this test."""
    nodes = spark.createDataFrame([("p", True), ("q", True)], "pid string, label boolean")
    rows = [("diagnosis", "p", None, datetime(2000, 1, 1) + timedelta(i), None, None) for i in range(300)] + [("drug", "p", None, None, None, None), ("drug", "q", None, None, None, None)]
    events = spark.createDataFrame(rows, "event_type string, pid string, code string, event_date timestamp_ntz, letter string, scaled_age double")
    found = toy.history_starts(nodes, events, 191).collect()
    assert [(r.pid, r.label) for r in found] == [("p", 1)] and found[0].history == " ".join(["$"] * 96)
