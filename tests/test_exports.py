"""The export rollup is the same however its envelopes are delivered; all requests here are made up."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from logrollup.operators.rollup import WAF_SPEC, short_names
from logrollup.plans import exports
from logrollup.session import read_table
from logrollup.sources.store import Store
from tests.helpers import duck, rows_of, sql_rows

T0 = 1772409600000  # 2026-03-02 00:00:00 UTC in ms


def message(request_id, minute, action="ALLOW", **more):
    return json.dumps({"timestamp": T0 + 60_000 * minute, "action": action, "httpRequest": {"requestId": request_id, "uri": "/"}, **more})


ENVELOPES = [
    (T0 + 100, message("a", 1)),
    (T0 + 900, message("b", 2)),
    (T0 + 950, '{"timestamp": 17724'),  # cut off
    (T0 + 200, message("a", 1)),  # delivered again
    (T0 + 300, message("b", 7, "BLOCK")),  # an earlier copy of b, in another window
    (T0 + 300, message("b", 7, "ALLOW")),  # ingested at the same time: the smaller text counts
    (None, message("c", 9000)),
    (T0 + 990, message("c", 3)),
    (T0 + 400, message(None, 4)), (T0 + 500, message(None, 4)), (T0 + 500, message(None, 4, note=1)),
    (T0 + 600, None), (T0 + 600, message("d", 10**11)),
]
SPLITS = {"one": [ENVELOPES], "three": [ENVELOPES[:4], ENVELOPES[4:5], ENVELOPES[5:]],
          "backwards": [ENVELOPES[9:], ENVELOPES[5:9], ENVELOPES[3:5], ENVELOPES[:3]]}


def frame(spark, rows):
    return spark.createDataFrame([(None if t is None else str(t), "group", "stream", m) for t, m in rows],
                                 "ingestionTime string, log string, logStream string, message string")


@pytest.mark.parametrize("split", SPLITS)
def test_any_split_into_deliveries_gives_the_same_rollup(spark, scratch, split):
    store = Store(spark, scratch)
    for i, rows in enumerate(SPLITS[split]):
        view = exports.apply_delivery(store, frame(spark, rows), str(i))
    got = sorted((int(r.start_time.minute), r.action, r.event_count) for r in short_names(view, WAF_SPEC).collect())
    assert got == [(0, "ALLOW", 4), (5, "ALLOW", 1)]
    quarantine = store.read("quarantine", frame(spark, []).schema)
    assert sorted(repr(r.message) for r in quarantine.collect()) == sorted(map(repr, ['{"timestamp": 17724', None]))
    if split == "three":
        before = store.version()
        exports.apply_delivery(store, frame(spark, SPLITS[split][0]), "0")
        assert store.version() == before
        again = exports.apply_delivery(store, frame(spark, ENVELOPES), "all once more")
        assert rows_of(again) == rows_of(view) and store.read("quarantine", frame(spark, []).schema).count() == 2


def test_exported_days_give_the_rollup_of_all_envelopes(spark, odd):
    got = rows_of(exports.waf_export_rollup(spark, odd))
    assert got == sql_rows(duck(odd), exports.WAF_EXPORT_ROLLUP_SQL)
    assert got == rows_of(exports.waf_export_rollup(spark, odd))
    counted = exports.export_requests(read_table(spark, odd, "waf_envelopes")).agg(F.count("*")).first()[0]
    assert sum(r[-1] for r in got) == counted
