"""Listing walk, worklists and quota tiers on small hand-built response logs.

All bodies, ids and headers below are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from stridelake.operators.listing import walk_listing, worklists
from stridelake.plans import ingest

LOG_SCHEMA = ("response_id bigint, run_id bigint, account_id bigint, endpoint string, params map<string,string>, "
              "attempt int, requested_at timestamp, status int, headers map<string,string>, body string")
T0 = datetime(2025, 1, 1)


def _log(spark, rows):
    out = []
    for i, (account, endpoint, params, attempt, status, body) in enumerate(rows):
        out.append((i + 1, 1, account, endpoint, params, attempt, T0 + timedelta(seconds=i), status, {}, body))
    return spark.createDataFrame(out, LOG_SCHEMA)


def _page(account, page, ids, status=200, attempt=1):
    body = json.dumps([{"id": i, "sport_type": "Run"} for i in ids]) if isinstance(ids, list) else ids
    return (account, "/athlete/activities", {"page": str(page), "per_page": "200"}, attempt, status, body)


def test_walk_stops_at_first_empty_page_not_short_page(spark):
    sizes = [200, 3, 200, 0, 5]
    rows, start = [], 0
    for p, n in enumerate(sizes, start=1):
        rows.append(_page(7, p, list(range(start, start + n))))
        start += n
    walk = walk_listing(_log(spark, rows))
    acc = walk.accounts.collect()[0]
    assert (acc.n_pages, acc.complete, acc.per_page) == (3, True, 200)
    recs = walk.records.orderBy("ordinal").collect()
    assert len(recs) == 403
    assert [r.ordinal for r in recs] == list(range(1, 404))
    assert recs[200].page == 2 and recs[200].pos == 0


def test_error_object_missing_page_and_retry(spark):
    rows = [_page(1, 1, [1, 2]), _page(1, 2, '{"message": "denied"}'), _page(1, 3, [9]),
            _page(2, 1, [3]), _page(2, 3, [4]),
            _page(3, 1, [5, 5]), _page(3, 2, [], status=429, attempt=1), _page(3, 2, [6], attempt=2),
            _page(3, 3, [])]
    walk = walk_listing(_log(spark, rows))
    acc = {r.account_id: (r.n_pages, r.complete) for r in walk.accounts.collect()}
    assert acc == {1: (1, False), 2: (1, False), 3: (2, True)}
    ids = sorted((r.account_id, r.id) for r in worklists(walk).collect())
    assert ids == [(1, 1), (1, 2), (2, 3), (3, 5), (3, 6)]
    dup = ingest.duplicate_listing_records_of(_log(spark, rows)).collect()
    assert [(r.account_id, r.id, r.n_copies, r.pages) for r in dup] == [(3, 5, 2, [1])]


def test_record_without_integer_id_is_reported(spark):
    rows = [_page(1, 1, '[{"id": 1}, {"name": "x"}, {"id": "2"}, {"id": 3}]'), _page(1, 2, [])]
    ids, errors = ingest.activity_worklist_of(_log(spark, rows))
    assert [(r.ordinal, r.id) for r in ids.orderBy("ordinal").collect()] == [(1, 1), (4, 3)]
    assert sorted(r.ordinal for r in errors.collect()) == [2, 3]


def _quota_log(spark, pairs):
    rows = []
    for i, (limit, usage, status) in enumerate(pairs):
        headers = {}
        if limit is not None:
            headers["x-readratelimit-limit"] = limit
        if usage is not None:
            headers["x-readratelimit-usage"] = usage
        rows.append((i + 1, 1, 1, "/athlete", None, 1, T0, status, headers, "{}"))
    return spark.createDataFrame(rows, LOG_SCHEMA)
