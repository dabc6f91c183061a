"""A download that is stopped and resumed, against an API made up for the test."""

from __future__ import annotations

import glob
import json
import os
import tempfile
from datetime import datetime, timedelta

import pytest

BODY = '{"id": %d, "name": "run %d", "start_date": "2025-01-01T00:00:00Z", "distance": 12345678901234567.891}'


def _api(broken: bool):
    """Account 1 has five activities on three pages, account 2 none, account 3 is refused."""
    def call(account_id, endpoint, params):
        if account_id == 3:
            return 401, {}, "{}"
        if endpoint == "/athlete":
            return 200, {}, json.dumps({"id": account_id})
        if endpoint == "/athlete/activities":
            page = int(params["page"])
            if broken and page == 3:
                return 500, {}, "down"
            ids = range(2 * page - 1, min(2 * page, 5) + 1) if account_id == 1 else ()
            return 200, {}, json.dumps([{"id": i} for i in ids])
        activity = int(endpoint.split("/")[2])
        if broken and activity % 2:
            return 429, {}, "slow down"
        if endpoint.endswith("/streams"):
            return (200, {}, '{"time": {"data": [0, 1, 2]}}') if activity < 3 else (404, {}, "{}")
        return 200, {}, BODY % (activity, activity)
    return call


def test_newest_answer_of_several_runs_is_landed(spark, scratch_dir):
    from stridelake.plans.ingest import land_newest

    at = datetime(2025, 1, 1)
    fetched = spark.createDataFrame([(1, 7, "5_activity.json", True, 30, at + timedelta(days=1)), (2, 7, "5_activity.json", True, 40, at),
                                     (3, 7, "5_activity.json", False, 50, at + timedelta(days=2))],
                                    "run_id bigint, account_id bigint, target_file string, landed boolean, response_id bigint, at timestamp")
    log = spark.createDataFrame([(30, "new"), (40, "old"), (50, "failed")], "response_id bigint, body string")
    folder = tempfile.mkdtemp(dir=scratch_dir)
    land_newest(log, fetched, "activity", folder)
    with open(f"{folder}/7/activity/5_activity.json") as fh:
        assert fh.read() == "new"


class CountingApi:
    """Made up for the test: three accounts with 30 activities each; logs every request, may break off or limit them."""

    def __init__(self, folder, break_at=None, clock=None, per_window=None, per_day=None):
        self.log, self.break_at, self.clock, self.limits = f"{folder}/requests", break_at, clock, (per_window, per_day)

    def __call__(self, account_id, endpoint, params):
        at = self.clock.now() if self.clock else ""
        with open(self.log, "a") as log:
            log.write(f"{at}|{account_id} {endpoint} {(params or {}).get('page')}\n")
        lines = open(self.log).read().splitlines()
        if self.break_at and len(lines) >= self.break_at:
            raise RuntimeError("the job was stopped")
        if self.clock:
            window = sum(line.startswith(f"{at}|") for line in lines)
            day = sum(line[:10] == str(at)[:10] for line in lines)
            headers = {"x-readratelimit-limit": "%d,%d" % self.limits, "x-readratelimit-usage": f"{window},{day}"}
            if window > self.limits[0] or day > self.limits[1]:
                return 429, headers, "{}"
        else:
            headers = {}
        if len(lines) % 10 == 0 and not self.clock:
            raise TimeoutError("timed out")
        if endpoint == "/athlete/activities":
            first = 100 * account_id
            return 200, headers, json.dumps([{"id": first + k} for k in range(30)] if params["page"] == "1" else [])
        return 200, headers, "{}"


def _requests(folder):
    with open(f"{folder}/requests") as log:
        return [line.split("|")[1] for line in log.read().splitlines()]
