"""Bronze tables that follow a landing area, reading only what changed.  The documents are made up for the test."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from stridelake.plans import bronze_update
from stridelake.plans.bronze_update import update_bronze
from stridelake.sinks.tables import published


def _write(root, files):
    for name, text in files.items():
        os.makedirs(f"{root}/{os.path.dirname(name)}", exist_ok=True)
        with open(f"{root}/{name}", "w") as file:
            file.write(text)


def _report(df):
    return {r.path: (r.action, r.n_rows) for r in df.collect()}


def test_only_changed_files_are_read(spark, scratch_dir, monkeypatch):
    root = tempfile.mkdtemp(dir=scratch_dir)
    _write(root, {"7/athlete.json": '{"id": 7}', "7/activities.json": '[{"id": 1}, {"id": 2}]', "7/notes.txt": "x",
                  "7/activity/1_activity.json": '{"id": 1, "distance": 5.5, "athlete": {"id": 7}}',
                  "7/activity/2_activity.json": '{"id": 2', "7/streams/01_streams.json": '{"time": {"data": [0, 1]}}'})
    name = os.path.basename(root)
    assert _report(update_bronze(spark, root, name)) == {
        "7/athlete.json": ("new", 1), "7/activities.json": ("new", 2), "7/activity/1_activity.json": ("new", 1),
        "7/activity/2_activity.json": ("new", 1), "7/streams/01_streams.json": ("new", 1)}

    # the same area elsewhere: one file unreadable but unchanged, one gone, one changed, one new with new fields
    moved = tempfile.mkdtemp(dir=scratch_dir)
    shutil.copytree(root, f"{moved}/a", ignore=shutil.ignore_patterns("athlete.json"))
    _write(f"{moved}/a", {"7/activities.json": "[]",
                          "7/activity/3_activity.json": '{"id": 3, "distance": "5 km", "gear": "b1", "athlete": {"id": 7, "bio": "x"}}'})
    read, read_files = [], bronze_update.read_files
    monkeypatch.setattr(bronze_update, "read_files", lambda files, at: (read.extend(r.path for r in files.collect()), read_files(files, at))[1])
    assert _report(update_bronze(spark, f"{moved}/a", name)) == {
        "7/athlete.json": ("gone", 0), "7/activities.json": ("changed", 0), "7/activity/1_activity.json": ("kept", 1),
        "7/activity/2_activity.json": ("kept", 1), "7/activity/3_activity.json": ("new", 1), "7/streams/01_streams.json": ("kept", 1)}
    assert sorted(read) == ["7/activities.json", "7/activity/3_activity.json"]
    rows = {r.id: r for r in published(spark, "bronze", f"{name}_activity").collect()}
    assert (rows[1].distance, rows[3].distance, rows[1].gear, rows[3].gear) == ("5.5", "5 km", None, "b1")
    assert (rows[1].athlete.bio, rows[3].athlete.bio, rows[None]._corrupt_record) == (None, "x", '{"id": 2')
    assert published(spark, "bronze", f"{name}_athlete").count() == 0
    assert published(spark, "bronze", f"{name}_stream").first().id == "01"

    files = {t: published(spark, "bronze", f"{name}_{t}").inputFiles() for t in bronze_update.TABLES.values()}
    assert {a for a, _ in _report(update_bronze(spark, f"{moved}/a", name)).values()} == {"kept"}
    assert files == {t: published(spark, "bronze", f"{name}_{t}").inputFiles() for t in bronze_update.TABLES.values()}

    _write(f"{moved}/a", {"7/activity/4_activity.json": '{"id": 4}'})
    monkeypatch.setattr(bronze_update, "parse_documents", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError):
        update_bronze(spark, f"{moved}/a", name)
    assert published(spark, "bronze", f"{name}_activity").count() == 3
    monkeypatch.undo()
    assert _report(update_bronze(spark, f"{moved}/a", name))["7/activity/4_activity.json"] == ("new", 1)
