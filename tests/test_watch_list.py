"""The stored watch list and the report of its changes."""

from __future__ import annotations

import os

from sensorlake.plans import catalog


def _ids(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "app_id bigint")


def test_update_reports_changes_and_replaces_the_list(spark, tmp_path):
    root = str(tmp_path / "list")
    catalog.update_watch_list(spark, root, _ids(spark, 1, 2, 2, 3), _ids(spark))
    for before in ({1, 2, 3}, {1, 3, 4}):  # the same update again changes nothing
        rows = catalog.update_watch_list(spark, root, _ids(spark, 3, 4, 2), _ids(spark, 2, 9)).collect()
        state = {r.app_id: (r.watched_before, r.watched_after) for r in rows}
        assert len(rows) == len(state) and {i for i, s in state.items() if s[0]} == before
        assert {i for i, s in state.items() if s[1]} == {1, 3, 4} and state[9] == (False, False)
    assert {r.app_id for r in catalog.watch_list(spark, root).collect()} == {1, 3, 4}


def test_all_games_are_added(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    games = {r.app_id for r in catalog.catalog_search(spark, folder, "game", "").collect()}
    after = {r.app_id for r in catalog.watchlist_update(spark, folder).where("watched_after").collect()}
    assert after == (games | {10, 20, 30, 1000010, 999999990}) - {20, 999999990, 5}
