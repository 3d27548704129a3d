from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from rollbook.cli import JOBS
from rollbook.plans.merges.undo import undo_user_merges
from rollbook.sources.changes import Change
from rollbook.sources.store import Store
from tests.builders import collect_tables, make_df, requests, collect_sorted
from tests.odd_tables import generate_edge_case_tables

# Together, these jobs cover every way of declaring a change.
TRACKED_JOBS = [
    "import-users",
    "merge-users",
    "merge-duplicate-instances",
    "link-chat-accounts",
    "repair-orphans",
]


def apply_change_feed(before, feed):
    """Return the table contents after applying the change feed, asserting that each old row exists in `before`."""
    after = {name: Counter(row_counts) for name, row_counts in before.items()}
    for name, diff_df in feed.differences().items():
        for _, old, new, copies in diff_df.collect():
            assert old != new and (old is None or before[name][tuple(old)] >= copies)
            after[name].update(
                {
                    tuple(row): n
                    for row, n in ((old, -copies), (new, copies))
                    if row is not None
                }
            )
    return after


def test_applying_dry_run_change_feed_reproduces_job_result(spark, make_store):
    edge_case_store = make_store(**generate_edge_case_tables(seed=4))
    before = collect_tables(edge_case_store.tables)

    def check_change_feed(command):
        store, (job, table) = Store(spark, edge_case_store.root), JOBS[command]
        feed = store.follow()
        after = collect_tables(
            job(*([store.tables[table]] if table else []), store).tables
        )
        assert apply_change_feed(before, feed) == after != before, command

    with ThreadPoolExecutor(len(TRACKED_JOBS)) as pool:
        list(pool.map(check_change_feed, TRACKED_JOBS))


def test_replace_without_edits_uses_full_table_diff(spark, make_store):
    store = make_store(orgs=[(1, "North"), (2, "South")])
    feed = store.follow()
    store.commit(
        Change(
            replace={
                "orgs": make_df(
                    spark, "id BIGINT, name STRING", [(1, "North"), (3, "East")]
                )
            }
        )
    )
    assert collect_sorted(
        feed.differences()["orgs"], "change", "coalesce(old, new).id"
    ) == [("deleted", 2), ("inserted", 3)]
