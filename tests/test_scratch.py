from pathlib import Path
from urllib.parse import urlparse

import pytest

from rollbook.operators.graph import connected_components
from rollbook.plans.attendance.imports import import_files, import_in_batches
from rollbook.plans.outcome import frees_scratch
from rollbook.scratch import materialize, scratch_scope, get_shared_folder
from tests.builders import (
    CLUB_TABLES,
    make_df,
    make_attendance_record,
    requests,
    collect_sorted,
    make_upload,
)


@pytest.fixture
def left_behind(spark):
    """Return a function listing the names of scratch folders that were created during the test and still exist."""

    def list_scratch_folders():
        return {
            path.name
            for path in Path(urlparse(get_shared_folder(spark)).path).glob(
                "rollbook/work-*"
            )
        }

    initial_folders = list_scratch_folders()
    return lambda: list_scratch_folders() - initial_folders


def get_input_folders(*dfs):
    return {Path(file).parent.name for df in dfs for file in df.inputFiles()}


def test_scope_results_are_retained_until_outer_scope_exits(spark, left_behind):
    with scratch_scope():
        with scratch_scope() as results:
            results.append(
                materialize(materialize(spark.range(3)).where("id > 0")).where("id < 2")
            )
        assert len(left_behind()) == 1 and collect_sorted(results[0]) == [(1,)]
    assert not left_behind()


def test_import_retains_only_scratch_used_by_reports(make_store, left_behind):
    store = make_store(
        **CLUB_TABLES,
        post_rows=make_upload(
            1, make_attendance_record(1, "Q"), make_attendance_record(2)
        )
    )
    outcome = import_files(store.tables["post_rows"], store, commit=True)
    assert left_behind() <= get_input_folders(*outcome.reports.values())
    row_counts = {
        name: len(collect_sorted(report)) for name, report in outcome.reports.items()
    }
    inserted_counts = {
        "event_instances": 1,
        "attendance": 2,
        "attendance_type_links": 1,
    }
    assert row_counts == {"violations": 0, "runs": 1, "manifest": 4, **inserted_counts}


def test_batched_import_cleans_up_scratch(make_store, left_behind):
    store = make_store(
        **CLUB_TABLES,
        post_rows=make_upload(
            1, make_attendance_record(1, "Q"), make_attendance_record(2)
        )
        + make_upload(2, make_attendance_record(2, "Q"))
    )
    import_in_batches(store.tables["post_rows"], store, batches=3)
    assert not left_behind()
    assert store.version == 2 and collect_sorted(
        store.tables["attendance"], "user_id"
    ) == [(1,), (2,), (2,)]


def test_failed_job_cleans_up_scratch(spark, left_behind):
    @frees_scratch
    def failing_job(*, commit):
        raise ValueError(materialize(spark.range(3)).count())

    with pytest.raises(ValueError, match="3"):
        failing_job(commit=True)
    assert not left_behind()


def test_connected_components_cleans_up_intermediate_edges(spark, left_behind):
    components_df = connected_components(
        make_df(spark, "a BIGINT, b BIGINT", [(1, 3), (3, 4), (4, 2)])
    )
    assert left_behind() <= get_input_folders(components_df)
    assert collect_sorted(components_df) == [(node, 1) for node in range(1, 5)]
