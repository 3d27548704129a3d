import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from rollbook.scratch import (
    materialize_with_cleanup,
    materialize,
    release,
    scratch_scope,
    get_shared_folder,
)
from rollbook.sources.changes import Change
from rollbook.sources.id_ranges import ROWS_PER_RANGE_KEY, parse_partition_range
from rollbook.sources.store import ConcurrentCommitError, DryRunStore, Store, open_store
from tests.builders import CLUB_TABLES, list_paths, make_df, collect_sorted


@pytest.fixture
def store(make_store):
    return make_store(**CLUB_TABLES)


def ids(spark, *values):
    return make_df(spark, "id BIGINT", [(value,) for value in values])


def make_org_deletes(spark, *values):
    return {"orgs": ids(spark, *values)}


def test_commit_publishes_all_tables_and_keeps_earlier_versions_readable(spark, store):
    store.commit(
        Change(
            append={"orgs": ids(spark, 9)},
            replace={"users": ids(spark, 1)},
            notes={"step": 1},
        )
    )
    reopened = Store(spark, store.root)
    assert (9, None, None) in collect_sorted(reopened.tables["orgs"])
    assert (collect_sorted(reopened.tables["users"]), reopened.notes) == (
        [(1,)],
        {"step": 1},
    )
    assert Store(spark, store.root, version=0).tables["users"].count() == 6


def test_commit_is_atomic_when_one_table_write_fails(spark, store):
    failing_df = spark.range(1).selectExpr(
        "CAST(raise_error('disk full') AS BIGINT) AS id"
    )
    with pytest.raises(Exception, match="disk full"):
        store.commit(Change(append={"orgs": ids(spark, 9), "users": failing_df}))
    assert (
        Store(spark, store.root).tables["orgs"].count()
        == store.tables["orgs"].count()
        == 4
    )


def test_commit_on_stale_version_is_rejected(spark, store):
    Store(spark, store.root).commit(Change(append={"orgs": ids(spark, 9)}))
    with pytest.raises(ConcurrentCommitError):
        store.commit(Change(append={"orgs": ids(spark, 10)}))


def test_delete_rewrites_only_affected_folders(spark, store):
    store.commit(Change(append={"orgs": ids(spark, 9, 10)}))
    original_folder, appended_folder = store.tables.files["orgs"].folders
    store.commit(Change(delete=make_org_deletes(spark, 9, 99)))
    assert collect_sorted(store.tables["orgs"], "id") == [(1,), (2,), (7,), (8,), (10,)]
    assert (
        original_folder in store.tables.files["orgs"].folders
        and appended_folder not in store.tables.files["orgs"].folders
    )


def range_partition_orgs(own_session, store, orgs_df):
    store.commit(Change(replace={"orgs": orgs_df}))
    partitioned_store = Store(own_session({ROWS_PER_RANGE_KEY: "10"}), store.root)
    partitioned_store.compact(["orgs"])
    return partitioned_store


def test_delete_preserves_other_id_ranges_without_growing_query_plan(
    spark, own_session, store
):
    store = range_partition_orgs(own_session, store, spark.range(40))
    original_files = set(store.tables["orgs"].inputFiles())
    for org_id in range(5):
        store.commit(
            Change(
                delete=make_org_deletes(spark, org_id),
                append={"orgs": ids(spark, 100 + org_id)},
            )
        )
    assert len(original_files & set(store.tables["orgs"].inputFiles())) == 3
    assert (
        store.tables["orgs"]._jdf.queryExecution().analyzed().collectLeaves().size()
        == 2
    )
    assert collect_sorted(store.tables["orgs"]) == [
        (n,) for n in [*range(5, 40), *range(100, 105)]
    ]


def test_range_partitions_are_balanced_for_sparse_ids(spark, own_session, store):
    sparse_ids = [
        -(2**63),
        1,
        2,
        *range(5 * 10**9, 5 * 10**9 + 30),
        *[3**power for power in range(33, 39)],
        2**63 - 1,
    ]
    store = range_partition_orgs(
        own_session, store, ids(spark, *sparse_ids).selectExpr("id", "'old' AS name")
    )
    folders_before = store.tables.files["orgs"].folders
    updates_df = ids(spark, 2**63 - 1).selectExpr("id", "'new' AS name")
    store.commit(
        Change(
            delete=make_org_deletes(spark, -(2**63), None), update={"orgs": updates_df}
        )
    )

    folders_after = store.tables.files["orgs"].folders
    assert (
        len(folders_before) == len(folders_after) == 4
        and len(set(folders_before) & set(folders_after)) == 2
    )
    for folder in folders_after:
        stored_ids = [row.id for row in spark.read.parquet(folder).collect()]
        assert 8 <= len(stored_ids) <= 12 and all(
            value in parse_partition_range(folder) for value in stored_ids
        )
    assert collect_sorted(store.tables["orgs"]) == [
        *[(value, "old") for value in sparse_ids[1:-1]],
        (2**63 - 1, "new"),
    ]


def test_table_can_be_repopulated_after_all_partitions_are_deleted(
    spark, own_session, store
):
    store = range_partition_orgs(own_session, store, spark.range(20))
    store.commit(
        Change(delete={"orgs": spark.range(20)}, append={"orgs": spark.range(0)})
    )
    assert (
        store.tables.files["orgs"].folders == []
        and collect_sorted(Store(spark, store.root).tables["orgs"]) == []
    )
    store.commit(
        Change(delete=make_org_deletes(spark, 3), append={"orgs": ids(spark, 3)})
    )
    assert collect_sorted(store.tables["orgs"]) == [(3,)]


def test_dry_run_matches_commit_without_writing(spark, store):
    change = Change(delete=make_org_deletes(spark, 7), append={"orgs": ids(spark, 9)})
    original_paths = list_paths(store.root)
    dry_run_store = DryRunStore(store)
    dry_run_store.commit(change)
    assert list_paths(store.root) == original_paths
    store.commit(change)
    assert collect_sorted(dry_run_store.tables["orgs"]) == collect_sorted(
        store.tables["orgs"]
    )


def test_branch_does_not_modify_source_store(spark, store, tmp_path):
    original_paths = list_paths(store.root)
    store.branch(str(tmp_path / "staging area")).commit(
        Change(delete=make_org_deletes(spark, 7))
    )
    assert Store(spark, str(tmp_path / "staging area")).tables["orgs"].count() == 3
    assert list_paths(store.root) == original_paths
    with pytest.raises(FileExistsError):
        store.branch(str(tmp_path / "staging area"))


def test_copied_store_reads_its_own_files(spark, store, tmp_path):
    store.commit(Change(append={"orgs": ids(spark, 9)}))
    copied_store = Store(
        spark, shutil.copytree(urlparse(store.root).path, tmp_path / "copy")
    )
    assert all("/copy/" in path for path in copied_store.tables["orgs"].inputFiles())


def test_partitioned_table_supports_append_and_delete(spark, tmp_path):
    make_df(
        spark, "id BIGINT, org_type STRING", [(1, "ao"), (3, "ao")]
    ).write.partitionBy("org_type").parquet(f"{tmp_path}/orgs.parquet")
    store = Store(spark, str(tmp_path))
    store.commit(
        Change(
            append={
                "orgs": make_df(spark, "id BIGINT, org_type STRING", [(2, "region")])
            }
        )
    )
    assert collect_sorted(store.tables["orgs"]) == [(1, "ao"), (2, "region"), (3, "ao")]
    store.commit(Change(delete=make_org_deletes(spark, 1)))
    assert collect_sorted(store.tables["orgs"]) == [(2, "region"), (3, "ao")]


def test_open_store_raises_when_no_tables_exist(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_store(spark, str(tmp_path / "typo"))


def test_scratch_uses_checkpoint_dir_and_scope_removes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        (scoped_file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert (
        spark.conf.get("spark.checkpoint.dir") in scoped_file
        and not Path(urlparse(scoped_file).path).exists()
    )
    assert outer_df.count() == 3


def test_cleanup_deletes_intermediates_but_not_table_files(spark, store):
    def check_paths_exist(paths):
        return [Path(urlparse(path).path).exists() for path in paths]

    intermediate_files = []

    def build():
        intermediate_df = materialize(spark.range(3, numPartitions=1))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df

    result_df = materialize_with_cleanup(build)
    paths = [
        *intermediate_files,
        *result_df.inputFiles(),
        *store.tables["orgs"].inputFiles(),
    ]
    assert check_paths_exist(paths) == [False, True, True]
    release(result_df, store.tables["orgs"])
    assert check_paths_exist(paths) == [False, False, True]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_file_system_requires_checkpoint_dir(spark, master):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, sparkUser=lambda: "admin"
    )
    session = SimpleNamespace(
        sparkContext=context, conf={}, _jvm=spark._jvm, _jsc=spark._jsc
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
    context.master = "local[2]"
    assert get_shared_folder(session) == "file:/tmp/checkpoints-admin"
