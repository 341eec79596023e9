"""Tests for erasing deleted users. The users and the corrupted line are synthetic."""

import pytest

from studytrail.plans.dimensions.erasure import erase_deleted_users
from studytrail.plans.ingest import store_request_dumps
from studytrail.sources.snapshots import scan_snapshot
from tests.awkward_tables import write_tables
from tests.comparison import assert_same_rows
from tests.landed_files import land_dump


@pytest.fixture
def erase(spark, tmp_path, catalog):
    landing_dir = tmp_path / "landing"

    def land_user_dump(dump_seq, *user_states):
        rows = [{"id": user, "workflow_state": state} for user, state in user_states]
        land_dump(landing_dir, "user_dim", dump_seq, [*rows, '"never closed'])

    land_user_dump(
        9,
        (1, "deleted"),
        (2, "deleted"),
        (3, "active"),
        ("04", "deleted"),
        (5, "Deleted"),
    )
    land_user_dump(10, (2, "deleted"), (3, "active"))
    land_user_dump(10, (3, "active"), (3, "deleted"), (2, "active"))
    data_dir = write_tables(
        tmp_path / "tables",
        user_dim=[{"id": user} for user in range(1, 6)],
        pseudonym_dim=[
            {"id": n, "user_id": user} for n, user in enumerate([1, 1, 2, None, 99])
        ],
    )
    for dump_seq in (1, 2):
        land_dump(
            landing_dir,
            "requests",
            dump_seq,
            [{"user_id": user} for user in (3, "03", 2, 2)],
        )
    store_request_dumps(spark, str(landing_dir), catalog, data_dir)
    return lambda output_dir: erase_deleted_users(
        spark, str(landing_dir), catalog, data_dir, str(output_dir)
    )


def test_rerun_completes_interrupted_erasure(
    spark, tmp_path, catalog, erase, stop_before_commit
):
    output_dir = str(tmp_path / "erased")
    with stop_before_commit("requests"):
        erase(output_dir)
    for _ in range(2):
        assert_same_rows(
            erase(output_dir),
            [
                ("user_dim", 5, 2, 2, 3, 3),
                ("pseudonym_dim", 5, 2, 1, 3, 2),
                ("enrollment_dim", 0, 0, 0, 0, 0),
                ("requests", 8, 2, 1, 6, 2),
                ("request_archive", 0, 0, 0, 0, 0),
            ],
        )
    assert_same_rows(
        scan_snapshot(spark, output_dir, "user_dim").select("id"), [(2,), (4,), (5,)]
    )
    all_versions = spark.read.option("recursiveFileLookup", True).parquet(
        f"{output_dir}/requests"
    )
    assert all_versions.filter("user_id = '3'").isEmpty()
    # Dumps containing the erased requests must not be re-ingested.
    assert store_request_dumps(spark, f"{tmp_path}/landing", catalog, output_dir) == []


def test_rejects_output_directory_that_may_contain_erased_rows(tmp_path, erase):
    with pytest.raises(ValueError, match="must be a new folder"):
        erase(tmp_path / "tables")
