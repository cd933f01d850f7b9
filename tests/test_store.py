"""Tests for store reads, writes, commit isolation and partition handling."""

import re
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.rows import (
    DAY,
    NOW,
    YESTERDAY,
    create_arrow_table,
    make_finding,
    create_df,
    collect_sorted,
    make_sale,
    stored,
)
from tillwatch.functions.expressions import assign
from tillwatch.functions.times import DateRange, utc_now
from tillwatch.operators.constraints import apply_defaults
from tillwatch.runtime.scratch import materialize, get_checkpoint_dir, staged
from tillwatch.sources.folders import read_table, create_scratch_store
from tillwatch.sources.store import MissingColumns, MissingTable, Store
from tillwatch.tables import ALERT_OUTBOX, FINDINGS, SALES


def extract_partition_dates(paths):
    return sorted(re.findall(r"created_on=([\w-]+)", " ".join(paths)))


@pytest.fixture
def sales(spark):
    return lambda *rows: apply_defaults(create_df(spark, SALES, rows), SALES)


@pytest.fixture
def root(spark, tmp_path, sales):
    """Create a store with three sales: one from yesterday, one older, one with a null timestamp."""
    sales_df = sales(
        make_sale("a"),
        make_sale("b", created_at=YESTERDAY - DAY),
        make_sale("c", created_at=None),
    )
    with Store(spark, str(tmp_path / "store")) as store:
        store.rewrite(SALES, sales_df)
    return store.root


def test_upsert_overwrites_existing_keys_and_append_new_skips_them(spark, root, sales):
    with Store(spark, root) as store:
        inserted_df = store.append_new(
            SALES, sales(make_sale("a", buyer_id="ignored"), make_sale("d"))
        )
        store.upsert(
            SALES,
            sales(make_sale("a", buyer_id="first"), make_sale("d", buyer_id="first")),
        )
    with Store(spark, root) as store:
        store.upsert(
            SALES,
            sales(make_sale("a", buyer_id="second"), make_sale("e", buyer_id="new")),
        )
    assert collect_sorted(inserted_df, "id") == [("d",)]
    assert dict(stored(spark, root, SALES, "id", "buyer_id")) == {
        "a": "second",
        "b": "bob",
        "c": "bob",
        "d": "first",
        "e": "new",
    }


def test_writes_are_visible_to_other_readers_only_after_commit(spark, root, sales):
    snapshot_df = Store(spark, root).read(SALES)
    with Store(spark, root) as store:
        store.rewrite(SALES, sales(make_sale("only")))
        assert store.read(SALES).count() == 1
        assert len(stored(spark, root, SALES, "id")) == 3
    assert stored(spark, root, SALES, "id") == [("only",)]
    assert snapshot_df.count() == 3


@pytest.mark.parametrize("write", [Store.upsert, Store.rewrite])
def test_long_running_write_preserves_concurrent_appends(spark, root, sales, write):
    with Store(spark, root) as slow_writer:
        unchanged_rows = make_sale("b", created_at=YESTERDAY - DAY), make_sale(
            "c", created_at=None
        )
        write(
            slow_writer,
            SALES,
            sales(make_sale("a", buyer_id="changed"), *unchanged_rows),
        )
        with Store(spark, root) as fast_writer:
            fast_writer.append(SALES, sales(make_sale("d")))
    buyers = dict(stored(spark, root, SALES, "id", "buyer_id"))
    assert buyers == {"a": "changed", "b": "bob", "c": "bob", "d": "bob"}


def test_concurrent_writes_to_different_tables_do_not_conflict(spark, root, sales):
    with Store(spark, root) as slow_writer:
        slow_writer.rewrite(
            FINDINGS,
            apply_defaults(create_df(spark, FINDINGS, [make_finding()]), FINDINGS),
        )
        with Store(spark, root) as fast_writer:
            fast_writer.append(SALES, sales(make_sale("d")))
    assert len(stored(spark, root, SALES, "id")) == 4
    assert len(stored(spark, root, FINDINGS, "id")) == 1


def test_empty_writes_create_no_commit_or_conflict(spark, root, sales):
    empty_df = sales(make_sale()).limit(0)
    slow_writer = Store(spark, root)
    slow_writer.append(SALES, sales(make_sale("d")))
    with Store(spark, root) as fast_writer:
        fast_writer.append(SALES, empty_df)
        fast_writer.upsert(SALES, empty_df)
        fast_writer.remove(SALES, "id = 'absent'")
        fast_writer.append(
            SALES.quarantine, empty_df.selectExpr("*", "'' AS violations")
        )
    assert len(list(Path(root.removeprefix("file:"), "_commits").glob("[0-9]*"))) == 1
    slow_writer.commit()


def test_compaction_commits_despite_concurrent_appends_and_upserts(spark, root, sales):
    with Store(spark, root) as store:
        store.append(SALES, sales(make_sale("d"), make_sale("e", created_at=None)))
    with Store(spark, root) as slow_writer:
        with Store(spark, root) as fast_writer:
            fast_writer.upsert(SALES, sales(make_sale("a", buyer_id="changed")))
        slow_writer.compact(SALES)
        with Store(spark, root) as fast_writer:
            fast_writer.append(SALES, sales(make_sale("f")))
    buyers = dict(stored(spark, root, SALES, "id", "buyer_id"))
    assert buyers == {"a": "changed", **dict.fromkeys("bcdef", "bob")}
    assert (
        slow_writer.read(SALES).count(),
        extract_partition_dates(slow_writer.folders(SALES)).count("unknown"),
    ) == (6, 1)


def test_read_after_upserts_prunes_partitions_and_columns_without_shuffle(
    spark, root, sales, capsys
):
    for buyer in ("first", "second"):
        with Store(spark, root) as store:
            store.append(SALES, sales(make_sale(buyer)))
            updates = make_sale("a", buyer_id=buyer), make_sale(
                "b", created_at=YESTERDAY - DAY
            )
            store.upsert(SALES, sales(*updates))
    yesterday_df = read_table(spark, root, SALES, DateRange.before(NOW)).select(
        "buyer_id", "created_at"
    )
    assert set(extract_partition_dates(yesterday_df.inputFiles())) == {"2025-06-29"}
    assert collect_sorted(yesterday_df, "buyer_id") == [("bob",), ("bob",), ("second",)]
    yesterday_df.explain("formatted")
    plan = capsys.readouterr().out
    [schema] = re.findall("ReadSchema: (.*)", plan)
    assert schema == "struct<buyer_id:string,created_at:timestamp_ntz>"
    assert "Exchange" not in plan


def test_writes_and_compaction_rewrite_only_affected_partitions(spark, root, sales):
    store = Store(spark, root)
    initial_dirs = set(store.folders(SALES))
    store.upsert(SALES, sales(make_sale("a", buyer_id="changed")))
    store.append(SALES, sales(make_sale("d")))
    store.compact(SALES)
    assert extract_partition_dates(store.folders(SALES)) == [
        "2025-06-28",
        "2025-06-29",
        "unknown",
    ]
    assert extract_partition_dates(initial_dirs & set(store.folders(SALES))) == [
        "2025-06-28",
        "unknown",
    ]
    assert collect_sorted(store.read(SALES), "id") == [("a",), ("b",), ("c",), ("d",)]
    store.remove(SALES, "id IN ('c', 'd')")
    assert extract_partition_dates(initial_dirs & set(store.folders(SALES))) == [
        "2025-06-28"
    ]
    assert collect_sorted(store.read(SALES), "id", "buyer_id") == [
        ("a", "changed"),
        ("b", "bob"),
    ]
    assert store.read(SALES).columns == SALES.columns


def test_date_range_since_has_no_upper_bound(spark, root, sales):
    far_future_df = assign(
        sales(make_sale("distant")), created_at="timestamp_ntz '12025-01-01'"
    )
    with Store(spark, root) as store:
        store.append(SALES, far_future_df)
    assert collect_sorted(store.read(SALES, DateRange.since(YESTERDAY)), "id") == [
        ("a",),
        ("distant",),
    ]


def test_missing_core_table_raises_but_missing_outbox_reads_as_empty(spark, root):
    assert stored(spark, root, ALERT_OUTBOX) == []
    with pytest.raises(MissingTable, match=FINDINGS.name):
        Store(spark, root).read(FINDINGS)


def test_missing_column_error_includes_column_name(spark, tmp_path):
    incomplete_table = create_arrow_table(SALES, [make_sale()]).drop_columns("buyer_id")
    pq.write_table(incomplete_table, tmp_path / f"{SALES.name}.parquet")
    with pytest.raises(MissingColumns, match="no column buyer_id$"):
        Store(spark, create_scratch_store(spark, str(tmp_path), SALES)).verify(SALES)


def test_scratch_store_does_not_modify_source_store(spark, root, sales):
    with Store(spark, create_scratch_store(spark, root, SALES)) as scratch_store:
        scratch_store.upsert(SALES, sales(make_sale("a", buyer_id="trial")))
    assert ("a", "trial") in stored(spark, scratch_store.root, SALES, "id", "buyer_id")
    assert ("a", "bob") in stored(spark, root, SALES, "id", "buyer_id")


def test_replaced_directories_are_unused_only_after_retention_cutoff(
    spark, root, sales
):
    store = Store(spark, root)
    oldest_partition = store.folders(SALES)[0]
    before_writes = utc_now()
    after_writes = utc_now() + timedelta(hours=1)
    store.upsert(
        SALES, sales(make_sale("b", buyer_id="changed", created_at=YESTERDAY - DAY))
    )
    store.commit()
    assert store.unused_folders(since=before_writes) == []
    assert store.unused_folders(since=after_writes) == [oldest_partition]

    other_partitions = store.folders(SALES)
    store.rewrite(SALES, sales(make_sale("only")))
    store.commit()
    assert store.unused_folders(since=before_writes) == []
    assert set(store.unused_folders(since=after_writes)) == {
        oldest_partition,
        *other_partitions,
    }


def test_materialize_writes_to_checkpoint_dir_and_staged_cleans_up(spark):
    def get_input_paths(df):
        return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]

    materialized_files = get_input_paths(materialize(spark.range(3)))
    with staged(spark.range(3)) as staged_df:
        staged_files = get_input_paths(staged_df)
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert materialized_files and all(
        file.is_relative_to(checkpoint_dir) and file.exists()
        for file in materialized_files
    )
    assert staged_files and not any(file.exists() for file in staged_files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_local_mode_does_not_require_checkpoint_dir():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    checkpoint_dir = get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
    assert Path(checkpoint_dir.removeprefix("file://")).is_dir()
