"""A job that is stopped changes nothing, and one that is repeated changes nothing more."""

import inspect
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from tests.ahead import worked_ahead
from tests.rows import (
    NOW,
    YESTERDAY,
    payload,
    make_post,
    make_sale,
    create_store,
    write_tables,
)
from tests.shop import STORED_TABLES, PENDING_INPUTS
from tillwatch.cli import JOBS
from tillwatch.jobs import maintenance
from tillwatch.jobs.end_to_end import audit_end_to_end
from tillwatch.sources.store import Store
from tillwatch.tables import (
    POSTS,
    SALES,
    STORE_TABLES,
    RECOVERY_TEAM,
    VALIDATION_REQUESTS,
)

ROW_PRESERVING_JOBS = (
    maintenance.check_health,
    maintenance.compact_store,
    maintenance.list_unused_folders,
)
ROW_MODIFYING_JOBS = [job for job in JOBS if job not in ROW_PRESERVING_JOBS]


class Stopped(Exception):
    """Stands in for the end of the process."""


def collect_store_rows(spark, store_dir):
    store = Store(spark, store_dir)
    tables = [
        store.read(table).selectExpr(f"'{table.name}'", "CAST(struct(*) AS string)")
        for table in STORE_TABLES
        if store.has(table)
    ]
    return sorted(map(tuple, reduce(DataFrame.union, tables).collect()))


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Run a job on the shop's input, and stop it just before one of its commits if asked to."""
    export_dir = tmp_path_factory.mktemp("export")
    input_dir = tmp_path_factory.mktemp("input")
    (export_dir / "sales.json").write_text("junk")
    more = {
        RECOVERY_TEAM: STORED_TABLES[RECOVERY_TEAM][:1],
        VALIDATION_REQUESTS: STORED_TABLES[VALIDATION_REQUESTS],
    }
    write_tables(
        input_dir, {**more, POSTS: [make_post(9, payload("known", amount=200))]}
    )
    write_tables(
        input_dir, {SALES: [make_sale("loaded"), make_sale("loaded"), make_sale(None)]}
    )
    options = {
        "input_dir": write_tables(input_dir, PENDING_INPUTS),
        "report_date": YESTERDAY.date(),
        "export_dir": str(export_dir),
        "run_at": NOW,
        "id_patterns": ["test_%"],
        "code_patterns": ["TEST%"],
    }
    commit, commits_left = Store.commit, {}

    def commit_or_stop(store):
        commits_left[store.root] = commits_left.get(store.root, 0) - 1
        if commits_left[store.root] == 0:
            raise Stopped
        commit(store)

    def run_job(job, store_dir, stop_at_commit=0):
        commits_left[store_dir] = stop_at_commit
        wanted = options.keys() & inspect.signature(job).parameters
        job(spark, store_dir=store_dir, **{name: options[name] for name in wanted})

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Store, "commit", commit_or_stop)
        yield run_job


@pytest.fixture(scope="module")
def states(request, spark, tmp_path_factory, run):
    """A store's contents at first, after a stopped run, after a whole run and after another."""
    folder = tmp_path_factory.mktemp("stores")

    def stop_then_run_twice(job):
        store_dir = create_store(spark, folder / job.__name__, STORED_TABLES)
        seen = [collect_store_rows(spark, store_dir)]
        with pytest.raises(Stopped):
            run(job, store_dir, stop_at_commit=1)
        seen.append(collect_store_rows(spark, store_dir))
        for _ in range(2):
            run(job, store_dir)
            seen.append(collect_store_rows(spark, store_dir))
        return seen

    with worked_ahead(request, stop_then_run_twice, "job") as futures:
        yield futures


@pytest.mark.parametrize("job", ROW_MODIFYING_JOBS, ids=lambda job: job.__name__)
def test_a_job_takes_effect_once_or_not_at_all(states, job):
    start, stopped, done, repeated = states[(job,)].result()
    assert stopped == start
    assert done != start
    assert repeated == done


def test_the_whole_flow_ends_the_same_after_a_stop_between_its_stages(
    spark, tmp_path, run
):
    straight = create_store(spark, tmp_path / "straight", STORED_TABLES)
    resumed = create_store(spark, tmp_path / "resumed", STORED_TABLES)
    run(audit_end_to_end, straight)
    with pytest.raises(Stopped):
        run(audit_end_to_end, resumed, stop_at_commit=2)
    run(audit_end_to_end, resumed)
    assert collect_store_rows(spark, resumed) == collect_store_rows(spark, straight)
