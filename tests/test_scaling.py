"""Tests that query plans scale to large inputs: column pruning, shuffle counts, and skew handling."""

import re
from collections import Counter
from datetime import date, timedelta
from types import SimpleNamespace

import pytest

from claimloom.catalog import QUERIES
from claimloom.operators import buckets
from claimloom.operators.buckets import KeyedTable, join_bucketed_lookups
from claimloom.operators.groups import with_group_aggregates
from claimloom.operators.joins import broadcast_if_small, skew_join, null_safe_join
from claimloom.operators.skew import SKEW_THRESHOLD_CONF, find_skewed_keys
from claimloom.periods import DEFAULT_DATES
from claimloom.plans.current.rollups import with_case_aggregates
from claimloom.plans.current.system import CurrentSystem
from claimloom.plans.legacy.merging import merge_reports
from claimloom.plans.legacy.system import LegacySystem
from claimloom.plans.quality.checking import add_exception_columns
from claimloom.sources import storage
from claimloom.sources.extracts import Extracts
from claimloom.sources.statistics import read_statistics, materialize_with_statistics
from claimloom.sources.storage import (
    CHECKPOINT_SETTING,
    exists,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from claimloom.sources.tables import write_table
from claimloom.streaming.payments import compute_batch_totals
from tests.helpers import (
    assert_rows_equal,
    settings,
    get_shuffled_columns,
    write_extracts,
)
from tests.test_worked_audits import sheet_payment_row
from tests.test_worked_examples import benefit_row as worked_benefit

ROWS = 30_000

LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": 24,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    SKEW_THRESHOLD_CONF: 200,
}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def make_skewed_df(spark, value_expr="id"):
    """Return a DataFrame in which a third of the rows have key 0."""
    return spark.range(0, ROWS, 1, 12).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", f"{value_expr} AS value"
    )


def max_partition_share(df):
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_ids = df.selectExpr("spark_partition_id() AS task", "*").toPandas().task
    return partition_ids.value_counts().max() / len(partition_ids)


@pytest.mark.parametrize("value", ["id", "1"], ids=["different rows", "identical rows"])
def test_skew_join_balances_skewed_right_key(spark, value):
    with settings(spark, LARGE_INPUT_SETTINGS):
        keys_df = spark.range(ROWS).toDF("key")
        assert (
            max_partition_share(
                null_safe_join(keys_df, make_skewed_df(spark, value), ["key"])
            )
            > 0.25
        )
        assert (
            max_partition_share(
                skew_join(keys_df, make_skewed_df(spark, value), ["key"])
            )
            < 0.1
        )


def test_chained_lookups_balance_skewed_left_key(spark):
    with settings(spark, LARGE_INPUT_SETTINGS):
        df = make_skewed_df(spark)
        for name in ("first", "second"):
            df = null_safe_join(
                df, spark.range(ROWS).selectExpr("id AS key", f"id AS {name}"), ["key"]
            )
        assert max_partition_share(df) < 0.1
        df.collect()
        assert get_executed_plan(df).count("Join(skew=true)") == 2


def test_group_aggregates_balance_skewed_parent_key(spark):
    with settings(spark, LARGE_INPUT_SETTINGS):
        assert (
            max_partition_share(
                with_group_aggregates(
                    make_skewed_df(spark), ["key"], {(): {"size": "count(*)"}}
                )
            )
            < 0.1
        )


def test_broadcasts_only_tables_known_to_be_small(spark, sample):
    stored_df = Extracts(spark, sample)["lookup_sheets"].selectExpr("row_no AS id")
    unknown_size_df = spark.range(3)
    with settings(spark, LARGE_INPUT_SETTINGS):
        assert "Broadcast" in get_executed_plan(
            spark.range(9).join(broadcast_if_small(stored_df), "id")
        )
        assert "Broadcast" not in get_executed_plan(
            spark.range(9).join(broadcast_if_small(unknown_size_df), "id")
        )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("clean_open_claims", 0),
        ("consolidate_legacy_payments", 1),
        ("clean_closed_claims", 1),
        ("latest_diagnosis", 1),
        ("income_payment_spells", 2),
        ("month_end_outcomes", 1),
    ],
)
def test_number_of_shuffles(spark, sample, name, shuffles):
    with settings(spark, LARGE_INPUT_SETTINGS):
        assert (
            len(
                re.findall(
                    r"\bExchange ", get_executed_plan(QUERIES[name](spark, sample))
                )
            )
            == shuffles
        )


def test_case_aggregates_shuffle_once_and_quality_rules_do_not_shuffle(spark, sample):
    current = CurrentSystem(Extracts(spark, sample))
    assert (
        get_executed_plan(
            with_case_aggregates(current.at_end(current.unpaid_benefits()))
        ).count("Exchange")
        == 1
    )
    assert "Exchange" not in get_executed_plan(
        add_exception_columns(current.extracts["claim_register"])
    )


def test_case_aggregates_use_five_windows_and_three_sorts(spark, awkward):
    current = CurrentSystem(Extracts(spark, awkward))
    plan = get_executed_plan(
        with_case_aggregates(current.at_end(current.unpaid_benefits()))
    )
    assert (plan.count("Window ["), plan.count("Sort [")) == (5, 3)


@pytest.mark.parametrize(
    "name", ["clean_old_claims", "latest_diagnosis", "exception_audit_sample"]
)
def test_window_group_limit_runs_before_shuffle(spark, sample, name):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_executed_plan(QUERIES[name](spark, sample))
    )


@pytest.mark.parametrize("name", ["classify_legacy_claims", "frequent_payees"])
def test_plans_avoid_cartesian_joins_and_python_udfs(spark, sample, name):
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython",
        get_executed_plan(QUERIES[name](spark, sample)),
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample):
    plan = get_executed_plan(QUERIES["benefit_claim_types"](spark, sample))
    assert "EqualTo(business_type,Group)" in plan
    assert "struct<benefit_id:string,business_type:string,benefit_name:string>" in plan


def get_all_plans(spark, query_name, folder):
    """Return the concatenated physical plans of a query's materialized steps and final result."""
    plans = []
    original_materialize = storage.materialize_result

    def record_and_materialize(session, build, *layout):
        plans.append(get_executed_plan(df := build()))
        return original_materialize(session, lambda: df, *layout)

    with pytest.MonkeyPatch.context() as monkeypatch, settings(
        spark, {"spark.sql.maxMetadataStringLength": 1000}
    ):
        for module in (storage, buckets):
            monkeypatch.setattr(module, "materialize_result", record_and_materialize)
        plans.append(get_executed_plan(QUERIES[query_name](spark, folder)))
    return "".join(plans)


def count_scans(spark, query_name, folder):
    """Count scans per table across a query's materialized steps and final result."""
    return Counter(
        re.findall(r"/(\w+)\.parquet", get_all_plans(spark, query_name, folder))
    )


def test_link_scoring_broadcasts_only_claim_type_lookup(spark, awkward):
    join_keys = re.findall(
        r"BroadcastHashJoin \[(?:coalesce\()?(\w+)",
        get_all_plans(spark, "link_scoring_model", awkward),
    )
    assert join_keys == ["raw_type"]


def test_merging_cleans_each_report_once(spark, sample):
    scans = count_scans(spark, "merge_legacy_claims", sample)
    assert (scans["open_claims"], scans["closed_claims"], scans["legacy_payments"]) == (
        2,
        1,
        1,
    )


def test_rule_impact_runs_reuse_rule_independent_extracts(spark, awkward):
    scans = count_scans(spark, "rule_change_impact_job", awkward)
    # The older reports are scanned once. The open report contains the placeholder names, so each run scans it.
    assert (scans["open_claims"], scans["closed_claims"], scans["legacy_payments"]) == (
        3,
        1,
        1,
    )


def test_sharing_steps_reuses_only_identical_steps_and_cleans_up_on_exit(spark):
    def materialize_ids(upper_bound):
        with scratch_scope():
            return (
                KeyedTable(spark.range(9).where(f"id < {upper_bound}"), ["id"])
                .stored()
                .rows
            )

    with storage.sharing_steps():
        first_df = materialize_ids(1)
        different_df = materialize_ids(2)
        repeated_df = materialize_ids(1)
        assert first_df.inputFiles() == repeated_df.inputFiles()
        assert_rows_equal(repeated_df, [(0,)])
        assert_rows_equal(different_df, [(0,), (1,)])
    assert not exists(spark, first_df.inputFiles()[0])


def test_merge_does_not_shuffle_bucketed_reports(spark, sample):
    with settings(spark, LARGE_INPUT_SETTINGS):
        reports = LegacySystem(Extracts(spark, sample)).reports()
        reports = reports._replace(payments=reports.payments.stored())
        merged_df = merge_reports(reports)
        assert get_executed_plan(merged_df).count(
            "Bucketed: true"
        ) == 6 and "Broadcast" not in get_executed_plan(merged_df)
        assert all(
            columns <= set(reports.open.columns)
            for columns in get_shuffled_columns(merged_df)
        )
    assert all(
        len(table.rows.inputFiles()) <= 24
        for table in (reports.old, reports.closed, reports.payments)
    )
    assert not spark.catalog.listTables()


def test_bucketed_join_balances_skewed_key_and_stays_null_safe(spark):
    with settings(spark, LARGE_INPUT_SETTINGS):
        df = make_skewed_df(spark).selectExpr("nullif(key, 1) AS key", "value")
        lookup_table = KeyedTable(df.groupBy("key").count(), ["key"]).stored()
        assert (
            max_partition_share(join_bucketed_lookups(df, None, [], [lookup_table]))
            > 0.25
        )
        joined_df = join_bucketed_lookups(
            df, find_skewed_keys(df, ["key"]), [], [lookup_table]
        )
        assert max_partition_share(joined_df) < 0.1
        assert_rows_equal(joined_df, null_safe_join(df, lookup_table.rows, ["key"]))


def key_counts(caplog):
    return Counter(
        line.removeprefix("Counting ")
        for line in caplog.messages
        if line.startswith("Counting")
    )


def test_key_counts_are_computed_once_across_restatement_runs(spark, awkward, caplog):
    with caplog.at_level("DEBUG", "claimloom"):
        QUERIES["restatement_job"](spark, awkward)
    # Benefits and case records are counted by case, and returns by claim. Materialized tables already have statistics.
    assert key_counts(caplog) == {"case_number": 2, "member_number, claim_type": 1}


def test_key_count_is_skipped_only_when_statistics_rule_out_skew(
    spark, tmp_path, caplog
):
    location = f"{tmp_path}/table"
    stored_df = write_table(make_skewed_df(spark), location, keys=["value"])
    stats = read_statistics(spark, location)
    assert stats.rows == ROWS and 1 <= stats.most_per_key <= 200
    with settings(spark, LARGE_INPUT_SETTINGS), caplog.at_level("DEBUG", "claimloom"):
        assert find_skewed_keys(
            stored_df, ["value", "key"], stats
        ) is None and not key_counts(caplog)
        for inconclusive_stats in (
            stats,
            materialize_with_statistics(stored_df, ["key"])[1],
        ):
            assert_rows_equal(
                find_skewed_keys(stored_df, ["key"], inconclusive_stats), [(0, 50)]
            )
    stored_df.limit(1).write.mode("append").parquet(location)
    assert read_statistics(spark, location) is None


def test_skewed_cases_do_not_add_scans(spark, sample):
    baseline_scans = count_scans(spark, "rollup_contributions", sample)
    with settings(spark, {SKEW_THRESHOLD_CONF: 2}):
        assert count_scans(spark, "rollup_contributions", sample) == baseline_scans


def test_small_batch_does_not_shuffle_static_tables(spark, sample):
    extracts = Extracts(spark, sample)
    batch_df = materialize(
        extracts["payment_lines"].where("source = 'system'").limit(5)
    )
    with settings(spark, LARGE_INPUT_SETTINGS):
        plan = get_executed_plan(
            compute_batch_totals(
                batch_df,
                extracts["payment_headers"],
                extracts["benefits"],
                DEFAULT_DATES,
            )
        )
    assert (
        len(re.findall("BroadcastHashJoin .* LeftSemi", plan))
        == plan.count("LeftSemi")
        == 2
    )


def test_materialize_writes_to_session_checkpoint_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(
        checkpoint_root.removeprefix("file:") in file for file in files
    )


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_folder = create_scratch_folder(spark, "before")
    with scratch_scope():
        scoped_folder = create_scratch_folder(spark, "within")
        assert exists(spark, scoped_folder)
    assert exists(spark, unscoped_folder) and not exists(spark, scoped_folder)


def test_cluster_requires_shared_checkpoint_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "step")


@pytest.fixture(scope="module")
def one_huge_case(tmp_path_factory):
    """Write synthetic extracts so skewed to one case, benefit and claim that a naive join yields billions of rows."""
    size = 50_000
    dates = [f"{date(1900, 1, 1) + timedelta(i):%d/%m/%Y}" for i in range(size)]
    benefit = {
        "business_type": "Group",
        "case_number": "C",
        "status": "Approved",
        "case_type": "Claim",
        "case_status": "Open",
        "notified_date": dates[0],
        "event_date": dates[0],
        "external_claim": "X",
        "benefit_amount": 1,
    }
    person = {"first_name": "Ann", "last_name": "Lee"}
    claim = {
        "layout": "current",
        "claim_type": "Income",
        "run_date": "1/06/2019",
        "birth_date": dates[7],
        **person,
    }
    payment_line = {
        "source": "system",
        "payment_name": "P",
        "benefit_id": "core 0",
        "amount": 1,
        "end_date": "1/11/2019",
    }
    payment = {
        "payment_type": "Income",
        "gross_amount": 1,
        "processed_date": "1/06/2019",
        "start_date": "1/06/2019",
    }
    return size, write_extracts(
        tmp_path_factory.mktemp("huge"),
        lookup_sheets=[
            {"sheet": "claim_type", "raw_type": "Income", "claim_type": "DII"}
        ],
        benefits=[
            *({**benefit, "benefit_id": f"core {i}"} for i in range(size)),
            *(
                {**benefit, "benefit_id": f"extra {i}", "benefit_name": "Additional"}
                for i in range(size)
            ),
            *(
                {
                    **benefit,
                    "benefit_id": day,
                    "event_date": day,
                    "external_claim": None,
                }
                for day in dates[1:]
            ),
        ],
        case_records=[
            {"kind": "claimant", "case_number": "C", "birth_date": day, **person}
            for day in dates
        ],
        open_claims=[
            {**claim, "member_number": "found", "event_date": dates[9]},
            {**claim, "member_number": "other event", "event_date": "1/01/1899"},
        ],
        payment_headers=[
            {"payment_name": "P", "status": "Released", "processed_date": "1/11/2019"}
        ],
        payment_lines=[
            {**payment_line, "start_date": "2/06/2019"},
            *[{**payment_line, "start_date": "1/11/2019"}] * size,
            {
                "source": "external",
                "external_claim": "X",
                "status": "PAID",
                "processed_date": "1/07/2019",
            },
        ],
        legacy_payments=[
            {**payment, "member_number": str(i), "end_date": "3/06/2019"}
            for i in range(size)
        ],
        claim_links=[
            {"legacy_key": f"{i},DII", "benefit_id": "core 0"} for i in range(size)
        ],
    )


def test_payment_differences_scale_to_thousands_of_benefits_and_claimants_per_case(
    spark, tmp_path
):
    size = 2000
    folder = write_extracts(
        tmp_path,
        benefits=[
            worked_benefit(f"{name}{n}", "A", name, 1)
            for name in ("Core", "Additional")
            for n in range(size)
        ],
        case_records=[{"kind": "claimant", "case_number": "A"}] * size,
        payment_lines=[
            sheet_payment_row("Additional0", -1),
            sheet_payment_row("Additional1", 5000),
            sheet_payment_row("Additional2", 3),
        ],
    )
    fan_out = size**3
    assert_rows_equal(
        QUERIES["external_payment_differences"](spark, folder).drop(
            "claim_type", "paid_after"
        ),
        [
            ("higher", fan_out, -fan_out),
            ("lower", 2 * fan_out, 5003 * fan_out),
            ("same", (size - 3) * fan_out, 0),
        ],
    )
