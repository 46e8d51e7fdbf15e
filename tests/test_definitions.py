"""Tests that every exact query returns the same schema and rows as its SQL definition."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest

from claimloom.catalog import QUERIES
from claimloom.definitions import (
    DEFINITION_PATHS,
    build_definition_sql,
    prepend_definitions,
)
from claimloom.operators.skew import SKEW_THRESHOLD_CONF
from tests.helpers import assert_matches_sql, assert_rows_equal, run_sql, settings

EXACT_QUERIES = [name for name in QUERIES if name in DEFINITION_PATHS]


def test_only_approximate_model_and_restatement_queries_lack_definitions():
    assert set(QUERIES) - set(EXACT_QUERIES) == {
        "approx_members_paid",
        "approx_decision_delays",
        "decline_risk_model",
        "income_duration_model",
        "link_scoring_model",
        "claim_anomaly_scores",
        "restatement_job",
    }


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Return a future per selected comparison. Query planning dominates their runtime, so they run concurrently."""

    def compare(name, input_dir):
        return assert_matches_sql(
            QUERIES[name](spark, input_dir), input_dir, build_definition_sql(name)
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    cases = [(params["name"], params["extracts"]) for params in selected_params]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            (name, dataset): pool.submit(
                compare, name, request.getfixturevalue(dataset)
            )
            for name, dataset in cases
        }


@pytest.mark.parametrize("extracts", ["sample", "awkward"])
@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_its_definition(comparisons, name, extracts):
    row_count = comparisons[name, extracts].result()
    assert row_count > 0


def test_restatement_matches_diff_of_baseline_and_restated_sql(spark, awkward):
    def read_sql(name):
        return DEFINITION_PATHS[name].read_text()

    scheme_filter_sql = (
        "SELECT * FROM main.{} SEMI JOIN listed_schemes USING (scheme_number)"
    )
    benefit_id_expr = (
        "if(source = 'sheet', without_white_space(benefit_id), benefit_id)"
    )
    restated_sql = prepend_definitions(
        "SELECT * FROM scheme_list_extract_job",
        **{
            table: scheme_filter_sql.format(table)
            for table in ("open_claims", "closed_claims", "legacy_payments")
        },
        reporting_period="SELECT DATE '2019-09-30' AS end_date",
        payment_lines=f"SELECT * REPLACE ({benefit_id_expr} AS benefit_id) FROM main.payment_lines",
        classify_legacy_claims=read_sql("reportable_legacy_claims"),
        handed_over_current_claims=read_sql("handed_over_current_claims").replace(
            "claims_job", "claims_external_job"
        ),
    )
    rows_by_claim = defaultdict(lambda: ([], []))
    for run_index, statement in enumerate(
        [build_definition_sql("scheme_list_extract_job"), restated_sql]
    ):
        rounded_sql = f"SELECT * REPLACE (round(benefit_amount, 2) AS benefit_amount) FROM ({statement})"
        for row in run_sql(awkward, rounded_sql).to_pylist():
            rows_by_claim[row["member_number"], row["benefit_id"], row["claim_type"]][
                run_index
            ].append(row)
    expected = []
    for key, (before, after) in rows_by_claim.items():
        columns = sorted([*before, *after][0])
        changed_cols = ",".join(
            col
            for col in columns
            if {row[col] for row in before} != {row[col] for row in after}
        )
        paid_totals = (
            sum(row["amount_paid"] for row in rows) for rows in (before, after)
        )
        expected.append(
            (
                *key,
                len(before),
                len(after),
                *paid_totals,
                changed_cols if before and after else None,
            )
        )
    assert_rows_equal(QUERIES["restatement_job"](spark, awkward), expected)


@pytest.mark.parametrize(
    "name",
    [
        "full_refresh_job",
        "tender_extract_job",
        "scheme_claims_experience",
        "claimant_clusters",
    ],
)
def test_query_handles_empty_input(spark, empty, name):
    assert_matches_sql(QUERIES[name](spark, empty), empty, build_definition_sql(name))


@pytest.mark.parametrize(
    "name", ["full_refresh_job", "lossless_rollup", "claim_link_clusters"]
)
def test_large_and_skewed_data_code_paths_match_definition(spark, awkward, name):
    large_data_conf = {
        SKEW_THRESHOLD_CONF: 2,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": 3,
    }
    with settings(spark, large_data_conf):
        assert_matches_sql(
            QUERIES[name](spark, awkward), awkward, build_definition_sql(name)
        )


@pytest.mark.parametrize("name", ["date_text_readings", "benefit_period_overrun"])
def test_result_does_not_depend_on_ansi_mode_or_time_zone(spark, awkward, name):
    with settings(
        spark,
        {
            "spark.sql.ansi.enabled": "false",
            "spark.sql.session.timeZone": "Australia/Sydney",
        },
    ):
        assert_matches_sql(
            QUERIES[name](spark, awkward), awkward, build_definition_sql(name)
        )
