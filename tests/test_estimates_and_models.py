"""Test approximate aggregates against exact values, and models against holdout sets or brute force. All data is synthetic."""

from datetime import date, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from claimloom.catalog import QUERIES
from claimloom.definitions import build_definition_sql
from claimloom.models import anomalies, link_scoring
from claimloom.models.anomalies import score_anomalies
from claimloom.models.decline_risk import decline_risk, score_claims
from claimloom.models.income_duration import income_duration
from claimloom.models.jobs import (
    run_decline_risk,
    run_income_duration,
    run_link_scoring,
)
from claimloom.operators.columns import extend
from claimloom.sources.extracts import Extracts
from tests.helpers import (
    assert_rows_equal,
    count_row_occurrences,
    read_csv_rows,
    make_extract_df,
    make_df,
    run_sql,
)


@pytest.mark.parametrize("extracts", ["large_sample", "awkward", "empty"])
def test_approx_member_counts_are_within_five_percent(spark, request, extracts):
    input_dir = request.getfixturevalue(extracts)
    estimated = {
        row[:-1]: row[-1]
        for row in count_row_occurrences(
            QUERIES["approx_members_paid"](spark, input_dir)
        )
    }
    exact = {
        row[:-1]: row[-1]
        for row in count_row_occurrences(
            run_sql(input_dir, build_definition_sql("exact_members_paid"))
        )
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


@pytest.mark.parametrize("extracts", ["large_sample", "awkward"])
def test_delay_quantile_rank_error_is_within_half_a_percent(spark, request, extracts):
    input_dir = request.getfixturevalue(extracts)
    groups = run_sql(
        input_dir, build_definition_sql("exact_decision_delays")
    ).to_pylist()
    exact = {
        (group["claim_type"], group["notified_year"]): np.array(group["delays"])
        for group in groups
    }
    for row in QUERIES["approx_decision_delays"](spark, input_dir).collect():
        delays = exact.pop((row.claim_type, row.notified_year))
        assert row.claims == len(delays)
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            assert estimate in delays
            assert (
                (delays < estimate).mean() - 0.005
                <= quantile
                <= (delays <= estimate).mean() + 0.005
            )
    assert not exact


def test_decline_risk_meets_auc_threshold_on_holdout_set(spark, large_sample, tmp_path):
    scored_pdf = run_decline_risk(
        Extracts(spark, large_sample), str(tmp_path)
    ).toPandas()
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    declined, admitted = (
        test_pdf.probability[test_pdf.label == label].to_numpy() for label in (1, 0)
    )
    auc = (np.sign(declined[:, None] - admitted).mean() + 1) / 2
    assert auc >= 0.8
    assert float(
        read_csv_rows(tmp_path / "quality.csv")[0]["area_under_roc"]
    ) == pytest.approx(auc, abs=0.005)


def test_decline_risk_ignores_future_outcomes_and_can_be_reloaded(
    spark, awkward, tmp_path
):
    register_df = Extracts(spark, awkward)["claim_register"]
    decline_risk(register_df, f"{tmp_path}/first")
    rescored_df = score_claims(register_df, PipelineModel.load(f"{tmp_path}/first"))
    relabelled_df = extend(
        register_df, outcome="if(notified_date < DATE '2018-01-01', outcome, 'Decline')"
    )
    probabilities = [
        df.orderBy("row_no").select("probability").toPandas().probability
        for df in (rescored_df, decline_risk(relabelled_df, f"{tmp_path}/second").rows)
    ]
    assert (
        len(probabilities[0]) == register_df.count()
        and probabilities[0].between(0, 1).all()
    )
    assert np.allclose(*probabilities)


def test_income_duration_beats_median_baseline_on_holdout_set(
    spark, large_sample, tmp_path
):
    scored_pdf = run_income_duration(
        Extracts(spark, large_sample), str(tmp_path)
    ).toPandas()
    train_pdf, test_pdf = (
        scored_pdf[scored_pdf.split == split] for split in ("train", "test")
    )
    error = np.abs(np.log(test_pdf.predicted_days / test_pdf.paid_days)).mean()
    assert (
        error
        <= 0.8
        * np.abs(np.log(train_pdf.paid_days.median() / test_pdf.paid_days)).mean()
    )
    assert float(read_csv_rows(tmp_path / "quality.csv")[0]["error"]) == pytest.approx(
        error
    )


def test_income_duration_predictions_are_positive_and_finite(spark, awkward, tmp_path):
    scored_pdf = income_duration(
        Extracts(spark, awkward)["claim_register"], f"{tmp_path}/model"
    ).rows.toPandas()
    assert (
        len(scored_pdf)
        and np.isfinite(scored_pdf.predicted_days).all()
        and (scored_pdf.predicted_days > 0).all()
    )


@pytest.mark.parametrize("days", [1, 30])
def test_income_duration_fits_constant_target(spark, tmp_path, days):
    start = date(2017, 1, 1)
    claim = {
        "claim_type": "DII",
        "outcome": "Admit",
        "first_paid": start,
        "last_paid": start + timedelta(days - 1),
    }
    register_df = make_extract_df(
        spark, "claim_register", claim, *[{**claim, "closed_date": start}] * 2
    )
    scored_df = income_duration(register_df, f"{tmp_path}/model").rows
    assert [row.predicted_days for row in scored_df.collect()] == pytest.approx(
        [days] * 3
    )


def test_models_fall_back_on_insufficient_training_data(spark, empty, tmp_path):
    claim = {"claim_type": "DII", "outcome": "Admit", "notified_date": date(2017, 1, 1)}
    register_df = make_extract_df(spark, "claim_register", claim)
    assert_rows_equal(
        decline_risk(register_df, f"{tmp_path}/decline").rows, [(1, "train", 0, 0.5)]
    )
    assert_rows_equal(
        income_duration(register_df, f"{tmp_path}/duration").rows,
        [(1, "score", None, 1.0)],
    )
    assert_rows_equal(
        score_anomalies(register_df).select("score", "main_measure", "rank"),
        [(0.0, None, 1)],
    )
    assert_rows_equal(QUERIES["claim_anomaly_scores"](spark, empty), [])
    assert_rows_equal(QUERIES["link_scoring_model"](spark, empty), [])


def test_link_scoring_finds_held_out_links(spark, large_sample, tmp_path):
    assert run_link_scoring(Extracts(spark, large_sample), str(tmp_path)).count() > 0
    metrics = read_csv_rows(tmp_path / "quality.csv")[0]
    # One eighth of the sample's links reference a nonexistent benefit, so they can never be ranked.
    assert int(metrics["test_claims"]) > 450 and float(metrics["ranked_at_all"]) >= 0.85
    assert float(metrics["ranked_first"]) >= 0.97 * float(metrics["ranked_at_all"])


def test_link_scoring_matches_brute_force_ranking(spark, tmp_path):
    rng = Random(0)
    fields = link_scoring.COMPARISON_FIELDS

    def random_field_values():
        return tuple(rng.choice([None, "a", "a", "a", "b", "ab", "c"]) for _ in fields)

    benefits = [
        (f"B{i:03}", "case", rng.random() < 0.5, *random_field_values())
        for i in range(150)
    ]
    linked = [
        (f"linked {i}", "DII", *benefit[3:]) for i, benefit in enumerate(benefits[:60])
    ]
    linked += [(f"blank {i}", "DII", *[None] * len(fields)) for i in range(20)]
    unlinked = [(f"{i // 2}", "DII", *random_field_values()) for i in range(40)]
    fields_ddl = ", ".join(f"{field} string" for field in fields)
    links = [(*claim[:2], benefit[0]) for claim, benefit in zip(linked, benefits)]
    input_dfs = (
        make_df(
            spark,
            f"member_number string, claim_type string, {fields_ddl}",
            linked + unlinked,
        ),
        make_df(
            spark,
            f"benefit_id string, case_number string, core boolean, {fields_ddl}",
            benefits,
        ),
        make_df(
            spark, "member_number string, claim_type string, benefit_id string", links
        ),
    )
    ranked_df, metrics_df = link_scoring.rank_candidate_links(
        *input_dfs, f"{tmp_path}/model"
    )
    link_scoring.rank_candidate_links(*input_dfs, f"{tmp_path}/other", best=9)
    weights, other_weights = (
        PipelineModel.load(f"{tmp_path}/{name}").stages[-1].coefficients
        for name in ("model", "other")
    )
    assert weights.toArray() == pytest.approx(other_weights.toArray())
    assert (
        metrics_df.first().test_claims
        == input_dfs[2]
        .where("pmod(xxhash64(member_number, claim_type), 5) = 0")
        .count()
    )
    expected = []
    for member in {claim[0] for claim in unlinked}:
        candidates = []
        for claim in (claim for claim in unlinked if claim[0] == member):
            for benefit_id, _, is_core, *values in benefits:
                matches = [
                    left is not None and left == right
                    for left, right in zip(claim[2:], values)
                ]
                if any(matches):
                    candidates.append(
                        (
                            -round(weights.dot([*matches, is_core]), 9),
                            not is_core,
                            benefit_id,
                        )
                    )
        top_ids = list(
            dict.fromkeys(benefit_id for *_, benefit_id in sorted(candidates))
        )[:3]
        expected += [
            (member, rank, benefit_id) for rank, benefit_id in enumerate(top_ids, 1)
        ]
    assert_rows_equal(ranked_df.select("member_number", "rank", "benefit_id"), expected)


def test_multivariate_outlier_ranks_first(spark):
    rng, start = Random(0), date(2017, 1, 1)

    def make_claim(days, amount):
        return {
            "claim_type": "DII",
            "first_paid": start,
            "last_paid": start + timedelta(days),
            "amount_paid": amount,
        }

    inliers = [
        make_claim(days, days * rng.randint(95, 105))
        for days in rng.choices(range(30, 700), k=300)
    ]
    scores = (
        score_anomalies(
            make_extract_df(
                spark, "claim_register", make_claim(90, 60_000), {}, *inliers
            )
        )
        .orderBy("rank")
        .collect()
    )
    assert (scores[0].row_no, scores[0].main_measure) == (1, "paid_period")
    assert scores[0].score > 2 * scores[1].score
    assert [row["rank"] for row in scores] == list(range(1, 303))


def test_anomaly_scores_match_numpy_reference(spark, awkward):
    register_df = Extracts(spark, awkward)["claim_register"]
    measures_df = extend(register_df, **anomalies.MEASURES).select(
        "row_no", "claim_type", *anomalies.MEASURES
    )
    claims_pdf = measures_df.toPandas().set_index("row_no")
    expected = {}
    for _, peers in claims_pdf.groupby(
        claims_pdf.claim_type.where(
            claims_pdf.claim_type.isin(anomalies.PEER_TYPES), "other"
        )
    ):
        values = peers.drop(columns="claim_type")
        q1, median, q3 = np.nanquantile(
            values, [0.25, 0.5, 0.75], axis=0, method="inverted_cdf"
        )
        deviations = 3 * np.arcsinh(
            ((values - median) / np.maximum((q3 - q1) / 1.349, 0.05)).fillna(0) / 3
        )
        inliers = deviations[deviations.abs().max(axis=1) <= 3].to_numpy()
        inliers = inliers / np.sqrt(np.maximum((inliers**2).mean(axis=0), 0.02))
        correlation = inliers.T @ inliers / len(inliers)
        np.fill_diagonal(correlation, 1.02)
        expected |= {
            row_no: np.sqrt(row @ np.linalg.solve(correlation, row))
            for row_no, row in deviations.iterrows()
        }
    assert dict(
        score_anomalies(register_df).select("row_no", "score").collect()
    ) == pytest.approx(expected)
