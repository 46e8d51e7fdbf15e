"""Training jobs. Each writes ``model`` and ``quality.csv`` to its output folder and returns the scored rows.

Saved models are never overwritten, so each run needs its own output folder.
"""

from pyspark.sql import DataFrame

from claimloom.models.decline_risk import decline_risk
from claimloom.models.income_duration import income_duration
from claimloom.models.link_scoring import (
    build_benefit_profiles,
    build_claim_profiles,
    rank_candidate_links,
)
from claimloom.models.training import ScoringResult
from claimloom.options import DEFAULT_RULES, RuleSettings
from claimloom.plans.current.system import CurrentSystem
from claimloom.plans.legacy.system import LegacySystem
from claimloom.plans.linking.key_map import clean_links
from claimloom.sources.extracts import Extracts
from claimloom.sources.storage import materialize
from claimloom.sources.tables import write_csv


def _report_quality(result: ScoringResult, output: str) -> DataFrame:
    write_csv(result.quality, f"{output}/quality.csv")
    return result.rows


def run_decline_risk(extracts: Extracts, output: str) -> DataFrame:
    """Train the decline model on the register and score every row."""
    return _report_quality(
        decline_risk(extracts["claim_register"], f"{output}/model"), output
    )


def run_income_duration(extracts: Extracts, output: str) -> DataFrame:
    """Train the duration model on the register and score every admitted income claim."""
    return _report_quality(
        income_duration(extracts["claim_register"], f"{output}/model"), output
    )


def run_link_scoring(
    extracts: Extracts, output: str, rules: RuleSettings = DEFAULT_RULES
) -> DataFrame:
    """Train the link model on the key map and rank candidate benefits for unlinked open claims."""
    claims = materialize(
        build_claim_profiles(
            LegacySystem(extracts, rules=rules).open(), extracts["case_records"]
        )
    )
    benefits = build_benefit_profiles(
        CurrentSystem(extracts).benefits(), extracts["case_records"], claims
    )
    links = clean_links(extracts["claim_links"])
    return _report_quality(
        rank_candidate_links(claims, benefits, links, f"{output}/model"), output
    )
