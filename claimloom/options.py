"""Configuration for a reporting run, other than its reporting dates."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, fields, replace
from datetime import date
from typing import Any, Self

from claimloom.periods import EARLIEST_PLAUSIBLE_DATE


def _stage_field(stage: str, default: tuple[str, ...] | date) -> Any:
    return field(default=default, metadata={"stage": stage})


@dataclass(frozen=True)
class RuleSettings:
    """Value lists, maintained by claims staff, from which each stage builds its conditions. Strings match exactly.

    Attributes:
        placeholder_names: first or last names (case-insensitive) that identify dummy legacy records.
        valid_payment_statuses: statuses of a payment that has been, or will be, made.
        undecided_statuses: statuses that give a benefit the outcome 'Under Assessment'.
        descoped_reasons: closed reasons of benefits that should not exist.
        folded_outcomes: outcomes for which an additional benefit is rolled up into its core benefit.
        admit_outcomes: outcomes of a claim that is to be paid.
        ex_gratia_outcomes: outcomes of a claim that is paid without liability.
        decline_outcomes: outcomes of a declined claim.
        withdraw_outcomes: outcomes of a withdrawn claim.
        undetermined_outcomes: outcomes of a claim that is awaiting a decision.
        earliest_date: earliest valid incurred or notified date for a claim.
    """

    placeholder_names: tuple[str, ...] = _stage_field(
        "legacy",
        (
            "not",
            "use",
            "bulk member 1",
            "bulk",
            "member",
            "do not",
            "do not use",
            "not use",
        ),
    )
    valid_payment_statuses: tuple[str, ...] = _stage_field(
        "current", ("Processed", "Approved", "Released")
    )
    undecided_statuses: tuple[str, ...] = _stage_field(
        "current",
        (
            "Pending",
            "Under Assessment",
            "Re-insurer Approval Required",
            "Submitted for Approval",
            "Trustee Referral Required",
            "Trustee Referral Completed",
            "Approval Rejected",
        ),
    )
    descoped_reasons: tuple[str, ...] = _stage_field(
        "current",
        ("Not a Legitimate Benefit", "Duplicate Claim in the Administration System"),
    )
    folded_outcomes: tuple[str, ...] = _stage_field(
        "current", ("Admit", "Decline", "Withdraw")
    )
    admit_outcomes: tuple[str, ...] = _stage_field("quality", ("Admit",))
    ex_gratia_outcomes: tuple[str, ...] = _stage_field("quality", ("Ex-Gratia",))
    decline_outcomes: tuple[str, ...] = _stage_field("quality", ("Decline",))
    withdraw_outcomes: tuple[str, ...] = _stage_field("quality", ("Withdraw",))
    undetermined_outcomes: tuple[str, ...] = _stage_field(
        "quality", ("Open", "Pending", "Under Assessment")
    )
    earliest_date: date = _stage_field("quality", EARLIEST_PLAUSIBLE_DATE)

    def __post_init__(self):
        if type(self.earliest_date) is not date:
            raise ValueError(
                f"earliest_date must be a date, not {self.earliest_date!r}"
            )
        for name in self.list_names():
            object.__setattr__(self, name, _validate_strings(name, getattr(self, name)))

    @classmethod
    def list_names(cls) -> list[str]:
        """Return the names of all list-valued settings."""
        return [
            setting.name
            for setting in fields(cls)
            if isinstance(setting.default, tuple)
        ]

    @property
    def paying_outcomes(self) -> tuple[str, ...]:
        """The outcomes for which a payment is expected."""
        return (*self.admit_outcomes, *self.ex_gratia_outcomes)

    def edited(
        self, **edits: Iterable[str] | Mapping[str, Iterable[str]] | date
    ) -> Self:
        """Return a copy with ``edits`` applied: each a new value or, for a list, ``{"add": [...], "remove": [...]}``.

        Raises ``ValueError`` for an unknown setting or for removing a value not in the list, as both are likely typos.
        """
        if unknown := edits.keys() - {setting.name for setting in fields(self)}:
            raise ValueError(f"unknown rule settings: {', '.join(sorted(unknown))}")
        for name, edit in edits.items():
            if isinstance(edit, Mapping) and name in self.list_names():
                added, removed = (
                    _validate_strings(name, edit.get(operation, ()))
                    for operation in ("add", "remove")
                )
                if edit.keys() - {"add", "remove"}:
                    raise ValueError(f"{name} can only be edited by 'add' and 'remove'")
                if missing := set(removed) - set(getattr(self, name)):
                    raise ValueError(f"{name} has no {min(missing)!r} to remove")
                edits[name] = [
                    *(value for value in getattr(self, name) if value not in removed),
                    *added,
                ]
        return replace(self, **edits)

    def of_stage(self, stage: str) -> dict[str, list[str] | date]:
        """Return the settings for ``stage`` ('legacy', 'current' or 'quality'), sorting lists so order is ignored."""
        settings = {
            item.name: getattr(self, item.name)
            for item in fields(self)
            if item.metadata["stage"] == stage
        }
        return {
            name: sorted(value) if isinstance(value, tuple) else value
            for name, value in settings.items()
        }


def _validate_strings(name: str, values: Any) -> tuple[str, ...]:
    if not isinstance(values, list | tuple | set | frozenset) or not all(
        isinstance(value, str) for value in values
    ):
        raise ValueError(f"{name} takes a list of texts, not {values!r}")
    return tuple(dict.fromkeys(values))


DEFAULT_RULES = RuleSettings()


@dataclass(frozen=True)
class StageOptions:
    """Options that control how the pipeline stages handle ambiguous cases.

    Attributes:
        drop_excluded: drop legacy claims that the outcome map marks 'Exclude', and keep unmapped claims.
        external_payments: use amounts from the external payment system instead of the current system's
            own payments, and correct member details from fund membership.
        excluded_statuses: statuses, in addition to the descoped reasons, for which a benefit should have no payments.
        strip_sheet_ids: trim whitespace from the benefit ids of manually entered payments so that they are included.
        rules: the lists of names, statuses and outcomes.
    """

    drop_excluded: bool = False
    external_payments: bool = False
    excluded_statuses: tuple[str, ...] = ()
    strip_sheet_ids: bool = False
    rules: RuleSettings = DEFAULT_RULES


DEFAULT_OPTIONS = StageOptions()
