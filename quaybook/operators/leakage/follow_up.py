"""Build the audit sample and action plan from a leakage analysis."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaybook.functions.lists import collect_ordered, joined
from quaybook.functions.money import cast_to_money, total
from quaybook.functions.sql import array, literal, named_struct
from quaybook.operators.leakage.chain import UNCOLLECTED
from quaybook.operators.leakage.exposure import scenario_amount
from quaybook.relational.frames import aggregate, with_columns, join, project
from quaybook.relational.ranking import top
from quaybook.relational.summaries import build_fixed_report


class SampleCriterion(NamedTuple):
    """An audit sampling rule that selects the top ``size`` claims by ``amount`` among those matching ``condition``."""

    reason: str
    size: int
    condition: str
    amount: str
    evidence: str


class Action(NamedTuple):
    """An action plan item, with its amount aggregate, a predicate for the affected claims and how many to list."""

    text: str
    amount: str = cast_to_money("NULL")
    concerns: str | None = None
    named_cases: int = 0


_IS_MISBILLED = "leakage_type = 'T3'"

SAMPLE_CRITERIA = (
    SampleCriterion(
        "OPEN_BALANCE",
        5,
        UNCOLLECTED,
        "open_amount",
        "The notes, reminders sent, and any remittance advice",
    ),
    SampleCriterion(
        "PAID_WITHOUT_DOCUMENT",
        5,
        "leakage_type = 'T2' AND claim_status = 'PAID'",
        "claimed",
        "The accounting entry behind the cited number, and the bank's proof of payment",
    ),
    SampleCriterion(
        "AMOUNT_GAP",
        3,
        _IS_MISBILLED,
        "abs(gap)",
        "The laytime calculation, the note and the client's answer",
    ),
    SampleCriterion(
        "SURPLUS",
        2,
        "has_surplus",
        "billed",
        "The cancellation entries, and how the earlier notes were cleared",
    ),
    SampleCriterion(
        "NOT_STARTED",
        3,
        "leakage_type = 'T1b'",
        "claimed",
        "The time-bar clause, time sheet and freight invoice",
    ),
)

ACTIONS = (
    Action(
        "Get a ledger export of all entities and note types",
        scenario_amount("to_confirm"),
        "leakage_type = 'T2'",
    ),
    Action(
        "Get the shipowners' freight invoices, to set recoveries against what was paid out"
    ),
    Action(
        "Chase the open notes and clear the batches that were reissued",
        scenario_amount("certain"),
        UNCOLLECTED,
        2,
    ),
    Action(
        "Issue the overdue notes before their time bar",
        scenario_amount("time_bar_risk"),
        "leakage_type = 'T1b'",
    ),
    Action(
        "Correct the gaps between claimed and billed",
        total("abs(gap)", _IS_MISBILLED),
        _IS_MISBILLED,
        3,
    ),
    Action(
        "Set a deadline from BL to note, and review recent claims monthly",
        scenario_amount("in_progress"),
    ),
    Action(
        "Standardise the tracker: one voyage a line, one note a cell, vessels and statuses from a list"
    ),
    Action(
        "Settle or provide for what is owed to buyers",
        scenario_amount("payable_to_settle"),
    ),
    Action("Rerun the analysis with each month's exports"),
)


def audit_sample(classified_claims: DataFrame) -> DataFrame:
    """Select claims for manual audit using ``SAMPLE_CRITERIA``, with the evidence to collect for each."""
    criterion_structs = (
        named_struct(
            pick=str(index),
            reason=literal(criterion.reason),
            size=str(criterion.size),
            evidence=literal(criterion.evidence),
            ranking_amount=f"IF({criterion.condition}, {criterion.amount}, NULL)",
        )
        for index, criterion in enumerate(SAMPLE_CRITERIA)
    )
    claim_columns = ("claim_id", "vessel_key", "bl_start", "leakage_type")
    eligible_claims = project(
        classified_claims, *claim_columns, f"inline({array(criterion_structs)})"
    ).filter("ranking_amount IS NOT NULL")
    top_claims = top(
        eligible_claims,
        max(criterion.size for criterion in SAMPLE_CRITERIA),
        [F.desc("ranking_amount"), "claim_id"],
        ["pick"],
    )
    sample = top(
        top_claims.filter("place <= size"),
        sum(criterion.size for criterion in SAMPLE_CRITERIA),
        ["pick", "place"],
        name="sample_no",
    )
    return project(
        sample,
        "int(sample_no) AS sample_no",
        "reason",
        *claim_columns,
        "ranking_amount",
        "evidence",
    )


def action_plan(classified_claims: DataFrame) -> DataFrame:
    """Return one row per item in ``ACTIONS``, with its amount, claim count and priority vessels."""
    report_rows = (
        {
            "action_no": str(action_no),
            "action_text": literal(action.text),
            "amount": action.amount,
            "claims": (
                f"count_if({action.concerns})" if action.concerns else "bigint(NULL)"
            ),
            "named_cases": str(action.named_cases),
        }
        for action_no, action in enumerate(ACTIONS, 1)
    )
    plan = join(
        build_fixed_report(classified_claims, report_rows),
        _find_priority_vessels(classified_claims),
        ["action_no"],
        "left",
    )
    priority_vessels = (
        f"IF(named_cases > 0, {joined('slice(cases, 1, named_cases)', ', ')}, NULL)"
    )
    return with_columns(plan, first_vessels=priority_vessels).drop(
        "cases", "named_cases"
    )


def _find_priority_vessels(classified_claims: DataFrame) -> DataFrame:
    """For each action with ``named_cases``, collect the vessels of its top claims by open balance."""
    action_no_exprs = (
        f"IF({action.concerns}, {n}, NULL)"
        for n, action in enumerate(ACTIONS, 1)
        if action.named_cases
    )
    affected_claims = with_columns(
        classified_claims, action_no=f"explode({array(action_no_exprs)})"
    ).filter("action_no IS NOT NULL")
    max_cases = max(action.named_cases for action in ACTIONS)
    top_claims = top(
        affected_claims, max_cases, [F.desc("open_amount"), "claim_id"], ["action_no"]
    )
    return aggregate(
        top_claims, ["action_no"], cases=collect_ordered("vessels", "place")
    )
