"""Issue and payment delay statistics for notes, and aging reports for open notes and unstarted claims."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaybook.functions.dates import OVERDUE_BUCKETS, OVERDUE_COLUMNS, bucket_days
from quaybook.functions.money import safe_divide, total
from quaybook.functions.sql import literal
from quaybook.functions.text import normalize_party_name
from quaybook.operators.leakage.chain import IS_UNSTARTED
from quaybook.relational.frames import aggregate, with_columns, project, union_by_name
from quaybook.relational.ranking import with_row_number
from quaybook.relational.summaries import build_fixed_report, ensure_groups

NOTE_DELAYS = {
    "days_to_issue": "datediff(created, bl_date)",
    "days_to_pay": "datediff(paid_date, created)",
}

# Age buckets for unstarted claims, with inclusive upper bounds in days; anything older is treated as a mistyped date.
UNSTARTED_BUCKETS = {"0-90": 90, "91-180": 180, "181-365": 365, "OVER_365": 10_000}

_UNPIVOT_DELAYS_EXPR = f"stack(2, {', '.join(f'{literal(name)}, {name}' for name in NOTE_DELAYS)}) AS (measure_name, days)"
_IS_AGED = "claim_id IS NOT NULL AND overdue_bucket IS NOT NULL"


def document_delays(documents: DataFrame) -> DataFrame:
    """Add issue and payment delays, plus days overdue for open documents. Requires an ``as_of`` column."""
    return with_columns(
        documents,
        **NOTE_DELAYS,
        overdue_days="IF(open_amount > 0.01, datediff(as_of, due_date), NULL)",
        overdue_bucket=bucket_days("overdue_days"),
    )


def delay_statistics(delays: DataFrame, classified_claims: DataFrame) -> DataFrame:
    """Compute the exact mean, median and 90th percentile of retained note delays and unstarted claim ages.

    Each measure has an 'ALL' row, and delays also have one row per BL year. Results are rounded half to
    even to whole days. An exact percentile keeps one counter per distinct value, so its aggregation
    buffer stays small regardless of the number of notes.
    """
    unpivoted_delays = project(
        delays.filter("claim_id IS NOT NULL"), "bl_date", _UNPIVOT_DELAYS_EXPR
    )
    measurements = union_by_name(
        with_columns(
            unpivoted_delays, bl_year="explode(array('ALL', string(year(bl_date))))"
        ),
        project(
            classified_claims,
            measure_name="'unstarted_age'",
            bl_year="'ALL'",
            days=f"IF({IS_UNSTARTED}, age_days, NULL)",
        ),
    )
    required_groups = [
        {"measure_name": name, "bl_year": "ALL"}
        for name in (*NOTE_DELAYS, "unstarted_age")
    ]
    # For integer days these percentiles are multiples of 0.1, so rounding to one decimal removes floating-point error.
    percentiles = "percentile(days, array(0.5, 0.9))"
    return aggregate(
        ensure_groups(measurements, required_groups),
        ["measure_name", "bl_year"],
        value_count="count(days)",
        mean_days="int(bround(avg(days)))",
        median_days=f"int(bround(round({percentiles}[0], 1)))",
        p90_days=f"int(bround(round({percentiles}[1], 1)))",
    )


def estimate_client_delay_percentiles(
    documents: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate each client's p50, p90 and p99 delays using mergeable sketches with rank error ``1 / accuracy``."""
    unpivoted_delays = project(
        with_columns(
            documents, client_key=normalize_party_name("client"), **NOTE_DELAYS
        ),
        "client_key",
        _UNPIVOT_DELAYS_EXPR,
    )
    percentiles = f"percentile_approx(days, array(0.5, 0.9, 0.99), {accuracy})"
    return aggregate(
        unpivoted_delays.filter("days IS NOT NULL"),
        ["client_key", "measure_name"],
        value_count="count(*)",
        **{
            name: f"{percentiles}[{index}]"
            for index, name in enumerate(("p50_days", "p90_days", "p99_days"))
        },
    )


def note_aging(delays: DataFrame) -> DataFrame:
    """Return the open balance of retained notes for every overdue bucket, and the share over 90 days overdue."""
    share_over_90 = safe_divide(
        total("open_amount", f"{_IS_AGED} AND overdue_days > 90"),
        total("open_amount", _IS_AGED),
    )
    report_rows = (
        {
            "overdue_bucket": literal(bucket),
            "doc_count": f"count_if({_IS_AGED} AND overdue_bucket = '{bucket}')",
            "open_amount": total(
                "open_amount", f"{_IS_AGED} AND overdue_bucket = '{bucket}'"
            ),
            "share_over_90": share_over_90,
        }
        for bucket in OVERDUE_BUCKETS
    )
    return build_fixed_report(delays, report_rows)


def note_aging_by_client(delays: DataFrame) -> DataFrame:
    """Return each client's open balance of retained notes, pivoted by overdue bucket and ranked by descending total."""
    client_balances = aggregate(
        with_columns(
            delays.filter(_IS_AGED), client_key=normalize_party_name("client")
        ),
        ["client_key"],
        **{
            column: total("open_amount", f"overdue_bucket = '{bucket}'")
            for bucket, column in OVERDUE_COLUMNS.items()
        },
        total=total("open_amount"),
    )
    return with_row_number(client_balances, [F.desc("total"), "client_key"])


def summarise_unstarted_by_age(classified_claims: DataFrame) -> DataFrame:
    """Return the count and claimed amount of unstarted claims for every age bucket."""
    bucketed_claims = with_columns(
        classified_claims,
        bucket=f"IF({IS_UNSTARTED} AND age_days >= 0, {bucket_days('age_days', UNSTARTED_BUCKETS)}, NULL)",
    )
    report_rows = (
        {
            "age_bucket": literal(bucket),
            "claims": f"count_if(bucket = '{bucket}')",
            "claimed": total("claimed", f"bucket = '{bucket}'"),
        }
        for bucket in UNSTARTED_BUCKETS
    )
    return build_fixed_report(bucketed_claims, report_rows)
