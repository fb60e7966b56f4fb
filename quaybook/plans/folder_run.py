"""Run the full pipeline on received folders: detect inputs, run every eligible module, and consolidate the results.

Each module processes all folders in a single Spark plan, with ``folder`` included in every key. The workload
therefore scales with the row count rather than the folder count, and a very large folder is distributed like any
large table. Every output table has a ``folder`` column, and every JSON summary has one line per folder.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from quaybook.config import DEFAULT_FAMILY, DEFAULT_START, Config, ConfigSource
from quaybook.functions.lists import joined, collect_sorted_set
from quaybook.functions.money import cast_to_money, total
from quaybook.functions.sql import first_matching_label, is_in, literal, map_lookup
from quaybook.layouts import Layout
from quaybook.operators.claims.rules import ClaimRules
from quaybook.plans import SUMMARY, modules
from quaybook.plans.dashboard import run_dashboard
from quaybook.plans.leakage import run_leakage
from quaybook.plans.reconciliation import (
    matched_documents,
    run_reconciliation,
    write_reports,
)
from quaybook.plans.report_figures import run_report_figures
from quaybook.relational.frames import (
    DESK_COLUMN,
    aggregate,
    with_columns,
    join,
    null_safe_join,
    project,
    union_by_name,
)
from quaybook.relational.summaries import ensure_desks
from quaybook.session import run_concurrently
from quaybook.sources import detection, headers, inbox, keywords, landing
from quaybook.storage.folders import TableFolder
from quaybook.storage.releases import Destination, publish
from quaybook.storage.scratch import materialize, create_scratch_folder

# User-selected input files: a DataFrame with ``detection.CHOICES_SCHEMA``, a JSON file for ``detection.read_choices``,
# or a function such as ``detection.latest_arrivals`` that builds that DataFrame from the sheet catalog.
Choices = DataFrame | str | PathLike | Callable[[DataFrame], DataFrame] | None

# Optional inputs that affect results even when empty. Each sheet gets a null placeholder row, so that a
# header-only sheet still counts as supplied.
_EMPTY_ALLOWED_LAYOUTS = ("payments", "monthly_sales")


@dataclass(frozen=True)
class Module:
    """A business module: its input layouts, and the result table and column to total in the journal."""

    required: tuple[str, ...]
    optional: tuple[str, ...]
    result: str
    totalled: str

    @property
    def layouts(self) -> tuple[str, ...]:
        return self.required + self.optional


MODULES = {
    "CLAIMS": Module(
        ("ledger_notes", "claim_tracker"),
        ("freight_invoices",),
        "claim_reconciliation",
        "billed",
    ),
    "ORDER_TO_CASH": Module(
        detection.SALES_CYCLE_LAYOUTS, ("payments",), "order_to_cash", "invoiced"
    ),
    "AGING": Module(("open_items",), ("monthly_sales",), "aged_balance", "net"),
    "LC": Module(("credit_letters",), (), "lc_monitoring", "unpaid"),
    "COMPLAINTS": Module(("complaints",), (), "complaint_sla", "claimed"),
    "LAYTIME": Module(("port_calls",), (), "laytime_audit", "computed"),
}


@dataclass(frozen=True)
class _IngestionResult:
    """The result of ingestion: the auto-detected sheets, each module's run state, and the typed inputs."""

    journal: TableFolder
    detected: DataFrame
    states: DataFrame
    inputs: dict[str, DataFrame]

    def inputs_of(self, module_name: str) -> list[DataFrame]:
        return [self.inputs[layout] for layout in MODULES[module_name].layouts]

    def desks_of(self, module_name: str) -> DataFrame:
        """Return the folders in which a module runs, including those whose sheets have no rows."""
        return project(
            self.states.filter(f"module_name = '{module_name}' AND run_state = 'DONE'")
        )

    def close_journal(self, results: dict[str, TableFolder]) -> None:
        detected_files = detection.detect_inputs(self.journal["sheets"], self.detected)
        self.journal.save_all(
            module_runs=_with_result_totals(self.states, results),
            detected_files=detected_files,
        )


def run_folders(
    spark: SparkSession,
    files: DataFrame | str,
    out_dir: Destination,
    *,
    as_of: date,
    start: date = DEFAULT_START,
    families: str | Sequence[str] = DEFAULT_FAMILY,
    alert_days: int = 180,
    config: ConfigSource = None,
    history_dir: str | None = None,
    split_by_folder: bool = False,
    by_keywords: bool = False,
    choices: Choices = None,
) -> TableFolder:
    """Run all modules on a DataFrame of files, or on the folders under a path.

    The release has one subfolder per module, plus ``report_figures``, ``leakage`` and ``dashboard``.
    Its ``journal`` subfolder contains ``sheets`` (each sheet's layout and missing columns),
    ``detected_files``, ``picked_sheets`` and ``module_runs``, which records for each folder and module whether
    it ran and, if not, why.

    ``by_keywords`` also recognises non-standard, desk-specific headers. ``choices`` overrides the files that
    detection would select (see ``Choices``). The journal's ``chosen_sheets`` records the outcome of each
    override; an unusable ledger or tracker fails the claims module for that folder only.

    ``split_by_folder`` partitions every table and summary by folder. This suits a few large desks;
    with thousands of small ones it produces too many small files.
    """
    rules = ClaimRules(start=start, families=families, config=Config.load(config))
    files_df = inbox.as_inbox(spark, files)
    choices = _resolve_choices(spark, choices)
    with publish(spark, out_dir) as release:
        out = release.partitioned([DESK_COLUMN] if split_by_folder else [])
        ingestion = _ingest_files(
            files_df,
            out.subfolder("journal"),
            list(MODULES),
            rules.config,
            by_keywords,
            choices,
        )
        standalone_jobs = _build_standalone_jobs(ingestion, out, as_of)
        results = run_concurrently(
            spark,
            CLAIMS=lambda: _run_claims(ingestion, out, rules, as_of, alert_days),
            **standalone_jobs,
        )
        summary_paths = [
            folder.path_of(SUMMARY)
            for folder in (out.subfolder("leakage"), *map(results.get, standalone_jobs))
        ]
        run_concurrently(
            spark,
            dashboard=lambda: run_dashboard(
                spark,
                f"{as_of:%Y-%m}",
                summary_paths,
                out.subfolder("dashboard"),
                history_dir=history_dir,
                per_folder=True,
            ),
            journal=lambda: ingestion.close_journal(results),
        )
    return out


def run_folder_claims(
    spark: SparkSession,
    files: DataFrame | str,
    out_dir: Destination,
    *,
    choices: Choices = None,
    by_keywords: bool = False,
    as_of: date | None = None,
    start: date = DEFAULT_START,
    families: str | Sequence[str] = DEFAULT_FAMILY,
    alert_days: int = 180,
    config: ConfigSource = None,
    with_analysis: bool = True,
) -> TableFolder:
    """Run only the claims module of ``run_folders``.

    Writes ``journal`` and ``claims``, plus ``report_figures`` and ``leakage`` if ``with_analysis`` is set.
    Unless ``as_of`` is given, each folder is analysed as of its own ledger's extraction date.
    """
    rules = ClaimRules(start=start, families=families, config=Config.load(config))
    files_df = inbox.as_inbox(spark, files)
    choices = _resolve_choices(spark, choices)
    with publish(spark, out_dir) as out:
        ingestion = _ingest_files(
            files_df,
            out.subfolder("journal"),
            ["CLAIMS"],
            rules.config,
            by_keywords,
            choices,
        )
        ingestion.close_journal(
            {
                "CLAIMS": _run_claims(
                    ingestion, out, rules, as_of, alert_days, with_analysis
                )
            }
        )
    return out


def resolve_module_states(
    folders: DataFrame, selected_sheets: DataFrame, unfetched_files: DataFrame
) -> DataFrame:
    """Derive the ``run_state`` and ``reason`` for each folder and module from the selected sheets.

    SKIPPED: a required input is missing. FAILED: a required input lacks a required column. ABORTED: the folder's
    claims module failed, so none of its files can be trusted. Otherwise the module runs and its state is DONE.
    A file in ``unfetched_files`` could be an input to any module, so it fails every module in its folder.
    """
    folder_inputs = aggregate(
        union_by_name(
            folders,
            project(selected_sheets, "layout", "missing_columns"),
            project(unfetched_files, "file_name", "problem"),
        ),
        unfetched=collect_sorted_set("concat(file_name, ' ', problem)"),
        picked="collect_set(layout)",
        refused=collect_sorted_set(
            "IF(missing_columns <> '', struct(layout, missing_columns), NULL)"
        ),
    )
    requirements = [
        {"module_name": name, "required": module.required}
        for name, module in MODULES.items()
    ]
    claims_layouts = literal(MODULES["CLAIMS"].required)
    input_checks = with_columns(
        folder_inputs.selectExpr("*", f"inline({literal(requirements)})"),
        absent="array_except(required, picked)",
        faults="filter(refused, sheet -> array_contains(required, sheet.layout))",
    )
    state_conditions = {
        "SKIPPED": "size(absent) > 0 AND size(unfetched) = 0",
        "FAILED": "size(faults) > 0 OR size(unfetched) > 0",
        "ABORTED": f"size(array_except({claims_layouts}, picked)) = 0 AND arrays_overlap({claims_layouts}, refused.layout)",
    }
    errors = "concat(unfetched, transform(faults, sheet -> concat(sheet.layout, ' lacks ', sheet.missing_columns)))"
    reason = f"""CASE run_state
        WHEN 'SKIPPED' THEN concat('no input for ', {joined("absent", ", ")})
        WHEN 'FAILED' THEN {joined(errors, ", ")}
        WHEN 'ABORTED' THEN 'the claims of this folder failed'
    END"""
    return project(
        with_columns(
            input_checks, run_state=first_matching_label(state_conditions, "DONE")
        ),
        "module_name",
        "run_state",
        reason=reason,
    )


def _resolve_choices(spark: SparkSession, choices: Choices) -> Choices:
    return (
        detection.read_choices(spark, choices)
        if isinstance(choices, str | PathLike)
        else choices
    )


def _ingest_files(
    files_df: DataFrame,
    journal: TableFolder,
    module_names: list[str],
    config: Config,
    by_keywords: bool,
    choices: Choices,
) -> _IngestionResult:
    """Decode and classify the files, then select and load the input sheets for the given modules."""
    rows = materialize(inbox.decode(files_df))
    classify_sheets = (
        keywords.classify_by_keywords if by_keywords else headers.map_headers
    )
    catalog = journal.save("sheets", classify_sheets(rows, config.layouts.values()))
    if choices is None:
        detected_sheets = selected_sheets = journal.save(
            "picked_sheets", detection.select_input_sheets(catalog)
        )
    else:
        choices_df = choices if isinstance(choices, DataFrame) else choices(catalog)
        resolved_choices = journal.save(
            "chosen_sheets", detection.resolve_choices(catalog, choices_df)
        )
        detected_sheets = materialize(detection.select_input_sheets(catalog))
        selected_sheets = journal.save(
            "picked_sheets", detection.apply_choices(detected_sheets, resolved_choices)
        )
    states = resolve_module_states(
        project(files_df), selected_sheets, inbox.unfetched_files(catalog)
    )
    states = materialize(states.filter(is_in("module_name", module_names)))

    layouts_expr = map_lookup(
        "module_name", {name: module.layouts for name, module in MODULES.items()}
    )
    active_layouts = project(
        states.filter("run_state = 'DONE'"), layout=f"explode({layouts_expr})"
    )
    sheets_to_load = null_safe_join(
        selected_sheets, active_layouts, ["layout"], "left_semi"
    )
    layouts = [
        config.layouts[layout]
        for name in module_names
        for layout in MODULES[name].layouts
    ]
    return _IngestionResult(
        journal,
        detected_sheets,
        states,
        _load_typed_inputs(rows, sheets_to_load, layouts),
    )


def _load_typed_inputs(
    rows: DataFrame, sheets: DataFrame, layouts: list[Layout]
) -> dict[str, DataFrame]:
    """Build the modules' typed inputs. Within a folder, ``row_id`` is ordered by tracker rank, sheet and row.

    Each input reads its own partition of the aligned cells. Only the ledger is materialized after casting,
    because it is read many times.
    """
    scratch = create_scratch_folder(rows.sparkSession)
    aligned = landing.align_to_layout(
        rows, sheets, "tracker_rank", "mapped_columns", annotated=["ledger_notes"]
    )
    aligned = scratch.partitioned(["layout"]).save("aligned", aligned)

    def build_typed_input(layout: Layout) -> DataFrame:
        typed_df = with_columns(
            landing.build_typed_table(aligned, layout),
            file_rank="coalesce(tracker_rank, 1)",
            row_id="shiftleft(bigint(file_rank - 1), 36) + shiftleft(bigint(sheet_pos - 1), 21) + row_no",
            **{
                name: f"IF(contains(mapped_columns, '{name}='), {name}, {fallback})"
                for name, fallback in layout.stand_ins.items()
            },
        ).drop("tracker_rank", "mapped_columns")
        if layout.name in _EMPTY_ALLOWED_LAYOUTS:
            return ensure_desks(
                typed_df, aligned.filter(f"layout = '{layout.name}' AND row_no = 1")
            )
        return typed_df

    inputs = {layout.name: build_typed_input(layout) for layout in layouts}
    return {
        **inputs,
        "ledger_notes": scratch.save("ledger_notes", inputs["ledger_notes"]),
    }


def _run_claims(
    ingestion: _IngestionResult,
    out: TableFolder,
    rules: ClaimRules,
    as_of: date | None,
    alert_days: int,
    with_analysis: bool = True,
) -> TableFolder:
    (ledger, tracker, freight), desks = ingestion.inputs_of(
        "CLAIMS"
    ), ingestion.desks_of("CLAIMS")
    rule_kwargs = {
        "start": rules.start,
        "families": rules.families,
        "config": rules.config,
    }
    reconciled = run_reconciliation(
        ledger, tracker, out.subfolder("claims"), **rule_kwargs, with_reports=False
    )
    analysis_kwargs = {"as_of": as_of, "config": rules.config, "desks": desks}

    def write_claim_reports() -> None:
        write_reports(reconciled, desks)
        if with_analysis:
            run_report_figures(
                reconciled, ledger, out.subfolder("report_figures"), **analysis_kwargs
            )

    def analyse_leakage() -> None:
        if with_analysis:
            run_leakage(
                reconciled,
                ledger,
                out.subfolder("leakage"),
                freight=freight,
                alert_days=alert_days,
                **analysis_kwargs,
            )

    # Both jobs depend on the matched documents, so write those first.
    matched_documents(reconciled)
    run_concurrently(out.spark, reports=write_claim_reports, leakage=analyse_leakage)
    return reconciled


def _build_standalone_jobs(
    ingestion: _IngestionResult, out: TableFolder, as_of: date
) -> dict[str, Callable[[], TableFolder]]:
    jobs = {
        "ORDER_TO_CASH": partial(modules.run_order_to_cash, as_of=as_of),
        "AGING": partial(modules.run_aged_balance, as_of=as_of),
        "LC": partial(modules.run_lc_monitoring, as_of=as_of),
        "COMPLAINTS": partial(modules.run_complaint_sla, as_of=as_of),
        "LAYTIME": modules.run_laytime_audit,
    }
    return {
        name: partial(
            job,
            *ingestion.inputs_of(name),
            out.subfolder(name.lower()),
            desks=ingestion.desks_of(name),
        )
        for name, job in jobs.items()
    }


def _with_result_totals(
    states: DataFrame, results: dict[str, TableFolder]
) -> DataFrame:
    amounts = (
        project(
            folder[MODULES[name].result],
            module_name=literal(name),
            amount=MODULES[name].totalled,
        )
        for name, folder in results.items()
    )
    totals = aggregate(
        union_by_name(*amounts),
        ["module_name"],
        result_rows="count(*)",
        total=total("amount"),
    )
    return with_columns(
        join(states, totals, ["module_name"], "left"),
        result_rows="IF(run_state = 'DONE', coalesce(result_rows, 0), NULL)",
        total=cast_to_money("IF(run_state = 'DONE', coalesce(total, 0), NULL)"),
    )
