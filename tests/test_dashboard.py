import json

from quaybook.plans.dashboard import (
    get_kpi_history_table,
    merge_reported_kpis,
    run_dashboard,
)
from quaybook.storage.files import Location
from tests.support import build
from tests.support.compare import collect_by_key, single_row, values

KPI_HEADERS = ["Mois", "Domaine", "Indicateur", "Valeur", "Unité", "Lecture"]


def summary(path, module, alerts=(), **figures):
    path.write_text(
        json.dumps({"module": module, "figures": figures, "alerts": alerts})
    )
    return path


def test_reports_unreadable_summaries_and_omits_missing_modules(spark, tmp_path):
    # Synthetic truncated JSON document.
    (tmp_path / "cut").write_text('{"module": "AGING", "figures": {"net"')
    paths = [
        summary(tmp_path / "first", "LC", letters=1),
        summary(
            tmp_path / "second",
            "LC",
            [{"alert": "EXPIRED", "case_count": 2}],
            letters=3,
            fees=None,
        ),
        summary(tmp_path / "stranger", "WEATHER", rain=1),
        tmp_path / "cut",
        tmp_path / "absent",
    ]
    out = run_dashboard(spark, "2026-09", paths, tmp_path / "out")

    kpis = collect_by_key(
        out["kpi_dashboard"], "indicator_name", "domain_name", "figure", "unit"
    )
    assert (len(kpis), kpis["letters"], kpis["fees"]) == (
        7,
        ("LC", 3, "count"),
        ("LC", None, "USD"),
    )
    assert single_row(out["alert_feed"]) == {
        "domain_name": "LC",
        "alert": "EXPIRED",
        "case_count": 2,
        "amount": None,
    }
    assert collect_by_key(out["skipped_summaries"], "path", "problem") == {
        str(tmp_path / "stranger"): "not a module's summary",
        str(tmp_path / "cut"): "not valid JSON",
        str(tmp_path / "absent"): "missing or empty",
    }
    assert (
        len(json.loads(single_row(out.documents("summary"))["document"])["indicators"])
        == 7
    )


def test_rerun_overwrites_month_and_trend_requires_multiple_months(spark, tmp_path):
    def run_month(month, calls):
        path = summary(tmp_path / f"summary {calls}", "LAYTIME", calls=calls)
        return run_dashboard(
            spark, month, [path], tmp_path / "out", history_dir=tmp_path / "history"
        )

    assert not Location(spark, run_month("2026-08", 1).path_of("kpi_trend")).exists()
    run_month("2026-09", 2)
    trend_df = run_month("2026-09", 3)["kpi_trend"]

    assert single_row(trend_df) == {
        "domain_name": "LAYTIME",
        "indicator_name": "calls",
        "m_2026_08": 1,
        "m_2026_09": 3,
    }
    assert get_kpi_history_table(spark, tmp_path / "history").read().count() == 10


def test_rerun_removes_stale_modules_for_same_month_and_desk(spark, tmp_path):
    def run_month(month, *desk_modules):
        path = tmp_path / f"{month} {len(desk_modules)}"
        path.write_text(
            "\n".join(
                json.dumps({"folder": desk, "module": module, "figures": {}})
                for desk, module in desk_modules
            )
        )
        run_dashboard(
            spark,
            month,
            [path],
            tmp_path / "out",
            history_dir=tmp_path / "history",
            per_folder=True,
        )

    run_month("2026-08", ("a", "LAYTIME"))
    run_month("2026-09", ("a", "LC"), ("a", "LAYTIME"), ("b", "LAYTIME"))
    run_month("2026-09", ("a", "LC"))

    stored = set(
        values(
            get_kpi_history_table(spark, tmp_path / "history").read(),
            "folder",
            "kpi_month",
            "domain_name",
        )
    )
    assert stored == {
        ("a", "2026-08", "LAYTIME"),
        ("a", "2026-09", "LC"),
        ("b", "2026-09", "LAYTIME"),
    }


def test_merge_prefers_latest_dashboard_and_is_idempotent(spark, tmp_path):
    def make_dashboard(*records):
        return build.make_workbook(
            {
                "KPI": [
                    KPI_HEADERS,
                    *([month, "LC", "fees", value] for month, value in records),
                ]
            }
        )

    files = {
        "d/b.xlsx": make_dashboard(("2026-06", 1), ("2026-07", 1), ("2026-08", 1)),
        "d/a.xlsx": make_dashboard(("2026-07", 2), ("2026-07", 9), (None, 9)),
        "d/z.xlsx": make_dashboard(("2026-08", "n/a")),
        "d/not one.xlsx": build.make_workbook(
            {"KPI": [KPI_HEADERS[:4], ["2026-08", "LC", "fees", 9]]}
        ),
        "e/a.xlsx": make_dashboard(("2026-07", 5)),
    }
    expected = [
        ("d", "2026-06", 1, 1),
        ("d", "2026-07", 2, 2),
        ("d", "2026-08", None, 3),
        ("e", "2026-07", 5, 5),
    ]
    for _ in range(2):
        history_df = merge_reported_kpis(
            spark, build.make_inbox(spark, files), tmp_path
        )
        assert (
            values(history_df, "folder", "kpi_month", "figure", "file_id") == expected
        )
