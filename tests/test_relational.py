import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quaybook.relational.components import find_component_roots
from quaybook.relational.documents import build_summary_document
from quaybook.relational.frames import (
    aggregate,
    null_safe_join,
    merge_single_rows,
    repartition_small_input,
    with_presence_flag,
    with_totals,
)
from quaybook.relational.ranking import with_row_number, top
from quaybook.relational.summaries import breakdown_with_total, build_fixed_report
from quaybook.relational.upserts import KeyedTable
from quaybook.storage.releases import iter_published_releases
from tests.support.build import make_df
from tests.support.compare import collect_by_key, executed_plan, single_row, values


def test_null_safe_join_with_aggregate_allows_skew_join_optimisation(cluster_like):
    df = cluster_like.range(0, 60_000, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, NULL, id) AS key"
    )
    joined_df = null_safe_join(df, aggregate(df, ["key"], copies="count(*)"), ["key"])

    assert Counter(joined_df.toArrow()["copies"].to_pylist()) == {
        20_000: 20_000,
        1: 40_000,
    }
    assert "skew=true" in executed_plan(joined_df)


@pytest.mark.parametrize("within", [[], ["team"]])
def test_row_numbers_span_partitions_with_skewed_group_and_ties(cluster_like, within):
    rng = random.Random(1)
    rows = [
        (n, rng.choice([None, "hot", "hot", f"t{n % 40}"]), rng.choice([0, 0, n % 7]))
        for n in range(3000)
    ]
    expected, group_counts = {}, Counter()
    for n, team, _ in sorted(rows, key=lambda row: (-row[2], row[0])):
        group_counts[team if within else None] += 1
        expected[n] = group_counts[team if within else None]

    df = make_df(cluster_like, "n int, team string, score int", rows)
    assert (
        collect_by_key(
            with_row_number(df, [F.desc("score"), "n"], within), "n", "place"
        )
        == expected
    )
    expected_top = {n: rank for n, rank in expected.items() if rank <= 3}
    assert (
        collect_by_key(top(df, 3, [F.desc("score"), "n"], within), "n", "place")
        == expected_top
    )


def test_summaries_keep_fixed_rows_on_empty_input(spark):
    empty_df = make_df(spark, "n int, kind string", [])
    assert single_row(
        breakdown_with_total(empty_df, {"KIND": "kind"}, rows="count(n)")
    ) == {
        "dimension": "TOTAL",
        "group_value": "",
        "rows": 0,
    }
    assert values(
        build_fixed_report(empty_df, [{"name": "'a'", "rows": "count(*)"}]),
        "name",
        "rows",
    ) == [("a", 0)]
    assert with_row_number(empty_df, ["n"]).isEmpty()


def test_operations_are_scoped_by_folder(spark):
    df = make_df(
        spark, "folder string, key int, n int", [("a", 1, 1), ("a", 1, 2), ("b", 1, 10)]
    )
    totals_df = merge_single_rows(
        aggregate(df, total="sum(n)"), aggregate(df, most="max(n)")
    )

    assert collect_by_key(with_totals(df, totals_df), "n", "total", "most") == {
        1: (3, 2),
        2: (3, 2),
        10: (10, 10),
    }
    assert collect_by_key(with_row_number(df, ["n"]), "n", "place") == {
        1: 1,
        2: 2,
        10: 1,
    }
    assert collect_by_key(
        with_presence_flag(df, df.filter("n = 2"), "has"), "n", "has"
    ) == {1: True, 2: True, 10: False}


def test_repartition_small_input_splits_single_file_and_skips_many_files(
    spark, tmp_path
):
    df = spark.range(0, 20_000, 1, 1).selectExpr("id", "sha1(string(id)) AS filler")
    df.write.parquet(str(tmp_path / "one file"))
    df.repartition(9).write.parquet(str(tmp_path / "many"))
    single_file_df, multi_file_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("one file", "many")
    )

    assert (
        repartition_small_input(
            single_file_df, "id", kilobytes_per_task=10
        ).rdd.getNumPartitions()
        == 4
    )
    assert (
        repartition_small_input(single_file_df, "id", kilobytes_per_task=10_000)
        is single_file_df
    )
    assert (
        repartition_small_input(multi_file_df, "id", kilobytes_per_task=10)
        is multi_file_df
    )


def test_connected_components_of_long_shuffled_chain_star_and_cycle(spark):
    chain = random.Random(2).sample(range(1000, 1300), 300)
    star = [(99, leaf) for leaf in range(10, 99)]
    cycle = [(1, 2), (2, 3), (3, 1)]
    edges = [*zip(chain, chain[1:]), *star, *cycle, (5, 5), (6, None)]

    roots = collect_by_key(
        find_component_roots(make_df(spark, "a int, b int", edges)), "node", "root"
    )
    assert roots == {
        **dict.fromkeys(range(1001, 1300), 1000),
        **dict.fromkeys(range(11, 100), 10),
        2: 1,
        3: 1,
    }


def test_summary_document_is_strict_json(spark):
    row = (float("nan"), "2026-09-30", None, "Été")
    metrics_df = make_df(
        spark, "rate double, day date, note string, name string", [row]
    )
    lists = {
        "codes": make_df(spark, "code string", [("b",), ("a",)]),
        "none": metrics_df.limit(0),
    }
    text = single_row(
        build_summary_document("DEMO", {"days": 3}, {"figures": metrics_df}, lists)
    )["document"]

    assert "Été" in text
    assert json.loads(text, parse_constant=pytest.fail) == {
        "module": "DEMO",
        "parameters": {"days": 3},
        "figures": {"rate": None, "day": "2026-09-30", "note": None, "name": "Été"},
        "codes": [{"code": "a"}, {"code": "b"}],
        "none": [],
    }


def test_upserts_replace_all_rows_per_key_and_survive_compaction(spark, tmp_path):
    def make_batch(*rows):
        return make_df(spark, "key string, n int", list(rows))

    table = KeyedTable(spark, tmp_path, ["key"], max_changes=2)
    table.upsert(make_batch(("a", 1), ("a", 2), ("b", 3), (None, 4)))
    table.upsert(make_batch(("a", 5), ("c", 6)), removed=make_batch(("a", 0), ("b", 0)))
    assert values(table.read(), "key", "n") == [(None, 4), ("a", 5), ("c", 6)]

    table.upsert(make_batch((None, 7)))
    table.upsert(make_batch(("b", 8)), removed=make_batch(("c", 0)), tag="last")
    assert values(table.read(), "key", "n") == [(None, 7), ("a", 5), ("b", 8)]
    labels = [release.label for release in iter_published_releases(spark, tmp_path)]
    assert labels == ["snapshot-last", "changes", "changes", "snapshot"]
    assert table.last_tag() == "last"


def test_filtered_read_returns_current_rows_and_filters_before_merge(spark, tmp_path):
    def make_batch(*rows):
        return make_df(spark, "id int, ship string, n int", list(rows))

    table = KeyedTable(spark, tmp_path, ["id"])
    table.upsert(make_batch((1, "a", 0), (2, "a", 0), (3, "b", 0), (4, None, 0)))
    table.upsert(
        make_batch((1, "a", 1), (3, "b", 1)), removed=make_batch((2, None, None))
    )
    filtered_df = table.read(only=make_df(spark, "ship string", [("a",), (None,)]))

    assert values(filtered_df, "id", "n") == [(1, 1), (4, 0)]
    top_down_plan = executed_plan(filtered_df)
    assert top_down_plan.index("LeftOuter") < top_down_plan.index("LeftSemi")


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"])
    table.upsert(spark.range(2).selectExpr("id", "'old' AS state"))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            spark.range(4).selectExpr(
                "id", "IF(id = 3, raise_error('stopped'), 'new') AS state"
            )
        )
    assert values(table.read(), "id", "state") == [(0, "old"), (1, "old")]

    table.upsert(spark.range(1).selectExpr("id", "'new' AS state"))
    assert values(table.read(), "id", "state") == [(0, "new"), (1, "old")]


def test_keyed_table_join_uses_current_rows_and_shuffles_them_once(
    cluster_like, tmp_path
):
    def make_batch(*rows):
        return make_df(cluster_like, "id int, ship string, n int", list(rows))

    table = KeyedTable(cluster_like, tmp_path, ["id"])
    table.upsert(make_batch((1, "a", 0), (2, "a", 0), (3, "b", 0), (4, "c", 0)))
    table.upsert(make_batch((1, "a", 1), (3, "b", 1)))
    ports_df = make_df(
        cluster_like, "ship string, port string", [("a", "north"), ("b", "south")]
    )
    joined_df = table.joined(ports_df, ["ship"])
    assert values(joined_df, "id", "n", "port") == [
        (1, 1, "north"),
        (2, 0, "north"),
        (3, 1, "south"),
    ]
    joined_df.collect()
    assert executed_plan(joined_df).partition("Initial Plan")[0].count("Exchange") == 2

    table.upsert(
        make_batch((1, "a", 2)),
        removed=make_batch((1, "a", 0), (2, "a", 0), (3, "b", 0)),
    )
    table.upsert(make_batch((3, "b", 3)))
    assert values(table.joined(ports_df, ["ship"]), "id", "n") == [(1, 2), (3, 3)]
    assert values(
        table.joined(ports_df, ["ship"], ports_df.filter("ship = 'b'").select("ship")),
        "id",
        "n",
    ) == [(3, 3)]
