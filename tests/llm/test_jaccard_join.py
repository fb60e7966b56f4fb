import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quaybook.errors import ConfigError
from quaybook.llm import crowds, queries
from quaybook.llm.jaccard_join import JaccardJoin, signatures
from tests.llm.support import collect_by_id, documents, replace_words, make_text


def shingles(text, width):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def brute_force_join(texts, width, percent):
    """Compare all pairs and return each document's shingle count and component ID, plus the set of links."""
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    links = {
        (a, b)
        for a, b in combinations(sorted(sets), 2)
        if (overlap := len(sets[a] & sets[b]))
        and 100 * overlap >= percent * (len(sets[a]) + len(sets[b]) - overlap)
    }
    component = {doc_id: doc_id for doc_id in sets}
    while unmerged_links := [(a, b) for a, b in links if component[a] != component[b]]:
        for a, b in unmerged_links:
            component[a] = component[b] = min(component[a], component[b])
    return {doc_id: (len(sets[doc_id]), component[doc_id]) for doc_id in sets}, links


def make_near_duplicate_texts():
    """Build near-duplicates on both sides of the threshold, a chain of edits, shared boilerplate and tiny texts."""
    near_duplicates = [
        replace_words(make_text(1, 120), seed, seed % 5) for seed in range(90)
    ]
    chain = [make_text(2, 200)]
    for seed in range(25):
        chain.append(replace_words(chain[-1], seed, 2))
    boilerplate = [
        f"{make_text(3, 60)} {make_text(seed, seed % 9)}" for seed in range(100, 140)
    ]
    tiny = [
        "a",
        "A",
        "a b",
        "a\tB\n",
        "a b c",
        "b a",
        "é",
        "É",
        "a a a a a a",
        "a a a",
        "a b",
        "",
        " \n",
        None,
        None,
    ]
    return [
        *near_duplicates,
        *chain,
        *boilerplate,
        *tiny,
        make_text(4, 30_000),
        replace_words(make_text(4, 30_000), 0, 50),
    ]


@pytest.mark.parametrize(
    "width, percent, tuning",
    [
        (3, 90, {}),
        (5, 80, {"class_levels": (1, 3), "tile_shingles": 4000}),
        (1, 50, {"class_levels": (0, 2)}),
    ],
)
def test_components_and_links_match_brute_force(spark, width, percent, tuning):
    texts = make_near_duplicate_texts()
    expected, expected_links = brute_force_join(dict(enumerate(texts)), width, percent)
    join = JaccardJoin(documents(spark, texts), width, percent / 100, **tuning)
    assert collect_by_id(join.components(), "n_shingles", "component_id") == expected

    class_ids = collect_by_id(join.classes(), "class_id")
    class_links = {
        tuple(sorted((class_ids[a], class_ids[b])))
        for a, b in expected_links
        if class_ids[a] != class_ids[b]
    }
    assert sorted(map(tuple, join.links().collect())) == sorted(class_links)
    degrees = Counter(endpoint for link in expected_links for endpoint in link)
    assert collect_by_id(join.link_counts(), "n_links") == {
        doc_id: degrees[doc_id] for doc_id in expected
    }


@settings(max_examples=300, deadline=None)
@given(st.integers(1, 90), st.sampled_from([50, 80, 90, 100]), st.integers())
def test_sets_at_the_threshold_share_a_signature(n_shared, percent, seed):
    rng = random.Random(seed)
    n_unshared = n_shared * 100 // percent - n_shared
    tokens = [
        (rng.choice([1, 2, 3, 3]), rng.getrandbits(62))
        for _ in range(n_shared + n_unshared)
    ]
    split_index = rng.randint(n_shared, n_shared + n_unshared)

    def get_signatures(members):
        arities, values = zip(*sorted(members))
        return set(signatures(len(values), values, arities, Fraction(percent, 100), 3))

    assert get_signatures(tokens[:split_index]) & get_signatures(
        tokens[:n_shared] + tokens[split_index:]
    )


def test_keeps_one_row_per_component_with_null_and_duplicate_ids(spark):
    first, second, third = (make_text(seed, 80) for seed in range(3))
    rows = [
        (7, first),
        (7, first),
        (None, first),
        (9, first + " more"),
        (7, second),
        (None, third),
    ]
    join = JaccardJoin(documents(spark, [*rows, (1, None), (2, None)]))
    representatives = Counter(
        (row.doc_id, row.text) for row in join.representatives().collect()
    )
    assert representatives == Counter(
        [(7, first), (7, second), (None, third), (1, None), (2, None)]
    )
    components = Counter(
        (row.doc_id, row.component_id) for row in join.components().collect()
    )
    assert components == Counter(
        {(7, 7): 3, (None, 7): 1, (9, 7): 1, (None, None): 1, (1, 1): 1, (2, 2): 1}
    )


def make_templated_pages(count, changes=3):
    """Build 200-word pages from one template, replacing `changes` words per page with unique tokens."""
    rng = random.Random(0)
    page_edits = enumerate(rng.sample(range(200), changes) for _ in range(count))
    return [
        " ".join(f"own{page}x{i}" if i in positions else f"word{i}" for i in range(200))
        for page, positions in page_edits
    ]


@pytest.mark.parametrize("width, percent, changes", [(3, 90, 3), (5, 80, 4)])
def test_templated_pages_near_threshold_match_brute_force(
    spark, monkeypatch, width, percent, changes
):
    monkeypatch.setattr(crowds, "SMALL_PART", 4)
    texts = make_templated_pages(400, changes) + [
        replace_words(make_templated_pages(1, 0)[0], seed, changes + seed % 2)
        for seed in range(250)
    ]
    texts += [
        replace_words(text, seed, 1 + seed % 4) for seed, text in enumerate(texts[::5])
    ] + texts[:20]
    expected, links = brute_force_join(dict(enumerate(texts)), width, percent)

    components = JaccardJoin(documents(spark, texts), width, percent / 100).components()
    assert collect_by_id(components, "n_shingles", "component_id") == expected
    assert len(links) > 100 and len(set(expected.values())) > 200


def test_candidate_pairs_scale_near_linearly_on_templated_pages(spark, monkeypatch):
    pair_counts = Counter()
    original_verified = JaccardJoin._verified
    original_links_within = crowds._links_within

    def count_pairs(members, *group_cols):
        pair_counts[size] += (
            members.groupBy(*group_cols)
            .count()
            .selectExpr("sum(count * (count - 1) / 2)")
            .first()[0]
            or 0
        )

    def verified_spy(join, members, report):
        count_pairs(
            members.selectExpr("leader", "explode(tiles) AS tile"), "leader", "tile"
        )
        return original_verified(join, members, report)

    monkeypatch.setattr(JaccardJoin, "_verified", verified_spy)
    monkeypatch.setattr(
        crowds,
        "_links_within",
        lambda df, unit: count_pairs(df, "leader") or original_links_within(df, unit),
    )
    for size in (2000, 8000):
        JaccardJoin(documents(spark, make_templated_pages(size)), 3, 0.9).components()
    print(dict(pair_counts))
    assert (
        pair_counts[8000] < 6 * pair_counts[2000]
        and pair_counts[8000] < 0.1 * 8000**2 / 2
    )


def test_rejects_zero_threshold(spark):
    with pytest.raises(ConfigError):
        JaccardJoin(documents(spark, ["a"]), threshold=0)


def test_query_matches_brute_force_on_sample_data(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }
    actual = collect_by_id(
        queries.near_duplicate_components(spark, data_dir), "n_shingles", "component_id"
    )
    assert actual == brute_force_join(texts, 3, 90)[0]
