import random
import re
from collections import Counter
from hashlib import sha256
from math import log

import pyarrow.parquet as pq
import pytest

from quaybook.llm import disclosure, queries, sanitisation
from quaybook.llm.sanitisation import PII_RULES, SanitisationPolicy, sanitise
from tests.llm.support import collect_by_id, documents, make_text

# All PII in this file is synthetic.


def reference_matches(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value):
        doubled = [
            2 * digit - 9 * (digit > 4) for digit in extract_digits(value)[-2::-2]
        ]
        return (
            13 <= len(extract_digits(value)) <= 19
            and sum(doubled + extract_digits(value)[::-2]) % 10 == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_pii_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    parts = [
        "a@b.c",
        *"_@.",
        "1.",
        "25.",
        "0255",
        "256",
        "4111 1111-1111 1111",
        "+1 (555) ",
        "01234",
        *" -éx٣",
    ]
    texts = [*("".join(rng.choices(parts, k=20)) for _ in range(600)), None, ""]
    actual = collect_by_id(sanitise(documents(spark, texts)), "personal_data")
    assert {span.kind for spans in actual.values() for span in spans} >= set(PII_RULES)
    for doc_id, text in enumerate(texts):
        assert [
            span[:3] for span in actual[doc_id] if span.kind in PII_RULES
        ] == reference_matches(text)


def test_long_runs_take_linear_time(spark):
    texts = [
        "a" * 500_000 + " @ x@y.org",
        "1" * 500_000 + " 1.2",
        "0" * 9000 + "7.1.1.1",
    ]
    sanitised = collect_by_id(sanitise(documents(spark, texts)), "sanitised")
    assert sanitised == {0: texts[0][:-7] + "[EMAIL]", 1: texts[1], 2: "[IP]"}


@pytest.mark.parametrize("broadcast_limit", [sanitisation.MAX_BROADCAST_TERMS, 0])
def test_disclosing_terms_are_generalised_or_removed(
    cluster_like, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(sanitisation, "MAX_BROADCAST_TERMS", broadcast_limit)
    email_texts = [
        f"the note{i} on Zizzo of Quenby ann@example.org {make_text(i, 9)}"
        for i in range(5)
    ]
    name_texts = [
        f"the memo{i}: Dr. Ola Vex, room 7719 {make_text(i, 9)}" for i in range(4)
    ]
    duplicates = ["the Fenwick bob@example.org"] * 9 + [
        f"by Fenwick bob@example.org v{i}" for i in range(30)
    ]
    background = [f"the room on page{i} of dr" for i in range(300)]
    texts = [
        *email_texts,
        *name_texts,
        "the fair at Quenby",
        "the room",
        *duplicates,
        *background,
    ]
    policy = SanitisationPolicy(names=("ola vex",), broader={"quenby": "a town"})
    actual = collect_by_id(
        sanitise(documents(cluster_like, texts), policy), "sanitised", "personal_data"
    )
    assert [actual[doc_id][0] for doc_id in (0, 5, 9, 10, 11)] == [
        f"the note0 on  of a town [EMAIL] {make_text(0, 9)}",
        f"the memo0: Dr. [NAME], room  {make_text(0, 9)}",
        "the fair at a town",
        "the room",
        "the Fenwick [EMAIL]",
    ]
    entity_prob = 5 / (len(texts) + 1)
    assert actual[9][1] == [
        (
            "generalised",
            12,
            18,
            pytest.approx(log(5 / 6 / entity_prob) / -log(entity_prob)),
        )
    ]


def test_detects_disclosing_term_for_high_frequency_entity(spark):
    def embed_in_filler(seed, phrase):
        filler = [
            f"word{number}" for number in random.Random(seed).sample(range(200), 18)
        ]
        return " ".join([*filler[:9], phrase, *filler[9:]])

    nickname_texts = [embed_in_filler(i, "Zizzo ann@example.org") for i in range(20)]
    # The address appears in half of all documents, so three co-occurrences have a 1 in 8 probability by chance.
    coincidental = [embed_in_filler(20 + i, "Quenby ann@example.org") for i in range(3)]
    near_duplicates = [
        embed_in_filler(30 + i % 2, f"Fenwick ann@example.org v{i}") for i in range(40)
    ]
    background = [
        embed_in_filler(100 + i, "ann@example.org" if i % 2 else "nobody")
        for i in range(10_000)
    ]
    actual = collect_by_id(
        sanitise(
            documents(
                spark, nickname_texts + coincidental + near_duplicates + background
            )
        ),
        "personal_data",
    )
    term_spans = [
        (doc_id, span.kind, span.disclosure)
        for doc_id, spans in actual.items()
        for span in spans
        if span.kind != "email"
    ]
    assert sorted(term_spans) == [(doc_id, "removed", 1.0) for doc_id in range(20)]


def test_detects_disclosing_term_anywhere_in_document(spark):
    nickname_texts = [f"Zizzo {make_text(i, 200)} ann@example.org" for i in range(5)]
    near_duplicates = [
        f"Fenwick {make_text(9, 200)} v{i} bob@example.org" for i in range(5)
    ]
    background = [make_text(i % 10, 200) for i in range(300)]
    actual = collect_by_id(
        sanitise(documents(spark, nickname_texts + near_duplicates + background)),
        "personal_data",
    )
    term_spans = [
        (doc_id, *span)
        for doc_id, spans in actual.items()
        for span in spans
        if span.kind != "email"
    ]
    assert sorted(term_spans) == [(doc_id, "removed", 0, 5, 1.0) for doc_id in range(5)]


@pytest.mark.parametrize("has_footer", ["true", "doc_id % 2 = 0", "lang = 'en'"])
def test_query_removes_nickname_without_false_positives_from_shared_footer(
    spark, data_dir, tmp_path, has_footer
):
    footer_expr = f"IF({has_footer}, ' - info@example.org', '')"
    samples_df = spark.read.parquet(f"{data_dir}/documents.parquet").selectExpr(
        "doc_id", f"text || {footer_expr} AS text"
    )
    nickname_df = documents(
        spark, [(-i, f"Zizzo {make_text(i, 50)} ann@example.org") for i in (1, 2, 3)]
    )
    samples_df.union(nickname_df.select("doc_id", "text")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    actual = collect_by_id(
        queries.personal_data_findings(spark, str(tmp_path)), "spans"
    )
    term_spans = [
        (doc_id, span)
        for doc_id, spans in actual.items()
        for span in re.findall("(?:removed|generalised)[^,]*", spans)
    ]
    assert sorted(term_spans) == [(-i, "removed:0:5") for i in (3, 2, 1)]


def test_disclosure_scores_match_brute_force_pair_counts(spark):
    rng = random.Random(0)
    people = range(40)
    doc_contents = []
    for _ in range(400):
        mentioned = rng.sample(people, rng.choice([0, 0, 1, 2, 12]))
        hints = {
            f"hint{n}x{k}"
            for n in people
            for k in range(4)
            if rng.random() < (0.9 if n in mentioned else k / 200)
        }
        doc_contents.append(
            (
                {f"p{n}@example.org" for n in mentioned},
                hints | {f"twin{hint}" for hint in hints if "x0" in hint},
            )
        )
    texts = [
        " ".join([*sorted(entities), make_text(i, 300), *sorted(terms)])
        for i, (entities, terms) in enumerate(doc_contents)
    ]
    doc_freq = Counter(
        token for entities, terms in doc_contents for token in entities | terms
    )
    expected = {}
    for (entity, term), pair_count in Counter(
        (e, t) for entities, terms in doc_contents for e in entities for t in terms
    ).items():
        entity_prob = doc_freq[entity] / (len(texts) + 1)
        if (
            score := log(pair_count / doc_freq[term] / entity_prob) / -log(entity_prob)
        ) >= 0.9:
            expected[term] = max(score, expected.get(term, 0))

    actual = collect_by_id(sanitise(documents(spark, texts)), "personal_data")
    spans = [
        (texts[doc_id][span.start : span.end], span)
        for doc_id, doc_spans in actual.items()
        for span in doc_spans
    ]
    assert {
        term: span.disclosure for term, span in spans if span.kind != "email"
    } == pytest.approx(expected, abs=1e-6)
    assert 150 < len(expected) < 200


@pytest.mark.parametrize("pages, listed", [(3, 1.0), (40, 0.3)])
def test_candidate_pairs_scale_linearly_with_contact_list_size(
    spark, monkeypatch, pages, listed
):
    pair_dfs = []
    original_fn = disclosure.candidate_pairs
    monkeypatch.setattr(
        disclosure,
        "candidate_pairs",
        lambda *args: pair_dfs.append(original_fn(*args)) or pair_dfs[-1],
    )
    for n_entries in (500, 2000):
        ids_per_page = (
            random.Random(page).sample(range(n_entries), int(listed * n_entries))
            for page in range(pages)
        )
        format_entry = "name{0} on{1} 10.0.{2}.{3} at{1}".format
        contact_lists = [
            " ".join(format_entry(n, page, *divmod(n, 250)) for n in ids)
            for page, ids in enumerate(ids_per_page)
        ]
        docs_df = documents(
            spark, contact_lists + [make_text(i, 5) for i in range(1000)]
        )
        n_terms = sanitisation.find_disclosing_terms(docs_df).count()
        # A name on only a few lists could co-occur with its address by chance, so not all names reach significance.
        assert 0.7 * n_entries <= n_terms <= n_entries
    small_count, large_count = (df.count() for df in pair_dfs)
    print(f"{pages} lists: {small_count} and {large_count} candidate rows")
    assert large_count <= 6 * small_count and large_count < 10 * 2000


def test_query_counts_and_digests_match_reference(spark, data_dir):
    columns = [*(f"n_{kind}" for kind in PII_RULES), "base_sha256", "spans"]
    actual = collect_by_id(queries.personal_data_findings(spark, data_dir), *columns)
    for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        spans = ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in reference_matches(row["text"])
        )
        assert actual[row["doc_id"]] == (
            *map(spans.count, PII_RULES),
            sha256(spans.encode()).hexdigest(),
            spans,
        )
