import random
import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quaybook.llm import queries
from quaybook.llm.decontamination import LeakThresholds, lcs_length, find_leaks
from quaybook.llm.latent import split_passages, fit_latent_space
from quaybook.llm.words import terms
from tests.llm.support import collect_by_id, documents, replace_words, make_text

BENCHMARK_ITEMS = [make_text(seed, 12 + seed) for seed in range(50)]


def make_benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string, answer string")


def collect_leaks(df):
    return {
        doc_id: [leak.item_id for leak in leaks]
        for doc_id, leaks in collect_by_id(df, "leaks").items()
        if leaks
    }


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 4), max_size=70), st.lists(st.integers(0, 5), max_size=70)
)
def test_bit_parallel_lcs_matches_dynamic_programming(left, right):
    row = [0] * (len(right) + 1)
    for left_token in left:
        prev_row = list(row)
        for i, right_token in enumerate(right):
            row[i + 1] = (
                prev_row[i] + 1
                if left_token == right_token
                else max(row[i], prev_row[i + 1])
            )
    assert lcs_length(left, right) == row[-1]


@pytest.mark.parametrize("tuning", [{}, {"rank": 48, "shard_bytes": 4000}])
def test_flags_copies_and_paraphrases_but_not_clean_documents(spark, tuning):
    def pad_passage(seed, passage):
        return f"{make_text(1000 + seed, seed * 3)} {passage} {make_text(2000 + seed, seed % 7 * 20)}"

    copies = [
        pad_passage(seed, item.upper().replace(" ", "!! ") if seed % 2 else item)
        for seed, item in enumerate(BENCHMARK_ITEMS)
    ]
    paraphrases = [
        pad_passage(seed, replace_words(item, seed, len(item.split()) // 5))
        for seed, item in enumerate(BENCHMARK_ITEMS)
    ]
    reversed_texts = [
        pad_passage(seed, " ".join(reversed(item.split())))
        for seed, item in enumerate(BENCHMARK_ITEMS)
    ]
    texts = [
        *copies,
        *paraphrases,
        f"{make_text(999, 60_000)} {BENCHMARK_ITEMS[3]}—{BENCHMARK_ITEMS[9]}",
        *reversed_texts,
        "",
        None,
    ]
    items = [
        (i, item, None) for i, item in enumerate([*BENCHMARK_ITEMS, "ba ke", "", None])
    ]
    actual = collect_leaks(
        find_leaks(
            documents(spark, texts), make_benchmark(spark, items + items[:1]), **tuning
        )
    )
    assert actual == {doc_id: [doc_id % 50] for doc_id in range(100)} | {100: [3, 9]}


def test_loose_paraphrase_is_flagged_only_with_answer(spark):
    question = make_text(7, 40).split()
    paraphrase = " ".join(question[:26] + make_text(8, 14).split())
    items = make_benchmark(spark, [(1, " ".join(question), "Forty-two apples")])
    texts = [
        f"{paraphrase} forty two APPLES",
        f"{paraphrase} forty pears",
        " ".join(question),
    ]
    assert collect_leaks(find_leaks(documents(spark, texts), items)) == {0: [1], 2: [1]}


def test_short_item_is_flagged_only_if_rare_and_contiguous(spark):
    items = make_benchmark(
        spark, [(1, "Who founded Quelmora harbour?", None), (2, "ba ke", None)]
    )
    texts = [
        f"{make_text(1, 300)} who founded quelmora harbour {make_text(2, 9)}",
        "who founded old Quelmora harbour",
    ]
    texts += [f"{make_text(seed, 500)} ba ke" for seed in range(20)]
    assert collect_leaks(find_leaks(documents(spark, texts), items)) == {0: [1]}


@pytest.mark.parametrize("clean_texts", [200, 40_000])
def test_detects_short_item_regardless_of_corpus_size(spark, clean_texts):
    item = ["which", "river", "feeds", "town"]
    # Each of the item's words appears in 1 in 40 passages at both corpus sizes.
    common_words = item + [f"word{i}" for i in range(36)]
    clean = [
        f"{make_text(seed, 15)} {common_words[seed % 40]}"
        for seed in range(clean_texts)
    ]
    texts = [
        f"{make_text(-1, 5)} {' '.join(item)} {make_text(-2, 5)}",
        *clean,
        *[make_text(-3, 16)] * 150,
    ]
    assert collect_leaks(
        find_leaks(
            documents(spark, texts), make_benchmark(spark, [(1, " ".join(item), None)])
        )
    ) == {0: [1]}


@pytest.mark.parametrize("clean_texts", [0, 100, 3000])
def test_detects_short_item_regardless_of_leak_frequency(spark, clean_texts):
    items = {
        1: "Who founded Quelmora?",
        2: "Define zorblax",
        3: "ba ke li",
        4: "Vandrim",
    }
    leaked_ids = [1] * 30 + [2] * 2
    texts = [
        f"{make_text(i, 40)} {items[item_id]} ba ke li Vandrim {make_text(-i, 40)}"
        for i, item_id in enumerate(leaked_ids)
    ]
    texts += [
        "Quelmora founded who",
        *(f"who {make_text(100 + i, 200)}" for i in range(clean_texts)),
    ]
    result = find_leaks(
        documents(spark, texts),
        make_benchmark(spark, [(*item, None) for item in items.items()]),
    )

    doc_leaks = collect_by_id(result, "leaks").items()
    actual = {
        doc_id: [(leak.item_id, leak.cosine, leak.has_answer) for leak in leaks]
        for doc_id, leaks in doc_leaks
    }
    assert actual == dict.fromkeys(range(len(texts)), []) | {
        i: [(item_id, 1, False)] for i, item_id in enumerate(leaked_ids)
    }


def test_detects_standalone_and_embedded_items_in_unsegmented_scripts(spark, data_dir):
    chinese = "一艘货船每小时航行十八海里，从甲港到乙港需要七个小时，两港相距多少海里？"
    items = [
        chinese,
        "日本で一番高い山は何ですか",
        "เมืองหลวงของประเทศไทยคืออะไร",
        "谁建了港",
    ]
    texts = [*items, *(f"老师今天问我们{item}大家都不会" for item in items)]
    texts += [
        chinese.replace("，", ", ").replace("十八", "二十"),
        f"ครูถามว่า{items[2]}แต่ไม่มีใครรู้",
    ]
    texts += [chinese[::-1], "货船从甲港出发了。", "日本の山は高いです", "港建了谁"]
    injected_docs = documents(spark, [(-1 - i, text) for i, text in enumerate(texts)])
    corpus = spark.read.parquet(f"{data_dir}/documents.parquet").union(injected_docs)
    actual = collect_leaks(
        find_leaks(
            corpus, make_benchmark(spark, [(*item, None) for item in enumerate(items)])
        )
    )
    assert actual == {
        -1 - i: [item_id] for i, item_id in enumerate([0, 1, 2, 3, 0, 1, 2, 3, 0, 2])
    }


def sample_zipf_words(
    rng, count, cum_weights=tuple(accumulate(1 / rank for rank in range(1, 60_001)))
):
    """Sample words from a Zipf distribution to mimic natural-language frequencies."""
    return [
        f"w{rank}"
        for rank in rng.choices(
            range(len(cum_weights)), cum_weights=cum_weights, k=count
        )
    ]


@pytest.mark.parametrize("size", [200, 14_000])
def test_scans_corpus_four_times_with_high_recall_at_any_benchmark_size(spark, size):
    rng, texts = random.Random(0), []
    items = [sample_zipf_words(rng, rng.randint(10, 40)) for _ in range(size)]
    for i, item in enumerate(items[:200] * 2):
        paraphrase = [
            sample_zipf_words(rng, 1)[0] if rng.random() < i % 4 / 10 else word
            for word in item
        ]
        texts.append(
            [
                *sample_zipf_words(rng, rng.randrange(80)),
                *paraphrase,
                f"answer{i % 200}",
                *sample_zipf_words(rng, 30),
            ]
        )
    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items[:200])
        if lcs_length(item, text)
        >= max(8, len(item) * (0.5 if f"answer{item_id}" in text else 0.8))
    }
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = documents(spark, [" ".join(text) for text in texts])
    benchmark = make_benchmark(
        spark,
        [
            (item_id, " ".join(item), f"answer{item_id}")
            for item_id, item in enumerate(items)
        ],
    )
    result = find_leaks(
        docs.mapInArrow(count_rows, docs.schema), benchmark, shard_bytes=1 << 19
    )
    actual = {
        (doc_id, item_id)
        for doc_id, item_ids in collect_leaks(result).items()
        for item_id in item_ids
    }

    print(f"{size} items: {len(actual & expected)} of {len(expected)} found")
    assert actual <= expected and len(actual) >= 0.95 * len(expected)
    assert {(doc_id, doc_id % 200) for doc_id in range(0, 400, 4)} <= actual
    assert rows_read.value == 4 * len(texts)


def test_detects_all_13_gram_overlaps_and_ignores_shorter_ones(spark):
    def get_ngrams(words):
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    rng, texts = random.Random(1), []
    items = [sample_zipf_words(rng, rng.randint(80, 300)) for _ in range(100)] + [
        ["la"] * 90
    ]
    for i, item in enumerate(items * 4):
        length = (13, 12, 20, 13)[i // len(items)]
        start = rng.choice([0, len(item) - length, rng.randrange(len(item) - length)])
        texts.append(
            [
                *sample_zipf_words(rng, i % 3 * 25),
                *item[start : start + length],
                *sample_zipf_words(rng, i % 2 * 30),
            ]
        )
    texts += [items[0][:7], items[0][7:14], items[1][:13][::-1], ["la"] * 20_000]
    item_ngrams = [get_ngrams(item) for item in items]
    expected = {
        i: [j for j, ngrams in enumerate(item_ngrams) if ngrams & doc_ngrams]
        for i, doc_ngrams in enumerate(map(get_ngrams, texts))
    }

    benchmark = make_benchmark(
        spark, [(item_id, " ".join(item), None) for item_id, item in enumerate(items)]
    )
    actual = collect_leaks(
        find_leaks(documents(spark, [" ".join(text) for text in texts]), benchmark)
    )
    assert (
        actual
        == {doc_id: item_ids for doc_id, item_ids in expected.items() if item_ids}
        and len(actual) > 300
    )


def test_partial_quote_is_flagged_only_with_nearby_answer(spark):
    instruction = make_text(1, 15)
    items = make_benchmark(
        spark,
        [(i, f"{instruction} {make_text(10 + i, 60)}", f"answer{i}") for i in range(5)],
    )
    docs = documents(
        spark,
        [
            instruction,
            f"{instruction} answer3",
            f"{instruction} {make_text(2, 900)} answer1",
        ],
    )
    assert collect_leaks(find_leaks(docs, items)) == {1: [3]}
    assert collect_leaks(find_leaks(docs, items, LeakThresholds(quote_words=16))) == {}


def test_query_breaks_overlap_ties_by_highest_item_id(spark, tmp_path):
    text = f"{BENCHMARK_ITEMS[2]} {BENCHMARK_ITEMS[1]} {replace_words(BENCHMARK_ITEMS[30], 0, 1)}"
    documents(spark, [text]).write.parquet(f"{tmp_path}/documents.parquet")
    items = make_benchmark(
        spark, [(i, BENCHMARK_ITEMS[i], None) for i in (1, 2, 30)]
    ).withColumn("leaks", F.lit("mine"))
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    assert collect_by_id(
        queries.benchmark_leaks(spark, str(tmp_path)), "n_items", "item_id", "overlap"
    ) == {0: (3, 2, 1)}


def test_short_item_of_common_words_is_flagged_if_contiguous_with_answer(spark):
    items = make_benchmark(
        spark,
        [
            (99, "ba ke li?", "forty two"),
            *((i, item, None) for i, item in enumerate(BENCHMARK_ITEMS)),
        ],
    )
    distractors = [" ".join(reversed(item.split())) for item in BENCHMARK_ITEMS[:20]]
    texts = [
        f"{distractor} Ba ke li? Forty-two. {distractor}" for distractor in distractors
    ]
    texts += [
        "ba ke li forty three",
        "ba ke old li forty two",
        "forty two ba ke",
        "li forty two",
    ]
    texts += [make_text(100 + seed, 500) for seed in range(40)]
    assert collect_leaks(find_leaks(documents(spark, texts), items)) == {
        doc_id: [99] for doc_id in range(20)
    }


def test_empty_benchmark_flags_no_documents(spark):
    for rows in ([], [(1, None, None), (None, "?!", None)]):
        assert collect_by_id(
            find_leaks(
                documents(spark, BENCHMARK_ITEMS[:1]), make_benchmark(spark, rows)
            ),
            "contaminated",
        ) == {0: False}


def test_randomized_svd_approximates_exact_svd(spark):
    topics = [[f"t{topic}w{word}" for word in range(12)] for topic in range(6)]
    rng = np.random.default_rng(0)
    texts = [" ".join(rng.choice(topics[i % 6], 32)) for i in range(300)]
    words = terms(pa.array(texts))
    space = fit_latent_space(documents(spark, texts), documents(spark, texts), rank=6)
    passages = split_passages(space.vocabulary.numbers(words.hashes), words.bounds)
    matrix = (
        np.array([np.bincount(row, minlength=len(space.idf)) for row in passages.terms])
        * space.idf
    )
    assert np.sum(space.embed(passages) ** 2) > 0.85 * np.sum(
        np.linalg.svd(matrix).S[:6] ** 2
    )


def test_query_flags_exactly_the_documents_containing_a_benchmark_item(spark, data_dir):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(text)
        for text in pq.read_table(f"{data_dir}/benchmark.parquet")["text"].to_pylist()
    ]
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert (
        any(expected.values())
        and collect_by_id(queries.benchmark_leaks(spark, data_dir), "contaminated")
        == expected
    )
