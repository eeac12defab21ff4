import string
import tracemalloc

import pyarrow as pa
import pytest

from labelloom.llm.decontamination import (
    ItemIndex,
    SearchSettings,
    find_contained_items,
    drop_contaminated,
    flag_contaminated,
    unsearched_items,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    perturb_text,
    prose,
    word_ngrams,
    with_conflicting_columns,
    split_words,
)


def benchmark(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def split_normalized_words(text):
    return split_words(
        (text or "").lower().translate(dict.fromkeys(map(ord, string.punctuation), " "))
    )


def build_shingles(text, width):
    return set(word_ngrams(split_normalized_words(text), width))


@pytest.mark.parametrize(
    "settings", [SearchSettings(), SearchSettings(percent=50, block_bytes=5000)]
)
def test_contained_items_match_brute_force(spark, settings):
    texts = [
        prose(seed, length)
        for seed, length in enumerate([5, 6, 9, 14, 20, 21, 37, 59, 130, 700])
    ]
    items = list(enumerate([*texts, texts[3], None, "", "two words", "again " * 9]))
    perturbed_texts = [
        perturb_text(text, seed, seed) for text in texts for seed in range(4)
    ]
    halves = [(text[: len(text) // 2], text[len(text) // 2 :]) for text in texts]
    docs = [
        *EDGE_CASE_TEXTS,
        *(
            f"{prose(100 + i, 50 * i)} {text} {prose(200 + i, 300)}"
            for i, text in enumerate(perturbed_texts)
        ),
        *(f"{second} {prose(300, 2000)} {first}" for first, second in halves),
        f"{prose(301, 60_000)} {texts[2].replace(' ', '!! ').replace('k', 'K')}",
    ]
    widths = {
        item_id: min(len(split_normalized_words(item)), 5) for item_id, item in items
    }
    doc_shingles_by_width = {
        width: [build_shingles(text, width) for text in docs]
        for width in set(widths.values())
        if width
    }
    expected = {
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for item_id, item in items
        if widths[item_id] and (item_shingles := build_shingles(item, widths[item_id]))
        for doc_id, doc_shingles in enumerate(doc_shingles_by_width[widths[item_id]])
        if 100 * len(item_shingles & doc_shingles)
        >= settings.percent * len(item_shingles)
    }
    matches_df = find_contained_items(
        documents(spark, enumerate(docs)), benchmark(spark, items), settings
    )
    assert sorted(matches_df.drop("text_hash").collect()) == sorted(expected)
    assert len(expected) > 25 and (len(docs) - 1, 2, 1.0) in expected


def test_item_shorter_than_shingle_requires_full_match(spark):
    # The questions and documents are synthetic.
    items = ["Zyxwick", "grey harp", "who keeps quokkas?", "name the tallest larch"]
    contaminated_texts = [
        f"{prose(i, 200)} “{item.upper()}” {prose(9, 200)}"
        for i, item in enumerate(items)
    ]
    docs_df = documents(
        spark,
        enumerate(
            [
                *contaminated_texts,
                "grey harp",
                "zyxwicks harp grey who keeps name the tallest",
            ]
        ),
    )
    matches_df = find_contained_items(
        docs_df, benchmark(spark, list(enumerate(items)))
    ).drop("text_hash")
    assert sorted(matches_df.collect()) == [
        *((i, i, 1.0) for i in range(4)),
        (4, 1, 1.0),
    ]


def test_scripts_without_spaces_use_character_shingles(spark):
    # The questions and documents are synthetic.
    chinese = "如果一列火车每小时行驶六十公里那么三小时后走了多远"
    items = [
        chinese,
        "このコーヒーはどこで買えますか",
        "แมวของฉันชอบนอนบนหลังคา",
        "熊猫",
        "grey harp",
    ]
    texts = [
        *(f"请回答：{item}谢谢。" for item in items),
        chinese.replace("那么", "，那么")[:-1],
        chinese[::-1],
        "猫熊",
    ]
    matches_df = find_contained_items(
        documents(spark, enumerate(texts)), benchmark(spark, list(enumerate(items)))
    )
    assert sorted(matches_df.drop("text_hash").collect()) == [
        *((i, i, 1.0) for i in range(5)),
        (5, 0, 20 / 21),
    ]


def test_every_item_is_searched_or_reported_as_skipped(spark, caplog):
    rows = list(enumerate([None, "", " \t\v\u3000", "?! + 。", "a", "😀", "字"]))
    matches_df = find_contained_items(documents(spark, rows), benchmark(spark, rows))
    assert sorted(row.item_id for row in matches_df.collect()) == [4, 5, 6]
    assert sorted(
        row.item_id for row in unsearched_items(benchmark(spark, rows)).collect()
    ) == [0, 1, 2, 3]
    assert "4 benchmark items have no words" in caplog.text


def test_rows_with_duplicate_or_null_ids_are_evaluated_independently(spark):
    item, clean_text = prose(1, 14), prose(2, 80)
    text_at_threshold = " ".join(item.split()[:12])
    docs_df = documents(
        spark,
        [
            (1, item),
            (1, item),
            (1, clean_text),
            (None, text_at_threshold),
            (None, clean_text),
            (2, None),
        ],
    )
    items_df = benchmark(spark, [(8, item), (7, item), (7, item), (None, item)])
    assert sorted(
        map(tuple, flag_contaminated(docs_df, items_df).collect()), key=str
    ) == [
        (1, False, [], 0.0),
        (1, True, [7, 8], 1.0),
        (1, True, [7, 8], 1.0),
        (2, False, [], 0.0),
        (None, False, [], 0.0),
        (None, True, [7, 8], 0.8),
    ]
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert {row[:2] for row in clean_df.collect()} == {
        (1, clean_text),
        (None, clean_text),
        (2, None),
    }


def test_finds_very_long_item_among_many_short_documents(spark):
    long_item = prose(1, 300_000)
    docs_df = documents(
        spark, enumerate([long_item, *(prose(seed, 6) for seed in range(20_000))])
    )
    assert [
        row.doc_id
        for row in find_contained_items(
            docs_df, benchmark(spark, [(1, long_item)])
        ).collect()
    ] == [0]


def test_memory_is_bounded_when_items_and_documents_share_prompt():
    prompt = prose(0, 20)
    items = [f"{prompt} {prose(seed, 14)}" for seed in range(1, 2001)]
    index = ItemIndex(pa.array(items), SearchSettings())
    texts = pa.array([*[prompt] * 500, items[7]])
    tracemalloc.start()
    try:
        matches = index.search(texts)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert list(zip(*matches)) == [(500, 7, 1.0)]
    assert peak_bytes < 8 << 20


def test_handles_empty_inputs(spark):
    assert (
        flag_contaminated(
            documents(spark, []), benchmark(spark, [(1, prose(1, 20))])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, prose(1, 20))]), benchmark(spark, [])
        ).count()
        == 1
    )


def test_warns_when_item_matches_many_documents(spark, caplog):
    docs_df = documents(
        spark,
        [(doc_id, f"The {prose(doc_id, 9)}") for doc_id in range(120)]
        + [(120, "clean")],
    )
    assert (
        drop_contaminated(
            docs_df, benchmark(spark, [(7, "The"), (8, prose(3, 9))])
        ).count()
        == 1
    )
    assert "item 7 drops 120 documents" in caplog.text and "item 8" not in caplog.text
