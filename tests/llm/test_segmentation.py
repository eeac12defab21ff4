import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from labelloom.llm.segmentation import Segmenter, fit_lexicon, segment


def collect_segmentations(spark, strings, lexicon, **options):
    segmented_df = segment(
        spark.createDataFrame([(string,) for string in strings], "letters string"),
        lexicon,
        **options,
    )
    return {
        row.letters: [tuple(word) for word in row.words]
        for row in segmented_df.collect()
    }


def test_viterbi_finds_minimum_cost_segmentation():
    rng = random.Random(0)
    words = ["".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(30)]
    segmenter = Segmenter(
        {word: math.log(15_000 / rng.randint(1, 999)) for word in words},
        math.log(15_000),
    )
    for string in ("".join(rng.choices("abcd", k=9)) for _ in range(40)):
        candidates = (
            (0, *split_points, 9)
            for count in range(9)
            for split_points in itertools.combinations(range(1, 9), count)
        )
        min_cost = min(
            sum(segmenter.cost(string[a:b]) for a, b in itertools.pairwise(bounds))
            for bounds in candidates
        )
        assert "".join(segmenter.split(string)) == string
        assert sum(map(segmenter.cost, segmenter.split(string))) == pytest.approx(
            min_cost
        )


@pytest.mark.parametrize("block_letters", [40, 1 << 15])
def test_blockwise_segmentation_matches_full_lexicon_reference(spark, block_letters):
    rng = random.Random(1)
    words = [
        "".join(rng.choices("abcé", [8, 4, 2, 1], k=rng.randint(2, 6)))
        for _ in range(20_000)
    ]
    corpus_df = spark.createDataFrame(
        [(", ".join(words).upper(),), (None,), ("",)], "text string"
    )
    reference = Segmenter(
        {word: math.log(20_000 / count) for word, count in Counter(words).items()},
        math.log(20_000),
    )
    strings = [
        "",
        *("".join(rng.choices("abcéz", k=rng.randint(1, 40))) for _ in range(60)),
    ]
    results = collect_segmentations(
        spark,
        [*strings, *strings, None],
        fit_lexicon(corpus_df),
        block_letters=block_letters,
    )
    assert results.keys() == set(strings)
    for string, segments in results.items():
        assert "".join(word for word, _ in segments) == string
        assert all(
            in_lexicon == (word in reference.costs) for word, in_lexicon in segments
        )
        assert sum(reference.cost(word) for word, _ in segments) == pytest.approx(
            sum(map(reference.cost, reference.split(string)))
        )


def test_large_lexicon_retains_rare_words(spark):
    word_col = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    common_words_df = spark.range(300_000).select(
        F.concat_ws(" ", word_col, word_col).alias("text")
    )
    lexicon = fit_lexicon(
        common_words_df.union(spark.createDataFrame([("Zoo story",)], "text string")),
        ["quux"],
    )
    assert lexicon.costs.count() == 300_003
    assert collect_segmentations(spark, ["zoostory", "storyquux", "ww"], lexicon) == {
        "zoostory": [("zoo", True), ("story", True)],
        "storyquux": [("story", True), ("quux", True)],
        "ww": [("ww", False)],
    }


def test_long_words_are_not_split(spark):
    long_words = [
        "donaudampfschifffahrtsgesellschaft",
        "donaudampfschifffahrtsmuseum",
        "ab" * 300,
    ]
    lexicon = fit_lexicon(
        spark.createDataFrame([(" ".join([*long_words, "donau die"]),)], "text string")
    )
    assert collect_segmentations(
        spark, [f"die{long_words[0]}", long_words[2] + long_words[1], "q" * 70], lexicon
    ) == {
        f"die{long_words[0]}": [("die", True), (long_words[0], True)],
        long_words[2] + long_words[1]: [(long_words[2], True), (long_words[1], True)],
        "q" * 70: [("q" * 70, False)],
    }
