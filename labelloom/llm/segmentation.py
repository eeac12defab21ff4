"""Word segmentation of concatenated names, using the Viterbi algorithm and a corpus-wide unigram model.

The model is a table with one row per word and no frequency cutoff. Names are hash-partitioned into blocks of bounded
size, and a join fetches only the words that occur in a block's names, so even the most frequent substring is looked up
once per block. Word length is unlimited: long words use their prefix as the join key.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelloom.functions.arrays import array_literal
from labelloom.llm.expressions import find_matches
from labelloom.llm.steps import checkpoint_rows

LETTERS = r"[\p{L}\p{M}]+"
MAX_KEY_LENGTH = 16
LETTER_COST = math.log(10)
ASSUMED_WORD_FREQUENCY = 1e-4


class Lexicon(NamedTuple):
    """A table of (word, cost), where a cost is a negative log-probability, and the cost of a word seen once."""

    costs: DataFrame
    rarest_cost: float


class Segmenter:
    """Viterbi segmenter over one block's subset of the lexicon. Each letter makes an unknown word 10x less likely."""

    def __init__(self, costs: Mapping[str, float], rarest_cost: float):
        self.costs, self.rarest_cost = costs, rarest_cost
        self._long_lengths = defaultdict(set)
        for word in (word for word in costs if len(word) > MAX_KEY_LENGTH):
            self._long_lengths[word[-MAX_KEY_LENGTH:]].add(len(word))

    def cost(self, word: str) -> float:
        """Return the negative log-probability of a word."""
        return self.costs.get(word, self.rarest_cost + len(word) * LETTER_COST)

    def split(self, letters: str) -> list[str]:
        """Return the minimum-cost segmentation of a run of lowercase letters. Ties prefer the longer last word."""
        # An unknown word's cost grows by a constant per letter, so only its lowest-cost start needs tracking.
        best, best_unknown = [(0.0, 0)], (math.inf, 0)
        for end in range(1, len(letters) + 1):
            path_cost, start = min(
                best_unknown, (best[-1][0] + self.rarest_cost, end - 1)
            )
            best_unknown = path_cost + LETTER_COST, start
            lengths = (
                *range(1, MAX_KEY_LENGTH + 1),
                *self._long_lengths.get(letters[end - MAX_KEY_LENGTH : end], ()),
            )
            starts = (end - length for length in lengths if length <= end)
            best.append(
                min(
                    best_unknown,
                    *(
                        (best[i][0] + self.costs.get(letters[i:end], math.inf), i)
                        for i in starts
                    )
                )
            )
        words, end = [], len(letters)
        while end:
            words.append(letters[best[end][1] : end])
            end = best[end][1]
        return words[::-1]


def letter_runs(name: Column) -> Column:
    """Extract the lowercased runs of letters from a name, treating every non-letter as a word separator."""
    return find_matches(F.lower(name), LETTERS)


def fit_lexicon(texts: DataFrame, assumed_words: Sequence[str] = ()) -> Lexicon:
    """Fit a unigram lexicon by counting the words (runs of letters) in the `text` column, ignoring nulls.

    The lowercase `assumed_words` are always included, with a frequency of at least `ASSUMED_WORD_FREQUENCY`.
    """
    assumed_array = array_literal(assumed_words, "string")
    words = texts.select(F.explode(find_matches(F.col("text"), LETTERS)).alias("word"))
    words = words.union(
        texts.sparkSession.range(1, numPartitions=1).select(F.explode(assumed_array))
    )
    counts = checkpoint_rows(words.groupBy(F.lower("word").alias("word")).count())
    total = max(counts.agg(F.sum("count")).first()[0] or 0, 1 / ASSUMED_WORD_FREQUENCY)
    adjusted_count = F.greatest(
        "count",
        F.when(F.col("word").isin(*assumed_words), total * ASSUMED_WORD_FREQUENCY),
    )
    return Lexicon(
        counts.select("word", F.log(total / adjusted_count).alias("cost")),
        math.log(total),
    )


def segment(
    runs: DataFrame, lexicon: Lexicon, block_letters: int = 1 << 15
) -> DataFrame:
    """Segment each distinct non-null `letters` value into its most likely `words`, as (word, known) structs.

    `block_letters` is the approximate number of letters a task processes at a time; it does not affect the result.
    """
    distinct_runs = checkpoint_rows(runs.select("letters").dropna().distinct())
    n_blocks = (
        distinct_runs.agg(F.sum(F.length("letters"))).first()[0] or 0
    ) // block_letters + 1
    blocks = distinct_runs.withColumn(
        "block", F.pmod(F.xxhash64("letters"), F.lit(n_blocks))
    ).groupBy("block")
    keyed_costs = lexicon.costs.withColumn(
        "key", F.substring("word", 1, MAX_KEY_LENGTH)
    )
    candidates = blocks.applyInArrow(
        _candidate_keys, "block long, key string, room long"
    ).join(keyed_costs, "key")
    candidates = candidates.filter("length(word) <= room").select(
        "block", "word", "cost"
    )
    rarest_cost = lexicon.rarest_cost

    def segment_block(block: pa.Table, block_lexicon: pa.Table) -> pa.Table:
        costs = dict(
            zip(block_lexicon["word"].to_pylist(), block_lexicon["cost"].to_pylist())
        )
        segmentations = map(
            Segmenter(costs, rarest_cost).split, block["letters"].to_pylist()
        )
        words = [
            [(word, word in costs) for word in segmentation]
            for segmentation in segmentations
        ]
        word_type = pa.struct([("word", pa.string()), ("known", pa.bool_())])
        return pa.table(
            {"letters": block["letters"], "words": pa.array(words, pa.list_(word_type))}
        )

    schema = "letters string, words array<struct<word: string, known: boolean>>"
    return blocks.cogroup(candidates.groupBy("block")).applyInArrow(
        segment_block, schema
    )


def _candidate_keys(block: pa.Table) -> pa.Table:
    """Return each distinct substring of up to `MAX_KEY_LENGTH` letters as a join key.

    `room` is the maximum length of a word that starts with the key and still fits in one of the block's runs.
    """
    max_lengths = {}
    for letters in block["letters"].to_pylist():
        for start in range(len(letters)):
            for key in (
                letters[start:end]
                for end in range(
                    start + 1, min(start + MAX_KEY_LENGTH, len(letters)) + 1
                )
            ):
                max_lengths[key] = max(max_lengths.get(key, 0), len(letters) - start)
    keys = pa.array(max_lengths, pa.string())
    lengths = pa.array(max_lengths.values(), pa.int64())
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(max_lengths)),
            "key": keys,
            "room": lengths,
        }
    )
