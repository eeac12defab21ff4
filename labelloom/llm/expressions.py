"""Column expressions that the operators written in SQL functions alone have in common."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from labelloom.functions.arrays import let

WORD = r"[^\x20\x09-\x0D]+"
TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"


def text_or_empty(text: Column) -> Column:
    """A text in which null counts as empty."""
    return F.coalesce(text.cast("string"), F.lit(""))


def find_matches(text: Column, pattern: str) -> Column:
    """The leftmost matches of a pattern that do not overlap."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def terms(text: Column) -> Column:
    """The runs of letters and digits, in any script."""
    return find_matches(text, TERM_CHARACTER + "+")


def zip_with_offset(
    values: Column, distance: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Each element combined with the one `distance` places on, as far as there is one. `values` should be bound."""
    count = F.greatest(F.size(values) - distance, F.lit(0))
    return F.zip_with(
        F.slice(values, 1, count), F.slice(values, distance + 1, count), combine
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running totals of an array under an associative operation, in n log n steps; appending takes n * n."""

    def widen(totals: Column, level: Column) -> Column:
        reach = F.pow(F.lit(2), level).cast("int")
        return F.transform(
            totals,
            lambda total, at: F.when(at < reach, total).otherwise(
                combine(F.get(totals, at - reach), total)
            ),
        )

    def levels(bound: Column) -> Column:
        return F.sequence(
            F.lit(0), F.floor(F.log2(F.greatest(F.size(bound), F.lit(1))))
        )

    return let(values, lambda bound: F.aggregate(levels(bound), bound, widen))
