"""Column expressions for splitting text into words and reducing sliding windows over them."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgercast.llm.frames import let


def word_pattern(separators: str) -> str:
    """Build a regex that matches a run of characters other than the ASCII ``separators``.

    Separators are listed individually so that Java uses a lookup table. Ranges are tested sequentially, which is
    five times slower.
    """
    return "[^" + "".join(rf"\x{ord(char):02X}" for char in separators) + "]+"


def sliding_reduce(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window of ``width`` elements. The array must have at least ``width`` elements.

    Each step doubles the covered width, which is twice as fast as slicing out every window.
    """

    def combine_shifted(array: Column, step: int) -> Column:
        return F.zip_with(
            F.slice(array, 1, F.size(array) - step),
            F.slice(array, step + 1, F.size(array)),
            combine,
        )

    covered = 1
    while step := min(covered, width - covered):
        values = let(values, partial(combine_shifted, step=step))
        covered = covered + step
    return values
