"""Finding benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each run of ``gram`` words is hashed, and every window of ``window`` words keeps its smallest hash as a fingerprint.
Neighbouring windows mostly keep the same one, so a text has far fewer fingerprints than words. A window that a
document shares with a benchmark item gives both the same fingerprint at the same offset, so none can be missed.
Matching fingerprints are extended to their whole windows and compared word for word, so none is found by chance.

Only built-in functions are used. While the benchmark is small enough to broadcast, no text is shuffled.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.llm.frames import (
    lookup_join,
    row_key,
    materialize,
    text_or_empty,
    exclude_keys,
)
from ledgercast.llm.words import sliding_reduce, word_pattern

WINDOW_WORDS = 10
NGRAM_WORDS = 5
# A word is made of letters, digits and everything beyond ASCII.
_WORD_PATTERN = word_pattern(
    "".join(sign for sign in map(chr, range(128)) if not sign.isalnum())
)
_POSITION_BITS = 32
# Broadcasting the benchmark's fingerprints saves a shuffle of the corpus, so it is done up to some 15 million words.
_BROADCAST_LIMIT_FACTOR = 8


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = NGRAM_WORDS,
) -> DataFrame:
    """Per row ``doc_id``, ``n_words``, ``hit_words`` and ``item_ids``, both ascending and empty for a clean text.

    ``hit_words`` are the positions, from 0, of the words inside any occurrence of a window of an item of
    ``benchmark`` (``item_id``, ``text``). An item with fewer words than a window is one window, and one without
    words has none. Items with the same id count as one; an item without an id causes hits but is not listed.
    Every document row is judged by its own text, whatever its id.
    """
    covered = F.transform(
        F.collect_set(F.struct("start", "length")),
        lambda hit: _position_range(hit.start, hit.length),
    )
    found = (
        _find_window_matches(docs, benchmark, window, gram)
        .groupBy("key")
        .agg(
            _sorted_union(covered).alias("hit_words"),
            _sorted_union(F.collect_set("item_ids")).alias("item_ids"),
        )
    )
    n_words = F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("long")
    counted = docs.select(row_key().alias("key"), n_words.alias("n_words"))
    lists = (
        F.coalesce(name, F.array()).alias(name) for name in ("hit_words", "item_ids")
    )
    return counted.join(found, "key", "left").select("key.doc_id", "n_words", *lists)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = NGRAM_WORDS,
) -> DataFrame:
    """The documents in which ``find_contamination`` finds no hit."""
    return exclude_keys(
        docs,
        row_key(),
        _find_window_matches(docs, benchmark, window, gram).select("key").distinct(),
    )


def _find_window_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> DataFrame:
    """A row for each occurrence of a benchmark window: ``key``, ``start``, ``length`` and ``item_ids``."""
    windows = materialize(
        _build_benchmark_windows(benchmark, window, gram), "benchmark-windows"
    )
    probes = materialize(
        windows.select("fingerprint", "offset", "length").distinct(),
        "benchmark-offsets",
    )
    # Short items are shorter windows, and documents are winnowed once for each of these at most ``window`` lengths.
    lengths = probes.select(F.collect_set("length")).first()[0] or [window]
    marks = F.concat(*(_winnow(F.col("words"), length, gram) for length in lengths))

    position = _unpack_position(F.col("mark"))
    first = F.greatest(position - window, F.lit(0))
    fingerprints = (
        docs.select(row_key().alias("key"), _words().alias("words"))
        .withColumn("marks", marks)
        .select("key", "words", F.explode_outer("marks").alias("mark"))
        .select(
            "key",
            _unpack_fingerprint(F.col("mark")).alias("fingerprint"),
            position.alias("position"),
            first.alias("first"),
            F.slice("words", first + 1, 2 * window).alias("nearby"),
        )
    )
    start = F.greatest(F.col("position") - F.col("offset"), F.lit(0))
    passage = F.array_join(
        F.slice("nearby", start - F.col("first") + 1, F.col("length")), " "
    )
    wanted = materialize(
        probes.select("fingerprint").distinct(), "benchmark-fingerprints"
    )
    matched = materialize(
        lookup_join(
            fingerprints,
            wanted,
            ["fingerprint"],
            "key",
            allowance=_BROADCAST_LIMIT_FACTOR,
        ),
        "matches",
    )
    extended = lookup_join(matched, probes, ["fingerprint"], "key")
    candidates = extended.select("key", start.alias("start"), passage.alias("passage"))
    return lookup_join(
        candidates, windows.select("passage", "length", "item_ids"), ["passage"], "key"
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    """Each distinct window with its items, its fingerprint and the fingerprint's offset in it."""
    items = benchmark.select("item_id", _words().alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    windows = (
        items.select(
            "item_id",
            F.explode(
                F.transform(starts, lambda at: F.slice("words", at, window))
            ).alias("words"),
        )
        .filter(F.size("words") > 0)
        .groupBy("words")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )
    longest_first = (
        F.when(F.size("words") >= size, _positional_hashes(F.col("words"), size))
        for size in range(gram, 0, -1)
    )
    mark = F.array_min(F.coalesce(*longest_first))
    return windows.select(
        F.array_join("words", " ").alias("passage"),
        F.size("words").alias("length"),
        "item_ids",
        _unpack_fingerprint(mark).alias("fingerprint"),
        _unpack_position(mark).alias("offset"),
    )


def _words() -> Column:
    """Only A-Z are put in lower case. For ASCII text the much faster ``lower`` does just that."""
    text = text_or_empty()
    any_text = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        any_text
    )
    return F.regexp_extract_all(lowered, F.lit(_WORD_PATTERN), 0)


def _positional_hashes(words: Column, gram: int) -> Column:
    """Each gram's hash and position in one number, so that the smallest is the leftmost of the smallest hashes."""
    word_hashes = F.transform(words, lambda word: F.xxhash64(word))
    hashes = sliding_reduce(
        word_hashes, gram, lambda left, right: F.xxhash64(left, right)
    )
    return F.transform(
        hashes, lambda value, at: F.shiftleft(value, _POSITION_BITS).bitwiseOR(at)
    )


def _winnow(words: Column, length: int, gram: int) -> Column:
    """The distinct marks that are the smallest in some window of ``length`` words."""
    gram = min(gram, length)
    minima = sliding_reduce(
        _positional_hashes(words, gram),
        length - gram + 1,
        lambda left, right: F.least(left, right),
    )
    return F.when(F.size(words) >= length, F.array_distinct(minima)).otherwise(
        F.array()
    )


def _unpack_fingerprint(mark: Column) -> Column:
    return F.shiftright(mark, _POSITION_BITS)


def _unpack_position(mark: Column) -> Column:
    return mark.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")


def _position_range(start: Column, count: Column) -> Column:
    return F.sequence(start, start + count - 1)


def _sorted_union(lists: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(lists)))
