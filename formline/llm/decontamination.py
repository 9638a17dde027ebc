"""Finding benchmark text in training documents by winnowing, in built-in functions alone.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every run of k words and keeps the smallest
hash of every w in a row. Two texts that share w + k - 1 words then keep the same hash at the same
place within them. So only the kept hashes, the fingerprints, have to be joined.

A window is ``window_words`` consecutive words of a benchmark item, or the whole of a shorter item.
Each window is anchored at its fingerprint. Where a document has that fingerprint, the hit is
extended to both sides as far as the window reaches and compared word for word. Hashes only choose
where to look: no occurrence is missed, and none is reported falsely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from formline.llm.frames import (
    ascii_lower,
    prepare_text_join,
    let,
    text_or_empty,
    exclude_documents,
)
from formline.operators.relational import union_all
from formline.operators.skew import broadcast_if_small, adaptive_skew_join
from formline.sources.storage import materialize

# Runs of anything but ASCII punctuation, symbols, spaces and controls, once A to Z are lowered.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
GRAM_WORDS = 5

_POSITION_MASK = 2**31 - 1


def _tokenize() -> Column:
    return regexp_extract_all(ascii_lower(text_or_empty()), lit(WORD), 0)


def _starts(items: Column, width: Column | int) -> Column:
    """The positions, from 1, at which ``width`` consecutive items begin."""
    last = size(items) - width + 1
    return when(last >= 1, sequence(lit(1), last)).otherwise(array().cast("array<int>"))


def winnow_fingerprints(words: Column, gram: int, width: Column | int) -> Column:
    """The ``position`` and ``hash`` of each ``gram`` words that are least among ``width`` in a row.

    ``words`` should be a plain column or lambda variable, since it is read once per word.
    """

    def least_of(hashes: Column) -> Column:
        # With the position in a hash's low bits, a minimum tells where it is, leftmost on a tie.
        ranks = transform(
            hashes, lambda h, i: h.bitwiseAND(~_POSITION_MASK).bitwiseOR(i)
        )
        minima = let(
            ranks,
            lambda r: transform(
                _starts(r, width), lambda i: array_min(F.slice(r, i, width))
            ),
        )

        def chosen(rank: Column) -> Column:
            index = rank.bitwiseAND(_POSITION_MASK).cast("int")
            return struct((index + 1).alias("position"), hashes[index].alias("hash"))

        return transform(array_distinct(minima), chosen)

    hashes = transform(
        _starts(words, gram), lambda i: xxhash64(F.slice(words, i, gram))
    )
    return let(hashes, least_of)


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    def windows(words: Column) -> Column:
        width = greatest(least(size(words), lit(window_words)), lit(1))
        return transform(_starts(words, width), lambda i: F.slice(words, i, width))

    item_id = col("item_id").cast("string")
    cut = benchmark.select(item_id, explode(let(_tokenize(), windows)).alias("words"))
    return materialize(cut.withColumn("length", size("words")).distinct())


def _choose_ngram_schemes(
    windows: DataFrame, window_words: int, gram_words: int
) -> list[tuple[int, range]]:
    """The gram size for each range of window lengths. Windows under a gram need a smaller one."""
    is_short = col("length") < gram_words
    shortest, shortest_full = windows.agg(
        F.min(when(is_short, col("length"))), F.min(when(~is_short, col("length")))
    ).first()
    schemes = [(gram_words, range(shortest_full or window_words, window_words + 1))]
    return schemes + ([(shortest, range(shortest, gram_words))] if shortest else [])


def _build_fingerprint_index(
    windows: DataFrame, schemes: list[tuple[int, range]]
) -> DataFrame:
    """Per fingerprint ``hash``, the ``reaches``: how far before it windows start, and how long."""
    anchored = union_all(
        windows.filter(col("length").between(lengths[0], lengths[-1])).select(
            "length",
            inline(winnow_fingerprints(col("words"), gram, col("length") - gram + 1)),
        )
        for gram, lengths in schemes
    )
    reach = struct((col("position") - 1).alias("before"), "length")
    return materialize(
        anchored.groupBy("hash").agg(collect_set(reach).alias("reaches"))
    )


def _find_candidates(
    texts: DataFrame, anchors: DataFrame, schemes: list[tuple[int, range]]
) -> DataFrame:
    """Per ``doc``: ``n_words``, and the ``places`` to which its fingerprint hits extend."""

    def winnow(words: Column) -> Column:
        # The minimum of a wide window is also that of a narrow one inside it, so winnowing for
        # the shortest length of a range serves all of them.
        kept = [
            winnow_fingerprints(words, gram, lengths[0] - gram + 1)
            for gram, lengths in schemes
        ]
        return struct(size(words).alias("n_words"), concat(*kept).alias("prints"))

    def extend(reach: Column) -> Column:
        start = col("position") - reach.before
        return struct(start.alias("start"), reach.length.alias("length"))

    prints = (
        texts.select("doc", inline(transform(array(_tokenize()), winnow)))
        .select("doc", "n_words", posexplode_outer("prints").alias("number", "print"))
        .select("doc", "n_words", "number", "print.*")
    )
    anchors = broadcast_if_small(anchors, 32 * size("reaches"))
    # A document's first row goes on even without a hit, to carry its number of words.
    hits = adaptive_skew_join(prints, anchors, ["hash"], "left").filter(
        col("reaches").isNotNull() | (zeroifnull("number") == 0)
    )
    places = hits.select("doc", "n_words", inline_outer(transform("reaches", extend)))
    fits = col("start").between(1, col("n_words") - col("length") + 1)
    inside = collect_set(when(fits, struct("start", "length")))
    return materialize(places.groupBy("doc", "n_words").agg(inside.alias("places")))


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, windows: DataFrame
) -> DataFrame:
    """The places whose words equal a window: ``doc``, ``start``, ``length`` and ``item_id``."""

    def passages(words: Column) -> Column:
        def passage(place: Column) -> Column:
            quoted = array_join(F.slice(words, place.start, place.length), " ")
            return place.withField("passage", quoted)

        return transform("places", passage)

    suspects = candidates.filter(size("places") > 0).select("doc", "places")
    suspects = texts.join(prepare_text_join(suspects, 32 * size("places")), "doc")
    known = windows.select("item_id", array_join("words", " ").alias("passage"))
    return adaptive_skew_join(
        suspects.select("doc", inline(let(_tokenize(), passages))),
        broadcast_if_small(known, octet_length("passage")),
        ["passage"],
    )


def _positions_to_spans(positions: Column) -> Column:
    """Sorted positions from 1 as maximal runs, counted from 0 with the end left out."""
    firsts = F.filter(positions, lambda p, i: ~get(positions, i - 1).eqNullSafe(p - 1))
    lasts = F.filter(positions, lambda p, i: ~get(positions, i + 1).eqNullSafe(p + 1))
    return zip_with(
        firsts, lasts, lambda a, b: struct((a - 1).alias("start"), b.alias("end"))
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Hold documents against a benchmark of ``item_id`` and ``text``.

    Each document gets ``doc_id``, ``n_words``, ``n_hit`` (its words inside any occurrence of a
    window), their ``spans`` in words, the ``item_ids`` found, as sorted strings, and
    ``contaminated``. ``gram_words`` trades fingerprints against false hits and changes no result.

    A null or empty text has no words, and an item without words no window. An item without an id
    hits words but is not listed. Rows that repeat both id and text give one row. Other columns
    are ignored.
    """
    doc = struct("doc_id", xxhash64("text").alias("text_hash"))
    texts = docs.select(doc.alias("doc"), "text")
    windows = _build_benchmark_windows(benchmark, window_words)
    schemes = _choose_ngram_schemes(
        windows, window_words, min(gram_words, window_words)
    )
    candidates = _find_candidates(
        texts, _build_fingerprint_index(windows, schemes), schemes
    )

    def covered(place: Column) -> Column:
        return sequence(place.start, place.start + place.length - 1)

    positions = flatten(transform(collect_set(struct("start", "length")), covered))
    found = (
        _verify_candidates(texts, candidates, windows)
        .groupBy("doc")
        .agg(
            sort_array(array_distinct(positions)).alias("positions"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    return candidates.join(found, "doc", "left").select(
        "doc.doc_id",
        col("n_words").cast("long"),
        zeroifnull(array_size("positions")).cast("long").alias("n_hit"),
        coalesce(_positions_to_spans(col("positions")), array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
        col("positions").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """The rows in which no window occurs. Rows with one id go together if any goes."""
    found = find_contamination(docs, benchmark, window_words=window_words)
    return exclude_documents(docs, found.filter("contaminated"))
