"""Find duplicate windows without emitting a row per window or comparing documents pairwise.

1. Winnow every text and count the anchors. A window whose anchor occurs only once is unique.
2. The other windows are *candidates*. Extract consecutive candidates with the same seed as one *fragment*.
3. Before the shuffle, aggregate identical fragments into one row with a count and a first occurrence.
4. Hash-partition fragments by anchor into buckets of bounded size, where a matcher compares their content.
   Split skewed anchors, which have too many distinct fragments, by winnowing those again with longer seeds.
5. Mark candidates that the matcher doesn't confirm as false positives (``cleared``) at their first occurrence.
   The rest are duplicates.

A short window forms its own fragment with no full windows, so it is resolved in step 3 and skips step 4.
Its position is its index among the text's short windows, offset by the number of units in the text.

Hashes are only used to route fragments, so collisions affect performance but never correctness.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litscope.llm.repeats.winnowing import Winnowing
from litscope.llm.support.arrays import ranges_to_mask, members, true_ranges
from litscope.llm.support.documents import (
    KEY,
    bytes_or_empty,
    wrap_documents,
    expand_struct,
    find_hot_document_keys,
)
from litscope.llm.support.staging import stage
from litscope.llm.support.workers import apply_to_rows, flat_map, map_groups
from litscope.scale.joins import lookup_join
from litscope.scale.scratch import drop_materialized
from litscope.scale.sieve import Sieve

# Average bucket size in bytes, and the skew threshold for the total size of one anchor's distinct fragments.
BUCKET_BYTES = 2**18

Span = tuple[int, int]
Matcher = Callable[[pa.Table, Winnowing], np.ndarray]
"""Returns, for each window in a bucket in order, whether it is a duplicate at its fragment's first occurrence."""

_FRAGMENT = "anchor long, body binary, seed_at int, n_windows int, copies long, id long, variant long, start int"
_CLEARED = "id long, variant long, start long, stop long"
_RESULT = "n_units long, n_removed long, spans array<struct<start: long, stop: long>>, kept binary"


def remove_repeats(
    documents: DataFrame,
    winnowing: Winnowing,
    match: Matcher,
    cut_out: Callable[[bytes, list[Span]], bytes],
) -> DataFrame:
    """Remove every unit covered by a duplicate window.

    Returns ``document``, ``doc_id``, ``n_units``, ``n_removed``, the maximal removed ``spans`` as unit offsets,
    and ``kept``, the bytes remaining after ``cut_out``. Documents with no repeated anchor are split off at scan
    time and bypass the shuffles.
    """
    wrapped = wrap_documents(documents)
    body = bytes_or_empty().alias("body")
    doc_anchors = _find_repeated_anchors(wrapped.select(*KEY, body), winnowing)
    hot_keys = find_hot_document_keys(wrapped)
    candidates, unique = Sieve.of(doc_anchors, ["id"]).split(wrapped)
    anchored_texts = hot_keys.join(
        hot_keys.scatter(candidates.select(*KEY, body)), doc_anchors
    )
    false_positives = (
        _false_positive_windows(
            anchored_texts.withColumns({"start": F.lit(0), "copies": F.lit(1)}),
            winnowing,
            match,
        )
        .groupBy(*KEY)
        .agg(F.flatten(F.collect_list(F.array("start", "stop"))).alias("cleared"))
    )
    annotations = stage(doc_anchors.join(false_positives, KEY, "left"))
    annotated = hot_keys.join(
        hot_keys.scatter(candidates), annotations, "left"
    ).unionByName(unique, allowMissingColumns=True)
    result = apply_to_rows(
        partial(_remove_repeated_spans, winnowing, cut_out),
        _RESULT,
        bytes_or_empty(),
        "anchors",
        "cleared",
    )
    return annotated.select("document", "doc_id", expand_struct(result))


def to_cleaned_documents(result: DataFrame) -> DataFrame:
    """Rebuild the input rows with their ``kept`` text, dropping documents that deduplication left blank.

    Recomputes ``n_chars`` if that column exists. Rows with nothing removed are returned unchanged.
    """
    text = F.col("kept").cast("string")
    is_changed = F.col("n_removed") > 0
    updated = F.col("document").withField("text", text)
    if "n_chars" in result.schema["document"].dataType.names:
        updated = updated.withField("n_chars", F.length(text))
    return (
        result.where(~is_changed | text.rlike(r"\S"))
        .select(
            F.when(is_changed, updated).otherwise(F.col("document")).alias("document")
        )
        .select("document.*")
    )


def slices_outside_spans(sequence: Sequence, spans: Sequence[Span]) -> list[Sequence]:
    """Return the slices before, between and after the spans, which must be sorted and disjoint."""
    bounds = [0, *(bound for span in spans for bound in span), len(sequence)]
    return [sequence[start:stop] for start, stop in zip(bounds[0::2], bounds[1::2])]


def _keep_at_most_two(anchors: np.ndarray) -> np.ndarray:
    anchors = np.sort(anchors)
    return np.concatenate((anchors[:2], anchors[2:][anchors[2:] != anchors[:-2]]))


def _extract_anchors(winnowing: Winnowing, body: bytes) -> np.ndarray | None:
    """Return the text's anchors, each at most twice per block, which is enough to detect repeats."""
    units = winnowing.units.split(body)
    blocks = [_keep_at_most_two(seeds.anchor) for seeds in winnowing.picks(units)]
    if short_anchors := [anchor for anchor, _, _ in winnowing.short_windows(units)]:
        blocks.append(_keep_at_most_two(np.array(short_anchors, np.int64)))
    return np.concatenate(blocks) if blocks else None


def _find_repeated_anchors(texts: DataFrame, winnowing: Winnowing) -> DataFrame:
    """Collect each text's ``anchors`` that occur more than once in the corpus, omitting texts with none."""
    anchors_col = apply_to_rows(
        partial(_extract_anchors, winnowing), "array<long>", "body"
    )
    anchors = stage(texts.select(*KEY, F.explode(anchors_col).alias("anchor")))
    repeated = stage(
        anchors.groupBy("anchor").count().where(F.col("count") > 1).select("anchor")
    )
    occurrences = lookup_join(anchors, repeated, ["anchor"], "semi")
    doc_anchors = stage(
        occurrences.groupBy(*KEY).agg(F.collect_set("anchor").alias("anchors"))
    )
    drop_materialized(anchors, repeated)
    return doc_anchors


def _short_window_candidates(
    winnowing: Winnowing, units: Sequence, anchors: list[int] | None
) -> Iterator[tuple]:
    """Yield ``(position, anchor, start, stop)`` for each short window whose anchor is in ``anchors``."""
    if winnowing.min_bytes is None:
        return
    anchor_set = set(anchors)
    for position, (anchor, start, stop) in enumerate(
        winnowing.short_windows(units), len(units)
    ):
        if anchor in anchor_set:
            yield position, anchor, start, stop


def _extract_fragments(
    winnowing: Winnowing,
    doc: int,
    variant: int,
    origin: int,
    copies: int,
    text: bytes,
    anchors: list[int] | None,
) -> Iterator[tuple]:
    """Yield the distinct fragments of a text that starts at unit offset ``origin`` in its document."""
    units = winnowing.units.split(text)
    first_seen, counts = {}, defaultdict(int)
    for seeds in winnowing.picks(units, anchors):
        for anchor, seed_at, start, stop in zip(*(column.tolist() for column in seeds)):
            body = winnowing.units.join(units[start : stop + winnowing.length - 1])
            first_seen.setdefault(body, (anchor, seed_at, start, stop))
            counts[body] += copies
    for position, anchor, start, stop in _short_window_candidates(
        winnowing, units, anchors
    ):
        body = winnowing.units.join(units[start:stop])
        first_seen.setdefault(body, (anchor, position, position, position))
        counts[body] += copies
    for body, (anchor, seed_at, start, stop) in first_seen.items():
        yield anchor, body, seed_at - start, stop - start, counts[
            body
        ], doc, variant, origin + start


def _distinct_fragments(texts: DataFrame, winnowing: Winnowing) -> DataFrame:
    return (
        flat_map(
            texts.select(*KEY, "start", "copies", "body", "anchors"),
            partial(_extract_fragments, winnowing),
            _FRAGMENT,
        )
        .groupBy("anchor", "body", "seed_at", "n_windows")
        .agg(
            F.sum("copies").alias("copies"),
            F.min(F.struct(*KEY, "start")).alias("first"),
        )
        .select("*", "first.*", F.length("body").alias("size"))
        .drop("first")
    )


def _false_positive_windows(
    texts: DataFrame, winnowing: Winnowing, match: Matcher
) -> DataFrame:
    """Return the ranges of candidate windows that are not duplicates."""
    fragments = stage(_distinct_fragments(texts, winnowing))
    if winnowing.min_bytes is None:
        return _unmatched_windows(fragments, winnowing, match)
    short_windows = fragments.where("n_windows = 0").select(
        *KEY, "start", (F.col("start") + 1).alias("stop")
    )
    return _unmatched_windows(
        fragments.where("n_windows > 0"), winnowing, match
    ).unionByName(short_windows)


def _unmatched_windows(
    fragments: DataFrame, winnowing: Winnowing, match: Matcher
) -> DataFrame:
    """Return the ranges of the fragments' full windows that the matcher doesn't confirm as duplicates."""
    skewed_anchors = stage(
        fragments.groupBy("anchor")
        .agg(((F.count("*") > 1) & (F.sum("size") > BUCKET_BYTES)).alias("crowded"))
        .where("crowded")
        .select("anchor")
    )
    n_buckets = 1 + (fragments.agg(F.sum("size")).first()[0] or 0) // BUCKET_BYTES

    def match_by_bucket(df: DataFrame) -> DataFrame:
        bucketed = df.withColumn(
            "bucket", F.pmod(F.xxhash64("anchor"), F.lit(n_buckets))
        ).drop("anchor", "size")
        return map_groups(
            bucketed,
            "bucket",
            partial(_find_unmatched_ranges, winnowing, match),
            _CLEARED,
        )

    if winnowing.reach == 0 or skewed_anchors.isEmpty():
        return match_by_bucket(fragments)
    non_skewed, skewed = (
        lookup_join(fragments, skewed_anchors, ["anchor"], how)
        for how in ("anti", "semi")
    )
    skewed = skewed.withColumn("anchors", F.lit(None).cast("array<long>"))
    return match_by_bucket(non_skewed).unionByName(
        _false_positive_windows(skewed, winnowing.tightened(), match)
    )


def _find_unmatched_ranges(
    winnowing: Winnowing, match: Matcher, bucket: pa.Table
) -> pa.Table:
    # Add a sentinel slot after each fragment's windows, so that ranges never cross fragment boundaries.
    n_windows = bucket["n_windows"].to_numpy()
    fragment_idx, window_idx = members(n_windows + 1)
    is_unmatched = np.zeros(len(window_idx), bool)
    is_unmatched[window_idx < n_windows[fragment_idx]] = ~match(bucket, winnowing)
    starts, stops = true_ranges(is_unmatched)
    locations = bucket.select([*KEY, "start"]).take(fragment_idx[starts])
    start = locations["start"].to_numpy() + window_idx[starts]
    return pa.table(
        [*locations.select(KEY).columns, start, start + stops - starts],
        [*KEY, "start", "stop"],
    )


def _remove_repeated_spans(
    winnowing: Winnowing,
    cut_out: Callable,
    text: bytes,
    anchors: list[int] | None,
    cleared: list[int] | None,
) -> tuple:
    units = winnowing.units.split(text)
    n_units = len(units)
    if not anchors:
        return n_units, 0, [], text
    is_candidate = ranges_to_mask(
        n_units,
        ((seeds.start, seeds.stop) for seeds in winnowing.picks(units, anchors)),
    )
    bounds = np.array(cleared or [], np.int64).reshape(-1, 2)
    is_full_window = bounds[:, 0] < n_units
    starts, stops = true_ranges(
        is_candidate & ~ranges_to_mask(n_units, [bounds[is_full_window].T])
    )
    is_removed = ranges_to_mask(n_units, [(starts, stops + winnowing.length - 1)])
    first_occurrences = set(bounds[~is_full_window, 0].tolist())
    for position, _, start, stop in _short_window_candidates(winnowing, units, anchors):
        if position not in first_occurrences:
            is_removed[start:stop] = True
    spans = list(zip(*(endpoints.tolist() for endpoints in true_ranges(is_removed))))
    return (
        n_units,
        np.count_nonzero(is_removed),
        spans,
        cut_out(text, spans) if spans else text,
    )
