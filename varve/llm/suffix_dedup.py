"""Exact substring deduplication using a distributed suffix sort.

Removes every byte covered by a window of ``min_bytes`` that also occurs at another position in the
corpus (Lee et al., "Deduplicating Training Data Makes Language Models Better", 2022).

Suffixes are range-partitioned into buckets by their leading bytes, using sampled boundaries. Each
bucket is sorted with multikey quicksort, and duplicate windows are found among adjacent rows.
Boundaries can also split the copies of a very frequent passage, which avoids skew. Matches across
bucket boundaries are found by re-sorting only the bytes a bucket could share with the next.

Sorting every suffix would shuffle ``min_bytes`` times the corpus size. Two lossless filters avoid
this: only suffixes at anchors are sorted (see ``suffix_sort``), and only if their prefix is not
unique. Uniqueness is checked by hash, where a collision only causes extra work. Every removal is
verified by comparing the actual bytes.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.functions.keys import null_safe_join_condition
from varve.llm.suffix_sort import HASHED_BYTES, compare_bucket, find_anchors
from varve.llm.tasks import (
    Batches,
    Columns,
    select_keyed_texts,
    map_batches,
    iter_text_slices,
    to_utf8_bytes,
)
from varve.sources.workspace import Scratch, materialize

KEY_COLUMNS = ["doc_id", "variant"]
# The range around a piece that an earlier pass found to be repeated; it need not be emitted again.
RESOLVED_RANGE_COLUMNS = ["settled_start", "settled_end"]
ORIGIN_SCHEMA = ", ".join(
    f"{name} long" for name in (*KEY_COLUMNS, *RESOLVED_RANGE_COLUMNS)
)
SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"
# Finding anchors allocates several arrays, each using eight bytes per byte of text.
ANCHOR_BATCH_BYTES = 1 << 16


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = 200, bucket_rows: int = 40_000
) -> DataFrame:
    """Find the maximal spans of repeated bytes in the UTF-8 ``text`` of ``docs``.

    Returns ``doc_id``, ``variant`` and ``spans`` (sorted half-open byte ranges) for each text with
    at least one span. Windows never cross documents, but may repeat within one and may overlap.
    ``bucket_rows`` is the target number of suffixes sorted per task.
    """
    if min_bytes < HASHED_BYTES:
        raise ValueError(f"min_bytes must be at least {HASHED_BYTES}")
    # A longer lead (prefix) leaves less of a window before its anchor, outside the range key.
    leads = sorted(
        {max(lead, HASHED_BYTES) for lead in (min_bytes // 5, min_bytes * 7 // 8)}
    )
    with Scratch(docs.sparkSession) as scratch:
        pieces = _with_unique_anchors(
            select_keyed_texts(docs), min_bytes, leads[0], scratch
        )
        span_dfs = []
        for lead in (*leads, min_bytes):
            compared = _sort_and_compare(pieces, min_bytes, lead, bucket_rows, scratch)
            span_dfs.append(compared.filter(F.col("text").isNull()))
            pieces = compared.filter(F.col("text").isNotNull())

        # Only the first and last window of each bucket remain unresolved.
        bucket_count = F.count("*").over(Window.partitionBy("text"))
        spans = (
            pieces.withColumn("buckets", bucket_count)
            .filter(F.col("buckets") > 1)
            .drop("buckets")
        )
        for span_df in span_dfs:
            spans = spans.unionByName(span_df)
        return materialize(_merge_spans(spans))


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 200, bucket_rows: int = 40_000
) -> DataFrame:
    """Remove repeated spans from each row of ``docs``.

    Returns the original row as the struct ``doc``, the removed ``spans``, the ``kept_bytes`` and
    the ``kept_text``, which also drops partially removed UTF-8 characters.

    Repeats are detected on the original input, and all occurrences are removed, including the
    first. A null text is treated as empty. Every row is a separate document, so duplicate rows
    count as repeats of each other, and ids may be null. Other columns are preserved regardless of
    their names, and empty input produces empty output.
    """
    spans = find_repeated_spans(docs, min_bytes, bucket_rows)
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(to_utf8_bytes("text")).alias("variant"),
        F.struct("*").alias("doc"),
    )
    docs_with_spans = (
        keyed_docs.alias("rows")
        .join(
            spans.alias("repeats"),
            null_safe_join_condition("rows", "repeats", KEY_COLUMNS),
            "left",
        )
        .select("doc", F.coalesce("spans", F.array().cast(SPANS_TYPE)).alias("spans"))
        .withColumn(
            "kept", _split_around_spans(to_utf8_bytes("doc.text"), F.col("spans"))
        )
    )
    return docs_with_spans.select(
        "doc",
        "spans",
        _concat_segments(F.col("kept")).cast("binary").alias("kept_bytes"),
        _concat_segments(F.transform("kept", _trim_partial_utf8)).alias("kept_text"),
    )


def _with_unique_anchors(
    texts: DataFrame, window: int, lead: int, scratch: Scratch
) -> DataFrame:
    """Return texts as pieces at ``start`` 0, listing anchors with a unique prefix in ``unique``."""

    def extract_anchors(batches: Batches) -> Iterator[Columns]:
        for batch, batch_texts in iter_text_slices(batches, ANCHOR_BATCH_BYTES):
            anchors = find_anchors(batch_texts, window, lead)
            keys = {name: batch[name].take(anchors.owners) for name in KEY_COLUMNS}
            yield {**keys, "place": anchors.places, "lead": anchors.leads}

    texts = texts.filter(F.length("text") >= window)
    unique_anchors = (
        map_batches(
            texts, extract_anchors, "doc_id long, variant long, place int, lead long"
        )
        .groupBy("lead")
        .agg(
            F.count("*").alias("uses"),
            *(F.min(name).alias(name) for name in (*KEY_COLUMNS, "place")),
        )
        .filter(F.col("uses") == 1)
        .groupBy(*KEY_COLUMNS)
        .agg(F.collect_list("place").alias("unique"))
    )
    return (
        texts.alias("texts")
        .join(
            scratch.materialize(unique_anchors).alias("seen"),
            null_safe_join_condition("texts", "seen", KEY_COLUMNS),
            "left",
        )
        .select(
            "texts.*",
            "unique",
            *(F.lit(0).alias(name) for name in ("start", *RESOLVED_RANGE_COLUMNS)),
        )
    )


def _sort_and_compare(
    pieces: DataFrame, window: int, lead: int, bucket_rows: int, scratch: Scratch
) -> DataFrame:
    """Run one sort pass and return byte ranges: repeated if ``text`` is null, else unresolved."""
    suffixes = scratch.materialize(
        map_batches(
            pieces,
            partial(_extract_suffixes, window=window, lead=lead),
            f"{ORIGIN_SCHEMA}, anchors array<long>, before binary, suffix binary",
        )
    )
    num_buckets = max(ceil(suffixes.count() / bucket_rows), 1)
    # These only break ties between equal suffixes; hashing keeps the sampled range keys short.
    tiebreakers = F.hash("before"), F.hash(*KEY_COLUMNS)
    return scratch.materialize(
        map_batches(
            suffixes.repartitionByRange(num_buckets, "suffix", *tiebreakers),
            partial(_compare_bucket, window=window, lead=lead),
            f"{ORIGIN_SCHEMA}, start long, end long, text binary",
        )
    )


def _extract_suffixes(batches: Batches, window: int, lead: int) -> Iterator[Columns]:
    """Yield the suffix at each anchor, truncated to the end of the anchor's last window.

    Within a piece, anchors with the same suffix and preceding bytes are grouped into one row.
    """
    for batch, texts in iter_text_slices(batches, ANCHOR_BATCH_BYTES):
        anchors = find_anchors(texts, window, lead)
        candidates = np.column_stack(
            [anchors.owners, anchors.starts, anchors.places, anchors.ends]
        )
        if "unique" in batch.schema.names:
            row_indices = pc.list_parent_indices(batch["unique"]).to_numpy()
            unique_keys = row_indices << 32 | batch["unique"].flatten().to_numpy()
            candidates = candidates[
                ~np.isin(anchors.owners << 32 | anchors.places, unique_keys, True)
            ]

        offsets = batch["start"].to_pylist()
        positions = defaultdict(list)
        for row_idx, start, pos, end in candidates.tolist():
            text = texts[row_idx]
            positions[row_idx, text[start:pos], text[pos:end]].append(
                offsets[row_idx] + pos
            )
        if positions:
            row_indices, before, suffixes = zip(*positions)
            keys = {
                name: batch[name].take(np.array(row_indices))
                for name in (*KEY_COLUMNS, *RESOLVED_RANGE_COLUMNS)
            }
            yield {
                **keys,
                "anchors": list(positions.values()),
                "before": before,
                "suffix": suffixes,
            }


def _compare_bucket(batches: Batches, window: int, lead: int) -> Iterator[Columns]:
    nonempty_batches = list(filter(len, batches))
    if not nonempty_batches:
        return
    bucket = pa.concat_batches(nonempty_batches)
    before = bucket["before"].to_pylist()
    suffixes = bucket["suffix"].to_pylist()
    row_indices = pc.list_parent_indices(bucket["anchors"]).to_numpy()
    anchors = bucket["anchors"].flatten().to_numpy()
    left_extent, right_extent, boundary_lcp = compare_bucket(
        before, suffixes, np.bincount(row_indices) > 1, window, lead
    )

    starts = anchors - left_extent[row_indices]
    ends = anchors + right_extent[row_indices]
    resolved_start, resolved_end = (
        bucket[name].to_numpy()[row_indices] for name in RESOLVED_RANGE_COLUMNS
    )
    is_new = (starts < ends) & ((starts < resolved_start) | (ends > resolved_end))
    is_wider = ends - starts > resolved_end - resolved_start
    resolved = np.where(is_wider, [starts, ends], [resolved_start, resolved_end])

    def build_ranges(
        indices: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> Columns:
        keys = {name: bucket[name].take(row_indices[indices]) for name in KEY_COLUMNS}
        return {
            **keys,
            **dict(zip(RESOLVED_RANGE_COLUMNS, resolved[:, indices])),
            "start": start,
            "end": end,
        }

    new_idx = np.flatnonzero(is_new)
    yield {
        **build_ranges(new_idx, starts[new_idx], ends[new_idx]),
        "text": pa.nulls(len(new_idx), pa.binary()),
    }

    before_lengths = pc.binary_length(bucket["before"]).to_numpy()
    unresolved = np.flatnonzero(before_lengths + boundary_lcp >= window)
    anchor_idx = np.searchsorted(row_indices, unresolved)
    bounds = (
        anchors[anchor_idx] - before_lengths[unresolved],
        anchors[anchor_idx] + boundary_lcp[unresolved],
    )
    texts = [before[row] + suffixes[row][: boundary_lcp[row]] for row in unresolved]
    yield {**build_ranges(anchor_idx, *bounds), "text": texts}


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges within each text."""
    window_spec = Window.partitionBy(*KEY_COLUMNS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("opens").over(window_spec))
        .groupBy(*KEY_COLUMNS, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _split_around_spans(data: Column, spans: Column) -> Column:
    """Return the segments of ``data`` before, between and after ``spans``."""
    starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
    ends = F.array_append(spans["start"], F.length(data).cast("long"))
    return F.zip_with(
        starts, ends, lambda start, end: F.substr(data, start + 1, end - start)
    )


def _concat_segments(segments: Column) -> Column:
    # Casting between binary and string preserves the bytes.
    return F.array_join(segments.cast("array<string>"), "")


def _trim_partial_utf8(segment: Column) -> Column:
    """Trim incomplete UTF-8 characters from both ends of ``segment``."""
    size = F.length(segment)
    head = F.hex(F.substr(segment, F.lit(1), F.lit(3)))
    tail = F.hex(F.substr(segment, F.greatest(size - 2, F.lit(1))))
    # In hex, continuation bytes start with 8-B. Lead bytes starting with C or D, E and F require
    # one, two and three continuation bytes respectively.
    partial_head = F.regexp_extract(head, "^([89AB].)*", 0)
    partial_tail = F.regexp_extract(tail, "([CD].|E.([89AB].)?|F.([89AB].){0,2})$", 0)
    head_trim, tail_trim = (
        F.shiftright(F.length(digits), 1) for digits in (partial_head, partial_tail)
    )
    return F.substr(segment, head_trim + 1, size - head_trim - tail_trim)
