"""Mix sources at target weights, interleaved so that the weights hold throughout the output.

Each source's documents are shuffled and concatenated once per epoch, then split into equal-sized
blocks. The mix is a sequence of slots, each holding one block. Slot ``i`` is assigned to the source
whose cumulative weight interval contains the ``i``-th van der Corput point, and a source's ``k``-th
slot holds its ``k``-th block. The points cover every interval evenly, so any prefix of the mix is
within a few blocks of the weights, whereas a random order's error grows as the square root of the
number of blocks.

Sizes are measured in words. Everything is computed with built-in Spark functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from varve.functions.keys import null_safe_join_condition
from varve.llm.words import WHITESPACE, WORD_PATTERN
from varve.sources.workspace import materialize

# The range join of points to sources runs as an equi-join on cells of 2**CELL_BITS points.
CELL_BITS = 10


@dataclass(frozen=True)
class MixPlan:
    """The sampling and ordering plan for a mix.

    ``documents`` has one row per input row, with its ``size`` and its source's ``source_size`` and
    ``target``. ``pieces`` has one row per document segment in a block: ``length`` words from word
    ``start``, in the given ``epoch``. The mix is ordered by ``slot``, then ``offset``.
    """

    documents: DataFrame
    pieces: DataFrame

    def taken(self) -> DataFrame:
        """Return one row per input row with the number of words ``taken``, including repeats."""
        usage = self.pieces.groupBy("row").agg(
            F.sum("length").alias("taken"), F.min("slot").alias("first_slot")
        )
        return self.documents.join(usage, "row", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "source",
            "first_slot",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` once per epoch in which it is sampled.

        ``docs`` must hold the rows the plan was built from. The text at which a source reaches its
        target is truncated after the last sampled word.
        """
        doc_epochs = self.pieces.groupBy(
            "row", "epoch", "doc_id", "fingerprint", "size"
        ).agg(F.sum("length").alias("words"))
        join_keys = ["doc_id", "fingerprint"]
        unique_docs = docs.select(
            "doc_id", _fingerprint(), F.struct("*").alias("doc")
        ).dropDuplicates(join_keys)
        word_end_pattern = f"(?<=[^{WHITESPACE}])(?=[{WHITESPACE}])"
        truncated = F.array_join(
            F.slice(F.split("doc.text", word_end_pattern), 1, F.col("words")), ""
        )
        text = F.when(F.col("words") < F.col("size"), truncated).otherwise(
            F.col("doc.text")
        )
        return (
            unique_docs.alias("rows")
            .join(
                doc_epochs.alias("readings"),
                null_safe_join_condition("rows", "readings", join_keys),
            )
            .select(F.col("doc").withField("text", text).alias("doc"))
            .select("doc.*")
        )


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to the sources, ordered by name with nulls last."""
    return F.get(
        F.lit(list(weights)), (F.col("source_rank") % len(weights)).cast("int")
    )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    fraction: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``fraction`` times the words in ``docs`` (``doc_id``, ``source``, ``text``).

    ``weight`` is evaluated per source and may reference ``source``, ``source_size`` and
    ``source_rank``; null is treated as 0. No source is read more than ``max_epochs`` times, and any
    shortfall is redistributed to the others by weight. Each source contributes its target, rounded
    to a whole word. The plan depends only on the rows and ``seed``, not on partitioning.

    Null is a valid source. A null or empty text has size 0 and is never sampled. Every row is a
    separate document, including duplicates and rows with a null id. Other columns are ignored, and
    empty input gives an empty mix.
    """
    sizes = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "source",
            _fingerprint(),
            F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
            .cast("long")
            .alias("size"),
        )
    )
    sources = materialize(
        _with_quotas(_compute_targets(sizes, weight, fraction, max_epochs), block_words)
    )
    documents = (
        sizes.alias("sizes")
        .join(
            sources.alias("sources"),
            null_safe_join_condition("sizes", "sources", ["source"]),
        )
        .drop(F.col("sources.source"))
    )
    pieces = _assign_blocks(documents, block_words, seed).join(
        _slots(sources), ["source_rank", "block"]
    )
    return MixPlan(documents, pieces.drop("source_rank", "block"))


def _fingerprint() -> Column:
    return F.xxhash64("doc_id", "source", F.isnull("source"), "text").alias(
        "fingerprint"
    )


def _compute_targets(
    sizes: DataFrame, weight: Column, fraction: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target by water-filling: weight times a common level, up to its cap.

    Sources saturate in order of cap-to-weight ratio. Each source gives a candidate level, assuming
    that all earlier sources are capped, and the highest candidate is the actual level.
    """
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("source_docs"))
        .withColumn(
            "source_rank",
            F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1,
        )
        .withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
    )
    cap = F.col("source_size") * max_epochs
    global_window = Window.partitionBy()
    asc_window = Window.orderBy(
        F.try_divide(cap, "weight").asc_nulls_last(), "source_rank"
    )
    desc_window = Window.orderBy(
        F.try_divide(cap, "weight").desc_nulls_first(), F.desc("source_rank")
    )
    remaining_words = fraction * F.sum("source_size").over(
        global_window
    ) - _exclusive_running_sum(cap, asc_window)
    level = F.try_divide(remaining_words, F.sum("weight").over(desc_window))
    max_level = F.coalesce(F.max("level").over(global_window), F.lit(0.0))
    return (
        sources.withColumn("level", level)
        .withColumn("target", F.least(cap, F.col("weight") * max_level))
        .drop("level", "weight")
    )


def _with_quotas(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word ``quota`` and its cumulative weight interval, measured in blocks."""
    num_blocks = F.ceil(F.col("quota") / block_words)
    return (
        sources.withColumn("quota", F.round("target").cast("long"))
        .withColumn(
            "first_point",
            _exclusive_running_sum(num_blocks, Window.orderBy("source_rank")),
        )
        .withColumn("last_point", F.col("first_point") + num_blocks - 1)
    )


def _slots(sources: DataFrame) -> DataFrame:
    """Return each ``slot`` with its assigned ``source_rank`` and ``block`` index.

    The first ``2**num_bits`` van der Corput points, scaled to integers, are the bit-reversed slot
    indices. Slots whose point lies beyond the last source stay unused, which gives every source
    exactly as many slots as it has blocks.
    """
    num_points = sources.agg(F.max("last_point") + 1).first()[0] or 0
    num_bits = max(num_points - 1, 1).bit_length()
    point = F.conv(F.reverse(F.lpad(F.bin("id"), num_bits, "0")), 2, 10).cast("long")
    cells = F.sequence(
        *(F.shiftright(bound, CELL_BITS) for bound in ("first_point", "last_point"))
    )
    intervals = sources.filter(F.col("quota") > 0).withColumn("cell", F.explode(cells))
    slots = (
        sources.sparkSession.range(1 << num_bits)
        .select(F.col("id").alias("slot"), point.alias("point"))
        .withColumn("cell", F.shiftright("point", CELL_BITS))
        .join(intervals, "cell")
        .filter(F.col("point").between(F.col("first_point"), F.col("last_point")))
        .select("slot", "source_rank", F.shiftright("slot", num_bits // 2).alias("run"))
    )
    return _with_cumulative_offset(slots, F.lit(1), ["slot"]).withColumnRenamed(
        "position", "block"
    )


def _assign_blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Shuffle each source's documents and split them into per-``block`` pieces, up to its quota."""
    epochs = F.sequence(
        F.lit(0), F.ceil(F.col("quota") / F.col("source_size")).cast("int") - 1
    )
    runs_per_epoch = F.ceil(F.sqrt("source_docs"))
    doc_epochs = (
        documents.filter((F.col("size") > 0) & (F.col("quota") > 0))
        .withColumn("epoch", F.explode(epochs))
        .withColumn("draw", F.xxhash64("fingerprint", "epoch", F.lit(seed)))
        .withColumn(
            "run", F.col("epoch") * runs_per_epoch + F.pmod("draw", runs_per_epoch)
        )
    )
    doc_start = F.col("position")
    doc_end = F.least(doc_start + F.col("size"), F.col("quota"))
    block_start = F.col("block") * block_words
    piece_start = F.greatest(doc_start, block_start)
    block_ids = F.sequence(
        F.floor(doc_start / block_words), F.floor((doc_end - 1) / block_words)
    )
    return (
        _with_cumulative_offset(doc_epochs, F.col("size"), ["draw", "doc_id", "row"])
        .filter(doc_start < F.col("quota"))
        .withColumn("block", F.explode(block_ids))
        .select(
            *(
                "row",
                "doc_id",
                "fingerprint",
                "size",
                "source",
                "source_rank",
                "epoch",
                "block",
            ),
            (piece_start - doc_start).alias("start"),
            (F.least(doc_end, block_start + block_words) - piece_start).alias("length"),
            (piece_start - block_start).alias("offset"),
        )
    )


def _with_cumulative_offset(
    df: DataFrame, amount: Column, order_by: Sequence[str]
) -> DataFrame:
    """Add ``position``, the exclusive running sum of ``amount`` within each source.

    Rows are ordered by ``run``, then ``order_by``. One window sums within each run and another
    across runs, so each window partition holds about the square root of a source's row count.
    """
    keys = ["source_rank", "run"]
    source_window = Window.partitionBy("source_rank").orderBy("run")
    run_window = Window.partitionBy(*keys).orderBy(*order_by)
    run_offsets = (
        df.groupBy(*keys)
        .agg(F.sum(amount).alias("subtotal"))
        .select(
            *keys,
            _exclusive_running_sum(F.col("subtotal"), source_window).alias("base"),
        )
    )
    position = F.col("base") + _exclusive_running_sum(amount, run_window)
    return (
        df.join(run_offsets, keys).withColumn("position", position).drop("base", "run")
    )


def _exclusive_running_sum(amount: Column, window: WindowSpec) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(amount).over(running_window) - amount
