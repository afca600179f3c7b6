"""Weighted source mixing on a low-discrepancy schedule, using only DataFrame functions.

Each source's documents are reshuffled every epoch and concatenated into a stream, which is split into fixed-size
blocks. Slot ``i`` of the mix is assigned to the source whose cumulative weight interval contains the ``i``-th
van der Corput point, and a source's ``r``-th slot is filled with its ``r``-th block. Any contiguous range of the
mix therefore approximates the target proportions, and the whole mix matches them exactly.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsift.llm.frames import row_struct, with_prefix_sum
from cartsift.operators.joins import lookup_join
from cartsift.sources.scratch import checkpoint, checkpoint_with_metric

Weights = Callable[[DataFrame], DataFrame]

_CELLS_PER_BIN = 256


def fixed_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Assign weights by source name. The ``None`` key applies to documents with a null source."""
    cases = (
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    )
    weight = F.coalesce(*cases, F.lit(float(default)))
    return lambda sources_df: sources_df.withColumn("weight", weight)


def round_robin_weights(weights: Sequence[float]) -> Weights:
    """Assign weights round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        flagged_df = sources_df.withColumn("is_null", F.col("source").isNull())
        indexed_df = with_prefix_sum(
            flagged_df, "number", F.lit(1), ["is_null", "source"]
        )
        weight = F.get(
            F.lit([float(weight) for weight in weights]),
            (F.col("number") % len(weights)).cast("int"),
        )
        return indexed_df.select(*sources_df.columns, weight.alias("weight"))

    return assign_weights


@dataclass(frozen=True)
class MixPlan:
    """A data mixing plan, created by :func:`plan_mix`.

    ``pieces`` lists the segments to read, in ``slot`` and ``offset`` order: ``length`` units from ``start`` of
    document ``doc_id`` in ``source``, for a given ``epoch``. Slot numbers are not contiguous.
    """

    docs: DataFrame
    sized: DataFrame
    pieces: DataFrame

    def report(self) -> DataFrame:
        """Report the units ``taken`` from each row, including repeats, with its size and its source's size and target."""
        usage_df = self.pieces.groupBy("row_id").agg(
            F.sum("length").alias("taken"), F.min("slot").alias("first_slot")
        )
        return self.sized.join(usage_df, "row_id", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "source",
            "first_slot",
        )

    def documents(self) -> DataFrame:
        """Return the rows of ``docs``, untruncated and with all columns, once for each time they are sampled.

        The document that crosses a source's target counts if at least half of it is sampled.
        """
        repeat_count = F.round(F.sum("length") / F.max("size")).cast("long")
        counts_df = self.pieces.groupBy("fingerprint").agg(repeat_count.alias("uses"))
        deduped_df = self.docs.select(
            _fingerprint(), row_struct(self.docs)
        ).dropDuplicates(["fingerprint"])
        sampled_df = deduped_df.join(counts_df.filter(F.col("uses") > 0), "fingerprint")
        return sampled_df.select("row", F.explode(F.sequence(F.lit(1), "uses"))).select(
            "row.*"
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    block_size: int = 2_048,
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``volume`` times the total size of ``docs``. A document's ``size`` defaults to its word count.

    The total is allocated to sources by weight. Each target is capped at ``max_epochs`` times the source's size, and
    the excess is redistributed among the others. Each source contributes its target, rounded to a whole unit.

    A null ``source`` is a separate source. Documents of size 0, such as null and empty texts, and sources of weight 0
    are never sampled. A long document spans multiple blocks. Rows with a null or duplicate ``doc_id`` are included;
    rows with the same ``doc_id``, ``source`` and ``text`` are interchangeable. The order is based on hashes of those
    columns and ``seed``, so it is deterministic. Other columns are ignored, and empty input produces an empty mix.
    """
    if volume < 0 or max_epochs <= 0 or block_size < 1:
        raise ValueError(
            "The volume must not be negative, and epochs and blocks must be positive"
        )
    doc_sizes_df = docs.select(
        "doc_id",
        "source",
        # Joins and range partitioning need a non-null key.
        F.coalesce(F.concat(F.lit(":"), "source"), F.lit("")).alias("stream"),
        F.greatest(
            word_count(F.col("text")) if size is None else size.cast("long"), F.lit(0)
        ).alias("size"),
        _fingerprint(),
        F.monotonically_increasing_id().alias("row_id"),
    )
    doc_sizes_df = checkpoint(doc_sizes_df)
    sources_df = weights(
        doc_sizes_df.groupBy("stream", "source").agg(F.sum("size").alias("source_size"))
    )
    sources_df, source_count = checkpoint_with_metric(
        sources_df.drop("source"), F.count("*")
    )
    sources_df = sources_df.withColumn(
        "target", _target_size(sources_df, volume, max_epochs)
    )
    sources_df = sources_df.withColumn("quota", F.round("target").cast("long"))

    sized_df = lookup_join(
        doc_sizes_df, sources_df, ["stream"], source_count, spread_by="row_id"
    )
    pieces_df = _split_into_blocks(sized_df, block_size, seed).join(
        _schedule_blocks(sources_df, source_count, block_size), ["stream", "block"]
    )
    return MixPlan(docs, sized_df, pieces_df.drop("stream"))


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace. Null text counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def van_der_corput(index: Column, bits: int) -> Column:
    """Return the ``index``-th point of the sequence 0, 1/2, 1/4, 3/4, ..., in units of ``2 ** -bits``."""
    return F.conv(F.reverse(F.lpad(F.bin(index), bits, "0")), 2, 10).cast("long")


def _fingerprint() -> Column:
    return F.unhex(
        F.md5(F.to_json(F.struct("doc_id", "source", F.xxhash64("text"))))
    ).alias("fingerprint")


def _target_size(sources_df: DataFrame, volume: float, max_epochs: float) -> Column:
    """Compute targets by water-filling: raise the size per unit of weight until uncapped sources cover the remainder."""
    size = F.col("source_size")
    weight = F.col("weight")
    cap, rate = max_epochs * size, 0.0
    while True:
        is_capped = weight * rate >= cap
        agg_exprs = [
            F.sum(size),
            F.sum(F.when(is_capped, size)),
            F.sum(F.when(~is_capped, weight).cast("decimal(38, 18)")),
        ]
        total_size, capped_size, uncapped_weight = (
            float(value or 0) for value in sources_df.agg(*agg_exprs).first()
        )
        new_rate = (
            (volume * total_size - max_epochs * capped_size) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if new_rate <= rate:
            return F.least(weight * rate, cap).cast("double")
        rate = new_rate


def _schedule_blocks(
    sources_df: DataFrame, source_count: int, block_size: int
) -> DataFrame:
    """Assign a ``slot`` to every ``block`` of every ``stream``.

    The first ``2 ** bits`` points map one-to-one to that many equal-width cells. A source is allocated one cell per
    block, so it gets exactly that many slots. Points beyond the last allocated cell are skipped.
    """
    num_blocks = _div(F.col("quota") + block_size - 1, block_size)
    block_counts_df = sources_df.filter(F.col("quota") > 0).select(
        "stream", num_blocks.alias("blocks")
    )
    total_blocks = block_counts_df.agg(F.sum("blocks")).first()[0] or 0
    bits = max(1, (total_blocks - 1).bit_length())
    ranges_df = with_prefix_sum(
        block_counts_df, "first_cell", F.col("blocks"), ["stream"]
    )
    first_cell = F.col("first_cell")
    last_cell = F.col("first_cell") + F.col("blocks") - 1

    # Binning turns the range join between points and cell ranges into an equi-join.
    ranges_df = ranges_df.withColumn(
        "bin",
        F.explode(
            F.sequence(
                _div(first_cell, _CELLS_PER_BIN), _div(last_cell, _CELLS_PER_BIN)
            )
        ),
    )
    points_df = (
        sources_df.sparkSession.range(1 << bits)
        .toDF("slot")
        .withColumn("cell", van_der_corput(F.col("slot"), bits))
    )
    points_df = points_df.withColumn("bin", _div(F.col("cell"), _CELLS_PER_BIN))
    slots_df = lookup_join(
        points_df,
        ranges_df,
        ["bin"],
        source_count + total_blocks // _CELLS_PER_BIN,
        spread_by="slot",
    )
    slots_df = slots_df.filter(F.col("cell").between(first_cell, last_cell)).select(
        "stream", "slot"
    )
    return with_prefix_sum(slots_df, "block", F.lit(1), ["slot"], by=["stream"])


def _split_into_blocks(sized_df: DataFrame, block_size: int, seed: int) -> DataFrame:
    """Return the document segments in every ``block`` of every ``stream``, up to the stream's quota."""
    epochs = F.sequence(F.lit(0), _div(F.col("quota") - 1, F.col("source_size")))
    doc_epochs_df = sized_df.filter(
        (F.col("size") > 0) & (F.col("quota") > 0)
    ).withColumn("epoch", F.explode(epochs))
    doc_epochs_df = doc_epochs_df.withColumn(
        "draw", F.xxhash64(F.lit(seed), "epoch", "fingerprint")
    )
    doc_epochs_df = doc_epochs_df.drop("source_size", "weight", "target")
    sort_keys = ["epoch", "draw", "fingerprint", "row_id"]
    positioned_df = with_prefix_sum(
        doc_epochs_df, "position", F.col("size"), sort_keys, by=["stream"]
    )

    doc_start = F.col("position")
    doc_end = F.least(F.col("position") + F.col("size"), "quota")
    block_ids = F.sequence(_div(doc_start, block_size), _div(doc_end - 1, block_size))
    block_start = F.col("block") * block_size
    segment_start = F.greatest(doc_start, block_start)
    length = F.least(doc_end, block_start + block_size) - segment_start
    return (
        positioned_df.filter(doc_start < F.col("quota"))
        .withColumn("block", F.explode(block_ids))
        .withColumns(
            {
                "offset": segment_start - block_start,
                "start": segment_start - doc_start,
                "length": length,
            }
        )
        .drop("position", "draw", "quota")
    )


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
