"""Mix sources to target weights using a multivariate hypergeometric splitting tree. Uses only built-in functions.

Each source's documents are concatenated in random order, epoch after epoch, up to the source's target, and the
resulting stream is split into blocks. The exact block counts are then halved recursively down to the output shards by
sampling without replacement. Each shard's composition therefore has the same distribution as under a global shuffle of
all blocks, without running that shuffle, and every quota is met. Each shard takes its own range of a permutation of
each source's blocks and shuffles the documents locally.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.frames import let, write_scratch
from forecourt.llm.words import word_count
from forecourt.operators.dedup import top_k_per_key
from forecourt.operators.joins import lookup_join, salted_lookup_join
from forecourt.operators.running import with_running_sum

# A tree node stores all its source quotas in one row, so many sources are split into several trees over the same shards.
_SOURCES_PER_TREE = 256
# Number of documents past a source's target that are considered for filling the gap after the last one that fits.
_LOOK_AHEAD = 100
# A prime larger than any block count, so that modular multiplication by it permutes the blocks.
_STRIDE = 2**61 - 1


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``share`` times the corpus word count, with at most ``max_passes`` epochs per source.

    The mix is split into blocks of ``block_words`` words. The shard count is the smallest power of two that gives at
    least ``min_shards`` shards with at most roughly ``shard_words`` words each.
    """

    share: float = 1.0
    max_passes: int = 3
    block_words: int = 4096
    shard_words: int = 1 << 24
    min_shards: int = 128
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a mix. Its tables hold no text; ``doc_key`` is a hash of a row's id, source and text."""

    sources: DataFrame
    """``source``, with its ``source_size`` and ``target`` in words."""
    documents: DataFrame
    """``doc_id``, ``doc_key``, ``source``, ``size`` in words, and ``n_rows``."""
    places: DataFrame
    """One row per document sample: ``doc_id``, ``doc_key``, ``epoch``, ``shard`` and ``position`` in the shard."""

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` words and ``source`` per input row."""
        sample_counts = self.places.groupBy("doc_id", "doc_key").agg(
            F.count("*").alias("n_uses")
        )
        rows = lookup_join(
            salted_lookup_join(self.documents, self.sources, ["source"]),
            sample_counts,
            ["doc_id", "doc_key"],
            "left",
        )
        return rows.select(
            F.explode(F.array_repeat("doc_id", F.col("n_rows").cast("int"))).alias(
                "doc_id"
            ),
            "size",
            "source_size",
            "target",
            (F.col("size") * F.zeroifnull("n_uses")).alias("taken"),
            "source",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return one row per planned sample, adding or replacing the ``epoch``, ``shard`` and ``position`` columns.

        Each shard is in a single partition and sorted by position, ready to be written.
        """
        rows = docs.drop("epoch", "shard", "position").select(
            "doc_id", _doc_key(), F.struct("*").alias("row")
        )
        mixed = lookup_join(rows, self.places, ["doc_id", "doc_key"]).select(
            "row.*", "epoch", "shard", "position"
        )
        return mixed.repartition("shard").sortWithinPartitions("shard", "position")


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of ``docs`` in which each ``source`` contributes words in proportion to its ``weight``.

    A source's shortfall is redistributed among the others by weight. Documents are never split, so a source misses its
    target by at most half a document, and sample counts within a source differ by at most one. All randomness comes
    from hashes of the seed and the rows, so the result is deterministic across reruns and task retries.

    A null source is treated as a regular source. Sources without a positive weight are skipped, as are texts that are
    null or have no words. Ids may be null or duplicated; rows with the same id, source and text are all counted and
    share their placements. Other columns are ignored, and empty input produces an empty mix.
    """
    doc_sizes = docs.select(
        "doc_id", _doc_key(), "source", word_count(F.col("text")).alias("size")
    )
    documents = write_scratch(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("n_rows")),
        "mix-documents",
    )
    sources = write_scratch(
        _allocate_source_targets(documents, weights, config), "mix-sources"
    )
    n_words = sources.agg(F.sum("target")).first()[0] or 0
    depth = ceil(log2(max(config.min_shards, n_words / config.shard_words)))

    sharded = _build_source_streams(documents, sources, config).join(
        _assign_blocks_to_shards(sources, depth, config.seed), ["number", "block"]
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64("draw", "shard"), "doc_id", "epoch"
    )
    placements = sharded.select(
        "doc_id",
        "doc_key",
        "epoch",
        "shard",
        (F.row_number().over(shard_window) - 1).alias("position"),
    )
    return MixPlan(
        sources.select("source", "source_size", "target"),
        documents,
        write_scratch(placements, "mix-places"),
    )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", F.get(F.lit(list(weights)), source_index % len(weights)))
    )


def _doc_key() -> Column:
    return F.xxhash64("doc_id", F.isnull("source"), "source", "text").alias("doc_key")


def _allocate_source_targets(
    documents: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute target word counts by water-filling over one row per source.

    Sources saturate in order of limit / weight. Assuming the first k are saturated gives a level, in words per unit of
    weight, for the rest. A k that is too small or too large underestimates it, so the true level is the maximum over k.
    """
    sizes = documents.groupBy("source").agg(
        F.sum(F.col("size") * F.col("n_rows")).alias("source_size")
    )
    source_weights = (
        weights.filter(F.col("weight") > 0)
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    limit = F.col("source_size") * config.max_passes
    weight = F.zeroifnull("weight")
    saturation_order = Window.orderBy(
        F.try_divide(limit, weight).asc_nulls_last(), "source"
    )
    full_window = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    saturated_words = F.zeroifnull(
        F.sum(limit).over(saturation_order.rowsBetween(Window.unboundedPreceding, -1))
    )
    level = F.try_divide(
        F.sum("source_size").over(full_window) * config.share - saturated_words,
        F.sum(weight).over(full_window) - F.sum(weight).over(saturation_order) + weight,
    )
    return (
        lookup_join(sizes, source_weights, ["source"], "left")
        .withColumns(
            {
                "level": F.when(weight > 0, level),
                "number": F.row_number().over(saturation_order) - 1,
            }
        )
        .withColumn(
            "target",
            F.least(limit, F.zeroifnull(F.max("level").over(full_window)) * weight),
        )
        .select("source", "number", "source_size", "target")
        .withColumn("n_blocks", F.ceil(F.col("target") / config.block_words))
    )


def _build_source_streams(
    documents: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Return one row per document sample, with the block of the source's stream in which it starts."""
    n_words = F.col("size") * F.col("n_rows")
    last_epoch = (F.ceil(F.col("target") / F.col("source_size")) - 1).cast("int")
    samples = (
        salted_lookup_join(
            documents.filter(F.col("size") > 0),
            sources.filter(F.col("target") > 0),
            ["source"],
        )
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("draw", F.xxhash64(F.lit(config.seed), "epoch", "doc_key"))
    )
    # Split the running sum into 4,096 ranges of the random sort key, so a skewed source is not sorted by one task.
    with_offsets = with_running_sum(
        samples,
        ["number", "epoch"],
        "draw",
        F.shiftright("draw", 52),
        n_words,
        "before",
    )
    start = (F.col("epoch") * F.col("source_size") + F.col("before")).alias("start")
    columns = "doc_id", "doc_key", "number", "epoch", "draw", "target"
    selected = _limit_to_target(
        write_scratch(
            with_offsets.select(*columns, start, n_words.alias("words")), "mix-streams"
        )
    )
    return selected.withColumn("block", F.floor(F.col("start") / config.block_words))


def _limit_to_target(samples: DataFrame) -> DataFrame:
    """Keep the samples that end within their source's target, and fill the remaining gap from the next few.

    Greedily adds each candidate that fits, then the shortest remaining one if at least half of it fits.
    """
    fits = F.col("start") + F.col("words") <= F.col("target")
    key_columns = ("doc_id", "doc_key", "epoch")
    candidates = top_k_per_key(
        samples.filter(~fits), ["number"], ["start"], _LOOK_AHEAD, "place"
    ).groupBy("number", "target")
    queues = candidates.agg(
        F.min("start").alias("start"),
        F.sort_array(F.collect_list(F.struct("draw", "words", *key_columns))).alias(
            "queue"
        ),
    )

    def append_if_fits(min_fraction: float) -> Callable[[Column, Column], Column]:
        def merge(selected: Column, sample: Column) -> Column:
            end = F.aggregate(selected, "start", lambda acc, x: acc + x["words"])
            should_add = (
                end + min_fraction * sample["words"] <= F.col("target")
            ) & ~F.array_contains(selected["draw"], sample["draw"])
            return F.when(should_add, F.concat(selected, F.array(sample))).otherwise(
                selected
            )

        return merge

    by_size = F.array_sort(
        "queue", lambda a, b: F.signum(a["words"] - b["words"]).cast("int")
    )
    full_fits = F.aggregate("queue", F.slice("queue", 1, 0), append_if_fits(1))
    extra_samples = F.aggregate(by_size, full_fits, append_if_fits(0.5))
    return samples.filter(fits).unionByName(
        queues.select("number", "target", "start", F.inline(extra_samples))
    )


def _assign_blocks_to_shards(sources: DataFrame, depth: int, seed: int) -> DataFrame:
    """Assign each ``block`` of each source to a ``shard``. A node's quota is a range of one source's slots."""
    root_quota = _quota(F.col("number"), F.lit(0).cast("bigint"), F.col("n_blocks"))
    nodes = (
        sources.filter(F.col("n_blocks") > 0)
        .groupBy(F.floor(F.col("number") / _SOURCES_PER_TREE).alias("tree"))
        .agg(
            F.lit(1).cast("bigint").alias("node"),
            F.sort_array(F.collect_list(root_quota)).alias("quotas"),
        )
    )
    child_quotas = F.posexplode(
        _split_quotas(F.col("quotas"), F.xxhash64(F.lit(seed), "tree", "node"))
    ).alias("side", "half")
    for level in range(depth):
        if level % 8 == 7:
            nodes = nodes.repartition(
                sources.sparkSession.sparkContext.defaultParallelism, "tree", "node"
            )
        children = nodes.select("tree", "node", child_quotas)
        nodes = children.select("tree", 2 * F.col("node") + F.col("side"), "half").toDF(
            "tree", "node", "quotas"
        )

    quotas = nodes.select((F.col("node") - 2**depth).alias("shard"), F.inline("quotas"))
    slots = quotas.join(sources.select("number", "n_blocks"), "number").withColumn(
        "slot", F.explode(F.sequence("first", F.col("first") + F.col("n") - 1))
    )
    permuted = F.col("slot").cast("decimal(18,0)") * _STRIDE + F.xxhash64(
        F.lit(seed), "number"
    )
    return slots.select(
        "number", F.pmod(permuted, "n_blocks").cast("bigint").alias("block"), "shard"
    )


def _quota(source_index: Column, first_slot: Column, n_slots: Column) -> Column:
    return F.struct(
        source_index.alias("number"), first_slot.alias("first"), n_slots.alias("n")
    )


def _split_quotas(quotas: Column, seed: Column) -> Column:
    """Split a node's quotas between its two children. The left child samples half the blocks, source by source."""

    def make_state(drawn: Column, n_blocks: Column, n_draws: Column) -> Column:
        return F.struct(
            drawn.alias("drawn"), n_blocks.alias("n_blocks"), n_draws.alias("n_draws")
        )

    def sample_source(acc: Column, quota: Column) -> Column:
        return let(
            hypergeometric(
                quota["n"],
                acc["n_blocks"],
                acc["n_draws"],
                F.xxhash64(seed, quota["number"]),
            ),
            lambda n: make_state(
                F.array_append(acc["drawn"], n),
                acc["n_blocks"] - quota["n"],
                acc["n_draws"] - n,
            ),
        )

    def build_children(drawn: Column) -> Column:
        left = F.zip_with(
            quotas, drawn, lambda quota, n: _quota(quota["number"], quota["first"], n)
        )
        right = F.zip_with(
            quotas,
            drawn,
            lambda quota, n: _quota(
                quota["number"], quota["first"] + n, quota["n"] - n
            ),
        )
        return F.array(
            *(F.filter(side, lambda quota: quota["n"] > 0) for side in (left, right))
        )

    total = F.aggregate(
        quotas, F.lit(0).cast("bigint"), lambda acc, quota: acc + quota["n"]
    )
    initial_state = make_state(
        F.array().cast("array<bigint>"), total, F.shiftright(total + F.pmod(seed, 2), 1)
    )
    return F.aggregate(
        quotas, initial_state, sample_source, lambda acc: build_children(acc["drawn"])
    )


def hypergeometric(
    n_good: Column, n_total: Column, n_draws: Column, seed: Column
) -> Column:
    """Sample how many of ``n_good`` items appear in ``n_draws`` draws without replacement from ``n_total`` items.

    Uses the Gumbel-max trick: each possible count is scored by its log-probability, derived from its ratio to the
    previous count's, plus Gumbel noise. Counts far from the mean are skipped; by Hoeffding's bound, their total
    probability is below 1e-21.
    """
    n_bad = n_total - n_good
    mean = n_draws * F.zeroifnull(F.try_divide(n_good, n_total))
    max_deviation = 5 * F.sqrt(F.least(n_good, n_draws))
    min_count = F.greatest(F.lit(0), n_draws - n_bad, F.floor(mean - max_deviation))
    max_count = F.least(n_good, n_draws, F.ceil(mean + max_deviation))

    def make_state(log_weight: Column, score: Column, count: Column) -> Column:
        return F.struct(
            log_weight.alias("log_weight"),
            F.struct(score.alias("score"), count.alias("n")).alias("best"),
        )

    def update_state(acc: Column, count: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, count), 12) + 0.5) / 2.0**52
        ratio = (
            (n_good - count)
            / (count + 1)
            * (n_draws - count)
            / (n_bad - n_draws + count + 1)
        )
        candidate = make_state(
            acc["log_weight"] + F.log(ratio),
            acc["log_weight"] - F.log(-F.log(uniform)),
            count,
        )
        return let(
            candidate,
            lambda state: state.withField(
                "best", F.greatest(state["best"], acc["best"])
            ),
        )

    initial_state = make_state(F.lit(0.0), F.lit(float("-inf")), min_count)
    return F.aggregate(
        F.sequence(min_count, max_count),
        initial_state,
        update_state,
        lambda acc: acc["best"]["n"],
    )
