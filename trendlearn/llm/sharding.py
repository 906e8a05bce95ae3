"""Uniformly shuffle rows into exact-size shards using only DataFrame operations (Gustedt, 2003).

A communication matrix specifies how many rows each partition sends to each shard. It is sampled
from the hypergeometric distribution induced by a uniform permutation. Each partition permutes its
rows and distributes them according to its matrix row, then each shard permutes what it receives.

Partitions are assigned by row hash and all random numbers are derived from hashes of the seed, so
results are deterministic across task retries and clusters.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlearn.llm.corpus import row_struct
from trendlearn.llm.offsets import salt_hot_keys, with_offset
from trendlearn.runtime import checkpoint

# The matrix is sampled by recursive bisection; repartition its nodes after this many levels.
HALVINGS_PER_STAGE = 6


def shuffle_into_shards(
    df: DataFrame,
    num_shards: int,
    keys: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, both zero-based and contiguous.

    Shard sizes differ by at most one, with larger shards first. ``keys`` identify rows; only their
    hash is used to compute the permutation, and the full rows are shuffled once.

    Nulls are treated as ordinary values, and row size is ignored. Rows with duplicate keys each
    get a distinct position, regardless of their number. All columns are preserved, except that
    existing ``shard`` and ``slot`` columns are overwritten. With fewer rows than shards, including
    empty input, the trailing shards are empty.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed = salt_hot_keys(df.select(F.xxhash64(*keys).alias("key"), row_struct()))
    copy_index = F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("copy")
    row_keys = checkpoint(keyed.groupBy("key").count().select("key", copy_index))
    sorted_assignments = F.sort_array(
        F.collect_list(F.struct("copy", "shard", "slot"))
    ).alias("places")
    assignments = (
        _assign_shards(row_keys, num_shards, seed)
        .groupBy("key")
        .agg(sorted_assignments)
    )

    key_window = Window.partitionBy("key").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    assignment = F.col("places")[F.row_number().over(key_window) - 1]
    assigned = keyed.join(assignments, "key").select("row", assignment.alias("place"))
    row = F.col("row").withField("shard", F.col("place.shard"))
    return assigned.select(
        row.withField("slot", F.col("place.slot")).alias("row")
    ).select("row.*")


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write Parquet partitioned by ``shard``. Files read in name order are sorted by ``slot``."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(folder)


def hypergeometric(
    draws: Column, successes: Column, population: Column, salt: Column
) -> Column:
    """Sample how many ``successes`` occur in ``draws`` from ``population`` without replacement.

    Uses weighted reservoir sampling: each outcome in turn replaces the sample with probability
    equal to its share of the cumulative mass. Outcomes far from the mean are skipped, as their
    combined probability is below double precision.
    """
    success_rate = F.zeroifnull(F.try_divide(successes, population))
    mean = draws * success_rate
    max_deviation = 10 * F.sqrt(mean * (1 - success_rate)) + 30
    low = F.greatest(
        F.lit(0), draws + successes - population, F.floor(mean - max_deviation)
    )
    high = F.least(draws, successes, F.ceil(mean + max_deviation))

    def update_sample(state: Column, k: Column) -> Column:
        numerator = state["chance"] * (successes - k + 1) * (draws - k + 1)
        probability = 1 - 1 / (1 + numerator / k / (population - successes - draws + k))
        uniform = F.shiftrightunsigned(F.xxhash64(salt, k), 11) / 2.0**53
        sample = F.when(uniform < probability, k).otherwise(state["pick"])
        return F.struct(probability.alias("chance"), sample.alias("pick"))

    initial_state = F.struct(F.lit(1.0).alias("chance"), low.alias("pick"))
    final_state = F.aggregate(F.sequence(low + 1, high), initial_state, update_sample)
    return F.when(low < high, final_state["pick"]).otherwise(low)


def communication_matrix(
    sizes: DataFrame, depth: int, quotas: list[int], seed: int
) -> DataFrame:
    """Sample how many rows each ``partition`` ``sends`` to each shard to meet the shard quotas.

    ``sizes`` holds the row ``count`` of each non-empty partition out of ``2**depth``. Starting from
    the full partition range, each range's counts are recursively split between its two halves.
    """
    partitions = sizes.sparkSession.range(2**depth).toDF("partition")
    counts = partitions.join(sizes, "partition", "left")
    partition_sizes = F.collect_list(
        F.struct("partition", F.zeroifnull("count").alias("size"))
    )
    nodes = counts.agg(
        F.sort_array(partition_sizes)["size"].alias("sizes")
    ).withColumns(
        {"node": F.lit(1).cast("long"), "sends": F.lit(quotas).cast("array<long>")}
    )
    half = F.shiftright(F.size("sizes"), 1)
    left = F.slice("sizes", 1, half)
    right = F.slice("sizes", half + 1, half)
    left_counts = _multivariate_hypergeometric(
        _array_sum(left), F.col("sends"), F.xxhash64("node", F.lit(seed))
    )
    right_counts = F.zip_with(
        "sends", "drawn", lambda total, left_count: total - left_count
    )
    left_id = 2 * F.col("node")
    children = F.array(
        F.struct(
            left.alias("sizes"), left_id.alias("node"), F.col("drawn").alias("sends")
        ),
        F.struct(
            right.alias("sizes"),
            (left_id + 1).alias("node"),
            right_counts.alias("sends"),
        ),
    )
    for level in range(depth):
        if level and level % HALVINGS_PER_STAGE == 0:
            nodes = nodes.repartition(2**level // 4, "node")
        nodes = nodes.withColumn("drawn", left_counts).select(F.inline(children))
    return nodes.select((F.col("node") - 2**depth).alias("partition"), "sends")


def _array_sum(values: Column) -> Column:
    return F.aggregate(
        values, F.lit(0).cast("long"), lambda total, value: total + value
    )


def _multivariate_hypergeometric(
    draws: Column, category_sizes: Column, salt: Column
) -> Column:
    """Sample per-category counts for ``draws`` items taken without replacement."""

    def make_state(draws: Column, population: Column, drawn: Column) -> Column:
        return F.struct(
            draws.alias("draws"), population.alias("population"), drawn.alias("drawn")
        )

    def sample_category(state: Column, category_size: Column) -> Column:
        def update_state(n: Column) -> Column:
            drawn = F.array_append(state["drawn"], n)
            return make_state(
                state["draws"] - n, state["population"] - category_size, drawn
            )

        category_salt = F.xxhash64(salt, F.size(state["drawn"]))
        n = hypergeometric(
            state["draws"], category_size, state["population"], category_salt
        )
        return F.transform(F.array(n), update_state)[0]

    empty = F.array().cast("array<long>")
    return F.aggregate(
        category_sizes,
        make_state(draws, _array_sum(category_sizes), empty),
        sample_category,
    )["drawn"]


def _assign_shards(row_keys: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows uniquely identified by ``key`` and ``copy``."""

    def seeded_hash(namespace: str) -> Column:
        return F.xxhash64("key", "copy", F.lit(seed), F.lit(namespace))

    total = row_keys.count()
    quotas = [
        total // num_shards + (shard < total % num_shards)
        for shard in range(num_shards)
    ]
    depth = total.bit_length() // 2
    row_keys = row_keys.withColumn(
        "partition", F.pmod(seeded_hash("partition"), F.lit(2**depth))
    )
    matrix = communication_matrix(
        row_keys.groupBy("partition").count(), depth, quotas, seed
    )
    prefix_sums = F.aggregate(
        "sends",
        F.array(F.lit(0).cast("long")),
        lambda sums, n: F.array_append(sums, F.element_at(sums, -1) + n),
    )
    boundaries = checkpoint(matrix.select("partition", prefix_sums.alias("firsts")))

    def bisect(shard: Column, step: Column) -> Column:
        reached_boundary = F.get("firsts", shard + step) <= F.col("rank")
        return F.when(reached_boundary, shard + step).otherwise(shard)

    steps = F.lit([2**power for power in reversed(range(num_shards.bit_length()))])
    shuffle_window = Window.partitionBy("partition").orderBy(
        seeded_hash("send"), "key", "copy"
    )
    ranked = row_keys.join(boundaries, "partition").withColumn(
        "rank", F.row_number().over(shuffle_window) - 1
    )
    shard = F.aggregate(steps, F.lit(0), bisect).alias("shard")
    assigned = checkpoint(ranked.select("key", "copy", shard))

    bucket = F.pmod(seeded_hash("receive"), F.lit(int(quotas[0] ** 0.5) + 1))
    indexed = with_offset(
        assigned, "shard", bucket, [seeded_hash("receive"), "key", "copy"], F.lit(1)
    )
    return indexed.withColumnRenamed("offset", "slot")
