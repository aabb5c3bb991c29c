"""Mix sources to target sizes, where a document may belong to several sources.

Documents are grouped by their membership *pattern*, the set of sources they belong to. A minimum-cost flow allocates
each pattern's words to the source quotas. The k-th use of a word costs k, so unused text is preferred over repetition.
Documents are then sampled from each pattern, deterministically for a given seed, to match its allocation.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Mapping
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.runtime import get_shared_dir

WORD = r"[^\x20\x09-\x0D]+"
# Default weights, assigned round-robin to the sources in name order.
SOURCE_WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
MAX_PATTERNS = 100_000

Source = str | None
Pattern = tuple[Source, ...]


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mix with round-robin source weights 1, 2, 3."""
    return mix_by_weight(spark.read.parquet(f"{data_dir}/documents.parquet"))


def mix_by_weight(
    documents: DataFrame,
    weights: Mapping[Source, float] | None = None,
    share: float = 1.0,
) -> DataFrame:
    """Build a weighted mix of single-``source`` documents, targeting ``share`` times their total word count.

    Weights default to ``SOURCE_WEIGHTS``, assigned round-robin. Each output row has ``doc_id``, ``size`` in words, its
    source's ``source_size`` and ``target``, the words ``taken`` and the number of ``copies``. Null text has size 0. A
    null source is treated as a separate source and sorts last; sources missing from ``weights`` are not sampled. Other
    columns are ignored. See :func:`mix_sources` for the remaining behaviour.
    """
    spark = documents.sparkSession
    get_shared_dir(spark)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    doc_sizes = documents.select(
        "doc_id", F.array("source").alias("sources"), size.alias("size")
    ).checkpoint()

    sizes = {
        pattern[0]: word_count
        for pattern, (word_count, _) in _pattern_totals(doc_sizes).items()
    }
    if weights is None:
        weights = dict(
            zip(
                sorted(sizes, key=lambda source: (source is None, source)),
                cycle(SOURCE_WEIGHTS),
            )
        )
    targets = capped_targets(sizes, weights, share * sum(sizes.values()))
    source_targets = spark.createDataFrame(
        [
            ([source], word_count, targets[source])
            for source, word_count in sizes.items()
        ],
        "sources array<string>, source_size long, target double",
    )
    return (
        mix_sources(doc_sizes, targets)
        .join(F.broadcast(source_targets), "sources")
        .select("doc_id", "size", "source_size", "target", "taken", "copies")
    )


def capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_repeats: int = MAX_REPEATS,
) -> dict[Source, float]:
    """Split ``total`` by weight, cap each source at ``max_repeats`` times its size and redistribute the excess."""
    targets = dict.fromkeys(sizes, 0.0)
    weighted_sources = [source for source in sizes if weights.get(source, 0) > 0]
    remaining_weight = sum(weights[source] for source in weighted_sources)
    for source in sorted(
        weighted_sources, key=lambda source: sizes[source] / weights[source]
    ):
        targets[source] = float(
            min(max_repeats * sizes[source], total * weights[source] / remaining_weight)
        )
        total -= targets[source]
        remaining_weight -= weights[source]
    return targets


def mix_sources(
    documents: DataFrame,
    quotas: Mapping[Source, float],
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
    bucket_rows: int = 256,
) -> DataFrame:
    """Compute the number of copies of each document needed to meet the source quotas, as far as the data allows.

    ``documents`` must have ``doc_id``, ``size`` and a ``sources`` array. The result adds ``copies``, ``taken`` (size
    times copies) and ``credits``, the fraction of ``taken`` attributed to each source. Documents are never split, so a
    pattern deviates from its allocation by at most half a document, and copy counts within a pattern differ by at most
    one. Sampling depends only on ``seed`` and the input rows. Rows with null or empty ``sources``, or a null or zero
    size, get no copies. Duplicate rows and null ids are treated as ordinary documents. Other columns are ignored, and
    empty input returns no rows.

    Only per-pattern totals are collected to the driver, up to ``MAX_PATTERNS``. Each pattern's documents are hashed
    into buckets of about ``bucket_rows`` rows, which spreads a skewed source across many tasks.
    """
    spark = documents.sparkSession
    get_shared_dir(spark)
    normalised = documents.select(
        "doc_id",
        F.array_sort(
            F.array_distinct(F.coalesce("sources", F.array().cast("array<string>")))
        ).alias("sources"),
        F.greatest(F.col("size").cast("long"), F.lit(0)).alias("size"),
    )
    totals = _pattern_totals(normalised)
    flows = solve_word_allocation(
        {pattern: words for pattern, (words, _) in totals.items()}, quotas, max_repeats
    )
    plan_rows = []
    for pattern_id, (pattern, (words, count)) in enumerate(totals.items()):
        flow = sum(flows[pattern].values())
        credits = [
            (source, amount / flow)
            for source, amount in flows[pattern].items()
            if amount
        ]
        plan_rows.append(
            (
                list(pattern),
                pattern_id,
                *divmod(flow, max(words, 1)),
                -(-count // bucket_rows),
                credits,
            )
        )
    plan = spark.createDataFrame(
        plan_rows,
        "sources array<string>, pattern int, passes int, rest long, buckets long, "
        "credits array<struct<source: string, share: double>>",
    )

    # Every document gets ``passes`` copies. The remainder is filled with whole buckets, then one partial bucket.
    hashed = normalised.join(F.broadcast(plan), "sources").withColumn(
        "draw", F.xxhash64(F.lit(seed), "doc_id")
    )
    hashed = hashed.withColumn("bucket", F.pmod("draw", "buckets"))
    running_sum = F.sum("bucket_size").over(
        Window.partitionBy("pattern").orderBy("bucket")
    )
    bucket_budgets = (
        hashed.groupBy("pattern", "bucket", "rest")
        .agg(F.sum("size").alias("bucket_size"))
        .select(
            "pattern",
            "bucket",
            "bucket_size",
            (F.col("rest") - running_sum + F.col("bucket_size")).alias("room"),
        )
    )
    buckets = (
        hashed.groupBy("pattern", "bucket")
        .agg(
            F.array_sort(F.collect_list(F.struct("draw", "size", "doc_id"))).alias(
                "members"
            )
        )
        .join(bucket_budgets, ["pattern", "bucket"])
        .withColumn("is_whole", F.col("room") >= F.col("bucket_size"))
        .withColumn(
            "picks",
            F.when(
                ~F.col("is_whole") & (F.col("room") > 0),
                _greedy_fill(F.col("members"), F.col("room")),
            ),
        )
    )
    size = F.col("member.size")
    is_selected = F.col("is_whole") | F.coalesce(
        F.get("picks", F.col("place")), F.lit(False)
    )
    copies = F.when(size > 0, F.col("passes") + is_selected.cast("int")).otherwise(0)
    return (
        buckets.select(
            "pattern",
            "is_whole",
            "picks",
            F.posexplode_outer("members").alias("place", "member"),
        )
        .join(F.broadcast(plan), "pattern")
        .select(
            "member.doc_id",
            "sources",
            size,
            copies.alias("copies"),
            (copies * size).alias("taken"),
            "credits",
        )
    )


def _pattern_totals(documents: DataFrame) -> dict[Pattern, tuple[int, int]]:
    """Return the word count and document count of each pattern, in deterministic order."""
    totals = (
        documents.groupBy("sources")
        .agg(F.sum("size"), F.count("*"))
        .orderBy("sources")
        .take(MAX_PATTERNS + 1)
    )
    if len(totals) > MAX_PATTERNS:
        raise ValueError(
            f"more than {MAX_PATTERNS} combinations of sources; merge small sources first"
        )
    return {
        tuple(sources): (word_count, doc_count)
        for sources, word_count, doc_count in totals
    }


def _greedy_fill(members: Column, budget: Column) -> Column:
    """Return a boolean mask that greedily selects, in order, the members that fit within ``budget``.

    One extra member is selected if that brings the total closer to the budget. If the error exceeds 1% of the budget,
    an alternative that starts with the member closest in size to the budget is used when it is more accurate.
    """
    sizes = members["size"]

    def select_if_fits(state: Column, size: Column) -> Column:
        is_first = F.size(state["picks"]) + 1 == state["first"]
        fits = ~is_first & (size <= state["left"])
        remaining = state["left"] - F.when(fits, size).otherwise(0)
        return state.withField("left", remaining).withField(
            "picks", F.array_append(state["picks"], is_first | fits)
        )

    def add_smallest_if_closer(state: Column) -> Column:
        skipped = F.zip_with(
            sizes, state["picks"], lambda size, is_selected: F.when(~is_selected, size)
        )
        smallest = F.array_min(skipped)
        pos = F.array_position(skipped, smallest).cast("int")
        with_smallest = F.concat(
            F.slice(state["picks"], 1, pos - 1),
            F.lit([True]),
            F.slice(state["picks"], pos + 1, F.size(members)),
        )
        updated_state = state.withField("left", state["left"] - smallest).withField(
            "picks", with_smallest
        )
        return F.when(smallest < 2 * state["left"], updated_state).otherwise(state)

    def build_candidate(first: Column) -> Column:
        remaining = budget - F.coalesce(F.get(sizes, first - 1), F.lit(0))
        state = F.struct(
            first.alias("first"),
            remaining.alias("left"),
            F.array().cast("array<boolean>").alias("picks"),
        )
        return F.aggregate(sizes, state, select_if_fits, add_smallest_if_closer)

    def choose_candidate(candidates: Column) -> Column:
        use_seeded_order = F.abs(candidates[0]["left"]) <= F.greatest(
            budget / 100, F.abs(candidates[1]["left"])
        )
        return F.when(use_seeded_order, candidates[0]["picks"]).otherwise(
            candidates[1]["picks"]
        )

    size_errors = F.transform(sizes, lambda size: F.abs(budget - size))
    closest_pos = F.array_position(size_errors, F.array_min(size_errors)).cast("int")
    return F.transform(
        F.array(F.transform(F.array(F.lit(0), closest_pos), build_candidate)),
        choose_candidate,
    )[0]


def solve_word_allocation(
    capacities: Mapping[Pattern, int],
    quotas: Mapping[Source, float],
    max_repeats: int = MAX_REPEATS,
) -> dict[Pattern, dict[Source, int]]:
    """Allocate words from patterns to source quotas as a min-cost max-flow, where the cost is repetition.

    Each pattern has one incoming edge per pass, with its word count as capacity and the pass number as cost. All other
    edges have zero cost, so the successive shortest paths are all augmenting paths of pass 1, then of pass 2, and so
    on. A path may reroute a pattern's flow from a saturated source to another source. Reroutable patterns are indexed
    by source pair, so the search only visits sources, regardless of the number of patterns.
    """
    demand = defaultdict(
        int, {source: max(0, round(quota)) for source, quota in quotas.items()}
    )
    flows = {pattern: dict.fromkeys(pattern, 0) for pattern in capacities}
    # reroutable[a][b] lists the patterns that have sent flow to source a and could send it to source b instead.
    reroutable: dict[Source, dict[Source, list[Pattern]]] = defaultdict(
        lambda: defaultdict(list)
    )
    dead_ends: set[Source] = set()

    def find_augmenting_path(start: Pattern) -> list[tuple[Pattern, Source, int]]:
        """Return the edges from a source with unmet demand back to ``start``, marked +1 (forward) or -1 (reverse)."""
        paths = {
            source: [(start, source, 1)] for source in start if source not in dead_ends
        }
        for source, path in paths.items():
            if demand[source]:
                return path
        queue = deque(paths)
        while queue:
            source = queue.popleft()
            for neighbour, patterns in reroutable[source].items():
                if neighbour in paths or neighbour in dead_ends:
                    continue
                while patterns and not flows[patterns[-1]][source]:
                    patterns.pop()
                if patterns:
                    paths[neighbour] = [
                        (patterns[-1], neighbour, 1),
                        (patterns[-1], source, -1),
                        *paths[source],
                    ]
                    if demand[neighbour]:
                        return paths[neighbour]
                    queue.append(neighbour)
        dead_ends.update(paths)
        return []

    for _ in range(max_repeats):
        for start, supply in capacities.items():
            while supply and (path := find_augmenting_path(start)):
                end = path[0][1]
                delta = min(
                    supply,
                    demand[end],
                    *(
                        flows[pattern][source]
                        for pattern, source, sign in path
                        if sign < 0
                    ),
                )
                for pattern, source, sign in path:
                    for neighbour in () if flows[pattern][source] else pattern:
                        reroutable[source][neighbour].append(pattern)
                    flows[pattern][source] += sign * delta
                demand[end] -= delta
                supply -= delta
    return flows
