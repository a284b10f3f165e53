"""Best-fit packing of documents into training sequences of several allowed lengths.

Only documents that exceed the maximum sequence length are split (Ding et al., "Fewer Truncations
Improve Language Modeling", 2024). The pieces are hash-partitioned into shards of bounded size, and
each shard is packed using best-fit decreasing: a piece goes into the open sequence with the tightest
fit, or into a new sequence of the length with the lowest cost per token. Finally, each sequence is
resized to the cheapest length that fits its contents. Padding is mostly limited to the last few
sequences of each shard.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.llm.frames import (
    apply_to_groups,
    quoted_col,
    checkpoint_and_clean_shuffle,
)

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
PIECES_PER_SHARD = 20_000

_PLACEMENT_SCHEMA = """doc_id LONG, piece LONG, doc_offset LONG, n_tokens LONG,
    bin_id LONG, bin_capacity LONG, bin_offset LONG, bin_tokens LONG"""


def step_costs(
    lengths: Iterable[int] = SEQUENCE_LENGTHS,
    overhead: float = 128,
    attention_parity: float = 32_768,
) -> dict[int, float]:
    """Estimate the training step cost of each sequence length, in token equivalents.

    The cost is the sum of a fixed ``overhead``, the token count and a quadratic attention term,
    which equals the token count at length ``attention_parity``.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


def best_fit_decreasing(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack ``sizes``, given in descending order. Return each item's bin and offset, and each bin's capacity."""
    bin_ids, offsets, bin_loads = [], [], []
    # Distinct amounts of free space in ascending order, and the bins that have each amount.
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = {}
    remaining_tokens = sum(sizes)
    for size in sizes:
        fit_index = bisect_left(free_spaces, size)
        if fit_index < len(free_spaces):
            free_space = free_spaces[fit_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del bins_by_free_space[free_spaces.pop(fit_index)]
        else:
            _, free_space = min(
                (cost / min(length, remaining_tokens), length)
                for length, cost in costs.items()
                if length >= size
            )
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += size
        remaining_tokens -= size
        if free_space > size:
            if free_space - size not in bins_by_free_space:
                insort(free_spaces, free_space - size)
            bins_by_free_space.setdefault(free_space - size, []).append(bin_id)
    capacities = [
        min((cost, length) for length, cost in costs.items() if length >= load)[1]
        for load in bin_loads
    ]
    return bin_ids, offsets, capacities


def pack_sequences(
    docs: DataFrame,
    costs: Mapping[int, float] | None = None,
    id_col: str = "doc_id",
    length_col: str = "n_tokens",
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Pack all document tokens into sequences. ``costs`` maps each allowed sequence length to its cost.

    Returns one row per piece. ``doc_id``, ``piece`` (zero-based), ``doc_offset`` and ``n_tokens``
    identify the token range; ``bin_id`` and ``bin_offset`` give its sequence and position;
    ``bin_capacity`` and ``bin_tokens`` describe that sequence. Bin ids are unique but not
    consecutive, and do not depend on input partitioning.

    Rows with a null, zero or negative length produce no pieces. Rows with null or duplicate ids
    are packed normally, once per row.
    """
    costs = dict(step_costs() if costs is None else costs)
    if not costs or min(costs) < 1:
        raise ValueError("At least one positive sequence length must be permitted.")
    max_length = max(costs)
    doc_lengths = docs.select(
        quoted_col(id_col).cast("long").alias("doc_id"),
        quoted_col(length_col).cast("long").alias("length"),
    )
    pieces = (
        checkpoint_and_clean_shuffle(doc_lengths)
        .filter("length > 0")
        .selectExpr(
            "doc_id",
            "length",
            f"explode(sequence(0L, (length - 1) DIV {max_length})) AS piece",
        )
        .selectExpr(
            "doc_id",
            "piece",
            f"piece * {max_length} AS doc_offset",
            f"least(length - doc_offset, {max_length}) AS n_tokens",
        )
    )
    num_shards = max(1, math.ceil(pieces.count() / pieces_per_shard))
    # Count duplicate rows and distribute them round-robin across shards to avoid skew.
    sharded_pieces = (
        pieces.groupBy(*pieces.columns)
        .count()
        .selectExpr(
            "*", f"explode(sequence(0L, least(count, {num_shards}) - 1)) AS turn"
        )
        .selectExpr(
            *pieces.columns,
            f"pmod(pmod(xxhash64(doc_id, piece, n_tokens), {num_shards}) + turn, {num_shards}) AS shard",
            f"(count - turn + {num_shards} - 1) DIV {num_shards} AS copies",
        )
    )

    def pack_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [
                ("n_tokens", "descending"),
                ("doc_id", "ascending"),
                ("piece", "ascending"),
            ]
        )
        table = table.take(np.repeat(np.arange(len(table)), table["copies"].to_numpy()))
        sizes = table["n_tokens"].to_numpy()
        bin_ids, offsets, capacities = map(
            np.array, best_fit_decreasing(sizes.tolist(), costs)
        )
        placement_columns = {
            "bin_id": table["shard"].to_numpy() << 32 | bin_ids,
            "bin_capacity": capacities[bin_ids],
            "bin_offset": offsets,
            "bin_tokens": np.bincount(bin_ids, sizes).astype(np.int64)[bin_ids],
        }
        return pa.table(
            {
                **{
                    name: table[name]
                    for name in ("doc_id", "piece", "doc_offset", "n_tokens")
                },
                **placement_columns,
            }
        )

    return apply_to_groups(sharded_pieces, ["shard"], pack_shard, _PLACEMENT_SCHEMA)


def packing_summary(placements: DataFrame) -> DataFrame:
    """Summarize ``pack_sequences`` output by sequence length: ``bins``, ``tokens``, ``padding`` and fraction ``filled``."""
    bins_by_capacity = placements.filter("bin_offset = 0").groupBy("bin_capacity")
    return bins_by_capacity.agg(
        F.count("*").alias("bins"), F.sum("bin_tokens").alias("tokens")
    ).selectExpr(
        "*",
        "bins * bin_capacity - tokens AS padding",
        "tokens / (bins * bin_capacity) AS filled",
    )
