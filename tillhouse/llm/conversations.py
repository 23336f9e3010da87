"""Repair conversation structure with rank-convergence parallel Viterbi (Maleki et al., 2014).

Conversations are split into chunks of bounded size, so no task has to hold a whole conversation. Each chunk
computes its backward costs from speculative vectors. These usually converge up to a constant, at which point
the costs at the start of the chunk are independent of later chunks. Fix-up passes propagate results from
neighbouring chunks until all chunks have converged. The combined costs determine every edit. Each chunk's
entry state is resolved the same way, so all chunks can trace their edits in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_repeat,
    arrow_udf,
    coalesce,
    collect_list,
    concat,
    count,
    element_at,
    get,
    greatest,
    left,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    right,
    rtrim,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    try_sum,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.functions import col

from tillhouse.functions.columns import first_matching_label, named, make_struct
from tillhouse.llm import turn_grammar as grammar
from tillhouse.llm.arrays import to_list_array, segment_ids, concat_ranges, find_runs
from tillhouse.llm.staging import StageFn, staged, workspace
from tillhouse.llm.texts import sanitize_text
from tillhouse.llm.turn_grammar import (
    BLANK,
    DUPLICATE,
    ROLES,
    SOUND,
    TRUNCATED,
    EditCosts,
    Trellis,
)

CHUNK_TURNS = 256
DEFAULT_COSTS = EditCosts()
COUNT_COLUMNS = ["blank", "duplicate", "truncated", "illegal", "cost"]

_TURN_FIELDS = ["turn", "role", "text", "digest"]
# Ties on turn number and role are broken by a text prefix of this length, then by a digest of the full text.
_SORT_PREFIX_CHARS = 64
# Number of low bits below the partition id in a ``monotonically_increasing_id``.
_SERIAL_BITS = 33
_PLAN_TYPE = pa.list_(pa.struct({"place": pa.int32(), "role": pa.string()}))
_REPAIR_TYPE = pa.struct(
    dict.fromkeys(COUNT_COLUMNS, pa.int64())
    | {"audit": pa.string(), "plan": _PLAN_TYPE}
)


def _range_partition_turns(turns: DataFrame) -> DataFrame:
    """Sort turns into evenly sized range partitions, which may split a conversation even between identical rows."""
    role = sanitize_text("role")
    text = sanitize_text("text")
    last_character = right(rtrim(text, lit(" \t\n\x0b\x0c\r")), lit(1))
    fault = first_matching_label(
        {BLANK: last_character == "", SOUND: last_character.isin(*".!?")}, TRUNCATED
    )
    role_conditions = {
        role_id: role.startswith(initial)
        for role_id, initial in enumerate(ROLES)
        if initial
    }
    speaker = first_matching_label(role_conditions, ROLES.index(None))
    digest = unhex(md5(concat(length(role).cast("string"), lit(":"), role, text)))
    columns = named(
        turn=col("turn").cast("long"),
        role=role,
        text=text,
        digest=digest,
        speaker=speaker,
        fault=fault,
    )
    sort_keys = [
        "conv_id",
        "turn",
        "role",
        left("text", lit(_SORT_PREFIX_CHARS)),
        "digest",
    ]
    rows = turns.select("conv_id", *columns, spark_partition_id().alias("origin"))
    return (
        rows.repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .drop("origin")
    )


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], chunk_turns: int
) -> Iterator[pa.RecordBatch]:
    """Group sorted turns into chunks and flag duplicates within each. ``is_whole`` is false at batch boundaries."""
    for batch in batches:
        conv_codes = (
            batch["conv_id"]
            .dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
        )
        _, lengths = find_runs(conv_codes)
        starts, sizes = find_runs(conv_codes, concat_ranges(0, lengths) // chunk_turns)
        is_first = np.zeros(len(batch), bool)
        dedup_keys = (
            segment_ids(sizes) * len(batch)
            + batch["digest"].dictionary_encode().indices.to_numpy()
        )
        is_first[np.unique(dedup_keys, return_index=True)[1]] = True
        faults = np.maximum(
            batch["fault"].to_numpy(), np.where(is_first, SOUND, DUPLICATE)
        )
        symbols = (batch["speaker"].to_numpy() + len(ROLES) * faults).astype(np.int32)
        is_whole = (
            (sizes == np.repeat(lengths, lengths)[starts])
            & (starts > 0)
            & (starts + sizes < len(batch))
        )
        columns = {
            "conv_id": batch["conv_id"].take(starts),
            "is_whole": is_whole,
            "symbols": to_list_array(symbols, sizes),
        }
        yield pa.record_batch(
            columns
            | {f"{name}s": to_list_array(batch[name], sizes) for name in _TURN_FIELDS}
        )


def _with_chunk_numbers(chunks: DataFrame) -> DataFrame:
    """Add the ``chunk`` index, the ``chunks`` count and a ``position`` that is consecutive within a conversation."""
    chunks = chunks.withColumn(
        "range", struct("conv_id", shiftright("serial", _SERIAL_BITS).alias("number"))
    )
    # The window stays small: a conversation has at most one row per range partition.
    conv_window = Window.partitionBy("range.conv_id")
    partition_offsets = (
        chunks.groupBy("range")
        .agg(*named(first=F.min("serial"), size=count("*")))
        .withColumns(
            {
                "before": F.sum("size").over(conv_window.orderBy("first"))
                - col("size"),
                "chunks": F.sum("size").over(conv_window),
                "opening": F.min("first").over(conv_window),
            }
        )
    )
    chunk = col("before") + col("serial") - col("first")
    return chunks.join(partition_offsets, "range").withColumns(
        {"chunk": chunk, "position": col("opening") + chunk}
    )


def _mark_cross_chunk_duplicates(chunks: DataFrame) -> DataFrame:
    """Flag turns in ``symbols`` that duplicate a turn in an earlier chunk of the same conversation."""
    turn_digests = chunks.select(
        "conv_id", "serial", posexplode("digests").alias("place", "digest")
    )
    first_seen = turn_digests.groupBy("conv_id", "digest").agg(
        F.min(struct("serial", "place")).alias("first")
    )
    first_seen_by_chunk = first_seen.groupBy("first.serial").agg(
        collect_list("first.place").alias("fresh")
    )

    def mark_duplicate(symbol: Column, index: Column) -> Column:
        duplicate_symbol = greatest(
            symbol, symbol % len(ROLES) + len(ROLES) * DUPLICATE
        )
        return when(array_contains("fresh", index), symbol).otherwise(duplicate_symbol)

    return chunks.join(first_seen_by_chunk, "serial", "left").withColumn(
        "symbols", transform("symbols", mark_duplicate)
    )


def propagate_chunk_outcomes(
    speculative: DataFrame, step: int, stage: StageFn
) -> DataFrame:
    """Return, as ``given``, the resolved outcome of each chunk's neighbour at offset ``step``.

    ``outcomes`` maps each possible outcome of the neighbour to the chunk's own outcome; its entries must all be
    equal if there is no neighbour. Each pass composes the mapping of every unconverged chunk with that of the
    nearest chunk it does not yet cover. This doubles the offset (pointer jumping), so even a sequence that never
    converges on its own needs only a logarithmic number of passes.
    """
    converged = array_min("outcomes") == array_max("outcomes")
    chunks, offset = stage(speculative), step
    while not chunks.filter(~converged).isEmpty():
        neighbours = chunks.select(
            *named(position=col("position") - offset, offered="outcomes")
        )
        composed = transform("offered", lambda outcome: get("outcomes", outcome))
        outcomes = (
            when(converged, col("outcomes")).otherwise(composed).alias("outcomes")
        )
        chunks = stage(
            chunks.join(neighbours, "position", "left").select("position", outcomes)
        )
        offset = 2 * offset
    return chunks.select(
        *named(position=col("position") - step, given=get("outcomes", 0))
    )


def _apply_per_chunk(
    func, return_type: pa.DataType, schema: str, *args: Column | str
) -> Column:
    """Apply ``func(symbols, *args)`` to each chunk, memoized because short conversations have few distinct patterns."""

    @arrow_udf(schema)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_func = lru_cache(maxsize=4_096)(func)
        for batch in batches:
            symbols, *arg_values = (column.to_pylist() for column in batch.flatten())
            yield pa.array(
                map(cached_func, map(bytes, symbols), *arg_values), return_type
            )

    return apply.asNondeterministic()(struct("symbols", *args))


def _resolve_chunk_boundaries(
    chunks: DataFrame, trellis: Trellis, stage: StageFn
) -> DataFrame:
    """Compute the boundary context that each chunk needs from its neighbours, keyed by ``serial``."""
    is_first = col("chunk") == 0
    is_last = col("chunk") == col("chunks") - 1
    columns = [
        "serial",
        "position",
        "chunk",
        "chunks",
        "symbols",
        array_max("turns").alias("last_turn"),
    ]
    chunks = stage(
        _mark_cross_chunk_duplicates(_with_chunk_numbers(chunks)).select(*columns)
    )

    def resolve(
        df: DataFrame,
        outcomes: Column,
        step: int,
        is_endpoint: Column,
        initial: int,
        output_col: str,
    ) -> DataFrame:
        fixed_outcomes = array_repeat(get("outcomes", initial), size("outcomes"))
        speculative = df.withColumn("outcomes", outcomes)
        speculative = speculative.select(
            "position",
            when(is_endpoint, fixed_outcomes)
            .otherwise(col("outcomes"))
            .alias("outcomes"),
        )
        resolved = df.join(
            propagate_chunk_outcomes(speculative, step, stage), "position", "left"
        )
        return resolved.withColumn(
            output_col, when(is_endpoint, initial).otherwise(col("given"))
        ).drop("given")

    def compute_exit_states(symbols: bytes, vector_after: int) -> list[int]:
        return [
            trellis.trace(symbols, state, vector_after)[-1].state
            for state in grammar.STATES
        ]

    udf_types = pa.list_(pa.int32()), "array<int>"
    with_costs = resolve(
        chunks,
        _apply_per_chunk(trellis.speculate, *udf_types),
        1,
        is_last,
        grammar.AT_END,
        "vector_after",
    )
    with_states = resolve(
        with_costs,
        _apply_per_chunk(compute_exit_states, *udf_types, "vector_after"),
        -1,
        is_first,
        grammar.START,
        "state",
    )
    prev_chunk_cols = named(
        position=col("position") + 1,
        symbol_before=element_at("symbols", -1),
        turn_before="last_turn",
    )
    return with_states.join(
        chunks.filter(~is_last).select(*prev_chunk_cols), "position", "left"
    ).drop("position", "last_turn")


def _repair_chunk(
    trellis: Trellis,
    symbols: bytes,
    state: int,
    vector_after: int,
    is_last: bool,
    symbol_before: int | None,
) -> tuple:
    faults = [symbol // len(ROLES) for symbol in symbols]
    role_initials = [
        ROLES[symbol % len(ROLES)]
        for symbol in (symbol_before, *symbols)
        if symbol is not None
    ]
    illegal_count = sum(
        pair not in grammar.LEGAL_PAIRS for pair in pairwise(role_initials)
    )
    audit, cost, plan = trellis.repair(symbols, state, vector_after, is_last)
    return (
        *map(faults.count, (BLANK, DUPLICATE, TRUNCATED)),
        illegal_count,
        cost,
        audit,
        plan,
    )


def _build_repaired_turn(step: Column) -> Column:
    turn, role, text = (
        get(array_col, step["place"]) for array_col in ("turns", "roles", "texts")
    )
    return make_struct(
        turn=turn, role=coalesce(step["role"], role), text=coalesce(text, lit(""))
    )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = DEFAULT_COSTS, chunk_turns: int = CHUNK_TURNS
) -> DataFrame:
    """Apply minimum-cost edits so each conversation is an optional system turn followed by user/assistant pairs.

    Reads ``conv_id``, ``turn``, ``role`` and the full ``text``; other columns are ignored. Returns one row per
    ``chunk`` (zero-based, out of the conversation's ``chunks``) with the ``repaired`` turns and an ``audit``
    string of one letter per edit: Keep, Rerole, Delete or Insert. Cost ties are broken by the smallest audit
    in ASCII order, and the result is independent of chunk boundaries. A conversation may be deleted entirely.

    ``blank``, ``duplicate`` (same role and text as an earlier turn) and ``truncated`` (not ending in . ! or ?)
    count each turn's first fault; blank and duplicate turns are always deleted. ``illegal`` counts invalid
    transitions between adjacent turns, based on role initials, and ``gaps`` counts missing turn numbers.

    A null role or text is treated as empty, null turn numbers sort first, and rows with a null ``conv_id`` form
    one conversation. Turns with the same number are ordered by role, text prefix and digest, so a repeated
    row counts as a duplicate. Empty input returns no rows.
    """
    trellis = Trellis(costs)
    chunk_schema = f"""conv_id {turns.schema["conv_id"].dataType.simpleString()}, is_whole boolean, symbols array<int>,
        turns array<long>, roles array<string>, texts array<string>, digests array<binary>"""
    raw_chunks = _range_partition_turns(turns).mapInArrow(
        partial(_split_into_chunks, chunk_turns=chunk_turns), chunk_schema
    )
    staging_cols = {
        "serial": monotonically_increasing_id(),
        "digests": when(~col("is_whole"), col("digests")),
    }
    chunks = staged(raw_chunks.withColumns(staging_cols), partition_by="is_whole")
    whole_chunks = chunks.filter("is_whole")
    partial_chunks = chunks.filter(~col("is_whole"))
    with workspace(turns.sparkSession) as stage:
        context = staged(_resolve_chunk_boundaries(partial_chunks, trellis, stage))
    single_chunk_context = {
        "chunk": 0,
        "chunks": 1,
        "state": grammar.START,
        "vector_after": grammar.AT_END,
    }
    resolved_chunks = whole_chunks.withColumns(
        {name: lit(value) for name, value in single_chunk_context.items()}
    ).unionByName(
        partial_chunks.drop("symbols").join(context, "serial"), allowMissingColumns=True
    )

    repair_schema = f"{' long, '.join(COUNT_COLUMNS)} long, audit string, plan array<struct<place int, role string>>"
    repair_args = (
        "state",
        "vector_after",
        (col("chunk") == col("chunks") - 1).alias("is_last"),
        "symbol_before",
    )
    repair = _apply_per_chunk(
        partial(_repair_chunk, trellis), _REPAIR_TYPE, repair_schema, *repair_args
    )
    turn_numbers = array_distinct(
        array_compact(array_append("turns", col("turn_before")))
    )
    expected_turns = (
        array_max(turn_numbers).cast("decimal(20)") - array_min(turn_numbers) + 1
    )
    return resolved_chunks.withColumn("repair", repair).select(
        "conv_id",
        "chunk",
        "chunks",
        zeroifnull(expected_turns - size(turn_numbers)).try_cast("long").alias("gaps"),
        *(f"repair.{name}" for name in (*COUNT_COLUMNS, "audit")),
        transform("repair.plan", _build_repaired_turn).alias("repaired"),
    )


def summarize_repairs(repairs: DataFrame) -> DataFrame:
    """Aggregate ``repair_conversations`` output to one row per conversation, with its counts, cost and full audit."""
    audit = array_join(sort_array(collect_list(struct("chunk", "audit")))["audit"], "")
    sums = (try_sum(name).alias(name) for name in ("gaps", *COUNT_COLUMNS))
    return repairs.groupBy("conv_id").agg(*sums, audit.alias("audit"))
