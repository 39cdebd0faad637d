"""Compute one period of an earliest-deadline-first schedule, in parallel over slot ranges.

Sources of equal weight have the same releases and deadlines, so they form a weight group whose
members are scheduled in order for each ``turn`` (block index within the period). Weights that sum
to ``n`` form fewer than ``sqrt(2 n)`` groups, regardless of the number of sources.

Each range depends only on which blocks are pending at its two boundaries. No slot is idle, so the
queue length at any slot follows from the weights. The blocks pending at the end of a range are the
lowest-priority ones that could have stayed queued since their release without exceeding that length.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_list, count, expr, sort_array

from larder.operators.parallelism import get_shuffle_partitions
from larder.storage.scratch import materialize

# Short ranges are cheaper to schedule, but each range boundary requires comparing all weight groups.
_MIN_RANGE_SLOTS = 256
_RANGE_SLOTS_PER_WEIGHT_GROUP = 4


def _mul_div_floor(value: str, multiplier: str | int, divisor: str | int) -> str:
    return f"(CAST({value} AS decimal(19)) * {multiplier} DIV {divisor})"


def _mul_div_ceil(value: str, multiplier: str | int, divisor: str | int) -> str:
    return (
        f"((CAST({value} AS decimal(19)) * {multiplier} + {divisor} - 1) DIV {divisor})"
    )


def release_slot(block_expr: str, period: int) -> str:
    """Return a SQL expression for a block's earliest slot. Requires a ``weight`` column."""
    return _mul_div_floor(block_expr, period, "weight")


def deadline_slot(block_expr: str, period: int) -> str:
    """Return a SQL expression for a block's exclusive deadline. Requires a ``weight`` column."""
    return _mul_div_ceil(f"{block_expr} + 1", period, "weight")


def _get_candidate_turns(
    weight_groups: DataFrame, period: int, range_slots: int
) -> DataFrame:
    """Return the turns that could be scheduled in each slot range ``[start, stop)``."""
    range_starts = weight_groups.sparkSession.range(0, period, range_slots)
    ranges = range_starts.selectExpr(
        "id AS start", f"least(id + {range_slots}, {period}) AS stop"
    )
    return (
        ranges.crossJoin(broadcast(weight_groups))
        .selectExpr("*", f"{_mul_div_ceil('stop', 'weight', period)} AS begun")
        .selectExpr(
            "*",
            f"explode(sequence({_mul_div_floor('start', 'weight', period)}, begun - 1)) turn",
        )
        .selectExpr(
            "*",
            f"{release_slot('turn', period)} AS release",
            f"{deadline_slot('turn', period)} AS deadline",
        )
        .selectExpr("*", "greatest(release, start) AS ready")
    )


def _with_min_queue_length(turns: DataFrame) -> DataFrame:
    """Keep turns due after their range and add ``room``, the minimum queue length since release."""
    descending_window = (
        "PARTITION BY start ORDER BY ready DESC RANGE BETWEEN UNBOUNDED PRECEDING AND"
    )
    released_expr = (
        "sum(if(turn = begun - 1, begun * members, 0)) OVER (PARTITION BY start)"
    )
    queue_length_expr = (
        f"released - sum(members) OVER ({descending_window} CURRENT ROW) - ready"
    )
    min_queue_length_expr = (
        f"least(released - stop, min(queue) OVER ({descending_window} 1 PRECEDING))"
    )
    return (
        turns.selectExpr("*", f"{released_expr} AS released")
        .selectExpr("*", f"{queue_length_expr} AS queue")
        .selectExpr("*", f"{min_queue_length_expr} AS shortest")
        .where("deadline > stop")
        .selectExpr(
            "*", "min(shortest) OVER (PARTITION BY weight, turn ORDER BY start) AS room"
        )
    )


def _collect_sorted_items(
    df: DataFrame, key: str, fields: str, ascending: bool
) -> DataFrame:
    """Collect ``fields`` into a sorted ``items`` array per key.

    The data is small but compute-heavy, so an explicit partition count prevents AQE coalescing.
    """
    repartitioned = df.repartition(get_shuffle_partitions(df.sparkSession), key)
    items = sort_array(collect_list(expr(f"struct({fields})")), ascending)
    return repartitioned.groupBy(key).agg(items.alias("items"))


def _waiting(turns: DataFrame) -> DataFrame:
    """Count the members still ``waiting`` for each turn at the end of each range (``edge``).

    The lowest-priority turn takes the highest queue positions within its capacity (``room``), and
    those positions are removed from the capacity of the remaining turns.
    """
    allocated_expr = "least(items[step].members, rooms[step])"
    waiting_counts_expr = f"""aggregate(
        sequence(0, size(items) - 1),
        items.room,
        (rooms, step) -> transform(array({allocated_expr}), taken -> if(
            rooms[step] = 0,
            rooms,
            transform(rooms, (room, place) -> CASE
                WHEN place < step THEN room
                WHEN place = step THEN taken
                ELSE greatest(room - taken, least(room, rooms[step] - taken)) END)))[0])"""
    boundaries = _collect_sorted_items(
        _with_min_queue_length(turns),
        "stop",
        "deadline, weight, turn, members, room",
        False,
    )
    waiting_counts = boundaries.selectExpr(
        "stop", f"inline(arrays_zip(items, {waiting_counts_expr})) AS (item, waiting)"
    )
    return waiting_counts.selectExpr(
        "stop AS edge", "item.weight", "item.turn", "waiting"
    )


def _assign_range_slots(blocks: DataFrame) -> DataFrame:
    """Assign each block in a range, by deadline, the first free slot at or after its release."""
    slot_positions_expr = """aggregate(
        items,
        named_struct('free', repeat('.', size(items)), 'picks', CAST(array() AS array<int>)),
        (run, item) -> transform(
            array(locate('.', run.free, int(item.ready - start) + 1)),
            pick -> named_struct(
                'free', overlay(run.free, 'x', pick), 'picks', concat(run.picks, array(pick))))[0],
        run -> run.picks)"""
    ranges = _collect_sorted_items(
        blocks, "start", "deadline, weight, member, turn, ready", True
    )
    assignments = ranges.selectExpr(
        "start", f"inline(arrays_zip(items, {slot_positions_expr})) AS (item, pick)"
    )
    return assignments.selectExpr(
        "item.weight", "item.member", "item.turn", "start + pick - 1 AS first_slot"
    )


def schedule_period(
    weights: DataFrame, period: int, range_slots: int | None = None
) -> DataFrame:
    """Compute the ``first_slot`` for each ``weight`` and zero-based ``member`` and ``turn``.

    ``weights`` must have one positive ``weight`` per source, summing to ``period``. Deadline ties
    are broken by lower weight, then by lower member. ``range_slots`` sets the number of slots per
    unit of work and does not affect the result.
    """
    weight_groups = materialize(
        weights.groupBy("weight").agg(count("*").alias("members"))
    )
    range_slots = range_slots or max(
        _MIN_RANGE_SLOTS, _RANGE_SLOTS_PER_WEIGHT_GROUP * weight_groups.count()
    )
    turns = _get_candidate_turns(weight_groups, period, range_slots)
    waiting_counts = materialize(_waiting(turns))
    start_join_keys, stop_join_keys = (
        [boundary, "weight", "turn"] for boundary in ("start", "stop")
    )
    scheduled_turns = (
        turns.join(
            waiting_counts.toDF(*start_join_keys, "came"), start_join_keys, "left"
        )
        .join(waiting_counts.toDF(*stop_join_keys, "stayed"), stop_join_keys, "left")
        .selectExpr(
            "*",
            "members - coalesce(came, members) AS low",
            "members - coalesce(stayed, 0) AS high",
        )
        .where("low < high")
    )
    return _assign_range_slots(
        scheduled_turns.selectExpr("*", "explode(sequence(low, high - 1)) AS member")
    )
