"""Values handed down along an ordered sequence, without a scan in one task.

``inherit_from_smaller``: every event builds on the nearest earlier event of a smaller rank, and
takes from it the values that it lacks.  The events are split into ranges of the order.  Each
task walks through its range once and keeps a stack of the events that later ones can build on.
Only an event without a base in its own range, the first of a range as a rule, has to
find one in an earlier range.

``resolve_chains``: values inherited along parent pointers (a node without
its own value takes its nearest ancestor's), computed by pointer jumping:
every round each unresolved node combines its path with its pointer's and
jumps to the pointer's pointer, doubling the path it covers.  Several values
resolve in the same rounds.  Lineage is cut with ``checkpoint`` after every round.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillroll.session import ensure_checkpoint_dir

# Events are numbered by range, and within it from 0.
RANGE_BITS = 40


def _walk(rank: str, keep: list[str], values: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The walk through one range.

    Gives each event with the values found so far, its range ``_part``, its number ``_node`` and, where values
    are missing, the number ``_open`` of the event that has to find them in an earlier range.  The last
    rows, without number, are the events that later ranges can build on.
    """
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        node = part << RANGE_BITS
        stack: list[tuple] = []  # rank, values, and the first event of the chain
        schema = None

        def rows(events: list[tuple], kept: list[pa.Array], numbers: pa.Array) -> pa.RecordBatch:
            found = [pa.array([e[1][i] for e in events], schema.field(v).type) for i, v in enumerate(values)]
            still_open = pa.array([e[2] if None in e[1] else None for e in events], pa.int64())
            return pa.RecordBatch.from_arrays([*kept, pa.array([e[0] for e in events], pa.int64()), *found,
                                               pa.array([part] * len(events), pa.int64()), numbers, still_open],
                                              names=[*keep, rank, *values, "_part", "_node", "_open"])

        for batch in batches:
            schema, events = batch.schema, []
            for place, *own in zip(batch.column(rank).to_pylist(), *(batch.column(v).to_pylist() for v in values)):
                while stack and stack[-1][0] >= place:
                    stack.pop()
                if stack:
                    own = [theirs if mine is None else mine for mine, theirs in zip(own, stack[-1][1])]
                stack.append((place, own, stack[0][2] if stack else node + len(events)))
                events.append(stack[-1])
            yield rows(events, [batch.column(k) for k in keep], pa.array(range(node, node + len(events)), pa.int64()))
            node += len(events)
        if stack:
            yield rows(stack, [pa.nulls(len(stack), schema.field(k).type) for k in keep], pa.nulls(len(stack), pa.int64()))

    return walk


def inherit_from_smaller(events: DataFrame, order: list[str], rank: str, values: list[str], keep: list[str], ranges: int | None = None) -> DataFrame:
    """(keep..., values...): each event's own values, and where they are NULL those of the event it builds on.

    That is the nearest earlier event in ``order`` whose ``rank``, a long, is smaller; it may have its
    values from another one in turn.  What no event of the chain has stays NULL.  ``order`` must
    order the events uniquely.  Without ``ranges``, Spark chooses how many there are by size.
    """
    ensure_checkpoint_dir(events.sparkSession)
    split = events.repartitionByRange(*([ranges] if ranges else []), *order).sortWithinPartitions(*order).select(*keep, rank, *values)
    schema = StructType([StructField(f.name, f.dataType) for f in split.schema] + [StructField(c, LongType()) for c in ("_part", "_node", "_open")])
    walked = split.mapInArrow(_walk(rank, keep, values), schema).checkpoint(eager=True)
    found = walked.filter(F.col("_node").isNotNull())
    openers = found.filter(F.col("_node") == F.col("_open"))
    # the smallest rank of each range; one row for each
    least = [tuple(r) for r in found.groupBy("_part").agg(F.min(rank)).collect()]
    if len(least) < 2:
        return found.select(*keep, *values)
    ranks = events.sparkSession.createDataFrame([(sorted(least),)], "least array<struct<part: long, rank: long>>")
    # each opener looks in the nearest earlier range that holds a smaller rank
    before = F.filter("least", lambda x: (x["part"] < F.col("_part")) & (x["rank"] < F.col(rank)))
    asking = openers.crossJoin(F.broadcast(ranks)).withColumn("_part", F.try_element_at(before, F.lit(-1))["part"]).drop("least")
    ends = walked.filter(F.col("_node").isNull())
    # an event of the same rank is no base, so it comes after
    line = Window.partitionBy("_part").orderBy(F.col(rank), F.col("_node").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    base = F.last(F.when(F.col("_node").isNull(), F.struct(*values, "_open")), ignorenulls=True).over(line)
    linked = (asking.filter(F.col("_part").isNotNull()).unionByName(ends).withColumn("_base", base).filter(F.col("_node").isNotNull())
              .unionByName(asking.filter(F.col("_part").isNull()), allowMissingColumns=True))
    nodes = linked.select("_node", F.col("_base._open").alias("_parent"), *[F.coalesce(v, F.col("_base")[v]).alias(v) for v in values])
    nodes = nodes.withColumns({f"_has_{v}": F.col(v).isNotNull() for v in values})
    handed = resolve_chains(nodes, "_node", "_parent", {f"_from_{v}": (f"_has_{v}", v) for v in values}).withColumnRenamed("_node", "_open")
    return found.join(handed, "_open", "left").select(*keep, *[F.coalesce(v, f"_from_{v}").alias(v) for v in values])


def resolve_chains(nodes: DataFrame, node: str, parent: str, values: dict[str, tuple[str, str]],
                   max_rounds: int = 64) -> DataFrame:
    """(node, out...): for each ``out -> (has_value, value)``, the node's own
    value when ``has_value``, else that of its nearest ancestor that has one.

    All values resolve in the same rounds.  Each node keeps a pointer and, per
    value, whether the path from the node up to (not including) the pointer
    holds it and which value it found first; a round joins every node to its
    pointer's state, extends the path by the pointer's path and doubles its
    length.  A node stops jumping once every value is found.  Chains ending
    at a missing parent leave unfound values NULL.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    outs = list(values)
    found = [f"_f{i}" for i in range(len(outs))]
    vals = [f"_v{i}" for i in range(len(outs))]
    all_found = None
    for f in found:
        all_found = F.col(f) if all_found is None else all_found & F.col(f)
    cols = [F.col(node).alias("_n"), F.col(parent).alias("_ptr")]
    for (has, val), f, v in zip(values.values(), found, vals):
        cols += [F.coalesce(F.col(has), F.lit(False)).alias(f), F.when(F.col(has), F.col(val)).alias(v)]
    state = nodes.select(*cols)
    state = state.withColumn("_ptr", F.when(~all_found, F.col("_ptr"))).checkpoint(eager=True)
    for _ in range(max_rounds):
        if state.filter(F.col("_ptr").isNotNull()).isEmpty():
            break
        b = state.select(F.col("_n").alias("_bn"), F.col("_ptr").alias("_bptr"),
                         *[F.col(c).alias("_b" + c) for c in found + vals], F.lit(True).alias("_bseen"))
        j = state.join(b, state["_ptr"] == b["_bn"], "left")
        moving = F.col("_ptr").isNotNull() & F.col("_bseen").isNotNull()
        nxt = [F.col("_n")]
        for f, v in zip(found, vals):
            take = ~F.col(f) & moving
            nxt += [F.when(take, F.col("_b" + f)).otherwise(F.col(f)).alias(f),
                    F.when(take, F.col("_b" + v)).otherwise(F.col(v)).alias(v)]
        state = j.select(*nxt, F.when(moving, F.col("_bptr")).alias("_ptr"))
        state = state.withColumn("_ptr", F.when(~all_found, F.col("_ptr"))).checkpoint(eager=True)
    else:
        raise RuntimeError("chain resolution did not converge")
    return state.select(F.col("_n").alias(node), *[F.col(v).alias(o) for v, o in zip(vals, outs)])
