"""The visit generator as sampling jobs over the warehouse tables.

A run reads the config in force; if launched, it makes sure the candidate
pool matches the config's columns, refills it when no row carries today's
date, draws up to ``gen_records`` pool rows per employee without
replacement, removes them from the pool and appends them to visits.

The pool is every primary value (all distinct employee ids) crossed with
sampled rows of each extra dimension (at most ``extra_columns_length_limit``
each), plus a random whole number from each random-range column's span.  The
extra samples are bounded by the limit, so they are broadcast; the primary
side is the large, partitioned one.  Pool ids are computed arithmetically
from the positions in each factor, so no global numbering of the pool runs,
and a run can store the factors and draw ids without making all rows.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.scalars import uniform_key, uniform_number
from tillroll.operators.ids import assign_ids, max_id
from tillroll.operators.sampling import sample_large_groups, sample_n, sample_per_group
from tillroll.storage import WRITER_WAIT

POOL = "day_gen_visits"
VALUE_LIMIT = 1000  # numeric(5,2) holds values below 1000 in magnitude


@dataclass(frozen=True)
class Entry:
    table: str
    column: str
    kind: str        # primary | extra
    data_type: str   # Integer | Float
    function: str    # all | random_range

    @property
    def pool_column(self) -> str:
        return f"{self.table}_{self.column}"

    @property
    def spark_type(self) -> str:
        return "double" if self.data_type == "Float" else "bigint"


def parse_entries(source_tables: str) -> list[Entry]:
    """Config entries in written order."""
    spec = json.loads(source_tables)
    return [Entry(t, c, s.get("type"), s.get("data_type"), s.get("function"))
            for t, cols in spec.items() for c, s in cols.items()]


def pool_schema(entries: list[Entry]) -> list[tuple[str, str]]:
    return [("id", "bigint"), ("date", "date")] + [(e.pool_column, e.spark_type) for e in entries]


class GeneratorError(ValueError):
    """The config or the sources cannot produce a pool."""


def plan_pool(tables: dict[str, DataFrame], entries: list[Entry], limit: int, day: _dt.date,
              seed: int | str, first_id: int = 0) -> tuple[DataFrame, DataFrame]:
    """The factors of the dated candidate pool for one config (see module docstring).

    Returns the members, one row per primary value with its ``place``, and the recipe: one row with the sampled
    values of each extra dimension as an array and the span of each random-range column.  Both carry
    ``date`` and ``first_id``, which tells the fills of a pool apart.

    Fails before anything is written when a source is empty, when the config
    does not name exactly one primary dimension, or when a random-range value
    could reach 1000.
    """
    primaries = [e for e in entries if e.function == "all" and e.kind == "primary"]
    extras = [e for e in entries if e.function == "all" and e.kind == "extra"]
    ranged = [e for e in entries if e.function == "random_range"]
    if len(primaries) != 1:
        raise GeneratorError("the config must name exactly one primary dimension")
    prim = primaries[0]
    fill = {"first_id": F.lit(first_id).cast("long"), "date": F.lit(day)}
    e_vals = tables[prim.table].select(F.col(prim.column).cast(prim.spark_type).alias(prim.pool_column)).distinct()
    members = assign_ids(e_vals, [prim.pool_column], 0, "place").withColumns(fill)
    n_members = members.count()
    if n_members == 0:
        raise GeneratorError(f"source {prim.table} is empty")
    recipe = members.sparkSession.range(1).select(F.lit(n_members).cast("long").alias("members"), F.lit(str(seed)).alias("seed")).withColumns(fill)
    for x in extras:
        src = tables[x.table]
        ident = "id" if "id" in src.columns else x.column
        s = sample_n(src, limit, seed, [ident], purpose=f"extra:{x.pool_column}")
        # the sample is bounded by the limit, so it fits one array
        found = F.sort_array(F.collect_list(F.struct(F.col(ident).alias("at"), F.col(x.column).cast(x.spark_type).alias("value"))))
        recipe = recipe.crossJoin(s.agg(found["value"].alias(x.pool_column)))
    risky = []
    for r in ranged:
        row = tables[r.table].agg(F.min(r.column).alias("lo"), F.max(r.column).alias("hi")).first()
        if row is None or row["lo"] is None:
            raise GeneratorError(f"source {r.table}.{r.column} has no values")
        lo, hi = float(row["lo"]), float(row["hi"])
        recipe = recipe.withColumn(r.pool_column, F.struct(F.lit(lo).alias("lo"), F.lit(hi).alias("hi"), F.lit(None).cast(r.spark_type).alias("like")))
        # drawn values lie in [floor(lo), ceil(hi + 1) - 1]; only near the
        # limit must the values actually drawn be checked
        if math.floor(lo) <= -VALUE_LIMIT or math.ceil(hi + 1) - 1 >= VALUE_LIMIT:
            risky.append(r.pool_column)
    recipe = recipe.checkpoint(eager=True)
    sizes = recipe.select(*[F.size(x.pool_column) for x in extras]).first()
    for x, size in zip(extras, sizes):
        if size == 0:
            raise GeneratorError(f"source {x.table} is empty")
    if risky:
        worst = _combined(members, recipe).agg(*[F.max(F.abs(_random_value(c))).alias(c) for c in risky]).first()
        for c in risky:
            if worst[c] >= VALUE_LIMIT:
                raise GeneratorError(f"{c} reaches {worst[c]}, beyond numeric(5,2)")
    return members, recipe


def _columns(recipes: DataFrame, kind: type) -> list[str]:
    """Pool columns that are sampled (arrays) or random (structs), in an order that does not depend on the config's."""
    return sorted(f.name for f in recipes.schema if isinstance(f.dataType, kind))


def _combinations(recipes: DataFrame) -> Column:
    """Pool rows of each member."""
    n = F.lit(1).cast("long")
    for x in _columns(recipes, T.ArrayType):
        n = n * F.size(x)
    return n


def _ids_before(recipes: DataFrame) -> Column:
    """The id that precedes a member's first row."""
    return F.col("first_id") + (F.col("place") - 1) * _combinations(recipes)


def _combined(members: DataFrame, recipes: DataFrame) -> DataFrame:
    """Each member with every ``combination`` of its fill's samples, numbered from 0; the sampled values replace the arrays."""
    pool = members.join(F.broadcast(recipes), ["first_id", "date"]) \
        .withColumns({"before": _ids_before(recipes), "combination": F.lit(0).cast("long")})
    for x in _columns(recipes, T.ArrayType):
        pool = pool.select("*", F.posexplode(x).alias("_at", "_value")) \
            .withColumns({"combination": F.col("combination") * F.size(x) + F.col("_at"), x: F.col("_value")}).drop("_at", "_value")
    return pool


def _one_combination(named: DataFrame, recipes: DataFrame) -> DataFrame:
    """As ``_combined``, for members that already have the ``combination`` wanted."""
    rest, values = F.col("combination"), {"before": _ids_before(recipes)}
    for x in reversed(_columns(recipes, T.ArrayType)):
        at = F.pmod(rest, F.size(x))
        values[x] = F.get(x, at.cast("int"))
        rest = ((rest - at) / F.size(x)).cast("long")
    return named.withColumns(values)


def _random_value(column: str) -> Column:
    """A whole number from the column's span; it depends only on the seed, the day and the row's place in the pool."""
    u = uniform_number("seed", F.lit(column), "date", "place", "combination")
    lo, hi = F.col(column)["lo"], F.col(column)["hi"]
    return F.floor(u * (hi - lo + 1) + lo)


def _pool_rows(combined: DataFrame, recipes: DataFrame, primary: str) -> DataFrame:
    """Pool rows from members with their recipe and a ``combination``."""
    values = [F.col(x) for x in _columns(recipes, T.ArrayType)]
    for r in _columns(recipes, T.StructType):
        values.append(_random_value(r).cast(recipes.schema[r].dataType["like"].dataType).alias(r))
    return combined.select((F.col("before") + F.col("combination") + 1).alias("id"), "date", primary, *values)


def _primary(members: DataFrame) -> str:
    return next(c for c in members.columns if c not in ("place", "first_id", "date"))


def expand_pool(members: DataFrame, recipes: DataFrame) -> DataFrame:
    """All pool rows of the given factors."""
    return _pool_rows(_combined(members, recipes), recipes, _primary(members))


def build_pool(tables: dict[str, DataFrame], entries: list[Entry], limit: int, day: _dt.date,
               seed: int | str, first_id: int = 0) -> DataFrame:
    """The rows of the dated candidate pool for one config; fails as ``plan_pool`` does."""
    return expand_pool(*plan_pool(tables, entries, limit, day, seed, first_id)).select(*[name for name, _ in pool_schema(entries)])


def draw(pool: DataFrame, n: int | None, seed: int | str) -> DataFrame:
    """Up to n pool rows per employee, reshaped as visits (``pool_id`` keeps the pool id)."""
    if n is None or n <= 0:
        return pool.select(F.col("id").alias("pool_id"), "product_id", F.col("date").alias("visit_date"),
                           F.col("visits_line_size").alias("line_size"),
                           F.col("employers_id").alias("employer_id"),
                           F.col("shops_id").alias("shop_id")).filter(F.lit(False))
    return _as_visits(sample_large_groups(pool, "employers_id", n, seed, ["id"], purpose="draw"))


def _as_visits(picked: DataFrame) -> DataFrame:
    return picked.select(F.col("id").alias("pool_id"), F.col("product_id").cast("long").alias("product_id"),
                         F.col("date").alias("visit_date"),
                         F.col("visits_line_size").cast("double").alias("line_size"),
                         F.col("employers_id").cast("long").alias("employer_id"),
                         F.col("shops_id").cast("long").alias("shop_id"))


# -- the pool in a warehouse ------------------------------------------------------
#
# A fill is stored as its factors, ``members`` and ``recipes``, as the rows are all their
# combinations.  ``rows`` holds fills that are written out row by row, and the pool's columns.
# ``drawn`` has each run's staged batch, appended under the run id.  The live pool
# is all rows minus drawn ids.  Staging a batch is
# therefore the same commit that removes it from the pool, and a reset
# (new snapshot) drops all parts at once.

ROWS = "rows"
MEMBERS = "members"
RECIPES = "recipes"
DRAWN = "drawn"


def _undrawn(wh, rows: DataFrame) -> DataFrame:
    drawn = wh.read(POOL, DRAWN)
    return rows if drawn is None else rows.join(drawn.select(F.col("pool_id").alias("id")), "id", "left_anti")


def live_pool(wh) -> DataFrame | None:
    rows = wh.read(POOL, ROWS)
    if rows is None:
        return None
    members = wh.read(POOL, MEMBERS)
    if members is not None:
        rows = rows.unionByName(expand_pool(members, wh.read(POOL, RECIPES)))
    return _undrawn(wh, rows)


def live_days(wh) -> DataFrame:
    """(date, pool_rows): the days that live pool rows have, counted without combining the factors."""
    counts = wh.read(POOL, ROWS).groupBy("date").agg(F.count(F.lit(1)).alias("n"))
    recipes, drawn = wh.read(POOL, RECIPES), wh.read(POOL, DRAWN)
    if recipes is not None:
        counts = counts.unionByName(recipes.select("date", (F.col("members") * _combinations(recipes)).alias("n")))
    if drawn is not None:
        counts = counts.unionByName(drawn.groupBy(F.col("visit_date").alias("date")).agg((-F.count(F.lit(1))).alias("n")))
    return counts.groupBy("date").agg(F.sum("n").alias("pool_rows")).filter(F.col("pool_rows") > 0)


def last_pool_id(wh) -> int:
    """Highest id that the pool has given to a row, 0 if none."""
    last, recipes = max_id(wh.read(POOL, ROWS)), wh.read(POOL, RECIPES)
    if recipes is None:
        return last
    return max(last, max_id(recipes.select((F.col("first_id") + F.col("members") * _combinations(recipes)).alias("id"))))


def pool_fill_status(pool: DataFrame, days: list[_dt.date]) -> DataFrame:
    """(day, pool_rows, refill) for each checked day: live pool rows dated
    that day, and whether a run on that day must refill the pool (none left).
    ``pool`` has a row for each pool row, or counts of them in ``pool_rows``.

    The filter on ``date`` prunes the date-partitioned pool to the checked
    days before the count; the list of days is the job's parameter.
    """
    spark = pool.sparkSession
    checked = spark.createDataFrame([(d,) for d in days], "day date")
    each = F.col("pool_rows") if "pool_rows" in pool.columns else F.lit(1)
    counts = pool.filter(F.col("date").isin(list(days))).groupBy(F.col("date").alias("day")) \
        .agg(F.sum(each).alias("pool_rows"))
    rows = F.coalesce(F.col("pool_rows"), F.lit(0)).cast("long")
    return checked.join(counts, "day", "left").select("day", rows.alias("pool_rows"), (rows == 0).alias("refill"))


def needs_refill(pool: DataFrame, day: _dt.date) -> bool:
    """The refill check of a run: no live pool row is dated ``day``."""
    return pool.filter(F.col("date") == F.lit(day)).isEmpty()


def reset_pool(wh, entries: list[Entry]) -> None:
    """Start an empty pool with the columns the config implies."""
    schema = ", ".join(f"{n} {t}" for n, t in pool_schema(entries))
    wh.publish(POOL, {ROWS: wh.spark.createDataFrame([], schema)})


def fill_pool(wh, pool: DataFrame, key: str) -> None:
    """Add pool rows, written out one by one."""
    # this Parquet version stores only the steps between ids, which leaves half the bytes
    wh.append(POOL, {ROWS: pool}, key, partition_by=["date"], options={"parquet.writer.version": "PARQUET_2_0"})


def fill_factors(wh, members: DataFrame, recipe: DataFrame, key: str) -> None:
    """Add all combinations of the factors from ``plan_pool``, which are stored in place of the rows."""
    wh.append(POOL, {MEMBERS: members, RECIPES: recipe}, key, partition_by=["date"])


def draw_combinations(wh, n: int, seed: int | str) -> DataFrame:
    """What ``draw`` does, for a pool that is stored as factors: up to n live rows per employee, every subset equally likely.

    An employee's rows have known ids, so random ids are taken until n different live ones are found.  Only
    for employees with fewer among the first ``2 * n + 16``, as few of their rows are left, are all rows made and drawn from.
    """
    members, recipes, drawn = wh.read(POOL, MEMBERS), wh.read(POOL, RECIPES), wh.read(POOL, DRAWN)
    employee = F.col(_primary(members)).cast("long").alias("employee")
    size = _combinations(recipes)
    blocks = members.join(F.broadcast(recipes.select("first_id", size.alias("size"))), "first_id").select(
        employee, F.struct((F.col("first_id") + (F.col("place") - 1) * F.col("size")).alias("before"), "size", "first_id", "place").alias("block"))
    if drawn is not None:
        blocks = blocks.unionByName(drawn.select(F.col("employer_id").alias("employee"), F.col("pool_id").alias("gone")), allowMissingColumns=True)
    else:
        blocks = blocks.withColumn("gone", F.lit(None).cast("long"))
    each = blocks.groupBy("employee").agg(F.sort_array(F.collect_list("block")).alias("blocks"), F.collect_list("gone").alias("gone"))
    each = each.withColumn("total", F.aggregate("blocks", F.lit(0).cast("long"), lambda total, b: total + b["size"]))

    def random_id(i: Column) -> Column:
        nth = F.floor(uniform_key(seed, "draw-id", "employee", i) * F.col("total"))
        # rows of earlier blocks are counted off; below 0, the id is found
        start = F.struct(nth.alias("left"), F.lit(0).cast("long").alias("id"))
        return F.aggregate("blocks", start, lambda at, b: F.struct(
            (at["left"] - b["size"]).alias("left"),
            F.when((at["left"] >= 0) & (at["left"] < b["size"]), b["before"] + at["left"] + 1).otherwise(at["id"]).alias("id")))["id"]

    tries = F.transform(F.sequence(F.lit(1), F.lit(2 * n + 16)), random_id)
    picked = each.select("employee", "blocks", F.slice(F.array_except(tries, "gone"), 1, n).alias("ids")).checkpoint(eager=True)
    found = picked.filter(F.size("ids") == n).select("blocks", F.explode("ids").alias("_id"))
    block = F.filter("blocks", lambda b: (F.col("_id") > b["before"]) & (F.col("_id") <= b["before"] + b["size"]))[0]
    found = found.select("_id", block.alias("b")).select("b.first_id", "b.place", (F.col("_id") - F.col("b.before") - 1).alias("combination"))
    named = found.join(members, ["first_id", "place"]).join(F.broadcast(recipes), ["first_id", "date"])
    batch = _as_visits(_pool_rows(_one_combination(named, recipes), recipes, _primary(members)))
    few = picked.filter(F.size("ids") < n).select("employee")
    if few.isEmpty():
        return batch
    left = members.join(few, employee.eqNullSafe(few["employee"]), "left_semi")
    return batch.unionByName(draw(_undrawn(wh, expand_pool(left, recipes)), n, seed))


def draw_job(wh, n: int | None, seed: int | str, run_id: str) -> DataFrame:
    """Draw, stage and remove one batch from the live pool; a replay returns the same batch."""
    with wh.lock(POOL, WRITER_WAIT):
        return _draw_batch(wh, n, seed, run_id)


def _draw_batch(wh, n: int | None, seed: int | str, run_id: str) -> DataFrame:
    if not wh.has_append(POOL, run_id):
        written_out = wh.read(POOL, MEMBERS) is None or not wh.read(POOL, ROWS).isEmpty()
        batch = draw(live_pool(wh), n, seed) if written_out or not n or n < 0 else draw_combinations(wh, n, seed)
        wh.append(POOL, {DRAWN: batch}, run_id)
    return wh.read_append(POOL, run_id, DRAWN)


# Entries the draw needs, by (table, column): the function each must use.
REQUIRED_ENTRIES = {("employers", "id"): ("primary", "all"), ("product", "id"): ("extra", "all"),
                    ("shops", "id"): ("extra", "all"), ("visits", "line_size"): (None, "random_range")}


def check_entries(entries: list[Entry]) -> None:
    found = {(e.table, e.column): e for e in entries}
    for key, (kind, function) in REQUIRED_ENTRIES.items():
        e = found.get(key)
        if e is None or e.function != function or (kind and e.kind != kind):
            raise GeneratorError(f"config lacks {key[0]}.{key[1]} as {kind or 'any'}/{function}")


def generate_job(wh, tables: dict[str, DataFrame], log: DataFrame, day: _dt.date, run_id: str,
                 seed: int | str, export_folder: str | None = None) -> DataFrame:
    """One generator run; returns the visits it appended (empty when not launched).

    Steps: read the version in force; skip unless launched; reset the pool
    when its column set changed; refill it when no live row is dated
    ``day``; draw ``gen_records`` rows per employee; append them to visits
    (optionally through a CSV increment).  Every write is keyed by the run
    id, so a replayed run appends nothing.
    """
    from tillroll.plans import visits as V
    from tillroll.plans.config import latest_version
    cfg = latest_version(log).first()
    spark = log.sparkSession
    empty = spark.createDataFrame([], "id bigint, product_id bigint, visit_date date, line_size double, "
                                      "employer_id bigint, shop_id bigint")
    if cfg is None or not cfg["launched"]:
        return empty
    entries = parse_entries(cfg["source_tables"])
    check_entries(entries)
    wanted = [n for n, _ in pool_schema(entries)]
    n = None if cfg["gen_records"] is None else int(cfg["gen_records"])
    # one run at a time: no two draw the same pool rows
    with wh.lock(POOL, WRITER_WAIT):
        rows = wh.read(POOL, ROWS)
        if rows is None or set(rows.columns) != set(wanted):
            reset_pool(wh, entries)
        if not wh.has_append(POOL, run_id) and needs_refill(live_days(wh), day):
            fill = plan_pool(tables, entries, int(cfg["extra_columns_length_limit"]), day, seed, first_id=last_pool_id(wh))
            fill_factors(wh, *fill, f"fill-{day.isoformat()}-{run_id}")
        batch = _draw_batch(wh, n, f"{seed}:{run_id}", run_id)
    key = "gen-" + run_id
    with V.writing_visits(wh):
        _append_batch(wh, batch, key, run_id, export_folder)
    appended = V.stored_visits(wh).filter(F.col("batch") == V.batch_key(wh, key))
    return appended.select("id", "product_id", "visit_date", "line_size", "employer_id", "shop_id")


def _append_batch(wh, batch: DataFrame, key: str, run_id: str, export_folder: str | None) -> None:
    """Append a drawn batch to visits under its key, through a CSV increment if a folder is given."""
    from tillroll.plans import visits as V
    if not wh.has_append(V.VISITS, V.batch_key(wh, key)):
        if export_folder:
            from tillroll.sources.increments import export_csv, read_csv_increment
            # a folder for each attempt: a run that broke off after its export can be replayed
            increment = f"{export_folder}/{run_id}-{uuid.uuid4().hex[:8]}"
            export_csv(batch, increment)
            batch = read_csv_increment(wh.spark, increment).withColumn("pool_id", F.lit(None))
        new = assign_ids(batch, ["employer_id", "pool_id", "product_id", "shop_id"], max_id(V.current_visits(wh)))
        V.change_visits(wh, key, {}, new=new)


# -- runnable jobs ------------------------------------------------------------

def _default_entries() -> list[Entry]:
    from tillroll.plans.config import DEFAULT_SOURCE_TABLES
    return parse_entries(json.dumps(DEFAULT_SOURCE_TABLES))


def _tables(spark, root: str) -> dict[str, DataFrame]:
    from tillroll.plans.common import source
    return {n: source(spark, root, n) for n in ("employers", "product", "shops", "visits")}


# Parameters of the standing generator jobs: pool date, sample limit (the
# warehouse default), per-employee draw size, seed and run id.
POOL_DAY = _dt.date(2025, 1, 1)
SAMPLE_LIMIT = 500
DRAW_N = 3
SEED = 42
RUN_ID = "run-0001"
#: Session setting: the folder through which a run hands its batch to visits as a CSV increment.
INCREMENT_FOLDER = "spark.tillroll.incrementFolder"


def run_build_visit_pool(spark, root: str) -> DataFrame:
    from tillroll.plans.common import job_warehouse
    wh = job_warehouse(spark)
    entries = _default_entries()
    reset_pool(wh, entries)
    fill_pool(wh, build_pool(_tables(spark, root), entries, SAMPLE_LIMIT, POOL_DAY, SEED), "fill-initial")
    return live_pool(wh)


def run_draw_visits(spark, root: str) -> DataFrame:
    from tillroll.plans.common import job_warehouse
    wh = job_warehouse(spark)
    entries = _default_entries()
    reset_pool(wh, entries)
    fill_factors(wh, *plan_pool(_tables(spark, root), entries, SAMPLE_LIMIT, POOL_DAY, SEED), "fill-initial")
    return draw_job(wh, DRAW_N, SEED, RUN_ID)


def run_pool_fill_status(spark, root: str) -> DataFrame:
    """Fill the pool for the pool day, draw one batch from it, and report the
    live rows left on that day and the next (which must be refilled)."""
    from tillroll.plans.common import job_warehouse
    wh = job_warehouse(spark)
    entries = _default_entries()
    reset_pool(wh, entries)
    fill_factors(wh, *plan_pool(_tables(spark, root), entries, SAMPLE_LIMIT, POOL_DAY, SEED), "fill-initial")
    draw_job(wh, DRAW_N, SEED, RUN_ID)
    return pool_fill_status(live_days(wh), [POOL_DAY, POOL_DAY + _dt.timedelta(days=1)])


def run_generate_visits(spark, root: str) -> DataFrame:
    from tillroll.plans.common import job_warehouse, source
    from tillroll.plans.visits import init_visits
    wh = job_warehouse(spark)
    tables = _tables(spark, root)
    init_visits(wh, tables["visits"])
    return generate_job(wh, tables, source(spark, root, "day_gen_visits_config"), POOL_DAY, RUN_ID, SEED,
                        spark.conf.get(INCREMENT_FOLDER, None))


def run_sample_n(spark, root: str) -> DataFrame:
    from tillroll.plans.common import job_warehouse, source
    job_warehouse(spark)
    return sample_n(source(spark, root, "product"), SAMPLE_LIMIT, SEED, ["id"], purpose="extra:product_id") \
        .select(F.col("id").alias("product_id"))


def run_sample_per_group(spark, root: str) -> DataFrame:
    from tillroll.plans.common import job_warehouse, source
    job_warehouse(spark)
    return sample_per_group(source(spark, root, "visits"), "employer_id", DRAW_N, SEED, ["id"]) \
        .select("id", "employer_id")
