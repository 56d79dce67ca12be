"""Ordered per-key sequences that stay parallel when one key is huge.

Several detectors look at each vehicle's reports in order: the previous
report (gaps, regressions, runs of equal positions), the previous three
(accident windows), or running counts (session and run numbers).  The
natural plan is a window partitioned by the vehicle key, but then a single
key is a single task, and one faulty unit may send a large share of all
reports.

:class:`KeyedSequence` keeps the window plan for ordinary keys and splits hot
keys into ordered chunks:

1. Count rows per key (a partial aggregation).  Keys above ``chunk_rows``
   rows are hot; there are at most ``rows / chunk_rows`` of them.  When
   there are none, the plan is the plain window plan.
2. Sample the hot keys' rows, and per hot key keep every
   ``sample_per_chunk``-th sampled value of the bucket column, in order.
   These sorted boundaries cut the key into chunks of about ``chunk_rows``
   rows, balanced even when the bucket values are clustered.
3. Each row finds its chunk by binary search over its key's boundaries.
   Windows then partition by key and chunk, so no task holds more than about
   one chunk of a key.
4. What crosses a chunk border travels through small per-chunk tables: the
   last ``k`` rows of the chunks before (for look-backs) and the totals of
   the chunks before (for running sums and maxima).  These tables have one
   row per hot chunk.

The bucket column must be the first column of the order, so that chunks are
contiguous stretches of the order.  Rows that share one bucket value stay in
one chunk; callers pre-aggregate identical rows first so that such a run is
short.  Keys must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.session import checkpoint_root

DEFAULT_CHUNK_ROWS = 2_000_000
DEFAULT_SAMPLE_PER_CHUNK = 64
# Rows that a task sorts at once: the number of tasks follows the number of rows.
TASK_ROWS = 500_000
# Fewer rows are still shared among all cores, if each gets this many.
CORE_ROWS = 50_000
_SAMPLE_SEED = 17
# The per-chunk tables are broadcast when they are known to stay under these
# row counts (checked on the counts of hot keys and of their rows); beyond
# that the joins are left to the planner.
MAX_BROADCAST_HOT_KEYS = 200_000
MAX_BROADCAST_CHUNKS = 400_000

CHUNK = "_chunk"
_BOUNDS = "_bounds"
_HOT = "_hot"
_RN = "_seq_rn"


def _chunk_index(bounds: Column, value: Column) -> Column:
    """Number of boundaries <= value, by binary search over a sorted array."""
    expr = F.aggregate(
        F.sequence(F.lit(1), (F.ceil(F.log2(F.size(bounds) + 1)) + 1).cast("int")),
        F.struct(F.lit(0).cast("long").alias("lo"), F.size(bounds).cast("long").alias("hi")),
        lambda acc, _: F.when(
            acc["lo"] < acc["hi"],
            F.when(
                F.element_at(bounds, ((acc["lo"] + acc["hi"]) / 2).cast("int") + 1) <= value,
                F.struct(
                    (((acc["lo"] + acc["hi"]) / 2).cast("long") + 1).alias("lo"),
                    acc["hi"].alias("hi"),
                ),
            ).otherwise(
                F.struct(
                    acc["lo"].alias("lo"),
                    ((acc["lo"] + acc["hi"]) / 2).cast("long").alias("hi"),
                )
            ),
        ).otherwise(acc),
        lambda acc: acc["lo"].cast("int"),
    )
    return F.when(bounds.isNull(), F.lit(0)).otherwise(expr)


class HotKeys:
    """The keys of ``source`` with more than ``chunk_rows`` rows, found once.

    One small query: per-key counts (a partial aggregation), of which one row
    comes back (how many hot keys, how many rows they hold, and all rows).  A job that runs several ordered operators over tables
    derived from one source can find its hot keys once and pass them to
    each :class:`KeyedSequence`: derived tables never hold more rows per key
    than their source.  ``rows`` is the number of rows of ``source``, if known: in
    ``chunk_rows`` or fewer, no key is hot, and none are counted.
    """

    def __init__(self, source: DataFrame, keys: Sequence[str],
                 chunk_rows: int = DEFAULT_CHUNK_ROWS, rows: int | None = None):
        self.source = source
        self.keys = list(keys)
        self.chunk_rows = int(chunk_rows)
        if rows is not None and rows <= self.chunk_rows:
            self.n_keys, self.n_rows, self.table = 0, 0, None
            self.tasks = self._tasks(rows)
            return
        counts = source.groupBy(*self.keys).agg(F.count(F.lit(1)).alias("_n"))
        hot = F.col("_n") > self.chunk_rows
        n_keys, n_rows, all_rows = counts.agg(F.count_if(hot), F.sum(F.when(hot, F.col("_n"))), F.sum("_n")).first()
        self.n_keys = int(n_keys)
        self.n_rows = int(n_rows or 0)
        self.tasks = self._tasks(int(all_rows or 0))
        self.table = counts.where(hot).select(*self.keys)
        if self.n_keys:
            # Kept, so that the plans that use the hot keys do not count them again.
            checkpoint_root(source.sparkSession)
            self.table = self.table.checkpoint()

    def _tasks(self, rows: int) -> int:
        cores = self.source.sparkSession.sparkContext.defaultParallelism
        return max(-(-rows // TASK_ROWS), min(rows // CORE_ROWS, cores))

    def apart(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """``rows`` of the hot keys, and those of all other keys."""
        table = F.broadcast(self.table) if self.n_keys <= MAX_BROADCAST_HOT_KEYS else self.table
        return rows.join(table, self.keys, "left_semi"), rows.join(table, self.keys, "left_anti")

    def without_any(self) -> "HotKeys":
        """The same for rows of other keys, among which none is hot."""
        out = copy(self)
        out.n_keys = out.n_rows = 0
        return out

    def fits(self, keys: Sequence[str], chunk_rows: int) -> bool:
        return list(keys) == self.keys and int(chunk_rows) == self.chunk_rows


class KeyedSequence:
    """Rows of each key in a total order, split into bounded chunks.

    ``df`` is the input, ``keys`` the grouping columns, ``order`` the columns
    that order a key's rows (they should make the order total, or tied rows
    should be interchangeable), ``bucket`` the column that chunk boundaries
    cut on (default: the first order column).

    ``source`` is the table hot keys are judged and chunk boundaries sampled
    on; it defaults to ``df``, and ``hot`` (a :class:`HotKeys` with the same
    keys and chunk size) replaces both.  Pass the raw table when ``df`` is derived
    from it by aggregation or filtering: per-key counts can only shrink, so
    the raw counts are a safe bound, and reading three or four raw columns
    is cheaper than computing ``df`` twice.  Whether any key is hot is
    decided up front by a small query (one row comes back: the number of hot
    keys and of their rows); without hot keys the plan is the plain window
    plan with no chunk bookkeeping.  Those two numbers bound the per-chunk
    tables, which are broadcast when the bound is small enough.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        bucket: str | None = None,
        chunk_rows: int = DEFAULT_CHUNK_ROWS,
        sample_per_chunk: int = DEFAULT_SAMPLE_PER_CHUNK,
        source: DataFrame | None = None,
        hot: HotKeys | None = None,
    ):
        if not keys:
            raise ValueError("a keyed sequence needs at least one key column")
        self.keys = list(keys)
        self.order = list(order)
        self.bucket = bucket or self.order[0]
        if self.bucket != self.order[0]:
            raise ValueError("the bucket column must lead the order")
        self.chunk_rows = int(chunk_rows)
        self.sample_per_chunk = max(1, int(sample_per_chunk))
        if hot is None or not hot.fits(self.keys, self.chunk_rows):
            hot = HotKeys(df if source is None else source, self.keys, self.chunk_rows)
        self.split = hot.n_keys > 0
        # Chunks of all hot keys: about hot rows / chunk_rows, plus slack for
        # uneven sampled boundaries.
        chunks = 2 * (hot.n_rows // self.chunk_rows + hot.n_keys)
        self.broadcast_bounds = hot.n_keys <= MAX_BROADCAST_HOT_KEYS
        self.broadcast_chunks = chunks <= MAX_BROADCAST_CHUNKS
        if self.split:
            self.df = self._assign_chunks(df, hot.source, hot.table)
        else:
            self.df = df.withColumn(CHUNK, F.lit(0))
        if hot.tasks > 1:
            self.df = self.df.repartition(hot.tasks, *self.keys, *([CHUNK] if self.split else []))

    # -- chunking -----------------------------------------------------------

    def _assign_chunks(self, df: DataFrame, source: DataFrame, hot: DataFrame) -> DataFrame:
        keys, bucket = self.keys, self.bucket
        fraction = min(1.0, self.sample_per_chunk / self.chunk_rows)
        if self.broadcast_bounds:
            hot = F.broadcast(hot)
        sample = (
            source.select(*keys, bucket)
            .sample(withReplacement=False, fraction=fraction, seed=_SAMPLE_SEED)
            .join(hot, keys, "left_semi")
        )
        ranked = sample.withColumn(
            "_r", F.row_number().over(Window.partitionBy(*keys).orderBy(bucket))
        )
        bounds = (
            ranked.where(F.col("_r") % self.sample_per_chunk == 0)
            .groupBy(*keys)
            .agg(F.sort_array(F.collect_list(bucket)).alias(_BOUNDS))
        )
        if self.broadcast_bounds:
            bounds = F.broadcast(bounds)
        # Only a flag goes on: the boundaries would travel with every row of a hot key.
        return (
            df.join(bounds, keys, "left")
            .withColumn(CHUNK, _chunk_index(F.col(_BOUNDS), F.col(bucket)))
            .withColumn(_HOT, F.col(_BOUNDS).isNotNull())
            .drop(_BOUNDS)
        )

    def window(self) -> Window:
        if not self.split:
            return Window.partitionBy(*self.keys).orderBy(*self.order)
        return Window.partitionBy(*self.keys, CHUNK).orderBy(*self.order)

    def _chunk_window(self) -> Window:
        return Window.partitionBy(*self.keys).orderBy(CHUNK)

    # -- operations ---------------------------------------------------------

    def with_previous(self, fields: Sequence[str], k: int, prefix: str = "prev") -> "KeyedSequence":
        """Add ``{prefix}1``..``{prefix}k``: structs of ``fields`` of the
        1st..k-th previous row of the same key, null before the first row."""
        w = self.window()
        value = F.struct(*[F.col(f) for f in fields])
        entry = F.struct(F.struct(*[F.col(c) for c in self.order]).alias("o"), value.alias("v"))
        if not self.split:
            lags = [F.lag(value, j).over(w).alias(f"{prefix}{j}") for j in range(1, k + 1)]
            return self._derive(self.df.select("*", *lags))
        base = self.df.select(
            "*",
            F.row_number().over(w).alias(_RN),
            *[F.lag(value, j).over(w).alias(f"_lag{j}") for j in range(1, k + 1)],
        )

        # The last k rows of each chunk, of hot keys only: other rows are not shuffled again.
        backwards = Window.partitionBy(*self.keys, CHUNK).orderBy(*[F.col(c).desc() for c in self.order])
        tails = (
            self.df.where(_HOT)
            .withColumn(_RN, F.row_number().over(backwards))
            .where(F.col(_RN) <= k)
            .groupBy(*self.keys, CHUNK)
            .agg(F.sort_array(F.collect_list(entry)).alias("_tail"))
        )
        before = F.flatten(
            F.collect_list("_tail").over(self._chunk_window().rowsBetween(-k, -1))
        )
        carry = tails.select(
            *self.keys,
            CHUNK,
            F.slice(before, F.greatest(F.size(before) - k + 1, F.lit(1)), k).alias("_carry"),
        )
        if self.broadcast_chunks:
            carry = F.broadcast(carry)
        joined = base.join(carry, [*self.keys, CHUNK], "left")
        carried = F.transform(F.col("_carry"), lambda e: e["v"])
        previous = []
        for j in range(1, k + 1):
            idx = F.size(carried) - F.lit(j) + F.col(_RN)
            from_carry = F.when(
                F.col("_carry").isNotNull() & (idx >= 1), F.element_at(carried, idx)
            )
            previous.append(
                F.when(F.col(_RN) > j, F.col(f"_lag{j}")).otherwise(from_carry).alias(f"{prefix}{j}")
            )
        drop = {f"_lag{j}" for j in range(1, k + 1)} | {"_carry", _RN}
        kept = [c for c in joined.columns if c not in drop]
        return self._derive(joined.select(*kept, *previous))

    def with_running(self, col: Column | str, name: str, how: str = "sum",
                     exclusive: bool = False) -> "KeyedSequence":
        """Add ``name``: the running sum or max of ``col`` over the key's rows
        so far, including the current row unless ``exclusive``."""
        if how not in ("sum", "max"):
            raise ValueError("how must be 'sum' or 'max'")
        agg = F.sum if how == "sum" else F.max
        col = F.col(col) if isinstance(col, str) else col
        end = -1 if exclusive else Window.currentRow
        frame = self.window().rowsBetween(Window.unboundedPreceding, end)
        if not self.split:
            return self._derive(self.df.select("*", agg(col).over(frame).alias(name)))
        base = self.df.withColumn("_val", col)
        base = base.select("*", agg("_val").over(frame).alias("_in"))
        totals = (
            self.df.withColumn("_val", col)
            .where(_HOT)
            .groupBy(*self.keys, CHUNK)
            .agg(agg("_val").alias("_tot"))
        )
        offsets = totals.select(
            *self.keys,
            CHUNK,
            agg("_tot")
            .over(self._chunk_window().rowsBetween(Window.unboundedPreceding, -1))
            .alias("_off"),
        )
        if self.broadcast_chunks:
            offsets = F.broadcast(offsets)
        joined = base.join(offsets, [*self.keys, CHUNK], "left")
        if how == "sum":
            combined = F.coalesce(F.col("_in"), F.lit(0)) + F.coalesce(F.col("_off"), F.lit(0))
            if exclusive:
                combined = F.when(
                    F.col("_in").isNull() & F.col("_off").isNull(), F.lit(None)
                ).otherwise(combined)
        else:
            combined = F.greatest(F.col("_in"), F.col("_off"))
        return self._derive(joined.withColumn(name, combined).drop("_val", "_in", "_off", "_tot"))

    def result(self) -> DataFrame:
        """The rows with the added columns, chunk bookkeeping removed."""
        return self.df.drop(CHUNK, _HOT)

    def _derive(self, df: DataFrame) -> "KeyedSequence":
        out = object.__new__(KeyedSequence)
        out.keys, out.order, out.bucket = self.keys, self.order, self.bucket
        out.chunk_rows, out.sample_per_chunk = self.chunk_rows, self.sample_per_chunk
        out.split = self.split
        out.broadcast_bounds, out.broadcast_chunks = self.broadcast_bounds, self.broadcast_chunks
        out.df = df
        return out


def running_over_all(df: DataFrame, order: Sequence[str], col: Column | str, name: str,
                     how: str = "sum", exclusive: bool = False,
                     chunk_rows: int = DEFAULT_CHUNK_ROWS, rows: int | None = None) -> DataFrame:
    """``name``: the running sum or max of ``col`` over the whole table in
    ``order`` (a total order).  A sequence with one key, so a large table is
    cut into ordered chunks rather than sorted in one task.  ``rows``: at most so many, if known."""
    whole = df.withColumn("_whole", F.lit(0))
    seq = KeyedSequence(whole, ["_whole"], list(order), chunk_rows=chunk_rows, hot=HotKeys(whole, ["_whole"], chunk_rows, rows))
    return seq.with_running(col, name, how, exclusive).result().drop("_whole")


def rank_over_all(df: DataFrame, order: Sequence[str], name: str,
                  chunk_rows: int = DEFAULT_CHUNK_ROWS, rows: int | None = None) -> DataFrame:
    """``name``: the 1-based position of each row in ``order`` over the whole
    table (a total order), as a LONG."""
    ranked = running_over_all(df.withColumn("_one", F.lit(1)), order, "_one", name,
                              chunk_rows=chunk_rows, rows=rows)
    return ranked.withColumn(name, F.col(name).cast("long")).drop("_one")
