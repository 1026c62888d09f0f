"""Sharded perceptron training: local passes, averaging and schedules.

All schedules are one algorithm with three knobs: P shards, R averaging
rounds and K local epochs per round.

* serial: P = 1, K = 1, R epochs.
* iterative: K = 1; average after every epoch.
* one-shot: R = 1; average once at the end.
* periodic: average every K epochs within an epoch budget E, R = E div K.

Execution
---------
Training rows are ranked by their order column and cut into P contiguous shards,
or keep the shards that the caller gives them.  One shuffle puts every shard into
a partition of its own, in row order, where its rows are packed into binary
chunks and persisted with ``MEMORY_AND_DISK``.  Nothing is reshuffled later.

Every round is one Spark job with one task per shard, whatever the size of the
data: the task folds the rows of its chunks in compiled code (``shardlearn.jvm``),
and only the weight vectors reach the driver, which averages them in shard order.
A single shard has nothing to average, so serial training is one job.  A single
pass streams the chunks; for repeated passes a task keeps its shard packed, at 8
bytes per value.
"""

from __future__ import annotations

import struct
import time
import warnings
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from shardlearn.functions.vectors import DEFAULT_INIT_WEIGHT, DEFAULT_LEARNING_RATE, DEFAULT_WIDTH
from shardlearn.jvm import packed_shards
from shardlearn.operators import kernel
from shardlearn.operators.sharding import DEFAULT_ROWS_PER_BLOCK, assign_shards

# The kernel travels to executors by value, so workers need no copy of this package.
cloudpickle.register_pickle_by_value(kernel)

# Largest key (in bytes of float64 values) that one task holds for repeated passes.
DEFAULT_BUFFER_BYTES = 256 * 1024 * 1024
# A shard is one sequential fold held by one task; above this many bytes of float64 values a
# warning suggests more shards, since one executor must hold and walk the whole shard every round.
LARGE_SHARD_BYTES = 64 * 1024**3
HISTORY_SCHEMA = T.StructType(
    [T.StructField("round", T.IntegerType(), False), T.StructField("weights", T.ArrayType(T.DoubleType()), False)]
)
LOCAL_WEIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("shard", T.IntegerType(), False),
        T.StructField("n_rows", T.LongType(), False),
        T.StructField("weights", T.ArrayType(T.DoubleType()), False),
    ]
)


def fold_groups(laid: DataFrame, key_col: str, order_col: str | None, start: list, epochs: int, rate: float,
                emit_each_epoch: bool = False) -> DataFrame:
    """Run ``epochs`` ordered passes over every group of a laid-out frame, each from the weights ``start``.

    ``laid`` must be partitioned so that each group sits in one partition,
    sorted by (key, order) inside it.  Without ``order_col`` the order is not
    checked.  A single pass streams the rows; for more, a task holds one group at
    a time, at 8 bytes per value.  Returns ``key, n_rows, epoch, weights``: the
    final weights, or those after every epoch.
    """
    order = F.col(order_col) if order_col else F.lit(None)
    rows = laid.select(key_col, order.alias("_order"), F.col("features").cast("array<double>"),
                       F.col("label").cast("double"))
    trained = packed_shards(laid.sparkSession).trainGroups(
        rows._jdf, struct.pack(f"<{len(start)}d", *start), float(rate), epochs, emit_each_epoch)
    return DataFrame(trained, laid.sparkSession)


def shards_in_order(sharded: DataFrame, num_shards: int, order_col: str) -> DataFrame:
    """Every shard in one partition, in row order; shards share partitions once there are more of them than cores.

    A shard with a partition to itself is sorted by the order column alone: Spark sorts by
    one number much faster than by two columns, and rounds without a cache sort again.
    """
    tasks = max(1, min(num_shards, sharded.sparkSession.sparkContext.defaultParallelism))
    keys = [order_col] if tasks == num_shards else ["shard", order_col]
    return sharded.repartitionById(tasks, F.col("shard") % tasks).sortWithinPartitions(*keys)


def _pack_fn(order_col: str, width: int):
    """The mapInArrow function that turns the sorted rows of a shard into packed chunks."""

    def pack(batches):
        for shard, flat, labels in kernel.iter_groups(batches, "shard", order_col, width):
            yield pa.RecordBatch.from_pydict(
                {"shard": pa.array([shard], pa.int32()), "n_rows": [len(labels)],
                 "rows": [kernel.packed_rows(flat, labels)]})

    return pack


def parse_lines_fn(width: int):
    """The function for ``pack`` of :meth:`ShardedTrainingSet.from_shards` that parses blocks of good lines."""

    def parse(batches):
        for batch in batches:
            rows = [kernel.parsed_lines(lines, width) for lines in batch.column("lines").to_pylist()]
            yield pa.RecordBatch.from_pydict(
                {"shard": batch.column("shard"), "n_rows": [len(own) // (8 * width + 8) for own in rows],
                 "rows": pa.array(rows, pa.binary())})

    return parse


@dataclass(frozen=True)
class Learner:
    """One model and its schedule, trained on the shards ``first`` to ``first + num_shards - 1`` of a training set."""

    num_shards: int
    rounds: int
    local_epochs: int = 1
    learning_rate: float = DEFAULT_LEARNING_RATE
    first: int = 0


@dataclass
class ShardedTrainingSet:
    """Training rows cut into shards and packed for repeated rounds.

    ``chunks`` holds Java objects, which only ``shardlearn.jvm`` reads.
    """

    spark: SparkSession
    num_shards: int
    width: int
    chunks: RDD
    sizes: list[int]
    cached: bool
    timings: dict = field(default_factory=dict)

    @classmethod
    def prepare(cls, train_rows: DataFrame, num_shards: int, width: int = DEFAULT_WIDTH, order_col: str = "row_id",
                cache: bool = True, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER,
                dense_order: bool = False) -> "ShardedTrainingSet":
        """Rank, shard and pack ``train_rows`` (order column, features, label).

        ``dense_order`` says the order column already is the 0-based rank of
        the rows, which skips the ranking.
        """
        if num_shards < 1:
            raise ValueError("the number of shards must be at least 1")
        # The input is read by the row count, the ranking and the layout; keep it while they run.
        rows = train_rows.select(order_col, "features", "label").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            sharded = assign_shards(rows, num_shards, order_col, rows_per_block, dense_order)
            return cls.from_shards(sharded, num_shards, width, order_col, cache, level)
        finally:
            rows.unpersist()

    @classmethod
    def from_shards(cls, sharded: DataFrame, num_shards: int, width: int = DEFAULT_WIDTH, order_col: str = "row_id",
                    cache: bool = True, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER,
                    pack: Callable | None = None) -> "ShardedTrainingSet":
        """Pack rows that name their own ``shard``, from 0 to ``num_shards - 1``; some may be empty.

        Every shard has a task of its own, or shares one once there are more shards than cores.
        ``pack`` packs the sorted rows of a task, for rows that travel in another form than features and label.
        """
        spark = sharded.sparkSession
        laid = shards_in_order(sharded, num_shards, order_col)
        if pack is None:
            laid, pack = laid.select("shard", order_col, "features", "label"), _pack_fn(order_col, width)
        packed = laid.mapInArrow(pack, "shard int, n_rows long, rows binary")
        chunks = RDD(packed_shards(spark).chunks(packed._jdf), spark.sparkContext)
        if cache:
            chunks.persist(level)
        sizes = [0] * num_shards
        for shard, n_rows in packed_shards(spark).sizes(chunks._jrdd, width).items():
            sizes[shard] = n_rows
        training_set = cls(spark, num_shards, width, chunks, sizes, cache)
        if sum(sizes) == 0:
            training_set.close()
            raise ValueError("there are no training rows")
        if max(sizes) * 8 * (width + 1) > LARGE_SHARD_BYTES:
            warnings.warn(f"the largest shard holds {max(sizes)} rows; one task folds it every round, "
                          "so consider more shards", stacklevel=2)
        return training_set

    def close(self) -> None:
        """Release the cached chunks."""
        if self.cached:
            self.chunks.unpersist()

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        self.close()

    def _folded(self, work: list[tuple[int, Learner, list, int, int]]) -> dict[int, list[list[list]]]:
        """For each model in ``work`` and each of its shards, the weights returned by one job.

        ``work`` lists the models: number, learner, start weights, passes, and after
        how many passes to return weights.
        """
        out = {number: [[] for _ in range(learner.num_shards)] for number, learner, *_ in work}
        first = {number: learner.first for number, learner, *_ in work}
        models = b"".join(
            struct.pack(f"<5id{self.width}d", number, learner.first, learner.num_shards, epochs, every,
                        learner.learning_rate, *start) for number, learner, start, epochs, every in work)
        trained = packed_shards(self.spark).train(self.chunks._jrdd, models, self.width)
        for number, shard, *weights in struct.iter_unpack(f"<2i{self.width}d", trained):
            out[number][shard - first[number]].append(weights)
        # A shard without rows leaves the weights as they are.
        return {number: [got or [list(start)] * (epochs // every) for got in out[number]]
                for number, _, start, epochs, every in work}

    def local_weights(self, start: list, epochs: int, rate: float) -> list[tuple[int, int, list]]:
        """Every shard's weights after ``epochs`` passes from ``start``: ``(shard, n_rows, weights)``."""
        local = self._folded([(0, Learner(self.num_shards, 1, epochs, rate), start, epochs, epochs)])[0]
        return [(s, self.sizes[s], weights) for s, (weights,) in enumerate(local)]

    def train(self, learners: list[Learner], starts: list[list]) -> Iterator[dict[int, list]]:
        """After each round, the averaged weights of every model that has not finished, by its number.

        A round is K local epochs on every shard from the shared weights, and the
        average of the results in shard order.  All models take their rounds in
        the same jobs, so their number does not add to the number of jobs.
        """
        for learner, start in zip(learners, starts):
            if learner.rounds < 0 or learner.local_epochs < 1:
                raise ValueError("rounds must not be negative, and local epochs must be at least 1")
            if len(start) != self.width:
                raise ValueError(f"start weights must hold {self.width} values")
        current = {number: list(start) for number, start in enumerate(starts) if learners[number].rounds}
        if current and all(learner.num_shards == 1 for learner in learners):
            work = [(n, learners[n], w, learners[n].rounds * learners[n].local_epochs, learners[n].local_epochs)
                    for n, w in current.items()]
            found = self._folded(work)
            for done in range(max(learner.rounds for learner in learners)):
                yield {n: kernel.average([local[done]], 1) for n, (local,) in found.items() if done < len(local)}
            return
        done = 0
        while current:
            local = self._folded([(n, learners[n], w, learners[n].local_epochs, learners[n].local_epochs)
                                  for n, w in current.items()])
            averaged = {n: kernel.average([w for w, in got], len(got)) for n, got in local.items()}
            done += 1
            yield averaged
            current = {n: w for n, w in averaged.items() if learners[n].rounds > done}

    def rounds(self, rounds: int, local_epochs: int = 1, learning_rate: float = DEFAULT_LEARNING_RATE,
               start: list | None = None, init_weight: float = DEFAULT_INIT_WEIGHT) -> Iterator[list]:
        """The averaged weights of a single model on all shards, as soon as each round is done."""
        learner = Learner(self.num_shards, rounds, local_epochs, learning_rate)
        start = [float(init_weight)] * self.width if start is None else start
        return (after[0] for after in self.train([learner], [start]))

    def run(self, rounds: int, local_epochs: int = 1, learning_rate: float = DEFAULT_LEARNING_RATE,
            start: list | None = None, init_weight: float = DEFAULT_INIT_WEIGHT) -> list[list]:
        """Train a single model for ``rounds`` rounds; return its averaged weights after each."""
        t0 = time.perf_counter()
        history = list(self.rounds(rounds, local_epochs, learning_rate, start, init_weight))
        self.timings["train_seconds"] = time.perf_counter() - t0
        return history


def history_frame(spark: SparkSession, history: list[list], first_round: int = 0) -> DataFrame:
    """The weights after every round as a ``round, weights`` DataFrame (R small rows)."""
    return spark.createDataFrame(
        [(first_round + i, [float(x) for x in w]) for i, w in enumerate(history)], HISTORY_SCHEMA
    )


def local_weights_frame(spark: SparkSession, local: list[tuple[int, int, list]]) -> DataFrame:
    return spark.createDataFrame([(s, n, [float(x) for x in w]) for s, n, w in local], LOCAL_WEIGHTS_SCHEMA)


def average_weights(local_weights: DataFrame, num_shards: int, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Element-wise mean of the shard models, each shard counting equally.

    Element i is ``0.0 + w_0[i]/P + w_1[i]/P + ...`` in shard order.  The P
    rows meet in one aggregate; P is the number of shards, not of rows.
    """
    p = F.lit(float(num_shards))
    ordered = F.array_sort(F.collect_list(F.struct("shard", "weights")))
    zero = F.array(*[F.lit(0.0) for _ in range(width)])
    mean = F.aggregate(ordered, zero, lambda acc, s: F.zip_with(acc, s["weights"], lambda a, b: a + b / p))
    return local_weights.agg(F.lit(num_shards).cast("int").alias("n_shards"), mean.alias("weights"))


def train_schedule(train_rows: DataFrame, num_shards: int, rounds: int, local_epochs: int = 1,
                   learning_rate: float = DEFAULT_LEARNING_RATE, init_weight: float = DEFAULT_INIT_WEIGHT,
                   width: int = DEFAULT_WIDTH, order_col: str = "row_id", start: list | None = None,
                   first_round: int = 0, cache: bool = True) -> DataFrame:
    """Train with P shards, R rounds and K local epochs; return ``round, weights`` per round."""
    spark = train_rows.sparkSession
    with ShardedTrainingSet.prepare(train_rows, num_shards, width, order_col, cache=cache) as ts:
        history = ts.run(rounds, local_epochs, learning_rate, start, init_weight)
    return history_frame(spark, history, first_round)


def train_serial(train_rows: DataFrame, epochs: int = 1000, **kw) -> DataFrame:
    """One unaveraged model over all rows, weights after every epoch."""
    return train_schedule(train_rows, 1, epochs, 1, **kw)


def train_iterative(train_rows: DataFrame, num_shards: int = 4, rounds: int = 1000, **kw) -> DataFrame:
    """One pass per shard, then average, repeated ``rounds`` times."""
    return train_schedule(train_rows, num_shards, rounds, 1, **kw)


def train_one_shot(train_rows: DataFrame, num_shards: int = 4, epochs: int = 1000, **kw) -> DataFrame:
    """Shards train ``epochs`` passes alone; weights are averaged once (round 0)."""
    return train_schedule(train_rows, num_shards, 1, epochs, **kw)


def periodic_rounds(local_epochs: int, total_epochs: int) -> int:
    if not 1 <= local_epochs <= total_epochs:
        raise ValueError("local epochs must satisfy 1 <= K <= total epochs")
    return total_epochs // local_epochs


def train_periodic(train_rows: DataFrame, num_shards: int = 4, local_epochs: int = 5, total_epochs: int = 1000,
                   **kw) -> DataFrame:
    """Average every K epochs within a budget E: R = E div K rounds, leftover epochs dropped."""
    return train_schedule(train_rows, num_shards, periodic_rounds(local_epochs, total_epochs), local_epochs, **kw)


# -- one model per key -----------------------------------------------------------------------------------


def train_per_key(train_rows: DataFrame, key_col: str = "group_key", epochs: int = 1000,
                  learning_rate: float = DEFAULT_LEARNING_RATE, init_weight: float = DEFAULT_INIT_WEIGHT,
                  width: int = DEFAULT_WIDTH, order_col: str = "row_id", num_partitions: int | None = None,
                  limit_bytes: int = DEFAULT_BUFFER_BYTES, last_round_only: bool = False) -> DataFrame:
    """One exact serial model per key, all keys in parallel: ``key, round, weights``.

    With ``last_round_only`` only the final weights are returned.

    Each partition is sorted by (key, order); a task holds one key at a time
    and runs its passes in compiled code.  Placement is skew-aware: the largest
    keys that fit the buffer (a bounded top list) get a partition each, and the
    rest are hashed over the remaining partitions, so the longest sequential
    chain does not share its task.  A key larger than the buffer (a hot key) is
    a shard of its own: its rows are packed once and every epoch streams them,
    so it never has to fit in memory.  Only the names of the hot keys and of the
    top list reach the driver, and the weights of the hot keys.
    """
    from shardlearn.session import work_path

    spark = train_rows.sparkSession
    sc = spark.sparkContext
    out_path = work_path(spark, "per_key_models", unique=True)
    # The input feeds the key counts, the in-task training and the hot-key layout: keep it once.
    rows = train_rows.where(F.col(key_col).isNotNull()).select(key_col, order_col, "features", "label").persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        max_rows = max(1, limit_bytes // (8 * (width + 1)))
        n_parts = num_partitions or sc.defaultParallelism * 4
        # The largest keys (a bounded top list) are looked at on the driver: keys too large for
        # the buffer take the streaming path, the next largest get a partition each, so no task
        # holds a big key next to others.
        counts = rows.groupBy(key_col).count().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            hot = [r[key_col] for r in counts.where(F.col("count") > max_rows).select(key_col).collect()]
            top = counts.where((F.col("count") <= max_rows) & (F.col("count") > 1)).orderBy(
                F.col("count").desc()).limit(max(1, n_parts // 2)).collect()
        finally:
            counts.unpersist()
        big = [r[key_col] for r in top]
        start = [float(init_weight)] * width
        out_schema = T.StructType([
            T.StructField(key_col, rows.schema[key_col].dataType, False),
            T.StructField("round", T.IntegerType(), False),
            T.StructField("weights", T.ArrayType(T.DoubleType()), False),
        ])
        hot_df = spark.createDataFrame([(h,) for h in hot], T.StructType([rows.schema[key_col]]))
        normal = rows.join(F.broadcast(hot_df), key_col, "left_anti") if hot else rows
        rest = max(1, n_parts - len(big))
        spread = F.lit(len(big)) + F.pmod(F.hash(F.col(key_col)), F.lit(rest))
        own = spark.createDataFrame([(k, i) for i, k in enumerate(big)], T.StructType(
            [rows.schema[key_col], T.StructField("_own", T.IntegerType())]))
        laid = (
            normal.join(F.broadcast(own), key_col, "left")  # at most half as many keys as there are partitions
            .repartitionById(len(big) + rest, F.coalesce("_own", spread).cast("int"))
            .sortWithinPartitions(key_col, order_col)
        )
        fold_groups(laid, key_col, order_col, start, epochs, learning_rate, not last_round_only).select(
            F.col("key").alias(key_col), F.col("epoch").alias("round"), "weights").write.mode(
            "overwrite").parquet(out_path)
        if hot:
            _train_hot_keys(rows, hot, key_col, order_col, width, start, epochs, learning_rate, out_schema, out_path,
                            last_round_only)
    finally:
        rows.unpersist()
    return spark.read.parquet(out_path)


def _train_hot_keys(rows: DataFrame, hot: list, key_col: str, order_col: str, width: int, start: list,
                    epochs: int, learning_rate: float, out_schema, out_path: str, last_round_only: bool) -> None:
    """Keys too large for one task's buffer: a shard each, and one job per epoch that streams them.

    Finished epochs are appended to the output table.
    """
    spark = rows.sparkSession
    shards = spark.createDataFrame([(h, i) for i, h in enumerate(hot)],
                                   T.StructType([rows.schema[key_col], T.StructField("shard", T.IntegerType())]))
    with ShardedTrainingSet.from_shards(rows.join(F.broadcast(shards), key_col), len(hot), width,
                                        order_col) as training_set:
        learners = [Learner(1, epochs, 1, learning_rate, first=i) for i in range(len(hot))]
        current = [list(start) for _ in hot]
        pending = []
        for e in range(epochs):
            after = training_set._folded([(i, learners[i], current[i], 1, 1) for i in range(len(hot))])
            current = [after[i][0][0] for i in range(len(hot))]
            if e == epochs - 1 or not last_round_only:
                pending += [(key, e, weights) for key, weights in zip(hot, current)]
            if len(pending) >= 100_000 or e == epochs - 1:
                spark.createDataFrame(pending, out_schema).write.mode("append").parquet(out_path)
                pending = []
