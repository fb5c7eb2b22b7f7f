"""What streams keep: tables that grow by micro-batch, and results merged from parts.

A micro-batch may run again after a failure. It then writes its own folder anew,
so nothing is added twice, and no folder of an earlier batch is ever changed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..session import held

Rows = Callable[[DataFrame], DataFrame]
BATCH = "_batch"
# Rows that one task compares, which bounds its memory however large a batch is.
ROWS_PER_TASK = 250_000


class BatchTable:
    """A table to which each micro-batch adds a folder, merged as they become many.

    Whenever ``fan`` folders of about equal age have come together, ``merge`` makes
    one of them, so a reader opens few files however long the stream has run and a
    row is rewritten only a few times. Folders are named by the first and last batch
    that they hold. Those inside a wider one are no longer read; the run that made
    them removes them one merge later, when no reader is left on them. Rows carry the
    number of their (latest) batch in ``_batch``.
    """

    def __init__(self, path: str, schema: StructType, merge: Rows, fan: int = 16):
        self._path, self._merge, self._fan = path.rstrip("/"), merge, fan
        self._schema = StructType([*(f for f in schema.fields if f.name != BATCH),
                                   StructField(BATCH, LongType())])
        self._made: set[str] = set()
        self._merged: list[str] = []

    def read(self, spark: SparkSession, before: int | None = None, first: int = 0) -> DataFrame:
        """Rows as written by all finished batches from ``first`` on, or those ``before`` one."""
        return self._rows(spark, self._folders(spark, before, first))

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write the rows of a batch in place of what an earlier try at it left."""
        spark = rows.sparkSession
        self._write(rows, batch_id, batch_id)
        width = self._fan
        if (batch_id + 1) % width == 0:
            self._remove(spark, self._merged)
            self._merged = []
        while (batch_id + 1) % width == 0:
            first = batch_id + 1 - width
            parts = self._folders(spark, None, first)
            # An earlier try at this batch may have got as far as merging.
            if parts != [self._folder(first, batch_id)]:
                self._write(self._merge(self._rows(spark, parts)), first, batch_id)
                self._merged += [p for p in parts if p in self._made]
            width *= self._fan

    def _folder(self, first: int, last: int) -> str:
        return f"{self._path}/{first}-{last}"

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        folder = self._folder(first, last)
        (rows.withColumn(BATCH, F.lit(last).cast("long")).select(*self._schema.fieldNames())
         .write.mode("overwrite").parquet(folder))
        self._made.add(folder)

    def _rows(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], self._schema)
        return spark.read.schema(self._schema).parquet(*folders)

    def _folders(self, spark: SparkSession, before: int | None, first: int) -> list[str]:
        """The widest finished folders that hold the wanted batches, each batch once."""
        done = _files(spark, self._path).globStatus(_path(spark, f"{self._path}/*/_SUCCESS"))
        spans = [tuple(map(int, mark.getPath().getParent().getName().split("-"))) for mark in done or ()]
        chosen, at = [], first
        for a, b in sorted(spans, key=lambda s: (s[0], -s[1])):
            if a >= at and (before is None or b < before):
                chosen.append(self._folder(a, b))
                at = b + 1
        return chosen

    def _remove(self, spark: SparkSession, folders: list[str]) -> None:
        for folder in folders:
            _files(spark, folder).delete(_path(spark, folder), True)
            self._made.discard(folder)


def _path(spark: SparkSession, name: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)


def _files(spark: SparkSession, name: str):
    return _path(spark, name).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


class MergedResult:
    """A ``foreachBatch`` function that keeps an aggregate current by adding up parts.

    ``keys`` identify a row; a row delivered again, in the same batch or any later one,
    counts once. ``summarise`` turns new rows into partial results and ``merge`` puts
    partial results of different rows together. A batch reads its own rows and the
    known keys in its range of ``within``, a column that mostly rises with time; it
    neither reads nor changes what earlier rows came to.
    """

    def __init__(self, root: str, keys: StructType, within: str, parts: StructType,
                 summarise: Rows, merge: Rows):
        root = root.rstrip("/")
        self._keys, self._within = keys.fieldNames(), within
        self._summarise, self._merge = summarise, merge
        # Sorted files let a reader skip keys outside its range.
        self._seen = BatchTable(f"{root}/seen", keys, lambda known: known.repartitionByRange(within)
                                .sortWithinPartitions(within))
        self._parts = BatchTable(f"{root}/parts", parts, merge)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        low, high, rows = batch.agg(F.min(self._within), F.max(self._within), F.count(F.lit(1))).first()
        known = (self._seen.read(spark, before=batch_id)
                 .where(F.col(self._within).between(F.lit(low), F.lit(high))).select(*self._keys))
        tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                    (rows + known.count()) // ROWS_PER_TASK + 1)
        # Laid out by key first, copies are removed and known rows left out without another shuffle.
        fresh, known = (side.repartition(tasks, *self._keys) for side in (batch, known))
        with held(fresh.distinct().join(known, self._keys, "left_anti"), "new-rows") as new:
            self._seen.append(new.select(*self._keys), batch_id)
            self._parts.append(self._summarise(new), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """The partial results of all finished batches, put together."""
        return self._merge(self._parts.read(spark))
