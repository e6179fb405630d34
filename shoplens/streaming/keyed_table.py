"""Tables that micro-batches keep current, with every row stored once.

A table is split by ranges of its key, and each range lies in a folder of its own.
A batch reads only the ranges that its rows fall into, writes them anew, and last
of all writes a small list of the folders that now make up the table. Readers
follow the newest list, so they never see half a batch, and those folders can be
read as plain Parquet.

Every batch starts from the newest list of an earlier batch. One that runs again
after a failure therefore gives the same table. Nothing is ever deleted.

A table can also remember which rows have arrived: ``add_new`` writes the new ones
beside the others and reads only keys, of those ranges that the batch falls into.
"""

from __future__ import annotations

import json
import os
import time
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.sources.files import names_in, read_text, write_text

RANGE_COLUMN = "key_range"

#: Keys per range: some ten to a hundred megabytes of rows.
KEYS_PER_RANGE = 1_000_000

#: Tasks that can share the new keys of one range.
PARTS_OF_RANGE = 4


class KeyedTable:
    """A table under ``path``, split by ranges of the column ``key``; text keys share one range."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str,
                 keys_per_range: int = KEYS_PER_RANGE):
        self._spark, self._path, self._schema, self._key = spark, path, schema, key
        self._keys_per_range = keys_per_range

    def _range(self) -> Column:
        if not isinstance(self._schema[self._key].dataType, T.IntegralType):
            return F.lit(0).cast("bigint")
        return F.coalesce(F.floor(F.col(self._key) / self._keys_per_range), F.lit(-1)).cast("bigint")

    def folders(self, before: int | None = None) -> dict[int, list[str]]:
        """Folders of every range, as of the newest batch (or the newest one below ``before``)."""
        lists = os.path.join(self._path, "lists")
        names = [n for n in names_in(self._spark, lists) if n.endswith(".json")
                 and (before is None or int(n.split("-")[0]) < before)]
        if not names:
            return {}
        found = json.loads(read_text(self._spark, os.path.join(lists, max(names))))
        # A range with one folder may be listed by its name alone.
        return {int(k): [os.path.join(self._path, "rows", f) for f in ([names] if isinstance(names, str) else names)]
                for k, names in found.items()}

    def read(self, ranges: Iterable[int] | None = None, before: int | None = None) -> DataFrame:
        """The table's rows, or those of some ranges only."""
        folders = self.folders(before)
        chosen = [f for k in (folders if ranges is None else ranges) for f in folders.get(k, [])]
        if not chosen:
            return self._spark.createDataFrame([], self._schema)
        return self._spark.read.schema(self._schema).parquet(*chosen)

    def ranges_of(self, rows: DataFrame) -> list[int]:
        """The ranges that the keys of ``rows`` fall into."""
        return [r[0] for r in rows.select(self._range()).distinct().collect()]

    def replace(self, rows: DataFrame, ranges: Iterable[int], batch_id: int) -> None:
        """Let ``rows`` be all rows of ``ranges``; other ranges stay as they are."""
        self._write(rows.select(*self._schema.names).withColumn(RANGE_COLUMN, self._range())
                    .hint("rebalance", RANGE_COLUMN), set(ranges), batch_id)

    def _write(self, rows: DataFrame, replaced: set[int], batch_id: int) -> list[str]:
        """Write ``rows`` beside those of other batches, or instead of them in ``replaced`` ranges; return the new folders."""
        attempt = f"{batch_id:012d}-{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        top = os.path.join(self._path, "rows")
        rows.write.mode("errorifexists").partitionBy(RANGE_COLUMN).parquet(os.path.join(top, attempt))
        now = {k: [os.path.relpath(f, top) for f in folders]
               for k, folders in self.folders(batch_id).items() if k not in replaced}
        written = {int(n.split("=")[1]): os.path.join(attempt, n) for n in names_in(self._spark, os.path.join(top, attempt))
                   if n.startswith(f"{RANGE_COLUMN}=")}
        for k, folder in written.items():
            now[k] = now.get(k, []) + [folder]
        write_text(self._spark, os.path.join(self._path, "lists", f"{attempt}.json"), json.dumps(now))
        return [os.path.join(top, folder) for folder in written.values()]

    def add_new(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Add the rows whose key the table does not hold yet, one for each key, and return them.

        Rows equal in the key must be copies. Keys are compared by parts of a
        range, so a task's memory is bounded by the keys that a range can hold.
        """
        others = [c for c in self._schema.names if c != self._key]
        every = rows.select(*self._schema.names, F.lit(True).alias("new"))
        folders = self.folders(batch_id)
        met = [k for k in self.ranges_of(rows) if k in folders] if folders else []
        if met:
            every = every.unionByName(self.read(met, batch_id).select(self._key, F.lit(False).alias("new")),
                                      allowMissingColumns=True)
        every = every.withColumns({RANGE_COLUMN: self._range(), "part": F.pmod(F.hash(self._key), F.lit(PARTS_OF_RANGE))})
        fresh = (every.repartition(RANGE_COLUMN, "part").groupBy(RANGE_COLUMN, "part", self._key)
                 .agg(F.min("new").alias("new"), *[F.first(c, ignorenulls=True).alias(c) for c in others]))
        written = self._write(fresh.where("new").select(*self._schema.names, RANGE_COLUMN), set(), batch_id)
        if not written:
            return self._spark.createDataFrame([], self._schema)
        return self._spark.read.schema(self._schema).parquet(*written)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Add ``rows`` beside those that their ranges hold."""
        ranges = self.ranges_of(rows)
        if ranges:
            self.replace(self.read(ranges, batch_id).unionByName(rows), ranges, batch_id)

    def merge(self, rows: DataFrame, batch_id: int, *columns: Column) -> list[int]:
        """Merge ``rows`` into the table by key and return the ranges written anew.

        ``columns`` are aggregates over a key's stored row and its new rows, one for
        each column but the key. Columns that ``rows`` lack count as null there.
        """
        ranges = self.ranges_of(rows)
        if ranges:
            every = self.read(ranges, batch_id).unionByName(rows, allowMissingColumns=True)
            self.replace(every.groupBy(self._key).agg(*columns), ranges, batch_id)
        return ranges
