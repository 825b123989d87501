"""A hash index for L1 neighbour search that is kept between searches.

The index is a folder of tables: the hash parameters of every hash table, drawn once;
the vectors of every load; and the keys of every load, laid out by slots. A slot holds
the buckets whose hashes agree, so a search reads only the slots of its probes' buckets.
Adding a load hashes its vectors alone, and adding hash tables hashes with these alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions.ranking import top_n_per_group
from sparkmine.operators.neighbors import DEFAULT_K, coordinate_thresholds, pair_distances, threshold_keys
from sparkmine.session import stored_once
from sparkmine.sources.published import publications, publish

_TABLES = "table_id int, coords array<bigint>, thresholds array<double>"


class StoredIndex:
    """The index in the folder ``path``; a new one has no hash tables and no vectors.

    ``slots`` is fixed by the first load: as many as keep a slot's files at a good
    size. Every instance over a folder must be given the same number.
    """

    def __init__(self, spark: SparkSession, path: str, slots: int = 16):
        self._spark, self._path, self._slots = spark, path, slots

    def _parts(self, kind: str) -> list[str]:
        return [folder for name, folder in publications(self._spark, self._path).items() if name.startswith(f"{kind}.")]

    def _read(self, kind: str, schema: str) -> DataFrame:
        parts = [self._spark.read.schema(schema).parquet(folder) for folder in self._parts(kind)]
        return reduce(DataFrame.unionByName, parts) if parts else self._spark.createDataFrame([], schema)

    def tables(self) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Number, coordinates and thresholds of each hash table."""
        rows = self._read("tables", _TABLES).orderBy("table_id").collect()
        return [(row["table_id"], np.array(row["coords"]), np.array(row["thresholds"])) for row in rows]

    def entries(self) -> DataFrame:
        """``(table_id, id, bucket, slot)`` for all vectors and hash tables."""
        return self._read("keys", "table_id int, id bigint, bucket bigint, slot int")

    def vectors(self) -> DataFrame:
        """``(id, vector)`` of all loads."""
        return self._read("vectors", "id bigint, vector array<int>")

    def _keys(self, vectors: DataFrame, tables: list[tuple[int, np.ndarray, np.ndarray]]) -> DataFrame:
        def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not len(batch):
                    continue
                matrix = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
                for table_id, coords, thresholds in tables:
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(batch), table_id, dtype=np.int32)), batch["id"], pa.array(threshold_keys(matrix, coords, thresholds)),
                    ], names=["table_id", "id", "bucket"])

        slot = F.pmod(F.xxhash64("table_id", "bucket"), F.lit(self._slots)).cast("int")
        return vectors.select("id", "vector").mapInArrow(hashed, "table_id int, id bigint, bucket bigint").withColumn("slot", slot)

    def _add_keys(self, name: str, vectors: DataFrame, tables: list[tuple[int, np.ndarray, np.ndarray]]) -> None:
        # The id takes part, so that a large bucket is written by many tasks.
        keys = self._keys(vectors, tables)
        spread = keys.repartition("slot", F.pmod(F.xxhash64("id"), F.lit(4))).sortWithinPartitions("slot", "table_id", "bucket")
        publish(spread, self._path, f"keys.{name}", partition_by=("slot",))

    def add_tables(self, count: int, bits: int, dim: int, value_range: tuple[float, float], seed: int) -> None:
        """Draw hash tables with ``bits``-bit keys until there are ``count``, and hash
        the stored vectors with the new ones. Existing tables stay as they are."""
        have = len(self.tables())
        if count <= have:
            return
        new = [(at, *coordinate_thresholds(seed, at, bits, dim, *value_range)) for at in range(have, count)]
        for name in self._parts("vectors"):
            load = name.rsplit("/", 1)[1].removeprefix("vectors.").rsplit("-", 1)[0]
            self._add_keys(f"{load}.{have}", self._spark.read.parquet(name), new)
        # Listed last: a failed run leaves the index with its former tables.
        rows = [(at, coords.tolist(), thresholds.tolist()) for at, coords, thresholds in new]
        publish(self._spark.createDataFrame(rows, _TABLES), self._path, f"tables.{have}")

    def add_load(self, load: str, vectors: DataFrame) -> None:
        """Add ``vectors`` (id, vector: array of int) under the name ``load``. A load
        that is in the index already changes nothing."""
        names = publications(self._spark, self._path)
        if f"vectors.{load}" in names:
            return
        self._add_keys(f"{load}.0", vectors, self.tables())
        publish(vectors.select("id", "vector"), self._path, f"vectors.{load}")

    def nearest(self, probes: DataFrame, k: int = DEFAULT_K) -> DataFrame:
        """``(probe_id, rank, id, distance)``: for each of ``probes`` (id, vector) the
        ``k`` nearest stored vectors with another id among those that share one of
        its buckets, ties to the lower id."""
        tables = self.tables()
        asked = stored_once(self._keys(probes, tables).withColumnRenamed("id", "probe_id"))
        # As many values as slots at most.
        slots = [row["slot"] for row in asked.select("slot").distinct().collect()]
        stored = self.entries().where(F.col("slot").isin(slots) & (F.col("table_id") < len(tables)))
        pairs = asked.join(stored, ["slot", "table_id", "bucket"]).where("id != probe_id").select("probe_id", "id").distinct()
        measured = pair_distances(
            pairs.join(self.vectors(), "id").join(probes.select(F.col("id").alias("probe_id"), F.col("vector").alias("_probe")), "probe_id"),
            "_probe", "vector", 1, ["probe_id", "id"],
        )
        ranked = top_n_per_group(measured, "probe_id", [F.col("d").asc(), F.col("id").asc()], k)
        return ranked.select("probe_id", F.col("rank").cast("int"), "id", F.col("d").alias("distance"))
