"""User functions with state for each key, over the batches of a stream.

A step function sees the rows of one key in order, with the state that it returned for this
key in an earlier batch::

    def step(state, rows, now):
        seen = state["seen"] if state else 0
        for row in rows:
            seen += 1
            yield {"value": row["value"], "seen": seen}   # any number of results
        return {"seen": seen}                             # or None, to forget the key

It is also called for keys that have state but no new rows, so that it can act when time
passes; ``now`` is the latest arrival so far.  Rows come one by one from a sorted partition,
so a key with very many rows needs time but no memory.  States are written beside the
results of each batch, and a batch that is repeated starts from the same states.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from keelson.live.runner import latest_batch_before

Step = Callable[[dict | None, Iterator[dict], int | None], Generator[dict, None, dict | None]]
#: Results that a task gathers before it passes them on.
RESULTS = 1000


def _with_states(step: Step, keys: Sequence[str], now: int | None, schema: pa.Schema):
    """Function over sorted rows (keys, state, row), states first, that gives (keys, state, result)."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield from batch.to_pylist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[dict] = []
        for key, rows in groupby(of(batches), key=lambda row: tuple(row[name] for name in keys)):
            own = dict(zip(keys, key, strict=True))
            first = next(rows)
            state = first["state"]

            def values(first: dict = first, rows: Iterator[dict] = rows) -> Iterator[dict]:
                if first["row"] is not None:
                    yield first["row"]
                for row in rows:
                    yield row["row"]

            results = step(state, values(), now)
            while True:
                try:
                    found.append(own | {"state": None, "result": next(results)})
                except StopIteration as end:
                    if end.value is not None:
                        found.append(own | {"state": end.value, "result": None})
                    break
                if len(found) >= RESULTS:
                    yield pa.RecordBatch.from_pylist(found, schema)
                    found = []
        yield pa.RecordBatch.from_pylist(found, schema)

    return run


def keyed_step(
    rows: DataFrame, batch_id: int, step: Step, keys: Sequence[str], order: Sequence[str], state: str, result: str, path: str, now: int | None = None
) -> DataFrame:
    """Run ``step`` over one batch's rows and return its results with their keys.

    ``state`` and ``result`` are the schemas (DDL) of what ``step`` returns and yields.  Both are
    written under ``<path>/batch_id=<n>`` with overwrite.  Times reach ``step`` as they are
    in ``rows``; whole numbers of microseconds are the simplest.
    """
    spark = rows.sparkSession
    fields = [rows.schema[name] for name in keys]
    kinds = [T.StructField(name, T.StructType.fromDDL(ddl)) for name, ddl in (("state", state), ("result", result))]
    schema = T.StructType([*fields, *kinds])
    values = F.struct(*[name for name in rows.columns if name not in keys])
    tagged = rows.select(*keys, F.lit(None).cast(kinds[0].dataType).alias("state"), values.alias("row"))
    before = latest_batch_before(spark, path, batch_id)
    if before is not None:
        kept = before.where("state is not null").select(*keys, "state", F.lit(None).cast(tagged.schema["row"].dataType).alias("row"))
        tagged = kept.unionByName(tagged)
    ordered = tagged.repartition(*keys).sortWithinPartitions(*keys, F.col("row").isNotNull(), *[f"row.{name}" for name in order])
    target = f"{path}/batch_id={batch_id}"
    ordered.mapInArrow(_with_states(step, keys, now, to_arrow_schema(schema)), schema).write.mode("overwrite").parquet(target)
    return spark.read.schema(schema).parquet(target).where("result is not null").select(*keys, "result.*")
