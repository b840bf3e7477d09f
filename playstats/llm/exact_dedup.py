"""Exact de-duplication by sorting the texts themselves.

Texts are equal when they agree after each run of white space (space, tab,
line feed, vertical tab, form feed, carriage return) becomes one space.

1. Spark samples splitters and range-partitions the rows on the text's opening,
   its hash and ``doc_id``, then sorts each partition externally. Equal texts
   become neighbours, and because ``doc_id`` takes part in the splitters, a text
   with very many copies is spread over several partitions. The splitters are
   short, whatever the texts' length.
2. One pass over each partition compares neighbouring texts in full.
3. Only a partition's first and last run can go on in another partition. These
   at most two rows per partition are grouped by their full text and joined
   back, which needs no further shuffle of the documents.

Defined results: null counts as the empty text; the smallest ``doc_id`` of a
group stays, and a null id stays only where the group has no other; of
repeated rows with that id exactly one stays; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playstats.llm.rows import whole_row
from playstats.llm.storage import stored
from playstats.session import default_parallelism

_OPENING_CHARS = 32
_INSIDE, _FIRST, _LAST = 0, 1, 2  # which ends of its partition a run touches; both: 3
_MARKS = (
    "doc_id long, keep_id long, group_size long, kept boolean, text_sha256 string,"
    " part int, edge int, edge_text string"
)


def normalized_text() -> F.Column:
    return F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring equal texts of one sorted partition, as one run each.

    A run keeps its text once and its ids. The head row alone carries the
    input row (``row``, where the input has one), since no other row stays.
    """
    part = TaskContext.get().partitionId()
    schema = None
    rows: dict[str, list] = {}
    text, ids, head, first = None, [], None, True

    def close(last: bool) -> None:
        nonlocal first
        edge = (_FIRST if first else _INSIDE) | (_LAST if last else _INSIDE)
        digest = hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
        n = len(ids)
        rows["doc_id"] += ids
        rows["keep_id"] += [ids[0]] * n
        rows["group_size"] += [n] * n
        rows["kept"] += [True] + [False] * (n - 1)
        rows["text_sha256"] += [digest] * n
        rows["part"] += [part] * n
        rows["edge"] += [edge] * n
        rows["edge_text"] += [text if edge else None] + [None] * (n - 1)
        if "row" in rows:
            rows["row"] += [head] + [None] * (n - 1)
        first = False

    def flush() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_pydict(dict(rows), schema=schema)
        for values in rows.values():
            values.clear()
        return batch

    for batch in batches:
        if schema is None:
            fields = [
                ("doc_id", pa.int64()), ("keep_id", pa.int64()), ("group_size", pa.int64()), ("kept", pa.bool_()),
                ("text_sha256", pa.string()), ("part", pa.int32()), ("edge", pa.int32()), ("edge_text", pa.string()),
            ]
            if "row" in batch.schema.names:
                fields.append(("row", batch.schema.field("row").type))
            schema = pa.schema(fields)
            rows = {name: [] for name, _ in fields}
        carried = batch.column("row") if "row" in rows else None
        for i, (next_text, doc_id) in enumerate(
            zip(batch.column("text").to_pylist(), batch.column("doc_id").to_pylist(), strict=True)
        ):
            if next_text != text:
                if text is not None:
                    close(last=False)
                text, ids = next_text, []
                head = carried[i] if carried is not None else None
            ids.append(doc_id)
        if rows and rows["doc_id"]:
            yield flush()
    if text is not None:
        close(last=True)
        yield flush()


def _marked(docs: DataFrame, carry_rows: bool) -> DataFrame:
    """One row per document with its group; with ``carry_rows``, kept rows hold their input row in ``row``."""
    keyed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        normalized_text().alias("text"),
        *([whole_row(docs)] if carry_rows else []),
    ).withColumns({"opening": F.substring("text", 1, _OPENING_CHARS), "mix": F.xxhash64("text")})
    order = ["opening", "mix", F.col("doc_id").asc_nulls_last()]
    schema = StructType.fromDDL(_MARKS)
    if carry_rows:
        schema = schema.add("row", docs.schema)
    runs = stored(
        keyed.repartitionByRange(default_parallelism(docs.sparkSession), *order)
        .sortWithinPartitions("opening", "mix", "text", F.col("doc_id").asc_nulls_last())
        .drop("opening", "mix")
        .mapInArrow(_mark_runs, schema)
    )
    same_text = Window.partitionBy("edge_text")
    joined = (
        runs.where("edge > 0 and kept")
        .select(
            "part", "edge",
            F.min("keep_id").over(same_text).alias("all_keep_id"),
            F.sum("group_size").over(same_text).alias("all_size"),
            (F.col("part") == F.min("part").over(same_text)).alias("leads"),
        )
    )
    at_edge = F.col("edge") > 0
    return runs.join(F.broadcast(joined), ["part", "edge"], "left").select(
        "doc_id",
        F.when(at_edge, F.col("all_keep_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.when(at_edge, F.col("all_size")).otherwise(F.col("group_size")).alias("group_size"),
        (F.col("kept") & F.coalesce("leads", F.lit(True))).alias("kept"),
        "text_sha256",
        *(["row"] if carry_rows else []),
    )


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    return _marked(docs, carry_rows=False)


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, columns unchanged."""
    return _marked(docs, carry_rows=True).where("kept").select("row.*")


def document_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts that every document belongs to."""
    return duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
