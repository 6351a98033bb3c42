"""Removal of lines that many documents repeat: licence texts, menus, banners."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import ensure_checkpoint_dir
from ..tables import read_table
from .frames import fresh_name, with_columns_last

_SPACES = " \t\n\v\f\r"


def line_key(line: str, min_chars: int) -> bytes | None:
    """Digest of a line without outer white space and with A-Z in small letters.

    None for lines whose trimmed text is shorter than ``min_chars`` code points.
    """
    line = line.strip(_SPACES)
    return xxhash.xxh3_128_digest(line.encode().lower()) if len(line) >= min_chars else None


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Drop lines that at least ``min_docs`` documents hold, except in the largest ``doc_id``.

    Every text is split at ``\\n`` and each line reduced to its key (``line_key``); the
    distinct documents of each key are counted, and the lines that stay are joined again
    in their order. Returns the rows of ``docs`` with the new ``text`` and the counts
    ``n_lines`` (before dropping) and ``n_dropped``, which replace columns so named.

    Rows that repeat a ``doc_id`` count as one document. Rows without a ``doc_id`` are
    not counted and lose nothing. A null text stays null and counts as one empty line.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = {line_key(x, min_chars) for x in text.as_py().split("\n")} - {None}
                ids += [doc_id] * len(own)
                found += own
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(found, pa.binary())], ["doc_id", "line"])

    lines = (
        docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
        .select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(keys, "doc_id long, line binary")
        .checkpoint()
    )
    common = (
        lines.groupBy("line")
        .agg(F.count_distinct("doc_id").alias("docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("docs") >= min_docs)
        # Stored, so that the join below can split the documents of a very common line.
        .checkpoint()
    )
    key, dropped = fresh_name(docs.columns, "dropped_from"), fresh_name(docs.columns, "dropped_lines")
    drops = (
        lines.join(common, "line")
        .where("doc_id <> keeper")
        .groupBy(F.col("doc_id").alias(key))
        .agg(F.collect_set("line").alias(dropped))
    )

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def keep(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
        rows = []
        for text, drop in zip(texts, drops):
            if text is None:
                rows.append((None, 1, 0))
            elif drop is None:
                rows.append((text, text.count("\n") + 1, 0))
            else:
                lines, drop = text.split("\n"), {bytes(x) for x in drop}
                kept = [x for x in lines if line_key(x, min_chars) not in drop]
                rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    made = fresh_name(docs.columns, "cleaned")
    joined = docs.join(drops, F.col("doc_id") == F.col(key), "left").withColumn(made, keep("text", dropped))
    names = [c if c.lower() != "text" else made for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    return joined.select(
        *(F.col(f"`{c}`") if c != made else F.col(f"{made}.text") for c in names),
        F.col(f"{made}.n_lines"),
        F.col(f"{made}.n_dropped"),
    )


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many were dropped as repeated, and the kept text's digest."""
    kept = drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


#: The result of ``repeated_lines``, for a plain SQL engine.
REPEATED_LINES_SQL = """
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
placed AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(
        trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key FROM placed
),
common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3
),
marked AS (
    SELECT keyed.*, common.key IS NOT NULL AND doc_id <> keeper AS dropped
    FROM keyed LEFT JOIN common USING (key)
)
SELECT doc_id, count(*) AS n_lines, CAST(sum(CAST(dropped AS int)) AS bigint) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
