"""Remove the lines that several sites share, using built-in functions only."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    lit,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from recoup.llm.rows import document_key, pack_columns, unpack_columns
from recoup.operators.joins import enrich, semi_join
from recoup.runtime.scratch import materialize

_WHITE_SPACE = " \t\r\x0b\x0c"

# An estimate this many standard errors from the threshold is trusted without an exact count.
_SKETCH_ERROR_MARGIN = 6


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 3,
    site: str = "source",
    *,
    spare_first: bool = False,
    sketch_bits: int = 10,
) -> DataFrame:
    """Cut from ``text`` every line found on ``min_sites`` or more different sites.

    Adds ``n_lines`` and ``n_removed_lines``. Lines are split at ``\\n`` and compared without the
    white space around them; blank ones always stay. How often one site repeats a line doesn't
    matter. A null site counts as none, though its documents lose their boilerplate too. A null
    text stays null and has no lines.

    An article that many sites reprint would vanish altogether. With ``spare_first`` the smallest
    ``doc_id`` that has a line keeps it; rows that share this id all do, and a null id never does.
    """
    lines = materialize(_hash_lines(docs, site))
    found = enrich(
        lines, find_boilerplate_lines(lines, min_sites, sketch_bits), "line", "inner"
    )
    if spare_first:
        found = found.where(coalesce(col("doc_id") != col("first_id"), lit(True)))
    cuts = found.groupBy(struct("doc_id", "text_hash").alias("key")).agg(
        collect_set("place").alias("cut")
    )

    rows = enrich(pack_columns(docs, key=document_key()), cuts, "key")
    rows = rows.withColumn("lines", split("row.text", "\n"))
    kept = array_except(sequence(lit(0), array_size("lines") - 1), "cut")
    rest = concat_ws("\n", transform(kept, lambda place: col("lines")[place]))
    return unpack_columns(
        rows,
        text=when(isnull("cut"), col("row.text")).otherwise(rest),
        n_lines=coalesce(array_size("lines"), lit(0)).cast("bigint"),
        n_removed_lines=coalesce(array_size("cut"), lit(0)).cast("bigint"),
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int = 10
) -> DataFrame:
    """Each ``line`` with at least ``min_sites`` values of ``site``, and its least ``doc_id``.

    A line's sites are merged as HyperLogLog sketches of 2^``sketch_bits`` registers, so a task
    sends one small row however many sites it saw. Only lines whose estimate is too near the
    threshold to be trusted have their sites counted exactly.
    """
    if min_sites < 2:
        raise ValueError("a line has to be on two sites at least to be shared")
    margin = max(
        1.0, min_sites * _SKETCH_ERROR_MARGIN * 1.04 / math.sqrt(1 << sketch_bits)
    )
    sketched = lines.groupBy("line").agg(
        hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("estimate"),
        F.min("doc_id").alias("first_id"),
    )
    possible = materialize(sketched.where(col("estimate") >= min_sites - margin))
    doubtful = possible.where(col("estimate") <= min_sites + margin)
    counted = semi_join(lines, doubtful, "line").groupBy("line")
    exact = counted.agg(count_distinct("site").alias("sites"))
    spread = possible.join(exact, "line", "left")
    return spread.where(coalesce("sites", "estimate") >= min_sites).select(
        "line", "first_id"
    )


def _hash_lines(docs: DataFrame, site: str) -> DataFrame:
    """A narrow row for each line that isn't blank: its document, ``place``, ``site`` and hash."""
    site_hash = when(col(site).isNotNull(), xxhash64(site))
    keyed = docs.select(document_key().alias("key"), site_hash.alias("site"), "text")
    lines = keyed.select(
        "key.*", "site", posexplode(split("text", "\n")).alias("place", "raw")
    )
    line = btrim("raw", lit(_WHITE_SPACE))
    return lines.where(line != "").withColumn("line", xxhash64(line)).drop("raw")
