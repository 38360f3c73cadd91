"""Cluster the spelling variants of each question under a canonical wording."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveystar.functions.text import ascii_lower
from surveystar.operators.components import connected_components
from surveystar.operators.lineage import ROW_ID, materialize, with_row_ids
from surveystar.operators.lookup import lookup_join


def cluster_spelling_variants(panel: DataFrame) -> DataFrame:
    """Map each question wording to the most frequent wording in its connected component of single-edit variants."""
    wordings = with_row_ids(question_wordings(panel)).withColumnRenamed(ROW_ID, "node")
    components = connected_components(single_edit_edges(wordings))
    clustered = materialize(
        wordings.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    clusters = clustered.groupBy("component").agg(
        F.min_by("wording", F.struct(-F.col("row_count"), "wording")).alias(
            "canonical_wording"
        ),
        F.count("*").alias("cluster_size"),
    )
    return lookup_join(clustered, clusters, ["component"]).drop("node", "component")


def question_wordings(panel: DataFrame) -> DataFrame:
    """Return the distinct questions in the labels, normalized for case and whitespace, with row counts."""
    raw_counts = panel.groupBy(
        F.regexp_extract("series_name", r"^[^:,(]*+", 0).alias("question")
    ).count()
    wording = F.trim(F.regexp_replace(ascii_lower("question"), r"\s+", " ")).alias(
        "wording"
    )
    wordings = raw_counts.select(F.explode(F.array(wording)).alias("wording"), "count")
    return (
        wordings.where(F.col("wording") != "")
        .groupBy("wording")
        .agg(F.sum("count").alias("row_count"))
    )


def single_edit_edges(wordings: DataFrame) -> DataFrame:
    """Build ``(node, other)`` edges that connect exactly the wordings within edit distance 1.

    Two wordings are one edit apart if they share the prefix and suffix around one masked position
    in a frame the length of the longer wording. All wordings with the same blocking key match, so
    each is linked only to the block's lowest node ID and no pairwise comparison is needed.

    Masking every position would be quadratic in the wording's length. Instead, a coarse pass masks
    spans of about sqrt(length) characters, and only spans whose key occurs more than once are refined.
    """
    length = F.length("wording")
    framed = wordings.select(
        "node", "wording", F.explode(F.array(length, length + 1)).alias("frame")
    )

    span_width = F.ceil(F.sqrt("frame")).cast("int")
    coarse_keys = (
        framed.withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.col("frame") - 1, span_width))
        )
        .withColumn("end", F.least(F.col("start") + span_width, "frame"))
        .withColumn(
            "surroundings", F.xxhash64(_blocking_key(F.col("start"), F.col("end")))
        )
    )
    shared_keys = materialize(
        coarse_keys.groupBy("surroundings")
        .count()
        .where(F.col("count") > 1)
        .drop("count")
    )

    mask_position = F.col("gap")
    fine_keys = materialize(
        lookup_join(coarse_keys, shared_keys, ["surroundings"], "left_semi")
        .withColumn("gap", F.explode(F.sequence("start", F.col("end") - 1)))
        .select(
            "node",
            _blocking_key(mask_position, mask_position + 1).alias("surroundings"),
        )
    )
    blocks = fine_keys.groupBy("surroundings").agg(
        F.min("node").alias("other"), F.count("*").alias("count")
    )
    return lookup_join(
        fine_keys, blocks.where(F.col("count") > 1), ["surroundings"], "inner"
    ).select("node", "other")


def _blocking_key(start: Column, end: Column) -> Column:
    """Build a key from the frame length, ``start`` and the wording with frame positions ``[start, end)`` removed."""
    prefix = F.left("wording", start)
    suffix = F.right("wording", F.col("frame") - end)
    return F.concat_ws(
        ":",
        F.col("frame").cast("string"),
        start.cast("string"),
        F.concat(prefix, suffix),
    )
