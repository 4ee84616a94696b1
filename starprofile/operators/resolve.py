"""Resolve location names to country codes using a gazetteer.

A gazetteer has the columns ``alias``, ``iso3_code`` and ``kind``, which is ``code``, ``name``,
``subdivision`` or ``override``. Substring and fuzzy matching use equi-joins on substrings that
every true match must share, which avoids a cross join between names and the gazetteer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starprofile.functions.text import normalize_text
from starprofile.operators.groups import first_per_key, top_per_group
from starprofile.operators.joins import (
    broadcast_by_byte_size,
    broadcast_if_small,
    skew_aware_join,
)
from starprofile.runtime import materialize, nested_literal

# Match types for a normalized name, from highest to lowest confidence.
MATCH_TIERS = ("name", "subdivision", "in_name", "in_subdivision")
# Per-row overhead of a broadcast hash table, excluding the text itself.
_BYTES_PER_ENTRY = 64


def add_overrides(gazetteer: DataFrame, overrides: DataFrame) -> DataFrame:
    """Append manually maintained ``alias`` to ``iso3_code`` mappings to a gazetteer."""
    return gazetteer.unionByName(
        overrides.selectExpr("alias", "iso3_code", "'override' AS kind")
    )


def get_override_codes(gazetteer: DataFrame) -> DataFrame:
    """Return the override code for each exact ``location_name``, using the smallest on conflict."""
    return broadcast_if_small(
        gazetteer.filter("kind = 'override'")
        .groupBy(F.col("alias").alias("location_name"))
        .agg(F.collect_set("iso3_code").alias("codes"))
        .selectExpr(
            "location_name",
            "array_min(codes) AS iso3_code",
            "bigint(size(codes)) AS n_candidates",
        )
    )


def match_names(df: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Resolve each distinct ``location_name`` to ``iso3_code``, ``match_kind``, ``n_candidates``.

    An exact override takes precedence. Otherwise both sides are normalized and the first tier in
    :data:`MATCH_TIERS` with a match is used, with ties broken by earliest position, then smallest
    code. ``n_candidates`` counts the codes in that tier, so more than 1 means an ambiguous match.
    """
    distinct_names = (
        df.select("location_name").filter("location_name IS NOT NULL").distinct()
    )
    names = materialize(
        distinct_names.withColumn("needle", normalize_text("location_name")), "names"
    )
    overrides = get_override_codes(gazetteer).selectExpr(
        "location_name",
        "struct(iso3_code, 'override' AS match_kind, n_candidates) AS by_hand",
    )
    matches = _find_best_matches(names, _normalize_aliases(gazetteer)).selectExpr(
        "needle", "struct(iso3_code, match_kind, n_candidates) AS found"
    )
    no_match_expr = (
        "struct(string(NULL) AS iso3_code, 'none' AS match_kind, 0L AS n_candidates)"
    )
    return (
        names.join(overrides, "location_name", "left")
        .join(matches, "needle", "left")
        .selectExpr(
            "location_name", f"coalesce(by_hand, found, {no_match_expr}) AS answer"
        )
        .select("location_name", "answer.*")
    )


def _normalize_aliases(gazetteer: DataFrame) -> DataFrame:
    """Normalize searchable aliases and repartition them to parallelize substring generation."""
    n_cores = gazetteer.sparkSession.sparkContext.defaultParallelism
    searchable = gazetteer.filter("kind <> 'override'")
    return searchable.withColumn("text", normalize_text("alias")).repartition(n_cores)


def _find_best_matches(names: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the best match for each normalized name.

    The gazetteer does not grow with the input, so it is the side exploded into substrings, for
    every distinct name length. Names are deduplicated and joined on their full text, so their
    side of the join has no skew.
    """
    search_terms = names.filter("needle <> ''").select("needle")
    lengths, n_bytes = search_terms.agg(
        F.collect_set(F.length("needle")),
        F.sum(F.octet_length("needle") + _BYTES_PER_ENTRY),
    ).first()
    substrings = (
        aliases.withColumn("lengths", nested_literal(lengths, "array<int>"))
        .selectExpr("*", "explode(filter(lengths, n -> n <= length(text))) AS width")
        .selectExpr("*", "explode(sequence(1, length(text) - width + 1)) AS position")
        .selectExpr(
            "text",
            "kind",
            "iso3_code",
            "position",
            "substr(text, position, width) AS needle",
        )
    )
    tier_expr = """CASE WHEN text = needle AND kind IN ('code', 'name') THEN 0
                   WHEN text = needle AND kind = 'subdivision' THEN 1
                   WHEN kind = 'name' THEN 2 WHEN kind = 'subdivision' THEN 3 END"""
    best_per_tier = (
        substrings.join(
            broadcast_by_byte_size(search_terms.distinct(), n_bytes or 0), "needle"
        )
        .withColumn("tier", F.expr(tier_expr))
        .filter("tier IS NOT NULL")
        .groupBy("needle", "tier")
        .agg(
            F.expr("min((position, iso3_code)).iso3_code AS iso3_code"),
            F.expr("bigint(size(collect_set(iso3_code))) AS n_candidates"),
        )
    )
    best_matches = first_per_key(best_per_tier, ["needle"], ["tier"])
    return best_matches.withColumn(
        "match_kind", F.get(F.lit(list(MATCH_TIERS)), "tier")
    )


def resolve_codes(df: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add the country code for each location name as ``resolved_code``, or null if unmatched."""
    codes = match_names(df, gazetteer).selectExpr(
        "location_name", "iso3_code AS resolved_code"
    )
    joined = skew_aware_join(
        df, codes, ["location_name"], salt_by="location_id", how="left"
    )
    return joined.select(*df.columns, "resolved_code")


def find_code_changes(locations: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return locations that are unmatched or have a missing or different code, with the reason."""
    reason_expr = """CASE WHEN resolved_code IS NULL THEN 'unmatched'
                      WHEN iso3_code IS NULL THEN 'missing'
                      WHEN iso3_code <> resolved_code THEN 'different' END"""
    return (
        resolve_codes(
            locations.select("location_id", "location_name", "iso3_code"), gazetteer
        )
        .withColumn("verdict", F.expr(reason_expr))
        .filter("verdict IS NOT NULL")
    )


def find_unmatched_names(df: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return the distinct ``location_name`` values that have no match and need an override."""
    return (
        match_names(df, gazetteer).filter("iso3_code IS NULL").select("location_name")
    )


def summarize_unmatched_impact(
    locations: DataFrame, facts: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Count the locations and facts affected by each unmatched name."""
    fact_counts = facts.groupBy("location_id").agg(F.count("*").alias("n_facts"))
    return (
        locations.join(
            find_unmatched_names(locations, gazetteer), "location_name", "left_semi"
        )
        .join(fact_counts, "location_id", "left")
        .groupBy("location_name")
        .agg(
            F.count("*").alias("n_locations"),
            F.expr("coalesce(sum(n_facts), 0) AS n_facts"),
        )
    )


def suggest_overrides(
    names: DataFrame, gazetteer: DataFrame, max_edits: int = 2, per_name: int = 3
) -> DataFrame:
    """Suggest codes for each ``location_name`` from aliases within edit distance ``max_edits``.

    Each alias is split into ``max_edits + 1`` segments. The edits leave at least one segment
    intact and shift it by a bounded offset (Li et al., "Pass-Join", 2011), so joining on segments
    finds every alias within the threshold.
    """
    segment_index = F.explode(F.sequence(F.lit(0), F.lit(max_edits))).alias("piece_no")
    alias_segments = (
        _normalize_aliases(gazetteer.filter("kind IN ('name', 'subdivision')"))
        .select(
            "alias", "iso3_code", "text", F.length("text").alias("size"), segment_index
        )
        .withColumn("piece", _extract_segment("text", max_edits + 1, "0"))
    )
    offsets_expr = f"explode(sequence(-{max_edits}, {max_edits}))"
    name_segments = (
        names.select("location_name", normalize_text("location_name").alias("needle"))
        .select("*", segment_index)
        .selectExpr("*", f"{offsets_expr} AS surplus")
        .selectExpr("*", "length(needle) - surplus AS size", f"{offsets_expr} AS shift")
        .filter(
            f"abs(shift) <= piece_no AND abs(surplus - shift) <= {max_edits} - piece_no"
        )
        .withColumn("piece", _extract_segment("needle", max_edits + 1, "shift"))
    )
    fuzzy_matches = (
        name_segments.join(
            broadcast_if_small(alias_segments), ["size", "piece_no", "piece"]
        )
        .withColumn("distance", F.levenshtein("needle", "text", max_edits))
        .filter("distance >= 0")
        .select("location_name", "iso3_code", "alias", "distance")
    )
    best_per_code = first_per_key(
        fuzzy_matches, ["location_name", "iso3_code"], ["distance", "alias"]
    )
    return top_per_group(
        best_per_code,
        ["location_name"],
        ["distance", "iso3_code"],
        per_name,
        "suggestion_no",
    ).select("location_name", "suggestion_no", "iso3_code", "alias", "distance")


def _extract_segment(column: str, n_segments: int, shift: str) -> Column:
    """Extract segment ``piece_no``, using the bounds for length ``size`` offset by ``shift``."""
    start = f"size * piece_no div {n_segments}"
    end = f"size * (piece_no + 1) div {n_segments}"
    return F.expr(f"substr({column}, int({start} + {shift} + 1), int({end} - {start}))")
