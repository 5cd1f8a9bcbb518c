"""Exact set similarity join on the places that routes serve, using prefix filtering.

Each route's places are sorted by ascending frequency. Two routes can only meet the threshold if
their prefixes overlap (Bayardo, Ma and Srikant, "Scaling up all pairs similarity search", 2007).
A shorter prefix suffices for the smaller set. Hubs sort last, which prunes the many route pairs
that share only hubs. Places that are still skewed are salted into tiles.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from transitloom.functions.barriers import with_partitioning_barrier
from transitloom.operators.timetable.journeys import get_visits_with_places
from transitloom.session import get_parallelism
from transitloom.sources.scratch import materialize
from transitloom.sources.timetable import Timetable

SETS_PER_TILE = 256

_TILE_KEY = ["place", "tile"]


def find_overlapping_routes(
    timetable: Timetable, threshold: Fraction = Fraction(3, 5)
) -> DataFrame:
    """Return all route pairs whose place sets have a Jaccard similarity of at least ``threshold``.

    Identical sets are deduplicated before comparison and expanded back to routes in the result.
    """
    routes = materialize(_build_place_sets(timetable))
    place_sets = materialize(
        routes.groupBy("places").agg(F.min("route_id").alias("set_id"))
    )
    set_routes = routes.join(place_sets, "places").select("set_id", "route_id")
    self_pairs = place_sets.select(
        col("set_id").alias("set_a"), col("set_id").alias("set_b")
    )

    overlap = col("shared_places")
    total_size = F.size("places_a") + F.size("places_b")
    similar_pairs = (
        _find_candidate_pairs(place_sets, threshold)
        .union(self_pairs)
        .join(place_sets.toDF("places_a", "set_a"), "set_a")
        .join(place_sets.toDF("places_b", "set_b"), "set_b")
        .withColumn("shared_places", F.size(array_intersect("places_a", "places_b")))
        .where(_is_enough(overlap, total_size, threshold))
        .select(
            "set_a",
            "set_b",
            overlap,
            (overlap / (total_size - overlap)).alias("similarity"),
        )
    )
    return (
        similar_pairs.join(set_routes.toDF("set_a", "one"), "set_a")
        .join(set_routes.toDF("set_b", "other"), "set_b")
        .where((col("set_a") != col("set_b")) | (col("one") < col("other")))
        .select(
            least("one", "other").alias("route_a"),
            greatest("one", "other").alias("route_b"),
            overlap.cast("bigint"),
            "similarity",
        )
    )


def join_on_prefixes(place_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Self-join sets on shared prefix places, treating ``a`` as the smaller and ``b`` the larger."""
    size = col("size")
    remaining = col("remaining")
    exploded_places = posexplode("places").alias("passed", "place")
    probe_prefixes = (
        place_sets.select("set_id", F.size("places").alias("size"), exploded_places)
        .withColumn("remaining", size - col("passed"))
        .where(_is_enough(remaining, size + remaining, threshold))
    )
    index_prefixes = probe_prefixes.where(_is_enough(remaining, 2 * size, threshold))
    tile_counts = with_partitioning_barrier(
        index_prefixes.groupBy("place").agg(
            ceil(count("*") / SETS_PER_TILE).alias("tiles")
        )
    )
    hashed_tile = pmod(xxhash64("set_id"), "tiles")
    all_tiles = explode(sequence(lit(0), col("tiles") - 1))
    return (
        index_prefixes.join(tile_counts, "place")
        .withColumn("tile", hashed_tile)
        .repartition(get_parallelism(place_sets.sparkSession), *_TILE_KEY)
        .alias("a")
        .join(
            probe_prefixes.join(tile_counts, "place")
            .withColumn("tile", all_tiles)
            .alias("b"),
            _TILE_KEY,
        )
    )


def _is_enough(overlap: Column, total_size: Column, threshold: Fraction) -> Column:
    """Test the Jaccard threshold given the summed set sizes, using integers so exact ties pass."""
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )


def _build_place_sets(timetable: Timetable) -> DataFrame:
    """Return each route's distinct ``places``, sorted by ascending route count."""
    route_places = (
        get_visits_with_places(timetable).select("route_id", "place").distinct()
    )
    route_counts = route_places.groupBy("place").agg(count("*").alias("routes"))
    places_by_frequency = sort_array(collect_list(struct("routes", "place")))["place"]
    return (
        route_places.join(with_partitioning_barrier(route_counts), "place", "left")
        .groupBy("route_id")
        .agg(places_by_frequency.alias("places"))
    )


def _find_candidate_pairs(place_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return set pairs with a prefix match whose maximum possible overlap meets the threshold."""
    sort_key_a, sort_key_b = (struct(f"{side}.size", f"{side}.set_id") for side in "ab")
    max_overlap = least("a.remaining", "b.remaining")
    return (
        join_on_prefixes(place_sets, threshold)
        .where(sort_key_a < sort_key_b)
        .where(_is_enough(max_overlap, col("a.size") + col("b.size"), threshold))
        .select(col("a.set_id").alias("set_a"), col("b.set_id").alias("set_b"))
        .distinct()
    )
