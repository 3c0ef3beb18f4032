"""Nearest-neighbour lookups of positions against a registry of fixed places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.functions.geo import EARTH_RADIUS_KM

# Registries up to this many places are folded into one array and scanned per row.
INLINE_LIMIT = 50_000


def _haversine(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    a = (F.pow(F.sin((p2 - p1) / 2), 2)
         + F.cos(p1) * F.cos(p2) * F.pow(F.sin((F.radians(lon2) - F.radians(lon1)) / 2), 2))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _closest(places: Column, lat: Column, lon: Column) -> Column:
    """Fold an array of (id, lat, lon) places into the (distance, id) minimum."""
    start = F.struct(F.lit(None).cast("double").alias("d"), F.lit(None).cast("string").alias("id"))

    def step(best: Column, p: Column) -> Column:
        d = _haversine(lat, lon, p["lat"], p["lon"])
        better = best["d"].isNull() | (d < best["d"]) | ((d == best["d"]) & (p["id"] < best["id"]))
        return F.when(better, F.struct(d.alias("d"), p["id"].alias("id"))).otherwise(best)

    return F.aggregate(places, start, step)


def _grid_bound(lat: Column, lon: Column, cell: float, cos_max: Column) -> Column:
    """A lower bound (km) on the distance from (lat, lon) to any place outside the 3x3
    block of ``cell``-degree grid cells around it.

    Outside the block a place differs by at least ``dphi`` in latitude or ``dlmb`` in
    longitude.  A latitude gap alone gives at least ``R * dphi``; by the haversine
    formula, a longitude gap gives at least ``2R asin(sqrt(cos(lat) cos(lat2) hav(dlmb)))``
    with ``cos(lat2) >= cos_max`` for every registered place.  Near the antimeridian the
    bound is zero, which sends the point to the exact full scan.
    """
    ci, cj = F.floor(lat / cell), F.floor(lon / cell)
    dphi = F.least(lat - (ci - 1) * cell, (ci + 2) * cell - lat)
    dlmb = F.least(lon - (cj - 1) * cell, (cj + 2) * cell - lon)
    by_lat = F.lit(EARTH_RADIUS_KM) * F.radians(dphi)
    hav = F.pow(F.sin(F.radians(dlmb) / 2), 2)
    by_lon = F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(
        F.greatest(F.lit(0.0), F.cos(F.radians(lat)) * cos_max * hav))))
    return F.when(F.abs(lon) + 3 * cell < 180, F.least(by_lat, by_lon)).otherwise(F.lit(0.0))


def nearest(points: DataFrame, places: DataFrame, keys: list[str], lat: str = "latitude",
            lon: str = "longitude", place_id: str = "cameraId", place_lat: str = "latitude",
            place_lon: str = "longitude", limit: int = INLINE_LIMIT, cell: float = 0.05) -> DataFrame:
    """For every point, the closest place (ties: smallest id) and its distance in km.

    The registry's size is checked first.  Up to ``limit`` places:

    * places are bucketed into ``cell``-degree grid cells, and each cell gets the array
      of places in its 3x3 neighbourhood (at most 9 x registry rows, broadcast);
    * every point folds over its own cell's array in the JVM, and accepts the winner
      when it is closer than a proven lower bound on the distance to any place outside
      the neighbourhood (``_grid_bound``);
    * points that fail the bound fold over the whole registry, held as one broadcast
      row.  No point-place pairs are materialised and points are never shuffled.

    A larger registry is cut into arrays of ``limit`` places; each point is matched with
    each array (one row per point and array, not per place) and the per-array winners
    are reduced per point.
    """
    reg = places.select(F.col(place_id).cast("string").alias("id"), F.col(place_lat).cast("double").alias("lat"),
                        F.col(place_lon).cast("double").alias("lon"))
    count = reg.count()
    if count <= limit:
        whole = reg.agg(F.collect_list(F.struct("id", "lat", "lon")).alias("_all"),
                        F.cos(F.radians(F.max(F.abs("lat")))).alias("_cos_max"))
        offsets = F.explode(F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"))
                                      for a in (-1, 0, 1) for b in (-1, 0, 1)])).alias("_o")
        near = (reg.select("*", offsets)
                .select(((F.floor(F.col("lat") / cell) + F.col("_o.a")).cast("long")).alias("_ci"),
                        ((F.floor(F.col("lon") / cell) + F.col("_o.b")).cast("long")).alias("_cj"),
                        F.struct("id", "lat", "lon").alias("_p"))
                .groupBy("_ci", "_cj").agg(F.collect_list("_p").alias("_near")))
        p = points.select(*keys, F.col(lat).alias("_lat"), F.col(lon).alias("_lon")).withColumn(
            "_ci", F.floor(F.col("_lat") / cell).cast("long")).withColumn(
            "_cj", F.floor(F.col("_lon") / cell).cast("long"))
        p = p.join(F.broadcast(near), ["_ci", "_cj"], "left").join(F.broadcast(whole))
        local = _closest(F.coalesce(F.col("_near"), F.array().cast(near.schema["_near"].dataType)),
                         F.col("_lat"), F.col("_lon"))
        p = p.withColumn("_local", local).withColumn(
            "_bound", _grid_bound(F.col("_lat"), F.col("_lon"), cell, F.col("_cos_max")))
        exact = F.col("_local.d").isNotNull() & (F.col("_local.d") < F.col("_bound") * F.lit(1 - 1e-9))
        best = F.when(exact, F.col("_local")).otherwise(_closest(F.col("_all"), F.col("_lat"), F.col("_lon")))
        return p.select(*keys, best.alias("_b")).select(*keys, F.col("_b.id").alias(place_id),
                                                        F.col("_b.d").alias("distance_km"))
    chunks = max(1, -(-count // limit))
    bags = reg.groupBy((F.pmod(F.xxhash64("id"), F.lit(chunks))).alias("_chunk")).agg(
        F.collect_list(F.struct("id", "lat", "lon")).alias("_bag"))
    pairs = points.select(*keys, lat, lon).join(bags)
    best = pairs.select(*keys, _closest(F.col("_bag"), F.col(lat), F.col(lon)).alias("_b"))
    win = best.groupBy(*keys).agg(F.min(F.struct(F.col("_b.d").alias("d"), F.col("_b.id").alias("id"))).alias("_w"))
    return win.select(*keys, F.col("_w.id").alias(place_id), F.col("_w.d").alias("distance_km"))
