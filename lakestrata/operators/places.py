"""The nearest located brewery for breweries without a location.

Coordinates become points on a unit sphere, so neither the poles nor the 180th meridian are special.
Space around it is cut into cubic cells, each into 8 x 8 x 8 smaller ones. A search starts from the
largest cells that hold points and goes down level by level. On every level it leaves out the cells
whose nearest possible point lies farther away than the farthest possible point of another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.operators.joins import checked_small
from lakestrata.schema import DEFAULT_LOCATION, LOCATION, SNAPSHOT
from lakestrata.session import stage_parquet

EARTH_RADIUS_KM = 6371.0
POINT = ["x", "y", "z"]
# Cells of the last level are about 400 metres wide.
LEVELS = 5
SPLIT = 8
# Far below a millimetre; covers rounding in cell edges and distances.
SLACK = 1e-12


def has_coordinates(latitude: Column, longitude: Column) -> Column:
    """Whether both coordinates are in range; null and NaN are not."""
    return F.coalesce(latitude.between(-90, 90) & longitude.between(-180, 180), F.lit(False))


def sphere_point(latitude: Column, longitude: Column) -> list[Column]:
    """x, y and z on the unit sphere. Coordinates that name the same point give the same numbers."""
    pole = F.abs(latitude) == 90
    lat, lon = F.radians(latitude), F.radians(F.when(longitude == -180, 180.0).otherwise(longitude))
    flat = F.when(pole, 0.0).otherwise(F.cos(lat))
    # Adding zero turns -0.0 into 0.0.
    return [(c + 0.0).alias(n) for c, n in zip((flat * F.cos(lon), flat * F.sin(lon), F.sin(lat)), POINT)]


def distance_km(a: list[Column], b: list[Column]) -> Column:
    """Great-circle distance of two points of the unit sphere, exact also for near and opposite ones."""
    apart = F.sqrt(sum((p - q) * (p - q) for p, q in zip(a, b)))
    joint = F.sqrt(sum((p + q) * (p + q) for p, q in zip(a, b)))
    return 2 * EARTH_RADIUS_KM * F.atan2(apart, joint)


def _steps(level: int) -> int:
    return SPLIT ** level


def _cell(level: int) -> Column:
    """Number of the cell that holds a point, its places along the three axes in one integer."""
    n = _steps(level)
    along = [F.least(F.floor((F.col(c) + 1) / 2 * n), F.lit(n - 1)) for c in POINT]
    return (along[0] * n + along[1]) * n + along[2]


def _reach(level: int) -> tuple[Column, Column]:
    """Distances from a point to the nearest and the farthest place of the cell ``cell``."""
    n = _steps(level)
    near, far = [], []
    for c, place in zip(POINT, (F.floor(F.col("cell") / (n * n)), F.floor(F.col("cell") / n) % n, F.col("cell") % n)):
        low, high = place * 2 / n - 1, (place + 1) * 2 / n - 1
        near.append(F.greatest(low - F.col(c), F.col(c) - high, F.lit(0.0)))
        far.append(F.greatest(F.abs(F.col(c) - low), F.abs(F.col(c) - high)))
    return tuple(F.sqrt(sum(d * d for d in side)) for side in (near, far))


def nearest_sites(asked: DataFrame, sites: DataFrame) -> DataFrame:
    """The nearest of ``sites`` (source, run_date, x, y, z, name) for every distinct row of ``asked``
    (source, run_date, x, y, z) in the same snapshot: ``name`` and ``distance_km``.

    Distances that differ by less than a micrometre count as equal, and the smallest name is taken.
    Rows of snapshots without sites are left out."""
    each = Window.partitionBy(*SNAPSHOT, *POINT)
    found = asked.withColumn("parent", F.lit(0))
    for level in range(1, LEVELS + 1):
        cells = sites.select(*SNAPSHOT, _cell(level - 1).cast("long").alias("parent"), _cell(level).alias("cell")).distinct()
        if level == 1:
            # At most 8 x 8 x 8 cells for each snapshot, which all of its rows meet.
            cells = checked_small(cells)
        near, far = _reach(level)
        found = (found.join(cells, [*SNAPSHOT, "parent"]).select(*SNAPSHOT, *POINT, "cell", near.alias("near"), far.alias("far"))
                 .withColumn("best", F.min("far").over(each)).where(F.col("near") <= F.col("best") + SLACK)
                 .select(*SNAPSHOT, *POINT, F.col("cell").alias("parent")))
    held = sites.select(*SNAPSHOT, _cell(LEVELS).alias("parent"), F.struct(*POINT).alias("site"), "name")
    away = distance_km([F.col(c) for c in POINT], [F.col(f"site.{c}") for c in POINT])
    ranked = found.join(held, [*SNAPSHOT, "parent"]).select(*SNAPSHOT, *POINT, F.struct(
        F.round(away, 9).alias("rounded"), "name", away.alias("distance_km")).alias("site"))
    return ranked.groupBy(*SNAPSHOT, *POINT).agg(F.min("site").alias("site")).select(
        *SNAPSHOT, *POINT, "site.name", "site.distance_km")


def nearest_known_location(curated: DataFrame) -> DataFrame:
    """Propose a location for every curated row with coordinates whose location is null or "Unknown".

    Returns source, run_date, id, ``proposed`` (the location of the nearest located row of the snapshot, as
    exact text) and ``distance_km``; both are null where the snapshot has no located row with
    coordinates. Points shared by many rows are searched and compared once."""
    placed = curated.where(has_coordinates(F.col("latitude"), F.col("longitude"))).select(
        *SNAPSHOT, "id", LOCATION, *sphere_point(F.col("latitude"), F.col("longitude")))
    unlocated = F.col(LOCATION).isNull() | (F.col(LOCATION) == DEFAULT_LOCATION)
    sites = placed.where(~unlocated).groupBy(*SNAPSHOT, *POINT).agg(F.min(LOCATION).alias("name"))
    lost = placed.where(unlocated).select(*SNAPSHOT, "id", *POINT)
    asked = stage_parquet(lost.select(*SNAPSHOT, *POINT).distinct(), "unlocated-points")
    nearest = nearest_sites(asked, stage_parquet(sites, "located-points"))
    return lost.join(nearest, [*SNAPSHOT, *POINT], "left").select(
        *SNAPSHOT, "id", F.col("name").alias("proposed"), "distance_km")
