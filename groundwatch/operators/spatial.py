"""Point geometry and ellipsoidal radius searches.

The radius search is an equi-join, not a nested loop: points are bucketed into
cubes of side r in Earth-centred coordinates, and each anchor is expanded to
its 27 neighbouring cubes.  The straight chord between two points never exceeds
their geodesic distance, so every pair within r shares or neighbours a cube;
poles and the antimeridian need no special case.  The exact distance is only
computed for pairs whose chord is already within r.
"""

from __future__ import annotations

import itertools
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundwatch.functions import exact
from groundwatch.operators.ordering import with_next
from groundwatch.functions.geodesy import WGS84_A, WGS84_F, ecef, ellipsoid_normal, with_geodesic_distance
from groundwatch.session import checkpoint_root

# Smallest cube side in metres, so that a radius of 0 still buckets points.
MIN_CELL_M = 1.0

_OFFSETS = list(itertools.product((-1, 0, 1), repeat=3))


def point_geometry(points: DataFrame) -> DataFrame:
    """Each point's WGS84 geometry (lon, lat, srid 4326); null without both coordinates."""
    return points.select("point_name", geometry_column().alias("geom"))


def geometry_column():
    """The geometry struct of a row with ``x_coord`` and ``y_coord``."""
    x, y = F.col("x_coord"), F.col("y_coord")
    return F.when(x.isNotNull() & y.isNotNull(), F.struct(x.alias("lon"), y.alias("lat"), F.lit(4326).alias("srid")))


def with_ecef(df: DataFrame, lon: str = "x_coord", lat: str = "y_coord", prefix: str = "_") -> DataFrame:
    """Add Earth-centred coordinates and the ellipsoid normal; rows lacking a coordinate are removed.

    Computed once per point, so a pair only needs arithmetic on these columns.
    """
    x, y, z = ecef(F.col(lon), F.col(lat))
    nx, ny, nz = ellipsoid_normal(F.col(lon), F.col(lat))
    out = df.filter(F.col(lon).isNotNull() & F.col(lat).isNotNull() & ~F.isnan(lon) & ~F.isnan(lat))
    for name, col in zip(("x", "y", "z", "nx", "ny", "nz"), (x, y, z, nx, ny, nz)):
        out = out.withColumn(f"{prefix}{name}", col)
    return out


# Smallest radius of curvature of WGS84 (on the meridian at the equator), in metres.
_MIN_RADIUS = WGS84_A * (1 - WGS84_F) ** 2
# Distances may be decided within this tolerance of the bound (metres).
BOUND_TOLERANCE_M = 1e-3


def chord_decides(r: float) -> bool:
    """Whether the chord alone decides 'within r' up to the bound tolerance.

    The arc exceeds its chord by less than r^3 / (20 R^2) (R the smallest radius
    of curvature), so for radii up to about 9 km a pair with chord <= r is
    within r + 1 mm, and a pair within r always has chord <= r.
    """
    return r**3 / (20 * _MIN_RADIUS**2) <= BOUND_TOLERANCE_M


def radius_pairs(anchors: DataFrame, candidates: DataFrame, distance_m: float = 500.0) -> DataFrame:
    """Pairs (anchor, candidate) with different names within ``distance_m`` metres.

    Both inputs need ``point_name``, ``x_coord`` and ``y_coord``; rows with a
    null coordinate never pair.  Output: ``point_name``, ``nearby_point``,
    ``distance_m`` (unrounded) and the candidate's ``chainage`` when present.
    """
    r = float(distance_m)
    cell = max(r, MIN_CELL_M)
    extra = ["chainage"] if "chainage" in candidates.columns else []
    a = with_ecef(anchors.select("point_name", "x_coord", "y_coord"), prefix="a_")
    c = with_ecef(candidates.select("point_name", "x_coord", "y_coord", *extra), prefix="c_")
    c = c.select(
        F.col("point_name").alias("nearby_point"),
        "c_x",
        "c_y",
        "c_z",
        "c_nx",
        "c_ny",
        "c_nz",
        *extra,
        *[F.floor(F.col(f"c_{k}") / F.lit(cell)).alias(f"cell_{k}") for k in "xyz"],
    )
    neighbours = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz")) for dx, dy, dz in _OFFSETS])
    a = a.select(
        "point_name",
        "a_x",
        "a_y",
        "a_z",
        "a_nx",
        "a_ny",
        "a_nz",
        F.explode(neighbours).alias("_o"),
    ).select(
        "point_name",
        "a_x",
        "a_y",
        "a_z",
        "a_nx",
        "a_ny",
        "a_nz",
        (F.floor(F.col("a_x") / F.lit(cell)) + F.col("_o.dx")).alias("cell_x"),
        (F.floor(F.col("a_y") / F.lit(cell)) + F.col("_o.dy")).alias("cell_y"),
        (F.floor(F.col("a_z") / F.lit(cell)) + F.col("_o.dz")).alias("cell_z"),
    )
    dx, dy, dz = F.col("c_x") - F.col("a_x"), F.col("c_y") - F.col("a_y"), F.col("c_z") - F.col("a_z")
    chord2 = dx * dx + dy * dy + dz * dz
    joined = a.join(c, ["cell_x", "cell_y", "cell_z"]).filter(
        (F.col("point_name") != F.col("nearby_point")) & (chord2 <= F.lit(r * r))
    )
    measured = with_geodesic_distance(joined, "a_", "c_")
    if not chord_decides(r):
        measured = measured.filter(F.col("distance_m") <= F.lit(r))
    return measured.select("point_name", "nearby_point", "distance_m", *extra)


def nearby_pairs(points: DataFrame, distance_m: float = 500.0) -> DataFrame:
    """All ordered pairs of points within ``distance_m``: the radius search from every anchor."""
    return radius_pairs(points, points, distance_m).select("point_name", "nearby_point", "distance_m")


def linking_pairs(points: DataFrame, distance_m: float = 500.0) -> DataFrame:
    """A few pairs that connect the same groups of points as all pairs within ``distance_m`` do.

    In a dense cluster all pairs grow with the square of its points; these grow with
    the points.  Cubes of half the distance hold only points within reach of each other,
    so each point is linked to the first name of its cube.  Two cubes are linked through
    the point of each that is closest to the other cube's middle.  Where these two are
    out of reach, the points of one cube within reach of the other's bounds are compared.
    Output: ``point_name``, ``nearby_point``.
    """
    r = float(distance_m)
    # Points this close count as within reach for any bound.
    side = max(r, BOUND_TOLERANCE_M) / 2
    checkpoint_root(points.sparkSession)
    cell = F.struct(*[F.floor(F.col(f"_{k}") / F.lit(side)).alias(k) for k in "xyz"])
    place = F.struct(*[F.col(f"_{k}").alias(k) for k in ("x", "y", "z", "nx", "ny", "nz")])
    placed = with_ecef(points.select("point_name", "x_coord", "y_coord")).select("point_name", cell.alias("cell"), place.alias("at")).checkpoint()
    bounds = [f(f"at.{k}").alias(f"{name}_{k}") for name, f in (("low", F.min), ("high", F.max)) for k in "xyz"]
    cells = placed.groupBy("cell").agg(F.min("point_name").alias("name"), F.struct(*bounds).alias("box"))

    offsets = [o for o in itertools.product((-2, -1, 0, 1, 2), repeat=3) if any(o)]
    around = F.explode(F.array(*[F.struct(*[(F.col(f"cell.{k}") + d).alias(k) for k, d in zip("xyz", o)]) for o in offsets]))
    others = cells.select(F.col("cell").alias("other"), F.col("name").alias("other_name"), F.col("box").alias("other_box"))
    gaps = [F.greatest(F.lit(0.0), F.col(f"box.low_{k}") - F.col(f"other_box.high_{k}"), F.col(f"other_box.low_{k}") - F.col(f"box.high_{k}")) for k in "xyz"]
    met = cells.select("*", around.alias("other")).join(others, "other").filter(sum(g * g for g in gaps) <= r * r)

    facing = placed.join(met.select("cell", "other", "other_box"), "cell")
    off_middle = [F.col(f"at.{k}") - (F.col(f"other_box.low_{k}") + F.col(f"other_box.high_{k}")) / 2 for k in "xyz"]
    closest = facing.groupBy("cell", "other").agg(F.min_by("at", sum(d * d for d in off_middle)).alias("at"))
    back = closest.select(F.col("cell").alias("other"), F.col("other").alias("cell"), F.col("at").alias("to"))
    once = met.filter(F.col("cell") < F.col("other")).select("cell", "other", "name", "other_name")
    tried = _reached(once.join(closest, ["cell", "other"]).join(back, ["cell", "other"]), r).checkpoint()

    left = tried.filter(~F.col("reached")).select("cell", "other", "name", "other_name")
    beyond = [F.greatest(F.lit(0.0), F.col(f"other_box.low_{k}") - F.col(f"at.{k}"), F.col(f"at.{k}") - F.col(f"other_box.high_{k}")) for k in "xyz"]
    near = facing.filter(sum(b * b for b in beyond) <= r * r).select("cell", "other", "at")
    from_other = near.select(F.col("cell").alias("other"), F.col("other").alias("cell"), F.col("at").alias("to"))
    compared = _reached(left.join(near, ["cell", "other"]).join(from_other, ["cell", "other"]), r)

    cubes = tried.unionByName(compared).filter("reached").select(F.col("name").alias("point_name"), F.col("other_name").alias("nearby_point")).distinct()
    own = placed.join(cells.select("cell", F.col("name").alias("nearby_point")), "cell").filter("point_name != nearby_point")
    return own.select("point_name", "nearby_point").unionByName(cubes)


def _reached(pairs: DataFrame, r: float) -> DataFrame:
    """``pairs`` with ``reached``: whether places ``at`` and ``to`` are within ``r`` metres."""
    columns = [c for c in pairs.columns if c not in ("at", "to")]
    if chord_decides(r):
        chord = [F.col(f"at.{k}") - F.col(f"to.{k}") for k in "xyz"]
        return pairs.select(*columns, (sum(c * c for c in chord) <= r * r).alias("reached"))
    places = [F.col(f"{end}.{k}").alias(f"{end}_{k}") for end in ("at", "to") for k in ("x", "y", "z", "nx", "ny", "nz")]
    return with_geodesic_distance(pairs.select(*columns, *places), "at_", "to_").select(*columns, (F.col("distance_m") <= r).alias("reached"))


def nearby_points(points: DataFrame, point_name: str = "GNSS-01", distance_m: float = 500.0) -> DataFrame:
    """Other points within ``distance_m`` of one named point, nearest first (2-decimal metres)."""
    anchor = points.filter(F.col("point_name") == F.lit(point_name))
    # Names are unique, so the anchor is one row.
    pairs = radius_pairs(F.broadcast(anchor), points, distance_m)
    return pairs.select(
        F.col("nearby_point").alias("point_name"),
        "chainage",
        F.round(F.col("distance_m"), 2).alias("distance_m"),
        F.col("distance_m").alias("_exact"),
    ).orderBy("_exact", "point_name").drop("_exact")


# A chainage such as K12+345: kilometre and metre parts.
_CHAINAGE = r"^K([0-9]+)\+([0-9]+)$"


def chainage_metres(chainage) -> F.Column:
    """Position along the road in metres from a chainage text, or null if malformed."""
    km = F.regexp_extract(chainage, _CHAINAGE, 1).try_cast("bigint")
    m = F.regexp_extract(chainage, _CHAINAGE, 2).try_cast("bigint")
    return F.when(chainage.rlike(_CHAINAGE), km * 1000 + m)


def point_spacing(points: DataFrame) -> DataFrame:
    """Distance from each point to the next one along its road, ordered by chainage.

    The successor comes from a global sort on (road, position, name) rather than
    a window per road, so a road with a large share of all points still spreads
    over many tasks.
    """
    placed = points.select(
        "road_id", "point_name", "x_coord", "y_coord", chainage_metres(F.col("chainage")).alias("_pos")
    ).filter(F.col("road_id").isNotNull() & F.col("_pos").isNotNull())
    nxt = with_next(placed, ["road_id"], ["_pos", "point_name"], ["point_name", "x_coord", "y_coord"], prefix="_next_")
    nxt = nxt.filter(F.col("_next_point_name").isNotNull()).select(
        "road_id",
        "point_name",
        F.col("_next_point_name").alias("next_point"),
        "x_coord",
        "y_coord",
        F.col("_next_x_coord").alias("_nx"),
        F.col("_next_y_coord").alias("_ny"),
    )
    return _measured(nxt).select("road_id", "point_name", "next_point", "distance_m")


def _measured(rows: DataFrame) -> DataFrame:
    """Add ``distance_m`` from (``x_coord``, ``y_coord``) to (``_nx``, ``_ny``), null if one is missing."""
    for prefix, lon, lat in (("p_", "x_coord", "y_coord"), ("q_", "_nx", "_ny")):
        rows = rows.select(
            "*",
            *[v.alias(f"{prefix}{k}") for k, v in zip(("x", "y", "z"), ecef(F.col(lon), F.col(lat)))],
            *[v.alias(f"{prefix}{k}") for k, v in zip(("nx", "ny", "nz"), ellipsoid_normal(F.col(lon), F.col(lat)))],
        )
    return with_geodesic_distance(rows, "p_", "q_")


# Points closer than this (metres) have no meaningful gradient.
MIN_SPAN_M = 1.0


def differential_settlement(points: DataFrame, history: DataFrame) -> DataFrame:
    """How far neighbouring points of a road have settled apart, month by month.

    A point's settlement in a month is its latest reading with a value.  Among the
    points read that month, each is compared with the next one along the road; points
    not read are passed over, so a gap in the readings widens the span instead of
    hiding it.  ``gradient`` is in mm per metre, null without coordinates or for spans
    below ``MIN_SPAN_M``.

    Readings shrink to one row per point and month before they meet the points, and
    neighbours come from a sort by road and month, which spreads a busy road over tasks.
    """
    place = F.unix_date("obs_date").cast("decimal(10,0)") * F.lit(Decimal(10) ** 19) + F.col("id")
    monthly = (
        history.filter(F.col("point_name").isNotNull() & F.col("cumulative_settlement").isNotNull() & ~F.isnan("cumulative_settlement"))
        .groupBy("point_name", F.date_format("obs_date", "yyyy-MM").alias("month"))
        .agg(F.max_by("cumulative_settlement", place).alias("settled"))
    )
    placed = points.select("road_id", "point_name", "x_coord", "y_coord", chainage_metres(F.col("chainage")).alias("_pos"))
    placed = placed.filter(F.col("road_id").isNotNull() & F.col("_pos").isNotNull())
    values = ["point_name", "settled", "x_coord", "y_coord"]
    nxt = with_next(placed.join(monthly, "point_name"), ["road_id", "month"], ["_pos", "point_name"], values, prefix="_next_")
    pairs = nxt.filter(F.col("_next_point_name").isNotNull()).select(
        "road_id",
        "month",
        "point_name",
        F.col("_next_point_name").alias("next_point"),
        (exact(F.col("_next_settled")) - exact(F.col("settled"))).cast("double").alias("difference_mm"),
        "x_coord",
        "y_coord",
        F.col("_next_x_coord").alias("_nx"),
        F.col("_next_y_coord").alias("_ny"),
    )
    gradient = F.when(F.col("distance_m") >= MIN_SPAN_M, F.abs("difference_mm") / F.col("distance_m"))
    return _measured(pairs).select("road_id", "month", "point_name", "next_point", "difference_mm", "distance_m", gradient.alias("gradient"))
