"""Municipalities whose jobs are spread most similarly over the sectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statmart.plans.economic_detail import detail_rows, with_sector
from statmart.plans.models import Pipeline

# Profiles compared by one task with as many others.
BLOCK_ROWS = 4_096
# Distances are rounded to six decimals, so a bound must be this much worse to rule out a tie.
ROUNDING = 1e-6


def sector_profiles(rows: DataFrame) -> DataFrame:
    """``cvegeo`` and ``shares``, each sector's share of a municipality's staff, of rows with ``codigo_sector`` and ``h001a``."""
    staff = rows.where("h001a > 0 AND cve_ent <> '' AND cve_mun <> ''")
    sums = staff.groupBy(F.concat("cve_ent", "cve_mun").alias("cvegeo"), "codigo_sector").agg(F.sum("h001a").alias("staff"))
    share = (F.col("staff") / F.sum("staff").over(Window.partitionBy("cvegeo"))).alias("share")
    return sums.select("cvegeo", F.struct("codigo_sector", share).alias("sector")).groupBy("cvegeo").agg(F.sort_array(F.collect_list("sector")).alias("shares"))


def _matrix(tables: list[pa.Table]) -> list[np.ndarray]:
    """Shares of each table as rows over the sectors that occur in any of them."""
    entries = [table["shares"].combine_chunks() for table in tables]
    sectors, column = np.unique(np.concatenate([e.flatten().field("codigo_sector").to_numpy(zero_copy_only=False) for e in entries]), return_inverse=True)
    out, start = [], 0
    for entry in entries:
        lengths = entry.value_lengths().to_numpy(zero_copy_only=False)
        matrix = np.zeros((len(entry), len(sectors)))
        matrix[np.repeat(np.arange(len(entry)), lengths), column[start : start + lengths.sum()]] = entry.flatten().field("share").to_numpy(zero_copy_only=False)
        start += lengths.sum()
        out.append(matrix)
    return out


def nearest_in_block(seekers: pa.Table, others: pa.Table, k: int) -> pa.Table:
    """Candidates among ``others`` for the ``k`` nearest of each seeker, ties at the end included.

    Shares sum to one, so a distance is at least the difference in any group of sectors. The groups are
    halves of the sectors, drawn in a few ways; only profiles whose bound is below the ``k``-th best
    distance seen so far are compared in full.
    """
    mine, theirs = _matrix([seekers, others])
    groups = np.random.default_rng(1).integers(0, 2, (mine.shape[1], 12)).astype(float)
    groups = np.hstack([groups, np.eye(mine.shape[1])])
    my_groups, their_groups = mine @ groups, theirs @ groups
    own, peers = (table["cvegeo"].to_numpy(zero_copy_only=False) for table in (seekers, others))
    found: dict[str, list] = {"cvegeo": [], "peer_cvegeo": [], "distance": []}
    for i in range(len(own)):
        bound = np.abs(their_groups - my_groups[i]).max(axis=1)
        bound[peers == own[i]] = np.inf
        near = np.argpartition(bound, k)[:k] if k < len(bound) else np.arange(len(bound))
        reach = np.abs(theirs[near] - mine[i]).sum(axis=1).max(initial=0) / 2 if np.isfinite(bound[near]).all() else 1.0
        near = np.flatnonzero(bound <= reach + ROUNDING)
        distance = np.abs(theirs[near] - mine[i]).sum(axis=1) / 2
        if len(near) > k:
            good = distance <= np.partition(distance, k - 1)[k - 1] + ROUNDING
            near, distance = near[good], distance[good]
        found["cvegeo"] += [own[i]] * len(near)
        found["peer_cvegeo"] += list(peers[near])
        found["distance"] += list(distance)
    return pa.table([pa.array(found["cvegeo"], pa.string()), pa.array(found["peer_cvegeo"], pa.string()), pa.array(found["distance"], pa.float64())], names=list(found))


def nearest_profiles(profiles: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest others of each profile by half the summed differences of their shares.

    Blocks of profiles are compared with each other, one pair of blocks in a task.
    """
    blocks = -(-profiles.count() // BLOCK_ROWS) or 1
    block = F.pmod(F.xxhash64("cvegeo"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    seekers = profiles.select("cvegeo", "shares", block.alias("a"), every.alias("b")).groupBy("a", "b")
    same = (F.col(name).alias(name) for name in ("cvegeo", "shares"))  # new columns, as both sides stem from one table
    others = profiles.select(*same, block.alias("b"), every.alias("a")).groupBy("a", "b")
    schema = "cvegeo string, peer_cvegeo string, distance double"
    near = seekers.cogroup(others).applyInArrow(lambda a, b: nearest_in_block(a, b, k), schema).withColumn("distance", F.round("distance", 6))
    rank = F.row_number().over(Window.partitionBy("cvegeo").orderBy("distance", "peer_cvegeo"))
    return near.withColumn("peer_rank", rank).where(F.col("peer_rank") <= k).select("cvegeo", "peer_rank", "peer_cvegeo", "distance")


def municipal_peers(spark: SparkSession, location: str, anio: int = 2024, k: int = 5) -> DataFrame:
    """Each municipality's ``k`` nearest others by the sectors of its staff in one year; ties by code."""
    rows = detail_rows(spark, location, "h001a").where(F.col("anio") == anio)
    return nearest_profiles(sector_profiles(with_sector(rows, Pipeline(spark, location)["dim_scian"])), k)


# Reference SQL (DuckDB): every pair compared.
MUNICIPAL_PEERS_SQL = """
WITH classes AS (SELECT DISTINCT trim(codigo) AS codigo FROM ce_catalogos_actividades WHERE lower(trim(clasificador)) = 'clase'),
rows AS (SELECT DISTINCT ON (id) trim(entidad) AS e, trim(municipio) AS m, trim(codigo) AS codigo, h001a FROM ce_detalle_clases WHERE anio = 2024),
staff AS (
    SELECT e || m AS cvegeo, CASE WHEN left(codigo, 2) IN ('31', '32', '33') THEN '31-33' WHEN left(codigo, 2) IN ('48', '49') THEN '48-49'
                                  ELSE left(codigo, 2) END AS sector, sum(h001a) AS staff
    FROM rows SEMI JOIN classes USING (codigo) WHERE h001a > 0 AND e <> '' AND m <> '' GROUP BY ALL),
shares AS (SELECT cvegeo, sector, staff / sum(staff) OVER (PARTITION BY cvegeo) AS share FROM staff),
towns AS (SELECT DISTINCT cvegeo FROM shares),
-- Half the summed differences of two profiles is one less what they share.
common AS (SELECT a.cvegeo, b.cvegeo AS peer_cvegeo, sum(least(a.share, b.share)) AS same FROM shares a JOIN shares b USING (sector) GROUP BY ALL),
pairs AS (
    SELECT a.cvegeo, b.cvegeo AS peer_cvegeo, round(1 - coalesce(same, 0), 6) AS distance
    FROM towns a JOIN towns b ON a.cvegeo <> b.cvegeo LEFT JOIN common c ON c.cvegeo = a.cvegeo AND c.peer_cvegeo = b.cvegeo)
SELECT cvegeo, row_number() OVER (PARTITION BY cvegeo ORDER BY distance, peer_cvegeo) AS peer_rank, peer_cvegeo, distance
FROM pairs QUALIFY peer_rank <= 5"""
