"""Near-duplicate embeddings of the same label, by 8-bit tile products.

Equal vectors are one entry with a weight. Each label's entries are dealt into
tiles of limited size, and each pair of tiles is one group of work. Inside, the
vectors are rounded to 8-bit numbers, and one matrix product gives every
approximate cosine. The length of what the rounding took off each vector bounds
the error. Pairs that are surely above the threshold or surely below it are
done; the others are computed again in double precision. A group returns
link counts and a spanning forest, not its pairs.

Defined results for odd input: vectors that are null, empty or zero, or hold
null or non-finite components, or have no label, link with nothing; vectors are
compared only with those of the same length; rows with the same id each get the
result of their own vector; an empty table gives an empty result; other columns
are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.sources.tables import table_path

MIN_COSINE = 0.93
TILE_ROWS = 4096
BLOCK_ROWS = 512


class Tile:
    """Unit vectors, their 8-bit form and the error that rounding makes."""

    def __init__(self, rows: pd.DataFrame):
        self.ids = rows["id"].to_numpy()
        self.weights = rows["weight"].to_numpy()
        units = np.stack(rows["embedding"].to_numpy()).astype("float64")
        units /= np.abs(units).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
        self.units = units / np.linalg.norm(units, axis=1, keepdims=True)
        self.scale = np.abs(self.units).max(axis=1) / 127
        self.rounded = np.rint(self.units / self.scale[:, None]).astype("int8")
        self.error = np.linalg.norm(self.units - self.rounded * self.scale[:, None], axis=1)


def links(a: Tile, b: Tile, min_cosine: float):
    """Yield blocks of (first row of ``a``, boolean matrix) of the pairs with at least this cosine."""
    # Sums of 8-bit products are whole numbers that the float type holds exactly.
    kind = "float32" if b.rounded.shape[1] * 127 ** 2 < 2 ** 24 else "float64"
    right = b.rounded.astype(kind).T
    for at in range(0, len(a.ids), BLOCK_ROWS):
        rows = slice(at, at + BLOCK_ROWS)
        about = (a.rounded[rows].astype(kind) @ right).astype("float64")
        about *= a.scale[rows, None] * b.scale
        # x.y = x'.y' + x'.(y - y') + (x - x').y, and a rounded unit vector x' is at most 1 + |x - x'| long.
        bound = (1 + a.error[rows, None]) * b.error + a.error[rows, None] + 1e-9
        linked = about - bound >= min_cosine
        i, j = np.nonzero((about + bound >= min_cosine) & ~linked)
        for part in range(0, len(i), 1 << 16):
            p, q = i[part:part + (1 << 16)], j[part:part + (1 << 16)]
            linked[p, q] = np.einsum("ij,ij->i", a.units[at + p], b.units[q]) >= min_cosine
        yield at, linked


def _compare(rows: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Link counts of the vectors of one pair of tiles, and links that connect the same vectors as all links do."""
    sides = [Tile(part) for _, part in rows.groupby("tile")]
    a, b = sides[0], sides[-1]
    same = a is b
    found_a, found_b = np.zeros(len(a.ids), "int64"), np.zeros(len(b.ids), "int64")
    # Each vector of b hangs on the first vector of a it links with; those it also links with hang together.
    ids = a.ids if same else np.concatenate([a.ids, b.ids])
    root = np.arange(len(ids))
    shift = 0 if same else len(a.ids)

    def top(k: int) -> int:
        while root[k] != k:
            root[k] = root[root[k]]
            k = root[k]
        return k

    for at, linked in links(a, b, min_cosine):
        if same:
            own = np.arange(len(linked))
            linked[own, at + own] = False
        found_a[at:at + len(linked)] += linked @ b.weights
        if not same:
            found_b += a.weights[at:at + len(linked)] @ linked
        for k in np.nonzero(linked.any(axis=1))[0].tolist():
            others = np.nonzero(linked[k])[0] + shift
            tops = np.unique(root[others])
            joined = {top(at + k), *map(top, tops.tolist())}
            least = min(joined)
            for other in joined:
                root[other] = least
            root[others] = least
    heads = np.array([top(k) for k in range(len(ids))], dtype="int64")
    found = found_a if same else np.concatenate([found_a, found_b])
    return pd.DataFrame({"id": ids, "found": found, "head": ids[heads]})[found > 0]


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.
    """
    # A sum over null or non-finite components isn't finite.
    usable = (F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    code = F.struct("label", F.xxhash64("embedding").alias("h1"), F.hash("embedding").alias("h2"))
    usable_rows = rows.where("usable").withColumn("code", code)
    entries = (usable_rows.groupBy("code").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"),
                                               F.first("embedding").alias("embedding"))
               .select("*", F.col("code.label").alias("label"), F.size("embedding").alias("width")).checkpoint())
    tiles = entries.groupBy("label", "width").agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("tiles"))
    dealt = (entries.join(tiles, ["label", "width"])
             .withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select("label", "width", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"),
                     "tile", "id", "weight", "embedding"))
    compared = (dealt.groupBy("label", "width", "low", "high")
                .applyInPandas(lambda group: _compare(group, min_cosine), "id bigint, found bigint, head bigint").checkpoint())
    found = compared.groupBy("id").agg(F.sum("found").alias("found"))
    components = connected_components(compared.select("id", "head"))
    linked = (entries.select("code", "id", "weight").join(found, "id", "left")
              .join(components.withColumnRenamed("node", "id"), "id", "left")
              .select("code", (F.col("weight") - 1 + F.coalesce("found", F.lit(0))).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (usable_rows.select("vec_id", "code").join(linked, "code").select("vec_id", "n_links", "component_id")
            .unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id")))


def vector_dedup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return near_vectors(spark.read.parquet(table_path(base_dir, "embeddings")))
