"""Near-duplicate embeddings: cells by spherical k-means, and blocked cosine products within the cells.

Every vector lives in the cell of its nearest centre and also visits the cells whose border is near enough for a link
across it. For two vectors ``x`` and ``y`` in different cells, the gaps ``x . (c_x - c_y)`` and ``y . (c_y - c_x)`` add
up to ``(x - y) . (c_x - c_y)``, at most ``|x - y| |c_x - c_y|``. So one of the gaps is at most half of that, and a vector
that visits every cell with such a gap misses no link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmaflow.llm.common import read
from pharmaflow.llm.graph import connected_components
from pharmaflow.session import ensure_checkpoint_dir

#: Vectors that the centres are fitted on, and vectors on either side of one product.
SAMPLE_ROWS = 20_000
BLOCK = 2_000
#: Members of a cell that one task compares with all its visitors. Cells have about as many, as vectors without
#: clusters visit a good part of all cells, however small these are. Tables of few vectors still have some cells.
CELL_ROWS = 10_000
LEAST_CELLS = 16


def unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.array(vectors.tolist(), dtype=np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares of very small or large values stay in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_centres(vectors: np.ndarray, n_cells: int, rounds: int = 6, seed: int = 3) -> np.ndarray:
    """Centres of unit length that spherical k-means finds for unit vectors."""
    draw = np.random.default_rng(seed)
    centres = vectors[draw.choice(len(vectors), min(n_cells, len(vectors)), replace=False)]
    for _ in range(rounds):
        nearest = np.concatenate([(part @ centres.T).argmax(axis=1) for part in np.array_split(
            vectors, len(vectors) // BLOCK + 1)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def _joined(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that ``linked`` connects each row's id (``left``) and column's id (``right``) to."""
    top = np.iinfo(np.int64).max
    while True:
        new_left = np.minimum(left, np.where(linked, right[None, :], top).min(axis=1))
        new_right = np.minimum(right, np.where(linked, new_left[:, None], top).min(axis=0))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right


def _compare(members: pd.DataFrame, units: np.ndarray, others: pd.DataFrame, other_units: np.ndarray,
             least: float) -> pd.DataFrame | None:
    """Links between some members of a cell and other vectors in it: ``vec_id, n_links, other_id``.

    The units in single precision find the vectors that may have links; those are compared in double precision.
    """
    error = np.finfo(np.float32).eps * (units.shape[1] + 2)
    linked = units @ other_units.T >= np.float32(least - error)
    linked &= members["vec_id"].to_numpy()[:, None] != others["vec_id"].to_numpy()[None, :]
    rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    if not len(rows):
        return None
    linked, members, others = linked[np.ix_(rows, columns)], members.iloc[rows], others.iloc[columns]
    linked &= unit_rows(members["embedding"]) @ unit_rows(others["embedding"]).T >= least
    # A visitor and a member that visit each other's cell meet twice; the cell of lower number counts them.
    cell, home = members["cell"].iloc[0], others["home"].to_numpy()
    visitor = home != cell
    counted = linked
    if visitor.any():
        visited = np.zeros((len(members), max(home.max(), *map(max, members["visits"])) + 1), dtype=bool)
        visited[np.repeat(np.arange(len(members)), members["visits"].map(len)), np.concatenate([*members["visits"]])] = True
        counted = linked & ~(visited[:, home] & (home < cell))
    left, right = _joined(linked, members["vec_id"].to_numpy(), others["vec_id"].to_numpy())
    return pd.DataFrame({
        "vec_id": np.concatenate([members["vec_id"], others["vec_id"]]),
        "n_links": np.concatenate([counted.sum(axis=1), counted.sum(axis=0) * visitor]),
        "other_id": np.concatenate([left, right])})


def visited_cells(units: np.ndarray, centres: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each vector, and for each vector and cell whether it visits it; its own cell is among them."""
    near = units @ centres.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres[home] @ centres.T) + 1e-12)  # a little more, as numbers are rounded
    reach = 0.5 * np.sqrt(max(0.0, 2 - 2 * least)) * apart + 1e-9
    return home, near.max(axis=1, keepdims=True) - near <= reach


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.9, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``vec_id, n_links, component_id`` for every ``vec_id`` (a number) of ``vectors``, which has ``embedding``.

    Vectors of equal length link with a cosine of ``least`` or more, in double precision. Null, zero and incomplete
    vectors, those with values that aren't finite, and those without an id link with nothing. Rows that repeat an id
    count once, with the smallest embedding. The centres are fitted on about ``sample_rows`` vectors of the most
    common length; vectors of each other length share one cell. No link is missed, whatever the centres; the less the
    vectors cluster, the more of them are compared.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    vectors = vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding")).checkpoint()
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = vectors.where(sound & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())
    length = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    every = vectors.select("vec_id")
    if length is None:
        return every.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    total = length["count"]
    sample = usable.where(F.size("embedding") == length["n"]).where(F.pmod(F.xxhash64("vec_id"), F.lit(total)) < sample_rows).select("vec_id", "embedding")
    sample = sample.toPandas().sort_values("vec_id")
    n_cells = round(min(total ** 0.5, max(LEAST_CELLS, total / CELL_ROWS)))
    centres = fit_centres(unit_rows(sample["embedding"]), n_cells) if len(sample) else np.eye(1, length["n"])
    id_type, vector_type = (dict(vectors.dtypes)[c] for c in ("vec_id", "embedding"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in range(0, len(batch), BLOCK):
                part = batch.iloc[k:k + BLOCK]
                lengths = part["embedding"].map(len)
                usual, other = part[lengths == centres.shape[1]], lengths[lengths != centres.shape[1]]
                if len(usual):
                    home, cells = visited_cells(unit_rows(usual["embedding"]), centres, least)
                    yield usual.assign(home=home, visits=[np.flatnonzero(row) for row in cells])
                if len(other):
                    home = len(centres) + other
                    yield part.loc[other.index].assign(home=home, visits=[[cell] for cell in home])

    placed = usable.mapInPandas(place, f"vec_id {id_type}, embedding {vector_type}, home int, visits array<int>").checkpoint()
    # One row for each cell that has members. Lengths are few, as k of them take k * k / 2 numbers. Cells of many members are compared in several parts.
    sizes = placed.groupBy("home").agg(F.ceil(F.count("*") / CELL_ROWS).cast("int").alias("parts")).withColumnRenamed("home", "cell")
    rows = (placed.withColumn("cell", F.explode("visits")).join(F.broadcast(sizes), "cell")
            .withColumn("own", F.when(F.col("home") == F.col("cell"), F.pmod(F.xxhash64("vec_id"), "parts")))
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    as_member = F.struct(F.lit(0).alias("role")), F.struct(F.lit(1).alias("role"))
    rows = (rows.withColumn("role", F.explode(F.when(F.col("own") == F.col("part"), F.array(*as_member))
                                              .otherwise(F.array(as_member[1]))))
            .select("cell", "part", F.col("role.role").alias("role"), "vec_id", "embedding", "home", "visits")
            .repartition("cell", "part").sortWithinPartitions("cell", "part", "role", "vec_id"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, members = None, []
        for batch in batches:
            for (cell, part, role), group in batch.groupby(["cell", "part", "role"], sort=True):
                if at != (cell, part):
                    at, members = (cell, part), []
                for k in range(0, len(group), BLOCK):
                    block = group.iloc[k:k + BLOCK]
                    units = unit_rows(block["embedding"]).astype(np.float32)
                    if role == 0:
                        members.append((block, units))
                        continue
                    for own in members:
                        found = _compare(*own, block, units, least)
                        if found is not None:
                            yield found

    links = rows.mapInPandas(compare, f"vec_id {id_type}, n_links long, other_id {id_type}").checkpoint()
    counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    found = connected_components(links.select(F.col("vec_id").alias("a"), F.col("other_id").alias("b")))
    return (every.join(counts, "vec_id", "left").join(found, F.col("vec_id") == F.col("id"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id")))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings; the first of each group is kept."""
    found = near_duplicate_vectors(read(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
