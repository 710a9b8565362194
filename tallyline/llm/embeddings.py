"""Near duplicates among embedding vectors with an inverted multi-index.

Each vector is cut into halves, and each half has a codebook of its own. Pairs
of codes form a grid of cells, far finer than either codebook. A vector visits
the cells nearest to it, its own first, in the order of its distance to their
borders, until a near duplicate lies in a visited cell with the wanted
probability. The vectors of a cell are then compared with its visitors exactly.

The codebooks are fitted to a sample of ``SAMPLE`` vectors; every vector is
indexed. Equal vectors are joined as one, however many there are.

Defined results: vectors that are NULL, zero, or hold NULL or non-finite numbers
are alike to nothing, not even to their equals; vectors of different lengths are
never alike; other columns are left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.linking import count_links, name_classes
from tallyline.llm.tables import read_text_table
from tallyline.session import stored

COSINE = 0.95
# Chance that a vector visits the cell of a neighbour at the threshold; the neighbour has the same chance.
RECALL = 0.99
SAMPLE = 20_000
# Vectors for each cell of the grid, on average.
PER_CELL = 200


def fit_codebook(points: np.ndarray, size: int, rounds: int = 15) -> np.ndarray:
    """Centres of ``size`` clusters at most, by Lloyd's algorithm."""
    rng = np.random.default_rng(3)
    centres = points[rng.choice(len(points), min(size, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = squared_distances(points, centres).argmin(axis=1)
        held = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], centres)
    return np.unique(centres, axis=0)


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((points ** 2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(axis=1), 0)


def border_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of each point to the border of each centre's region, 0 for its own."""
    far = squared_distances(points, centres)
    own = far.argmin(axis=1)
    between = np.sqrt(squared_distances(centres, centres))[own]
    return ((far - far.min(axis=1)[:, None]) / np.maximum(2 * between, 1e-12)) ** 2


def visited_cells(point: tuple[np.ndarray, np.ndarray], reach: float) -> list[int]:
    """Cells in the order of a vector's squared distance to them, up to
    ``reach``, given the distances of its halves to the regions of both codebooks."""
    left, right = (np.argsort(half)[:np.count_nonzero(half <= reach)] for half in point)
    sums = point[0][left][:, None] + point[1][right][None, :]
    order = np.argsort(sums, axis=None)[:np.count_nonzero(sums <= reach)]
    return (left[order // len(right)] * len(point[1]) + right[order % len(right)]).tolist()


def fit_reach(points: np.ndarray, books: tuple[np.ndarray, np.ndarray], cosine: float, recall: float) -> float:
    """The squared distance up to which a vector must visit cells, so that a neighbour at ``cosine`` lies in one of them
    with probability ``recall``.

    It is measured on neighbours made from the sample. Vectors whose spread is uneven differ mostly in the dimensions in
    which borders lie, so one set of neighbours differs as the sampled vectors do, and the other in all dimensions alike.
    """
    rng = np.random.default_rng(4)
    half = (points.shape[1] + 1) // 2
    far = [border_distances(points[:, part], book) for part, book in zip((slice(half), slice(half, None)), books)]
    reach = 0.0
    for way in (points[rng.permutation(len(points))] - points[rng.permutation(len(points))], rng.normal(size=points.shape)):
        way = way - (way * points).sum(axis=1)[:, None] * points
        way *= math.sqrt(1 - cosine ** 2) / np.maximum(np.linalg.norm(way, axis=1), 1e-12)[:, None]
        moved = cosine * points + way
        cells = (squared_distances(moved[:, part], book).argmin(axis=1) for part, book in zip((slice(half), slice(half, None)), books))
        reach = max(reach, np.quantile(sum(side[np.arange(len(points)), cell] for side, cell in zip(far, cells)), recall))
    return float(reach)


def near_vectors(vectors: DataFrame, cosine: float = COSINE, recall: float = RECALL) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding) with ``n_links``, the
    other vectors whose cosine with it is ``cosine`` or more, and
    ``component_id``, the least ``vec_id`` reachable by such links."""
    def unit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for vec_id, vector in zip(batch["vec_id"], batch["embedding"]):
                vector = np.array([] if vector is None else vector, np.float64)
                length = np.linalg.norm(vector / np.abs(vector).max()) * np.abs(vector).max() if vector.any() else 0.0
                usable = np.isfinite(length) and length > 0
                data = (vector / length).tobytes() if usable else None
                rows.append((vec_id, md5(data).hexdigest() if usable else None, data))
            yield pd.DataFrame(rows, columns=["vec_id", "node", "unit"]).astype({"vec_id": "Int64"})

    units = stored(vectors.select("vec_id", "embedding").mapInPandas(unit, "vec_id long, node string, unit binary"), "units")
    nodes = stored(units.where("node is not null").groupBy("node").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("unit").alias("payload")), "vectors")
    # Nodes are hashes, so the least ones are a random sample.
    sample = [np.frombuffer(r.payload) for r in nodes.orderBy("node").limit(SAMPLE).select("payload").collect()]
    if not sample:
        return units.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    width = max(map(len, sample))
    half = (width + 1) // 2
    points = np.stack([np.pad(v, (0, width - len(v))) for v in sample])
    codes = max(2, round(math.sqrt(nodes.count() / PER_CELL)))
    books = fit_codebook(points[:, :half], codes), fit_codebook(points[:, half:], codes)
    reach = fit_reach(points, books, cosine, recall)

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            whole = np.stack([np.resize(np.pad(np.frombuffer(v), (0, width)), width) for v in batch["payload"]])
            left, right = border_distances(whole[:, :half], books[0]), border_distances(whole[:, half:], books[1])
            cells = [visited_cells(point, reach) for point in zip(left, right)]
            yield pd.DataFrame({"bucket": np.concatenate(cells).astype(np.int64),
                                "node": np.repeat(batch["node"].to_numpy(), [len(c) for c in cells]),
                                "home": np.concatenate([np.arange(len(c)) == 0 for c in cells])})

    def alike(payloads: list[bytes]) -> np.ndarray:
        found = [np.frombuffer(p) for p in payloads]
        sizes = np.array([len(v) for v in found])
        matrix = np.stack([np.pad(v, (0, sizes.max() - len(v))) for v in found])
        return (matrix @ matrix.T >= cosine) & (sizes[:, None] == sizes[None, :])

    members = nodes.select("node", "payload").mapInPandas(visits, "bucket long, node string, home boolean")
    classes = name_classes(nodes, count_links(members, nodes.select("node", "copies", "payload"), alike))
    return units.join(classes, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("class_id", "vec_id").alias("component_id"))


def embedding_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all vectors; one vector of each component is kept."""
    return near_vectors(read_text_table(spark, data_dir, "embeddings")).select(
        "*", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
